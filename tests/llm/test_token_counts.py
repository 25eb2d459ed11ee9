from __future__ import annotations

import functools
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from galewatch.llm import queries, token_counts
from galewatch.llm.arrays import TextBuffer
from galewatch.llm.encoding import tokenizer_path
from galewatch.llm.token_counts import COST_UNIT
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows, documents, generate_text


def reference_viterbi(log_probs):
    fallback_log_prob = min(log_probs.values(), default=0.0) - 10
    pieces = {**{bytes([byte]): fallback_log_prob for byte in range(256)}, **log_probs}
    max_piece_len = max(map(len, pieces))

    @functools.cache
    def score_word(word: bytes) -> tuple[int, int]:
        dp = [(0, 0)]
        for end in range(1, len(word) + 1):
            starts = [
                start
                for start in range(max(0, end - max_piece_len), end)
                if word[start:end] in pieces
            ]
            dp.append(
                min(
                    (dp[s][0] + round(-pieces[word[s:end]] / COST_UNIT), dp[s][1] + 1)
                    for s in starts
                )
            )
        return dp[-1]

    return score_word


def brute_force_token_counts(rows, log_probs):
    score_word = reference_viterbi(log_probs)
    for doc_id, text in rows:
        scores = [
            score_word(b" " + word)
            for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
        ]
        yield doc_id, len(scores), sum(count for _, count in scores), -sum(
            cost for cost, _ in scores
        ) * COST_UNIT


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4).map(str.encode),
        st.integers(-4, -1).map(float),
    ),
    st.lists(st.text("abéc", max_size=9).map(str.encode), max_size=12).map(sorted),
    st.sampled_from([0, 2, 12]),
)
def test_trie_segmentation_matches_per_word_viterbi(log_probs, words, path_threshold):
    automaton = token_counts.PieceAutomaton.of(log_probs)
    costs, counts = token_counts.segment(
        TextBuffer.of(pa.array(words, pa.binary())), automaton, path_threshold
    )
    assert list(zip(costs.tolist(), counts.tolist())) == list(
        map(reference_viterbi(log_probs), words)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    log_probs = {b" ka": -2.0, b"lo": -3.0, b" kalo": -5.0, b"xx": -1.0, b" ": -4.0}
    rows = [
        *EDGE_CASE_ROWS,
        (1, "kalo kalolo"),
        (2, generate_text(0, 50_000)),
        (3, "".join(generate_text(1, 170_000).split())),
    ]
    actual = token_counts.count_tokens(
        documents(spark, rows, ["counts", "n_tokens"]), log_probs
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_token_counts(rows, log_probs))
    assert (1, 2, 3, -13.0) in sort_rows(actual)
    assert token_counts.count_tokens(documents(spark, []), log_probs).count() == 0


def test_unigram_counts_query_matches_brute_force_on_sample(
    spark, sample_dir, sample_texts
):
    log_probs = token_counts.load_piece_log_probs(
        tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    assert sort_rows(queries.unigram_counts(spark, sample_dir).collect()) == sort_rows(
        brute_force_token_counts(sample_texts, log_probs)
    )
