"""Count tokens under a unigram model, using a trie to share Viterbi computation across common prefixes.

The best segmentation of a prefix is independent of its suffix, so each task builds a trie of its distinct
pre-tokens and runs one forward step per node, vectorized by level. A pre-token's count is stored at its
terminal node, and a document's count is the sum over its pre-tokens. Once only a few paths remain, each is
scanned sequentially, which keeps the runtime linear in the input bytes even for a single very long pre-token.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.llm import arrays
from galewatch.llm.arrays import TextBuffer
from galewatch.llm.frames import batched_text_udf

# Costs are quantized to integer multiples of this many nats, so sums and tie comparisons are exact.
COST_UNIT = 1 / 1024
COUNT_TYPE = "struct<n_pretokens: long, n_tokens: long, log_prob: double>"
NO_PIECE_COST = 1 << 60
# One vectorized step over a trie level costs about as much as scanning one byte of this many paths.
MIN_VECTORIZED_PATHS = 32


class PieceAutomaton(NamedTuple):
    """Automaton over the vocabulary pieces. Edge ``k``, encoded as ``state * 256 + byte``, leads to state ``k + 1``."""

    edges: np.ndarray
    costs: np.ndarray

    @staticmethod
    def of(log_probs: Mapping[bytes, float]) -> PieceAutomaton:
        """Build the automaton with byte fallback, so that any text can be segmented.

        Bytes missing from the vocabulary are added as pieces ten nats less likely than the rarest piece.
        """
        fallback_log_prob = min(log_probs.values(), default=0.0) - 10
        pieces = {
            **{bytes([byte]): fallback_log_prob for byte in range(256)},
            **log_probs,
        }
        prefixes = {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        state_by_prefix = {prefix: index for index, prefix in enumerate(prefixes)}
        edges = [
            state_by_prefix[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]
        ]
        costs = [
            round(-pieces[prefix] / COST_UNIT) if prefix in pieces else NO_PIECE_COST
            for prefix in prefixes
        ]
        return PieceAutomaton(np.array(edges), np.array(costs))


def load_piece_log_probs(model_file: str) -> dict[bytes, float]:
    """Load log-probabilities for a SentencePiece model's normal pieces, replacing the word marker with a space.

    Unigram scores are already log-probabilities. BPE scores are integer merge ranks, which are
    converted using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id)
        .replace("▁", " ")
        .encode(): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    normalizer = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=lambda piece: -scores[piece])
    return {
        piece: -math.log(rank * normalizer)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def _scan_path(
    suffix: bytes,
    best: tuple[int, int],
    active_matches: list[tuple],
    transitions: dict,
    costs: list[int],
) -> tuple[int, int]:
    """Run the forward pass along one path, starting from a node's best ``(cost, count)`` and its active matches."""
    for byte in suffix:
        active_matches = [
            (state, cost, count)
            for prev_state, cost, count in active_matches
            if (state := transitions.get(prev_state * 256 + byte))
        ]
        active_matches.append((byte + 1, *best))
        best = min(
            [(cost + costs[state], count + 1) for state, cost, count in active_matches]
        )
    return best


def segment(
    sorted_texts: TextBuffer,
    automaton: PieceAutomaton,
    scan_threshold: int = MIN_VECTORIZED_PATHS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost and token count of each string's best segmentation, breaking ties by fewest tokens.

    Adjacent sorted strings share trie nodes. Each node stores its best cost and count, plus its active
    (partial) piece matches, each with the cost and count at the position where the match started.
    """
    sizes = sorted_texts.sizes
    costs = np.zeros(len(sizes), np.int64)
    counts = np.zeros(len(sizes), np.int64)
    rows = np.flatnonzero(sizes)
    node = np.zeros(len(rows), np.intp)
    node_cost = node_count = np.zeros(1, np.int64)
    active_offsets, (active_state, active_cost, active_count) = np.zeros(
        2, np.int64
    ), np.zeros((3, 0), np.int64)
    depth = 0
    while len(rows) > scan_threshold:
        byte = sorted_texts.data[sorted_texts.bounds[rows] + depth]
        is_new_node = arrays.changes(node, byte)
        parent = node[is_new_node]
        byte = byte[is_new_node].astype(np.int64)
        node = np.cumsum(is_new_node) - 1

        n_inherited = np.diff(active_offsets)[parent]
        source_idx = arrays.concat_ranges(active_offsets[parent], n_inherited)
        node_idx = arrays.parent_indices(n_inherited)
        edge_keys = active_state[source_idx] * 256 + byte[node_idx]
        edge_idx = np.minimum(
            np.searchsorted(automaton.edges, edge_keys), len(automaton.edges) - 1
        )
        has_edge = automaton.edges[edge_idx] == edge_keys
        source_idx = source_idx[has_edge]
        n_extended = np.bincount(node_idx[has_edge], minlength=len(parent))
        # Every byte also starts a new match, in that byte's state.
        insert_positions = arrays.sizes_to_offsets(n_extended)[:-1]
        active_state = np.insert(edge_idx[has_edge] + 1, insert_positions, byte + 1)
        active_cost = np.insert(
            active_cost[source_idx], insert_positions, node_cost[parent]
        )
        active_count = np.insert(
            active_count[source_idx], insert_positions, node_count[parent]
        )
        active_offsets = arrays.sizes_to_offsets(n_extended + 1)

        candidate_costs = active_cost + automaton.costs[active_state]
        node_cost = np.minimum.reduceat(candidate_costs, active_offsets[:-1])
        is_best = candidate_costs == np.repeat(node_cost, n_extended + 1)
        node_count = (
            np.minimum.reduceat(
                np.where(is_best, active_count, NO_PIECE_COST), active_offsets[:-1]
            )
            + 1
        )

        is_terminal = sizes[rows] == depth + 1
        costs[rows[is_terminal]], counts[rows[is_terminal]] = (
            node_cost[node[is_terminal]],
            node_count[node[is_terminal]],
        )
        rows = rows[~is_terminal]
        node = node[~is_terminal]
        depth = depth + 1

    lookup_tables = {
        edge_key: state for state, edge_key in enumerate(automaton.edges.tolist(), 1)
    }, automaton.costs.tolist()
    for row, node_id in zip(rows, node):
        node_slice = slice(active_offsets[node_id], active_offsets[node_id + 1])
        active_matches = list(
            zip(
                active_state[node_slice].tolist(),
                active_cost[node_slice].tolist(),
                active_count[node_slice].tolist(),
            )
        )
        suffix = sorted_texts.between(row, row + 1).data[depth:].tobytes()
        costs[row], counts[row] = _scan_path(
            suffix,
            (int(node_cost[node_id]), int(node_count[node_id])),
            active_matches,
            *lookup_tables,
        )
    return costs, counts


def _count_batch_tokens(texts: TextBuffer, automaton: PieceAutomaton) -> pa.Array:
    words, offsets = texts.words()
    distinct_words, word_ids = words.distinct()
    sort_order = pc.sort_indices(distinct_words).to_numpy()
    pretokens = TextBuffer.of(
        pc.binary_replace_slice(distinct_words.take(sort_order), 0, 0, b" ")
    )
    inverse_order = np.empty(len(sort_order), np.intp)
    inverse_order[sort_order] = np.arange(len(sort_order))
    costs, counts = (
        arrays.sums(values[inverse_order][word_ids], offsets)
        for values in segment(pretokens, automaton)
    )
    columns = {
        "n_pretokens": np.diff(offsets),
        "n_tokens": counts,
        "log_prob": -costs * COST_UNIT,
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def count_tokens(docs: DataFrame, log_probs: Mapping[bytes, float]) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens``, ``n_tokens`` and ``log_prob`` for each row of ``docs``.

    A pre-token is a run of any length without ASCII whitespace, prefixed with a space. Null texts and texts
    without pre-tokens get zero counts. Every row is counted regardless of its id. Other columns are ignored,
    and empty input gives empty output.
    """
    # The automaton takes 16 bytes per piece prefix, about 1 MB for a typical vocabulary.
    automaton_broadcast = docs.sparkSession.sparkContext.broadcast(
        tuple(PieceAutomaton.of(log_probs))
    )
    count_udf = batched_text_udf(
        lambda texts: _count_batch_tokens(
            texts, PieceAutomaton(*automaton_broadcast.value)
        ),
        COUNT_TYPE,
        portion_bytes=8 << 20,
    )
    return docs.select("doc_id", count_udf(F.col("text")).alias("counts")).select(
        "doc_id", "counts.*"
    )
