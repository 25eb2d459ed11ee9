"""Tests for chat templates and reply trees. All chat turns here are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from galewatch.llm import chat_template, queries, reply_trees
from tests.llm.samples import sort_rows

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows):
    """Yield the expected round-trip digests for each conversation, computed directly from the input rows."""

    def sort_key(row):
        return [
            (row[0] is None, row[0] or 0),
            (row[1] is None, row[1] or 0),
            *((x is not None, x or "") for x in row[2:]),
        ]

    for conv_id, turns in itertools.groupby(
        sorted(rows, key=sort_key), lambda row: row[0]
    ):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def test_template_produces_expected_text_and_loss_spans(spark):
    rows = [
        (1, 1, None, "system", "Be brief", 0.0),
        (1, 2, 1, "user", "a\\b [INST]", 0.0),
        (1, 3, 2, "assistant", "é</s>", 0.0),
    ]
    [chat] = reply_trees.conversations(
        spark.createDataFrame(rows, MESSAGES_SCHEMA)
    ).collect()
    assert (
        chat.text == r"<s>[SYS]Be brief[/SYS][INST]a\\b [\INST][/INST][REPLY]é<\/s></s>"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [r"é<\/s>"]


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *chat_template.CONTROL_TOKENS,
        "\\",
        "[",
        "<",
        "/",
        "s>",
        "INST]",
        "\n",
        "🌧",
        "ok",
        "$0",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "[/ROLE]\\", "", None]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
        )
        for conv_id in [None, *range(40)]
        for _ in range(rng.randint(1, 9))
    ]
    rows += [
        rows[0],
        (50, 0, "assistant", None),
        (51, 3, "assistant", "long " * 200_000),
    ]
    rows += [(52, turn, roles[turn % 2], f"turn {turn}") for turn in range(130)]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"depth": F.lit("x"), "score": F.lit("y")}
    )
    assert sort_rows(
        row[:5] for row in queries.chat_digests(turns_df).collect()
    ) == sort_rows(expected_digests(rows))


def test_best_paths_match_brute_force(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(25):
        parents = {
            node: rng.choice([None, 99] if not node else range(max(0, node - 3), node))
            for node in range(1 + conv_id)
        }
        scores = {
            node: rng.choice([None, float("nan"), 1.0, 2.0, -1.0]) for node in parents
        }
        rows += [
            (conv_id, node, parent, "user", "hi", scores[node])
            for node, parent in parents.items()
        ]
        paths = []
        for leaf in parents.keys() - set(parents.values()):
            path = [leaf]
            while parents[path[0]] in parents:
                path.insert(0, parents[path[0]])
            mean_score = sum(
                scores[node] for node in path if scores[node] in (1, 2, -1)
            ) / len(path)
            paths.append((-mean_score, -len(path), leaf, path))
        for branch, (*_, path) in enumerate(sorted(paths)[:2], 1):
            expected += [
                (conv_id, branch, depth, node) for depth, node in enumerate(path)
            ]
    cyclic_edges = [(1, 2), (2, 3), (3, 1), (4, 1), (5, 5), (None, 1)]
    rows += [
        rows[5],
        *((77, node, parent, "user", "hi", 0.0) for node, parent in cyclic_edges),
    ]
    paths = reply_trees.select_best_paths(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), branches=2
    )
    assert sort_rows(
        paths.select("conv_id", "branch", "depth", "message_id").collect()
    ) == sort_rows(expected)


def test_only_the_best_branch_is_formatted(spark):
    rows = [
        (None, 1, None, "user", "Rain?", 0.0),
        (None, 2, 1, "assistant", "No idea", -1.0),
        (None, 3, 1, "assistant", "Yes", 2.0),
        (None, 3, 1, "assistant", "Yes, again", 2.0),
        (None, None, 3, "user", "Lost", 9.0),
    ]
    chats_df = reply_trees.conversations(
        spark.createDataFrame(rows, MESSAGES_SCHEMA)
    ).drop("loss_spans")
    assert sort_rows(chats_df.collect()) == [
        (None, 1, 1.0, "<s>[INST]Rain?[/INST][REPLY]Yes</s>")
    ]


def test_formatting_uses_a_single_shuffle(spark, capsys):
    rows = [(1, 0.5, 0, "user", "Rain?"), (1, 0.5, 1, "assistant", "Yes")]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, score double, depth int, role string, text string"
    )
    chat_template.format_chats(turns_df, ["conv_id"], carried=["score"]).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_table(spark):
    assert queries.chat_digests(spark.createDataFrame([], TURNS_SCHEMA)).count() == 0


def test_sample_conversations(spark, sample_dir):
    turns_df = queries.table(spark, sample_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    assert sort_rows(
        row[:5] for row in queries.chat_digests(turns_df).collect()
    ) == sort_rows(expected_digests(turns_df.collect()))
