"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "é",
    "sha",
    "ber",
    "on",
    "ü",
    "st",
    "wa",
    "dor",
    "ip",
    "ne",
]

# Null and duplicate ids, duplicate rows, and null, empty, whitespace-only, whitespace-free and multibyte texts.
EDGE_CASE_ROWS = [
    (None, "a row without an id"),
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one id with two texts"),
    (903, "and here is the other"),
    (904, "a row that comes twice"),
    (904, "a row that comes twice"),
    (905, "x" * 3000),
    (906, "🌦️ 雨 é    end\x00 <|endoftext|>"),
]


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate sentences of random pseudo-words, with several sentences per line."""
    rng = random.Random(seed)
    separators = [" "] * 22 + [", ", ", ", ". ", ". ", ".\n"]
    parts = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )
    return "".join(parts).rstrip(" ,.\n") + "."


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Sequence[tuple], clashing: Sequence[str] = ()
) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame, with an extra column for each name in ``clashing``."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in clashing)]
    )
    return spark.createDataFrame(
        [(*row, *clashing) for row in rows], schema
    ).repartition(3)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def smallest_reachable(nodes, edges) -> dict:
    component = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    return component
