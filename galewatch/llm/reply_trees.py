"""Convert reply trees into conversations by selecting the best root-to-leaf paths.

Ancestors are resolved by pointer jumping: each self-join doubles the distance covered, so a depth of 1,000
takes ten joins. These joins carry only ids and sums. Applying them in reverse expands the selected paths.
Message texts are not read until then, and only those on a selected path are aggregated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galewatch.llm.chat_template import format_chats
from galewatch.session import discard, stage_as_table

NULL_TURN_SENTINEL = 2**63 - 1


def _message_key(id_column: str = "message_id") -> Column:
    """Build a struct join key from ``conv_id`` and an id. Unlike the bare columns, it matches on a null ``conv_id``."""
    return F.struct("conv_id", F.col(id_column).alias("id"))


def _filter_reached_root(levels: list[DataFrame]) -> list[DataFrame]:
    return [level.filter(F.col("up").isNull()) for level in levels]


def _build_ancestor_tables(edges: DataFrame) -> list[DataFrame]:
    """Build tables where table ``k`` holds each message's ancestor ``up`` at distance ``2**k`` and the path sums to it.

    A null ``up`` means the root was closer, so the sums cover the whole path and the message is excluded from
    later tables. Iteration stops early if no new message reaches its root, since only cycles remain.
    """
    levels = [stage_as_table(edges)]
    num_unresolved = levels[0].filter(F.col("up").isNotNull()).count()
    while num_unresolved:
        lookup = reduce(
            DataFrame.union, [levels[-1], *_filter_reached_root(levels[:-1])]
        )
        ancestors = lookup.toDF("up", "further", "upper_length", "upper_total")
        next_level = (
            levels[-1]
            .join(ancestors, "up")
            .select(
                "node",
                F.col("further").alias("up"),
                (F.col("length") + F.col("upper_length")).alias("length"),
                (F.col("total") + F.col("upper_total")).alias("total"),
            )
        )
        levels.append(stage_as_table(next_level))
        prev_unresolved = num_unresolved
        num_unresolved = levels[-1].filter(F.col("up").isNotNull()).count()
        if num_unresolved == prev_unresolved:
            break
    return levels


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return each tree's top ``branches`` paths as ``conv_id``, ``branch``, ``score``, ``depth`` and ``message_id``.

    ``messages`` must have ``conv_id``, ``message_id``, ``parent_id`` and ``score``. Paths are ranked by highest
    mean score, then greatest length, then smallest leaf id. A null or NaN score counts as zero. A message whose
    parent is null or missing is a root. Messages with a null id, or in or below a cycle, are excluded. Rows with
    the same id are deduplicated, keeping the first by parent and score.
    """
    dedup_window = Window.partitionBy("conv_id", "message_id").orderBy(
        "parent_id", "score"
    )
    nodes = stage_as_table(
        messages.select("conv_id", "message_id", "parent_id", "score")
        .filter(F.col("message_id").isNotNull())
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") == 1)
        .select(
            _message_key().alias("node"),
            _message_key("parent_id").alias("parent"),
            "score",
        )
    )
    parents = nodes.select(F.col("node").alias("up"))
    node_score = F.nanvl(
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
    )
    edges = nodes.join(parents, F.col("parent") == F.col("up"), "left")
    levels = _build_ancestor_tables(
        edges.select("node", "up", F.lit(1).alias("length"), node_score.alias("total"))
    )

    rooted_nodes = reduce(DataFrame.union, _filter_reached_root(levels))
    leaves = rooted_nodes.join(
        levels[0].select(F.col("up").alias("node")).distinct(), "node", "left_anti"
    )
    mean_score = F.col("total") / F.col("length")
    rank = F.row_number().over(
        Window.partitionBy("node.conv_id").orderBy(
            mean_score.desc(), F.desc("length"), "node.id"
        )
    )
    paths = leaves.select(
        "node",
        rank.alias("branch"),
        mean_score.alias("score"),
        (F.col("length") - 1).alias("depth"),
    )
    paths = paths.filter(F.col("branch") <= branches)

    for power, level in reversed(list(enumerate(levels[:-1]))):
        current = F.struct("node", "depth")
        ancestor = F.struct(
            F.col("up").alias("node"), (F.col("depth") - 2**power).alias("depth")
        )
        path_nodes = F.when(F.col("up").isNull(), F.array(current)).otherwise(
            F.array(current, ancestor)
        )
        jump_pointers = level.filter(F.col("up").isNotNull()).select("node", "up")
        paths = paths.join(jump_pointers, "node", "left").select(
            "branch", "score", F.inline(path_nodes)
        )
    best_paths = stage_as_table(
        paths.select(
            "node.conv_id",
            "branch",
            "score",
            "depth",
            F.col("node.id").alias("message_id"),
        )
    )
    for staged_df in (nodes, *levels):
        discard(staged_df)
    return best_paths


def _format_chats(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Format each path as a chat, using the ``(node, role, text)`` rows of its messages."""
    path_messages = texts.join(
        paths.select(_message_key().alias("node"), "branch", "score", "depth"), "node"
    )
    turns = path_messages.select(
        "node.conv_id", "branch", "score", "depth", "role", "text"
    )
    return format_chats(turns, ["conv_id", "branch"], carried=["score"])


def conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format each path from `select_best_paths` as a chat: ``conv_id``, ``branch``, ``score``, ``text``, ``loss_spans``.

    ``messages`` must also have ``role`` and ``text``. Rows with the same id are deduplicated, keeping the first
    by parent, score, role and text. Other columns are ignored, and empty input gives empty output.
    """
    dedup_window = Window.partitionBy("node").orderBy(
        "parent_id", "score", "role", "text"
    )
    keyed_messages = messages.select(
        _message_key().alias("node"), "parent_id", "score", "role", "text"
    )
    texts = keyed_messages.withColumn("copy", F.row_number().over(dedup_window)).filter(
        F.col("copy") == 1
    )
    return _format_chats(
        select_best_paths(messages, branches), texts.select("node", "role", "text")
    )


def conversations_from_turns(turns: DataFrame) -> DataFrame:
    """Build `conversations` from ``(conv_id, turn, role, text)`` rows, where each turn replies to the previous one.

    Every row is kept. Rows with a null turn sort last, ties are broken by role and text, and all rows with
    a null ``conv_id`` form one conversation.
    """
    message_id = F.coalesce(F.col("turn").cast("long"), F.lit(NULL_TURN_SENTINEL))
    messages = turns.select("conv_id", message_id.alias("message_id"), "role", "text")
    previous_id = F.lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    replies = messages.select(
        "conv_id",
        "message_id",
        previous_id.alias("parent_id"),
        F.lit(0.0).alias("score"),
    )
    paths = select_best_paths(
        replies.filter(~F.col("parent_id").eqNullSafe(F.col("message_id")))
    )
    return _format_chats(
        paths, messages.select(_message_key().alias("node"), "role", "text")
    )
