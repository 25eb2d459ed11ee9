"""A chat template that delimits turns and escapes control tokens so that text cannot inject a turn.

``<s>[SYS]...[/SYS][INST]...[/INST][REPLY]...</s>`` encodes a system, a user and an assistant turn. Any other
role is encoded as ``[ROLE]name[/ROLE]...[/TURN]``. In texts and role names, each backslash is doubled and
each control token gets a backslash after its first character. `parse_chat_column` reverses this escaping.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_CLOSE = "[/TURN]"
CONTROL_TOKENS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    ROLE_OPEN,
    ROLE_CLOSE,
    TURN_CLOSE,
)
TRAINED_ROLE = "assistant"
PARSED_CHAT_TYPE = (
    "struct<turns: array<struct<role: string, text: string>>, loss_text: string>"
)


def escape_control_tokens(text: Column) -> Column:
    """Escape backslashes and control tokens in ``text``. Null becomes an empty string."""
    token_start_pattern = "|".join(
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in CONTROL_TOKENS
    )
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), rf"\\|{token_start_pattern}", r"$0\\"
    )


def unescape_control_tokens(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_chats(
    turns: DataFrame,
    keys: Sequence[str],
    order_col: str = "depth",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Group turns by ``keys``, returning the ``carried`` columns, the formatted ``text`` and its ``loss_spans``.

    The spans cover the assistant's texts as zero-based, end-exclusive code point ranges. A null role or text
    is treated as empty. Ties in ``order_col`` are broken by role, then text. Each chat becomes one row, so it
    must fit in a task's memory. Pass columns that are constant within a chat, such as a score, in ``carried``:
    using a floating-point column as a key would cause a second shuffle of the texts.
    """
    role = F.col("role")
    prefix = F.concat(F.lit(ROLE_OPEN), escape_control_tokens(role), F.lit(ROLE_CLOSE))
    suffix = F.lit(TURN_CLOSE)
    for name, (open_marker, close_marker) in ROLE_MARKERS.items():
        prefix = F.when(role == name, open_marker).otherwise(prefix)
        suffix = F.when(role == name, close_marker).otherwise(suffix)
    chat_window = Window.partitionBy(*keys)
    turn_number = F.row_number().over(chat_window.orderBy(order_col, role, "text"))
    turn_parts = turns.select(
        *keys, *carried, turn_number.alias("place"), role, "text"
    ).withColumns(
        {
            "opener": prefix,
            "body": escape_control_tokens(F.col("text")),
            "closer": suffix,
        }
    )
    formatted_turn = F.concat("opener", "body", "closer")
    cumulative_length = F.sum(F.length(formatted_turn)).over(
        chat_window.orderBy("place")
    )
    turn_parts = turn_parts.withColumn(
        "end", len(BOS_TOKEN) + cumulative_length - F.length("closer")
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    ordered_turns = F.sort_array(
        F.collect_list(F.struct("place", formatted_turn.alias("written")))
    ).getField("written")
    return turn_parts.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in carried),
        F.concat(F.lit(BOS_TOKEN), F.array_join(ordered_turns, "")).alias("text"),
        F.sort_array(F.collect_list(F.when(role == TRAINED_ROLE, span))).alias(
            "loss_spans"
        ),
    )


def parse_chat(chat: str) -> list[dict[str, str]]:
    """Parse a formatted chat into its turns."""
    role_by_marker = {
        open_marker: name for name, (open_marker, _) in ROLE_MARKERS.items()
    }
    parts = re.split(f"({'|'.join(map(re.escape, CONTROL_TOKENS))})", chat)
    turns, custom_role = [], ""
    for marker, content in zip(parts[1::2], parts[2::2]):
        if marker == ROLE_OPEN:
            custom_role = unescape_control_tokens(content)
        elif marker in role_by_marker or marker == ROLE_CLOSE:
            turns.append(
                {
                    "role": role_by_marker.get(marker, custom_role),
                    "text": unescape_control_tokens(content),
                }
            )
    return turns


def parse_chat_column(text: Column, loss_spans: Column) -> Column:
    """Parse each formatted chat into its ``turns`` and ``loss_text``, the concatenated text of its loss spans."""
    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    result_type = pa.struct(
        [("turns", pa.list_(turn_type)), ("loss_text", pa.string())]
    )

    def parse_row(chat: str, spans: list[dict[str, int]]) -> dict:
        loss_text = "".join(chat[span["start"] : span["end"]] for span in spans)
        return {
            "turns": parse_chat(chat),
            "loss_text": unescape_control_tokens(loss_text),
        }

    def parse_batch(chats: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_row, chats.to_pylist(), spans.to_pylist()), result_type
        )

    return F.arrow_udf(parse_batch, PARSED_CHAT_TYPE)(text, loss_spans)
