"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A turn is rendered as ``<|role|>``, a newline, its text, ``</s>`` and a newline. Roles and texts
are escaped by inserting a backslash after each backslash and after the first character of each
control string, as in ``<\\/s>``. This is lossless and stops text from closing or opening a turn.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.columns import null_to_empty, substrings

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"

# Delimiters of this template and of other common templates, which tokenizers also treat as special.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

# Maximum number of a conversation's positions sorted in a single window partition.
POSITIONS_PER_CHUNK = 4096
SEGMENT_CHARS = 2**19

_END_CHUNK_SENTINEL = 2**63 - 1


def escape_control_strings(text: Column | str) -> Column:
    """Escape all backslashes and control strings in ``text``."""
    first_char_patterns = (
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")


def unescape(text: Column | str) -> Column:
    """Invert :func:`escape_control_strings`."""
    first_chars = re.escape("".join(sorted({marker[0] for marker in CONTROL_STRINGS})))
    # An odd number of backslashes after a control string's first character includes an escape.
    markers_restored = F.regexp_replace(
        text, rf"(?<=[{first_chars}])\\(?=(?:\\\\)*+(?!\\))", ""
    )
    return F.replace(markers_restored, F.lit("\\\\"), F.lit("\\"))


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Render canonical turns into rows of ``conv_id, segment, formatted, loss_spans``.

    Spans are code point offsets into ``formatted`` and cover the escaped text of each
    ``loss_role`` turn. A conversation normally produces one row. To bound row size, one that
    exceeds ``segment_chars`` characters or ``POSITIONS_PER_CHUNK`` positions is split at turn
    boundaries into multiple rows, ordered by ``segment``.

    Turns are ordered by ``position`` (nulls last) and ``step``, with role and text as tiebreakers.
    Null roles and texts become empty strings, duplicate rows are preserved, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input yields empty output.
    """
    chunk_id = F.expr(f"position div {POSITIONS_PER_CHUNK}")
    chunked_df = turns.select(
        "conv_id",
        F.coalesce(chunk_id, F.lit(_END_CHUNK_SENTINEL)).alias("stretch"),
        "position",
        "step",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    preceding_window = (
        Window.partitionBy("conv_id", "stretch")
        .orderBy(F.asc_nulls_last("position"), "step", "role", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    header = F.concat(
        F.lit(ROLE_START), escape_control_strings("role"), F.lit(ROLE_END)
    )
    rendered = F.concat(header, escape_control_strings("text"), F.lit(TURN_END))
    start = F.col("start")
    text_span = F.struct(
        (start + F.length(header)).alias("start"),
        (start + F.length("rendered") - len(TURN_END)).alias("end"),
    )
    segments = (
        chunked_df.withColumn(
            "start",
            F.coalesce(F.sum(F.length(rendered)).over(preceding_window), F.lit(0)),
        )
        .withColumn("rendered", rendered)
        .groupBy("conv_id", "stretch", F.floor(start / segment_chars).alias("part"))
        .agg(
            F.min(start).alias("origin"),
            F.sort_array(F.collect_list(F.struct("start", "rendered"))).alias("turns"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == loss_role, text_span))
            ).alias("spans"),
        )
    )

    def to_segment_offsets(span: Column) -> Column:
        return F.struct(
            *(
                (span[field] - F.col("origin")).alias(field)
                for field in ("start", "end")
            )
        )

    return segments.select(
        "conv_id",
        F.struct("stretch", "part").alias("segment"),
        F.array_join("turns.rendered", "").alias("formatted"),
        F.transform("spans", to_segment_offsets).alias("loss_spans"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role_end = F.locate(ROLE_END, turn, len(ROLE_START) + 1)
        role = F.substr(F.left(turn, role_end - 1), F.lit(len(ROLE_START) + 1))
        text = F.substr(turn, role_end + len(ROLE_END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""
    return F.transform(substrings(formatted, loss_spans), unescape)
