"""Formats conversations as text with turn markers and reads them back.

A turn is ``<|im_start|>role``, a line feed, its text and ``<|im_end|>``. The
parser splits at turn starts and always removes one backslash from strings like
``<\\|``. Each turn is first rendered as it is and parsed. If that does not give
back the same role and text, its control strings get a backslash more, which the
parser undoes. All work is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """Roles also escape line feeds, which end them."""
    return F.replace(F.replace(_escape(role), F.lit("&"), F.lit("&amp;")), F.lit("\n"), F.lit("&lf;"))


def _unescape_role(role: Column) -> Column:
    return _unescape(F.replace(F.replace(role, F.lit("&lf;"), F.lit("\n")), F.lit("&amp;"), F.lit("&")))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """Recover the turns of a formatted conversation: an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        _unescape_role(F.substring_index(part, "\n", 1)).alias("role"),
        _unescape(F.regexp_extract(part, r"(?s)^[^\n]*\n(.*?)<\|im_end\|>", 1)).alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: the start and end (in
    characters, end exclusive) of each assistant text inside ``formatted``.
    Turns are in order of ``turn``; equal numbers are ordered by role and text.
    A null role or text counts as empty. Rows without a ``conv_id`` form one
    conversation. An empty table gives no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    plain = _render(role, text)
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        (parse_turns(plain) == source).alias("plain"))
    body = F.when(F.col("plain"), F.col("text")).otherwise(_escape(F.col("text")))
    head = F.when(F.col("plain"), F.col("role")).otherwise(_escape_role(F.col("role")))
    rows = rows.select("conv_id", "turn", "role", "text", _render(head, body).alias("rendered"),
                       (F.length(head) + len(START) + 1).alias("start"), F.length(body).alias("size"))
    grouped = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text", "rendered", "start", "size"))).alias("turns"))
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda state, turn: F.struct(
            (state["at"] + F.length(turn["rendered"])).alias("at"),
            F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], F.array(F.struct(
                (state["at"] + turn["start"]).alias("start"),
                (state["at"] + turn["start"] + turn["size"]).alias("end"))))).otherwise(state["spans"]).alias("spans")))
    return grouped.select("conv_id", F.array_join("turns.rendered", "").alias("formatted"),
                          spans["spans"].alias("loss_spans"))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped and joined."""
    return F.array_join(F.transform(loss_spans, lambda span: _unescape(
        F.substring(formatted, span["start"] + 1, span["end"] - span["start"]))), "")
