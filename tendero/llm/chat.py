"""Formatting conversations as training text, with the parts that the loss counts.

Turns become ``<|im_start|>role<|im_sep|>text<|im_end|>``. Neighbouring turns of one
role share a block, with ``<|im_sep|>`` between their texts. A text that holds such
control strings itself gets a backslash into each, so that the turns can be read back
exactly. Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, segments)``: one row per conversation of ``(conv_id, turn, role, text)``.

    ``segments`` is an array of ``(text, loss)``. Joined, the texts are the
    formatted conversation; ``loss`` marks the texts of assistant turns, which a
    model is trained to write. Turns are in order of ``turn``, nulls first, then of
    role and text. Null texts and roles count as empty, repeated rows are turns of
    their own, and turns with a null ``conv_id`` are one conversation. Other columns
    are ignored. A conversation is one value and must fit into a row (2 GB).
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Each turn next to the role before it: a turn of another role opens a block.
    before = F.concat(F.array(F.lit(None).cast("string")), F.col("turns.role"))
    segments = F.flatten(F.zip_with("turns", F.slice(before, 1, F.size("turns")), _segments))
    return ordered.select("conv_id", F.concat(segments, F.array(_segment(F.lit(END), False))).alias("segments"))


def _segments(turn: Column, role_before: Column) -> Column:
    opening = F.concat(F.lit(START), escaped(turn["role"]), F.lit(SEPARATOR))
    between = (
        F.when(role_before.isNull(), opening)
        .when(role_before == turn["role"], SEPARATOR)
        .otherwise(F.concat(F.lit(END), opening))
    )
    return F.array(_segment(between, False), _segment(escaped(turn["text"]), turn["role"] == TRAINED_ROLE))


def _segment(text: Column, loss: Column | bool) -> Column:
    return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))


def escaped(text: Column) -> Column:
    """The text with a backslash more in everything that begins like a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def formatted_text(segments: Column) -> Column:
    """The formatted conversation as one string."""
    return F.array_join(segments["text"], "")


def trained_text(segments: Column) -> Column:
    """All text that the loss counts, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Turns of a formatted conversation, as an array of ``(role, text)``."""
    blocks = F.split(text, _literal(END))
    parts = F.transform(
        F.slice(blocks, 1, F.size(blocks) - 1), lambda b: F.split(F.substr(b, F.lit(len(START) + 1)), _literal(SEPARATOR))
    )
    return F.flatten(
        F.transform(
            parts,
            lambda p: F.transform(
                F.slice(p, F.lit(2), F.size(p) - 1),
                lambda t: F.struct(unescaped(p[0]).alias("role"), unescaped(t).alias("text")),
            ),
        )
    )


def _literal(text: str) -> str:
    return rf"\Q{text}\E"
