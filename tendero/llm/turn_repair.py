"""Repairing conversations whose turns are missing, repeated, empty or out of turn.

A good conversation is an optional system turn followed by pairs of a user and an
assistant turn. Turns are kept, given another role, deleted or inserted, at the least
total cost (``turn_costs`` has the prices).

The costs behind every turn are a chain over the whole conversation. Long ones are
cut into pieces that are worked on in parallel: each piece starts from all cost
vectors that could stand behind it, whose runs fold into one as soon as they differ
only by a constant. Stitching the pieces then takes a few numbers for each, and the
edits are traced forward along the true costs.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.llm.ordering import in_order
from tendero.llm.tables import saved
from tendero.llm.turn_costs import ENDS, FAULTS, INSERT, LETTERS, ROLES, speculate, trace

# A piece of a conversation has at most two to this power turns.
PIECE_BITS = 13

_BLANK = r"[\x20\x09-\x0D]"
_TEXT = r"[^\x20\x09-\x0D]"


class Repair(NamedTuple):
    """``turns`` are the repaired conversations; ``audits`` has one row per conversation."""

    turns: DataFrame
    audits: DataFrame


def repair_conversations(turns: DataFrame, piece_bits: int = PIECE_BITS) -> Repair:
    """Repair all conversations of ``(conv_id, turn, role, text)``.

    The repaired ``turns`` are ``(conv_id, place, part, role, text)``, in order of
    ``place`` and ``part``. ``audits`` has ``(conv_id, gaps, blank, duplicate,
    truncated, illegal, cost, audit)``: missing turn numbers, turns by their first
    fault, neighbours whose roles may not follow each other, and the edits as
    letters (Delete, Insert, Keep, Rerole). Among equally cheap repairs the one
    whose letters come first in the alphabet is taken.

    Turns are read in order of ``turn``, nulls first; turns of one number in an
    order that depends on their content only. A null text is blank, a null role is
    none of the known ones, and turns with a null ``conv_id`` are one conversation.
    Other columns are ignored. An empty table gives two empty ones.
    """
    held = turns.select("conv_id", "turn", "role", "text", F.xxhash64("role", "text").alias("content"))
    # Equal turns are interchangeable; their row number lets many of them be spread over tasks.
    placed = in_order(
        held.withColumn("row", F.monotonically_increasing_id()), "conv_id", "turn", "content", "row"
    ).drop("content", "row")
    pieces = _pieces(placed, piece_bits)
    known = pieces.join(_stitched(pieces.where("pieces > 1")), "first", "left")
    traced = F.pandas_udf(_traced, "edits string, cost long")
    edit = traced("letters", F.coalesce("behind", F.lit(0)), F.coalesce("state", F.lit(0)), F.isnull("following"))
    edited = saved(known.withColumn("edit", edit).select("conv_id", "first", "letters", "following", "edit.*"), "edits")
    return Repair(_repaired(placed, edited), _audits(placed, edited))


def _pieces(placed: DataFrame, piece_bits: int) -> DataFrame:
    """``(conv_id, first, letters, following, pieces)``: turns as letters, in pieces of bounded length."""
    content = F.struct(F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "role", "text"))
    firsts = placed.groupBy("conv_id", content.alias("content")).agg(F.min("place").alias("place"))
    # Places are unique, so that no turn, however often repeated, makes this join uneven.
    seen = placed.join(firsts.select("place", F.lit(True).alias("fresh")), "place", "left")
    fault = (
        F.when(~F.coalesce(F.col("text").rlike(_TEXT), F.lit(False)), "blank")
        .when(F.isnull("fresh"), "duplicate")
        .when(~F.col("text").rlike(rf"[.!?]{_BLANK}*\z"), "truncated")
        .otherwise("none")
    )
    # Position -1 counts as the last one, "any other role".
    role = F.array_position(F.array(*map(F.lit, ROLES[:3])), F.substring("role", 1, 1)) - 1
    role = F.coalesce(F.pmod(role, F.lit(4)), F.lit(3))
    number = role * 4 + F.array_position(F.array(*map(F.lit, FAULTS)), fault)
    letter = F.element_at(F.array(*map(F.lit, LETTERS)), number.cast("int"))
    sorted_turns = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"))))
    pieces = seen.groupBy("conv_id", F.shiftright("place", piece_bits)).agg(
        F.min("place").alias("first"), F.array_join(sorted_turns["letter"], "").alias("letters")
    )
    conversation = Window.partitionBy("conv_id")
    following = F.lead(F.substring("letters", 1, 1)).over(conversation.orderBy("first"))
    return saved(
        pieces.select(
            "conv_id",
            "first",
            "letters",
            following.alias("following"),
            F.count("*").over(conversation).alias("pieces"),
        ),
        "conversation-pieces",
    )


def _stitched(pieces: DataFrame) -> DataFrame:
    """``(first, behind, state)`` of each piece: the costs behind it and the state before it."""

    @F.pandas_udf("array<int>")
    def speculated(letters):
        return letters.map(speculate)

    @F.pandas_udf("array<int>")
    def ends(letters, behind):
        return letters.combine(behind, lambda x, n: [trace(x, n, state)[2] for state in range(4)])

    def backward(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("first", ascending=False)
        behind = [0]
        for before in found["before"]:
            behind.append(before[behind[-1]])
        return pd.DataFrame({"first": found["first"], "behind": behind[:-1]})

    def forward(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("first")
        states = [0]
        for after in found["after"]:
            states.append(after[states[-1]])
        return pd.DataFrame({"first": found["first"], "behind": found["behind"], "state": states[:-1]})

    runs = pieces.select("conv_id", "first", speculated("letters").alias("before"))
    behind = runs.groupBy("conv_id").applyInPandas(backward, "first long, behind int")
    traced = pieces.join(behind, "first").select(
        "conv_id", "first", "behind", ends("letters", "behind").alias("after")
    )
    return traced.groupBy("conv_id").applyInPandas(forward, "first long, behind int, state int")


def _traced(letters: pd.Series, behind: pd.Series, state: pd.Series, last: pd.Series) -> pd.DataFrame:
    """Edits and cost of every piece; the last one of a conversation is completed by inserted turns."""
    found = []
    for piece, vector, start, ends in zip(letters, behind, state, last, strict=True):
        edits, cost, end = trace(piece, vector, start)
        missing = ENDS[end] if ends else ""
        found.append((edits + missing, cost + INSERT * len(missing)))
    return pd.DataFrame(found, columns=["edits", "cost"])


def _repaired(placed: DataFrame, edited: DataFrame) -> DataFrame:
    # An edit of a turn, with the turns inserted behind it and, at the start, before it.
    each = F.regexp_extract_all("edits", F.lit("(?:^[ua]*)?[DKUA][ua]*"), F.lit(0))
    edits = edited.select("first", F.posexplode(each).alias("at", "edit")).where("edit != 'D'")
    row = placed.join(edits.select((F.col("first") + F.col("at")).alias("place"), "edit"), "place")
    inserted = F.lower("edit_") == F.col("edit_")
    role = F.when(F.col("edit_") == "K", F.col("role")).when(F.lower("edit_") == "u", "user").otherwise("assistant")
    return (
        row.select("*", F.posexplode(F.split("edit", "")).alias("part", "edit_"))
        .where("edit_ not in ('D', '')")
        .select("conv_id", "place", "part", role.alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"))
    )


def _audits(placed: DataFrame, edited: DataFrame) -> DataFrame:
    def with_fault(fault: str) -> F.Column:
        letters = LETTERS[FAULTS.index(fault) :: 4]
        return F.sum(F.regexp_count("letters", F.lit(f"[{letters}]"))).alias(fault)

    # Roles instead of letters, with the first turn of the next piece.
    roles = F.translate(
        F.concat("letters", F.coalesce("following", F.lit(""))), LETTERS, "".join(role * 4 for role in ROLES)
    )
    allowed = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    pieces = F.array_sort(F.collect_list(F.struct("first", "edits")))
    audits = edited.groupBy("conv_id").agg(
        *map(with_fault, FAULTS[1:]),
        F.sum(F.length(roles) - 1 - allowed).alias("illegal"),
        F.sum("cost").alias("cost"),
        F.translate(F.array_join(pieces["edits"], ""), "uaUA", "IIRR").alias("audit"),
    )
    spans = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    same = F.col("a.conv_id").eqNullSafe(F.col("s.conv_id"))
    return spans.alias("s").join(audits.alias("a"), same).select("s.*", *[f"a.{c}" for c in audits.columns[1:]])
