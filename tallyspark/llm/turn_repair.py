"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn; none at all is sound
too. Each row is kept, given another role or deleted, and empty turns can be inserted. Blank and repeated rows have to go;
a row that breaks off costs more to keep. Of all cheapest repairs the one whose list of edits comes first in ASCII order is taken.

This is a shortest path through four states (what was said last), found as by Viterbi, from the end to the start. A
conversation may be of any length, so it is cut into chunks that are worked on at once: each but the last starts
from speculative costs. Passes then hand every chunk the costs found for the one after it and run it again, only until its
costs differ from the earlier ones by a constant (the same in all states), for from there on every decision is the same.
When no chunk has new costs to take, they are stitched: edits are traced forward along the costs that remain, chunk by
chunk, in the same manner.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.ordering import number_rows
from tallyspark.session import require_checkpoint_dir

REROLE, DELETE, INSERT, BROKEN_OFF = 2, 3, 2, 1
_WHITE = " \t\n\v\f\r"

# What was said last: nothing, a system turn, a user turn, an assistant turn. Entries give the state after a turn whose
# role begins with s, u or a. Only what may follow has an entry.
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The turn that may be inserted in a state, or that a row's role may be changed to.
_NEXT = ("user", "user", "assistant", "user")
#: Costs still to come at the end of a conversation, by state: a user turn lacks its answer, a system turn both.
_END = (0, 2 * INSERT, INSERT, 0)

# One letter stands for a row: by the initial of its role (any other: o), then sound, broken off or to be deleted.
_SIGNS = "suao" "SUAO" "0123"
ROLES, SOUND, TO_DELETE = "suao", _SIGNS[:4], _SIGNS[8:]


def _choices(later: tuple[int, ...], sign: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one row in a state, as letter, cost including what follows, and next state."""
    yield "D", DELETE + later[state], state
    if sign not in TO_DELETE:
        extra = 0 if sign in SOUND else BROKEN_OFF
        kept = _AFTER[state].get(sign.lower())
        if kept is not None:
            yield "K", extra + later[kept], kept
        other = _AFTER[state][_NEXT[state][0]]
        yield "R", REROLE + extra + later[other], other


@cache
def _before(later: tuple[int, ...], sign: str) -> tuple[tuple[int, ...], int]:
    """Costs before a row from those after it, less the lowest of them, and that lowest one.

    Costs of different states never lie far apart, so there are few different tuples and each is worked out once.
    """
    costs = [min(cost for _, cost, _ in _choices(later, sign, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(c, INSERT + costs[_AFTER[q][_NEXT[q][0]]]) for q, c in enumerate(costs)]
    low = min(costs)
    return tuple(c - low for c in costs), low


@cache
def _edit(later: tuple[int, ...], sign: str, state: int) -> tuple[str, int]:
    """The first of the cheapest edits for one row, inserted turns before it included, and the state after it."""
    costs, low = _before(later, sign)
    inserted = _AFTER[state][_NEXT[state][0]]
    options = [*_choices(later, sign, state), ("I", INSERT + costs[inserted] + low, inserted)]
    letter, _, state_after = min(o for o in options if o[1] == costs[state] + low)
    if letter != "I":
        return letter, state_after
    rest, state_after = _edit(later, sign, inserted)
    return "I" + rest, state_after


def costs_before(signs: str, later: tuple[int, ...] = _END) -> tuple[tuple[int, ...], int]:
    """Costs before a chunk of rows, from those after it; the second value is to be added to each."""
    total = 0
    for sign in reversed(signs):
        later, low = _before(later, sign)
        total += low
    return later, total


def refit(signs: str, old: tuple[int, ...], new: tuple[int, ...], before: tuple[int, ...], total: int) -> tuple[tuple[int, ...], int]:
    """:func:`costs_before` for ``new`` costs after the chunk, given its results for ``old`` ones.

    Stops at the row from which on both differ by a constant only.
    """
    for sign in reversed(signs):
        if old == new:
            return before, total
        old, was = _before(old, sign)
        new, low = _before(new, sign)
        total += low - was
    return new, total


def trace(signs: str, later: tuple[int, ...], state: int, last: bool) -> tuple[str, int]:
    """The edits of a chunk as letters (keep, rerole, delete, insert) and the state after it."""
    costs = [later]
    for sign in reversed(signs[1:]):
        costs.append(_before(costs[-1], sign)[0])
    edits = []
    for sign in signs:
        edit, state = _edit(costs.pop(), sign, state)
        edits.append(edit)
    if last:
        edits.append("I" * (_END[state] // INSERT))
    return "".join(edits), state


def turns_after(signs: str, edits: str, state: int) -> list[tuple[int, int, str | None]]:
    """The turns that a chunk's edits leave: place in the chunk, order at that place, and new role if any.

    Inserted turns come before the row at their place and have an order below 0.
    """
    turns, at, waiting = [], 0, []
    for letter in edits:
        role = _NEXT[state] if letter in "IR" else None
        if letter == "I":
            waiting.append(role)
            state = _AFTER[state][role[0]]
            continue
        turns += [(at, i - len(waiting), r) for i, r in enumerate(waiting)]
        waiting = []
        if letter != "D":
            turns.append((at, 0, role))
            state = _AFTER[state][role[0] if role else signs[at].lower()]
        at += 1
    return turns + [(at, i - len(waiting), r) for i, r in enumerate(waiting)]


def _digits(costs: tuple[int, ...]) -> str:
    return "".join(map(str, costs))  # costs less the lowest one stay below 10


@cache
def _costs(digits: str) -> tuple[int, ...]:
    return tuple(map(int, digits))


def _fit_column(signs: Column, old: Column, new: Column, before: Column, total: Column) -> Column:
    @F.pandas_udf("before string, total long")
    def udf(signs: pd.Series, old: pd.Series, new: pd.Series, before: pd.Series, total: pd.Series) -> pd.DataFrame:
        found = []
        for row in zip(signs, old, new, before, total):
            costs = tuple(map(_costs, row[1:4])) if row[3] else None
            fitted, cost = refit(row[0], *costs, int(row[4])) if costs else costs_before(row[0], _costs(row[2]))
            found.append((_digits(fitted), cost))
        return pd.DataFrame(found, columns=["before", "total"])

    return udf(signs, old, new, before, total)


def _trace_column(signs: Column, later: Column, state: Column, last: Column) -> Column:
    @F.pandas_udf("edits string, state_after int")
    def udf(signs: pd.Series, later: pd.Series, state: pd.Series, last: pd.Series) -> pd.DataFrame:
        found = [trace(s, _costs(c), int(q), bool(end)) for s, c, q, end in zip(signs, later, state, last)]
        return pd.DataFrame(found, columns=["edits", "state_after"])

    return udf(signs, later, state, last)


def _turns_column(signs: Column, edits: Column, state: Column) -> Column:
    @F.pandas_udf("array<struct<at: int, part: int, role: string>>")
    def udf(signs: pd.Series, edits: pd.Series, state: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("at", "part", "role"), t)) for t in turns_after(s, e, int(q))]
                          for s, e, q in zip(signs, edits, state)], dtype=object)

    return udf(signs, edits, state)


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on equal or equally null keys; the keys of ``left`` stay."""
    named = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    together = [left[k].eqNullSafe(named[f"_{k}"]) for k in keys]
    return left.join(named, together, how).drop(*[f"_{k}" for k in keys])


def _signed(rows: DataFrame) -> DataFrame:
    """``conv, place, sign`` and faults of each row; its first fault counts."""
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_WHITE))
    slim = rows.select("conv", "place", "role", F.md5("text").alias("text"), F.length(end).alias("size"), F.right(end, F.lit(1)).alias("end"))
    first = slim.where("size > 0").groupBy("conv", "role", "text").agg(F.min("place").alias("place"))
    marked = _join(slim, first.select("conv", "place", F.lit(True).alias("new")), ["conv", "place"])
    blank, again = F.col("size") == 0, F.col("new").isNull()
    fault = F.when(blank, "blank").when(again, "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    initial = F.coalesce(F.nullif(F.instr(F.lit(ROLES[:3]), F.left("role", F.lit(1))), F.lit(0)), F.lit(4))
    initial = F.when(F.length("role") > 0, initial).otherwise(4)
    group = F.when(blank | again, 8).when(fault == "truncated", 4).otherwise(0)
    return marked.select("conv", "place", fault.alias("fault"), F.lit(_SIGNS).substr(group + initial, F.lit(1)).alias("sign"))


def _chunks(signed: DataFrame, chunk_rows: int) -> DataFrame:
    """Rows as letters, ``chunk_rows`` to a chunk, with counts of their faults and of pairs of turns in a wrong order."""
    letters = F.sort_array(F.collect_list(F.struct("place", "sign")))
    chunks = signed.groupBy("conv", F.floor(F.col("place") / chunk_rows).alias("chunk")).agg(
        F.array_join(F.transform(letters, lambda x: x["sign"]), "").alias("signs"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    in_order = Window.partitionBy("conv").orderBy("chunk")
    before = F.coalesce(F.lag(F.right("signs", F.lit(1))).over(in_order), F.lit(""))
    pairs = F.translate(F.concat(before, "signs"), _SIGNS[4:], ROLES * 2)
    sound = sum((F.regexp_count(pairs, F.lit(p)) for p in ("su", "ua", "au")), F.lit(0))
    return chunks.select("*", (F.length(pairs) - 1 - sound).alias("illegal"), F.lead("chunk").over(in_order).isNull().alias("last"))


def _edited(chunks: DataFrame) -> DataFrame:
    """``chunks`` with their costs and edits: passes over all chunks until none has anything new to take from a neighbour."""
    in_order, end = Window.partitionBy("conv").orderBy("chunk"), F.lit(_digits(_END))
    given, nothing = F.coalesce(F.lead("before").over(in_order), end), F.lit(None)
    costs = chunks.withColumn("later", end).withColumn("fit", _fit_column(
        F.col("signs"), end, end, nothing.cast("string"), nothing.cast("long"))).select("*", "fit.*").drop("fit").checkpoint()
    while not (moved := costs.withColumn("given", given)).where("given <> later").isEmpty():
        fit = _fit_column(*map(F.col, ("signs", "later", "given", "before", "total")))
        costs = moved.withColumn("fit", fit).drop("before", "total", "later").select("*", "fit.*").drop("fit").withColumnRenamed(
            "given", "later").checkpoint()
    traced, given = costs.withColumn("state", F.when(F.col("chunk") == 0, 0).otherwise(3)), F.coalesce(F.lag("state_after").over(in_order), F.lit(0))
    while True:
        steps = _trace_column(*map(F.col, ("signs", "later", "state", "last")))
        traced = traced.withColumn("steps", steps).select("*", "steps.*").drop("steps").checkpoint()
        moved = traced.withColumn("given", given)
        if moved.where("given <> state").isEmpty():
            return traced
        traced = moved.drop("state", "edits", "state_after").withColumnRenamed("given", "state")


def repair_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                 chunk_rows: int = 512) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and its turns after the repair.

    Reports have ``conv, gaps, blank, duplicate, truncated, illegal, cost, audit``: missing turn numbers, rows by
    their first fault, neighbours in a wrong order, and the cost and letters of all edits. Repaired turns have ``conv, place,
    part, role, text`` and are in order by ``place, part``; inserted ones have an empty text.

    Rows are taken by turn (nulls first), role and text. Null and white texts are blank. Null, empty and unknown
    roles fit nowhere, unless their initial is that of a known one. Rows with a null id form one conversation.
    """
    require_checkpoint_dir(rows.sparkSession)
    named = rows.select(rows[id_col].alias("conv"), rows[turn_col].alias("turn"), rows[role_col].alias("role"), rows[text_col].alias("text"))
    placed = number_rows(named, [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")], by=["conv"], name="place", start=0, dtype="long")
    edited = _edited(_chunks(_signed(placed), chunk_rows))

    first = F.when(F.col("chunk") == 0, F.left("before", F.lit(1)).cast("long")).otherwise(0)
    edits = F.sort_array(F.collect_list(F.struct("chunk", "edits")))
    reports = edited.groupBy("conv").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
                                         F.sum(F.col("total") + first).alias("cost"),
                                         F.array_join(F.transform(edits, lambda e: e["edits"]), "").alias("audit"))
    numbers = placed.select("conv", "turn").distinct().groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    reports = _join(reports, numbers, ["conv"]).select("conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    turns = edited.select("conv", "chunk", F.explode(_turns_column(*map(F.col, ("signs", "edits", "state")))).alias("t")).select(
        "conv", (F.col("chunk") * chunk_rows + F.col("t.at")).alias("place"), "t.part", F.col("t.role").alias("new_role"))
    texts = _join(turns, placed.select("conv", "place", "role", "text"), ["conv", "place"])
    text = F.when(F.col("part") == 0, F.coalesce("text", F.lit(""))).otherwise("")
    return reports, texts.select("conv", "place", "part", F.coalesce("new_role", "role").alias("role"), text.alias("text"))
