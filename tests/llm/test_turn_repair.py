"""All conversations here are made up, most of them from random short turns."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallyspark.llm.turn_repair import repair_turns

SOUND, BEGUN = re.compile(r"(s?(ua)+)?"), re.compile(r"s?(ua)*u?")


def _faults(rows):
    found, seen = [], set()
    for _, role, text in rows:
        words = (text or "").strip(" \t\n\v\f\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen |= {(role, text)} if words else set()
    return found


def _cheapest(rows, faults):
    """Cost, letters and turns of the best repair, by trying all lists of edits."""
    best = (3 * len(rows), "D" * len(rows), [])

    def go(i, cost, letters, turns, inserted):
        nonlocal best
        initials = "".join((role or "?")[:1] for role, _ in turns)
        if cost > best[0] or not BEGUN.fullmatch(initials):
            return
        if i == len(rows):
            if SOUND.fullmatch(initials) and (cost, letters) < best[:2]:
                best = (cost, letters, turns)
        else:
            go(i + 1, cost + 3, letters + "D", turns, 0)
            if faults[i] in ("", "truncated"):
                extra = len(faults[i]) > 0
                _, own, text = rows[i]
                go(i + 1, cost + extra, letters + "K", [*turns, (own, text)], 0)
                for role in ("user", "assistant"):
                    go(i + 1, cost + 2 + extra, letters + "R", [*turns, (role, text)], 0)
        if inserted < 3:
            for role in ("user", "assistant"):
                go(i, cost + 2, letters + "I", [*turns, (role, "")], inserted + 1)

    go(0, 0, "", [], 0)
    return best


def _frame(spark, talks):
    rows = [(c, *r, "x") for c, talk in talks.items() for r in talk]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string")


def _results(df, **options):
    reports, turns = repair_turns(df, **options)
    texts = {}
    for r in turns.orderBy("place", "part").collect():
        texts.setdefault(r["conv"], []).append((r["role"], r["text"]))
    return {r["conv"]: (*r[1:], texts.get(r["conv"], [])) for r in reports.collect()}


@pytest.mark.parametrize("chunk_rows", [2, 100])
def test_against_all_repairs(spark, chunk_rows):
    draw, talks = random.Random(12), {None: [(1, None, None), (None, "user", "Hello."), (2, "", "Hi."), (3, "assistant", "Yes.")]}
    for c in range(60):
        rows = {(draw.randrange(9), draw.choice(["system", "user", "user", "assistant", "assistant", "tool"]),
                 draw.choice(["One.", "Two!", "three", "four?\n", " ", "", "five 5"])) for _ in range(draw.randint(1, 5))}
        talks[c] = sorted(rows) + sorted(rows)[-1:] * (c % 2)
    got = _results(_frame(spark, talks), chunk_rows=chunk_rows)
    for c, talk in talks.items():
        talk = sorted(talk, key=lambda r: (r[0] is not None, r[0] or 0))
        faults, numbers = _faults(talk), [t for t, *_ in talk if t is not None]
        initials = [(role or "?")[:1] for _, role, _ in talk]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, letters, turns = _cheapest(talk, faults)
        assert got[c] == (max(numbers) - min(numbers) + 1 - len(set(numbers)), *map(faults.count, ("blank", "duplicate", "truncated")),
                          illegal, cost, letters, turns), talk


def test_long_conversation_in_chunks(spark):
    n = 3000
    role = F.element_at(F.array(*map(F.lit, ("user", "assistant", "assistant", "user", "system"))), (F.xxhash64("id") % 3 + 3).cast("int"))
    long = spark.range(n).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), role.alias("role"),
                                 F.concat(F.lit("No "), F.col("id"), F.lit(".")).alias("text"))
    whole = _results(long, chunk_rows=n)
    assert _results(long, chunk_rows=40) == whole
    assert len(whole[1][-2].replace("I", "")) == n


def test_no_rows(spark):
    reports, turns = repair_turns(_frame(spark, {1: [(0, "user", "A.")]}).limit(0))
    assert reports.count() == turns.count() == 0
