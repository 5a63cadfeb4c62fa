import random

import numpy as np
import pytest

from tallyspark.llm.periodic_runs import collapse, find_runs, least_shared, periodic_runs


def _plain_runs(words, min_length=6, min_repeats=4):
    """Try every period at every place; the smallest period of a stretch comes first."""
    found = {}
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(min_length, min_repeats * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize("min_length, min_repeats", [(6, 4), (2, 2), (9, 3)])
def test_runs_against_every_period(min_length, min_repeats):
    draw = random.Random(13)
    for _ in range(400):
        words = [draw.randint(1, draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(60))]
        if words and draw.random() < 0.5:
            a, p = draw.randrange(len(words)), draw.randint(1, 8)
            words[a:] = (words[a:a + p] * 60)[:len(words) - a]
        got = find_runs(np.array(words, np.int64), min_length, min_repeats)
        assert got == _plain_runs(words, min_length, min_repeats), words


def test_least_shared_words():
    assert least_shared(6, 4) == 5
    assert least_shared(2, 2) == 1


def test_overlapping_runs_drop_a_word_once():
    assert collapse(9, [(0, 6, 2), (4, 5, 1)]).tolist() == [True, True, False, False, False, False, False, False, False]


def test_column_with_odd_rows(spark):
    long = ["x y z"] * 100_000
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "ha " * 7), (4, "ha " * 7), (None, "A\va\fa a a a a é"), (5, " ".join(long)),
            (6, "one two three four five six"), (7, "a\u00a0b " * 6)]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, runs string, collapsed string")
    got = [(r["doc_id"], [tuple(x) for x in r["p"]["runs"]], r["p"]["collapsed"])
           for r in df.select("doc_id", periodic_runs(df["text"]).alias("p")).collect()]
    assert got == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 7, 1)], "ha"), (4, [(0, 7, 1)], "ha"),
                   (None, [(1, 6, 1)], "A a é"), (5, [(0, 300_000, 3)], "x y z"), (6, [], rows[7][1]), (7, [(0, 6, 1)], "a\u00a0b")]
    assert df.limit(0).select(periodic_runs(df["text"])).count() == 0
