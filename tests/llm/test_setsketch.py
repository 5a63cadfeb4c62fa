import random
from itertools import combinations

import numpy as np
import pytest

from tallyspark.llm import setsketch


def _shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _plain_groups(rows):
    sets = [(i, _shingles(t)) for i, t in rows]
    group = list(range(len(rows)))
    for (a, (_, x)), (b, (_, y)) in combinations(enumerate(sets), 2):
        if x and 100 * len(x & y) >= 85 * len(x | y) and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    lowest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((i, len(s), lowest[g] if s else i) for (i, s), g in zip(sets, group)), key=str)


def _texts():
    """A large group around one text whose members are often too far apart, smaller ones, and odd rows."""
    draw, rows = random.Random(11), []
    for group, size in enumerate([90, 12, 3, 1]):
        base = [f"w{draw.randrange(3000)}" for _ in range(150)]
        edits = [(draw.randrange(150), f"e{i}") for i in range(12)]
        for i in range(size):
            words = list(base)
            for at, word in draw.sample(edits, draw.randrange(6)):
                words[at] = word
            rows.append((1000 * group + i, " ".join(words)))
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, "One two"), (5004, "one\vTWO"), (5005, "two one"),
             (7, rows[0][1].upper()), (None, rows[95][1]), (None, "no id here"), (None, "No id here"), (5006, "É a b c d e"), (5007, "é a b c d e")]
    return rows


def test_groups_against_all_pairs(spark):
    rows = _texts()
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, n string, component_id string")
    found = setsketch.near_duplicates(df)
    assert sorted(map(tuple, found.collect()), key=str) == _plain_groups(rows)
    assert setsketch.near_duplicates(df.limit(0)).count() == 0


def test_only_texts_of_candidates_are_read_as_full_sets(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "id long, text string")
    wanted = spark.createDataFrame([(0, 1, b"x")], "node long, low long, digest binary")
    plan = setsketch._read_sets(docs, wanted, wanted.select("low").distinct(), 5)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("LeftSemi")
    assert "ArrowEvalPython" in above and "ArrowEvalPython" not in below


def test_a_shingle_set_is_ascending_without_repeats():
    found = setsketch.shingle_set(b"a b c A B C a b c d", 3)
    assert len(found) == 4 and (found[1:] > found[:-1]).all()
    assert [len(setsketch.shingle_set(t, 3)) for t in (None, b"", b" \n", b"One", b"one two", b"x x x x x")] == [0, 0, 0, 1, 1, 1]


def _set(draw, n):
    return np.unique(draw.integers(0, 1 << 63, n, np.uint64) * np.uint64(2))


def test_registers_merge_like_sets():
    draw = np.random.default_rng(1)
    a, b = _set(draw, 9000), _set(draw, 500)
    merged = setsketch.merge(setsketch.registers(a), setsketch.registers(b))
    assert (merged == setsketch.registers(np.union1d(a, b))).all()


@pytest.mark.parametrize("shared, reached", [(0.3, False), (0.87, True), (0.95, True)])
def test_likelihood_of_a_similarity(shared, reached):
    draw, n = np.random.default_rng(2), 2000
    for _ in range(30):
        both = _set(draw, n)
        k = int(n * (1 - shared) / (1 + shared))
        a, b = (np.concatenate([both[k:], _set(draw, k)]) for _ in "ab")
        sketches = [setsketch.registers(s)[None] for s in (a, b)]
        assert setsketch.may_reach(*sketches, np.array([n]), np.array([n]), 0.85)[0] == reached
