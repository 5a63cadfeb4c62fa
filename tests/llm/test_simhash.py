import random
from itertools import combinations

import xxhash

from tallyspark.llm import simhash
from tallyspark.llm.components import connected_components

SCHEMA = "doc_id long, text string, fp string, component_id string"


def _plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(values, linked):
    group = {v: v for v in values}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for a, b in combinations(values, 2):
        if linked(a, b) and top(a) != top(b):
            low, high = sorted((top(a), top(b)))
            group[high] = low
    return {v: top(v) for v in values}


def test_close_pairs_against_all_pairs(spark):
    draw = random.Random(4)
    values = [draw.getrandbits(64) for _ in range(60)]
    for v in values[:20]:
        for _ in range(8):
            v ^= 1 << draw.randrange(64)
            values.append(v)
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    df = spark.createDataFrame([(v,) for v in signed], "fp long")
    got = {(r["a"], r["b"]) for r in simhash.close_pairs(df).collect()}
    assert got == {(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (101, 100), (7, 300)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in [*range(41), 300]} | {i: 100 for i in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _texts():
    draw = random.Random(6)
    words = [f"W{draw.randrange(500)}" for _ in range(400)]
    rows = [(i, " ".join(words[:i] + ["changed"] + words[i + 1:])) for i in range(5, 45)]
    rows += [(i, " ".join(f"{i}x{j}" for j in range(i - 98))) for i in range(100, 110)]
    return rows + [(200, None), (201, ""), (202, " \t\n"), (203, "A B  c\vD"), (110, rows[0][1].upper())]


def test_groups_against_all_pairs(spark):
    rows = _texts()
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = {r["id"]: r for r in simhash.near_duplicates(df).collect()}
    prints = {i: _plain_fingerprint(t) for i, t in rows}
    assert {i: r["fp"] % (1 << 64) for i, r in got.items()} == prints
    expected = _plain_groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r["component_id"] for i, r in got.items()} == expected
    kept = simhash.keep_one(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_repeated_and_null_ids_leave_one_row_of_each_group(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "q r s t"), (None, "a b c d"), (None, "z y x w"), (None, "z y x w")]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"]) for r in simhash.keep_one(df).collect()]
    assert sorted(kept, key=str) == sorted([(1, "a b c d"), (1, "q r s t"), (None, "z y x w")], key=str)
    assert simhash.keep_one(df.limit(0)).count() == 0
