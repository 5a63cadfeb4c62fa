import random

from tallyspark.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, chance string"


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_targets_stop_at_the_cap_and_the_excess_is_reshared():
    got = mixing.source_targets([("b", 100), (None, 1000), ("a", 100)])
    assert [g[0] for g in got] == ["a", "b", None]
    assert [g[2] for g in got] == [200, 200, 1400]
    assert abs(sum(g[2] for g in got) - 1800) < 1e-6


def test_flight_keeps_words_and_documents():
    draw = random.Random(3)
    sizes = [draw.randrange(0, 500) for _ in range(400)]
    out = mixing.fly(sizes, [0.3] * 400, random.Random(1))
    undecided = [c for c in out if 0 < c < 1]
    assert len(undecided) <= 2
    assert abs(sum(out) - 120) < 1e-6
    assert abs(sum(s * c for s, c in zip(sizes, out)) - 0.3 * sum(sizes)) < 1e-3


def test_taken_words_come_near_targets_whatever_the_partitions(spark):
    draw = random.Random(5)
    rows = [(i, "w " * draw.randrange(0, 60), "hot" if i % 3 else f"s{i % 4}") for i in range(5000)]
    mix = mixing.mix_sources(_docs(spark, rows).repartition(7))
    got = {r["id"]: r for r in mix.collect()}
    assert len(got) == 5000
    for name in {r[2] for r in rows}:
        mine = [r for r in got.values() if r["source"] == name]
        taken = sum(r["size"] * r["copies"] for r in mine)
        assert abs(taken - mine[0]["target"]) <= 60
        assert mine[0]["source_size"] == sum(r["size"] for r in mine)
    assert all(0 <= r["copies"] <= 2 for r in got.values())
    again = mixing.mix_sources(_docs(spark, rows[::-1]).repartition(2))
    assert {r["id"]: r["copies"] for r in again.collect()} == {i: r["copies"] for i, r in got.items()}


def test_odd_rows_and_the_mixed_corpus(spark):
    rows = [(1, None, None), (2, "", "a"), (None, "one two", "a"), (3, "x " * 9, "a"), (3, "x " * 9, "a")]
    docs = _docs(spark, rows)
    mix = mixing.mix_sources(docs)
    by = {(r["id"], r["source"]): r for r in mix.collect()}
    assert by[3, "a"]["size"] == 18 and by[1, None]["copies"] == 0
    taken = mixing.take_mix(docs, mix)
    assert taken.columns == docs.columns
    assert sum(r["doc_id"] == 3 for r in taken.collect()) == 2 * by[3, "a"]["copies"]


def test_empty_table(spark):
    mix = mixing.mix_sources(_docs(spark, []))
    assert mix.count() == 0 and "copies" in mix.columns
