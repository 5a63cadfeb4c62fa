"""Sums and variances of very large, very small and mixed numbers against exact fractions."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import stats
from tallyspark.operators.exact_sums import add_up, exact_terms
from tallyspark.plans.stats import jobs


def test_doubles_of_all_sizes(spark):
    draw = random.Random(5)
    rows = [(k, draw.uniform(-1, 1) * 2.0 ** draw.randint(-300, 300)) for k in range(6) for _ in range(60)]
    rows += [(0, 1e300), (0, -1e300), (1, None), (6, None), (7, float("inf")), (7, 1.0), (8, 0.0), (9, 1e-310), (None, 2.5)]
    df = spark.createDataFrame(rows, "k long, x double")
    got = {r["k"]: r["s"] for r in exact_terms(df.repartition(5).select("k", F.array("x").alias("x")), ["x"], ["k"]).select("k", add_up(F.col("x")).alias("s")).collect()}
    for k in range(6):
        assert got[k] == pytest.approx(float(sum(Fraction(x) for j, x in rows if j == k and x is not None)), rel=1e-15)
    assert {k: got[k] for k in (6, 7, 8, 9, None)} == {6: 0.0, 7: float("inf"), 8: 0.0, 9: 0.0, None: 2.5}


@pytest.mark.parametrize("kind, value", [("long", 9 * 10**18), ("long", -(2**63)), ("double", 9.9e15), ("double", 9e18), ("long", -1)])
def test_two_large_values(spark, kind, value):
    df = spark.createDataFrame([(value,), (value,), (None,)], f"x {kind}")
    assert tuple(stats.moments(df, "x").first()) == (2, float(2 * value), float(2 * Fraction(value) ** 2))
    assert stats.variance_comparison(df, "x").first()["n"] == 2


def test_large_partial_sums_in_any_split(spark):
    parts = [(1, 9e31, 9e31), (1, 9e31, 9e31), (1, 0.1, 1e-9), (1, -9e31, 3.0), (1, -9e31, 7.0)]
    frames = [spark.createDataFrame([p], "n long, sum_x double, sum_xx double") for p in parts]
    assert tuple(stats.merge_moments(*frames[:2]).first()) == (2, 1.8e32, 1.8e32)
    assert stats.merge_moments(*frames).first() == stats.merge_moments(*reversed(frames)).first()
    assert stats.merge_moments(*frames).first()["sum_x"] == 0.1


def test_history_of_large_values(spark):
    values = [9 * 10**18, 9 * 10**18 - 2, -9 * 10**18, -1, 0]
    df = spark.createDataFrame(list(enumerate(values)), "day long, x long")
    rows = stats.variance_history(df, "x", F.col("day")).orderBy("day").collect()
    for i, r in enumerate(rows, 1):
        mean = Fraction(sum(values[:i]), i)
        assert r["mean"] == pytest.approx(float(mean), rel=1e-15)
        assert r["variance"] == pytest.approx(float(sum((v - mean) ** 2 for v in values[:i]) / i), rel=1e-14)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_influence_of_reports(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    reports = [r for r in spark.read.parquet(f"{tables}/moment_partials.parquet").distinct().collect() if None not in tuple(r)]
    own = {r["batch_id"]: r for r in jobs.moments_by_batch(spark, tables).collect()}
    got = jobs.report_influence(spark, tables).collect()
    expected = []
    for report in reports:
        group = [r for r in reports if r["batch_id"] == report["batch_id"]]
        group += [own[report["batch_id"]]] if report["batch_id"] in own else []
        found = []
        for members in (group, [r for r in group if r is not report]):
            n, x, xx = (sum(Fraction(r[c]) for r in members) for c in ("n", "sum_x", "sum_xx"))
            found += [float(xx / n - (x / n) ** 2), 1e-9 * float(xx / n)] if n else [None, 0]
        expected.append((*report[:4], *found))
    assert len(got) == len(expected)
    for row, (*key, variance, error, without, error_without) in zip(sorted(got, key=lambda r: (*r[:4], r[5] or 0)),
                                                                   sorted(expected, key=lambda r: (*r[:4], r[6] or 0))):
        assert list(row[:4]) == key
        assert row["variance"] is None if variance is None else abs(row["variance"] - variance) <= error
        assert row["variance_without"] is None if without is None else abs(row["variance_without"] - without) <= error_without
