"""Quantiles merged from stored daily summaries, and document numbers that stay."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import sketches
from tallyspark.plans import incremental
from tallyspark.plans.weather import jobs
from tallyspark.sources.weather import parse_weather


def _right(values, found, q):
    return bisect_left(values, found) <= (q + 0.01) * len(values) and bisect_right(values, found) >= (q - 0.01) * len(values)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quantiles_of_all_periods(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    values = defaultdict(list)
    for r in parse_weather(spark.read.parquet(f"{tables}/weather_raw.parquet")).where("temp < 9999").collect():
        for period in (r["obs_date"][:6], r["obs_date"][:4], "all"):
            values[r["station"], period].append(r["temp"])
    got = {(r["station"], r["period"]): r for r in jobs.station_period_quantiles(spark, tables).collect()}
    assert {k: r["n"] for k, r in got.items()} == {k: len(v) for k, v in values.items()}
    for key, readings in values.items():
        readings.sort()
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert got[key][name] in readings and _right(readings, got[key][name], q), (key, name)


def test_many_merged_summaries_stay_within_one_percent(spark):
    df = spark.range(400_000).select((F.col("id") % 3000).alias("day"), (F.xxhash64("id") % 100_000).alias("x"))
    summaries = sketches.quantile_summaries(df, "x", ["day"]).withColumn("g", F.lit(1))
    found = sketches.merged_quantiles(summaries, ["g"], {"a": 0.1, "b": 0.5, "c": 0.9}).first()
    values = sorted(r["x"] for r in df.select("x").collect())
    assert found["n"] == 400_000 and all(_right(values, found[c], q) for c, q in (("a", 0.1), ("b", 0.5), ("c", 0.9)))


def test_numbers_stay_when_documents_arrive(spark, tmp_path):
    store, start = str(tmp_path / "register"), datetime(2024, 1, 1)
    batches = [[("/a/y", 1), ("/a/x", 1), ("/b/x", 0)], [("/c/y", 2)], [("/a/é", 5), ("/a/a b", 4), ("/d/x", 6)]]
    expected = []
    for n, (batch, new) in enumerate(zip(batches, (["x", "y"], [], ["a b", "é"]))):
        df = spark.createDataFrame([(p, start + timedelta(days=d)) for p, d in batch], "path string, fetched_at timestamp")
        assert incremental.register_documents(spark, store, df, n)
        assert not incremental.register_documents(spark, store, df, n)
        expected += new
        found = incremental.registered_documents(spark, store).orderBy("ordinal").collect()
        assert [(r["ordinal"], r["doc"]) for r in found] == list(enumerate(expected))
