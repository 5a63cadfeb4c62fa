"""Phrases, sessions, suggestions, keywords, outages and histories on small rows made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tallyspark.operators import search, stats, weather
from tallyspark.plans.text import jobs

LOG = "query_id long, session_id long, asked_at timestamp, command string, query_text string, doc_target string"


def _log(spark, texts, command="search"):
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, 1, start + dt.timedelta(minutes=i), command, t, None) for i, t in enumerate(texts)], LOG)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_keywords_leave_out_terms_of_every_document(spark):
    tf = spark.createDataFrame([("da", "one", 9), ("da", "two", 1), ("ro", "one", 2), ("mi", "one", 2)],
                               "term string, doc string, freq long")
    rows = [(r["doc"], r["term"], r["rank"]) for r in search.document_keywords(tf).collect()]
    assert sorted(rows) == [("one", "mi", 1), ("one", "ro", 2)]


def test_outages_count_leap_days_and_skip_impossible_dates(spark):
    days = ["20240227", "20240301", "20240302", "20240230", "2024 304"]
    daily = spark.createDataFrame([("s", d, 1) for d in days] + [("t", "20240101", 1)], "station string, obs_date string, temp int")
    assert [tuple(r) for r in weather.outages(daily).collect()] == [("s", dt.date(2024, 2, 28), dt.date(2024, 2, 29), 2)]


def test_equal_temperatures_are_no_outliers(spark):
    daily = spark.createDataFrame([("s", f"202401{d:02}", 7) for d in range(1, 20)] + [("t", f"202401{d:02}", 90 * (d == 5)) for d in range(1, 20)],
                                  "station string, obs_date string, temp int")
    assert [(r["station"], r["obs_date"]) for r in weather.outlier_days(daily).collect()] == [("t", "20240105")]


def test_history_is_exact_for_large_values(spark):
    big = 10**9
    rows = [(1, 0, big), (1, 0, big), (1, 2, big + 3), (1, 3, None), (2, 1, -5)]
    df = spark.createDataFrame(rows, "b long, d int, x long")
    got = {(r["b"], r["day"]): (r["n_day"], r["n"], r["mean"], r["variance"])
           for r in stats.variance_history(df, "x", F.col("d"), by=["b"]).collect()}
    assert got == {(1, 0): (2, 2, big, 0.0), (1, 2): (1, 3, big + 1.0, 2.0), (2, 1): (1, 1, -5.0, 0.0)}


def test_whole_files_of_a_folder_tree_are_indexed(spark, tmp_path):
    for name, text in (("a/_one", "Da\nro da"), ("b/c/_one", "da"), ("two +%.txt", "")):
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    tf = jobs.folder_index_build(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {tuple(r) for r in tf.collect()} == {("daro", "_one", 1), ("da", "_one", 2), ("", "two +%.txt", 1)}
