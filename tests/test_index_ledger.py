"""Files fetched again: only changed ones are indexed anew. The books are made up."""

from datetime import datetime

import pytest

from tallyspark.plans import incremental

BATCHES = [
    [("/a/x", "one two", 1), ("/a/y", "three", 1), ("/b/x", "two", 1)],
    [("/a/x", "one two", 2), ("/a/y", "four four", 2)],
    [("/a/x", "five", 3), ("/a/y", "three", 1), ("/c/z", "", 3)],
    [("/a/x", "one two", 4), ("/a/y", "four four", 4), ("/b/x", "two", 4)],
]
#: Paths whose text is tokenized in each batch; files that are older than the known fetch or unchanged are not.
INDEXED = [{"/a/x", "/a/y", "/b/x"}, {"/a/y"}, {"/a/x"}, {"/a/x"}]


def test_reading_the_index_moves_only_counts_that_add_up(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = [("/a/x", "one two", datetime(2024, 1, 1)), ("/b/x", "two", datetime(2024, 1, 1)), ("/a/y", "two two", datetime(2024, 1, 1))]
    incremental.apply_book_batch(spark, store, spark.createDataFrame(rows, "path string, content string, fetched_at timestamp"), 0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        index = incremental.current_book_index(spark, store)
        plan = index._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning(term") == 1 and plan.count("Union") == 1
    assert sorted(map(tuple, index.collect())) == [("one", "x", 1), ("two", "x", 2), ("two", "y", 2)]


def test_reading_the_index_looks_its_snapshot_up_once(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    rows = [("x/a", "one two", datetime(2022, 1, 1)), ("y/a", "two", datetime(2022, 1, 2)), ("y/b", "", datetime(2022, 1, 2))]
    incremental.apply_book_batch(spark, store, spark.createDataFrame(rows, "path string, content string, fetched_at timestamp"), 0)
    asked, plain = [], incremental._shared_snapshot
    monkeypatch.setattr(incremental, "_shared_snapshot", lambda *args: asked.append(plain(*args)) or asked[-1])
    for snapshot in (None, 0):
        found = incremental.current_book_index(spark, store).collect()
        assert sorted(map(tuple, found)) == [("one", "a", 1), ("two", "a", 2)]
        assert asked == [snapshot]
        incremental.compact_book_index(spark, store)
        asked.clear()
