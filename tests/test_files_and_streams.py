"""Reading book folders, incremental stores and streaming jobs with restarts."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import indexing
from tallyspark.plans import incremental
from tallyspark.plans.text import jobs as text_jobs
from tallyspark.sources import books


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_read_corpus_lines_keeps_awkward_names(spark, tmp_path):
    root = str(tmp_path / "books")
    _write(root, "a/_hidden start.txt", "one two\r\nthree\rfour\n")
    _write(root, "b/sp ace+%20x.txt", "x y")
    _write(root, "b/empty.txt", "")
    _write(root, "c/_hidden start.txt", "one")
    lines = books.read_corpus_lines(spark, root)
    got = sorted((r.doc, r.line_no, r.text) for r in lines.collect())
    assert got == [("_hidden start.txt", 0, "one"), ("_hidden start.txt", 0, "one two"),
                   ("_hidden start.txt", 1, "three"), ("_hidden start.txt", 2, "four"),
                   ("sp ace+%20x.txt", 0, "x y")]
    whole = {r.doc for r in books.read_corpus_files(spark, root).collect()}
    assert whole == {"_hidden start.txt", "sp ace+%20x.txt", "empty.txt"}


def test_file_reader_hands_rows_on_in_bounded_chunks(tmp_path):
    root = str(tmp_path / "books")
    texts = {f"f{i}.txt": "".join(f"line {i} {n}\n" for n in range(200)) for i in range(5)} | {"g.txt": "\n\na\r\r\nb\u2028c"}
    for name, text in texts.items():
        _write(root, name, text)
    paths = pd.DataFrame({"path": [os.path.join(root, name) for name in texts]})
    chunks = list(books._read_files(root, by_line=True, chunk_chars=5000)([paths]))
    assert len(chunks) > 10 and max(c["text"].str.len().sum() for c in chunks) <= 5000
    rows = pd.concat(chunks)
    assert len(rows) == 1005 and rows[rows["doc"] == "g.txt"]["text"].tolist() == ["", "", "a", "", "b\u2028c"]
    whole = pd.concat(books._read_files(root, by_line=False, chunk_chars=5000)([paths]))
    assert dict(zip(whole["doc"], whole["text"])) == texts


def test_index_build_by_line_refuses_existing_output(spark, tmp_path):
    root = str(tmp_path / "books")
    _write(root, "a/x.txt", "The cat\nthe HAT")
    _write(root, "a/my doc.txt", "cat")
    out = str(tmp_path / "index")
    lines = text_jobs.index_build_by_line(spark, root, output=out)
    assert sorted(r.line for r in lines.collect()) == ["cat\tx.txt 1 ", "hat\tx.txt 1 ", "the\tx.txt 2 "]
    assert [r[0] for r in spark.read.csv(out + "_left_out").collect()] == ["my doc.txt"]
    assert [r.value for r in spark.read.text(out).collect()] == [
        "cat\tx.txt 1 ", "hat\tx.txt 1 ", "the\tx.txt 2 "]
    with pytest.raises(Exception):
        text_jobs.index_build_by_line(spark, root, output=out)


# Made-up fetch log for the tests: a path re-fetched with new text, a repeated row, and two
# folders sharing a base name.
FETCHES = [
    ("hdfs:///b/one/a.txt", "cat cat", "2020-01-01 00:00:00"),
    ("hdfs:///b/one/a.txt", "cat cat", "2020-01-01 00:00:00"),
    ("hdfs:///b/two/a.txt", "dog", "2020-02-01 00:00:00"),
    ("hdfs:///b/one/b.txt", "eel", "2020-03-01 00:00:00"),
    ("hdfs:///b/one/a.txt", "cat", "2020-04-01 00:00:00"),
]


def _fetches(spark, rows):
    return spark.createDataFrame(rows, "path string, content string, fetched_at string").withColumn(
        "fetched_at", F.to_timestamp("fetched_at"))


def _expected(spark):
    from tallyspark.sources.books import corpus_docs

    tf = indexing.term_frequencies(indexing.tokenize_ascii(corpus_docs(_fetches(spark, FETCHES))))
    return sorted(tf.collect())


def test_incremental_index_upserts_and_reruns(spark, tmp_path):
    store = str(tmp_path / "store")
    for i, rows in enumerate([FETCHES[:2], FETCHES[2:4], FETCHES[4:]]):
        assert incremental.apply_book_batch(spark, store, _fetches(spark, rows), i)
    assert not incremental.apply_book_batch(spark, store, _fetches(spark, FETCHES[4:]), 2)
    got = sorted(incremental.current_book_index(spark, store).collect())
    assert got == _expected(spark)
    assert {(r.term, r.doc): r.freq for r in got}[("cat", "a.txt")] == 1


def _append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)


def test_compaction_keeps_the_same_rows(spark, tmp_path):
    store = str(tmp_path / "books")
    batches = [FETCHES[:2], FETCHES[2:4], FETCHES[4:]]
    incremental.apply_book_batch(spark, store, _fetches(spark, batches[0]), 0)
    incremental.apply_book_batch(spark, store, _fetches(spark, batches[1]), 1)
    assert incremental.compact_book_index(spark, store) == 1
    incremental.apply_book_batch(spark, store, _fetches(spark, batches[2]), 2)
    incremental.apply_book_batch(spark, store, _fetches(spark, batches[0]), 3)
    assert sorted(incremental.current_book_index(spark, store).collect()) == _expected(spark)
    assert incremental.compact_book_index(spark, store) == 3
    assert sorted(incremental.current_book_index(spark, store).collect()) == _expected(spark)

    daily = str(tmp_path / "daily")
    schema = "record string, source_file string, ingested_at timestamp"

    def rec(date, temp):
        return ("0000" + "02907099999" + date + "0600" + "0" * 60 + temp + "1", "f", None)

    incremental.apply_weather_batch(spark, daily, spark.createDataFrame([rec("20200101", "+0010")], schema), 0)
    assert incremental.compact_daily_store(spark, daily) == 0
    incremental.apply_weather_batch(spark, daily, spark.createDataFrame([rec("20200101", "+0050")], schema), 1)
    incremental.apply_weather_batch(spark, daily, spark.createDataFrame([rec("20200102", "-0005")], schema), 2)
    assert incremental.compact_daily_store(spark, daily) == 2
    got = {(r.obs_date, r.temp) for r in incremental.current_daily_max(spark, daily).collect()}
    assert got == {("20200101", 50), ("20200102", -5)}


def test_catalog_ordinal_and_global_moments(spark, data_root):
    from tallyspark.plans.stats import jobs as stats_jobs

    tables = f"{data_root}/sf0.001"
    catalog = {r.ordinal: r.doc for r in text_jobs.document_catalog(spark, tables).collect()}
    assert sorted(catalog) == list(range(len(catalog)))
    assert [r.doc for r in text_jobs.document_catalog(spark, tables, ordinal=1).collect()] == [catalog[1]]
    assert text_jobs.document_catalog(spark, tables, ordinal=len(catalog)).count() == 0
    per_batch = stats_jobs.moments_by_batch(spark, tables).collect()
    overall = stats_jobs.moments_by_batch(spark, tables, by=()).collect()
    assert len(overall) == 1 and overall[0].n == sum(r.n for r in per_batch)


def test_stage_text_rejects_wrong_id_length(spark, tmp_path):
    from tallyspark.plans.weather import jobs as weather_jobs

    folder = tmp_path / "stage"
    folder.mkdir()
    (folder / "part-0").write_text("0290709999920200101\t12\n029070999992020010\t5\n")
    with pytest.raises(Exception, match="malformed"):
        weather_jobs.daily_stage_text_reload(spark, str(folder)).collect()
