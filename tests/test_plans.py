"""Physical plans: filters reach the scan, no Python in the hot path, small sides broadcast."""

import re

from tallyspark.operators import search
from tallyspark.plans.text import jobs as text_jobs
from tallyspark.plans.weather import jobs as weather_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_filter_pushed_to_stored_tf(spark, data_root, tmp_path):
    tf = text_jobs.term_frequencies_ascii(spark, f"{data_root}/sf0.001")
    path = str(tmp_path / "tf")
    tf.repartitionByRange(4, "term").sortWithinPartitions("term").write.parquet(path)
    stored = spark.read.parquet(path)
    plan = _plan(stored.where("term = 'ques'").select("doc", "freq"))
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,ques)]" in plan
    plan = _plan(search.search_scores(stored, "ques klartgor"))
    assert "In(term" in plan and "BroadcastHashJoin" in plan


def test_no_python_in_core_jobs(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for df in (text_jobs.term_frequencies_ascii(spark, tables),
               text_jobs.index_build_by_file(spark, tables),
               weather_jobs.weather_rollup(spark, tables),
               text_jobs.search_log_missing_terms(spark, tables)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_weather_scan_reads_only_the_record(spark, data_root):
    plan = _plan(weather_jobs.daily_max(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<record:string>" in plan
    assert plan.count("Exchange") == 1


def test_tokenizer_comparison_tokenizes_each_text_once(spark, data_root):
    plan = _plan(text_jobs.tokenizer_comparison(spark, f"{data_root}/sf0.001"))
    assert plan.count("Generate ") == 2


def test_no_text_work_after_generators(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for df in (text_jobs.tokenizer_comparison(spark, tables), text_jobs.term_frequencies_ascii(spark, tables),
               text_jobs.index_build_by_file(spark, tables), text_jobs.search_log_ranked_results(spark, tables)):
        lines = _plan(df).splitlines()
        for above, line in zip(lines, lines[1:]):
            if "Generate" in line and "Project" in above:
                assert "split(" not in above and "regexp_extract_all" not in above, above


def test_book_text_is_read_once(spark, tmp_path):
    from tallyspark.sources.books import corpus_docs, latest_pieces

    # Made-up fetches: a repeated row, a later edition, an empty file and a text of several pieces.
    rows = [("x/a", "old", 1), ("x/a", "new text", 2), ("x/a", "new text", 2), ("y/a", "", 1), ("y/b", "one two " * 50, 3)]
    made = spark.createDataFrame(rows, "path string, content string, fetched_at int")
    path = str(tmp_path / "books")
    made.repartition(3).write.parquet(path)
    docs = corpus_docs(spark.read.parquet(path), piece_chars=64)
    scans = [line for line in _plan(docs).splitlines() if "FileScan" in line]
    assert sum("content:string" in line.split("ReadSchema")[1] for line in scans) == 1
    expected = latest_pieces(made, piece_chars=64).selectExpr("substr(path, 3) AS doc", "piece", "text")
    assert sorted(docs.collect()) == sorted(expected.collect())


def test_texts_of_one_row_group_are_shared_out(spark, tmp_path):
    from tallyspark.sources.books import corpus_docs

    # Many splits, but all rows lie in the one row group of the file. The texts are made up of random digits.
    path = str(tmp_path / "books")
    made = spark.range(400).selectExpr("concat('x/', id) path", "repeat(sha2(string(id), 512), 9) content", "id fetched_at")
    made.coalesce(1).write.option("compression", "none").parquet(path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        books = spark.read.parquet(path)
        assert books.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        used = corpus_docs(books).selectExpr("spark_partition_id() AS p").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert used > 1


def test_totals_and_sketches_need_no_count_per_term_and_document(spark, data_root):
    tables = f"{data_root}/sf0.001"

    def counts_pairs(job) -> bool:
        plan = job(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
        return bool(re.search(r"Aggregate \[(term#\d+, doc#|doc#\d+, term#)", plan))

    assert counts_pairs(text_jobs.term_frequencies_ascii)
    for job in (text_jobs.corpus_total, text_jobs.document_lengths, text_jobs.term_document_share,
                text_jobs.approx_distinct_terms, text_jobs.approx_top_terms):
        assert not counts_pairs(job), job.__name__
