"""Jobs without a reference statement, checked against exact answers computed here."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import search
from tallyspark.plans.text import jobs as text_jobs
from tallyspark.plans.weather import jobs as weather_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _latest_texts(spark, tables):
    import hashlib

    rows = spark.read.parquet(f"{tables}/book_files.parquet").collect()
    best = {}
    for r in rows:
        key = (r.fetched_at, hashlib.md5(r.content.encode("utf-8")).hexdigest())
        if r.path not in best or key > best[r.path][0]:
            best[r.path] = (key, r.content)
    return [(p.rsplit("/", 1)[-1], c) for p, (_, c) in best.items()]


def _ascii_terms(text):
    return [re.sub("[^a-z]", "", t.lower()) for t in re.split("[ \t\n\r\f]+", text) if t]


def test_ascii_index_matches_plain_python(spark, tables):
    want = Counter()
    for doc, text in _latest_texts(spark, tables):
        for term in _ascii_terms(text):
            want[(term, doc)] += 1
    got = {(r.term, r.doc): r.freq for r in text_jobs.term_frequencies_ascii(spark, tables).collect()}
    assert got == dict(want)


def test_distinct_terms_within_five_percent(spark, tables):
    est = {r.tokenizer: r.distinct_terms for r in text_jobs.approx_distinct_terms(spark, tables).collect()}
    exact_a = text_jobs.term_frequencies_ascii(spark, tables).select("term").distinct().count()
    exact_l = text_jobs.index_build_by_file(spark, tables).select("term").distinct().count()
    assert abs(est["ascii"] - exact_a) <= 0.05 * exact_a
    assert abs(est["letters"] - exact_l) <= 0.05 * exact_l


def test_top_terms_within_bound(spark, tables):
    tf = text_jobs.term_frequencies_ascii(spark, tables)
    totals = {r.term: r.t for r in tf.groupBy("term").agg(F.sum("freq").alias("t")).collect()}
    n = sum(totals.values())
    top = {r.term: r.est_total for r in text_jobs.approx_top_terms(spark, tables).collect()}
    k = min(100, len(totals))
    kth = sorted(totals.values(), reverse=True)[k - 1]
    assert len(top) == k
    for term, est in top.items():
        assert abs(est - totals[term]) <= 0.001 * n
        assert totals[term] >= kth - 0.001 * n
    for term, t in totals.items():
        if t > kth + 0.001 * n:
            assert term in top


def test_station_quantiles_rank_error(spark, tables):
    got = {r.station: r for r in weather_jobs.approx_station_quantiles(spark, tables).collect()}
    obs = weather_jobs.weather_ingest(spark, tables).where("temp != 9999")
    readings = {}
    for r in obs.select("station", "temp").collect():
        readings.setdefault(r.station, []).append(r.temp)
    assert set(got) == set(readings)
    for station, values in readings.items():
        values.sort()
        n = len(values)
        row = got[station]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_query_log_replay_equals_the_single_jobs(spark, tables, tmp_path):
    out = str(tmp_path / "replay")
    answers = text_jobs.query_log_replay(spark, tables, output=out)
    by_cmd = {}
    for r in answers.collect():
        by_cmd.setdefault(r.command, []).append(r)
    search_rows = {(r.query_id, r.doc, r.score, r.rank) for r in
                   text_jobs.search_log_ranked_results(spark, tables).collect()}
    assert {(r.query_id, r.doc, r.value, r.rank) for r in by_cmd.get("search", [])} == search_rows
    lookups = {(r.query_id, r.doc, r.freq, r.rank) for r in text_jobs.search_log_lookups(spark, tables).collect()}
    assert {(r.query_id, r.doc, r.value, r.rank) for r in by_cmd.get("lookup", [])} == lookups
    totals = {(r.query_id, r.term, r.total) for r in text_jobs.search_log_term_totals(spark, tables).collect()}
    assert {(r.query_id, r.term, r.value) for r in by_cmd.get("total", [])} == totals
    dumps = spark.read.parquet(f"{tables}/search_log.parquet").where("command = 'dump'").select(
        "query_id").distinct().count()
    assert len(by_cmd.get("dump", [])) == dumps
    entries = text_jobs.index_dump(spark, tables).count()
    assert spark.read.text(f"{out}/dump_lines").count() == entries


def test_cross_operator_properties(spark, tables):
    tf = text_jobs.index_build_by_file(spark, tables).cache()
    total = search.corpus_total(tf).first().total
    assert total == sum(r.total for r in search.document_lengths(tf).collect())
    common = tf.groupBy("term").agg(F.sum("freq").alias("t")).orderBy(F.desc("t"), "term").first().term
    one = {(r.doc, r.score, r.rank) for r in search.ranked_search(tf, [common]).collect()}
    assert one == {(r.doc, r.freq, r.rank) for r in search.keyword_lookup(tf, common).collect()}
    tf.unpersist()


def test_results_do_not_depend_on_partitioning(spark, tables):
    base = sorted(text_jobs.term_frequencies_ascii(spark, tables).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted(text_jobs.term_frequencies_ascii(spark, tables).collect()) == base
        ranked = sorted(text_jobs.search_log_ranked_results(spark, tables).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        assert sorted(text_jobs.search_log_ranked_results(spark, tables).collect()) == ranked
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
