"""Distributed row numbering equals a plain sort, whatever the partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.operators.ordering import number_rows

rows = st.lists(st.tuples(st.integers(0, 3), st.text("ab_Z", min_size=0, max_size=3),
                          st.integers(-2, 2)), max_size=40, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 5))
def test_number_rows_matches_sort(spark, data, parts):
    df = spark.createDataFrame(data, "g int, k string, s int")
    got = number_rows(df, [F.col("s").desc(), F.col("k").asc()], by=["g"], partitions=parts)
    have = {(r.g, r.k): r.rank for r in got.collect()}
    want = {}
    for g in {r[0] for r in data}:
        ordered = sorted((r for r in data if r[0] == g), key=lambda r: (-r[2], r[1].encode()))
        want.update({(r[0], r[1]): i + 1 for i, r in enumerate(ordered)})
    assert have == want


def test_global_numbering_from_zero(spark):
    df = spark.range(0, 1000).select(F.format_string("%04d", (F.col("id") * 7919) % 1000).alias("doc"))
    got = number_rows(df, [F.col("doc").asc()], name="ordinal", start=0, partitions=7)
    assert sorted((r.ordinal, r.doc) for r in got.collect()) == [(i, f"{i:04d}") for i in range(1000)]
