"""Late batches and values count, and unusual texts and numbers keep their exact results."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tallyspark.functions import text as text_fn
from tallyspark.operators import stats

DAY = dt.datetime(2020, 1, 10)


def test_long_text_of_letters_and_emoji(spark):
    text = ("a😀" * 50 + " ") * 10_000
    df = spark.createDataFrame([(text,), ("a😀" * 400_000,)], "text string")
    pieces = df.select("text", text_fn.text_pieces("text", 65536).alias("p"))
    for r in pieces.collect():
        assert "".join(r.p) == r.text.rstrip(" ")
        assert all(piece.startswith(" ") for piece in r.p[1:])
    terms = df.limit(1).select(F.explode(text_fn.text_pieces("text", 65536)).alias("t")).select(F.explode(text_fn.ascii_tokens("t")).alias("w"))
    assert terms.groupBy(text_fn.ascii_term("w").alias("w")).count().collect() == [("a" * 50, 10_000)]


def test_moments_of_small_fractions_and_infinities(spark):
    df = spark.createDataFrame([(0.0001,), (0.0002,), (0.0003,), (None,)], "x double")
    whole = stats.variance_from_moments(stats.moments(df, "x")).first()
    parts = stats.merge_moments(stats.moments(df.where("x < 0.00015"), "x"), stats.moments(df.where("x > 0.00015"), "x"))
    both = stats.variance_comparison(df, "x").first()
    for variance in (whole.variance, stats.variance_from_moments(parts).first().variance, both.moment_variance, both.builtin_variance):
        assert math.isclose(variance, 2e-8 / 3, rel_tol=1e-6)
    assert whole.n == 3
    endless = stats.moments(spark.createDataFrame([(1.0,), (math.inf,)], "x double"), "x").first()
    assert endless.n == 2 and endless.sum_x == math.inf


def test_whole_numbers_of_nineteen_digits(spark):
    from tallyspark.sources.weather import parse_keyed_lines

    line = spark.createDataFrame([(f"k\t{2**63 - 1}",)], "value string")
    assert parse_keyed_lines(line).first().value == 2**63 - 1
