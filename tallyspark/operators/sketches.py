"""Bounded-error summaries of the corpus: vocabulary size and most frequent terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_terms(tokens: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """``tokenizer, distinct_terms``: HyperLogLog++ estimates, one row per named table of tokens (column ``term``).

    With ``rsd=0.01`` the standard error is 1%; each sketch is a few KB whatever the corpus size.
    """
    parts = [tf.agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms"))
             .select(F.lit(name).alias("tokenizer"), "distinct_terms")
             for name, tf in tokens.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_terms(tf: DataFrame, k: int = 100) -> DataFrame:
    """``term, est_total``: the ``k`` terms with the largest totals.

    Totals are summed per term with partial aggregation, and the top ``k`` is taken per
    partition before the merge, so the driver receives at most ``k`` rows per partition. The
    counts are exact, which is within any error bound; ties at the cut go by term.
    """
    totals = tf.groupBy("term").agg(F.sum("freq").cast("bigint").alias("est_total"))
    return totals.orderBy(F.col("est_total").desc(), F.col("term").asc()).limit(k)


#: Size of stored quantile sketches: ranks are off by about 0.2% of the values, however many sketches are merged.
QUANTILE_SIZE = 1600


def quantile_summaries(df: DataFrame, column: str, by: list[str]) -> DataFrame:
    """``*by, n, summary``: one mergeable quantile sketch of a column of integers per group, to be stored."""
    x = F.col(column).cast("bigint")
    return df.where(x.isNotNull()).groupBy(*by).agg(F.count(x).alias("n"), F.kll_sketch_agg_bigint(x, F.lit(QUANTILE_SIZE)).alias("summary"))


def merged_quantiles(summaries: DataFrame, by: list[str], shares: dict[str, float]) -> DataFrame:
    """``*by, n`` and one column for each of ``shares``: quantiles of all values behind the summaries of a group."""
    merged = summaries.groupBy(*by).agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("summary", F.lit(QUANTILE_SIZE)).alias("summary"))
    return merged.select(*by, "n", *[F.kll_sketch_get_quantile_bigint("summary", F.lit(q)).alias(name) for name, q in shares.items()])
