"""Statistics jobs over ``sample_values`` and ``moment_partials``, per batch.

Draws logged twice share a ``value_id`` and count once; failed draws (null values) are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import stats
from tallyspark.plans import read_table


def _values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sample_values").dropDuplicates(["value_id"])


def moments_by_batch(spark: SparkSession, tables_dir: str,
                     by: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Count, sum and sum of squares of each batch's values, as mergeable partial moments.

    ``by`` names the grouping columns; an empty tuple gives one global row.
    """
    return stats.moments(_values(spark, tables_dir), "value", by=list(by))


def _site_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete reports of remote sites, each once."""
    return read_table(spark, tables_dir, "moment_partials").dropna().dropDuplicates()


def merge_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-reported partial moments merged with locally computed ones, per batch."""
    return stats.merge_moments(_site_partials(spark, tables_dir),
                               moments_by_batch(spark, tables_dir), by=["batch_id"])


def variance_from_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch's merged moments with the textbook population variance."""
    return stats.variance_from_moments(merge_moments(spark, tables_dir))


def population_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numerically stable population variance of each batch's values."""
    return stats.population_variance(_values(spark, tables_dir), "value", by=["batch_id"])


def variance_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch's population variance from moments and by the stable built-in."""
    return stats.variance_comparison(_values(spark, tables_dir), "value", by=["batch_id"])


def variance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each batch's mean and variance settled, one row per UTC day with a value."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("drawn_at") / 86400).cast("int"))
    return stats.variance_history(_values(spark, tables_dir), "value", day, by=["batch_id"])


def report_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site report with the variance of its batch's merged moments, and the variance without the report."""
    found = stats.report_influence(_site_partials(spark, tables_dir), moments_by_batch(spark, tables_dir), by=["batch_id"])
    return found.select("site", "batch_id", "reported_at", "n", "variance", "variance_without")
