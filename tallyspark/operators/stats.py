"""Mergeable moments and population variance.

Moments ``(n, sum_x, sum_xx)`` are a commutative monoid: partial moments of any split of the
data, merged in any order, give the moments of the whole. Integers of any size are summed exactly as
decimals, all other numbers by range of exponents (see :mod:`tallyspark.operators.exact_sums`). The
textbook variance ``sum_xx/n - (sum_x/n)^2`` cancels badly when the mean is large;
:func:`population_variance` is the stable method.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ByteType, IntegerType, LongType, ShortType

from tallyspark.operators.exact_sums import add_up, exact_terms

MOMENT_COLUMNS = ["n", "sum_x", "sum_xx"]
_WIDE = "decimal(38,0)"


def _halves(x: Column) -> tuple[Column, Column]:
    """A long as ``high * 2^32 + low`` with ``low`` from 0 to 2^32 - 1, both as decimals."""
    return F.shiftright(x, 32).cast("decimal(10,0)"), x.bitwiseAND(F.lit(0xFFFFFFFF)).cast("decimal(10,0)")


def _square(high: Column, cross: Column, low: Column) -> Column:
    """``high * 2^64 + cross * 2^33 + low`` of whole decimals as a double."""
    terms = []
    for part, power in ((high, 64), (cross, 33), (low, 0)):
        whole, cut = F.coalesce(part, F.lit(0)).cast(_WIDE), F.lit(Decimal(2**40))
        rest = whole % cut  # both pieces are short enough to be doubles
        terms += [((whole - rest) / cut).cast("double") * 2.0 ** (power + 40), rest.cast("double") * 2.0**power]
    return add_up(F.array(*terms))


def _whole(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (ByteType, ShortType, IntegerType, LongType))


def _whole_sums(column: str) -> tuple[list[Column], list[Column]]:
    """Aggregates of a column of integers, and the count, sum and sum of squares that they give."""
    x = F.col(column).cast("long")
    small = x.between(-(1 << 31), 1 << 31)  # squares of these fit a long
    high, low = _halves(F.when(~small, x))
    sums = [F.count(x).alias("_n"), F.sum(x.cast("decimal(19,0)")).alias("_x"), F.sum(F.when(small, x * x).cast("decimal(19,0)")).alias("_s"),
            F.sum(high * high).alias("_hh"), F.sum(high * low).alias("_hl"), F.sum(low * low).alias("_ll")]
    rest = F.coalesce("_s", F.lit(0)).cast(_WIDE) + F.coalesce("_ll", F.lit(0)).cast(_WIDE)
    return sums, [F.col("_n").cast("bigint"), F.col("_x").cast("double"), _square(F.col("_hh"), F.col("_hl"), rest)]


def moments(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """``*by, n, sum_x, sum_xx`` of ``column`` (nulls skipped); with no ``by``, one global row."""
    if _whole(df, column):
        sums, (n, sum_x, sum_xx) = _whole_sums(column)
        return df.groupBy(*by).agg(*sums).select(*by, n.alias("n"), F.coalesce(sum_x, F.lit(0.0)).alias("sum_x"), sum_xx.alias("sum_xx"))
    x = F.col(column).cast("double")
    ones = df.select(*by, F.when(x.isNotNull(), 1).otherwise(0).alias("n"), x.alias("sum_x"), (x * x).alias("sum_xx"))
    return merge_moments(ones, by=by)


def merge_moments(*parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Field-by-field sums of partial moments, per ``by`` group; the same for every split and order of the parts.

    Sums are rounded to doubles once. To merge in stages without rounding in between, hand in :func:`moment_terms` as parts.
    """
    terms = moment_terms(*parts, by=by)
    return terms.select(*by, add_up(F.col("n")).cast("bigint").alias("n"), *[add_up(F.col(c)).alias(c) for c in ("sum_x", "sum_xx")])


def moment_terms(*parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, n, sum_x, sum_xx`` as arrays of doubles whose exact sums are the merged moments."""
    def as_terms(part: DataFrame) -> DataFrame:
        single = [c for c in MOMENT_COLUMNS if not isinstance(part.schema[c].dataType, ArrayType)]
        return part.select(*by, *[F.array(F.col(c).cast("double")).alias(c) if c in single else c for c in MOMENT_COLUMNS])

    combined = reduce(DataFrame.unionByName, map(as_terms, parts))
    return exact_terms(combined, MOMENT_COLUMNS, by)


def report_influence(reports: DataFrame, *others: DataFrame, by: Sequence[str]) -> DataFrame:
    """``reports`` with the ``variance`` of their merged group and ``variance_without`` each of them.

    A report is taken away from the exact sums, so however large its values were, no rounding error of theirs stays.
    """
    totals = moment_terms(reports, *others, by=by).withColumnsRenamed({c: f"_{c}" for c in MOMENT_COLUMNS})

    def variance(without: bool) -> Column:
        sums = [add_up(F.concat(f"_{c}", F.array(-F.col(c).cast("double"))) if without else F.col(f"_{c}")) for c in MOMENT_COLUMNS]
        return moment_variance(*sums)

    return reports.join(totals, list(by)).withColumns({"variance": variance(False), "variance_without": variance(True)}).drop(
        *[f"_{c}" for c in MOMENT_COLUMNS])


def moment_variance(n: Column, sum_x: Column, sum_xx: Column) -> Column:
    """``sum_xx/n - (sum_x/n)^2`` in double arithmetic; null when n is 0."""
    nd = n.cast("double")
    mean = sum_x / nd
    return F.when(n > 0, sum_xx / nd - mean * mean)


def variance_from_moments(m: DataFrame) -> DataFrame:
    """Moments with ``variance`` added, always evaluated (a single partial included)."""
    return m.withColumn("variance", moment_variance(F.col("n"), F.col("sum_x"), F.col("sum_xx")))


def population_variance(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """``*by, n, variance``: numerically stable population variance (divide by n)."""
    x = F.col(column).cast("double")
    return df.groupBy(*by).agg(F.count(x).cast("bigint").alias("n"),
                               F.var_pop(x).alias("variance"))


def variance_comparison(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """``*by, n, moment_variance, builtin_variance``: both methods, for integers from one aggregate."""
    builtin = F.var_pop(F.col(column).cast("double")).alias("builtin_variance")
    if _whole(df, column):
        sums, (n, sum_x, sum_xx) = _whole_sums(column)
        both = df.groupBy(*by).agg(*sums, builtin).select(*by, n.alias("n"), sum_x.alias("sum_x"), sum_xx.alias("sum_xx"), "builtin_variance")
    else:
        keys = {c: f"_{c}" for c in by}
        stable = df.groupBy(*by).agg(builtin).withColumnsRenamed(keys)
        same = [F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items()]
        both = moments(df, column, by).join(stable, same or F.lit(True))
    return both.select(*by, "n", moment_variance(F.col("n"), F.col("sum_x"), F.col("sum_xx")).alias("moment_variance"), "builtin_variance")


def variance_history(df: DataFrame, column: str, day: Column, by: Sequence[str] = ()) -> DataFrame:
    """``*by, day, n_day, n, mean, variance`` of an integer column: each day's count, and all values up to its end.

    Sums are exact for integers of any size: values are split into halves of 32 bits, and squares are taken around the
    whole part of the mean, so large values lose nothing. Only one row per group and day is put in order.
    """
    high, low = _halves(F.col(column).cast("long"))
    sums = {"n": F.lit(1), "h": high, "l": low, "hh": high * high, "hl": high * low, "ll": low * low}
    daily = df.where(F.col(column).isNotNull()).groupBy(*by, day.alias("day")).agg(*[F.sum(x).alias(c) for c, x in sums.items()])
    so_far = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rows = daily.select(*by, "day", F.col("n").alias("n_day"), *[F.sum(c).over(so_far).cast(_WIDE).alias(c) for c in sums])
    rows = rows.withColumn("x", F.expr(f"CAST(h * 4294967296BD + l AS {_WIDE})")).withColumn("q", F.expr("x div n"))
    rows = rows.withColumns(dict(zip(("qh", "ql"), (c.cast(_WIDE) for c in _halves(F.col("q"))))))

    def around(product: str, a: str, b: str) -> Column:
        """Sum of products of two halves, each less that half of ``q``."""
        return F.expr(f"CAST({product} - q{a} * {b} - q{b} * {a} + CAST(n * q{a} AS {_WIDE}) * q{b} AS {_WIDE})")

    rest = (F.col("x") - F.col("q") * F.col("n")).cast("double") / F.col("n").cast("double")
    squares = _square(around("hh", "h", "h"), around("hl", "h", "l"), around("ll", "l", "l"))
    return rows.select(*by, "day", "n_day", F.col("n").cast("bigint").alias("n"), (F.col("q").cast("double") + rest).alias("mean"),
                       (squares / F.col("n").cast("double") - rest * rest).alias("variance"))
