"""Sums of doubles that do not depend on order or on how the rows were split.

Doubles are summed per range of exponents: within one, each value is a whole multiple of the range's unit, and its digits
to the base 2^22 are added up as whole numbers. Such sums merge range by range without any rounding. Only the few digit
sums of a group are then turned into doubles, its *terms*, and :func:`add_up` adds those with a running error term. Values far larger
than a decimal can hold are fine, and taking a value away again leaves no trace of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Exponents per range, and bits below the lowest of them: the 53 of a double and one to spare.
RANGE, BELOW = 32, 54
#: Base of the digits. Four of them hold every value of a range; sums of up to 2^41 rows fit a long.
DIGIT_BITS, DIGITS = 22, 4
#: Ranges further down would need units that a double cannot express; what lies below 1e-280 is left out.
LOWEST_RANGE = -29


def exact_terms(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``*by`` and, for each of ``columns``, an array of doubles whose exact sum is the column's exact sum.

    ``columns`` hold doubles in arrays, such as earlier terms; every element counts. Null values are skipped; a group without any gives an empty array. Infinities and NaN stay terms of their own.
    """
    def numbered(i: int, column: str) -> Column:
        return F.transform(column, lambda x: F.struct(F.lit(i).alias("i"), x.alias("x")))

    # Groups without any value keep a row.
    values = F.explode_outer(F.concat(*[numbered(i, c) for i, c in enumerate(columns)]))
    rows = df.select(*by, values.alias("v")).select(*by, "v.i", "v.x")
    size = F.abs("x")
    finite = size < float("inf")
    zone = F.when(finite & (size > 0), F.greatest(F.floor(F.log2(size) / RANGE), F.lit(LOWEST_RANGE))).otherwise(F.when(finite, 0)).cast("int")
    rows = rows.withColumn("zone", zone)
    whole = F.abs("x") * F.pow(F.lit(2.0), BELOW - RANGE * F.col("zone"))

    def digit(k: int) -> Column:
        upper = whole if k == DIGITS - 1 else whole % 2.0 ** (DIGIT_BITS * (k + 1))
        lower = whole % 2.0 ** (DIGIT_BITS * k) if k else F.lit(0.0)
        return (F.signum("x") * F.floor((upper - lower) / 2.0 ** (DIGIT_BITS * k))).cast("long")

    known = F.col("zone").isNotNull()
    sums = rows.groupBy(*by, "i", "zone").agg(*[F.sum(F.when(known, digit(k))).alias(f"d{k}") for k in range(DIGITS)],
                                              F.sum(F.when(~known, F.col("x"))).alias("odd"))
    unit = RANGE * F.col("zone") - BELOW
    terms = F.array(F.col("odd"), *[F.col(f"d{k}") * F.pow(F.lit(2.0), unit + DIGIT_BITS * k) for k in range(DIGITS)])
    some = F.filter(terms, lambda t: t.isNotNull() & (t != 0))
    return sums.withColumn("terms", some).groupBy(*by).agg(
        *[F.flatten(F.collect_list(F.when(F.col("i") == i, F.col("terms")))).alias(c) for i, c in enumerate(columns)])


def add_up(terms: Column) -> Column:
    """The sum of an array of doubles, largest first, with the rounding errors carried along; 0 for no terms."""
    def add(total: Column, x: Column) -> Column:
        high = total["high"] + x
        part = high - total["high"]
        error = (total["high"] - (high - part)) + (x - part)
        return F.struct(high.alias("high"), (total["low"] + error).alias("low"))

    largest_first = F.array_sort(terms, lambda a, b: F.signum(F.abs(b) - F.abs(a)).cast("int"))
    start = F.struct(F.lit(0.0).alias("high"), F.lit(0.0).alias("low"))
    # An infinite or undefined sum has no rounding error to correct.
    return F.aggregate(largest_first, start, add, lambda t: t["high"] + F.when(F.abs(t["high"]) < float("inf"), t["low"]).otherwise(0.0))
