"""Row numbering over a total order without sending a whole group to one task.

``row_number()`` over a window puts each window partition - or, with no partition, the whole
table - into a single task. Rankings here can be as large as the corpus (every document holding
a common word), so they are numbered the way a distributed sort works instead:

1. range-partition the rows on (group, order) and sort within each partition;
2. tag each row with its partition and its position inside it, then fix those rows
   (checkpoint) so every later branch sees the same partitions;
3. count rows per (partition, group) - at most one row per partition and group - and turn the
   counts into offsets with a running sum per group;
4. join the offsets back: number = offset + position within the partition's run of the group.

The order must be total (unique within a group) so that a recomputation can never reorder rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import fix_rows

# Offsets tables up to this many rows are broadcast; larger ones take a shuffle join.
OFFSETS_BROADCAST_ROWS = 200_000


def number_rows(df: DataFrame, order: list[Column], by: list[str] | tuple[str, ...] = (),
                name: str = "rank", start: int = 1, partitions: int | None = None,
                dtype: str = "int") -> DataFrame:
    """``df`` with ``name`` (a ``dtype``; pass long for groups beyond 2^31 rows) numbering rows from ``start`` within each ``by`` group.

    Without ``partitions`` the range shuffle uses the session's partition count and adaptive
    execution may merge neighbouring ranges of a small result; merged ranges stay in order, so
    the numbering is unchanged.
    """
    keys = [F.col(c).asc() for c in by] + list(order)
    ranged = (df.repartitionByRange(*([partitions] if partitions else []), *keys).sortWithinPartitions(*keys)
              .withColumn("_bucket", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = fix_rows(ranged).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_bucket").cast("long"), 33))
    runs = ranged.groupBy("_bucket", *by).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    by_bucket = Window.partitionBy(*by).orderBy("_bucket") if by else Window.orderBy("_bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("_bucket", *[F.col(c).alias("_g_" + c) for c in by], "_first",
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    if not by or offsets.count() <= OFFSETS_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    cond = [ranged["_bucket"] == offsets["_bucket"]] + [
        ranged[c].eqNullSafe(offsets["_g_" + c]) for c in by]
    numbered = ranged.join(offsets, cond).select(
        ranged["*"], (F.col("_off") + F.col("_pos") - F.col("_first") + start).cast(dtype).alias(name))
    return numbered.drop("_bucket", "_mid", "_pos")
