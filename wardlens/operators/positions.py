"""Global row positions in a sort order, without moving all rows to one task.

The rows are range-partitioned and sorted by Spark; each row carries its task's
partition id and its index within the partition. After a checkpoint fixes that
layout, the per-partition row counts (one small row per partition) give each
partition's starting offset, which is broadcast back. A hot sort key is split
across partitions by the finer sort columns, so no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.session import work_path


def with_positions(df: DataFrame, order: list[Column], position_col: str = "position",
                   total_col: str | None = None, by_column: bool = False) -> DataFrame:
    """``df`` plus a 0-based ``position`` in ``order`` (and optionally the row total).

    ``by_column`` keeps the ordered rows as a Parquet table: for wide rows of which later steps read a few columns."""
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    # Fix the partition layout so counts and rows come from the same materialisation.
    if by_column:
        folder = work_path(df.sparkSession, "positions", fresh=True)
        tagged.write.parquet(folder)
        tagged = df.sparkSession.read.schema(tagged.schema).parquet(folder)
    else:
        tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(every).alias("_total"))
    position = F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    cols = [F.col(c) for c in df.columns] + [position.alias(position_col)]
    if total_col:
        cols.append(F.col("_total").alias(total_col))
    return tagged.join(F.broadcast(offsets), "_pid").select(*cols)


def with_running_sum(df: DataFrame, order: list[Column], value: str, out: str) -> DataFrame:
    """``df`` plus ``out``, the sum of ``value`` over all rows strictly before each row in ``order``.

    Same layout trick as :func:`with_positions`: per-partition totals become
    broadcast offsets and each partition finishes its own running sum."""
    tagged = df.orderBy(*order).select("*", F.spark_partition_id().alias("_pid"),
                                       F.monotonically_increasing_id().alias("_mid"))
    tagged = tagged.checkpoint(eager=True)
    sums = tagged.groupBy("_pid").agg(F.sum(value).alias("_s"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *[F.col(c) for c in df.columns],
        (F.col("_off") + F.coalesce(F.sum(value).over(within), F.lit(0))).alias(out))
