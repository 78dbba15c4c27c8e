"""Positions in a global order, computed without a single-task sort.

Spark rows have no position, and a window without a partition runs in one
task.  ``exclusive_prefix_sum`` instead range-partitions the rows by the
order key, numbers rows inside each sorted partition, and adds per-partition
offsets computed from one small total per partition (the classic offset
method).  Row numbers are the special case of weight 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33


def exclusive_prefix_sum(df: DataFrame, order_by: Sequence[str | Column], weight: str | Column,
                         out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``weight`` over all rows strictly before
    each row in the order ``order_by`` (ties broken by the sort).

    The ranged, numbered rows are checkpointed to the shared checkpoint
    folder so both uses below see one materialisation.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w_col = weight if isinstance(weight, Column) else F.col(weight)
    ranged = (df.withColumn("_w", w_col.cast("bigint"))
              .repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), _POSITION_BITS)
    totals = ranged.groupBy(pid.alias("_pid")).agg(F.sum("_w").alias("_tot")).orderBy("_pid").collect()
    offsets, running = [], 0
    for row in totals:
        offsets.append((row["_pid"], running))
        running += row["_tot"] or 0
    offset_df = spark.createDataFrame(offsets, "_pid bigint, _off bigint")
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_pid", pid).withColumn(
        "_local", F.coalesce(F.sum("_w").over(within), F.lit(0)))
    # One row per range partition: a table bounded by the partition count.
    return (local.join(F.broadcast(offset_df), "_pid")
            .withColumn(out_col, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_w", "_mid", "_pid", "_off", "_local"))


def global_row_number(df: DataFrame, order_by: Sequence[str | Column], out_col: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """0-based position of each row in the order ``order_by``."""
    return exclusive_prefix_sum(df, order_by, F.lit(1), out_col, partitions)


def head(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in the given order (a per-task top-n, then a merge)."""
    return df.orderBy(*order_by).limit(n)
