"""Archive tables stored as Parquet, one file or folder per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input that has fewer splits than the cluster has cores.

    CPU-heavy parsing then uses every core; an input with enough splits (any
    large archive) is returned unchanged, so no shuffle is added at scale.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input as read.
        return df
    if splits < target:
        return df.repartition(target)
    return df


def feed_tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The feed archive's file listing and line table."""
    return read_table(spark, base, "feed_files"), spread(read_table(spark, base, "feed_lines"))
