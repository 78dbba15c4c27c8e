"""Joins against key sets whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_rows(df: DataFrame, max_rows: int) -> list | None:
    """The rows of ``df`` if there are at most ``max_rows``, else None.

    Only ``max_rows + 1`` rows ever reach the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return rows


def filter_by_key_set(df: DataFrame, keys: DataFrame, key: str, keep: bool,
                      max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Semi- (``keep=True``) or anti-join ``df`` with a one-column key set.

    A key set of at most ``max_broadcast_rows`` rows is materialised once and
    broadcast, so ``df`` is filtered where it lies without a shuffle; a larger
    one falls back to a shuffled join.
    """
    how = "left_semi" if keep else "left_anti"
    key_df = keys.select(key).distinct()
    rows = bounded_rows(key_df, max_broadcast_rows)
    if rows is None:
        return df.join(key_df, key, how)
    spark = df.sparkSession
    schema = key_df.schema
    small = spark.createDataFrame(rows, schema)
    return df.join(F.broadcast(small), key, how)


def join_bounded(big: DataFrame, small: DataFrame, on: list[str], max_broadcast_rows: int = 1_000_000,
                 how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only after its row
    count is measured to be within ``max_broadcast_rows``; otherwise a
    shuffled join (adaptive execution splits skewed keys)."""
    rows = bounded_rows(small, max_broadcast_rows)
    if rows is None:
        return big.join(small, on, how)
    local = big.sparkSession.createDataFrame(rows, small.schema)
    return big.join(F.broadcast(local), on, how)
