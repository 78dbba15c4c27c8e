"""Missing-value cleaning of flat observation tables.

The profile of every candidate column is one aggregate pass producing one
row; the column choice it drives is the only value that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jamtrail.functions.text import missing_to_null
from jamtrail.schemas import MISSING_TOKENS, SPARSE_THRESHOLD


def nested_to_text(df: DataFrame) -> DataFrame:
    """Nested columns (arrays, structs, maps) as JSON text, nulls kept as
    ``null`` inside the text so that CSV sinks accept them."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name), {"ignoreNullFields": "false"}).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def sentinel_to_null(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS,
                     skip: Sequence[str] = ()) -> DataFrame:
    """Null every text cell equal (whole, case-sensitive) to a token."""
    tokens = list(tokens)
    return df.select(*[missing_to_null(F.col(f.name), tokens).alias(f.name)
                       if isinstance(f.dataType, T.StringType) and f.name not in skip
                       else F.col(f.name) for f in df.schema.fields])


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_counts(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    return [F.count_if(is_missing(df, c)).alias(c) for c in columns]


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: missing cells (null or NaN) / rows; null without rows."""
    columns = list(columns) if columns is not None else df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *missing_counts(df, columns))
    fractions = agg.select(*[F.try_divide(F.col(c).cast("double"), F.col("_rows")).alias(c)
                             for c in columns])
    return fractions.unpivot([], columns, "column", "null_fraction")


def grouped_null_profile(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Per group: rows and the missing fraction of every column."""
    agg = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), *missing_counts(df, columns))
    fractions = agg.select(by, "rows", *[(F.col(c) / F.col("rows")).alias(c) for c in columns])
    return fractions.unpivot([by, "rows"], columns, "column", "null_fraction") \
        .select(by, "column", "rows", "null_fraction")


def sparse_columns(profile_rows, threshold: float = SPARSE_THRESHOLD) -> list[str]:
    """Columns whose missing fraction is at least ``threshold``."""
    return [r["column"] for r in profile_rows
            if r["null_fraction"] is not None and r["null_fraction"] >= threshold]


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names; two names that collide are an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"lower-cased column names collide: {df.columns}")
    return df.toDF(*lowered)


def drop_missing_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all)."""
    columns = list(columns) if columns is not None else df.columns
    return df.na.drop("any", subset=columns)


def hash_sample(df: DataFrame, fraction: float, seed: int, key: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the seed and the row's key, so the sample does not
    depend on partitioning and the same seed gives the same sample.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))
    return df.where(u < F.lit(fraction))
