"""Generic table operators used by the jobs, usable on any feed-like table.

Each is a ``DataFrame -> DataFrame`` function (compose with ``df.transform``)
built from built-in expressions, so it stays inside whole-stage code
generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamtrail.functions.text import qcol
from jamtrail.operators.cleaning import null_profile, sparse_columns
from jamtrail.schemas import ENVELOPE_FIELDS, JAM_NOISE_FIELDS, MIN_FILE_BYTES, SPARSE_THRESHOLD


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the columns in the given order; an unknown name is an error."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return df.select(*[qcol(c) for c in columns])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Rename by mapping (old -> new) or, given a sequence, by position."""
    if isinstance(mapping, Mapping):
        return df.withColumnsRenamed(dict(mapping))
    return df.toDF(*mapping)


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column with one column per field."""
    others = [qcol(c) for c in df.columns if c != column]
    return df.select(*others, f"{column}.*")


def drop_envelope_fields(df: DataFrame, fields: Sequence[str] = ENVELOPE_FIELDS) -> DataFrame:
    return df.drop(*[f for f in fields if f in df.columns])


def drop_jam_fields(df: DataFrame, fields: Sequence[str] = JAM_NOISE_FIELDS, column: str = "jams") -> DataFrame:
    """Remove fields from every struct of an array-of-struct column; absent
    names are ignored."""
    present = {f.name for f in df.schema[column].dataType.elementType.fields}
    drop = [f for f in fields if f in present]
    if not drop:
        return df
    return df.withColumn(column, F.transform(column, lambda j: j.dropFields(*drop)))


def skip_small_files(df: DataFrame, min_bytes: int = MIN_FILE_BYTES, size_col: str = "size_bytes") -> DataFrame:
    """Rows of files of at least ``min_bytes`` (exactly that size is kept)."""
    return df.where(F.col(size_col) >= min_bytes)


def drop_sparse_columns(df: DataFrame, threshold: float = SPARSE_THRESHOLD,
                        keep: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Drop columns whose null-or-NaN fraction is at least ``threshold``
    (one aggregate pass); ``keep`` columns are neither profiled nor dropped."""
    profiled = [c for c in df.columns if c not in keep]
    dropped = sparse_columns(null_profile(df, profiled).collect(), threshold)
    return df.drop(*dropped), dropped


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables with differing columns (missing ones null), keeping
    duplicates; columns appear in order of first appearance."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def seen_range(df: DataFrame, key: str = "uuid", time: str = "tiempo") -> DataFrame:
    """Least and greatest non-null time per non-null key."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min(time).alias(f"{time}_min"), F.max(time).alias(f"{time}_max")))


def first_per_key(df: DataFrame, key: str, order_by: Sequence[Column | str]) -> DataFrame:
    """One whole row per key: the least by ``order_by`` (nulls in the order
    columns sort last), ties broken by the remaining columns.  A two-phase
    aggregate of a struct, so hot keys are pre-reduced per task."""
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    keys = [F.struct(o.isNull().alias("n"), o.alias("v")) for o in order]
    payload = [qcol(c) for c in df.columns if c != key]
    first = F.min(F.struct(F.struct(*keys).alias("_k"), F.struct(*payload).alias("_row"))).alias("_first")
    out = df.groupBy(key).agg(first)
    return out.select(key, "_first._row.*").select(*[qcol(c) for c in df.columns])


def attach_seen_range(df: DataFrame, ranges: DataFrame, key: str = "uuid") -> DataFrame:
    """Left equi-join of rows to their key's time range."""
    return df.join(ranges, key, "left")


def holdout_complement(df: DataFrame, sample: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose key is not in ``sample``."""
    return df.join(sample.select(key), key, "left_anti")
