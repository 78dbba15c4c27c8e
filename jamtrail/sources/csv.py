"""Headed CSV sinks and sources that round-trip values exactly.

Spark's CSV defaults trim whitespace, escape with a backslash and cut
timestamps to milliseconds; the options here keep leading and trailing
spaces, quotes, commas, newlines, NaN and microseconds.  Null is written as
an empty unquoted field and the empty string as ``""``, so the two stay
distinct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None,
              mode: str = "errorifexists") -> None:
    """Write a headed CSV folder in the given column order (an existing
    folder is an error unless ``mode`` says otherwise)."""
    out = df.select(*columns) if columns is not None else df
    out.write.mode(mode).options(**EXACT_OPTIONS).csv(path)


# Quoted empty fields are read through this marker, since the parser would
# otherwise confuse them with the (unquoted, empty) null value.
_EMPTY_MARKER = "\u0001\u0002empty\u0002\u0001"


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Read headed CSV folders; with a schema the values come back exactly
    (empty text stays distinct from null), without one types are inferred.
    Further ``options`` are those of Spark's CSV reader."""
    reader = (spark.read.options(**EXACT_OPTIONS, **options).option("multiLine", "true").option("mode", "FAILFAST")
              .option("emptyValue", _EMPTY_MARKER))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(*[F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def csv_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """Header line -> files, found in one distributed pass: each file's first
    line is the first row of the split that starts at offset 0."""
    lines = (spark.read.text(list(paths))
             .where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("_metadata.file_path").alias("file"), "value",
                     F.monotonically_increasing_id().alias("_pos")))
    firsts = lines.groupBy("file").agg(F.min_by("value", "_pos").alias("header"))
    groups: dict[str, list[str]] = {}
    for row in firsts.groupBy("header").agg(F.collect_list("file").alias("files")).collect():
        groups[row["header"]] = sorted(row["files"])
    return groups


def read_csv_by_header(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files whose headers differ, aligning columns by name.

    Files are grouped by header line so each group is one read; the groups
    are then unioned by name, missing columns becoming null.
    """
    result = None
    for _, files in sorted(csv_headers(spark, paths).items()):
        part = read_csv(spark, files)
        result = part if result is None else result.unionByName(part, allowMissingColumns=True)
    if result is None:
        raise ValueError("no CSV input")
    return result
