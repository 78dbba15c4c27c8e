"""The one-document snapshot tree: ``<year>/<month>/<prefix><time>.json``.

A document table has ``path`` (relative to the year folder's parent),
``size_bytes``, the envelope fields and ``jams``.  Only files exactly one
folder below the year folder, named ``*.json`` and at least 50 bytes long
are read; each is trimmed of envelope and noisy jam fields and stamped with
the time label cut from its name.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jamtrail.functions.text import base_name, folder_of, time_label
from jamtrail.schemas import ENVELOPE_FIELDS, JAM_NOISE_FIELDS, MIN_FILE_BYTES


def depth_ok(path: Column, year: str) -> Column:
    """True for '<year>/<folder>/<name>' with no further '/'."""
    return path.rlike("^" + re.escape(year) + r"/[^/]+/[^/]+$")


def ignore_reason(path: Column, size: Column, year: str, min_bytes: int = MIN_FILE_BYTES) -> Column:
    """Why the observation job skips a file (null when it reads it)."""
    return (F.when(~depth_ok(path, year), F.lit("wrong_depth"))
            .when(~path.endswith(".json"), F.lit("wrong_suffix"))
            .when(size < min_bytes, F.lit("too_small")))


def kept_documents(docs: DataFrame, year: str, min_bytes: int = MIN_FILE_BYTES) -> DataFrame:
    return docs.where(ignore_reason(F.col("path"), F.col("size_bytes"), year, min_bytes).isNull())


def ignored_documents(docs: DataFrame, year: str, min_bytes: int = MIN_FILE_BYTES) -> DataFrame:
    reason = ignore_reason(F.col("path"), F.col("size_bytes"), year, min_bytes)
    return docs.select("path", "size_bytes", reason.alias("reason")).where(F.col("reason").isNotNull())


def jam_struct_fields(docs: DataFrame) -> list[T.StructField]:
    jams = docs.schema["jams"].dataType
    return list(jams.elementType.fields)


def trimmed_jam_fields(docs: DataFrame, noise=JAM_NOISE_FIELDS) -> list[T.StructField]:
    return [f for f in jam_struct_fields(docs) if f.name not in noise]


def jam_field_arrays(fields) -> Column:
    """The jams array rebuilt from the named fields only.

    Reading ``jams.<field>`` arrays (rather than the whole jam struct) lets
    the Parquet scan read just those nested fields; zipping them restores
    one struct per jam, in order.
    """
    return F.arrays_zip(*[F.col(f"jams.{n}").alias(n) for n in fields])


def explode_jam_fields(docs: DataFrame, fields, keep=("path",)) -> DataFrame:
    """One row per jams element with its 0-based ``jam_pos`` and the named
    jam fields as columns; null or empty jams give no row."""
    exploded = docs.select(*keep, F.posexplode(jam_field_arrays(fields)).alias("jam_pos", "jam"))
    return exploded.select(*keep, F.col("jam_pos").cast("bigint").alias("jam_pos"),
                           *[F.col("jam")[n].alias(n) for n in fields])


def trim_documents(docs: DataFrame, envelope=ENVELOPE_FIELDS, noise=JAM_NOISE_FIELDS) -> DataFrame:
    """Drop envelope fields and, inside every jam, the noisy fields; add
    ``fecha``, the time label of the file name.  Other keys survive, in
    order; the noisy fields are never read."""
    kept = [f.name for f in jam_struct_fields(docs) if f.name not in noise]
    trimmed = docs.drop(*[e for e in envelope if e in docs.columns])
    trimmed = trimmed.withColumn("jams", F.when(F.col("jams").isNotNull(), jam_field_arrays(kept)))
    return trimmed.withColumn("fecha", time_label(base_name(F.col("path"))))


def unfiltered_observations(docs: DataFrame) -> DataFrame:
    """One row per jams element of the given (kept) documents: path, jam_pos,
    the trimmed jam fields unchanged and ``time``, the file's time label."""
    fields = [f.name for f in trimmed_jam_fields(docs)]
    return explode_jam_fields(docs, fields).withColumn("time", time_label(base_name(F.col("path"))))


def misfiled_documents(docs: DataFrame) -> DataFrame:
    """Base names held by two or more kept documents, with their folders."""
    named = docs.select(base_name(F.col("path")).alias("name"), folder_of(F.col("path")).alias("folder"))
    return (named.groupBy("name")
            .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_set("folder")).alias("folders"))
            .where(F.col("copies") >= 2))


def document_jam_counts(docs: DataFrame) -> DataFrame:
    """path and jam_count (null when jams is null)."""
    return docs.select("path", F.size("jams").cast("bigint").alias("jam_count"))
