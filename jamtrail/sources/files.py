"""Raw archives on disk (or any Hadoop file system).

``scan_feed`` turns a folder of JSON Lines files into the two tables the
feed jobs use: a listing ``(path, size_bytes, modified_ts)`` and the lines
``(path, line_no, text)``.  Line numbers are exact without reading any file
whole: a file's splits are read in parallel, each split numbers its own
lines, and per-split offsets (a table with one row per split) are added.

``scan_snapshot_tree`` reads a ``<year>/<month>/*.json`` tree of
one-document files into the document table the observation jobs use.

Paths are reported relative to the folder given, percent-decoded.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jamtrail.functions.text import matches_any_glob
from jamtrail.operators.joins import bounded_rows
from jamtrail.functions.json import is_json_object
from jamtrail.schemas import DOCUMENT_SCHEMA, MIN_FILE_BYTES
from jamtrail.session import local_path

# Hadoop options that let local files whose names hold ':' be listed and read.
LOCAL_NAME_OPTIONS = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
                      "fs.file.impl.disable.cache": "true"}


def _relative(uri: Column, root: str) -> Column:
    """A file URI made relative to ``root`` and percent-decoded."""
    decoded = F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))
    tail = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    return F.regexp_extract(decoded, "^.*?/" + re.escape(tail) + "/(.*)$", 1)


def list_files(spark: SparkSession, root: str, patterns: Iterable[str] | None = None) -> DataFrame:
    """(path, size_bytes, modified_ts) of every file under ``root`` whose
    relative path matches one of the globs (all files when None)."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .options(**LOCAL_NAME_OPTIONS).load(root)
               .select(_relative(F.col("path"), root).alias("path"),
                       F.col("length").alias("size_bytes"),
                       F.col("modificationTime").cast("timestamp_ntz").alias("modified_ts")))
    empty_files = _local_empty_files(spark, root)
    if empty_files is not None:
        listing = listing.unionByName(empty_files)
    if patterns is not None:
        listing = listing.where(matches_any_glob(F.col("path"), list(patterns)))
    return listing


def _local_empty_files(spark: SparkSession, root: str) -> DataFrame | None:
    """Zero-byte files under a local root, which Spark's file scans omit.

    Only their names and times are listed (metadata, like Spark's own file
    index); on other file systems they are not reported.
    """
    local = local_path(root)
    if local is None or not os.path.isdir(local):
        return None
    rows = []
    for folder, dirs, names in os.walk(local):
        dirs[:] = [d for d in dirs if not d.startswith((".", "_"))]
        for name in names:
            full = os.path.join(folder, name)
            if not name.startswith((".", "_")) and os.path.getsize(full) == 0:
                rows.append((os.path.relpath(full, local), 0,
                             dt.datetime.fromtimestamp(os.path.getmtime(full))))
    return spark.createDataFrame(rows, "path string, size_bytes bigint, modified_ts timestamp_ntz")


def number_lines(raw: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Add ``line_no`` (from 1) to text rows carrying ``path``, ``_split``
    (the split's start offset) and ``_mid`` (monotonically increasing id
    taken right after the scan)."""
    splits = raw.groupBy("path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))) \
        .select("path", "_split", "_first", "_before")
    small = bounded_rows(offsets, max_broadcast_rows)
    if small is not None:
        offsets = F.broadcast(raw.sparkSession.createDataFrame(small, offsets.schema))
    joined = raw.join(offsets, ["path", "_split"])
    return joined.select("path", (F.col("_before") + F.col("_mid") - F.col("_first") + 1).alias("line_no"),
                         "text")


def scan_feed(spark: SparkSession, root: str, patterns: Iterable[str] | None = None
              ) -> tuple[DataFrame, DataFrame]:
    """Listing and numbered lines of the JSON Lines files under ``root``.

    Files matched by several globs are read once; a glob matching nothing
    adds nothing.  Zero-byte files appear in the listing only.
    """
    listing = list_files(spark, root, patterns)
    names = [r["path"] for r in listing.select("path").collect()]
    if not names:
        empty = spark.createDataFrame([], "path string, line_no bigint, text string")
        return listing, empty
    base = root.rstrip("/")
    raw = (spark.read.options(**LOCAL_NAME_OPTIONS).text([f"{base}/{n}" for n in names])
           .select(_relative(F.col("_metadata.file_path"), root).alias("path"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_mid"),
                   F.col("value").alias("text")))
    return listing, number_lines(raw)


def scan_snapshot_tree(spark: SparkSession, root: str, schema: T.StructType = DOCUMENT_SCHEMA,
                       corrupt: str = "fail") -> DataFrame:
    """Every ``*.json`` document under the year folder ``root`` as one row:
    path (relative to the year folder's parent), size_bytes and the
    document's fields.  Depth and size rules are applied by the jobs.

    Files are listed and loaded with the binary-file source, which accepts
    names holding a time such as ``data_2024-01-01 08:00:00.json``, and each
    document is parsed with ``from_json`` (whole documents are small).

    ``corrupt`` says what a document does that isn't one JSON object: ``fail``
    stops the job and names it, ``skip`` leaves it out.  Files too small to
    hold a snapshot are never corrupt.
    """
    if corrupt not in ("fail", "skip"):
        raise ValueError(f"corrupt must be 'fail' or 'skip', not {corrupt!r}")
    year = root.rstrip("/").rsplit("/", 1)[-1]
    parent = root.rstrip("/")[: -len(year)].rstrip("/") or "/"
    files = (spark.read.format("binaryFile").options(**LOCAL_NAME_OPTIONS)
             .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").load(root))
    text = F.col("content").cast("string")
    good = (F.col("length") < MIN_FILE_BYTES) | is_json_object(text)
    document = F.from_json(text, schema, {"allowNonNumericNumbers": "true"})
    if corrupt == "skip":
        files = files.where(good)
    else:
        document = F.when(good, document).otherwise(F.raise_error(F.concat(F.lit("corrupt document: "), "path")))
    parsed = files.select(_relative(F.col("path"), parent).alias("path"), F.col("length").alias("size_bytes"), document.alias("_doc"))
    return parsed.select("path", "size_bytes", *[F.col("_doc")[f.name].alias(f.name) for f in schema.fields])
