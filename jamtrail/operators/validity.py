"""File-level validity of a JSON Lines feed archive.

The lifetime job reads only listed ``.json`` files of at least 50 bytes and
rejects a file whole when any non-blank line is not a JSON object.  The
per-file verdict is a small aggregate (one row per file); lines are then
filtered against the (smaller still) set of excluded paths, broadcast only
when its measured size is within a bound.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamtrail.functions.json import is_blank, is_json_object
from jamtrail.functions.text import matches_any_glob
from jamtrail.operators.joins import bounded_rows, filter_by_key_set
from jamtrail.schemas import MIN_FILE_BYTES

JSON_SUFFIX = ".json"


def json_suffix(path: Column) -> Column:
    """Case-sensitive '.json' suffix test."""
    return path.endswith(JSON_SUFFIX)


def select_files(df: DataFrame, patterns: Iterable[str] | None = None, path_col: str = "path") -> DataFrame:
    """Rows whose path ends in '.json' and, when globs are given, matches one of them."""
    cond = json_suffix(F.col(path_col))
    if patterns is not None:
        cond = cond & matches_any_glob(F.col(path_col), list(patterns))
    return df.where(cond)


def line_flags(lines: DataFrame) -> DataFrame:
    """Adds ``blank`` (empty or whitespace-only) and ``bad`` (neither blank
    nor a JSON object) to each line."""
    blank = is_blank(F.col("text"))
    return lines.withColumns({"blank": blank, "bad": ~blank & ~is_json_object(F.col("text"))})


def file_line_counts(lines: DataFrame) -> DataFrame:
    """One row per path present in the lines: lines, blank_lines, bad_lines.

    A hash aggregate with map-side combine, so its shuffle carries one row per
    file and task, even for a file holding a large share of all lines.
    """
    flagged = line_flags(lines.select("path", "text"))
    return flagged.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(F.col("bad")).alias("bad_lines"),
    )


def file_audit(files: DataFrame, lines: DataFrame, min_bytes: int = MIN_FILE_BYTES) -> DataFrame:
    """Per listed file: line counts and its fate in the lifetime job.

    status: 'ignored' (not '.json'), 'too_small', 'malformed' or 'read'.
    """
    counts = file_line_counts(lines)
    listed = files.select("path", "size_bytes")
    joined = listed.join(counts, "path", "left")
    status = (F.when(~json_suffix(F.col("path")), F.lit("ignored"))
              .when(F.col("size_bytes") < min_bytes, F.lit("too_small"))
              .when(F.coalesce(F.col("bad_lines"), F.lit(0)) > 0, F.lit("malformed"))
              .otherwise(F.lit("read")))
    return joined.select(
        "path", "size_bytes",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("blank_lines"), F.lit(0)).cast("bigint").alias("blank_lines"),
        F.coalesce(F.col("bad_lines"), F.lit(0)).cast("bigint").alias("bad_lines"),
        status.alias("status"),
    )


def file_verdicts(files: DataFrame, lines: DataFrame, patterns: Iterable[str] | None = None,
                  min_bytes: int = MIN_FILE_BYTES) -> DataFrame:
    """(path, size, reason) for every selected file the lifetime job skips.

    reason: 'too_small' (listed size under ``min_bytes``, checked first),
    'malformed' (a non-blank line is not a JSON object) or 'unlisted' (lines
    of a path missing from the listing).  Both inputs are reduced to one row
    per file before the join, so only file-level rows are shuffled.
    """
    per_path = (line_flags(select_files(lines, patterns).select("path", "text"))
                .groupBy("path").agg(F.max(F.col("bad")).alias("has_bad")))
    listed = (select_files(files, patterns).groupBy("path")
              .agg(F.min("size_bytes").alias("size")))
    joined = listed.join(per_path, "path", "full_outer")
    reason = (F.when(F.col("size").isNull(), F.lit("unlisted"))
              .when(F.col("size") < min_bytes, F.lit("too_small"))
              .when(F.coalesce(F.col("has_bad"), F.lit(False)), F.lit("malformed")))
    return joined.select("path", "size", reason.alias("reason")).where(F.col("reason").isNotNull())


def rejected_from_verdicts(verdicts: DataFrame) -> DataFrame:
    """The reported part of the verdicts: too small or malformed listed files."""
    return verdicts.where(F.col("reason").isin("too_small", "malformed")).select("path", "size", "reason")


def rejected_files(files: DataFrame, lines: DataFrame, patterns: Iterable[str] | None = None,
                   min_bytes: int = MIN_FILE_BYTES) -> DataFrame:
    """Each '.json' file the lifetime job skips, with its listed size and why.

    'too_small' (size under ``min_bytes``) is checked first; otherwise
    'malformed' when any non-blank line is not a JSON object.
    """
    return rejected_from_verdicts(file_verdicts(files, lines, patterns, min_bytes))


def materialize_verdicts(verdicts: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Compute the verdicts once; a result within ``max_rows`` becomes a
    local table (reusable, broadcastable), a larger one is checkpointed."""
    rows = bounded_rows(verdicts, max_rows)
    if rows is None:
        return verdicts.checkpoint(eager=True)
    return verdicts.sparkSession.createDataFrame(rows, verdicts.schema)


def lines_not_in(lines: DataFrame, verdicts: DataFrame, patterns: Iterable[str] | None = None,
                 max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Non-blank selected lines of files without a verdict."""
    selected = select_files(lines, patterns).where(~is_blank(F.col("text")))
    return filter_by_key_set(selected, verdicts.select("path"), "path", keep=False,
                             max_broadcast_rows=max_broadcast_rows)


def valid_lines(files: DataFrame, lines: DataFrame, patterns: Iterable[str] | None = None,
                min_bytes: int = MIN_FILE_BYTES, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """The non-blank lines of the files the lifetime job reads.

    Lines are never shuffled: the skipped-file set is broadcast when its
    measured size is within ``max_broadcast_rows``, else joined by shuffle.
    """
    verdicts = file_verdicts(files, lines, patterns, min_bytes)
    return lines_not_in(lines, verdicts, patterns, max_broadcast_rows)
