"""The observation cleaning job over a one-document snapshot tree.

Steps, all as DataFrame writes under an output folder:

1. ``trimmed/``     each kept document without envelope and noisy jam
                    fields, stamped with ``fecha`` (JSON, one record each);
2. ``rows/``        all jam rows, which the later steps read;
3. ``snapshots/``   one headed CSV of jams per snapshot (partitioned by path);
4. ``concatenated/`` all jam rows in (path, position) order as one CSV table;
5. ``null_profile/`` the missing fraction of every candidate column;
6. ``clean/``       the final table: sparse columns and incomplete rows
                    dropped, names lower-cased, ``row_index`` kept.

``row_index`` is each row's position among all jam rows ordered by path and
array position, before any row is dropped; it is computed from per-document
offsets (a distributed prefix sum over the document table), never by
sorting all rows in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamtrail.operators import cleaning as cl
from jamtrail.operators import documents as dc
from jamtrail.operators.joins import join_bounded
from jamtrail.operators.ordering import exclusive_prefix_sum
from jamtrail.operators.raw_documents import corrupt_documents, raw_observations
from jamtrail.schemas import MISSING_TOKENS, SPARSE_THRESHOLD
from jamtrail.sources.csv import EXACT_OPTIONS, read_csv, write_csv

KEY_COLUMNS = ("path", "jam_pos")

#: Files on a local disk get no checksum file beside them, which would take as long to make as the file itself.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def candidate_rows(docs: DataFrame, year: str) -> DataFrame:
    """Jam rows of the kept documents with nested values as JSON text and
    missing-value tokens as null: the input of the null profile."""
    rows = dc.unfiltered_observations(dc.kept_documents(docs, year))
    return cl.sentinel_to_null(cl.nested_to_text(rows), MISSING_TOKENS, skip=KEY_COLUMNS)


def candidate_columns(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c not in KEY_COLUMNS]


def with_row_index(rows: DataFrame, docs: DataFrame, year: str) -> DataFrame:
    """Add ``row_index``: document offset (jams of all earlier paths) plus
    the jam's position."""
    counts = dc.kept_documents(docs, year).select(
        "path", F.coalesce(F.size("jams"), F.lit(0)).alias("n"))
    counts = counts.select("path", F.when(F.col("n") < 0, 0).otherwise(F.col("n")).alias("n"))
    offsets = exclusive_prefix_sum(counts, ["path"], "n", "doc_offset").select("path", "doc_offset")
    return (join_bounded(rows, offsets, ["path"])
            .withColumn("row_index", (F.col("doc_offset") + F.col("jam_pos")).cast("bigint"))
            .drop("doc_offset"))


def write_snapshots(rows: DataFrame, output: str) -> None:
    """One headed CSV per snapshot, in a folder named after its path.

    The time goes into making files, not into their rows, so the snapshots are
    dealt over as many tasks as a shuffle may have, however little they hold.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.withColumn("snapshot", F.col("path")).repartition(tasks, "snapshot")
     .write.partitionBy("snapshot").options(**EXACT_OPTIONS, **PLAIN_LOCAL_FILES).csv(output))


@dataclass
class CleanResult:
    table: DataFrame
    profile: DataFrame
    dropped_columns: list[str]


def clean_observations(docs: DataFrame, year: str, threshold: float = SPARSE_THRESHOLD,
                       rows: DataFrame | None = None) -> CleanResult:
    """Profile, drop sparse columns (missing fraction >= threshold), lower-case
    names and drop incomplete rows.  One profiling action; lazy otherwise.
    ``rows`` may give the documents' ``candidate_rows`` if they exist already."""
    rows = candidate_rows(docs, year) if rows is None else rows
    columns = candidate_columns(rows)
    profile = cl.null_profile(rows, columns)
    shares = profile.collect()
    profile = docs.sparkSession.createDataFrame(shares, profile.schema)
    dropped = cl.sparse_columns(shares, threshold)
    kept = [c for c in columns if c not in dropped]
    indexed = with_row_index(rows, docs, year)
    table = cl.lowercase_columns(indexed.select("row_index", *kept))
    table = cl.drop_missing_rows(table)
    return CleanResult(table, profile, dropped)


def run_observation_job(docs: DataFrame, year: str, output: str,
                        threshold: float = SPARSE_THRESHOLD, write_steps: bool = True) -> CleanResult:
    """Run every step and write its output under ``output``."""
    output = output.rstrip("/")
    rows = None
    if write_steps:
        kept = dc.kept_documents(docs, year)
        dc.trim_documents(kept).write.json(f"{output}/trimmed")
        flat = cl.nested_to_text(dc.unfiltered_observations(kept))
        flat.write.parquet(f"{output}/rows")
        flat = docs.sparkSession.read.schema(flat.schema).parquet(f"{output}/rows")
        write_snapshots(flat, f"{output}/snapshots")
        write_csv(flat.orderBy(*KEY_COLUMNS), f"{output}/concatenated")
        rows = cl.sentinel_to_null(flat, MISSING_TOKENS, skip=KEY_COLUMNS)
    result = clean_observations(docs, year, threshold, rows)
    write_csv(result.profile, f"{output}/null_profile")
    write_csv(result.table.orderBy("row_index"), f"{output}/clean")
    return result


def read_clean_table(spark, output: str, result: CleanResult) -> DataFrame:
    return read_csv(spark, f"{output.rstrip('/')}/clean", result.table.schema)


def run_raw_document_job(documents: DataFrame, output: str, corrupt: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Write every jam of raw documents (``path``, ``line_no``, ``text``) with all its keys, in one pass.

    Returns the jams and the corrupt documents, both read back from ``output``.
    With ``fail``, a corrupt document is named and nothing is written.
    """
    found = raw_observations(documents, corrupt)
    found.write.parquet(output)
    stored = documents.sparkSession.read.schema(found.schema).parquet(output)
    return stored.where("jam_pos is not null"), corrupt_documents(stored)
