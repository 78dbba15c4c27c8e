"""The lifetime job: feed archive in, headed CSV of lifetimes out.

``run_lifetime_job`` is the one-shot job.  ``ResumableLifetimeJob`` folds the
archive in file batches with a commit after each: partial lifetimes of a
batch are written first, then a one-file manifest entry naming the batch's
files.  The manifest entry is the commit point, so a stop at any moment
leaves either the previous or the next committed state; a restart skips
committed files and the final table is the exact merge of all partials.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jamtrail.operators import lifetimes as lt
from jamtrail.operators import validity
from jamtrail.operators.ordering import exclusive_prefix_sum
from jamtrail.plans.keyed_table import KeyedTable
from jamtrail.plans.stored_tables import StoredTable
from jamtrail.schemas import DEFAULT_COLUMNS, LIFETIME_SCHEMA, MIN_FILE_BYTES, lifetime_output_columns
from jamtrail.session import run_stamp
from jamtrail.sources.csv import read_csv, write_csv

def lifetime_schema_for(columns: Sequence[str]) -> T.StructType:
    """Schema of a lifetime table with the given attribute columns."""
    by_name = {f.name: f for f in LIFETIME_SCHEMA.fields}
    fields = [by_name.get(c, T.StructField(c, T.StringType())) for c in columns]
    return T.StructType(fields + [by_name[c] for c in lt.APPENDED_COLUMNS])


@dataclass
class LifetimeJobOutput:
    lifetimes_path: str
    rejected_path: str | None


def run_lifetime_job(files: DataFrame, lines: DataFrame, patterns: Iterable[str], output: str,
                     columns: Sequence[str] = DEFAULT_COLUMNS, rejected_output: str | None = None,
                     min_bytes: int = MIN_FILE_BYTES) -> LifetimeJobOutput:
    """Compute lifetimes of the files matched by ``patterns`` and write them
    as a headed CSV in column order; optionally report skipped files.

    Any key of the archive's jams can be a column.  A column that is neither
    documented nor such a key fails before anything is written.
    """
    columns = lt.check_columns(columns)
    patterns = list(patterns)
    verdicts = validity.materialize_verdicts(validity.file_verdicts(files, lines, patterns, min_bytes))
    valid = validity.lines_not_in(lines, verdicts, patterns)
    lt.check_keys(valid, columns)
    table = lt.jam_lifetimes(valid, columns)
    write_csv(table, output, lifetime_output_columns(columns))
    if rejected_output is not None:
        write_csv(validity.rejected_from_verdicts(verdicts), rejected_output)
    return LifetimeJobOutput(output, rejected_output)


def upsert_lifetimes(table: KeyedTable, new: DataFrame, run: int) -> None:
    """Merge lifetimes into the stored table; runs are numbered from 1, and one that the table covers changes nothing."""
    if (table.covered() or 0) < run:
        new = new.where("uuid is not null")
        table.put(new, lt.merge_lifetimes(table.lookup(new), new), run)


def read_lifetimes_csv(spark: SparkSession, path: str, columns: Sequence[str] = DEFAULT_COLUMNS) -> DataFrame:
    """Read a lifetime CSV written by the job, with its exact schema."""
    return read_csv(spark, path, lifetime_schema_for(columns))


class ResumableLifetimeJob:
    """Lifetimes built in committed file batches under ``state_dir``.

    Layout: ``partials/<run>-<batch>/`` (partial lifetimes, parquet),
    ``manifest/<run>-<batch>/`` (the batch's file paths, one parquet file),
    ``final/`` (the finished lifetime table, a stored table written once).
    Every folder is new; nothing written earlier is replaced.
    """

    MANIFEST_SCHEMA = T.StructType([T.StructField("batch", T.StringType()),
                                    T.StructField("path", T.StringType())])

    def __init__(self, spark: SparkSession, state_dir: str, patterns: Iterable[str],
                 columns: Sequence[str] = DEFAULT_COLUMNS, batch_bytes: int = 1_500_000_000,
                 min_bytes: int = MIN_FILE_BYTES):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.patterns = list(patterns)
        self.columns = lt.check_columns(columns)
        self.batch_bytes = batch_bytes
        self.min_bytes = min_bytes

    # -- state -------------------------------------------------------------
    def _exists(self, sub: str) -> bool:
        try:
            self.spark.read.format("binaryFile").load(f"{self.state_dir}/{sub}").select("path").limit(1).collect()
            return True
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return False
            raise

    def committed(self) -> DataFrame:
        """(batch, path) of every committed batch."""
        if not self._exists("manifest"):
            return self.spark.createDataFrame([], self.MANIFEST_SCHEMA)
        return self.spark.read.schema(self.MANIFEST_SCHEMA).parquet(f"{self.state_dir}/manifest/*")

    def final_table(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.state_dir}/final", lifetime_schema_for(self.columns))

    def is_finished(self) -> bool:
        return self.final_table().current_version() is not None

    # -- planning ----------------------------------------------------------
    def plan(self, files: DataFrame) -> tuple[DataFrame, list[tuple[str, str]]]:
        """Remaining readable files (path, size_bytes), and the first and last path of each batch.

        A batch is a range of paths with about ``batch_bytes`` of files, so its
        lines are found by a condition on the path alone.
        """
        listed = validity.select_files(files, self.patterns).groupBy("path").agg(F.max("size_bytes").alias("size_bytes"))
        remaining = listed.join(self.committed().select("path"), "path", "left_anti")
        before = exclusive_prefix_sum(remaining, ["path"], F.col("size_bytes"), "before")
        batches = before.groupBy(F.expr(f"before div {self.batch_bytes}").alias("batch")).agg(
            F.min("path").alias("first"), F.max("path").alias("last")).orderBy("batch").collect()
        return remaining, [(b["first"], b["last"]) for b in batches]

    # -- running -----------------------------------------------------------
    def run(self, files: DataFrame, lines: DataFrame, max_batches: int | None = None) -> bool:
        """Process remaining batches; stop after ``max_batches`` commits.

        Returns True when the final table has been written.
        """
        if self.is_finished():
            return True
        remaining, ranges = self.plan(files)
        run_id = run_stamp()
        for number, (first, last) in enumerate(ranges):
            if max_batches is not None and number >= max_batches:
                return False
            here = F.col("path").between(first, last)
            self._commit_batch(f"{run_id}-{number:05d}", remaining.where(here), lines.where(here))
        self._finish()
        return True

    def _commit_batch(self, batch_id: str, batch_files: DataFrame, batch_lines: DataFrame) -> None:
        # Files of the range that were committed before are missing from the listing, so their lines are left out.
        verdicts = validity.materialize_verdicts(validity.file_verdicts(batch_files, batch_lines, self.patterns, self.min_bytes))
        valid = validity.lines_not_in(batch_lines, verdicts, self.patterns)
        partial = lt.partial_lifetimes(lt.observations_for(valid, self.columns), self.columns)
        partial.write.parquet(f"{self.state_dir}/partials/{batch_id}")
        (batch_files.select(F.lit(batch_id).alias("batch"), "path").coalesce(1)
         .write.parquet(f"{self.state_dir}/manifest/{batch_id}"))

    def _finish(self) -> None:
        batches = [r[0] for r in self.committed().select("batch").distinct().collect()]
        if batches:
            parts = self.spark.read.parquet(*[f"{self.state_dir}/partials/{b}" for b in batches])
            table = lt.finish_lifetimes(lt.combine_partials(parts), self.columns)
        else:
            table = self.spark.createDataFrame([], lifetime_schema_for(self.columns))
        self.final_table().replace(table)

    def result(self) -> DataFrame:
        return self.final_table().read()
