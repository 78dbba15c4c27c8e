"""A headed CSV export that grows batch by batch and holds each batch once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jamtrail.operators.joins import join_bounded
from jamtrail.operators.observations import jam_observations
from jamtrail.operators.validity import valid_lines
from jamtrail.plans.stored_tables import path_missing
from jamtrail.schemas import OBSERVATION_SCHEMA
from jamtrail.session import run_stamp
from jamtrail.sources.csv import EXACT_OPTIONS, read_csv

LOG_SCHEMA = "batch string, part string"
PLACE = T.StructType([T.StructField("part", T.StringType()), T.StructField("batch", T.StringType())])

SIGHTINGS_SCHEMA = T.StructType([T.StructField("batch_day", T.DateType())] + OBSERVATION_SCHEMA.fields)


class CsvExport:
    """Rows in CSV files under ``<root>/rows`` and a log of the batches in them under ``<root>/log``.

    Each call of ``append`` writes new files in a folder of its own (a part), and
    names its batches in the log when they are complete.  Readers follow the log:
    a call that stopped half-way shows no rows, and nothing written earlier is
    touched.  If two calls add the same batch at once, the older part counts.

    ``batch_column`` is the column of the schema whose text names a row's batch.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, batch_column: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.batch_column = batch_column

    def log(self) -> DataFrame:
        """One row per batch that the export holds: its name and the part with its rows."""
        try:
            entries = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log/*")
        except Exception as exc:
            if path_missing(exc):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise
        return entries.groupBy("batch").agg(F.min("part").alias("part"))

    def missing(self, batches: Iterable[str]) -> list[str]:
        """Those of the batches that the export doesn't hold, in order."""
        return sorted(set(batches) - {row.batch for row in self.log().collect()})

    def append(self, rows: DataFrame, batches: Iterable[str]) -> list[str]:
        """Add the rows of those of the ``batches`` that are missing, and return their names.

        A batch without rows is recorded as well.  Rows of other batches are left out.
        """
        new = self.missing(batches)
        if new:
            part = run_stamp()
            named = rows.select(*self.schema.names, F.col(self.batch_column).cast("string").alias("batch"))
            # Files hold one batch each; a large batch is split over several tasks.
            (named.where(F.col("batch").isin(new)).hint("rebalance", F.col("batch"))
             .write.partitionBy("batch").options(**EXACT_OPTIONS).csv(f"{self.root}/rows/part={part}"))
            self.spark.createDataFrame([(batch, part) for batch in new], LOG_SCHEMA).coalesce(1).write.parquet(f"{self.root}/log/{part}")
        return new

    def read(self) -> DataFrame:
        """All rows of the batches in the log."""
        log = self.log()
        parts = sorted(row.part for row in log.select("part").distinct().collect())
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = read_csv(self.spark, [f"{self.root}/rows/part={part}" for part in parts],
                        T.StructType(self.schema.fields + PLACE.fields), basePath=f"{self.root}/rows")
        return join_bounded(rows, log, ["part", "batch"], how="left_semi").select(*self.schema.names)


def sightings_export(spark: SparkSession, root: str) -> CsvExport:
    """The growing CSV export of jam sightings whose batches are days of delivery."""
    return CsvExport(spark, root, SIGHTINGS_SCHEMA, "batch_day")


def export_new_days(export: CsvExport, files: DataFrame, lines: DataFrame, before: dt.date | None = None) -> list[str]:
    """Append the sightings of each day of delivery that the export lacks, and return these days.

    A file belongs to the day of its ``modified_ts`` (the first, if it is listed
    twice).  Only lines of new days are parsed.  A day counts as complete once it
    is exported, so run this when the day is over; days from ``before`` on wait.
    """
    delivered = files.groupBy("path").agg(F.min("size_bytes").alias("size_bytes"), F.to_date(F.min("modified_ts")).alias("batch_day"))
    days = delivered.select("batch_day").distinct().where("batch_day is not null")
    if before is not None:
        days = days.where(F.col("batch_day") < F.lit(before))
    # One row per calendar day.
    new = export.missing(str(row.batch_day) for row in days.collect())
    if not new:
        return []
    listed = delivered.where(F.col("batch_day").cast("string").isin(new))
    new_lines = join_bounded(lines, listed.select("path"), ["path"], how="left_semi")
    sightings = jam_observations(valid_lines(listed, new_lines))
    return export.append(join_bounded(sightings, listed.select("path", "batch_day"), ["path"]), new)
