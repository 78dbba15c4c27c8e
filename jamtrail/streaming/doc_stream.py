"""Observation cleaning maintained from a stream of snapshot documents.

Which columns survive depends on the missing fractions over the whole
input, and ``row_index`` on the order of all documents, so each batch only
stores its kept documents (keyed by batch id, replay-safe) and the cleaned
table is recomputed from everything stored and replaced atomically.  A
replayed batch writes a new folder; readers keep the newest per batch id.  Once
all documents have arrived it equals the batch job's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from jamtrail.operators import documents as dc
from jamtrail.plans import observation_jobs as oj
from jamtrail.plans.stored_tables import StoredTable, batch_folder, read_batches
from jamtrail.schemas import SPARSE_THRESHOLD


def read_document_stream(spark: SparkSession, path: str, schema: T.StructType,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of documents from the Parquet files at ``path`` (a folder or a pattern)."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


class DocumentStream:
    def __init__(self, spark: SparkSession, state_dir: str, schema: T.StructType, year: str,
                 threshold: float = SPARSE_THRESHOLD):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.schema = schema
        self.year = year
        self.threshold = threshold

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        dc.kept_documents(batch, self.year).write.parquet(f"{self.state_dir}/docs/{batch_folder(batch_id)}")
        table = self.clean()
        StoredTable(self.spark, f"{self.state_dir}/published/clean", table.schema).replace(table)

    def documents(self) -> DataFrame:
        return read_batches(self.spark, f"{self.state_dir}/docs", self.schema)

    def clean(self) -> DataFrame:
        return oj.clean_observations(self.documents(), self.year, self.threshold).table

    def published(self) -> DataFrame:
        table = StoredTable(self.spark, f"{self.state_dir}/published/clean", self.clean().schema)
        return table.read()

    def run(self, docs_stream: DataFrame, checkpoint: str, available_now: bool = True):
        writer = docs_stream.writeStream.foreachBatch(self.process_batch) \
            .option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query
