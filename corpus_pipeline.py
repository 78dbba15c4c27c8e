"""Prepares a corpus for training: from raw documents to packed sequences of tokens.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder of the corpus; it returns the documents that go on.  The
last one returns token pieces and their places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamtrail.llm.decontamination import remove_contaminated
from jamtrail.llm.line_dedup import drop_shared_lines
from jamtrail.llm.ngram_join import drop_near_copies
from jamtrail.llm.packing import default_tokenizer, pack, tokenized_pieces
from jamtrail.llm.quality_rules import keep_good_documents
from jamtrail.llm.tables import free_name, stored

#: Bytes of rows that a Python worker gets at once.  Both it and Spark hold a batch in buffers of up to twice its size,
#: so with Spark's 64 MB the tasks of an executor would take several hundred MB for texts that are read piece by piece.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def send_small_batches(spark: SparkSession) -> None:
    """From now on, Python workers of this session get their rows in small batches."""
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def reject_bad_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the table of quality rules."""
    return keep_good_documents(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, each shared line left only in the first one that has it; ``n_chars`` follows the text."""
    send_small_batches(spark)
    told = free_name(docs, "lines")
    out = drop_shared_lines(docs, told).drop(told)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def remove_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group whose texts share most of their word 5-grams."""
    send_small_batches(spark)
    return drop_near_copies(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in which no passage of the benchmark occurs."""
    send_small_batches(spark)
    return remove_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' token ids in pieces, with their places in sequences of 2048 tokens."""
    send_small_batches(spark)
    return pack(tokenized_pieces(docs, default_tokenizer()))


STAGES = [
    ("quality rules", reject_bad_documents),
    ("line deduplication", remove_shared_lines),
    ("near copies", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    before = spark.conf.get(BATCH_SETTING, None)
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    finally:
        spark.conf.unset(BATCH_SETTING) if before is None else spark.conf.set(BATCH_SETTING, before)
    return docs
