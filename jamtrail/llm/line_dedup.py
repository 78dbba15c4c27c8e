"""Removes lines that several documents share, reversibly and batch by batch.

The index keeps two things on shared storage.  Exact tables log which document
holds which line and count the documents of each line.  Sharded cuckoo filters
hold the lines found in two documents or more.  Each line is looked up in the
filter of its own shard, which tells nearly all unique lines apart; what passes
is confirmed in the exact tables.  A deletion lowers the counts and takes lines out of the filters
again, so the lines of the remaining documents come back.

A line's key is the line without white space at both ends and with A-Z in
lower case.  Only keys of at least ten characters are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamtrail.llm.tables import extended, free_name, stored
from jamtrail.llm.text_batches import mix, text_slices, tidy

WHITE = b" \t\n\v\f\r"
#: Lines that one shard's filter may hold on average; beyond it there are more shards.
SHARD_LINES = 200_000
#: Tasks that look up the lines of one shard, as one line may be in very many documents.
SHARD_PARTS = 8


class CuckooTable:
    """Fingerprints of 16 bits in buckets of four; each may lie in one of two buckets."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, 4)

    @classmethod
    def sized(cls, keys: int) -> CuckooTable:
        """An empty table for so many keys at a load of at most 0.8."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys) / 3.2))))
        return cls(np.zeros(buckets * 4, np.uint16))

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        first = (hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return prints, first, self.other(prints, first)

    def other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        prints, first, second = self.places(hashes)
        return ((self.slots[first] == prints[:, None]) | (self.slots[second] == prints[:, None])).any(axis=1)

    def free(self) -> int:
        """Keys that still fit at a load of 0.8."""
        return int(0.8 * self.slots.size) - int(np.count_nonzero(self.slots))

    def add(self, hashes: np.ndarray, rounds: int = 500) -> bool:
        """Add keys; False, and nothing changed, if they don't fit."""
        before = self.slots.copy()
        prints, bucket, _ = self.places(hashes)
        random = np.random.default_rng(len(hashes))
        for _ in range(rounds):
            if not len(prints):
                return True
            # One key a round enters each bucket, the others wait.
            _, enters = np.unique(bucket, return_index=True)
            waits = np.ones(len(bucket), np.bool_)
            waits[enters] = False
            own, at = prints[enters], bucket[enters]
            empty = self.slots[at] == 0
            slot = np.where(empty.any(axis=1), empty.argmax(axis=1), random.integers(0, 4, len(at)))
            moved = self.slots[at, slot]
            self.slots[at, slot] = own
            out = moved != 0
            prints = np.concatenate([prints[waits], moved[out]])
            bucket = np.concatenate([bucket[waits], self.other(moved[out], at[out])])
        self.slots = before
        return False

    def remove(self, hashes: np.ndarray) -> None:
        """Take out one fingerprint for each key, all of which must have been added."""
        for own, *buckets in zip(*self.places(hashes), strict=True):
            for bucket in buckets:
                found = np.flatnonzero(self.slots[bucket] == own)
                if len(found):
                    self.slots[bucket, found[0]] = 0
                    break


class CuckooFilter:
    """A filter that grows by further tables."""

    def __init__(self, tables: list[bytes]):
        self.tables = [CuckooTable(np.frombuffer(t, np.uint16).copy()) for t in tables]

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), np.bool_)
        for table in self.tables:
            found |= table.has(hashes)
        return found

    def add(self, hashes: np.ndarray) -> None:
        if not len(hashes) or self.tables and self.tables[-1].free() >= len(hashes) and self.tables[-1].add(hashes):
            return
        size = max(len(hashes), *(t.slots.size for t in self.tables), 0)
        while not (table := CuckooTable.sized(size)).add(hashes):
            size *= 2
        self.tables.append(table)

    def remove(self, hashes: np.ndarray) -> None:
        """Take out keys, but for those that two tables seem to hold: they stay, as one may stand for another key."""
        held = np.array([table.has(hashes) for table in self.tables])
        for table, own in zip(self.tables, held, strict=True):
            table.remove(hashes[own & (held.sum(axis=0) == 1)])

    def to_bytes(self) -> list[bytes]:
        return [t.slots.tobytes() for t in self.tables]


def _hash(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Filter hashes of keys, and the numbers that shards are taken from."""
    halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    return halves[:, 0], halves[:, 1]


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line's key; None for a line too short to compare."""
    key = line.strip(WHITE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


class LineIndex:
    """Which lines the inserted documents share.

    Each insertion of a document is undone by one deletion of the same text.
    Documents without an id are neither counted nor changed.  Rows that repeat
    an id count as one document.
    """

    def __init__(self, spark: SparkSession, shards: int = 64, min_chars: int = 10):
        self.spark, self.shards, self.min_chars = spark, shards, min_chars
        self.references: list[DataFrame] = []
        self.counts: list[DataFrame] = []
        self.filters: DataFrame | None = None

    def _keys(self, docs: DataFrame) -> DataFrame:
        """``(doc_id, key, shard)`` of the lines."""
        shards, min_chars = self.shards, self.min_chars

        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text"):
                ids, keys = [], []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                    own = {line_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                    ids += [doc_id] * len(own)
                    keys += own
                shard = (_hash(keys)[1] % np.uint64(shards)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, batch.schema.field("doc_id").type), pa.array(keys, pa.binary()), pa.array(shard)], names=["doc_id", "key", "shard"])

        kind = docs.schema["doc_id"].dataType.simpleString()
        return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(tidy(split), f"doc_id {kind}, key binary, shard long")

    def _likely_shared(self, docs: DataFrame) -> DataFrame:
        """``(doc_id, key)`` of the lines that pass the filter of their shard.

        Each task gets a shard's filter first and its lines after it, so it holds
        one filter at a time.
        """
        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, passes = None, None
            for batch in batches:
                shards, tables = batch.column("shard").to_numpy(), batch.column("tables")
                likely = np.zeros(batch.num_rows, np.bool_)
                cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), batch.num_rows]
                for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                    filters = np.flatnonzero(tables.slice(start, stop - start).is_valid().to_numpy(zero_copy_only=False))
                    if len(filters) and held != shards[start]:
                        held, passes = shards[start], CuckooFilter(tables[start + int(filters[0])].as_py())
                    keys = np.setdiff1d(np.arange(start, stop), start + filters)
                    if len(keys) and held == shards[start]:
                        likely[keys] = passes.has(_hash(batch.column("key").take(pa.array(keys)).to_pylist())[0])
                yield batch.select(["doc_id", "key"]).filter(pa.array(likely))

        lines = self._keys(docs)
        kind = lines.schema["doc_id"].dataType.simpleString()
        dealt = lines.select("shard", F.pmod(F.xxhash64("doc_id"), F.lit(SHARD_PARTS)).alias("part"), "doc_id", "key", F.lit(None).cast("array<binary>").alias("tables"))
        filters = self.filters.select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARD_PARTS - 1).cast("long"))).alias("part"),
                                      F.lit(None).cast(kind).alias("doc_id"), F.lit(None).cast("binary").alias("key"), "tables")
        met = dealt.union(filters).repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("tables").isNull())
        return met.mapInArrow(tidy(look_up), f"doc_id {kind}, key binary")

    def insert(self, docs: DataFrame) -> None:
        """Count the lines of new documents (columns ``doc_id`` and ``text``)."""
        self._update(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take back an earlier insertion of these documents."""
        self._update(docs, -1)

    def _update(self, docs: DataFrame, change: int) -> None:
        batch = stored(self._keys(docs).select("doc_id", "key").distinct().withColumns({"change": F.lit(change), "batch": F.lit(len(self.references))}), "line-references")
        touched = batch
        for earlier in self.references:
            touched = touched.union(earlier.join(batch.select("key").distinct(), "key", "left_semi").select(batch.columns))
        self.references.append(batch)
        now = F.col("batch") == len(self.references) - 1
        held = touched.groupBy("key", "doc_id").agg(F.sum("change").alias("now"), F.sum(F.when(~now, F.col("change")).otherwise(0)).alias("before"))
        counts = stored(held.groupBy("key").agg(
            F.count_if(F.col("now") > 0).alias("n_docs"), F.count_if(F.col("before") > 0).alias("n_before"),
            F.min(F.when(F.col("now") > 0, F.col("doc_id"))).alias("first_doc"),
        ).withColumn("batch", F.lit(len(self.references) - 1)), "line-counts")
        self.counts.append(counts)
        changes = counts.where("(n_docs > 1) <> (n_before > 1)").select("key", (F.col("n_docs") > 1).alias("enters"))
        shared = self.shared_lines()
        if (needed := -(-shared.count() // SHARD_LINES)) > self.shards:
            # The filters are built anew for twice the lines that there are.
            self.shards, self.filters = 2 * needed, None
            changes = shared.select("key", F.lit(True).alias("enters"))
        self._update_filters(changes)

    def _update_filters(self, changes: DataFrame) -> None:
        shards = self.shards

        @F.pandas_udf("long")
        def shard_of(keys: pd.Series) -> pd.Series:
            return pd.Series((_hash(keys.tolist())[1] % np.uint64(shards)).astype(np.int64))

        def change(key, old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
            held = CuckooFilter(list(old["tables"].iloc[0]) if len(old) else [])
            for enters, apply in ((False, held.remove), (True, held.add)):
                if (new["enters"] == enters).any():
                    apply(_hash(new["key"][new["enters"] == enters].tolist())[0])
            return pd.DataFrame({"shard": [key[0]], "tables": [held.to_bytes()]})

        if self.filters is None:
            self.filters = self.spark.createDataFrame([], "shard long, tables array<binary>")
        sharded = changes.withColumn("shard", shard_of("key"))
        self.filters = stored(self.filters.groupBy("shard").cogroup(sharded.groupBy("shard")).applyInPandas(
            change, "shard long, tables array<binary>"), "line-filters")

    def shared_lines(self) -> DataFrame:
        """``(key, n_docs, first_doc)`` of the lines that two or more documents hold."""
        counts = self.counts[0]
        if len(self.counts) > 1:
            for later in self.counts[1:]:
                counts = counts.union(later)
            counts = counts.groupBy("key").agg(F.max_by(F.struct("n_docs", "first_doc"), "batch").alias("newest")).select("key", "newest.*")
        return counts.where("n_docs > 1").select("key", "n_docs", "first_doc")

    def deduplicate(self, docs: DataFrame, column: str = "lines") -> DataFrame:
        """``docs`` with the shared lines left only in the smallest ``doc_id`` that holds them.

        ``docs`` must have been inserted.  Its text comes back without the other
        lines; the struct ``lines`` tells how many there were (``total``) and how
        many went (``dropped``).  A null or empty text has one empty line and
        stays as it is.  An earlier column of that name is replaced.
        """
        plain = docs.drop(column)
        gone_from, gone = free_name(plain, "gone_from"), free_name(plain, "gone_keys")
        drops = (self._likely_shared(docs).join(self.shared_lines(), "key").where("doc_id <> first_doc")
                 .groupBy(F.col("doc_id").alias(gone_from)).agg(F.collect_set("key").alias(gone)))
        min_chars = self.min_chars

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text"):
                texts, total, dropped = [], [], []
                for text, keys in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column(gone).to_pylist(), strict=True):
                    lines = (text or b"").split(b"\n")
                    kept = [line for line in lines if line_key(line, min_chars) not in keys] if keys else lines
                    texts.append(text if len(kept) == len(lines) else b"\n".join(kept))
                    total.append(len(lines))
                    dropped.append(len(lines) - len(kept))
                told = pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(dropped, pa.int64())], names=["total", "dropped"])
                columns = {name: batch.column(name) for name in batch.schema.names if name != gone}
                columns["text"] = pa.array(texts, pa.binary()).cast(batch.schema.field("text").type)
                yield pa.RecordBatch.from_arrays([*columns.values(), told], names=[*columns, column])

        joined = plain.join(drops, plain["doc_id"] == drops[gone_from], "left").drop(gone_from)
        return joined.mapInArrow(tidy(cut), extended(plain, f"{column} struct<total:bigint,dropped:bigint>"))


def drop_shared_lines(docs: DataFrame, column: str = "lines") -> DataFrame:
    """``docs`` with each line that several of them share left only in the first; see ``LineIndex``."""
    index = LineIndex(docs.sparkSession)
    index.insert(docs)
    return index.deduplicate(docs, column)


def line_deduplication(spark: SparkSession, base: str) -> DataFrame:
    """Lines and dropped lines of each document, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
