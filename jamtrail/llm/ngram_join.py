"""Joins documents whose sets of word n-grams are alike (Jaccard similarity).

1. Each text gives its set of word n-grams, a digest of the set and a MinHash
   signature cut into bands.  Texts with equal sets are one class from here on,
   so copies cost nothing more, however many there are.
2. Classes that share the hash of a band are candidates.  Each is linked to the
   smallest class of its band, never to all of them, and linked classes form
   clusters.
3. Each cluster's texts meet once, and all its pairs are verified on the full
   n-gram sets with one matrix product.  A large cluster is cut into blocks, and
   each pair of blocks is a task of its own: memory stays bounded and no pair is
   left out.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
A-Z in lower case.  A text of fewer than n words is one n-gram; a text without
words is like no other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamtrail.llm.tables import connected_components, free_name, stored
from jamtrail.llm.text_batches import ALPHANUMERIC, Words, mix, text_slices, tidy

#: A cluster is cut into blocks of about this many texts and n-grams.
BLOCK_TEXTS = 300
BLOCK_GRAMS = 300_000


def choose_bands(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """Bands and rows per band for the sharpest filter within ``hashes`` MinHash values.

    A pair at ``similarity`` shares at least one band with a probability of at
    least ``recall``.
    """
    best = (hashes, 1)
    for rows in range(1, hashes + 1):
        agree = similarity ** rows
        bands = 1 if agree >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-agree))
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def _signer(n: int, bands: int, rows: int):
    random = np.random.default_rng(7)
    factors = random.integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 2**63, bands * rows, dtype=np.uint64)
    weights = random.integers(0, 2**63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = Words(batch.column("text"), ALPHANUMERIC)
            first, last = words.windows(n, short=True)
            grams = words.run_hashes(first, last)
            bounds = np.searchsorted(first, words.bounds)
            full = np.flatnonzero(np.diff(bounds))
            keys = np.zeros((bands, len(full)), np.uint64)
            for k in range(bands * rows if len(full) else 0):
                lowest = np.minimum.reduceat(grams * factors[k] + shifts[k], bounds[full])
                keys[k // rows] += mix(lowest) * weights[k % rows]
            keys = mix(keys + np.arange(bands, dtype=np.uint64)[:, None]).T.astype(np.int64)
            digests: list[bytes | None] = [None] * batch.num_rows
            sizes = np.zeros(batch.num_rows, np.int64)
            for t in full.tolist():
                own = np.unique(grams[bounds[t]:bounds[t + 1]])
                digests[t], sizes[t] = hashlib.blake2b(own, digest_size=16).digest(), len(own)
            ends = np.zeros(batch.num_rows + 1, np.int32)
            ends[1:] = np.cumsum(np.diff(bounds) > 0) * bands
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(digests, pa.binary()), pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                names=["id", "text_key", "grams", "n_grams", "bands"])

    return sign


def linked_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its component."""
    labels = np.arange(len(linked))
    while True:
        lower = np.minimum(labels, np.where(linked, labels[None, :], len(labels)).min(axis=1, initial=len(labels)))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def linked_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of n-gram sets are at least so similar."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(count > 1) - 1
    shared = count[gram] > 1
    gram, owner = place[gram[shared]], owner[shared]
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
        lo, hi = np.searchsorted(gram, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[lo:hi], gram[lo:hi] - start] = 1
        common += held @ held.T
    common = common.astype(np.float64)
    links = common / (sizes[:, None] + sizes[None, :] - common) >= similarity
    np.fill_diagonal(links, False)
    return links


def _verifier(n: int, similarity: float):
    def compare(rows: pa.Table) -> dict[str, list]:
        """One cluster, or one pair of its blocks."""
        sets: list[np.ndarray] = []
        for batch in text_slices(rows.to_batches(), "text"):
            words = Words(batch.column("text"), ALPHANUMERIC)
            first, last = words.windows(n, short=True)
            grams, bounds = words.run_hashes(first, last), np.searchsorted(first, words.bounds)
            sets += [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        links = linked_pairs(sets, similarity)
        block = rows.column("block").to_numpy()
        if rows.column("left")[0].as_py() != rows.column("right")[0].as_py():
            links &= block[:, None] != block[None, :]
        grams = rows.column("grams").to_pylist()
        return {"grams": grams, "linked": (links @ rows.column("copies").to_numpy()).tolist(),
                "root": [grams[k] for k in linked_roots(links)]}

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        key = None

        def found() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            # A repeated row of documents brings its text twice.
            once = np.unique(np.array(rows.column("grams").to_pylist(), dtype="S16"), return_index=True)[1]
            return pa.RecordBatch.from_pydict(
                compare(rows.take(once)), pa.schema([("grams", pa.binary()), ("linked", pa.int64()), ("root", pa.binary())]))

        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("cluster", "left", "right")), strict=True))
            start = 0
            for k in range(batch.num_rows + 1):
                if k == batch.num_rows or keys[k] != key:
                    if k > start:
                        held.append(batch.slice(start, k - start))
                    if k < batch.num_rows:
                        if held:
                            yield found()
                        held, key, start = [], keys[k], k
        if held:
            yield found()

    return verify


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = 5, similarity: float = 0.8,
                  recall: float = 0.998, hashes: int = 128) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``text_key``, ``group_id``, ``n_links``, ``first_of_group``.

    ``n_links`` counts the other rows at least so similar, copies included.
    Rows that links connect, directly or through others, have one ``group_id``,
    their smallest id.  Exactly one pair of ``id`` and ``text_key`` (the hash of
    the text) in each group has ``first_of_group``; repeated rows share it.
    A text that is null or without words is a group of its own.  Null ids sort
    first.
    """
    bands, rows = choose_bands(similarity, recall, hashes)
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = stored(texts.mapInArrow(tidy(_signer(n, bands, rows)), f"id {kind}, text_key long, grams binary, n_grams long, bands array<long>"), "signatures")
    classes = stored(signed.where("grams is not null").groupBy("grams").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "text_key")).alias("first"),
        F.max("n_grams").alias("n_grams"), F.first("bands").alias("bands")), "classes")

    banded = classes.select(F.explode("bands").alias("band"), "grams")
    shared = banded.groupBy("band").agg(F.min("grams").alias("low"), F.max("grams").alias("high")).where("low <> high")
    clusters = connected_components(banded.join(shared.select("band", "low"), "band").select(F.col("grams").alias("a"), F.col("low").alias("b")))
    clusters = clusters.union(clusters.select(F.col("root").alias("node"), "root").distinct())

    members = classes.drop("bands").join(clusters.withColumnRenamed("node", "grams").withColumnRenamed("root", "cluster"), "grams")
    sizes = members.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_grams") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    members = members.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("grams"), F.col("blocks")).cast("int"))
    members = members.select("grams", "copies", "cluster", "blocks", "block", F.col("first.id").alias("id"), F.col("first.text_key").alias("text_key"))
    same = texts["id"].eqNullSafe(members["id"]) & (texts["text_key"] == members["text_key"])
    pairs = (texts.join(members, same).select("grams", "copies", "cluster", "block", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("grams", "copies", "cluster", "block", "text", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")))
    met = pairs.repartition("cluster", "left", "right").sortWithinPartitions("cluster", "left", "right")
    verified = stored(met.mapInArrow(tidy(_verifier(n, similarity)), "grams binary, linked long, root binary"), "links")

    links = verified.groupBy("grams").agg(F.sum("linked").alias("linked"))
    roots = connected_components(verified.select(F.col("grams").alias("a"), F.col("root").alias("b")))
    grouped = (classes.select("grams", "copies", "first").join(links, "grams", "left")
               .join(roots.withColumnRenamed("node", "grams"), "grams", "left").withColumn("root", F.coalesce("root", "grams")))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("group_first"))
    grouped = grouped.join(firsts, "root").select("grams", "group_first", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = signed.select("id", "text_key", "grams").join(grouped, "grams", "left")
    alone = F.col("group_first").isNull()
    return out.select(
        "id", "text_key", F.when(alone, F.col("id")).otherwise(F.col("group_first.id")).alias("group_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (alone | F.struct("id", "text_key").eqNullSafe(F.col("group_first"))).alias("first_of_group"))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of similar texts, the one with the smallest id.

    Texts without words all stay.
    """
    found = similar_texts(docs, id_column, text, **options).where("first_of_group").groupBy("id", "text_key").agg(
        F.count("*").alias("rows"))
    key, rows, kept_id, kept_key = (free_name(docs, name) for name in ("text_key", "rows", "kept_id", "kept_key"))
    found = found.select(F.col("id").alias(kept_id), F.col("text_key").alias(kept_key), F.col("rows").alias(rows))
    keyed = docs.withColumn(key, F.xxhash64(text))
    kept = keyed.join(found, keyed[id_column].eqNullSafe(found[kept_id]) & (keyed[key] == found[kept_key]))
    worded = F.col(text).rlike("[0-9A-Za-z\\x{80}-\\x{10FFFF}]")
    once = kept.where((F.col(rows) == 1) | ~F.coalesce(worded, F.lit(False)))
    repeated = kept.where((F.col(rows) > 1) & worded).dropDuplicates([id_column, key])
    return once.union(repeated).select(docs.columns)


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of similar documents that each document belongs to, and its number of links."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return similar_texts(docs).select(F.col("id").alias("doc_id"), F.col("group_id").alias("class_id"), "n_links")
