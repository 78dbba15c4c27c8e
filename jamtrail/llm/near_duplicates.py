"""Groups near duplicates by one-permutation MinHash and verified stars.

1. Each text gives its set of word n-grams.  One hash function deals the set
   over equal ranges of hash values, the bins; the lowest value of each bin is
   the signature.  An empty bin borrows from the first full one in its own
   random order, the same for all texts (optimal densification).  Texts with
   equal sets are one class from here on, however many copies there are.
2. The signature is cut into bands.  Classes that agree in a band share a
   bucket.  Each bucket gets a star: its smallest class is compared with the
   others, on the full sets, never all with all.
3. What the stars have linked is one component.  Only in a bucket that still
   holds several components may a similar pair have been missed.  Such a
   bucket's sets meet in one task, or block by block if there are many, where a
   matrix product compares them; it gives back one link per set, not the pairs.
   So every similar pair that shares a band ends in one component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamtrail.llm.ngram_join import choose_bands, linked_pairs, linked_roots
from jamtrail.llm.tables import connected_components, stored
from jamtrail.llm.text_batches import SPACED_LOWER, Words, mix, text_slices, tidy

#: Comparisons with one centre that one task makes.
STAR_EDGES = 1000
#: A bucket that a star has not settled is cut into blocks of about this many sets and n-grams.
BLOCK_SETS = 1500
BLOCK_GRAMS = 1_500_000


def _sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's word n-grams."""
    words = Words(texts, SPACED_LOWER)
    first, last = words.windows(n, short=True)
    grams, bounds = words.run_hashes(first, last), np.searchsorted(first, words.bounds)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        yield np.unique(grams[a:b])


class Signer:
    """Signatures of sets of hashes, as keys of bands."""

    def __init__(self, bands: int, rows: int):
        bins = bands * rows
        random = np.random.default_rng(12)
        self.bands, self.rows = bands, rows
        self.edges = np.array([(k << 64) // bins for k in range(bins)], np.uint64)
        self.ranks = np.argsort(random.random((bins, bins)), axis=1).astype(np.int16)
        self.weights = random.integers(0, 2**63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(self, values: np.ndarray) -> np.ndarray:
        """The lowest value of each bin; ``values`` are sorted and not empty."""
        at = np.searchsorted(values, self.edges)
        full = np.diff(at, append=len(values)) > 0
        lowest = values[np.minimum(at, len(values) - 1)]
        held, empty = np.flatnonzero(full), np.flatnonzero(~full)
        if len(empty):
            lowest[empty] = lowest[held[self.ranks[np.ix_(empty, held)].argmin(axis=1)]]
        return lowest

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """One key for each band of each signature."""
        cut = mix(signatures).reshape(-1, self.bands, self.rows)
        return mix((cut * self.weights).sum(axis=2, dtype=np.uint64) + np.arange(self.bands, dtype=np.uint64)).astype(np.int64)


def _sign(n: int, bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(bands, rows)
        for batch in text_slices(batches, "text"):
            digests, sizes, signatures = [], [], [np.zeros(0, np.uint64)]
            for own in _sets(batch.column("text"), n):
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own, digest_size=16).digest() if len(own) else None)
                if len(own):
                    signatures.append(signer.signature(own))
            ends = np.concatenate([[0], np.cumsum(np.array(sizes) > 0)]).astype(np.int32) * bands
            keys = signer.band_keys(np.concatenate(signatures)).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys))],
                names=["id", "text_key", "grams", "n_grams", "bands"])

    return sign


def _gram_sets(n: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = pa.array([own.view(np.int64) for own in _sets(batch.column("text"), n)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("grams"), sets], names=["grams", "own"])

    return collect


def _stars(places: DataFrame) -> DataFrame:
    """Pairs of each bucket's smallest class ``a`` and another one ``b``.

    ``places`` has a row for each ``band`` and class (``grams``, ``n_grams``).
    """
    centres = places.groupBy("band").agg(F.min(F.struct("grams", "n_grams")).alias("centre"), F.count("*").alias("size"))
    return places.join(centres, "band").where("grams <> centre.grams").select(
        F.col("centre.grams").alias("a"), F.col("centre.n_grams").alias("n_a"), F.col("grams").alias("b"), F.col("n_grams").alias("n_b"),
        F.pmod(F.xxhash64("grams"), F.ceil(F.col("size") / STAR_EDGES)).alias("part"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs whose sets are similar enough."""
    near = pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    near = near.groupBy("a", "b", "n_a", "n_b").agg(F.min("part").alias("part"))
    # A centre with very many pairs is dealt over several tasks.
    centres = near.select("a", "part").distinct().join(sets.withColumnsRenamed({"grams": "a", "own": "own_a"}), "a")
    met = near.join(sets.withColumnsRenamed({"grams": "b", "own": "own_b"}), "b").join(centres, ["a", "part"])
    common = F.size(F.array_intersect("own_a", "own_b"))
    return met.withColumn("common", common).where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _missed(places: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links within the buckets that hold several components (``root`` of each class)."""
    buckets = places.groupBy("band").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("grams")).alias("held"), F.sum("n_grams").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
    # A star has compared both classes of a pair; buckets of several bands that hold the same classes count once.
    buckets = buckets.where("low <> high and n > 2").groupBy("n", "held", "size").agg(F.min("band").alias("band"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("size") / BLOCK_GRAMS)).cast("int")
    dealt = places.join(buckets.select("band", blocks.alias("blocks")), "band").withColumn("block", F.pmod(F.xxhash64("grams"), F.col("blocks")).cast("int"))
    dealt = dealt.select("band", "grams", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    met = dealt.select("band", "grams", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")).join(sets, "grams")

    def compare(rows: pa.Table) -> pa.Table:
        own = rows.column("own").combine_chunks()
        bounds, values = own.offsets.to_numpy(), own.values.to_numpy()
        roots = linked_roots(linked_pairs([values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], similarity))
        return pa.table({"a": rows.column("grams"), "b": rows.column("grams").take(pa.array(roots))}).filter(pa.array(roots != np.arange(len(roots))))

    return met.groupBy("band", "left", "right").applyInArrow(compare, "a binary, b binary")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = 2, percent: int = 80,
                    recall: float = 0.9999, bins: int = 288) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_grams``, ``component_id``, ``kept``.

    Two texts are linked if their sets of word n-grams have at least ``percent``
    percent of their union in common.  Words are runs of anything but ASCII white
    space, with A-Z in lower case; fewer than n words are one n-gram.
    ``component_id`` is the smallest id that links reach, and a row is ``kept``
    if that is its own.  A text that is null or without words is linked with
    nothing and kept.  A null id is greater than all others.  A pair with just
    ``percent`` percent in common shares a band with a probability of at least
    ``recall``, more similar ones with a higher one.
    """
    bands, rows = choose_bands(percent / 100, recall, bins)
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = stored(texts.mapInArrow(tidy(_sign(n, bands, rows)), f"id {kind}, text_key long, grams binary, n_grams long, bands array<long>"), "signatures")
    classes = stored(signed.where("grams is not null").groupBy("grams").agg(
        F.min("id").alias("low"), F.min(F.struct("id", "text_key")).alias("one"), F.first("n_grams").alias("n_grams"), F.first("bands").alias("bands")), "classes")

    banded = classes.select(F.explode("bands").alias("band"), "grams", "n_grams")
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    places = stored(banded.join(shared, "band"), "buckets")
    needed = classes.join(places.select("grams").distinct(), "grams").select("grams", "one")
    chosen = texts.join(needed, texts["id"].eqNullSafe(needed["one.id"]) & (texts["text_key"] == needed["one.text_key"])).select("grams", "text")
    # A repeated row brings its text once for each time.
    sets = stored(chosen.dropDuplicates(["grams"]).mapInArrow(tidy(_gram_sets(n)), "grams binary, own array<long>"), "gram-sets")

    def rooted(rows: DataFrame, links: DataFrame) -> DataFrame:
        components = connected_components(links).withColumnRenamed("node", "grams")
        return rows.join(components, "grams", "left").withColumn("root", F.coalesce("root", "grams"))

    links = stored(_similar(_stars(places), sets, percent), "links")
    links = links.union(stored(_missed(rooted(places, links), sets, percent / 100), "links"))
    labelled = rooted(classes.select("grams", "low"), links)
    labelled = labelled.select("grams", "root").join(labelled.groupBy("root").agg(F.min("low").alias("low")), "root").select("grams", "low")
    out = signed.select("id", "n_grams", "grams").join(labelled, "grams", "left")
    component = F.when(F.col("grams").isNull(), F.col("id")).otherwise(F.col("low"))
    return out.select("id", "n_grams", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document's number of word pairs, its group of near duplicates and whether it is the one to keep."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return near_duplicates(docs).select(F.col("id").alias("doc_id"), F.col("n_grams").alias("n_shingles"), "component_id", "kept")
