"""Finds passages of benchmark items in documents and removes them.

Words are runs of ASCII letters and digits and of all characters beyond
ASCII, with A-Z in lower case.  Every run of ten words of an item is looked
for; an item of fewer words is looked for whole.  The runs go to all tasks as
a hash set with a bound on its size, and the documents are scanned where they
lie: nothing is shuffled.  A larger benchmark is taken in several blocks, one
scan after the other, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jamtrail.llm.tables import free_name, stored
from jamtrail.llm.text_batches import ALPHANUMERIC, Words, text_slices, tidy

#: Bytes of item texts whose runs one scan looks for.
BLOCK_BYTES = 8 << 20

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("first_word", "end_word", "first_byte", "end_byte")])
FINDINGS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("runs", T.ArrayType(RUN)),
    T.StructField("items", T.ArrayType(T.LongType())),
])
_ARROW_RUN = pa.struct([(f.name, pa.int64()) for f in RUN])


class ItemRuns:
    """The runs of words of some benchmark items, found by hash and confirmed by their bytes."""

    def __init__(self, ids: list[int | None], texts: list[str | None], window: int):
        self.words = Words(pa.array(texts, pa.string()), ALPHANUMERIC)
        first, last = self.words.windows(window, short=True)
        hashes = self.words.run_hashes(first, last)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.first, self.size = hashes[order], first[order], (last - first + 1)[order]
        self.sizes = np.unique(self.size)
        self.item = np.searchsorted(self.words.bounds, self.first, side="right") - 1
        self.ids = ids
        # One bit of evidence by the upper hash bits settles nearly all look-ups.
        self.seen = np.zeros(1 << 22, np.bool_)
        self.seen[hashes >> np.uint64(42)] = True
        self.known: dict[int, dict[bytes, set[int]]] = {}

    def items_of(self, value: int, run: bytes) -> set[int] | None:
        """Items that hold exactly this run; None if none does."""
        found = self.known.get(value)
        if found is None:
            if len(self.known) > 100_000:
                self.known.clear()
            found = {}
            lo, hi = (int(np.searchsorted(self.hashes, np.uint64(value), side)) for side in ("left", "right"))
            for k in range(lo, hi):
                found.setdefault(self.words.run_bytes(self.first[k], self.size[k]), set()).add(int(self.item[k]))
            self.known[value] = found
        return found.get(run)

    def scan(self, words: Words) -> tuple[np.ndarray, list[set[int]]]:
        """Which words of the texts are hit, and the items found in each text."""
        change = np.zeros(len(words) + 1, np.int64)
        items: list[set[int]] = [set() for _ in range(len(words.bounds) - 1)]
        for size in self.sizes:
            first, last = words.windows(int(size))
            hashes = words.run_hashes(first, last)
            likely = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
            place = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
            likely = likely[self.hashes[place] == hashes[likely]]
            texts = np.searchsorted(words.bounds, first[likely], side="right") - 1
            for start, value, text in zip(first[likely].tolist(), hashes[likely].tolist(), texts.tolist(), strict=True):
                found = self.items_of(value, words.run_bytes(start, size))
                if found:
                    items[text] |= found
                    change[start] += 1
                    change[start + size] -= 1
        return np.cumsum(change)[:-1] > 0, items


def _runs(words: Words, hit: np.ndarray) -> list[list[dict]]:
    """The hit words of each text as disjoint runs."""
    if not hit.any():
        return [[] for _ in range(len(words.bounds) - 1)]
    text_start = np.zeros(len(hit) + 1, np.bool_)
    text_start[words.bounds] = True
    before = np.concatenate([[False], hit[:-1]])
    after = np.concatenate([hit[1:], [False]])
    starts = np.flatnonzero(hit & (~before | text_start[:-1]))
    ends = np.flatnonzero(hit & (~after | text_start[1:]))
    out: list[list[dict]] = [[] for _ in range(len(words.bounds) - 1)]
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        text = int(np.searchsorted(words.bounds, start, side="right")) - 1
        base = int(words.bounds[text])
        out[text].append({"first_word": start - base, "end_word": end + 1 - base,
                          "first_byte": words.raw_range(start, text)[0], "end_byte": words.raw_range(end, text)[1]})
    return out


def _scanner(shared, text: str, findings: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        for batch in text_slices(batches, text):
            words = Words(batch.column(text), ALPHANUMERIC)
            hit, items = runs.scan(words)
            if findings in batch.schema.names:
                earlier = batch.column(findings).to_pylist()
                for k, old in enumerate(earlier):
                    for run in old["runs"]:
                        hit[words.bounds[k] + run["first_word"]:words.bounds[k] + run["end_word"]] = True
            else:
                earlier = [{"items": []}] * batch.num_rows
            found = [sorted({*old["items"], *(runs.ids[i] for i in new if runs.ids[i] is not None)})
                     for old, new in zip(earlier, items, strict=True)]
            column = pa.StructArray.from_arrays(
                [pa.array(words.counts, pa.int64()), pa.array(_runs(words, hit), pa.list_(_ARROW_RUN)),
                 pa.array(found, pa.list_(pa.int64()))], names=FINDINGS.names)
            kept = [name for name in batch.schema.names if name != findings]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), column], names=[*kept, findings])

    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10, findings: str = "findings",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct ``findings``: its words, the hit runs of words and the items found.

    Null and empty texts have no words and are never hit; an item without words
    or a repeated item changes nothing; an item without id hits, but is not
    listed.  An empty benchmark hits nothing.  A column of ``docs`` named like
    ``findings`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    out = docs.drop(findings)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(ItemRuns([r.id for r in rows], [r.text for r in rows], window))
        fields = [f for f in out.schema.fields if f.name != findings]
        out = out.mapInArrow(tidy(_scanner(shared, text, findings)), T.StructType([*fields, T.StructField(findings, FINDINGS)]))
        if block + 1 < blocks:
            # Written first, so that no task holds two blocks.
            out = stored(out, "findings")
    return out


def hit_words(findings: str = "findings"):
    """Number of words inside the hit runs."""
    return F.aggregate(f"{findings}.runs", F.lit(0).cast("long"), lambda n, run: n + run["end_word"] - run["first_word"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents in which no passage of the benchmark occurs, with their columns."""
    mark = free_name(docs, "findings")
    found = find_passages(docs, benchmark, text, findings=mark, **options)
    return found.where(F.size(f"{mark}.runs") == 0).drop(mark)


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """All documents, their texts without the hit runs of words."""
    mark = free_name(docs, "findings")
    found = find_passages(docs, benchmark, text, findings=mark, **options)

    @F.pandas_udf("string")
    def cut(texts, first, end):
        def one(value, starts, ends):
            data, at, left = value.encode(), 0, []
            for start, stop in zip(starts, ends, strict=True):
                left.append(data[at:start])
                at = stop
            return b"".join([*left, data[at:]]).decode()
        return texts.combine(first.combine(end, lambda a, b: (a, b)), lambda t, runs: one(t, *runs))

    changed = F.size(f"{mark}.runs") > 0
    clean = F.when(changed, cut(F.when(changed, F.col(text)).otherwise(""), f"{mark}.runs.first_byte", f"{mark}.runs.end_byte"))
    return found.withColumn(text, clean.otherwise(F.col(text))).drop(mark)


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document stands in the benchmark, and a digest of the items found in it."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    ids = F.array_sort(F.transform("findings.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", F.col("findings.n_words").alias("n_words"), hit_words().alias("n_hit"),
        F.size("findings.items").cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("findings.runs") > 0).alias("contaminated"))
