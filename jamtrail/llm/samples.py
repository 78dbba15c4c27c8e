"""Bounded samples of labelled documents that classifiers are fitted on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamtrail.llm.text_batches import ALPHANUMERIC, word_groups

#: Documents per label value, and the longest text in bytes, that a fit uses.
SAMPLE_PER_LABEL = 2000
SAMPLE_TEXT_BYTES = 40_000


def hash_share(doc_id: str, shares: int) -> Column:
    """A number from 0 to ``shares`` - 1 that depends on the id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % shares


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int = SAMPLE_PER_LABEL,
                    text_bytes: int = SAMPLE_TEXT_BYTES) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels (0 or 1) of at most ``per_label`` documents of each value.

    ``docs`` and ``labels`` share ``doc_id``.  The documents are chosen by a hash
    of their ids, so the sample does not change between runs.  Null labels and
    texts don't count; of several labels of a document the highest does.  Only
    one of several near copies enters, as copies would pass off their rare words
    as typical.
    """
    clean = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = None
    for value in (0, 1):
        some = clean.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = some if chosen is None else chosen.union(some)
    rows = (docs.select("doc_id", "text").where(F.octet_length("text").between(1, text_bytes))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text").toArrow().sort_by("doc_id"))
    texts = rows.column("text").cast(pa.string()).combine_chunks()
    lowest = np.full(len(texts), 2**64 - 1, np.uint64)
    done = 0
    for words in word_groups(texts, ALPHANUMERIC):
        first, last = words.windows(5, short=True)
        bounds = np.searchsorted(first, words.bounds)
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            lowest[done + full] = np.minimum.reduceat(words.run_hashes(first, last), bounds[full])
        done += len(bounds) - 1
    single = np.sort(np.unique(lowest, return_index=True)[1])
    return texts.take(pa.array(single)), rows.column("label").to_numpy().astype(np.int64)[single]
