"""Scores the quality of documents with averaged word and character n-gram vectors.

Every word and every run of three or four bytes of a word has a learned vector
in a hashed table.  The mean of a document's vectors goes through one softmax
layer.  The model is fitted by stochastic gradient descent to a bounded sample of labels;
for scoring it shrinks to one number per table entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamtrail.llm.samples import hash_share, labelled_sample
from jamtrail.llm.tables import extended
from jamtrail.llm.text_batches import SPACED, Words, text_slices, tidy

_BITS = 17
_SIZES = (3, 4)


def _buckets(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (((hashes + np.uint32(kind)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)).astype(np.int32)


def text_features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Table entries of the words and of the n-grams, each with the bounds of the texts among them.

    A word that repeats the one before it counts as the entry 0 instead, so that
    repetition shows whatever the word is.
    """
    hashes = words.span_hashes(words.starts, words.ends)
    entries = _buckets((hashes >> np.uint64(32)).astype(np.uint32), 0)
    entries[1:][hashes[1:] == hashes[:-1]] = 0
    out = [(entries, words.bounds)]
    # Runs may begin or end with the zero byte between words, but don't cross it.
    data = words.data.astype(np.uint32)
    texts = np.append(words.starts, len(data))[words.bounds]
    for size in _SIZES:
        count = max(0, len(data) - size + 1)
        inside, value = np.ones(count, np.bool_), np.zeros(count, np.uint32)
        for k in range(size):
            value = value * np.uint32(0x01000193) + data[k:k + count]
            if 0 < k < size - 1:
                inside &= words.data[k:k + count] != 0
        places = np.flatnonzero(inside)
        out.append((_buckets(value[places], size), np.searchsorted(places, texts)))
    return out


def _weighted_entries(words: Words) -> tuple[np.ndarray, ...]:
    """Each text's distinct table entries and their weights in its mean.

    The entries are given as places in the last array, which holds those of all texts.
    """
    parts = text_features(words)
    texts = np.concatenate([np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) for _, bounds in parts])
    pairs, count = np.unique(texts << _BITS | np.concatenate([entries for entries, _ in parts]), return_counts=True)
    texts = pairs >> _BITS
    touched, place = np.unique(pairs & (1 << _BITS) - 1, return_inverse=True)
    weight = count / np.maximum(sum(np.diff(bounds) for _, bounds in parts), 1)[texts]
    return texts.astype(np.int32), place.astype(np.int32), weight.astype(np.float32), touched


class QualityModel:
    """Vectors of the table entries, and the softmax layer."""

    def __init__(self, width: int = 8):
        random = np.random.default_rng(11)
        self.vectors = random.uniform(-1 / width, 1 / width, (1 << _BITS, width)).astype(np.float32)
        self.layer = random.normal(0, 0.5, (width, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)

    def fit(self, texts: pa.Array, labels: np.ndarray, epochs: int = 10, batch_texts: int = 40, rate: float = 0.1) -> None:
        """Lower the cross entropy of the labels by stochastic gradient descent, with a rate of its own for each weight."""
        random = np.random.default_rng(5)
        order = random.permutation(len(labels))
        share = np.bincount(labels, minlength=2) / len(labels)
        batches = [(_weighted_entries(Words(texts.take(pa.array(own)), SPACED)), labels[own])
                   for own in np.split(order, np.arange(batch_texts, len(order), batch_texts))]
        squares = [np.full_like(w, 1e-8) for w in (self.vectors, self.layer, self.bias)]
        for _ in range(epochs):
            for number in random.permutation(len(batches)):
                (text, place, weight, touched), y = batches[number]
                mean = np.stack([np.bincount(text, weight * v[place], len(y)) for v in self.vectors[touched].T], axis=1)
                error = self.probabilities(mean) - np.eye(2)[y]
                error *= (0.5 / np.maximum(share, 1e-9))[y, None] / len(y)
                back = error @ self.layer.T
                slope = np.stack([np.bincount(place, weight * b[text], len(touched)) for b in back.T], axis=1)
                squares[0][touched] += slope ** 2
                self.vectors[touched] -= rate * slope / np.sqrt(squares[0][touched])
                for value, square, step in ((self.layer, squares[1], mean.T @ error), (self.bias, squares[2], error.sum(axis=0))):
                    square += step ** 2
                    value -= rate * step / np.sqrt(square)

    def probabilities(self, mean: np.ndarray) -> np.ndarray:
        """Softmax of the layer's outputs for mean vectors."""
        outputs = mean @ self.layer + self.bias
        powers = np.exp(outputs - outputs.max(axis=1, keepdims=True))
        return powers / powers.sum(axis=1, keepdims=True)

    def scorer(self) -> tuple[np.ndarray, float]:
        """The difference of both outputs for each table entry and for the bias, which is all that scoring needs."""
        return self.vectors @ (self.layer[:, 1] - self.layer[:, 0]), float(self.bias[1] - self.bias[0])


def _scores(words: Words, entry_values: np.ndarray, bias: float) -> np.ndarray:
    total, count = np.zeros(len(words.bounds) - 1), np.zeros(len(words.bounds) - 1)
    for entries, bounds in text_features(words):
        total += np.diff(np.concatenate([[0], np.cumsum(entry_values[entries], dtype=np.float64)])[bounds])
        count += np.diff(bounds)
    return 1 / (1 + np.exp(-total / np.maximum(count, 1) - bias))


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """A model fitted to a bounded sample of the labelled documents; see ``labelled_sample``."""
    model = QualityModel()
    texts, values = labelled_sample(docs, labels, label)
    if len(texts):
        model.fit(texts, values)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", column: str = "quality_score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text, higher for better ones.

    A null text or one without words has the score that the bias alone gives.
    An earlier column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.scorer())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            scores = _scores(Words(batch.column(text), SPACED), *shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, column])

    plain = docs.drop(column)
    return plain.mapInArrow(tidy(score), extended(plain, f"{column} double"))


def held_out_quality(doc_id: str = "doc_id") -> Column:
    """Documents whose labels never enter the fit."""
    return hash_share(doc_id, 5) == 0


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document by a model fitted to four fifths of the labels."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out_quality())
    scored = score_quality(docs, fit_quality_model(docs, labels))
    return scored.select("doc_id", held_out_quality().alias("held_out"), F.col("quality_score").alias("score"),
                         F.when(F.col("quality_score") >= 0.3, 1).otherwise(0).alias("predicted"))
