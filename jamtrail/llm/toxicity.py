"""Finds toxic passages with a linear-chain conditional random field over words.

Document labels teach which words to tag: words, or beginnings of words, that
stand in toxic documents far more often than in others.  The field learns from
the tagged words with features of each word and its neighbours.  Forward and
backward passes give each word's probability of being toxic; together they give
the score of the document and the offending passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamtrail.llm.samples import hash_share, labelled_sample
from jamtrail.llm.tables import extended
from jamtrail.llm.text_batches import ALPHANUMERIC, Words, mix, text_slices, tidy, word_groups

_BITS = 18
_PREFIXES = (4, 5, 6)


def _word_hashes(words: Words, kind: int) -> np.ndarray:
    """Hashes of the words (kind 0) or of their beginnings of one length."""
    ends = words.ends if kind == 0 else np.minimum(words.ends, words.starts + _PREFIXES[kind - 1])
    return words.span_hashes(words.starts, ends)


def word_features(words: Words) -> np.ndarray:
    """Numbers of the features of each word: itself, its beginnings, and the words before and behind it."""
    own = [_word_hashes(words, kind) for kind in range(len(_PREFIXES) + 1)]
    before, behind = np.zeros_like(own[0]), np.zeros_like(own[0])
    before[1:], behind[:-1] = own[0][:-1], own[0][1:]
    full = words.bounds[:-1][words.counts > 0]
    before[full] = 0
    behind[words.bounds[1:][words.counts > 0] - 1] = 0
    return np.stack([(mix(h + np.uint64(k)) >> np.uint64(64 - _BITS)).astype(np.int32) for k, h in enumerate([*own, before, behind])])


def tag_words(hashes: Iterable[np.ndarray], bounds: np.ndarray, labels: np.ndarray, least: int = 5, share: float = 0.015,
              ratio: float = 15.0) -> np.ndarray:
    """Which words of toxic texts are toxic themselves.

    ``hashes`` are those of the words and of their beginnings.  Toxic are words
    that stand, or whose beginning stands, in at least ``least`` toxic texts and
    a ``share`` of them, and ``ratio`` times as often there as in others.
    """
    least = max(least, int(share * (labels == 1).sum()))
    text = np.repeat(np.arange(len(labels)), np.diff(bounds))
    tagged = np.zeros(len(text), np.bool_)
    for own in hashes:
        kinds, kind = np.unique(own, return_inverse=True)
        once = np.unique(kind.astype(np.int64) * len(labels) + text)
        toxic = labels[once % len(labels)] == 1
        held = [np.bincount((once // len(labels))[side], minlength=len(kinds)) for side in (toxic, ~toxic)]
        # A few more texts without the word keep rare words from looking toxic.
        rates = held[0] / max(1, (labels == 1).sum()), (held[1] + 3) / max(1, (labels == 0).sum())
        tagged |= ((held[0] >= least) & (rates[0] >= ratio * rates[1]))[kind]
    return tagged & (labels[text] == 1)


def _ratios(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """The series r[t] = (a[t] r[t-1] + b[t]) / (c[t] r[t-1] + d[t]), from r = 0.

    The steps of many equal stretches are combined side by side, then the
    stretches are joined, which needs few NumPy calls for a long series.
    """
    size = len(a)
    length = max(1, int(size ** 0.5))
    number = -(-size // length)
    padded = [np.append(x, np.ones(number * length - size)).reshape(number, length).T for x in (a, b, c, d)]
    p, q, r, s = np.ones(number), np.zeros(number), np.zeros(number), np.ones(number)
    for a, b, c, d in zip(*padded, strict=True):
        p, q, r, s = a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s
        scale = 1 / (p + q + r + s)
        p, q, r, s = p * scale, q * scale, r * scale, s * scale
    entry, value = np.empty(number), 0.0
    for k, (w, x, y, z) in enumerate(zip(p.tolist(), q.tolist(), r.tolist(), s.tolist(), strict=True)):
        entry[k] = value
        value = (w * value + x) / (y * value + z)
    out = np.empty((length, number))
    for k, (a, b, c, d) in enumerate(zip(*padded, strict=True)):
        entry = (a * entry + b) / (c * entry + d)
        out[k] = entry
    return out.T.ravel()[:size]


class ToxicField:
    """Weights of the features, and of each pair of neighbouring tags."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(_PREFIXES) + 3, 1 << _BITS), np.float32)
        self.bias = -9.0
        self.steps = np.zeros((2, 2))
        self.scale = np.array([1.0, 0.0])

    def passes(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each word: evidence, and odds of a toxic tag by the words up to it and by those behind it."""
        score = np.full(features.shape[1], self.bias)
        for weights, feature in zip(self.weights, features, strict=True):
            score += weights[feature]
        evidence = np.exp(np.clip(score, -20, 20))
        move = np.exp(self.steps)
        full = np.diff(bounds) > 0
        first, last = bounds[:-1][full], bounds[1:][full] - 1
        a, b = evidence * move[1, 1], evidence * move[0, 1]
        c, d = np.full(len(a), move[1, 0]), np.full(len(a), move[0, 0])
        a[first], b[first], c[first], d[first] = 0, evidence[first], 0, 1
        forward = _ratios(a, b, c, d)
        behind = np.append(evidence[1:], 1)
        a, b = behind * move[1, 1], np.full(len(a), move[1, 0])
        c, d = behind * move[0, 1], np.full(len(a), move[0, 0])
        a[last], b[last], c[last], d[last] = 0, 1, 0, 1
        backward = _ratios(*(x[::-1] for x in (a, b, c, d)))[::-1]
        return evidence, forward, backward

    def probabilities(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability that each word is toxic."""
        if not features.shape[1]:
            return np.zeros(0)
        _, forward, backward = self.passes(features, bounds)
        odds = forward * backward
        return odds / (1 + odds)

    def document_scores(self, toxic: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 by the expected number of toxic words; 0 without words."""
        expected = np.diff(np.concatenate([[0], np.cumsum(toxic)])[bounds])
        scores = 1 / (1 + np.exp(-self.scale[0] * np.log(np.maximum(expected, 1e-3)) - self.scale[1]))
        return np.where(np.diff(bounds) > 0, scores, 0)

    def calibrate(self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> None:
        """Fit the scale of the scores to the documents' own labels by logistic regression."""
        expected = np.zeros(len(labels))
        for text in np.flatnonzero(np.diff(bounds)):
            own = features[:, bounds[text]:bounds[text + 1]]
            expected[text] = self.probabilities(own, np.array([0, own.shape[1]])).sum()
        inputs = np.stack([np.log(np.maximum(expected, 1e-3)), np.ones(len(labels))])
        for _ in range(30):
            scores = 1 / (1 + np.exp(-self.scale @ inputs))
            curve = (inputs * (scores * (1 - scores))) @ inputs.T + 0.1 * np.eye(2)
            self.scale += np.linalg.solve(curve, inputs @ (labels - scores) - 0.1 * self.scale)

    def fit(self, features: np.ndarray, bounds: np.ndarray, tags: np.ndarray, epochs: int = 8, batch_texts: int = 100,
            rate: float = 0.3) -> None:
        """Raise the likelihood of the tags by gradient steps over groups of texts."""
        texts = len(bounds) - 1
        squares, random = np.full_like(self.weights, 1e-4), np.random.default_rng(3)
        for _ in range(epochs):
            for start in random.permutation(np.arange(0, texts, batch_texts)):
                part = bounds[start:min(texts, start + batch_texts) + 1]
                own, y = features[:, part[0]:part[-1]], tags[part[0]:part[-1]].astype(float)
                if not len(y):
                    continue
                evidence, forward, backward = self.passes(own, part - part[0])
                odds = forward * backward
                error = y - odds / (1 + odds)
                for k, feature in enumerate(own):
                    slope = np.bincount(feature, error, 1 << _BITS) / batch_texts
                    squares[k] += slope ** 2
                    self.weights[k] += rate * slope / np.sqrt(squares[k])
                self.bias += 0.05 * error.sum() / np.sqrt(len(y))
                inner = np.ones(len(y), np.bool_)
                inner[part[:-1][np.diff(part) > 0] - part[0]] = False
                inner = np.flatnonzero(inner)
                sides = np.stack([np.ones(len(inner)), forward[inner - 1]]), np.stack([np.ones(len(inner)), (evidence * backward)[inner]])
                pairs = np.exp(self.steps)[:, :, None] * sides[0][:, None] * sides[1][None]
                expected = (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)
                seen = np.bincount((2 * y[inner - 1] + y[inner]).astype(int), minlength=4).reshape(2, 2)
                self.steps = np.clip(self.steps + 0.05 * (seen - expected) / np.sqrt(len(y)), -6, 6)


def fit_toxic_field(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicField:
    """A field fitted to a bounded sample of the labelled documents; see ``labelled_sample``."""
    field = ToxicField()
    texts, values = labelled_sample(docs, labels, label)
    if len(texts):
        counts, features = zip(*((words.counts, word_features(words)) for words in word_groups(texts, ALPHANUMERIC)), strict=True)
        bounds, features = np.concatenate([[0], np.cumsum(np.concatenate(counts))]), np.concatenate(features, axis=1)
        hashes = (np.concatenate([_word_hashes(words, kind) for words in word_groups(texts, ALPHANUMERIC)])
                  for kind in range(len(_PREFIXES) + 1))
        field.fit(features, bounds, tag_words(hashes, bounds, values))
        field.calibrate(features, bounds, values)
    return field


def score_toxicity(docs: DataFrame, field: ToxicField, text: str = "text", column: str = "toxicity", threshold: float = 0.5) -> DataFrame:
    """``docs`` with a struct ``toxicity`` of a ``score`` from 0 to 1 and ``passages``.

    The score rises with the expected number of toxic words; a null text or one
    without words has 0.  Passages are runs of words that are each toxic with at
    least ``threshold``, as first and last-plus-one character.  An earlier
    column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            words = Words(batch.column(text), ALPHANUMERIC)
            toxic = shared.value.probabilities(word_features(words), words.bounds)
            scores = shared.value.document_scores(toxic, words.bounds)
            passages: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            hits = np.flatnonzero(toxic >= threshold)
            owners = np.searchsorted(words.bounds, hits, side="right") - 1
            before = (-2, -1)
            for word, owner in zip(hits.tolist(), owners.tolist(), strict=True):
                start, end = words.raw_range(word, owner)
                if before == (word - 1, owner):
                    passages[owner][-1]["end"] = end
                else:
                    passages[owner].append({"start": start, "end": end})
                before = (word, owner)
            for owner in np.unique(owners).tolist():
                data = batch.column(text)[owner].as_py().encode()
                at = chars = 0
                for passage in passages[owner]:
                    for side in ("start", "end"):
                        chars += len(data[at:passage[side]].decode())
                        at, passage[side] = passage[side], chars
            result = pa.StructArray.from_arrays([pa.array(scores), pa.array(passages, pa.list_(kind))], names=["score", "passages"])
            yield pa.RecordBatch.from_arrays([*batch.columns, result], names=[*batch.schema.names, column])

    plain = docs.drop(column)
    return plain.mapInArrow(tidy(score), extended(
        plain, f"{column} struct<score:double,passages:array<struct<start:bigint,end:bigint>>>"))


def held_out_toxicity(doc_id: str = "doc_id") -> Column:
    """Documents whose labels never enter the fit."""
    return hash_share(doc_id, 4) == 2


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document by a field fitted to three quarters of the labels."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out_toxicity())
    scored = score_toxicity(docs, fit_toxic_field(docs, labels))
    score = F.col("toxicity.score")
    return scored.select("doc_id", held_out_toxicity().alias("held_out"), score.alias("score"),
                         F.when(score >= 0.3, 1).otherwise(0).alias("predicted"), "toxicity.passages")
