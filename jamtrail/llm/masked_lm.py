"""Scores documents by how well each word fits between its neighbours.

A small network predicts every word from the two words on either side.  The
sum of the log-probabilities of a document's words, each as if it were masked,
is the document's pseudo-likelihood: fluent text has a high mean, word salad a
low one.

Word counts over the whole corpus choose the vocabulary and give the network its
starting point, the frequency of each word.  The vocabulary grows with the
distinct words: frequent words have ids of their own, rarer ones share some, and
of the probability of a shared id each word has the part that its count has in
the count of the id.  Every task then trains on its own part of the corpus, all
parts are used, and the weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamtrail.llm.tables import extended, stored
from jamtrail.llm.text_batches import ALPHANUMERIC, Words, text_slices, tidy

#: A scan looks up the counts of about this many words at most, which bounds what a task holds of them.
WORDS_AT_ONCE = 1 << 23
_OFFSETS = (-2, -1, 1, 2)
_CHUNK = 1 << 14


def group_count(distinct: int) -> int:
    """Groups of ids, and ids in each group, for so many distinct words.

    Words are predicted by group and then within the group, so that a step costs
    the sum and not the product.  The ids grow with the root of the distinct
    words, as most of those are too rare to learn weights from.
    """
    return max(32, ceil((64 * distinct) ** 0.25))


def shared_ids(groups: int) -> int:
    """The last ids, which all words that are not frequent share by hash."""
    return groups * groups // 4


def _hashes(words: Words) -> np.ndarray:
    return words.span_hashes(words.starts, words.ends).view(np.int64)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)`` for the hash of every word of all texts."""
    def combined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        words, place = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
        return words, np.bincount(place, np.concatenate([n for _, n in parts]), len(words)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in text_slices(batches, text):
            own = np.unique(_hashes(Words(batch.column(text), ALPHANUMERIC)), return_counts=True)
            held.append(own)
            size += len(own[0])
            if size > 1_000_000:
                held = [combined(held)]
                size = len(held[0][0])
                if size > 500_000:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, held[0])], names=["word", "n"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, combined(held))], names=["word", "n"])

    return docs.select(text).mapInArrow(tidy(count), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WindowNetwork:
    """Predicts a word id from the ids around it."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray, width: int = 16):
        """``frequent`` are the hashes of the words with ids of their own, ``counts`` the occurrences of all ids by group."""
        self.order = np.argsort(frequent)
        self.frequent = frequent[self.order]
        self.groups, self.size = len(counts), counts.size
        self.first_shared = self.size - shared_ids(self.groups)
        #: Log-share that a word seen once has in its shared id; all words that were never seen count as one such word.
        self.single = -np.log(counts.ravel()[self.first_shared:] + 1.0)
        random = np.random.default_rng(17)
        share = counts + 1.0
        # The last row of "groups" and "words" is the bias.  Outputs are logarithms to base 2, whose powers cost half.
        self.weights = {
            "inputs": random.normal(0, 0.1, (len(_OFFSETS), self.size + 1, width)).astype(np.float32),
            "groups": np.zeros((width + 1, self.groups), np.float32),
            "words": np.zeros((self.groups, width + 1, self.groups), np.float32),
        }
        self.weights["inputs"][:, self.size] = 0
        self.weights["groups"][-1] = np.log2(share.sum(axis=1) / share.sum())
        self.weights["words"][:, -1] = np.log2(share / share.sum(axis=1, keepdims=True))

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        shared = self.first_shared + hashes % (self.size - self.first_shared)
        if not len(self.frequent):
            return shared
        place = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[place] == hashes, self.order[place], shared)

    def contexts(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The ids around each word; places beyond its text have the number ``size``."""
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        out = np.full((len(_OFFSETS), len(ids)), self.size, np.int32)
        for around, offset in zip(out, _OFFSETS, strict=True):
            here, there = (slice(-offset, None), slice(None, offset)) if offset < 0 else (slice(None, -offset), slice(offset, None))
            around[here] = np.where(text[here] == text[there], ids[there], self.size)
        return out

    def step(self, ids: np.ndarray, contexts: np.ndarray, squares: dict[str, np.ndarray] | None = None, rate: float = 0.05) -> np.ndarray:
        """Log-probabilities of the ids; with ``squares``, also one gradient step."""
        w = self.weights
        order = np.argsort((ids // self.groups).astype(np.int16), kind="stable")
        (group, word), contexts = np.divmod(ids[order], self.groups), contexts[:, order]
        hidden = np.ones((len(ids), w["groups"].shape[0]), np.float32)
        hidden[:, :-1] = np.tanh(sum(table.take(around, axis=0) for table, around in zip(w["inputs"], contexts, strict=True)))
        by_group = hidden @ w["groups"]
        logs = _predict(by_group, group, bool(squares))
        bounds = np.searchsorted(group, np.arange(self.groups + 1))
        slopes = {name: np.zeros_like(value) for name, value in w.items()} if squares else {}
        back = by_group @ w["groups"].T if squares else None
        for g in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[g], bounds[g + 1])
            within = hidden[own] @ w["words"][g]
            logs[own] += _predict(within, word[own], bool(squares))
            if squares:
                slopes["words"][g] = hidden[own].T @ within
                back[own] += within @ w["words"][g].T
        if squares:
            slopes["groups"] = hidden.T @ by_group
            back = (back * (1 - hidden ** 2))[:, :-1]
            columns = np.arange(back.shape[1])
            for slope, around in zip(slopes["inputs"], contexts, strict=True):
                places = around[:, None] * back.shape[1] + columns
                slope[:] = np.bincount(places.ravel(), back.ravel(), slope.size).reshape(slope.shape)
                slope[self.size] = 0
            for name, slope in slopes.items():
                slope /= len(ids)
                squares[name] += slope ** 2
                slope /= np.sqrt(squares[name])
                slope *= rate
                w[name] -= slope
        out = np.empty(len(ids))
        out[order] = logs * np.log(2)
        return out

    def flat(self) -> np.ndarray:
        return np.concatenate([value.ravel() for value in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        for name, value in self.weights.items():
            self.weights[name], flat = flat[:value.size].reshape(value.shape).astype(np.float32), flat[value.size:]


def _predict(outputs: np.ndarray, right: np.ndarray, slopes: bool) -> np.ndarray:
    """Logarithms to base 2 of the probabilities of the right columns; with ``slopes``, those replace the outputs."""
    rows = np.arange(len(right))
    np.clip(outputs, -100, 100, out=outputs)
    logs = outputs[rows, right]
    np.exp2(outputs, out=outputs)
    total = outputs.sum(axis=1)
    if slopes:
        outputs /= total[:, None]
        outputs[rows, right] -= 1
    return logs - np.log2(total)


def _average_chunks(rows: pd.DataFrame) -> pd.DataFrame:
    mean = np.average([np.frombuffer(v, np.float32) for v in rows["weights"]], axis=0, weights=rows["n"])
    return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "part": rows["part"].iloc[:1] // 64, "weights": [mean.astype(np.float32).tobytes()], "n": [rows["n"].sum()]})


class FluencyModel(NamedTuple):
    """A network, and ``(word, n)`` for the hashes of the words it was trained on."""
    network: WindowNetwork
    counts: DataFrame


def fit_network(docs: DataFrame, text: str = "text", rounds: int = 1, batch_words: int = 16384) -> FluencyModel:
    """A network trained on all words of all texts, in steps that grow up to ``batch_words``."""
    counts = stored(word_counts(docs, text), "word-counts")
    groups = group_count(counts.count())
    shared = shared_ids(groups)
    first_shared = groups * groups - shared
    top = counts.orderBy(F.desc("n"), "word").limit(first_shared).collect()
    frequent = np.array([r["word"] for r in top], np.int64)
    occurrences = np.zeros(groups * groups, np.int64)
    for row in counts.groupBy(F.pmod("word", F.lit(shared)).alias("id")).agg(F.sum("n").alias("n")).collect():
        occurrences[first_shared + row["id"]] = row["n"]
    occurrences[:len(top)] = [r["n"] for r in top]
    np.subtract.at(occurrences, first_shared + frequent % shared, occurrences[:len(top)])
    network = WindowNetwork(frequent, occurrences.reshape(groups, groups))
    fields = "chunk long, part long, weights binary, n long"
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(network)

        def train(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, seen = WindowNetwork.__new__(WindowNetwork), 0
            own.__dict__.update(shared.value.__dict__, weights={k: v.copy() for k, v in shared.value.weights.items()})
            squares = {name: np.full_like(value, 1e-6) for name, value in own.weights.items()}
            random = np.random.default_rng(19)
            for batch in text_slices(batches, text):
                words = Words(batch.column(text), ALPHANUMERIC)
                ids = own.ids(_hashes(words))
                contexts = own.contexts(ids, words.bounds)
                order = random.permutation(len(ids))
                while len(order):
                    part, order = np.split(order, [min(len(order), batch_words, 1024 + seen // 32)])
                    own.step(ids[part], contexts[:, part], squares)
                    seen += len(part)
            if seen:
                flat = own.flat()
                chunks = [flat[k:k + _CHUNK].tobytes() for k in range(0, len(flat), _CHUNK)]
                task = TaskContext.get().partitionId()
                yield pa.RecordBatch.from_pydict({"chunk": range(len(chunks)), "part": [task] * len(chunks), "weights": chunks, "n": [seen] * len(chunks)},
                                                 pa.schema([("chunk", pa.int64()), ("part", pa.int64()), ("weights", pa.binary()), ("n", pa.int64())]))

        trained = stored(docs.select(text).mapInArrow(tidy(train), fields), "trained-parts")
        # Means over 64 tasks at a time keep every group small, however many tasks there are.
        while trained.agg(F.countDistinct("part")).first()[0] > 1:
            trained = stored(trained.groupBy("chunk", F.expr("part div 64").alias("parts")).applyInPandas(_average_chunks, fields), "trained-parts")
        rows = trained.orderBy("chunk").collect()
        if rows:
            network.load(np.concatenate([np.frombuffer(r["weights"], np.float32) for r in rows]))
    return FluencyModel(network, counts)


class RepeatedWords:
    """Adds, to the log-shares of words seen once, the logarithms of the counts of those seen more often."""

    def __init__(self, rows: pa.Table):
        words = rows.column("word").to_numpy()
        order = np.argsort(words)
        self.words, self.logs = words[order], np.log(rows.column("n").to_numpy()[order]).astype(np.float32)

    def log_counts(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes))
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[place] == hashes, self.logs[place], 0.0)


def score_fluency(docs: DataFrame, model: FluencyModel, text: str = "text", column: str = "fluency", words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """``docs`` with a struct ``fluency``: ``n_words``, and ``log_likelihood``, the sum over the words of each whole text.

    A null text or one without words has 0 in both.  An earlier column of that
    name is replaced.  Where more than ``words_at_once`` words repeat, further
    scans add the counts of the rest.
    """
    context = docs.sparkSession.sparkContext
    network = context.broadcast(model.network)
    repeated = model.counts.where("n > 1")
    scans = repeated.count() // words_at_once + 1

    def scorer(counts, first: bool):
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, text):
                words = Words(batch.column(text), ALPHANUMERIC)
                hashes = _hashes(words)
                ids = network.value.ids(hashes)
                logs, shared = np.zeros(len(ids)), np.flatnonzero(ids >= network.value.first_shared)
                if first:
                    contexts = network.value.contexts(ids, words.bounds)
                    for start in range(0, len(ids), 1 << 15):
                        part = slice(start, start + (1 << 15))
                        logs[part] = network.value.step(ids[part], contexts[:, part])
                    logs[shared] += network.value.single[ids[shared] - network.value.first_shared]
                logs[shared] += counts.value.log_counts(hashes[shared])
                sums = np.diff(np.concatenate([[0], np.cumsum(logs)])[words.bounds])
                kept = batch
                if not first:
                    sums += batch.column(column).field("log_likelihood").to_numpy()
                    kept = batch.drop_columns([column])
                result = pa.StructArray.from_arrays([pa.array(words.counts, pa.int64()), pa.array(sums)], names=["n_words", "log_likelihood"])
                yield pa.RecordBatch.from_arrays([*kept.columns, result], names=[*kept.schema.names, column])
        return score

    plain = docs.drop(column)
    schema = extended(plain, f"{column} struct<n_words:bigint,log_likelihood:double>")
    out = plain
    for scan in range(scans):
        counts = context.broadcast(RepeatedWords(repeated.where(F.pmod("word", F.lit(scans)) == scan).toArrow()))
        # Stored between scans, so that no task holds the counts of two.
        out = (stored(out, "fluency") if scan else out).mapInArrow(tidy(scorer(counts, not scan)), schema)
    return out


def document_fluency(spark: SparkSession, base: str) -> DataFrame:
    """The pseudo-likelihood of every document, whole and per word, by a network trained on all of them."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    scored = score_fluency(docs, fit_network(docs))
    total, words = F.col("fluency.log_likelihood"), F.col("fluency.n_words")
    return scored.select("doc_id", words.alias("n_words"), total.alias("log_likelihood"), F.try_divide(total, words).alias("mean_log_likelihood"))
