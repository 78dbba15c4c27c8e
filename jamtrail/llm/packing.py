"""Packs tokenized documents into as few sequences of a fixed capacity as possible.

Only the histogram of lengths is planned on the driver, and it has one number
per length whatever the number of documents.  Patterns of up to three lengths
that fill a sequence exactly are fitted to the histogram by non-negative least
squares; what rounding leaves over is packed best fit first, longest lengths
first.  Each piece then finds its place from its rank among the pieces of its
length, which takes no sort and no task that holds all of them.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from jamtrail.llm.tables import extended, free_name, stored
from jamtrail.llm.text_batches import SPACED, Words, text_slices, tidy, word_bytes

#: Words whose token ids a task remembers.
KNOWN_WORDS = 1_000_000
#: Numbers of earlier pieces, one per task and length, that every executor can hold.
SHARED_COUNTS = 1_000_000

_MARKS = ".,;:!?*$%&#"
_LOWER = word_bytes([], True)
_LOWER[0] = 0
_LETTER, _MARK = np.zeros(256, np.bool_), np.zeros(256, np.bool_)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
_MARK[list(_MARKS.encode())] = True

#: A pattern: pairs of a length and how often a sequence holds it, and the number of such sequences.
Pattern = tuple[list[tuple[int, int]], int]


class WordTokenizer:
    """Token ids of whole batches for a tokenizer that works word by word.

    The tokenizer has to lower-case texts, drop white space and never join a
    letter with white space or punctuation.  Then each distinct word is encoded
    once, and plain words need the vocabulary's merges alone.
    """

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        letters = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))
        marks = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_marks = {ord(c): marks.pre_tokenize_str(c)[0][0] for c in letters}
        self.plain = re.compile(f"[{letters}]+|[{_MARKS}]+")
        self.end = np.array([end_id], np.uint32)
        self._forget()

    def _forget(self) -> None:
        """Start with the end of a text as the only known word."""
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.sizes = self.end, np.ones(1, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = [[t.id for t in self.merge(w.translate(self.byte_marks))] if self.plain.fullmatch(w) else None for w in words]
        others = [k for k, found in enumerate(ids) if found is None]
        for k, found in zip(others, self.tokenizer.encode_batch([words[k] for k in others], add_special_tokens=False), strict=True):
            ids[k] = found.ids
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.numbers = np.insert(self.numbers, at, len(self.sizes) + np.arange(len(words)))
        self.sizes = np.append(self.sizes, np.fromiter(map(len, ids), np.int64, len(ids)))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.uint32))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, with the end behind each, and their number for each text."""
        plain = pc.fill_null(texts.cast(pa.large_binary()), b"")
        data = b"\n".join([*plain.to_pylist(), b""])
        joined = np.frombuffer(data, np.uint8)
        ends = np.cumsum(pc.binary_length(plain).to_numpy() + 1)
        # Spaces between letters and punctuation change no id and leave fewer distinct words.
        apart = np.flatnonzero(_LETTER[joined[:-1]] & _MARK[joined[1:]]) + 1
        spaced = np.insert(joined if b"<|" in data else _LOWER[joined], apart, 32)
        offsets = np.concatenate([[0], ends + np.searchsorted(apart, ends)]).astype(np.int64)
        words = Words(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(spaced)]), SPACED)
        kinds, first, kind = np.unique(words.span_hashes(words.starts, words.ends), return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        place = np.searchsorted(self.hashes, kinds)
        new = np.append(self.hashes, np.uint64(0))[place] != kinds
        text = np.searchsorted(words.bounds, first[new], side="right") - 1
        spans = [(offsets[t] + a, offsets[t] + b) for t, (a, b) in zip(text, map(words.raw_range, first[new], text), strict=True)]
        self._learn(kinds[new], [spaced[a:b].tobytes().decode() for a, b in spans])
        number = self.numbers[np.searchsorted(self.hashes, kinds)]
        # The end of each text is one more word.
        order = np.insert(number[kind], words.bounds[1:], 0)
        lengths = self.sizes[order]
        shift = (np.cumsum(self.sizes) - self.sizes)[order] - (np.cumsum(lengths) - lengths)
        ids = self.ids[np.arange(lengths.sum()) + np.repeat(shift, lengths)]
        return ids, np.add.reduceat(lengths, words.bounds[:-1] + np.arange(len(texts)))


def _piece_maker(shared, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(shared.value, end_id)
        for batch in text_slices(batches, "text"):
            tokens, sizes = tokenizer.encode(batch.column("text"))
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(batch.num_rows), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(sizes[row] - number * capacity, capacity)
            offsets = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
            data = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(number), pa.array(number * capacity), pa.array(length), data],
                names=["doc_id", "piece", "start", "length", "ids"])

    return cut


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of each text, ``end_id`` behind them, in pieces of at most ``capacity``.

    Columns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (unsigned 32-bit numbers, little-endian).  Only the last piece of a text is
    shorter than ``capacity``.  A null or empty text is ``end_id`` alone.  The
    tokenizer must fit ``WordTokenizer``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        tidy(_piece_maker(shared, capacity, end_id)), f"doc_id {kind}, piece long, start long, length long, ids binary")


def full_patterns(counts: np.ndarray, capacity: int) -> np.ndarray:
    """All sets of one to three present lengths that add up to ``capacity``; 0 stands for none."""
    a, b = np.mgrid[0:capacity + 1, 0:capacity + 1].astype(np.int32)
    c = capacity - a - b
    there = np.append(counts > 0, False)
    there[0] = True
    fits = (a >= b) & (b >= c) & (c >= 0)
    fits &= there[a] & there[b] & there[np.maximum(c, 0)]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, sweeps: int = 20) -> np.ndarray:
    """Non-negative repeats whose lengths come closest to ``counts`` by least squares.

    Each step gives one pattern its best repeat with the others fixed.
    """
    left = counts.astype(float).tolist()
    repeats = [0.0] * len(patterns)
    rows = patterns.tolist()
    norms = [float(sum(row.count(x) for x in row if x)) for row in rows]
    before = float("inf")
    for _ in range(sweeps):
        for k, (a, b, c) in enumerate(rows):
            left[0] = 0.0
            step = (left[a] + left[b] + left[c]) / norms[k]
            step = max(step, -repeats[k])
            if step:
                repeats[k] += step
                left[a] -= step
                left[b] -= step
                left[c] -= step
        left[0] = 0.0
        error = sum(x * x for x in left)
        if error > 0.9 * before or error < 1:
            break
        before = error
    return np.array(repeats)


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Pack the longest lengths first, each into the fullest sequences that still hold it."""
    open_: dict[int, list[Pattern]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for free in sorted(f for f in open_ if f >= length):
            each = free // length
            while left and open_[free]:
                pattern, number = open_[free].pop()
                filled, rest = (number, 0) if left >= number * each else divmod(left, each)
                if filled:
                    open_[free - each * length].append(([*pattern, (length, each)], filled))
                if rest:
                    open_[free - rest * length].append(([*pattern, (length, rest)], 1))
                if untouched := number - filled - bool(rest):
                    open_[free].append((pattern, untouched))
                left -= filled * each + rest
        each = capacity // length
        filled, rest = divmod(left, each)
        if filled:
            open_[capacity - each * length].append(([(length, each)], filled))
        if rest:
            open_[capacity - rest * length].append(([(length, rest)], 1))
    return [p for group in open_.values() for p in group]


def plan(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns that hold every piece of the histogram ``counts`` (by length) once."""
    left = counts.astype(np.int64).copy()
    patterns = full_patterns(left, capacity)
    repeats = np.rint(fit_repeats(patterns, left)).astype(np.int64)
    out: list[Pattern] = []
    for k in np.argsort(-repeats, kind="stable").tolist():
        if not repeats[k]:
            break
        lengths, often = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        number = min(int(repeats[k]), *(left[lengths] // often).tolist())
        if number:
            left[lengths] -= number * often
            out.append((list(zip(lengths.tolist(), often.tolist(), strict=True)), number))
    return out + best_fit(left, capacity)


class Places:
    """Where the pieces of each length go, by their rank among them."""

    def __init__(self, patterns: list[Pattern]):
        rows, used, sequence = [], defaultdict(int), 0
        for pattern, number in patterns:
            offset = 0
            for length, often in pattern:
                for _ in range(often):
                    rows.append((length, used[length], sequence, offset))
                    used[length] += number
                    offset += length
            sequence += number
        table = np.array(sorted(rows), np.int64).reshape(-1, 4)
        self.keys = (table[:, 0] << 48) + table[:, 1]
        self.rank, self.sequence, self.offset = table[:, 1], table[:, 2], table[:, 3]

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, (length << 48) + rank, side="right") - 1
        return self.sequence[at] + rank - self.rank[at], self.offset[at]


def _numbered(names: list[str]):
    """Adds the task and the rank of each piece among those of its length in the task, as columns of these names."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(0, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            seen = np.append(seen, np.zeros(max(0, int(length.max(initial=0)) + 1 - len(seen)), np.int64))
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered)
            rank += seen[length]
            seen += np.bincount(length, minlength=len(seen))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), task, np.int32)), pa.array(rank)],
                                             names=[*batch.schema.names, *names])

    return number


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed by their column ``length`` (1 to ``capacity``).

    The pieces of a sequence follow each other without gaps from offset 0.
    Earlier columns of those names are replaced.  Pieces stay where they lie: what
    each task must know of the tasks before it is one small table for all.
    """
    spark, pieces = pieces.sparkSession, pieces.drop("sequence_id", "offset")
    task, task_rank, before = (free_name(pieces, name) for name in ("task", "task_rank", "before"))
    numbered = stored(pieces.mapInArrow(tidy(_numbered([task, task_rank])), extended(pieces, f"{task} int, {task_rank} long")), "pieces")
    per_task = numbered.groupBy(task, "length").agg(F.count("*").alias("n"))
    counts, tasks = np.zeros(capacity + 1, np.int64), 0
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n"), F.count("*").alias("tasks")).collect():
        counts[row["length"]] = row["n"]
        tasks += row["tasks"]
    places = spark.sparkContext.broadcast(Places(plan(counts, capacity)))
    earlier = Window.partitionBy("length").orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(task, "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    ranked = numbered.join(F.broadcast(offsets) if tasks <= SHARED_COUNTS else offsets, [task, "length"])
    ranked = ranked.select(*pieces.columns, (F.col(task_rank) + F.col(before)).alias(free_name(pieces, "rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.value.find(batch.column("length").to_numpy(), batch.columns[-1].to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return ranked.mapInArrow(tidy(place), extended(pieces, "sequence_id long, offset long"))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    pieces = tokenized_pieces(spark.read.parquet(f"{base}/documents.parquet"), default_tokenizer())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
