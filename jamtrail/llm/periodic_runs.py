"""Finds passages that repeat themselves word for word, and collapses them.

A run is a stretch of words that equals itself shifted by its period, at least
twice the period long and at least ``shortest`` words, and that no neighbouring
word extends.  The period is the smallest one of the stretch.

A run matches its own copy one period on over at least half of ``shortest``
words, and over at least one period.  So the k-grams of that length, for longer
periods of twice, four times, ... the length, are indexed within each text, and
two occurrences of a k-gram whose distance may be a period seed a match.  Each
match is extended as far as it goes on its diagonal.  A table of the furthest
word covered at each distance keeps a match from being extended again.

Where a k-gram itself repeats within half its length, only the first of these
occurrences is paired with earlier ones: the others lie in a run of a smaller
period, so no run is lost, and the pairs grow with the words times the logarithm
of the text, even in a text that is one word over and over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamtrail.llm.tables import extended
from jamtrail.llm.text_batches import SPACED, Words, mix, text_slices, tidy

_PRIME = np.uint64(2**31 - 1)


class StretchKeys:
    """Keys of stretches of words that are equal where the words are.

    Two hashes modulo a prime give 62 bits; unlike hashes modulo a power of two,
    no regular text makes them collide.
    """

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.sides = []
        for base, values in ((1_103_515_245, words & np.uint64(0x7FFFFFFF)), (1_284_865_837, words >> np.uint64(33))):
            powers = np.ones(1, np.uint64)
            while len(powers) <= self.size:
                powers = np.concatenate([powers, powers * powers[-1] % _PRIME * np.uint64(base) % _PRIME])
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum(values * powers[:self.size] % _PRIME, out=sums[1:])
            self.sides.append((powers, sums % _PRIME))

    def of(self, first: np.ndarray, count) -> np.ndarray:
        """Keys of the stretches of ``count`` words from each ``first`` word on."""
        low, high = ((sums[first + count] + _PRIME - sums[first]) % _PRIME * powers[self.size - first] % _PRIME
                     for powers, sums in self.sides)
        return low << np.uint64(31) | high

    def matching(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, ahead: bool) -> np.ndarray:
        """How many words from ``a`` and ``b`` on, or before them, are equal; at most ``most``."""
        length = np.zeros(len(a), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            trial = length + step
            may = np.flatnonzero(trial <= most)
            back = 0 if ahead else trial[may]
            same = self.of(a[may] - back, trial[may]) == self.of(b[may] - back, trial[may])
            length[may[same]] += step
        return length


def find_runs(words: Words, shortest: int) -> np.ndarray:
    """Rows of first word, length and period of all runs, in the order of first word and period."""
    size = len(words)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    begin, end = words.bounds[text], words.bounds[text + 1]
    every = np.arange(size)
    keys = StretchKeys(words.run_hashes(every, every))
    gram = max(1, -(-shortest // 2))
    found = [np.zeros((0, 3), np.int64)]
    places, smallest = every[every + gram <= end], 1
    while len(places):
        # Occurrences of one k-gram in one text, side by side in the order of the text.
        own = keys.of(places, gram) ^ mix(text[places].astype(np.uint64))
        order = np.argsort(own, kind="stable")
        own, at = own[order], places[order]
        same = own[1:] == own[:-1]
        repeated = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        group = np.cumsum(np.concatenate([[True], ~same]))[repeated]
        at = at[repeated]
        place = group * (3 * size) + at
        gap = np.diff(place, prepend=-size)
        heads = np.flatnonzero(gap > gram // 2)
        lo = np.searchsorted(place, place[heads] - (2 * gram - 1), "left")
        n_partners = np.searchsorted(place, place[heads] - gram, "right") - lo
        later = np.repeat(at[heads], n_partners)
        earlier = at[np.arange(len(later)) + np.repeat(lo - np.cumsum(n_partners) + n_partners, n_partners)]
        close = (gap >= smallest) & (gap < gram)
        found.append(_extended(keys, begin, end, np.concatenate([earlier, at[close] - gap[close]]), np.concatenate([later, at[close]]), shortest))

        held = np.zeros(size + 1, np.bool_)
        held[at] = True
        places = np.sort(at)
        places = places[places + 2 * gram <= end[places]]
        places = places[held[places + gram]]
        gram, smallest = 2 * gram, 2 * gram
    runs = np.concatenate(found)
    # A multiple of the period gives the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), np.bool_)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extended(keys: StretchKeys, begin: np.ndarray, end: np.ndarray, a: np.ndarray, b: np.ndarray, shortest: int) -> np.ndarray:
    """The runs that matches of the words from ``a`` and ``b`` on belong to."""
    width = keys.size + 1
    seeds = np.sort((b - a) * width + a)
    seeds = seeds[np.diff(seeds, prepend=-2) > 1]
    lag, a = seeds // width, seeds % width
    ahead = keys.matching(a, a + lag, end[a] - a - lag, True)
    covered = np.maximum.accumulate(seeds + ahead)
    new = np.ones(len(seeds), np.bool_)
    new[1:] = covered[:-1] < seeds[1:]
    lag, a, ahead = lag[new], a[new], ahead[new]
    behind = keys.matching(a, a + lag, a - begin[a], False)
    runs = np.stack([a - behind, ahead + behind + lag, lag], axis=1)
    return runs[runs[:, 1] >= np.maximum(shortest, 2 * lag)]


def _joined(words: Words, kept: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The kept words of each text, joined by one space."""
    sizes = words.ends - words.starts + 1
    data = words.data[np.repeat(kept, sizes)]
    # A zero byte separates words, and a space stands for a zero byte of the text.
    data = np.where(data == 0, 0x20, np.where(data == 0x20, 0, data)).astype(np.uint8)
    stops = np.concatenate([[0], np.cumsum(sizes * kept)])[words.bounds]
    texts = [data[a:max(a, b - 1)].tobytes() for a, b in zip(stops[:-1].tolist(), stops[1:].tolist(), strict=True)]
    return pa.array(texts, pa.binary()).cast(kind)


def with_periodic_runs(docs: DataFrame, text: str = "text", shortest: int = 12, column: str = "repeats") -> DataFrame:
    """``docs`` with a struct of each text's periodic ``runs`` and the ``collapsed`` text.

    A run has its first word (``start``, from 0), its ``length`` and its
    ``period`` in words.  The collapsed text has the first period of each run and
    all words outside of runs, joined by one space.  Words are runs of anything
    but ASCII white space.  A text that is null or without words has no runs and
    collapses to an empty text.  Rows that repeat stay.  An earlier column of
    that name is replaced.
    """
    plain = docs.drop(column)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            words = Words(batch.column(text), SPACED)
            runs = find_runs(words, shortest)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            owner = np.searchsorted(words.bounds, runs[:, 0], "right") - 1
            offsets = np.searchsorted(runs[:, 0], words.bounds).astype(np.int32)
            fields = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - words.bounds[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=["start", "length", "period"])
            told = pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets), fields), _joined(words, np.cumsum(change)[:-1] == 0, pa.string())], names=["runs", "collapsed"])
            yield pa.RecordBatch.from_arrays([*batch.columns, told], names=[*batch.schema.names, column])

    schema = extended(plain, f"{column} struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    return plain.mapInArrow(tidy(search), schema)


def run_digest(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text for each document."""
    found = with_periodic_runs(docs.select("doc_id", "text")).select("doc_id", "repeats.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("length"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.length")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("1000 * -longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
