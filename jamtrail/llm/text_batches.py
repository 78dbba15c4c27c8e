"""Word and n-gram work on whole Arrow batches of texts.

The words of a batch lie in one byte buffer, each followed by one zero byte.
A run of words is then one slice of the buffer, and prefix sums of a
polynomial hash give the hash of any run in constant time, so n-grams cost a
few NumPy operations per byte instead of Python objects per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in slices of about this many bytes, which bounds the memory of the arrays made from them.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def word_bytes(separators: Iterable[int], lower_case: bool) -> np.ndarray:
    """A map of bytes to word bytes: 0 for separators, among them the space, and optionally A-Z to a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0x20
    if lower_case:
        table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of ASCII letters and digits and of all characters beyond ASCII, in lower case.
ALPHANUMERIC = word_bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], True)
#: Words are runs of anything but ASCII white space.
SPACED = word_bytes([0x20, *range(0x09, 0x0E)], False)
SPACED_LOWER = word_bytes([0x20, *range(0x09, 0x0E)], True)


def tidy(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``function``, after which the process returns its free memory to the system.

    Spark keeps idle Python workers for later tasks; several of them would
    otherwise hold the memory of their largest batches meanwhile.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _powers.clear()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)

    return run


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in slices of at most ``max_bytes`` of text or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_groups(texts: pa.Array, byte_map: np.ndarray) -> Iterator[Words]:
    """The words of many texts, slice by slice."""
    for batch in text_slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text"):
        yield Words(batch.column("text"), byte_map)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        factors = np.full(max(size, SLICE_BYTES + 4096), base, dtype=np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if size <= 4 * SLICE_BYTES:
            _powers[name] = table
    return table[:size]


class Words:
    """The words of several texts.

    ``data`` holds their bytes, word i is ``data[starts[i]:ends[i]]``, and the
    words of text t are numbers ``bounds[t]`` to ``bounds[t + 1]``.  Null texts
    have no words.
    """

    def __init__(self, texts: pa.Array, byte_map: np.ndarray):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        plain = pc.fill_null(texts.cast(pa.large_binary()), b"")
        # One zero byte behind each text keeps the words of neighbours apart.
        joined = pc.binary_join_element_wise(plain, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\0", pa.large_binary()))
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
        raw = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(joined) else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0] if len(joined) else np.zeros(1, np.int64)
        mapped = byte_map[raw]
        mapped[offsets[1:] - 1] = 0
        inside = mapped != 0
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        self.text_offsets = offsets
        self.raw_ends = np.flatnonzero(kept & ~inside)
        self.data = mapped[kept]
        self.ends = np.flatnonzero(self.data == 0)
        self.starts = np.concatenate([np.zeros(min(1, len(self.ends)), np.int64), self.ends[:-1] + 1])
        self.bounds = np.searchsorted(self.raw_ends, offsets)
        self._prefix: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.ends)

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.bounds)

    def raw_range(self, word: int, text: int) -> tuple[int, int]:
        """First and last-plus-one byte of a word within its own text."""
        end = int(self.raw_ends[word] - self.text_offsets[text])
        return end - int(self.ends[word] - self.starts[word]), end

    def run_bytes(self, first: int, count: int) -> bytes:
        """The words ``first`` to ``first + count``, separated by zero bytes."""
        return self.data[self.starts[first]:self.ends[first + count - 1]].tobytes()

    def run_hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """64-bit hashes of the runs from word ``first`` to word ``last``, both included."""
        return self.span_hashes(self.starts[first], self.ends[last])

    def span_hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of spans of ``data``."""
        size = len(self.data)
        if self._prefix is None:
            self._prefix = np.zeros(size + 1, np.uint64)
            np.cumsum(_VALUES[self.data] * _power_table("up", _BASE, size), out=self._prefix[1:])
        inverse = _power_table("down", pow(_BASE, -1, 2**64), size + 1)
        return mix((self._prefix[end] - self._prefix[begin]) * inverse[begin])

    def windows(self, count: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """First and last words of all runs of ``count`` words within a text.

        With ``short``, a text of fewer words, but not none, is one run."""
        first = np.arange(max(0, len(self) - count + 1))
        text_end = np.repeat(self.bounds[1:], self.counts)
        first = first[first + count <= text_end[:len(first)]]
        last = first + count - 1
        if short:
            few = np.flatnonzero((self.counts > 0) & (self.counts < count))
            first, last = np.concatenate([first, self.bounds[few]]), np.concatenate([last, self.bounds[few + 1] - 1])
            order = np.argsort(first, kind="stable")
            first, last = first[order], last[order]
        return first, last
