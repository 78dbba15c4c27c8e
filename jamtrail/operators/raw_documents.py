"""Jams of snapshot documents with every key they carry, known or new."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jamtrail.functions.source_text import jam_texts
from jamtrail.schemas import JAM_NOISE_FIELDS

TEXTS = "map<string,string>"

#: Documents are read in groups of about so many characters, which bounds the memory of the objects made from them.
GROUP_CHARS = 4 << 20


def _groups(batches: Iterable[pa.RecordBatch], max_chars: int = GROUP_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """The rows in order, with their texts, in groups of at most ``max_chars`` or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
        start = held = 0
        for row, size in enumerate([*sizes, max_chars]):
            if row > start and held + size > max_chars or row == len(sizes) > start:
                part = batch.slice(start, row - start)
                yield part, part.column("text").to_pylist()
                start, held = row, 0
            held += size


def _utf8(text: str | None) -> bytes | None:
    # Half of a surrogate pair, which an escape can hold, is no character.
    return None if text is None else text.encode("utf-8", "replace")


def _maps(jams: Iterable[dict[str, str | None] | None]) -> pa.Array:
    held = [None if jam is None else [(_utf8(key), _utf8(value)) for key, value in jam.items()] for jam in jams]
    return pa.array(held, pa.map_(pa.binary(), pa.binary())).cast(pa.map_(pa.string(), pa.string()))


def with_source_texts(lines: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """``lines`` with a map of these keys' source texts for each element of a snapshot's jams.

    The maps stand in ``column``, an array in the order of the jams; an element
    that is no object has none.  Each line's ``text`` must be a JSON object.
    """
    wanted = set(keys)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _groups(batches):
            jams, ends = [], [0]
            for text in texts:
                jams += [jam and {key: value for key, value in jam.items() if key in wanted} for jam in jam_texts(text)]
                ends.append(len(jams))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _maps(jams))], names=[*batch.schema.names, column])

    schema = T.StructType([*lines.schema.fields, *T.StructType.fromDDL(f"`{column}` array<{TEXTS}>").fields])
    return lines.mapInArrow(read, schema)


def raw_observations(documents: DataFrame, corrupt: str = "fail", dropped: Iterable[str] = JAM_NOISE_FIELDS) -> DataFrame:
    """One row per jam of each document (``path``, ``line_no``, ``text``): ``jam_pos`` and ``attributes``.

    ``attributes`` maps every key of the jam, but the ``dropped`` ones, to its
    source text (see ``functions.source_text``).  ``jam_pos`` counts all elements
    from 0; elements that are no objects give no row.  A document that isn't one
    JSON object stops the job, which names it (``fail``), or gives one row
    without position and attributes (``skip``).
    """
    if corrupt not in ("fail", "skip"):
        raise ValueError(f"corrupt must be 'fail' or 'skip', not {corrupt!r}")
    left_out = set(dropped)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _groups(batches):
            rows, places, jams = [], [], []
            for k, text in enumerate(texts):
                try:
                    found = [(place, jam) for place, jam in enumerate(jam_texts(text or "")) if jam is not None]
                except ValueError as error:
                    if corrupt == "fail":
                        raise ValueError(f"corrupt document: {batch.column('path')[k]}, line {batch.column('line_no')[k]}: {error}") from error
                    found = [(None, None)]
                for place, jam in found:
                    rows.append(k)
                    places.append(place)
                    jams.append(jam and {key: value for key, value in jam.items() if key not in left_out})
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("path").take(at), batch.column("line_no").take(at), pa.array(places, pa.int64()), _maps(jams)],
                names=["path", "line_no", "jam_pos", "attributes"])

    return documents.select("path", "line_no", "text").mapInArrow(read, f"path string, line_no bigint, jam_pos bigint, attributes {TEXTS}")


def corrupt_documents(observations: DataFrame) -> DataFrame:
    """The documents that ``raw_observations`` skipped."""
    return observations.where(F.col("jam_pos").isNull()).select("path", "line_no")
