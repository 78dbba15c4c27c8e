"""Streams reach the batch results: late bad lines, late snapshots, restarts."""

import datetime as dt
import json

from conftest import data_dir
from jamtrail.operators import lifetimes as lt
from jamtrail.operators import validity as va
from jamtrail.plans import observation_jobs as oj
from jamtrail.sources.tables import read_table
from jamtrail.streaming.doc_stream import DocumentStream, read_document_stream


def snap(t, jams):
    return json.dumps({"tiempo ": t, "jams": jams})


# Made-up feed lines arriving in three groups.
ARRIVALS = [
    [("feed/a.json", 1, snap("2024-01-01 08:00:00", [{"uuid": "A", "speed": 1.0, "line": [{"x": 1, "y": 2}]}])),
     ("feed/b.json", 1, snap("2024-01-01 08:05:00", [{"uuid": "B", "speed": 2.0}, {"uuid": "A", "speed": 9.0}]))],
    [("feed/b.json", 2, '{"tiempo ": "2024-01-01 08:10:00", "jams": [{"uu'),
     ("feed/c.json", 1, snap("2024-01-01 07:00:00", [{"uuid": "A", "speed": 0.5}])),
     ("feed/c.json", 2, "")],
    [("feed/a.json", 2, snap("2024-01-02 09:00:00", [{"uuid": "A", "speed": 3.0}, {"uuid": "C"}]))],
]
LISTING = [("feed/a.json", 500), ("feed/b.json", 500), ("feed/c.json", 500), ("feed/z.json", 10)]


def batch_lifetimes(spark, lines, files):
    return {r.uuid: r.asDict() for r in lt.jam_lifetimes(va.valid_lines(files, lines)).collect()}


def test_document_stream_equals_batch_cleaning(spark, tmp_dir):
    docs = read_table(spark, data_dir("sf0.01"), "snapshot_docs")
    incoming, state = f"{tmp_dir}/docs", f"{tmp_dir}/doc-state"
    for i, part in enumerate(docs.randomSplit([0.5, 0.5], seed=3)):
        part.write.parquet(f"{incoming}/part{i}")
    stream = DocumentStream(spark, state, docs.schema, "2024")
    stream.run(read_document_stream(spark, incoming + "/*", docs.schema, max_files_per_trigger=1),
               f"{state}/checkpoint")
    got = stream.published()
    expected = oj.clean_observations(docs, "2024").table
    assert got.columns == expected.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
