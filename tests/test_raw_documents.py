"""Open keys of snapshot documents, with the source text of each value."""

import json
import os

import pyarrow as pa
import pytest

from conftest import data_dir
from jamtrail.functions.source_text import jam_texts
from jamtrail.operators import lifetimes as lt
from jamtrail.operators.raw_documents import _groups, raw_observations
from jamtrail.plans import feed
from jamtrail.plans.observation_jobs import run_raw_document_job
from jamtrail.schemas import JAM_NOISE_FIELDS

ODD_JAMS = r'''{"jams": null, "jams" : [ {"a": 1.50, "b": 1e2, "c": " NONE é\n", "d": null, "a": -0.0 , "n": NaN},
 5, "{\"x\": 1}", {"deep": { "k" : [1.10, "a  b\" c", {"z": 1, "z": 2}], "u": "é\/" }, "new key": true}, [], {}] }'''


def test_values_keep_their_source_text():
    assert jam_texts(ODD_JAMS) == [
        {"a": "-0.0", "b": "1e2", "c": " NONE é\n", "d": None, "n": "NaN"}, None, None,
        {"deep": r'{"k":[1.10,"a  b\" c",{"z":1,"z":2}],"u":"é\/"}', "new key": "true"}, None, {}]
    assert jam_texts('{"jams": {}}') == jam_texts('{"x": 1}') == jam_texts('{"jams": []}') == []


@pytest.mark.parametrize("text", ["", "[]", "null", '{"a": 1} x', '{"a": 1', '{"a": Infinity}', "{'a': 1}", '{"a": 01}', '{"a": 1,}', "[" * 100_000])
def test_other_documents_are_corrupt(text):
    with pytest.raises(ValueError):
        jam_texts(text)


def test_long_batches_are_read_in_bounded_groups():
    texts = ["é" * n if n else None for n in (3, 0, 4, 4, 30, 1, 9, 2, 0)]
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(part, pa.string()), "row": list(range(len(part)))}) for part in (texts, [], texts[:1], [None])]
    groups = list(_groups(batches, 10))
    assert [text for _, held in groups for text in held] == [*texts, texts[0], None]
    assert [part.column("row").to_pylist() for part, _ in groups] == [[0, 1, 2], [3], [4], [5, 6], [7, 8], [0], [0]]


def test_corrupt_documents_are_named_or_reported(spark, tmp_dir):
    docs = spark.createDataFrame([("a.json", 1, ODD_JAMS), ("b.json", 7, '{"jams": [{"uuid"'), ("c.json", 1, None), ("d.json", 2, "{}")], "path string, line_no long, text string")
    jams, corrupt = run_raw_document_job(docs, f"{tmp_dir}/skip", corrupt="skip")
    assert sorted(tuple(r) for r in corrupt.collect()) == [("b.json", 7), ("c.json", 1)]
    assert sorted((r.path, r.jam_pos, len(r.attributes)) for r in jams.collect()) == [("a.json", 0, 5), ("a.json", 3, 2), ("a.json", 5, 0)]
    with pytest.raises(Exception, match="corrupt document: [bc].json"):
        run_raw_document_job(docs, f"{tmp_dir}/fail")
    assert not [name for name in os.listdir(f"{tmp_dir}/fail") if name.endswith(".parquet") or name == "_SUCCESS"]
    assert raw_observations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_of_the_feed(spark, scale):
    lines = spark.read.parquet(f"{data_dir(scale)}/feed_lines.parquet").collect()
    expected = {}
    for r in lines:
        if r.path.endswith(".json") and len(r.text.encode()) >= 50:
            try:
                document = json.loads(r.text, parse_float=str, parse_int=str, parse_constant=str)
            except ValueError:
                continue
            for place, jam in enumerate((document.get("jams") or []) if isinstance(document, dict) else []):
                if isinstance(jam, dict):
                    expected[r.path, r.line_no, place] = {
                        k: v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":")) if isinstance(v, bool) else type(v)
                        for k, v in jam.items() if k not in JAM_NOISE_FIELDS}
    found = {(r.path, r.line_no, r.jam_pos): r.attributes for r in feed.raw_document_observations(spark, data_dir(scale)).collect()}
    assert found.keys() == expected.keys() and found
    for key, jam in expected.items():
        assert found[key].keys() == jam.keys()
        for name, value in jam.items():
            assert found[key][name] == value if not isinstance(value, type) else found[key][name][0] in "[{"


def test_lifetimes_take_source_texts_of_any_key(spark):
    lines = spark.createDataFrame([
        ("f.json", 1, '{"tiempo ": "2024-01-01 08:00:00", "jams": [5, {"uuid": "B", "brandnew": 1.50, "line": [ {"x": 1.0, "y": 2} ]}]}'),
        ("f.json", 2, '{"tiempo ": "2024-01-01 07:00:00", "jams": [{"uuid": "B", "brandnew": {"b": 1e2, "a": "x y"}, "speed": "3"}]}'),
        ("f.json", 3, '{"tiempo ": "2024-01-01 09:00:00", "jams": [{"uuid": "C", "line": [ {"x": 1.0, "y": 2} ]}]}')], "path string, line_no long, text string")
    lt.check_keys(lines, ["uuid", "brandnew", "street"])
    with pytest.raises(ValueError, match="other"):
        lt.check_keys(lines, ["brandnew", "other"])
    rows = {r.uuid: r for r in lt.jam_lifetimes(lines, ["uuid", "brandnew", "street", "line", "speed"]).collect()}
    assert (rows["B"].brandnew, rows["B"].street, rows["B"].line, rows["B"].speed) == ('{"b":1e2,"a":"x y"}', None, None, 3.0)
    assert (rows["C"].brandnew, rows["C"].line, rows["C"].x1) == (None, '[{"x":1.0,"y":2}]', 1.0)
