"""Feed lines that break or stretch the format, against the plain-Python rules."""

import json

import pytest
from conftest import data_dir
from feed_model import lifetimes as model_lifetimes
from feed_model import observations as model_observations
from feed_model import same
from feed_model import valid_lines as model_valid_lines
from jamtrail.operators import lifetimes as lt
from jamtrail.operators import observations as ob
from jamtrail.operators import validity as va
from jamtrail.plans import feed
from jamtrail.plans.lifetime_jobs import read_lifetimes_csv, run_lifetime_job
from jamtrail.schemas import FEED_LINES_SCHEMA

TIME = '"tiempo ": "2024-01-01 08:00:00"'

#: Made-up lines, each the only one of its file.
LINES = [
    '{"a": 1} {"b": 2}', '{"a": 1} junk }', '{"a": 1}}', '{"a": Infinity}', '{"a": -Infinity}', '{"a": "Infinity", "b": NaN}', "[1]", "null", '{"a": 1}, {}',
    f'{{{TIME}, "jams": [5, {{"uuid": "D", "speed": "12d"}}, "text", null, {{"uuid": "E", "line": "x"}}]}}',
    f'{{{TIME}, "jams": [{{"uuid": true, "city": 5}}, {{"uuid": 7, "city": {{"k": 1}}, "endNode": ["x"], "speed": "Infinity", "speedKMH": NaN}}]}}',
    f' {{{TIME}, "jams": [{{"uuid": "F", "city": " a ", "speed": " 12.5 ", "level": "3", "delay": 1.5, "length": false}}]}} ',
    f'{{{TIME}, "jams": {{"uuid": "G"}}}}', f'{{{TIME}, "jams": [[{{"uuid": "H"}}]]}}', '{"tiempo ": 5, "jams": [{"uuid": "I"}]}',
]


def tables(spark, lines):
    rows = [(f"other/{k}.json", 1, text) for k, text in enumerate(lines)]
    files = spark.createDataFrame([(path, 500) for path, _, _ in rows], "path string, size_bytes long")
    return files, spark.createDataFrame(rows, FEED_LINES_SCHEMA), rows


def test_odd_lines_match_the_rules(spark):
    files, lines, rows = tables(spark, LINES)
    kept = model_valid_lines({path: 500 for path, _, _ in rows}, rows)
    valid = va.valid_lines(files, lines, feed.ARCHIVE_GLOBS)
    assert {r.path for r in valid.collect()} == {path for path, _, _ in kept}
    expected = {(r["path"], r["jam_pos"]): r for r in model_observations(kept)}
    got = {(r.path, r.jam_pos): r.asDict() for r in ob.jam_observations(valid).collect()}
    assert got.keys() == expected.keys()
    for key, row in got.items():
        for column, value in row.items():
            assert same(value, expected[key][column]), (key, column, value)
    assert {r.uuid for r in lt.jam_lifetimes(valid).collect()} == set(model_lifetimes(expected.values()))


def test_any_jam_key_can_be_a_column(spark, tmp_dir):
    jams = [{"uuid": "A", "street": " NONE ", "segments": [{"ID": 1, "x": "a b"}], "new key": {"a": [1, 2]}, "line": [{"x": 1, "y": 2}]}, {"uuid": "B"}]
    files, lines, _ = tables(spark, [json.dumps({"tiempo ": "2024-01-01 08:00:00", "jams": jams})])
    columns = ["uuid", "street", "segments", "causeAlert", "new key", "line"]
    run_lifetime_job(files, lines, ["**"], f"{tmp_dir}/out", columns=columns)
    rows = {r.uuid: r for r in read_lifetimes_csv(spark, f"{tmp_dir}/out", columns).collect()}
    assert tuple(rows["A"])[1:6] == (" NONE ", '[{"ID":1,"x":"a b"}]', None, '{"a":[1,2]}', '[{"x":1,"y":2}]')
    assert (rows["A"].x1, rows["A"].y2) == (1.0, 2.0)
    assert set(tuple(rows["B"])[1:6]) == {None}


@pytest.mark.parametrize("query", ["late_snapshots", "hourly_active_jams", "deduplicated_sightings", "jam_speed_profile", "city_hourly_congestion"])
def test_each_line_is_parsed_once(spark, query):
    plan = getattr(feed, query)(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert filters and not any("from_json" in line for line in filters)
