"""Reading archives from files on disk, and exact CSV round trips."""

import datetime as dt
import json
import math
import os

import pytest

from jamtrail.operators import lifetimes as lt
from jamtrail.operators import validity as va
from jamtrail.plans import observation_jobs as oj
from jamtrail.schemas import LIFETIME_SCHEMA
from jamtrail.sources.csv import read_csv, write_csv
from jamtrail.sources.files import scan_feed, scan_snapshot_tree


def write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as f:
        f.write(text)


def snapshot(t, jams):
    return json.dumps({"tiempo ": t, "jams": jams, "alerts": [], "users": []})


def test_scan_feed_numbers_lines_across_splits(spark, tmp_dir):
    root = os.path.join(tmp_dir, "archive")
    # Made-up snapshots; one file is long enough to be read in many splits.
    many = [snapshot(f"2024-01-01 08:{m:02d}:00", [{"uuid": f"J{m % 3}", "speed": m}]) for m in range(40)]
    write(f"{root}/feed/2024/01/01/c001_08.json", "\n".join(many) + "\n")
    write(f"{root}/feed/2024/01/01/c001_09.json", snapshot("2024-01-01 09:00:00", [{"uuid": "J9"}]) + "\n\n")
    write(f"{root}/feed/2024/01/01/c001_10.json", "")
    write(f"{root}/feed/2024/01/01/notes.txt", "collector restarted\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        files, lines = scan_feed(spark, root, ["feed/**", "feed/2024/*/*/*.json", "nothing/*"])
        got = {(r.path, r.line_no): r.text for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    listing = {r.path: r.size_bytes for r in files.collect()}
    assert listing["feed/2024/01/01/c001_10.json"] == 0
    for i, text in enumerate(many):
        assert got[("feed/2024/01/01/c001_08.json", i + 1)] == text
    assert got[("feed/2024/01/01/c001_09.json", 2)] == ""
    assert len([k for k in got if k[0].endswith("c001_08.json")]) == 40
    rows = {r.uuid: r for r in lt.jam_lifetimes(va.valid_lines(files, lines)).collect()}
    assert rows["J0"].tiempo_min == dt.datetime(2024, 1, 1, 8, 0)
    assert rows["J0"].tiempo_max == dt.datetime(2024, 1, 1, 8, 39)
    assert rows["J9"].speed is None
    rejected = {r.path: r.reason for r in va.rejected_files(files, lines).collect()}
    assert rejected == {"feed/2024/01/01/c001_10.json": "too_small"}


def test_scan_snapshot_tree_reads_one_level_with_time_in_name(spark, tmp_dir):
    year = os.path.join(tmp_dir, "tree", "2024")
    jam = {"uuid": "A", "city": "NONE", "speed": 1.5, "country": "XQ", "line": [{"x": 1.0, "y": 2.0}]}
    doc = json.dumps({"jams": [jam], "alerts": [], "users": [], "startTime": "s", "endTime": "e",
                      "startTimeMillis": 1, "endTimeMillis": 2}, indent=2)
    write(f"{year}/01/data_2024-01-01 08:00:00.json", doc)
    write(f"{year}/02/data_2024-01-01 08:00:00.json", doc)
    write(f"{year}/x.json", doc)
    write(f"{year}/01/deep/x.json", doc)
    write(f"{year}/01/tiny.json", "{}")
    docs = scan_snapshot_tree(spark, year)
    paths = {r.path: r.size_bytes for r in docs.collect()}
    assert "2024/01/data_2024-01-01 08:00:00.json" in paths and "2024/x.json" in paths
    result = oj.clean_observations(docs, "2024")
    rows = result.table.collect()
    assert len(rows) == 2 and {r.time for r in rows} == {"2024-01-01 08:00:00"}
    assert "city" not in result.table.columns and "country" not in result.table.columns
    assert sorted(r.row_index for r in rows) == [0, 1]


def test_corrupt_documents_fail_or_are_left_out(spark, tmp_dir):
    # Made-up documents: one good, one cut short, one too small to count.
    folder = f"{tmp_dir}/2024/05"
    os.makedirs(folder)
    for name, text in (("a", '{"jams": [{"uuid": "A"}], "startTime": "2024-05-01 08:00:00:000"}'), ("b", '{"jams": [{"uuid": "B"}], "startTime": "2024-05-01 08:0'), ("c", "{")):
        with open(f"{folder}/{name}.json", "w") as file:
            file.write(text)
    rows = scan_snapshot_tree(spark, f"{tmp_dir}/2024", corrupt="skip").collect()
    assert sorted(r.path for r in rows) == ["2024/05/a.json", "2024/05/c.json"]
    with pytest.raises(Exception, match="corrupt document.*b.json"):
        scan_snapshot_tree(spark, f"{tmp_dir}/2024").collect()


def test_csv_round_trip_keeps_every_value(spark, tmp_dir):
    # Made-up lifetime rows with awkward text, NaN, nulls and microseconds.
    texts = [" lead", "trail ", 'quo"te', "com,ma", "new\nline", "", "ñandú", None]
    rows = []
    for i, t in enumerate(texts):
        rows.append((t, float("nan") if i % 3 == 0 else 1.5 * i, f"u{i}", t, None, i, None, 3, 4, -1,
                     10**12 + i, 10**12, dt.datetime(2024, 1, 1, 8, 0, 0, 123456 + i),
                     dt.datetime(2024, 1, 2), -99.123456789, 19.0, None, 1e-7))
    rows.append(tuple([None] * len(LIFETIME_SCHEMA.fields)))
    df = spark.createDataFrame(rows, LIFETIME_SCHEMA)
    path = f"{tmp_dir}/lifetimes"
    write_csv(df, path)
    back = read_csv(spark, path, LIFETIME_SCHEMA).collect()
    canon = lambda r: tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
    assert sorted(map(canon, back), key=repr) == sorted(map(canon, df.collect()), key=repr)


def test_csv_files_with_different_headers_align_by_name(spark, tmp_dir):
    write(f"{tmp_dir}/csv/one.csv", "a,b\n1,2\n3,4\n")
    write(f"{tmp_dir}/csv/two.csv", "b,a,c\n5,6,7\n")
    from jamtrail.sources.csv import read_csv_by_header
    df = read_csv_by_header(spark, [f"{tmp_dir}/csv/one.csv", f"{tmp_dir}/csv/two.csv"])
    rows = sorted((r["a"], r["b"], r["c"]) for r in df.collect())
    assert sorted(df.columns) == ["a", "b", "c"]
    assert rows == [(1, 2, None), (3, 4, None), (6, 5, 7)]
