"""Null cleaning on a hand-built twenty-row table, and the files of the observation job."""

import os

from conftest import data_dir
from pyspark.sql import functions as F

from jamtrail.operators import cleaning as cl
from jamtrail.plans import observation_jobs as oj
from jamtrail.sources.csv import EXACT_OPTIONS
from jamtrail.sources.tables import read_table


def test_twenty_rows(spark):
    rows = []
    for i in range(20):
        rows.append((f"u{i}", "NONE" if i == 3 else "Tlate", float("nan") if i == 7 else 10.0,
                     "none" if i == 9 else "n1", None if i in (0, 1) else "street", "NONE"))
    df = spark.createDataFrame(rows, "uuid string, city string, speedKMH double, endNode string, "
                                     "street string, turnType string")
    df = df.withColumn("row_index", F.monotonically_increasing_id())
    cleaned = cl.sentinel_to_null(df, skip=["row_index"])
    columns = [c for c in df.columns if c != "row_index"]
    profile = {r.column: r.null_fraction for r in cl.null_profile(cleaned, columns).collect()}
    assert profile == {"uuid": 0.0, "city": 0.05, "speedKMH": 0.05, "endNode": 0.0, "street": 0.1,
                       "turnType": 1.0}
    dropped = cl.sparse_columns([{"column": k, "null_fraction": v} for k, v in profile.items()])
    assert sorted(dropped) == ["street", "turnType"]
    kept = [c for c in columns if c not in dropped]
    table = cl.drop_missing_rows(cl.lowercase_columns(cleaned.select("row_index", *kept)))
    assert table.columns == ["row_index", "uuid", "city", "speedkmh", "endnode"]
    assert table.count() == 18


def test_sampled_profile_error_bound(spark):
    import math

    from conftest import data_dir
    from jamtrail.plans import documents

    base = data_dir("sf0.01")
    exact = {r.column: r.null_fraction for r in documents.null_profile(spark, base).collect()}
    sampled = documents.sampled_null_profile(spark, base).collect()
    assert {r.column for r in sampled} == set(exact)
    for r in sampled:
        p, m = exact[r.column], r.sampled_rows
        assert m > 0 and abs(r.null_fraction - p) <= 3 * math.sqrt(p * (1 - p) / m) + 1 / m


def test_snapshot_files_keep_padded_text(spark, tmp_dir):
    docs = read_table(spark, data_dir("sf0.001"), "snapshot_docs")
    padded = docs.withColumn("jams", F.transform("jams", lambda jam: jam.withField("street", F.lit("  a street  "))))
    oj.run_observation_job(padded, "2024", tmp_dir + "/out")
    for step in ("snapshots", "concatenated"):
        rows = spark.read.options(**EXACT_OPTIONS).csv(f"{tmp_dir}/out/{step}").select("street").distinct().collect()
        assert [r.street for r in rows] == ["  a street  "]


def test_each_snapshot_is_one_plain_file(spark, tmp_dir):
    docs = read_table(spark, data_dir("sf0.001"), "snapshot_docs")
    oj.run_observation_job(docs, "2024", tmp_dir + "/out")
    held = {row.path for row in spark.read.parquet(tmp_dir + "/out/rows").select("path").distinct().collect()}
    folders = [os.path.join(tmp_dir, "out/snapshots", name) for name in os.listdir(tmp_dir + "/out/snapshots") if name.startswith("snapshot=")]
    assert len(folders) == len(held) > 1
    assert {len(os.listdir(folder)) for folder in folders} == {1}
