"""Generic table operators."""

import pytest
from pyspark.sql import functions as F

from jamtrail.operators import tables as tb


def test_first_per_key_keeps_whole_first_row(spark):
    df = spark.createDataFrame([("A", None, "late"), ("A", 2, "second"), ("A", 1, "first"), ("B", None, "only")],
                               "k string, t int, v string")
    rows = {r.k: (r.t, r.v) for r in tb.first_per_key(df, "k", ["t"]).collect()}
    assert rows == {"A": (1, "first"), "B": (None, "only")}


def test_select_and_rename(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert tb.select_columns(df, ["c", "a"]).columns == ["c", "a"]
    with pytest.raises(ValueError):
        tb.select_columns(df, ["zz"])
    assert tb.rename_columns(df, {"a": "x"}).columns == ["x", "b", "c"]
    assert tb.rename_columns(df, ["p", "q", "r"]).columns == ["p", "q", "r"]


def test_union_by_name_aligns_columns(spark):
    a = spark.createDataFrame([(1, 2)], "a int, b int")
    b = spark.createDataFrame([(3, 4, 5)], "b int, a int, c int")
    out = tb.union_by_name(a, b)
    assert out.columns == ["a", "b", "c"]
    assert sorted(map(tuple, out.collect()), key=str) == [(1, 2, None), (4, 3, 5)]


def test_drop_sparse_columns_threshold_is_inclusive(spark):
    rows = [(i, None if i == 0 else 1.0, float("nan") if i < 2 else 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "id int, a double, b double")
    out, dropped = tb.drop_sparse_columns(df, 0.10, keep=["id"])
    assert dropped == ["a", "b"] and out.columns == ["id"]


def test_flatten_and_field_drops(spark):
    df = spark.createDataFrame([(1, [(1, "x", 9)])], "id int, jams array<struct<a:int,country:string,id:int>>")
    out = tb.drop_jam_fields(df)
    assert out.schema["jams"].dataType.elementType.fieldNames() == ["a"]
    flat = tb.flatten_struct(df.select("id", F.col("jams")[0].alias("j")), "j")
    assert flat.columns == ["id", "a", "country", "id"]


def test_seen_range_and_complement(spark):
    df = spark.createDataFrame([("A", 1), ("A", 5), (None, 3), ("B", None)], "uuid string, tiempo int")
    ranges = {r.uuid: (r.tiempo_min, r.tiempo_max) for r in tb.seen_range(df).collect()}
    assert ranges == {"A": (1, 5), "B": (None, None)}
    keep = tb.holdout_complement(df.where("uuid is not null"), df.where("uuid = 'A'"), "uuid")
    assert [r.uuid for r in keep.collect()] == ["B"]
