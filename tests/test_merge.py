"""Upserts of lifetime tables."""

import datetime as dt

from jamtrail.operators import lifetimes as lt
from jamtrail.operators import reports as rp
from jamtrail.schemas import LIFETIME_SCHEMA

T0 = dt.datetime(2024, 3, 1, 8, 0)


def row(uuid, tmin, tmax, city="c", speed=1.0):
    return (city, float("nan"), uuid, "n", speed, 1, 2, 3, 4, 5, 6, 7, tmin, tmax, 1.0, 2.0, 3.0, 4.0)


def test_merge_rules_and_idempotence(spark):
    old = spark.createDataFrame([
        row("A", T0, T0 + dt.timedelta(hours=1), city="old"),
        row("B", T0, T0, city="old"),
        row("C", None, None, city="old"),
        row(None, None, None),
    ], LIFETIME_SCHEMA)
    new = spark.createDataFrame([
        row("A", T0 - dt.timedelta(hours=1), T0, city="new"),
        row("B", T0, T0 + dt.timedelta(hours=2), city="new"),
        row("C", T0, T0, city="new"),
        row("D", T0, T0, city="new"),
    ], LIFETIME_SCHEMA)
    merged = {r.uuid: r for r in lt.merge_lifetimes(old, new).collect()}
    assert set(merged) == {"A", "B", "C", "D"}
    assert merged["A"].city == "new" and merged["A"].tiempo_max == T0 + dt.timedelta(hours=1)
    assert merged["B"].city == "old" and merged["B"].tiempo_max == T0 + dt.timedelta(hours=2)
    assert merged["C"].city == "new"
    again = {r.uuid: r for r in lt.merge_lifetimes(lt.merge_lifetimes(old, new), new).collect()}
    assert {k: str(v) for k, v in again.items()} == {k: str(v) for k, v in merged.items()}
    changes = {r.uuid: (r.action, r.changed_columns) for r in lt.merge_lifetime_changes(old, new).collect()}
    assert changes["D"] == ("insert", [])
    assert changes["A"][0] == "update" and "city" in changes["A"][1] and "tiempo_min" in changes["A"][1]
    assert changes["B"] == ("update", ["tiempo_max"])
    unchanged = {r.uuid: r.action for r in lt.merge_lifetime_changes(old, old.limit(0)).collect()}
    assert set(unchanged.values()) == {"unchanged"}


def test_continued_jams_gap(spark):
    prior = spark.createDataFrame([row("A", T0, T0 + dt.timedelta(hours=1)), row("B", T0, T0)], LIFETIME_SCHEMA)
    new = spark.createDataFrame([row("A", T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=4)),
                                 row("C", T0, T0)], LIFETIME_SCHEMA)
    rows = rp.continued_jams(prior, new).collect()
    assert [(r.uuid, r.gap_seconds) for r in rows] == [("A", 7200.0)]
