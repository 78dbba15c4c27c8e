"""Reports on made-up sightings whose results can be worked out by hand."""

import datetime as dt
from statistics import median

from jamtrail.operators import reports as rp

START = dt.datetime(2024, 1, 1, 8)  # a Monday


def sightings(spark, rows):
    """Rows of uuid, minutes after the start, city and length; each seen twice."""
    table = [(f"feed/{copy}.json", k, 0, START + dt.timedelta(minutes=m), uuid, city, length)
             for copy in "ab" for k, (uuid, m, city, length) in enumerate(rows)]
    return spark.createDataFrame(table, "path string, line_no long, jam_pos long, tiempo timestamp_ntz, uuid string, city string, length long")


def test_gaps_between_sessions(spark):
    obs = sightings(spark, [("A", m, None, None) for m in (0, 30, 61, 70, 24 * 60, 24 * 60 + 200)] + [("B", 5, None, None), (None, 1, None, None)])
    rows = {r.uuid: tuple(r)[1:] for r in rp.jam_reappearance_intervals(rp.jam_sessions(obs)).collect()}
    gaps = [31 * 60.0, (24 * 60 - 70) * 60.0, 200 * 60.0]
    low, middle, high = sorted(gaps)
    assert rows == {"A": (4, 2, low, (low + middle) / 2, middle, (middle + high) / 2, high), "B": (1, 1, None, None, None, None, None)}


def test_congestion_counts_quiet_hours(spark):
    week = 7 * 24 * 60
    obs = sightings(spark, [("A", 0, "x", 2000), ("B", 0, "x", None), ("A", 10, "x", 1000), ("A", week, "x", 500), ("C", 0, "NONE", 900), ("D", 60, "y", 700)])
    times = [0, 10, 20, 60, week, 2 * week, 3 * week]
    snapshots = spark.createDataFrame([(START + dt.timedelta(minutes=m),) for m in times] * 2 + [(None,)], "tiempo timestamp_ntz")
    rows = {(r.city, r.hour): (r.km, r.usual_km) for r in rp.congestion_vs_usual(obs, snapshots).collect()}
    usual = median([1.0, 0.5, 0.0, 0.0])
    assert rows == {("x", START): (1.0, usual), ("x", START + dt.timedelta(days=7)): (0.5, usual), ("y", START + dt.timedelta(hours=1)): (0.7, 0.7)}
