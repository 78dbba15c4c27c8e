"""The product-limit estimator against a hand-worked case and a plain statement of its rules."""

import datetime as dt
from collections import Counter

import pytest

from conftest import data_dir
from jamtrail.operators.survival import duration_survival
from jamtrail.plans import feed

START = dt.datetime(2024, 1, 1)


def table(rows):
    return {(r.roadType, r.duration_seconds): (r.at_risk, r.ended, r.censored, pytest.approx(r.survival)) for r in rows}


def test_hand_worked_case(spark):
    def at(minutes):
        return START + dt.timedelta(minutes=minutes)

    # After minute 40 and minute 2000 the feed is silent for more than 30 minutes.
    times = spark.createDataFrame([(at(m),) for m in (0, 10, 10, 40, 1990, 2000)] + [(None,)], "tiempo timestamp_ntz")
    jams = [(1, 0, 0), (1, 0, 10), (1, 0, 10), (1, 0, 40), (1, 10, 1990), (None, 0, 2000), (2, None, 10)]
    lifetimes = spark.createDataFrame([(road, None if a is None else at(a), at(b)) for road, a, b in jams], "roadType long, tiempo_min timestamp_ntz, tiempo_max timestamp_ntz")
    assert table(duration_survival(lifetimes, times).collect()) == {
        (1, 0): (5, 1, 0, 0.8), (1, 600): (4, 2, 0, 0.4), (1, 2400): (2, 0, 1, 0.4), (1, 118_800): (1, 1, 0, 0.0), (None, 120_000): (1, 0, 1, 1.0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_survival_of_the_feed(spark, scale):
    base = data_dir(scale)
    times = sorted({r.tiempo for r in feed.snapshot_index(spark, base).collect() if r.tiempo})
    ended, censored = Counter(), Counter()
    for r in feed.feed_lifetimes(spark, base).collect():
        if r.tiempo_min and r.tiempo_max:
            seen_end = any(dt.timedelta(0) < t - r.tiempo_max <= dt.timedelta(minutes=30) for t in times)
            (ended if seen_end else censored)[r.roadType, (r.tiempo_max - r.tiempo_min) // dt.timedelta(seconds=1)] += 1
    expected, share = {}, {}
    for road, duration in sorted(ended.keys() | censored.keys(), key=lambda k: (str(k[0]), k[1])):
        at_risk = sum(n for counts in (ended, censored) for (r, d), n in counts.items() if r == road and d >= duration)
        share[road] = share.get(road, 1.0) * (1 - ended[road, duration] / at_risk)
        expected[road, duration] = (at_risk, ended[road, duration], censored[road, duration], share[road])
    assert table(feed.duration_survival(spark, base).collect()) == expected
