"""Distances between the features of old and new jams, against a plain statement of the rule."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from jamtrail.model.drift import feature_drift
from jamtrail.model.features import model_columns
from jamtrail.plans import feed, models


def expected(old, new):
    """Per feature: missing shares and the greatest difference of the cumulative shares, value by value."""
    columns = model_columns()
    sides = [side.select(*[c.alias(name) for name, c in columns.items()]).collect() for side in (old, new)]
    result = {}
    for name in columns:
        known = [[r[name] for r in rows if r[name] is not None and math.isfinite(r[name])] for rows in sides]
        missing = [1 - len(k) / len(rows) if rows else None for k, rows in zip(known, sides, strict=True)]
        distance = max(abs(sum(x <= v for x in known[0]) / len(known[0]) - sum(x <= v for x in known[1]) / len(known[1]))
                       for v in {*known[0], *known[1]}) if all(known) else None
        result[name] = pytest.approx((*missing, distance))
    return result


def found(drift):
    return {r.feature: (r.old_missing, r.new_missing, r.distance) for r in drift.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drift_of_the_feed(spark, scale):
    base = data_dir(scale)
    known = models.prior_lifetimes(spark, base)
    new = models.new_jams(feed.feed_lifetimes(spark, base), known)
    drift = found(models.training_data_drift(spark, base))
    assert len(drift) == 12 and drift == expected(known.where("uuid is not null"), new)


def test_sides_without_values(spark):
    lifetimes = models.prior_lifetimes(spark, data_dir("sf0.001"))
    one_side = found(feature_drift(lifetimes, lifetimes.limit(0))).values()
    assert all(0 <= old_missing < 1 and others == [None, None] for old_missing, *others in one_side)
    assert set(found(feature_drift(lifetimes.limit(0), lifetimes.limit(0))).values()) == {(None, None, None)}
    endless = lifetimes.withColumn("speed", F.lit(float("inf")))
    assert found(feature_drift(lifetimes, endless))["speed"][1:] == (1.0, None)
    assert found(feature_drift(lifetimes, lifetimes.union(lifetimes)))["delay"][2] == 0
