"""Models that are stored by one run and used on later feeds, and the model of remaining durations."""

import math

from pyspark.sql import functions as F

from conftest import data_dir
from jamtrail.model import features as mf
from jamtrail.plans import models as pm


def test_remaining_duration_model(spark):
    run = pm.remaining_run(spark, data_dir("sf0.01"))
    run.config.epochs = 25
    history = run.train().history
    split = run.split()
    assert split.groupBy("uuid").agg(F.count_distinct("share").alias("n")).where("n > 1").isEmpty()
    shares = {r["share"]: r["n"] for r in split.groupBy("share").agg(F.count_distinct("uuid").alias("n")).collect()}
    jams = sum(shares.values())
    assert shares["test"] == jams - round(0.8 * jams)
    median = mf.exact_median(split.where("share = 'fit'"), run.label)
    error = split.where("share = 'validation'").agg(F.avg(F.abs(F.col(run.label) - F.lit(median)))).first()[0]
    assert history[-1][2] <= 0.1 + 1.05 * error
    # Sightings that lack a value still tell when the jam was first and last seen.
    sightings = spark.createDataFrame([("a", 0, None), ("a", 60, 2.0), ("a", 100, None)], "uuid string, s long, speedKMH double").selectExpr(
        "uuid", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, s) AS tiempo", "speedKMH", "1 AS level", "1 AS delay", "1 AS length")
    row = mf.remaining_features(sightings).collect()
    assert [(r.elapsed, round(math.expm1(r[run.label]))) for r in row] == [(60.0, 40)]


def test_sightings_never_pass_through_the_driver_for_the_remaining_duration_model(spark):
    # A range looks small to the planner, like the files of a table that compresses well.
    sightings = spark.range(40).selectExpr(
        "cast(id % 4 as string) AS uuid", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS tiempo",
        "1D AS speedKMH", "1 AS level", "1 AS delay", "1 AS length")
    rows = mf.remaining_features(sightings)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (rows, mf.assign_group_split(rows))]
    assert rows.count() == 40
    assert "Broadcast" not in plans[0]
    # The only table sent to all tasks is the one of offsets, one row per partition.
    assert plans[1].count("BroadcastExchange") == 1
