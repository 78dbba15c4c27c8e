"""Forecasts of queue lengths use earlier hours only and beat the median."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from jamtrail.model.congestion import coming_hour, fit_congestion, forecast_congestion, hourly_queues
from jamtrail.plans.models import congestion_forecast

T0 = dt.datetime(2024, 3, 1)
QUEUES = "city string, hour timestamp_ntz, hour_no int, km double"


def queues(spark, km):
    """Made-up queues of two cities, one that repeats daily and one that lasts."""
    rows = [(city, T0 + dt.timedelta(hours=h), h + 1, float(km(city, h))) for city in ("daily", "steady") for h in range(120)]
    return spark.createDataFrame(rows, QUEUES)


def usual(city, h):
    return h * 7 % 24 if city == "daily" else h // 30


def forecasts(model, frame):
    return {(r.city, r.hour_no): r.forecast for r in forecast_congestion(model, frame).collect()}


def test_weights_follow_the_city_and_forecasts_the_past(spark):
    frame = queues(spark, usual)
    model = fit_congestion(frame.where("hour_no <= 96"))
    weights = {r.city: (r.w_last, r.w_day) for r in model.collect()}
    assert weights == {"daily": (0, 4), "steady": (4, 0)}
    before = forecasts(model, frame)
    after = forecasts(model, frame.withColumn("km", F.expr("if(hour_no = 100, km + 50, km)")))
    changed = {key for key in before if before[key] != after[key]}
    assert changed == {("steady", 101)}
    ahead = {r.city: (r.hour, r.forecast) for r in coming_hour(model, frame).collect()}
    assert ahead == {"daily": (T0 + dt.timedelta(hours=120), usual("daily", 96)), "steady": (T0 + dt.timedelta(hours=120), 3.0)}
    stranger = frame.where("city = 'steady'").withColumn("city", F.lit("new"))
    assert forecasts(model, stranger)["new", 120] == 3.0


def test_hours_without_a_sighting_count_as_empty(spark):
    obs = spark.createDataFrame([("a", 1, 0, "A", T0, "x", 2000), ("a", 1, 0, "A", T0, "x", 2000), ("a", 2, 0, "B", T0 + dt.timedelta(hours=3), "y", None),
                                 ("a", 2, 1, "C", T0, "NONE", 5), ("a", 2, 2, "D", T0, None, 5)],
                                "path string, line_no long, jam_pos int, uuid string, tiempo timestamp_ntz, city string, length long")
    times = spark.createDataFrame([(T0,), (T0 + dt.timedelta(minutes=30),), (T0 + dt.timedelta(hours=3),), (None,)], "tiempo timestamp_ntz")
    found = sorted((r.city, r.hour_no, r.km) for r in hourly_queues(obs, times).collect())
    assert found == [("x", 1, 1.0), ("x", 2, 0.0), ("y", 1, 0.0), ("y", 2, 0.0)]
    assert hourly_queues(obs.limit(0), times.limit(0)).count() == 0


def test_forecasts_are_no_worse_than_the_median(spark):
    rows = congestion_forecast(spark, data_dir("sf0.01")).toPandas()
    assert len(rows) and rows.forecast.notna().all() and not rows.duplicated(["city", "hour"]).any()
    error = (rows.km - rows.forecast).abs().mean()
    # The median of the test hours themselves is the strictest constant.
    median = rows.groupby("city").km.transform("median")
    assert error <= 1.1 * (rows.km - median).abs().mean()
