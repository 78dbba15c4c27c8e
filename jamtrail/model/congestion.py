"""Forecasts each city's queue length for the coming hour.

The forecast weighs the hour before, the same hour of the day before and the
city's median.  Fitting picks each city's weights by their error over the
training hours; the fitted model is a small table that later hours reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamtrail.functions.time import epoch_seconds
from jamtrail.operators.reports import city_queues, snapshot_hours

#: Weights are tried in steps of one such part.
STEPS = 4


def hourly_queues(obs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``km`` of queue for every named city and every hour with snapshots, 0 if the city has no sighting then.

    ``hour_no`` numbers these hours from 1.
    """
    hours = snapshot_hours(snapshots).checkpoint()
    queues = city_queues(obs, hours).checkpoint()
    # One row per hour of the archive is few enough to be numbered in one task.
    numbered = hours.select("hour", F.row_number().over(Window.orderBy("hour")).alias("hour_no"))
    first, last = hours.agg(F.min("hour").cast("string"), F.max("hour").cast("string")).first()
    span = F.sequence(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"), F.expr("interval 1 hour"))
    grid = queues.select("city").distinct().select("city", F.explode(span).alias("hour")).join(numbered, "hour")
    return grid.join(queues, ["city", "hour"], "left").select("city", "hour", "hour_no", F.coalesce("km", F.lit(0.0)).alias("km"))


def with_earlier_hours(queues: DataFrame) -> DataFrame:
    """Add ``last_km``, of the hour with snapshots before, and ``day_km``, of the same hour a day before; null if there is none."""
    of_city = Window.partitionBy("city")
    hours = (epoch_seconds(F.col("hour")) / 3600).cast("long")
    return queues.withColumn("last_km", F.lag("km").over(of_city.orderBy("hour"))).withColumn(
        "day_km", F.max("km").over(of_city.orderBy(hours).rangeBetween(-24, -24)))


def _forecast() -> Column:
    last, day = F.coalesce("last_km", "median_km"), F.coalesce("day_km", "median_km")
    return (F.col("w_last") * last + F.col("w_day") * day + (STEPS - F.col("w_last") - F.col("w_day")) * F.col("median_km")) / STEPS


def fit_congestion(queues: DataFrame) -> DataFrame:
    """One row per city: its ``median_km`` and the weights, in parts of ``STEPS``, with the least mean absolute error."""
    medians = queues.groupBy("city").agg(F.median("km").alias("median_km"))
    choices = F.array(*[F.struct(F.lit(a).alias("w_last"), F.lit(b).alias("w_day")) for a in range(STEPS + 1) for b in range(STEPS + 1 - a)])
    tried = with_earlier_hours(queues).join(medians, "city").select("*", F.inline(choices))
    # Exact sums don't depend on the order of rows, so equal data give equal weights.
    error = F.sum(F.abs(F.col("km") - _forecast()).cast("decimal(28,9)")).alias("error")
    best = tried.groupBy("city", "median_km", "w_last", "w_day").agg(error).groupBy("city", "median_km").agg(
        F.min(F.struct("error", "w_last", "w_day")).alias("best"))
    return best.select("city", "median_km", "best.w_last", "best.w_day")


def forecast_congestion(model: DataFrame, queues: DataFrame) -> DataFrame:
    """``queues`` with the ``forecast`` for each hour, made from earlier hours only; cities new to the model repeat their last hour."""
    known = with_earlier_hours(queues).join(model, "city", "left")
    known = known.fillna({"median_km": 0.0, "w_last": STEPS, "w_day": 0})
    return known.select(*queues.columns, _forecast().alias("forecast"))


def coming_hour(model: DataFrame, queues: DataFrame) -> DataFrame:
    """The forecast of each city for the hour after the last one of ``queues``."""
    after = queues.groupBy("city").agg((F.max("hour") + F.expr("interval 1 hour")).alias("hour"), (F.max("hour_no") + 1).alias("hour_no"))
    ahead = forecast_congestion(model, queues.unionByName(after, allowMissingColumns=True))
    return ahead.where("km is null").select("city", "hour", "forecast")
