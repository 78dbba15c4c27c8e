"""How long jams last, when some are cut off by a silent feed (product-limit estimator)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamtrail.functions.time import seconds_between
from jamtrail.operators.reports import snapshot_gaps

#: Durations are accumulated within spans of so many seconds, then over the spans.
SPAN_SECONDS = 86_400


def silent_times(times: DataFrame) -> DataFrame:
    """``last_time``: the snapshot times (``tiempo``) that no other follows within the limit of a gap."""
    newest = times.agg(F.max("tiempo").alias("last_time")).where("last_time is not null")
    return snapshot_gaps(times).select(F.col("gap_start").alias("last_time")).union(newest)


def duration_survival(lifetimes: DataFrame, times: DataFrame) -> DataFrame:
    """Per road type and duration: jams ``at_risk``, ``ended`` and ``censored``, and the share that outlasts it.

    A jam is last seen in one of the snapshot ``times``.  If no snapshot follows
    soon, its end wasn't observed and it is censored: it counts among the jams at
    risk up to its duration and not as ended.  Jams are counted per duration
    before anything is ordered, so no task holds all jams of a road type.
    """
    seen = lifetimes.where("tiempo_min is not null and tiempo_max is not null").join(
        silent_times(times), F.col("tiempo_max") == F.col("last_time"), "left")
    counts = seen.groupBy("roadType", F.floor(seconds_between(F.col("tiempo_min"), F.col("tiempo_max"))).cast("bigint").alias("duration_seconds")).agg(
        F.count_if(F.col("last_time").isNull()).alias("ended"), F.count("last_time").alias("censored"))
    counts = counts.withColumn("span", F.expr(f"duration_seconds div {SPAN_SECONDS}"))

    longer = Window.partitionBy("roadType", "span").orderBy(F.desc("duration_seconds")).rowsBetween(Window.unboundedPreceding, 0)
    later_spans = Window.partitionBy("roadType").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    jams = F.col("ended") + F.col("censored")
    later = counts.groupBy("roadType", "span").agg(F.sum(jams).alias("jams")).select(
        F.col("roadType").alias("road"), F.col("span").alias("of_span"), F.coalesce(F.sum("jams").over(later_spans), F.lit(0)).alias("later"))
    here = F.col("roadType").eqNullSafe(F.col("road")) & (F.col("span") == F.col("of_span"))
    risks = counts.join(later, here).withColumn("at_risk", F.sum(jams).over(longer) + F.col("later")).drop("road", "of_span", "later")

    shorter = Window.partitionBy("roadType", "span").orderBy("duration_seconds").rowsBetween(Window.unboundedPreceding, 0)
    earlier_spans = Window.partitionBy("roadType").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    lasting = 1 - F.col("ended") / F.col("at_risk")
    earlier = risks.groupBy("roadType", "span").agg(F.product(lasting).alias("lasting")).select(
        F.col("roadType").alias("road"), F.col("span").alias("of_span"), F.coalesce(F.product("lasting").over(earlier_spans), F.lit(1.0)).alias("earlier"))
    return risks.join(earlier, here).select(
        "roadType", "duration_seconds", "at_risk", "ended", "censored", (F.product(lasting).over(shorter) * F.col("earlier")).alias("survival"))
