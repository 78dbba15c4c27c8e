"""Congestion events: jams that stand close together at the same time, grouped.

A queue is often reported under several ids.  Positions are taken as points in
space, so that distances hold at any latitude and across the 180th meridian.
Tables of sightings and sessions are joined by sorting, so none of them passes
whole through the driver, however small its files make it look.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamtrail.operators.components import connected_components
from jamtrail.operators.reports import with_session_numbers

EARTH_RADIUS = 6_371_000.0
AXES = ("px", "py", "pz")


def _position(longitude: Column, latitude: Column) -> list[Column]:
    """Metres from the centre of the earth along three axes."""
    lon, lat = F.radians(longitude), F.radians(latitude)
    from_axis = F.lit(EARTH_RADIUS) * F.cos(lat)
    return [(from_axis * F.cos(lon)).alias("px"), (from_axis * F.sin(lon)).alias("py"), (F.lit(EARTH_RADIUS) * F.sin(lat)).alias("pz")]


def touching_sessions(ends: DataFrame, metres: float = 500.0) -> DataFrame:
    """Links ``a`` and ``b`` that connect all sessions with ends at most ``metres`` apart at one ``tiempo``.

    ``ends`` has ``tiempo``, ``session`` and a position.  All ends in a small cube
    are close enough to touch, so each is linked to the first session there
    instead of to each other.  Distances are measured only between distinct
    positions of different small cubes that lie in reach of one larger cube.
    """
    reach = 2 * EARTH_RADIUS * math.sin(metres / EARTH_RADIUS / 2)
    cube = F.struct(*[F.floor(F.col(axis) / (reach / 1.8)).alias(axis) for axis in AXES])
    near = ends.withColumn("cube", cube)
    firsts = near.groupBy("tiempo", "cube").agg(F.min("session").alias("first"))
    within = near.join(firsts.hint("merge"), ["tiempo", "cube"]).select(F.col("session").alias("a"), F.col("first").alias("b")).where("a <> b")

    places = near.select("tiempo", "cube", *AXES).distinct().join(firsts.hint("merge"), ["tiempo", "cube"])
    side = 2 * reach

    def block(axis: str, by: float = 0.0) -> Column:
        return F.floor((F.col(axis) + F.lit(by)) / side)

    home = places.select("tiempo", F.struct(*[block(axis).alias(axis) for axis in AXES]).alias("block"),
                         F.struct("cube", "first", *AXES).alias("p"))
    around = places.select("tiempo", F.struct("cube", "first", *AXES).alias("q"),
                           *[F.array_distinct(F.array(block(axis, -reach), block(axis, reach))).alias(f"{axis}s") for axis in AXES])
    for axis in AXES:
        around = around.withColumn(f"b{axis}", F.explode(f"{axis}s"))
    around = around.select("tiempo", F.struct(*[F.col(f"b{axis}").alias(axis) for axis in AXES]).alias("block"), "q")
    apart = sum((F.pow(F.col(f"p.{axis}") - F.col(f"q.{axis}"), 2) for axis in AXES), F.lit(0.0))
    between = (home.join(around.hint("merge"), ["tiempo", "block"]).where((F.col("p.cube") < F.col("q.cube")) & (apart <= reach * reach))
               .select(F.col("p.first").alias("a"), F.col("q.first").alias("b")).where("a <> b"))
    return within.union(between).distinct()


def congestion_events(sightings: DataFrame, metres: float = 500.0) -> DataFrame:
    """The event that each session of a jam belongs to; a session without neighbours is its own event.

    ``sightings`` has one row per ``uuid`` and ``tiempo`` with the ends of the
    jam's line in degrees: ``x1``, ``y1``, ``x2``, ``y2``.  An end without a finite
    position touches nothing.  An event is named after its earliest session.
    """
    seen = with_session_numbers(sightings)
    spans = seen.groupBy("uuid", "session_no").agg(F.min("tiempo").alias("session_start"), F.max("tiempo").alias("session_end"))
    spans = spans.withColumn("session", F.struct("session_start", "uuid")).checkpoint()
    ends = F.explode(F.array(*[F.struct(F.col(f"x{k}").alias("x"), F.col(f"y{k}").alias("y")) for k in (1, 2)]))
    placed = seen.select("uuid", "session_no", "tiempo", ends.alias("end")).where("abs(end.x) < double('inf') and abs(end.y) < double('inf')")
    placed = placed.join(spans.select("uuid", "session_no", "session").hint("merge"), ["uuid", "session_no"]).select(
        "tiempo", "session", *_position(F.col("end.x"), F.col("end.y"))).checkpoint()
    roots = connected_components(touching_sessions(placed, metres))
    grouped = spans.join(roots.withColumnRenamed("node", "session").hint("merge"), "session", "left").withColumn("root", F.coalesce("root", "session"))
    events = grouped.groupBy("root").agg(F.min("session_start").alias("event_start"), F.max("session_end").alias("event_end"),
                                         F.count_distinct("uuid").alias("event_jams"))
    return grouped.join(events.hint("merge"), "root").select(
        "uuid", "session_start", "session_end", F.col("root.uuid").alias("event_uuid"), "event_start", "event_end", "event_jams")
