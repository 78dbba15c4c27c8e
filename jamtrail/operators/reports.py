"""Reports over observations, snapshots and lifetimes.

All are hash aggregates with map-side combine (a city or a stuck jam holding
a large share of rows is pre-reduced per task), or per-key windows whose
keys are bounded (one day of snapshot times, one duplicate text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamtrail.functions.text import missing_to_null
from jamtrail.functions.time import hour_of, seconds_between
from jamtrail.operators.joins import join_bounded
from jamtrail.schemas import LIFETIME_COLUMNS


def jam_durations(lifetimes: DataFrame) -> DataFrame:
    """uuid, tiempo_min, tiempo_max and the span in seconds (0 when seen once,
    null when a time is missing).  A jam that vanishes and returns is one span."""
    return lifetimes.select("uuid", "tiempo_min", "tiempo_max",
                            seconds_between(F.col("tiempo_min"), F.col("tiempo_max"))
                            .alias("duration_seconds"))


def with_duration(lifetimes: DataFrame) -> DataFrame:
    return lifetimes.withColumn("duration_seconds",
                                seconds_between(F.col("tiempo_min"), F.col("tiempo_max")))


def duration_by_city(lifetimes: DataFrame) -> DataFrame:
    """Per stored city value (null its own group): jam counts and span statistics."""
    d = F.col("duration_seconds")
    return with_duration(lifetimes).groupBy("city").agg(
        F.count(F.lit(1)).alias("jams"),
        F.count(d).alias("timed_jams"),
        F.avg(d).alias("mean_seconds"),
        F.max(d).alias("max_seconds"),
        F.count_if(d == 0).alias("zero_jams"),
    )


def lifetimes_by_road_type(lifetimes: DataFrame) -> DataFrame:
    """Per roadType (null its own group): jams, mean span, jams seen once."""
    d = F.col("duration_seconds")
    return with_duration(lifetimes).groupBy("roadType").agg(
        F.count(F.lit(1)).alias("jams"),
        F.avg(d).alias("mean_seconds"),
        F.count_if(d == 0).alias("once_seen"),
    )


def daily_new_jams(lifetimes: DataFrame) -> DataFrame:
    """Jams counted by the day and city of their first sighting."""
    return (lifetimes.where(F.col("tiempo_min").isNotNull())
            .groupBy(F.to_date("tiempo_min").alias("day"), "city")
            .agg(F.count(F.lit(1)).alias("new_jams")))


def long_running_jams(lifetimes: DataFrame, min_seconds: float = 86_400.0) -> DataFrame:
    """Jams observed for at least ``min_seconds``."""
    return (with_duration(lifetimes).where(F.col("duration_seconds") >= min_seconds)
            .select("uuid", "city", "tiempo_min", "tiempo_max", "duration_seconds"))


def clean_lifetimes(lifetimes: DataFrame) -> DataFrame:
    """Missing-value tokens in city and endNode become null, then every row
    holding a null or NaN is dropped."""
    cleaned = lifetimes.select(*[missing_to_null(F.col(c)).alias(c) if c in ("city", "endNode")
                                 else F.col(c) for c in LIFETIME_COLUMNS])
    return cleaned.na.drop("any")


def sightings_per_jam(obs: DataFrame) -> DataFrame:
    """Per uuid: sighting rows (copies included) and distinct snapshot times."""
    return (obs.where(F.col("uuid").isNotNull()).groupBy("uuid")
            .agg(F.count(F.lit(1)).alias("sightings"),
                 F.count_distinct("tiempo").alias("distinct_times")))


def deduplicated_sightings(obs: DataFrame) -> DataFrame:
    """One sighting per (uuid, tiempo), the first by (path, line_no, jam_pos)."""
    first = F.min(F.struct("path", "line_no", "jam_pos", "speedKMH", "level", "delay", "length"))
    return (obs.where(F.col("uuid").isNotNull() & F.col("tiempo").isNotNull())
            .groupBy("uuid", "tiempo").agg(first.alias("s"))
            .select("uuid", "tiempo", "s.path", "s.line_no", "s.speedKMH", "s.level", "s.delay",
                    "s.length"))


def jam_speed_profile(dedup: DataFrame) -> DataFrame:
    """Per uuid over its deduplicated sightings: samples, finite speed range
    and mean, and the highest level."""
    kmh = F.col("speedKMH")
    finite = F.when(~F.isnan(kmh) & (F.abs(kmh) != F.lit(float("inf"))), kmh)
    return dedup.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min(finite).alias("min_kmh"),
        F.avg(finite).alias("mean_kmh"),
        F.max(finite).alias("max_kmh"),
        F.max("level").alias("max_level"),
    )


def hourly_active_jams(snapshots: DataFrame) -> DataFrame:
    """Per hour of snapshot time: distinct snapshot times and distinct jams.

    ``snapshots`` has ``tiempo`` and ``uuids`` (the snapshot's jam uuids);
    one outer explode feeds both distinct counts, so the feed is parsed once.
    """
    rows = (snapshots.where(F.col("tiempo").isNotNull())
            .select(hour_of(F.col("tiempo")).alias("hour"), "tiempo",
                    F.explode_outer("uuids").alias("uuid")))
    return rows.groupBy("hour").agg(F.count_distinct("tiempo").alias("snapshots"),
                                    F.count_distinct("uuid").alias("active_jams"))


def snapshot_gaps(times: DataFrame, min_gap_seconds: float = 1_800.0) -> DataFrame:
    """Consecutive distinct snapshot times more than ``min_gap_seconds`` apart.

    Times are paired within each day by a per-day window, and each day's
    first time with the previous day's last through a per-day summary, so no
    single task orders all times.
    """
    distinct = (times.where(F.col("tiempo").isNotNull()).select("tiempo").distinct()
                .withColumn("day", F.to_date("tiempo")))
    w = Window.partitionBy("day").orderBy("tiempo")
    within = (distinct.withColumn("gap_start", F.lag("tiempo").over(w))
              .select("gap_start", F.col("tiempo").alias("gap_end"))
              .where(F.col("gap_start").isNotNull()))
    days = distinct.groupBy("day").agg(F.min("tiempo").alias("first"), F.max("tiempo").alias("last"))
    # One row per day with data: a small table, ordered in one window.
    dw = Window.orderBy("day")
    across = (days.withColumn("gap_start", F.lag("last").over(dw))
              .select("gap_start", F.col("first").alias("gap_end"))
              .where(F.col("gap_start").isNotNull()))
    pairs = within.unionByName(across)
    return (pairs.withColumn("gap_seconds", seconds_between(F.col("gap_start"), F.col("gap_end")))
            .where(F.col("gap_seconds") > min_gap_seconds))


def duplicate_snapshots(valid: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Lines whose exact text occurs at an earlier (path, line_no).

    Each line is keyed by its SHA-256 digest and length (equal keys mean
    equal text; a collision is beyond any realistic chance), so no text is
    ever shuffled.  The first line of every repeated key comes from an
    aggregate that is pre-reduced per task, so a text repeated millions of
    times does not gather in one task; lines are then matched to their key's
    first line by a size-checked broadcast join, or a shuffled join that
    adaptive execution splits for hot keys.
    """
    keyed = valid.select("path", "line_no", F.unhex(F.sha2(F.col("text"), 256)).alias("digest"),
                         F.length("text").alias("length"))
    firsts = (keyed.groupBy("digest", "length")
              .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("path", "line_no")).alias("first"))
              .where(F.col("n") > 1).drop("n"))
    matched = join_bounded(keyed, firsts, ["digest", "length"], max_broadcast_rows)
    first = F.col("first")
    return (matched.where((F.col("path") != first["path"]) | (F.col("line_no") != first["line_no"]))
            .select("path", "line_no", first["path"].alias("first_path"),
                    first["line_no"].alias("first_line_no")))


# Hourly feed files: feed/YYYY/MM/DD/<collector>_HH.json, optionally under feed/retry/.
HOURLY_FILE_PATTERN = r"^feed/(?:retry/)?([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+_([0-9]{2})\.json$"


def late_snapshots(index: DataFrame, max_lag_seconds: float = 3_600.0) -> DataFrame:
    """Snapshots filed in an hourly file more than ``max_lag_seconds`` after
    their own time."""
    p = F.col("path")
    filed_text = F.concat(F.regexp_extract(p, HOURLY_FILE_PATTERN, 1), F.lit("-"),
                          F.regexp_extract(p, HOURLY_FILE_PATTERN, 2), F.lit("-"),
                          F.regexp_extract(p, HOURLY_FILE_PATTERN, 3), F.lit(" "),
                          F.regexp_extract(p, HOURLY_FILE_PATTERN, 4), F.lit(":00:00"))
    filed = F.when(p.rlike(HOURLY_FILE_PATTERN), filed_text.try_cast("timestamp_ntz"))
    return (index.where(F.col("tiempo").isNotNull())
            .select("path", "line_no", "tiempo", filed.alias("filed_hour"))
            .withColumn("lag_seconds", seconds_between(F.col("tiempo"), F.col("filed_hour")))
            .where(F.col("lag_seconds") > max_lag_seconds))


def continued_jams(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Jams present in both lifetime tables, with the gap between the prior
    last sighting and the new first one.  One shuffle on uuid (a union and
    an aggregate) instead of a join of two large tables."""
    both = (prior.where(F.col("uuid").isNotNull())
            .select("uuid", F.col("tiempo_max").alias("pmax"), F.lit(None).cast("timestamp_ntz").alias("nmin"),
                    F.lit(1).alias("in_prior"), F.lit(0).alias("in_new"))
            .unionByName(new.where(F.col("uuid").isNotNull())
                         .select("uuid", F.lit(None).cast("timestamp_ntz").alias("pmax"),
                                 F.col("tiempo_min").alias("nmin"), F.lit(0).alias("in_prior"),
                                 F.lit(1).alias("in_new"))))
    agg = both.groupBy("uuid").agg(F.max("pmax").alias("prior_max"), F.min("nmin").alias("new_min"),
                                   F.max("in_prior").alias("p"), F.max("in_new").alias("n"))
    return (agg.where((F.col("p") == 1) & (F.col("n") == 1))
            .select("uuid", "prior_max", "new_min",
                    seconds_between(F.col("prior_max"), F.col("new_min")).alias("gap_seconds")))


def approx_distinct_jams_per_day(obs: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct uuids per day of snapshot time: a HyperLogLog++ estimate,
    replaced by the exact count for days whose estimate is below
    ``exact_below`` (small days are cheap to count and must not be off)."""
    seen = (obs.where(F.col("uuid").isNotNull() & F.col("tiempo").isNotNull())
            .select(F.to_date("tiempo").alias("day"), "uuid"))
    estimates = seen.groupBy("day").agg(F.approx_count_distinct("uuid", rsd).alias("estimate"))
    small = estimates.where(F.col("estimate") < exact_below).select("day")
    exact = (join_bounded(seen, small, ["day"]).groupBy("day")
             .agg(F.count_distinct("uuid").alias("exact")))
    return (estimates.join(exact, "day", "left")
            .select("day", F.coalesce(F.col("exact"), F.col("estimate")).cast("double").alias("jams_estimate")))


def approx_distinct_jams_total(obs: DataFrame, rsd: float = 0.005, exact_below: int = 1_000) -> DataFrame:
    """Distinct uuids in the whole feed: a HyperLogLog++ estimate, or the
    exact count when the estimate is below ``exact_below``."""
    seen = obs.where(F.col("uuid").isNotNull())
    estimate = seen.agg(F.approx_count_distinct("uuid", rsd)).first()[0] or 0
    if estimate < exact_below:
        return seen.agg(F.count_distinct("uuid").cast("double").alias("jams_estimate"))
    return seen.sparkSession.createDataFrame([(float(estimate),)], "jams_estimate double")


def approx_duration_quantiles(lifetimes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city: exact jam count and approximate 50th, 90th and 99th
    percentile spans (values that occur in the group; rank error about
    1/accuracy of the group size)."""
    d = with_duration(lifetimes).where(F.col("duration_seconds").isNotNull())
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("city").agg(F.count(F.lit(1)).alias("jams"), q.alias("q"))
            .select("city", "jams", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def jam_field_presence(snapshot_json: DataFrame) -> DataFrame:
    """Which keys the jam objects carry, how often, and how often non-null.

    ``snapshot_json`` holds ``jam_texts``: each jams element as raw JSON.
    """
    jams = (snapshot_json.select(F.explode("jam_texts").alias("jam"))
            .select(F.from_json("jam", "map<string,string>", {"allowNonNumericNumbers": "true"})
                    .alias("m"))
            .where(F.col("m").isNotNull()))
    total = jams.count()
    entries = jams.select(F.explode(F.map_entries("m")).alias("e"))
    stats = entries.groupBy(F.col("e.key").alias("key_name")).agg(
        F.count(F.lit(1)).alias("present"), F.count("e.value").alias("non_null"))
    return stats.withColumn("share", F.col("present") / F.lit(float(total) if total else None))


def jam_sessions(obs: DataFrame, max_gap_seconds: float = 1_800.0) -> DataFrame:
    """Split each jam's sightings into sessions: runs of distinct snapshot
    times with no gap longer than ``max_gap_seconds``.

    Gaps are found inside (uuid, day) windows and between a jam's
    consecutive days through a per-(uuid, day) summary, so even a jam seen
    in half of all snapshots is never ordered in one task.  Session k runs
    from the k-th start (first sighting or the time after a long gap) to the
    k-th end (a time before a long gap, or the last sighting).
    """
    times = (obs.where(F.col("uuid").isNotNull() & F.col("tiempo").isNotNull())
             .select("uuid", "tiempo").distinct().withColumn("day", F.to_date("tiempo")))
    w = Window.partitionBy("uuid", "day").orderBy("tiempo")
    within = (times.withColumn("prev", F.lag("tiempo").over(w))
              .select("uuid", "prev", F.col("tiempo").alias("next")).where(F.col("prev").isNotNull()))
    days = times.groupBy("uuid", "day").agg(F.min("tiempo").alias("first"), F.max("tiempo").alias("last"))
    dw = Window.partitionBy("uuid").orderBy("day")
    across = (days.withColumn("prev", F.lag("last").over(dw))
              .select("uuid", "prev", F.col("first").alias("next")).where(F.col("prev").isNotNull()))
    breaks = (within.unionByName(across)
              .where(seconds_between(F.col("prev"), F.col("next")) > max_gap_seconds))
    spans = days.groupBy("uuid").agg(F.min("first").alias("tmin"), F.max("last").alias("tmax"))
    starts = spans.select("uuid", F.col("tmin").alias("t")).unionByName(breaks.select("uuid", F.col("next").alias("t")))
    ends = spans.select("uuid", F.col("tmax").alias("t")).unionByName(breaks.select("uuid", F.col("prev").alias("t")))
    # Sessions per jam are few: these windows hold one row per session.
    sw = Window.partitionBy("uuid").orderBy("t")
    starts = starts.withColumn("session_no", F.row_number().over(sw)).withColumnRenamed("t", "session_start")
    ends = ends.withColumn("session_no", F.row_number().over(sw)).withColumnRenamed("t", "session_end")
    return (starts.join(ends, ["uuid", "session_no"])
            .withColumn("session_no", F.col("session_no").cast("bigint"))
            .withColumn("duration_seconds", seconds_between(F.col("session_start"), F.col("session_end"))))


def jam_growth(sightings: DataFrame) -> DataFrame:
    """How each jam's length changes from one sighting to the next, to warn of queues that build up fast.

    ``sightings`` hold one row per ``uuid`` and ``tiempo``; those without a length
    are passed over.  Sightings are ordered within a day, and the first of a day
    follows the last one of the jam's day before, so that a jam that never ends
    isn't ordered in one task.
    """
    seen = F.struct("tiempo", "length")
    known = sightings.where("uuid is not null and tiempo is not null and length is not null").select(
        "uuid", F.to_date("tiempo").alias("day"), "tiempo", "length")
    last = known.groupBy("uuid", "day").agg(F.max(seen).alias("last"))
    earlier = last.select("uuid", "day", F.lag("last").over(Window.partitionBy("uuid").orderBy("day")).alias("earlier"))
    in_day = F.lag(seen).over(Window.partitionBy("uuid", "day").orderBy("tiempo"))
    pairs = (known.withColumn("in_day", in_day).join(earlier, ["uuid", "day"])
             .withColumn("previous", F.coalesce("in_day", "earlier")).where("previous is not null"))
    change = F.col("length") - F.col("previous.length")
    seconds = seconds_between(F.col("previous.tiempo"), F.col("tiempo"))
    return pairs.select("uuid", "tiempo", "length", F.col("previous.length").alias("previous_length"), change.alias("change"),
                        seconds.alias("seconds"), (change * 60 / seconds).alias("metres_per_minute"))


def jam_reappearance_intervals(sessions: DataFrame) -> DataFrame:
    """Per jam the number of its sessions, the days on which they start, and
    the spread of the gaps between them, to tell recurring congestion from
    one-off events.  ``sessions`` are those of ``jam_sessions``."""
    in_order = Window.partitionBy("uuid").orderBy("session_no")
    gap = seconds_between(F.lag("session_end").over(in_order), F.col("session_start"))
    quartiles = F.percentile("gap", [0.25, 0.5, 0.75])
    spread = sessions.withColumn("gap", gap).groupBy("uuid").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct(F.to_date("session_start")).alias("start_days"),
        F.min("gap").alias("min_gap"), quartiles.alias("q"), F.max("gap").alias("max_gap"))
    return spread.select("uuid", "sessions", "start_days", "min_gap", F.col("q")[0].alias("q1_gap"),
                         F.col("q")[1].alias("median_gap"), F.col("q")[2].alias("q3_gap"), "max_gap")


def snapshot_hours(snapshots: DataFrame) -> DataFrame:
    """Each ``hour`` with snapshots and the number of their distinct ``times``."""
    return (snapshots.where(F.col("tiempo").isNotNull()).groupBy(hour_of(F.col("tiempo")).alias("hour"))
            .agg(F.count_distinct("tiempo").alias("times")))


def city_queues(obs: DataFrame, hours: DataFrame) -> DataFrame:
    """Mean queue length in ``km`` per named city and hour with sightings, copies counted once."""
    first = F.min(F.struct("path", "line_no", "jam_pos", "city", "length")).alias("s")
    sightings = (obs.where(F.col("uuid").isNotNull() & F.col("tiempo").isNotNull()).groupBy("uuid", "tiempo").agg(first)
                 .where(F.col("s.city") != "NONE"))
    metres = F.sum(F.coalesce(F.col("s.length"), F.lit(0)))
    return (sightings.groupBy(F.col("s.city").alias("city"), hour_of(F.col("tiempo")).alias("hour")).agg(metres.alias("metres"))
            .join(hours, "hour").select("city", "hour", (F.col("metres") / 1000 / F.col("times")).alias("km")))


def congestion_vs_usual(obs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each city's mean queue length per hour beside the median of that
    weekday and hour, to find unusual congestion.

    Copies of a sighting count once.  Hours with snapshots in which a city had
    no jam count as 0 in its median; the values of one weekday and hour are as
    many as the archive has weeks.
    """
    hours = snapshot_hours(snapshots)
    slot = [F.dayofweek("hour").alias("weekday"), F.hour("hour").alias("hour_of_day")]
    slots = hours.groupBy(*slot).agg(F.count(F.lit(1)).alias("n"))
    cities = city_queues(obs, hours).select("city", "hour", "km", *slot)
    usual = cities.groupBy("city", "weekday", "hour_of_day").agg(F.collect_list("km").alias("seen")).join(slots, ["weekday", "hour_of_day"])
    all_km = F.sort_array(F.concat("seen", F.array_repeat(F.lit(0.0), (F.col("n") - F.size("seen")).cast("int"))))
    usual = usual.withColumn("all_km", all_km).select(
        "city", "weekday", "hour_of_day",
        ((F.get("all_km", F.expr("int((n - 1) div 2)")) + F.get("all_km", F.expr("int(n div 2)"))) / 2).alias("usual_km"))
    return cities.join(usual, ["city", "weekday", "hour_of_day"]).select("city", "hour", "km", "usual_km")


def collector_coverage(index: DataFrame) -> DataFrame:
    """Per collector and day of hourly file: snapshot lines and the number
    of distinct hours that delivered any."""
    p = F.col("path")
    parts = index.where(p.rlike(HOURLY_FILE_PATTERN)).select(
        F.regexp_extract(p, r"/([^/]+)_[0-9]{2}\.json$", 1).alias("collector"),
        F.concat_ws("-", F.regexp_extract(p, HOURLY_FILE_PATTERN, 1), F.regexp_extract(p, HOURLY_FILE_PATTERN, 2),
                    F.regexp_extract(p, HOURLY_FILE_PATTERN, 3)).try_cast("date").alias("day"),
        F.regexp_extract(p, HOURLY_FILE_PATTERN, 4).cast("int").alias("hour"))
    return (parts.where(F.col("day").isNotNull()).groupBy("collector", "day")
            .agg(F.count(F.lit(1)).alias("snapshot_lines"), F.count_distinct("hour").alias("hours")))


def city_hourly_congestion(obs: DataFrame) -> DataFrame:
    """Per city and hour of snapshot time: distinct jams, mean level and mean
    finite speed of the sightings (a city holding a third of all jams is
    pre-aggregated per task)."""
    kmh = F.col("speedKMH")
    finite = F.when(~F.isnan(kmh) & (F.abs(kmh) != F.lit(float("inf"))), kmh)
    return (obs.where(F.col("tiempo").isNotNull() & F.col("uuid").isNotNull())
            .groupBy("city", hour_of(F.col("tiempo")).alias("hour"))
            .agg(F.count_distinct("uuid").alias("jams"), F.avg("level").alias("mean_level"),
                 F.avg(finite).alias("mean_kmh")))


def with_session_numbers(obs: DataFrame, max_gap_seconds: float = 1_800.0) -> DataFrame:
    """Add ``session_no`` (from 1) to sightings with a uuid and a time: the
    number of gaps longer than ``max_gap_seconds`` before the sighting's
    time, plus one.  Gaps inside a day come from (uuid, day) windows; each
    day's offset (the gaps before it) from a per-uuid window over day
    summaries, one row per day.

    Sizes estimated from compressed files are far too low for sightings, so
    they are joined by sorting and never pass whole through the driver."""
    sightings = obs.where(F.col("uuid").isNotNull() & F.col("tiempo").isNotNull())
    times = sightings.select("uuid", "tiempo").distinct().withColumn("day", F.to_date("tiempo"))
    w = Window.partitionBy("uuid", "day").orderBy("tiempo")
    gap_start = seconds_between(F.lag("tiempo").over(w), F.col("tiempo")) > max_gap_seconds
    within = times.withColumn("_break", F.coalesce(gap_start, F.lit(False)).cast("int"))
    within = within.withColumn("_in_day", F.sum("_break").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    days = within.groupBy("uuid", "day").agg(F.min("tiempo").alias("first"), F.max("tiempo").alias("last"),
                                             F.sum("_break").alias("breaks"))
    dw = Window.partitionBy("uuid").orderBy("day")
    crossing = (seconds_between(F.lag("last").over(dw), F.col("first")) > max_gap_seconds).cast("int")
    days = days.withColumn("_cross", F.coalesce(crossing, F.lit(0)))
    days = days.withColumn("_offset", F.sum(F.col("breaks") + F.col("_cross"))
                           .over(dw.rowsBetween(Window.unboundedPreceding, 0)) - F.col("breaks"))
    numbered = (within.join(days.select("uuid", "day", "_offset").hint("merge"), ["uuid", "day"])
                .select("uuid", "tiempo", (F.col("_offset") + F.col("_in_day") + 1).cast("bigint")
                        .alias("session_no")))
    return sightings.join(numbered.hint("merge"), ["uuid", "tiempo"])


def road_segment_hotspots(obs: DataFrame, cells_per_degree: int = 1_000) -> DataFrame:
    """Recurring congestion spots: sightings grouped by the grid cell of the
    jam's first line point (1/``cells_per_degree`` degree, about 100 m at
    the default).  Per cell: distinct jams, sightings, mean level.  A hash
    aggregate; a busy cell is pre-reduced per task."""
    scale = F.lit(float(cells_per_degree))
    return (obs.where(F.col("uuid").isNotNull() & F.col("x1").isNotNull() & F.col("y1").isNotNull()
                      & ~F.isnan("x1") & ~F.isnan("y1"))
            .groupBy(F.floor(F.col("x1") * scale).alias("cell_x"), F.floor(F.col("y1") * scale).alias("cell_y"))
            .agg(F.count_distinct("uuid").alias("jams"), F.count(F.lit(1)).alias("sightings"),
                 F.avg("level").alias("mean_level")))


def hotspot_trend(obs: DataFrame, cells_per_degree: int = 1_000) -> DataFrame:
    """Distinct jams per grid cell of the first line point and per week
    (starting Monday) of snapshot time, to see spots grow or fade."""
    scale = F.lit(float(cells_per_degree))
    day = F.to_date("tiempo")
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))
    return (obs.where(F.col("uuid").isNotNull() & F.col("tiempo").isNotNull() & F.col("x1").isNotNull()
                      & F.col("y1").isNotNull() & ~F.isnan("x1") & ~F.isnan("y1"))
            .groupBy(F.floor(F.col("x1") * scale).alias("cell_x"), F.floor(F.col("y1") * scale).alias("cell_y"),
                     week.alias("week"))
            .agg(F.count_distinct("uuid").alias("jams")))
