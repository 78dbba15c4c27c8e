"""Named queries over a feed archive stored as tables (``feed_files``,
``feed_lines``, ``prior_lifetimes``) under a base folder.

Each function takes ``(spark, base)`` and returns a DataFrame.  Jobs that
must write (CSV output, resumable state, stored tables) use a fresh folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamtrail.operators import lifetimes as lt
from jamtrail.operators import observations as ob
from jamtrail.operators import reports as rp
from jamtrail.operators import validity as va
from jamtrail.operators.events import congestion_events as congestion_events_table
from jamtrail.operators.survival import duration_survival as duration_survival_table
from jamtrail.plans.csv_export import export_new_days, sightings_export
from jamtrail.plans.keyed_table import KeyedTable
from jamtrail.plans.lifetime_jobs import (ResumableLifetimeJob, read_lifetimes_csv, run_lifetime_job, upsert_lifetimes)
from jamtrail.plans.observation_jobs import run_raw_document_job
from jamtrail.schemas import LIFETIME_COLUMNS, LIFETIME_SCHEMA, MIN_FILE_BYTES
from jamtrail.session import new_work_dir
from jamtrail.sources.csv import read_csv, write_csv
from jamtrail.sources.tables import feed_tables, read_table

# Globs selecting the whole archive; they overlap (hourly files match two of
# them) and one matches nothing, which must leave results unchanged.
ARCHIVE_GLOBS = ("**/*.json", "feed/*/*/*/*.json", "feed/live/*.json", "archive/none/*.txt")

CUSTOM_COLUMNS = ("uuid", "city", "speedKMH", "delay")


def valid_feed(spark: SparkSession, base: str) -> DataFrame:
    files, lines = feed_tables(spark, base)
    return va.valid_lines(files, lines, ARCHIVE_GLOBS)


def feed_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """Lifetimes of the whole feed, computed without writing."""
    return lt.jam_lifetimes(valid_feed(spark, base))


def feed_observations(spark: SparkSession, base: str) -> DataFrame:
    return ob.jam_observations(valid_feed(spark, base))


def prior_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "prior_lifetimes").select(*LIFETIME_COLUMNS)


# -- the lifetime job and its variants ---------------------------------------

def jam_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """Run the lifetime job over the archive globs; return the written CSV read back."""
    files, lines = feed_tables(spark, base)
    work = new_work_dir(spark, "lifetimes")
    run_lifetime_job(files, lines, ARCHIVE_GLOBS, f"{work}/lifetimes.csv",
                     rejected_output=f"{work}/rejected.csv")
    return read_lifetimes_csv(spark, f"{work}/lifetimes.csv")


def lifetimes_custom_columns(spark: SparkSession, base: str) -> DataFrame:
    """The lifetime job with the column option set to uuid, city, speedKMH, delay."""
    files, lines = feed_tables(spark, base)
    work = new_work_dir(spark, "lifetimes-columns")
    run_lifetime_job(files, lines, ARCHIVE_GLOBS, f"{work}/lifetimes.csv", columns=CUSTOM_COLUMNS)
    return read_lifetimes_csv(spark, f"{work}/lifetimes.csv", CUSTOM_COLUMNS)


def lifetimes_any_jam_field(spark: SparkSession, base: str) -> DataFrame:
    """The lifetime job with keys beyond the usual columns, a nested one among them."""
    files, lines = feed_tables(spark, base)
    columns = ["uuid", "street", "segments", "blockDescription"]
    work = new_work_dir(spark, "lifetimes-fields")
    run_lifetime_job(files, lines, ARCHIVE_GLOBS, f"{work}/lifetimes.csv", columns=columns)
    return read_lifetimes_csv(spark, f"{work}/lifetimes.csv", columns)


def raw_document_observations(spark: SparkSession, base: str) -> DataFrame:
    """Every jam with all its keys, each line of the feed's files taken as one document; corrupt ones are set aside."""
    lines = read_table(spark, base, "feed_lines")
    documents = va.select_files(lines).where(F.octet_length("text") >= MIN_FILE_BYTES)
    return run_raw_document_job(documents, f"{new_work_dir(spark, 'raw-documents')}/jams", corrupt="skip")[0]


def jam_lifetimes_resume(spark: SparkSession, base: str) -> DataFrame:
    """Build lifetimes in file batches, stop after two commits, then restart
    with the same arguments and run to the end."""
    files, lines = feed_tables(spark, base)
    state = new_work_dir(spark, "lifetimes-resume")
    total = files.agg(F.sum("size_bytes")).first()[0] or 1
    batch_bytes = max(1, int(total) // 4)
    first = ResumableLifetimeJob(spark, state, ARCHIVE_GLOBS, batch_bytes=batch_bytes)
    first.run(files, lines, max_batches=2)
    again = ResumableLifetimeJob(spark, state, ARCHIVE_GLOBS, batch_bytes=batch_bytes)
    again.run(files, lines)
    return again.result()


def lifetimes_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the stored lifetime table as headed CSV and read it back with
    the lifetime schema."""
    path = f"{new_work_dir(spark, 'lifetimes-csv')}/lifetimes"
    write_csv(prior_lifetimes(spark, base), path, LIFETIME_COLUMNS)
    return read_csv(spark, path, LIFETIME_SCHEMA)


def daily_sightings_export(spark: SparkSession, base: str) -> DataFrame:
    """The sightings of each day of delivery in one CSV export that grows; days that it holds aren't added again."""
    files, lines = feed_tables(spark, base)
    export = sightings_export(spark, new_work_dir(spark, "sightings-export"))
    middle = files.agg(F.expr("to_date(timestamp_seconds(avg(unix_seconds(timestamp(modified_ts)))))")).first()[0]
    for before in (middle, None, None):
        export_new_days(export, files, lines, before)
    return export.read()


def rejected_files(spark: SparkSession, base: str) -> DataFrame:
    files, lines = feed_tables(spark, base)
    return va.rejected_files(files, lines)


def feed_file_audit(spark: SparkSession, base: str) -> DataFrame:
    files, lines = feed_tables(spark, base)
    return va.file_audit(files, lines)


# -- merging with the stored lifetime table -----------------------------------

def merge_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """Store the prior table, upsert the feed's lifetimes into the parts of it that hold their jams, and return it.

    The upsert runs twice, as after a lost answer; the second changes nothing.
    """
    work = new_work_dir(spark, "stored-lifetimes")
    table = KeyedTable(spark, f"{work}/table", LIFETIME_SCHEMA, ["uuid"])
    table.replace(prior_lifetimes(spark, base).where(F.col("uuid").isNotNull()))
    feed_lifetimes(spark, base).write.parquet(f"{work}/new")
    new = spark.read.schema(LIFETIME_SCHEMA).parquet(f"{work}/new")
    for _ in range(2):
        upsert_lifetimes(table, new, 1)
    return table.read()


def merge_lifetimes_changes(spark: SparkSession, base: str) -> DataFrame:
    return lt.merge_lifetime_changes(prior_lifetimes(spark, base), feed_lifetimes(spark, base))


def continued_jams(spark: SparkSession, base: str) -> DataFrame:
    return rp.continued_jams(prior_lifetimes(spark, base), feed_lifetimes(spark, base))


# -- observation-level reports -------------------------------------------------

def jam_observations(spark: SparkSession, base: str) -> DataFrame:
    return feed_observations(spark, base)


def snapshot_index(spark: SparkSession, base: str) -> DataFrame:
    return ob.snapshot_index(valid_feed(spark, base))


def duplicate_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return rp.duplicate_snapshots(valid_feed(spark, base))


def late_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return rp.late_snapshots(ob.snapshot_index(valid_feed(spark, base)))


def sightings_per_jam(spark: SparkSession, base: str) -> DataFrame:
    return rp.sightings_per_jam(feed_observations(spark, base))


def hourly_active_jams(spark: SparkSession, base: str) -> DataFrame:
    return rp.hourly_active_jams(ob.snapshot_uuids(ob.parse_snapshots(valid_feed(spark, base))))


def snapshot_gaps(spark: SparkSession, base: str) -> DataFrame:
    return rp.snapshot_gaps(ob.snapshot_index(valid_feed(spark, base)))


def deduplicated_sightings(spark: SparkSession, base: str) -> DataFrame:
    return rp.deduplicated_sightings(feed_observations(spark, base))


def jam_growth(spark: SparkSession, base: str) -> DataFrame:
    """How each jam's length changes from one sighting to the next."""
    return rp.jam_growth(rp.deduplicated_sightings(feed_observations(spark, base)))


def jam_speed_profile(spark: SparkSession, base: str) -> DataFrame:
    return rp.jam_speed_profile(rp.deduplicated_sightings(feed_observations(spark, base)))


def jam_field_presence(spark: SparkSession, base: str) -> DataFrame:
    valid = valid_feed(spark, base)
    texts = valid.select(F.from_json("text", "struct<jams:array<string>>",
                                     {"allowNonNumericNumbers": "true"})["jams"].alias("jam_texts"))
    return rp.jam_field_presence(texts)


def approx_distinct_jams_per_day(spark: SparkSession, base: str) -> DataFrame:
    return rp.approx_distinct_jams_per_day(feed_observations(spark, base))


def approx_distinct_jams_total(spark: SparkSession, base: str) -> DataFrame:
    return rp.approx_distinct_jams_total(feed_observations(spark, base))


def jam_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sightings split into sessions at gaps over 30 minutes."""
    return rp.jam_sessions(feed_observations(spark, base))


def jam_session_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime rows per session: a jam split at gaps over 30 minutes."""
    obs = lt.observations_for(valid_feed(spark, base))
    return lt.session_lifetimes(rp.with_session_numbers(obs))


def jam_reappearance_intervals(spark: SparkSession, base: str) -> DataFrame:
    """How regularly each jam comes back after more than 30 minutes away."""
    return rp.jam_reappearance_intervals(rp.jam_sessions(feed_observations(spark, base)))


def congestion_vs_usual(spark: SparkSession, base: str) -> DataFrame:
    """Queue length per city and hour beside what is usual at that weekday and hour."""
    valid = valid_feed(spark, base)
    return rp.congestion_vs_usual(ob.jam_observations(valid), ob.snapshot_index(valid))


def congestion_events(spark: SparkSession, base: str) -> DataFrame:
    """Jams that stand close together at the same time, grouped into events, so that one queue under several ids counts once."""
    seen = feed_observations(spark, base).where("uuid is not null and tiempo is not null")
    first = F.min(F.struct("path", "line_no", "jam_pos", "x1", "y1", "x2", "y2")).alias("s")
    sightings = seen.groupBy("uuid", "tiempo").agg(first).select("uuid", "tiempo", "s.x1", "s.y1", "s.x2", "s.y2")
    return congestion_events_table(sightings.checkpoint())


def road_segment_hotspots(spark: SparkSession, base: str) -> DataFrame:
    return rp.road_segment_hotspots(feed_observations(spark, base))


def hotspot_trend(spark: SparkSession, base: str) -> DataFrame:
    return rp.hotspot_trend(feed_observations(spark, base))


def collector_coverage(spark: SparkSession, base: str) -> DataFrame:
    return rp.collector_coverage(ob.snapshot_index(valid_feed(spark, base)))


def city_hourly_congestion(spark: SparkSession, base: str) -> DataFrame:
    return rp.city_hourly_congestion(feed_observations(spark, base))


# -- lifetime-level reports -----------------------------------------------------

def jam_durations(spark: SparkSession, base: str) -> DataFrame:
    return rp.jam_durations(feed_lifetimes(spark, base))


def duration_by_city(spark: SparkSession, base: str) -> DataFrame:
    return rp.duration_by_city(feed_lifetimes(spark, base))


def daily_new_jams(spark: SparkSession, base: str) -> DataFrame:
    return rp.daily_new_jams(feed_lifetimes(spark, base))


def long_running_jams(spark: SparkSession, base: str) -> DataFrame:
    return rp.long_running_jams(feed_lifetimes(spark, base))


def lifetimes_by_road_type(spark: SparkSession, base: str) -> DataFrame:
    return rp.lifetimes_by_road_type(feed_lifetimes(spark, base))


def duration_survival(spark: SparkSession, base: str) -> DataFrame:
    """Share of jams per road type that outlasts each duration, with jams cut off by a silent feed as unfinished."""
    valid = valid_feed(spark, base)
    return duration_survival_table(lt.jam_lifetimes(valid), ob.snapshot_index(valid))


def clean_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    return rp.clean_lifetimes(feed_lifetimes(spark, base))


def approx_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return rp.approx_duration_quantiles(feed_lifetimes(spark, base))


# -- reference SQL (DuckDB, tables registered as views under their names) ------

LIFETIMES_CSV_ROUNDTRIP_SQL = "SELECT * FROM prior_lifetimes"

_LINE_COUNTS_SQL = """
    SELECT path, count(*) AS lines,
           count_if(regexp_full_match(text, '[ \\t\\r\\n\\f\\v]*')) AS blank_lines,
           count_if(NOT regexp_full_match(text, '[ \\t\\r\\n\\f\\v]*')
                    AND NOT (CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END)) AS bad_lines
    FROM feed_lines GROUP BY path
"""

FEED_FILE_AUDIT_SQL = f"""
SELECT f.path, f.size_bytes, coalesce(l.lines, 0) AS lines, coalesce(l.blank_lines, 0) AS blank_lines,
       coalesce(l.bad_lines, 0) AS bad_lines,
       CASE WHEN NOT suffix(f.path, '.json') THEN 'ignored' WHEN f.size_bytes < 50 THEN 'too_small'
            WHEN coalesce(l.bad_lines, 0) > 0 THEN 'malformed' ELSE 'read' END AS status
FROM feed_files f LEFT JOIN ({_LINE_COUNTS_SQL}) AS l ON f.path = l.path
"""

REJECTED_FILES_SQL = f"""
SELECT f.path, f.size_bytes AS size,
       CASE WHEN f.size_bytes < 50 THEN 'too_small' ELSE 'malformed' END AS reason
FROM feed_files f LEFT JOIN ({_LINE_COUNTS_SQL}) AS l ON f.path = l.path
WHERE suffix(f.path, '.json') AND (f.size_bytes < 50 OR coalesce(l.bad_lines, 0) > 0)
"""

# The feed's rules in SQL, as composable common table expressions: valid lines
# (listed '.json' files of 50 bytes or more without a bad line), snapshots
# with their parsed time, jam observations and lifetimes.
_BLANK_RE = "'[ \\t\\r\\n\\f\\v]*'"
_TIME_RE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?'"
_INT_RE = "'\\s*[+-]?[0-9]+\\s*'"


def _sql_double(expr: str) -> str:
    return f"TRY_CAST({expr} AS DOUBLE)"


def _sql_long(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {_INT_RE}) THEN TRY_CAST({expr} AS BIGINT) END"


def _sql_text(key: str, types: str = "'VARCHAR'") -> str:
    return f"CASE WHEN json_type(jam, '$.{key}') IN ({types}) THEN json_extract_string(jam, '$.{key}') END"


_JAM_SQL_FIELDS = {
    "uuid": _sql_text("uuid", "'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'"),
    "city": _sql_text("city"),
    "endNode": _sql_text("endNode"),
    "speed": _sql_double("json_extract_string(jam, '$.speed')"),
    "speedKMH": _sql_double("json_extract_string(jam, '$.speedKMH')"),
    **{k: _sql_long(f"json_extract_string(jam, '$.{k}')")
       for k in ("severity", "level", "length", "roadType", "delay", "updateMillis", "pubMillis")},
    "x1": _sql_double("json_extract_string(jam, '$.line[0].x')"),
    "y1": _sql_double("json_extract_string(jam, '$.line[0].y')"),
    "x2": _sql_double("json_extract_string(jam, '$.line[#-1].x')"),
    "y2": _sql_double("json_extract_string(jam, '$.line[#-1].y')"),
}

FEED_CTES_SQL = f"""
listed AS (SELECT path, min(size_bytes) AS size FROM feed_files WHERE suffix(path, '.json') GROUP BY path),
flags AS (SELECT path, line_no, text, regexp_full_match(text, {_BLANK_RE}) AS blank,
                 CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS obj
          FROM feed_lines WHERE suffix(path, '.json')),
bad AS (SELECT DISTINCT path FROM flags WHERE NOT blank AND NOT obj),
valid AS (SELECT f.path, f.line_no, f.text FROM flags f JOIN listed l ON f.path = l.path
          WHERE l.size >= 50 AND NOT f.blank AND f.path NOT IN (SELECT path FROM bad)),
snaps AS (SELECT path, line_no, text, tiempo_text,
                 CASE WHEN regexp_full_match(tiempo_text, {_TIME_RE})
                      THEN TRY_CAST(replace(tiempo_text, 'T', ' ') AS TIMESTAMP) END AS tiempo
          FROM (SELECT *, json_extract_string(text, '$."tiempo "') AS tiempo_text FROM valid) AS v),
elems AS (SELECT path, line_no, tiempo, unnest(range(CAST(json_array_length(text, '$.jams') AS BIGINT))) AS jam_pos,
                 unnest(json_extract(text, '$.jams[*]')) AS jam FROM snaps),
obs AS (SELECT path, line_no, jam_pos, tiempo,
               {", ".join(f"{e} AS {k}" for k, e in _JAM_SQL_FIELDS.items())} FROM elems),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY tiempo NULLS LAST, path, line_no, jam_pos) AS rn,
                  min(tiempo) OVER (PARTITION BY uuid) AS tmin, max(tiempo) OVER (PARTITION BY uuid) AS tmax
           FROM obs WHERE uuid IS NOT NULL),
lifetimes AS (SELECT city, speedKMH, uuid, endNode, speed, severity, level, length, roadType, delay,
                     updateMillis, pubMillis, tmin AS tiempo_min, tmax AS tiempo_max, x1, y1, x2, y2
              FROM ranked WHERE rn = 1),
durations AS (SELECT *, (epoch_us(tiempo_max) - epoch_us(tiempo_min)) / 1e6 AS duration_seconds FROM lifetimes)
"""


def _with_feed(select: str) -> str:
    return f"WITH {FEED_CTES_SQL}\n{select}"


JAM_OBSERVATIONS_SQL = _with_feed(
    "SELECT path, line_no, jam_pos, tiempo, uuid, city, endNode, speed, speedKMH, severity, level, length, "
    "roadType, delay, updateMillis, pubMillis, x1, y1, x2, y2 FROM obs")
JAM_LIFETIMES_SQL = _with_feed("SELECT * FROM lifetimes")
LIFETIMES_CUSTOM_COLUMNS_SQL = _with_feed(
    "SELECT uuid, city, speedKMH, delay, tiempo_min, tiempo_max, x1, y1, x2, y2 FROM lifetimes")
SNAPSHOT_INDEX_SQL = _with_feed(
    "SELECT path, line_no, tiempo, tiempo_text, coalesce(json_array_length(text, '$.jams'), 0) AS jam_count "
    "FROM snaps")
SIGHTINGS_PER_JAM_SQL = _with_feed(
    "SELECT uuid, count(*) AS sightings, count(DISTINCT tiempo) AS distinct_times FROM obs "
    "WHERE uuid IS NOT NULL GROUP BY uuid")
JAM_DURATIONS_SQL = _with_feed("SELECT uuid, tiempo_min, tiempo_max, duration_seconds FROM durations")
DURATION_BY_CITY_SQL = _with_feed(
    "SELECT city, count(*) AS jams, count(duration_seconds) AS timed_jams, avg(duration_seconds) AS mean_seconds, "
    "max(duration_seconds) AS max_seconds, count_if(duration_seconds = 0) AS zero_jams FROM durations GROUP BY city")
DAILY_NEW_JAMS_SQL = _with_feed(
    "SELECT CAST(tiempo_min AS DATE) AS day, city, count(*) AS new_jams FROM lifetimes "
    "WHERE tiempo_min IS NOT NULL GROUP BY ALL")
LONG_RUNNING_JAMS_SQL = _with_feed(
    "SELECT uuid, city, tiempo_min, tiempo_max, duration_seconds FROM durations WHERE duration_seconds >= 86400")
LIFETIMES_BY_ROAD_TYPE_SQL = _with_feed(
    "SELECT roadType, count(*) AS jams, avg(duration_seconds) AS mean_seconds, "
    "count_if(duration_seconds = 0) AS once_seen FROM durations GROUP BY roadType")
CLEAN_LIFETIMES_SQL = _with_feed(
    "SELECT * FROM (SELECT city_c AS city, speedKMH, uuid, endNode_c AS endNode, speed, severity, level, length, "
    "roadType, delay, updateMillis, pubMillis, tiempo_min, tiempo_max, x1, y1, x2, y2 FROM (SELECT *, "
    "CASE WHEN city IN (" + ", ".join("'" + t + "'" for t in
                                      ("NONE", "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                                       "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                                       "nan", "null")) + ") THEN NULL ELSE city END AS city_c, "
    "CASE WHEN endNode IN (" + ", ".join("'" + t + "'" for t in
                                         ("NONE", "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN",
                                          "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
                                          "n/a", "nan", "null")) + ") THEN NULL ELSE endNode END AS endNode_c "
    "FROM lifetimes) AS t) AS c WHERE " + " AND ".join(
        f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in ("speedKMH", "speed", "x1", "y1", "x2", "y2") else "")
        for c in LIFETIME_COLUMNS))
DEDUPLICATED_SIGHTINGS_SQL = _with_feed(
    "SELECT uuid, tiempo, path, line_no, speedKMH, level, delay, length FROM (SELECT *, row_number() OVER "
    "(PARTITION BY uuid, tiempo ORDER BY path, line_no, jam_pos) AS k FROM obs "
    "WHERE uuid IS NOT NULL AND tiempo IS NOT NULL) AS d WHERE k = 1")
JAM_GROWTH_SQL = (
    DEDUPLICATED_SIGHTINGS_SQL.replace("WITH ", "WITH dedup AS (WITH ", 1) + ")\n"
    "SELECT uuid, tiempo, length, previous_length, length - previous_length AS change, seconds, "
    "(length - previous_length) * 60 / seconds AS metres_per_minute FROM (SELECT uuid, tiempo, length, "
    "lag(length) OVER w AS previous_length, (epoch_us(tiempo) - epoch_us(lag(tiempo) OVER w)) / 1e6 AS seconds "
    "FROM dedup WHERE length IS NOT NULL WINDOW w AS (PARTITION BY uuid ORDER BY tiempo)) AS s "
    "WHERE previous_length IS NOT NULL")
DAILY_SIGHTINGS_SQL = _with_feed(
    "SELECT CAST(f.modified_ts AS DATE) AS batch_day, o.path, line_no, jam_pos, tiempo, uuid, city, endNode, speed, speedKMH, "
    "severity, level, length, roadType, delay, updateMillis, pubMillis, x1, y1, x2, y2 FROM obs o JOIN "
    "(SELECT path, min(modified_ts) AS modified_ts FROM feed_files GROUP BY path) AS f ON o.path = f.path")
JAM_SPEED_PROFILE_SQL = (
    DEDUPLICATED_SIGHTINGS_SQL.replace("WITH ", "WITH dedup AS (WITH ", 1) + ")\n"
    "SELECT uuid, count(*) AS samples, min(f) AS min_kmh, avg(f) AS mean_kmh, max(f) AS max_kmh, "
    "max(level) AS max_level FROM (SELECT *, CASE WHEN isfinite(speedKMH) THEN speedKMH END AS f FROM dedup) AS s "
    "GROUP BY uuid")
HOURLY_ACTIVE_JAMS_SQL = _with_feed(
    "SELECT s.hour, s.snapshots, coalesce(a.active_jams, 0) AS active_jams FROM "
    "(SELECT date_trunc('hour', tiempo) AS hour, count(DISTINCT tiempo) AS snapshots FROM snaps "
    "WHERE tiempo IS NOT NULL GROUP BY 1) AS s LEFT JOIN "
    "(SELECT date_trunc('hour', tiempo) AS hour, count(DISTINCT uuid) AS active_jams FROM obs "
    "WHERE tiempo IS NOT NULL AND uuid IS NOT NULL GROUP BY 1) AS a ON s.hour = a.hour")
SNAPSHOT_GAPS_SQL = _with_feed(
    "SELECT gap_start, gap_end, gap_seconds FROM (SELECT lag(tiempo) OVER (ORDER BY tiempo) AS gap_start, "
    "tiempo AS gap_end, (epoch_us(tiempo) - epoch_us(lag(tiempo) OVER (ORDER BY tiempo))) / 1e6 AS gap_seconds "
    "FROM (SELECT DISTINCT tiempo FROM snaps WHERE tiempo IS NOT NULL) AS t) AS g WHERE gap_seconds > 1800")
LATE_SNAPSHOTS_SQL = _with_feed(
    "SELECT path, line_no, tiempo, filed_hour, (epoch_us(filed_hour) - epoch_us(tiempo)) / 1e6 AS lag_seconds "
    "FROM (SELECT path, line_no, tiempo, TRY_CAST(regexp_replace(path, "
    "'^feed/(?:retry/)?([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+_([0-9]{2})[.]json$', '\\1-\\2-\\3 \\4:00:00') "
    "AS TIMESTAMP) AS filed_hour FROM snaps WHERE tiempo IS NOT NULL AND regexp_full_match(path, "
    "'feed/(?:retry/)?[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+_[0-9]{2}[.]json')) AS f "
    "WHERE (epoch_us(filed_hour) - epoch_us(tiempo)) / 1e6 > 3600")
DUPLICATE_SNAPSHOTS_SQL = _with_feed(
    "SELECT path, line_no, first_path, first_line_no FROM (SELECT path, line_no, "
    "first_value(path) OVER w AS first_path, first_value(line_no) OVER w AS first_line_no, "
    "row_number() OVER w AS k FROM valid WINDOW w AS (PARTITION BY text ORDER BY path, line_no)) AS d WHERE k > 1")
CONTINUED_JAMS_SQL = _with_feed(
    "SELECT p.uuid, p.prior_max, n.tiempo_min AS new_min, "
    "(epoch_us(n.tiempo_min) - epoch_us(p.prior_max)) / 1e6 AS gap_seconds FROM "
    "(SELECT uuid, max(tiempo_max) AS prior_max FROM prior_lifetimes WHERE uuid IS NOT NULL GROUP BY uuid) AS p "
    "JOIN lifetimes n ON p.uuid = n.uuid")
MERGE_LIFETIMES_SQL = _with_feed(
    "SELECT city, speedKMH, uuid, endNode, speed, severity, level, length, roadType, delay, updateMillis, "
    "pubMillis, mn AS tiempo_min, mx AS tiempo_max, x1, y1, x2, y2 FROM (SELECT *, row_number() OVER "
    "(PARTITION BY uuid ORDER BY tiempo_min NULLS LAST, side) AS k, min(tiempo_min) OVER (PARTITION BY uuid) AS mn, "
    "max(tiempo_max) OVER (PARTITION BY uuid) AS mx FROM (SELECT *, 0 AS side FROM prior_lifetimes "
    "WHERE uuid IS NOT NULL UNION ALL SELECT *, 1 AS side FROM lifetimes) AS b) AS r WHERE k = 1")
SNAPSHOT_COUNTS_SQL = _with_feed(
    "SELECT CAST(tiempo AS DATE) AS day, count(*) AS snapshot_lines, "
    "CAST(sum(coalesce(json_array_length(text, '$.jams'), 0)) AS BIGINT) AS jam_elements "
    "FROM snaps WHERE tiempo IS NOT NULL GROUP BY 1")
JAM_SESSIONS_SQL = _with_feed(
    "SELECT uuid, session_no, min(tiempo) AS session_start, max(tiempo) AS session_end, "
    "(epoch_us(max(tiempo)) - epoch_us(min(tiempo))) / 1e6 AS duration_seconds FROM ("
    "SELECT uuid, tiempo, 1 + sum(brk) OVER (PARTITION BY uuid ORDER BY tiempo) AS session_no FROM ("
    "SELECT uuid, tiempo, CASE WHEN (epoch_us(tiempo) - epoch_us(lag(tiempo) OVER (PARTITION BY uuid ORDER BY tiempo)))"
    " / 1e6 > 1800 THEN 1 ELSE 0 END AS brk FROM (SELECT DISTINCT uuid, tiempo FROM obs "
    "WHERE uuid IS NOT NULL AND tiempo IS NOT NULL) AS d) AS b) AS s GROUP BY uuid, session_no")
COLLECTOR_COVERAGE_SQL = _with_feed(
    "SELECT regexp_extract(path, '/([^/]+)_[0-9]{2}[.]json$', 1) AS collector, "
    "TRY_CAST(regexp_replace(path, '^feed/(?:retry/)?([0-9]{4})/([0-9]{2})/([0-9]{2})/.*$', '\\1-\\2-\\3') AS DATE)"
    " AS day, count(*) AS snapshot_lines, count(DISTINCT regexp_extract(path, '_([0-9]{2})[.]json$', 1)) AS hours "
    "FROM snaps WHERE regexp_full_match(path, 'feed/(?:retry/)?[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+_[0-9]{2}[.]json') "
    "GROUP BY 1, 2")
CITY_HOURLY_CONGESTION_SQL = _with_feed(
    "SELECT city, date_trunc('hour', tiempo) AS hour, count(DISTINCT uuid) AS jams, avg(level) AS mean_level, "
    "avg(CASE WHEN isfinite(speedKMH) THEN speedKMH END) AS mean_kmh FROM obs "
    "WHERE tiempo IS NOT NULL AND uuid IS NOT NULL GROUP BY 1, 2")
_CHANGE_COLUMNS = sorted(LIFETIME_COLUMNS)
MERGE_LIFETIMES_CHANGES_SQL = (
    MERGE_LIFETIMES_SQL.replace("WITH ", "WITH merged AS (WITH ", 1)
    + "),\nold AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY uuid) AS k "
    "FROM prior_lifetimes WHERE uuid IS NOT NULL) AS p WHERE k = 1)\n"
    "SELECT m.uuid, CASE WHEN o.uuid IS NULL THEN 'insert' WHEN len(ch) = 0 THEN 'unchanged' ELSE 'update' END "
    "AS action, CASE WHEN o.uuid IS NULL THEN []::VARCHAR[] ELSE ch END AS changed_columns FROM (SELECT m.*, "
    "list_filter([" + ", ".join(
        f"CASE WHEN m.{c} IS DISTINCT FROM o.{c} AND NOT (isnan(TRY_CAST(m.{c} AS DOUBLE)) AND "
        f"isnan(TRY_CAST(o.{c} AS DOUBLE))) THEN '{c}' END" if c in ("speedKMH", "speed", "x1", "y1", "x2", "y2")
        else f"CASE WHEN m.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _CHANGE_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS ch, o.uuid AS ouuid FROM merged m LEFT JOIN old o ON m.uuid = o.uuid) AS m "
    "LEFT JOIN old o ON m.uuid = o.uuid")
JAM_FIELD_PRESENCE_SQL = _with_feed(
    "SELECT key_name, count(*) AS present, count_if(json_type(jam, '$.\"' || key_name || '\"') <> 'NULL') "
    "AS non_null, count(*) / (SELECT count(*) FROM elems WHERE json_type(jam) = 'OBJECT') AS share "
    "FROM (SELECT jam, unnest(json_keys(jam)) AS key_name FROM elems WHERE json_type(jam) = 'OBJECT') AS k "
    "GROUP BY key_name")
JAM_SESSION_LIFETIMES_SQL = _with_feed(
    "SELECT city, speedKMH, uuid, session_no, endNode, speed, severity, level, length, roadType, delay, updateMillis, "
    "pubMillis, tmin AS tiempo_min, tmax AS tiempo_max, x1, y1, x2, y2 FROM (SELECT o.*, s.session_no, "
    "row_number() OVER (PARTITION BY o.uuid, s.session_no ORDER BY o.tiempo, o.path, o.line_no, o.jam_pos) AS rn, "
    "min(o.tiempo) OVER (PARTITION BY o.uuid, s.session_no) AS tmin, "
    "max(o.tiempo) OVER (PARTITION BY o.uuid, s.session_no) AS tmax FROM obs o JOIN ("
    "SELECT uuid, tiempo, 1 + sum(brk) OVER (PARTITION BY uuid ORDER BY tiempo) AS session_no FROM ("
    "SELECT uuid, tiempo, CASE WHEN (epoch_us(tiempo) - epoch_us(lag(tiempo) OVER (PARTITION BY uuid ORDER BY tiempo)))"
    " / 1e6 > 1800 THEN 1 ELSE 0 END AS brk FROM (SELECT DISTINCT uuid, tiempo FROM obs "
    "WHERE uuid IS NOT NULL AND tiempo IS NOT NULL) AS d) AS b) AS s ON o.uuid = s.uuid AND o.tiempo = s.tiempo) AS r "
    "WHERE rn = 1")
ROAD_SEGMENT_HOTSPOTS_SQL = _with_feed(
    "SELECT CAST(floor(x1 * 1000.0) AS BIGINT) AS cell_x, CAST(floor(y1 * 1000.0) AS BIGINT) AS cell_y, "
    "count(DISTINCT uuid) AS jams, count(*) AS sightings, avg(level) AS mean_level FROM obs "
    "WHERE uuid IS NOT NULL AND x1 IS NOT NULL AND y1 IS NOT NULL AND NOT isnan(x1) AND NOT isnan(y1) GROUP BY 1, 2")
HOTSPOT_TREND_SQL = _with_feed(
    "SELECT CAST(floor(x1 * 1000.0) AS BIGINT) AS cell_x, CAST(floor(y1 * 1000.0) AS BIGINT) AS cell_y, "
    "CAST(date_trunc('week', CAST(tiempo AS DATE)) AS DATE) AS week, count(DISTINCT uuid) AS jams FROM obs "
    "WHERE uuid IS NOT NULL AND tiempo IS NOT NULL AND x1 IS NOT NULL AND y1 IS NOT NULL AND NOT isnan(x1) "
    "AND NOT isnan(y1) GROUP BY 1, 2, 3")
