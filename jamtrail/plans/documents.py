"""Named queries over the one-document snapshot tree (``snapshot_docs``).

Paths are relative to the year folder's parent; ``TREE_YEAR`` names the year
folder the observation job is pointed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamtrail.functions.text import base_name, folder_of, time_label
from jamtrail.functions.time import parse_snapshot_time
from jamtrail.operators import cleaning as cl
from jamtrail.operators import documents as dc
from jamtrail.operators import lifetimes as lt
from jamtrail.plans import observation_jobs as oj
from jamtrail.schemas import MISSING_TOKENS
from jamtrail.session import new_work_dir
from jamtrail.sources.tables import read_table, spread

TREE_YEAR = "2024"

# A document's time label: 'YYYY-MM-DD HH:MM:SS' exactly.
LABEL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 7


def snapshot_docs(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "snapshot_docs"))


def clean_observations(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole observation job; return the final table read back."""
    docs = snapshot_docs(spark, base)
    out = new_work_dir(spark, "observations")
    result = oj.run_observation_job(docs, TREE_YEAR, out)
    return oj.read_clean_table(spark, out, result)


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    rows = oj.candidate_rows(snapshot_docs(spark, base), TREE_YEAR)
    return cl.null_profile(rows, oj.candidate_columns(rows))


def null_profile_by_month(spark: SparkSession, base: str) -> DataFrame:
    rows = oj.candidate_rows(snapshot_docs(spark, base), TREE_YEAR)
    columns = oj.candidate_columns(rows)
    return cl.grouped_null_profile(rows.withColumn("folder", folder_of(F.col("path"))), "folder", columns)


def sampled_null_profile(spark: SparkSession, base: str) -> DataFrame:
    rows = oj.candidate_rows(snapshot_docs(spark, base), TREE_YEAR)
    columns = oj.candidate_columns(rows)
    sample = cl.hash_sample(rows, SAMPLE_FRACTION, SAMPLE_SEED, ["path", "jam_pos"])
    agg = sample.agg(F.count(F.lit(1)).alias("sampled_rows"), *cl.missing_counts(sample, columns))
    fractions = agg.select("sampled_rows", *[F.try_divide(F.col(c).cast("double"), F.col("sampled_rows"))
                                             .alias(c) for c in columns])
    return fractions.unpivot(["sampled_rows"], columns, "column", "null_fraction") \
        .select("column", "sampled_rows", "null_fraction")


def unfiltered_observations(spark: SparkSession, base: str) -> DataFrame:
    return dc.unfiltered_observations(dc.kept_documents(snapshot_docs(spark, base), TREE_YEAR))


def trimmed_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Write the trimmed documents as JSON and report what was written."""
    kept = dc.kept_documents(snapshot_docs(spark, base), TREE_YEAR)
    trimmed = dc.trim_documents(kept)
    out = f"{new_work_dir(spark, 'trimmed')}/trimmed"
    trimmed.write.json(out)
    back = spark.read.schema(trimmed.schema).json(out)
    return back.select("path", "fecha",
                       F.when(F.col("jams").isNull(), F.lit(None)).otherwise(F.size("jams"))
                       .cast("bigint").alias("jam_count"))


def ignored_documents(spark: SparkSession, base: str) -> DataFrame:
    return dc.ignored_documents(snapshot_docs(spark, base), TREE_YEAR)


def misfiled_documents(spark: SparkSession, base: str) -> DataFrame:
    return dc.misfiled_documents(dc.kept_documents(snapshot_docs(spark, base), TREE_YEAR))


def doc_observations(docs: DataFrame, year: str) -> DataFrame:
    """Jam sightings of the kept documents in the observation layout, with
    the file name's time label parsed as snapshot time."""
    kept = dc.kept_documents(docs, year)
    label = time_label(base_name(F.col("path")))
    with_time = kept.select("path", "jams", parse_snapshot_time(label, LABEL_TIME_PATTERN).alias("tiempo"))
    rows = dc.explode_jam_fields(with_time, [*lt.DEFAULT_COLUMNS, "line"], keep=("path", "tiempo"))
    first = F.try_element_at(F.col("line"), F.lit(1))
    last = F.try_element_at(F.col("line"), F.lit(-1))
    return rows.select(
        "path", F.lit(0).cast("bigint").alias("line_no"), "jam_pos", "tiempo", *lt.DEFAULT_COLUMNS,
        first["x"].alias("x1"), first["y"].alias("y1"), last["x"].alias("x2"), last["y"].alias("y2"))


def doc_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    return lt.lifetimes_from_observations(doc_observations(snapshot_docs(spark, base), TREE_YEAR))


# -- reference SQL (DuckDB, tables registered as views under their names) ------

_KEPT_DOCS_SQL = """
    SELECT * FROM snapshot_docs
    WHERE regexp_full_match(path, '2024/[^/]+/[^/]+') AND suffix(path, '.json') AND size_bytes >= 50
"""

IGNORED_DOCUMENTS_SQL = """
SELECT path, size_bytes, reason FROM (
    SELECT path, size_bytes,
           CASE WHEN NOT regexp_full_match(path, '2024/[^/]+/[^/]+') THEN 'wrong_depth'
                WHEN NOT suffix(path, '.json') THEN 'wrong_suffix'
                WHEN size_bytes < 50 THEN 'too_small' END AS reason
    FROM snapshot_docs) AS t
WHERE reason IS NOT NULL
"""

MISFILED_DOCUMENTS_SQL = f"""
WITH kept AS ({_KEPT_DOCS_SQL}),
named AS (SELECT regexp_extract(path, '([^/]*)$', 1) AS name,
                 regexp_extract(path, '^2024/([^/]+)/', 1) AS folder FROM kept)
SELECT name, count(*) AS copies, list_sort(list_distinct(list(folder))) AS folders
FROM named GROUP BY name HAVING count(*) >= 2
"""

_JAM_ROWS_SQL = f"""
    SELECT path, unnest(generate_series(0, len(jams) - 1)) AS jam_pos, unnest(jams) AS jam,
           regexp_extract(path, '([^/]*)$', 1) AS name
    FROM ({_KEPT_DOCS_SQL}) AS kept WHERE len(jams) > 0
"""

UNFILTERED_OBSERVATIONS_SQL = f"""
SELECT path, jam_pos, jam.city AS city, jam.level AS level, jam.line AS line,
       jam.speedKMH AS speedKMH, jam.length AS length, jam.turnType AS turnType,
       jam.uuid AS uuid, jam.endNode AS endNode, jam.speed AS speed, jam.roadType AS roadType,
       jam.delay AS delay, jam.street AS street, jam.severity AS severity,
       jam.pubMillis AS pubMillis, jam.updateMillis AS updateMillis,
       substr(name, 6, length(name) - 10) AS time
FROM ({_JAM_ROWS_SQL}) AS r
"""

DOC_LIFETIMES_SQL = f"""
WITH rows AS (
    SELECT path, jam_pos, jam,
           CASE WHEN regexp_full_match(substr(name, 6, length(name) - 10),
                                       '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN try_cast(substr(name, 6, length(name) - 10) AS TIMESTAMP) END AS tiempo
    FROM ({_JAM_ROWS_SQL}) AS r WHERE jam.uuid IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY jam.uuid ORDER BY tiempo NULLS LAST, path, jam_pos) AS rn,
           min(tiempo) OVER (PARTITION BY jam.uuid) AS tmin, max(tiempo) OVER (PARTITION BY jam.uuid) AS tmax
    FROM rows)
SELECT jam.city AS city, jam.speedKMH AS speedKMH, jam.uuid AS uuid, jam.endNode AS endNode,
       jam.speed AS speed, jam.severity AS severity, jam.level AS level, jam.length AS length,
       jam.roadType AS roadType, jam.delay AS delay, jam.updateMillis AS updateMillis,
       jam.pubMillis AS pubMillis, tmin AS tiempo_min, tmax AS tiempo_max,
       jam.line[1].x AS x1, jam.line[1].y AS y1, jam.line[-1].x AS x2, jam.line[-1].y AS y2
FROM ranked WHERE rn = 1
"""

# Candidate columns of the null profile for the tree's jam schema, and the
# missing-value tokens as an SQL list.
_PROFILE_TEXT = ("city", "turnType", "uuid", "endNode", "street")
_PROFILE_FLOAT = ("speedKMH", "speed")
_PROFILE_OTHER = ("level", "line", "length", "roadType", "delay", "severity", "pubMillis", "updateMillis")
_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _missing_sql(col: str) -> str:
    if col in _PROFILE_TEXT or col == "time":
        return f"({col} IS NULL OR {col} IN ({_TOKENS_SQL}))"
    if col in _PROFILE_FLOAT:
        return f"({col} IS NULL OR isnan({col}))"
    return f"({col} IS NULL)"


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", avg(CASE WHEN {_missing_sql(c)} THEN 1.0 ELSE 0.0 END) AS null_fraction "
    f"FROM ({UNFILTERED_OBSERVATIONS_SQL}) AS u"
    for c in ("city", "level", "line", "speedKMH", "length", "turnType", "uuid", "endNode", "speed",
              "roadType", "delay", "street", "severity", "pubMillis", "updateMillis", "time"))

_CANDIDATES_SQL = f"""
    SELECT path, jam_pos,
           CASE WHEN city IN ({_TOKENS_SQL}) THEN NULL ELSE city END AS city, level,
           CASE WHEN line IS NULL THEN NULL ELSE to_json(line) END AS line, speedKMH, length,
           CASE WHEN turnType IN ({_TOKENS_SQL}) THEN NULL ELSE turnType END AS turnType,
           CASE WHEN uuid IN ({_TOKENS_SQL}) THEN NULL ELSE uuid END AS uuid,
           CASE WHEN endNode IN ({_TOKENS_SQL}) THEN NULL ELSE endNode END AS endNode, speed, roadType, delay,
           CASE WHEN street IN ({_TOKENS_SQL}) THEN NULL ELSE street END AS street, severity, pubMillis,
           updateMillis, CASE WHEN time IN ({_TOKENS_SQL}) THEN NULL ELSE time END AS time
    FROM ({UNFILTERED_OBSERVATIONS_SQL}) AS u
"""

NULL_PROFILE_BY_MONTH_SQL = "\nUNION ALL\n".join(
    f"SELECT regexp_extract(path, '^2024/([^/]+)/', 1) AS folder, '{c}' AS \"column\", count(*) AS rows, "
    f"avg(CASE WHEN {_missing_sql(c)} THEN 1.0 ELSE 0.0 END) AS null_fraction FROM ({UNFILTERED_OBSERVATIONS_SQL}) AS u "
    f"GROUP BY 1"
    for c in ("city", "level", "line", "speedKMH", "length", "turnType", "uuid", "endNode", "speed",
              "roadType", "delay", "street", "severity", "pubMillis", "updateMillis", "time"))

# The tables' profile drops street and turnType; the rows keep the others.
CLEAN_OBSERVATIONS_SQL = f"""
WITH c AS ({_CANDIDATES_SQL}),
docs AS (SELECT path, coalesce(len(jams), 0) AS n FROM ({_KEPT_DOCS_SQL}) AS k),
offsets AS (SELECT path, coalesce(sum(n) OVER (ORDER BY path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                   AS doc_offset FROM docs)
SELECT o.doc_offset + c.jam_pos AS row_index, city, level, line, speedKMH AS speedkmh, length, uuid,
       endNode AS endnode, speed, roadType AS roadtype, delay, severity, pubMillis AS pubmillis,
       updateMillis AS updatemillis, time
FROM c JOIN offsets o ON c.path = o.path
WHERE city IS NOT NULL AND level IS NOT NULL AND line IS NOT NULL AND speedKMH IS NOT NULL
  AND NOT isnan(speedKMH) AND length IS NOT NULL AND uuid IS NOT NULL AND endNode IS NOT NULL
  AND speed IS NOT NULL AND NOT isnan(speed) AND roadType IS NOT NULL AND delay IS NOT NULL
  AND severity IS NOT NULL AND pubMillis IS NOT NULL AND updateMillis IS NOT NULL AND time IS NOT NULL
"""

TRIMMED_SNAPSHOTS_SQL = f"""
SELECT path, substr(regexp_extract(path, '([^/]*)$', 1), 6, length(regexp_extract(path, '([^/]*)$', 1)) - 10)
       AS fecha, CAST(len(jams) AS BIGINT) AS jam_count
FROM ({_KEPT_DOCS_SQL}) AS k
"""
