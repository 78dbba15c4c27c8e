"""Jam lifetimes: one row per uuid with first/last sighting time and the
attributes of its first sighting.

The whole reduction is one ``groupBy(uuid)``: ``min``/``max`` for the time
range and ``min`` over a struct whose leading fields are the sighting order,
which picks the first sighting's row whole.  Aggregation is two-phase, so a
jam seen in half of all snapshots (a stuck jam) is reduced to one row per
task before the shuffle.  Endpoints are taken before the aggregate so only
four doubles per sighting travel instead of the polyline.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamtrail.operators.observations import DOCUMENTED_JAM_KEYS, keys_in_use, observations
from jamtrail.schemas import APPENDED_COLUMNS, DEFAULT_COLUMNS, LIFETIME_COLUMNS

ENDPOINTS = ("x1", "y1", "x2", "y2")


def check_columns(columns: Iterable[str]) -> list[str]:
    """A requested column list, in which no name may repeat."""
    columns = list(columns)
    if len(set(columns)) != len(columns):
        raise ValueError(f"duplicate column in request: {columns}")
    return columns


def check_keys(valid_lines: DataFrame, columns: Iterable[str]) -> None:
    """Raise an error if a requested field is neither documented nor a key of any jam."""
    new = [c for c in columns if c not in DOCUMENTED_JAM_KEYS]
    unknown = set(new) - keys_in_use(valid_lines, new) if new else set()
    if unknown:
        raise ValueError(f"unknown jam field(s) requested: {sorted(unknown)}")


def partial_lifetimes(obs: DataFrame, columns: Iterable[str] = DEFAULT_COLUMNS,
                      by: Sequence[str] = ("uuid",)) -> DataFrame:
    """Per uuid (or per ``by`` keys, e.g. uuid and path): tiempo_min,
    tiempo_max and ``first``, a struct whose leading fields are the sighting
    order key (tiempo nulls last, path, line_no, jam_pos) followed by the
    payload columns.

    Partials of disjoint inputs combine exactly with ``combine_partials``, so
    batches, resumed runs and streams all reach the one-pass result.
    """
    columns = check_columns(columns)
    payload = [c for c in columns if c != "uuid"] + list(ENDPOINTS)
    order = [F.col("tiempo").isNull().alias("_late"), F.col("tiempo").alias("_t"),
             F.col("path").alias("_p"), F.col("line_no").alias("_l"), F.col("jam_pos").alias("_j")]
    first = F.min(F.struct(*order, *[F.col(c) for c in payload])).alias("first")
    return (obs.where(F.col("uuid").isNotNull())
            .groupBy(*by)
            .agg(F.min("tiempo").alias("tiempo_min"), F.max("tiempo").alias("tiempo_max"), first))


def combine_partials(partials: DataFrame) -> DataFrame:
    """Merge partial lifetimes of several inputs into one row per uuid."""
    return partials.groupBy("uuid").agg(F.min("tiempo_min").alias("tiempo_min"),
                                        F.max("tiempo_max").alias("tiempo_max"),
                                        F.min("first").alias("first"))


def finish_lifetimes(partials: DataFrame, columns: Iterable[str] = DEFAULT_COLUMNS,
                     keys: Sequence[str] = ()) -> DataFrame:
    """Flatten partials into the lifetime table: requested columns, then the
    six appended ones; extra grouping ``keys`` follow ``uuid``."""
    columns = check_columns(columns)
    out = {c: F.col(f"first.{c}") for c in columns if c != "uuid"}
    out.update({c: F.col(f"first.{c}") for c in ENDPOINTS})
    out["uuid"] = F.col("uuid")
    out["tiempo_min"] = F.col("tiempo_min")
    out["tiempo_max"] = F.col("tiempo_max")
    names = []
    for c in columns + list(APPENDED_COLUMNS):
        names.append(out[c].alias(c))
        if c == "uuid":
            names.extend(F.col(k) for k in keys)
    return partials.select(*names)


def lifetimes_from_observations(obs: DataFrame, columns: Iterable[str] = DEFAULT_COLUMNS) -> DataFrame:
    """Reduce observations (path, line_no, jam_pos, tiempo, attributes and
    endpoints) to one row per non-null uuid.

    The first sighting is the least (tiempo with nulls last, path, line_no,
    jam_pos); its attributes and endpoints are kept whole.
    """
    return finish_lifetimes(partial_lifetimes(obs, columns), columns)


def observations_for(valid_lines: DataFrame, columns: Iterable[str] = DEFAULT_COLUMNS) -> DataFrame:
    """Observations carrying just what a lifetime over ``columns`` needs."""
    columns = check_columns(columns)
    return observations(valid_lines, list(dict.fromkeys(["uuid", *columns])))


def jam_lifetimes(valid_lines: DataFrame, columns: Iterable[str] = DEFAULT_COLUMNS) -> DataFrame:
    """Lifetimes from the valid lines of a feed (see ``validity.valid_lines``)."""
    return lifetimes_from_observations(observations_for(valid_lines, columns), columns)


def _merge_inputs(old: DataFrame, new: DataFrame) -> DataFrame:
    cols = list(LIFETIME_COLUMNS)
    return (old.select(*cols).where(F.col("uuid").isNotNull()).withColumn("_side", F.lit(0))
            .unionByName(new.select(*cols).where(F.col("uuid").isNotNull())
                         .withColumn("_side", F.lit(1))))


def _merge_aggregate(both: DataFrame, with_old_row: bool) -> DataFrame:
    payload = [c for c in LIFETIME_COLUMNS if c not in ("uuid", "tiempo_min", "tiempo_max")]
    chosen = F.min(F.struct(F.col("tiempo_min").isNull().alias("_late"),
                            F.col("tiempo_min").alias("_t"), F.col("_side").alias("_s"),
                            *[F.col(c) for c in payload])).alias("_first")
    aggs = [F.min("tiempo_min").alias("_tmin"), F.max("tiempo_max").alias("_tmax"), chosen,
            F.max("_side").alias("_has_new"), F.min("_side").alias("_has_old_inv")]
    if with_old_row:
        aggs.append(F.min(F.when(F.col("_side") == 0, F.struct(*[F.col(c) for c in LIFETIME_COLUMNS])))
                    .alias("_old"))
    return both.groupBy("uuid").agg(*aggs)


def _merged_columns() -> list:
    out = []
    for c in LIFETIME_COLUMNS:
        if c == "uuid":
            out.append(F.col("uuid"))
        elif c == "tiempo_min":
            out.append(F.col("_tmin").alias(c))
        elif c == "tiempo_max":
            out.append(F.col("_tmax").alias(c))
        else:
            out.append(F.col(f"_first.{c}").alias(c))
    return out


def merge_lifetimes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` lifetimes into ``old`` (both in the lifetime schema).

    tiempo_min/tiempo_max widen to cover both; the other columns come whole
    from the row with the earlier tiempo_min (the old row on a tie, a null
    tiempo_min counting as latest).  Merging the same new rows again changes
    nothing.  One shuffle on uuid with map-side partial aggregation.
    """
    return _merge_aggregate(_merge_inputs(old, new), with_old_row=False).select(*_merged_columns())


def merge_lifetime_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """For each merged uuid: 'insert', 'update' or 'unchanged' and the sorted
    names of the columns whose merged value differs from the stored one.

    Computed in the same single aggregation as the merge; values compare
    null-safely (NaN equals NaN).
    """
    agg = _merge_aggregate(_merge_inputs(old, new), with_old_row=True)
    merged = agg.select(*_merged_columns(), F.col("_old"), F.col("_has_old_inv"))
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in sorted(LIFETIME_COLUMNS)]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    only_new = F.col("_has_old_inv") == 1
    return merged.select(
        "uuid",
        F.when(only_new, F.lit("insert"))
         .when(F.size(changed) == 0, F.lit("unchanged"))
         .otherwise(F.lit("update")).alias("action"),
        F.when(only_new, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )


def session_lifetimes(obs_with_sessions: DataFrame, columns: Iterable[str] = DEFAULT_COLUMNS) -> DataFrame:
    """One lifetime row per (uuid, session_no): the session's first sighting,
    its time range and endpoints, with ``session_no`` after ``uuid``."""
    columns = check_columns(columns)
    partial = partial_lifetimes(obs_with_sessions, columns, by=("uuid", "session_no"))
    return finish_lifetimes(partial, columns, keys=("session_no",))
