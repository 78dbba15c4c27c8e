"""Model inputs from a lifetime table: features, label, moments, splits.

Model rows are lifetimes with a uuid whose eleven features and both times
are non-null and finite.  ``tiempo_min`` becomes epoch seconds of the same
wall-clock time and the label ``duracion`` is the span in seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamtrail.functions.text import qcol
from jamtrail.functions.time import epoch_seconds, seconds_between
from jamtrail.operators.ordering import exclusive_prefix_sum, global_row_number
from jamtrail.schemas import LABEL, MODEL_FEATURES

STD_FLOOR = 1e-7

REMAINING_FEATURES = ("speedKMH", "level", "delay", "length", "tiempo", "elapsed")
REMAINING_LABEL = "log_remaining"


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def model_columns(extra: Sequence[str] = ()) -> dict[str, Column]:
    """The eleven features, any ``extra`` numeric columns and ``duracion``, from the columns of a lifetime table."""
    cols = {name: qcol(name).cast("double") for name in [*MODEL_FEATURES, *extra]}
    cols["tiempo_min"] = epoch_seconds(F.col("tiempo_min"))
    cols[LABEL] = seconds_between(F.col("tiempo_min"), F.col("tiempo_max"))
    return cols


def duration_features(lifetimes: DataFrame, extra: Sequence[str] = (), kept: Sequence[str] = ()) -> DataFrame:
    """uuid, the eleven features (double), any ``extra`` numeric columns,
    ``duracion`` and the ``kept`` columns as they are, for the model rows of a
    lifetime table."""
    cols = model_columns(extra)
    out = lifetimes.select("uuid", *[c.alias(n) for n, c in cols.items()], F.col("tiempo_max"), *kept)
    ok = F.col("uuid").isNotNull() & F.col("tiempo_max").isNotNull()
    for name in cols:
        ok = ok & is_finite(qcol(name))
    return out.where(ok).drop("tiempo_max")


def feature_moments(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """One row per feature: mean and population variance (null without rows)."""
    agg = df.agg(*[F.struct(F.avg(qcol(f)).alias("mean"), F.var_pop(qcol(f)).alias("variance")).alias(f)
                   for f in features])
    long = agg.unpivot([], [qcol(f) for f in features], "feature", "m")
    return long.select("feature", F.col("m.mean").alias("mean"), F.col("m.variance").alias("variance"))


def moments_dict(moments: DataFrame) -> dict[str, tuple[float, float]]:
    """Collect the (small, one row per feature) moments table."""
    return {r["feature"]: (r["mean"], r["variance"]) for r in moments.collect()}


def standardize(df: DataFrame, moments: dict[str, tuple[float, float]],
                features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """(x - mean) / max(sqrt(variance), 1e-7) for each feature; other columns kept."""
    out = []
    for c in df.columns:
        if c in features:
            mean, var = moments[c]
            std = max((var or 0.0) ** 0.5, STD_FLOOR)
            out.append(((qcol(c) - F.lit(mean or 0.0)) / F.lit(std)).alias(c))
        else:
            out.append(qcol(c))
    return df.select(*out)


def split_counts(n: int, train_frac: float = 0.8, fit_frac: float = 0.8) -> tuple[int, int]:
    """(training rows, fitted rows): round(train_frac * n) and floor(fit_frac * t)."""
    t = int(round(train_frac * n + 1e-9))
    fit = int(fit_frac * t + 1e-9)
    return t, fit


def assign_split(df: DataFrame, key: str = "uuid", seed: int = 0, train_frac: float = 0.8,
                 fit_frac: float = 0.8) -> DataFrame:
    """Add ``share``: 'fit', 'validation' or 'test', and ``split_rank``.

    Rows are ranked by a seeded hash of the key (ties by key), a random order
    that does not depend on partitioning.  The first round(0.8 n) are
    training rows, of which the last 20% in that order validate.
    """
    n = df.count()
    t, fit = split_counts(n, train_frac, fit_frac)
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = global_row_number(keyed, ["_h", key], "split_rank").drop("_h")
    share = (F.when(F.col("split_rank") < fit, F.lit("fit"))
             .when(F.col("split_rank") < t, F.lit("validation")).otherwise(F.lit("test")))
    return ranked.withColumn("share", share)


def assign_group_split(df: DataFrame, group: str = "uuid", seed: int = 0, train_frac: float = 0.8) -> DataFrame:
    """``assign_split`` of the groups: all rows of one group fall in the same share.

    The groups are joined by sorting: there may be too many for the driver's memory, however small their files make them look.
    """
    return df.join(assign_split(df.select(group).distinct(), group, seed, train_frac).hint("merge"), group)


def remaining_features(sightings: DataFrame) -> DataFrame:
    """One row per complete sighting (``uuid``, ``tiempo``): its features and how much longer the jam is seen.

    ``elapsed`` counts the seconds since the jam's first sighting; the label is
    ``ln(1 + seconds)`` until its last one.  Both count incomplete sightings too.
    The jams' spans are joined by sorting, so they never pass whole through the driver.
    """
    spans = sightings.groupBy("uuid").agg(F.min("tiempo").alias("first_seen"), F.max("tiempo").alias("last_seen"))
    rows = sightings.join(spans.hint("merge"), "uuid").select(
        "uuid", *[F.col(c).cast("double").alias(c) for c in ("speedKMH", "level", "delay", "length")], epoch_seconds(F.col("tiempo")).alias("tiempo"),
        seconds_between(F.col("first_seen"), F.col("tiempo")).cast("double").alias("elapsed"),
        F.log1p(seconds_between(F.col("tiempo"), F.col("last_seen")).cast("double")).alias(REMAINING_LABEL))
    complete = is_finite(F.col(REMAINING_LABEL))
    for name in REMAINING_FEATURES:
        complete = complete & is_finite(F.col(name))
    return rows.where(complete)


def exact_median(df: DataFrame, column: str) -> float | None:
    """The median (mean of the two middle values for an even count), found
    by a distributed rank of the distinct values, so that a value that many
    rows share is one row to sort."""
    values = df.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()).groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
    ranked = exclusive_prefix_sum(values, ["_v"], "_n", "_before")
    n = ranked.agg(F.sum("_n")).first()[0]
    if not n:
        return None
    held = [(F.col("_before") <= rank) & (F.col("_before") + F.col("_n") > rank) for rank in ((n - 1) // 2, n // 2)]
    middle = ranked.agg(*[F.max(F.when(here, F.col("_v"))) for here in held]).first()
    return float(middle[0] + middle[1]) / 2
