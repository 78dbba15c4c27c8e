"""Whether new jams still resemble those that a duration model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamtrail.functions.text import qcol
from jamtrail.model.features import is_finite, model_columns
from jamtrail.operators.ordering import exclusive_prefix_sum


def value_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per feature and value: in how many ``old`` and ``new`` lifetimes it occurs.  Missing and infinite values are null."""
    def values(lifetimes: DataFrame, in_old: int) -> DataFrame:
        columns = model_columns()
        known = lifetimes.select(*[F.when(is_finite(c), c).cast("double").alias(name) for name, c in columns.items()])
        return known.unpivot([], [qcol(name) for name in columns], "feature", "value").select(
            "feature", "value", F.lit(in_old).alias("old"), F.lit(1 - in_old).alias("new"))

    return values(old, 1).union(values(new, 0)).groupBy("feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))


def feature_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per model feature and for the duration: the share of missing values on each side and the sides' ``distance``.

    The distance is the greatest difference between the two cumulative
    distributions (the two-sample Kolmogorov-Smirnov statistic): 0 for equal ones,
    1 for fully separate ones, null if a side has no known value.  Lifetimes are
    counted per distinct value first; the running counts over all values come from
    a range-partitioned order, so no task holds a whole feature.
    """
    order = ["feature", "value"]
    ranked = exclusive_prefix_sum(value_counts(old, new), order, "old", "old_before")
    ranked = exclusive_prefix_sum(ranked, order, "new", "new_before")
    known = F.col("value").isNotNull()
    # One row per feature.
    totals = ranked.groupBy("feature").agg(*[total.alias(f"{side}_{name}") for side in ("old", "new") for name, total in {
        "rows": F.sum(side), "known": F.sum(F.when(known, F.col(side)).otherwise(0)), "start": F.min(F.when(known, F.col(f"{side}_before")))}.items()])

    def share_up_to_here(side: str):
        return F.try_divide(F.col(f"{side}_before") + F.col(side) - F.col(f"{side}_start"), F.col(f"{side}_known"))

    def missing(side: str):
        return F.try_divide(F.max(f"{side}_rows") - F.max(f"{side}_known"), F.max(f"{side}_rows")).alias(f"{side}_missing")

    distance = F.max(F.when(known, F.abs(share_up_to_here("old") - share_up_to_here("new")))).alias("distance")
    found = ranked.join(F.broadcast(totals), "feature").groupBy("feature").agg(missing("old"), missing("new"), distance)
    features = old.sparkSession.createDataFrame([(name,) for name in model_columns()], "feature string")
    return features.join(found, "feature", "left")
