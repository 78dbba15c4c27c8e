"""Duration model: numerics, splits, reproducibility, resume and learning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from jamtrail.model import features as mf
from jamtrail.plans import models as pm
from jamtrail.schemas import LABEL


def test_split_sizes_for_two_thousand_rows():
    t, fit = mf.split_counts(2000)
    assert (fit, t - fit, 2000 - t) == (1280, 320, 400)


def test_split_is_complete_disjoint_and_independent_of_partitioning(spark):
    rows = spark.range(0, 2000).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("uuid"))
    a = {r.uuid: r.share for r in mf.assign_split(rows).collect()}
    b = {r.uuid: r.share for r in mf.assign_split(rows.repartition(7)).collect()}
    assert a == b and len(a) == 2000
    counts = {s: list(a.values()).count(s) for s in ("fit", "validation", "test")}
    assert counts == {"fit": 1280, "validation": 320, "test": 400}


def test_standardize_small_cases(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    m = mf.moments_dict(mf.feature_moments(df, ["a", "b"]))
    assert m["a"] == (2.0, pytest.approx(2 / 3))
    out = mf.standardize(df, m, ["a", "b"]).orderBy("a").collect()
    assert [round(r.a, 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert all(r.b == 0.0 for r in out)


@pytest.mark.parametrize("n", [1, 2, 7, 10])
def test_exact_median(spark, n):
    values = list(np.random.default_rng(n).normal(size=n))
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    assert mf.exact_median(df, "v") == pytest.approx(float(np.median(values)))


def small_rows(spark, label_fn):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(120):
        f = rng.normal(size=11)
        rows.append(tuple([f"u{i}"] + [float(v) for v in f] + [float(label_fn(f))]))
    return spark.createDataFrame(rows, ", ".join(["uuid string"] + [f"{c} double" for c in pm.MODEL_FEATURES]
                                                  + [f"{LABEL} double"]))


def median_val_error(run):
    split = run.split()
    med = mf.exact_median(split.where("share = 'fit'"), LABEL)
    return split.where("share = 'validation'").agg(F.avg(F.abs(F.col(LABEL) - F.lit(med)))).first()[0]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_learns_a_label_that_depends_on_the_features(spark, scale):
    rows = pm.model_rows(pm.prior_lifetimes(spark, data_dir(scale))).withColumn(
        LABEL, F.lit(3.0) * F.col("speed") + F.abs(F.col("delay")))
    run = pm.TrainingRun(spark, rows)
    history = run.train().history
    assert history[-1][1] < history[0][1]
    assert history[-1][2] < 0.5 * median_val_error(run)


def test_median_of_a_value_that_most_rows_share(spark):
    df = spark.createDataFrame([(0.0,)] * 501 + [(float(k),) for k in range(1, 500)], "v double")
    assert mf.exact_median(df, "v") == 0.0


@pytest.mark.parametrize("query", ["duration_model_one_hot", "duration_model_ordinal", "duration_model_first_2000", "duration_model_from_feed"])
def test_model_variants_report_every_epoch(spark, query):
    history = getattr(pm, query)(spark, data_dir("sf0.001")).orderBy("epoch").collect()
    assert [r.epoch for r in history] == list(range(100)) and all(np.isfinite(r.loss) for r in history)
