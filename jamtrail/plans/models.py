"""Named queries of the duration model: features, splits, training runs,
scoring and evaluation.

Training keeps its artefacts (model, moments, split) under a fresh folder
of the shared checkpoint folder so they can be scored later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamtrail.model import features as mf
from jamtrail.model.congestion import fit_congestion, forecast_congestion, hourly_queues
from jamtrail.model.drift import feature_drift
from jamtrail.model.training import (DurationModel, DurationTrainer, TrainConfig, TrainingCheckpoints,
                                     history_frame, predict)
from jamtrail.operators import encoding as enc
from jamtrail.operators.observations import jam_observations, snapshot_index
from jamtrail.operators.ordering import head
from jamtrail.plans.feed import deduplicated_sightings, feed_lifetimes, prior_lifetimes, valid_feed
from jamtrail.schemas import LABEL, MODEL_FEATURES
from jamtrail.session import new_work_dir, run_stamp, stored

SEED = 0
#: Tasks that train a model at once; tables of more than ``TrainConfig.shard_rows`` rows for each get more.
SHARDS = 4
HEAD_ROWS = 2_000
RESUME_STOP_EPOCH = 39


def model_rows(lifetimes: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return mf.duration_features(lifetimes, extra)


def first_lifetimes(lifetimes: DataFrame, n: int = HEAD_ROWS) -> DataFrame:
    """The first ``n`` lifetimes by tiempo_min (nulls last), then uuid."""
    return head(lifetimes.where(F.col("uuid").isNotNull()), n,
                [F.col("tiempo_min").asc_nulls_last(), F.col("uuid").asc()])


class TrainingRun:
    """Split, standardise and train; artefacts are saved under ``work``.

    ``keys`` tell the rows apart.  If a uuid has several rows, all of them fall in
    one share.  ``train_frac`` of the rows are fitted or validate; the rest is for tests.
    """

    def __init__(self, spark: SparkSession, rows: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                 label: str = LABEL, config: TrainConfig | None = None, work: str | None = None, keys: Sequence[str] = ("uuid",),
                 train_frac: float = 0.8):
        self.spark = spark
        self.keys = list(keys)
        self.features = list(features)
        self.label = label
        self.config = config or TrainConfig(seed=SEED, shards=SHARDS)
        self.work = work or new_work_dir(spark, "duration-model")
        self.rows = rows
        self.train_frac = train_frac
        self.model: DurationModel | None = None

    def split(self) -> DataFrame:
        """The split, written once and read back so every later step (and a
        resumed run) sees the same assignment."""
        path = f"{self.work}/split"
        try:
            return self.spark.read.parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        split = (mf.assign_split if self.keys == ["uuid"] else mf.assign_group_split)(self.rows, "uuid", self.config.seed, self.train_frac)
        split.write.parquet(path)
        return self.spark.read.parquet(path)

    def train(self, checkpoints: bool = False, stop_after_epoch: int | None = None) -> DurationModel | None:
        split = self.split()
        trainer = DurationTrainer(self.spark, self.features, self.label, self.config, self.keys)
        ckpt = TrainingCheckpoints(self.spark, f"{self.work}/checkpoints") if checkpoints else None
        model = trainer.fit(split, ckpt, stop_after_epoch)
        if model is not None:
            model.save(self.spark, f"{self.work}/model-{run_stamp()}")
            self.model = model
        return model

    def history(self) -> DataFrame:
        return history_frame(self.spark, self.model.history)

    def test_predictions(self) -> DataFrame:
        test = self.split().where(F.col("share") == "test")
        return predict(self.model, test).select("uuid", self.label, "prediction")

    def evaluation(self) -> DataFrame:
        split = self.split()
        median = mf.exact_median(split.where(F.col("share") == "fit"), self.label)
        scored = self.test_predictions()
        return scored.agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg(F.abs(F.col("prediction") - F.col(self.label))).alias("model_mae"),
            F.avg(F.abs(F.lit(median) - F.col(self.label))).alias("median_mae"))


def stored_model(spark: SparkSession, work: str) -> DurationModel:
    """The newest model that a training run has kept under ``work``."""
    versions = spark.read.parquet(f"{work.rstrip('/')}/model-*").select("model", F.col("_metadata.file_path").alias("file"))
    return DurationModel.from_json(versions.agg(F.max_by("model", "file")).first()[0])


def new_jams(lifetimes: DataFrame, known: DataFrame) -> DataFrame:
    """The lifetimes whose ``uuid`` isn't among the ``known`` ones."""
    return lifetimes.join(known.select("uuid").where("uuid is not null").distinct(), "uuid", "left_anti")


def forecast_durations(model: DurationModel, lifetimes: DataFrame, known: DataFrame) -> DataFrame:
    """Predicted and seen durations of the jams whose ``uuid`` isn't ``known``; nothing is trained."""
    new = new_jams(lifetimes, known)
    rows = mf.duration_features(new.withColumn("first_seen", F.col("tiempo_min")), kept=["first_seen"])
    return predict(model, rows).select("uuid", F.col("first_seen").alias("tiempo_min"), F.col(LABEL).cast("double").alias(LABEL), "prediction")


def measured_error(model: DurationModel, rows: DataFrame, label: str = LABEL) -> tuple[int, float | None]:
    """The number of rows and the model's mean absolute error on them, null without rows."""
    error = F.avg(F.abs(F.col("prediction") - F.col(label)))
    return tuple(predict(model, rows).agg(F.count(F.lit(1)), error).first())


def retrain(run: TrainingRun, new_rows: DataFrame) -> DataFrame:
    """Train a second model on the rows of a finished run and four fifths of the ``new_rows``, and keep the better one.

    Both are compared on the other new rows, which neither has seen; the result
    has one row per model.  The newest model under ``run.work`` is the one in use:
    the second model is added there only if its error is lower.
    """
    dealt = mf.assign_split(new_rows, seed=run.config.seed)
    learnt, unseen = (dealt.where(which).select(*new_rows.columns) for which in ("share <> 'test'", "share = 'test'"))
    second = TrainingRun(run.spark, run.rows.unionByName(learnt), run.features, run.label, run.config, train_frac=1.0)
    second.train()
    (n, earlier), (_, retrained) = (measured_error(model, unseen, run.label) for model in (run.model, second.model))
    better = earlier is not None and retrained < earlier
    if better:
        second.model.save(run.spark, f"{run.work}/model-{run_stamp()}")
    return run.spark.createDataFrame([("earlier", n, earlier, not better), ("retrained", n, retrained, better)],
                                     "model string, test_rows long, test_mae double, kept boolean")


def _train_history(spark, rows, features=MODEL_FEATURES, label=LABEL) -> DataFrame:
    run = TrainingRun(spark, rows, features, label)
    run.train()
    return run.history()


# -- tables ---------------------------------------------------------------------

def duration_features(spark: SparkSession, base: str) -> DataFrame:
    return model_rows(prior_lifetimes(spark, base))


def duration_feature_moments(spark: SparkSession, base: str) -> DataFrame:
    return mf.feature_moments(model_rows(prior_lifetimes(spark, base)))


def standardized_features(spark: SparkSession, base: str) -> DataFrame:
    rows = model_rows(prior_lifetimes(spark, base))
    return mf.standardize(rows, mf.moments_dict(mf.feature_moments(rows)))


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return mf.assign_split(model_rows(prior_lifetimes(spark, base)), "uuid", SEED).select("uuid", "share")


def lifetimes_head(spark: SparkSession, base: str) -> DataFrame:
    return first_lifetimes(prior_lifetimes(spark, base))


def ordinal_encode_city(spark: SparkSession, base: str) -> DataFrame:
    lt = prior_lifetimes(spark, base).where(F.col("uuid").isNotNull())
    return enc.ordinal_encode(lt, "city", "city_num").select("uuid", "city", "city_num")


def ordinal_encode_endnode(spark: SparkSession, base: str) -> DataFrame:
    lt = prior_lifetimes(spark, base).where(F.col("uuid").isNotNull())
    return enc.ordinal_encode(lt, "endNode", "endNodeNum").select("uuid", "endNode", "endNodeNum")


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    lt = prior_lifetimes(spark, base).where(F.col("uuid").isNotNull())
    return enc.one_hot_encode(lt, ["city", "endNode"])


# -- training runs ------------------------------------------------------------------

def duration_model(spark: SparkSession, base: str) -> DataFrame:
    return _train_history(spark, model_rows(prior_lifetimes(spark, base)))


def duration_model_first_2000(spark: SparkSession, base: str) -> DataFrame:
    return _train_history(spark, model_rows(first_lifetimes(prior_lifetimes(spark, base))))


def duration_model_from_feed(spark: SparkSession, base: str) -> DataFrame:
    return _train_history(spark, model_rows(feed_lifetimes(spark, base)))


def duration_model_learnable_label(spark: SparkSession, base: str) -> DataFrame:
    rows = model_rows(prior_lifetimes(spark, base)).withColumn(
        LABEL, F.lit(3.0) * F.col("speed") + F.abs(F.col("delay")))
    return _train_history(spark, rows)


def duration_model_ordinal(spark: SparkSession, base: str) -> DataFrame:
    lt = prior_lifetimes(spark, base).where(F.col("uuid").isNotNull())
    coded = enc.ordinal_encode(enc.ordinal_encode(lt, "city", "city_num"), "endNode", "endNodeNum")
    extra = ["city_num", "endNodeNum"]
    return _train_history(spark, model_rows(coded, extra), list(MODEL_FEATURES) + extra)


def duration_model_one_hot(spark: SparkSession, base: str) -> DataFrame:
    lt = prior_lifetimes(spark, base).where(F.col("uuid").isNotNull())
    encoded = enc.one_hot_encode(lt, ["city", "endNode"])
    extra = enc.indicator_columns(encoded, ["city", "endNode"])
    return _train_history(spark, model_rows(encoded, extra), list(MODEL_FEATURES) + extra)


def duration_model_resume(spark: SparkSession, base: str) -> DataFrame:
    """Train with a checkpoint after every epoch, stop after epoch 39, then
    start again from the last checkpoint and run to the end."""
    rows = model_rows(prior_lifetimes(spark, base))
    work = new_work_dir(spark, "duration-model-resume")
    TrainingRun(spark, rows, work=work).train(checkpoints=True, stop_after_epoch=RESUME_STOP_EPOCH)
    run = TrainingRun(spark, rows, work=work)
    run.train(checkpoints=True)
    return run.history()


def predict_durations(spark: SparkSession, base: str) -> DataFrame:
    run = TrainingRun(spark, model_rows(prior_lifetimes(spark, base)))
    run.train()
    return run.test_predictions().select("uuid", LABEL, "prediction")


def forecast_new_jams(spark: SparkSession, base: str) -> DataFrame:
    """Durations of the feed's new jams by the model of the earlier run's lifetimes."""
    known = prior_lifetimes(spark, base)
    run = TrainingRun(spark, model_rows(known))
    run.train()
    return forecast_durations(stored_model(spark, run.work), feed_lifetimes(spark, base), known)


def duration_model_retraining(spark: SparkSession, base: str) -> DataFrame:
    """Retrain the duration model with the feed's new jams and keep it if it does better on those set aside."""
    known = prior_lifetimes(spark, base)
    run = TrainingRun(spark, model_rows(known))
    run.train()
    return retrain(run, model_rows(new_jams(feed_lifetimes(spark, base), known)).checkpoint())


def training_data_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far the feed's new jams are, feature by feature, from the lifetimes that the duration model learns from."""
    known = prior_lifetimes(spark, base)
    return feature_drift(known.where("uuid is not null"), new_jams(feed_lifetimes(spark, base), known))


def remaining_run(spark: SparkSession, base: str) -> TrainingRun:
    """A training run on all sightings of the feed, for how much longer a jam lasts.

    The split reads its rows several times; they are stored, so the feed is parsed once.
    """
    rows = stored(mf.remaining_features(deduplicated_sightings(spark, base)), "remaining-features")
    return TrainingRun(spark, rows, mf.REMAINING_FEATURES, mf.REMAINING_LABEL, keys=["uuid", "tiempo"])


def remaining_duration_model(spark: SparkSession, base: str) -> DataFrame:
    """Loss per epoch of the model that says at any sighting how much longer the jam will last."""
    run = remaining_run(spark, base)
    run.train()
    return run.history()


def congestion_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Queue length per city for each of the last fifth of the hours, as seen and as forecast by a model of the hours before."""
    valid = valid_feed(spark, base)
    queues = hourly_queues(jam_observations(valid), snapshot_index(valid)).checkpoint()
    fitted = round(0.8 * (queues.agg(F.max("hour_no")).first()[0] or 0))
    model = stored(fit_congestion(queues.where(F.col("hour_no") <= fitted)), "congestion-model")
    return forecast_congestion(model, queues).where(F.col("hour_no") > fitted).select("city", "hour", "km", "forecast")


def duration_model_evaluation(spark: SparkSession, base: str) -> DataFrame:
    run = TrainingRun(spark, model_rows(prior_lifetimes(spark, base)))
    run.train()
    return run.evaluation()


# -- reference SQL (DuckDB, tables registered as views under their names) ------

_FEATURE_EXPR = {f: f"CAST({f} AS DOUBLE)" for f in MODEL_FEATURES}
_FEATURE_EXPR["tiempo_min"] = "epoch_us(tiempo_min) / 1e6"

_MODEL_ROWS_SQL = (
    "SELECT uuid, " + ", ".join(f"{e} AS {f}" for f, e in _FEATURE_EXPR.items())
    + ", (epoch_us(tiempo_max) - epoch_us(tiempo_min)) / 1e6 AS duracion FROM prior_lifetimes"
    " WHERE uuid IS NOT NULL AND tiempo_min IS NOT NULL AND tiempo_max IS NOT NULL AND "
    + " AND ".join(f"{e} IS NOT NULL AND isfinite({e})" for e in _FEATURE_EXPR.values()))

DURATION_FEATURES_SQL = _MODEL_ROWS_SQL

DURATION_FEATURE_MOMENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, avg({f}) AS mean, var_pop({f}) AS variance FROM ({_MODEL_ROWS_SQL}) AS m"
    for f in MODEL_FEATURES)

STANDARDIZED_FEATURES_SQL = (
    "SELECT uuid, " + ", ".join(
        f"({f} - avg({f}) OVER ()) / greatest(sqrt(var_pop({f}) OVER ()), 1e-7) AS {f}" for f in MODEL_FEATURES)
    + f", duracion FROM ({_MODEL_ROWS_SQL}) AS m")

LIFETIMES_HEAD_SQL = """
SELECT * FROM prior_lifetimes WHERE uuid IS NOT NULL ORDER BY tiempo_min NULLS LAST, uuid LIMIT 2000
"""


def _ordinal_sql(column: str, code: str) -> str:
    return f"""
WITH lt AS (SELECT uuid, {column} FROM prior_lifetimes WHERE uuid IS NOT NULL),
codes AS (SELECT {column} AS value, row_number() OVER (ORDER BY {column} NULLS LAST) - 1 AS {code}
          FROM (SELECT DISTINCT {column} FROM lt) AS d)
SELECT lt.uuid, lt.{column}, codes.{code} FROM lt JOIN codes ON lt.{column} IS NOT DISTINCT FROM codes.value
"""


ORDINAL_ENCODE_CITY_SQL = _ordinal_sql("city", "city_num")
ORDINAL_ENCODE_ENDNODE_SQL = _ordinal_sql("endNode", "endNodeNum")
