"""Feature, training and scoring jobs over a folder of tables.

Scoring jobs use the model saved by the training job. The bundle lives in the
shared folder (``spark.checkpoint.dir``) under a name derived from the table
folder, so every job of a session reuses one trained model; when none is
saved yet, the training job runs first and saves it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridstrain.functions.risk import risk_color
from gridstrain.functions.text import status_marker
from gridstrain.operators import alerts as alert_ops
from gridstrain.operators import features as feat
from gridstrain.operators import logs as log_ops
from gridstrain.operators import model as M
from gridstrain.operators import scoring
from gridstrain.operators.training import TrainingResult
from gridstrain.operators.training import train_and_select as run_training
from gridstrain.session import run_dir, shared_dir
from gridstrain.sources.store import ModelBundle, current_version, load_bundle, save_bundle
from gridstrain.sources.tables import read_table, write_table


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hourly_history")


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the ten-feature table with target."""
    return feat.build_features(_history(spark, tables_dir)).select(*feat.FEATURE_COLUMNS)


def count_dropped_features(spark: SparkSession, tables_dir: str) -> dict:
    """Build the feature table and report how many rows lacked a feature."""
    seen = Observation("features")
    feat.build_features(_history(spark, tables_dir), observation=seen).write.format("noop").mode("overwrite").save()
    return seen.get


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, feature rows numbered by time and labelled train or test."""
    split = feat.chronological_split(feat.build_features(_history(spark, tables_dir)))
    return split.select("site", "row_number", "timestamp", "split")


def inference_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct observed hour, the features the scoring path builds."""
    once = _history(spark, tables_dir).dropDuplicates(["site", "timestamp"])
    return feat.inference_features(once.select("site", "timestamp", "temp_f", "hour", "day_of_week",
                                               "month")).select("site", "timestamp", *M.FEATURES)


def _fit_and_predict(spark: SparkSession, tables_dir: str, model_type: str) -> DataFrame:
    shared_dir(spark)
    split = M.split_features(_history(spark, tables_dir)).checkpoint(eager=True)
    model = M.fit_candidate(model_type, split)
    model.write().overwrite().save(os.path.join(run_dir(spark, model_type), "model"))
    return M.test_predictions(model, split)


def fit_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the pooled least-squares model, save it, predict the test rows."""
    return _fit_and_predict(spark, tables_dir, M.LINEAR)


def fit_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the pooled boosted-tree model, save it, predict the test rows."""
    return _fit_and_predict(spark, tables_dir, M.BOOSTED)


def model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the model trained on ``tables_dir`` is kept in the shared folder."""
    place = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "demand-models", digest)


def run_train_and_select(spark: SparkSession, hourly: DataFrame, out_path: str,
                         params: M.BoostingParams = M.BoostingParams()) -> TrainingResult:
    """The training run with its outputs, saved as the current version under
    ``out_path``: the winner with calibration and metadata, the ``candidates``'
    metrics, and the series ``left_out`` for too few rows."""
    result = run_training(spark, hourly, params=params)
    save_bundle(spark, out_path, result.models[result.winner], result.calibration, result.metadata,
                {"candidates": result.results, "left_out": result.left_out})
    return result


def train_and_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train both candidates, keep and save the winner; one row per candidate."""
    path = model_path(spark, tables_dir)
    run_train_and_select(spark, _history(spark, tables_dir), path)
    return spark.read.parquet(os.path.join(current_version(spark, path), "candidates"))


def demand_model(spark: SparkSession, tables_dir: str) -> ModelBundle:
    """The saved model for ``tables_dir``, training it first when absent."""
    path = model_path(spark, tables_dir)
    if current_version(spark, path) is None:
        run_train_and_select(spark, _history(spark, tables_dir), path)
    return load_bundle(spark, path)


def _calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "risk_calibration")


def observed_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observed hour's demand scored with the deployed calibration."""
    return scoring.observed_risk(_history(spark, tables_dir), _calibration(spark, tables_dir))


def score_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observed hour scored with the saved model."""
    bundle = demand_model(spark, tables_dir)
    return scoring.score_observations(_history(spark, tables_dir), bundle.model,
                                      _calibration(spark, tables_dir))


def latest_observation(spark: SparkSession, tables_dir: str) -> dt.datetime:
    return _history(spark, tables_dir).agg(F.max("timestamp")).first()[0]


def forecast_risk(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per site, the 24-hour outlook from ``as_of`` (default: the latest observed hour)."""
    bundle = demand_model(spark, tables_dir)
    as_of = as_of or latest_observation(spark, tables_dir)
    return scoring.forecast_risk(_history(spark, tables_dir), bundle.model,
                                 _calibration(spark, tables_dir), as_of)


def current_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the latest hour with changes, prediction, score and alert flag."""
    bundle = demand_model(spark, tables_dir)
    return scoring.current_conditions(_history(spark, tables_dir), bundle.model,
                                      _calibration(spark, tables_dir),
                                      read_table(spark, tables_dir, "sites"))


def backtest_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay history through the saved model; decisions and admitted alerts.

    The replay's decision log and outbox are written beside the decisions.
    """
    bundle = demand_model(spark, tables_dir)
    out = run_backtest(spark, _history(spark, tables_dir), bundle, _calibration(spark, tables_dir),
                       read_table(spark, tables_dir, "sites"), run_dir(spark, "backtest"))
    return out.select(*scoring.BACKTEST_COLUMNS)


def run_backtest(spark: SparkSession, hourly: DataFrame, bundle: ModelBundle, calibration: DataFrame | None,
                 sites: DataFrame, out_dir: str) -> DataFrame:
    """The replay run: decisions, the decision log without adjacent repeats
    (appended), and the admitted alerts rendered per channel into the
    outbox (appended). Returns the decisions as written."""
    decided = scoring.backtest_decisions(hourly, bundle.model, calibration, sites).select(
        "*", status_marker(F.col("alert_triggered"), F.col("risk_score")).alias("marker"),
        risk_color(F.col("risk_score")).alias("color"))
    write_table(decided, os.path.join(out_dir, "decisions"))
    decided = spark.read.parquet(os.path.join(out_dir, "decisions"))
    lines = log_ops.drop_repeated_decisions(scoring.decision_lines(decided))
    write_table(lines, os.path.join(out_dir, "decision_log"), mode="append")
    loc = sites.select("site", "location", F.upper(F.trim("region")).alias("region"))
    sent = decided.filter("alert_sent").join(loc, "site", "left").select(
        F.col("decision_id").alias("seq"), "site", F.col("timestamp").alias("requested_at"), "temp_f",
        F.col("predicted_demand_mw").alias("demand_mw"), "risk_score", "threshold", "location", "region")
    verdicts = sent.select("site", "seq", F.lit(True).alias("admitted"))
    write_table(alert_ops.alert_outbox(sent, verdicts, sites), os.path.join(out_dir, "outbox"), mode="append")
    return decided
