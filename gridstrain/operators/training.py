"""The training run: features, time split, both candidates, metrics, winner."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstrain.operators import model as M
from gridstrain.operators.analysis import thresholds_of
from gridstrain.schemas import FEATURES
from gridstrain.session import shared_dir


@dataclass
class TrainingResult:
    results: DataFrame          # one row per candidate
    models: dict[str, PipelineModel]
    winner: str
    calibration: DataFrame      # per-site thresholds over the feature rows
    left_out: DataFrame         # series with too few feature rows
    metadata: dict


def train_and_select(spark: SparkSession, hourly: DataFrame, keys: list[str] | None = None,
                     params: M.BoostingParams = M.BoostingParams(),
                     candidates: list[str] = M.CANDIDATES) -> TrainingResult:
    """Fit every candidate on the same split and keep the lowest holdout RMSE.

    The split table is checkpointed once to the shared folder: both fits and
    every boosting round read it, and a lost executor then recomputes from the
    checkpoint rather than from the raw table. Metrics are computed on the
    holdout; the winner is not refitted, and its calibration percentiles use
    the train and test rows together, so the reported metrics are optimistic.
    """
    keys = keys or ["site"]
    shared_dir(spark)
    split = M.split_features(hourly, keys).checkpoint(eager=True)
    counts = split.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                       F.count_if(F.col("split") == "test").alias("n_test"),
                       F.min("demand_mw").alias("low"), F.max("demand_mw").alias("high")).first()
    models: dict[str, PipelineModel] = {}
    metrics: dict[str, dict] = {}
    for name in candidates:
        model = M.fit_candidate(name, split, params)
        models[name] = model
        m = M.holdout_metrics(M.test_predictions(model, split, keys)).first().asDict()
        metrics[name] = m
    order = {name: i for i, name in enumerate(candidates)}
    winner = min(candidates, key=lambda n: (float("inf") if metrics[n]["rmse"] is None
                                            else metrics[n]["rmse"], order[n]))
    rows = [(name, int(counts["n_train"]), int(counts["n_test"]), metrics[name]["rmse"],
             metrics[name]["mae"], metrics[name]["r2"], name == winner) for name in candidates]
    results = spark.createDataFrame(
        rows, "model_type string, n_train bigint, n_test bigint, rmse double, mae double, "
              "r2 double, selected boolean").select(
        "model_type", "n_train", "n_test", F.round("rmse", 1).alias("rmse"),
        F.round("mae", 1).alias("mae"), F.round("r2", 4).alias("r2"), "selected")
    calibration = thresholds_of(split, keys).withColumn("model_type", F.lit(winner))
    metadata = {
        "model_type": winner, "features": FEATURES,
        "n_train": int(counts["n_train"]), "n_test": int(counts["n_test"]),
        "candidates": {n: metrics[n] for n in candidates},
        "demand_range": [counts["low"], counts["high"]],
    }
    return TrainingResult(results, models, winner, calibration, M.left_out_series(hourly, keys), metadata)
