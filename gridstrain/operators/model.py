"""Demand models as MLlib pipelines: a least-squares line and boosted trees.

One pooled model is trained over all eligible series at once; the normal
equations and the tree histograms are aggregated across executors, and only
the fitted model reaches the driver. Splits and calibrations stay per series.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstrain.operators.analysis import MIN_TRAINING_ROWS
from gridstrain.operators.features import build_features, chronological_split
from gridstrain.operators.pooled_trees import fit_pooled_trees
from gridstrain.schemas import FEATURES

LINEAR = "linear"
BOOSTED = "gradient_boosting"
# Candidates in the order they are compared; ties on RMSE go to the first.
CANDIDATES = [LINEAR, BOOSTED]


@dataclass(frozen=True)
class BoostingParams:
    """Squared-error boosting: 200 rounds of depth-4 trees at rate 0.05 on
    80 % row samples, seeded."""
    rounds: int = 200
    depth: int = 4
    rate: float = 0.05
    subsample: float = 0.8
    seed: int = 42


# Of a set of rows: their number, means, and summed products of deviations from the means.
Moments = tuple[int, np.ndarray, np.ndarray]


def _moments(x: np.ndarray) -> Moments:
    """Deviations start from the first row, so those of a constant column are exactly zero."""
    if not len(x):
        return 0, np.zeros(x.shape[1]), np.zeros((x.shape[1],) * 2)
    apart = x - x[0]
    mean = apart.mean(0)
    return len(x), x[0] + mean, (apart - mean).T @ (apart - mean)


def _join_moments(a: Moments, b: Moments) -> Moments:
    if not a[0] or not b[0]:
        return a if a[0] else b
    n, gap = a[0] + b[0], b[1] - a[1]
    return n, a[1] + gap * (b[0] / n), a[2] + b[2] + np.outer(gap, gap) * (a[0] * b[0] / n)


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Moments of a task's rows with a label (the last column), and of those without."""
    found: dict[bool, Moments] = {}
    for batch in batches:
        x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1).astype(float)
        has = batch.columns[-1].is_valid().to_numpy(zero_copy_only=False)
        for labelled in (True, False):
            part = _moments(x[has == labelled])
            found[labelled] = _join_moments(found[labelled], part) if labelled in found else part
    for labelled, (n, mean, products) in found.items():
        yield pa.RecordBatch.from_pydict({"labelled": [labelled], "n": [n], "mean": [mean], "products": [products.ravel()]})


def fit_least_squares(train: DataFrame, features: list[str] = FEATURES,
                      label: str = "demand_mw", rcond: float = 1e-10) -> PipelineModel:
    """Unregularised least squares with an intercept, as a saveable pipeline.

    One distributed pass computes the means and covariances of the features and
    the label; of each task only these reach the driver. It solves the small
    normal equations on centred and scaled features: a feature constant over
    the training rows gets weight 0, and when the rest are collinear the
    minimum-norm solution is taken. The fitted line becomes a SQL expression
    stage, so scoring stays in whole-stage generated code.
    """
    width = len(features)
    parts = (train.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate([*features, label])])
             .mapInArrow(_task_moments, "labelled boolean, n long, mean array<double>, products array<double>").collect())
    nothing = _moments(np.zeros((0, width + 1)))
    known, other = (reduce(_join_moments, [(p.n, np.array(p.mean), np.array(p.products).reshape(width + 1, -1))
                                           for p in parts if p.labelled == kind], nothing) for kind in (True, False))
    if not known[0]:
        raise ValueError("no training rows")
    # Rows without a label still count for how the features vary.
    n, means, products = _join_moments(*[(m[0], m[1][:width], m[2][:width, :width]) for m in (known, other)])
    spread = np.sqrt(np.diag(products) / max(n - 1, 1))
    keep = np.flatnonzero((spread > 0) & np.isfinite(spread))
    weights = np.zeros(width)
    if len(keep):
        scale = spread[keep]
        corr = products[np.ix_(keep, keep)] / (n - 1) / np.outer(scale, scale)
        rhs = known[2][width, keep] / max(known[0] - 1, 1) / scale
        weights[keep] = np.linalg.pinv(corr, rcond=rcond, hermitian=True) @ rhs / scale
    intercept = float(known[1][width] - weights @ means)
    terms = " + ".join(f"({float(w)!r}) * CAST({c} AS DOUBLE)" for w, c in zip(weights, features))
    stage = SQLTransformer(statement=f"SELECT *, ({intercept!r}) + {terms} AS prediction FROM __THIS__")
    return PipelineModel(stages=[stage])


def fit_boosted_trees(train: DataFrame, params: BoostingParams = BoostingParams()) -> PipelineModel:
    """Gradient-boosted regression trees (squared error) on the raw features."""
    return PipelineModel(stages=[fit_pooled_trees(train, params.rounds, params.depth, params.rate, params.subsample, params.seed)])


def split_features(hourly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Feature rows of series with enough history, labelled train or test."""
    keys = keys or ["site"]
    split = chronological_split(build_features(hourly, keys), keys)
    return split.filter(F.col("n_rows") >= MIN_TRAINING_ROWS)


def left_out_series(hourly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Series with too few feature rows to train on, with the reason."""
    keys = keys or ["site"]
    n = F.count(F.lit(1))
    return (hourly.groupBy(*keys).agg(n.alias("n_rows"))
            .select(*keys, F.greatest(F.col("n_rows") - 24, F.lit(0)).alias("n_feature_rows"))
            .filter(F.col("n_feature_rows") < MIN_TRAINING_ROWS)
            .withColumn("reason", F.concat(F.lit("needs at least "), F.lit(MIN_TRAINING_ROWS),
                                           F.lit(" feature rows, has "), F.col("n_feature_rows"))))


def train_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "train")


def fit_candidate(model_type: str, split: DataFrame,
                  params: BoostingParams = BoostingParams()) -> PipelineModel:
    """Fit one candidate model on the ``train`` rows of a split table."""
    if model_type == LINEAR:
        return fit_least_squares(train_rows(split))
    if model_type == BOOSTED:
        return fit_boosted_trees(train_rows(split), params)
    raise ValueError(f"unknown model type {model_type!r}")


def predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Model output for each row as ``predicted_demand_mw`` (unrounded)."""
    return model.transform(rows).select(*keep, F.col("prediction").alias("predicted_demand_mw"))


def test_predictions(model: PipelineModel, split: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["site"]
    return predict(model, split.filter(F.col("split") == "test"), [*keys, "timestamp", "demand_mw"])


def holdout_metrics(predictions: DataFrame) -> DataFrame:
    """RMSE, MAE and R² of ``predicted_demand_mw`` against ``demand_mw``, unrounded."""
    e = F.col("demand_mw") - F.col("predicted_demand_mw")
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (1 - F.try_divide(F.sum(e * e), F.var_pop("demand_mw") * F.count(F.lit(1)))).alias("r2"),
    )
