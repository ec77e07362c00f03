"""Training and using one demand model per site."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstrain.operators.model import BOOSTED, LINEAR, BoostingParams
from gridstrain.operators.site_models import SiteTraining, predict_selected, train_sites
from gridstrain.schemas import FEATURES
from gridstrain.session import run_dir
from gridstrain.sources.store import current_version, save_version, write_metadata
from gridstrain.sources.tables import read_table


@dataclass
class SiteModels:
    results: DataFrame
    lines: DataFrame
    trees: DataFrame
    calibration: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` (features and a unique, lasting ``row``) with the ``prediction`` of their site's model."""
        return predict_selected(rows, self.lines, self.trees)


def save_site_models(spark: SparkSession, path: str, training: SiteTraining, params: BoostingParams) -> str:
    """Save every site's selected model as the current version under ``path``.

    Beside the models lie their metrics, row counts and demand range
    (``results``), score thresholds (``calibration``), the features and settings
    (``metadata``) and the sites ``left_out`` for too few rows.
    """
    def write(folder: str) -> None:
        training.results.write.parquet(os.path.join(folder, "results"))
        chosen = spark.read.parquet(os.path.join(folder, "results")).select("site", "selected")
        for name, rows, kind in (("lines", training.lines, LINEAR), ("trees", training.trees, BOOSTED)):
            rows.join(chosen.where(F.col("selected") == kind), "site", "left_semi").write.parquet(os.path.join(folder, name))
        training.calibration.write.parquet(os.path.join(folder, "calibration"))
        training.left_out.write.parquet(os.path.join(folder, "left_out"))
        write_metadata(spark, os.path.join(folder, "metadata"), {"features": FEATURES, "boosting": vars(params)})

    return save_version(spark, path, write)


def load_site_models(spark: SparkSession, path: str) -> SiteModels:
    """The current models under ``path``; a clear error if none were saved."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no site models at {path}; run the training job first")
    return SiteModels(*(spark.read.parquet(os.path.join(folder, name)) for name in ("results", "lines", "trees", "calibration")))


def run_train_site_models(spark: SparkSession, hourly: DataFrame, path: str, params: BoostingParams = BoostingParams()) -> SiteModels:
    """Train every site's candidates, save the better ones under ``path`` and load them."""
    save_site_models(spark, path, train_sites(hourly, params), params)
    return load_site_models(spark, path)


def train_site_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, how its own two candidate models did on the latest fifth of its hours, and which is kept."""
    return run_train_site_models(spark, read_table(spark, tables_dir, "hourly_history"), run_dir(spark, "site-models")).results
