"""Saving and loading a trained demand model with its calibration.

Each training run writes a new folder holding ``model/`` (an MLlib
``PipelineModel``), ``calibration/`` (per-site score knots, Parquet),
``metadata/`` (one JSON record) and the run's reports, and makes it the current
one in a last, single step. Jobs that score meanwhile see a model and thresholds
that belong together. Loading fails with a clear message when a part is missing.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gridstrain.sources.snapshots import read_snapshot, write_snapshot
from gridstrain.sources.tables import path_exists

# Demand range reported with a model when its metadata has none (MW).
DEFAULT_DEMAND_RANGE = (8000.0, 35000.0)


@dataclass
class ModelBundle:
    model: PipelineModel
    calibration: DataFrame
    metadata: dict


def save_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Have ``write`` fill a new folder under ``path``, then make that the current one; returns it."""
    name = f"version-{uuid.uuid4().hex[:12]}"
    write(os.path.join(path, name))
    write_snapshot(spark, path, [name])
    return os.path.join(path, name)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The current folder under ``path``, if anything has been saved there."""
    lines = read_snapshot(spark, path)
    return os.path.join(path, lines[0]) if lines else None


def write_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    record = spark.createDataFrame([(json.dumps(metadata, default=str),)], "value string")
    record.coalesce(1).write.text(path)


def save_bundle(spark: SparkSession, path: str, model: PipelineModel, calibration: DataFrame,
                metadata: dict, reports: dict[str, DataFrame] | None = None) -> str:
    """Write a model, its calibration table, metadata and reports as the current version under ``path``."""
    def write(folder: str) -> None:
        model.write().save(os.path.join(folder, "model"))
        calibration.write.parquet(os.path.join(folder, "calibration"))
        write_metadata(spark, os.path.join(folder, "metadata"), metadata)
        for name, rows in (reports or {}).items():
            rows.write.parquet(os.path.join(folder, name))

    return save_version(spark, path, write)


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Load the current bundle; raise ``FileNotFoundError`` naming what is missing."""
    folder = current_version(spark, path)
    model_path = os.path.join(folder or path, "model")
    if folder is None or not path_exists(spark, model_path):
        raise FileNotFoundError(f"no saved demand model at {model_path}; run the training job first")
    calibration_path = os.path.join(folder, "calibration")
    if not path_exists(spark, calibration_path):
        raise FileNotFoundError(f"no saved calibration at {calibration_path}; run the training job first")
    model = PipelineModel.load(model_path)
    calibration = spark.read.parquet(calibration_path)
    metadata_path = os.path.join(folder, "metadata")
    metadata: dict = {}
    if path_exists(spark, metadata_path):
        lines = spark.read.text(metadata_path).collect()
        if lines:
            metadata = json.loads(lines[0][0])
    metadata.setdefault("demand_range", list(DEFAULT_DEMAND_RANGE))
    return ModelBundle(model, calibration, metadata)
