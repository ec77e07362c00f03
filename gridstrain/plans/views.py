"""Dashboard views over the stored combined hourly table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstrain.operators import views as ops
from gridstrain.sources.tables import read_table


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hourly_history")


def latest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the latest 24 hourly rows, newest first."""
    return ops.latest_rows(_history(spark, tables_dir))


def earliest_rows(spark: SparkSession, tables_dir: str, n: int = ops.REPLAY_STEPS) -> DataFrame:
    """Per site, the first ``n`` hourly rows (a replay limited to n steps)."""
    return ops.earliest_rows(_history(spark, tables_dir), n)


def recent_window(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per site, the last seven days before ``as_of`` (default: the latest
    observed hour), or the latest 24 rows when that window is empty."""
    hourly = _history(spark, tables_dir)
    if as_of is None:
        as_of = hourly.agg(F.max("timestamp")).first()[0]
    return ops.recent_window(hourly, as_of)
