"""Dashboard views of the combined hourly table: latest, earliest, recent rows.

Top-n per series is ``row_number() <= n`` over a per-series window; Spark
plans it as a ``WindowGroupLimit`` that keeps only n rows per series on the
map side before the shuffle, so a long series never travels whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstrain.functions.time import ntz_literal

HISTORY_ROWS = 24
REPLAY_STEPS = 100
RECENT_DAYS = 7
RECENT_FALLBACK_ROWS = 24


def top_rows(df: DataFrame, n: int, newest_first: bool, keys: list[str] | None = None,
             rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each series by time, numbered from 1."""
    keys = keys or ["site"]
    order = F.col("timestamp").desc() if newest_first else F.col("timestamp").asc()
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return df.select("*", rn.alias(rank_name)).filter(F.col(rank_name) <= n)


def latest_rows(hourly: DataFrame, n: int = HISTORY_ROWS, keys: list[str] | None = None) -> DataFrame:
    """Per series, the latest ``n`` rows, newest first (rank 1 = newest)."""
    keys = keys or ["site"]
    return top_rows(hourly, n, True, keys).select(*keys, F.col("rank").cast("int").alias("rank"),
                                                  "timestamp", "temp_f", "demand_mw")


def earliest_rows(hourly: DataFrame, n: int = REPLAY_STEPS, keys: list[str] | None = None) -> DataFrame:
    """Per series, the first ``n`` rows in time order (step 1 = earliest)."""
    keys = keys or ["site"]
    return top_rows(hourly, n, False, keys, "step").select(*keys, F.col("step").cast("int").alias("step"),
                                                           "timestamp", "temp_f", "demand_mw")


def recent_window(hourly: DataFrame, as_of: dt.datetime, days: int = RECENT_DAYS,
                  fallback_rows: int = RECENT_FALLBACK_ROWS, keys: list[str] | None = None) -> DataFrame:
    """Per series, rows at or after ``as_of`` minus ``days``; a series with
    none gets its latest ``fallback_rows`` rows instead.

    The recent part is a plain time filter (pushed into the scan); only the
    series without recent rows go through the top-n window.
    """
    keys = keys or ["site"]
    cutoff = ntz_literal(as_of - dt.timedelta(days=days))
    cols = [*keys, "timestamp", "temp_f", "demand_mw"]
    recent = hourly.filter(F.col("timestamp") >= cutoff).select(*cols)
    has_recent = recent.select(*keys).distinct()
    stale = hourly.join(has_recent, keys, "left_anti")
    fallback = top_rows(stale, fallback_rows, True, keys).select(*cols)
    return recent.unionByName(fallback)
