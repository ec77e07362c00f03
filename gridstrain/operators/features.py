"""Demand-model features: calendar parts, trailing temperature means, changes.

Offsets are rows of a series ordered by time, as the model was trained. The
windows run per (series, chunk of rows), each chunk carrying a copy of the 24
rows before it, so offsets are exact while a long series spreads over many
tasks; all features share one window specification and one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from gridstrain.functions.risk import season
from gridstrain.operators.series import CHUNK_ROWS, chunked_series, day_bucket, series_index, time_chunks
from gridstrain.schemas import FEATURES

ROLLING_SHORT = 3
ROLLING_LONG = 24
ROLLING_LONG_MIN = 6
DELTA_SHORT = 6
DELTA_LONG = 24
TRAIN_FRACTION = 0.8
# Rows of history a feature row looks back over (the 24-row delta).
HALO_ROWS = max(ROLLING_LONG, DELTA_LONG)

FEATURE_COLUMNS = ["site", "timestamp", *FEATURES, "demand_mw"]


def feature_rows(hourly: DataFrame, keys: list[str] | None = None, frame: str = "rows",
                 chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every hourly row with its ten features (nulls where history is short).

    With ``frame='rows'`` (the trained behaviour) offsets count rows, so a
    gap stretches them; with ``frame='time'`` they are clock hours: means
    cover the hours present in the trailing window and deltas compare with
    the reading exactly 6 or 24 hours earlier, null when that hour is absent.
    """
    keys = keys or ["site"]
    t = F.col("temp_f")
    if frame == "time":
        hourly = time_chunks(hourly, keys, 3600 * HALO_ROWS, 3600 * chunk_rows)
        w = Window.partitionBy(*keys, "_chunk").orderBy("_seconds")
        short = w.rangeBetween(-3600 * (ROLLING_SHORT - 1), 0)
        long = w.rangeBetween(-3600 * (ROLLING_LONG - 1), 0)
        delta_short = t - F.first(t).over(w.rangeBetween(-3600 * DELTA_SHORT, -3600 * DELTA_SHORT))
        delta_long = t - F.first(t).over(w.rangeBetween(-3600 * DELTA_LONG, -3600 * DELTA_LONG))
    else:
        hourly = chunked_series(hourly, keys, HALO_ROWS, chunk_rows)
        w = Window.partitionBy(*keys, "_chunk").orderBy("_idx")
        short = w.rowsBetween(1 - ROLLING_SHORT, 0)
        long = w.rowsBetween(1 - ROLLING_LONG, 0)
        delta_short = t - F.lag(t, DELTA_SHORT).over(w)
        delta_long = t - F.lag(t, DELTA_LONG).over(w)
    rows = hourly.select(
        *keys, "timestamp",
        F.col("hour").cast("int").alias("hour"),
        F.col("day_of_week").cast("int").alias("day_of_week"),
        F.col("month").cast("int").alias("month"),
        F.col("is_weekend").cast("int").alias("is_weekend"),
        t.alias("temp_f"),
        F.avg(t).over(short).alias("temp_rolling_3h"),
        F.when(F.count(t).over(long) >= ROLLING_LONG_MIN, F.avg(t).over(long)).alias("temp_rolling_24h"),
        delta_short.alias("temp_delta_6h"),
        delta_long.alias("temp_delta_24h"),
        season(F.col("month")).alias("season"),
        "demand_mw",
        "_halo",
    )
    return rows.filter(~F.col("_halo")).drop("_halo")


def drop_incomplete_features(rows: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Drop rows missing any feature; ``observation`` counts how many went."""
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    if observation is not None:
        rows = rows.observe(observation, F.count(F.lit(1)).alias("rows"),
                            F.count_if(~complete).alias("dropped_missing_features"))
    return rows.filter(complete)


def build_features(hourly: DataFrame, keys: list[str] | None = None,
                   observation: Observation | None = None, frame: str = "rows",
                   chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The feature table with target: a series loses its first 24 rows."""
    return drop_incomplete_features(feature_rows(hourly, keys, frame, chunk_rows), observation)


def chronological_split(features: DataFrame, keys: list[str] | None = None,
                        train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Number each series' feature rows by time; the first ``floor(n * 0.8)``
    are ``train``, the rest ``test``. Nothing is shuffled randomly.

    Row numbers come from per-(series, day) numbering plus the counts of
    earlier days, and ``n`` from the same counts, so no series has to sit in
    one task.
    """
    keys = keys or ["site"]
    numbered = series_index(features, keys, ["timestamp"], day_bucket("timestamp"), "row_number", "n_rows")
    split = F.when(F.col("row_number") <= F.floor(F.col("n_rows") * train_fraction), "train").otherwise("test")
    return numbered.select(*features.columns, "row_number", split.alias("split"), "n_rows")


def inference_features(observations: DataFrame, temp: str = "temp_f") -> DataFrame:
    """The ten features as the scoring path builds them without history:
    trailing means default to the current temperature and changes to zero.

    ``hour``, ``day_of_week`` and ``month`` must be columns of the input.
    """
    t = F.col(temp)
    return observations.select(
        "*",
        F.when(F.col("day_of_week") >= 5, 1).otherwise(0).alias("_is_weekend"),
        t.alias("_t"),
        (F.col("temp_rolling_3h") if "temp_rolling_3h" in observations.columns else t).alias("_r3"),
        (F.col("temp_rolling_24h") if "temp_rolling_24h" in observations.columns else t).alias("_r24"),
        (F.col("temp_delta_6h") if "temp_delta_6h" in observations.columns else F.lit(0.0)).alias("_d6"),
        (F.col("temp_delta_24h") if "temp_delta_24h" in observations.columns else F.lit(0.0)).alias("_d24"),
        season(F.col("month")).alias("_season"),
    ).select(
        *[c for c in observations.columns if c not in FEATURES],
        F.col("hour").cast("int").alias("hour"),
        F.col("day_of_week").cast("int").alias("day_of_week"),
        F.col("month").cast("int").alias("month"),
        F.col("_is_weekend").cast("int").alias("is_weekend"),
        F.col("_t").cast("double").alias("temp_f"),
        F.coalesce(F.col("_r3"), F.col("_t")).cast("double").alias("temp_rolling_3h"),
        F.coalesce(F.col("_r24"), F.col("_t")).cast("double").alias("temp_rolling_24h"),
        F.coalesce(F.col("_d6"), F.lit(0.0)).cast("double").alias("temp_delta_6h"),
        F.coalesce(F.col("_d24"), F.lit(0.0)).cast("double").alias("temp_delta_24h"),
        F.col("_season").alias("season"),
    )
