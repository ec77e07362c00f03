"""Scoring with a saved demand model: strain scores, outlooks and decisions.

The model is an MLlib ``PipelineModel`` applied with ``transform`` to whole
tables; the strain score is a native expression over the prediction and the
site's calibration knots, which arrive by a join on ``site`` (small, so Spark
broadcasts it when its measured size allows).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstrain.functions.risk import DEFAULT_ALERT_THRESHOLD, knot, risk_level, risk_score
from gridstrain.functions.text import decision_line, minute_text
from gridstrain.functions.time import calendar_columns, floor_to_hour, ntz_literal
from gridstrain.operators.alerts import alert_cooldown, epoch_micros
from gridstrain.operators.features import inference_features
from gridstrain.session import shared_dir

KNOTS = ["p50", "p75", "p90", "p95"]
FORECAST_HOURS = 24
# Amplitude (°F) of the daily temperature swing used to project the outlook;
# the sine peaks at 12:00 and bottoms at 00:00.
DAILY_SWING_F = 8.0


def with_knots(df: DataFrame, calibration: DataFrame | None) -> DataFrame:
    """Attach the site's four score knots (null when the site has none)."""
    if calibration is None:
        return df.select("*", *[F.lit(None).cast("double").alias(f"_{k}") for k in KNOTS])
    cal = calibration.select("site", *[F.col(k).alias(f"_{k}") for k in KNOTS])
    return df.join(cal, "site", "left")


def strain_columns(demand_col: str) -> list:
    """Rounded score and level of ``demand_col`` using the attached knots."""
    k = {n: knot(F.col(f"_{n}"), n) for n in KNOTS}
    raw = risk_score(F.col(demand_col), k["p50"], k["p75"], k["p90"], k["p95"])
    return [F.round(raw, 1).alias("risk_score"), risk_level(raw).alias("risk_level")]


def observed_risk(hourly: DataFrame, calibration: DataFrame | None) -> DataFrame:
    """Each distinct observed hour's demand on the 0-100 scale, with its level."""
    once = hourly.select("site", "timestamp", "demand_mw").dropDuplicates(["site", "timestamp"])
    return with_knots(once, calibration).select("site", "timestamp", "demand_mw",
                                                *strain_columns("demand_mw"))


def predict_strain(model: PipelineModel, observations: DataFrame, calibration: DataFrame | None,
                   keep: list[str]) -> DataFrame:
    """Predicted demand (1 place) with score and level from the unrounded
    prediction. ``observations`` needs temp_f, hour, day_of_week and month;
    history features default as at inference."""
    features = inference_features(observations)
    scored = model.transform(features).withColumnRenamed("prediction", "_pred")
    scored = with_knots(scored, calibration)
    return scored.select(*keep, F.round("_pred", 1).alias("predicted_demand_mw"),
                         *strain_columns("_pred"))


def score_observations(hourly: DataFrame, model: PipelineModel,
                       calibration: DataFrame | None) -> DataFrame:
    """Every distinct observed hour scored with the model."""
    once = hourly.dropDuplicates(["site", "timestamp"]).select(
        "site", "timestamp", "temp_f", "hour", "day_of_week", "month")
    return predict_strain(model, once, calibration, ["site", "timestamp", "temp_f"])


def project_temperature(t0, hour, anchor_hour):
    """Daily-sine projection of the latest temperature to another hour."""
    def wave(h):
        return F.sin(F.lit(3.141592653589793) * (h - 6) / 12)
    return t0 + DAILY_SWING_F * (wave(hour) - wave(anchor_hour))


def forecast_risk(hourly: DataFrame, model: PipelineModel, calibration: DataFrame | None,
                  as_of: dt.datetime, hours: int = FORECAST_HOURS) -> DataFrame:
    """Per site, an outlook for the ``hours`` hours from ``as_of`` (floored),
    projecting the site's latest temperature along the daily sine."""
    base = floor_to_hour(ntz_literal(as_of))
    latest = hourly.groupBy("site").agg(F.max_by("temp_f", "timestamp").alias("t0"))
    steps = latest.select("site", "t0", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("forecast_hour"))
    ts = F.timestamp_add("HOUR", F.col("forecast_hour"), base)
    cal = calendar_columns(F.col("timestamp"))
    projected = steps.select(
        "site", F.col("forecast_hour").cast("int").alias("forecast_hour"), ts.alias("timestamp"),
        "t0").select(
        "*", cal["hour"].alias("hour"), cal["day_of_week"].alias("day_of_week"), cal["month"].alias("month"),
        project_temperature(F.col("t0"), cal["hour"], F.hour(base)).alias("temp_f"))
    out = predict_strain(model, projected, calibration, ["site", "forecast_hour", "timestamp", "temp_f"])
    return out.select("site", "forecast_hour", "timestamp", F.round("temp_f", 1).alias("temp_f"),
                      "predicted_demand_mw", "risk_score", "risk_level")


def _threshold(sites: DataFrame | None) -> DataFrame | None:
    if sites is None:
        return None
    return sites.select("site", F.col("alert_threshold").alias("_threshold"))


def with_threshold(df: DataFrame, sites: DataFrame | None) -> DataFrame:
    """Attach the site's alert threshold (70 when unset or unknown)."""
    t = _threshold(sites)
    if t is None:
        return df.withColumn("threshold", F.lit(DEFAULT_ALERT_THRESHOLD))
    joined = df.join(t, "site", "left")
    return joined.withColumn("threshold", F.coalesce(
        F.nanvl("_threshold", F.lit(None).cast("double")), F.lit(DEFAULT_ALERT_THRESHOLD))).drop("_threshold")


def current_conditions(hourly: DataFrame, model: PipelineModel, calibration: DataFrame | None,
                       sites: DataFrame | None) -> DataFrame:
    """Per site, the latest hour, its change against the row before, the
    predicted demand, score, level and whether it crosses the threshold."""
    w = Window.partitionBy("site").orderBy(F.col("timestamp").desc())
    top2 = hourly.select("*", F.row_number().over(w).alias("_rn")).filter(F.col("_rn") <= 2)
    pair = top2.groupBy("site").agg(
        F.max_by(F.struct("timestamp", "temp_f", "demand_mw", "hour", "day_of_week", "month"),
                 F.when(F.col("_rn") == 1, F.lit(1))).alias("cur"),
        F.max_by(F.struct("temp_f", "demand_mw"), F.when(F.col("_rn") == 2, F.lit(1))).alias("prev"))
    latest = pair.select(
        "site", "cur.timestamp", "cur.temp_f", "cur.demand_mw", "cur.hour", "cur.day_of_week", "cur.month",
        (F.col("cur.temp_f") - F.col("prev.temp_f")).alias("temp_change"),
        (F.col("cur.demand_mw") - F.col("prev.demand_mw")).alias("demand_change"))
    scored = predict_strain(model, latest, calibration,
                            ["site", "timestamp", "temp_f", "demand_mw", "temp_change", "demand_change"])
    return with_threshold(scored, sites).select(
        "site", "timestamp", "temp_f", "demand_mw", "temp_change", "demand_change",
        "predicted_demand_mw", "risk_score", "risk_level", "threshold",
        (F.col("risk_score") >= F.col("threshold")).alias("over_threshold"))


def decisions(observations: DataFrame, model: PipelineModel, calibration: DataFrame | None,
              sites: DataFrame | None, time_col: str, actual_col: str | None) -> DataFrame:
    """One decision per observation row: rounded inputs, prediction, score,
    level, threshold and trigger flag."""
    keep = ["site", time_col, "temp_f", "_seq"] + ([actual_col] if actual_col else [])
    # A decision id unique within its site: the time in microseconds, times
    # 1000, plus the copy number among identical rows of the same time.
    copy = F.row_number().over(Window.partitionBy("site", time_col).orderBy(time_col))
    obs = observations.withColumn("_seq", epoch_micros(time_col) * 1000 + copy)
    scored = with_threshold(predict_strain(model, obs, calibration, keep), sites)
    actual = (F.round(F.when(F.col(actual_col) != 0, F.col(actual_col)), 0) if actual_col
              else F.lit(None).cast("double"))
    return scored.select(
        "site", time_col, "_seq", minute_text(F.col(time_col)).alias("time_text"),
        F.round("temp_f", 1).alias("temp_f"), actual.alias("actual_demand_mw"),
        "predicted_demand_mw", "risk_score", "risk_level", "threshold",
        (F.col("risk_score") >= F.col("threshold")).alias("alert_triggered"))


def backtest_decisions(hourly: DataFrame, model: PipelineModel, calibration: DataFrame | None,
                       sites: DataFrame, materialize: bool = True) -> DataFrame:
    """Replay history: a decision per row (repeats included), and which
    triggered decisions the site's cooldown admits, by event time.

    The decisions feed both the cooldown and the output, so with
    ``materialize`` they are scored once and checkpointed to the shared
    folder rather than scored twice.
    """
    obs = hourly.select("site", "timestamp", "temp_f", "demand_mw", "hour", "day_of_week", "month")
    dec = decisions(obs, model, calibration, sites, "timestamp", "demand_mw")
    if materialize:
        shared_dir(dec.sparkSession)
        dec = dec.checkpoint(eager=True)
    triggered = dec.filter("alert_triggered").select(F.col("_seq").alias("seq"), "site",
                                                     F.col("timestamp").alias("requested_at"))
    verdicts = alert_cooldown(triggered, sites).select("site", F.col("seq").alias("_seq"), "admitted")
    return (dec.join(verdicts, ["site", "_seq"], "left")
            .select("site", "timestamp", F.col("_seq").alias("decision_id"), "time_text", "temp_f",
                    "actual_demand_mw", "predicted_demand_mw", "risk_score", "risk_level", "threshold",
                    "alert_triggered", F.coalesce("admitted", F.lit(False)).alias("alert_sent")))


BACKTEST_COLUMNS = ["site", "time_text", "temp_f", "actual_demand_mw", "predicted_demand_mw", "risk_score",
                    "risk_level", "threshold", "alert_triggered", "alert_sent"]


def decision_lines(decided: DataFrame, id_col: str = "decision_id") -> DataFrame:
    """Decision-log lines (``seq``, ``site``, ``line``) of scored decisions."""
    return decided.select(F.col(id_col).alias("seq"), "site", decision_line(
        F.col("time_text"), F.col("alert_triggered"), F.col("temp_f"), F.col("predicted_demand_mw"),
        F.col("risk_score"), F.col("risk_level")).alias("line"))


def rescored_feed(hourly: DataFrame, model: PipelineModel, calibration: DataFrame | None,
                  sites: DataFrame | None, feed: DataFrame, decisions_n: int = 50,
                  alerts_n: int = 20) -> DataFrame:
    """Feed rows for series with no usable log line: their latest
    ``decisions_n`` hours scored again (no cooldown) and rendered as lines,
    newest first, in the layout of the activity feed."""
    missing = hourly.select("site").distinct().join(feed.select("site").distinct(), "site", "left_anti")
    w = Window.partitionBy("site").orderBy(F.col("timestamp").desc())
    latest = (hourly.join(missing, "site", "left_semi")
              .select("site", "timestamp", "temp_f", "demand_mw", "hour", "day_of_week", "month",
                      F.row_number().over(w).alias("_rn"))
              .filter(F.col("_rn") <= decisions_n).drop("_rn"))
    dec = decisions(latest, model, calibration, sites, "timestamp", "demand_mw")
    lines = dec.select("site", "timestamp", "alert_triggered", F.col("_seq").alias("seq"), decision_line(
        F.col("time_text"), F.col("alert_triggered"), F.col("temp_f"), F.col("predicted_demand_mw"),
        F.col("risk_score"), F.col("risk_level")).alias("line"))
    order = Window.partitionBy("site").orderBy(F.col("timestamp").desc(), F.col("seq").desc())
    dec_rows = lines.select("site", F.lit("decision").alias("kind"), F.row_number().over(order).alias("rank"),
                            "seq", "line")
    alert_rows = (lines.filter("alert_triggered")
                  .select("site", F.lit("alert").alias("kind"), F.row_number().over(order).alias("rank"),
                          "seq", "line")
                  .filter(F.col("rank") <= alerts_n))
    return dec_rows.unionByName(alert_rows).withColumn("rank", F.col("rank").cast("int"))
