"""All layers in order on the raw feeds: combine, analyse, train, replay, alert."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstrain.functions.stats import pearson
from gridstrain.operators.analysis import FEATURE_WARMUP_ROWS, MIN_ANALYSIS_ROWS, MIN_TRAINING_ROWS, risk_thresholds
from gridstrain.operators.model import BoostingParams
from gridstrain.plans.analysis import run_analysis
from gridstrain.plans.ingest import run_build_combined
from gridstrain.plans.models import run_backtest, run_train_and_select
from gridstrain.session import run_dir
from gridstrain.sources.store import load_bundle
from gridstrain.sources.tables import read_table, write_table


def run_all_layers(spark: SparkSession, temperature_feed: DataFrame, demand_feed: DataFrame, sites: DataFrame, out_dir: str,
                   params: BoostingParams = BoostingParams()) -> DataFrame:
    """Run every layer on what the one before it wrote; one summary row per site.

    Under ``out_dir``: ``ingest`` (combined table and provenance), ``analysis``
    (the correlation report), ``model`` (the winning model, its metadata and
    thresholds, and the sites left out), ``replay`` (decisions, log lines and
    the outbox) and ``summary``. Fails when nothing aligns or no site has enough
    rows to train on.
    """
    run_build_combined(spark, temperature_feed, demand_feed, os.path.join(out_dir, "ingest"))
    hourly = spark.read.parquet(os.path.join(out_dir, "ingest", "combined"))
    size = hourly.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_hours"), F.min("timestamp").alias("first_hour"), F.max("timestamp").alias("last_hour"),
        F.when(F.count(F.lit(1)) >= MIN_ANALYSIS_ROWS, pearson(F.col("demand_mw"), F.col("temp_f"))).alias("pearson_r"))
    size = size.withColumn("n_feature_rows", F.greatest(F.col("n_hours") - FEATURE_WARMUP_ROWS, F.lit(0)))
    if size.where(F.col("n_feature_rows") >= MIN_TRAINING_ROWS).isEmpty():
        raise RuntimeError(f"no site has the {MIN_TRAINING_ROWS} feature rows needed for training")
    run_analysis(spark, hourly, os.path.join(out_dir, "analysis"))
    run_train_and_select(spark, hourly, os.path.join(out_dir, "model"), params)
    write_table(risk_thresholds(hourly), os.path.join(out_dir, "thresholds"))
    thresholds = spark.read.parquet(os.path.join(out_dir, "thresholds"))
    decided = run_backtest(spark, hourly, load_bundle(spark, os.path.join(out_dir, "model")), thresholds, sites, os.path.join(out_dir, "replay"))
    alerts = decided.groupBy("site").agg(F.count_if("alert_triggered").alias("n_triggered"), F.count_if("alert_sent").alias("n_sent"))
    summary = (size.join(thresholds.select("site", "demand_min", "demand_max"), "site", "left").join(alerts, "site", "left")
               .select("site", "n_hours", "first_hour", "last_hour", "pearson_r", "n_feature_rows",
                       (F.col("n_feature_rows") >= MIN_TRAINING_ROWS).alias("trained"), "demand_min", "demand_max",
                       F.coalesce("n_triggered", F.lit(0)).alias("n_triggered"), F.coalesce("n_sent", F.lit(0)).alias("n_sent")))
    write_table(summary, os.path.join(out_dir, "summary"))
    return spark.read.parquet(os.path.join(out_dir, "summary"))


def full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, what a run of all layers on the raw feeds came to."""
    return run_all_layers(spark, *(read_table(spark, tables_dir, n) for n in ("temperature_feed", "demand_feed", "sites")), run_dir(spark, "full-run"))
