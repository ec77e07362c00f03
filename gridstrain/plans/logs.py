"""Decision-log and alert jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstrain.operators import accuracy
from gridstrain.operators import alerts as alert_ops
from gridstrain.operators import logs as ops
from gridstrain.session import run_dir
from gridstrain.sources.tables import read_table, write_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "decision_log")


def drop_repeated_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, log lines that do not repeat the line just before them."""
    return ops.drop_repeated_decisions(_log(spark, tables_dir))


def distinct_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, distinct non-blank lines with first seq and count."""
    return ops.distinct_log_lines(_log(spark, tables_dir))


def parse_decision_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines read back into typed decisions."""
    return ops.parse_decision_log(_log(spark, tables_dir))


def unparsed_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, how many log lines lack the decision layout."""
    return ops.unparsed_line_counts(_log(spark, tables_dir))


def monitoring_start(spark: SparkSession, tables_dir: str) -> str:
    """First date of the monitored data window: the earliest reading of the
    live temperature feed, as ``yyyy-MM-dd``."""
    first = read_table(spark, tables_dir, "temperature_feed").agg(F.min("timestamp")).first()[0]
    return (first or dt.datetime(1970, 1, 1)).strftime("%Y-%m-%d")


def filter_log(spark: SparkSession, tables_dir: str, window_start: str | None = None) -> DataFrame:
    """Log lines dated within the data window, marked alert or not."""
    start = window_start or monitoring_start(spark, tables_dir)
    return ops.filter_log(_log(spark, tables_dir), start)


def activity_feed(spark: SparkSession, tables_dir: str, window_start: str | None = None) -> DataFrame:
    """Per site, the latest 50 decision lines and 20 alert lines."""
    start = window_start or monitoring_start(spark, tables_dir)
    return ops.activity_feed(_log(spark, tables_dir), start)


def activity_feed_filled(spark: SparkSession, tables_dir: str, window_start: str | None = None) -> DataFrame:
    """The activity feed, with sites that have no usable log line filled by
    scoring their latest 50 hours with the saved model (no cooldown)."""
    from gridstrain.operators.scoring import rescored_feed
    from gridstrain.plans.models import demand_model
    feed = activity_feed(spark, tables_dir, window_start)
    bundle = demand_model(spark, tables_dir)
    fill = rescored_feed(read_table(spark, tables_dir, "hourly_history"), bundle.model,
                         read_table(spark, tables_dir, "risk_calibration"), read_table(spark, tables_dir, "sites"),
                         feed)
    return feed.unionByName(fill)


def decision_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, logged predictions against observed demand, and alerts against hours of real strain."""
    return accuracy.decision_accuracy(_log(spark, tables_dir), *(read_table(spark, tables_dir, n) for n in (
        "demand_feed", "risk_calibration", "sites")))


def alert_cooldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which proposed alerts each site's cooldown admits."""
    return alert_ops.alert_cooldown(read_table(spark, tables_dir, "alert_requests"),
                                    read_table(spark, tables_dir, "sites"))


def alert_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered messages for admitted alerts, one per known channel, as appended to the run's outbox."""
    requests = read_table(spark, tables_dir, "alert_requests")
    sites = read_table(spark, tables_dir, "sites")
    outbox = os.path.join(run_dir(spark, "alerts"), "outbox")
    write_table(alert_ops.alert_outbox(requests, alert_ops.alert_cooldown(requests, sites), sites), outbox, mode="append")
    return spark.read.parquet(outbox)
