"""Streaming jobs run over a folder of landed tables until all data is in.

Each function starts its streaming query with an ``availableNow`` trigger in a
fresh folder under the shared folder, waits for it to finish and returns the
final result as a batch DataFrame read from the query's sink. The same
queries run continuously with a processing-time trigger in production.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstrain import schemas
from gridstrain.plans.models import demand_model
from gridstrain.session import run_dir
from gridstrain.sources.tables import read_table, table_path
from gridstrain.streaming import jobs
from gridstrain.streaming.core import latest_revision, read_batches, run_available, stream_table


def _stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, table_path(tables_dir, name), schemas.TABLES[name], max_files)


def run_drop_repeats(spark: SparkSession, log_stream: DataFrame, out_dir: str) -> DataFrame:
    """Run the repeat filter until the landed log is consumed; return the log sink."""
    q = (jobs.drop_repeats_stream(log_stream).writeStream.format("parquet")
         .option("path", os.path.join(out_dir, "log"))
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
         .trigger(availableNow=True).start())
    run_available(q)
    return log_stream.sparkSession.read.schema(jobs.REPEATS_OUT).parquet(os.path.join(out_dir, "log"))


def stream_drop_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision log lines that do not repeat their site's previous line."""
    return run_drop_repeats(spark, _stream(spark, tables_dir, "decision_log"), run_dir(spark, "drop-repeats"))


def run_alert_cooldown(spark: SparkSession, request_stream: DataFrame, sites: DataFrame,
                       out_dir: str) -> DataFrame:
    """Run the streaming cooldown until the landed requests are consumed;
    return every verdict written so far."""
    verdicts = jobs.alert_cooldown_stream(request_stream, sites)
    q = (verdicts.writeStream.format("parquet")
         .option("path", os.path.join(out_dir, "verdicts"))
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
         .trigger(availableNow=True).start())
    run_available(q)
    return spark.read.schema(jobs.COOLDOWN_OUT).parquet(os.path.join(out_dir, "verdicts"))


def stream_alert_cooldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed alerts admitted or suppressed as they arrive, per site."""
    out = run_dir(spark, "alert-cooldown")
    sites = read_table(spark, tables_dir, "sites")
    run_alert_outbox(_stream(spark, tables_dir, "alert_requests"), sites, os.path.join(out, "alerts"))
    return run_alert_cooldown(spark, _stream(spark, tables_dir, "alert_requests"), sites, out)


def run_alert_outbox(request_stream: DataFrame, sites: DataFrame, out_dir: str) -> DataFrame:
    """Write messages until the landed requests are consumed; return the outbox."""
    outbox = os.path.join(out_dir, "outbox")
    run_available(jobs.start_alerting(request_stream, sites, outbox, os.path.join(out_dir, "_outbox_checkpoint")))
    return request_stream.sparkSession.read.parquet(outbox)


def stream_alert_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert messages, written while requests arrive: one per admitted request and known channel."""
    return run_alert_outbox(_stream(spark, tables_dir, "alert_requests"), read_table(spark, tables_dir, "sites"),
                            run_dir(spark, "alert-outbox"))


def stream_decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable payload row, decoded as the payloads land."""
    out = run_dir(spark, "decode")
    q = jobs.start_decode_payloads(_stream(spark, tables_dir, "payloads"), read_table(spark, tables_dir, "sites"),
                                   out, os.path.join(out, "_checkpoint"))
    run_available(q)
    return read_batches(spark, os.path.join(out, "decoded")).drop("batch").select(*jobs.DECODED_COLUMNS)


def stream_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every five minutes per site, the latest clean reading of the past hour."""
    out = run_dir(spark, "monitor")
    q = jobs.start_monitoring(spark, _stream(spark, tables_dir, "temperature_feed"), out,
                              os.path.join(out, "_checkpoint"))
    run_available(q)
    return latest_revision(read_batches(spark, os.path.join(out, "readings")), ["site", "poll_time"])


def run_poll_revisions(feed_stream: DataFrame, out_dir: str) -> DataFrame:
    """Count revisions until the landed readings are consumed; return the latest count of each poll."""
    spark = feed_stream.sparkSession
    run_available(jobs.start_poll_revisions(spark, feed_stream, out_dir, os.path.join(out_dir, "_checkpoint")))
    return latest_revision(read_batches(spark, os.path.join(out_dir, "revisions")), ["site", "poll_time"])


def stream_polls_revised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and poll, how many times late readings revised the chosen reading."""
    return run_poll_revisions(_stream(spark, tables_dir, "temperature_feed"), run_dir(spark, "poll-revisions"))


def stream_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live decisions per site and poll from the saved model; alerts go to the run's outbox."""
    bundle = demand_model(spark, tables_dir)
    out = run_dir(spark, "monitor")
    sites = read_table(spark, tables_dir, "sites")
    q = jobs.start_monitoring(spark, _stream(spark, tables_dir, "temperature_feed"), out,
                              os.path.join(out, "_checkpoint"), bundle.model,
                              read_table(spark, tables_dir, "risk_calibration"), sites)
    run_available(q)
    return latest_revision(read_batches(spark, os.path.join(out, "decisions")), ["site", "poll_time"])


def _append_run(stream: DataFrame, out_dir: str) -> DataFrame:
    q = (stream.writeStream.format("parquet").outputMode("append")
         .option("path", os.path.join(out_dir, "out"))
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
         .trigger(availableNow=True).start())
    run_available(q)
    return stream.sparkSession.read.parquet(os.path.join(out_dir, "out"))


def stream_hourly_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean temperature per site, emitted as hours close."""
    out = run_dir(spark, "hourly-temperature")
    result = _append_run(jobs.hourly_temperature_stream(_stream(spark, tables_dir, "temperature_feed")), out)
    return result.select("site", F.col("hour_start").cast("timestamp_ntz").alias("timestamp"),
                         "temp_f", "temp_c", "readings")


def stream_align_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned hourly temperature and demand per site, emitted as hours close."""
    out = run_dir(spark, "align-hourly")
    stream = jobs.align_hourly_stream(_stream(spark, tables_dir, "temperature_feed"),
                                      _stream(spark, tables_dir, "demand_feed"))
    result = _append_run(stream, out)
    return result.select("site", F.col("hour_start").cast("timestamp_ntz").alias("timestamp"),
                         "temp_f", "temp_c", "demand_mw")
