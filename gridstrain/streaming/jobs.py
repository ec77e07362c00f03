"""Streaming jobs: decoding, log de-duplication, alert cooldown, monitoring.

Every job writes to sinks under an output folder and keeps its progress in a
checkpoint folder, so it can be stopped and restarted at any point without
losing or repeating rows.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridstrain.functions.text import decision_line, minute_text
from gridstrain.operators import alerts as alert_ops
from gridstrain.operators import ingest as ingest_ops
from gridstrain.operators import scoring
from gridstrain.operators.polls import latest_readings, poll_revisions
from gridstrain.operators.series import epoch_micros
from gridstrain.sources import payloads as dec
from gridstrain.streaming.core import batch_path, latest_state, read_days, write_batch, write_days

HOUR_MICROS = 3_600_000_000

# ---------------------------------------------------------------- log repeats

REPEATS_OUT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("site", T.StringType()),
                            T.StructField("line", T.StringType())])
REPEATS_STATE = T.StructType([T.StructField("last_line", T.StringType()),
                              T.StructField("last_seq", T.LongType())])


def _drop_repeats(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    last = state.get[0] if state.exists else None
    keep = []
    for line in rows["line"]:
        keep.append(last is None or line != last)
        last = line
    state.update((last, int(rows["seq"].iloc[-1])))
    yield rows.loc[keep, ["seq", "site", "line"]]


def drop_repeats_stream(log: DataFrame) -> DataFrame:
    """Streaming log lines without a line equal to the site's previous line;
    the last line per site is kept as state, so restarts and batch borders do
    not matter."""
    return log.groupBy("site").applyInPandasWithState(
        _drop_repeats, REPEATS_OUT, REPEATS_STATE, "append", GroupStateTimeout.NoTimeout)


# -------------------------------------------------------------- alert cooldown

COOLDOWN_OUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("site", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()), T.StructField("admitted", T.BooleanType()),
    T.StructField("minutes_remaining", T.DoubleType())])
COOLDOWN_STATE = T.StructType([T.StructField("last_admitted_us", T.LongType()),
                               T.StructField("last_seq", T.LongType())])
# What a message needs of its request.
MESSAGE_FIELDS = ["temp_f", "demand_mw", "risk_score", "threshold", "location", "region"]
REQUEST_OUT = T.StructType([*COOLDOWN_OUT.fields, T.StructField("request", T.StringType())])


def _cooldown(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    rows = rows.drop_duplicates("seq")
    last, last_seq = state.get if state.exists else (None, None)
    if last_seq is not None:
        # Requests arrive in seq order; a seq already seen is a re-delivery.
        rows = rows[rows["seq"] > last_seq]
    if rows.empty:
        return
    admitted, remaining, last = alert_ops.fold_cooldown(
        rows["t_us"].to_numpy(), int(rows["cooldown_minutes"].iloc[0]), bool(rows["admits"].iloc[0]), last)
    state.update((None if last is None else int(last), int(rows["seq"].iloc[-1])))
    yield pd.DataFrame({"seq": rows["seq"].to_numpy(), "site": rows["site"].to_numpy(),
                        "requested_at": rows["requested_at"].to_numpy(), "admitted": admitted,
                        "minutes_remaining": remaining, "request": rows["request"].to_numpy()})


def _judged(requests: DataFrame, sites: DataFrame, request: F.Column) -> DataFrame:
    settings = alert_ops.site_alert_settings(sites)
    rows = (requests.join(settings, "site", "left")
            .select("seq", "site", "requested_at", request.alias("request"),
                    F.coalesce("cooldown_minutes", F.lit(alert_ops.DEFAULT_COOLDOWN_MINUTES)).alias("cooldown_minutes"),
                    F.coalesce("admits", F.lit(True)).alias("admits"),
                    epoch_micros("requested_at").alias("t_us")))
    verdicts = rows.groupBy("site").applyInPandasWithState(
        _cooldown, REQUEST_OUT, COOLDOWN_STATE, "append", GroupStateTimeout.NoTimeout)
    return verdicts.withColumn("minutes_remaining",
                               F.nanvl("minutes_remaining", F.lit(None).cast("double")))


def alert_cooldown_stream(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Streaming admission verdicts, folded per site in arrival (seq) order
    with the last admitted time and the last seq seen as state (two numbers
    per site). Requests arrive in seq order, so a seq not above the last one
    seen is a re-delivered copy and is dropped, within a micro-batch or
    across batches and restarts."""
    return _judged(requests, sites, F.lit(None).cast("string")).drop("request")


def alert_outbox_stream(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Streaming alert messages: one per admitted request and known channel.

    Each request travels through the cooldown with its verdict, so a message
    is ready as soon as its request is admitted. Numbers go as text that reads
    back to the same value.
    """
    fields = F.to_json(F.struct(*MESSAGE_FIELDS))
    layout = ", ".join(f"{n} {requests.schema[n].dataType.simpleString()}" for n in MESSAGE_FIELDS)
    admitted = (_judged(requests, sites, fields).where("admitted")
                .select("seq", "site", "requested_at", F.from_json("request", layout).alias("r"))
                .select("seq", "site", "requested_at", "r.*"))
    return alert_ops.render_messages(admitted, sites)


# ------------------------------------------------------------ payload decoding

ALERT_REQUEST_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("site", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()), T.StructField("temp_f", T.DoubleType()),
    T.StructField("demand_mw", T.DoubleType()), T.StructField("risk_score", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("location", T.StringType()),
    T.StructField("region", T.StringType())])

DECODED_COLUMNS = ["seq", "site", "provider", "timestamp", "location", "temp_f", "temp_c", "source",
                   "region", "region_source", "demand_mw"]


def decode_all(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows of all four decoders, tagged with their provider; temperature
    columns are null on demand rows and demand columns on temperature rows."""
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    demand = [(dec.ZONAL, dec.decode_zonal_load(payloads, sites)),
              (dec.SYSTEM, dec.decode_system_load(payloads, sites))]
    temperature = [(dec.HOURLY_WEATHER, dec.decode_hourly_weather(payloads, sites)),
                   (dec.HEAT_TILES, dec.decode_heatmap_tiles(payloads, sites))]
    parts = [df.select("seq", "site", F.lit(p).alias("provider"), "timestamp", null_s.alias("location"),
                       null_d.alias("temp_f"), null_d.alias("temp_c"), null_s.alias("source"),
                       "region", "region_source", "demand_mw") for p, df in demand]
    parts += [df.select("seq", "site", F.lit(p).alias("provider"), "timestamp", "location", "temp_f",
                        "temp_c", "source", null_s.alias("region"), null_s.alias("region_source"),
                        null_d.alias("demand_mw")) for p, df in temperature]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def start_decode_payloads(payload_stream: DataFrame, sites: DataFrame, out_dir: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Decode payloads as they land into ``out_dir/decoded`` and
    ``out_dir/rejects`` (one folder per micro-batch, rewritten on retry)."""
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(decode_all(batch, sites), os.path.join(out_dir, "decoded"), batch_id)
        write_batch(dec.quarantine_bad_input(batch), os.path.join(out_dir, "rejects"), batch_id)
        batch.unpersist()
    writer = payload_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


# ------------------------------------------------------------------ monitoring

def _near(hours: DataFrame, steps: range) -> DataFrame:
    """Site hours ``steps`` after the given ones."""
    around = F.transform(F.array(*[F.lit(s) for s in steps]), lambda s: F.col("hour_no") + s)
    return hours.select("site", F.explode(around).alias("hour_no")).distinct()


def _hour_no(ts: str) -> F.Column:
    return F.floor(epoch_micros(ts) / HOUR_MICROS)


def _recompute_polls(raw: DataFrame, touched: DataFrame | None, polls_of: Callable[[DataFrame], DataFrame] = latest_readings) -> DataFrame:
    """Polls, as ``polls_of`` makes them of clean readings, that readings in the ``touched`` site hours can change.

    A reading counts for polls up to an hour later. Those lie in its own hour
    and the next, and look back on readings from the hour before it on.
    Without ``touched``, all readings are new and so are all polls.
    """
    if touched is None:
        return polls_of(ingest_ops.clean_temperature(raw.where("site is not null and timestamp is not null")))
    needed = raw.withColumn("hour_no", _hour_no("timestamp")).join(_near(touched, range(-1, 2)), ["site", "hour_no"], "left_semi")
    polls = polls_of(ingest_ops.clean_temperature(needed.drop("hour_no")))
    # A poll on the hour looks back on the hour that ends there.
    before = F.floor((epoch_micros("poll_time") - 1) / HOUR_MICROS)
    return polls.withColumn("hour_no", before).join(_near(touched, range(0, 2)), ["site", "hour_no"], "left_semi").drop("hour_no")


@dataclass
class Landed:
    """A micro-batch's readings in the raw table by day."""
    days: set[dt.date]      # its days, and those before and after
    raw: DataFrame          # everything of these days up to this batch
    own: DataFrame          # the batch itself
    touched: DataFrame | None   # its site hours; none if no batch came before


def _land(spark: SparkSession, batch: DataFrame, batch_id: int, raw_root: str) -> Landed | None:
    """Add a micro-batch to the raw table; nothing if it is empty."""
    write_days(batch, raw_root, batch_id, "timestamp")
    batch_days = [r[0] for r in batch.select(F.to_date("timestamp")).distinct().collect()]
    if not batch_days:
        return None
    days = {d + dt.timedelta(days=n) for d in batch_days for n in (-1, 0, 1)}
    raw = read_days(spark, raw_root, batch.schema, days)
    own = raw.where(F.col("batch") == batch_id)
    touched = own.select("site", _hour_no("timestamp").alias("hour_no")).distinct() if batch_id else None
    return Landed(days, raw.where(F.col("batch") <= batch_id).drop("batch"), own, touched)


def start_poll_revisions(spark: SparkSession, feed_stream: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep count, per poll, of how often late readings revised its choice.

    Raw readings are landed by day; each micro-batch counts anew the polls it
    can change, over all that has arrived for them, into ``out_dir/revisions``.
    So no reading is too late, and how the feed is cut or where a run stopped
    makes no difference.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        landed = _land(spark, batch, batch_id, os.path.join(out_dir, "raw"))
        if landed:
            write_batch(_recompute_polls(landed.raw, landed.touched, poll_revisions), os.path.join(out_dir, "revisions"), batch_id)

    writer = feed_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")).start()


def start_monitoring(spark: SparkSession, feed_stream: DataFrame, out_dir: str, checkpoint: str,
                     model: PipelineModel | None = None, calibration: DataFrame | None = None,
                     sites: DataFrame | None = None, available_now: bool = True) -> StreamingQuery:
    """Live monitoring over the temperature feed.

    Per micro-batch: land the raw rows; recompute the five-minute polls the
    batch can change (late rows revise earlier polls); with a model, score
    each poll into a decision, append decision lines without adjacent repeats
    and send decisions that trigger for the first time through the cooldown
    into the ``outbox``. Every output lies in folders by batch that a retried
    batch replaces, so messages are written once across restarts. Polls
    without a usable reading are skipped and counted in ``poll_log``.
    """
    raw_root, requests_root = os.path.join(out_dir, "raw"), os.path.join(out_dir, "alert_requests")

    def process(batch: DataFrame, batch_id: int) -> None:
        landed = _land(spark, batch, batch_id, raw_root)
        if landed is None:
            return
        days = landed.days
        skipped = landed.own.groupBy("site").agg(F.count_if(
            F.col("temp_f").isNull() | F.isnan("temp_f")).alias("unusable_readings"))
        write_batch(skipped, os.path.join(out_dir, "poll_log"), batch_id)
        polls = _recompute_polls(landed.raw, landed.touched)
        write_batch(polls, os.path.join(out_dir, "readings"), batch_id)
        if model is None:
            return
        polls = spark.read.parquet(batch_path(os.path.join(out_dir, "readings"), batch_id))
        decisions = stream_decisions_of(polls, model, calibration, sites)
        write_batch(decisions, os.path.join(out_dir, "decisions"), batch_id)
        written = spark.read.parquet(batch_path(os.path.join(out_dir, "decisions"), batch_id))
        _append_lines(spark, written, os.path.join(out_dir, "decision_lines"), batch_id)
        # A revised poll that already asked for an alert doesn't ask again.
        asked = read_days(spark, requests_root, ALERT_REQUEST_SCHEMA, days).where(F.col("batch") < batch_id)
        places = sites.select("site", "location", F.upper(F.trim("region")).alias("region"))
        alerts = (written.filter("alert_triggered").withColumnRenamed("poll_time", "requested_at")
                  .join(asked.select("site", "requested_at"), ["site", "requested_at"], "left_anti").join(places, "site", "left"))
        # Numbered by arrival: batch first, then the poll's minute.
        minute = F.floor(epoch_micros("requested_at") / 60_000_000)
        write_days(alerts.select((F.lit(batch_id).cast("bigint") * 2**32 + minute).alias("seq"), "site", "requested_at", "temp_f",
                                 F.col("predicted_demand_mw").alias("demand_mw"), "risk_score", "threshold", "location", "region"),
                   requests_root, batch_id, "requested_at")
        asked_now = read_days(spark, requests_root, ALERT_REQUEST_SCHEMA, days).where(F.col("batch") == batch_id).drop("batch")
        _send_alerts(spark, asked_now, sites, out_dir, batch_id)

    writer = feed_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")).start()


def _send_alerts(spark: SparkSession, requests: DataFrame, sites: DataFrame, out_dir: str, batch_id: int) -> None:
    """Verdicts and messages of one batch's requests, given each site's last admitted time.

    That time suppresses all requests less than a cooldown after it, older
    ones included; from the first later one on, the batch stands on its own.
    """
    state_root = os.path.join(out_dir, "last_admitted")
    last = latest_state(spark, state_root, batch_id)
    if last is None:
        last = spark.createDataFrame([], "site string, last_us long")
    settings = alert_ops.site_alert_settings(sites).select("site", "admits", (F.col("cooldown_minutes").cast("bigint") * 60_000_000).alias("cooldown_us"))
    left = F.col("last_us") + F.col("cooldown_us") - epoch_micros("requested_at")
    held = (requests.join(last, "site", "left").join(settings, "site", "left")
            .withColumn("cooldown_us", F.coalesce("cooldown_us", F.lit(alert_ops.DEFAULT_COOLDOWN_MINUTES).cast("bigint") * 60_000_000))
            .withColumn("left_us", F.when((F.col("cooldown_us") > 0) & F.coalesce("admits", F.lit(True)) & (left > 0), left)))
    early = held.where("left_us is not null").select("seq", "site", "requested_at", F.lit(False).alias("admitted"),
                                                     (F.col("left_us") / 60_000_000).alias("minutes_remaining"))
    free = alert_ops.alert_cooldown(held.where("left_us is null"), sites)
    verdicts_root = os.path.join(out_dir, "alert_verdicts")
    write_batch(early.unionByName(free), verdicts_root, batch_id)
    verdicts = spark.read.schema(COOLDOWN_OUT).parquet(batch_path(verdicts_root, batch_id))
    write_batch(alert_ops.alert_outbox(requests, verdicts, sites), os.path.join(out_dir, "outbox"), batch_id)
    now = verdicts.where("admitted").select("site", epoch_micros("requested_at").alias("last_us"))
    newest = now.groupBy("site").agg(F.max("last_us").alias("last_us"))
    write_batch(newest.unionByName(last.join(newest, "site", "left_anti").select("site", "last_us")), state_root, batch_id)


def start_alerting(request_stream: DataFrame, sites: DataFrame, out_dir: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Write alert messages to ``out_dir`` as requests arrive, each once across restarts.

    The checkpoint holds each site's last admitted time and the file sink's
    log says which files count, so a repeated batch leaves nothing twice.
    """
    writer = (alert_outbox_stream(request_stream, sites).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_decisions_of(polls: DataFrame, model: PipelineModel, calibration: DataFrame | None,
                        sites: DataFrame | None) -> DataFrame:
    """One decision per site and poll: rounded temperature, prediction,
    score, level, threshold and trigger flag; there is no actual demand."""
    scored = scoring.predict_strain(model, polls, calibration, ["site", "poll_time", "temp_f"])
    with_t = scoring.with_threshold(scored, sites)
    return with_t.select(
        "site", "poll_time", minute_text(F.col("poll_time")).alias("time_text"),
        F.round("temp_f", 1).alias("temp_f"), "predicted_demand_mw", "risk_score", "risk_level", "threshold",
        (F.col("risk_score") >= F.col("threshold")).alias("alert_triggered"))


def _append_lines(spark: SparkSession, decisions: DataFrame, root: str, batch_id: int) -> None:
    """Append this batch's decision lines, dropping a line equal to the
    site's previous line (including the last line of earlier batches)."""
    line = decision_line(F.col("time_text"), F.col("alert_triggered"), F.col("temp_f"), F.col("predicted_demand_mw"),
                         F.col("risk_score"), F.col("risk_level")).alias("line")
    lines = decisions.select("site", "poll_time", line)
    state_root = root + "_last"
    earlier = latest_state(spark, state_root, batch_id)
    previous = None if earlier is None else earlier.withColumnRenamed("line", "_before")
    w = Window.partitionBy("site").orderBy("poll_time")
    ordered = lines.select("*", F.lag("line").over(w).alias("_prev"), F.row_number().over(w).alias("_n"))
    if previous is not None:
        ordered = ordered.join(previous, "site", "left").withColumn(
            "_prev", F.when(F.col("_n") == 1, F.col("_before")).otherwise(F.col("_prev")))
    kept = ordered.filter(~F.col("line").eqNullSafe(F.col("_prev"))).select("site", "poll_time", "line")
    write_batch(kept, root, batch_id)
    # A site's last poll is found first, so that only its line is put into words.
    newest = decisions.groupBy("site").agg(F.max("poll_time").alias("poll_time"))
    last = decisions.join(newest, ["site", "poll_time"]).select("site", line)
    if earlier is not None:
        last = last.unionByName(earlier.join(last, "site", "left_anti"))
    write_batch(last, state_root, batch_id)


# ------------------------------------------------------------- hourly streams

def _first_arrivals(feed: DataFrame, delay: str, keys: list[str], values: list[str]) -> DataFrame:
    """Per reading key the values that arrived first (smallest ``seq``), once its hour ``w`` has closed."""
    return (feed.withColumn("event_time", F.col("timestamp").cast("timestamp")).withWatermark("event_time", delay)
            .groupBy(*keys, F.window("event_time", "1 hour").alias("first_w")).agg(*[F.min_by(v, "seq").alias(v) for v in values]))


def _hourly_temperature_windows(feed: DataFrame, delay: str) -> DataFrame:
    clean = (_first_arrivals(feed, delay, ["site", "timestamp", "location"], ["temp_f", "temp_c"])
             .filter(F.col("temp_f").isNotNull() & ~F.isnan("temp_f")))
    return (clean.groupBy("site", F.window("first_w", "1 hour").alias("w"))
            .agg(F.avg("temp_f").alias("temp_f"),
                 F.avg(F.nanvl("temp_c", F.lit(None).cast("double"))).alias("temp_c"),
                 F.count(F.lit(1)).alias("readings")))


def _hourly_demand_windows(feed: DataFrame, delay: str) -> DataFrame:
    d = F.col("demand_mw")
    clean = (_first_arrivals(feed, delay, ["site", "timestamp", "region"], ["demand_mw"])
             .filter(d.isNotNull() & ~F.isnan(d) & (d > 0)))
    return (clean.groupBy("site", F.window("first_w", "1 hour").alias("w"))
            .agg(F.avg("demand_mw").alias("demand_mw"), F.count(F.lit(1)).alias("values")))


def hourly_temperature_stream(feed: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly mean temperature per site, emitted once the hour closes: the
    watermark trails the latest reading time by ``delay``. Of copies and
    corrections of a reading the first arrival counts, and unusable values are
    skipped, as in the batch job; only readings later than ``delay`` are missing."""
    return _hourly_temperature_windows(feed, delay).select(
        "site", F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
        "temp_f", "temp_c", "readings")


def hourly_demand_stream(feed: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly mean demand per site, emitted once the hour closes."""
    return _hourly_demand_windows(feed, delay).select(
        "site", F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
        "demand_mw", "values")


def align_hourly_stream(temperature_feed: DataFrame, demand_feed: DataFrame,
                        delay: str = "2 hours") -> DataFrame:
    """Aligned hours per site, emitted once both hourly sides have closed.

    The two hourly aggregations feed a stream-stream inner join on (site,
    hour window); the window columns carry the event-time watermark, so the
    join's state is dropped as hours close on both sides.
    """
    t = _hourly_temperature_windows(temperature_feed, delay).alias("t")
    d = _hourly_demand_windows(demand_feed, delay).alias("d")
    joined = t.join(d, (F.col("t.site") == F.col("d.site")) & (F.col("t.w") == F.col("d.w")), "inner")
    return joined.select(F.col("t.site").alias("site"), F.col("t.w.start").alias("hour_start"),
                         F.col("t.temp_f").alias("temp_f"), F.col("t.temp_c").alias("temp_c"),
                         F.col("d.demand_mw").alias("demand_mw"))
