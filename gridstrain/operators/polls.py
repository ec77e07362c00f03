"""Polling view of the temperature feed: the latest clean reading per site
every five minutes, looking back one hour.

A poll at p takes the reading with the greatest time in ``[p - 1 hour, p)``
(ties to the smallest seq). Ordered by (time, then seq descending), a reading
r is that reading exactly for the polls in ``(r.time, next.time]`` that are
also within an hour of r, where ``next`` is the following reading of the
site. So each reading emits only the polls it wins: the output is generated
directly, one row per poll, with no aggregation over copies of every reading
(a sliding window would copy each reading to all twelve polls it could
belong to). The following reading is found per (site, day) with a carry
across days, so no site's feed sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstrain.functions.time import calendar_columns, floor_to_hour, floor_to_minutes
from gridstrain.operators.series import day_bucket, epoch_micros, previous_in_order

POLL_MINUTES = 5
LOOKBACK_MINUTES = 60


def latest_readings(clean: DataFrame, every_minutes: int = POLL_MINUTES,
                    lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Per site and poll time with at least one reading in the look-back: the
    reading with the greatest timestamp (ties to the smallest seq), and the
    calendar parts of the poll time."""
    rows = clean.select("site", "seq", "timestamp", "temp_f")
    # "Previous" in descending (time, -seq) order is the next reading.
    earliest_last = F.struct((-epoch_micros("timestamp")).alias("t"), F.col("seq").alias("s"))
    with_next = previous_in_order(rows, ["site"], [F.col("timestamp").desc(), F.col("seq").asc()],
                                  "timestamp", -day_bucket("timestamp"), "_next", earliest_last)
    step = F.expr(f"INTERVAL {every_minutes} MINUTES")
    reach = F.timestamp_add("MINUTE", F.lit(lookback_minutes), F.col("timestamp"))
    last = F.when(F.col("_next").isNull(), reach).otherwise(F.least(F.col("_next"), reach))
    first_poll = F.timestamp_add("MINUTE", F.lit(every_minutes), floor_to_minutes(F.col("timestamp"), every_minutes))
    last_poll = floor_to_minutes(last, every_minutes)
    polls = F.when(first_poll <= last_poll, F.sequence(first_poll, last_poll, step))
    won = (with_next.select("site", F.col("timestamp").alias("reading_time"), "temp_f",
                            F.explode(polls).alias("poll_time")))
    cal = calendar_columns(F.col("poll_time"))
    return won.select("site", "poll_time", "reading_time", "temp_f", cal["hour"].alias("hour"),
                      cal["day_of_week"].alias("day_of_week"), cal["month"].alias("month"))


def poll_revisions(clean: DataFrame, every_minutes: int = POLL_MINUTES, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Per site and poll time, how often readings that arrived after the poll replaced its choice.

    In order of arrival, a poll takes its first reading, then each one with a
    later time than the one it has. ``revisions`` counts replacements that
    arrived after the poll's own time; ``filled_late`` says that the first
    reading did, so there was nothing to use in time; ``settled_at`` is when the
    last choice arrived. The fold runs over one poll's readings, an hour's worth.
    """
    step = F.expr(f"INTERVAL {every_minutes} MINUTES")
    first = F.timestamp_add("MINUTE", F.lit(every_minutes), floor_to_minutes(F.col("timestamp"), every_minutes))
    last = floor_to_minutes(F.timestamp_add("MINUTE", F.lit(lookback_minutes), F.col("timestamp")), every_minutes)
    # A reading is sent once to each clock hour that it has polls in and copied to the polls only there.
    hour = F.expr("INTERVAL 1 HOUR")
    sent = (clean.select("site", "seq", "timestamp", "received_at", first.alias("first"), last.alias("last"))
            .withColumn("hour", F.explode(F.sequence(floor_to_hour(F.col("first")), floor_to_hour(F.col("last")), hour)))
            .repartition("site", "hour"))
    seen = (sent.withColumn("poll_time", F.explode(F.sequence("first", "last", step)))
            .where((F.col("poll_time") >= F.col("hour")) & (F.col("poll_time") < F.col("hour") + hour)).drop("first", "last"))
    polls = ["site", "hour", "poll_time"]
    before = F.max("timestamp").over(Window.partitionBy(*polls).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))
    chosen = (seen.withColumn("before", before).where("before is null or timestamp > before")
              .withColumn("late", F.col("received_at") > F.col("poll_time")))
    return chosen.groupBy(*polls).agg(
        F.count_if(F.col("late") & F.col("before").isNotNull()).alias("revisions"),
        F.bool_or(F.col("late") & F.col("before").isNull()).alias("filled_late"),
        F.max_by("received_at", "timestamp").alias("settled_at")).drop("hour")
