"""What to do about landed responses that can't be used: count them, and list what to request again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstrain.functions.time import floor_to_hour, ntz_literal, resolve_period
from gridstrain.operators.series import epoch_micros
from gridstrain.sources.payloads import PROVIDERS, quarantine_bad_input


def judged_responses(tables: dict[str, DataFrame]) -> DataFrame:
    """Every landed response once, with ``reason`` when it can't be decoded.

    Responses that landed again share a ``seq`` within their table; ``landing``
    names the table, so equal numbers of two tables stay apart.
    """
    judged = None
    for name, payloads in tables.items():
        once = payloads.dropDuplicates(["seq"])
        bad = quarantine_bad_input(once).select("seq", "reason")
        rows = once.drop("body").join(bad, "seq", "left").withColumn("landing", F.lit(name))
        judged = rows if judged is None else judged.unionByName(rows)
    return judged


def rejects_by_reason(responses: DataFrame, start=None, end=None) -> DataFrame:
    """Rejected responses by site, provider and reason, beside how many landed.

    ``start`` and ``end`` bound ``received_at``, both inclusive; an end given as
    a date means the whole day, and a missing bound leaves its side open.
    """
    lo, _ = resolve_period(start, start, None) if start is not None else (None, None)
    _, hi = resolve_period(end, end, None) if end is not None else (None, None)
    if lo is not None:
        responses = responses.where(F.col("received_at") >= ntz_literal(lo))
    if hi is not None:
        responses = responses.where(F.col("received_at") <= ntz_literal(hi))
    by_reason = responses.groupBy("site", "provider", "reason").agg(
        F.count("*").alias("rejected"), F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    landed = F.sum("rejected").over(Window.partitionBy("site", "provider"))
    return (by_reason.withColumn("landed", landed).where("reason is not null")
            .select("site", "provider", "reason", "rejected", "landed", "first_received_at", "last_received_at"))


def refetch_ranges(responses: DataFrame) -> DataFrame:
    """Ranges of hours for which a site's provider only gave responses that failed.

    A response covers the whole hours from ``requested_start`` to
    ``requested_end``. Consecutive open hours join into one range; ``attempts``
    counts the failed responses that touch it, and ``last_reason`` is that of
    the one received last (of several, the first in alphabetical order).
    """
    key = ["site", "provider"]
    start = floor_to_hour(F.col("requested_start"))
    first = F.when(start < F.col("requested_start"), start + F.expr("interval 1 hour")).otherwise(start)
    last = floor_to_hour(F.col("requested_end"))
    known = (responses.where(F.col("provider").isin(*PROVIDERS)).withColumn("first", first).withColumn("last", last)
             .where("first <= last"))
    hours = known.select(*key, "landing", "seq", "reason", "received_at",
                         F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("hour"))
    passed = hours.where("reason is null").select(*key, "hour").distinct()
    failed = hours.where("reason is not null").join(passed, [*key, "hour"], "left_anti")
    # A range starts where the hour before is not open.
    open_hours = failed.select(*key, "hour").distinct()
    order = Window.partitionBy(*key).orderBy("hour")
    ranges = (open_hours.withColumn("new", (F.col("hour") - F.lag("hour").over(order) > F.expr("interval 1 hour")).cast("int"))
              .withColumn("range", F.sum(F.coalesce("new", F.lit(1))).over(order)).drop("new"))
    once = (failed.join(ranges, [*key, "hour"])
            .groupBy(*key, "range", "landing", "seq", "reason", "received_at")
            .agg(F.min("hour").alias("low"), F.max("hour").alias("high")))
    latest = F.max("received_at").over(Window.partitionBy(*key, "range"))
    return (once.withColumn("latest", latest).groupBy(*key, "range")
            .agg(F.min("low").alias("start_hour"), F.max("high").alias("end_hour"), F.count("*").alias("attempts"),
                 F.min(F.when(F.col("received_at") == F.col("latest"), F.col("reason"))).alias("last_reason"))
            .select(*key, "start_hour", "end_hour",
                    ((epoch_micros("end_hour") - epoch_micros("start_hour")) / 3_600_000_000 + 1).cast("bigint").alias("n_hours"), "attempts", "last_reason"))
