"""Hours that the combined table lacks, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstrain.functions.time import floor_to_hour, ntz_literal
from gridstrain.operators.ingest import clean_demand, clean_temperature
from gridstrain.operators.series import day_bucket, epoch_micros, series_index

HOUR_MICROS = 3_600_000_000


def _hours(feed: DataFrame, clean: DataFrame, side: str) -> DataFrame:
    """Per site and hour of a feed: how many rows arrived, and whether any is usable."""
    hour = floor_to_hour(F.col("timestamp")).alias("hour")
    arrived = feed.select("site", hour, "seq").distinct().groupBy("site", "hour").agg(F.count(F.lit(1)).alias(f"{side}_rows"))
    usable = clean.select("site", hour).distinct().withColumn(f"{side}_usable", F.lit(True))
    return arrived.join(usable, ["site", "hour"], "left")


def lost_hours(sites: DataFrame, temperature_feed: DataFrame, demand_feed: DataFrame, start=None, end=None) -> DataFrame:
    """Runs of hours without a combined row, per site: what to fetch again or repair.

    ``missing`` names the side without a usable value (``temperature``,
    ``demand`` or ``both``), ``unusable_rows`` counts what did arrive for it.
    ``start`` and ``end`` are the first and last hour to look at, by default
    those of the feeds. Sites that never reported have one run over everything.
    """
    feeds = temperature_feed.select("site", "timestamp").union(demand_feed.select("site", "timestamp"))
    if start is None or end is None:
        first, last = feeds.agg(F.min("timestamp"), F.max("timestamp")).first()
        start, end = start or first, end or last
    names = sites.select("site").union(feeds.select("site")).distinct()
    low, high = (floor_to_hour(ntz_literal(t)) if t is not None else F.lit(None).cast("timestamp_ntz") for t in (start, end))
    expected = names.select("site", F.explode(F.sequence(low, high, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    both = (expected.join(_hours(temperature_feed, clean_temperature(temperature_feed), "temperature"), ["site", "hour"], "left")
            .join(_hours(demand_feed, clean_demand(demand_feed), "demand"), ["site", "hour"], "left"))
    no_temperature, no_demand = F.col("temperature_usable").isNull(), F.col("demand_usable").isNull()
    lost = both.where(no_temperature | no_demand).select(
        "site", "hour", F.when(no_temperature & no_demand, "both").when(no_temperature, "temperature").otherwise("demand").alias("missing"),
        (F.when(no_temperature, F.coalesce("temperature_rows", F.lit(0))).otherwise(0)
         + F.when(no_demand, F.coalesce("demand_rows", F.lit(0))).otherwise(0)).alias("rows"))
    # Hours of one run are as far from their position among all with the same side missing.
    placed = series_index(lost, ["site", "missing"], ["hour"], day_bucket("hour"))
    run = (F.floor(epoch_micros("hour") / HOUR_MICROS) - F.col("_idx")).alias("run")
    return placed.groupBy("site", "missing", run).agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"), F.count(F.lit(1)).alias("n_hours"),
        F.sum("rows").cast("bigint").alias("unusable_rows")).drop("run")
