"""Cleaning, hourly aggregation and alignment of temperature and demand feeds.

Every operator works on many series at once; ``site`` is the series key.

Plan shape at scale: the two "first arrival" steps shuffle on their
fine-grained reading keys (site, timestamp, location/region), so one busy site
spreads over many tasks; the hourly means are partial aggregates keyed by
(site, hour), combined on the map side before the shuffle; both hourly sides
come out hash-partitioned on (site, timestamp), so the inner join reuses that
partitioning instead of shuffling again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstrain.functions.time import calendar_columns, floor_to_hour, ntz_literal, resolve_period


def _valid_number(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def first_arrival(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Keep, per key, the row that arrived first (smallest ``order``, by
    default ``seq``).

    Null key values form one group. Exact re-deliveries share ``order`` and
    are identical, so which copy survives does not matter. Each column is its
    own ``min_by`` aggregate, so Catalyst drops the columns a plan does not
    use and the scan reads only the rest.
    """
    order = order or ["seq"]
    ordering = F.struct(*order) if len(order) > 1 else F.col(order[0])
    values = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(*[F.min_by(c, ordering).alias(c) for c in values])
            .select(*df.columns))


def clean_temperature(feed: DataFrame, order: list[str] | None = None) -> DataFrame:
    """First arrival per (site, timestamp, location), then drop rows without a
    usable Fahrenheit value. A bad first row hides a later correction; spikes
    are kept."""
    first = first_arrival(feed, ["site", "timestamp", "location"], order)
    return first.filter(_valid_number(F.col("temp_f")))


def clean_demand(feed: DataFrame, order: list[str] | None = None) -> DataFrame:
    """First arrival per (site, timestamp, region), then drop missing, NaN,
    zero or negative demand. Later revisions never replace the first value."""
    first = first_arrival(feed, ["site", "timestamp", "region"], order)
    d = F.col("demand_mw")
    return first.filter(_valid_number(d) & (d > 0))


def _first_non_null(value: str, order: Column) -> Column:
    v = F.col(value)
    return F.min_by(v, F.when(v.isNotNull(), order))


def hourly_temperature(clean: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Mean temperature per site and clock hour of cleaned readings.

    ``temp_c`` averages non-null (and non-NaN) values on its own; ``location``
    is the first non-null by (timestamp, seq).
    """
    order = F.struct("timestamp", *(order or ["seq"]))
    return (clean
            .groupBy("site", floor_to_hour(F.col("timestamp")).alias("hour_start"))
            .agg(_first_non_null("location", order).alias("location"),
                 F.avg("temp_f").alias("temp_f"),
                 F.avg(F.nanvl("temp_c", F.lit(None).cast("double"))).alias("temp_c"))
            .select("site", F.col("hour_start").alias("timestamp"), "location", "temp_f", "temp_c"))


def hourly_demand(clean: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Mean demand per site and clock hour of cleaned values.

    ``region`` is that of the first row by (timestamp, seq); ``region_source``
    the first non-null one.
    """
    order = F.struct("timestamp", *(order or ["seq"]))
    return (clean
            .groupBy("site", floor_to_hour(F.col("timestamp")).alias("hour_start"))
            .agg(F.min_by("region", order).alias("region"),
                 _first_non_null("region_source", order).alias("region_source"),
                 F.avg("demand_mw").alias("demand_mw"))
            .select("site", F.col("hour_start").alias("timestamp"), "region", "region_source",
                    "demand_mw"))


def align_hourly(temperature_hourly: DataFrame, demand_hourly: DataFrame) -> DataFrame:
    """Inner join of hourly temperature and demand per site and hour; gaps stay gaps."""
    return temperature_hourly.join(demand_hourly, ["site", "timestamp"], "inner")


COMBINED_COLUMNS = [
    "site", "timestamp", "location", "temp_f", "temp_c", "region", "region_source",
    "demand_mw", "hour", "day_of_week", "month", "is_weekend", "week_of_year", "day_of_year",
]


def drop_incomplete(aligned: DataFrame) -> DataFrame:
    """Drop aligned rows missing temperature or demand."""
    return aligned.filter(F.col("temp_f").isNotNull() & F.col("demand_mw").isNotNull())


def combined_layout(aligned: DataFrame) -> DataFrame:
    """Complete aligned rows with the six calendar columns, in the combined layout."""
    cal = calendar_columns(F.col("timestamp"))
    return drop_incomplete(aligned).select(
        *[cal[c].alias(c) if c in cal else F.col(c) for c in COMBINED_COLUMNS])


def combine(temperature_hourly: DataFrame, demand_hourly: DataFrame) -> DataFrame:
    """Aligned hourly rows with the six calendar columns, in the combined layout."""
    return combined_layout(align_hourly(temperature_hourly, demand_hourly))


def build_combined(temperature_feed: DataFrame, demand_feed: DataFrame,
                   order: list[str] | None = None) -> DataFrame:
    """The combined hourly table from raw feeds: clean, hourly means, align,
    calendar columns. Values are not rounded and text is kept exactly.
    ``order`` names the arrival-order columns (default ``seq``)."""
    return combine(hourly_temperature(clean_temperature(temperature_feed, order), order),
                   hourly_demand(clean_demand(demand_feed, order), order))


def _hour_groups(feed: DataFrame, keys: list[str], order: list[str], columns: list[str], source: str) -> DataFrame:
    """The first arrival per reading key, with what a run records of all copies.

    Rows are dealt by site and hour once; the steps after this one, and the join
    of both feeds, keep that partitioning.
    """
    ordering = F.struct(*order)
    dealt = feed.withColumn("hour_start", floor_to_hour(F.col("timestamp"))).repartition("site", "hour_start")
    return dealt.groupBy("site", "hour_start", *keys).agg(
        *[F.min_by(c, ordering).alias(c) for c in columns], F.min(ordering).alias("_order"), F.count(F.lit(1)).alias("_rows"),
        F.collect_set(source).alias("_sources"), F.min(F.when(F.col(source).isNotNull(), F.struct(ordering.alias("o"), F.col(source).alias("s")))).alias("_named"))


def _recorded(side: str) -> list[Column]:
    return [F.sum("_rows").alias(f"{side}_rows"), F.array_distinct(F.flatten(F.collect_set("_sources"))).alias(f"{side}_sources"),
            F.min("_named").alias(f"{side}_named")]


def observed_hours(temperature_feed: DataFrame, demand_feed: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Every site hour with a row in either feed: hourly values where there are
    usable ones, and the rows and sources seen. Each feed is read and shuffled once.

    :func:`combined_layout` keeps the hours with both values, the same rows as
    :func:`build_combined`; :func:`provenance_of_hours` gives the run's record.
    """
    order = order or ["seq"]
    place = F.struct("timestamp", "_order")

    def usable(valid: Column, value: Column) -> Column:
        return F.when(valid, value)

    warm = _valid_number(F.col("temp_f"))
    t = _hour_groups(temperature_feed, ["timestamp", "location"], order, ["temp_f", "temp_c"], "source").groupBy("site", "hour_start").agg(
        F.min_by("location", usable(warm & F.col("location").isNotNull(), place)).alias("location"),
        F.avg(usable(warm, F.col("temp_f"))).alias("temp_f"),
        F.avg(usable(warm, F.nanvl("temp_c", F.lit(None).cast("double")))).alias("temp_c"), *_recorded("temperature"))
    loaded = _valid_number(F.col("demand_mw")) & (F.col("demand_mw") > 0)
    d = _hour_groups(demand_feed, ["timestamp", "region"], order, ["region_source", "demand_mw"], "region_source").groupBy("site", "hour_start").agg(
        F.min_by("region", usable(loaded, place)).alias("region"),
        F.min_by("region_source", usable(loaded & F.col("region_source").isNotNull(), place)).alias("region_source"),
        F.avg(usable(loaded, F.col("demand_mw"))).alias("demand_mw"), *_recorded("demand"))
    return t.join(d, ["site", "hour_start"], "full_outer").withColumnRenamed("hour_start", "timestamp")


def with_both_sides(hours: DataFrame) -> DataFrame:
    """Hours of :func:`observed_hours` with a usable value on both sides."""
    return hours.where("temp_f is not null and demand_mw is not null")


def provenance_of_hours(hours: DataFrame) -> DataFrame:
    """One row per site describing an ingest run, from its written hours."""
    both = F.col("temp_f").isNotNull() & F.col("demand_mw").isNotNull()
    found = hours.groupBy("site").agg(
        *[F.coalesce(F.sum(f"{s}_rows"), F.lit(0)).alias(f"{s}_rows") for s in ("temperature", "demand")],
        *[F.sort_array(F.array_distinct(F.flatten(F.collect_set(f"{s}_sources")))).alias(f"{s}_sources") for s in ("temperature", "demand")],
        *[F.min(f"{s}_named")["s"].alias(f"{s}_source") for s in ("temperature", "demand")],
        F.count_if(both).alias("combined_rows"), F.min(F.when(both, F.col("timestamp"))).alias("first_timestamp"),
        F.max(F.when(both, F.col("timestamp"))).alias("last_timestamp"))
    mismatch, message = _mismatch()
    return found.select("*", mismatch.alias("mismatch"), message.alias("message")).drop("temperature_source", "demand_source")


def _mismatch() -> tuple[Column, Column]:
    """Whether exactly one of ``temperature_source`` and ``demand_source`` is synthetic, and a message if so."""
    t_syn = F.coalesce(F.lower(F.trim("temperature_source")) == "simulate", F.lit(False))
    d_syn = F.coalesce(F.col("demand_source") == "Simulated", F.lit(False))
    mismatch = t_syn != d_syn
    return mismatch, F.when(mismatch, F.concat(
        F.lit("Source mismatch: temperature from '"), F.coalesce("temperature_source", F.lit("none")),
        F.lit("' but demand from '"), F.coalesce("demand_source", F.lit("none")),
        F.lit("'; one side is synthetic, so correlations mix simulated and real data.")))


def source_mismatch(temperature_feed: DataFrame, demand_feed: DataFrame) -> DataFrame:
    """Flag sites where exactly one of temperature and demand is synthetic.

    The temperature source is that of the site's first-arriving reading; the
    demand source the first non-null ``region_source``. Temperature is
    synthetic when its source is ``simulate`` in any case; demand when its
    source is exactly ``Simulated``.
    """
    t = (temperature_feed.groupBy("site")
         .agg(F.min_by("source", F.col("seq")).alias("temperature_source")))
    d = (demand_feed.groupBy("site")
         .agg(F.min_by("region_source", F.when(F.col("region_source").isNotNull(), F.col("seq")))
              .alias("demand_source")))
    mismatch, message = _mismatch()
    return (t.join(d, "site", "full_outer")
            .select("site", "temperature_source", "demand_source", mismatch.alias("mismatch"),
                    message.alias("message")))


def fallback_audit(demand_feed: DataFrame) -> DataFrame:
    """Per site, demand values that used the system-wide total in place of the
    zone, counting each delivery (seq) once; ``warning`` when any did."""
    once = demand_feed.dropDuplicates(["seq"])
    return (once.groupBy("site")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(F.col("region_source") == "TOTAL_fallback").alias("fallback_rows"))
            .select("site", "total_rows", "fallback_rows",
                    (F.col("fallback_rows") > 0).alias("warning")))


def filter_period(df: DataFrame, start=None, end=None, as_of: dt.datetime | None = None,
                  ts: str = "timestamp", default_days: float = 30) -> DataFrame:
    """Rows with ``start <= ts <= end``; see :func:`resolve_period` for the
    bound rules. The filter is a plain comparison, so Parquet scans prune it."""
    lo, hi = resolve_period(start, end, as_of, default_days)
    return df.filter(F.col(ts).between(ntz_literal(lo), ntz_literal(hi)))


def provenance(temperature_rows: DataFrame, demand_rows: DataFrame, combined: DataFrame,
               mismatch: DataFrame) -> DataFrame:
    """One row per site describing an ingest run: sources, row counts, time
    range of the combined rows and the source-mismatch flag."""
    t = temperature_rows.groupBy("site").agg(
        F.count(F.lit(1)).alias("temperature_rows"),
        F.sort_array(F.collect_set("source")).alias("temperature_sources"))
    d = demand_rows.groupBy("site").agg(
        F.count(F.lit(1)).alias("demand_rows"),
        F.sort_array(F.collect_set("region_source")).alias("demand_sources"))
    c = combined.groupBy("site").agg(
        F.count(F.lit(1)).alias("combined_rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"))
    return (t.join(d, "site", "full_outer").join(c, "site", "left")
            .join(mismatch.select("site", "mismatch", "message"), "site", "left")
            .fillna(0, ["temperature_rows", "demand_rows", "combined_rows"]))
