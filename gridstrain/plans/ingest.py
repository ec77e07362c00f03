"""Ingest jobs over a folder of landed tables: feeds to the combined hourly table.

Each function takes a session and the folder holding the tables and returns a
DataFrame. ``build_combined`` also writes its outputs to a new folder under the
shared one; ``run_build_combined`` writes them to a folder of choice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridstrain.operators import gaps
from gridstrain.operators import ingest as ops
from gridstrain.session import run_dir
from gridstrain.sources.tables import read_observations as read_observations_file
from gridstrain.sources.tables import read_table, write_table


def clean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival of each temperature reading, without unusable values."""
    return ops.clean_temperature(read_table(spark, tables_dir, "temperature_feed"))


def clean_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival of each demand value, without missing or non-positive ones."""
    return ops.clean_demand(read_table(spark, tables_dir, "demand_feed"))


def hourly_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean temperature per site."""
    return ops.hourly_temperature(ops.clean_temperature(read_table(spark, tables_dir, "temperature_feed")))


def hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean demand per site."""
    return ops.hourly_demand(ops.clean_demand(read_table(spark, tables_dir, "demand_feed")))


def build_combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined hourly table built from the two raw feeds, as the ingest run writes it."""
    out = run_dir(spark, "combined")
    run_build_combined(spark, read_table(spark, tables_dir, "temperature_feed"),
                       read_table(spark, tables_dir, "demand_feed"), out)
    return spark.read.parquet(os.path.join(out, "combined"))


def source_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites where exactly one of temperature and demand is synthetic."""
    return ops.source_mismatch(read_table(spark, tables_dir, "temperature_feed"),
                               read_table(spark, tables_dir, "demand_feed"))


def fallback_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, demand values that used the system total instead of the zone."""
    return ops.fallback_audit(read_table(spark, tables_dir, "demand_feed"))


def latest_time(df: DataFrame, column: str = "timestamp") -> dt.datetime | None:
    """The latest value of a time column (one scalar reaches the driver)."""
    return df.agg(F.max(column)).first()[0]


def filter_period(spark: SparkSession, tables_dir: str, start=None, end=None,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """Raw demand rows inside an inclusive range.

    Without bounds the range is the 30 days before ``as_of``; without
    ``as_of`` that is the 30 days before the latest demand reading.
    """
    feed = read_table(spark, tables_dir, "demand_feed")
    if (start is None or end is None) and as_of is None:
        as_of = latest_time(feed)
    return ops.filter_period(feed, start, end, as_of)


def read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored combined hourly table, with calendar gaps filled."""
    return read_observations_file(spark, os.path.join(tables_dir, "hourly_history.parquet"))


def run_build_combined(spark: SparkSession, temperature_feed: DataFrame, demand_feed: DataFrame,
                       out_dir: str, fmt: str = "parquet") -> dict:
    """The ingest run: write the combined table and one provenance row per site.

    Overwrites ``out_dir/{hours,combined,provenance}``. The feeds are read once,
    into ``hours``, which has every site hour with its values, rows and sources;
    the other two come from there. Returns the number of combined rows and of
    aligned rows dropped as incomplete. Fails when no site has any aligned hour.
    """
    hours_path, path = os.path.join(out_dir, "hours"), os.path.join(out_dir, "combined")
    write_table(ops.observed_hours(temperature_feed, demand_feed), hours_path)
    hours = spark.read.parquet(hours_path)
    # Hours present on both sides have both values, so none is dropped as incomplete.
    counts = {"combined_rows": ops.with_both_sides(hours).count(), "dropped_incomplete": 0}
    if not counts["combined_rows"]:
        raise RuntimeError("no site has any hour with both temperature and demand")
    write_table(ops.combined_layout(hours), path, fmt=fmt)
    write_table(ops.provenance_of_hours(hours), os.path.join(out_dir, "provenance"))
    return counts


def write_combined(spark: SparkSession, temperature: DataFrame, demand: DataFrame, path: str,
                   order: list[str] | None = None, fmt: str = "parquet") -> tuple[DataFrame, dict]:
    """Write the combined table; return it as written, with its row counts.

    ``order`` names the columns that say which copy of a reading came first (default ``seq``).
    """
    aligned = ops.align_hourly(ops.hourly_temperature(ops.clean_temperature(temperature, order), order),
                               ops.hourly_demand(ops.clean_demand(demand, order), order))
    seen = Observation("aligned")
    aligned = aligned.observe(seen, F.count(F.lit(1)).alias("aligned"), F.count_if(
        F.col("temp_f").isNull() | F.col("demand_mw").isNull()).alias("incomplete"))
    layout = ops.combined_layout(aligned)
    write_table(layout, path, fmt=fmt)
    metrics = seen.get
    kept = metrics["aligned"] - metrics["incomplete"]
    if kept == 0:
        raise RuntimeError("no site has any hour with both temperature and demand")
    return read_back(spark, layout, path, fmt), {"combined_rows": kept, "dropped_incomplete": metrics["incomplete"]}


def read_back(spark: SparkSession, like: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table this run wrote, with the schema it was written with."""
    reader = spark.read.schema(like.schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.parquet(path)


def ingest_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, what an ingest run of the two feeds records: sources seen,
    raw row counts, combined rows and time range, and the mismatch flag."""
    t = read_table(spark, tables_dir, "temperature_feed")
    d = read_table(spark, tables_dir, "demand_feed")
    return ops.provenance(t, d, ops.build_combined(t, d), ops.source_mismatch(t, d))


def lost_hours(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Per site, ranges of hours that the combined table lacks, with the side that was missing."""
    return gaps.lost_hours(*(read_table(spark, tables_dir, n) for n in ("sites", "temperature_feed", "demand_feed")), start, end)
