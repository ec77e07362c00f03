"""The scheduled refresh: newly landed responses are merged into the stored hourly table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstrain import schemas
from gridstrain.operators.ingest import build_combined
from gridstrain.plans.payloads import run_ingest_from_payloads
from gridstrain.session import run_dir
from gridstrain.sources.snapshots import create_day_table, merge_day_table, read_day_table
from gridstrain.sources.tables import read_table, write_table

REFRESH_DAYS = 30


def in_one_order(first: DataFrame, later: DataFrame) -> DataFrame:
    """Two tables of landed responses as one, all rows of ``first`` arriving before those of ``later``."""
    offset = (first.agg(F.max("seq")).first()[0] or 0) + 1 - (later.agg(F.min("seq")).first()[0] or 0)
    return first.unionByName(later.withColumn("seq", F.col("seq") + F.lit(offset)))


def refresh_period(start, end, as_of: dt.datetime) -> tuple:
    """The given range, or, if a bound is missing, whole days from 30 days before ``as_of`` to its own."""
    if start is not None and end is not None:
        return start, end
    day = as_of.date()
    return f"{day - dt.timedelta(days=REFRESH_DAYS)} 00:00:00", f"{day} 23:59:59"


def run_refresh(spark: SparkSession, responses: DataFrame, sites: DataFrame, root: str, out_dir: str,
                start=None, end=None, as_of: dt.datetime | None = None) -> dict:
    """Ingest ``responses`` for a period and merge their hours into the table under ``root``.

    A new hour replaces the stored one entirely; all others stay. The ingest
    run's own outputs (rejected responses, decoded rows, provenance per site)
    and the counts of hours ``added`` and ``replaced`` are written to
    ``out_dir``. Without new hours, or on any other failure, the run fails and
    the stored table stays as it was. A second run with the same input gives
    the same table.
    """
    as_of = as_of or responses.agg(F.max("received_at")).first()[0]
    if as_of is None:
        raise RuntimeError("no responses have landed")
    run_ingest_from_payloads(spark, responses, sites, out_dir, *refresh_period(start, end, as_of))
    new = spark.read.schema(schemas.COMBINED).parquet(os.path.join(out_dir, "combined"))
    counts = merge_day_table(new, root, ["site", "timestamp"])
    write_table(spark.createDataFrame([(counts["added"], counts["replaced"])], "hours_added long, hours_replaced long"),
                os.path.join(out_dir, "refresh"))
    return counts


def refresh_combined(spark: SparkSession, tables_dir: str, start=None, end=None, as_of: dt.datetime | None = None) -> DataFrame:
    """The combined hourly table of the raw feeds after a refresh with all landed responses."""
    root = run_dir(spark, "stored-hours")
    create_day_table(build_combined(read_table(spark, tables_dir, "temperature_feed"), read_table(spark, tables_dir, "demand_feed")), root)
    responses = in_one_order(read_table(spark, tables_dir, "payloads"), read_table(spark, tables_dir, "payload_backlog"))
    run_refresh(spark, responses, read_table(spark, tables_dir, "sites"), root, run_dir(spark, "refresh"), start, end, as_of)
    return read_day_table(spark, root, schemas.COMBINED)
