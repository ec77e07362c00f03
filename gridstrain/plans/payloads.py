"""Decoding jobs over landed provider responses, and the ingest run built on them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstrain.functions.time import ntz_literal, resolve_period
from gridstrain.operators import ingest as ingest_ops
from gridstrain.operators import rejects
from gridstrain.plans.ingest import read_back, write_combined
from gridstrain.session import run_dir, shared_dir
from gridstrain.sources import payloads as dec
from gridstrain.sources.tables import read_table, write_table

ARRIVAL_ORDER = ["seq", "pos"]


def _inputs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "payloads"), read_table(spark, tables_dir, "sites")


def decode_zonal_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly demand rows from zonal-load responses."""
    return dec.decode_zonal_load(*_inputs(spark, tables_dir)).select(*dec.DEMAND_COLUMNS)


def decode_system_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly demand rows from system-load pages."""
    return dec.decode_system_load(*_inputs(spark, tables_dir)).select(*dec.DEMAND_COLUMNS)


def decode_hourly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature rows from hourly-weather responses."""
    return dec.decode_hourly_weather(*_inputs(spark, tables_dir)).select(*dec.TEMPERATURE_COLUMNS)


def decode_heatmap_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One temperature per finished heat-tile task."""
    return dec.decode_heatmap_tiles(*_inputs(spark, tables_dir)).select(*dec.TEMPERATURE_COLUMNS)


def quarantine_bad_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed payload that cannot be decoded, with its reason."""
    return dec.quarantine_bad_input(read_table(spark, tables_dir, "payloads"))


def _judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects.judged_responses({name: read_table(spark, tables_dir, name) for name in ("payloads", "payload_backlog")})


def ingest_rejects_by_reason(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Per site and provider, how many landed responses were rejected for each reason."""
    return rejects.rejects_by_reason(_judged(spark, tables_dir), start, end)


def refetch_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time ranges to request again, per site and provider."""
    return rejects.refetch_ranges(_judged(spark, tables_dir))


def _decoded_demand(payloads: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Zonal and system load rows, written once: selection and provenance both read them."""
    shared_dir(payloads.sparkSession)
    return dec.decode_zonal_load(payloads, sites).checkpoint(), dec.decode_system_load(payloads, sites).checkpoint()


def select_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, demand rows from exactly one provider.

    Which one, and a warning where it is the fallback, is written to the run's
    ``provenance``.
    """
    payloads, sites = _inputs(spark, tables_dir)
    zonal, system = _decoded_demand(payloads, sites)
    write_table(dec.source_provenance(zonal, system, sites), os.path.join(run_dir(spark, "select-source"), "provenance"))
    return dec.select_source(zonal, system).select(
        "seq", "site", "provider", "timestamp", "region", "region_source", "demand_mw")


def _in_period(df: DataFrame, start, end) -> DataFrame:
    if start is None and end is None:
        return df
    # With one bound missing the default window ends at the latest row.
    as_of = None if start is not None and end is not None else df.agg(F.max("timestamp")).first()[0]
    if as_of is None and (start is None or end is None):
        return df
    lo, hi = resolve_period(start, end, as_of)
    return df.filter(F.col("timestamp").between(ntz_literal(lo), ntz_literal(hi)))


def ingest_from_payloads(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """The combined hourly table built from landed responses, as the ingest run writes it."""
    out = run_dir(spark, "ingest")
    run_ingest_from_payloads(spark, *_inputs(spark, tables_dir), out, start, end)
    return spark.read.parquet(os.path.join(out, "combined"))


def run_ingest_from_payloads(spark: SparkSession, payloads: DataFrame, sites: DataFrame, out_dir: str,
                             start=None, end=None) -> dict:
    """The whole ingest run with its outputs under ``out_dir``: quarantined
    payloads, raw decoded temperature and demand, the combined table and one
    provenance row per site (sources, fallback and mismatch flags). Fails
    when no site has any aligned hour."""
    write_table(dec.quarantine_bad_input(payloads), os.path.join(out_dir, "rejects"))
    zonal, system = _decoded_demand(payloads, sites)
    decoded = {"temperature": dec.decoded_temperature(payloads, sites), "demand": dec.select_source(zonal, system)}
    for name, rows in decoded.items():
        write_table(_in_period(rows, start, end), os.path.join(out_dir, name))
    t, d = (read_back(spark, rows, os.path.join(out_dir, name)) for name, rows in decoded.items())
    combined, counts = write_combined(spark, t, d, os.path.join(out_dir, "combined"), ARRIVAL_ORDER)
    prov = (dec.source_provenance(zonal, system, sites)
            .join(ingest_ops.source_mismatch(t, d)
                  .select("site", "temperature_source", "demand_source", "mismatch", "message"), "site", "left")
            .join(combined.groupBy("site").agg(F.count(F.lit(1)).alias("combined_rows"),
                                               F.min("timestamp").alias("first_timestamp"),
                                               F.max("timestamp").alias("last_timestamp")), "site", "left"))
    write_table(prov, os.path.join(out_dir, "provenance"))
    write_table(dec.fallback_counts(zonal), os.path.join(out_dir, "fallback_audit"))
    return counts
