"""Writing runs: outputs exist, read back equal to the jobs, and failures are clear."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F
from gridstrain.operators import ingest as ingest_ops
from gridstrain.plans import payloads
from gridstrain.plans.ingest import run_build_combined
from gridstrain.sources.tables import read_table


def test_build_combined_run(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.01"
    t, dm = read_table(spark, d, "temperature_feed"), read_table(spark, d, "demand_feed")
    out = str(tmp_path / "ingest")
    result = run_build_combined(spark, t, dm, out)
    combined = spark.read.parquet(os.path.join(out, "combined"))
    assert result["combined_rows"] == combined.count() == ingest_ops.build_combined(t, dm).count()
    assert result["dropped_incomplete"] == 0
    prov = {r["site"]: r for r in spark.read.parquet(os.path.join(out, "provenance")).collect()}
    sites = {r["site"] for r in t.select("site").union(dm.select("site")).distinct().collect()}
    assert set(prov) == sites
    mismatch = {r["site"]: r["mismatch"] for r in ingest_ops.source_mismatch(t, dm).collect()}
    assert all(prov[s]["mismatch"] == mismatch[s] for s in sites)
    for s, row in prov.items():
        n = combined.filter(F.col("site") == s).count()
        assert row["combined_rows"] == n


def test_build_combined_run_fails_without_alignment(spark, tmp_path):
    t = spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 1), "x", 70.0, 21.1, "open_meteo", dt.datetime(2024, 1, 1))],
                              "seq long, site string, timestamp timestamp_ntz, location string, temp_f double, "
                              "temp_c double, source string, received_at timestamp_ntz")
    d = spark.createDataFrame([(2, "a", dt.datetime(2024, 1, 2), "R", "R", 900.0, dt.datetime(2024, 1, 2))],
                              "seq long, site string, timestamp timestamp_ntz, region string, "
                              "region_source string, demand_mw double, received_at timestamp_ntz")
    with pytest.raises(RuntimeError, match="no site has any hour"):
        run_build_combined(spark, t, d, str(tmp_path / "ingest"))


def test_ingest_from_payloads_run(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.1"
    out = str(tmp_path / "ingest")
    p, s = read_table(spark, d, "payloads"), read_table(spark, d, "sites")
    result = payloads.run_ingest_from_payloads(spark, p, s, out)
    combined = spark.read.parquet(os.path.join(out, "combined"))
    assert result["combined_rows"] == combined.count() == payloads.ingest_from_payloads(spark, d).count()
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.count() == payloads.quarantine_bad_input(spark, d).count()
    prov = spark.read.parquet(os.path.join(out, "provenance"))
    assert prov.filter(F.col("demand_provider").isNull() & (F.col("zonal_rows") + F.col("system_rows") > 0)).count() == 0


def test_ingest_period_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = payloads.ingest_from_payloads(spark, d, "2024-05-03", "2024-05-04")
    lo, hi = rows.agg(F.min("timestamp"), F.max("timestamp")).first()
    assert lo >= dt.datetime(2024, 5, 3) and hi <= dt.datetime(2024, 5, 4, 23, 59, 59)


def _by_site(rows):
    """Figures to nine digits: the order of partial sums may change the last ones."""
    return {r["site"]: re.sub(r"\d+\.\d+(e-?\d+)?", lambda n: f"{float(n[0]):.9g}", str(r)) for r in rows.collect()}


def test_csv_round_trip(spark, data_root, tmp_path):
    from gridstrain.sources.tables import read_observations, write_table
    d = f"{data_root}/sf0.01"
    hourly = read_table(spark, d, "hourly_history")
    path = str(tmp_path / "combined_csv")
    write_table(hourly, path, fmt="csv")
    back = read_observations(spark, path, fmt="csv")
    a = sorted(tuple(r) for r in back.collect())
    b = sorted(tuple(r) for r in read_observations(spark, os.path.join(d, "hourly_history.parquet")).collect())
    assert a == b


def test_feature_drop_count(spark, data_root):
    from gridstrain.plans.models import count_dropped_features
    d = f"{data_root}/sf0.01"
    metrics = count_dropped_features(spark, d)
    hourly = read_table(spark, d, "hourly_history")
    per_site = [r["n"] for r in hourly.groupBy("site").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert metrics["rows"] == hourly.count()
    assert metrics["dropped_missing_features"] == sum(min(n, 24) for n in per_site)


def test_missing_report_reads_as_none(spark, tmp_path):
    from gridstrain.sources.tables import read_report
    assert read_report(spark, str(tmp_path / "no_report"), "site string") is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_provenance_from_hours_equals_that_from_feeds(spark, data_root, folder):
    t, d = (read_table(spark, f"{data_root}/{folder}", n) for n in ("temperature_feed", "demand_feed"))
    wanted = ingest_ops.provenance(t, d, ingest_ops.build_combined(t, d), ingest_ops.source_mismatch(t, d))
    found = ingest_ops.provenance_of_hours(ingest_ops.observed_hours(t, d)).select(wanted.columns)
    empty = {"temperature_sources": [], "demand_sources": []}
    rows = [sorted((str({k: v or empty.get(k, v) for k, v in r.asDict().items()}) for r in table.collect())) for table in (found, wanted)]
    assert rows[0] == rows[1] and rows[0]
