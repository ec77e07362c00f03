"""Spark decoders equal row-by-row Python decoders over the landed payloads."""

import math

import pytest

from gridstrain.plans import payloads as jobs
from gridstrain.sources.tables import read_table
from tests import brute_payloads as brute


def _close_rows(got, exp):
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} expected"
    def key(r):
        return tuple("" if v is None else str(v) for v in r[:3])

    for a, b in zip(sorted(got, key=key), sorted(exp, key=key)):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def raw(spark, folder):
    payloads = [r.asDict() for r in read_table(spark, folder, "payloads").collect()]
    sites = [r.asDict() for r in read_table(spark, folder, "sites").collect()]
    return payloads, sites


@pytest.mark.parametrize("job,ref", [
    (jobs.decode_zonal_load, brute.zonal),
    (jobs.decode_system_load, brute.system),
    (jobs.decode_hourly_weather, brute.weather),
    (jobs.decode_heatmap_tiles, brute.tiles),
])
def test_decoder_matches_python(spark, folder, raw, job, ref):
    got = [tuple(r) for r in job(spark, folder).collect()]
    _close_rows(got, ref(*raw))


def test_quarantine_matches_python(spark, folder, raw):
    got = [tuple(r) for r in jobs.quarantine_bad_input(spark, folder).collect()]
    _close_rows(got, brute.quarantine(raw[0]))


def test_select_source_never_mixes(spark, folder, raw):
    chosen = jobs.select_source(spark, folder)
    per_site = {r["site"]: r["n"] for r in chosen.groupBy("site").agg(
        __import__("pyspark.sql.functions", fromlist=["x"]).countDistinct("provider").alias("n")).collect()}
    assert all(n == 1 for n in per_site.values())
    zonal = brute.zonal(*raw)
    zonal_sites = {r[1] for r in zonal}
    expected = [r[:2] + ("ercot",) + r[2:] for r in zonal] + [
        r[:2] + ("eia",) + r[2:] for r in brute.system(*raw) if r[1] not in zonal_sites]
    got = [tuple(r) for r in chosen.collect()]
    _close_rows(got, expected)
