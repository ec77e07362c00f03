"""Properties that must hold for any input."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridstrain.functions.risk import knot, risk_level, risk_score
from gridstrain.operators import alerts, analysis
from gridstrain.sources.tables import read_table

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
knot_values = st.one_of(st.none(), st.just(0.0), st.floats(min_value=1.0, max_value=1e5))


@settings(max_examples=15, deadline=None)
@given(knots=st.tuples(knot_values, knot_values, knot_values, knot_values),
       demands=st.lists(finite, min_size=2, max_size=40))
def test_score_bounded_and_monotone_for_ordered_knots(spark, knots, demands):
    rows = [(float(d),) + tuple(knots) for d in sorted(demands)]
    df = spark.createDataFrame(rows, "d double, p50 double, p75 double, p90 double, p95 double")
    k = [knot(F.col(n), n) for n in ("p50", "p75", "p90", "p95")]
    out = df.select("d", *[c.alias(n) for c, n in zip(k, ("a", "b", "c", "e"))],
                    risk_score(F.col("d"), *k).alias("s")).collect()
    for r in out:
        assert 0.0 <= r["s"] <= 100.0
    if all(out[0][n] < out[0][m] for n, m in (("a", "b"), ("b", "c"), ("c", "e"))):
        scores = [r["s"] for r in out]
        assert all(x <= y + 1e-9 for x, y in zip(scores, scores[1:]))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(min_value=0, max_value=600)),
                min_size=1, max_size=30),
       st.integers(min_value=0, max_value=90))
def test_admitted_alerts_are_a_cooldown_apart(spark, requests, cooldown):
    base = dt.datetime(2024, 6, 1)
    rows = [(i, site, base + dt.timedelta(minutes=m)) for i, (site, m) in enumerate(requests)]
    req = spark.createDataFrame(rows, "seq long, site string, requested_at timestamp_ntz")
    sites = spark.createDataFrame([("a", cooldown, ["log"]), ("b", cooldown, None)],
                                  "site string, cooldown_minutes int, channels array<string>")
    got = alerts.alert_cooldown(req, sites).collect()
    assert len(got) == len(rows)
    for site in ("a", "b"):
        times = sorted(r["requested_at"] for r in got if r["site"] == site and r["admitted"])
        gaps = [(y - x).total_seconds() / 60 for x, y in zip(times, times[1:])]
        assert all(g >= cooldown for g in gaps)
        if any(r["site"] == site for r in got):
            assert times, "the first request of a site is always admitted"


def test_results_ignore_partitioning(spark, data_root):
    hourly = read_table(spark, f"{data_root}/sf0.01", "hourly_history")
    a = sorted(tuple(r) for r in analysis.site_sensitivity(hourly.repartition(1)).collect())
    b = sorted(tuple(r) for r in analysis.site_sensitivity(hourly.repartition(13, "timestamp")).collect())
    assert a == b


def test_a_series_is_unaffected_by_others(spark, data_root):
    hourly = read_table(spark, f"{data_root}/sf0.01", "hourly_history")
    site = "NFK-00-0000"
    alone = analysis.correlation_report(hourly.filter(F.col("site") == site)).first()
    together = analysis.correlation_report(hourly).filter(F.col("site") == site).first()
    assert alone == together
