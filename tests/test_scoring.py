"""Scoring with a fixed model, against values worked out by hand.

The model predicts 1,000 MW plus 100 MW per °F. With the knots 8,000, 9,000,
10,000 and 11,000 MW every segment of the score is easy to follow.
"""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from gridstrain import schemas
from gridstrain.functions.time import calendar_columns
from gridstrain.operators import logs, scoring

DAY = dt.datetime(2024, 7, 1)


@pytest.fixture(scope="module")
def model(spark):
    return PipelineModel(stages=[SQLTransformer(statement="SELECT *, 1000 + 100 * temp_f AS prediction FROM __THIS__")])


@pytest.fixture(scope="module")
def calibration(spark):
    return spark.createDataFrame([("a", 8000.0, 9000.0, 10000.0, 11000.0), ("b", 8000.0, 9000.0, 10000.0, 11000.0)],
                                 "site string, p50 double, p75 double, p90 double, p95 double")


def hourly(spark, rows):
    cal = calendar_columns(F.col("timestamp"))
    return spark.createDataFrame([(s, DAY + dt.timedelta(hours=h), t, m) for s, h, t, m in rows],
                                 "site string, timestamp timestamp_ntz, temp_f double, demand_mw double").select(
        "*", *[cal[c].alias(c) for c in ("hour", "day_of_week", "month")])


def site_rows(spark, rows):
    """Registry rows of ``site, alert_threshold, cooldown_minutes, channels``; the rest is null."""
    table = spark.createDataFrame(rows, "site string, alert_threshold double, cooldown_minutes int, channels array<string>")
    return table.select(*[F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SITES])


def test_score_observations(spark, model, calibration):
    rows = hourly(spark, [("a", 0, 40.0, 1.0), ("a", 1, 75.0, 1.0), ("a", 1, 75.0, 1.0), ("a", 2, 85.0, 1.0), ("a", 3, 130.0, 1.0), ("new", 0, 115.0, 1.0)])
    found = {(r["site"], r["timestamp"].hour): (r["predicted_demand_mw"], r["risk_score"], r["risk_level"])
             for r in scoring.score_observations(rows, model, calibration).collect()}
    assert found == {("a", 0): (5000.0, 18.8, "normal"), ("a", 1): (8500.0, 45.0, "normal"), ("a", 2): (9500.0, 70.0, "high"),
                     ("a", 3): (14000.0, 100.0, "critical"), ("new", 0): (12500.0, 45.0, "normal")}


def test_forecast_follows_the_daily_wave(spark, model, calibration):
    rows = hourly(spark, [("a", 3, 55.0, 1.0), ("a", 14, 90.0, 1.0)])
    found = {r["forecast_hour"]: r for r in scoring.forecast_risk(rows, model, calibration, DAY + dt.timedelta(hours=15, minutes=30)).collect()}
    assert sorted(found) == list(range(24))
    picked = {h: (found[h]["timestamp"], found[h]["temp_f"], found[h]["predicted_demand_mw"], found[h]["risk_score"], found[h]["risk_level"]) for h in (0, 9, 21)}
    # From 15:00 to midnight the wave falls from sin(135°) to -1, and to noon it rises to 1; it is worth 8 °F.
    assert picked == {0: (DAY + dt.timedelta(hours=15), 90.0, 10000.0, 80.0, "high"),
                      9: (DAY + dt.timedelta(hours=24), 76.3, 8634.3, 49.0, "normal"),
                      21: (DAY + dt.timedelta(hours=36), 92.3, 10234.3, 82.3, "high")}


def test_replay_sends_what_the_cooldown_admits(spark, model, calibration):
    rows = hourly(spark, [("a", 0, 85.0, 9000.4), ("a", 0.5, 86.0, 0.0), ("a", 1, 85.0, 1.0), ("a", 2, 84.0, 1.0), ("b", 0, 90.0, 1.0), ("b", 1, 95.0, 1.0)])
    sites = site_rows(spark, [("a", None, None, None), ("b", 85.0, 60, ["pager"])])
    found = {(r["site"], r["time_text"][-5:]): (r["risk_score"], r["alert_triggered"], r["alert_sent"], r["actual_demand_mw"])
             for r in scoring.backtest_decisions(rows, model, calibration, sites).collect()}
    assert found == {("a", "00:00"): (70.0, True, True, 9000.0), ("a", "00:30"): (72.0, True, False, None), ("a", "01:00"): (70.0, True, True, 1.0),
                     ("a", "02:00"): (68.0, False, False, 1.0), ("b", "00:00"): (80.0, False, False, 1.0), ("b", "01:00"): (85.0, True, False, 1.0)}


def test_sites_without_log_lines_are_scored_again(spark, model, calibration):
    rows = hourly(spark, [("a", 0, 90.0, 1.0), ("b", 0, 70.0, 1.0), ("b", 1, 85.0, 1.0), ("b", 2, 75.0, 1.0)])
    feed = spark.createDataFrame([("a", "decision", 1, 5, "x")], "site string, kind string, rank int, seq long, line string")
    found = scoring.rescored_feed(rows, model, calibration, site_rows(spark, []), feed, decisions_n=2).collect()
    assert sorted((r["site"], r["kind"], r["rank"], r["line"]) for r in found) == [
        ("b", "alert", 1, "[2024-07-01 01:00] ALERT | temp=85.0°F | demand≈9,500MW | risk=70.0 | level=high"),
        ("b", "decision", 1, "[2024-07-01 02:00] ok | temp=75.0°F | demand≈8,500MW | risk=45.0 | level=normal"),
        ("b", "decision", 2, "[2024-07-01 01:00] ALERT | temp=85.0°F | demand≈9,500MW | risk=70.0 | level=high")]


def test_lines_without_the_layout_are_counted(spark):
    good = "[2024-07-01 02:00] ok | temp=75.0°F | demand≈8,500MW | risk=45.0 | level=normal"
    # Made-up log lines: one whole, one cut off, one with an impossible date, one of a stack trace.
    lines = [good, good[:40], good.replace("07-01", "02-30"), "  File \"agent.py\", line 3"]
    log = spark.createDataFrame([(i, "a", line) for i, line in enumerate(lines)] + [(9, "b", good)], "seq long, site string, line string")
    assert {r["site"]: (r["lines"], r["unparsed"]) for r in logs.unparsed_line_counts(log).collect()} == {"a": (4, 3), "b": (1, 0)}
