"""Small built inputs with known answers, including odd rows."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from gridstrain.functions.risk import knot, risk_level, risk_score, season
from gridstrain.functions.time import hour_ending_timestamp, parse_period, resolve_period
from gridstrain.operators import alerts, analysis, features, ingest, logs, scoring
from gridstrain.sources import payloads as dec
from gridstrain.sources.tables import read_table

T0 = dt.datetime(2024, 8, 1)


def test_hour_ending_cases(spark):
    df = spark.createDataFrame([("2023-08-01", "1"), ("2023-08-01", "24"), ("2023-08-01", "25"),
                                ("2023-08-01", "0"), (" 2023-8-1 ", " 01:00 "), ("08/01/2023", "1"),
                                ("2023-08-01", "xx"), ("2023-08-01", ""), ("2023-08-01", "1:00:00")],
                               "d string, h string")
    got = [r[0] for r in df.select(hour_ending_timestamp(F.col("d"), F.col("h"))).collect()]
    assert got == [dt.datetime(2023, 8, 1), dt.datetime(2023, 8, 2), None, None, dt.datetime(2023, 8, 1),
                   None, None, None, dt.datetime(2023, 8, 1)]


def test_parse_period(spark):
    df = spark.createDataFrame([("2024-05-01T00",), ("2024-5-1T7",), ("2024-05-01 T00",), ("2024-05-01T24",),
                                ("2024-02-30T01",), (None,)], "p string")
    got = [r[0] for r in df.select(parse_period(F.col("p"))).collect()]
    assert got == [dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 1, 7), None, None, None, None]


def test_period_bounds():
    lo, hi = resolve_period("2024-06-01", "2024-06-07", None)
    assert (lo, hi) == (dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 7, 23, 59, 59))
    lo, hi = resolve_period(dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 7), None)
    assert hi == dt.datetime(2024, 6, 7)
    lo, hi = resolve_period(None, "2024-06-07", dt.datetime(2024, 7, 1))
    assert (lo, hi) == (dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1))


SCORES = [(-100, 0, "normal"), (5000, 15, "normal"), (10000, 30, "normal"), (11000, 45, "normal"),
          (11500, 52.5, "elevated"), (12000, 60, "elevated"), (13000, 70, "high"), (14000, 80, "high"),
          (14500, 85, "critical"), (15000, 90, "critical"), (18000, 100, "critical"), (30000, 100, "critical")]


def test_score_table(spark):
    df = spark.createDataFrame([(float(d),) for d, _, _ in SCORES], "d double")
    k = [F.lit(v) for v in (10000.0, 12000.0, 14000.0, 15000.0)]
    raw = risk_score(F.col("d"), *k)
    got = df.select(F.round(raw, 6).alias("s"), risk_level(raw).alias("l")).collect()
    for (d, s, lvl), row in zip(SCORES, got):
        assert math.isclose(row["s"], s, abs_tol=1e-6), d
        assert row["l"] == lvl, d


def test_score_defaults_and_missing(spark):
    df = spark.createDataFrame([(12000.0, None, None, None, None), (100.0, 0.0, 0.0, 0.0, 0.0),
                                (None, 1.0, 2.0, 3.0, 4.0), (float("nan"), 1.0, 2.0, 3.0, 4.0)],
                               "d double, p50 double, p75 double, p90 double, p95 double")
    k = [knot(F.col(n), n) for n in ("p50", "p75", "p90", "p95")]
    got = [r[0] for r in df.select(risk_score(F.col("d"), *k)).collect()]
    assert math.isclose(got[0], 42.0) and math.isclose(got[1], 0.3)
    assert got[2] is None and got[3] is None


def test_score_rounds_to_trigger(spark):
    df = spark.createDataFrame([(12996.0,)], "d double")
    k = [F.lit(v) for v in (10000.0, 12000.0, 14000.0, 15000.0)]
    raw = risk_score(F.col("d"), *k)
    row = df.select(F.round(raw, 1).alias("s"), risk_level(raw).alias("l")).first()
    assert row["s"] == 70.0 and row["l"] == "elevated"


def test_season(spark):
    df = spark.createDataFrame([(m,) for m in [12, 1, 2, 3, 5, 6, 8, 9, 11, None]], "m int")
    assert [r[0] for r in df.select(season(F.col("m"))).collect()] == [0, 0, 0, 1, 1, 2, 2, 3, 3, 3]


def _hours(spark, temps, demands, site="s"):
    rows = [(site, T0 + dt.timedelta(hours=i), float(t), float(d)) for i, (t, d) in enumerate(zip(temps, demands))]
    return spark.createDataFrame(rows, "site string, timestamp timestamp_ntz, temp_f double, demand_mw double")


def test_flat_series_has_null_r(spark):
    flat = _hours(spark, [70] * 30, range(30))
    row = analysis.correlation_report(flat).first()
    assert row["pearson_r"] is None and row["pearson_p"] is None and not row["sign_warning"]
    assert analysis.trend_line(flat).count() == 0


def test_rolling_features(spark):
    hourly = _hours(spark, range(30), [1000] * 30).select(
        "*", F.hour("timestamp").alias("hour"), F.weekday("timestamp").alias("day_of_week"),
        F.month("timestamp").alias("month"), F.lit(False).alias("is_weekend"))
    rows = features.feature_rows(hourly).orderBy("timestamp").collect()
    assert sum(r["temp_rolling_24h"] is None for r in rows) == 5
    assert rows[5]["temp_rolling_24h"] == 2.5
    kept = features.build_features(hourly).orderBy("timestamp").collect()
    assert len(kept) == 6
    first = kept[0]
    assert (first["temp_rolling_3h"], first["temp_rolling_24h"], first["temp_delta_6h"],
            first["temp_delta_24h"]) == (23.0, 12.5, 6.0, 24.0)


def test_split_sizes(spark):
    hourly = _hours(spark, [70 + (i % 24) for i in range(2208)], [20000 + i for i in range(2208)]).select(
        "*", F.hour("timestamp").alias("hour"), F.weekday("timestamp").alias("day_of_week"),
        F.month("timestamp").alias("month"), F.lit(False).alias("is_weekend"))
    split = features.chronological_split(features.build_features(hourly))
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 1747, "test": 437}


def test_cooldown_example(spark):
    rows = [(i + 1, "s", T0 + dt.timedelta(minutes=m)) for i, m in enumerate([0, 5, 10, 15, 19, 20])]
    req = spark.createDataFrame(rows, "seq long, site string, requested_at timestamp_ntz")
    sites = spark.createDataFrame([("s", 10, ["log"])], "site string, cooldown_minutes int, channels array<string>")
    got = alerts.alert_cooldown(req, sites).orderBy("seq").collect()
    assert [r["admitted"] for r in got] == [True, False, True, False, False, True]
    assert [r["minutes_remaining"] for r in got] == [None, 5.0, None, 5.0, 1.0, None]


@pytest.mark.parametrize("zone, days", [("UTC", 1), ("America/New_York", 1), ("UTC", alerts.CHUNK_DAYS)])
def test_cooldown_of_an_endless_burst_equals_the_plain_fold(spark, zone, days):
    """Sites that never pause, over many chunks, one with a cooldown longer than a day, across a clock change."""
    start, cooldowns = dt.datetime(2024, 3, 1), {"a": 60, "b": 2000, "c": 7}
    rows = [(i, site, start + dt.timedelta(minutes=7 * i + (i * i) % 5)) for site in cooldowns for i in range(3000)]
    sites = spark.createDataFrame([(s, c, None) for s, c in cooldowns.items()],
                                  "site string, cooldown_minutes int, channels array<string>")
    expected = set()
    for site, cooldown in cooldowns.items():
        last = None
        for seq, _, at in sorted((r for r in rows if r[1] == site), key=lambda r: (r[2], r[0])):
            if last is None or at - last >= dt.timedelta(minutes=cooldown):
                expected.add((site, seq))
                last = at
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        req = spark.createDataFrame(rows, "seq long, site string, requested_at timestamp_ntz")
        got = alerts.alert_cooldown(req, sites, chunk_days=days)
        assert got.count() == len(rows)
        assert {(r["site"], r["seq"]) for r in got.where("admitted").collect()} == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cooldown_zero_and_unknown_channels(spark):
    rows = [(1, "a", T0), (2, "a", T0), (3, "b", T0), (4, "c", T0), (4, "c", T0), (5, "c", T0)]
    req = spark.createDataFrame(rows, "seq long, site string, requested_at timestamp_ntz")
    sites = spark.createDataFrame([("a", 0, None), ("b", None, ["pager"])],
                                  "site string, cooldown_minutes int, channels array<string>")
    got = {r["seq"]: r["admitted"] for r in alerts.alert_cooldown(req, sites).collect()}
    assert got == {1: True, 2: True, 3: False, 4: True, 5: False}


def test_outbox_channels(spark):
    # Made-up alert requests for the test.
    req = spark.createDataFrame(
        [(1, "a", T0, 90.1, 25000.0, 86.0, 70.0, "Oriel Gap", "NORTH"),
         (2, "b", T0, 88.0, 21000.0, None, 70.0, "Red Crossing", "EAST")],
        "seq long, site string, requested_at timestamp_ntz, temp_f double, demand_mw double, "
        "risk_score double, threshold double, location string, region string")
    sites = spark.createDataFrame([("a", 60, ["slack", "pager", "log", "slack"]), ("b", 60, [])],
                                  "site string, cooldown_minutes int, channels array<string>")
    verdicts = alerts.alert_cooldown(req, sites)
    out = {(r["seq"], r["channel"]): r for r in alerts.alert_outbox(req, verdicts, sites).collect()}
    assert set(out) == {(1, "slack"), (1, "log"), (2, "log")}
    assert out[(1, "log")]["severity"] == "CRITICAL" and out[(2, "log")]["severity"] is None
    assert out[(1, "log")]["stamp_text"] == "2024-08-01 00:00 UTC"
    body = json.loads(out[(1, "slack")]["body"])
    assert "Oriel Gap" in body["text"] and "86.0" in body["text"] and "25,000" in body["text"]
    assert "Oriel Gap" in out[(1, "log")]["body"] and "25,000" in out[(1, "log")]["body"]


def test_repeats_and_distinct(spark):
    # Made-up log lines for the test.
    log = spark.createDataFrame([(1, "s", "A"), (2, "s", "A"), (3, "s", "B"), (4, "s", "A"), (5, "s", "  "),
                                 (6, "t", "A")], "seq long, site string, line string")
    kept = [r["seq"] for r in logs.drop_repeated_decisions(log, bucket_width=2).orderBy("seq").collect()]
    assert kept == [1, 3, 4, 5, 6]
    lines = {(r["site"], r["line"]): (r["first_seq"], r["occurrences"]) for r in logs.distinct_log_lines(log).collect()}
    assert lines == {("s", "A"): (1, 3), ("s", "B"): (3, 1), ("t", "A"): (6, 1)}


def test_parse_and_filter_log(spark):
    # Made-up log lines for the test, some deliberately malformed.
    log = spark.createDataFrame([
        (1, "s", "[2024-05-01 13:00] ALERT | temp=88.3°F | demand≈23,456MW | risk=74.2 | level=high"),
        (2, "s", "[2024-05-01 14:00] ok | temp=-1.5°F | demand≈999.5MW | risk=4.0 | level=normal"),
        (3, "s", "[2024-05-01 14:00] ok | temp=88.3F | demand≈23,456MW | risk=4.0 | level=normal"),
        (4, "s", "[2023-05-01 14:00] ALERT | temp=1°F | demand≈1MW | risk=1 | level=x"),
        (5, "s", "Traceback (most recent call last):"),
        (6, "s", "[2024-05-0"),
    ], "seq long, site string, line string")
    parsed = {r["seq"]: r for r in logs.parse_decision_log(log).collect()}
    assert set(parsed) == {1, 2, 4}
    assert parsed[1]["predicted_demand_mw"] == 23456.0 and parsed[1]["alert"] is True
    assert parsed[2]["temp_f"] == -1.5 and parsed[2]["decision_time"] == dt.datetime(2024, 5, 1, 14)
    kept = {r["seq"]: r["is_alert"] for r in logs.filter_log(log, "2024-05-01").collect()}
    assert kept == {1: True, 2: False, 3: False}


def test_zonal_fallback_and_zero(spark):
    # A made-up provider response for the test.
    body = json.dumps({"data": [
        {"OprDt": "2024-08-01", "HourEnding": "01", "TOTAL": 65000},
        {"OprDt": "2024-08-01", "HourEnding": "02", "COAST": 0, "TOTAL": 65000},
        {"OprDt": "2024-08-01", "HourEnding": "03", "COAST": "1,234", "TOTAL": 65000},
        {"OprDt": "2024-08-01", "HourEnding": "04", "COAST": None, "TOTAL": "64000.5"},
    ]})
    payloads = spark.createDataFrame([(1, "s", "ercot", 200, body)],
                                     "seq long, site string, provider string, http_status int, body string")
    sites = spark.createDataFrame([("s", " coast ", "x")], "site string, region string, location string")
    rows = dec.decode_zonal_load(payloads, sites).orderBy("pos").collect()
    assert [(r["demand_mw"], r["region_source"]) for r in rows] == [
        (65000.0, "TOTAL_fallback"), (0.0, "COAST"), (64000.5, "TOTAL_fallback")]
    assert dec.fallback_counts(dec.decode_zonal_load(payloads, sites)).first()["fallback_rows"] == 2


def test_tiles_mean(spark):
    # A made-up heat-tile response for the test.
    body = json.dumps({"data": {"status": "Succeeded", "result": {"map_data": {"features": [
        {"properties": {"temp": 30}}, {"properties": {"temperature": 32, "value": 99}}, {"properties": {}}]}}}})
    payloads = spark.createDataFrame([(1, "s", "fortyguard", 200, body, T0)],
                                     "seq long, site string, provider string, http_status int, body string, "
                                     "requested_start timestamp_ntz")
    sites = spark.createDataFrame([("s", "x", "Here")], "site string, region string, location string")
    row = dec.decode_heatmap_tiles(payloads, sites).first()
    assert (row["temp_c"], row["temp_f"], row["timestamp"]) == (31.0, 87.8, T0)


def test_first_arrival_hides_correction(spark):
    feed = spark.createDataFrame([(1, "s", T0, "R", -5.0), (2, "s", T0, "R", 100.0), (3, "s", T0, "R", 7.0),
                                  (4, "s", T0 + dt.timedelta(hours=1), "R", 50.0)],
                                 "seq long, site string, timestamp timestamp_ntz, region string, demand_mw double")
    assert [r["seq"] for r in ingest.clean_demand(feed).collect()] == [4]


def test_current_conditions_single_row(spark):
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import SQLTransformer
    model = PipelineModel(stages=[SQLTransformer(statement="SELECT *, temp_f * 100 AS prediction FROM __THIS__")])
    hourly = spark.createDataFrame([("s", T0, 130.0, 9000.0, 0, 3, 8)],
                                   "site string, timestamp timestamp_ntz, temp_f double, demand_mw double, "
                                   "hour int, day_of_week int, month int")
    row = scoring.current_conditions(hourly, model, None, None).first()
    assert row["temp_change"] is None and row["predicted_demand_mw"] == 13000.0
    # default knots: 30 + 30 * (13000 - 10000) / (15000 - 10000)
    assert row["risk_score"] == 48.0 and row["risk_level"] == "normal" and row["threshold"] == 70.0
    assert not row["over_threshold"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cooldown_matches_python_fold(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    req = read_table(spark, d, "alert_requests").dropDuplicates(["seq"]).toPandas()
    settings = {r["site"]: r for r in alerts.site_alert_settings(read_table(spark, d, "sites")).collect()}
    expected = {}
    for site, rows in req.sort_values(["requested_at", "seq"]).groupby("site"):
        s = settings.get(site)
        cooldown, admits = (60, True) if s is None else (s["cooldown_minutes"], s["admits"])
        last = None
        for r in rows.itertuples():
            t = r.requested_at.to_pydatetime()
            if not admits:
                expected[r.seq] = (False, None)
            elif cooldown == 0 or last is None or (t - last).total_seconds() >= cooldown * 60:
                expected[r.seq] = (True, None)
                last = t
            else:
                expected[r.seq] = (False, cooldown - (t - last).total_seconds() / 60)
    got = alerts.alert_cooldown(read_table(spark, d, "alert_requests"), read_table(spark, d, "sites")).collect()
    assert len(got) == len(expected)
    for r in got:
        adm, rem = expected[r["seq"]]
        assert r["admitted"] == adm
        assert (rem is None and r["minutes_remaining"] is None) or math.isclose(rem, r["minutes_remaining"])


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_percentiles_within_rank_bound(spark, data_root, folder):
    import numpy as np
    d = f"{data_root}/{folder}"
    hourly = read_table(spark, d, "hourly_history")
    demand = hourly.select("site", "demand_mw").toPandas()
    got = {r["site"]: r for r in analysis.approx_load_percentiles(hourly).collect()}
    for site, rows in demand.groupby("site"):
        values = np.sort(rows["demand_mw"].to_numpy())
        n = len(values)
        for q, name in [(0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.95, "p95")]:
            v = got[site][name]
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert hi >= lo, "not an actual value"
            # When q * n falls between two ranks no value is closer than half a rank.
            slack = max(0.01 * n, 0.5)
            assert lo <= q * n + slack and hi >= q * n - slack, (site, name)


def test_read_observations_requires_columns(spark, tmp_path):
    from gridstrain.sources.tables import read_observations
    path = str(tmp_path / "combined")
    spark.createDataFrame([("s", T0, 80.0)], "site string, timestamp timestamp_ntz, temp_f double") \
        .write.parquet(path)
    with pytest.raises(ValueError, match="demand_mw"):
        read_observations(spark, path)


def test_read_observations_fills_calendar(spark, tmp_path):
    from gridstrain.sources.tables import read_observations
    path = str(tmp_path / "combined")
    spark.createDataFrame([("s", dt.datetime(2024, 8, 3, 5), 80.0, 900.0, 7)],
                          "site string, timestamp timestamp_ntz, temp_f double, demand_mw double, hour int") \
        .write.parquet(path)
    row = read_observations(spark, path).first()
    assert (row["hour"], row["day_of_week"], row["is_weekend"], row["week_of_year"], row["day_of_year"]) == \
        (7, 5, True, 31, 216)


def test_strict_sufficiency_fails(spark):
    hourly = _hours(spark, range(30), range(30))
    rows = analysis.sufficiency_check(hourly).collect()
    assert rows[0]["status"] == "too_few_for_training"
    with pytest.raises(Exception, match="insufficient data"):
        analysis.sufficiency_check(hourly, strict=True).collect()


def test_hour_ending_source_zone(spark):
    df = spark.createDataFrame([("2024-01-15", "1")], "d string, h string")
    got = df.select(hour_ending_timestamp(F.col("d"), F.col("h"), source_tz="America/Chicago")).first()[0]
    assert got == dt.datetime(2024, 1, 15, 6)


def test_time_frame_features_skip_gaps(spark):
    hours = [h for h in range(40) if h not in (20, 21)]
    rows = [("s", T0 + dt.timedelta(hours=h), float(h), 1000.0, h % 24, 3, 8, False) for h in hours]
    hourly = spark.createDataFrame(rows, "site string, timestamp timestamp_ntz, temp_f double, demand_mw double, "
                                         "hour int, day_of_week int, month int, is_weekend boolean")
    got = {r["temp_f"]: r for r in features.feature_rows(hourly, frame="time").collect()}
    assert got[22.0]["temp_rolling_3h"] == 22.0
    assert got[26.0]["temp_delta_6h"] is None and got[27.0]["temp_delta_6h"] is None
    assert got[28.0]["temp_delta_6h"] == 6.0
    assert got[30.0]["temp_delta_24h"] == 24.0
    rows_frame = {r["temp_f"]: r for r in features.feature_rows(hourly).collect()}
    assert rows_frame[22.0]["temp_rolling_3h"] == (18.0 + 19.0 + 22.0) / 3


def test_clock_windows_do_not_depend_on_chunks(spark, data_root):
    hourly = read_table(spark, f"{data_root}/sf0.001", "hourly_history")
    small, whole = (sorted(map(str, features.feature_rows(hourly, frame="time", chunk_rows=n).collect())) for n in (24, 100_000))
    assert small == whole and len(small) == hourly.count()


def test_chunked_windows_equal_whole_series(spark, data_root):
    hourly = read_table(spark, f"{data_root}/sf0.01", "hourly_history")
    cols = ["site", "timestamp", "temp_rolling_3h", "temp_rolling_24h", "temp_delta_6h", "temp_delta_24h"]
    small = sorted(tuple(r) for r in features.build_features(hourly, chunk_rows=30).select(*cols).collect())
    whole = sorted(tuple(r) for r in features.build_features(hourly).select(*cols).collect())
    assert small == whole
    a = {(r["site"]): r["lags"] for r in analysis.series_profile(hourly, chunk_rows=25).collect()}
    b = {(r["site"]): r["lags"] for r in analysis.series_profile(hourly).collect()}
    assert a.keys() == b.keys()
    for site in a:
        assert [(x["lag_hours"], x["n_pairs"], x["pearson_r"]) for x in a[site]] == \
            [(x["lag_hours"], x["n_pairs"], x["pearson_r"]) for x in b[site]]


def test_select_source_priorities(spark):
    cols = "seq long, site string, pos int, timestamp timestamp_ntz, region string, region_source string, demand_mw double"
    zonal = spark.createDataFrame([(1, "a", 0, T0, "Z", "Z", 10.0)], cols)
    system = spark.createDataFrame([(2, "a", 0, T0, "Z", "EIA", 11.0), (3, "b", 0, T0, "Z", "EIA", 12.0)], cols)
    synthetic = spark.createDataFrame([(4, "a", 0, T0, "Z", "Simulated", 1.0), (5, "c", 0, T0, "Z", "Simulated", 2.0)],
                                      cols)
    got = {(r["site"], r["provider"]) for r in dec.select_source(zonal, system, synthetic).collect()}
    assert got == {("a", "ercot"), ("b", "eia"), ("c", "simulated")}


def test_outbox_extras_override(spark):
    req = spark.createDataFrame([(1, "a", T0, 90.0, 2500.0, 75.0, 70.0, "Here", "Z")],
                                "seq long, site string, requested_at timestamp_ntz, temp_f double, demand_mw double, "
                                "risk_score double, threshold double, location string, region string")
    sites = spark.createDataFrame([("a", 60, ["log"])], "site string, cooldown_minutes int, channels array<string>")
    out = alerts.alert_outbox(req, alerts.alert_cooldown(req, sites), sites,
                              extras={"message": F.lit("call the control room")}).first()
    assert out["severity"] == "HIGH" and "call the control room" in out["body"]


def test_line_end_must_be_the_end(spark):
    # Made-up log lines for the test: one ends in a carriage return.
    log = spark.createDataFrame([
        (1, "s", "[2024-05-01 13:00] ok | temp=88.3°F | demand≈23,456MW | risk=54.2 | level=elevated"),
        (2, "s", "[2024-05-01 13:00] ok | temp=88.3°F | demand≈23,456MW | risk=54.2 | level=elevated\r"),
    ], "seq long, site string, line string")
    assert [r["seq"] for r in logs.parse_decision_log(log).collect()] == [1]
    periods = spark.createDataFrame([("2024-05-01T00\n",)], "p string")
    assert periods.select(parse_period(F.col("p"))).first()[0] is None
