"""Streaming jobs equal their batch counterparts, across batch borders and restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridstrain import schemas
from gridstrain.operators import alerts, ingest, logs
from gridstrain.operators.polls import latest_readings, poll_revisions
from gridstrain.plans import streams
from gridstrain.sources import payloads as dec
from gridstrain.sources.tables import read_table
from gridstrain.streaming import jobs
from gridstrain.streaming.core import latest_revision, read_batches, run_available, stream_table
from tests.compare import _close


def land_in_parts(src: str, dest: str, parts: int, first: int, last: int) -> None:
    """Copy rows of ``src`` in file order into ``parts`` files; write parts
    ``first`` .. ``last - 1`` into ``dest`` (file order is arrival order)."""
    table = pq.read_table(src)
    n = table.num_rows
    size = -(-n // parts)
    os.makedirs(dest, exist_ok=True)
    for i in range(first, last):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        # The file source takes new files oldest first; give each part its own
        # modification time so parts written within a millisecond keep order.
        stamp = 1_700_000_000 + i
        os.utime(path, (stamp, stamp))


def _multiset(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple(str(v) for v in r))


def _same(a, b):
    assert len(a) == len(b), f"{len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def _two_runs(spark, tables, name, tmp_path, run):
    """Land half the parts, run, land the rest, run again on the same checkpoint."""
    landing = str(tmp_path / "landing")
    src = os.path.join(tables, f"{name}.parquet")
    land_in_parts(src, landing, 6, 0, 3)
    run(stream_table(spark, landing, schemas.TABLES[name], 1))
    land_in_parts(src, landing, 6, 3, 6)
    return run(stream_table(spark, landing, schemas.TABLES[name], 1))


def test_drop_repeats_stream_equals_batch(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    got = _two_runs(spark, tables, "decision_log", tmp_path, lambda s: streams.run_drop_repeats(spark, s, out))
    exp = logs.drop_repeated_decisions(read_table(spark, tables, "decision_log"))
    _same(_multiset(got, ["seq", "site", "line"]), _multiset(exp, ["seq", "site", "line"]))


def _seq_order_fold(spark, tables):
    """Per site in seq order, each request once, the cooldown rule as stated."""
    return _fold(read_table(spark, tables, "alert_requests").dropDuplicates(["seq"]).toPandas(), read_table(spark, tables, "sites"))


def _fold(req, sites):
    settings = {r["site"]: r for r in alerts.site_alert_settings(sites).collect()}
    out = []
    for site, rows in req.sort_values("seq").groupby("site"):
        s = settings.get(site)
        cooldown = 60 if s is None else s["cooldown_minutes"]
        admits = True if s is None else s["admits"]
        last = None
        for r in rows.itertuples():
            t = r.requested_at.to_pydatetime()
            if not admits:
                out.append((r.seq, site, False, None))
            elif cooldown == 0 or last is None or (t - last).total_seconds() >= cooldown * 60:
                out.append((r.seq, site, True, None))
                last = t
            else:
                out.append((r.seq, site, False, cooldown - (t - last).total_seconds() / 60))
    return sorted(out, key=lambda r: tuple(str(v) for v in r))


def test_cooldown_stream_equals_seq_order_fold(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    sites = read_table(spark, tables, "sites")
    got = _two_runs(spark, tables, "alert_requests", tmp_path,
                    lambda s: streams.run_alert_cooldown(spark, s, sites, out))
    _same(_multiset(got, ["seq", "site", "admitted", "minutes_remaining"]), _seq_order_fold(spark, tables))


def test_decode_stream_equals_batch(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.1"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    sites = read_table(spark, tables, "sites")

    def run(s):
        run_available(jobs.start_decode_payloads(s, sites, out, ck))

    _two_runs(spark, tables, "payloads", tmp_path, run)
    got = read_batches(spark, os.path.join(out, "decoded")).drop("batch")
    payloads = read_table(spark, tables, "payloads")
    _same(_multiset(got, jobs.DECODED_COLUMNS), _multiset(jobs.decode_all(payloads, sites), jobs.DECODED_COLUMNS))
    rej = read_batches(spark, os.path.join(out, "rejects")).drop("batch")
    cols = ["seq", "site", "provider", "received_at", "reason"]
    _same(_multiset(rej, cols), _multiset(dec.quarantine_bad_input(payloads), cols))


def test_latest_reading_stream_equals_batch(spark, tables, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run(s):
        run_available(jobs.start_monitoring(spark, s, out, ck))

    _two_runs(spark, tables, "temperature_feed", tmp_path, run)
    got = latest_revision(read_batches(spark, os.path.join(out, "readings")), ["site", "poll_time"])
    exp = latest_readings(ingest.clean_temperature(read_table(spark, tables, "temperature_feed")))
    cols = ["site", "poll_time", "reading_time", "temp_f", "hour", "day_of_week", "month"]
    _same(_multiset(got, cols), _multiset(exp, cols))


def test_poll_revisions_do_not_depend_on_batches(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    got = _two_runs(spark, tables, "temperature_feed", tmp_path, lambda s: streams.run_poll_revisions(s, out))
    exp = poll_revisions(ingest.clean_temperature(read_table(spark, tables, "temperature_feed")))
    assert exp.where("revisions > 0").count() and exp.where("filled_late").count()
    _same(_multiset(got, exp.columns), _multiset(exp, exp.columns))


def test_hourly_temperature_stream_closes_hours(spark, tables):
    got = streams.stream_hourly_temperature(spark, tables)
    batch = ingest.hourly_temperature(ingest.clean_temperature(read_table(spark, tables, "temperature_feed")))
    joined = got.join(batch.withColumnRenamed("temp_f", "b"), ["site", "timestamp"])
    assert got.count() > 0
    assert joined.filter(F.abs(F.col("temp_f") - F.col("b")) < 1e-9).count() == got.count()
    # All but the hours within the delay of the latest reading have closed.
    assert batch.count() - got.count() <= 4 * batch.select("site").distinct().count()


def test_decisions_stream_equals_batch(spark, tables, tmp_path):
    from gridstrain.operators import model as M
    from gridstrain.operators.analysis import risk_thresholds
    hourly = read_table(spark, tables, "hourly_history")
    model = M.fit_candidate(M.LINEAR, M.split_features(hourly))
    calibration, sites = risk_thresholds(hourly), read_table(spark, tables, "sites")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run(s):
        run_available(jobs.start_monitoring(spark, s, out, ck, model, calibration, sites))

    _two_runs(spark, tables, "temperature_feed", tmp_path, run)
    got = latest_revision(read_batches(spark, os.path.join(out, "decisions")), ["site", "poll_time"])
    polls = latest_readings(ingest.clean_temperature(read_table(spark, tables, "temperature_feed")))
    exp = jobs.stream_decisions_of(polls, model, calibration, sites)
    cols = exp.columns
    _same(_multiset(got, cols), _multiset(exp, cols))
    lines = read_batches(spark, os.path.join(out, "decision_lines")).toPandas().sort_values(["site", "batch", "poll_time"])
    assert not (lines.groupby("site")["line"].shift() == lines["line"]).any()


def test_align_stream_emits_closed_aligned_hours(spark, tables):
    got = streams.stream_align_hourly(spark, tables)
    batch = ingest.build_combined(read_table(spark, tables, "temperature_feed"),
                                  read_table(spark, tables, "demand_feed"))
    n = got.count()
    assert n > 0
    assert got.join(batch, ["site", "timestamp"], "left_anti").count() == 0
    close = (got.alias("g").join(batch.alias("b"), ["site", "timestamp"])
             .filter((F.abs(F.col("g.temp_f") - F.col("b.temp_f")) < 1e-9)
                     & (F.abs(F.col("g.demand_mw") - F.col("b.demand_mw")) < 1e-9)).count())
    assert close == n


def test_monitoring_routes_alerts_through_cooldown(spark, tables, tmp_path):
    from gridstrain.operators import model as M
    from gridstrain.operators.analysis import risk_thresholds
    hourly = read_table(spark, tables, "hourly_history")
    model = M.fit_candidate(M.LINEAR, M.split_features(hourly))
    sites = read_table(spark, tables, "sites")
    # Low knots so that decisions trigger alerts.
    calibration = risk_thresholds(hourly).select("site", *[(F.col(c) / 10).alias(c) for c in
                                                         ("p50", "p75", "p90", "p95")])
    out, ck = str(tmp_path / "monitor"), str(tmp_path / "ck")

    def run(s):
        run_available(jobs.start_monitoring(spark, s, out, ck, model, calibration, sites))

    _two_runs(spark, tables, "temperature_feed", tmp_path, run)
    requests = spark.read.parquet(os.path.join(out, "alert_requests"))
    assert requests.select("site", "requested_at").distinct().count() == requests.count() > 0
    verdicts = read_batches(spark, os.path.join(out, "alert_verdicts"))
    got = _multiset(verdicts, ["seq", "site", "admitted", "minutes_remaining"])
    _same(got, _fold(requests.toPandas(), sites))
    outbox = read_batches(spark, os.path.join(out, "outbox"))
    exp = alerts.alert_outbox(requests, verdicts, sites)
    _same(_multiset(outbox, exp.columns), _multiset(exp, exp.columns))


def test_outbox_stream_writes_each_message_once(spark, tables, tmp_path):
    out, sites = str(tmp_path / "out"), read_table(spark, tables, "sites")
    got = _two_runs(spark, tables, "alert_requests", tmp_path, lambda s: streams.run_alert_outbox(s, sites, out))
    requests = read_table(spark, tables, "alert_requests")
    verdicts = spark.createDataFrame(_seq_order_fold(spark, tables), "seq long, site string, admitted boolean, minutes_remaining double")
    exp = alerts.alert_outbox(requests, verdicts, sites)
    assert got.count() == got.select("seq", "channel").distinct().count() > 0
    _same(_multiset(got, exp.columns), _multiset(exp, exp.columns))
