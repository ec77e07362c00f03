"""Responses with stray or broken parts: good entries survive, the rest is rejected with a reason.

All bodies here are made up for the test, broken ones included.
"""

import collections
import datetime as dt

import pytest

from gridstrain import schemas
from gridstrain.operators import rejects
from gridstrain.plans import payloads as jobs
from gridstrain.sources import payloads as dec
from gridstrain.sources.tables import read_table
from tests import brute_payloads as brute
from tests.test_payloads import _close_rows

HOUR = dt.datetime(2024, 5, 1)
ZONAL = '{"data":[{"OprDt":"2024-05-01","HourEnding":"2","TOTAL":7},"junk",null,5,{"OprDt":"2024-05-01","HourEnding":"3","TOTAL":8}]}'
SYSTEM = '{"response":{"data":[{"period":"2024-05-01T05","value":"9"},"junk",[1],{"period":"2024-05-01T06","value":10}]}}'
TILES = '{"data":{"status":"completed","result":{"map_data":{"features":["junk",{"properties":"x"},{"properties":{"temp":20}}]}}}}'
WEATHER = '{"hourly":{"time":["%s"],"temperature_2m":[70]}}'


def landed(spark, rows):
    return spark.createDataFrame(
        [(i, "A", provider, HOUR, HOUR, HOUR, 200, body) for i, (provider, body) in enumerate(rows)], schemas.PAYLOADS)


@pytest.fixture(scope="module")
def sites(spark, odd_dir):
    return read_table(spark, odd_dir, "sites").limit(0)


def test_good_entries_survive_stray_ones(spark, sites):
    rows = landed(spark, [("ercot", ZONAL), ("eia", SYSTEM), ("fortyguard", TILES), ("open_meteo", WEATHER % "2024-05-01T00:00")])
    assert sorted(r["demand_mw"] for r in dec.decode_zonal_load(rows, sites).collect()) == [7.0, 8.0]
    assert sorted(r["demand_mw"] for r in dec.decode_system_load(rows, sites).collect()) == [9.0, 10.0]
    assert [r["temp_c"] for r in dec.decode_heatmap_tiles(rows, sites).collect()] == [20.0]
    assert [r["temp_f"] for r in dec.decode_hourly_weather(rows, sites).collect()] == [70.0]
    assert dec.quarantine_bad_input(rows).count() == 0


@pytest.mark.parametrize("provider,body,reason", [
    ("ercot", ZONAL + " trailing", "bad_json"), ("ercot", ZONAL + ZONAL, "bad_json"), ("eia", SYSTEM + ",{}", "bad_json"),
    ("eia", "[1]", "bad_json"), ("eia", SYSTEM[:-1], "bad_json"), ("ercot", " ", "empty_body"),
    ("open_meteo", WEATHER % "2024-05", "bad_time"), ("open_meteo", WEATHER % "2024-05-01", "bad_time")])
def test_broken_bodies_are_rejected_with_a_reason(spark, sites, provider, body, reason):
    rows = landed(spark, [(provider, body)])
    assert [r["reason"] for r in dec.quarantine_bad_input(rows).collect()] == [reason]
    for decode in (dec.decode_zonal_load, dec.decode_system_load, dec.decode_hourly_weather):
        assert decode(rows, sites).count() == 0


@pytest.fixture(scope="module")
def backlog(spark, data_root):
    folder = f"{data_root}/sf0.01"
    return [{**r.asDict(), "landing": name} for name in ("payloads", "payload_backlog")
            for r in read_table(spark, folder, name).collect()]


def test_backlog_is_rejected_like_row_by_row(spark, data_root, backlog):
    rows = read_table(spark, f"{data_root}/sf0.01", "payload_backlog")
    own = [r for r in backlog if r["landing"] == "payload_backlog"]
    _close_rows([tuple(r) for r in dec.quarantine_bad_input(rows).collect()], brute.quarantine(own))


def judged(backlog):
    """Each response once, with its reason or none."""
    out = {}
    for row in backlog:
        bad = brute.quarantine([row])
        out[row["landing"], row["seq"]] = {**row, "reason": bad[0][4] if bad else None}
    return list(out.values())


def test_rejects_by_reason(spark, data_root, backlog):
    want = collections.Counter((r["site"], r["provider"], r["reason"]) for r in judged(backlog) if r["reason"])
    landed_by = collections.Counter((r["site"], r["provider"]) for r in judged(backlog))
    got = jobs.ingest_rejects_by_reason(spark, f"{data_root}/sf0.01").collect()
    assert {(r["site"], r["provider"], r["reason"]): r["rejected"] for r in got} == want
    assert all(r["landed"] == landed_by[r["site"], r["provider"]] for r in got)


def test_refetch_ranges(spark, data_root, backlog):
    hour = dt.timedelta(hours=1)
    passed, failed = set(), collections.defaultdict(list)
    for r in judged(backlog):
        if r["provider"] not in dec.PROVIDERS:
            continue
        h = r["requested_start"].replace(minute=0, second=0, microsecond=0)
        h += hour if h < r["requested_start"] else dt.timedelta()
        while h <= r["requested_end"]:
            if r["reason"]:
                failed[r["site"], r["provider"], h].append(r)
            else:
                passed.add((r["site"], r["provider"], h))
            h += hour
    runs = []
    for site, provider, h in sorted(set(failed) - passed):
        if not (runs and runs[-1][:2] == [site, provider] and runs[-1][3] + hour == h):
            runs.append([site, provider, h, h, {}])
        runs[-1][3] = h
        runs[-1][4].update({(r["landing"], r["seq"]): r for r in failed[site, provider, h]})
    want = {(s, p, a, b, len(rs), min((-r["received_at"].timestamp(), r["reason"]) for r in rs.values())[1]) for s, p, a, b, rs in runs}
    got = jobs.refetch_ranges(spark, f"{data_root}/sf0.01").collect()
    assert {(r["site"], r["provider"], r["start_hour"], r["end_hour"], r["attempts"], r["last_reason"]) for r in got} == want
    assert all(r["n_hours"] == (r["end_hour"] - r["start_hour"]) / hour + 1 for r in got)


def test_judged_responses_keep_tables_apart(spark):
    rows = landed(spark, [("ercot", "x")])
    assert rejects.judged_responses({"a": rows, "b": rows.union(rows)}).count() == 2


def test_refetch_hours_do_not_depend_on_the_session_time_zone(spark):
    """02:00 on 10 March 2024 does not exist in New York."""
    hour = dt.datetime(2024, 3, 10, 2)
    failed = spark.createDataFrame([(1, "a", "ercot", hour - dt.timedelta(minutes=30), hour + dt.timedelta(minutes=59), hour, "empty_body", "payloads")],
                                   "seq long, site string, provider string, requested_start timestamp_ntz, requested_end timestamp_ntz, "
                                   "received_at timestamp_ntz, reason string, landing string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = rejects.refetch_ranges(failed).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r["start_hour"], r["end_hour"], r["n_hours"]) for r in found] == [(hour, hour, 1)]
