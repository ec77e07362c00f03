"""Merging refreshed hours into the stored table, and switching snapshots."""

import datetime as dt
import os

import duckdb
import pytest
from gridstrain.plans import payloads, refresh
from gridstrain.sources import snapshots
from gridstrain.sources.tables import read_table

HOURS = "site string, timestamp timestamp_ntz, temp_f double, demand_mw double"


def hours(spark, rows):
    return spark.createDataFrame([(s, dt.datetime(2024, 5, d, h), t, m) for s, d, h, t, m in rows], HOURS)


def held(spark, root):
    return sorted((r[0], r[1].day, r[1].hour, r[2], r[3]) for r in snapshots.read_day_table(spark, root, hours(spark, []).schema).collect())


def test_merge_replaces_whole_rows_and_only_touched_days(spark, tmp_path):
    root = str(tmp_path / "table")
    stored = [("a", 1, 0, 70.0, 5.0), ("a", 2, 23, 71.0, 6.0), ("b", 2, 23, 72.0, 7.0), ("a", 3, 0, 73.0, 8.0)]
    new = [("a", 2, 23, None, 60.0), ("c", 2, 0, 50.0, 1.0), ("c", 9, 0, 51.0, 2.0)]
    snapshots.create_day_table(hours(spark, stored), root)
    before = dict(line.split("\t") for line in snapshots.read_snapshot(spark, root))
    assert snapshots.merge_day_table(hours(spark, new), root, ["site", "timestamp"]) == {"added": 2, "replaced": 1}
    after = dict(line.split("\t") for line in snapshots.read_snapshot(spark, root))
    wanted = sorted([stored[0], stored[2], stored[3], *new])
    assert held(spark, root) == wanted
    assert {d for d in after if before.get(d) != after[d]} == {"2024-05-02", "2024-05-09"}
    assert snapshots.merge_day_table(hours(spark, new), root, ["site", "timestamp"]) == {"added": 0, "replaced": 3}
    assert held(spark, root) == wanted


def test_a_change_beside_another_fails(spark, tmp_path):
    root = str(tmp_path / "table")
    snapshots.write_snapshot(spark, root, ["one"])
    number = snapshots.snapshot_number(spark, root)
    snapshots.write_snapshot(spark, root, ["two", "three"], number)
    with pytest.raises(RuntimeError, match="another run"):
        snapshots.write_snapshot(spark, root, ["late"], number)
    assert snapshots.read_snapshot(spark, root) == ["two", "three"]
    assert len([n for n in os.listdir(f"{root}/snapshots") if not n.startswith(".")]) == 2


def test_failed_refresh_leaves_the_table(spark, sf_dir, tmp_path):
    root = str(tmp_path / "table")
    snapshots.create_day_table(hours(spark, [("a", 1, 0, 70.0, 5.0)]), root)
    responses, sites = read_table(spark, sf_dir, "payloads"), read_table(spark, sf_dir, "sites")
    with pytest.raises(RuntimeError, match="no site has any hour"):
        refresh.run_refresh(spark, responses, sites, root, str(tmp_path / "out"), "1999-01-01", "1999-01-02")
    with pytest.raises(RuntimeError, match="no responses"):
        refresh.run_refresh(spark, responses.where("false"), sites, root, str(tmp_path / "none"))
    assert held(spark, root) == [("a", 1, 0, 70.0, 5.0)]
