"""The run of all layers: its summary agrees with what each layer wrote."""

import duckdb
import pytest

from gridstrain.operators.model import BoostingParams
from gridstrain.plans.full_run import run_all_layers
from gridstrain.sources.store import load_bundle
from gridstrain.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_of_all_layers(spark, data_root, tmp_path, folder):
    feeds = [read_table(spark, f"{data_root}/{folder}", n) for n in ("temperature_feed", "demand_feed", "sites")]
    found = run_all_layers(spark, *feeds, str(tmp_path), BoostingParams(rounds=3)).toPandas()
    wanted = duckdb.sql(f"""
        with h as (select *, row_number() over (partition by site order by timestamp) as i from '{tmp_path}/ingest/combined/*.parquet'),
        s as (select site, count(*) n, min(timestamp) a, max(timestamp) b, case when count(*) >= 24 then corr(temp_f, demand_mw) end r,
              min(demand_mw) filter (i > 24) low, max(demand_mw) filter (i > 24) high from h group by site),
        d as (select site, count(*) n, count(*) filter (alert_triggered) t, count(*) filter (alert_sent) x from '{tmp_path}/replay/decisions/*.parquet' group by site)
        select site, s.n, a, b, r, greatest(s.n - 24, 0), s.n >= 124, low, high, t, x from s join d using (site) where d.n = s.n order by site""").df()
    found = found.sort_values("site").reset_index(drop=True)
    assert len(found) == len(wanted) and found["trained"].any()
    for ours, theirs in zip(found.columns, wanted.columns):
        a, b = found[ours], wanted[theirs]
        same = (a - b).abs() <= 1e-9 * b.abs() + 1e-9 if ours in ("pearson_r", "demand_min", "demand_max") else a == b
        assert (same | (a.isna() & b.isna())).all(), ours
    channels = {r["site"]: r["channels"] for r in feeds[2].collect()}
    for r in found.itertuples():
        known = not channels.get(r.site) or {"log", "slack"} & set(channels[r.site])
        assert r.n_sent <= r.n_triggered <= r.n_hours and (r.n_sent == 0) == (r.n_triggered == 0 or not known)
    assert load_bundle(spark, str(tmp_path / "model")).metadata["n_train"] > 0


def test_too_little_data_is_an_error(spark, sf_dir, tmp_path):
    feeds = [read_table(spark, sf_dir, n) for n in ("temperature_feed", "demand_feed", "sites")]
    first = feeds[0].agg({"timestamp": "min"}).first()[0]
    short = [f.where(f["timestamp"] < str(first.replace(day=first.day + 2))) for f in feeds[:2]]
    with pytest.raises(RuntimeError, match="needed for training"):
        run_all_layers(spark, *short, feeds[2], str(tmp_path))
