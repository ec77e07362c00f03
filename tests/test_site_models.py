"""One model per site against numpy on each site's own rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridstrain.operators import boosting, site_models
from gridstrain.operators.model import BoostingParams, split_features
from gridstrain.plans.site_models import load_site_models, run_train_site_models
from gridstrain.schemas import FEATURES
from gridstrain.sources.tables import read_table

FEW = BoostingParams(rounds=12)
FIXED = ["site", "n_train", "n_test", "linear_rmse", "linear_mae", "linear_r2", "demand_min", "demand_max"]


def test_trees_learn_and_cut_at_seen_values():
    rng = np.random.default_rng(0)
    x = np.round(rng.normal(size=(3000, 4)), 1)
    x[:, 2] = 7
    y = np.where(x[:, 0] > 0.5, 10.0, 0.0) + np.where(x[:, 1] > 0, 3.0, 0.0)
    trees = boosting.fit_trees(x, y, rounds=120, depth=2, rate=0.1, subsample=0.8, seed=1)
    assert np.sqrt(np.mean((boosting.predict_trees(trees, x) - y) ** 2)) < 0.5
    assert not (trees.feature[np.isfinite(trees.cut)] == 2).any()
    flat = boosting.fit_trees(x[:, 2:3], y, 3, 4, 0.1, 0.8, 1)
    assert np.abs(boosting.predict_trees(flat, x[:, 2:3]) - y.mean()).max() < 1


@pytest.fixture(scope="module")
def hourly(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "hourly_history")


@pytest.fixture(scope="module")
def trained(spark, hourly, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("site") / "models")
    return path, run_train_site_models(spark, hourly, path, FEW)


def test_each_site_matches_its_own_fit(hourly, trained):
    rows = split_features(hourly).toPandas()
    found = trained[1].results.toPandas().set_index("site")
    assert set(found.index) == set(rows["site"])
    for site, own in rows.groupby("site"):
        train, test = own[own["split"] == "train"], own[own["split"] == "test"]
        x, y = train[FEATURES].to_numpy(float), train["demand_mw"].to_numpy()
        keep = x.std(0) > 1e-9 * np.abs(x).max(0)
        mean, spread = x[:, keep].mean(0), x[:, keep].std(0)
        weights = np.linalg.lstsq((x[:, keep] - mean) / spread, y - y.mean(), rcond=1e-9)[0]
        off = test["demand_mw"].to_numpy() - y.mean() - (test[FEATURES].to_numpy(float)[:, keep] - mean) / spread @ weights
        got, scatter = found.loc[site], ((test["demand_mw"] - test["demand_mw"].mean()) ** 2).sum()
        assert (got["n_train"], got["n_test"]) == (len(train), len(test))
        assert np.allclose([got["linear_rmse"], got["linear_mae"], got["linear_r2"]],
                           [np.sqrt(np.mean(off**2)), np.abs(off).mean(), 1 - (off**2).sum() / scatter], rtol=1e-6)
        assert got["selected"] == ("gradient_boosting" if got["boosted_rmse"] < got["linear_rmse"] else "linear")
        assert (got["demand_min"], got["demand_max"]) == (own["demand_mw"].min(), own["demand_mw"].max())


def test_other_sites_change_nothing(hourly, trained):
    site = trained[1].results.agg(F.max("site")).first()[0]
    alone = site_models.train_sites(hourly.where(F.col("site") == site), FEW).results.toPandas()
    before = trained[1].results.where(F.col("site") == site).toPandas()
    assert np.allclose(alone[FIXED[1:]].to_numpy(float), before[FIXED[1:]].to_numpy(float), rtol=1e-9)
    assert np.isclose(alone["boosted_rmse"][0], before["boosted_rmse"][0])


def test_saved_models_predict_as_measured(spark, hourly, trained):
    models = load_site_models(spark, trained[0])
    test = split_features(hourly).where("split = 'test'").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    off = F.col("demand_mw") - F.col("prediction")
    again = models.predict(test).groupBy("site").agg(F.sqrt(F.avg(off * off)).alias("rmse"), F.count("*").alias("n"))
    rows = again.join(models.results, "site").collect()
    assert len(rows) == models.results.count()
    assert all(r["n"] == r["n_test"] and np.isclose(r["rmse"], min(r["linear_rmse"], r["boosted_rmse"])) for r in rows)
    with pytest.raises(FileNotFoundError, match="run the training job first"):
        load_site_models(spark, trained[0] + "-none")


def test_large_sites_are_trained_in_blocks(hourly, trained, monkeypatch):
    monkeypatch.setattr(site_models, "BLOCK_ROWS", 200)
    split = site_models.train_sites(hourly, FEW)
    assert split.trees.groupBy("site").count().agg(F.max("count")).first()[0] > 2
    both = split.results.select("site", F.col("boosted_rmse").alias("blocks_rmse"), "demand_min", "demand_max").join(
        trained[1].results.select("site", "boosted_rmse"), "site").collect()
    assert all(abs(r["blocks_rmse"] - r["boosted_rmse"]) < 0.1 * (r["demand_max"] - r["demand_min"]) for r in both)
