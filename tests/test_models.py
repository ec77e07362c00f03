"""Model fits against numpy, the boosting quality law, and the model store."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridstrain.operators import model as M
from gridstrain.operators.training import train_and_select
from gridstrain.schemas import FEATURES
from gridstrain.sources.store import load_bundle, save_bundle
from gridstrain.sources.tables import read_table


@pytest.fixture(scope="module")
def split(spark, data_root):
    hourly = read_table(spark, f"{data_root}/sf0.01", "hourly_history")
    return M.split_features(hourly).cache()


def _numpy_fit(train):
    X = train[FEATURES].to_numpy(float)
    y = train["demand_mw"].to_numpy(float)
    mu, sd = X.mean(0), X.std(0, ddof=1)
    keep = sd > 0
    Z = (X[:, keep] - mu[keep]) / sd[keep]
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(Z)), Z]), y, rcond=None)
    return lambda Xt: np.column_stack([np.ones(len(Xt)), (Xt[:, keep] - mu[keep]) / sd[keep]]) @ coef


def test_linear_matches_numpy(split):
    model = M.fit_candidate(M.LINEAR, split)
    train = M.train_rows(split).toPandas()
    predict = _numpy_fit(train)
    scored = model.transform(split.filter(F.col("split") == "test")).toPandas()
    expected = predict(scored[FEATURES].to_numpy(float))
    assert np.allclose(scored["prediction"].to_numpy(), expected, rtol=1e-7, atol=1e-4)


def test_linear_handles_collinear_and_constant(spark):
    rows = [(float(h), float(h % 7), 5.0, 0.0, 70.0 + h, 70.0 + h, 70.0 + h, 0.0, 0.0, 1.0,
             1000.0 + 3 * h) for h in range(50)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FEATURES) + ", demand_mw double")
    model = M.fit_least_squares(df)
    pred = [r["prediction"] for r in model.transform(df).collect()]
    assert np.allclose(pred, [1000.0 + 3 * h for h in range(50)], atol=1e-6)


def test_training_run_and_store(spark, split, data_root, tmp_path):
    hourly = read_table(spark, f"{data_root}/sf0.01", "hourly_history")
    # The boosting rounds only change the boosted row, whose quality law is
    # checked with the full default settings in test_boosted_beats_the_mean.
    result = train_and_select(spark, hourly, params=M.BoostingParams(rounds=5))
    rows = {r["model_type"]: r for r in result.results.collect()}
    assert set(rows) == {"linear", "gradient_boosting"}
    assert sum(r["selected"] for r in rows.values()) == 1
    train = M.train_rows(split).toPandas()
    test = split.filter(F.col("split") == "test").toPandas()
    e = test["demand_mw"].to_numpy() - _numpy_fit(train)(test[FEATURES].to_numpy(float))
    y = test["demand_mw"].to_numpy()
    lin = rows["linear"]
    assert lin["n_train"] == len(train) and lin["n_test"] == len(test)
    assert lin["rmse"] == round(float(np.sqrt(np.mean(e ** 2))), 1)
    assert lin["mae"] == round(float(np.mean(np.abs(e))), 1)
    assert abs(lin["r2"] - (1 - np.sum(e ** 2) / np.sum((y - y.mean()) ** 2))) < 1e-4
    path = str(tmp_path / "bundle")
    save_bundle(spark, path, result.models[result.winner], result.calibration, result.metadata)
    bundle = load_bundle(spark, path)
    assert bundle.metadata["model_type"] == result.winner
    seen = M.split_features(hourly).agg(F.min("demand_mw"), F.max("demand_mw")).first()
    assert bundle.metadata["demand_range"] == list(seen)
    before = result.models[result.winner].transform(split).select("prediction").collect()
    after = bundle.model.transform(split).select("prediction").collect()
    assert before == after
    assert {r["site"] for r in result.left_out.collect()} == {"BYS-00-0003", "RVB-00-0002"}


def test_missing_model_is_a_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved demand model"):
        load_bundle(spark, str(tmp_path / "nowhere"))


def test_boosted_beats_the_mean(spark, split):
    model = M.fit_candidate(M.BOOSTED, split)
    preds = M.test_predictions(model, split)
    mean_train = M.train_rows(split).agg(F.avg("demand_mw")).first()[0]
    rmse = preds.agg(F.sqrt(F.avg((F.col("demand_mw") - F.col("predicted_demand_mw")) ** 2))).first()[0]
    base = preds.agg(F.sqrt(F.avg((F.col("demand_mw") - F.lit(mean_train)) ** 2))).first()[0]
    assert rmse <= base


def test_backtest_run_writes_log_and_outbox(spark, split, data_root, tmp_path):
    from gridstrain.operators.analysis import risk_thresholds
    from gridstrain.plans.models import run_backtest
    from gridstrain.sources.store import ModelBundle
    d = f"{data_root}/sf0.01"
    hourly = read_table(spark, d, "hourly_history")
    sites = read_table(spark, d, "sites")
    bundle = ModelBundle(M.fit_candidate(M.LINEAR, split), risk_thresholds(hourly), {})
    out = str(tmp_path / "backtest")
    decided = run_backtest(spark, hourly, bundle, read_table(spark, d, "risk_calibration"), sites, out)
    assert decided.count() == hourly.count()
    lines = spark.read.parquet(f"{out}/decision_log").toPandas().sort_values("seq")
    assert not (lines.groupby("site")["line"].shift() == lines["line"]).any()
    outbox = spark.read.parquet(f"{out}/outbox")
    sent = decided.filter("alert_sent")
    channels = {r["site"]: r["n"] for r in outbox.groupBy("site").agg(F.countDistinct("channel").alias("n")).collect()}
    assert outbox.count() == sum(channels.get(r["site"], 0) for r in sent.select("site").collect())
    assert decided.filter(F.col("alert_sent") & ~F.col("alert_triggered")).count() == 0
