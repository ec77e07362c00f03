"""What keeps jobs over many sites cheap: bounded copies, chunks and exact sums over blocks."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gridstrain.operators import alerts, boosting, pooled_trees
from gridstrain.operators import model as M
from gridstrain.operators.polls import poll_revisions
from gridstrain.schemas import FEATURES
from gridstrain.streaming.core import latest_revision


def test_readings_are_copied_to_polls_after_the_exchange(spark):
    at = dt.datetime(2024, 7, 1, 10, 58)
    clean = spark.createDataFrame([("a", 1, at, at)], "site string, seq long, timestamp timestamp_ntz, received_at timestamp_ntz")
    polls = poll_revisions(clean)
    plan = polls._jdf.queryExecution().optimizedPlan().toString()
    assert "poll_time" not in plan[plan.index("RepartitionByExpression"):]
    assert polls.count() == 12


def test_a_year_of_requests_takes_few_folds(spark):
    """Each fold is a call into Python, so their number must not follow the number of days."""
    start = dt.datetime(2024, 1, 1)
    requests = spark.createDataFrame([(i, "a", start + dt.timedelta(hours=12 * i)) for i in range(730)], "seq long, site string, requested_at timestamp_ntz")
    sites = spark.createDataFrame([("a", 60, None)], "site string, cooldown_minutes int, channels array<string>")
    folds = spark.sparkContext.accumulator(0)
    fold = alerts._fold_chunk

    def counted(pdf):
        folds.add(1)
        return fold(pdf)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alerts, "_fold_chunk", counted)
        assert alerts.alert_cooldown(requests, sites).where("admitted").count() == 730
    assert 1 < folds.value <= 13


def test_pooled_trees_equal_trees_of_one_block(spark, monkeypatch, tmp_path):
    """Sums over many blocks give the trees that all rows in one place give, and they survive saving."""
    monkeypatch.setattr(pooled_trees, "BLOCK_ROWS", 100)
    random = np.random.default_rng(5)
    x = random.integers(0, 20, (2000, len(FEATURES))).astype(float)
    y = 3 * x[:, 0] + np.where(x[:, 4] > 9, 50, 0) * (x[:, 7] > 4) + random.random(2000)
    rows = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], ", ".join(f"{c} double" for c in FEATURES) + ", demand_mw double")
    model = M.fit_boosted_trees(rows, M.BoostingParams(rounds=12, depth=3, rate=0.3, subsample=1.0))
    model.write().save(str(tmp_path / "model"))
    found = PipelineModel.load(str(tmp_path / "model")).transform(rows.select(*FEATURES)).toPandas()
    first = boosting.fit_trees(x, y, 1, 3, 1.0, 1.0, 42)
    others = boosting.fit_trees(x, y - boosting.predict_trees(first, x), 11, 3, 0.3, 1.0, 42)
    scored = found[FEATURES].to_numpy(float)
    assert np.allclose(found["prediction"], boosting.predict_trees(first, scored) + boosting.predict_trees(others, scored))
    assert model.transform(rows.limit(1).withColumn("temp_f", F.lit(None).cast("double"))).first()["prediction"] is None


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_least_squares_from_sums_of_many_tasks(spark):
    """A column that never changes gets no weight, and rows without a label don't pull the line."""
    random = np.random.default_rng(3)
    x = random.random((400, 3)) * [1, 50, 0] + [0, 1000, 71.3]
    y = 7 + x @ [3.0, -2.0, 0.0] + random.random(400)
    rows = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, y double").repartition(7)
    model = M.fit_least_squares(rows, ["a", "b", "c"], "y")
    found = model.transform(rows).toPandas()
    design = np.column_stack([np.ones(400), found[["a", "b"]]])
    assert np.allclose(found["prediction"], design @ np.linalg.lstsq(design, found["y"], rcond=None)[0])
    assert "(0.0) * CAST(c AS DOUBLE)" in model.stages[0].getStatement()
    again = M.fit_least_squares(rows.unionByName(rows.withColumn("y", F.lit(None).cast("double"))), ["a", "b", "c"], "y")
    assert np.allclose(again.transform(rows).toPandas()["prediction"].sort_values(), found["prediction"].sort_values(), rtol=1e-2)


def test_one_batch_needs_no_search_for_later_revisions(spark):
    rows = spark.createDataFrame([("a", 1, 0), ("b", 2, 0)], "site string, v int, batch int")
    assert "Window" not in _plan(latest_revision(rows, ["site"]))
    later = latest_revision(rows.unionByName(spark.createDataFrame([("a", 3, 1)], rows.schema)), ["site"])
    assert sorted(map(tuple, later.collect())) == [("a", 3), ("b", 2)]
