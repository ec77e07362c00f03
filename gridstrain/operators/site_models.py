"""A demand model for every site, learnt from the site's own history, all in one run.

Two candidates are fitted: a least-squares line and boosted trees. The line of
each site is solved from sums that Spark combines per site. For the trees, a
site's rows are dealt at random into blocks of bounded size; each block gives
an ensemble, and a site's prediction is the mean of its blocks'. No task holds a
site with more rows than a block, and no site has a part in another's model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstrain.operators.analysis import thresholds_of
from gridstrain.operators.boosting import Trees, fit_trees, predict_trees
from gridstrain.operators.model import BOOSTED, LINEAR, BoostingParams, left_out_series, split_features, train_rows
from gridstrain.schemas import FEATURES
from gridstrain.session import shared_dir

# A year has 8,760 hours.
BLOCK_ROWS = 1 << 15
# A feature that varies by less than this share of its size is constant but for rounding.
ROUNDING = 1e-9
_TREES = "site string, block int, blocks int, depth int, base double, feature array<int>, cut array<double>, leaf array<double>"


def fit_site_lines(train: DataFrame) -> DataFrame:
    """``site``, ``intercept`` and ``weights`` (in the order of the features) of each site's least-squares line.

    Constant features get weight 0; of equally good lines the one with the
    smallest scaled weights is taken.
    """
    n = len(FEATURES)
    x = [F.col(c).cast("double") for c in FEATURES]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    sums = train.groupBy("site").agg(
        F.avg("demand_mw").alias("mean"), F.array(*[F.avg(c) for c in x]).alias("means"),
        F.array(*[F.stddev_pop(c) for c in x]).alias("spread"), F.array(*[F.max(F.abs(c)) for c in x]).alias("size"),
        F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs]).alias("between"),
        F.array(*[F.covar_pop("demand_mw", c) for c in x]).alias("with_demand"))

    def solve(batches):
        for sites in batches:
            lines = []
            for row in sites.itertuples(index=False):
                means, spread, size, with_demand = (np.asarray(v, float) for v in (row.means, row.spread, row.size, row.with_demand))
                between = np.zeros((n, n))
                for (i, j), value in zip(pairs, row.between):
                    between[i, j] = between[j, i] = value
                keep = np.flatnonzero(spread > ROUNDING * size)
                weights = np.zeros(n)
                scale = spread[keep]
                weights[keep] = np.linalg.pinv(between[np.ix_(keep, keep)] / np.outer(scale, scale), rcond=1e-10, hermitian=True) @ (with_demand[keep] / scale) / scale
                lines.append((row.site, row.mean - weights @ means, weights))
            yield pd.DataFrame(lines, columns=["site", "intercept", "weights"])

    return sums.mapInPandas(solve, "site string, intercept double, weights array<double>")


def _in_blocks(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rows with their site's number of ``blocks`` and their own ``block``."""
    blocks = sizes.select("site", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    return rows.join(blocks, "site").withColumn("block", F.pmod(F.xxhash64("timestamp", "temp_f", "demand_mw"), F.col("blocks")).cast("int"))


def fit_site_trees(train: DataFrame, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Boosted trees for each site and block of its rows, as flat arrays."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        # Sorted, so that the random shares don't depend on the order of arrival.
        rows = rows.sort_values(["timestamp", *FEATURES, "demand_mw"])
        trees = fit_trees(rows[FEATURES].to_numpy(float), rows["demand_mw"].to_numpy(float), params.rounds, params.depth,
                          params.rate, params.subsample, params.seed)
        return pd.DataFrame({"site": rows["site"].iloc[:1].array, "block": rows["block"].iloc[:1].array, "blocks": rows["blocks"].iloc[:1].array,
                             "depth": [params.depth], "base": [trees.base], "feature": [trees.feature.ravel()], "cut": [trees.cut.ravel()], "leaf": [trees.leaf.ravel()]})

    dealt = _in_blocks(train, train.groupBy("site").agg(F.count("*").alias("n")))
    return dealt.select("site", "timestamp", "demand_mw", "blocks", "block", *FEATURES).groupBy("site", "block").applyInPandas(fit, _TREES)


def predict_lines(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``rows``, which have the features, with their site's line as ``prediction``; rows of other sites are left out."""
    features = F.array(*[F.col(c).cast("double") for c in FEATURES])
    line = F.aggregate(F.zip_with("weights", features, lambda w, v: w * v), F.col("intercept"), lambda a, b: a + b)
    return rows.join(lines, "site").withColumn("prediction", line).drop("intercept", "weights")


def predict_trees_of_sites(rows: DataFrame, trees: DataFrame) -> DataFrame:
    """``rows`` with the mean of their site's ensembles as ``prediction``; rows of other sites are left out.

    Rows need the features and a unique ``row`` that stays the same when they are read again.
    """
    def predict(own: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        # A block that got no row has no ensemble.
        if not len(held) or not len(own):
            return pd.DataFrame({"row": [], "prediction": []})
        x = own[FEATURES].to_numpy(float)
        total = np.zeros(len(own))
        for t in held.itertuples(index=False):
            inner = 2**t.depth - 1
            total += predict_trees(Trees(t.base, np.reshape(t.feature, (-1, inner)), np.reshape(t.cut, (-1, inner)), np.reshape(t.leaf, (-1, inner + 1))), x)
        return pd.DataFrame({"row": own["row"], "prediction": total})

    # Each part of a site's rows meets one ensemble at a time, so that neither has to fit in one task whole.
    parts = rows.groupBy("site").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    blocks = trees.groupBy("site").agg(F.max("blocks").alias("blocks"))
    own = (rows.join(parts, "site").join(blocks, "site").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int"))
           .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select("row", "site", "part", "block", *FEATURES))
    held = trees.join(parts, "site").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = (own.groupBy("site", "part", "block")
             .cogroup(held.groupBy("site", "part", "block")).applyInPandas(predict, "row long, prediction double"))
    return rows.join(found.groupBy("row").agg(F.avg("prediction").alias("prediction")), "row")


def predict_selected(rows: DataFrame, lines: DataFrame, trees: DataFrame) -> DataFrame:
    """``rows`` with the ``prediction`` of the one model that each site has, among ``lines`` or ``trees``."""
    return predict_lines(rows, lines).unionByName(predict_trees_of_sites(rows, trees))


@dataclass
class SiteTraining:
    results: DataFrame      # one row per site: counts, metrics, winner, demand range
    lines: DataFrame
    trees: DataFrame
    calibration: DataFrame  # score thresholds per site
    left_out: DataFrame


def train_sites(hourly: DataFrame, params: BoostingParams = BoostingParams()) -> SiteTraining:
    """Fit both candidates for every site with enough history and measure them on its latest fifth.

    Metrics are unrounded. ``selected`` has the lower root mean squared error,
    the line if they are equal.
    """
    shared_dir(hourly.sparkSession)
    split = split_features(hourly).checkpoint()
    lines = fit_site_lines(train_rows(split)).checkpoint()
    trees = fit_site_trees(train_rows(split), params).checkpoint()
    test = split.where("split = 'test'").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    boosted = predict_trees_of_sites(test, trees).select("row", F.col("prediction").alias("boosted"))
    predicted = predict_lines(test, lines).withColumnRenamed("prediction", "linear").join(boosted, "row")
    off, boosted_off = F.col("demand_mw") - F.col("linear"), F.col("demand_mw") - F.col("boosted")
    metrics = predicted.groupBy("site").agg(
        F.sqrt(F.avg(off * off)).alias("linear_rmse"), F.avg(F.abs(off)).alias("linear_mae"),
        F.when(F.max("demand_mw") > F.min("demand_mw"), 1 - F.try_divide(F.avg(off * off), F.var_pop("demand_mw"))).alias("linear_r2"),
        F.sqrt(F.avg(boosted_off * boosted_off)).alias("boosted_rmse"))
    counts = split.groupBy("site").agg(F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"),
                                       F.min("demand_mw").alias("demand_min"), F.max("demand_mw").alias("demand_max"))
    selected = F.when(F.col("boosted_rmse") < F.col("linear_rmse"), BOOSTED).otherwise(LINEAR)
    results = counts.join(metrics, "site").select("site", "n_train", "n_test", "linear_rmse", "linear_mae", "linear_r2", "boosted_rmse",
                                                  selected.alias("selected"), "demand_min", "demand_max")
    return SiteTraining(results, lines, trees, thresholds_of(split, ["site"]), left_out_series(hourly))
