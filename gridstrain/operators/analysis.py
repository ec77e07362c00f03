"""How demand follows temperature: correlation, lags, sensitivity, percentiles.

Inputs are hourly tables (one row per site and hour, repeated rows allowed).
Row-offset windows run per (site, chunk of rows) with the rows before each
chunk copied in, so a series of any length spreads over many tasks.
Statistics are partial aggregates (``regr_*``, ``percentile_approx``); exact
percentiles are selected by rank, part by part.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from gridstrain.functions.stats import ols_intercept, ols_slope, p_value_udf, pearson, t_test_p_value
from gridstrain.functions.text import finding_sentence
from gridstrain.operators.quantiles import exact_percentiles
from gridstrain.operators.series import CHUNK_ROWS, chunked_series, day_bucket, series_index

# Lags, in rows (hours of a gap-free hourly series), tried by the lag analysis.
LAGS = [0, 1, 2, 3, 6, 12, 24]
# A lag needs at least this many (demand, earlier temperature) pairs.
MIN_LAG_PAIRS = 20
# A series needs this many rows to be analysed at all.
MIN_ANALYSIS_ROWS = 24
# And this many feature rows (rows with a full 24-row history) to train on.
MIN_TRAINING_ROWS = 100
FEATURE_WARMUP_ROWS = 24
# Correlations below this raise the weak-or-negative warning.
WEAK_CORRELATION = 0.2


def series_profile(hourly: DataFrame, keys: list[str] | None = None, lags: list[int] = LAGS,
                   percentiles: bool = False, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Everything the analysis needs per series from one scan, one sort and
    one aggregate: size, time range, same-hour r, the OLS line, mean demand,
    temperature range, for every lag the pair count and r (``lags`` array of
    ``struct(lag_hours, n_pairs, r, pearson_r)`` with at least 20 pairs), and
    optionally the p70/p85/p95 percentiles of demand and temperature.

    Lags are row offsets over the series ordered by time; all of them come
    from one window over one sort, run per chunk of rows with the rows
    before each chunk copied in (see ``chunked_series``).
    """
    keys = keys or ["site"]
    y, x = F.col("demand_mw"), F.col("temp_f")
    chunks = chunked_series(hourly.select(*keys, "timestamp", "temp_f", "demand_mw"), keys,
                            max(lags), chunk_rows)
    w = Window.partitionBy(*keys, "_chunk").orderBy("_idx")
    lagged = (chunks.select(*keys, "timestamp", "temp_f", "demand_mw", "_halo",
                            *[(F.lag("temp_f", k).over(w) if k else x).alias(f"_t{k}") for k in lags])
              .filter(~F.col("_halo")))
    aggs = [
        F.count(F.lit(1)).alias("n_samples"),
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
        pearson(y, x).alias("r"), ols_slope(y, x).alias("slope"), ols_intercept(y, x).alias("intercept"),
        F.avg("demand_mw").alias("mean_demand"),
        F.min("temp_f").alias("temp_min"), F.max("temp_f").alias("temp_max"),
    ]
    for k in lags:
        aggs += [F.regr_count(y, F.col(f"_t{k}")).alias(f"_n{k}"), pearson(y, F.col(f"_t{k}")).alias(f"_r{k}")]
    prof = lagged.groupBy(*keys).agg(*aggs)
    if percentiles:
        both = hourly.select(*keys, F.explode(F.array(F.struct(F.lit("demand_pct").alias("_of"), y.alias("_value")),
                                                      F.struct(F.lit("temp_pct").alias("_of"), x.alias("_value")))).alias("_p")).select(*keys, "_p.*")
        ranked = exact_percentiles(both, [*keys, "_of"], "_value", [0.70, 0.85, 0.95])
        prof = prof.join(ranked.groupBy(*keys).agg(*[F.max(F.when(F.col("_of") == n, F.col("q"))).alias(n) for n in ("demand_pct", "temp_pct")]), keys, "left")
    all_lags = F.array(*[F.struct(F.lit(k).alias("lag_hours"), F.col(f"_n{k}").alias("n_pairs"),
                                  F.col(f"_r{k}").alias("r"), F.round(F.col(f"_r{k}"), 4).alias("pearson_r"))
                         for k in lags])
    qualified = F.filter(all_lags, lambda s: s["n_pairs"] >= MIN_LAG_PAIRS)
    drop = [f"_n{k}" for k in lags] + [f"_r{k}" for k in lags]
    return prof.withColumn("lags", qualified).drop(*drop)


def best_lag_of(lags: Column) -> Column:
    """From a ``lags`` array: the entry with the largest absolute rounded r,
    ties to the smaller lag, null r ignored; null when none qualifies."""
    ranked = F.transform(F.filter(lags, lambda s: s["pearson_r"].isNotNull()),
                         lambda s: F.struct(F.abs(s["pearson_r"]).alias("a"), (-s["lag_hours"]).alias("neg"),
                                            s["lag_hours"].alias("lag_hours"), s["pearson_r"].alias("pearson_r")))
    return F.array_max(ranked)


@pandas_udf(T.ArrayType(T.DoubleType()))
def _p_values(r: pd.Series, n: pd.Series) -> pd.Series:
    out = []
    for rs, ns in zip(r, n):
        if rs is None:
            out.append(None)
            continue
        out.append([t_test_p_value(None if ri is None or pd.isna(ri) else float(ri),
                                   None if ni is None or pd.isna(ni) else float(ni))
                    for ri, ni in zip(rs, ns)])
    return pd.Series(out)


def _with_p_values(profile: DataFrame) -> DataFrame:
    """Attach the two-sided p-value to every entry of ``lags``."""
    p = _p_values(F.transform("lags", lambda s: s["r"]),
                  F.transform("lags", lambda s: s["n_pairs"].cast("double")))
    with_p = profile.withColumn("_p", p)
    return with_p.withColumn("lags", F.transform(
        "lags", lambda s, i: F.struct(s["lag_hours"].alias("lag_hours"), s["n_pairs"].alias("n_pairs"),
                                      s["r"].alias("r"), s["pearson_r"].alias("pearson_r"),
                                      F.col("_p")[i].alias("p_value")))).drop("_p")


def _lag_rows(profile: DataFrame, keys: list[str]) -> DataFrame:
    with_p = _with_p_values(profile)
    return (with_p.select(*keys, F.explode("lags").alias("l"))
            .select(*keys, F.col("l.lag_hours").cast("int").alias("lag_hours"), "l.n_pairs",
                    "l.pearson_r", "l.p_value"))


def lag_correlations(hourly: DataFrame, keys: list[str] | None = None,
                     lags: list[int] = LAGS) -> DataFrame:
    """Correlation of demand with temperature ``k`` rows earlier, per series
    and lag with at least 20 pairs, with its p-value.

    Rows are ordered by timestamp and a lag is a row offset, so a gap stretches
    it. All lags come from one window pass over one sort, then one aggregate.
    """
    keys = keys or ["site"]
    return _lag_rows(series_profile(hourly, keys, lags), keys)


def lag_correlations_by_hour(hourly: DataFrame, keys: list[str] | None = None,
                             lags: list[int] = LAGS) -> DataFrame:
    """Correlation of demand at hour t with temperature at hour t - k, pairing
    only hours that both exist (repeated rows collapsed first).

    Expressed as an equi-join on (site, hour): each temperature row is offered
    to the hours k later, so the work spreads over all hours of all sites and
    no series has to fit in one task.
    """
    keys = keys or ["site"]
    once = hourly.select(*keys, "timestamp", "temp_f", "demand_mw").dropDuplicates([*keys, "timestamp"])
    offered = once.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(k).alias("lag_hours"),
                 F.timestamp_add("HOUR", F.lit(k), F.col("timestamp")).alias("timestamp"))
        for k in lags])).alias("o"), F.col("temp_f").alias("t")
    ).select(*keys, "o.lag_hours", "o.timestamp", "t")
    pairs = once.select(*keys, "timestamp", "demand_mw").join(offered, [*keys, "timestamp"])
    agg = (pairs.groupBy(*keys, "lag_hours")
           .agg(F.regr_count("demand_mw", "t").alias("n_pairs"),
                pearson(F.col("demand_mw"), F.col("t")).alias("r"))
           .filter(F.col("n_pairs") >= MIN_LAG_PAIRS))
    return agg.select(*keys, F.col("lag_hours").cast("int").alias("lag_hours"), "n_pairs",
                      F.round("r", 4).alias("pearson_r"),
                      p_value_udf(F.col("r"), F.col("n_pairs").cast("double")).alias("p_value"))


def series_fit(hourly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per series: row count, time range, r, OLS line and mean demand."""
    keys = keys or ["site"]
    y, x = F.col("demand_mw"), F.col("temp_f")
    return hourly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
        pearson(y, x).alias("r"),
        ols_slope(y, x).alias("slope"),
        ols_intercept(y, x).alias("intercept"),
        F.avg("demand_mw").alias("mean_demand"),
        F.min("temp_f").alias("temp_min"), F.max("temp_f").alias("temp_max"),
    )


def _pct_per_10f(slope: Column, mean: Column) -> Column:
    return F.try_divide(slope * 10.0, mean) * 100.0


def site_sensitivity(combined: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per series: sample size, same-hour r, percent change per 10 °F, best lag."""
    keys = keys or ["site"]
    prof = series_profile(combined, keys)
    best = best_lag_of(F.col("lags"))
    return prof.select(*keys, "n_samples", F.col("r").alias("pearson_r"),
                       _pct_per_10f(F.col("slope"), F.col("mean_demand")).alias("slope_pct_per_10f"),
                       best["lag_hours"].cast("int").alias("best_lag_hours"),
                       best["pearson_r"].alias("best_lag_r"))


def correlation_report(hourly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The analysis report, one record per series with at least 24 rows."""
    keys = keys or ["site"]
    prof = _with_p_values(series_profile(hourly, keys, percentiles=True)
                          .filter(F.col("n_samples") >= MIN_ANALYSIS_ROWS))
    best = best_lag_of(F.col("lags"))
    pct_per_10f = _pct_per_10f(F.col("slope"), F.col("mean_demand"))
    lag_list = F.transform("lags", lambda s: F.struct(s["lag_hours"].cast("int").alias("lag_hours"),
                                                      s["pearson_r"].alias("pearson_r"),
                                                      s["p_value"].alias("p_value")))
    return (prof.select(*keys, "n_samples", "start_ts", "end_ts",
                        F.round("r", 4).alias("pearson_r"),
                        p_value_udf(F.col("r"), F.col("n_samples").cast("double")).alias("pearson_p"),
                        F.round("slope", 2).alias("slope_mw_per_f"),
                        F.round(pct_per_10f, 2).alias("slope_pct_per_10f"),
                        F.round("mean_demand", 0).alias("mean_demand_mw"),
                        best["lag_hours"].cast("int").alias("best_lag_hours"),
                        best["pearson_r"].alias("best_lag_r"),
                        F.coalesce(F.col("r") < WEAK_CORRELATION, F.lit(False)).alias("sign_warning"),
                        lag_list.alias("lag_correlations"),
                        F.round(F.col("demand_pct")[0], 0).alias("demand_p70"),
                        F.round(F.col("demand_pct")[1], 0).alias("demand_p85"),
                        F.round(F.col("demand_pct")[2], 0).alias("demand_p95"),
                        F.round(F.col("temp_pct")[0], 1).alias("temp_p70"),
                        F.round(F.col("temp_pct")[1], 1).alias("temp_p85"),
                        F.round(F.col("temp_pct")[2], 1).alias("temp_p95"),
                        finding_sentence(pct_per_10f, F.col("r"), best["lag_hours"],
                                         F.col("n_samples")).alias("finding")))


def analysis_rejects(hourly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Series left out of the report, with the reason."""
    keys = keys or ["site"]
    return (hourly.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") < MIN_ANALYSIS_ROWS)
            .select(*keys, "n_rows", F.concat(F.lit("needs at least "), F.lit(MIN_ANALYSIS_ROWS),
                                              F.lit(" rows, has "), F.col("n_rows")).alias("reason")))


def weak_correlation_warnings(report: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Report records whose same-hour r is below 0.2, with a warning text."""
    keys = keys or ["site"]
    return (report.filter("sign_warning")
            .select(*keys, "pearson_r", F.concat(
                F.lit("weak or negative correlation (r="), F.col("pearson_r").cast("string"),
                F.lit("); check that temperature and demand belong together")).alias("warning")))


def trend_line(hourly: DataFrame, keys: list[str] | None = None, points: int = 100) -> DataFrame:
    """The fitted demand-on-temperature line at ``points`` even steps from the
    lowest to the highest temperature; series with constant temperature get none."""
    keys = keys or ["site"]
    fit = series_fit(hourly, keys).filter((F.col("temp_max") > F.col("temp_min"))
                                          & F.col("slope").isNotNull())
    step = (F.col("temp_max") - F.col("temp_min")) / (points - 1)
    t = F.col("temp_min") + F.col("point") * step
    return (fit.select(*keys, "temp_min", "temp_max", "slope", "intercept",
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
            .select(*keys, F.col("point").cast("int").alias("point"), t.alias("temp_f"),
                    (F.col("intercept") + F.col("slope") * t).alias("fitted_demand_mw")))


def dataset_summary(hourly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per series: size, time range, value ranges and rows with any null."""
    keys = keys or ["site"]
    any_null = F.lit(False)
    for c in hourly.columns:
        any_null = any_null | F.col(c).isNull()
    return hourly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        F.min("temp_f").alias("min_temp_f"), F.max("temp_f").alias("max_temp_f"),
        F.min("demand_mw").alias("min_demand_mw"), F.max("demand_mw").alias("max_demand_mw"),
        F.count_if(any_null).alias("rows_with_null"))


def sufficiency_check(hourly: DataFrame, keys: list[str] | None = None,
                      strict: bool = False) -> DataFrame:
    """Per series: enough rows to analyse (24) and feature rows to train (100).

    With ``strict`` the job fails when any series is not ``ok``.
    """
    keys = keys or ["site"]
    n = F.col("n_rows")
    feature_rows = F.greatest(n - FEATURE_WARMUP_ROWS, F.lit(0)).cast("bigint")
    out = (hourly.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
           .select(*keys, "n_rows", feature_rows.alias("n_feature_rows"))
           .select("*", (n >= MIN_ANALYSIS_ROWS).alias("analysis_ok"),
                   (F.col("n_feature_rows") >= MIN_TRAINING_ROWS).alias("training_ok")))
    status = (F.when(F.col("analysis_ok") & F.col("training_ok"), "ok")
              .when(F.col("analysis_ok"), "too_few_for_training")
              .otherwise("too_few_for_analysis"))
    out = out.withColumn("status", status)
    if strict:
        out = out.withColumn("status", F.when(
            F.col("status") == "ok", F.col("status")).otherwise(F.raise_error(F.concat(
                F.lit("insufficient data for series "), F.concat_ws("/", *keys),
                F.lit(": "), F.col("status")))))
    return out


# Demand percentiles that calibrate the strain score.
THRESHOLD_PERCENTILES = [50, 60, 70, 75, 80, 85, 90, 95, 99]


def risk_thresholds(hourly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per series: demand percentiles (linear interpolation), minimum and
    maximum over the feature rows (every row from the 25th on, by time)."""
    keys = keys or ["site"]
    indexed = series_index(hourly.select(*keys, "timestamp", "demand_mw"), keys, ["timestamp"],
                           day_bucket("timestamp"))
    return thresholds_of(indexed.filter(F.col("_idx") > FEATURE_WARMUP_ROWS), keys)


def thresholds_of(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Calibration percentiles, minimum and maximum of ``demand_mw`` per key."""
    ranked = exact_percentiles(rows, keys, "demand_mw", [q / 100.0 for q in THRESHOLD_PERCENTILES])
    return ranked.select(*keys, *[F.col("q")[i].alias(f"p{p}") for i, p in enumerate(THRESHOLD_PERCENTILES)],
                         F.col("low").alias("demand_min"), F.col("high").alias("demand_max"))


# Percentages 1/400 apart: in a series under 400 rows the one nearest to a rank
# lands on that rank; in longer ones it is within 1 % of the rows.
_GRID = 400


def approx_load_percentiles(hourly: DataFrame, keys: list[str] | None = None,
                            accuracy: int = 10000, quantiles: tuple = (0.50, 0.75, 0.90, 0.95)) -> DataFrame:
    """Approximate demand percentiles in one bounded-memory pass.

    ``percentile_approx`` keeps a fixed-size quantile sketch per group and
    merges sketches across tasks, so one huge series costs no more memory
    than a small one; its rank error is at most ``n / accuracy``. The sketch
    is asked for a grid of percentages, and each result is the grid value
    nearest to rank ``round(q * n)``, by the same rule for series of any length.
    """
    keys = keys or ["site"]
    grid = [k / _GRID for k in range(_GRID + 1)]
    agg = hourly.groupBy(*keys).agg(F.percentile_approx("demand_mw", grid, accuracy).alias("_q"),
                                    F.count("demand_mw").alias("_n"))
    n = F.col("_n")
    cols = []
    for q in quantiles:
        nearest = F.greatest(F.lit(1), F.least(n, F.round(F.lit(q) * n, 0).cast("bigint")))
        slot = F.round((nearest - 0.5) / n * _GRID, 0).cast("int")
        cols.append(F.element_at("_q", slot + 1).alias(f"p{int(round(q * 100))}"))
    return agg.select(*keys, *cols)
