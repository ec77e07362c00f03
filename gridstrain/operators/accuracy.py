"""How good past decisions were, against the demand that was then observed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstrain.functions.time import floor_to_hour
from gridstrain.operators.ingest import clean_demand
from gridstrain.operators.logs import parse_decision_log
from gridstrain.operators.scoring import strain_columns, with_knots, with_threshold
from gridstrain.sources.payloads import FALLBACK_SOURCE


def observed_demand(demand_feed: DataFrame) -> DataFrame:
    """Mean clean demand per site and hour, without values of the whole system in place of the zone."""
    own = clean_demand(demand_feed).where(~F.col("region_source").eqNullSafe(FALLBACK_SOURCE))
    return own.groupBy("site", floor_to_hour(F.col("timestamp")).alias("hour_start")).agg(F.avg("demand_mw").alias("demand_mw"))


def decision_accuracy(log: DataFrame, demand_feed: DataFrame, calibration: DataFrame | None, sites: DataFrame | None) -> DataFrame:
    """Per site with a logged decision: how far predicted demand was off, and alerts against hours of real strain.

    A line written again counts once. Only decisions whose hour has an observed
    demand are judged; an hour is strained when that demand's score reaches the
    site's alert threshold.
    """
    decided = parse_decision_log(log.dropDuplicates(["site", "line"])).select(
        "site", "alert", "predicted_demand_mw", floor_to_hour(F.col("decision_time")).alias("hour_start"))
    judged = with_threshold(with_knots(decided.join(observed_demand(demand_feed), ["site", "hour_start"], "left"), calibration), sites)
    off = F.col("predicted_demand_mw") - F.col("demand_mw")
    seen, strained = F.col("demand_mw").isNotNull(), F.col("risk_score") >= F.col("threshold")
    return judged.select("*", strain_columns("demand_mw")[0]).groupBy("site").agg(
        F.count(F.lit(1)).alias("n_decisions"), F.count_if(seen).alias("n_observed"),
        F.avg(off).alias("bias_mw"), F.avg(F.abs(off)).alias("mae_mw"),
        F.count_if(seen & F.col("alert") & strained).alias("hits"),
        F.count_if(seen & F.col("alert") & ~strained).alias("false_alarms"),
        F.count_if(seen & ~F.col("alert") & strained).alias("misses"))
