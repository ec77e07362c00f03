"""Grid-strain scoring expressions: season, 0-100 score, level, severity.

The score is piecewise linear in demand through (0, 0), (p50, 30), (p75, 60),
(p90, 80), (p95, 90) and reaches 100 at 1.2 x p95. It is one native ``when``
chain, so scoring whole tables stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score knots used when a site has no calibration, or a knot is null or 0:
# demand (MW) at p50, p75, p90 and p95.
DEFAULT_KNOTS = {"p50": 10000.0, "p75": 15000.0, "p90": 20000.0, "p95": 25000.0}

# Score cut points of the four levels: under 50 normal, under 70 elevated,
# under 85 high, otherwise critical.
LEVELS = [(50.0, "normal"), (70.0, "elevated"), (85.0, "high")]
TOP_LEVEL = "critical"

DEFAULT_ALERT_THRESHOLD = 70.0


def missing_as_null(c: Column) -> Column:
    """NaN and null both mean "missing"; make both null."""
    return F.nanvl(c, F.lit(None).cast("double"))


def knot(c: Column, name: str) -> Column:
    """A calibration knot, with null, NaN or 0 replaced by its default."""
    value = missing_as_null(c.cast("double"))
    return F.coalesce(F.when(value != 0, value), F.lit(DEFAULT_KNOTS[name]))


def _fraction(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def risk_score(demand: Column, p50: Column, p75: Column, p90: Column, p95: Column) -> Column:
    """Unrounded 0-100 grid-strain score of ``demand``; null when demand is.

    Knots must already carry their defaults (see :func:`knot`). The first
    matching segment applies; a non-positive segment width gives fraction 0.
    """
    d = missing_as_null(demand)
    return (
        F.when(d.isNull(), F.lit(None).cast("double"))
        .when(d < p50, F.greatest(F.lit(0.0), 30.0 * _fraction(d, p50)))
        .when(d < p75, 30.0 + 30.0 * _fraction(d - p50, p75 - p50))
        .when(d < p90, 60.0 + 20.0 * _fraction(d - p75, p90 - p75))
        .when(d < p95, 80.0 + 10.0 * _fraction(d - p90, p95 - p90))
        .otherwise(F.least(F.lit(100.0), 90.0 + 50.0 * (d - p95) / F.greatest(p95, F.lit(1.0))))
    )


def risk_level(score: Column) -> Column:
    """Level name of an unrounded score; null when the score is."""
    expr = F.when(score.isNull(), F.lit(None).cast("string"))
    for cut, name in LEVELS:
        expr = expr.when(score < cut, F.lit(name))
    return expr.otherwise(F.lit(TOP_LEVEL))


def risk_color(score: Column) -> Column:
    """Display colour of a score, on the same cuts as the level."""
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score < 50, "green").when(score < 70, "yellow")
            .when(score < 85, "orange").otherwise("red"))


def alert_severity(score: Column) -> Column:
    """Alert severity: CRITICAL from 85, HIGH from 70, else ELEVATED."""
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score >= 85, "CRITICAL").when(score >= 70, "HIGH").otherwise("ELEVATED"))


def season(month: Column) -> Column:
    """Season code of a month: Dec-Feb 0, Mar-May 1, Jun-Aug 2, anything else 3."""
    return (F.when(month.isin(12, 1, 2), 0).when(month.isin(3, 4, 5), 1)
            .when(month.isin(6, 7, 8), 2).otherwise(3)).cast("int")
