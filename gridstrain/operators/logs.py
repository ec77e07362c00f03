"""Decision-log processing: repeats, distinct lines, parsing and the feed.

A decision line reads
``[2024-05-01 13:00] ALERT | temp=88.3°F | demand≈23,456MW | risk=54.2 | level=elevated``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstrain.functions.time import civil_timestamp
from gridstrain.operators.series import previous_in_order, range_bucket

FEED_DECISIONS = 50
FEED_ALERTS = 20
# Rows per seq range, on average over all sites, when finding each line's
# predecessor.
BUCKET_ROWS = 200_000

_NUM = r"[+-]?[0-9]+(?:\.[0-9]+)?"
# The whole-line layout of a decision, with six captured parts.
DECISION_PATTERN = (
    r"^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2})\] (ALERT|ok) \| "
    r"temp=(" + _NUM + r")°F \| "
    r"demand≈([0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]+(?:\.[0-9]+)?)MW \| "
    r"risk=(" + _NUM + r") \| "
    r"level=(\p{L}+)\z"
)


def seq_bucket_width(df: DataFrame, order: str = "seq", rows_per_bucket: int = BUCKET_ROWS) -> int:
    """Width of ``order`` ranges holding about ``rows_per_bucket`` rows each
    (one small aggregate; three scalars reach the driver)."""
    lo, hi, n = df.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    if n is None or n == 0 or lo is None:
        return 1
    buckets = max(1, n // rows_per_bucket)
    return max(1, (int(hi) - int(lo)) // buckets + 1)


def drop_repeated_decisions(log: DataFrame, keys: list[str] | None = None,
                            bucket_width: int | None = None) -> DataFrame:
    """Drop a line equal to the line just before it in the same series
    (compared exactly); A, A, B, A keeps A, B, A.

    The previous line is found per (series, seq range) with a carry across
    ranges, so one series with most of the log still spreads over many tasks.
    """
    keys = keys or ["site"]
    width = bucket_width or seq_bucket_width(log, "seq")
    with_prev = previous_in_order(log, keys, ["seq"], "line", range_bucket("seq", width), "prev_line")
    return with_prev.filter(~F.col("line").eqNullSafe(F.col("prev_line"))).select(*log.columns)


def _not_blank(line: Column) -> Column:
    return line.rlike(r"(?U)\S")


def distinct_log_lines(log: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct non-blank lines per series: first seq and occurrence count."""
    keys = keys or ["site"]
    return (log.filter(_not_blank(F.col("line")))
            .groupBy(*keys, "line")
            .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("occurrences")))


def _minute_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` text as a naive timestamp, null if not a real time."""
    rx = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})\z"
    return F.when(text.rlike(rx), civil_timestamp(*[F.regexp_extract(text, rx, i) for i in range(1, 6)]))


def parse_decision_log(log: DataFrame) -> DataFrame:
    """Typed decisions from lines with the decision layout; others are skipped."""
    line = F.col("line")
    part = {i: F.regexp_extract(line, DECISION_PATTERN, i) for i in range(1, 7)}
    parsed = log.filter(line.rlike(DECISION_PATTERN)).select(
        "seq", "site",
        _minute_time(part[1]).alias("decision_time"),
        (part[2] == "ALERT").alias("alert"),
        part[3].try_cast("double").alias("temp_f"),
        F.regexp_replace(part[4], ",", "").try_cast("double").alias("predicted_demand_mw"),
        part[5].try_cast("double").alias("risk_score"),
        part[6].alias("risk_level"))
    return parsed.filter(F.col("decision_time").isNotNull())


def unparsed_line_counts(log: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per series, how many lines do not have the decision layout."""
    keys = keys or ["site"]
    ok = F.col("line").rlike(DECISION_PATTERN) & _minute_time(
        F.regexp_extract(F.col("line"), DECISION_PATTERN, 1)).isNotNull()
    return log.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.count_if(~ok).alias("unparsed"))


def is_alert_line(line: Column) -> Column:
    """A line is an alert when it contains ``ALERT`` and its first 30
    characters do not contain ``ok``."""
    return line.contains("ALERT") & ~F.substring(line, 1, 30).contains("ok")


def filter_log(log: DataFrame, window_start) -> DataFrame:
    """Lines starting with ``[`` whose date text (characters 2-11) is not
    before ``window_start``; each marked as alert or not."""
    start = window_start if isinstance(window_start, Column) else F.lit(str(window_start))
    line = F.col("line")
    return (log.filter(line.startswith("[") & (F.substring(line, 2, 10) >= start))
            .select("seq", "site", "line", is_alert_line(line).alias("is_alert")))


def activity_feed(log: DataFrame, window_start, keys: list[str] | None = None,
                  decisions: int = FEED_DECISIONS, alerts: int = FEED_ALERTS) -> DataFrame:
    """Per series, the latest distinct decision lines and alert lines,
    newest first, from the filtered log."""
    keys = keys or ["site"]
    kept = filter_log(log, window_start)
    lines = kept.groupBy(*keys, "line").agg(F.min("seq").alias("seq"), F.max("is_alert").alias("is_alert"))
    w = Window.partitionBy(*keys).orderBy(F.col("seq").desc())
    dec = (lines.select(*keys, "seq", "line", F.row_number().over(w).alias("rank"))
           .filter(F.col("rank") <= decisions).withColumn("kind", F.lit("decision")))
    al = (lines.filter("is_alert").select(*keys, "seq", "line", F.row_number().over(w).alias("rank"))
          .filter(F.col("rank") <= alerts).withColumn("kind", F.lit("alert")))
    return dec.unionByName(al).select(*keys, "kind", F.col("rank").cast("int").alias("rank"), "seq", "line")
