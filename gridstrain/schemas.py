"""Declared schemas of the tables the package reads and writes.

Tables are read with these schemas instead of inferring them, so a file that
lacks a column reads it as null rather than shifting types, and the scan reads
only the columns a plan needs.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ts = T.TimestampNTZType()
_s = T.StringType()
_d = T.DoubleType()
_i = T.IntegerType()
_l = T.LongType()
_b = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SITES = _schema(
    ("site", _s), ("location", _s), ("region", _s), ("latitude", _d), ("longitude", _d),
    ("utc_offset_hours", _i), ("temp_provider", _s), ("demand_provider", _s),
    ("alert_threshold", _d), ("cooldown_minutes", _i), ("channels", T.ArrayType(_s)),
    ("commissioned_at", _ts),
)

TEMPERATURE_FEED = _schema(
    ("seq", _l), ("site", _s), ("timestamp", _ts), ("location", _s), ("temp_f", _d),
    ("temp_c", _d), ("source", _s), ("received_at", _ts),
)

DEMAND_FEED = _schema(
    ("seq", _l), ("site", _s), ("timestamp", _ts), ("region", _s), ("region_source", _s),
    ("demand_mw", _d), ("received_at", _ts),
)

PAYLOADS = _schema(
    ("seq", _l), ("site", _s), ("provider", _s), ("requested_start", _ts),
    ("requested_end", _ts), ("received_at", _ts), ("http_status", _i), ("body", _s),
)

# The combined hourly table: aligned temperature and demand plus calendar parts.
COMBINED = _schema(
    ("site", _s), ("timestamp", _ts), ("location", _s), ("temp_f", _d), ("temp_c", _d),
    ("region", _s), ("region_source", _s), ("demand_mw", _d), ("hour", _i),
    ("day_of_week", _i), ("month", _i), ("is_weekend", _b), ("week_of_year", _i),
    ("day_of_year", _i),
)

RISK_CALIBRATION = _schema(
    ("site", _s), ("model_type", _s), ("trained_at", _ts), ("p50", _d), ("p60", _d),
    ("p70", _d), ("p75", _d), ("p80", _d), ("p85", _d), ("p90", _d), ("p95", _d),
    ("p99", _d), ("demand_min", _d), ("demand_max", _d),
)

ALERT_REQUESTS = _schema(
    ("seq", _l), ("site", _s), ("requested_at", _ts), ("temp_f", _d), ("demand_mw", _d),
    ("risk_score", _d), ("threshold", _d), ("location", _s), ("region", _s),
    ("received_at", _ts),
)

DECISION_LOG = _schema(("seq", _l), ("site", _s), ("line", _s))

TABLES = {
    "sites": SITES,
    "temperature_feed": TEMPERATURE_FEED,
    "demand_feed": DEMAND_FEED,
    "payloads": PAYLOADS,
    "payload_backlog": PAYLOADS,
    "hourly_history": COMBINED,
    "risk_calibration": RISK_CALIBRATION,
    "alert_requests": ALERT_REQUESTS,
    "decision_log": DECISION_LOG,
}

# The ten model features, in the order the model vector uses them.
FEATURES = [
    "hour", "day_of_week", "month", "is_weekend", "temp_f", "temp_rolling_3h",
    "temp_rolling_24h", "temp_delta_6h", "temp_delta_24h", "season",
]

# Columns that must exist in a combined table for it to be usable at all.
COMBINED_REQUIRED = ["site", "timestamp", "temp_f", "demand_mw"]
