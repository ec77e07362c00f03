"""Alert admission under a cooldown, and the outbox of rendered alert messages.

An alert is admitted when nothing was admitted before for its site, or the
last *admitted* one is at least the cooldown old; suppressed alerts never
restart the timer. That makes each verdict depend on the previous verdicts,
which no window function expresses, so the verdicts come from a fold over each
site's requests in time order, run by ``applyInPandas``.

The fold is split into chunks of time at least one cooldown long. All that a
chunk needs from the past is the last admitted time, and that lies less than a
cooldown before the chunk or no longer matters. So each chunk first works out,
for every request that could be its first admission, which one would be its
last. Chaining these short tables per site gives the time each chunk starts
from, and the chunks are folded side by side: a site that never stops alerting
spreads over as many tasks as it has chunks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstrain.functions.risk import alert_severity
from gridstrain.functions.text import alert_chat_json, alert_log_line, alert_message, minute_text
from gridstrain.operators.series import DAY_MICROS, epoch_micros

# Chunks are handed to Python one by one, so they are long enough for that to cost little beside their rows.
CHUNK_DAYS = 32

DEFAULT_COOLDOWN_MINUTES = 60
DEFAULT_CHANNELS = ["log"]
# Channels an alert can be delivered to; other names are skipped.
KNOWN_CHANNELS = ["log", "slack"]


def site_alert_settings(sites: DataFrame) -> DataFrame:
    """Per site: cooldown in minutes (60 when unset, 0 = none), delivery
    channels (``['log']`` when unset or empty) and whether any is known."""
    channels = F.when(F.col("channels").isNull() | (F.size("channels") == 0),
                      F.array(*[F.lit(c) for c in DEFAULT_CHANNELS])).otherwise(F.col("channels"))
    known = F.array_distinct(F.filter(channels, lambda c: c.isin(*KNOWN_CHANNELS)))
    return sites.select(
        "site",
        F.coalesce(F.col("cooldown_minutes"), F.lit(DEFAULT_COOLDOWN_MINUTES)).cast("int").alias("cooldown_minutes"),
        known.alias("known_channels"),
        (F.size(known) > 0).alias("admits"),
    )


def _with_settings(requests: DataFrame, sites: DataFrame) -> DataFrame:
    settings = site_alert_settings(sites)
    joined = requests.join(settings, "site", "left")
    default_known = F.array(*[F.lit(c) for c in DEFAULT_CHANNELS])
    return joined.select(
        *requests.columns,
        F.coalesce("cooldown_minutes", F.lit(DEFAULT_COOLDOWN_MINUTES)).alias("cooldown_minutes"),
        F.coalesce("known_channels", default_known).alias("known_channels"),
        F.coalesce("admits", F.lit(True)).alias("admits"),
    )


def fold_cooldown(times_us: np.ndarray, cooldown_minutes: int, admits: bool,
                  last_admitted_us: int | None = None):
    """Admission verdicts for one site's requests, already in order.

    ``times_us`` are request times in microseconds. Returns the admitted
    flags, the minutes remaining for suppressed requests that have an
    admitted predecessor, and the last admitted time.
    """
    n = len(times_us)
    admitted = np.zeros(n, dtype=bool)
    remaining = np.full(n, np.nan)
    if not admits:
        return admitted, remaining, last_admitted_us
    cooldown_us = int(cooldown_minutes) * 60_000_000
    last = last_admitted_us
    for i in range(n):
        t = int(times_us[i])
        if cooldown_us == 0 or last is None or t - last >= cooldown_us:
            admitted[i] = True
            last = t
        else:
            remaining[i] = (cooldown_us - (t - last)) / 60_000_000
    return admitted, remaining, last


def chunk_exits(times_us: np.ndarray, cooldown_us: int, length_us: int) -> tuple[np.ndarray, np.ndarray]:
    """Possible first admissions of a chunk, ascending, and the last admission that follows from each.

    An admission before the chunk suppresses less than a cooldown of it, so
    later requests than the first one past that can't come first.
    """
    times = np.unique(times_us)
    following = np.searchsorted(times, times + cooldown_us)
    last = times.copy()
    for i in range(len(times) - 1, -1, -1):
        if following[i] < len(times):
            last[i] = last[following[i]]
    first = 1 + int(np.searchsorted(times, times[0] // length_us * length_us + cooldown_us))
    return times[:first], last[:first]


def _exits(pdf: pd.DataFrame) -> pd.DataFrame:
    cooldown = int(pdf["cooldown_us"].iloc[0])
    first, last = chunk_exits(pdf["t_us"].to_numpy(), cooldown, int(pdf["length"].iloc[0]))
    return pd.DataFrame({"site": pdf["site"].iloc[:1], "chunk": pdf["chunk"].iloc[:1], "cooldown_us": cooldown,
                         "first": [first], "last": [last]})


def _chain(pdf: pd.DataFrame) -> pd.DataFrame:
    """The last admitted time before each of a site's chunks, from its chunks' tables."""
    pdf = pdf.sort_values("chunk")
    before, last = [], None
    for first, exits, cooldown in zip(pdf["first"], pdf["last"], pdf["cooldown_us"]):
        before.append(last)
        at = 0 if last is None else int(np.searchsorted(first, last + cooldown))
        if at < len(first):
            last = int(exits[at])
    return pd.DataFrame({"site": pdf["site"], "chunk": pdf["chunk"], "before_us": pd.array(before, "Int64")})


def _fold_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["t_us", "seq"], kind="stable")
    before = pdf["before_us"].iloc[0]
    admitted, remaining, _ = fold_cooldown(pdf["t_us"].to_numpy(), int(pdf["cooldown_us"].iloc[0]) // 60_000_000,
                                           True, None if pd.isna(before) else int(before))
    return pd.DataFrame({"seq": pdf["seq"], "site": pdf["site"], "at": pdf["at"], "admitted": admitted,
                         "minutes_remaining": remaining})


def alert_cooldown(requests: DataFrame, sites: DataFrame, time_col: str = "requested_at",
                   chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Admission verdict for every request (one per site and ``seq``).

    Only sites with a cooldown and a known channel need the fold; without a
    cooldown every request is admitted, without a channel none.
    """
    once = _with_settings(requests.select("seq", "site", time_col).dropDuplicates(["site", "seq"]), sites)
    rows = once.select("seq", "site", F.col(time_col).alias("at"), "admits",
                       (F.greatest("cooldown_minutes", F.lit(0)).cast("bigint") * 60_000_000).alias("cooldown_us"),
                       epoch_micros(time_col).alias("t_us"))
    folds = F.col("admits") & (F.col("cooldown_us") > 0)
    plain = rows.where(~folds).select("seq", "site", "at", F.col("admits").alias("admitted"),
                                      F.lit(None).cast("double").alias("minutes_remaining"))
    chunked = (rows.where(folds).withColumn("length", F.greatest(F.lit(chunk_days * DAY_MICROS), F.col("cooldown_us")))
               .withColumn("chunk", F.floor((F.col("t_us") - F.pmod("t_us", "length")) / F.col("length"))))
    before = (chunked.groupBy("site", "chunk")
              .applyInPandas(_exits, "site string, chunk bigint, cooldown_us bigint, first array<bigint>, last array<bigint>")
              .groupBy("site").applyInPandas(_chain, "site string, chunk bigint, before_us bigint"))
    folded = (chunked.join(before, ["site", "chunk"]).groupBy("site", "chunk")
              .applyInPandas(_fold_chunk, "seq bigint, site string, at timestamp_ntz, admitted boolean, minutes_remaining double"))
    return plain.unionByName(folded).select(
        "seq", "site", F.col("at").alias(time_col), "admitted",
        F.nanvl("minutes_remaining", F.lit(None).cast("double")).alias("minutes_remaining"))


def alert_outbox(requests: DataFrame, verdicts: DataFrame, sites: DataFrame,
                 time_col: str = "requested_at", extras: dict | None = None) -> DataFrame:
    """One rendered message per admitted request and known channel.

    ``extras`` maps field names to columns that override the built-in fields
    (``severity``, ``stamp_text``, ``message`` ...) before the bodies are
    rendered.
    """
    once = requests.dropDuplicates(["site", "seq"])
    admitted = verdicts.filter("admitted").select("site", "seq")
    return render_messages(once.join(admitted, ["site", "seq"], "left_semi"), sites, time_col, extras)


def render_messages(admitted: DataFrame, sites: DataFrame, time_col: str = "requested_at",
                    extras: dict | None = None) -> DataFrame:
    """The messages of admitted requests, whether a table or a stream."""
    rows = _with_settings(admitted, sites)
    stamp = F.concat(minute_text(F.col(time_col)), F.lit(" UTC"))
    severity = alert_severity(F.col("risk_score"))
    message = alert_message(severity, F.col("risk_score"), F.col("demand_mw"))
    args = (F.col("stamp_text"), F.col("location"), F.col("region"), F.col("temp_f"),
            F.col("demand_mw"), F.col("risk_score"), F.col("threshold"), F.col("message"))
    out = rows.select("*", F.explode("known_channels").alias("channel"),
                      stamp.alias("stamp_text"), severity.alias("severity"), message.alias("message"))
    for name, value in (extras or {}).items():
        out = out.withColumn(name, value)
    body = F.when(F.col("channel") == "slack", alert_chat_json(*args)).otherwise(alert_log_line(*args))
    return out.select("seq", "site", "channel", "severity", "stamp_text", "temp_f", "demand_mw",
                      "risk_score", "threshold", "location", "region", body.alias("body"))
