"""Ordered per-series helpers that do not put a whole series in one task.

A window partitioned by the series key alone sends every row of a series to
one task. These helpers partition by (series, bucket) instead, where a bucket
is a range of the ordering value (a day of timestamps, a range of sequence
numbers), and carry what crosses a bucket border through a small aggregate
with one row per (series, bucket). A series holding a third of all rows then
spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def epoch_micros(ts: str) -> Column:
    """Microseconds since 1970-01-01 of a naive UTC timestamp.

    ``timestamp_diff`` would go through the session time zone and lose or gain
    an hour where clocks change; the difference of two naive values doesn't.
    """
    since = F.col(ts) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    minutes = (F.extract(F.lit("DAY"), since) * 24 + F.extract(F.lit("HOUR"), since)) * 60 + F.extract(F.lit("MINUTE"), since)
    return minutes.cast("bigint") * 60_000_000 + (F.extract(F.lit("SECOND"), since) * 1_000_000).cast("bigint")


def day_bucket(ts: str) -> Column:
    """The day number of a naive UTC timestamp, as a bucket."""
    return F.floor(epoch_micros(ts) / F.lit(DAY_MICROS)).cast("bigint")


def range_bucket(col: str, width: int) -> Column:
    """Ranges of ``width`` consecutive values of an integer column."""
    return F.floor(F.col(col) / F.lit(width)).cast("bigint")


def previous_in_order(df: DataFrame, keys: list[str], order: list, value: str,
                      bucket: Column, out: str, last_key: Column | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the row just before in ``order`` within the
    series, null for the series' first row. ``bucket`` must not decrease
    along ``order``. ``order`` lists column names (ascending) or sort
    expressions; with sort expressions, ``last_key`` must be a column whose
    largest value marks the last row of a bucket in that order."""
    tagged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    local = tagged.select("*", F.lag(value).over(w).alias("_local_prev"),
                          (F.row_number().over(w) == 1).alias("_first"))
    key = last_key if last_key is not None else F.struct(*order)
    last = tagged.groupBy(*keys, "_bucket").agg(F.max_by(value, key).alias("_last"))
    carried = last.select(*keys, "_bucket", F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_bucket")).alias("_carried"))
    return (local.join(carried, [*keys, "_bucket"], "left")
            .withColumn(out, F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_local_prev")))
            .drop("_bucket", "_local_prev", "_first", "_carried"))


def series_index(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                 out: str = "_idx", total: str | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its series by
    ``order``, and ``total``, if named: how many rows the series has. Rows are
    numbered per (series, bucket) and offset by the row counts of the series'
    earlier buckets. These are joined by merging: the rows lie sorted by bucket
    already, and Spark, which goes by file size, might else broadcast them all.
    Rows tied in ``order`` get distinct positions in arbitrary order, so ties
    should be identical rows (as repeated deliveries are)."""
    tagged = df.withColumn("_bucket", bucket)
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)))
    counts = tagged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_count"))
    series = Window.partitionBy(*keys)
    earlier = series.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.sum("_count").over(series).alias(total)] if total else []
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_offset"), *totals)
    return (local.join(offsets.hint("merge"), [*keys, "_bucket"])
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_bucket", "_local", "_offset"))


# Rows of one series per window partition when row-offset windows are chunked.
CHUNK_ROWS = 8760


def chunked_series(df: DataFrame, keys: list[str], halo: int, chunk_rows: int = CHUNK_ROWS,
                   ts: str = "timestamp") -> DataFrame:
    """Split each series, ordered by ``ts``, into chunks of ``chunk_rows``
    consecutive rows, each preceded by a copy of the ``halo`` rows before it.

    A window partitioned by ``(*keys, "_chunk")`` and ordered by ``_idx``
    then sees, for every row it owns, the ``halo`` rows before it, so row
    offsets up to ``halo`` come out exactly as over the whole series. Rows
    with ``_halo`` true are copies and must be dropped after the window.
    """
    if chunk_rows < halo:
        raise ValueError("chunk_rows must be at least halo")
    indexed = series_index(df, keys, [ts], day_bucket(ts))
    position = F.col("_idx") - 1
    chunk = F.floor(position / chunk_rows).cast("bigint")
    own = F.struct(chunk.alias("c"), F.lit(False).alias("h"))
    copy = F.struct((chunk + 1).alias("c"), F.lit(True).alias("h"))
    # Each row is emitted once, plus a copy for the next chunk when it is
    # among the last ``halo`` rows of its own chunk.
    tags = F.when(position % chunk_rows >= chunk_rows - halo, F.array(own, copy)).otherwise(F.array(own))
    return (indexed.select("*", F.explode(tags).alias("_tag"))
            .select(*indexed.columns, F.col("_tag.c").alias("_chunk"), F.col("_tag.h").alias("_halo")))


def time_chunks(df: DataFrame, keys: list[str], halo_seconds: int, chunk_seconds: int, ts: str = "timestamp") -> DataFrame:
    """Split each series into chunks of time, each with a copy of the rows in the ``halo_seconds`` before it.

    Windows partitioned by ``(*keys, "_chunk")`` that look back up to
    ``halo_seconds`` of ``_seconds`` come out as over the whole series. Rows
    with ``_halo`` true are copies and must be dropped after the window.
    """
    if chunk_seconds < halo_seconds:
        raise ValueError("chunk_seconds must be at least halo_seconds")
    seconds = F.floor(epoch_micros(ts) / 1_000_000)
    chunk = F.floor(F.col("_seconds") / chunk_seconds).cast("bigint")
    own, copy = F.struct(chunk.alias("c"), F.lit(False).alias("h")), F.struct((chunk + 1).alias("c"), F.lit(True).alias("h"))
    near_end = F.pmod("_seconds", F.lit(chunk_seconds)) >= chunk_seconds - halo_seconds
    return (df.withColumn("_seconds", seconds).withColumn("_tag", F.explode(F.when(near_end, F.array(own, copy)).otherwise(F.array(own))))
            .select(*df.columns, "_seconds", F.col("_tag.c").alias("_chunk"), F.col("_tag.h").alias("_halo")))
