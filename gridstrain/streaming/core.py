"""Structured Streaming building blocks shared by the streaming jobs.

Two patterns are used:

* Keyed state (``applyInPandasWithState``) for per-site folds whose state is
  small and fixed-size: the last admitted alert time, the last log line.
* ``foreachBatch`` with idempotent writes for jobs whose final answer must
  equal the batch answer however late rows arrive: each micro-batch's rows are
  appended to a raw table, the keys the batch touches are recomputed from it
  with the batch operator, and the result is written as a revision named by
  the batch id. Re-running a batch after a failure rewrites the same folder,
  so a restart neither loses nor repeats rows; readers take the latest
  revision of each key.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridstrain.sources.tables import path_exists


# A micro-batch takes new files up to this size, so a first run over much landed data goes in steps.
BATCH_BYTES = 4 << 30


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files: a folder that files land in, or a
    single landed file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("basePath", parent).parquet(os.path.join(parent, name[:-1] + "[" + name[-1] + "]"))
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def batch_path(root: str, batch_id: int) -> str:
    """The folder of one micro-batch's output under ``root``."""
    return os.path.join(root, f"batch={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a retried batch replaces its own folder."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def latest_state(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """What the last micro-batch before this one wrote under ``root``, if any did."""
    for earlier in range(batch_id - 1, -1, -1):
        if path_exists(spark, batch_path(root, earlier)):
            return spark.read.parquet(batch_path(root, earlier))
    return None


def write_days(df: DataFrame, root: str, batch_id: int, time_col: str) -> None:
    """Write one micro-batch's rows in folders by day, then batch.

    A retried batch has the same rows, so it replaces its own folders and no others.
    """
    (df.withColumn("day", F.to_date(time_col)).withColumn("batch", F.lit(batch_id)).repartition("day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(root))


def read_days(spark: SparkSession, root: str, schema: T.StructType, days: Iterable[dt.date]) -> DataFrame:
    """Rows of the given days with their ``batch``; folders of other days are not listed."""
    paths = [p for p in (os.path.join(root, f"day={day}") for day in sorted(days)) if path_exists(spark, p)]
    full = T.StructType([*schema.fields, T.StructField("day", T.DateType()), T.StructField("batch", T.IntegerType())])
    if not paths:
        return spark.createDataFrame([], full).drop("day")
    return spark.read.schema(full).option("basePath", root).parquet(*paths).drop("day")


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All micro-batch folders under ``root`` as one table with a ``batch`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def latest_revision(revisions: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest micro-batch; each has one row per key, so a single one stands as it is."""
    first, last = revisions.agg(F.min("batch"), F.max("batch")).first()
    if first == last:
        return revisions.drop("batch")
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return (revisions.select("*", F.row_number().over(w).alias("_r")).filter(F.col("_r") == 1)
            .drop("_r", "batch"))


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
