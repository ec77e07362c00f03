"""Reading and writing the package's tables.

Tables are Parquet (the working format) and are read with declared schemas so
that Catalyst prunes columns and pushes filters into the scan. CSV is supported
for the combined table because that is how older ingest runs stored it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstrain import schemas
from gridstrain.functions.time import calendar_columns


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of ``<name>.parquet`` files."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_observations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a combined hourly table with its declared schema.

    Columns outside the declared schema are ignored. Calendar columns that are
    null (files written by older runs lack ``week_of_year`` and
    ``day_of_year``) are derived from ``timestamp``; stored values are kept.
    Fails with a clear message when a required column is absent from the file.
    """
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
    else:
        header = spark.read.parquet(path).columns
    missing = [c for c in schemas.COMBINED_REQUIRED if c not in header]
    if missing:
        raise ValueError(f"combined table at {path} lacks required columns: {missing}")
    reader = spark.read.schema(schemas.COMBINED)
    raw = (reader.option("header", True).csv(path) if fmt == "csv" else reader.parquet(path))
    derived = calendar_columns(F.col("timestamp"))
    return raw.select(*[
        F.coalesce(F.col(c), derived[c]).alias(c) if c in derived else F.col(c)
        for c in schemas.COMBINED.fieldNames()
    ])


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write a table; Parquet by default, CSV with a header on request."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write report records (nested structs, arrays, maps) as JSON lines."""
    df.write.mode("overwrite").json(path)


def read_report(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Read report records back; a missing report reads as ``None``."""
    if not _exists(spark, path):
        return None
    return spark.read.schema(schema).json(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


path_exists = _exists
