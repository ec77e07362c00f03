"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstrain.session import shared_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Limit what Python workers get at once to 8 MB of rows, so long texts don't pile up.

    Spark's own default counts rows only. A session whose owner chose a byte
    limit below 64 MB keeps it.
    """
    try:
        chosen = int(str(spark.conf.get(BATCH_BYTES)).rstrip("bB"))
    except (ValueError, TypeError):
        chosen = 1 << 31
    if chosen >= 64 << 20 or chosen <= 0:
        spark.conf.set(BATCH_BYTES, str(8 << 20))


def whole_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row that has an id; a null text is empty."""
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")


def read_text_file(path: str) -> str:
    """Text of a small configuration file on Spark's driver."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def saved(rows: DataFrame) -> DataFrame:
    """Rows written to the shared checkpoint folder and read from there on."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()
