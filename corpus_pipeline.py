"""From raw documents to training sequences, one stage after another.

Each stage reads what the one before it wrote: poor documents go, then exact
copies, then near copies; personal data is replaced by pseudonyms; what is left
is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstrain.llm import exact, jobs, packing, pseudonyms, quality, simhash
from gridstrain.llm.batches import saved
from gridstrain.session import run_dir

def row_column(docs: DataFrame) -> str:
    """A name for row numbers that no column of ``docs`` has, in any case."""
    taken, name = {c.lower() for c in docs.columns}, "_row"
    while name in taken:
        name += "_"
    return name


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, in the order of ``doc_id``.

    Ids that differ in all rows are these numbers. Otherwise rows are sorted by
    id and written with their numbers, so that later reads see the same ones.
    """
    row = row_column(docs)
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn(row, F.col("doc_id").cast("long"))
    rows = docs.withColumn(row, F.monotonically_increasing_id())
    return saved(rows.repartitionByRange("doc_id", row).sortWithinPartitions("doc_id", row).withColumn(row, F.monotonically_increasing_id()))


def without(rows: DataFrame, gone: DataFrame, row: str) -> DataFrame:
    """Numbered rows but those whose number is the ``doc_id`` of one in ``gone``; the numbers go."""
    return rows.join(gone.select(F.col("doc_id").alias(row)), row, "left_anti").drop(row)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality.keep_good(docs, jobs.table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each different text: the one with the largest id, or one of those."""
    rows, row = numbered(docs), row_column(docs)
    copies = exact.exact_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    return without(rows, copies.where("not kept"), row).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each group of near copies: the one with the smallest id, or one of those."""
    rows, row = numbered(docs), row_column(docs)
    groups = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle=3, radius=2)
    return without(rows, groups.where("doc_id != component_id"), row).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with pseudonyms in place of personal values."""
    hidden = pseudonyms.pseudonymize(docs, jobs.pseudonym_key(spark))
    return hidden.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else hidden


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their sequence and place in it."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), capacity=4096, end_id=1)


STAGES = [
    ("quality", drop_poor),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder."""
    docs, folder = jobs.table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
