"""Corpus jobs over a folder of tables: each reads whole tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstrain.llm import bpe, collocations, exact, jaccard, licences, likelihood, neighbours, packing, pseudonyms, quality, simhash, substrings, whitening

KEY_SETTING = "spark.gridstrain.pseudonymKey"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary used for token counts, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on. Set it in production; unset, anyone can undo them."""
    return spark.conf.get(KEY_SETTING, "")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which copy of its text stays and how many there are."""
    return exact.exact_duplicates(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file(), capacity=4096, end_id=1)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits or fewer."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, radius=2)


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms of the same format."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, pseudonym_key(spark))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every notice of a known licence."""
    return licences.find_licences(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    found = neighbours.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)
    return found.withColumnRenamed("id", "vec_id")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each document's words can be told from their neighbours."""
    return likelihood.score_documents(table(spark, tables_dir, "documents"), tokenizer_file())


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of their decoded text."""
    docs = table(spark, tables_dir, "documents")
    decoded = bpe.decode_documents(bpe.encode_documents(docs, tokenizer_file()), tokenizer_file())
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing all repeated 400-byte strings takes from each document, and the text that is left.

    Removal works on bytes, so ``text`` has a replacement mark where a character was cut.
    """
    cut = substrings.remove_repeats(table(spark, tables_dir, "documents"), length=400)
    kept = F.length("kept").cast("long")
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - kept).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their four main axes, in standard deviations."""
    return whitening.whiten(table(spark, tables_dir, "embeddings"), components=4, scale=256).withColumnRenamed("id", "vec_id")


def collocations_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.find_collocations(table(spark, tables_dir, "documents"), least=100, most=2000)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return jaccard.similar_documents(table(spark, tables_dir, "documents"), length=5)
