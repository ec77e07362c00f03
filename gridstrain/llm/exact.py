"""Exact deduplication through minimal perfect hash indexes of known digests.

A text is known by its SHA-256 digest. Digests are counted with map-side
combining first; those that repeat, and those of an earlier corpus, are the
historical digests. They are indexed in buckets by digest: a minimal perfect
hash sends each of a bucket's n digests to its own of n slots, and the slot
holds the full digest and the locator of the row that stays. A row looks its
digest up, compares all 32 bytes, and is a repeat if they are equal; a row that
is no member is the only one with its text and forms a group of its own.

Buckets hold a bounded number of distinct digests. Where copies crowd one
bucket, its index is duplicated and its rows are spread over the duplicates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstrain.llm.batches import saved, whole_texts

DIGESTS_PER_BUCKET = 20_000
ROWS_PER_LOOKUP = 100_000
SLOTS_PER_KEY = 2


def _positions(halves: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest falls in a level's table."""
    mixed = halves[:, 0] + np.uint64(2 * level + 1) * halves[:, 1]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)


def _halves(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(len(digests), 4)[:, :2]


def build_slots(digests: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """The hash's bit tables, one per level, and each distinct digest's slot.

    A digest alone at its place in a level owns that bit; the others go on to
    the next, smaller level. Its slot is the number of set bits before its own.
    """
    halves, left = _halves(digests), np.arange(len(digests))
    slots, tables, base = np.zeros(len(digests), np.int64), [], 0
    while len(left):
        size = SLOTS_PER_KEY * len(left) + 1
        at = _positions(halves[left], len(tables), size)
        alone = np.bincount(at, minlength=size) == 1
        own = alone[at]
        slots[left[own]] = base + np.cumsum(alone)[at[own]] - 1
        tables.append(alone)
        base += int(alone.sum())
        left = left[~own]
    return tables, slots


def find_slots(tables: list[np.ndarray], digests: list[bytes]) -> np.ndarray:
    """The slot each digest would have; -1 for some that have none."""
    halves, left = _halves(digests), np.arange(len(digests))
    slots, base = np.full(len(digests), -1, np.int64), 0
    for level, table in enumerate(tables):
        at = _positions(halves[left], level, len(table))
        hit = table[at]
        slots[left[hit]] = base + np.cumsum(table)[at[hit]] - 1
        base += int(table.sum())
        left = left[~hit]
    return slots


def _index(known: pd.DataFrame) -> pd.DataFrame:
    """One bucket's index: level sizes and bits, and the slots' contents."""
    digests = known["digest"].tolist()
    tables, slots = build_slots(digests)
    order = np.argsort(slots)
    return pd.DataFrame({
        "bucket": known["bucket"].iloc[:1], "levels": [[len(t) for t in tables]],
        "bits": [np.packbits(np.concatenate(tables)).tobytes()],
        "digests": [b"".join(digests[i] for i in order)],
        "keep_ids": [known["keep_id"].to_numpy(np.int64)[order].tobytes()],
        "sizes": [known["group_size"].to_numpy(np.int64)[order].tobytes()]})


def _look_up(rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """Each row's winner and group size."""
    digests = rows["digest"].tolist()
    keep, size = rows["doc_id"].to_numpy(np.int64).copy(), np.ones(len(rows), np.int64)
    if len(index) and len(rows):
        entry = index.iloc[0]
        levels = np.cumsum([0, *entry["levels"]])
        bits = np.unpackbits(np.frombuffer(entry["bits"], np.uint8), count=int(levels[-1])).astype(bool)
        slots = find_slots([bits[a:b] for a, b in zip(levels, levels[1:])], digests)
        held = entry["digests"]
        member = np.array([s >= 0 and held[32 * s : 32 * s + 32] == d for s, d in zip(slots.tolist(), digests)], bool)
        keep[member] = np.frombuffer(entry["keep_ids"], np.int64)[slots[member]]
        size[member] = np.frombuffer(entry["sizes"], np.int64)[slots[member]]
    return pd.DataFrame({"doc_id": rows["doc_id"], "keep_id": keep, "group_size": size, "digest": digests})


def exact_duplicates(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """For every row the id of the row that stays, its group's size and whether it stays itself.

    Texts are equal when their UTF-8 bytes are; null counts as empty. Of equal
    texts the largest ``doc_id`` stays, or, when ``history`` (``doc_id``,
    ``text`` of a corpus kept earlier) has the text, the row there; group sizes
    count the rows of ``docs``. Rows repeated with their id all say that they
    stay. Only these two columns are read; an empty table gives no rows.
    """
    def digests(rows: DataFrame) -> DataFrame:
        return whole_texts(rows).select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))

    own = saved(digests(docs))
    groups = own.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("group_size"))
    if history is None:
        known = groups.where("group_size > 1").withColumnRenamed("last_id", "keep_id")
    else:
        earlier = digests(history).groupBy("digest").agg(F.max("doc_id").alias("earlier_id"))
        known = (groups.join(earlier, "digest", "left").where("group_size > 1 or earlier_id is not null")
                 .select("digest", F.coalesce("earlier_id", "last_id").alias("keep_id"), "group_size"))
    buckets = 1 + own.count() // DIGESTS_PER_BUCKET
    bucket = F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")
    known = saved(known.select("*", bucket))
    crowded = (known.groupBy("bucket").agg(F.ceil(F.sum("group_size") / ROWS_PER_LOOKUP).cast("int").alias("copies"))
               .where("copies > 1"))
    index = (known.groupBy("bucket")
             .applyInPandas(_index, "bucket long, levels array<long>, bits binary, digests binary, keep_ids binary, sizes binary")
             .join(crowded, "bucket", "left")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)) - 1))).drop("copies"))
    rows = (own.select("*", bucket).join(crowded, "bucket", "left")
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.coalesce("copies", F.lit(1))).cast("int")).drop("copies"))
    found = (rows.groupBy("bucket", "part").cogroup(index.groupBy("bucket", "part"))
             .applyInPandas(_look_up, "doc_id long, keep_id long, group_size long, digest binary"))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
