"""Near-duplicate documents by SimHash, found by exact tiled comparison.

A document's 64-bit fingerprint holds the majority of each bit over the hashes
of its word shingles. Equal fingerprints are taken together; the distinct ones
are laid out in tiles by population count and every pair of tiles that can hold
a link is compared with exclusive-or and bit counts.

Changing one bit changes a population count by one. So the counts of the four
16-bit quarters, together, differ by no more than the number of differing bits,
and tile pairs whose counts are further apart than the radius are never made.
Large cells of equal counts are cut into several tiles.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstrain.llm.batches import bound_batches, saved, whole_texts
from gridstrain.llm.components import connected_components

TILE = 2048
SEED = 42
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of one text: ASCII letters in lower case, words between ASCII white space.

    Fewer words than a shingle are hashed as one sequence; no word gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(line, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-shingle] + 1]).tolist()
    ends = ends[shingle - 1 :].tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), _HASHES_AT_ONCE):
        hashes = np.array([digest(line[s:e], SEED) for s, e in
                           zip(starts[at : at + _HASHES_AT_ONCE], ends[at : at + _HASHES_AT_ONCE])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and its text's ``fingerprint`` as a signed long of the same bits."""
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return whole_texts(docs).mapInArrow(run, "doc_id long, fingerprint long")


def _links(radius: int):
    """Pairs within ``radius`` differing bits between (or inside) the tiles of a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids_a, ids_b = (batch.column(i) for i in range(4))
            found = []
            for i in range(batch.num_rows):
                # Unsigned: bit counts of negative numbers are those of their magnitude.
                left, right = (np.asarray(x[i].values).view(np.uint64) for x in (a, b))
                near = np.bitwise_count(left[:, None] ^ right[None, :]) <= radius
                rows, columns = np.nonzero(near)
                if len(rows):
                    found.append((np.asarray(ids_a[i].values)[rows], np.asarray(ids_b[i].values)[columns]))
            one, two = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))
            apart = one != two
            yield pa.RecordBatch.from_arrays([pa.array(one[apart]), pa.array(two[apart])], ["a", "b"])

    return run


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) between representatives of distinct fingerprints.

    ``distinct`` has ``fingerprint`` and ``rep``, one row for each fingerprint.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", s).bitwiseAND(0xFFFF)) for s in (0, 16, 32, 48)]
    cell = sum(q.cast("int") * 64**i for i, q in enumerate(quarters))
    placed = distinct.withColumn("cell", cell)
    crowded = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).where("tiles > 1")
    tiles = (placed.join(crowded, "cell", "left")
             .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.coalesce("tiles", F.lit(1))).cast("int"))
             .groupBy("cell", "tile").agg(F.collect_list(F.struct("fingerprint", "rep")).alias("held"))
             .select("cell", "tile", F.col("held.fingerprint").alias("prints"), F.col("held.rep").alias("reps")))
    tiles = saved(tiles)
    reach = [s for s in itertools.product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]
    # Of a shift and its opposite one is enough.
    shifts = [sum(x * 64**i for i, x in enumerate(s)) for s in reach if s[::-1] >= (0, 0, 0, 0)]
    left = tiles.select("cell", F.explode(F.array(*map(F.lit, shifts))).alias("shift"), F.col("tile").alias("tile_a"),
                        F.col("prints").alias("prints_a"), F.col("reps").alias("reps_a"))
    pairs = (left.withColumn("cell", F.col("cell") + F.col("shift")).join(tiles, "cell")
             .where("shift != 0 or tile_a <= tile").select("prints_a", "prints", "reps_a", "reps"))
    return pairs.mapInArrow(_links(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; the component is the smallest id reachable over links. Null and empty
    texts have fingerprint zero and are linked like any other. Rows that repeat
    an id are returned each; other columns are left out.
    """
    prints = saved(fingerprints(docs, shingle))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")))
    components = connected_components(near_links(distinct, radius))
    named = (distinct.join(components, distinct["rep"] == components["node"], "left")
             .select("fingerprint", F.coalesce("component", "rep").alias("component_id")))
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
