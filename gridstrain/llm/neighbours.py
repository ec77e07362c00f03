"""Exact top-k search by integer inner product, with block-at-a-time pruning.

Vectors are packed into blocks of rows that lie together, each with the
greatest and least value of every term. For a query, the sum over terms of the
query's weight times the favourable extreme bounds every score in a block.
Blocks are visited in order of that bound and scored through their packed
forward index until the next bound falls below the k-th score found.

Query batches meet block groups by key, a bounded piece of work at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstrain.llm.batches import saved

BLOCK, BLOCKS_PER_GROUP, QUERY_BATCH = 1024, 32, 256
LARGEST = 2.0**62
_PACKED = "size int, ids binary, vectors binary"


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` of integers floor(scale * x).

    Vectors that are null or empty or hold null or non-finite components take no
    part. A component too large for a 64-bit integer is an error.
    """
    x = F.col(vector_column)
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))

    def whole(v: Column) -> Column:
        scaled = v.cast("double") * scale
        return F.when(F.abs(scaled) < LARGEST, F.floor(scaled)).otherwise(
            F.raise_error(F.lit("a vector component is too large to be searched by integer products")).cast("long"))

    return (rows.where(x.isNotNull() & (F.size(x) > 0) & F.col(id_column).isNotNull()).where(usable)
            .select(F.col(id_column).cast("long").alias("id"), F.transform(x, whole).alias("vector")))


def _pack(most: int):
    """Rows of a partition in blocks of vectors of equal size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, vectors = zip(*held.pop(size))
            vectors = np.concatenate(vectors)
            narrow = np.abs(vectors).max() < 2**31
            return pa.RecordBatch.from_arrays(
                [pa.array([size], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()]),
                 pa.array([vectors.astype(np.int32 if narrow else np.int64).tobytes()])], ["size", "ids", "vectors"])

        for batch in batches:
            values = np.asarray(batch.column(1).flatten())
            ends = np.cumsum(np.asarray(batch.column(1).value_lengths()))
            for i, vector in zip(batch.column(0).to_pylist(), np.split(values, ends[:-1])):
                held.setdefault(len(vector), []).append((i, vector))
                if len(held[len(vector)]) == most:
                    yield block(len(vector))
        for size in list(held):
            yield block(size)

    return run


def _unpack(row) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole-number vectors; these are packed in 32 bits where all of a block fit."""
    ids = np.frombuffer(row.ids, np.int64)
    kind = np.int32 if len(row.vectors) == 4 * len(ids) * row.size else np.int64
    return ids, np.frombuffer(row.vectors, kind).reshape(-1, row.size)


def products(weights: np.ndarray, vectors: np.ndarray, most: float) -> np.ndarray:
    """Exact inner products, none beyond ``most``, in the fastest numbers that hold them."""
    if most < 2.0**53:
        return weights.astype(np.float64) @ vectors.T.astype(np.float64)
    if most < 2.0**62:
        return weights.astype(np.int64) @ vectors.T.astype(np.int64)
    made = weights.astype(object) @ vectors.T.astype(object)
    if max(map(abs, made.ravel())) >= 2**63:
        raise OverflowError("an inner product does not fit a 64-bit integer")
    return made.astype(np.int64)


def _search(k: int):
    """The k best of a group of blocks for each query of a batch."""
    def run(queries: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found: list[np.ndarray] = []
        held = [_unpack(b) for b in blocks.itertuples(index=False, name="Row")]
        largest = max((float(np.abs(v).max()) for _, v in held), default=0.0)
        if largest < 2.0**31:
            held = [(ids, v.astype(np.float64)) for ids, v in held]
        for batch in queries.itertuples(index=False, name="Row"):
            names, weights = _unpack(batch)
            if not held:
                continue
            most = float(np.abs(weights).max()) * largest * weights.shape[1]
            exact = most < 2.0**53
            up, down = np.maximum(weights, 0).astype(np.float64), np.minimum(weights, 0).astype(np.float64)
            slack = 1 + most * weights.shape[1] * 2.0**-50
            bounds = np.stack([up @ v.max(0) + down @ v.min(0) for _, v in held], 1)
            scores = np.full((len(names), k), -np.inf if exact else np.iinfo(np.int64).min, np.float64 if exact else np.int64)
            best = np.full((len(names), k), -1, np.int64)
            order = np.argsort(-bounds, axis=1, kind="stable")
            for turn in range(len(held)):
                for b in np.unique(order[:, turn]):
                    ids, vectors = held[b]
                    # A bound is rounded by less than the slack; equal scores may still win by id.
                    rows = np.flatnonzero((order[:, turn] == b) & ((bounds[:, b] + slack >= scores[:, -1]) | (best[:, -1] < 0)))
                    if not len(rows):
                        continue
                    made = products(weights[rows], vectors, most)
                    made = np.concatenate([scores[rows], made], 1)
                    who = np.concatenate([best[rows], np.broadcast_to(ids, (len(rows), len(ids)))], 1)
                    own = who == names[rows, None]
                    place = np.lexsort((who, -made, own | (who < 0)), axis=1)[:, :k]
                    scores[rows], best[rows] = np.take_along_axis(made, place, 1), np.where(
                        np.take_along_axis(own, place, 1), -1, np.take_along_axis(who, place, 1))
            query, at = np.nonzero(best >= 0)
            found.append(np.stack([names[query], best[query, at], scores[query, at].astype(np.int64)], 1))
        rows = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
        return pd.DataFrame(rows, columns=["query_id", "id", "score"])

    return run


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def nearest(rows: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding",
            k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score``: the ``k`` highest scores of each query over all other rows.

    ``is_query`` picks the queries. Equal scores go to the smaller id. Vectors
    only meet others of their size; fewer others give fewer rows.
    """
    blocks = saved(whole_vectors(rows, id_column, vector_column, scale).sortWithinPartitions("id").mapInArrow(_pack(BLOCK), _PACKED))
    queries = saved(whole_vectors(rows.where(is_query), id_column, vector_column, scale)
                    .repartition(1 + rows.where(is_query).count() // (4 * QUERY_BATCH), "id")
                    .mapInArrow(_pack(QUERY_BATCH), _PACKED))
    groups, batches = 1 + blocks.count() // BLOCKS_PER_GROUP, 1 + queries.count()
    numbered = blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    asked = queries.withColumn("batch", F.pmod(F.xxhash64("ids"), F.lit(batches)))
    left = asked.withColumn("part", F.explode(_numbers(groups)))
    right = numbered.withColumn("batch", F.explode(_numbers(batches)))
    found = (left.groupBy("batch", "part", "size").cogroup(right.groupBy("batch", "part", "size"))
             .applyInPandas(_search(k), "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
