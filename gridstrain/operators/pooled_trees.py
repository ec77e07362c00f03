"""One boosted-tree model over the rows of all series, however many there are.

Features are cut into ranges at quantiles once, and rows are kept as blocks of
small range numbers. Every level of a tree is one Spark job: each task adds up
counts and errors by node, feature and range over its blocks, and only these
sums, of fixed size, reach the driver, which picks the cuts.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstrain.operators.boosting import BINS, best_cuts
from gridstrain.schemas import FEATURES

BLOCK_ROWS = 1 << 16
# Blocks are rewritten with what is left to explain after so many trees.
TREES_KEPT = 5

# A tree: the features and ranges of its inner nodes, level by level, and its leaves' values.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]
# A block: its number, range numbers by feature, and what is left to explain.
Block = tuple[int, np.ndarray, np.ndarray]


def _ranges(columns: Iterable[np.ndarray], cuts: list[list[float]]) -> np.ndarray:
    return np.stack([np.searchsorted(c, v) for c, v in zip(cuts, columns)]).astype(np.uint8)


def _nodes(feature: np.ndarray, place: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Number of the node that each row reaches below the given levels; ranges up to ``place`` go left."""
    node, first = np.zeros(codes.shape[1], np.uint8), 0
    while first < len(feature):
        right = np.zeros(len(node), bool)
        for n in range(first + 1):
            right |= (node == n) & (codes[feature[first + n]] > place[first + n])
        node, first = 2 * node + right, 2 * first + 1
    return node


def _left_over(left: np.ndarray, codes: np.ndarray, trees: list[Tree]) -> np.ndarray:
    for feature, place, leaf in trees:
        left = left - leaf[_nodes(feature, place, codes)]
    return left


def _sums(codes: np.ndarray, left: np.ndarray, node: np.ndarray, nodes: int) -> np.ndarray:
    """Counts and errors by node, feature and range; rows of node ``nodes`` don't count.

    Two features at a time are counted together, which halves the passes over the rows.
    """
    width = len(codes)
    found, start = np.zeros((2, nodes, width, BINS)), node.astype(np.intp) * BINS**2
    for f in range(0, width, 2):
        g = min(f + 1, width - 1)
        at = start + (codes[f].astype(np.uint16) * BINS + codes[g])
        for kind, weights in enumerate((None, left)):
            both = np.bincount(at, weights, (nodes + 1) * BINS**2)[: nodes * BINS**2].reshape(nodes, BINS, BINS)
            found[kind, :, f], found[kind, :, g] = both.sum(2), both.sum(1)
    return found


def _grow(blocks: RDD, trees: list[Tree], turn: int, depth: int, rate: float, subsample: float, seed: int) -> Tree:
    """The next tree, fitted on a random share of the rows to what ``trees`` leave of the blocks."""
    feature, place = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for level in range(depth):
        nodes = 2**level

        def add(part: Iterator[Block], feature=feature, place=place, nodes=nodes) -> Iterator[np.ndarray]:
            total = 0
            for number, codes, left in part:
                drawn = np.random.default_rng((seed, turn, number)).integers(0, 1 << 16, len(left), np.uint16)
                node = np.where(drawn < subsample * (1 << 16), _nodes(feature, place, codes), np.uint8(nodes))
                total = total + _sums(codes, _left_over(left, codes, trees), node, nodes)
            if not np.isscalar(total):
                yield total

        n, s = sum(blocks.mapPartitions(add).collect()).cumsum(3)
        best, at, split = best_cuts(n, s)
        at = np.where(split, at, BINS - 1)
        feature, place = np.append(feature, best), np.append(place, at)
    own = np.arange(nodes)
    count, error = (np.stack([v[own, best, at], v[own, best, -1] - v[own, best, at]], 1).ravel() for v in (n, s))
    return feature, place, rate * error / np.maximum(count, 1)


def _as_blocks(cuts: list[list[float]], base: float):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, rows = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            codes, left = np.concatenate([c for c, _ in held], 1), np.concatenate([v for _, v in held])
            return pa.RecordBatch.from_pydict({"number": [number], "codes": [codes.tobytes()], "left": [left.tobytes()]})

        for batch in batches:
            *x, y = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            held.append((_ranges(x, cuts), y - base))
            rows += len(y)
            if rows >= BLOCK_ROWS:
                yield block()
                number, held, rows = number + 1, [], 0
        if rows:
            yield block()
    return convert


def fit_pooled_trees(train: DataFrame, rounds: int, depth: int, rate: float, subsample: float, seed: int,
                     label: str = "demand_mw") -> PooledTreesModel:
    """Squared-error boosting on all rows of ``train``; the first tree counts in full, the others by ``rate``."""
    rows = train.select(*[F.col(c).cast("double").alias(c) for c in FEATURES], F.col(label).cast("double").alias(label))
    shares = [i / BINS for i in range(1, BINS)]
    base, *cuts = rows.agg(F.avg(label), *[F.percentile_approx(c, shares, 1000) for c in FEATURES]).first()
    if base is None:
        raise ValueError("no training rows")
    cuts = [sorted(set(c)) for c in cuts]
    tasks, width = train.sparkSession.sparkContext.defaultParallelism, len(FEATURES)
    blocks = (rows.repartition(tasks).mapInArrow(_as_blocks(cuts, base), "number long, codes binary, left binary").rdd
              .map(lambda r: (r.number, np.frombuffer(r.codes, np.uint8).reshape(width, -1), np.frombuffer(r.left)))
              .persist(StorageLevel.MEMORY_AND_DISK))
    trees: list[Tree] = []
    written, before = 0, None
    for turn in range(rounds):
        if turn - written == TREES_KEPT:
            latest, written, before = trees[written:], turn, blocks
            blocks = before.map(lambda b, latest=latest: (b[0], b[1], _left_over(b[2], b[1], latest))).persist(StorageLevel.MEMORY_AND_DISK)
        trees.append(_grow(blocks, trees[written:], turn, depth, rate if turn else 1.0, subsample, seed))
        if before is not None:
            before.unpersist()
            before = None
    blocks.unpersist()
    return PooledTreesModel().set_trees(base, cuts, trees)


class PooledTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction`` to rows that have the features; it is null where one is missing."""

    trees = Param(Params._dummy(), "trees", "base, cuts of each feature, and trees, as JSON", typeConverter=TypeConverters.toString)

    def set_trees(self, base: float, cuts: list[list[float]], trees: list[Tree]) -> PooledTreesModel:
        return self._set(trees=json.dumps([base, cuts, [[part.tolist() for part in tree] for tree in trees]]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        base, cuts, trees = json.loads(self.getOrDefault(self.trees))
        trees = [tuple(np.array(part) for part in tree) for tree in trees]

        def predict(*columns: pd.Series) -> pd.Series:
            x = [c.to_numpy(float) for c in columns]
            codes = _ranges(x, cuts)
            # Rows in the same ranges get the same answer, so the trees are asked once for them all.
            place = (np.int64(BINS) ** np.arange(len(codes))) @ codes
            _, first, own = np.unique(place, return_index=True, return_inverse=True)
            total = -_left_over(np.full(len(first), -base), codes[:, first], trees)[own]
            return pd.Series(np.where(np.isnan(x).any(0), np.nan, total))

        predict.__annotations__ = {"columns": pd.Series, "return": pd.Series}
        return dataset.withColumn("prediction", F.pandas_udf(predict, "double")(*[F.col(c).cast("double") for c in FEATURES]))
