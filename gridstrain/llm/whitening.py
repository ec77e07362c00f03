"""Whitens embeddings along the main directions of their covariance.

Each partition keeps an eigendecomposition of what it has read. A vector, taken
from the mean of all, is a rank-one update: the new eigenvalues are the roots of
the secular equation, which lie between the old ones, and the new eigenvectors
follow from them. Directions that an update leaves alone are deflated first. A
batch with more vectors than dimensions is first turned, without loss, into as
many vectors as there are dimensions, so an update's cost is shared by many rows.
Partitions' spectra are combined, a bounded number at a time, by updating one
with the scaled eigenvectors of the next.

The result is a complete basis that is right up to accumulated rounding. A last
pass projects all vectors on it and solves the small eigenproblem left there
(Rayleigh-Ritz), which brings values and directions to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstrain.llm.batches import saved

FAN_IN = 16
STEPS = 40
_EPS = np.finfo(float).eps
_STATE = "part long, state binary"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)) = 0 for ascending poles and positive weights.

    Each root is returned as the number of its nearest pole and the distance
    from it, so that differences from poles keep their precision.
    """
    n = len(poles)
    own, upper = np.arange(n), np.append(poles[1:], poles[-1] + weights.sum())
    gap = upper - poles
    middle = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(1)
    # The function rises from each pole to the next.
    origin = np.where((middle < 0) & (own < n - 1), own + 1, own)
    right = origin > own
    low = np.where(right, -gap / 2, np.where(middle < 0, gap / 2, 0.0))
    high = np.where(right, 0.0, np.where(middle < 0, gap, gap / 2))
    shifted = poles - poles[origin][:, None]
    left_side = own <= own[:, None]
    next_pole = upper - poles[origin]
    own_pole = poles - poles[origin]
    x = (low + high) / 2
    for _ in range(STEPS):
        apart = shifted - x[:, None]
        part = weights / apart
        value = 1 + part.sum(1)
        size = 1 + np.abs(part).sum(1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        open_roots = np.abs(value) > n * _EPS * size
        if not open_roots.any():
            break
        slope = part / apart
        before = np.where(left_side, slope, 0).sum(1)
        after = slope.sum(1) - before
        # A curve with the two neighbouring poles and the same value and slopes gives the next point.
        a, b = own_pole - x, next_pole - x
        c = value - a * before - b * after
        p, q = (a + b) * value - a * b * (before + after), a * b * value
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            move = np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        ahead = x + move
        x = np.where(open_roots, np.where((ahead > low) & (ahead < high), ahead, (low + high) / 2), x)
    return origin, x


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and eigenvectors (columns) of the old matrix plus ``added`` times itself."""
    z = added @ vectors
    total = z @ z
    if not total > 0:
        return values, vectors
    small = 8 * _EPS * max(values[-1], total)
    values, vectors = values.copy(), vectors.copy()
    # Within a group of equal eigenvalues any basis will do: one with a single direction that the update meets.
    first = np.flatnonzero(np.diff(values, prepend=-np.inf) > small)
    if len(first) < len(values):
        for a, b in zip(first, np.append(first[1:], len(values))):
            length = np.sqrt(z[a:b] @ z[a:b])
            if b - a > 1 and length > 0:
                mirror = z[a:b].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                mirror /= np.sqrt(mirror @ mirror)
                vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ mirror, mirror)
                z[a:b], z[b - 1] = 0, -np.copysign(length, z[b - 1])
    met = np.flatnonzero(np.abs(z) * np.sqrt(total) > small)
    if not len(met):
        return values, vectors
    poles = values[met]
    origin, x = secular_roots(poles, z[met] ** 2)
    # poles[j] - root[i], and the update for which these roots are exact: its eigenvectors are orthogonal.
    apart = (poles - poles[origin][:, None]) - x[:, None]
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1)
    ratio = apart / np.where(np.eye(len(met), dtype=bool), -1, between)
    exact = np.copysign(np.sqrt(np.abs(np.prod(ratio, axis=0))), z[met])
    inner = exact / apart
    inner /= np.sqrt((inner**2).sum(1, keepdims=True))
    values[met] = poles[origin] + x
    vectors[:, met] = vectors[:, met] @ inner.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _rows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return np.asarray(batch.column(batch.num_columns - 1).flatten()).reshape(-1, size)


def _reduced(states: DataFrame, merge: Callable[[list[bytes]], bytes]) -> bytes:
    """One state from those of all partitions, ``FAN_IN`` at a time."""
    def step(held: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": held["part"].iloc[:1] // FAN_IN, "state": [merge(held.sort_values("part")["state"].tolist())]})

    states = saved(states)
    left = states.agg(F.max("part")).first()[0] + 1
    while left > 1:
        states = saved(states.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(step, _STATE))
        left = -(-left // FAN_IN)
    return bytes(states.first()["state"])


def _per_partition(start: Callable, add: Callable) -> Callable:
    """A partition's state after all its batches, with the partition's number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        state = start()
        for batch in batches:
            state = add(state, batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([np.concatenate([np.ravel(a) for a in state]).tobytes()], pa.binary())],
            ["part", "state"])

    return run


def _added(states: list[bytes]) -> bytes:
    return np.sum([np.frombuffer(s) for s in states], axis=0).tobytes()


def second_moments(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sum over all vectors of the outer products of their projections on ``basis``."""
    size, width = basis.shape

    def add(state, batch):
        seen = (_rows(batch, size) - mean) @ basis
        return [state[0] + seen.T @ seen]

    total = _reduced(vectors.select("x").mapInArrow(_per_partition(lambda: [np.zeros((width, width))], add), _STATE), _added)
    return np.frombuffer(total).reshape(width, width)


def spectrum(vectors: DataFrame, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors (columns) of the sum of all centred vectors' outer products."""
    size = len(mean)

    def add(state, batch):
        rows = _rows(batch, size) - mean
        # The triangle of a QR decomposition has the same sum of outer products.
        for row in np.linalg.qr(rows, mode="r") if len(rows) > size else rows:
            state = rank_one_update(*state, row)
        return state

    def merge(states: list[bytes]) -> bytes:
        held = [np.split(np.frombuffer(s), [size]) for s in states]
        values, axes = held[0][0], held[0][1].reshape(size, size)
        for more, directions in held[1:]:
            for value, direction in zip(more, directions.reshape(size, size).T):
                if value > 0:
                    values, axes = rank_one_update(values, axes, np.sqrt(value) * direction)
        return np.concatenate([values, axes.ravel()]).tobytes()

    start = _per_partition(lambda: (np.zeros(size), np.eye(size)), add)
    basis = np.frombuffer(_reduced(vectors.select("x").mapInArrow(start, _STATE), merge))[size:].reshape(size, size)
    basis = np.linalg.qr(basis[:, ::-1])[0]
    values, inner = np.linalg.eigh(second_moments(vectors, mean, basis))
    return values[::-1], basis @ inner[:, ::-1]


def whiten(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = 4, scale: int = 256) -> DataFrame:
    """Each vector's place along the first ``components`` principal axes, in standard deviations.

    Vectors are taken as integers floor(scale * c). Axes and their variance come
    from all different vectors, each counted once, however often it is repeated.
    One row for each vector and axis: ``id``, ``component`` (from 1, by falling
    variance), ``n`` (different vectors), ``deviation`` (the exact squared
    distance of n * x from the sum of all; null beyond 64 bits), ``whitened``,
    ``explained`` (share of the whole variance) and ``identity_error`` (how far
    the covariance of the results is from the identity, one value for all).

    Vectors that are null or empty or hold null or non-finite components are
    left out. Axes without variance have no rows, so a table of one vector,
    repeated or not, gives none, like an empty one. Vectors of unequal length
    are an error.
    """
    c = F.col(vector_column)
    usable = rows.where(c.isNotNull() & (F.size(c) > 0)).where(
        F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf"))))
    vectors = saved(usable.select(F.col(id_column).cast("long").alias("id"), F.transform(c, lambda v: F.floor(v.cast("double") * scale)).alias("x")))
    schema = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    distinct = saved(vectors.select("x").distinct())
    sizes = distinct.agg(F.min(F.size("x")), F.max(F.size("x")), F.count("*")).first()
    size, n = sizes[1], sizes[2]
    if n and sizes[0] != size:
        raise ValueError(f"vectors have from {sizes[0]} to {size} components")
    if n < 2:
        return rows.sparkSession.createDataFrame([], schema)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(_rows(batch, size).sum(0))], ["at", "total"])

    held = distinct.mapInArrow(sums, "at int, total long").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()
    total = [int(t) for _, t in sorted(held)]
    mean = np.array([t / n for t in total])
    values, axes = spectrum(distinct, mean)
    count = int((values[:components] > size * n * _EPS * values[0]).sum())
    explained = values[:count] / values.sum()
    to_white = axes[:, :count] / np.sqrt(values[:count] / n)
    error = float(np.abs(second_moments(distinct, mean, to_white) / n - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch, size)
            if size * (n * int(np.abs(x).max(initial=0)) + max(map(abs, total))) ** 2 < 1 << 63:
                far = ((n * x - np.array(total)) ** 2).sum(1).tolist()
            else:
                far = [sum((n * a - b) ** 2 for a, b in zip(row, total)) for row in x.tolist()]
            fits = [d if d < 1 << 63 else None for d in far]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.asarray(batch.column(0).to_numpy(zero_copy_only=False)), count), pa.int64(), from_pandas=True),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array([n] * (len(x) * count), pa.int64()),
                 pa.array([d for d in fits for _ in range(count)], pa.int64()), pa.array(((x - mean) @ to_white).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array([error] * (len(x) * count), pa.float64())],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)
