"""Scores documents by masked pseudo-likelihood.

A small network predicts every token from the tokens on both sides. The
embeddings of the neighbours, scaled by their place in the window, are summed
and pass a tanh layer. The token is then found by yes/no predictions down a
binary tree over the vocabulary, whose halves are about equally frequent, so a
common token takes few predictions and each token has a probability of its own.
The sum of the log-probabilities a document's tokens get is its score.

The tree starts from the tokens' frequencies in all documents. Token ids are
written once; each round every task trains its own copy of the network in numpy
on the next share of its places, so that all are used once. Small partitions are
trained on together, so that copies don't outgrow the texts. The copies are
averaged piece by piece, a bounded number at a time. Only the average, whose size
is that of the vocabulary, comes to Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstrain.llm.batches import bound_batches, read_text_file, saved, whole_texts
from gridstrain.llm.bpe import WordBpe, loaded

SIDE, HIDDEN = 2, 24
ROUNDS, RATE = 3, 0.1
FIRST_SPAN, SPAN = 256, 4096
COPIES_AT_ONCE = 16
# A copy of the network takes about 10 MB, so one is trained on this many bytes of token ids at least, if all cores have work.
COPY_BYTES = 16 << 20
# Every place is compared with all nodes of the upper levels at once; below, only with those on its token's path.
UPPER_LEVELS = 6
_PIECE = 8192
_STEPS = [s for s in range(-SIDE, SIDE + 1) if s]


@dataclass
class Tree:
    """Binary tree over the tokens in order of frequency.

    Nodes are numbered from 1, level by level. ``path[level, token]`` is the node
    a token passes, 0 below its last one; ``right`` tells where it goes from
    there, and ``odds`` are each node's log-odds of going right. ``upper`` is the
    number of nodes, 0 included, in the upper levels. ``place`` is each token's
    place among the leaves, in whose order the nodes of every level ascend.
    """

    path: np.ndarray
    right: np.ndarray
    odds: np.ndarray
    upper: int
    place: np.ndarray


def frequency_tree(frequency: np.ndarray) -> Tree:
    """Cut the tokens in two halves of about equal frequency, and each half again."""
    width = len(frequency)
    order = np.argsort(-frequency, kind="stable")
    ends = np.concatenate([[0], np.cumsum(0.999 * frequency[order] + 0.001 / width)])
    place, low, high = np.arange(width), np.zeros(width, np.int64), np.full(width, width)
    path, right, odds = [], [], [np.zeros(1)]
    nodes, upper = 1, 1
    while (open_ := high - low > 1).any():
        cut = np.clip(np.searchsorted(ends, (ends[low] + ends[high]) / 2), low + 1, high - 1)
        first = np.flatnonzero(open_ & (place == low))
        odds.append(np.log((ends[high] - ends[cut])[first] / (ends[cut] - ends[low])[first]))
        path.append(np.where(open_, nodes - 1 + np.cumsum(open_ & (place == low)), 0))
        right.append(open_ & (place >= cut))
        low, high = np.where(right[-1], cut, low), np.where(open_ & ~right[-1], cut, high)
        nodes += len(first)
        upper = nodes if len(path) <= UPPER_LEVELS else upper
    back = np.argsort(order)
    levels = (len(path), width)
    return Tree(np.array(path, np.int32).reshape(levels)[:, back], np.array(right, bool).reshape(levels)[:, back],
                np.concatenate(odds).astype(np.float32), upper, back.astype(np.min_scalar_type(width)))


def unpack(weights: np.ndarray, width: int) -> list[np.ndarray]:
    """The network's arrays as views of one flat array; one more embedding stands for the space around a text."""
    shapes = [(width + 1, HIDDEN), (2 * SIDE, HIDDEN), (HIDDEN,), (width, HIDDEN), (width,)]
    ends = np.cumsum([int(np.prod(s)) for s in shapes])
    return [part.reshape(s) for part, s in zip(np.split(weights[: ends[-1]], ends[:-1]), shapes)]


def initial_weights(tree: Tree, seed: int = 3) -> np.ndarray:
    """A network that gives each token its frequency, whatever stands around it."""
    width = len(tree.odds)
    weights = np.zeros((2 * width + 2 + 2 * SIDE) * HIDDEN + width, np.float32)
    table, scale, _, _, odds = unpack(weights, width)
    table[:] = np.random.default_rng(seed).normal(0, 0.1, table.shape)
    scale[:] = 1
    odds[:] = tree.odds
    return weights


def joined(ids: list[bytes], width: int) -> np.ndarray:
    """Token ids of several texts with space around each."""
    gap = np.full(SIDE, width, "<u4").tobytes()
    return np.frombuffer(gap + b"".join(i + gap for i in ids), "<u4").astype(np.int32)


def hidden_layer(arrays: list[np.ndarray], near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings of a stretch of tokens, and the hidden layer at all its places but ``SIDE`` at either end."""
    table, scale, bias = arrays[:3]
    around = table[near]
    n = len(near) - 2 * SIDE
    total = np.tile(bias, (n, 1))
    for i, step in enumerate(_STEPS):
        total += around[SIDE + step : SIDE + step + n] * scale[i]
    return around, np.tanh(total, out=total)


def upper_scores(arrays: list[np.ndarray], tree: Tree, hidden: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, ...]:
    """For the upper levels: where each path lies in a table of places by nodes, which steps are real, go right, and their scores."""
    to_node, odds = arrays[3:]
    nodes = tree.path[:UPPER_LEVELS, token]
    at = nodes + np.arange(len(token)) * tree.upper
    return at, nodes > 0, tree.right[:UPPER_LEVELS, token], (hidden @ to_node[: tree.upper].T + odds[: tree.upper]).ravel()[at]


def lower_levels(tree: Tree, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All steps of the further levels in order of their node: the place, the node, whether it goes right, and where each level ends."""
    rows = np.argsort(tree.place[token], kind="stable")
    token, held = token[rows], [(rows[:0], token[:0], np.zeros(0, bool))]
    for path, right in zip(tree.path[UPPER_LEVELS:], tree.right[UPPER_LEVELS:]):
        node = path[token]
        on = np.flatnonzero(node)
        if not len(on):
            break
        rows, token = rows[on], token[on]
        held.append((rows, node[on], right[token]))
    return *(np.concatenate(c) for c in zip(*held)), np.cumsum([len(h[0]) for h in held])


def token_logs(arrays: list[np.ndarray], tree: Tree, near: np.ndarray) -> np.ndarray:
    """Log-probability of each token of a stretch but ``SIDE`` at either end; 0 for the space around texts."""
    to_node, odds = arrays[3:]
    _, hidden = hidden_layer(arrays, near)
    live = np.flatnonzero(near[SIDE:-SIDE] < len(odds))
    token, hidden = near[SIDE:-SIDE][live], hidden[live]
    _, real, right, score = upper_scores(arrays, tree, hidden, token)
    made = -(np.log(1 + np.exp(np.where(right, -score, score))) * real).sum(0)
    rows, node, right, _ = lower_levels(tree, token)
    score = np.einsum("ij,ij->i", hidden[rows], to_node[node]) + odds[node]
    made = made - np.bincount(rows, np.log(1 + np.exp(np.where(right, -score, score))), len(token))
    logs = np.zeros(len(near) - 2 * SIDE)
    logs[live] = made
    return logs


def _move(array: np.ndarray, past: np.ndarray, slope: np.ndarray, rows=slice(None)) -> None:
    total = past[rows] + slope**2
    past[rows] = total
    array[rows] -= RATE * slope / np.sqrt(total)


def _sums(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys``, which lie together, and the sum of ``values`` for each."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(values, starts) if len(starts) else values


def train_step(arrays: list[np.ndarray], past: list[np.ndarray], tree: Tree, near: np.ndarray) -> None:
    """One gradient step over a stretch of tokens with per-weight rates; ``past`` holds the sums of squared slopes."""
    table, scale, bias, to_node, odds = arrays
    around, hidden = hidden_layer(arrays, near)
    token = near[SIDE:-SIDE]
    live = np.flatnonzero(token < len(odds))
    token, own = token[live], hidden[live]
    at, real, right, score = upper_scores(arrays, tree, own, token)
    error = np.zeros((len(token), tree.upper), np.float32)
    error.ravel()[at] = (1 / (1 + np.exp(-score)) - right) * real
    error[:, 0] = 0
    back = error @ to_node[: tree.upper]
    _move(to_node, past[3], error.T @ own, slice(tree.upper))
    _move(odds, past[4], error.sum(0), slice(tree.upper))
    rows, node, right, ends = lower_levels(tree, token)
    near_own, weights = own[rows], to_node[node]
    error = (1 / (1 + np.exp(-np.einsum("ij,ij->i", near_own, weights) - odds[node])) - right).astype(np.float32)[:, None]
    weights *= error
    for begin, end in zip(ends, ends[1:]):  # a place comes once a level
        back[rows[begin:end]] += weights[begin:end]
    near_own *= error
    seen, slope = _sums(near_own, node)
    _move(to_node, past[3], slope, seen)
    _move(odds, past[4], _sums(error, node)[1][:, 0], seen)
    inner = np.zeros_like(hidden)
    inner[live] = back
    inner *= 1 - hidden**2
    slopes, n = np.zeros_like(around), len(hidden)
    steps = np.empty_like(scale)
    for i, step in enumerate(_STEPS):
        at = slice(SIDE + step, SIDE + step + n)
        slopes[at] += inner * scale[i]
        steps[i] = np.einsum("ij,ij->j", inner, around[at])
    _move(scale, past[1], steps)
    _move(bias, past[2], inner.sum(0))
    order = np.argsort(near.astype(np.min_scalar_type(len(odds))), kind="stable")
    seen, slope = _sums(slopes[order], near[order])
    _move(table, past[0], slope, seen)


def spans(flat: np.ndarray, before: int) -> Iterator[np.ndarray]:
    """Stretches that hold each place once between their ends; they grow with what came ``before``."""
    at = SIDE
    while at < len(flat) - SIDE:
        end = min(len(flat) - SIDE, at + min(SPAN, max(FIRST_SPAN, (before + at) // 16)))
        yield flat[at - SIDE : end + SIDE]
        at = end


def pieces(seen: int, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A partition's flat array, cut up, with the number of tokens it comes from."""
    cut = [values[at : at + _PIECE].astype(np.float32).tobytes() for at in range(0, len(values), _PIECE)]
    yield pa.RecordBatch.from_arrays([pa.array(range(len(cut)), pa.int32()), pa.array([seen] * len(cut), pa.int64()), pa.array(cut, pa.binary())],
                                     ["piece", "seen", "part"])


def averaged(copies: DataFrame, partitions: int) -> np.ndarray | None:
    """Mean of all partitions' arrays by the tokens they have seen; nothing without tokens.

    Each step joins ``COPIES_AT_ONCE`` copies, so no task holds more of a piece.
    """
    def mean(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(n * np.frombuffer(part, np.float32).astype(float) for n, part in zip(rows["seen"], rows["part"]))
        seen = rows["seen"].sum()
        return pd.DataFrame({"piece": rows["piece"].iloc[:1], "seen": [seen], "part": [(total / seen).astype(np.float32).tobytes()],
                             "source": rows["source"].iloc[:1]})

    copies = copies.withColumn("source", F.spark_partition_id())
    while True:
        copies = (copies.withColumn("source", F.expr(f"source div {COPIES_AT_ONCE}").cast("int")).groupBy("piece", "source")
                  .applyInPandas(mean, "piece int, seen long, part binary, source int"))
        partitions = -(-partitions // COPIES_AT_ONCE)
        if partitions <= 1:
            break
    held = copies.select("piece", "part").collect()
    return np.frombuffer(b"".join(bytes(r["part"]) for r in sorted(held, key=lambda r: r["piece"])), np.float32) if held else None


def fit(coded: DataFrame, width: int) -> tuple[Tree, np.ndarray]:
    """The tree and averaged weights after ``ROUNDS`` rounds over the documents' token ids."""
    kind = "piece int, seen long, part binary"
    size = coded.agg(F.sum(F.length("ids"))).first()[0] or 0
    partitions = min(coded.rdd.getNumPartitions(), max(coded.sparkSession.sparkContext.defaultParallelism, size // COPY_BYTES))
    coded = coded.select("ids").coalesce(max(partitions, 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=width)
        if total.any():
            yield from pieces(int(total.sum()), total / total.sum())

    frequency = averaged(coded.mapInArrow(count, kind), partitions)
    tree = frequency_tree(np.full(width, 1 / width) if frequency is None else frequency.astype(float))
    weights = initial_weights(tree)
    shared = coded.sparkSession.sparkContext.broadcast(tree)
    for turn in range(ROUNDS if frequency is not None else 0):
        start = coded.sparkSession.sparkContext.broadcast(weights)

        def train(batches: Iterator[pa.RecordBatch], start=start, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own, seen, number = start.value.copy(), 0, 0
            arrays, past = unpack(own, width), unpack(np.ones(len(own), np.float32), width)
            for batch in batches:
                flat = joined(batch.column(0).to_pylist(), width)
                for near in spans(flat, seen):
                    if number % ROUNDS == turn:
                        train_step(arrays, past, shared.value, near)
                    number += 1
                seen += len(flat)
            if seen:
                yield from pieces(seen, own)

        mean = averaged(coded.mapInArrow(train, kind), partitions)
        weights = weights if mean is None else mean
    return tree, weights


def score_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (sum over all tokens) and ``mean_log_likelihood`` (by word).

    The model is trained on ``docs`` themselves. Every token of every document
    is scored. Null and empty texts have no words, a sum of 0 and no mean.
    """
    bound_batches(docs.sparkSession)
    text = read_text_file(tokenizer_file)
    spec, width = docs.sparkSession.sparkContext.broadcast(text), WordBpe(text).width

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(spec.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.split()) for t in texts], pa.int64()), pa.array(bpe.encode_batch(texts), pa.binary())],
                ["doc_id", "n_words", "ids"])

    coded = saved(whole_texts(docs).mapInArrow(encode, "doc_id long, n_words long, ids binary"))
    model = docs.sparkSession.sparkContext.broadcast(fit(coded, width))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, weights = model.value
        arrays = unpack(weights, width)
        for batch in batches:
            ids = batch.column(2).to_pylist()
            flat = joined(ids, width)
            logs = np.concatenate([[0.0], *(token_logs(arrays, tree, near) for near in spans(flat, 16 * SPAN))])
            sizes = np.array([len(i) // 4 for i in ids], np.int64)
            ends = np.cumsum(sizes + SIDE) - SIDE
            sums = np.cumsum(logs)
            total = sums[ends] - sums[ends - sizes]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(total, pa.float64())],
                                             ["doc_id", "n_words", "log_likelihood"])

    return (coded.mapInArrow(score, "doc_id long, n_words long, log_likelihood double")
            .withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))
