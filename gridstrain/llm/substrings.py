"""Removes every long byte string that occurs more than once in a corpus.

All starts of ``length``-byte strings are sorted into buckets of equal strings,
as a suffix array would be, by refining buckets through identifiers of later
offsets, without ever holding all suffixes:

* Identifiers double. The identifier of a 2k-byte string is made of those of
  its first half and of the string k bytes later, so each level reuses the last.
* A string's initial bucket is its least q-gram, the *anchor*. Neighbouring
  starts share an anchor and are handled as one run, so there is about one row
  for every 170 bytes. A bucket with one run holds no repeat.
* Refining looks at a run's *core*, the bytes common to all its strings, and at
  its *whole*, the bytes of all of them. Equal wholes settle the run: all its
  strings repeat. A core found once settles it too: none does. Other runs are
  cut into blocks by their distance to the anchor and refined again, down to
  single strings. Equal wholes are refined once, by one representative.

Buckets are counted with map-side combining and joined by identifier, so a
passage in a third of all documents is no single task's work. Identifiers have
64 bits and only count within their bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstrain.llm.batches import bound_batches, saved, whole_texts

GRAM = 64
LONGEST_NAME = 256
BLOCKS = (64, 8, 1)
_BUFFER = 1 << 16
_RUN = "core long, whole long, key long, at long, low int, high int"
_RANDOM = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC4CEB9FE1A85EC53)


def _join(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of strings from those of two parts."""
    name = first * _A
    name += later
    name ^= name >> np.uint64(32)
    name *= _B
    name ^= name >> np.uint64(29)
    return name


def identifiers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the ``GRAM`` and of the ``LONGEST_NAME`` bytes from each position on."""
    name, size, grams = _RANDOM[data], 1, np.zeros(0, np.uint64)
    while size < LONGEST_NAME:
        name = _join(name[:-size], name[size:]) if len(name) > size else name[:0]
        size *= 2
        if size == GRAM:
            grams = name
    return grams, name


def string_names(names: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Identifiers of the strings [start, stop), 256 to 768 bytes each."""
    middle = start + (stop - start - LONGEST_NAME) // 2
    return _join(_join(names[start], names[middle]), names[stop - LONGEST_NAME] + (stop - start).astype(np.uint64))


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor, over documents laid end to end.

    Returns identifiers of anchor and whole run, the document's number, the
    anchor's place in it, and the least and greatest distance of a start.
    """
    span = length - GRAM + 1
    grams, names = identifiers(data)
    sizes = np.diff(ends, prepend=0)
    count = len(data) - length + 1
    if count < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    # Least gram of each string; the leftmost of equal ones, by its position in the low bits.
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    rows = np.concatenate([keys, np.full(-len(keys) % span, np.uint64(2**64 - 1))]).reshape(-1, span)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:count], ahead[span - 1 : span - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(ends)), sizes)[:count]
    starts = np.flatnonzero(np.arange(count) + length <= ends[doc])
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    own = anchor[starts]
    first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    last = np.concatenate([first[1:], [len(starts)]]) - 1
    at, begin, end = own[first], starts[first], starts[last]
    number = doc[begin]
    return (grams[at].view(np.int64), string_names(names, begin, end + length).view(np.int64), number,
            at - (ends - sizes)[number], at - end, at - begin)


def _buffers(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts, about ``_BUFFER`` bytes at a time, with the first one's number."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= _BUFFER or i == len(texts) - 1:
            yield first, texts[first : i + 1]
            first, held = i + 1, 0


def _find_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column(0))
            for first, texts in _buffers(batch.column(1).to_pylist()):
                data = np.frombuffer(b"".join(texts), np.uint8)
                core, whole, number, at, low, high = anchored_runs(data, np.cumsum([len(t) for t in texts]), length)
                if len(core):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(core), pa.array(whole), pa.array(keys[first + number]), pa.array(at),
                         pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))],
                        ["core", "whole", "key", "at", "low", "high"])

    return run


def _cut_contexts(length: int):
    """The bytes around each wanted anchor: all its run's strings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [(key, r["at"], r["low"], r["high"], text[r["at"] - r["high"] : r["at"] - r["low"] + length])
                    for key, text, runs in zip(*(c.to_pylist() for c in batch.columns)) for r in runs]
            columns = list(zip(*held)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                ["key", "at", "low", "high", "context"])

    return run


def _cut_blocks(length: int, size: int):
    """Blocks of ``size`` distances of each open range, with identifiers of core and whole."""
    longest = length - GRAM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[tuple] = []
            contexts, base = [], 0
            for key, at, high, context, ranges in zip(*(c.to_pylist() for c in batch.columns)):
                anchor = base + high  # the context starts at the farthest string
                for r in ranges:
                    for block in range(r["low"] // size, r["high"] // size + 1):
                        near, far = block * size, min((block + 1) * size - 1, longest)
                        held.append((key, at, max(near, r["low"]), min(far, r["high"]), anchor, near, far))
                contexts.append(context)
                base += len(context)
            if not held:
                continue
            key, at, low, high, anchor, near, far = np.array(held, np.int64).T
            names = identifiers(np.frombuffer(b"".join(contexts), np.uint8))[1]
            core = string_names(names, anchor - near, anchor - far + length)
            whole = string_names(names, anchor - high, anchor - low + length)
            # The block's place and range are part of what must be equal.
            core = _join(core, near.astype(np.uint64))
            whole = _join(whole, (low * 1024 + high).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(key), pa.array(at),
                 pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))],
                ["core", "whole", "key", "at", "low", "high"])

    return run


def _settle(runs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of runs whose whole repeats, and one run for each different whole of a shared core."""
    groups = saved(runs.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "at", "low", "high")).alias("one")))
    spans = (runs.join(groups.where("n > 1").select("core", "whole"), ["core", "whole"])
             .select("key", (F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + length).alias("stop")))
    # Written first: Spark then joins two plain exchanges and can split a crowded bucket.
    shared = saved(groups.groupBy("core").agg(F.count("*").alias("wholes")).where("wholes > 1").select("core"))
    return spans, groups.join(shared, "core").select("one.*")


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join touching spans and cut them out of the text."""
    for batch in batches:
        ids, texts, held = (c.to_pylist() for c in batch.columns)
        removed, kept = [], []
        for text, spans in zip(texts, held):
            merged: list[list[int]] = []
            for span in sorted((s["start"], s["stop"]) for s in spans or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *(e for span in merged for e in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "stop": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes of every document.

    A byte goes when a ``length``-byte string that covers it also starts
    anywhere else, in the same document or another; all copies go. Texts are
    UTF-8 bytes, so what is kept may begin or end inside a character. Null and
    short texts lose nothing. Repeated rows are copies of each other. ``length``
    is 320 to 432.
    """
    if not 320 <= length <= 432:
        raise ValueError("length must be between 320 and 432")
    bound_batches(docs.sparkSession)
    texts = whole_texts(docs).select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.encode("text", "utf-8").alias("text"))
    runs = saved(texts.select("key", "text").mapInArrow(_find_runs(length), _RUN))
    # Most anchors occur once; only the others go on.
    repeated = saved(runs.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"))
    runs = saved(runs.join(repeated, "core").select("core", "whole", "key", "at", "low", "high"))
    spans, open_runs = _settle(runs, length)
    found = [saved(spans)]
    wanted = open_runs.groupBy("key").agg(F.collect_list(F.struct("at", "low", "high")).alias("runs"))
    contexts = saved(texts.dropDuplicates(["key"]).join(wanted, "key").select("key", "text", "runs")
                     .mapInArrow(_cut_contexts(length), "key long, at long, low int, high int, context binary"))
    ranges = contexts.select("key", "at", "high", "context", F.array(F.struct("low", "high")).alias("ranges"))
    for size in BLOCKS:
        spans, open_runs = _settle(saved(ranges.mapInArrow(_cut_blocks(length, size), _RUN)), length)
        found.append(saved(spans))
        ranges = (contexts.select("key", "at", "high", "context")
                  .join(open_runs.groupBy("key", "at").agg(F.collect_list(F.struct("low", "high")).alias("ranges")), ["key", "at"])
                  .select("key", "at", "high", "context", "ranges"))
    every = found[0]
    for spans in found[1:]:
        every = every.union(spans)
    by_text = every.distinct().groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return (texts.join(by_text, "key", "left").select("doc_id", "text", "spans")
            .mapInArrow(_merge, "doc_id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary"))
