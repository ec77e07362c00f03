"""Packs tokenised documents into sequences of a fixed length.

Only the histogram of piece lengths decides how many sequences are needed, so
that histogram (at most one row per possible length) goes to Spark's driver and
a plan over lengths comes back; the pieces themselves stay distributed.

The plan starts from the configuration linear program: choose multiplicities
for ways to fill one sequence so that every length class is used as often as it
occurs. It is solved by multiplicative weights: classes still to be covered
weigh more, a knapsack dynamic program finds the most valuable filling, and
that filling gets a share. Multiplicities are rounded down, real lengths take
the places of their class, and what is left goes where it fits best.
"""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstrain.llm.batches import bound_batches, read_text_file, saved, whole_texts
from gridstrain.llm.bpe import loaded

CLASS_WIDTH = 16
PRICING_STEPS = 400
STEP = 0.1
# Rounding keeps this much of each multiplicity; the rest leaves lengths of every kind to fill gaps with.
KEPT_SHARE = 0.8
ROWS_PER_BUCKET = 100_000
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids and the end id, cut only where longer than ``capacity``.

    Null text counts as empty and gives one piece holding the end id. Repeated
    rows give repeated pieces.
    """
    bound_batches(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(read_text_file(tokenizer_file))
    end = struct.pack("<I", end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(spec.value)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), bpe.encode_batch(batch.column(1).to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return whole_texts(docs).mapInArrow(cut, _PIECE)


def best_filling(values: np.ndarray, capacity: int) -> dict[int, int]:
    """The most valuable multiset of classes 1..n (class i takes i units) within ``capacity``."""
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    for c in range(1, capacity + 1):
        gain = values[: min(c, len(values))] + best[c - 1 :: -1][: min(c, len(values))]
        k = int(gain.argmax())
        if gain[k] > best[c - 1]:
            best[c], choice[c] = gain[k], k + 1
        else:
            best[c] = best[c - 1]
    filling: dict[int, int] = {}
    c = capacity
    while c > 0:
        if choice[c]:
            filling[int(choice[c])] = filling.get(int(choice[c]), 0) + 1
            c -= int(choice[c])
        else:
            c -= 1
    return filling


def configuration_program(demand: np.ndarray, capacity: int) -> list[tuple[float, dict[int, int]]]:
    """Fractional multiplicities of fillings that use each class at most as often as it occurs.

    ``demand[i]`` counts class i + 1. Each step prices classes by their share
    still uncovered, exponentially, and gives the best filling as much as moves
    its tightest class by ``STEP``.
    """
    used = np.zeros(len(demand))
    there = demand > 0
    shares: dict[tuple, float] = {}
    for _ in range(PRICING_STEPS):
        covered = np.where(there, used / np.maximum(demand, 1), 1)
        open_ = there & (covered < 1)
        if not open_.any():
            break
        sizes = np.arange(1, len(demand) + 1)
        values = np.where(open_, sizes * np.exp(-(covered - covered[open_].min())), 0)
        filling = best_filling(values, capacity)
        if not filling:
            break
        room = min((demand[k - 1] - used[k - 1]) / n for k, n in filling.items())
        share = min(room, max(1.0, STEP * min(demand[k - 1] / n for k, n in filling.items())))
        if room < 1:  # too few left for a whole sequence of this kind: left to the rounding
            for k, n in filling.items():
                if demand[k - 1] - used[k - 1] < n:
                    there[k - 1] = False
            continue
        for k, n in filling.items():
            used[k - 1] += share * n
        key = tuple(sorted(filling.items()))
        shares[key] = shares.get(key, 0) + share
    return [(share, dict(key)) for key, share in shares.items()]


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Groups of equal sequences: how many, and the piece lengths in each.

    Every piece is placed once. Groups grow with the number of different
    lengths, not with the counts.
    """
    left = {int(k): int(n) for k, n in counts.items() if n}
    full = left.pop(capacity, 0)
    groups: list[tuple[int, list[int]]] = [(full, [capacity])] if full else []
    classes = -(-capacity // CLASS_WIDTH)
    demand = np.zeros(classes)
    for length, n in left.items():
        demand[-(-length // CLASS_WIDTH) - 1] += n
    lengths_left = sorted(left)
    open_groups: list[tuple[int, list[int]]] = []
    for share, filling in configuration_program(demand, capacity // CLASS_WIDTH):
        made = [(int(KEPT_SHARE * share), [])] if KEPT_SHARE * share >= 1 else []
        places = [k * CLASS_WIDTH for k in sorted(filling, reverse=True) for _ in range(filling[k])]
        for i, most in enumerate(places):
            grown = []
            for many, lengths in made:
                # The last place takes whatever fills the sequence best.
                most = capacity - sum(lengths) if i == len(places) - 1 else most
                while many:
                    at = bisect_right(lengths_left, most) - 1
                    if at < 0:
                        grown.append((many, lengths))
                        break
                    length = lengths_left[at]
                    some = min(many, left[length])
                    left[length] -= some
                    many -= some
                    grown.append((some, [*lengths, length]))
                    if not left[length]:
                        lengths_left.pop(at)
            made = grown
        open_groups += [g for g in made if g[1]]
    # What rounding left, longest first, into the sequences with the least room that is enough.
    room: dict[int, list[tuple[int, list[int]]]] = {}
    spaces: list[int] = []

    def keep(many: int, lengths: list[int]) -> None:
        space = capacity - sum(lengths)
        if space not in room:
            room[space] = []
            insort(spaces, space)
        room[space].append((many, lengths))

    for many, lengths in open_groups:
        keep(many, lengths)
    for length in sorted((k for k, n in left.items() if n), reverse=True):
        n = left[length]
        while n:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                each = min(capacity // length, n)
                keep(n // each, [length] * each)
                n %= each
                continue
            space = spaces[at]
            many, lengths = room[space].pop()
            if not room[space]:
                del room[space]
                spaces.pop(at)
            each = min(space // length, n)
            some = min(many, n // each)
            keep(some, [*lengths, *[length] * each])
            if many > some:
                keep(many - some, lengths)
            n -= some * each
    return groups + [g for same in room.values() for g in same]


def placement(groups: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows (length, first rank, per sequence, first sequence, offset), sorted by length and rank.

    Pieces of a length are ranked from 0; ranks from ``first rank`` on fill the
    group's sequences, ``per sequence`` at a time.
    """
    rows, taken, sequence = [], {}, 0
    for many, lengths in groups:
        offset = 0
        for length in dict.fromkeys(lengths):
            each = lengths.count(length)
            rows.append((length, taken.get(length, 0), each, sequence, offset))
            taken[length] = taken.get(length, 0) + each * many
            offset += each * length
        sequence += many
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece with its ``sequence_id`` and ``offset`` there.

    Sequences hold at most ``capacity`` ids, without gaps from 0. An empty
    table gives no rows. Pieces are numbered within their length in buckets,
    so one very common length spreads over many tasks.
    """
    pieces = saved(token_pieces(docs, tokenizer_file, capacity, end_id))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = placement(pack_histogram(counts, capacity))
    buckets = 1 + sum(counts.values()) // ROWS_PER_BUCKET
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = (pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
              .select("length", "bucket", (F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")).alias("before")))
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("own", F.row_number().over(own) - 1).join(before, ["length", "bucket"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("own")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.array([(p[0] << 44) + p[1] for p in plan.tolist()], np.int64)
        for batch in batches:
            length, rank = (np.asarray(batch.column(i), np.int64) for i in (3, 5))
            row = plan[np.searchsorted(starts, (length << 44) + rank, side="right") - 1]
            nth = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 3] + nth // row[:, 2]), pa.array(row[:, 4] + nth % row[:, 2] * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(place, _PIECE + ", sequence_id long, offset long")
