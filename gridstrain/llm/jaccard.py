"""Groups documents that share at least four fifths of their word shingles.

A document's shingles are hashed into groups, and how many fall in each is its
*point*. Two documents have no more shingles in common than the sum, over the
groups, of the smaller of their counts. Points are packed into R-trees, whose
nodes hold the greatest count of each group and so bound all points below them.
Pairs whose bound is high enough, and that share enough of the shingles below,
are bounded again by counts over many more groups and then checked with their
whole sets.

Points of unrelated documents of one length lie close together, so one tree over
all of them would prune little. They are first dealt by single shingles: of two
linked documents, the shingles that come first in any fixed order, a fifth of
each, have one in common. The order puts those last that very many documents
have, and each deal gets trees of its own.

Documents of one set are taken together. Those that share most of their first
shingles with one document are compared with it early on, and copies that are
linked in this way are not compared with each other again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstrain.llm.batches import bound_batches, saved
from gridstrain.llm.components import connected_components

GROUPS, FINE_GROUPS = 64, 1024
LEAF, TILE = 32, 1024
# A shingle is common from this many documents on, or more, so that no more than _MOST_COMMON are.
COMMON = 256
_MOST_COMMON = 1 << 19
_BROADCAST_ROWS = 1 << 19
_ROW = "token long, rep long"


def _mixed(first: np.ndarray, rest: np.ndarray) -> np.ndarray:
    key = (first ^ (rest >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + rest
    key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return key ^ (key >> np.uint64(32))


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Ascending hashes of a text's different shingles; ASCII letters in lower case, words between ASCII white space.

    Fewer words than a shingle make one; no words make none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w) for w in words], np.uint64)
    length = min(length, len(words))
    count = len(words) - length + 1
    key = hashes[length - 1 :]
    for i in range(length - 2, -1, -1):
        key = _mixed(hashes[i : i + count], key)
    return np.unique(key)


def first_shingles(own: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The part of a set that a linked document's own such part must meet: ``common`` ones come last."""
    if len(common):
        last = common[np.minimum(np.searchsorted(common, own), len(common) - 1)] == own
        own = np.concatenate([own[~last], own[last]])
    return own[: len(own) - (4 * len(own) + 4) // 5 + 1]


def _sketch(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64)
        for batch in batches:
            sets = [shingle_set(t, length) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([first_shingles(s, none).tobytes() if len(s) else b"" for s in sets], pa.binary()),
                 pa.array(map(_point, sets), pa.binary())],
                ["doc_id", "n", "digest", "first", "point"])

    return run


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each of a document's first shingles."""
    for batch in batches:
        first = batch.column(1).to_pylist()
        tokens = np.frombuffer(b"".join(first), np.int64)
        reps = np.repeat(batch.column(0).to_numpy(), [len(f) // 8 for f in first])
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(reps)], ["token", "rep"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle, those that share it with another, with the first document that has it."""
    def rows(token, rep, hub, keep) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (token, rep, hub)], ["token", "rep", "hub"])

    last = None
    for batch in batches:
        token, rep = (batch.column(i).to_numpy() for i in range(2))
        if not len(token):
            continue
        hub = rep
        if last:
            token, rep, hub = (np.append(a, b) for a, b in zip(last, (token, rep, rep)))
        same = token[1:] == token[:-1]
        begin = np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(token)), 0))
        hub = hub[begin]
        # The last row waits for the next batch; one that shares its shingle with rows before it has another hub.
        shared = np.append(same, False) | np.append(bool(last) and hub[0] != rep[0], same)
        shared[-1] = False
        yield rows(token, rep, hub, shared)
        last = token[-1:], rep[-1:], hub[-1:]
    if last:
        yield rows(*last, last[1] != last[2])


def _point(own: np.ndarray) -> bytes:
    """How many shingles of a set fall in each group."""
    return np.bincount((own >> np.uint64(58)).astype(np.int64), minlength=GROUPS).astype(np.int32).tobytes()


def _sized(rows: DataFrame) -> DataFrame:
    """Written rows, to be broadcast if they are few enough."""
    return F.broadcast(rows) if rows.count() <= _BROADCAST_ROWS else rows


def _enough(shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether ``shared`` shingles are at least four fifths of the union."""
    return 9 * shared >= 4 * (size_a + size_b)


def tree_pairs(points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points whose summed minima allow a link, found through an R-tree of packed leaves."""
    order = np.argsort(sizes, kind="stable")
    leaves = np.array_split(order, -(-len(order) // LEAF))
    upper = np.stack([points[i].max(0) for i in leaves])
    least = np.array([sizes[i].min() for i in leaves])
    found = []
    for a, own in enumerate(leaves):
        bound = np.minimum(upper[a], upper[a:]).sum(1)
        for b in a + np.flatnonzero(_enough(bound, least[a], least[a:])):
            shared = np.minimum(points[own][:, None], points[leaves[b]][None]).sum(2)
            i, j = np.nonzero(_enough(shared, sizes[own][:, None], sizes[leaves[b]][None]))
            found.append(np.stack([own[i], leaves[b][j]]) if a != b else np.stack([own[i], own[j]])[:, i < j])
    return tuple(np.concatenate(found, axis=1))


def _neighbours(deal: np.ndarray, points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one deal whose points allow a link; ``deal`` is sorted."""
    start = np.flatnonzero(np.diff(deal, prepend=deal[0] - 1))
    held = np.diff(start, append=len(deal))
    small = np.repeat(held <= LEAF, held)
    found = []
    # Deals that fit in one leaf are compared directly, all at once.
    for step in range(1, min(LEAF, held.max())):
        a = np.flatnonzero((deal[step:] == deal[:-step]) & small[step:])
        near = _enough(np.minimum(sizes[a], sizes[a + step]), sizes[a], sizes[a + step])
        a = a[near]
        a = a[_enough(np.minimum(points[a], points[a + step]).sum(1), sizes[a], sizes[a + step])]
        found.append(np.stack([a, a + step]))
    for at, n in zip(start[held > LEAF], held[held > LEAF]):
        found.append(at + np.stack(tree_pairs(points[at : at + n], sizes[at : at + n])))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pairs[0], pairs[1]


def _least_shared(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """How many first shingles linked documents have in common at least, given what else they can share."""
    return -(-4 * (size_a + size_b) // 9) - (-(-4 * np.maximum(size_a, size_b) // 5) - 1)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Possible links within each deal; rows come sorted by deal, one deal at least at a time."""
    def pairs(rows: pa.Table, deal: np.ndarray) -> pa.RecordBatch:
        rep, component, tile = (rows.column(i).to_numpy() for i in (2, 3, 4))
        points = np.frombuffer(b"".join(rows.column(5).to_pylist()), np.int32).reshape(-1, GROUPS)
        sizes = points.sum(1, dtype=np.int64)
        a, b = _neighbours(deal, points, sizes)
        # Deals over two tiles leave pairs inside a tile to that tile's own deal.
        new = (component[a] != component[b]) & ((tile[a] < 0) | (tile[a] != tile[b]))
        a, b = a[new], b[new]
        found, at, shared = np.unique(np.sort(np.stack([rep[a], rep[b]]), axis=0), axis=1, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(shared), pa.array(_least_shared(sizes[a[at]], sizes[b[at]]))],
                                          ["a", "b", "shared", "least"])

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
        if not len(rows):
            continue
        token, tiles = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        deal = np.append(0, np.cumsum((token[1:] != token[:-1]) | (tiles[1:] != tiles[:-1])))
        cut = int(np.searchsorted(deal, deal[-1]))
        if cut:
            yield pairs(rows.slice(0, cut), deal[:cut])
        rest = rows.slice(cut)
    if rest is not None:
        yield pairs(rest, np.zeros(len(rest), np.int64))


def _fine_point(own: np.ndarray) -> bytes:
    """Counts over many more groups, for the few pairs that coarse ones leave."""
    return np.bincount((own >> np.uint64(54)).astype(np.int64), minlength=FINE_GROUPS).astype(np.uint32).tobytes()


def _fine_bound(a: bytes, b: bytes) -> tuple[int, int, int]:
    """The most shingles that two fine points allow to be shared, and both sizes."""
    one, two = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    return int(np.minimum(one, two).sum()), int(one.sum()), int(two.sum())


def _exact_overlap(a: bytes, b: bytes) -> tuple[int, int, int]:
    """The shingles that two whole sets share, and both sizes."""
    one, two = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    return len(np.intersect1d(one, two, assume_unique=True)), len(one), len(two)


def _alike(shared: Callable[[bytes, bytes], tuple[int, int, int]]):
    """Pairs whose documents are alike enough, by what ``shared`` says of their sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [bool(_enough(*shared(x, y))) for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return run


def similar_documents(docs: DataFrame, length: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when the shingles of ``length`` words that both have are at
    least four fifths of those that either has. The component is the smallest
    id reachable over links. Texts with fewer words are one shingle. Null and
    empty texts have none and are linked with nothing, not even each other.
    Rows that repeat an id are returned each; rows without an id are returned
    with the component of equal texts that have one, or none. Other columns are
    left out.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), "text")
    sketches = saved(texts.mapInArrow(_sketch(length), "doc_id long, n long, digest binary, first binary, point binary"))
    distinct = saved(sketches.where("n > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("rep"), F.min("n").alias("n")))

    def for_sets(ids: DataFrame, make: Callable[[np.ndarray], bytes], name: str) -> DataFrame:
        """What ``make`` gives for the shingles of each of the documents ``ids``."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                made = [make(shingle_set(t, length)) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary())], ["rep", name])

        return texts.join(_sized(saved(ids)), "rep", "left_semi").select("rep", "text").mapInArrow(run, f"rep long, {name} binary")

    def checked(pairs: DataFrame, make: Callable[[np.ndarray], bytes], shared: Callable) -> DataFrame:
        """The pairs whose sets, as ``make`` writes them, are alike enough."""
        pairs = saved(pairs)
        sets = for_sets(pairs.select(F.explode(F.array("a", "b")).alias("rep")).distinct(), make, "set")
        sets = saved(sets.repartition("rep").dropDuplicates(["rep", "set"]))
        one, two = (sets.select(F.col("rep").alias(side), F.col("set").alias(f"set_{side}")) for side in "ab")
        return saved(pairs.join(one, "a").join(two, "b").select("a", "b", "set_a", "set_b").mapInArrow(_alike(shared), "a long, b long"))

    def verified(pairs: DataFrame) -> DataFrame:
        return checked(pairs, np.ndarray.tobytes, _exact_overlap)

    first = sketches.join(_sized(distinct.select(F.col("rep").alias("doc_id"), "digest")), ["doc_id", "digest"], "left_semi").select(F.col("doc_id").alias("rep"), "first")
    dealt = first.mapInArrow(_deal, _ROW)
    counts = saved(dealt.groupBy("token").count().where(F.col("count") >= COMMON))
    least = max(COMMON, (distinct.agg(F.sum("n")).first()[0] or 0) // _MOST_COMMON)
    crowded = saved(counts.where(F.col("count") >= least).select("token"))
    common = spark.sparkContext.broadcast(np.sort(crowded.toPandas()["token"].to_numpy(np.int64).view(np.uint64)))
    if len(common.value):
        # Only documents that met a common shingle among their first ones have others instead.
        met = saved(dealt.join(_sized(crowded), "token").select("rep").distinct())
        others = for_sets(met, lambda own: first_shingles(own, common.value).tobytes(), "first")
        dealt = first.join(_sized(met), "rep", "left_anti").union(others).mapInArrow(_deal, _ROW)
    dealt = saved(dealt.repartition("token").sortWithinPartitions("token", "rep").mapInArrow(_repeated, f"{_ROW}, hub long"))
    # Early links: each document with the one it shares most of its first shingles with.
    hubs = (dealt.where("rep != hub").groupBy("rep", "hub").agg(F.count("*").alias("both"))
            .groupBy("rep").agg(F.max(F.struct("both", "hub")).alias("best")))
    sizes = distinct.groupBy("rep").agg(F.min("n").alias("n"))
    early = (hubs.join(sizes, "rep").where(F.col("best.both") * 2 > F.col("n") - F.ceil(F.col("n") * 4 / 5))
             .select(F.col("rep").alias("a"), F.col("best.hub").alias("b")))
    links = verified(early)
    known = connected_components(links).withColumnRenamed("node", "rep")
    # Deals within one component are done.
    rows = saved(dealt.select("token", "rep").join(known, "rep", "left").withColumn("component", F.coalesce("component", "rep")))
    mixed = (rows.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("held"))
             .where("low < high").select("token", F.ceil(F.col("held") / TILE).cast("int").alias("tiles")))
    # A tile's own deal has all its pairs; a deal of two tiles those between them.
    rows = saved(rows.join(mixed, "token").withColumn("tile", F.pmod(F.xxhash64("rep"), F.col("tiles")).cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
                 .select("token", (F.least("tile", "other") * F.col("tiles").cast("long") + F.greatest("tile", "other")).alias("both"), "rep", "component",
                         F.when(F.col("tile") == F.col("other"), -1).otherwise(F.col("tile")).alias("tile")))
    points = sketches.select(F.col("doc_id").alias("rep"), "point").join(_sized(saved(rows.select("rep").distinct())), "rep", "left_semi").dropDuplicates(["rep", "point"])
    # A pair is found once for each first shingle that both have, so the finds are counted and few of them rule it out.
    late = (rows.join(points, "rep").select("token", "both", "rep", "component", "tile", "point")
            .repartition("token", "both").sortWithinPartitions("token", "both")
            .mapInArrow(_search, "a long, b long, shared long, least long")
            .groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.max("least").alias("least")).where("shared >= least").select("a", "b"))
    components = connected_components(links.union(verified(checked(late, _fine_point, _fine_bound))))
    by_set = (distinct.join(components, distinct["rep"] == components["node"], "left")
              .select("digest", F.coalesce("component", "rep").alias("group")))
    return (sketches.select("doc_id", "n", "digest").join(by_set, "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("group")).otherwise(F.col("doc_id")).alias("component_id")))
