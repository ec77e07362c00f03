"""Finds phrases whose words occur together far more often than alone.

Texts are indexed in shards. A shard's word places are sorted by the words that
follow, as in an FM-index, so all places of a phrase are one interval. For every
place the index holds where the place one word earlier stands. Following these
links from an interval splits it by the word before: that gives all phrases one
word longer, with their counts, at once. Splitting an interval by its next word
gives the extensions to the right.

Counts are summed across shards. A phrase cannot be more frequent than its parts,
so each length is only grown from phrases that are frequent in the whole corpus.
These are known by a table of bits of fixed size; a false hit costs work and
changes nothing, since the last pass sums the phrases themselves.
"""

from __future__ import annotations

import itertools
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstrain.llm.batches import bound_batches, saved

LONGEST = 5
SHARD_WORDS = 3 << 20
FILTER_BITS = 25
_KEYS_PER_RANGE = 1 << 20
# Phrases of up to this many words are counted by hash before they are counted by name.
_HASHED = 3
_STOP = b"."
_BORDERS = bytes.maketrans(b".,;:!?\n\v\f\r", _STOP * 10)
_INDEX = "langs array<string>, words array<long>, vocabulary binary, lang_of binary, counts binary, earlier binary"


def split_words(text: str) -> list[bytes]:
    """Words of a text, ASCII letters in lower case, with a full stop between pieces."""
    return text.encode().lower().translate(_BORDERS).replace(_STOP, b" . ").split()


def sorted_places(tokens: np.ndarray) -> np.ndarray:
    """Places of words (numbers above 0) in the order of the ``LONGEST`` words from each on."""
    ahead = np.concatenate([tokens, np.zeros(LONGEST, tokens.dtype)])
    bits = int(tokens.max()).bit_length()
    keys, together = [], 63 // bits
    for at in range(0, LONGEST, together):
        key = np.zeros(len(tokens), np.int64)
        for i in range(at, min(at + together, LONGEST)):
            key = key << bits | ahead[i : i + len(tokens)]
        keys.append(key)
    order = np.lexsort(keys[::-1])
    return order[tokens[order] > 0]


def _short(places: np.ndarray) -> bytes:
    """Places from -1 on in as few bytes each as hold them all."""
    width = (len(places).bit_length() + 7) // 8
    return (places + 1).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].tobytes()


def _places(short: bytes, count: int) -> np.ndarray:
    """What :func:`_short` has shortened."""
    whole = np.zeros((count, 4), np.uint8)
    held = np.frombuffer(short, np.uint8).reshape(count, -1)
    whole[:, : held.shape[1]] = held
    return whole.view("<i4").ravel() - 1


def _index(vocabulary: dict[str, dict[bytes, int]], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A shard's words by number with language and count, and each sorted place's earlier neighbour (-1: none)."""
    langs = list(vocabulary)
    names = sorted((number, word, i) for i, lang in enumerate(langs) for word, number in vocabulary[lang].items() if number)
    if not names:
        return
    border = np.zeros(1, np.int32)
    tokens = np.concatenate([part for text in texts for part in (border, text)])
    places = sorted_places(tokens)
    rank = np.full(len(tokens), -1, np.int32)
    rank[places] = np.arange(len(places), dtype=np.int32)
    counts = np.bincount(tokens, minlength=len(names) + 1)[1:]
    lang_of = np.array([i for _, _, i in names], np.int32)
    yield pa.RecordBatch.from_arrays(
        [pa.array([langs]), pa.array([np.bincount(lang_of, counts, len(langs)).astype(np.int64)]),
         pa.array([zlib.compress(b" ".join(word for _, word, _ in names), 1)]), pa.array([zlib.compress(lang_of.tobytes(), 1)]),
         pa.array([zlib.compress(counts.astype(np.int32).tobytes(), 1)]), pa.array([_short(rank[places - 1])])],
        ["langs", "words", "vocabulary", "lang_of", "counts", "earlier"])


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def fresh():
        number = itertools.count(1).__next__
        return defaultdict(lambda: defaultdict(number, {_STOP: 0})), [], 0

    vocabulary, texts, held = fresh()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            known = vocabulary[lang]
            texts.append(np.array([known[w] for w in split_words(text)], np.int32))
            held += len(texts[-1])
            if held >= SHARD_WORDS:
                yield from _index(vocabulary, texts)
                vocabulary, texts, held = fresh()
    yield from _index(vocabulary, texts)


def _mixed(first: np.ndarray, rest: np.ndarray) -> np.ndarray:
    key = (first ^ (rest >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + rest
    key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return key ^ (key >> np.uint64(32))


def phrase_keys(hashes: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes."""
    key = hashes[:, -1]
    for i in range(hashes.shape[1] - 2, -1, -1):
        key = _mixed(hashes[:, i], key)
    return key


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _shard_phrases(row: dict, filters: list[np.ndarray], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length up to ``depth``: word numbers, keys and counts of a shard's phrases.

    ``filters`` hold the frequent phrases of 1, 2, ... words. A phrase is left
    out when it or a part of it does not pass.
    """
    counts, lang_of = (np.frombuffer(zlib.decompress(row[name]), np.int32) for name in ("counts", "lang_of"))
    earlier = _places(row["earlier"], int(counts.sum()))
    seeds = [xxhash.xxh64_intdigest(lang) for lang in row["langs"]]
    own = np.array([xxhash.xxh64_intdigest(w, seeds[i]) for w, i in zip(zlib.decompress(row["vocabulary"]).split(b" "), lang_of.tolist())], np.uint64)
    word_at = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    words, start, size = np.arange(len(counts), dtype=np.int32)[:, None], np.cumsum(counts) - counts, counts.astype(np.int64)
    for length in range(1, depth + 1):
        if length > 1:
            # Places of the phrases so far, then the places one word earlier, marked with the phrase.
            inside = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            before, phrase = earlier[inside], np.repeat(np.arange(len(size), dtype=np.int32), size)
            marks = np.full(len(earlier), -1, np.int32)
            marks[before[before >= 0]] = phrase[before >= 0]
            at = np.flatnonzero(marks >= 0)
            first, rest = word_at[at], marks[at]
            new = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(rest, prepend=-1) != 0))
            start, size = at[new], np.diff(new, append=len(at))
            words = np.concatenate([first[new, None], words[rest[new]]], axis=1)
        known = min(length, len(filters))
        keep = np.ones(len(words), bool)
        for i in range(length - known + 1 if known else 0):
            keep &= _passes(filters[known - 1], phrase_keys(own[words[:, i : i + known]]))
        words, start, size = words[keep], start[keep], size[keep]
        yield words, phrase_keys(own[words]), size


def _frequent(shards: DataFrame, filters: list[Broadcast], ranges: int, least: int) -> np.ndarray:
    """Table of bits of the phrases one word longer than the last filter's that are frequent in all shards together.

    Half of each key is sent: phrases that share it are counted as one, which can only add false hits.
    """
    depth, shift = len(filters) + 1, np.uint32(32 - int(ranges).bit_length() + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                *_, (_, keys, size) = _shard_phrases(row, [f.value for f in filters], depth)
                order = np.argsort(keys)
                keys, size = (keys[order] >> np.uint64(32)).astype(np.uint32), size[order]
                part = (keys >> shift).astype(np.int64) if ranges > 1 else np.zeros(len(keys), np.int64)
                cut = np.flatnonzero(np.diff(part, prepend=-1))
                ends = [*cut[1:].tolist(), len(keys)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[cut]), pa.array([keys[a:b].tobytes() for a, b in zip(cut, ends)], pa.binary()),
                     pa.array([size[a:b].astype(np.int32).tobytes() for a, b in zip(cut, ends)], pa.binary())],
                    ["part", "keys", "counts"])

    width = (1 << FILTER_BITS) // ranges

    def total(held: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(held["keys"]), np.uint32)
        order = np.argsort(keys)
        keys = keys[order]
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sums = np.add.reduceat(np.frombuffer(b"".join(held["counts"]), np.int32)[order].astype(np.int64), new)
        bits = np.zeros(width, bool)
        bits[(keys[new[sums >= least]] >> np.uint32(32 - FILTER_BITS)).astype(np.int64) % width] = True
        return pd.DataFrame({"part": held["part"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    table = np.zeros((ranges, width // 8), np.uint8)
    for row in shards.mapInArrow(count, "part long, keys binary, counts binary").groupBy("part").applyInPandas(total, "part long, bits binary").collect():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, ``length`` and ``f`` of all phrases with at least ``least`` places; words ``n`` per ``lang``."""
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shards = saved(texts.mapInArrow(_build, _INDEX))
    words = saved(shards.select(F.explode(F.arrays_zip("langs", "words")).alias("s")).groupBy(F.col("s.langs").alias("lang"))
                  .agg(F.sum("s.words").alias("n")))
    total = words.agg(F.sum("n")).first()[0] or 0
    ranges = 1 << min(FILTER_BITS - 5, int(total // _KEYS_PER_RANGE).bit_length())
    filters: list[Broadcast] = []
    for _ in range(_HASHED):
        filters.append(spark.sparkContext.broadcast(_frequent(shards, filters, ranges, least)))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A shard's phrases with their counts, sorted and packed by language and range of keys."""
        for batch in batches:
            for row in batch.to_pylist():
                vocabulary = np.array(zlib.decompress(row["vocabulary"]).split(b" "), object)
                lang_of, held = np.frombuffer(zlib.decompress(row["lang_of"]), np.int32), defaultdict(list)
                for numbers, keys, size in _shard_phrases(row, [f.value for f in filters], LONGEST):
                    places = zip(lang_of[numbers[:, 0]].tolist(), (keys % np.uint64(ranges)).tolist())
                    for place, phrase, f in zip(places, vocabulary[numbers].tolist(), size.tolist()):
                        held[place].append((b" ".join(phrase), f))
                for at in range(0, len(held), 1024):
                    packed = [(lang, part, sorted(held[lang, part])) for lang, part in list(held)[at : at + 1024]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["langs"][lang] for lang, _, _ in packed]), pa.array([part for _, part, _ in packed], pa.int64()),
                         pa.array([b"\n".join(p for p, _ in rows) for _, _, rows in packed], pa.binary()),
                         pa.array([np.array([f for _, f in rows], np.int32).tobytes() for _, _, rows in packed], pa.binary())],
                        ["lang", "part", "phrases", "counts"])

    def total(held: pd.DataFrame) -> pd.DataFrame:
        sums: dict[bytes, int] = defaultdict(int)
        for phrases, counts in zip(held["phrases"], held["counts"]):
            for phrase, f in zip(phrases.split(b"\n"), np.frombuffer(counts, np.int32).tolist()):
                sums[phrase] += f
        kept = [(phrase.decode(), phrase.count(b" ") + 1, f) for phrase, f in sums.items() if f >= least]
        return pd.DataFrame(kept, columns=["phrase", "length", "f"]).assign(lang=held["lang"].iloc[0])[["lang", "phrase", "length", "f"]]

    named = shards.mapInArrow(name, "lang string, part long, phrases binary, counts binary")
    return named.groupBy("lang", "part").applyInPandas(total, "lang string, phrase string, length int, f long"), words


def find_collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of 2 to 5 words for each language.

    Texts are cut at punctuation and line ends; phrases don't cross cuts. With
    ``a`` places of a phrase, ``l`` and ``r`` of its two parts and ``n`` words in
    the language, the score is floor(1000 * a * n / (l * r)) for the cut where it
    is lowest, the first one of equals. Phrases need ``least`` places, and those
    that only occur inside one longer phrase of up to 5 words are left out.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.
    Equal scores go by ``a``, falling, then by the phrase's bytes. A null
    language is ``und``; null and empty texts have no words; repeated rows
    count each. Other columns are not read.
    """
    phrases, words = frequent_phrases(docs, least)
    phrases = saved(phrases)
    split = F.split("phrase", " ")
    longer = phrases.where("length > 2").select("lang", "f", F.explode(F.array(
        F.array_join(F.slice(split, F.lit(1), F.col("length") - 1), " "), F.array_join(F.slice(split, F.lit(2), F.col("length") - 1), " "))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("f").alias("inside"))
    candidates = (phrases.where("length > 1").join(longer, ["lang", "phrase"], "left")
                  .where("inside is null or inside < f").select("lang", "phrase", "length", F.col("f").alias("a")))
    cuts = candidates.select("lang", "phrase", "a", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(split, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(split, F.col("k") + 1, F.col("length") - F.col("k")), " ").alias("rest"))
    both = (cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]).join(words, "lang"))
    score = F.expr("(1000 * cast(a as decimal(38,0)) * cast(n as decimal(38,0))) div (cast(l as decimal(38,0)) * cast(r as decimal(38,0)))")
    best = (both.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
