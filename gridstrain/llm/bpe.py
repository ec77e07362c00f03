"""Byte-pair encoding and decoding of whole documents.

The vocabulary is a ``tokenizers`` JSON file of the lower-casing word kind:
text is normalised (NFC, white space to one space, lower case), cut into words,
digits and punctuation runs, and each piece is merged on its own, its last
byte carrying the end-of-word mark. Because no piece crosses white space, equal
space-delimited chunks always encode alike, so a task encodes each distinct
chunk once and joins the stored ids.

A piece is merged over contiguous arrays: the parts between its boundaries and
the merge rank of every adjacent pair. The smallest rank is found by a scan,
its boundary is deleted and the two neighbouring ranks are refreshed. Pieces of
equal length share one array, so a scan handles thousands of pieces at once.
Pieces above ``LONG_PIECE`` bytes, for which repeated scans would take
quadratic time, keep their ranks in a heap instead.

The file is read on Spark's driver and its text travels with the tasks; its
size is that of the vocabulary, whatever the corpus.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from gridstrain.llm.batches import bound_batches, read_text_file, whole_texts

LONG_PIECE = 64
# Stored chunks are dropped beyond this many bytes; each takes _ENTRY_BYTES besides its characters and ids.
STORED_BYTES = 80 << 20
_ENTRY_BYTES = 200
# Texts are cut into chunks about this many characters at a time.
PORTION = 1 << 21
_NONE = np.iinfo(np.int32).max
# str.split() also cuts at the four ASCII separators below, which are not white space here.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


def _portions(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts, about ``PORTION`` characters at a time."""
    first, held = 0, 0
    for i, text in enumerate(texts, 1):
        held += len(text)
        if held >= PORTION or i == len(texts):
            yield texts[first:i]
            first, held = i, 0


class TokenTexts:
    """Decoder for one vocabulary file's text; far smaller than the encoder."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        self.tokens = {i: t for t, i in data["model"]["vocab"].items()} | {t["id"]: t["content"] for t in data["added_tokens"]}

    def decode(self, ids: bytes) -> str:
        """Token strings joined by spaces: the vocabulary names no decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class WordBpe:
    """Encoder for one vocabulary file's text."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        vocab = data["model"]["vocab"]
        self.end = data["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        split = next(p["pattern"]["Regex"] for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split + "|\n")
        symbols = _byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int32)
        self.last = np.array([vocab[s + self.end] for s in symbols], np.int32)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in data["model"]["merges"]]
        self.width = max(*vocab.values(), *self.special.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.chunks: dict[str, bytes] = {}
        self.stored = 0

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each adjacent pair, ``_NONE`` where no merge exists."""
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [ids for portion in _portions(texts) for ids in self._encode_portion(portion)]

    def _encode_portion(self, texts: list[str]) -> list[bytes]:
        if self.stored > STORED_BYTES:
            self.chunks.clear()
            self.stored = 0
        known = self.chunks.get
        split = [self._split(t) for t in texts]
        coded = [list(map(known, parts)) for parts in split]
        gaps = [i for i, ids in enumerate(coded) if None in ids]
        if gaps:
            self._learn(list({c for i in gaps for c, ids in zip(split[i], coded[i]) if ids is None}))
            for i in gaps:
                coded[i] = [known(c) if ids is None else ids for c, ids in zip(split[i], coded[i])]
        return [b"".join(ids) for ids in coded]

    @staticmethod
    def _split(text: str) -> list[str]:
        if any(s in text for s in _SEPARATORS):
            return [c for c in _SPACE.split(text) if c]
        return text.split()

    def _learn(self, missing: list[str]) -> None:
        """Encode chunks that are not stored yet."""
        plain = missing
        if self.special_pattern:
            marked = [c for c in missing if self.special_pattern.search(c)]
            if marked:
                plain = [c for c in missing if not self.special_pattern.search(c)]
                for chunk in marked:
                    parts = [p for p in self.special_pattern.split(chunk) if p]
                    rest = [p for p in parts if p not in self.special]
                    own = dict(zip(rest, self._encode_chunks(rest)))
                    self.chunks[chunk] = b"".join(
                        self.special[p].to_bytes(4, "little") if p in self.special else own[p] for p in parts)
        self.chunks.update(zip(plain, self._encode_chunks(plain)))
        self.stored += sum(_ENTRY_BYTES + len(c) + len(self.chunks[c]) for c in missing)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        if not chunks:
            return []
        text = unicodedata.normalize("NFC", "\n".join(chunks))
        # Lower case letter by letter: str.lower() alone picks another final sigma.
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        chunks = text.split("\n")
        mixed = [c for c in chunks if not c.isalpha()]  # letters alone are one piece
        pieces = self.pieces.findall("\n".join(mixed))
        distinct = list({*chunks, *pieces}.difference(mixed, "\n") | set(pieces) - {"\n"})
        ids = dict(zip(distinct, self._merge([p.encode() for p in distinct])))
        ends = [i for i, p in enumerate(pieces) if p == "\n"]
        starts = [0, *(e + 1 for e in ends)]
        for chunk, s, e in zip(mixed, starts, [*ends, len(pieces)]):
            if e - s != 1:
                ids[chunk] = b"".join([ids[p] for p in pieces[s:e]])
        return [ids[c] for c in chunks]

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece."""
        out: list[bytes] = [b""] * len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(lengths, kind="stable")
        bounds = np.flatnonzero(np.diff(lengths[order], prepend=-1))
        for start, stop in zip(bounds, [*bounds[1:], len(order)]):
            rows = order[start:stop]
            length = int(lengths[rows[0]]) if len(rows) else 0
            raw = np.frombuffer(b"".join(pieces[r] for r in rows), np.uint8).reshape(len(rows), length)
            parts = self.inner[raw]
            parts[:, -1] = self.last[raw[:, -1]]
            if length > LONG_PIECE:
                for row, part in zip(rows, parts):
                    out[row] = self._merge_long(part)
            else:
                self._merge_short(parts, rows, out)
        return out

    def _merge_short(self, parts: np.ndarray, rows: np.ndarray, out: list[bytes]) -> None:
        """Merge pieces of equal length; each pass deletes one boundary in every piece still open."""
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            size = parts.shape[1]
            at = ranks.argmin(1) if size > 1 else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if size > 1 else np.full(len(rows), _NONE)
            done = best == _NONE
            if done.any():
                ids = parts[done].astype("<u4").tobytes()
                for i, row in enumerate(rows[done].tolist()):
                    out[row] = ids[4 * size * i : 4 * size * (i + 1)]
                keep = ~done
                parts, ranks, rows, at, best = parts[keep], ranks[keep], rows[keep], at[keep], best[keep]
                if not len(rows):
                    return
            each = np.arange(len(rows))
            parts[each, at] = self.merged[best]
            kept = np.ones(parts.shape, bool)
            kept[each, at + 1] = False
            parts = parts[kept].reshape(len(rows), size - 1)
            kept = np.ones(ranks.shape, bool)
            kept[each, at] = False
            ranks = ranks[kept].reshape(len(rows), size - 2)
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.rank(parts[left, at[left] - 1], parts[left, at[left]])
            right = np.flatnonzero(at < size - 2)
            ranks[right, at[right]] = self.rank(parts[right, at[right]], parts[right, at[right] + 1])

    def _merge_long(self, part: np.ndarray) -> bytes:
        """Merge one long piece with a heap of ranks over linked parts."""
        ids = part.tolist()
        n = len(ids)
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        first = self.rank(part[:-1], part[1:]).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != _NONE]
        heapq.heapify(heap)

        def push(i: int) -> None:
            j = after[i]
            if i >= 0 and j >= 0:
                r = int(self.rank(np.array([ids[i]]), np.array([ids[j]]))[0])
                if r != _NONE:
                    heapq.heappush(heap, (r, i, ids[i], ids[j]))

        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j] = int(self.merged[r]), -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            push(i)
            if before[i] >= 0:
                push(before[i])
        return np.array([x for x in ids if x >= 0], "<u4").tobytes()


_LOADED: dict[type, tuple[int, WordBpe | TokenTexts]] = {}


def loaded(spec: str, kind: type = WordBpe):
    """The encoder, or another ``kind`` of reader, for a vocabulary, kept for the life of a Python worker."""
    key = hash(spec)
    if kind not in _LOADED or _LOADED[kind][0] != key:
        _LOADED[kind] = key, kind(spec)
    return _LOADED[kind][1]


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of each document's whole text.

    ``ids`` is binary: little-endian unsigned 32-bit integers. Null and empty
    texts have no ids; special-token strings in a text become their own id.
    Repeated rows are encoded each; other columns are left out.
    """
    bound_batches(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(read_text_file(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(spec.value)
        for batch in batches:
            ids = bpe.encode_batch(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    return whole_texts(docs).mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to the rows of :func:`encode_documents`."""
    spec = encoded.sparkSession.sparkContext.broadcast(read_text_file(tokenizer_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = loaded(spec.value, TokenTexts)
        for batch in batches:
            text = [texts.decode(i) for i in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text, pa.string())],
                                             ["doc_id", "n_tokens", "ids", "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        decode, "doc_id long, n_tokens long, ids binary, decoded string")
