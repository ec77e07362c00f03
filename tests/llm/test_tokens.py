"""Token ids against the tokenizers library, and packing."""

import collections
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridstrain.llm import bpe, packing


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def test_ids_and_text_equal_the_library(library, vocabulary, odd_texts):
    spec = open(vocabulary, encoding="utf-8").read()
    own, texts_of = bpe.WordBpe(spec), bpe.TokenTexts(spec)
    rng = random.Random(2)
    letters = "abcdeTHSth 'é́ßΣσ\t\n!?$1२½ \x1d漢<|>"
    texts = [t or "" for t in odd_texts] + ["".join(rng.choices(letters, k=rng.randint(1, 150))) for _ in range(1500)]
    for text, ids in zip(texts, own.encode_batch(texts)):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == wanted
        assert texts_of.decode(ids) == library.decode(wanted, skip_special_tokens=False)


def test_stored_chunks_are_bounded_by_bytes(library, vocabulary, monkeypatch):
    """Few but long chunks must be dropped too, and ids stay right across the cuts."""
    monkeypatch.setattr(bpe, "STORED_BYTES", 1 << 16)
    monkeypatch.setattr(bpe, "PORTION", 1 << 13)
    own, rng = bpe.WordBpe(open(vocabulary, encoding="utf-8").read()), random.Random(6)
    texts = [" ".join(["same", "".join(rng.choices("abcde", k=3000)), "words"]) for _ in range(60)]
    found = own.encode_batch(texts)
    assert sum(len(c) + len(ids) for c, ids in own.chunks.items()) < 2 << 16
    for text, ids in list(zip(texts, found))[::5]:
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_documents_round_trip(odd_docs, odd_texts, library, vocabulary):
    rows = bpe.decode_documents(bpe.encode_documents(odd_docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        ids = library.encode(odd_texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert (r["n_tokens"], r["decoded"]) == (len(ids), library.decode(ids, skip_special_tokens=False))


def check_groups(counts, capacity):
    groups = packing.pack_histogram(dict(counts), capacity)
    used = collections.Counter()
    for many, lengths in groups:
        assert many > 0 and sum(lengths) <= capacity
        for length in lengths:
            used[length] += many
    assert used == +counts
    return sum(many for many, _ in groups)


def test_histograms_are_packed_whole_and_tight():
    rng = random.Random(4)
    for _ in range(100):
        check_groups(collections.Counter(rng.choices([1, 2, 3, 5, 30, 31, 64], k=rng.randint(0, 60))), 64)
    counts = collections.Counter(int(rng.lognormvariate(6, 1)) % 4095 + 1 for _ in range(20000))
    least = -(-sum(k * n for k, n in counts.items()) // 4096)
    assert check_groups(counts, 4096) <= 1.001 * least


def test_sequences_have_no_gap_and_pieces_are_right(odd_docs, odd_texts, library, vocabulary):
    rows = packing.pack_documents(odd_docs, vocabulary, capacity=500, end_id=1).collect()
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(dict)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]][r["piece"]] = r
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 500
    for doc, text in enumerate(odd_texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for k, at in enumerate(range(0, len(ids), 500)):
            part = np.array(ids[at : at + 500], "<u4")
            r = pieces[doc].pop(k)
            assert (r["start"], r["length"], r["ids_crc32"]) == (at, len(part), zlib.crc32(part.tobytes()))
        assert not pieces[doc]


def test_no_rows(no_docs, vocabulary):
    assert packing.pack_documents(no_docs, vocabulary).count() == 0
    assert bpe.encode_documents(no_docs, vocabulary).count() == 0
