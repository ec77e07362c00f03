"""Exact and near duplicates against brute force."""

import hashlib

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from gridstrain.llm import exact, simhash
from gridstrain.llm.components import connected_components


def test_every_digest_has_its_own_slot():
    digests = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(5000)]
    tables, slots = exact.build_slots(digests)
    assert sorted(slots) == list(range(5000))
    assert (exact.find_slots(tables, digests) == slots).all()


def test_largest_id_of_equal_texts_stays(odd_docs, odd_texts):
    texts = [t or "" for t in odd_texts]
    found = {r["doc_id"]: r for r in exact.exact_duplicates(odd_docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, t in enumerate(texts) if t == text]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(same), len(same), i == max(same))
        assert found[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_earlier_corpus_wins(spark, odd_docs):
    earlier = spark.createDataFrame([(900, "Same text."), (901, "one two three")], "doc_id long, text string")
    kept = {r["doc_id"]: r["keep_id"] for r in exact.exact_duplicates(odd_docs, earlier).collect()}
    assert kept[4] == kept[5] == 900 and kept[11] == 901 and kept[6] == 6


def test_crowded_buckets_are_spread(spark, monkeypatch):
    monkeypatch.setattr(exact, "ROWS_PER_LOOKUP", 7)
    monkeypatch.setattr(exact, "DIGESTS_PER_BUCKET", 50)
    docs = spark.range(200).selectExpr("id doc_id", "cast(greatest(id, 80) as string) text")
    found = exact.exact_duplicates(docs).collect()
    assert len(found) == 200 and all(r["keep_id"] == max(r["doc_id"], 80) for r in found)


def test_no_rows(no_docs):
    assert exact.exact_duplicates(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0


def plain_fingerprint(text):
    words = text.encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest() for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    label = np.arange(len(prints))
    while True:
        low = np.where(near, label[None, :], len(prints)).min(1)
        if (low == label).all():
            return label
        label = low


def test_near_duplicates_match_all_pairs(odd_docs, odd_texts):
    prints = np.array([plain_fingerprint(t or "") for t in odd_texts], np.uint64)
    wanted = plain_components(prints)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(odd_docs).collect()}
    assert found == {i: (f"{int(p):016x}", c) for i, (p, c) in enumerate(zip(prints, wanted))}


def test_tiles_lose_no_link(spark, monkeypatch):
    """Fingerprints a few bits around shared centres, in tiles so small that cells are cut."""
    monkeypatch.setattr(simhash, "TILE", 2)
    rng = np.random.default_rng(1)
    prints = np.unique(np.array([int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 4)))
                                 for c in rng.integers(0, 2**63, 12) for _ in range(25)], np.uint64))
    rows = [(int(p), i) for i, p in enumerate(prints.view(np.int64))]
    links = simhash.near_links(spark.createDataFrame(rows, "fingerprint long, rep long"), 2).collect()
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    assert {frozenset(r) for r in links} == {frozenset((int(a), int(b))) for a, b in zip(*np.nonzero(near)) if a != b}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, **{i: 100 for i in range(101, 160)}}


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_text_stays(spark, stage):
    """Repeated rows, ids shared by different texts, and rows without an id."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(50)) for x in "abcd")
    rows = [(5, a), (9, a), (5, b), (7, c), (7, c), (7, c), (None, d), (None, d)]
    left = stage(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "").collect()
    assert sorted(r["text"] for r in left) == [a, b, c, d]
    assert {r["text"]: r["doc_id"] for r in left} == {a: 9 if stage is corpus_pipeline.drop_copies else 5, b: 5, c: 7, d: None}


def test_copies_go_beside_a_column_named_like_row_numbers(spark):
    # Made-up rows; one id is shared by two texts.
    docs = spark.createDataFrame([(1, "one text here", "x"), (2, "one text here", "y"), (2, "quite another text", "z")], "doc_id long, text string, _row string")
    for stage, kept in ((corpus_pipeline.drop_copies, 2), (corpus_pipeline.drop_near_copies, 2)):
        left = stage(spark, docs, "")
        assert left.columns == docs.columns and {r["text"] for r in left.collect()} == {"one text here", "quite another text"} and left.count() == kept
