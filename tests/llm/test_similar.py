"""Documents grouped by shared shingles, against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from gridstrain.llm import jaccard

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and sets[b] and 100 * len(one & sets[b]) >= 80 * len(one | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def found_groups(docs):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_documents(docs).collect()}


@pytest.fixture(scope="module")
def edited_texts():
    """Made-up texts: copies with more and more edits, chains of edits, and one passage in most of them."""
    rng = random.Random(5)

    def fresh(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    passage, texts = fresh(60), []
    for size in (6, 30, 200, 900):
        words = fresh(size)
        for edits in range(12):
            copy = list(words)
            for _ in range(edits * size // 200 + edits % 3):
                copy[rng.randrange(size)] = "edit"
            texts.append(copy + passage * (size == 200))
        for _ in range(8):
            words = words[size // 12 :] + fresh(size // 12)
            texts.append(words)
    return [" ".join(t) for t in texts + [fresh(80) + passage for _ in range(60)]]


@pytest.mark.parametrize("common,tile", [(256, 1024), (4, 8)])
def test_groups_match_all_pairs(spark, odd_texts, edited_texts, monkeypatch, common, tile):
    monkeypatch.setattr(jaccard, "COMMON", common)
    monkeypatch.setattr(jaccard, "TILE", tile)
    texts = odd_texts + edited_texts
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, token string, n int").repartition(3)
    assert found_groups(docs) == plain_groups(texts)


def test_tree_finds_all_pairs_within_bounds():
    rng = np.random.default_rng(2)
    centres = rng.poisson(5, (12, jaccard.GROUPS))
    points = np.concatenate([centres + rng.binomial(1, 0.05 * k, centres.shape) for k in range(15)]).astype(np.int32)
    sizes = points.sum(1).astype(np.int64)
    shared = np.minimum(points[:, None], points[None]).sum(2)
    wanted = {(i, j) for i, j in zip(*np.nonzero(9 * shared >= 4 * (sizes[:, None] + sizes[None]))) if i < j}
    assert {tuple(sorted(p)) for p in zip(*jaccard.tree_pairs(points, sizes))} == wanted


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(5, text), (5, text), (None, text), (None, "alone here"), (3, text + " more"), (9, None)]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in found if r["component_id"]) == [
        (0, 16, 3), (3, 17, 3), (5, 16, 3), (5, 16, 3), (9, 0, 9)]
    assert [r["n_shingles"] for r in found if not r["component_id"]] == [1]


def test_no_rows(no_docs):
    assert jaccard.similar_documents(no_docs).count() == 0
