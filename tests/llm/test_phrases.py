"""Collocations against a count of every phrase."""

import re
from collections import Counter

import pytest

from gridstrain.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least, most):
    words, places = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for k in range(1, 6):
                places.update((lang or "und", tuple(found[i : i + k])) for i in range(len(found) - k + 1))
    known = {p: a for p, a in places.items() if a >= least and len(p[1]) > 1}
    inside = {(lang, p[i : i + k]) for (lang, p), a in known.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
              if 100 * a >= 100 * places[lang, p[i : i + k]]}
    ranked = []
    for lang, p in known.keys() - inside:
        a, n = places[lang, p], words[lang]
        score, k = min((1000 * a * n // (places[lang, p[:k]] * places[lang, p[k:]]), k) for k in range(1, len(p)))
        ranked.append((lang, -score, -a, " ".join(p).encode(), places[lang, p[:k]], places[lang, p[k:]], n))
    seen, rows = Counter(), []
    for lang, score, a, phrase, left, right, n in sorted(ranked):
        seen[lang] += 1
        if seen[lang] <= most:
            rows.append((lang, seen[lang], phrase.decode(), -a, left, right, n, -score))
    return rows


@pytest.fixture(scope="module")
def texts(odd_texts):
    """Made-up texts with repeated, overlapping and cut phrases in three languages."""
    line = "New York city hall, new york City\thall; The the the the. a\x0bb É é\x1cx"
    rows = [("en", line)] * 4 + [("fr", line + " la la la")] * 3 + [(None, "one two three four five six " * 5), ("en", " . ,;")]
    return rows + [("en", t) for t in odd_texts]


@pytest.mark.parametrize("least,most", [(1, 10_000), (3, 7), (12, 3)])
def test_phrases_match_a_full_count(spark, texts, least, most):
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts], "lang string, text string, n long, phrase string").repartition(4)
    found = [tuple(r) for r in collocations.find_collocations(docs, least, most).collect()]
    assert sorted(found) == sorted(plain_collocations(texts, least, most))


def test_small_shards_change_nothing(spark, texts, monkeypatch):
    built = collocations._build

    def small(batches):
        collocations.SHARD_WORDS = 40
        return built(batches)

    monkeypatch.setattr(collocations, "_build", small)
    monkeypatch.setattr(collocations, "_KEYS_PER_RANGE", 16)
    docs = spark.createDataFrame(texts, "lang string, text string").repartition(2)
    assert sorted(map(tuple, collocations.find_collocations(docs, 2, 50).collect())) == sorted(plain_collocations(texts, 2, 50))


def test_no_rows(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.find_collocations(empty).count() == 0
    assert collocations.find_collocations(spark.createDataFrame([(None, None), ("en", "...")], "lang string, text string")).count() == 0
