"""Repeated passages, pseudonyms, licences, likelihood, quality and search on small made-up rows."""

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridstrain.llm import licences, likelihood, neighbours, pseudonyms, quality, substrings


def plain_removal(texts, length=400):
    seen = collections.Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text) + 1, int)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = 1
        yield bytes(b for b, g in zip(text, gone) if not g), int((np.diff(gone, prepend=0) == 1).sum())


def test_repeated_passages_match_brute_force(spark, odd_texts):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé ", k=rng.randint(2, 9))) for _ in range(300)]
    passages = [" ".join(rng.choices(words, k=200)) for _ in range(4)]
    texts = [t or "" for t in odd_texts if t is None or len(t) < 20000]
    for _ in range(60):
        at = rng.randint(0, 500)
        texts.append(" ".join(rng.choices(words, k=rng.randint(1, 200))) + rng.choice(passages)[at : at + rng.randint(380, 700)])
        if rng.random() < 0.3:
            place = rng.randrange(len(texts[-1]))
            texts.append(texts[-1][:place] + "Z" + texts[-1][place:])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: (bytes(r["kept"]), len(r["removed"])) for r in substrings.remove_repeats(docs).collect()}
    assert found == dict(enumerate(plain_removal([t.encode() for t in texts])))


def test_pseudonyms_keep_format_and_links(spark, odd_docs, odd_texts):
    # Invented values; the card number is only valid by its check digit.
    texts = ["to ann.b7@mail.example and ann.b7@mail.example", "card 4041894974608795, not 4041894974608796",
             "from 42.144.35.254 not 300.1.1.1", "call +1 (988) 555-2485", "password=b7db7aa4a5fcc78305 on 1984-02-29 not 2023-02-30"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    mail, card, address, phone, secret = (r["text"] for r in pseudonyms.pseudonymize(docs, "key").orderBy("doc_id").collect())
    one, two = mail.removeprefix("to ").split(" and ")
    assert one == two != "ann.b7@mail.example" and one.endswith("@mail.example")
    assert "4041894974608795" not in card and card.endswith("not 4041894974608796")
    assert spark.range(1).select(F.expr(f"luhn_check('{card[5:21]}')")).first()[0]
    assert "42.144.35.254" not in address and address.endswith("not 300.1.1.1")
    assert phone.startswith("call +1 (") and "555-2485" not in phone and len(phone) == len(texts[3])
    assert "b7db7aa4a5fcc78305" not in secret and "1984-02-29" not in secret and secret.endswith("not 2023-02-30")
    same = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymize(odd_docs, "key").collect()}
    assert same == dict(enumerate(odd_texts))


def hidden(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in pseudonyms.pseudonymize(docs, "key").orderBy("doc_id").collect()]


def test_card_numbers_next_to_other_numbers(spark):
    # Invented numbers; they are only valid by their check digit.
    one, two = "4041894974608795", "4111 1111 1111 1111"
    new_one, new_two = hidden(spark, [one, two])
    assert one != new_one and two != new_two
    frames = ["{0} {1}", "{1} {0}", "{1}-{0}", "5 {1}", "{0} 123", "7 {1} 123 {0}", "12 2024 {0}", "{0} 4041894974608796"]
    assert hidden(spark, [f.format(one, two) for f in frames]) == [f.format(new_one, new_two) for f in frames]
    dated, long = hidden(spark, [f"7 1984-02-29 {one}", "12 " * 20000 + one])
    assert "1984-02-29" not in dated and dated.endswith(new_one) and long.endswith(new_one)


def test_numbers_have_one_pseudonym_in_every_grouping(spark):
    # Invented numbers; the card number is only valid by its check digit.
    cards = hidden(spark, ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "4111 111111 111111"])
    assert len({c.replace(" ", "").replace("-", "") for c in cards}) == 1 and cards[0] != "4111111111111111"
    assert [len(c) for c in cards] == [16, 19, 19, 18] and cards[1][4] == " " and cards[2][4] == "-"
    phones = hidden(spark, ["+1 (988) 555-2485", "+1 988 555 2485", "+1 9885552485"])
    assert len({"".join(filter(str.isdigit, p)) for p in phones}) == 1 and phones[0][3] == "(" and phones[0][7:9] == ") "


def test_phone_numbers_in_any_grouping(spark):
    # Invented numbers.
    texts = ["555 123 4567", "+1 5551234567", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+15551234567", "+1 555 123 4567", "+49.30.123456"]
    for text, new in zip(texts, hidden(spark, [f"call {t}, room 12" for t in texts])):
        assert new.startswith("call " + text[:2].strip("5")) and new.endswith(", room 12") and len(new) == len(text) + 14
        assert sum(a != b for a, b in zip(new[5:], text)) > 3
    both = hidden(spark, ["+49 30 123456 4111 1111 1111 1111", "4111 1111 1111 1111"])
    assert both[0].endswith(both[1]) and "123456" not in both[0]


def test_pseudonyms_are_permutations(spark):
    days = spark.range(10227).selectExpr("date_format(date_add(date'1985-01-01', cast(id as int)), 'yyyy-MM-dd') text")
    assert pseudonyms.pseudonymize(days, "key").distinct().count() == 10227
    codes = spark.range(10000).selectExpr("concat(lpad(id, 4, '0'), '@a.b') text")
    assert pseudonyms.pseudonymize(codes, "key").distinct().count() == 10000


def test_licence_lines_are_found(spark, odd_docs):
    lines = {"Licensed under the Apache License, Version 2.0.": "Apache", "Released under the MIT License.": "MIT",
             "This work is licensed under the GNU General Public License, version 2.": "GPL", "Licensed under CC BY-NC 3.0": "CC BY-NC"}
    rows = [(i, f"Some words first.\n{line}\nThe license of the driver was taken.") for i, line in enumerate(lines)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["line"], r["family"]) for r in found} == {(i, 1, f) for i, f in enumerate(lines.values())}
    assert licences.find_licences(odd_docs).count() == 0


def test_similar_licences_are_told_apart(spark, no_docs):
    # Made-up documents around usual notices.
    lines = {"This work is licensed under the GNU Affero General Public License, version 3.": "AGPL",
             "This work is licensed under the GNU Lesser General Public License, version 2.": "LGPL",
             "Released under the GNU General Public License": "GPL", "Released under the ISC License": "ISC",
             "Licensed under CC BY-ND 4.0": "CC BY-ND", "Licensed under CC BY 4.0": "CC BY",
             "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": "CC BY-ND"}
    rows = [(i, f"A report on rainfall.\n\n{line}\n\nThe end.") for i, line in enumerate(lines)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["family"]) for r in found) == list(enumerate(lines.values()))
    assert licences.find_licences(no_docs).count() == 0


def test_notices_inside_and_across_lines_are_found(spark):
    # Made-up documents around usual notices.
    texts = ["\u00a9 2020 Jane Doe. Licensed under CC BY 4.0",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
             "files, to deal in it without restriction, including the rights to use, copy, modify, merge and publish copies of it.",
             "Title\n\nThis work is licensed under the\nGNU General Public License, version 3, as of today.",
             "one: Released under the MIT License\ntwo: Licensed under CC BY-SA 4.0", "Licensed under\n\nthe MIT License"]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["line"], r["family"]) for r in found) == [
        (0, 0, "CC BY"), (1, 0, "MIT"), (2, 2, "GPL"), (3, 0, "MIT"), (3, 1, "CC BY-SA")]


def test_token_likelihood_matches_a_walk_down_the_tree():
    """Each token's score equals the product of its yes/no predictions, taken one by one; all tokens together have probability 1."""
    rng, width = np.random.default_rng(4), 700
    frequency = rng.pareto(1, width)
    tree = likelihood.frequency_tree(frequency / frequency.sum())
    arrays = likelihood.unpack(likelihood.initial_weights(tree), width)
    for array in arrays:
        array += rng.normal(0, 0.3, array.shape)
    table, scale, bias, to_node, odds = arrays
    text = np.concatenate([[width] * 2, rng.integers(0, width, 50), [width] * 2])
    wanted = []
    for i in range(2, 52):
        hidden = np.tanh(bias + sum(table[text[i + step]] * scale[k] for k, step in enumerate((-2, -1, 1, 2))))
        chances = []
        for token in range(width):
            chance = 1.0
            for node, right in zip(tree.path[:, token], tree.right[:, token]):
                if node:
                    yes = 1 / (1 + np.exp(-float(hidden @ to_node[node] + odds[node])))
                    chance *= yes if right else 1 - yes
            chances.append(chance)
        assert abs(sum(chances) - 1) < 1e-5
        wanted.append(np.log(chances[text[i]]))
    assert np.allclose(likelihood.token_logs(arrays, tree, text.astype(np.int32)), wanted, atol=1e-4)


def test_every_place_is_trained_on_once():
    flat = np.arange(20000, dtype=np.int32)
    for before in (0, 5000, 10**6):
        assert np.array_equal(np.concatenate([s[2:-2] for s in likelihood.spans(flat, before)]), flat[2:-2])
    assert not list(likelihood.spans(flat[:4], 0))


def test_small_partitions_share_a_copy_of_the_network(spark, monkeypatch):
    """Short texts dealt over many partitions must not write a whole network for each of them."""
    copies = []
    whole = likelihood.averaged
    monkeypatch.setattr(likelihood, "averaged", lambda rows, n: copies.append(rows.rdd.getNumPartitions()) or whole(rows, n))
    ids = np.arange(40, dtype="<u4").tobytes()
    coded = spark.createDataFrame([(ids,)] * 200, "ids binary").repartition(60)
    likelihood.fit(coded, 40)
    assert len(copies) == 1 + likelihood.ROUNDS and max(copies) <= spark.sparkContext.defaultParallelism


def test_likelihood_of_an_empty_table(spark, no_docs, vocabulary):
    assert likelihood.score_documents(no_docs, vocabulary).count() == 0


def test_words_in_their_usual_order_are_likelier(spark, odd_docs, vocabulary):
    rng = random.Random(5)
    sentence = "the cat sat on a mat while rain fell".split()
    rows = [(i, " ".join(sentence * 30)) for i in range(300)] + [(1000, " ".join(rng.sample(sentence * 30, 270)))]
    found = {r["doc_id"]: r["mean_log_likelihood"] for r in likelihood.score_documents(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(2), vocabulary).collect()}
    assert found[0] > found[1000] + 0.5
    odd = {r["doc_id"]: r for r in likelihood.score_documents(odd_docs, vocabulary).collect()}
    assert odd[0]["n_words"] == odd[1]["n_words"] == 0 and odd[0]["mean_log_likelihood"] is None and odd[12]["n_words"] == 4000


def test_short_documents_are_learnt_from(spark, vocabulary):
    """Only short texts, whose ids are all 31 above a multiple of 32; frequency alone gives each of nine words -2.2."""
    rows = [(32 * i + 31, "the cat sat on a mat while rain fell") for i in range(8000)]
    found = likelihood.score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(2), vocabulary)
    assert found.agg(F.min("mean_log_likelihood")).first()[0] > -1.5


def test_rare_words_have_their_own_likelihood(spark, vocabulary):
    """Two words of one shape, one twenty times as frequent, among many others."""
    rng = random.Random(2)
    common = [a + b for a in "bcdfghklmnprst" for b in ("ad", "en", "ig", "ot", "un", "ar", "el", "im", "op", "us") for _ in range(3)]
    rows = [(i, " ".join(rng.choices(common, k=60) + ["garden"] * (i % 5 == 0) + ["wizard"] * (i % 100 == 0))) for i in range(400)]
    rows += [(1000, "garden"), (1001, "wizard")]
    found = {r["doc_id"]: r["log_likelihood"] for r in likelihood.score_documents(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(2), vocabulary).collect()}
    assert found[1000] > found[1001] + 1


def test_quality_on_held_out_labels(spark, sf_dir, odd_docs, no_docs):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, labels)
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    # Without labels nothing speaks against a document.
    assert quality.keep_good(odd_docs, labels.where("false")).columns == odd_docs.columns
    assert quality.keep_good(odd_docs, labels.where("false")).count() == odd_docs.count()
    assert quality.score_quality(no_docs, labels).count() == 0


@pytest.mark.parametrize("size", [3, 64])
def test_search_matches_all_scores(spark, monkeypatch, size):
    monkeypatch.setattr(neighbours, "BLOCK", 16)
    rng = np.random.default_rng(size)
    vectors = rng.normal(size=(400, size)).round(1 if size == 3 else 6)  # rounding makes ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [float("nan")] * size), (502, [None] * size), (600, [])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    whole = np.floor(vectors * 1024).astype(int)
    scores = whole @ whole.T
    wanted = {(q, r + 1, int(i), int(scores[q, i])) for q in range(0, 400, 100)
              for r, i in enumerate([i for i in np.lexsort((np.arange(400), -scores[q])) if i != q][:10])}
    assert {tuple(r) for r in found} == wanted


def test_search_keeps_large_vectors(spark):
    """Scores past 53 and near 63 bits are exact; an empty table has no result."""
    vectors = {0: [70000.0, 1.0], 1: [70000.0, 2.0], 2: [-70000.0, 3.0], 3: [2.0**20, 0.001], 4: [2.0**20 + 0.5, -0.001], 5: [float("inf"), 1.0]}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors.items() if i != 5}
    scores = {(q, i): sum(a * b for a, b in zip(whole[q], whole[i])) for q in (0, 3) for i in whole if i != q}
    found = neighbours.nearest(rows, F.col("vec_id") % 3 == 0).collect()
    assert {(r["query_id"], r["id"]): r["score"] for r in found} == scores
    assert neighbours.nearest(rows.where("false"), F.col("vec_id") % 3 == 0).count() == 0
