"""Finds licence notices in the paragraphs of documents.

Lines up to an empty one form a paragraph, so a notice may be wrapped or stand
between other words. Each stretch of a paragraph that is close to a usual
notice goes to a multinomial logistic regression over sparse word n-grams,
which names its licence family or calls it unknown. It is trained here, on
variations of the notices below and, for the unknown class, on a bounded sample
of the corpus' own lines; its probabilities are scaled on examples kept apart.

A paragraph that lacks too many words of every notice is passed over without
further work.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstrain.llm.batches import bound_batches, whole_texts

# Usual notices by licence family; any other number reads the same.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License",
               "distributed under the License is distributed on an \"AS IS\" BASIS"],
    "AGPL": ["This work is licensed under the GNU Affero General Public License, version 3",
             "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
             "Released under the GNU Affero General Public License"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Use of this source code is governed by a BSD-style license", "Released under the BSD License"],
    "CC BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC BY-ND": ["Licensed under CC BY-ND 4.0",
                 "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3",
            "it under the terms of the GNU General Public License as published by the Free Software Foundation",
            "Released under the GNU General Public License"],
    "ISC": ["Released under the ISC License", "Licensed under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL": ["This work is licensed under the GNU Lesser General Public License, version 3",
             "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
             "Released under the GNU Lesser General Public License"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
FAMILIES = ["unknown", *NOTICES]
_WORD = re.compile(r"[^\W\d_]+|\d+")


def words(line: str) -> list[str]:
    """Lower-case words; numbers are all alike."""
    return ["#" if w[0].isdigit() else w for w in _WORD.findall(line.lower())]


def ngrams(line: list[str]) -> set[str]:
    """Single words, pairs and triples."""
    return {*line, *map(" ".join, zip(line, line[1:])), *map(" ".join, zip(line, line[1:], line[2:]))}


@dataclass
class LineClassifier:
    """Weights by n-gram and family; ``sharpness`` scales the scores to calibrated probabilities."""

    grams: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0

    def scores(self, lines: list[list[str]]) -> np.ndarray:
        out = np.tile(self.bias, (len(lines), 1))
        for i, line in enumerate(lines):
            found = ngrams(line)
            known = [self.grams[g] for g in found if g in self.grams]
            # Scaled by the line's own n-grams, so unknown words count against a family.
            out[i] += self.weights[known].sum(0) / np.sqrt(max(len(found), 1))
        return out

    def probabilities(self, lines: list[list[str]]) -> np.ndarray:
        scores = self.scores(lines) * self.sharpness
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)


def train(background: list[str], seed: int = 5, steps: int = 400) -> LineClassifier:
    """Fit on variations of the notices against ``background`` lines of the unknown class."""
    rng = np.random.default_rng(seed)
    lines, labels = [], []
    for label, family in enumerate(FAMILIES[1:], 1):
        for notice in NOTICES[family]:
            whole = words(notice)
            for _ in range(30):
                line = [w for w in whole if rng.random() > 0.06]
                lines.append([*(["copyright", "#"] if rng.random() < 0.2 else []), *line])
                labels.append(label)
                # Scattered words of a notice are no notice.
                lines.append(list(rng.permutation(whole)[: max(1, len(whole) // 3)]))
                labels.append(0)
    for line in background:
        lines.append(words(line))
        labels.append(0)
    vocabulary = sorted({g for notices in NOTICES.values() for n in notices for g in ngrams(words(n))})
    model = LineClassifier({g: i for i, g in enumerate(vocabulary)}, np.zeros((len(vocabulary), len(FAMILIES))), np.zeros(len(FAMILIES)))
    target, apart = np.eye(len(FAMILIES))[labels], rng.random(len(lines)) < 0.2
    rows, columns, values = [], [], []
    for i, line in enumerate(lines):
        found = ngrams(line)
        for g in found & model.grams.keys():
            rows.append(i), columns.append(model.grams[g]), values.append(1 / np.sqrt(len(found)))
    rows, columns, values = np.array(rows), np.array(columns), np.array(values)[:, None]
    fitted, used = ~apart, ~apart[rows]
    rows, columns, values = rows[used], columns[used], values[used]
    for step in range(steps):
        scores = np.tile(model.bias, (len(lines), 1))
        np.add.at(scores, rows, values * model.weights[columns])
        made = np.exp(scores - scores.max(1, keepdims=True))
        error = (target - made / made.sum(1, keepdims=True)) * fitted[:, None]
        slope = np.zeros_like(model.weights)
        np.add.at(slope, columns, values * error[rows])
        rate = 4.0 / (1 + step / 100)
        model.weights += rate * (slope / len(lines) * 20 - 1e-4 * model.weights)
        model.bias += rate * error.mean(0)
    kept = model.scores([line for line, a in zip(lines, apart) if a])
    wanted = np.array(labels)[apart]

    def loss(sharpness: float) -> float:
        scaled = kept * sharpness
        top = scaled.max(1)
        return float((np.log(np.exp(scaled - top[:, None]).sum(1)) + top - scaled[np.arange(len(kept)), wanted]).mean())

    model.sharpness = min(np.geomspace(0.25, 4, 25), key=loss)
    return model


def paragraphs(text: str) -> Iterator[tuple[int, str]]:
    """Each paragraph with the number of its first line."""
    held: list[str] = []
    for number, line in enumerate([*text.split("\n"), ""]):
        if line.strip():
            held.append(line)
        elif held:
            yield number - len(held), "\n".join(held)
            held = []


def stretches(parts: list[str], family: str, known: set[tuple[str, str]], closeness: float) -> Iterator[tuple[float, int, int, str]]:
    """Likeness, first word, end and ``family`` of the stretches of ``parts`` close to a notice with the word pairs ``known``.

    Likeness is the share of word pairs that stretch and notice have in common.
    Of the stretches that start at one word, only the closest is given.
    """
    pairs = list(zip(parts, parts[1:]))
    longest = int((2 / closeness - 1) * len(known) + 1e-9)
    for start, pair in enumerate(pairs):
        if pair not in known:
            continue
        common, best, end = set(), 0.0, start
        for length, other in enumerate(pairs[start : start + longest], 1):
            if other in known:
                common.add(other)
                close = 2 * len(common) / (length + len(known))
                if close > best:
                    best, end = close, start + length + 1
        if best >= closeness:
            yield best, start, end, family


def find_licences(docs: DataFrame, least: float = 0.5, closeness: float = 0.8, sample_lines: int = 5000) -> DataFrame:
    """One row for each licence notice: ``doc_id``, ``line`` (from 0), ``family``, ``probability``, ``likeness``, ``notice``.

    ``line`` is where the notice starts and ``notice`` the lines it stands on. A
    stretch of a paragraph counts when its family has probability ``least`` and
    its likeness to a notice of that family is ``closeness``; of overlapping
    ones the closest counts. The unknown class is trained on at most
    ``sample_lines`` lines, drawn from the whole corpus by a hash of their place. Null and empty texts have no notice;
    repeated rows report theirs each.
    """
    bound_batches(docs.sparkSession)
    texts = whole_texts(docs)
    # Lines that name a licence are left to the notices' own examples.
    some = (texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
            .select(F.substring("line", 1, 1000).alias("line"), F.xxhash64("doc_id", "number").alias("draw"))
            .where("trim(line) != '' and not lower(line) rlike 'licen[cs]e|permission|redistribution'")
            .orderBy("draw", "line").limit(sample_lines).collect())
    model = train([r[0] for r in some])
    # Each notice with its words, its word pairs and how many words may be missing: each takes a pair away.
    notices = []
    for family, usual in NOTICES.items():
        for parts in map(words, usual):
            known = set(zip(parts, parts[1:]))
            missing = len(known) - math.ceil(closeness / (2 - closeness) * len(known) - 1e-9)
            notices.append((family, {*parts} - {"#"}, known, missing))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for first, paragraph in paragraphs(text):
                    there = set(re.split(r"[\W\d_]+", paragraph.lower()))
                    near = [(family, known) for family, own, known, missing in notices if len(own - there) <= missing]
                    if not near:
                        continue
                    places = list(_WORD.finditer(paragraph))
                    parts = ["#" if m[0][0].isdigit() else m[0].lower() for m in places]
                    taken = bytearray(len(parts))
                    found = [s for family, known in near for s in stretches(parts, family, known, closeness)]
                    for close, start, end, family in sorted(found, key=lambda s: (-s[0], s[1] - s[2], s[1])):
                        if any(taken[start:end]):
                            continue
                        chance = model.probabilities([parts[start:end]])[0]
                        if FAMILIES[int(chance.argmax())] != family or chance.max() < least:
                            continue
                        taken[start:end] = b"\1" * (end - start)
                        begin = paragraph.rfind("\n", 0, places[start].start()) + 1
                        stop = paragraph.find("\n", places[end - 1].end())
                        held.append((doc, first + paragraph.count("\n", 0, begin), family, float(chance.max()), close,
                                     paragraph[begin : stop if stop >= 0 else None]))
            columns = list(zip(*held)) or [()] * 6
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "line", "family", "probability", "likeness", "notice"])

    return texts.mapInArrow(run, "doc_id long, line int, family string, probability double, likeness double, notice string")
