"""Licence notices in documents, paragraph by paragraph.

A logistic regression over single words and word pairs tells the licence
families apart from ordinary text. It is fitted to excerpts of the notices
below and to paragraphs sampled from the corpus. Only words and pairs of the
notices get a weight, so most paragraphs meet no weight at all and need no
scoring. Notices are often wrapped, so a paragraph ends only at a line without
words. In it, the passages are sought that hold ``SIMILARITY`` of the words and
pairs of a notice's sentence within twice the sentence's length. A passage
counts if the regression gives it the same family, with more confidence than
the sampled lines reach by chance. Lines that look like a licence to the
regression, in a paragraph without such a passage, are a notice of the family
``UNKNOWN``.

Defined cases: null and empty texts have no notices; repeated rows are scanned
alike; a document, a paragraph and a line may hold several families; a notice's
place is that of the lines it touches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm import text_arrays as T

SAMPLE = 2000
MAX_CHARS = 10_000
SIMILARITY = 0.7
UNKNOWN = "unknown"

#: Sentences by which the notices of each family are known.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "EPL": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "Licensed under the Eclipse Public License, Version 2.0."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Licensed under the BSD license.",
    ],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "proprietary": ["All rights reserved."],
}


@dataclass
class Terms:
    """Word and pair hashes of a block, with the word at which each starts and its line or paragraph."""

    hashes: np.ndarray
    at: np.ndarray
    of: np.ndarray
    starts: np.ndarray


def _terms(block: T.Block, wrapped: bool = False) -> Terms:
    """The terms by line, or by paragraph if lines are ``wrapped``."""
    codes = T.lower_codes()[block.codes]
    kinds = T.char_classes()[block.codes]
    inside = (kinds == T.LETTER) | (kinds == T.NUMBER)
    starts, stops = T.runs(inside)
    words = T.span_hashes(codes, starts, stops)
    end = (block.codes == 10) | (block.codes == 13)
    end[1:] &= (block.codes[1:] != 10) | (block.codes[:-1] != 13)
    line = np.cumsum(end)[starts]
    part = np.searchsorted(block.starts, starts, "right")
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(line) > int(wrapped)) | (np.diff(part) > 0)
    of = np.cumsum(new) - 1
    pair = np.flatnonzero(of[1:] == of[:-1])
    pairs = T.mix(words[pair] * np.uint64(3) + words[pair + 1])
    return Terms(np.concatenate([words, pairs]), np.concatenate([np.arange(len(words)), pair]), np.concatenate([of, of[pair]]), starts)


def _passages(at: np.ndarray, terms: np.ndarray, weights: dict[int, float], span: int) -> list[tuple[float, int, int]]:
    """Similarity, first and last word of the passages of up to ``span`` words like a sentence, none overlapping.

    ``terms`` are those of the sentence that occur, in order of their word ``at``.
    """
    found, held, total, left = [], dict.fromkeys(weights, 0), 0.0, 0
    where, which = at.tolist(), terms.tolist()
    for right, term in enumerate(which):
        total += weights[term] * (not held[term])
        held[term] += 1
        while where[right] - where[left] >= span or held[which[left]] > 1:
            held[which[left]] -= 1
            total -= weights[which[left]] * (not held[which[left]])
            left += 1
        if total >= SIMILARITY - 1e-9:
            found.append((min(total, 1.0), where[left], where[right]))
    best: list[tuple[float, int, int]] = []
    for passage in sorted(found, key=lambda p: (-round(p[0], 9), p[2] - p[1], p[1])):
        if all(passage[2] < b or passage[1] > c for _, b, c in best):
            best.append(passage)
    return best


@dataclass
class LicenseModel:
    families: list[str]
    terms: T.HashTable
    weights: np.ndarray
    bias: np.ndarray
    least: float
    least_unknown: float
    sentences: list[list[np.ndarray]]

    def _features(self, terms: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lines or paragraphs that hold weighted terms, and which they hold."""
        at = self.terms.find(terms)
        hit = np.flatnonzero(at >= 0)
        rows, back = np.unique(of[hit], return_inverse=True)
        held = np.zeros((len(rows), len(self.terms.keys)), np.float32)
        held[back, at[hit]] = 1
        return rows, held

    def chances(self, held: np.ndarray) -> np.ndarray:
        """Probability of each family, and last of ordinary text."""
        score = held @ self.weights + self.bias
        score = np.exp(score - score.max(1, keepdims=True))
        return score / score.sum(1, keepdims=True)

    def scan(self, texts: list[str | None]) -> list[list[dict]]:
        found: list[list[dict]] = [[] for _ in texts]
        sentences = [(k, np.unique(s, return_counts=True)) for k, own in enumerate(self.sentences) for s in own]
        share = np.zeros((len(self.terms.keys), len(sentences)), np.float32)
        for j, (_, (terms, counts)) in enumerate(sentences):
            share[terms, j] = counts / counts.sum()
        for block in T.blocks(texts):
            terms = _terms(block, wrapped=True)
            rows, held = self._features(terms.hashes, terms.of)
            if not len(rows):
                continue
            like = np.argwhere(held @ share >= SIMILARITY - 1e-4)
            which = self.terms.find(terms.hashes)
            hit = np.flatnonzero(which >= 0)
            hit = hit[np.argsort(terms.at[hit], kind="stable")]
            at, of, which = terms.at[hit], terms.of[hit], which[hit]
            passages = []
            for row, j in like.tolist():
                own = slice(*np.searchsorted(of, [rows[row], rows[row] + 1]))
                family, (known, counts) = sentences[j]
                mine = np.isin(which[own], known)
                weights = dict(zip(known.tolist(), (counts / counts.sum()).tolist(), strict=True))
                # A sentence of n words has n - 1 pairs.
                passages += [(family, *p) for p in _passages(at[own][mine], which[own][mine], weights, int(counts.sum()) + 1)]
            features = np.zeros((len(passages), len(self.terms.keys)), np.float32)
            for i, (_, _, a, b) in enumerate(passages):
                features[i, which[slice(*np.searchsorted(at, [a, b + 1]))]] = 1
            chance = self.chances(features)
            taken: dict[tuple[int, int], list[tuple[int, int]]] = {}
            notices, confirmed = [], set()
            for i in sorted(range(len(passages)), key=lambda i: (-passages[i][1], i)):
                family, similarity, a, b = passages[i]
                sure = float(chance[i, family])
                if chance[i, :-1].argmax() != family or sure <= self.least:
                    continue
                confirmed.add(int(terms.of[a]))
                part = int(np.searchsorted(block.starts, terms.starts[a], "right")) - 1
                start, stop = self._lines(block, part, int(terms.starts[a]), int(terms.starts[b]))
                others = taken.setdefault((part, family), [])
                if all(stop <= x or start >= y for x, y in others):
                    others.append((start, stop))
                    notices.append((part, start, stop, self.families[family], sure, similarity))
            notices += self._unknown(block, terms, share, confirmed)
            for part, start, stop, family, sure, similarity in sorted(notices):
                shift = int(block.offsets[part] - block.starts[part])
                found[block.rows[part]].append(
                    {"start": start + shift, "stop": stop + shift, "family": family, "probability": sure, "similarity": similarity}
                )
        return found

    def _unknown(self, block: T.Block, paragraphs: Terms, share: np.ndarray, confirmed: set[int]) -> list[tuple]:
        """Runs of licence-like lines in paragraphs that are not ``confirmed``."""
        lines = _terms(block)
        rows, held = self._features(lines.hashes, lines.of)
        if not len(rows):
            return []
        chance = 1 - self.chances(held)[:, -1]
        words = lines.of[: len(lines.starts)]
        runs: list[list] = []
        for i in np.flatnonzero(chance > self.least_unknown).tolist():
            first, last = np.searchsorted(words, [rows[i], rows[i] + 1]).tolist()
            paragraph, similarity = int(paragraphs.of[first]), float((held[i] @ share).max())
            if paragraph in confirmed:
                continue
            if runs and runs[-1][:2] == [paragraph, first]:
                runs[-1][1] = last
                runs[-1][3:] = [max(runs[-1][3], float(chance[i])), max(runs[-1][4], similarity)]
            else:
                runs.append([paragraph, last, first, float(chance[i]), similarity])
        found = []
        for _, last, first, sure, similarity in runs:
            part = int(np.searchsorted(block.starts, lines.starts[first], "right")) - 1
            found.append((part, *self._lines(block, part, int(lines.starts[first]), int(lines.starts[last - 1])), UNKNOWN, sure, similarity))
        return found

    @staticmethod
    def _lines(block: T.Block, part: int, first: int, last: int) -> tuple[int, int]:
        """Start of the line that holds ``first`` and stop of the one that holds ``last``."""
        low, high = int(block.starts[part]), int(block.stops[part])
        start = max(block.text.rfind(end, low, first) + 1 for end in "\n\r")
        stop = min(high if (at := block.text.find(end, last, high)) < 0 else at for end in "\n\r")
        return max(low, start), stop


def fit(ordinary: list[str], rounds: int = 300) -> LicenseModel:
    """Fit to excerpts of the notices and to the paragraphs of ``ordinary`` texts."""
    families = list(NOTICES)
    rng = np.random.default_rng(6)
    excerpts, labels, keys, sentences = [], [], [], []
    for k, notices in enumerate(NOTICES.values()):
        sentences.append([])
        for notice in notices:
            terms = next(_terms(b).hashes for b in T.blocks([notice]))
            sentences[k].append(terms)
            keys.append(terms)
            words = notice.split()
            for _ in range(30):
                size = rng.integers(max(2, len(words) * 2 // 3), len(words) + 1)
                at = rng.integers(0, len(words) - size + 1)
                excerpts.append(" ".join(words[at : at + size]))
                labels.append(k)
    table = T.HashTable(np.unique(np.concatenate(keys)))
    classes = len(families) + 1
    places = [[table.find(s) for s in own] for own in sentences]
    model = LicenseModel(families, table, np.zeros((len(table.keys), classes), np.float32), np.zeros(classes), 0.5, 0.5, places)

    def features(texts: list[str]) -> list[np.ndarray]:
        return [model._features(t.hashes, t.of)[1] for t in map(_terms, T.blocks(texts))]

    known, plain = features(excerpts), features(ordinary)
    plain = np.concatenate([np.zeros((1, len(table.keys)), np.float32), *plain])
    # Sampled paragraphs that hold most of a notice are notices themselves.
    notice = np.max([plain[:, p].mean(1) for own in places for p in own], axis=0) >= SIMILARITY
    plain = rng.permutation(plain[~notice])[: 20 * SAMPLE]
    own, held_out = plain[::2], plain[1::2]
    x = np.concatenate([*known, own])
    y = np.zeros((len(x), classes), np.float32)
    y[np.arange(len(x)), np.concatenate([labels, np.full(len(own), classes - 1)])] = 1
    balance = (1 / np.maximum(y.sum(0), 1))[y.argmax(1)][:, None] / classes
    for _ in range(rounds):
        slope = (y - model.chances(x)) * balance
        model.weights += 20 * (x.T @ slope - 1e-4 * model.weights)
        model.bias += 20 * slope.sum(0)
    if len(held_out):
        chance = model.chances(held_out)[:, :-1]
        model.least = max(0.5, float(np.quantile(chance.max(1), 0.999)))
        model.least_unknown = max(0.5, float(np.quantile(chance.sum(1), 0.999)))
    return model


def train(docs: DataFrame, sample: int = SAMPLE, max_chars: int = MAX_CHARS) -> LicenseModel:
    """Fit with the paragraphs of ``sample`` documents of up to ``max_chars`` characters as ordinary text."""
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.where(F.length("text") <= max_chars).join(F.broadcast(ids), "doc_id", "left_semi").select("doc_id", "text")
    return fit([t for _, t in sorted(map(tuple, texts.collect()))])


def scan_documents(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """``doc_id, families, notices`` for each document; a notice has its place, family and confidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [("start", pa.int64()), ("stop", pa.int64()), ("family", pa.string()), ("probability", pa.float64()), ("similarity", pa.float64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.scan(batch.column(1).to_pylist())
            families = pa.array([sorted({n["family"] for n in own}) for own in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), families, pa.array(found, pa.list_(pa.struct(fields)))], names=["doc_id", "families", "notices"])

    notice = "struct<start: long, stop: long, family: string, probability: double, similarity: double>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, families array<string>, notices array<{notice}>")
