"""Toxic spans by a linear-chain conditional random field.

Labels say only whether a document is toxic, so words are labelled first. The
lexicon holds words and word beginnings that occur in many different
toxic documents and surroundings and rarely in others; counting surroundings
keeps a copied passage from adding its words. Each word
gets the strength of its evidence as a level from 0 to 7. Levels whose words
are found almost only in toxic documents mark toxic words.

The field has two states, clean and toxic. It is fitted to windows of labelled
words, with levels taken from a lexicon of the other half of the documents, so
that its weights reflect how far a level can be trusted. Forward and backward
sums give each word the probability of being toxic. Stretches without evidence
multiply by the same matrix again and again, so a power table crosses them in
one step. The document's score is its most toxic word's probability.

Defined cases: null and empty texts score 0; repeated rows score alike; if no
toxic document is labelled, everything scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm import text_arrays as T
from courtside.llm.labelled_text import sample_by_label

PER_LABEL = 2000
MAX_CHARS = 10_000
PREFIXES = (4, 5, 6)
LEVELS = 8
TOXIC_RATIO = 30
WINDOW = 12
REACH = 64
THRESHOLD = 0.7


@dataclass
class Words:
    """The words of some texts: row, place in the text and the hashes of each word and its beginnings."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Iterator[Words]:
        for block in T.blocks(texts):
            codes = T.lower_codes()[block.codes]
            starts, stops = T.letter_runs(block)
            features = [T.span_hashes(codes, starts, stops)]
            for size in PREFIXES:
                cut = np.minimum(starts + size, stops)
                features.append(T.span_hashes(codes, starts, cut) ^ np.uint64(size))
            part = np.searchsorted(block.starts, starts, "right") - 1
            shift = block.offsets[part] - block.starts[part]
            yield cls(block.rows[part], starts + shift, stops + shift, np.stack(features))


@dataclass
class Lexicon:
    keys: T.HashTable
    levels: np.ndarray

    @classmethod
    def of(cls, words: Words, toxic: np.ndarray) -> Lexicon:
        """Levels of evidence from words whose documents are ``toxic`` or not."""
        own = words.features[0]
        around = T.mix(np.roll(own, 1)) + np.roll(own, -1)
        marked = toxic[words.row]
        share = max(marked.sum(), 1) / max((~marked).sum(), 1)
        found, left = [], np.ones(len(own), bool)
        for feature in words.features[[0, *range(len(PREFIXES), 0, -1)]]:
            keys, back = np.unique(feature, return_inverse=True)
            sides = (marked & left, ~marked & left)
            bad, good = (cls._spread(back[m], len(keys), words.row[m].astype(np.uint64), around[m]) for m in sides)
            sure = np.maximum(bad - 2 * np.sqrt(bad), 1e-9)
            level = np.clip(np.log(sure / ((good + 1) * share)), 0, LEVELS - 1).astype(np.int64)
            found.append((keys[level > 1], level[level > 1]))
            left &= level[back] <= 1  # a beginning is judged by the words that aren't telling themselves
        keys, level = map(np.concatenate, zip(*found, strict=True))
        return cls(T.HashTable(keys), level)

    @staticmethod
    def _spread(feature: np.ndarray, size: int, *of: np.ndarray) -> np.ndarray:
        """In how many different documents, or surroundings if those are fewer, each feature occurs."""
        key = T.mix(feature.astype(np.uint64) + np.uint64(1))
        counts = [np.bincount(feature[np.unique(key + T.mix(x), return_index=True)[1]], minlength=size) for x in of]
        return np.minimum(*counts)

    def of_words(self, words: Words) -> np.ndarray:
        found = np.zeros(words.features.shape[1], np.int64)
        for feature in words.features:
            at = self.keys.find(feature)
            found = np.maximum(found, np.where(at >= 0, self.levels[at], 0) if len(self.levels) else 0)
        return found


@dataclass
class Field:
    """Weights of the toxic state by level, and of staying in or changing state."""

    emission: np.ndarray
    change: np.ndarray

    def steps(self, level: np.ndarray) -> np.ndarray:
        """For each word the 2 x 2 matrix from the state before it to its own."""
        own = np.stack([np.zeros(len(level)), self.emission[level]], axis=-1)
        return np.exp(self.change[None] + own[:, None, :])

    @classmethod
    def fit(cls, levels: np.ndarray, toxic: np.ndarray, rounds: int = 250) -> Field:
        """Fit to windows (rows) of levels and word labels by gradient ascent on the log-likelihood."""
        field = cls(np.full(LEVELS, -2.0), np.zeros((2, 2)))
        n, size = levels.shape
        m, v = np.zeros(LEVELS + 4), np.zeros(LEVELS + 4)
        state = toxic.astype(int)
        for r in range(1, rounds + 1):
            steps = [field.steps(levels[:, t]) for t in range(size)]
            ahead, behind = [np.full((n, 2), 0.5)], [np.ones((n, 2))]
            for s in steps:
                a = np.einsum("ni,nij->nj", ahead[-1], s)
                ahead.append(a / a.sum(1, keepdims=True))
            for s in reversed(steps):
                b = np.einsum("nij,nj->ni", s, behind[-1])
                behind.append(b / b.sum(1, keepdims=True))
            behind.reverse()
            emission, change = np.zeros(LEVELS), np.zeros((2, 2))
            for t, s in enumerate(steps):
                both = ahead[t][:, :, None] * s * behind[t + 1][:, None, :]
                both /= both.sum((1, 2), keepdims=True)
                emission += np.bincount(levels[:, t], state[:, t] - both[:, :, 1].sum(1), LEVELS)
                if t:
                    change -= both.sum(0)
                    np.add.at(change, (state[:, t - 1], state[:, t]), 1)
            slope = np.concatenate([emission - 0.01 * field.emission, change.ravel() - 0.01 * field.change.ravel()]) / n
            m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
            move = 0.1 * m / (1 - 0.9**r) / (np.sqrt(v / (1 - 0.99**r)) + 1e-8)
            field = cls(field.emission + move[:LEVELS], field.change + move[LEVELS:].reshape(2, 2))
        return field

    def probabilities(self, row: np.ndarray, place: np.ndarray, level: np.ndarray) -> np.ndarray:
        """Probability of the toxic state for words with evidence, given in order of row and place.

        Texts are taken as set in clean text on both sides.
        """
        blank = self.steps(np.zeros(1, np.int64))[0]
        blank /= np.linalg.eigvals(blank).real.max()
        power = [np.eye(2)]
        for _ in range(REACH):
            power.append(power[-1] @ blank)
        power = np.stack(power)
        first = np.flatnonzero(np.diff(row, prepend=-1))
        sizes = np.diff(np.append(first, len(row)))
        gap = np.minimum(np.diff(place, prepend=0) - 1, REACH)
        gap[first] = REACH
        own = np.stack([np.ones(len(level)), np.exp(self.emission[level])], axis=-1)
        into = power[gap] @ np.exp(self.change) * own[:, None, :]
        ahead, behind = np.empty((len(row), 2)), np.empty((len(row), 2))
        now = np.tile([1.0, 0.0], (len(first), 1))
        for t in range(sizes.max(initial=0)):
            on = np.flatnonzero(sizes > t)
            a = np.einsum("ni,nij->nj", now[on], into[first[on] + t])
            now[on] = ahead[first[on] + t] = a / a.sum(1, keepdims=True)
        now = np.tile(power[REACH].sum(1), (len(first), 1))
        for t in range(sizes.max(initial=0)):
            on = np.flatnonzero(sizes > t)
            at = first[on] + sizes[on] - 1 - t
            behind[at] = now[on]
            b = np.einsum("nij,nj->ni", into[at], now[on])
            now[on] = b / b.sum(1, keepdims=True)
        both = ahead * behind
        return both[:, 1] / both.sum(1)


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    field: Field | None

    def spans(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[dict]]]:
        """The score of each text, and its toxic words with their place and probability."""
        score = np.zeros(len(texts))
        spans: list[list[dict]] = [[] for _ in texts]
        for words in Words.of(texts) if self.field else ():
            level = self.lexicon.of_words(words)
            at = np.flatnonzero(level)
            chance = self.field.probabilities(words.row[at], at, level[at])
            np.maximum.at(score, words.row[at], chance)
            for i in np.flatnonzero(chance >= 0.5):
                w = at[i]
                spans[words.row[w]].append({"start": int(words.start[w]), "stop": int(words.stop[w]), "probability": float(chance[i])})
        return score, spans


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL, max_chars: int = MAX_CHARS) -> ToxicityModel:
    """Fit to a sample of at most ``per_label`` toxic and as many clean documents; ``labels`` has ``doc_id, toxic``."""
    sample = sample_by_label(docs, labels.select("doc_id", F.col("toxic").alias("label")), per_label, max_chars)
    toxic = sample["label"].to_numpy() == 1
    parts = list(Words.of(sample["text"].tolist()))
    if not toxic.any() or toxic.all():
        return ToxicityModel(Lexicon(T.HashTable(np.zeros(0, np.uint64)), np.zeros(0, np.int64)), None)
    words = Words(*(np.concatenate([getattr(p, f) for p in parts], axis=-1) for f in ("row", "start", "stop", "features")))
    half = np.random.default_rng(3).integers(0, 2, len(toxic)).astype(bool)
    level = np.zeros(len(words.row), np.int64)
    for side in (half, ~half):
        other, own = ~side[words.row], side[words.row]
        lexicon = Lexicon.of(_where(words, other), toxic)
        level[own] = lexicon.of_words(_where(words, own))
    of_toxic = toxic[words.row]
    rate = [np.bincount(level[x], minlength=LEVELS) / max(x.sum(), 1) for x in (of_toxic, ~of_toxic)]
    marks = rate[0] > TOXIC_RATIO * (rate[1] + 1e-9)
    marks[0] = False
    centre = np.flatnonzero(level)
    rng = np.random.default_rng(4)
    centre = rng.permutation(np.concatenate([centre, rng.integers(0, len(level), len(centre) + 1000)]))[:2000]
    window = np.clip(centre[:, None] + np.arange(-WINDOW // 2, WINDOW // 2), 0, len(level) - 1)
    field = Field.fit(level[window], marks[level[window]] & of_toxic[window])
    met = np.bincount(level[window].ravel(), minlength=LEVELS) >= 5
    for k in range(2, LEVELS):  # a level too rare in the windows counts like the one below it
        if not met[k]:
            field.emission[k] = field.emission[k - 1]
    return ToxicityModel(Lexicon.of(words, toxic), field)


def _where(words: Words, mask: np.ndarray) -> Words:
    return Words(words.row[mask], words.start[mask], words.stop[mask], words.features[:, mask])


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, spans`` for each document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("probability", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, spans = shared.value.spans(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array(spans, span)], names=["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, spans array<struct<start: long, stop: long, probability: double>>"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, whole rows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, _ = shared.value.spans(batch.column(at).to_pylist())
            yield batch.filter(pa.array(score < threshold))

    return docs.mapInArrow(run, docs.schema)
