"""Document quality by hierarchical empirical Bayes.

A logistic regression on the look of a text (signs, capitals, repeated words,
word and line lengths) gives each document evidence of its own. Sites differ,
too, so the evidence is combined with what the rest of the site shows. The
share of good documents of a host is drawn toward the share overall, and that
of a path toward its host. How strongly is estimated from the data: the less
hosts differ beyond chance, the more documents a host needs to stand apart.

Defined cases: null and empty texts are judged by their site and the look of an
empty text; null hosts and paths are a site each; repeated rows count each
time; without labels of both kinds all documents score the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm import text_arrays as T
from courtside.llm.labelled_text import sample_by_label
from courtside.session import materialize

PER_LABEL = 3000
MAX_CHARS = 10_000
THRESHOLD = 0.5


def look(texts: list[str | None]) -> np.ndarray:
    """Nine measures of each text, all near 0 to 1."""
    sums = np.zeros((8, len(texts)))
    for block in T.blocks(texts):
        kinds, codes = T.char_classes()[block.codes], block.codes
        capital = (codes != T.lower_codes()[codes]).astype(float)
        starts, stops = T.words(block)
        of = T.rows_of(block, starts)
        own = T.span_hashes(T.lower_ascii(codes), starts, stops) ^ T.mix(of.astype(np.uint64))
        first = np.unique(own, return_index=True)[1]
        again = np.flatnonzero(own[1:] == own[:-1])
        edges = np.append(block.starts, len(codes) + 1)
        letters, signs, capitals, lines = (np.concatenate([[0], np.cumsum(x)]) for x in (kinds == T.LETTER, kinds == T.OTHER, capital, codes == 10))
        inside = block.stops
        for k, total in enumerate((letters, signs, capitals, lines)):
            sums[k] += np.bincount(block.rows, total[inside] - total[edges[:-1]], len(texts))
        sums[4] += np.bincount(block.rows, block.stops - block.starts, len(texts))
        for k, rows in ((5, of), (6, of[first]), (7, of[again])):
            sums[k] += np.bincount(rows, minlength=len(texts))
    letters, signs, capitals, lines, chars, words, different, again = sums
    some, word = np.maximum(chars, 1), np.maximum(words, 1)
    return np.stack(
        [
            letters / some, signs / some, np.sqrt(signs / some), capitals / np.maximum(letters, 1), lines / word,
            different / word, again / word, np.log1p(words) / 10, chars / word / 20,
        ],
        axis=1,
    )


@dataclass
class LookModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, x: np.ndarray, good: np.ndarray, rounds: int = 30) -> LookModel:
        """Newton's method with a slight pull of the weights toward 0."""
        mean, scale = x.mean(0), x.std(0) + 1e-6
        z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
        w, pull = np.zeros(z.shape[1]), np.diag([*np.ones(x.shape[1]), 1e-6])
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + pull, z.T @ (good - p) - pull @ w)
        return cls(mean, scale, w[:-1], float(w[-1]))

    def log_odds(self, texts: list[str | None]) -> np.ndarray:
        return np.clip((look(texts) - self.mean) / self.scale @ self.weights + self.bias, -15, 15)


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL, max_chars: int = MAX_CHARS) -> LookModel:
    """Fit to at most ``per_label`` good and as many bad documents; ``labels`` has ``doc_id, quality``."""
    sample = sample_by_label(docs, labels.select("doc_id", F.col("quality").alias("label")), per_label, max_chars)
    good = sample["label"].to_numpy() == 1
    if not good.any() or good.all():
        return LookModel(np.zeros(9), np.ones(9), np.zeros(9), 0.0)
    return LookModel.fit(look(sample["text"].tolist()), good.astype(float))


def _with_strength(groups: DataFrame, prior: Column) -> DataFrame:
    """Add ``strength``: for how many documents a prior counts in the group's share of good ones.

    ``groups`` has the number of documents ``n`` and the sums of their
    probability, ``good``. The strength follows from the variance between groups beyond what chance gives.
    """
    own = F.col("good") / F.col("n")
    chance = prior * (1 - prior)
    spread = F.sum(F.col("n") * (own - prior) * (own - prior)) - F.sum(chance)
    beyond, mean = groups.agg((spread / F.sum("n")).alias("beyond"), (F.sum(F.col("n") * chance) / F.sum("n")).alias("chance")).first()
    strength = max(1.0, min(1e6, (mean or 0.25) / max(beyond or 0.0, 1e-9)))
    return groups.withColumn("strength", F.lit(strength))


def _share_of_others(group: str, own: Column, prior: Column) -> Column:
    """The share of good documents among the others of a group, drawn toward ``prior``."""
    n, good, strength = (F.col(f"{group}.{x}") for x in ("n", "good", "strength"))
    return (F.greatest(good - own, F.lit(0.0)) + strength * prior) / (n - 1 + strength)


def score_documents(docs: DataFrame, model: LookModel, host: Column, path: Column) -> DataFrame:
    """``doc_id, score, own_score, host_share, path_share, kept`` for each document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(shared.value.log_odds(batch.column(3).to_pylist()))], names=["doc_id", "host", "path", "own"])

    site = [F.coalesce(F.concat(F.lit("="), x.cast("string")), F.lit("")).alias(name) for x, name in ((host, "host"), (path, "path"))]
    rows = docs.select(F.col("doc_id").cast("long"), *site, "text").mapInArrow(run, "doc_id long, host string, path string, own double")
    rows = materialize(rows)

    def chance(x):
        return 1 / (1 + F.exp(-x))

    paths = materialize(rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(chance(F.col("own"))).alias("good")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = min(max(0.5 if overall is None else overall, 1e-6), 1 - 1e-6)
    group = F.struct("n", "good", "strength")
    hosts = _with_strength(hosts, F.lit(overall)).select("host", group.alias("of_host"))
    whole = (F.col("of_host.good") + F.col("of_host.strength") * overall) / (F.col("of_host.n") + F.col("of_host.strength"))
    paths = _with_strength(paths.join(hosts, "host"), whole).select("host", "path", "of_host", group.alias("of_path"))
    # A document's own look already counts in its score, so its site speaks only through the other documents.
    host_share = _share_of_others("of_host", chance(F.col("own")), F.lit(overall))
    path_share = _share_of_others("of_path", chance(F.col("own")), F.col("host_share"))

    def log_odds(p):
        return F.log(p / (1 - p))

    score = chance(F.col("own") + log_odds(F.col("path_share")) - F.lit(float(np.log(overall / (1 - overall)))))
    judged = rows.join(paths, ["host", "path"]).withColumn("host_share", host_share).withColumn("path_share", path_share)
    return judged.select(
        "doc_id", score.alias("score"), chance(F.col("own")).alias("own_score"), "host_share", "path_share", (score >= THRESHOLD).alias("kept")
    )
