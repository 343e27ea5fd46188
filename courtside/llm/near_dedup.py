"""Near duplicates by Order MinHash.

A document is the sequence of its five-word shingles, each labelled with how
often it occurred before, so that all are different. For each of ``SKETCHES``
hash functions the ``TUPLE`` shingles with the smallest values are kept in the
order in which they stand in the text. Two texts share such a tuple only if
they share these shingles in the same order, which follows their edit
similarity rather than the mere overlap of their words.

Texts that share a tuple form a bucket. Comparing all pairs of a large bucket
would grow with its square, so each text is first compared with ``PIVOTS``
members only. The bucket is dealt into as many parts, and each part gives the
text met most often over all buckets: in a family of edited copies, one of those
closest to all the others. A pair counts as
linked if the longest common subsequence of their shingles, searched within
the band that the threshold leaves, holds at least ``SIMILARITY`` of all their
shingles. Linked texts form classes.

Texts of one bucket that are then still in different classes are compared too,
unless their rarest shingles rule a link out. With the shingles of all texts in
one fixed order, two texts that are similar enough share one among the first
fifth of each, with enough shingles after it. Any order is right; with the rarest
first, a passage that many texts quote brings no pairs. How rare a shingle is
comes from a fixed number of counters that shingles share.

A family of copies has far more links than its class needs. Of the pivots that a
text is linked to, the text keeps the one met most often, and that one is linked to
the others; many texts then name the same links, and the class stays connected.

At a similarity of 0.8, sixteen tuples of three miss a pair once in 100,000.

Defined cases: upper and lower case A-Z and white space don't count; a text of
fewer than five words is one shingle; null and empty texts are equal to each
other; repeated rows fall in one class; other columns play no part.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm import text_arrays as T
from courtside.llm.components import connected_components
from courtside.session import materialize

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
TUPLE = 3
PIVOTS = 4
#: Counters over which the shingles are dealt to tell rare ones from common ones.
COUNTERS = 1 << 18

_ODD = np.random.default_rng(5).integers(1, 1 << 63, (2, 64), np.uint64) | np.uint64(1)


def word_codes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The 32-bit word hashes of each text in order."""
    held, row = [], 0
    for block in T.blocks(texts):
        starts, stops = T.words(block)
        hashes = (T.span_hashes(T.lower_ascii(block.codes), starts, stops) >> np.uint64(32)).astype(np.uint32)
        bounds = np.searchsorted(starts, np.append(block.starts, len(block.codes) + 1)).tolist()
        for r, a, b in zip(block.rows.tolist(), bounds, bounds[1:], strict=False):
            if r != row:
                yield np.concatenate(held)
                held, row = [], r
            held.append(hashes[a:b])
    if held:
        yield np.concatenate(held)


def shingles(words: np.ndarray, size: int = WORDS) -> np.ndarray:
    """64-bit hashes of the shingles in text order, all different."""
    count = max(1, len(words) - size + 1)
    out = np.full(count, len(words) if len(words) < size else size, np.uint64)
    for j in range(min(size, len(words))):
        out = (out ^ words[j : j + count]) * _ODD[0, j]
        out ^= out >> np.uint64(29)
    order = np.argsort(out, kind="stable")
    ranked = out[order]
    new = np.ones(count, bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if not new.all():
        first = np.flatnonzero(new)
        seen = np.arange(count) - np.repeat(first, np.diff(np.append(first, count)))
        out[order] = ranked + seen.astype(np.uint64) * _ODD[0, 63]
    return T.mix(out)


def order_minhash(labelled: np.ndarray, sketches: int = SKETCHES, size: int = TUPLE) -> np.ndarray:
    """One hash per sketch of its smallest shingles in text order."""
    size = min(size, len(labelled))
    keys = np.arange(1, sketches + 1, dtype=np.uint64)
    step = max(1, min(sketches, (1 << 20) // len(labelled)))
    for t in range(0, sketches, step):
        turn = slice(t, min(t + step, sketches))
        values = (labelled ^ _ODD[0, turn, None]) * _ODD[1, turn, None]
        least = np.sort(np.argpartition(values, size - 1, axis=1)[:, :size], axis=1)
        for j in range(size):
            keys[turn] = T.mix(keys[turn] * _ODD[0, 40] + labelled[least[:, j]])
    return keys


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles in the longest common subsequence against all of both texts; 0 where it is below ``least``."""
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    both = len(a) + len(b)
    if len(at_a) < least * (both - len(at_a)):
        return 0.0
    band = both * (1 - least) / (1 + least)
    order = np.argsort(at_a)
    at_a, at_b = at_a[order], at_b[order]
    at_b = at_b[np.abs(at_a - at_b) <= band]
    common = len(at_b)
    if np.any(at_b[1:] < at_b[:-1]):
        ends: list[int] = []
        for x in at_b.tolist():
            k = bisect_left(ends, x)
            ends[k : k + 1] = [x]
        common = len(ends)
    found = common / (both - common)
    return found if found >= least else 0.0


def _digests(docs: DataFrame, sketches: int, size: int, words: int, keep_words: bool) -> DataFrame:
    """``digest, doc_id`` and either the word hashes or the sketches of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first in range(0, len(texts), 1000):
                codes = list(word_codes(texts[first : first + 1000]))
                digests = pa.array([blake2b(c.tobytes(), digest_size=16).digest() for c in codes], pa.binary())
                if keep_words:
                    more = pa.array([c.tobytes() for c in codes], pa.binary())
                else:
                    more = pa.array([order_minhash(shingles(c, words), sketches, size).view(np.int64) for c in codes], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([digests, batch.column(0).slice(first, 1000), more], names=["digest", "doc_id", "data"])

    kind = "binary" if keep_words else "array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"digest binary, doc_id long, data {kind}")


def _linked(pairs: DataFrame, words: int, least: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                similarity(*(shingles(np.frombuffer(x, np.uint32), words) for x in pair), least) > 0
                for pair in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            ]
            yield batch.select([0, 1, 4]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "words_a", "words_b", "met").mapInArrow(run, "a binary, b binary, met long")


def _fewer_links(links: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the same texts as ``links`` from each text ``a`` to its pivots ``b``."""
    # A text has at most one pivot for each of its sketches and each part of a bucket.
    pivots = F.reverse(F.array_sort(F.collect_set(F.struct("met", F.col("b").alias("digest")))))["digest"]
    linked = links.groupBy("a").agg(pivots.alias("pivots"))
    first = F.col("pivots")[0]
    others = F.transform(F.slice("pivots", 2, F.size("pivots")), lambda p: F.struct(F.least(first, p).alias("a"), F.greatest(first, p).alias("b")))
    kept = F.concat(F.array(F.struct("a", first.alias("b"))), others)
    return linked.select(F.explode(kept).alias("link")).select("link.*").distinct()


def _unlinked_pairs(texts: DataFrame, words: int, least: float) -> DataFrame:
    """Pairs ``a, b`` of ``texts`` with different labels that can reach the similarity ``least``.

    ``texts`` has ``digest, label, words``.
    """

    def every(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(np.frombuffer(x, np.uint32), words) for x in batch.column(0).to_pylist()]
            if found:
                keys, counts = np.unique(np.concatenate(found) % np.uint64(COUNTERS), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(counts)], names=["counter", "n"])

    counts = texts.select("words").mapInArrow(every, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    met = np.zeros(COUNTERS, np.float32)
    met[counts["counter"].to_numpy(np.int64)] = counts["n"]
    shared = texts.sparkSession.sparkContext.broadcast(met)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            rows, sizes, places, out = [], [], [], []
            for row, x in enumerate(batch.column(2).to_pylist()):
                own = shingles(np.frombuffer(x, np.uint32), words)
                number = numbers[(own % np.uint64(COUNTERS)).astype(np.int64)]
                own = own.view(np.int64)
                first = len(own) - ceil(least * len(own) - 1e-6) + 1
                out.append(own[np.lexsort((own, number))[:first]])
                places.append(np.arange(len(out[-1])))
                rows.append(np.full(len(out[-1]), row))
                sizes.append(np.full(len(out[-1]), len(own)))
            if out:
                digests, labels = (batch.column(c).take(pa.array(np.concatenate(rows))) for c in (0, 1))
                numbers_of = [pa.array(np.concatenate(x)) for x in (out, places, sizes)]
                yield pa.RecordBatch.from_arrays([digests, labels, *numbers_of], names=["digest", "label", "shingle", "place", "size"])

    rare = materialize(texts.select("digest", "label", "words").mapInArrow(rarest, "digest binary, label binary, shingle long, place long, size long"))
    # The largest class of a shingle is only compared with the others, never with itself.
    classes = rare.groupBy("shingle", "label").agg(F.count("*").alias("n")).groupBy("shingle")
    largest = classes.agg(F.max(F.struct("n", "label"))["label"].alias("largest"), F.count("*").alias("classes")).where("classes > 1")
    met = materialize(rare.join(largest.drop("classes"), "shingle"))
    x, y = met.where("label != largest").alias("x"), met.alias("y")
    left = F.least(F.expr("x.size - x.place"), F.expr("y.size - y.place"))
    enough = left >= F.expr("x.size + y.size") * (least / (1 + least)) - 1e-6
    once = F.expr("x.label != y.label AND (y.label = y.largest OR x.digest < y.digest)")
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & once & enough)
    return pairs.select(F.least("x.digest", "y.digest").alias("a"), F.greatest("x.digest", "y.digest").alias("b")).distinct()


def near_duplicate_classes(
    docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, sketches: int = SKETCHES, size: int = TUPLE
) -> DataFrame:
    """``doc_id, class_id`` for each document; the class id is the least ``doc_id`` of its class."""
    sketched = materialize(_digests(docs, sketches, size, words, keep_words=False))
    texts = sketched.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("data").alias("data"))
    members = texts.select("digest", "doc_id", F.explode("data").alias("key"))
    buckets = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    crowded = materialize(members.join(buckets, "key"))

    met = crowded.groupBy("digest").agg(F.sum("n").alias("met"))
    text = F.struct("digest", "doc_id")
    part = F.pmod(F.xxhash64("digest"), F.lit(PIVOTS))
    central = [F.max(F.when(part == k, F.struct("met", "digest", "doc_id"))) for k in range(PIVOTS)]
    pivots = crowded.join(met, "digest").groupBy("key").agg(F.array_compact(F.array(*central)).alias("pivots"))
    pairs = crowded.join(pivots, "key").select(text.alias("x"), F.explode("pivots").alias("y")).where("x.digest != y.digest")
    # Two pivots can meet both ways round; they are compared once.
    once = pairs.groupBy(F.least("x.digest", "y.digest"), F.greatest("x.digest", "y.digest")).agg(F.min(F.struct("x", "y")).alias("pair"))
    pairs = materialize(once.select("pair.*"))

    needed = pairs.select("x.*").union(pairs.select("y.digest", "y.doc_id")).distinct()
    coded = _digests(docs, sketches, size, words, keep_words=True)
    same = (coded["digest"] == needed["digest"]) & coded["doc_id"].eqNullSafe(needed["doc_id"])
    coded = materialize(coded.join(needed, same, "left_semi").select("digest", F.col("data").alias("words")))

    def links_of(pairs: DataFrame) -> DataFrame:
        both = pairs.join(coded.toDF("a", "words_a"), "a").join(coded.toDF("b", "words_b"), "b")
        return materialize(_linked(both, words, similarity))

    label = F.coalesce("label", "digest")
    links = _fewer_links(links_of(pairs.select(F.col("x.digest").alias("a"), F.col("y.digest").alias("b"), "y.met")))
    labels = connected_components(links)
    # In a bucket of two, one text is a pivot.
    apart = crowded.where("n > 2").join(labels.withColumnRenamed("node", "digest"), "digest", "left").select("key", "digest", label.alias("label"))
    split = apart.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    apart = apart.join(split, "key", "left_semi").select("digest", "label").distinct()
    more = links_of(materialize(_unlinked_pairs(materialize(coded.join(apart, "digest")), words, similarity).withColumn("met", F.lit(0).cast("long"))))
    if not more.isEmpty():
        labels = connected_components(links.union(more.select("a", "b")))

    labelled = texts.select("digest", "doc_id").join(labels.withColumnRenamed("node", "digest"), "digest", "left").select("digest", "doc_id", label.alias("label"))
    classes = labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    of_text = labelled.select("digest", "label").join(classes, "label").select("digest", "class_id")
    return sketched.select("digest", "doc_id").join(of_text, "digest").select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame, **how) -> DataFrame:
    """The documents without near duplicates: of each class the one with the least id, whole rows."""
    classes = near_duplicate_classes(docs, **how).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).distinct()
    return docs.join(classes, docs["doc_id"].eqNullSafe(classes["doc_id"]), "left_semi")
