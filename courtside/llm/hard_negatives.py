"""Hard negatives: rows of another label that score nearly as high as a positive.

Scores are exact integer inner products, found by the Four-Russians method. A
candidate's components are cut into bit planes, and each plane into bytes of eight
dimensions. For every anchor and every group of eight dimensions a table holds the
sums of all 256 subsets of the anchor's components. A candidate's byte looks up what
that plane of that group adds; the sums of the planes are shifted and added.

Anchors are taken in blocks of ``BLOCK``. One scan of all rows scores a block
against the rows of its own labels, which gives the positives, and a second scan
against the other rows, which gives the negatives between the bounds. Anchors stand
in order of their labels, so that few pairs are scored twice. A task keeps only the best rows of each anchor, and Spark merges what
the tasks kept.

Defined cases: rows with a null label, a null vector or any component that is null,
not finite or ``LIMIT`` or more take no part (scores would not fit in 64 bits); a
shorter vector counts as if zeros followed; repeated ids are separate rows, but an
anchor is never matched with a row of its own id; an anchor without positives, or a
positive without negatives, gives no rows; an empty table gives none; other columns
play no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import materialize

POSITIVES = 5
NEGATIVES = 5
#: A negative's score lies between this share of the positive's score, in percent, and all of it.
LEAST_PERCENT = 80
SCALE = 256
LIMIT = 1 << 14
BLOCK = 8192
#: Anchors whose tables are in use at once, and candidates looked up at once: both fit a processor's cache.
TABLES, ROWS = 128, 1024

_WEIGHTS = (1 << np.arange(8)).astype(np.int64)


def whole_numbers(rows: DataFrame, id: str, vector: str, label: Column) -> DataFrame:
    """``id, label, x`` of the rows that take part, with integer components."""
    values = rows.select(F.col(id).cast("long").alias("id"), label.cast("long").alias("label"), F.col(vector).cast("array<double>").alias("v"))
    fits = F.forall("v", lambda v: F.coalesce(F.abs(v) < LIMIT, F.lit(False)))
    kept = values.where(F.col("id").isNotNull() & F.col("label").isNotNull() & fits)
    return kept.select("id", "label", F.transform("v", lambda v: F.floor(v * SCALE).cast("long")).alias("x"))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``[group, byte, anchor]``: the sum of the anchor's components whose bits are set."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    # Half the memory traffic where no subset can leave 16 bits, whichever groups are added.
    return sums.astype(np.int16) if np.abs(anchors).sum(1).max(initial=0) < 1 << 15 else sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """``[plane, group, row]``: the bytes of each bit plane, the sign's plane last."""
    planes = int(max(rows.max(initial=0), -1 - rows.min(initial=0))).bit_length() + 1
    bits = (rows.T[None] >> np.arange(planes)[:, None, None]) & 1
    return (bits.reshape(planes, -1, 8, len(rows)) * _WEIGHTS[:, None]).sum(2)


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """``[row, anchor]``: exact inner products from an anchor block's tables and the rows' planes."""
    total = np.zeros((planes.shape[2], tables.shape[2]), np.int64)
    for p, plane in enumerate(planes):
        part = tables[0][plane[0]]
        for table, codes in zip(tables[1:], plane[1:], strict=True):
            part += table[codes]
        if p == len(planes) - 1:
            total -= part.astype(np.int64) << p
        else:
            total += part.astype(np.int64) << p
    return total


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components, zeros after the shorter ones."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    row = np.repeat(np.arange(len(vectors)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, at] = vectors.flatten().to_numpy()
    return out


class _Best:
    """The best ``size`` rows of each key so far: highest score, then smallest id."""

    def __init__(self, size: int):
        self.size, self.held, self.waiting = size, np.zeros((3, 0), np.int64), []
        self.count = 0

    def add(self, key: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        self.waiting.append(np.stack([key, score, row]))
        self.count += len(key)
        if self.count > max(1 << 18, 2 * self.held.shape[1]):
            self.settle()

    def settle(self) -> np.ndarray:
        every = np.concatenate([self.held, *self.waiting], axis=1)
        every = every[:, np.lexsort((every[2], -every[1], every[0]))]
        place = np.arange(every.shape[1]) - np.searchsorted(every[0], every[0])
        self.held, self.waiting, self.count = every[:, place < self.size], [], 0
        return self.held


def _scan(rows: DataFrame, anchors: np.ndarray, labels: np.ndarray, width: int, size: int, pick: Callable) -> DataFrame:
    """``key, score, id``: the best rows of each key that ``pick`` names, for each task.

    ``pick(first, tables, planes, same, ids)`` scores some rows with the anchors from
    number ``first`` on and returns keys, scores and ids; ``same`` says which share a label.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(size)
        for batch in batches:
            ids, own = (batch.column(c).to_numpy() for c in (0, 1))
            for r in range(0, len(ids), ROWS):
                turn = slice(r, r + ROWS)
                planes = bit_planes(_matrix(batch.column(2)[turn], width))
                for first in range(0, len(anchors), TABLES):
                    same = own[turn, None] == labels[first : first + TABLES]
                    best.add(*pick(first, subset_sums(anchors[first : first + TABLES]), planes, same, ids[turn]))
        found = best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["key", "score", "id"])

    return rows.select("id", "label", "x").mapInArrow(run, "key long, score long, id long")


def _first(found: DataFrame, size: int) -> DataFrame:
    """The first ``size`` rows of each key over all tasks, with their rank."""
    order = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _positives(rows: DataFrame, ids: np.ndarray, anchors: np.ndarray, labels: np.ndarray, width: int) -> np.ndarray:
    """``anchor number, id, score`` of each anchor's positives."""

    def pick(first, tables, planes, same, row_ids):
        # Only anchors and rows that share a label with the other side are scored.
        some, any_row = np.flatnonzero(same.any(0)), np.flatnonzero(same.any(1))
        fits = same[np.ix_(any_row, some)] & (row_ids[any_row, None] != ids[first + some])
        r, a = np.nonzero(fits)
        return first + some[a], scores(tables[:, :, some], planes[:, :, any_row])[r, a], row_ids[any_row[r]]

    found = _first(_scan(rows, anchors, labels, width, POSITIVES, pick), POSITIVES).toPandas()
    return found.sort_values(["key", "rank"])[["key", "id", "score"]].to_numpy(np.int64)


def _negatives(rows: DataFrame, anchors: np.ndarray, labels: np.ndarray, positives: np.ndarray, width: int) -> DataFrame:
    """``key, rank, id, score`` of the negatives of each positive, the key being its row in ``positives``."""
    bounds = np.searchsorted(positives[:, 0], np.arange(len(anchors) + 1))

    def pick(first, tables, planes, same, row_ids):
        score = scores(tables, planes)
        kept = []
        for turn in range(POSITIVES):
            at = bounds[first : first + score.shape[1]] + turn
            has = at < bounds[first + 1 : first + 1 + score.shape[1]]
            limit = np.where(has, positives[np.minimum(at, len(positives) - 1), 2], -1)
            r, a = np.nonzero(has & ~same & (score <= limit) & (100 * score >= LEAST_PERCENT * limit))
            kept.append((at[a], score[r, a], row_ids[r]))
        return tuple(map(np.concatenate, zip(*kept, strict=True)))

    return _first(_scan(rows, anchors, labels, width, NEGATIVES, pick), NEGATIVES)


def mine(rows: DataFrame, anchor: Column, id: str = "id", vector: str = "vector", label: Column | None = None) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchor`` is a condition on the column ``id`` that marks the anchors.
    """
    spark = rows.sparkSession
    data = materialize(whole_numbers(rows, id, vector, F.col("label") if label is None else label))
    width = max(8, -(-(data.agg(F.max(F.size("x"))).first()[0] or 0) // 8) * 8)
    marked = materialize(data.where(anchor).withColumn("number", F.monotonically_increasing_id()))
    blocks = -(-marked.count() // BLOCK)
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for block in range(blocks):
        own = marked.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not len(own):
            continue
        ids, labels, vectors = (own.column(c).combine_chunks() for c in (0, 1, 2))
        order = np.argsort(labels.to_numpy(), kind="stable")
        ids, labels, anchors = ids.to_numpy()[order], labels.to_numpy()[order], _matrix(vectors, width)[order]
        positives = _positives(data, ids, anchors, labels, width)
        if not len(positives):
            continue
        names = {"key": np.arange(len(positives)), "anchor_id": ids[positives[:, 0]], "positive_id": positives[:, 1], "positive_score": positives[:, 2]}
        found = _negatives(data, anchors, labels, positives, width).join(F.broadcast(spark.createDataFrame(pa.table(names))), "key")
        columns = ["anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
        out = out.union(materialize(found.select(*columns)))
    return out
