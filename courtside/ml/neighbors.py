"""Exact nearest neighbours through a tree of boxes over all features.

A sample of the training points sets the cuts of a tree whose leaves hold about
``LEAF`` points each; every leaf then gets the tight box around its points. A query is
first compared with the points of the nearest box. That gives a distance within which
its neighbours lie, and only boxes that reach so near are searched as well. Both steps
are joins on the box, in which each task compares one box with one block of queries.

Neighbours can be counted by group: each group of points then counts once, with its
nearest point, and a query is not compared with its own group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.session import materialize

#: Points of a leaf and queries of a block.
LEAF = 2048
#: Points whose values set the cuts, and the most leaves that a tree has.
SAMPLE, LEAVES = 1 << 16, 1 << 12


def _cut(points: np.ndarray, size: float, cuts: list[tuple[int, float, int, int]]) -> int:
    """Add the tree over ``points`` to ``cuts`` and return its number; leaves have the feature -1."""
    at = len(cuts)
    cuts.append((-1, 0.0, 0, 0))
    spread = np.ptp(points, axis=0) if len(points) else np.zeros(1)
    if len(points) > size and spread.max() > 0:
        feature = int(spread.argmax())
        value = float(np.median(points[:, feature]))
        low = points[:, feature] <= value
        if low.all():
            value = float(points[points[:, feature] < value, feature].max())
            low = points[:, feature] <= value
        cuts[at] = (feature, value, _cut(points[low], size, cuts), _cut(points[~low], size, cuts))
    return at


def _leaves(cuts: list[tuple[int, float, int, int]], points: np.ndarray) -> np.ndarray:
    """The leaf of each point."""
    feature, value, low, high = (np.array(x) for x in zip(*cuts, strict=True))
    node = np.zeros(len(points), np.int64)
    while len(inner := np.flatnonzero(feature[node] >= 0)):
        own = node[inner]
        node[inner] = np.where(points[inner, feature[own]] <= value[own], low[own], high[own])
    return node


def _matrix(batch: pa.RecordBatch | pa.Table, features: list[str]) -> np.ndarray:
    return np.stack([batch.column(f).to_numpy() for f in features], axis=1) if len(batch) else np.zeros((0, len(features)))


def _box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box."""
    out = np.zeros((len(points), len(low)))
    for f in range(points.shape[1]):
        x = points[:, f, None]
        out += np.maximum(np.maximum(low[:, f] - x, x - high[:, f]), 0) ** 2
    return out


def _nearest(queries: np.ndarray, own: np.ndarray, points: np.ndarray, group: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``query, point, squared distance`` of the ``k`` nearest groups; points are in order of group."""
    for first in range(0, len(queries), 512):
        q = queries[first : first + 512]
        distance = sum(((q[:, f, None] - points[:, f]) ** 2 for f in range(points.shape[1])), np.zeros((len(q), len(points))))
        distance[own[first : first + 512, None] == group] = np.inf
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        best = np.minimum.reduceat(distance, starts, axis=1)
        limit = np.partition(best, k - 1, axis=1)[:, k - 1] if best.shape[1] > k else np.full(len(q), np.finfo(float).max)
        row, at = np.nonzero((best <= limit[:, None]) & (best < np.inf))
        order = np.lexsort((at, best[row, at], row))
        row, at = row[order], at[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, at = row[kept], at[kept]
        ends = np.append(starts[1:], len(group))
        point = np.array([a + int(distance[r, a:b].argmin()) for r, a, b in zip(row, starts[at], ends[at], strict=True)], np.int64)
        yield first + row, point, distance[row, point]


def knn(
    train: DataFrame,
    queries: DataFrame,
    features: list[str],
    k: int = 5,
    train_key: str = "id",
    query_key: str = "qid",
    carry: list[str] | None = None,
    group: str | None = None,
    query_group: str | None = None,
) -> DataFrame:
    """The ``k`` nearest training rows of every query, ties to the lower key.

    Returns (query_key, rank, train_key, distance, *carry) where ``carry``
    are training columns brought along (for example the label). With ``group``,
    a number, the ``k`` nearest groups are returned, each by its nearest row, ties
    to the lower group and, within one, the lower key; ``query_group`` names the
    group that a query is not compared with.
    """
    carry = carry or []
    spark = train.sparkSession
    if group is None:
        # Of rows with identical features only the k lowest keys can ever be chosen.
        same = Window.partitionBy(*features).orderBy(train_key)
        train = train.withColumn("_dup", F.row_number().over(same)).where(F.col("_dup") <= k).drop("_dup")
    values = [F.col(f).cast("double").alias(f) for f in features]
    points = materialize(train.select(F.col(train_key).alias("_key"), (F.col(group).cast("long") if group else F.lit(None).cast("long")).alias("_group"), *[F.col(c).alias(f"_c_{c}") for c in carry], *values))
    asked = materialize(queries.select(F.col(query_key).alias("_query"), (F.col(query_group).cast("long") if query_group else F.lit(None).cast("long")).alias("_own"), *values))
    n = points.count()
    share = -(-n // SAMPLE) or 1
    sample = points.where(F.pmod(F.xxhash64("_key"), F.lit(share)) == 0).select(*features).toArrow()
    cuts: list[tuple[int, float, int, int]] = []
    _cut(_matrix(sample, features), max(LEAF / share, len(sample) / LEAVES), cuts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("_leaf", pa.array(_leaves(cuts, _matrix(batch, features))))

    schema = T.StructType([*points.schema.fields, T.StructField("_leaf", T.LongType())])
    placed = materialize(points.mapInArrow(place, schema))
    boxes = placed.groupBy("_leaf").agg(*[g(f).alias(f"{s}_{f}") for f in features for s, g in (("low", F.min), ("high", F.max))]).toArrow()
    leaf = boxes.column("_leaf").to_numpy()
    low, high = (_matrix(boxes, [f"{s}_{f}" for f in features]) for s in ("low", "high"))

    def search(pairs: DataFrame) -> DataFrame:
        """The ``k`` nearest of each query over the boxes it is paired with."""
        sizes = pairs.groupBy("_leaf").agg(F.ceil(F.count(F.lit(1)) / LEAF).alias("_blocks"))
        blocks = pairs.join(sizes, "_leaf").withColumn("_block", F.pmod(F.xxhash64("_query"), "_blocks")).drop("_blocks")
        copies = placed.join(sizes, "_leaf").withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).drop("_blocks")
        found = T.StructType([asked.schema["_query"], *[x for x in placed.schema.fields if x.name not in ("_leaf", *features)], T.StructField("_d", T.DoubleType())])

        def compare(own: pa.Table, held: pa.Table) -> pa.Table:
            rows = []
            if len(own) and len(held):
                held = held.sort_by([("_group", "ascending"), ("_key", "ascending")])
                codes = held.column("_group").to_numpy() if group else np.arange(len(held))
                mine = own.column("_own").to_numpy() if query_group else np.full(len(own), -1)
                rows = list(_nearest(_matrix(own, features), mine, _matrix(held, features), codes, k))
            q, p, d = map(np.concatenate, zip(*rows, strict=True)) if rows else [np.zeros(0, np.int64)] * 3
            columns = [own.column("_query").take(pa.array(q)), *[held.column(x.name).take(pa.array(p)) for x in found.fields[1:-1]], pa.array(d.astype(float))]
            return pa.table(columns, names=found.names)

        return materialize(blocks.groupBy("_leaf", "_block").cogroup(copies.groupBy("_leaf", "_block")).applyInArrow(compare, found))

    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, features)
            near = [_box_distances(x[i : i + 1024], low, high).argmin(1) for i in range(0, len(x), 1024)]
            yield batch.append_column("_leaf", pa.array(leaf[np.concatenate(near)] if near else np.zeros(0, np.int64)))

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, limit, seen = _matrix(batch, features), batch.column("_limit").to_numpy(), batch.column("_home").to_numpy()
            for i in range(0, len(x), 1024):
                near = _box_distances(x[i : i + 1024], low, high) <= limit[i : i + 1024, None] * (1 + 1e-9)
                row, box = np.nonzero(near & (leaf != seen[i : i + 1024, None]))
                yield batch.slice(i, 1024).drop_columns(["_limit", "_home"]).take(pa.array(row)).append_column("_leaf", pa.array(leaf[box]))

    paired = T.StructType([*asked.schema.fields, T.StructField("_leaf", T.LongType())])
    if not len(leaf):
        found = [search(asked.withColumn("_leaf", F.lit(0).cast("long")))]
    else:
        first = materialize(asked.mapInArrow(home, paired))
        found = [search(first)]
        far = found[0].groupBy("_query").agg(F.when(F.count(F.lit(1)) >= k, F.max("_d")).alias("_limit"))
        limited = first.join(far, "_query", "left").withColumn("_limit", F.coalesce("_limit", F.lit(float("inf")))).withColumnRenamed("_leaf", "_home")
        found.append(search(materialize(limited.mapInArrow(further, paired))))
    every = reduce(DataFrame.union, found)
    if group:
        nearest = Window.partitionBy("_query", "_group").orderBy("_d", "_key")
        every = every.withColumn("_first", F.row_number().over(nearest)).where("_first = 1")
    order = Window.partitionBy("_query").orderBy("_d", *(["_group"] if group else []), "_key")
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("_query").alias(query_key), "rank", F.col("_key").alias(train_key), F.sqrt("_d").alias("distance"), *[F.col(f"_c_{c}").alias(c) for c in carry]
    )
