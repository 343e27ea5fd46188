"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times)
turns each unit vector, and the nearest of the 2d signed axes is its bucket.
``TABLES`` rotations give as many tables. A query looks into the ``PROBES``
buckets whose axes are nearest to it in each table, and candidates found there
are ranked exactly by inner product in double precision.

Buckets are dealt into blocks of at most ``BLOCK`` vectors and ``BLOCK``
queries, so that one crowded bucket becomes many tasks. With 28 of 128 buckets
in four tables, recall is about 0.97 even for vectors without any structure;
clustered vectors need fewer. A query that finds fewer than ``k`` candidates
looks into all buckets of one table, that is, at every vector.

Defined cases: vectors that are null, zero or hold a null or non-finite
component take no part, neither as queries nor as candidates; vectors of
different lengths never meet; ties go to the smaller id; rows that share an id
count once, with their best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import materialize

TABLES = 4
PROBES = 28
BLOCK = 4096


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """The pseudo-rotation of ``table``, in the next power of two of dimensions."""
    n, d = vectors.shape
    size = 1 << max(0, (d - 1).bit_length())
    x = np.zeros((n, size))
    x[:, :d] = vectors
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, size)):
        x *= signs
        half = 1
        while half < size:
            y = x.reshape(n, -1, 2, half)
            x = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2).reshape(n, size)
            half *= 2
        x /= np.sqrt(size)
    return x


def buckets(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector, nearest first."""
    x = rotate(vectors, table)
    both = np.hstack([x, -x])
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _usable(vectors: DataFrame) -> DataFrame:
    """``id, vector`` with the vector as bytes of doubles."""
    v = F.col("vector").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where("id IS NOT NULL").select(F.col("id").cast("long"), v.alias("vector")).where(fine)


def _hashed(vectors: DataFrame, tables: int, probes: int | None) -> DataFrame:
    """A row for each bucket a vector is in or, with ``probes``, looks into; 0 means all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            lengths = np.asarray(column.value_lengths())
            values = column.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(lengths)
            for d in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == d)
                x = values[(ends[rows] - d)[:, None] + np.arange(d)]
                unit = x / np.abs(x).max(1, keepdims=True)
                raw = pa.array([r.tobytes() for r in x], pa.binary())
                for t in range(tables):
                    own = buckets(unit, t, 1 if probes is None else probes or 2 * (1 << max(0, (d - 1).bit_length())))
                    take = pa.array(np.repeat(np.arange(len(rows)), own.shape[1]))
                    cell = ((d * tables + t) << 32) + own.ravel()
                    yield pa.RecordBatch.from_arrays([pa.array(cell), batch.column(0).take(pa.array(rows)).take(take), raw.take(take)], names=["cell", "id", "vector"])

    return vectors.mapInArrow(run, "cell long, id long, vector binary")


def _search(queries: DataFrame, vectors: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    """Up to ``k`` best candidates of each query: ``query_id, vec_id, score``."""
    members = _hashed(vectors, tables, None)
    askers = _hashed(queries, tables, probes)

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    sizes = F.broadcast(materialize(blocks(members, "member_blocks").join(blocks(askers, "query_blocks"), "cell")))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row goes to one block of its own kind and meets all blocks of the other."""
        rows = rows.join(sizes, "cell").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))).select("cell", "member", "query", "id", "vector")

    def rank(ask: pa.Table, have: pa.Table) -> pa.Table:
        out = []
        if ask.num_rows and have.num_rows:
            q, v = (np.frombuffer(b"".join(t["vector"].to_pylist())).reshape(t.num_rows, -1) for t in (ask, have))
            ids, names = have["id"].to_numpy(), ask["id"].to_numpy()
            for first in range(0, len(q), 256):
                near = q[first : first + 256] @ v.T
                near[names[first : first + 256, None] == ids] = -np.inf
                # One more than k: rounding may swap the last places, so exact scores decide among all that come close.
                least = -np.partition(-near, min(k, near.shape[1]) - 1, axis=1)[:, min(k, near.shape[1]) - 1]
                for i, row in enumerate(near):
                    at = np.flatnonzero((row >= least[i] - 1e-9 * max(1.0, abs(least[i]))) & (row > -np.inf))
                    exact = (v[at] * q[first + i]).sum(1)
                    best = np.lexsort((ids[at], -exact))[:k]
                    out.append((np.full(len(best), names[first + i]), ids[at][best], exact[best]))
        columns = map(np.concatenate, zip(*out, strict=True)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    key = ("cell", "member", "query")
    found = (
        dealt(askers, "query", "member").groupBy(*key)
        .cogroup(dealt(members, "member", "query").groupBy(*key))
        .applyInArrow(rank, "query_id long, vec_id long, score double")
    )
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, but for itself.

    Both tables have ``id, vector``. Returns ``query_id, rank, vec_id, score``.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    found = materialize(_search(queries, vectors, k, tables, probes))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = materialize(queries.join(full, "id", "left_anti"))
    if short.isEmpty():
        return found
    rest = _search(short, vectors, k, 1, 0)
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest)
