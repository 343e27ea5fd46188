"""Log-probability of documents under prediction by partial matching.

A trie of byte contexts learns running text and predicts each byte from the
``ORDER`` bytes before it, across words. A text is read as its words in lower
case (A-Z), a space after each, and ``END``.

In a context whose learnt bytes count N in total and are of q kinds, a byte
counted n times gets (n - D) / N of the probability, D being ``DISCOUNT``. The
others share the escape q D / N: they are looked up one byte of context shorter,
where the kinds already seen are excluded and the rest scaled up to fill the
escape. Below the empty context all bytes are equally likely. The longest
contexts count how often a byte was learnt, each shorter one in how many
contexts one byte longer it was, as those answer for the repeats.

A document also learns from itself. For each (order, weight) of ``MEMORY`` in turn,
a byte that came d times after the same ``order`` bytes, which came t times, gets
(d + weight p) / (t + weight), p being its probability so far.

A byte with its context fits one 64-bit number, a node. Spark counts the
distinct nodes and prices each of them, order by order, by joins in which a node
meets at most 256 others. Documents add up the prices of their nodes: the
``CACHED`` most used ones are broadcast, the others are joined. Both give the
same price, so scores don't depend on what is broadcast, and no node is dropped.
Words are counted and looked up in the same way, by a 62-bit hash.

Tasks hold the arrays of about ``BLOCK`` bytes of text and the counts of at most
about ``HELD`` keys at a time, and pass rows on in batches of ``BLOCK`` at most.

Defined cases: a null text is an empty text and has only its end; repeated rows
are scored separately; texts of any length are scored whole; an empty table
gives an empty result; if nothing is learnt, the trie holds all bytes equally
likely. What a document learns from itself is forgotten every
``text_arrays.LIMIT`` bytes or so, always at the same places of a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm import text_arrays as T
from courtside.session import materialize

ORDER = 6
DISCOUNT = 0.3
MEMORY = ((3, 50.0), (6, 10.0))
CACHED = 1 << 21
BLOCK = 1 << 17
HELD = 1 << 22
END = b"\n"
# Bit 62 is set as well, so that a key shifted left by one bit still tells words from nodes.
_WORD = np.uint64(3 << 62)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _pieces(text: str | None) -> Iterator[bytes]:
    """The text's bytes in parts of about ``text_arrays.LIMIT``, cut after words, each behind the ``ORDER`` bytes before it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    data = END * ORDER + b" ".join([*words, END])
    at = ORDER
    while len(data) - at > T.LIMIT:
        cut = data.rfind(b" ", at, at + T.LIMIT) + 1 or data.find(b" ", at + T.LIMIT) + 1
        if not cut:
            break
        yield data[at - ORDER : cut]
        at = cut
    yield data[at - ORDER :]


@dataclass
class Keys:
    """The nodes and words of some pieces, the piece of each, and the row of each piece."""

    nodes: np.ndarray
    node_pieces: np.ndarray
    words: np.ndarray
    word_pieces: np.ndarray
    rows: np.ndarray

    @classmethod
    def of_pieces(cls, pieces: list[bytes], rows: list[int]) -> Keys:
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        first = np.cumsum(lengths) - lengths
        piece = np.repeat(np.arange(len(pieces)), lengths)
        own = np.ones(len(raw), bool)
        own[(first[:, None] + np.arange(ORDER)).ravel()] = False
        node = np.zeros(len(raw), np.uint64)
        for back in range(ORDER, -1, -1):
            node <<= np.uint64(8)
            node[back:] |= raw[: len(raw) - back]
        space = raw == 32
        starts = np.flatnonzero(own[1:] & (space[:-1] | ~own[:-1])) + 1
        stops = np.flatnonzero(own & (space | (raw == END[0])))
        stops += ~space[stops]
        return cls(node[own], piece[own], T.span_hashes(raw, starts, stops) | _WORD, piece[starts], np.asarray(rows))

    def memory(self) -> tuple[np.ndarray, np.ndarray]:
        """For each node the numbers a and b that turn its price p into a + b p, by what its piece held before."""
        own, rest = np.zeros(len(self.nodes)), np.ones(len(self.nodes))
        piece = T.mix(self.node_pieces.astype(np.uint64) + np.uint64(1))
        for order, weight in MEMORY:
            node = self.nodes & np.uint64((1 << 8 * (order + 1)) - 1)
            total = _times_before((node >> np.uint64(8)) * _ODD + piece) + weight
            own = (_times_before(node * _ODD + piece) + weight * own) / total
            rest *= weight / total
        return own, rest


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before; the first does."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return new


def _times_before(keys: np.ndarray) -> np.ndarray:
    """How often each key came before."""
    places = np.uint64(len(keys).bit_length())
    ranked = np.sort(keys >> places << places | np.arange(len(keys), dtype=np.uint64))
    order = (ranked & ((np.uint64(1) << places) - np.uint64(1))).view(np.int64)
    new = _changes(keys[order])
    if np.count_nonzero(new) != np.count_nonzero(_changes(ranked >> places)):
        # Different keys share their upper bits, so sort by whole keys.
        order = np.argsort(keys, kind="stable")
        new = _changes(keys[order])
    first = np.flatnonzero(new)
    times = np.empty(len(keys), np.int64)
    times[order] = np.arange(len(keys)) - np.repeat(first, np.diff(first, append=len(keys)))
    return times


def read_keys(texts: Iterable[str | None]) -> Iterator[Keys]:
    """The nodes and words of the texts, about ``BLOCK`` bytes at a time, or one piece if that is longer."""
    held, rows, size = [], [], 0
    for row, text in enumerate(texts):
        for piece in _pieces(text):
            if held and size + len(piece) > min(BLOCK, T.LIMIT):
                yield Keys.of_pieces(held, rows)
                held, rows, size = [], [], 0
            held.append(piece)
            rows.append(row)
            size += len(piece)
    if held:
        yield Keys.of_pieces(held, rows)


def _texts(column: pa.Array) -> Iterator[str | None]:
    """The texts one by one, so that a batch isn't held twice."""
    return (x.as_py() for x in column)


class Counts:
    """Sorted keys, and how often each was used and learnt."""

    def __init__(self):
        self.keys, self.uses, self.learnt = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, marked: np.ndarray) -> None:
        """Count keys that are shifted left by one bit, the last bit being set where a key is learnt. Sorts ``marked`` in place."""
        marked.sort()
        keys = (marked.view(np.int64) >> 1).view(np.uint64)
        first = np.flatnonzero(_changes(keys))
        keys, uses, learnt = keys[first], np.diff(first, append=len(marked)), np.add.reduceat((marked & np.uint64(1)).view(np.int64), first)
        at = np.searchsorted(self.keys, keys)
        held = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        held[inside] = self.keys[at[inside]] == keys[inside]
        self.uses[at[held]] += uses[held]
        self.learnt[at[held]] += learnt[held]
        new = ~held
        place = at[new] + np.arange(np.count_nonzero(new))
        old = np.ones(len(self.keys) + len(place), bool)
        old[place] = False
        for name, more in (("keys", keys), ("uses", uses), ("learnt", learnt)):
            merged = np.empty(len(old), more.dtype)
            merged[place], merged[old] = more[new], getattr(self, name)
            setattr(self, name, merged)

    def batches(self) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(self.keys), BLOCK):
            columns = [x[at : at + BLOCK] for x in (self.keys.view(np.int64), self.uses, self.learnt)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["key", "uses", "learnt"])


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, uses, learnt`` summed over the task, or sooner when more than ``HELD`` keys are held."""
    counts, waiting, size = Counts(), [], 0
    for batch in batches:
        learns = batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint64)
        for found in read_keys(_texts(batch.column(0))):
            taught = learns[found.rows]
            waiting += [found.nodes << np.uint64(1) | taught[found.node_pieces], found.words << np.uint64(1) | taught[found.word_pieces]]
            size += len(found.nodes) + len(found.words)
            if size > HELD // 2:
                counts.add(np.concatenate(waiting))
                waiting, size = [], 0
                if len(counts.keys) > HELD:
                    yield from counts.batches()
                    counts = Counts()
    if waiting:
        counts.add(np.concatenate(waiting))
    yield from counts.batches()


def count_keys(docs: DataFrame, learns: Column) -> DataFrame:
    """``key, uses, learnt``: how often each node and word occurs, and how often where ``learns`` holds. Keys of words are negative."""
    rows = docs.select("text", F.coalesce(learns, F.lit(False)).alias("learns"))
    # Tasks have summed their keys, so the rows are dealt out before Spark sums them.
    counts = rows.mapInArrow(_count_keys, "key long, uses long, learnt long").repartition("key")
    return counts.groupBy("key").agg(F.sum("uses").alias("uses"), F.sum("learnt").alias("learnt"))


def price_nodes(nodes: DataFrame) -> DataFrame:
    """``nodes``, with columns ``node`` and ``n`` (how often it was learnt), with the probability ``price`` of its byte instead of ``n``."""
    levels = [nodes]
    for order in range(ORDER - 1, -1, -1):
        shorter = F.col("node").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
        levels.append(materialize(levels[-1].groupBy(shorter.alias("node")).agg(F.count_if(F.col("n") > 0).alias("n"))))
    priced = levels.pop().withColumn("back", F.lit(1 / 256))
    context = Window.partitionBy(F.shiftright("node", 8))
    seen, back = F.col("n") > 0, F.col("back")
    total, kinds = F.sum("n").over(context), F.count_if(seen).over(context)
    excluded = F.sum(F.when(seen, back).otherwise(0.0)).over(context)
    escaped = DISCOUNT * kinds / total * back / F.greatest(1 - excluded, back)
    price = F.when(seen, (F.col("n") - DISCOUNT) / total).when(total > 0, escaped).otherwise(back)
    for order in range(ORDER + 1):
        priced = priced.withColumn("price", price).drop("n", "back")
        if order < ORDER:
            shorter = F.col("node").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
            below = priced.select(F.col("node").alias("shorter"), F.col("price").alias("back"))
            priced = levels.pop().withColumn("shorter", shorter).join(below, "shorter").drop("shorter")
    return priced


def _most_used(keys: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows: those above the least number of uses, in steps of an eighth of a doubling, that leaves no more."""
    step = F.floor(F.log2("uses") * 8)
    sizes = sorted(keys.groupBy(step.alias("step")).count().collect(), reverse=True)
    fits = np.cumsum([r["count"] for r in sizes]) <= limit
    least = min((r["step"] for r, ok in zip(sizes, fits, strict=True) if ok), default=None)
    return keys.where(step >= least if least is not None else F.lit(False)).orderBy("uses", "key")


class Cache:
    """Finds 64-bit keys by two probes. Of keys that share a slot the later stays, and those that lose both slots aren't found.

    The slots are filled on first use, so a broadcast cache travels without them and each worker fills them once.
    """

    BITS = 22

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(0))

    @cached_property
    def slots(self) -> list[np.ndarray]:
        slots, keys = [], self.keys[:-1]
        left = np.arange(len(keys), dtype=np.int32)
        for probe in range(2):
            table = np.full(1 << self.BITS, -1, np.int32)
            for at in range(0, len(left), BLOCK):
                part = left[at : at + BLOCK]
                table[self._slot(keys[part], probe)] = part
            slots.append(table)
            lost = [part[table[self._slot(keys[part], probe)] != part] for part in np.split(left, range(BLOCK, len(left), BLOCK))]
            left = np.concatenate(lost)
        return slots

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        odd = np.uint64((0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)[probe])
        return ((keys ^ (keys >> np.uint64(29))) * odd >> np.uint64(64 - self.BITS)).view(np.int64)

    def find(self, asked: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        at = self.slots[0][self._slot(asked, 0)]
        at[self.keys[at] != asked] = -1
        miss = np.flatnonzero(at < 0)
        other = self.slots[1][self._slot(asked[miss], 1)]
        other[self.keys[other] != asked[miss]] = -1
        at[miss] = other
        return at


def score_documents(docs: DataFrame, learns: Column, cached: int = CACHED) -> DataFrame:
    """For each document its tokens, how many are known, and two log10 probabilities.

    ``score`` is that of the trie learnt from the rows where ``learns`` holds,
    ``base_score`` that of single words with one added to each count.
    ``train_tokens`` counts all that was learnt. ``cached`` nodes and words are
    broadcast, which changes the time taken and nothing else.
    """
    counts = materialize(count_keys(docs, learns))
    is_word = F.col("key") < 0
    tokens, kinds = (x or 0 for x in counts.where(is_word).agg(F.sum("learnt"), F.count_if(F.col("learnt") > 0)).first())
    nodes = price_nodes(counts.where(~is_word).select(F.col("key").alias("node"), "uses", F.col("learnt").alias("n")))
    # A word's value is above 0 if it is known; a node's is its price.
    words = counts.where(is_word).select("key", "uses", F.log10(F.col("learnt") + 1).alias("value"))
    values = materialize(words.union(nodes.select("node", "uses", "price")))
    often = _most_used(values, cached).select("key", "value").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((Cache(often["key"].to_numpy().view(np.uint64)), often["value"].to_numpy()))
    parts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_reader(shared), "doc_id long, row long, key long, n long, known long, base double, score double, own double, rest double")
    word, node = (F.col("n") == 0) & is_word, (F.col("n") == 0) & ~is_word
    sums = (
        parts.join(values.select("key", "value"), "key", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n").alias("n_tokens"),
            F.sum(F.col("known") + F.when(word & (F.col("value") > 0), 1).otherwise(0)).alias("n_known"),
            F.sum(F.col("base") + F.when(word, F.col("value")).otherwise(0)).alias("base"),
            F.sum(F.col("score") + F.when(node, F.log10(F.col("own") + F.col("rest") * F.col("value"))).otherwise(0)).alias("score"),
        )
    )
    base = F.col("base") - F.col("n_tokens") * F.lit(float(np.log10(tokens + kinds + 1)))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def _reader(shared):
    """Reads documents: one row of sums for each, and one for each use of a key that isn't broadcast, with ``n`` 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, values = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            size = batch.num_rows
            n, known, base, score = np.zeros(size, np.int64), np.zeros(size), np.zeros(size), np.zeros(size)
            for found in read_keys(_texts(batch.column(1))):
                at, word_at = cache.find(found.nodes), cache.find(found.words)
                of, word_of = found.rows[found.node_pieces], found.rows[found.word_pieces]
                hit, word_hit = at >= 0, word_at >= 0
                own, rest = found.memory()
                score += np.bincount(of[hit], np.log10(own[hit] + rest[hit] * values[at[hit]]), size)
                n += np.bincount(word_of, minlength=size)
                known += np.bincount(word_of[word_hit], values[word_at[word_hit]] > 0, size)
                base += np.bincount(word_of[word_hit], values[word_at[word_hit]], size)
                yield _asked(row + of[~hit], found.nodes[~hit], own[~hit], rest[~hit])
                ask = np.flatnonzero(~word_hit)
                yield _asked(row + word_of[ask], found.words[ask], np.zeros(len(ask)), np.zeros(len(ask)))
            # A row of sums asks for a hash of its own number, so that these rows spread over the join.
            numbers = np.arange(row, row + size)
            yield _batch(batch.column(0), numbers, T.mix(numbers.astype(np.uint64)), n, known.astype(np.int64), base, score, np.zeros(size), np.zeros(size))
            row += size

    return run


def _asked(row: np.ndarray, key: np.ndarray, own: np.ndarray, rest: np.ndarray) -> pa.RecordBatch:
    none = np.zeros(len(row), np.int64)
    return _batch(pa.nulls(len(row), pa.int64()), row, key, none, none, none.astype(float), none.astype(float), own, rest)


def _batch(doc_id: pa.Array, row: np.ndarray, key: np.ndarray, *more: np.ndarray) -> pa.RecordBatch:
    names = ["doc_id", "row", "key", "n", "known", "base", "score", "own", "rest"]
    return pa.RecordBatch.from_arrays([doc_id, pa.array(row), pa.array(key.view(np.int64)), *map(pa.array, more)], names=names)
