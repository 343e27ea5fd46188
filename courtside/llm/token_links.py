"""Links between the tokens of two tokenizers, and how common each link is.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the
text falls into groups, and every token of one side is linked to every token of the
other in its group. A pair of ids is counted by the documents that hold it linked.

The counts come from inverted bitmaps. A task numbers its documents in chunks. For
each id pair a chunk holds a bitmap of its documents, as the 64-bit words that are not
zero, and one bitmap for each binary digit of how often a document holds the pair
beyond the first time. Bitmaps of a chunk's parts are merged by OR. Their set bits,
summed over all chunks, are the pair's document count. The counts then go back along
the bitmaps: each set bit gives its document the pair's count, as often as the digits
say. A common pair has one row for each chunk, not one for each document.

Defined cases: texts that are null or empty, or that either tokenizer doesn't give
back byte for byte, have no tokens and count for no pair; a long text is read whole;
repeated rows are separate documents; an empty table gives no rows; other columns
play no part.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm import packing
from courtside.llm import text_arrays as T
from courtside.session import materialize

#: A chunk ends with the first documents that bring it to so many, or to so many words of bitmaps.
DOCUMENTS, WORDS = 1 << 16, 1 << 21
#: Links that are spelled out at once.
_LINKS = 1 << 21

_SIDE = 1 << 20
_ROWS = """chunk long, doc int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
    pair long, n long, at array<int>, bits array<long>"""


class Tokenizers:
    """Token ids of a space and the text, and the bytes of each id, for both tokenizers."""

    def __init__(self, vocabulary: str, model: bytes):
        import sentencepiece

        self.a = packing.Tokens(vocabulary)
        plain = self.a.encoding
        special = set(self.a.special.values())
        size = max(json.loads(vocabulary)["model"]["vocab"].values()) + 1
        self.bytes_a = [b"" if i in special else plain.decode_single_token_bytes(i) for i in range(size)]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids and the text of each id, for A and for B."""
        ids, rows = [], []
        for block in T.blocks([" " + t for t in texts]):
            found, counts = self.a.encode(block)
            ids.append(found)
            rows.append(np.repeat(block.rows, counts))
        found = self.b.encode(texts, num_threads=1)
        sizes = np.array(list(map(len, found)))
        flat = np.fromiter((i for x in found for i in x), np.int64, int(sizes.sum()))
        return [np.concatenate(ids).astype(np.int64), np.concatenate(rows)], [flat, np.repeat(np.arange(len(texts)), sizes)]


@cache
def _tokenizers(vocabulary: str, model: bytes) -> Tokenizers:
    return Tokenizers(vocabulary, model)


def faithful(texts: list[bytes], ids: np.ndarray, rows: np.ndarray, spelled: list[bytes]) -> np.ndarray:
    """Whether the ids of each text spell it."""
    found = list(map(spelled.__getitem__, ids.tolist()))
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1)).tolist()
    return np.array([b"".join(found[a:b]) == t for a, b, t in zip(bounds, bounds[1:], texts, strict=False)], bool)


@dataclass
class Groups:
    """Tokens of both sides with the group of each; groups are numbered on through all texts."""

    ids: list[np.ndarray]
    group: list[np.ndarray]
    text: np.ndarray
    counts: list[np.ndarray] = field(init=False)

    def __post_init__(self) -> None:
        self.counts = [np.bincount(g, minlength=len(self.text)) for g in self.group]

    def digests(self, texts: int) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``."""
        lines, sizes = _decimal(max(int(x.max(initial=0)) for x in self.ids).bit_length())
        before = [np.cumsum(c) - c for c in self.counts]
        first = [np.arange(len(g)) == b[g] for g, b in zip(self.group, before, strict=True)]
        place = [np.arange(len(self.ids[0])) + before[1][self.group[0]], np.arange(len(self.ids[1])) + (before[0] + self.counts[0])[self.group[1]]]
        total = len(place[0]) + len(place[1])
        number, sign = np.zeros(total, np.int64), np.full(total, ord(","), np.uint8)
        for side, mark in ((0, ";"), (1, "|")):
            number[place[side]] = self.ids[side]
            sign[place[side][first[side]]] = ord(mark)
        rows = lines[number]
        rows[:, 0] = sign
        length = sizes[number]
        written = rows[np.arange(rows.shape[1]) < length[:, None]].tobytes()
        per_group = np.concatenate([[0], np.cumsum(self.counts[0] + self.counts[1])])
        ends = np.concatenate([[0], np.cumsum(length)])[per_group[np.searchsorted(self.text, np.arange(texts + 1))]].tolist()
        return [sha256(written[a + 1 : b]).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:], strict=False)]

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``text, pair, times``: the id pairs linked in each group, with repeats between groups."""
        sides = []
        for ids, group in zip(self.ids, self.group, strict=True):
            key, times = np.unique(group * _SIDE + ids, return_counts=True)
            sides.append((key // _SIDE, key % _SIDE, times))
        (group_a, a, times_a), (group_b, b, times_b) = sides
        held = np.bincount(group_b, minlength=len(self.text))
        start, width = (np.cumsum(held) - held)[group_a], held[group_a]
        ends = np.cumsum(width)
        first = 0
        while first < len(a):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] - width[first] + _LINKS, "right")))
            turn = slice(first, last)
            own = np.repeat(np.arange(first, last), width[turn])
            other = start[own] + np.arange(len(own)) - (ends - width)[own] + (ends - width)[first]
            yield self.text[group_a[own]], a[own] * _SIDE + b[other], times_a[own] * times_b[other]
            first = last


@cache
def _decimal(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of all numbers of so many bits after one free byte, and the bytes used."""
    text = [b"," + str(i).encode() for i in range(1 << bits)]
    width = max(map(len, text))
    return np.frombuffer(b"".join(t.ljust(width) for t in text), np.uint8).reshape(-1, width), np.array(list(map(len, text)))


def align(texts: list[str], tokenizers: Tokenizers) -> Groups:
    """The groups of all texts that have tokens."""
    sides = tokenizers.encode(texts)
    want, fine = [b" " + t.encode() for t in texts], np.array([bool(t) for t in texts], bool)
    for (ids, rows), spelled in zip(sides, (tokenizers.bytes_a, tokenizers.bytes_b), strict=True):
        fine &= faithful(want, ids, rows, spelled)
    kept = [(ids[fine[rows]], rows[fine[rows]]) for ids, rows in sides]
    ends = [np.cumsum(sizes[ids]) for sizes, (ids, _) in zip((tokenizers.sizes_a, tokenizers.sizes_b), kept, strict=True)]
    # Bytes run on through all texts, so that both sides also meet at the end of each text.
    cuts = np.intersect1d(*ends, assume_unique=True)
    group = [np.searchsorted(cuts, e) for e in ends]
    return Groups([ids for ids, _ in kept], group, kept[0][1][np.searchsorted(ends[0], cuts)])


def _merged(pair: np.ndarray, at: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bitmap words with equal pair and place merged by OR, in order of both."""
    order = np.argsort(pair << 16 | at)
    pair, at, bits = pair[order], at[order], bits[order]
    new = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (at[1:] != at[:-1])])
    return pair[new], at[new], np.bitwise_or.reduceat(bits, new)


def bitmaps(doc: np.ndarray, pair: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of the bitmaps of ``doc`` numbers below ``DOCUMENTS``: places 0 to 1023 tell which documents, the next 1024 hold the first digit of ``times - 1``, and so on."""
    order = np.argsort(pair << 16 | doc)
    doc, pair, times = doc[order], pair[order], times[order]
    new = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (doc[1:] != doc[:-1])])
    doc, pair, more = doc[new], pair[new], np.add.reduceat(times, new) - 1
    planes = [(pair, doc >> 6, doc)]
    for digit in range(int(more.max()).bit_length()):
        has = (more >> digit) & 1 == 1
        planes.append((pair[has], (digit + 1 << 10) + (doc[has] >> 6), doc[has]))
    pair, at, doc = map(np.concatenate, zip(*planes, strict=True))
    return _merged(pair, at, np.uint64(1) << (doc & 63).astype(np.uint64))


class _Chunk:
    """The bitmaps of the documents a task has numbered since the last chunk."""

    def __init__(self, number: int):
        self.number, self.docs, self.parts, self.words = number, 0, [], 0

    def add(self, groups: Groups, texts: int) -> None:
        if links := list(groups.links()):
            text, pair, times = map(np.concatenate, zip(*links, strict=True))
            self.parts.append(bitmaps(self.docs + text, pair, times))
            self.words += len(self.parts[-1][0])
        self.docs += texts

    def rows(self) -> Iterator[pa.RecordBatch]:
        if not self.words:
            return
        pair, at, bits = _merged(*map(np.concatenate, zip(*self.parts, strict=True)))
        new = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
        held = np.add.reduceat(np.where(at < 1 << 10, np.bitwise_count(bits), 0).astype(np.int64), new)
        ends = np.append(new, len(pair))
        for first in range(0, len(new), 100_000):
            bound = ends[first : first + 100_001]
            part, offsets = slice(bound[0], bound[-1]), pa.array((bound - bound[0]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x[part])) for x in (at.astype(np.int32), bits.view(np.int64))]
            yield _batch(len(bound) - 1, chunk=np.full(len(bound) - 1, self.number), pair=pair[new[first : first + 100_000]], n=held[first : first + 100_000], at=lists[0], bits=lists[1])


_FIELDS = {"chunk": pa.int64(), "doc": pa.int32(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string(), "pair": pa.int64(), "n": pa.int64(), "at": pa.list_(pa.int32()), "bits": pa.list_(pa.int64())}


def _batch(size: int, **columns) -> pa.RecordBatch:
    """A batch of ``_ROWS`` in which the columns not given are null."""
    return pa.RecordBatch.from_arrays([x if isinstance(x := columns.get(name), pa.Array) else pa.nulls(size, kind) if x is None else pa.array(x, kind) for name, kind in _FIELDS.items()], names=list(_FIELDS))


def _turns(texts: list[str], limit: int = T.LIMIT) -> Iterator[slice]:
    """Stretches of texts with about ``limit`` characters together."""
    first = size = 0
    for i, t in enumerate(texts):
        if i > first and size + len(t) > limit:
            yield slice(first, i)
            first, size = i, 0
        size += len(t)
    if texts:
        yield slice(first, len(texts))


def _index(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """One row for each document and one for each id pair of a chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(vocabulary, model)
        chunk = _Chunk(TaskContext.get().partitionId() << 32)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for turn in _turns(texts):
                own = texts[turn]
                if chunk.docs + len(own) > DOCUMENTS or chunk.words > WORDS:
                    yield from chunk.rows()
                    chunk = _Chunk(chunk.number + 1)
                groups = align(own, tokenizers)
                a, b = groups.counts
                per_text = [np.bincount(groups.text, w, len(own)).astype(np.int64) for w in (a, b, None, a * b)]
                names = dict(zip(("n_a", "n_b", "n_groups", "n_links"), per_text, strict=True))
                yield _batch(len(own), chunk=np.full(len(own), chunk.number), doc=np.arange(chunk.docs, chunk.docs + len(own)), doc_id=batch.column(0)[turn], groups_sha256=groups.digests(len(own)), **names)
                chunk.add(groups, len(own))
        yield from chunk.rows()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _ROWS)


def _returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``chunk, doc, n_best, count_sum`` from ``chunk, at, bits, documents, best``; a chunk's rows are all in one task."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        chunk, documents, best = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (0, 3, 4))
        sizes = np.diff(batch.column(1).offsets.to_numpy())
        at, bits = (batch.column(c).flatten().to_numpy() for c in (1, 2))
        row = np.repeat(np.arange(len(chunk)), sizes)
        plane = at >> 10
        worth = np.where(plane == 0, 1, 1 << np.maximum(plane - 1, 0))
        for first in range(0, len(at), 1 << 16):
            part = slice(first, first + (1 << 16))
            word, bit = np.nonzero(np.unpackbits(np.ascontiguousarray(bits[part]).astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            word += first
            doc = ((at[word] & 1023) << 6) + bit
            of = row[word]
            for c in np.unique(chunk[of]).tolist():
                own = chunk[of] == c
                if c not in sums:
                    sums[c] = np.zeros((2, DOCUMENTS), np.int64)
                times, r = worth[word[own]], of[own]
                np.add.at(sums[c][0], doc[own], times * best[r])
                np.add.at(sums[c][1], doc[own], times * documents[r])
    for c, (best, total) in sums.items():
        doc = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(doc), c)), pa.array(doc.astype(np.int32)), pa.array(best[doc]), pa.array(total[doc])], names=["chunk", "doc", "n_best", "count_sum"])


def link_documents(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Each document's tokens, groups and links, and how common its links are.

    ``vocabulary`` is the JSON text of a byte-level BPE file (A), ``model`` the bytes of
    a piece model with byte fallback (B). ``n_best`` counts the links whose pair is the
    most common one of its A id; ``count_sum`` adds up the document counts of all links.
    """
    index = materialize(_index(docs, vocabulary, model))
    pairs = index.where("pair IS NOT NULL").select("chunk", "pair", "n", "at", "bits")
    counts = materialize(pairs.groupBy("pair").agg(F.sum("n").alias("documents")))
    side = F.shiftright("pair", 20).alias("a")
    most = counts.groupBy(side).agg(F.max("documents").alias("most"))
    rated = counts.withColumn("a", side).join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    sent = pairs.join(rated, "pair").select("chunk", "at", "bits", "documents", "best").repartition("chunk")
    sums = sent.mapInArrow(_returned, "chunk long, doc int, n_best long, count_sum long")
    known = index.where("pair IS NULL").drop("pair", "n", "at", "bits")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return known.join(sums, ["chunk", "doc"], "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *zero, "groups_sha256")
