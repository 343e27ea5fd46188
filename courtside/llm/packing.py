"""Packing documents into training sequences of fixed length.

A document becomes its token ids followed by a separator. One longer than a
sequence is cut from its end into pieces of exactly one sequence, so that only
its first piece is shorter; pieces that fill a sequence need no packing. The
others are placed by the sum-of-squares rule: with N(g) open sequences that
have g tokens left, a piece goes where the sum of N(g)^2 becomes smallest,
which keeps the gaps varied and so fit for whatever comes next.

Spark deals the pieces at random to groups of about ``GROUP`` pieces, and each
group is packed largest first by one task. A group ends with one or two
sequences unfinished, well under one in a thousand at this size.

Documents that stand in training order keep it: each group is then a stretch of
about ``STRETCH`` documents, and a sequence is numbered by the middle one of its
documents. Shorter stretches follow the order more closely and leave more
sequences unfinished.

Defined cases: null and empty texts are a single separator; repeated rows are
packed as separate documents; an empty table gives no sequences.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm import text_arrays as T
from courtside.session import materialize

LENGTH = 2048
GROUP = 10_000
STRETCH = 2_000
SPECIAL = "<|endoftext|>"

_KNOWN = 1 << 20
#: Bits of an ordered sequence's number that tell the pieces of one document apart.
_PIECE_BITS = 21
_PIECES = "row long, doc_id long, piece int, start long, length long, ids_crc32 long"


@cache
def _byte_pair_encoding(vocabulary: str):
    """A byte-level BPE whose ids are in order of merging, from the JSON text of a tokenizer file."""
    import tiktoken

    table = json.loads(vocabulary)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = printable + [256 + i for i in range(256 - len(printable))]
    bytes_of = dict(zip(map(chr, shown), printable + [b for b in range(256) if b not in printable], strict=True))
    special = {x["content"] for x in table["added_tokens"]}
    ranks = {bytes(map(bytes_of.__getitem__, k)): v for k, v in table["model"]["vocab"].items() if k not in special}
    return tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}), {x["content"]: x["id"] for x in table["added_tokens"]}


def token_spans(block: T.Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the pieces into which byte-level BPE splits text before merging.

    A piece is a run of letters, of numbers or of other signs, with a space
    before it if there is one; white space but for the last character before
    such a run; or one of the endings 's 't 're 've 'm 'll 'd.
    """
    codes, kinds = block.codes, _kinds()[block.codes]
    kinds[block.stops[:-1]] = 9
    edge = np.ones(len(codes), bool)
    edge[1:] = kinds[1:] != kinds[:-1]
    space = kinds == T.SPACE
    last = space.copy()
    last[:-1] &= (kinds[1:] != T.SPACE) & (kinds[1:] != 9)
    last[-1:] = False
    edge |= last
    after_blank = np.zeros(len(codes), bool)
    after_blank[1:] = last[:-1] & (codes[:-1] == 32)
    quote = np.flatnonzero((codes == 39) & edge & ~after_blank)
    quote = quote[quote + 1 < len(codes)]
    one = codes[quote + 1]
    two = np.where(quote + 2 < len(codes), codes[np.minimum(quote + 2, len(codes) - 1)], 0)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    edge &= ~after_blank
    for where, size in ((quote[short], 1), (quote[long], 2)):
        edge[where + 1] = False
        cut = where + 1 + size
        cut = cut[cut < len(codes)]
        edge[cut] = True
    edge[block.stops[:-1]] = True
    starts = np.flatnonzero(edge)
    stops = np.append(starts[1:], len(codes))
    real = kinds[starts] != 9
    return starts[real], stops[real]


@cache
def _kinds() -> np.ndarray:
    """Character classes in which marks don't belong to letters."""
    table = T.char_classes().copy()
    for c in np.flatnonzero(table == T.LETTER):
        if unicodedata.category(chr(c))[0] == "M":
            table[c] = T.OTHER
    return table


class Tokens:
    """Token ids of texts; pieces met before are looked up by their hash."""

    def __init__(self, vocabulary: str):
        self.encoding, self.special = _byte_pair_encoding(vocabulary)
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(_KNOWN, np.uint64)
        self.at = np.zeros(_KNOWN, np.int64)
        self.sizes = np.zeros(_KNOWN, np.int32)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.encoding.encode_ordinary(p) for p in pieces]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum()))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        at = self.used + np.cumsum(sizes) - sizes
        self.ids[self.used : self.used + len(flat)] = flat
        self.used += len(flat)
        slot = (hashes % np.uint64(_KNOWN)).astype(np.int64)
        self.keys[slot], self.at[slot], self.sizes[slot] = hashes, at, sizes
        return at, sizes

    def encode(self, block: T.Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and how many belong to each of its parts."""
        if self.used > 1 << 23:
            self.clear()
        starts, stops = token_spans(block)
        hashes = T.span_hashes(block.codes, starts, stops)
        slot = (hashes % np.uint64(_KNOWN)).astype(np.int64)
        at, sizes = self.at[slot], self.sizes[slot].astype(np.int64)
        new = np.flatnonzero(self.keys[slot] != hashes)
        if len(new):
            keys, first, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            text = block.text
            where = new[first]
            known_at, known_sizes = self._learn(keys, [text[a:b] for a, b in zip(starts[where].tolist(), stops[where].tolist(), strict=True)])
            at[new], sizes[new] = known_at[back], known_sizes[back]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(at - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.searchsorted(starts, np.append(block.starts, len(block.codes) + 1))
        return ids, np.diff(np.concatenate([[0], ends])[bounds])


def _ids_of(tokens: Tokens, texts: list[str | None]) -> Iterator[np.ndarray]:
    """The ids of each text in order."""
    plain = [None if t and any(s in t for s in tokens.special) else t for t in texts]
    held, row = [], 0
    for block in T.blocks(plain):
        ids, counts = tokens.encode(block)
        ends = np.cumsum(counts)
        for r, a, b in zip(block.rows.tolist(), (ends - counts).tolist(), ends.tolist(), strict=True):
            if r != row:
                yield _joined(tokens, held, texts[row], plain[row])
                held, row = [], r
            held.append(ids[a:b])
    if held:
        yield _joined(tokens, held, texts[row], plain[row])


def _joined(tokens: Tokens, parts: list[np.ndarray], text: str | None, plain: str | None) -> np.ndarray:
    """One text's ids; where a text spells a special token, the stretches between are encoded alone."""
    if text is None or plain is not None:
        return parts[0] if len(parts) == 1 else np.concatenate(parts)
    name = next(s for s in tokens.special if s in text)
    out = []
    for k, stretch in enumerate(text.split(name)):
        if k:
            out.append(np.asarray([tokens.special[name]], np.uint32))
        out += list(_ids_of(tokens, [stretch]))
    return np.concatenate(out)


def stored_order(docs: DataFrame) -> DataFrame:
    """``doc_id, text, place`` of documents read from Parquet; ``place`` counts the rows in the order in which they were written."""
    stored = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("index"))
    sizes = stored.groupBy("file").agg(F.max("index").alias("last"))
    # Part numbers have five digits or more.
    earlier = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum(F.col("last") + 1).over(earlier), F.lit(0)).alias("first"))
    return stored.join(F.broadcast(starts), "file").select("doc_id", "text", (F.col("first") + F.col("index")).alias("place"))


def document_pieces(docs: DataFrame, vocabulary: str, length: int = LENGTH, separator: int = 0) -> DataFrame:
    """The pieces of each document with the CRC-32 of their ids, unpacked.

    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer file.
    ``row`` tells rows apart that share a ``doc_id``; it is the document's
    ``place`` if ``docs`` has that column.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    ordered = "place" in docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        tokens = Tokens(shared.value)
        end = np.asarray([separator], np.uint32)
        for batch in batches:
            out = []
            rows = batch.column(2).to_pylist() if ordered else range(row, row + batch.num_rows)
            row += batch.num_rows
            for number, doc_id, ids in zip(rows, batch.column(0).to_pylist(), _ids_of(tokens, batch.column(1).to_pylist()), strict=True):
                ids = np.concatenate([ids, end]).astype("<u4")
                first = len(ids) % length or length
                for k, stop in enumerate(range(first, len(ids) + 1, length)):
                    start = max(0, stop - length) if k else 0
                    out.append((number, doc_id, k, start, stop - start, zlib.crc32(ids[start:stop])))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                    names=["row", "doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text", *["place"] * ordered).mapInArrow(cut, _PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece, placed in order of falling length.

    A new sequence is opened only when no open one has room.
    """
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # N(g) falls by one and N(g - size) rises by one; a sequence that becomes full leaves the sum.
        change = 2 * (count[: capacity + 1 - size] - count[size:] + 1)
        change[0] = 1 - 2 * count[size]
        change[count[size:] == 0] = np.iinfo(np.int64).max
        gap = int(np.argmin(change)) + size
        if count[gap]:
            sequence = by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, sequence = capacity, made
            made += 1
        sequences[i], offsets[i] = sequence, capacity - gap
        if gap > size:
            by_gap[gap - size].append(sequence)
            count[gap - size] += 1
    return sequences, offsets


def pack_documents(docs: DataFrame, vocabulary: str, length: int = LENGTH, separator: int = 0, ordered: bool = False) -> DataFrame:
    """Each piece with its ``sequence_id`` and its ``offset`` there.

    With ``ordered``, ``docs`` was read from Parquet and the sequences are
    numbered in the order in which the documents were written.
    """
    pieces = materialize(document_pieces(stored_order(docs) if ordered else docs.select("doc_id", "text"), vocabulary, length, separator))
    full = pieces.where(F.col("length") == length)
    rest = pieces.where(F.col("length") < length)
    groups = max(1, round(rest.count() / (STRETCH if ordered else GROUP)))
    packed = "row long, doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        if ordered:
            group = group.sort_values("row", ignore_index=True)
        bins, offsets = sum_of_squares(group["length"].to_numpy(), length)
        if ordered:
            # A document has at most one piece here, so no two sequences share their middle document.
            middle = group["row"].groupby(bins).agg(lambda rows: rows.iloc[len(rows) // 2])
            numbers = middle.loc[bins].to_numpy() << _PIECE_BITS
        else:
            numbers = (bins * groups + int(group["part"].iloc[0])) * 2 + 1
        return group.drop(columns="part").assign(sequence_id=numbers, offset=offsets)

    if ordered:
        documents = (pieces.agg(F.max("row")).first()[0] or 0) + 1
        part = F.floor(F.col("row") / F.lit(documents) * groups).cast("int")
        number = F.shiftleft("row", _PIECE_BITS) + F.col("piece")
    else:
        part = F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int")
        number = 2 * F.monotonically_increasing_id()
    rest = rest.withColumn("part", part).groupBy("part").applyInPandas(pack, packed)
    alone = full.withColumn("sequence_id", number).withColumn("offset", F.lit(0).cast("long"))
    return alone.unionByName(rest).drop("row")
