"""Texts as numpy arrays of code points, for operators that work on words
inside Arrow tasks.

A block holds the code points of many texts one after another, so that
splitting into words and hashing them are a few array operations for
hundreds of documents at once. Blocks stay near ``LIMIT`` characters; a longer
text is cut between words into several parts of the same row.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

LIMIT = 1 << 20
OTHER, LETTER, NUMBER, SPACE = range(4)

_GAP = re.compile(r"(?<=\S) ")
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


@dataclass
class Block:
    """``codes`` with one filler between parts; part i is ``codes[starts[i]:stops[i]]`` of row ``rows[i]``, ``offsets[i]`` characters into its text."""

    text: str
    codes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


def _parts(text: str, limit: int) -> Iterator[str]:
    """``text`` cut before single spaces that end a word; a word is never cut."""
    start = 0
    while len(text) - start > limit:
        at = text.rfind(" ", start + 1, start + limit)
        while at > start and text[at - 1].isspace():
            at = text.rfind(" ", start + 1, at)
        if at <= start:
            found = _GAP.search(text, start + limit)
            if not found:
                break
            at = found.start()
        yield text[start:at]
        start = at
    yield text[start:]


def blocks(texts: list[str | None], limit: int = LIMIT) -> Iterator[Block]:
    """The texts in order, as blocks; a null text counts as empty."""
    held, rows, offsets, size = [], [], [], 0
    for row, text in enumerate(texts):
        offset = 0
        for part in _parts(text or "", limit):
            if held and size + len(part) > limit:
                yield _block(held, rows, offsets)
                held, rows, offsets, size = [], [], [], 0
            held.append(part)
            rows.append(row)
            offsets.append(offset)
            offset += len(part)
            size += len(part) + 1
    if held:
        yield _block(held, rows, offsets)


def _block(parts: list[str], rows: list[int], offsets: list[int]) -> Block:
    text = "\0".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    stops = np.cumsum(lengths + 1) - 1
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return Block(text, codes, stops - lengths, stops, np.asarray(rows), np.asarray(offsets))


@cache
def char_classes() -> np.ndarray:
    """Letter (with its marks), number, white space or other, by code point."""
    kinds = {"L": LETTER, "M": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return table


@cache
def lower_codes() -> np.ndarray:
    """The lower-case form of each code point that has a single one."""
    return np.fromiter((ord(x) if len(x := chr(c).lower()) == 1 else c for c in range(0x110000)), np.uint32, 0x110000)


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    return codes + np.uint32(32) * ((codes >= 65) & (codes <= 90))


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the runs of true values."""
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the words ``[^\\x20\\x09-\\x0D]+``."""
    inside = (block.codes != 32) & ((block.codes < 9) | (block.codes > 13))
    inside[block.stops[:-1]] = False
    return runs(inside)


def letter_runs(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return runs(char_classes()[block.codes] == LETTER)


def rows_of(block: Block, starts: np.ndarray) -> np.ndarray:
    """The row that holds each start."""
    return block.rows[np.searchsorted(block.starts, starts, "right") - 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < size:
        size = max(size, LIMIT + (LIMIT >> 2))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, _U(base))
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def span_hashes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the code points of each span, equal for equal spans anywhere."""
    up, down = _power_tables(len(codes) + 1)
    values = (codes.astype(np.uint64) + _U(1)) * _U(0xD6E8FEB86659FD93)
    values ^= values >> _U(32)
    values *= up[: len(codes)]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))


class HashTable:
    """Sorted 64-bit keys and, for ``find``, the place of each key asked for."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.bits = np.zeros(1 << 22, bool)
        self.bits[(self.keys & _U((1 << 22) - 1)).astype(np.int64)] = True

    def find(self, asked: np.ndarray) -> np.ndarray:
        """The index of each asked key among the given keys, or -1."""
        found = np.full(len(asked), -1, np.int64)
        if len(self.keys):
            maybe = np.flatnonzero(self.bits[(asked & _U((1 << 22) - 1)).astype(np.int64)])
            at = np.minimum(np.searchsorted(self.keys, asked[maybe]), len(self.keys) - 1)
            hit = self.keys[at] == asked[maybe]
            found[maybe[hit]] = self.order[at[hit]]
        return found
