"""Languages of mixed-language text.

Each word gets a score for each language from the three-letter sequences in it.
The script of its first letter narrows the languages first: one that hardly
ever uses that script is out, unless that leaves none. Viterbi's algorithm then
labels the words so that the scores less ``SWITCH`` for each change of language
are greatest, which yields spans of one language each.

Most texts are in one language throughout. That is certain if no other
language gains more than half a switch on the best one over any stretch of
words, which running sums show for all texts at once; only the others are
searched word by word.

Defined cases: a text without letters, or null, is ``und`` with score 0 and has
no spans; repeated rows are labelled alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm import text_arrays as T
from courtside.llm.labelled_text import sample_by_label

PER_LANGUAGE = 1000
MAX_CHARS = 10_000
TABLE = 1 << 17
SWITCH = 12.0
BARRED = 20.0
UNKNOWN = "und"

#: First code points of the blocks of a script, in order; 0 is Latin.
SCRIPTS = [
    (0x0000, 0), (0x0370, 1), (0x0400, 2), (0x0530, 3), (0x0590, 4), (0x0600, 5), (0x0900, 6), (0x0980, 7),
    (0x0A00, 8), (0x0A80, 9), (0x0B00, 10), (0x0B80, 11), (0x0C00, 12), (0x0C80, 13), (0x0D00, 14), (0x0D80, 15),
    (0x0E00, 16), (0x0E80, 17), (0x0F00, 18), (0x1000, 19), (0x10A0, 20), (0x1100, 21), (0x1200, 22), (0x1780, 23),
    (0x1E00, 0), (0x1F00, 1), (0x2C00, 0), (0x3040, 24), (0x3400, 25), (0xA000, 0), (0xAC00, 21), (0xF900, 25), (0xFB00, 0), (0x20000, 25),
]


def _letters(block: T.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops of words, and for each code point the hash of it and its neighbours."""
    starts, stops = T.letter_runs(block)
    codes = np.where(T.char_classes()[block.codes] == T.LETTER, T.lower_codes()[block.codes], np.uint32(32))
    around = np.pad(codes, 1, constant_values=32)
    code = (around[:-2] * np.uint32(0x9E3779B1) ^ around[1:-1]) * np.uint32(0x85EBCA6B) ^ around[2:]
    code = code * np.uint32(0xC2B2AE35)
    return starts, stops, code >> np.uint32(32 - TABLE.bit_length() + 1)


def _scripts(codes: np.ndarray) -> np.ndarray:
    first, script = map(np.asarray, zip(*SCRIPTS, strict=True))
    return script[np.searchsorted(first, codes, "right") - 1]


@dataclass
class LanguageModel:
    languages: list[str]
    sequences: np.ndarray
    barred: np.ndarray

    @classmethod
    def of_sample(cls, sample: pd.DataFrame) -> LanguageModel:
        names = sorted(sample["label"].unique())
        if not names:
            return cls([], np.zeros((TABLE, 0), np.float32), np.zeros((1, 0), np.float32))
        counts = np.zeros((TABLE, len(names)))
        script = np.zeros((max(s for _, s in SCRIPTS) + 1, len(names)))
        for i, name in enumerate(names):
            for block in T.blocks(sample["text"][sample["label"] == name].tolist()):
                starts, stops, code = _letters(block)
                inside = T.char_classes()[block.codes] == T.LETTER
                counts[:, i] += np.bincount(code[inside], minlength=TABLE)
                script[:, i] += np.bincount(_scripts(block.codes[starts]), stops - starts, len(script))
        chance = np.log((counts + 0.5) / (counts.sum(0) + 0.5 * TABLE))
        chance -= chance.mean(1, keepdims=True)
        chance[counts.sum(1) == 0] = 0
        out = script < 0.01 * np.maximum(script.sum(0), 1)
        out[out.all(1)] = False
        return cls(names, chance.astype(np.float32), np.where(out, -BARRED, 0).astype(np.float32))

    def spans(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, list[list[dict]]]:
        """The language of each text, its share of the letters, and the spans of all languages."""
        letters = np.zeros((len(texts), max(len(self.languages), 1)))
        spans: list[list[dict]] = [[] for _ in texts]
        for block in T.blocks(texts) if self.languages else ():
            starts, stops, code = _letters(block)
            if not len(starts):
                continue
            sums = np.zeros((len(code) + 1, len(self.languages)))
            np.cumsum(self.sequences[code], axis=0, dtype=float, out=sums[1:])
            score = sums[stops] - sums[starts] + self.barred[_scripts(block.codes[starts])]
            part = np.searchsorted(block.starts, starts, "right") - 1
            label = _best_labels(score, part)
            np.add.at(letters, (block.rows[part], label), stops - starts)
            first = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(label, prepend=-1) != 0))
            last = np.append(first[1:], len(starts)) - 1
            shift = (block.offsets - block.starts)[part[first]]
            for row, name, a, b in zip(
                block.rows[part[first]].tolist(), label[first].tolist(), (starts[first] + shift).tolist(), (stops[last] + shift).tolist(), strict=True
            ):
                spans[row].append({"start": a, "stop": b, "lang": self.languages[name]})
        total, best = letters.sum(1), letters.argmax(1)
        share = np.where(total > 0, letters[np.arange(len(texts)), best] / np.maximum(total, 1), 0.0)
        return [self.languages[b] if t else UNKNOWN for b, t in zip(best, total, strict=True)], share, spans


def _best_labels(score: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The labels with the greatest score less switches, for the words of each part."""
    first = np.flatnonzero(np.diff(part, prepend=-1))
    sizes = np.diff(np.append(first, len(part)))
    best = np.add.reduceat(score, first).argmax(1)
    own = np.repeat(best, sizes)
    ahead = np.cumsum(score - score[np.arange(len(score)), own][:, None], axis=0)
    # Each part starts so far below the one before that its running minimum is its own.
    ahead -= np.repeat(np.arange(len(first)), sizes)[:, None] * (2 * np.abs(ahead).max() + 1)
    start = np.concatenate([np.zeros((1, score.shape[1])), ahead[:-1]])
    start[first] = ahead[first] - (score[first] - score[first, best][:, None])
    gain = (ahead - np.minimum.accumulate(start)).max(1)
    for i in np.flatnonzero(np.maximum.reduceat(gain, first) > SWITCH / 2):
        own[first[i] : first[i] + sizes[i]] = viterbi(score[first[i] : first[i] + sizes[i]], SWITCH)
    return own


def viterbi(score: np.ndarray, switch: float) -> np.ndarray:
    """The path through the columns with the greatest sum, less ``switch`` for each change."""
    total = score[0].tolist()
    came: list[tuple[int, list[bool]]] = []
    for row in score[1:].tolist():
        top = max(range(len(total)), key=total.__getitem__)
        limit = total[top] - switch
        moved = [t < limit for t in total]
        came.append((top, moved))
        total = [(limit if m else t) + s for t, m, s in zip(total, moved, row, strict=True)]
    at = max(range(len(total)), key=total.__getitem__)
    path = [at]
    for top, moved in reversed(came):
        at = top if moved[at] else at
        path.append(at)
    return np.asarray(path[::-1])


def train(docs: DataFrame, labels: DataFrame, per_language: int = PER_LANGUAGE, max_chars: int = MAX_CHARS) -> LanguageModel:
    """Learn from at most ``per_language`` documents of each language; ``labels`` has ``doc_id, lang``."""
    return LanguageModel.of_sample(sample_by_label(docs, labels.select("doc_id", F.col("lang").alias("label")), per_language, max_chars))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for each document; the score is the share of letters in that language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name, score, spans = shared.value.spans(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(name, pa.string()), pa.array(score), pa.array(spans, span)], names=["doc_id", "lang_pred", "score", "spans"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, spans array<struct<start: long, stop: long, lang: string>>"
    )
