"""Secrets in texts: known forms by pattern, others by a character network.

Three forms are reported wherever they occur: a value assigned to a name such as
``password`` or ``token``, an access key id, and a long run of hexadecimal digits.
Every other unbroken run of key characters that holds a digit is a candidate. A
convolutional network reads its characters with what stands before and after it, and
adds the candidates that look like secrets as spans of the kind ``other``. Runs longer
than the network's window are read window by window; the likeliest one counts.

The network is trained on labelled findings: the known forms found in the texts and
random keys of other alphabets put in the place of candidates are secrets; words with
dates, versions and numbers are not, nor are the candidates themselves, but for those
that a first network, trained without any, takes for secrets. All distinct findings are
used, each with its surroundings also filled with a random key and a plain word. They are
dealt into shards; in every round each shard trains the network on its own findings, and
the weights are averaged. A quarter of the findings is held out. On these the scores are
calibrated, and for values that follow ``=`` or ``:`` and for bare ones alike the highest
threshold is chosen that still finds the share ``RECALL`` of the secrets.

The texts are read once. What they hold is stored, and both training and scoring work
on that.

Defined cases: null and empty texts hold no secrets; long texts are read whole;
repeated rows are separate documents; an empty table gives no rows, and the network is
then trained on random keys alone; other columns play no part.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize

#: Random keys to train with at least, however few findings there are.
LEAST_KEYS = 2000
#: Findings in a shard, and the most shards, which bounds what reaches the driver in a round.
SHARD, MOST_SHARDS = 4000, 256
#: Held-out scores are counted in steps of this size.
STEP = 1 / 512
RECALL = 0.98
KINDS = ["assign", "access", "hex", "other"]
BEFORE, INSIDE, AFTER = 16, 40, 8

_ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_NAMES = ("password", "passwd", "secret", "token", "api")
_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
_DIGIT = re.compile(r"[0-9]")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_SPAN = "struct<kind: string, start: int, stop: int, before: string, value: string, after: string>"
_ALPHABETS = ["0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"]


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, stop`` of the known forms, by start and then in the order of ``KINDS``."""
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found = [("assign", *m.span()) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 8]
    for run in _RUN.finditer(text):
        if run.end() - run.start() >= 16:
            for kind, form in (("access", _ACCESS), ("hex", _HEX)):
                found += [(kind, *m.span()) for m in form.finditer(text, *run.span())]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def candidates(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Runs of key characters with a digit that no known form touches."""
    at = 0
    ends = sorted((a, b) for _, a, b in known)
    for run in _RUN.finditer(text):
        start, stop = run.span()
        while at < len(ends) and ends[at][1] <= start:
            at += 1
        if (at == len(ends) or ends[at][0] >= stop) and _DIGIT.search(text, start, stop):
            value = run[0].strip(".")
            start += run[0].index(value)
            if len(value) >= 8:
                yield start, start + len(value)


def collect_findings(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``spans``, known forms and candidates (without a kind), with their surroundings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), *((n, pa.string()) for n in ("before", "value", "after"))]))
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                known = known_forms(text) if text else []
                spans = [*known, *((None, *c) for c in candidates(text or "", known))]
                out.append([(k, a, b, text[max(0, a - BEFORE) : a], text[a:b], text[b : b + AFTER]) for k, a, b in spans])
            names = kind.value_type.names
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([[dict(zip(names, s, strict=True)) for s in own] for own in out], kind)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, spans array<{_SPAN}>")


def windows(before: list[str], value: list[str], after: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of every window, and the finding it belongs to; characters beyond ASCII are alike."""
    parts, owner = [], []
    for i, (b, v, a) in enumerate(zip(before, value, after, strict=True)):
        for at in range(0, max(1, len(v)), INSIDE):
            # A short rest is read with what precedes it.
            at = max(0, min(at, len(v) - INSIDE))
            inside = v[at : at + INSIDE]
            parts.append((v[:at] or b)[-BEFORE:].rjust(BEFORE, "\0") + inside.ljust(INSIDE, "\0") + (v[at + INSIDE :] or a)[:AFTER].ljust(AFTER, "\0"))
            owner.append(i)
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, BEFORE + INSIDE + AFTER)
    return np.minimum(codes, 127).astype(np.int64), np.array(owner, np.int64)


class Network:
    """Character vectors, one convolution, its maximum and mean inside and outside the value, and a logistic output."""

    def __init__(self, rng: np.random.Generator, vector: int = 8, filters: int = 24, width: int = 5):
        self.width, self.filters = width, filters
        self.weights = [rng.normal(0, s, shape) for s, shape in ((0.5, (128, vector)), (0.2, (width * vector, filters)), (0.1, (filters,)), (0.1, (4 * filters,)), (0.0, (1,)))]
        place = np.arange(BEFORE + INSIDE + AFTER - width + 1) + width // 2
        self.zones = [(place >= BEFORE) & (place < BEFORE + INSIDE), (place < BEFORE) | (place >= BEFORE + INSIDE)]

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        table, kernel, bias, out, shift = self.weights
        letters = table[codes]
        spans = np.lib.stride_tricks.sliding_window_view(letters, self.width, axis=1).transpose(0, 1, 3, 2)
        spans = spans.reshape(len(codes), spans.shape[1], -1)
        active = np.maximum(spans @ kernel + bias, 0)
        pooled = np.concatenate([f(active[:, zone], axis=1) for zone in self.zones for f in (np.max, np.mean)], axis=1)
        return pooled @ out + shift[0], (codes, spans, active, pooled)

    def gradients(self, state: tuple, slope: np.ndarray) -> list[np.ndarray]:
        """Of each weight, for the slope of the loss by each output."""
        codes, spans, active, pooled = state
        table, kernel, _, out, _ = self.weights
        back = (slope[:, None] * out).reshape(len(codes), 4, self.filters)
        into = np.zeros_like(active)
        for z, zone in enumerate(self.zones):
            place = np.flatnonzero(zone)
            top = place[active[:, zone].argmax(1)]
            into[np.arange(len(codes))[:, None], top, np.arange(self.filters)] += back[:, 2 * z]
            into[:, zone] += back[:, 2 * z + 1, None] / len(place)
        into *= active > 0
        kernel_slope = np.tensordot(spans, into, ([0, 1], [0, 1]))
        by_letter = (into @ kernel.T).reshape(*into.shape[:2], self.width, -1)
        table_slope = np.zeros_like(table)
        for k in range(self.width):
            np.add.at(table_slope, codes[:, k : k + into.shape[1]], by_letter[:, :, k])
        return [table_slope, kernel_slope, into.sum((0, 1)), slope @ pooled, slope.sum(keepdims=True)]

    def fit(self, codes: np.ndarray, secret: np.ndarray, rng: np.random.Generator, moments: tuple, batch: int = 128) -> tuple:
        """One round of Adam on the logistic loss, both classes weighing the same; takes and returns Adam's moments and steps."""
        weight = np.where(secret, 0.5 / max(secret.mean(), 1e-9), 0.5 / max(1 - secret.mean(), 1e-9))
        mean, square, step = moments
        for own in np.array_split(rng.permutation(len(codes)), -(-len(codes) // batch)):
            score, state = self.forward(codes[own])
            slope = weight[own] * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - secret[own]) / len(own)
            step += 1
            for w, g, m, s in zip(self.weights, self.gradients(state, slope), mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return mean, square, step


def _keyed(before: list[str]) -> np.ndarray:
    """Whether a value follows ``=`` or ``:``, with or without blanks and quotes between."""
    return np.array([b.rstrip(" \"'").endswith(("=", ":")) for b in before], bool)


@dataclass
class Model:
    network: Network
    scale: tuple[float, float]
    #: The least probability of a secret among bare values and among keyed ones.
    thresholds: np.ndarray

    def probabilities(self, before: list[str], value: list[str], after: list[str]) -> np.ndarray:
        out = np.full(len(value), -np.inf)
        for first in range(0, len(value), 2000):
            turn = slice(first, first + 2000)
            codes, owner = windows(before[turn], value[turn], after[turn])
            for part in range(0, len(codes), 2000):
                score, _ = self.network.forward(codes[part : part + 2000])
                np.maximum.at(out, first + owner[part : part + 2000], score)
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * out + self.scale[1], -30, 30)))

    def secret(self, before: list[str], value: list[str], after: list[str]) -> np.ndarray:
        return self.probabilities(before, value, after) >= self.thresholds[_keyed(before).astype(int)]


def _made_up(rng: np.random.Generator, around: list[tuple], count: int) -> Iterator[tuple[str, str, str, bool]]:
    """``count`` random keys, and as many words with numbers, in the surroundings of each finding in turn."""
    words = ["report", "version", "page", "final", "build", "room", "figure", "model", "draft", "part"]
    for i in range(count):
        before, _, after = around[i % len(around)][:3]
        if rng.random() < 0.3:
            before = (before + str(rng.choice(["key", "pass", "auth", "pwd", "id"])) + str(rng.choice(["=", ": ", ' = "'])))[-BEFORE:]
        letters = list(_ALPHABETS[rng.integers(len(_ALPHABETS))])
        yield before, "".join(rng.choice(letters, rng.integers(12, 64))), after, True
        number, year = rng.integers(1, 10**9), rng.integers(1900, 2100)
        word, other = rng.choice(words, 2)
        yield before, str(rng.choice([f"{word}-{number % 100}-{other}", f"{year}-{number % 12 + 1:02}-{number % 28 + 1:02}", f"{word}_{year}.txt", f"{number}.{year}", f"{number:012}", f"{number * 7919:016}", f"{year}/{word}/{other}", ".".join(map(str, rng.integers(0, 256, 4)))])), after, False


def _labelled(kind: str | None, before: str, value: str, after: str) -> tuple[str, str, str, bool]:
    """``before, value, after, secret`` of a finding."""
    if kind == "assign":
        # What is assigned, with the name before it: the value alone must be told from other runs.
        name, value = re.fullmatch(r"""(.*?[:=]\x20*["']?)(.*)""", value, re.DOTALL).groups()
        before = (before + name)[-BEFORE:]
    return before, value, after, kind is not None


_EXAMPLES = "array<struct<before: string, value: string, after: string, secret: boolean>>"


def _over_shards(shards: DataFrame, work: Callable[[int, list, list], tuple[list, list]]) -> DataFrame:
    """Every shard with new ``examples`` and ``candidates`` made by ``work`` from its number and the old ones, stored."""
    kind = pa.list_(pa.struct([*((n, pa.string()) for n in ("before", "value", "after")), ("secret", pa.bool_())]))
    names = kind.value_type.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                made = work(row["shard"], *([tuple(x.values()) for x in row[c] or ()] for c in ("examples", "candidates")))
                columns = [pa.array([[dict(zip(names, x, strict=True)) for x in own]], kind) for own in made]
                yield pa.RecordBatch.from_arrays([pa.array([row["shard"]], pa.int64()), *columns], names=["shard", "examples", "candidates"])

    return materialize(shards.mapInArrow(run, f"shard long, examples {_EXAMPLES}, candidates {_EXAMPLES}"))


def _from_shards(shards: DataFrame, work: Callable[[int, list], object]) -> list:
    """What ``work`` makes of each shard's number and examples, in the order of shards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                made = pickle.dumps(work(row["shard"], [tuple(x.values()) for x in row["examples"]]))
                yield pa.RecordBatch.from_pydict({"shard": [row["shard"]], "made": [made]})

    made = shards.select("shard", "examples").mapInArrow(run, "shard long, made binary").collect()
    return [pickle.loads(r.made) for r in sorted(made, key=lambda r: r.shard)]


def _held_out(shard: int, examples: list) -> np.ndarray:
    return np.random.default_rng([5, shard]).random(len(examples)) < 0.25


def fit(shards: DataFrame, rounds: int = 12) -> Model:
    """Train on the examples of all shards; a quarter is held out for calibration and thresholds."""
    network = Network(np.random.default_rng(5))
    moments = ([np.zeros_like(w) for w in network.weights], [np.zeros_like(w) for w in network.weights], 0)

    for turn in range(rounds):

        def train_shard(shard: int, examples: list) -> tuple:
            own = [x for x, held in zip(examples, _held_out(shard, examples), strict=True) if not held]
            before, value, after, secret = zip(*own, strict=True)
            codes, owner = windows(before, value, after)
            after_round = network.fit(codes, np.array(secret, bool)[owner], np.random.default_rng([6, shard, turn]), moments)
            return len(own), network.weights, *after_round

        sizes, *trained, steps = zip(*_from_shards(shards, train_shard), strict=True)
        network.weights, *both = ([np.average(w, 0, sizes) for w in zip(*own, strict=True)] for own in trained)
        moments = (*both, max(steps))
    model = Model(network, (1.0, 0.0), np.full(2, 0.5))

    def count_scores(shard: int, examples: list) -> tuple[np.ndarray, np.ndarray]:
        own = [x for x, held in zip(examples, _held_out(shard, examples), strict=True) if held]
        before, value, after, secret = map(list, zip(*own, strict=True)) if own else ([], [], [], [])
        chance = np.clip(model.probabilities(before, value, after), 1e-9, 1 - 1e-9)
        steps = np.floor(np.log(chance / (1 - chance)) / STEP)
        return np.unique(np.stack([steps, np.array(secret, float), _keyed(before).astype(float)], 1), axis=0, return_counts=True)

    found, counts = map(np.concatenate, zip(*_from_shards(shards, count_scores), strict=True))
    score, secret, keyed = found[:, 0] * STEP, found[:, 1] > 0, found[:, 2] > 0
    model.scale = _calibrated(score, secret, counts)
    for k in (0, 1):
        own = np.flatnonzero(secret & (keyed == k))
        own = own[np.argsort(score[own])]
        if len(own):
            passed = np.cumsum(counts[own])
            least = score[own][np.searchsorted(passed, int((1 - RECALL) * passed[-1]), "right")]
            model.thresholds[k] = 1 / (1 + np.exp(-np.clip(model.scale[0] * least + model.scale[1], -30, 30)))
    return model


def _calibrated(score: np.ndarray, secret: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through held-out outcomes, by Newton's method with a weak prior."""
    x, beta = np.stack([score, np.ones_like(score)], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (counts * (p - secret)) + 0.1 * (beta - [1, 0])
        beta -= np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return float(max(beta[0], 1e-3)), float(beta[1])


def deal(findings: DataFrame) -> DataFrame:
    """Every distinct finding of ``collect_findings`` in shards: ``examples`` whose label is known, and ``candidates``."""
    parts = ["kind", "before", "value", "after"]
    spans = findings.select(F.explode("spans").alias("s")).select("s.kind", "s.before", F.substring("s.value", 1, INSIDE).alias("value"), "s.after")
    spans = materialize(spans.distinct())
    n = min(spans.count() // SHARD + 1, MOST_SHARDS)
    dealt = spans.groupBy(F.pmod(F.xxhash64(*parts), F.lit(n)).alias("shard")).agg(F.sort_array(F.collect_list(F.struct(*parts))).alias("rows"))
    # A shard without findings still trains on random keys.
    dealt = spans.sparkSession.range(n).withColumnRenamed("id", "shard").join(dealt, "shard", "left").repartitionByRange(n, "shard")

    def label(shard: int, rows: list, _: list) -> tuple[list, list]:
        own = [x for x in (_labelled(*r) for r in rows) if x[1]]
        made_up = _made_up(np.random.default_rng([7, shard]), own or [(" ", "", " ")], max(len(own), -(-LEAST_KEYS // n)))
        return [*(x for x in own if x[3]), *made_up], [x for x in own if not x[3]]

    return _over_shards(dealt.select("shard", F.col("rows").alias("examples"), F.lit(None).alias("candidates")), label)


def train(findings: DataFrame) -> Model:
    """A model from the result of ``collect_findings``."""
    shards = deal(findings)
    first = fit(shards)

    def add_plain(_: int, examples: list, candidates: list) -> tuple[list, list]:
        chance = first.probabilities(*map(list, list(zip(*candidates, strict=True))[:3])) if candidates else ()
        return [*examples, *(x for x, c in zip(candidates, chance, strict=True) if c < 0.5)], []

    return fit(_over_shards(shards, add_plain))


def scan_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: the ``kind, start, stop`` of every secret, by start and then in the order of ``KINDS``."""
    findings = materialize(collect_findings(docs))
    model = train(findings)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).to_pylist()
            asked = [s for own in rows for s in own if s["kind"] is None]
            told = iter(model.secret(*([s[n] for s in asked] for n in ("before", "value", "after"))) if asked else ())
            out = []
            for own in rows:
                spans = [(s["start"], KINDS.index(s["kind"] or "other"), s["stop"]) for s in own if s["kind"] or next(told)]
                out.append([{"kind": KINDS[k], "start": a, "stop": b} for a, k, b in sorted(spans)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], names=["doc_id", "spans"])

    return findings.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: int, stop: int>>")
