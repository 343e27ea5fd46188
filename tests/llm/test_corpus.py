"""Corpus operators on small tables built here, against brute force, round trips and planted cases.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import textwrap
import tracemalloc
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import combinations
from math import log10
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtside.llm import compression_lm, exact_dedup, language_id, license_scan, mixing, near_dedup, nearest_vectors, packing, quality, toxicity
from courtside.llm import text_arrays as T
from courtside.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "si", "to") for b in ("ber", "den", "fil", "gon", "hul", "jas", "kem")]


def prose(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(size))


def table(spark, rows, schema=SCHEMA):
    rows = [(*r, *[None] * (5 - len(r))) if schema is SCHEMA else r for r in rows]
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, an empty text, white space, repeated rows and ids, a long text and columns whose names operators use."""
    long = prose(random.Random(1), 30_000)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "A tie"), (4, "A tie"), (4, "other text"), (None, "a TIE"), (5, long, "xx", "s"), (6, long, None, "s")]
    extra = {c: F.lit("x") for c in ("score", "size", "mix_size", "row", "digest", "label", "hash", "mix")}
    return table(spark, rows).withColumns(extra)


def test_exact_groups_match_a_brute_force(spark):
    texts = ["Same", "same", "SAME", "Éa", "éa", None, "", "x", "same "]
    docs = table(spark, list(enumerate(texts)))
    low = [(t or "").translate(str.maketrans(exact_dedup.UPPER, exact_dedup.LOWER)) for t in texts]
    want = {i: (max(j for j, u in enumerate(low) if u == t), low.count(t), sha256(t.encode()).hexdigest()) for i, t in enumerate(low)}

    def colliding(text):
        return F.substring(F.unhex(F.md5(text)), 1, 0)

    for digest in (exact_dedup.content_digest, colliding):
        rows = exact_dedup.duplicate_groups(docs, digest).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == want
        assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)
        assert sorted(r.doc_id for r in exact_dedup.drop_duplicates(docs, digest).collect()) == sorted({k for k, _, _ in want.values()})


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    docs = table(spark, [(i, prose(rng, rng.randint(1, 90)), None, rng.choice(["a", "b", "c", "c", "c", None])) for i in range(400)])
    rows = mixing.mix_documents(docs).select("doc_id", "source", "mix.*").collect()
    again = mixing.mix_documents(docs.repartition(7)).select("doc_id", "source", "mix.*").collect()
    assert sorted(rows, key=lambda r: r.doc_id) == sorted(again, key=lambda r: r.doc_id)
    total = sum(r.size for r in rows)
    sizes = {s: sum(r.size for r in rows if r.source == s) for s in {r.source for r in rows}}
    left, open_, want = 1.5 * total, dict(zip(["a", "b", "c", None], [3, 1, 2, 3], strict=True)), {}
    while over := [s for s in open_ if left * open_[s] / sum(open_.values()) > 2 * sizes[s]]:
        for s in over:
            want[s] = 2 * sizes[s]
        left -= sum(2 * sizes[s] for s in over)
        open_ = {s: w for s, w in open_.items() if s not in over}
    want |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    for s, target in want.items():
        own = [r for r in rows if r.source == s]
        assert own[0].target == pytest.approx(target) and own[0].source_size == sizes[s]
        assert abs(sum(r.taken for r in own) - target) <= 1
    assert all(0 <= r.taken <= 2 * r.size and all(0 <= p < 1 for p in r.positions) for r in rows)
    assert mixing.mixed_stream(docs).count() > 0


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def test_token_ids_match_the_tokenizers_library(vocabulary):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    signs = ["'", "'s", "'re", "'ll", " ", "  ", "\n", "\t", "a", "bc", "É", "12", "!!", "<|endoftext|>", "漢字", "😀", "\0", " ", "́", "s", "re"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(3000)] + [prose(rng, 200_000), None]
    peer = Tokenizer.from_str(vocabulary)
    for text, ids in zip(texts, packing._ids_of(packing.Tokens(vocabulary), texts), strict=True):
        assert ids.tolist() == peer.encode(text or "", add_special_tokens=False).ids


def test_packing_is_whole_and_gapless(spark, vocabulary):
    rng = random.Random(4)
    docs = table(spark, [(i, prose(rng, int(rng.expovariate(1 / 40)))) for i in range(600)])
    rows = packing.pack_documents(docs, vocabulary, length=128).toPandas()
    assert set(rows.doc_id) == set(range(600))
    for _, own in rows.sort_values("piece").groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and (own.length[1:] == 128).all()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 128
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 128) * 1.01 + 1


def test_sequences_follow_the_training_order(spark, vocabulary):
    rng = random.Random(17)
    texts = [prose(rng, int(rng.expovariate(1 / 40))) for _ in range(9000)]
    stream = materialize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).orderBy("doc_id"))
    rows = corpus_pipeline.packed(spark, stream, "").toPandas()
    assert set(rows.doc_id) == set(range(9000))
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= packing.LENGTH
        assert np.ptp(own.doc_id) <= 9000 / 4 + 1
    middle = rows.groupby("sequence_id").doc_id.median().sort_index()
    assert np.corrcoef(np.arange(len(middle)), middle)[0, 1] > 0.98
    assert len(middle) <= -(-rows.length.sum() // packing.LENGTH) + 2 * 5


def test_near_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(5)
    rows, family = [], {}
    for f in range(12):
        words = prose(rng, 150).split()
        for _ in range(6):
            copy = words.copy()
            copy[rng.randrange(150)] = "changed"
            family[len(rows)] = f
            rows.append((len(rows), " ".join(copy)))
    passage = prose(rng, 60)
    for _ in range(30):
        family[len(rows)] = len(rows)
        rows.append((len(rows), passage + " " + prose(rng, 90)))
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(table(spark, rows)).collect()}
    assert classes == {i: min(j for j, g in family.items() if g == f) for i, f in family.items()}
    assert near_dedup.keep_one_of_each(table(spark, rows)).count() == 42


def test_copies_far_from_the_central_ones_are_linked(spark):
    rng = random.Random(14)
    rows = []
    for _ in range(8):
        words = prose(rng, 150).split()
        for _ in range(40):
            copy = words.copy()
            for at in rng.sample(range(150), rng.randint(2, 5)):
                copy[at] = f"changed{rng.randrange(3)}"
            rows.append((len(rows), " ".join(copy)))
    labelled = [near_dedup.shingles(w) for w in near_dedup.word_codes([t for _, t in rows])]
    want = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if i // 40 == j // 40 and want[i] != want[j] and near_dedup.similarity(labelled[i], labelled[j]):
            low, high = sorted((want[i], want[j]))
            want = [low if c == high else c for c in want]
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(table(spark, rows)).collect()}
    assert classes == dict(enumerate(want))


def test_shingle_similarity_is_the_longest_common_subsequence():
    a = near_dedup.shingles(np.arange(104, dtype=np.uint32))
    assert near_dedup.similarity(a, a) == 1.0
    assert near_dedup.similarity(a, a[:90]) == pytest.approx(0.9)
    assert near_dedup.similarity(a, np.concatenate([a[50:], a[:50]])) == 0.0


def test_likelihood_counts_and_order(spark):
    rng = random.Random(6)
    docs = table(spark, [(i, prose(rng, 50)) for i in range(60)] + [(60, "Qxzvw jjkq"), (61, None)])
    rows = {r.doc_id: r for r in compression_lm.score_documents(docs, F.col("doc_id") < 50).collect()}
    assert len(rows) == 62 and {r.train_tokens for r in rows.values()} == {50 * 51}
    assert (rows[61].n_tokens, rows[61].n_known) == (1, 1) and (rows[60].n_tokens, rows[60].n_known) == (3, 1)
    assert rows[60].score / 3 < rows[55].score / 51 < 0
    assert rows[61].base_score == pytest.approx(np.log10(51 / (2550 + len(WORDS) + 2)), abs=0.01)


def test_likelihood_uses_the_word_before(spark):
    rng = random.Random(11)
    pairs = [("red", "fox"), ("old", "owl"), ("shy", "elk"), ("wet", "hen")]
    texts = [" ".join(w for _ in range(20) for w in rng.choice(pairs)) for _ in range(80)]
    turned = " ".join(reversed(texts[0].split()))
    docs = table(spark, [*enumerate(texts), (80, turned)])
    scores = {r.doc_id: r.score for r in compression_lm.score_documents(docs, (F.col("doc_id") > 0) & (F.col("doc_id") < 80)).collect()}
    assert scores[80] < scores[0] - 5


class PlainTrie:
    """Prediction by partial matching with dictionaries, one byte at a time."""

    def __init__(self, texts):
        order = compression_lm.ORDER
        top = Counter(data[i - order : i + 1] for data in map(self.read, texts) for i in range(order, len(data)))
        self.levels = [top]
        while len(self.levels) <= order:
            self.levels.insert(0, Counter(node[1:] for node in self.levels[0]))

    @staticmethod
    def read(text):
        words = [w for w in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().lower()) if w]
        return b"\n" * compression_lm.ORDER + b"".join(w + b" " for w in words) + b"\n"

    @cache
    def chances(self, context):
        """The probability of each of the 256 bytes after ``context``."""
        shorter = self.chances(context[1:]) if context else [1 / 256] * 256
        seen = {b: n for b in range(256) if (n := self.levels[len(context)][context + bytes([b])])}
        if not seen:
            return shorter
        total, left = sum(seen.values()), 1 - sum(shorter[b] for b in seen)
        escape = compression_lm.DISCOUNT * len(seen) / total
        return [(seen[b] - compression_lm.DISCOUNT) / total if b in seen else escape * shorter[b] / left for b in range(256)]

    def score(self, text):
        data, before, found = self.read(text), Counter(), 0.0
        for i in range(compression_lm.ORDER, len(data)):
            chance = self.chances(data[i - compression_lm.ORDER : i])[data[i]]
            for order, weight in compression_lm.MEMORY:
                node, context = (order, data[i - order : i + 1]), (order, data[i - order : i])
                chance = (before[node] + weight * chance) / (before[context] + weight)
                before.update([node, context])
            found += log10(chance)
        return found


def test_likelihoods_match_a_plain_model_whatever_is_broadcast(spark):
    rng = random.Random(12)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(30)] + [None, "", " \t", "\0" * 9, "ÉTÉ  Été\n" * 5, "zzz " * 20, "kaber kaber"] * 2
    docs = table(spark, list(enumerate(texts)))
    plain = PlainTrie(texts[:34])
    for context in (b"", b"k", b" kaber"[:6], b"qqqqqq"):
        assert sum(plain.chances(context)) == pytest.approx(1)
    want = [plain.score(t) for t in texts]
    for cached in (compression_lm.CACHED, 300, 0):
        rows = compression_lm.score_documents(docs, F.col("doc_id") < 34, cached).collect()
        assert [r.score for r in sorted(rows, key=lambda r: r.doc_id)] == pytest.approx(want)


def test_long_texts_are_read_whole(monkeypatch):
    text = prose(random.Random(13), 500) + " " + "x" * 700 + " end"
    whole = next(compression_lm.read_keys([text]))
    monkeypatch.setattr(T, "LIMIT", 400)
    parts = list(compression_lm.read_keys([None, text]))
    assert len(parts) > 5
    for kind in ("nodes", "words"):
        assert np.concatenate([getattr(p, kind) for p in parts])[1:].tolist() == getattr(whole, kind).tolist()


def test_reading_many_texts_takes_little_memory():
    rng = random.Random(14)
    texts = [prose(rng, 400) for _ in range(800)]
    tracemalloc.start()
    try:
        read = 0
        for found in compression_lm.read_keys(texts):
            found.memory()
            read += len(found.nodes)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert read == 800 * (400 * 6 + 1) and peak < 50_000_000


@pytest.mark.parametrize("held", [500, compression_lm.HELD])
def test_keys_are_counted_exactly_in_small_batches(monkeypatch, held):
    monkeypatch.setattr(compression_lm, "HELD", held)
    monkeypatch.setattr(compression_lm, "BLOCK", 300)
    rng = random.Random(15)
    texts = [prose(rng, rng.randint(0, 60)) for _ in range(60)] + [None]
    learns = [i % 3 > 0 for i in range(len(texts))]
    want = {}
    for text, learnt in zip(texts, learns, strict=True):
        for found in compression_lm.read_keys([text]):
            for key in np.concatenate([found.nodes, found.words]).view(np.int64).tolist():
                uses, taught = want.get(key, (0, 0))
                want[key] = (uses + 1, taught + learnt)
    rows = pa.record_batch({"text": texts, "learns": learns})
    got = {}
    for batch in compression_lm._count_keys(iter([rows.slice(0, 30), rows.slice(30)])):
        assert batch.num_rows <= 300
        for key, uses, taught in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            before = got.get(key, (0, 0))
            got[key] = (before[0] + uses, before[1] + taught)
    assert got == want and min(want) < 0 < max(want)


def test_cache_finds_its_keys_and_no_others():
    keys = T.mix(np.arange(1, 200_001, dtype=np.uint64))
    found = compression_lm.Cache(keys[:100_000]).find(keys)
    assert (found[100_000:] == -1).all() and (found[:100_000] >= 0).mean() > 0.99
    assert set((found[:100_000] - np.arange(100_000))[found[:100_000] >= 0]) == {0}


def test_times_before_are_exact_where_upper_bits_agree():
    keys = np.array([5, 6, 5, 6, 6, 1 << 60, 5], np.uint64)
    assert compression_lm._times_before(keys).tolist() == [0, 0, 1, 1, 2, 0, 2]


def test_planted_insults_are_found_with_their_place(spark):
    rng = random.Random(7)
    insults = ["wretchard", "vilefoul", "grimscum"]  # invented
    rows, labels = [], []
    for i in range(240):
        words = prose(rng, 60).split()
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(insults)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs, marks = table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs, marks.where("doc_id < 160"))
    for r in toxicity.score_documents(docs, model).join(docs, "doc_id").where("doc_id >= 160").collect():
        assert (r.score >= toxicity.THRESHOLD) == (r.doc_id % 4 == 0)
        assert {r.text[s.start : s.stop] for s in r.spans} <= set(insults)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns


def test_mixed_languages_get_spans(spark):
    rng = random.Random(8)
    other = [w[::-1] for w in WORDS]
    texts = [(" ".join(rng.choices(WORDS, k=40)), "one") for _ in range(60)] + [(" ".join(rng.choices(other, k=40)), "two") for _ in range(60)]
    docs = table(spark, [(i, t, lang) for i, (t, lang) in enumerate(texts)])
    model = language_id.train(docs, docs)
    first, second = " ".join(rng.choices(WORDS, k=30)), " ".join(rng.choices(other, k=20))
    names, share, spans = model.spans([f"{first} {second}", second, "12 !", None])
    assert names == ["one", "two", "und", "und"] and share[2:].tolist() == [0, 0]
    assert [(s["lang"], abs(s["start"] - at) < 16) for s, at in zip(spans[0], (0, len(first) + 1), strict=True)] == [("one", True), ("two", True)]


def test_viterbi_matches_all_paths():
    from itertools import product

    rng = np.random.default_rng(9)
    for _ in range(20):
        score = rng.normal(size=(6, 3)) * 3
        value = {p: sum(score[range(6), p]) - 2 * sum(a != b for a, b in zip(p, p[1:], strict=False)) for p in product(range(3), repeat=6)}
        assert tuple(language_id.viterbi(score, 2.0).tolist()) == max(value, key=value.get)


def test_nearest_vectors_reach_their_recall(spark):
    rng = np.random.default_rng(10)
    x = rng.normal(size=(800, 32))
    x[7], x[9] = x[8], 0
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [float("nan")] * 32), (902, [1.0, 2.0])], "id long, vector array<double>")
    rows = nearest_vectors.nearest(vectors.where("id % 20 = 0 OR id = 8"), vectors, k=10).toPandas()
    found = hit = 0
    for q, own in rows.groupby("query_id"):
        if q == 902:
            continue
        score = x @ x[q]
        score[[q, 9]] = -np.inf
        hit += len(set(np.argsort(-score)[:10]) & set(own.vec_id))
        found += len(own)
        assert np.allclose(own.sort_values("rank").score, score[own.sort_values("rank").vec_id]) and own["rank"].tolist() == sorted(own["rank"])
    assert found == 41 * 10 and hit / found >= 0.9


def test_notices_are_found_and_prose_is_not(spark):
    rng = random.Random(11)
    plain = [prose(rng, 50) + " the work is under version 3 of this" for _ in range(40)]
    model = license_scan.fit(plain)
    found = model.scan([f"{plain[0]}\nReleased under the MIT License.\n{plain[1]}", plain[2], None, "Licensed under CC BY-NC 4.0."])
    assert [[n["family"] for n in own] for own in found] == [["MIT"], [], [], ["CC-BY-NC"]]


def test_wrapped_and_adjoining_notices_are_found():
    rng = random.Random(15)
    plain = [prose(rng, 50) + " the work is under version 3 of this" for _ in range(40)]
    model = license_scan.fit(plain)
    for family, notices in license_scan.NOTICES.items():
        for notice in notices:
            for width in (30, 72):
                lines = textwrap.wrap(notice, width)
                text = "\n".join([plain[0], *(f"# {x}" for x in lines), plain[1]])
                (found,) = model.scan([text])[0]
                assert found["family"] == family and found["similarity"] > 0.99
                assert text[found["start"] : found["stop"]] == "\n".join(f"# {x}" for x in lines)
    both = "Licensed under the MIT license. Licensed under the Apache License, Version 2.0."
    assert sorted(n["family"] for n in model.scan([both])[0]) == ["Apache-2.0", "MIT"]


def test_notices_of_other_families_are_unknown():
    rng = random.Random(16)
    plain = [prose(rng, 50) + " the work is under version 3 of this" for _ in range(40)]
    text = f"{plain[0]}\nLicensed under the ISC License.\n{plain[1]}"
    (found,), none = license_scan.fit(plain).scan([text, plain[2]])
    assert (found["family"], text[found["start"] : found["stop"]], none) == ("unknown", "Licensed under the ISC License.", [])
    assert found["probability"] > 0.5 and found["similarity"] < license_scan.SIMILARITY


def test_sparse_sites_lean_on_the_rest(spark):
    rng = random.Random(12)
    bad = ["$$$ %% " * 20 + prose(rng, 5) for _ in range(120)]
    rows = [(i, prose(rng, 60), "en", "good") for i in range(120)] + [(200 + i, t, "en", "bad") for i, t in enumerate(bad)] + [(400, prose(rng, 60), "en", "new")]
    docs = table(spark, rows)
    labels = docs.select("doc_id", (F.col("source") == "good").cast("int").alias("quality"))
    scored = {r.doc_id: r for r in quality.score_documents(docs, quality.train(docs, labels), F.col("source"), F.col("lang")).collect()}
    assert all(scored[i].kept for i in range(120)) and not any(scored[200 + i].kept for i in range(120))
    assert scored[200].host_share < scored[400].host_share < scored[0].host_share


def test_odd_tables_give_defined_results(spark, odd, vocabulary):
    labels = spark.createDataFrame([(1, 0), (4, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train(odd, labels)
    language = language_id.train(odd, odd)
    for docs, size in ((odd, 9), (odd.limit(0), 0)):
        assert exact_dedup.duplicate_groups(docs).count() == max(0, size - 1)
        assert exact_dedup.drop_duplicates(docs).count() == (5 if size else 0)
        assert mixing.mix_documents(docs).count() == size
        assert mixing.mixed_stream(docs).columns == docs.columns
        assert packing.pack_documents(docs, vocabulary).where("piece = 0").count() == size
        assert near_dedup.near_duplicate_classes(docs).count() == size
        assert toxicity.score_documents(docs, model).count() == toxicity.drop_toxic(docs, model).count() == size
        assert language_id.identify(docs, language).count() == size
        assert compression_lm.score_documents(docs, F.lit(True)).count() == size
        assert license_scan.scan_documents(docs, license_scan.train(docs)).count() == size
        assert quality.score_documents(docs, quality.train(docs, labels.withColumn("quality", F.col("toxic"))), F.col("source"), F.col("lang")).count() == size


def test_a_long_text_hashes_like_its_words():
    text = prose(random.Random(13), 5000)
    cut = [T.span_hashes(b.codes, *T.words(b)) for b in T.blocks([text], limit=1000)]
    whole = next(T.span_hashes(b.codes, *T.words(b)) for b in T.blocks([text]))
    assert len(cut) > 10 and np.array_equal(np.concatenate(cut), whole)
