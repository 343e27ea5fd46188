"""Secrets planted in small texts. All secrets and texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from courtside.llm import queries, secret_scan

SCHEMA = "doc_id long, text string, spans string, kind string"
WORDS = ["under", "river", "seven", "lantern", "copper", "meadow", "window", "thunder", "quiet", "harbour"]


def prose(rng: random.Random, size: int = 30) -> str:
    plain = [rng.choice(WORDS) for _ in range(size)]
    plain[rng.randrange(size)] = rng.choice(["+1 (555) 555-0142", "192.168.20.14", "2023-04-17", "4111111111111111", "room-1402-east", "x.y9@mail.example.com"])
    return " ".join(plain)


def test_known_forms_match_plain_patterns():
    """Pattern by pattern as stated, with failing matches dropped afterwards."""
    plain = {
        "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 8),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
        "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
    }
    rng = random.Random(1)
    parts = ["password", "TOKEN", "api_key", "apikey", "=", ":", " ", "'", '"', "abc", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "é", "\u017f", "\n", "/", "secret"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        want = [(k, *m.span()) for k, (p, fits) in plain.items() for m in p.finditer(text) if fits(m)]
        assert secret_scan.known_forms(text) == sorted(want, key=lambda f: (f[1], list(plain).index(f[0])))


def test_gradients_match_differences():
    rng = np.random.default_rng(2)
    net = secret_scan.Network(rng, vector=3, filters=4)
    codes = rng.integers(0, 128, (5, 64))
    score, state = net.forward(codes)
    for w, g in zip(net.weights, net.gradients(state, np.ones(5))):
        for at in rng.integers(0, w.size, 6):
            flat = w.reshape(-1)
            flat[at] += 1e-6
            moved = net.forward(codes)[0].sum()
            flat[at] -= 1e-6
            assert abs((moved - score.sum()) / 1e-6 - g.reshape(-1)[at]) < 1e-3


def test_unknown_forms_are_found_and_plain_numbers_are_not(spark):
    rng = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows, keys = [], {}
    for i in range(600):
        text = prose(rng)
        if i % 6 == 0:
            text += f' token = "{rng.randbytes(20).hex()}" ' + prose(rng, 5)
        elif i % 6 == 1:
            keys[i] = "gk_" + "".join(rng.choices(letters, k=36))
            text += f" {keys[i]} " + prose(rng, 5)
        rows.append((i, text, "x", "y"))
    found = {r.doc_id: r.spans for r in secret_scan.scan_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    other = {i: [rows[i][1][s.start : s.stop] for s in spans if s.kind == "other"] for i, spans in found.items()}
    assert len(found) == 600 and all({"assign", "hex"} == {s.kind for s in found[i] if s.kind != "other"} for i in range(0, 600, 6))
    assert sum(other[i] == [k] for i, k in keys.items()) >= 0.9 * len(keys)
    assert sum(bool(other[i]) for i in range(600) if i not in keys) <= 10


def test_training_takes_every_distinct_finding(spark):
    """More findings than a shard holds; the numbers are made up."""
    texts = [(i, f"river {10**9 + i} meadow token={10**12 + i}", "x", "y") for i in range(3 * secret_scan.SHARD)]
    shards = secret_scan.deal(secret_scan.collect_findings(spark.createDataFrame(texts, SCHEMA))).collect()
    candidates = {x.value for r in shards for x in r.candidates}
    secrets = {x.value for r in shards for x in r.examples if x.secret}
    assert len(shards) > 1 and candidates == {str(10**9 + i) for i in range(len(texts))}
    assert secrets >= {str(10**12 + i) for i in range(len(texts))}


def test_secrets_of_odd_tables(spark, tmp_path):
    long = "river " * 200_000 + "password=abcd1234efgh"
    rows = [(1, None), (2, ""), (2, ""), (3, long), (None, "AKIA" + "A1" * 8), (4, "9" * 100_000)]
    spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    out = queries.document_secrets(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_assign, r.n_access, r.n_hex) for r in out) == [(0, 0, 1, 0), (1, 0, 0, 0), (2, 0, 0, 0), (2, 0, 0, 0), (3, 1, 0, 0), (4, 0, 0, 1)]
    (r,) = [r for r in out if r.doc_id == 3]
    assert r.spans == "assign:1200000:1200021"
    assert secret_scan.scan_documents(spark.createDataFrame([], SCHEMA).withColumn("n", F.lit(1))).count() == 0
