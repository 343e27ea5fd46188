"""Hard negatives and token links on small tables built here, against brute force.

All rows and texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from courtside.llm import hard_negatives, token_links

SCHEMA = "id long, vector array<double>, label int, score string, key long"


def best_by_brute_force(rows, anchors):
    """Positives and negatives with the scores of all pairs."""
    whole = [(i, [int(np.floor(256 * v)) for v in x], y) for i, x, y in rows]
    out = set()
    for i, x, y in whole:
        if i not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, z)), j, w == y) for j, z, w in whole if j != i)
        for p, j, _ in [s for s in scored if s[2]][:5]:
            near = [s for s in scored if not s[2] and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out |= {(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(near, 1)}
    return out


def test_hard_negatives_match_a_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 5)
    monkeypatch.setattr(hard_negatives, "TABLES", 3)
    rng = np.random.default_rng(1)
    middle = rng.normal(size=(3, 20))
    rows = [(i, (middle[i % 3] + 0.4 * rng.normal(size=20)).round(1).tolist(), int(rng.integers(4))) for i in range(300)]
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(40)] + [(350, [0.5, -0.5], 1), (351, [], 2), (352, [9000.0] * 20, 3)]
    odd = [(360, None, 1), (361, rows[0][1], None), (362, [float("nan")] * 20, 1), (363, [None] * 20, 1), (364, [float("inf")] * 20, 1), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows + odd], SCHEMA).repartition(4)
    found = hard_negatives.mine(table, F.col("id") % 20 == 0)
    want = best_by_brute_force(rows, {i for i, _, _ in rows if i % 20 == 0})
    assert len(want) > 300 and {tuple(r) for r in found.collect()} == want
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_subset_sums_give_exact_products():
    rng = np.random.default_rng(2)
    for size in (3, 1 << 22):
        a, b = rng.integers(-size, size, (2, 50, 24))
        assert np.array_equal(hard_negatives.scores(hard_negatives.subset_sums(a), hard_negatives.bit_planes(b)), b @ a.T)


def linked_by_brute_force(texts, vocabulary, model):
    """Each text's row from the tokenizers' own libraries and plain counting."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_str(vocabulary), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    found = []
    for t in texts:
        pieces = b.encode(t or "", out_type=str)
        spelled = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("\u2581", " ").encode() for p, i in zip(pieces, b.encode(t or ""))]
        if not t or b"".join(spelled) != (" " + t).encode():
            found.append([])
            continue
        ids = a.encode(" " + t, add_special_tokens=False).ids
        sizes = [sum(map(len, token_links._tokenizers(vocabulary, model).bytes_a[i : i + 1])) for i in ids]
        ends = [np.cumsum(sizes).tolist(), np.cumsum(list(map(len, spelled))).tolist()]
        groups, start = [], [0, 0]
        for cut in sorted(set(ends[0]) & set(ends[1])):
            stop = [e.index(cut) + 1 for e in ends]
            groups.append((ids[start[0] : stop[0]], b.encode(t)[start[1] : stop[1]]))
            start = stop
        found.append(groups)
    linked = [Counter((x, y) for g in groups for x in g[0] for y in g[1]) for groups in found]
    docs = Counter(p for own in linked for p in own)
    best = {}
    for (x, _), n in docs.items():
        best[x] = max(n, best.get(x, 0))
    for groups, own in zip(found, linked):
        line = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), own.total(),
            sum(n for p, n in own.items() if docs[p] == best[p[0]]), sum(n * docs[p] for p, n in own.items()),
            sha256(line.encode()).hexdigest() if line else "",
        )


def test_token_links_match_a_brute_force(spark, monkeypatch):
    folder = Path(os.environ["TOKENIZER_DIR"])
    vocabulary, model = (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()
    rng = random.Random(3)
    parts = ["the", "quality", " ", "  ", "\n", "Überraschung", "x9f3", "漢字", "😀", "<|endoftext|>", "<s>", "<0x41>", "!!!", "don't", "extraordinarily", "0.25"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(150)] + ["".join(rng.choices(parts, k=9)) for _ in range(50)]
    texts += [None, "", " ", "a \u2581 b", "the " * 9000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, pair string, n long").repartition(3)
    want = dict(enumerate(linked_by_brute_force(texts, vocabulary, model)))
    for limit in (token_links.DOCUMENTS, 40):
        monkeypatch.setattr(token_links, "WORDS", 300 if limit == 40 else token_links.WORDS)
        found = {r.doc_id: tuple(r)[1:] for r in token_links.link_documents(docs, vocabulary, model).collect()}
        assert found == want
    assert want[203] == (0, 0, 0, 0, 0, 0, "") and token_links.link_documents(docs.limit(0), vocabulary, model).count() == 0
