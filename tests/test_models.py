"""Model operators against closed forms and brute force on small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.ml import prep as M
from courtside.ml import regression as RG
from courtside.ml import neighbors
from courtside.ml.neighbors import knn
from courtside.plans import serving as SV
from courtside.plans import team_models as TM
from courtside.plans import tuning as TU


def planted(spark, n=300, seed=3):
    rnd = np.random.default_rng(seed)
    x = rnd.normal(size=(n, 3)) * [1.0, 3.0, 0.5] + [2.0, -1.0, 0.0]
    y = 4.0 + x @ [2.0, -1.0, 0.5] + rnd.normal(scale=0.3, size=n)
    rows = [(i, 2000 + i % 5, *map(float, x[i]), float(y[i])) for i in range(n)]
    # One missing value per feature exercises the median fill.
    rows[0] = (0, 2000, None, rows[0][3], rows[0][4], rows[0][5])
    return spark.createDataFrame(rows, "player_id long, season int, a double, b double, c double, y double"), x, y


def test_linear_fits_match_closed_forms_and_optimality(spark):
    df, _, _ = planted(spark)
    feats = ["a", "b", "c"]
    prep = M.fit_impute_scale(df, feats)
    models = RG.fit_linear_models(df, prep, label="y")
    pdf = df.toPandas()
    x = np.column_stack([(pdf[f].fillna(prep.fill[f]) - prep.mean[f]) / prep.sd[f] for f in feats])
    y = pdf["y"].to_numpy()
    n = len(y)
    xc, yc = x - x.mean(0), y - y.mean()
    ols = np.linalg.lstsq(xc, yc, rcond=None)[0]
    ridge = np.linalg.solve(xc.T @ xc + np.eye(3), xc.T @ yc)
    assert [models["ols"].weights[f] for f in feats] == pytest.approx(list(ols), abs=1e-8)
    assert [models["ridge"].weights[f] for f in feats] == pytest.approx(list(ridge), abs=1e-8)
    for name, l1, l2 in (("lasso", 1.0, 0.0), ("elastic_net", 0.5, 0.25)):
        m = models[name]
        w = np.array([m.weights[f] for f in feats])
        r = y - m.intercept - x @ w
        assert abs(r.mean()) < 1e-8
        grad = x.T @ r / n - 2 * l2 * w
        for j in range(3):
            if abs(w[j]) > 1e-10:
                assert grad[j] == pytest.approx(l1 * math.copysign(1, w[j]), abs=1e-6)
            else:
                assert abs(grad[j]) <= l1 + 1e-6


def test_raw_scale_model_predicts_the_same(spark):
    df, _, _ = planted(spark)
    feats = ["a", "b", "c"]
    prep = M.fit_impute_scale(df, feats)
    m = RG.fit_linear_models(df, prep, label="y")["ridge"]
    b, w = m.raw()
    got = df.where(F.col("a").isNotNull()).select(
        m.prediction().alias("p"), sum((F.lit(w[f]) * F.col(f) for f in feats), F.lit(b)).alias("q")
    ).collect()
    assert all(r["p"] == pytest.approx(r["q"], abs=1e-8) for r in got)


def test_projection_matches_a_plain_loop(spark):
    # Made-up player rows; player 3 has NULL features, which count as 0.
    rows = [
        (1, 2020, 60.0, 5.0, 25.0, 3, 10.0),
        (1, 2021, 70.0, 10.0, 26.0, 4, 12.0),
        (2, 2019, 95.0, None, 30.0, 8, 20.0),
        (3, 2022, 10.0, -4.0, None, None, None),
    ]
    df = spark.createDataFrame(rows, "player_id long, season int, score_100 double, prev_delta double, age double, exp int, pts_mean double")
    b = -3.0
    w = {"score_100": 0.9, "prev_delta": 0.2, "age": 0.1, "exp": 0.5, "pts_mean": 0.3}
    got = {(r["player_id"], r["horizon"]): (r["season_projected"], r["pred_score"]) for r in RG.project_ratings(df, b, w).collect()}
    latest = {}
    for r in rows:
        if r[0] not in latest or r[1] > latest[r[0]][1]:
            latest[r[0]] = r
    for pid, (_, season, score, pd_, age, exp, pts) in latest.items():
        s = dict(score_100=score, prev_delta=pd_, age=age, exp=exp, pts_mean=pts)
        for h in range(1, 6):
            lin = b + sum(wv * (s[f] or 0.0) for f, wv in w.items())
            pred = min(max(lin, 0.0), 100.0)
            s = dict(s, score_100=pred, prev_delta=pred - (s["score_100"] or 0.0),
                     age=None if s["age"] is None else s["age"] + 1, exp=None if s["exp"] is None else s["exp"] + 1)
            assert got[(pid, h)][0] == season + h
            assert got[(pid, h)][1] == pytest.approx(pred, abs=1e-9)
    assert len(got) == 5 * len(latest)


def test_pair_scores_and_fixture_verdicts(spark):
    teams = spark.createDataFrame([(1, 100.0, 40.0), (2, 110.0, None), (3, 90.0, 50.0)], "team_id long, pts double, reb double")
    b, w = 0.5, {"home_pts": 0.02, "away_pts": -0.03, "home_reb": 0.01, "away_reb": -0.01}
    pairs = TM.pair_scores(teams, b, w, ["pts", "reb"])
    got = {(r["home_id"], r["away_id"]): (r["proba"], r["pred"]) for r in pairs.collect()}
    assert len(got) == 6
    vals = {1: (100.0, 40.0), 2: (110.0, 0.0), 3: (90.0, 50.0)}
    for (h, a), (p, pred) in got.items():
        lin = b + 0.02 * vals[h][0] - 0.03 * vals[a][0] + 0.01 * vals[h][1] - 0.01 * vals[a][1]
        assert p == pytest.approx(1 / (1 + math.exp(-lin)))
        assert pred == int(p >= 0.5)
    franchises = spark.createDataFrame(
        [(1, "AAA", "Ants", "Alpha City", "Alpha City Ants"), (2, "BBB", "Bees", "Beta", "Beta Bees"), (3, "CCC", "Cats", "Gamma", "Gamma Cats")],
        "team_id long, abbreviation string, nickname string, city string, full_name string",
    )
    # Made-up fixtures: team text as id digits, padded lower-case code, full name, nickname, TBD, one team twice.
    fixtures = spark.createDataFrame(
        [(10, "1", " bbb "), (10, "1", " bbb "), (11, "Gamma Cats", "ants"), (12, "TBD", "CCC"), (13, "Bees", "bbb")],
        "fixture_id long, home_team string, away_team string",
    )
    out = {r["fixture_id"]: r for r in TM.fixture_verdicts(fixtures, franchises, pairs).collect()}
    assert sorted(out) == [10, 11, 12, 13]
    p, pred = got[(1, 2)]
    assert (out[10]["home_id"], out[10]["away_id"]) == (1, 2)
    assert out[10]["winner_id"] == (1 if pred == 1 else 2)
    assert out[10]["confidence"] == pytest.approx(100 * p if pred == 1 else 100 * (1 - p))
    assert (out[11]["home_id"], out[11]["away_id"]) == (3, 1)
    assert out[12]["home_id"] is None and out[12]["winner_id"] is None
    assert out[13]["home_id"] == out[13]["away_id"] == 2 and out[13]["winner_id"] is None


def test_knn_is_exact_with_ties_and_repeats(spark):
    rnd = random.Random(7)
    pts = [(i, float(rnd.randint(0, 6)), float(rnd.randint(0, 6)), rnd.random()) for i in range(400)]
    pts += [(1000 + i, 3.0, 3.0, 0.5) for i in range(50)]  # a heavily repeated point
    train = spark.createDataFrame(pts, "id long, x double, y double, z double")
    qs = [(i, rnd.uniform(-2, 8), rnd.uniform(-2, 8), rnd.random()) for i in range(60)] + [(999, 40.0, -30.0, 0.0)]
    queries = spark.createDataFrame(qs, "qid long, x double, y double, z double")
    got = {}
    for r in knn(train, queries, ["x", "y", "z"], k=5).collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["id"]))
    for q in qs:
        d = sorted((math.dist(q[1:], p[1:]), p[0]) for p in pts)[:5]
        assert [i for _, i in sorted(got[q[0]])] == [i for _, i in d]


def test_knn_by_group_matches_a_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "LEAF", 40)
    rnd = random.Random(8)
    rows = [(i, i // 7, float(rnd.randint(0, 9)), rnd.random() * 9, rnd.random()) for i in range(700)]
    table = spark.createDataFrame(rows, "id long, player long, x double, y double, z double")
    found = knn(table, table.select(F.col("id").alias("qid"), F.col("player").alias("own"), "x", "y", "z"), ["x", "y", "z"], k=4, group="player", query_group="own", carry=["player"])
    got = {}
    for r in found.orderBy("qid", "rank").collect():
        got.setdefault(r["qid"], []).append((r["player"], r["id"]))
    for i, own, *at in rows:
        best = {}
        for j, other, *to in rows:
            if other != own:
                best[other] = min(best.get(other, (math.inf, 0)), (math.dist(at, to), j))
        assert got[i] == [(p, j) for _, p, j in sorted((round(d, 9), p, j) for p, (d, j) in best.items())[:4]]


def test_points_compared_per_query_stay_flat():
    rng = np.random.default_rng(9)
    searched = []
    for n in (4_000, 64_000):
        points = rng.normal(size=(n, 3))
        cuts = []
        neighbors._cut(points, 64, cuts)
        leaf, places = np.unique(neighbors._leaves(cuts, points), return_inverse=True)
        low, high = (np.array([f(points[places == i], axis=0) for i in range(len(leaf))]) for f in (np.min, np.max))
        held = np.bincount(places)
        near = []
        for q in rng.normal(size=(60, 3)):
            reach = np.sort(((points - q) ** 2).sum(1))[4]
            near.append(held[neighbors._box_distances(q[None], low, high)[0] <= reach].sum())
        searched.append(np.mean(near))
    assert held.max() <= 64 and searched[1] < 1.5 * searched[0]


def test_permutation_pairs_are_permutations(spark):
    df = spark.createDataFrame([(i, i % 7, float(i)) for i in range(500)], "player_id long, season int, v double")
    me, partner = TU.pair_rows(df, ["player_id", "season"], repeats=3)
    joined = me.join(partner.select("_rep", "_pos", F.col("v").alias("dv")), ["_rep", "_pos"])
    for rep in range(3):
        rows = joined.where(F.col("_rep") == rep).select("v", "dv").collect()
        assert sorted(r["v"] for r in rows) == sorted(r["dv"] for r in rows) == [float(i) for i in range(500)]


def peers_by_brute_force(rows):
    rated = [r for r in rows if r["score_100"] is not None]
    debut = {}
    for r in sorted(rated, key=lambda r: r["season"]):
        debut.setdefault(r["player_id"], r)
    out = {}
    for pid, d in debut.items():
        prior = [r for r in rated if r["season"] < d["season"] and r["player_id"] != pid]
        if not prior:
            prior = [r for r in rated if r["player_id"] != pid]
        keys = [
            lambda r: r["cluster"] is not None and r["cluster"] == d["cluster"],
            lambda r: r["position"] is not None and r["position"] == d["position"],
            lambda r: d["position"] is not None and r["position"] is not None and r["position"].strip().upper()[:1] == d["position"].strip().upper()[:1],
            lambda r: True,
        ]
        out[pid] = (None, None, None)
        for tier, ok in enumerate(keys, start=1):
            sums = {}
            for r in prior:
                if ok(r):
                    s = sums.setdefault(r["player_id"], [0.0, 0])
                    s[0] += r["score_100"]
                    s[1] += 1
            if sums:
                best = min(sums, key=lambda p: (-sums[p][0] / sums[p][1], p))
                out[pid] = (best, tier, sums[best][0] / sums[best][1])
                break
    return out


def test_reference_peer_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for pid in range(1, 41):
        start = rnd.randint(2000, 2006)
        for season in range(start, start + rnd.randint(1, 5)):
            rows.append((pid, season, rnd.choice([None, round(rnd.uniform(0, 100), 1)]) if rnd.random() < 0.1 else round(rnd.uniform(0, 100), 1),
                         rnd.choice([0, 1, 2, None]), rnd.choice(["G", "F", "C", "G-F", "F-C", None])))
    m = spark.createDataFrame(rows, "player_id long, season int, score_100 double, cluster int, position string")
    got = {r["player_id"]: (r["peer_id"], r["tier"], r["peer_mean"]) for r in SV.reference_peer(m).collect()}
    want = peers_by_brute_force([r.asDict() for r in m.collect()])
    assert set(got) == set(want)
    for pid, (peer, tier, mean) in want.items():
        assert got[pid][:2] == (peer, tier), pid
        if mean is not None:
            assert got[pid][2] == pytest.approx(mean)
