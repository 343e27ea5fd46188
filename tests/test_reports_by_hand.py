"""Metrics, splits, segments, clusters and model reports against answers worked out by hand or planted signals.

All rows are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.ml import linear as L
from courtside.ml import prep as M
from courtside.ml import regression as RG
from courtside.operators import rating as R
from courtside.operators import stats as ST
from courtside.plans import serving as SV
from courtside.plans import team_models as TM


def test_regression_metrics(spark):
    rows = [("a", 1.0, 2.0), ("a", 3.0, 3.0), ("b", 5.0, 5.0), ("b", None, 1.0)]
    got = {r.group_value: r for r in ST.regression_metrics(spark.createDataFrame(rows, "g string, label double, prediction double"), group="g").collect()}
    assert (got["a"].n, got["a"].mse, got["a"].rmse, got["a"].r2) == (2, 0.5, pytest.approx(math.sqrt(0.5)), 0.5)
    assert (got["b"].n, got["b"].mse, got["b"].r2) == (1, 0.0, None)


def test_confusion_matrix_and_report(spark):
    pairs = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
    pred = spark.createDataFrame(pairs, "label int, prediction int")
    assert {tuple(r) for r in ST.confusion_matrix(pred).collect()} == {(1, 1, 3), (1, 0, 1), (0, 1, 2), (0, 0, 4)}
    assert {tuple(r) for r in ST.confusion_matrix(pred.where("label = 1 AND prediction = 0")).collect()} == {(1, 1, 0), (1, 0, 1), (0, 1, 0), (0, 0, 0)}
    report = {r["class"]: r for r in ST.classification_report(pred).collect()}
    assert (report["1"].precision, report["1"].recall, report["1"].f1, report["1"].support) == (0.6, 0.75, pytest.approx(2 / 3), 4)
    assert (report["0"].precision, report["0"].recall) == (0.8, pytest.approx(2 / 3))
    assert report["accuracy"].f1 == 0.7 and report["macro avg"].precision == pytest.approx(0.7)
    assert report["weighted avg"].recall == pytest.approx(0.7)


def test_residual_report(spark):
    rows = [(i, 2000, 50.0 + (10.0 if i == 3 else i / 100), 50.0) for i in range(20)]
    got = RG.residual_report(spark.createDataFrame(rows, "player_id long, season int, target_next double, prediction double"), bins=4, worst=2).collect()
    assert [r.value for r in sorted(got, key=lambda r: r.item) if r.kind == "bin"] == [19, 0, 0, 1]
    assert [(r.player_id, r.value) for r in sorted(got, key=lambda r: r.item) if r.kind == "worst"] == [(3, 10.0), (19, pytest.approx(0.19))]


def test_splits_are_repeatable_and_keep_the_shares(spark):
    rows = spark.range(6000).select(F.col("id").alias("game_id"), (F.col("id") % 5 == 0).cast("int").alias("home_win"))
    for split in (lambda df: M.random_split(df, ["game_id"], 0.2, 42), lambda df: M.stratified_split(df, ["game_id"], "home_win", 0.2, 42)):
        got = split(rows).select("game_id", "home_win", "side")
        again = split(rows.repartition(7)).select("game_id", "home_win", "side")
        assert sorted(got.collect()) == sorted(again.collect())
        test = got.where("side = 'test'")
        assert test.count() / 6000 == pytest.approx(0.2, abs=0.02)
        assert test.agg(F.avg("home_win")).first()[0] == pytest.approx(0.2, abs=0.03)
    exact = M.stratified_split(rows, ["game_id"], "home_win", 0.2, 42).where("side = 'test'").agg(F.avg("home_win")).first()[0]
    assert exact == pytest.approx(0.2, abs=0.005)


def test_league_and_segment_figures(spark):
    schema = "player_id long, season int, score_100 double, profile_name string, ts_pct double, usage_rate double, pts_mean double"
    m = spark.createDataFrame([(1, 2000, 40.0, "a", 0.5, 10.0, 1.005), (1, 2001, 60.0, "b", 0.7, 20.0, 3.0), (2, 2001, 90.0, "b", None, 30.0, 4.0), (3, 2001, None, None, 0.6, 20.0, 9.0)], schema)
    r = SV.league_overview(m).first()
    assert (r.players, r.seasons, r.profiles, r.mean_career, r.mean_ts, r.mean_usage) == (3, 2, 2, 70.0, pytest.approx(0.6), 20.0)
    assert {tuple(r) for r in SV.segment_sizes(m, "profile_name", "player_id").collect()} == {("a", 1, 1), ("b", 2, 2)}
    assert {tuple(r) for r in SV.segment_profiles(m, ["pts_mean"]).collect()} == {("a", 1.0), ("b", 3.5)}


def test_projections_become_columns(spark):
    rows = [(1, h, 2000 + h, 50.0 + h) for h in range(1, 6)] + [(2, 1, 2001, 7.0)]
    got = {r.player_id: tuple(r)[1:] for r in RG.projections_wide(spark.createDataFrame(rows, "player_id long, horizon int, season_projected int, pred_score double")).collect()}
    assert got == {1: (51.0, 52.0, 53.0, 54.0, 55.0), 2: (7.0, None, None, None, None)}


def test_notes_and_ablation(spark):
    rows = [(i, 2000, *[float(x)] * 8) for i, x in enumerate((1, 2, 3))]
    names = sorted({*R.PHYSICAL_WEIGHTS})
    table = spark.createDataFrame([(*r[:2], *r[2 : 2 + len(names)]) for r in rows], f"player_id long, season int, {', '.join(f'{n} double' for n in names)}")
    notes = {(r.player_id, r.preset): r.note for r in R.player_note_presets(table).collect()}
    top = 10 * math.sqrt(1.5)
    assert [notes[i, p] for p in ("CORE", "PHYSICAL") for i in range(3)] == pytest.approx([-top, 0, top] * 2)
    rng = np.random.default_rng(3)
    loud = [(i, 2000, float(a), float(b)) for i, (a, b) in enumerate(rng.normal(size=(500, 2)))]
    got = {r.feature: r for r in R.rating_ablation(spark.createDataFrame(loud, "player_id long, season int, a double, b double"), {"a": 0.9, "b": 0.1}).collect()}
    z = np.array([r[2:] for r in loud])
    z = (z - z.mean(0)) / z.std(0)
    assert got["b"].importance == pytest.approx(1 - np.corrcoef(z @ [0.9, 0.1], z[:, 0])[0, 1]) and got["a"].importance > 10 * got["b"].importance


def test_clusters_find_planted_groups(spark):
    rng = np.random.default_rng(4)
    rows = [(i, *(float(x) for x in rng.normal([(-5, 5), (0, 0), (5, -5)][i % 3], 0.1))) for i in range(60)]
    got = {r.team_id: r.cluster for r in TM.kmeans_labels(spark.createDataFrame(rows, "team_id long, off_z double, def_z double"), ["off_z", "def_z"], 3, "off_z").collect()}
    assert got == {i: 2 - i % 3 for i in range(60)}


def test_components_of_a_plane(spark):
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(2, 800))
    x = np.stack([a, b, a + b, a - b], axis=1)
    table = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    got = L.principal_components(spark, table, ["a", "b", "c", "d"]).collect()
    values = np.sort(np.linalg.eigvalsh(np.corrcoef(x.T)))[::-1]
    share = [r.explained_ratio for r in got]
    assert share[:2] == pytest.approx((values / 4)[:2], abs=1e-6) and sum(share[:2]) == pytest.approx(1, abs=1e-6)
    points = L.profile_map(table.withColumn("team_id", F.monotonically_increasing_id()).limit(50), "team_id", ["a", "b", "c", "d"]).toPandas().drop(columns="team_id").to_numpy()
    assert points.shape == (50, 2) and abs(np.corrcoef(points.T)[0, 1]) < 1e-6
