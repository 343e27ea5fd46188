"""Model searches on planted rows: the label follows two of three features. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from courtside.ml import prep as M
from courtside.plans import team_models as TM
from courtside.plans import tuning as TU

FEATURES = ["a", "b", "c"]
NOISE = 0.5


@pytest.fixture()
def planted(spark, monkeypatch):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 3))
    y = 50 + 5 * x[:, 0] - 3 * x[:, 1] + NOISE * rng.normal(size=500)
    rows = [(i, 2000 + i % 9, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))]
    table = spark.createDataFrame(rows, "player_id long, season int, a double, b double, c double, target_next double")
    monkeypatch.setattr(M, "MODEL_FEATURES", FEATURES)
    monkeypatch.setattr(TU.PM, "split_train", lambda *_: (table.where("player_id < 400"), table.where("player_id >= 400")))
    return table


def test_ridge_search_matches_a_plain_cross_validation(spark, planted):
    got = {r.alpha: r for r in TU.grid_search_ridge(spark, "", [0.01, 10.0, 1000.0]).collect()}
    rows = M.fold_column(planted.where("player_id < 400"), ["player_id", "season"], 5, 42).toPandas()
    for alpha, found in got.items():
        errors = []
        for k in range(5):
            train, test = rows[rows.fold != k], rows[rows.fold == k]
            mean, sd = train[FEATURES].mean(), train[FEATURES].std(ddof=0)
            z = (train[FEATURES] - mean) / sd
            w = np.linalg.solve(z.T @ z + alpha * np.eye(3), z.T @ (train.target_next - train.target_next.mean()))
            miss = test.target_next - train.target_next.mean() - ((test[FEATURES] - mean) / sd).to_numpy() @ w
            errors.append(np.sqrt((miss**2).mean()))
        assert found.mean_rmse == pytest.approx(np.mean(errors)) and found.folds == 5
    assert [r.alpha for r in got.values() if r.best] == [min(got, key=lambda a: got[a].mean_rmse)] != [1000.0]


def test_kernel_and_stacked_models_follow_the_label(spark, planted):
    assert TU.kernel_regressor(spark, "").first().r2 > 0.9
    stacked = TU.stack_models(spark, "", folds=2).first()
    assert stacked.rmse < 1.3 * NOISE and stacked.n == 100


def test_wins_are_explained_by_the_planted_statistic(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i % 30, f"g{i}", *map(float, rng.normal(100, 10, len(TU.DRIVER_STATS)))) for i in range(900)]
    teams = spark.createDataFrame(rows, f"team_id long, game_id string, {', '.join(f'{s} double' for s in TU.DRIVER_STATS)}").withColumn("win", (F.col("reb") > 100).cast("int"))
    monkeypatch.setattr(TU.PT, "clean_teams", lambda *_: teams)
    top = [r for r in TU.win_drivers(spark, "").collect() if r.rank == 1]
    assert {(r.model, r.feature) for r in top} == {("logistic", "reb"), ("forest", "reb")} and all(r.test_accuracy > 0.9 for r in top)


def test_win_rates_are_predicted_better_than_by_their_mean(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i, 2000 + i % 5, float(m / 40 + 0.5), *map(float, rng.normal(size=6)), float(m)) for i, m in enumerate(rng.uniform(-15, 15, 400))]
    names = ", ".join(f"{s} double" for s in TM.WIN_RATE_FEATURES)
    monkeypatch.setattr(TM, "team_seasons", lambda *_: spark.createDataFrame(rows, f"team_id long, season int, win_rate double, {names}"))
    mse = {r.model: r.mse for r in TM.win_rate_model(spark, "").collect()}
    assert mse["forest"] < 0.1 * mse["train_mean"]
