"""Forecasts from stated models against the same work done row by row in pandas."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from courtside.operators import teams as T
from courtside.plans import forecasts as PF
from courtside.plans import models as PM
from courtside.plans import players as PP
from courtside.plans import teams as PT


def known(x) -> float:
    return 0.0 if x is None or pd.isna(x) else float(x)


@pytest.fixture(scope="module")
def rated(spark, small_dir):
    return PP.ratings(spark, small_dir, keep_features=True).toPandas()


@pytest.fixture(scope="module")
def weights(small_dir):
    table = pd.read_parquet(f"{small_dir}/rating_model.parquet")
    return dict(zip(table["term"], table["weight"], strict=True))


def next_rating(row: dict, weights: dict[str, float]) -> float:
    return min(100.0, max(0.0, weights["intercept"] + sum(w * known(row[k]) for k, w in weights.items() if k != "intercept")))


def test_projected_seasons_follow_the_last_rated_one(spark, small_dir, rated, weights):
    first, want = rated["season"].min(), {}
    for player, rows in rated.dropna(subset="score_100").sort_values("season").groupby("player_id"):
        row = rows.iloc[-1].to_dict()
        row["prev_delta"] = row["score_100"] - rows["score_100"].iloc[-2] if len(rows) > 1 else None
        row["season_idx"] = row["season"] - first
        for h in range(1, 6):
            score = next_rating(row, weights)
            want[player, row["season"] + h] = ("projected", h, score)
            row |= {"prev_delta": score - row["score_100"], "score_100": score, "age": row["age"] + 1, "exp": row["exp"] + 1, "season_idx": row["season_idx"] + 1}
        want |= {(player, s): ("rated", 0, x) for s, x in zip(rows["season"], rows["score_100"], strict=True)}
    got = PF.projection_trajectory(spark, small_dir).collect()
    assert len(got) == len(want)
    for r in got:
        kind, horizon, score = want[r["player_id"], r["season"]]
        assert (r["kind"], r["horizon"]) == (kind, horizon)
        assert r["score"] == pytest.approx(score, abs=1e-8)


def test_rating_backtest_agrees_with_each_forecast_alone(spark, small_dir, rated, weights):
    got = PF.forecast_backtest(spark, small_dir).toPandas().set_index(["method", "season"])
    trend = PM.walk_forward_backtest(spark, small_dir).toPandas().set_index("season")
    pd.testing.assert_frame_equal(got.loc["trend"][["rmse", "r2"]].sort_index(), trend[["rmse", "r2"]].sort_index(), rtol=1e-6)
    assert (got.loc["moving_average"]["gain"].dropna().abs() < 1e-12).all()
    rows = rated.sort_values(["player_id", "season"])
    by_player = rows.groupby("player_id")["score_100"]
    rows = rows.assign(actual=by_player.shift(-1), prev_delta=by_player.diff(), season_idx=rows["season"] - rows["season"].min()).dropna(subset=["actual", "score_100"])
    rows["given"] = [next_rating(r, weights) for r in rows.to_dict("records")]
    for name, forecast in (("drift", rows["score_100"] + 2), ("given_model", rows["given"])):
        want = ((rows["actual"] - forecast) ** 2).groupby(rows["season"]).mean() ** 0.5
        assert got.loc[name]["rmse"].sort_index().tolist() == pytest.approx(want.sort_index().tolist())


def test_win_backtest_uses_only_earlier_games(spark, small_dir, tmp_path):
    """The stated models, and one made up here of values that a team profile derives or counts."""
    stated = pd.read_parquet(f"{small_dir}/win_models.parquet")
    own = pd.DataFrame({"model": "scores", "term": ["home_off_score", "away_def_score", "home_games", "away_games"], "weight": [0.02, -0.05, 0.01, -0.01]})
    pd.concat([stated, own]).to_parquet(tmp_path / "win_models.parquet")
    (tmp_path / "team_box.parquet").symlink_to(f"{small_dir}/team_box.parquet")
    small_dir = str(tmp_path)
    teams = PT.clean_teams(spark, small_dir)
    lines = teams.toPandas().sort_values(["team_id", "game_date", "game_id"])
    lines["fg3_rate"] = lines["fg3a"] / (lines["fga"] + T.EPS)
    stats = ["pts", "reb", "ast", "stl", "blk", "tov", "fg3m", "oreb", "plus_minus", "fg3_rate"]
    before = lines.groupby("team_id")[stats].transform(lambda x: x.expanding().mean().shift())
    before["off_score"] = before[["pts", "ast", "fg3m", "oreb"]].sum(axis=1, skipna=False)
    before["def_score"] = before[["reb", "stl", "blk"]].sum(axis=1, skipna=False) - before["tov"]
    before["games"] = lines.groupby("team_id").cumcount()
    profile = {k: r for k, r in zip(zip(lines["game_id"], lines["team_id"], strict=True), before.to_dict("records"), strict=True)}
    models = pd.read_parquet(f"{small_dir}/win_models.parquet").drop_duplicates()
    games, rows = T.matchup_set(teams).select("game_id", "season", "home_id", "away_id", "home_win").collect(), []
    for name, model in models.groupby("model"):
        for g in games:
            side = {"home": profile[g["game_id"], g["home_id"]], "away": profile[g["game_id"], g["away_id"]]}
            s = sum(w if t == "intercept" else w * known(side[t[:4]][t[5:]]) for t, w in zip(model["term"], model["weight"], strict=True))
            p = 1 / (1 + math.exp(-s))
            rows.append((name, g["season"], float((p >= 0.5) == g["home_win"]), (p - g["home_win"]) ** 2))
    want = pd.DataFrame(rows, columns=["model", "season", "accuracy", "brier"]).groupby(["model", "season"]).mean().sort_index()
    got = PF.win_model_backtest(spark, small_dir).toPandas().set_index(["model", "season"]).sort_index()
    pd.testing.assert_frame_equal(got[["accuracy", "brier"]], want, check_index_type=False, rtol=1e-6)


def test_each_player_stands_beside_one_other(spark, small_dir, rated):
    got = PF.compare_players(spark, small_dir).toPandas()
    assert not got.duplicated(["player_id", "role", "season"]).any()
    subject = got.groupby(["player_id", "role"])["subject_id"]
    assert (subject.nunique() == 1).all()
    subjects = subject.first().unstack()
    assert (subjects["player"] == subjects.index).all() and (subjects["peer"] != subjects["player"]).all()
    scores = rated.dropna(subset="score_100").set_index(["player_id", "season"])["score_100"]
    both = got.set_index(["subject_id", "season"])["score_100"]
    assert both.tolist() == pytest.approx(scores.loc[both.index].tolist())
    assert len(got) == sum(len(scores.loc[s]) for s in subjects.to_numpy().ravel().tolist())
