"""Options of the report jobs against pandas."""

from __future__ import annotations

import pytest

from courtside.plans import linkage as PL
from courtside.plans import players as PP
from courtside.plans import reports as PR
from courtside.plans import teams as PT


def test_box_stats_by_position_and_result(spark, small_dir):
    games = PP.clean_games(spark, small_dir).select("win", "pts").toPandas()
    want = games.assign(result=games["win"].map({1: "W", 0: "L"})).groupby("result")["pts"].median().to_dict()
    assert {r["group_value"]: r["median"] for r in PR.box_stats(spark, small_dir, "pts", "result").collect()} == want
    feats = PP.features(spark, small_dir).select("player_id", "season", "pts_mean").toPandas()
    rosters = PP.rosters(spark, small_dir).select("player_id", "season", "position").toPandas()
    want = feats.merge(rosters).groupby("position")["pts_mean"].quantile(0.75).to_dict()
    assert {r["group_value"]: r["q3"] for r in PR.box_stats(spark, small_dir, group="position").collect()} == pytest.approx(want)


def test_season_summary_of_win_rates(spark, small_dir):
    want = PT.team_records(spark, small_dir).toPandas().groupby("season")["win_rate"].mean().to_dict()
    assert {r["season"]: r["mean"] for r in PR.season_summary(spark, small_dir, "win_rate").collect()} == pytest.approx(want)


def test_seasons_without_outside_metrics(spark, small_dir):
    have = {r["season"] for r in PL.external_metrics_link(spark, small_dir).select("season").distinct().collect()}
    missing = {r["season"] for r in PR.missing_seasons(spark, small_dir, 1990, 2030, "external_metrics").collect()}
    assert missing == set(range(1990, 2031)) - have
