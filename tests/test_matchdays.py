"""Strengths, score forecasts, forecasts of whole seasons and checks of links. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.plans import linkage, matchdays
from courtside.plans import teams as PT

RESULTS = "season int, home_id long, away_id long, home_pts long, away_pts long"


def test_strengths_are_the_least_penalised_squares(spark):
    rng = np.random.default_rng(1)
    rows = [(2000 + i % 2, *map(int, rng.choice([3, 5, 8, 9], 2, replace=False)), *map(int, rng.integers(80, 120, 2))) for i in range(60)]
    found = {(r.season, r.team_id): r for r in matchdays.strengths(spark.createDataFrame(rows, RESULTS)).collect()}
    for season in (2000, 2001):
        own = [r[1:] for r in rows if r[0] == season]
        teams = sorted({t for r in own for t in r[:2]})
        n = len(teams)
        a, y = [], []
        for home, away, home_pts, away_pts in own:
            for attack, defence, edge, pts in ((home, away, 1, home_pts), (away, home, 0, away_pts)):
                line = np.zeros(2 * n + 2)
                line[[teams.index(attack), n + teams.index(defence), -2, -1]] = 1, -1, 1, edge
                a.append(line)
                y.append(pts)
        penalty = np.eye(2 * n, 2 * n + 2)
        x = np.linalg.lstsq(np.vstack([a, penalty]), np.r_[y, np.zeros(2 * n)], rcond=None)[0]
        for i, team in enumerate(teams):
            r = found[season, team]
            assert (r.attack, r.defence, r.base, r.home_edge) == pytest.approx((x[i], x[n + i], x[-2], x[-1]))
            assert r.games == sum(team in g[:2] for g in own) and r.net == pytest.approx(r.attack + r.defence)


def test_fixture_margins_mirror_each_other(spark, mid_dir):
    scores = [r for r in matchdays.fixture_scores(spark, mid_dir).collect()]
    known = {(r.home_id, r.away_id): r for r in scores if r.margin is not None}
    season = PT.game_results(spark, mid_dir).agg(F.max("season")).first()[0]
    edge = matchdays.team_strengths(spark, mid_dir).where(F.col("season") == season).first().home_edge
    returned = [(known[k], known[k[::-1]]) for k in known if k[::-1] in known]
    assert known and all(a.margin + b.margin == pytest.approx(2 * edge) for a, b in returned)
    assert all(r.margin is None for r in scores if r.home_id is None or r.away_id is None or r.home_id == r.away_id)


def test_seasons_are_forecast_from_earlier_ones(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(900):
        form = float(rng.normal())
        rows.append((f"g{i:04}", 2000 + i // 300, i % 300 > 280 and 1 or 0, form, None if i % 7 == 0 else -form, 2, None, 50.0, 50.0, int(form + 0.3 * rng.normal() > 0)))
    schema = "game_id string, season int, playoff int, home_form double, away_form double, home_rest int, away_rest int, home_talent double, away_talent double, home_win int"
    games = spark.createDataFrame(rows, schema)
    found = {r.game_id: r for r in matchdays.forecast_seasons(games, str(tmp_path / "a")).collect()}
    earlier = {r.game_id: r for r in matchdays.forecast_seasons(games.where("season < 2002"), str(tmp_path / "b")).collect()}
    assert {r.season for r in found.values()} == {2001, 2002} and len(found) == 600
    assert all(found[k].proba == pytest.approx(r.proba, abs=1e-6) for k, r in earlier.items())
    assert np.mean([r.pred == r.home_win for r in found.values()]) > 0.85
    assert all(r.baseline == pytest.approx(np.mean([x[-1] for x in rows if x[1] < r.season])) for r in found.values())


def test_links_are_checked_against_the_box_scores(spark, tmp_path):
    cells = [("Ann Lee", "AAA"), ("Bo Ray", "BBB"), ("Cy Fox", "CCC"), ("Ann Lee", "TOT")]
    body = "".join(f"<tr><td>{n}</td><td>{t}</td><td>1</td><td>1</td></tr>" for n, t in cells)
    html = f"<table><thead><tr><th>Player</th><th>Tm</th><th>WS</th><th>VORP</th></tr></thead><tbody>{body}</tbody></table>"
    spark.createDataFrame([(1, 2011, "u", html, None)], "page_id long, end_year int, url string, html string, fetched_at timestamp").write.parquet(f"{tmp_path}/stat_pages.parquet")
    spark.createDataFrame([], "alias_norm string, target_norm string").write.parquet(f"{tmp_path}/name_aliases.parquet")
    lines = [(1, "Ann Lee", "AAA"), (2, "Bo Ray", "XXX"), (3, "Bo Ray Jr.", "BBB"), (4, "Cy Fox", "DDD")]
    games = spark.createDataFrame([(p, n, t, f"g{p}") for p, n, t in lines], "player_id long, player_name string, team_abbreviation string, game_id string")
    missing = {c: F.lit(None).cast(k) for c, k in (("plus_minus", "double"), ("min", "double"), ("game_date", "string"), ("matchup", "string"), ("wl", "string"), ("team_id", "long"))}
    counts = {c: F.lit(0).cast("long") for c in matchdays.G.COUNTS}
    games.withColumns({"season_id": F.lit("22010"), "ingested_at": F.lit("2011-01-01").cast("timestamp")} | missing | counts).write.parquet(f"{tmp_path}/player_box.parquet")
    (r,) = linkage.link_check(spark, str(tmp_path)).collect()
    assert (r.season, r.match_method, r.linked, r.confirmed, r.namesake, r.unexplained, r.confirmed_share) == (2010, "exact", 4, 2, 1, 1, 0.5)
