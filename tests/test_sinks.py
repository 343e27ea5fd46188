"""Published tables change in one step, and runs that build them can be stopped and repeated."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from courtside.operators import games as G
from courtside.operators import players as P
from courtside.plans import linkage, models, pipelines, players, serving, team_models, teams
from courtside.sources import sinks as K
from courtside.sources.tables import read_table
from courtside.streaming import ingest

from tests.compare import rows_of, same_rows

SCHEMA = "id int, season int, v int"


def stop(*_):
    raise RuntimeError("stopped")


def test_publishing_replaces_only_the_seasons_named(spark, tmp_path):
    path = str(tmp_path / "table")

    def put(rows, replaced):
        return rows_of(K.publish(spark.createDataFrame(rows, SCHEMA), path, replaced=replaced))

    first = [(1, 2000, 1), (2, 2001, 2), (3, None, 3)]
    assert K.read_published(spark, path) is None
    assert put(first, None) == rows_of(spark.createDataFrame(first, SCHEMA))
    assert put([(4, 2000, 4)], [2000, None]) == [(2, 2001, 2), (4, 2000, 4)]
    assert put([], [2001]) == [(4, 2000, 4)]
    assert put([(5, 2002, 5)], None) == [(5, 2002, 5)]
    assert put([], None) == [] and K.read_published(spark, path).columns == ["id", "season", "v"]


def test_a_stopped_run_leaves_the_old_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    K.publish(spark.createDataFrame([(1, 2000, 1)], SCHEMA), path)
    new = spark.createDataFrame([(1, 2000, 2), (2, 2001, 2)], SCHEMA)
    with monkeypatch.context() as m:
        m.setattr(K, "_switch", stop)
        with pytest.raises(RuntimeError):
            K.publish(new, path)
    assert rows_of(K.read_published(spark, path)) == [(1, 2000, 1)]
    assert rows_of(K.publish(new, path)) == [(1, 2000, 2), (2, 2001, 2)]


def test_two_writers_never_overwrite_each_other(spark, tmp_path, monkeypatch):
    path, table = str(tmp_path / "table"), spark.createDataFrame([(1, 2000, 1)], SCHEMA)
    stale = K._latest(spark, path)
    K.publish(table, path)
    monkeypatch.setattr(K, "_latest", lambda *_: stale)
    with pytest.raises(Exception, match="exist"):
        K.publish(table.withColumn("v", F.lit(9)), path)
    monkeypatch.undo()
    assert rows_of(K.read_published(spark, path)) == [(1, 2000, 1)]


def test_ingest_writes_only_new_and_changed_seasons(spark, tmp_path):
    path = str(tmp_path / "games")
    games = spark.createDataFrame([(i, 2000 + i % 3, i) for i in range(30)], SCHEMA)
    assert K.ingest_new_seasons(games.where("season <> 2001"), path) and K.ingest_new_seasons(games, path) == [2001]
    assert K.ingest_new_seasons(games.repartition(5), path) == []
    changed = games.withColumn("v", F.when(F.col("id") == 2, 99).otherwise(F.col("v")))
    assert K.ingest_new_seasons(changed, path) == [2002]
    assert rows_of(K.read_published(spark, path)) == rows_of(changed)


def test_a_stream_stopped_in_mid_write_loses_nothing(spark, small_dir, tmp_path, monkeypatch):
    """The first micro-batch is published, the second is stopped before the switch and then repeated."""
    raw = read_table(spark, small_dir, "player_box")
    late = F.pmod(F.xxhash64("player_id", "game_id", "ingested_at"), F.lit(2)) == 1
    for i, part in enumerate((~late, late)):
        raw.where(part).coalesce(1).write.parquet(str(tmp_path / f"staged-{i}"))
    landing = tmp_path / "landing"
    landing.mkdir()
    os.rename(tmp_path / "staged-0", landing / "player_box-0.parquet")
    run = [spark, str(landing), *(str(tmp_path / x) for x in ("games", "quarantine", "checkpoint"))]
    ingest.run_player_games(*run)
    os.rename(tmp_path / "staged-1", landing / "player_box-1.parquet")
    before = rows_of(K.read_published(spark, run[2]))
    with monkeypatch.context() as m:
        m.setattr(K, "_switch", stop)
        with pytest.raises(Exception, match="stopped"):
            ingest.run_player_games(*run)
    assert rows_of(K.read_published(spark, run[2])) == before
    ingest.run_player_games(*run)
    want = G.ingest_player_games(raw)
    assert same_rows(rows_of(K.read_published(spark, run[2]).select(*want.columns)), rows_of(want))


def test_refresh_builds_the_tables_of_the_queries(spark, small_dir, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    switch = K._switch
    with monkeypatch.context() as m:
        m.setattr(K, "_switch", lambda s, path, listed: stop() if path.endswith("training_set") else switch(s, path, listed))
        with pytest.raises(RuntimeError):
            pipelines.refresh_all_tables(spark, small_dir, out)
    report = rows_of(pipelines.refresh_all_tables(spark, small_dir, out))
    queries = {
        "player_game": players.ingest_player_games, "team_game": players.ingest_team_games, "roster": players.ingest_rosters,
        "player_season": players.player_season_features, "ratings": players.player_ratings, "training_set": players.training_set,
        "external_metrics": linkage.external_metrics_link, "projections": models.rating_projections, "player_mart": serving.player_mart,
        "player_archetypes": team_models.player_archetypes, "unmatched_names": linkage.unmatched_names,
    }
    stored = {name: K.read_published(spark, f"{out}/{name}") for name in queries}
    for name, query in queries.items():
        want = query(spark, small_dir)
        assert same_rows(rows_of(stored[name].select(*want.columns)), rows_of(want), tol=1e-6), name
    assert {r[0] for r in report} == set(pipelines.PLAYER_TABLES)
    assert sum(r[2] for r in report if r[0] == "player_mart") == stored["player_mart"].count()
    assert K.read_published(spark, f"{out}/team_game_quarantine").count() == stored["team_game"].where("complete = 0").count()
    assert spark.read.option("header", True).csv(f"{out}/player_mart_csv").count() == stored["player_mart"].count()
    assert rows_of(pipelines.refresh_all_tables(spark, small_dir, out)) == report


def test_team_refresh_scores_pairs_with_the_stored_models(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    report = {(r[0], r[1]): r[2] for r in pipelines.refresh_team_tables(spark, small_dir, out).collect()}
    assert {n for n, _ in report} == set(pipelines.TEAM_TABLES)
    pairs = K.read_published(spark, f"{out}/pair_prediction")
    active = teams.clean_teams(spark, small_dir)
    n = active.where(F.col("season") == active.agg(F.max("season")).first()[0]).select("team_id").distinct().count()
    assert report["pair_prediction", None] == 4 * n * (n - 1) == pairs.dropDuplicates(["model", "home_id", "away_id"]).count()
    assert pairs.where("proba IS NULL OR proba < 0 OR proba > 1 OR pred <> int(proba > 0.5)").count() == 0
    assert pairs.where("model = 'knn' AND abs(proba * 5 - round(proba * 5)) > 1e-9").count() == 0
    folder = K.read_published(spark, f"{out}/win_model_report").first().model_path.rsplit("/", 1)[0]
    assert same_rows(rows_of(team_models.score_pairs(active, folder)), rows_of(pairs), tol=1e-9)
    fixtures = read_table(spark, small_dir, "fixtures").select("fixture_id").distinct().count()
    assert report["fixture_forecast", None] == 4 * fixtures


def test_ratings_hold_back_incomplete_seasons(spark, small_dir, tmp_path):
    """One season's rosters are taken away, so that its players have no height."""
    root = str(tmp_path)
    for name in ("player_box", "team_box", "roster_entries"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (rows.where("season <> '2010-11'") if name == "roster_entries" else rows).write.parquet(f"{root}/{name}.parquet")
    report = {r.season: r for r in pipelines.publish_ratings(spark, root, f"{root}/out").collect()}
    held = report[2010]
    assert (held.status, held.missing, held.rated, held.training_rows) == ("held_back", ["age", "bmi", "exp", "height_cm"], 0, 0)
    whole = players.player_ratings(spark, small_dir).where("season <> 2010")
    stored = K.read_published(spark, f"{root}/out/ratings")
    assert same_rows(rows_of(stored), rows_of(whole), tol=1e-6)
    assert all(r.status == "published" for s, r in report.items() if s != 2010) and report[max(report)].training_rows == 0
    labels = {(r.player_id, r.season): r.target_next for r in K.read_published(spark, f"{root}/out/training_set").collect()}
    scores = {(r.player_id, r.season): r.score_100 for r in stored.collect()}
    following = [(p, s) for p, s in labels if s == 2009 and (p, 2011) in scores]
    assert following and all(labels[k] == pytest.approx(scores[k[0], 2011]) for k in following)


def test_player_seasons_are_updated_like_a_rebuild(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "player_box")
    whole = rows_of(P.season_stats(P.team_season_sums(G.clean_player_games(raw))).select(*pipelines.SEASON_COLUMNS))
    for since in ("2005-03-01", "2023-10-01"):
        out, late = str(tmp_path / since), F.col("ingested_at") >= F.lit(since).cast("timestamp")
        # Corrections can also arrive before the lines that they correct.
        pipelines.add_player_lines(raw.where(late), out)
        report = pipelines.add_player_lines(raw.where(~late), out)
        assert report.where("gp IS NULL OR new_lines < 1").count() == 0
        assert same_rows(rows_of(K.read_published(spark, f"{out}/player_season")), whole, tol=1e-9)
        again = pipelines.add_player_lines(raw.where(~late), out)
        assert again.where("gp <> gp_before OR abs(pts_mean - pts_mean_before) > 1e-9").count() == 0
