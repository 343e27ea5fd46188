"""Runs that build and publish every curated table of a folder.

``refresh_all_tables`` goes from landed player and team lines, rosters and stat pages
to the player serving table, ``refresh_team_tables`` from team lines to forecasts of
upcoming fixtures, and ``publish_ratings`` rates only seasons whose features are
complete enough. Each table is built from the stored ones before it and published in
one step, so a stopped run leaves every table readable and a repeated one completes it.
Each run returns how many rows of which season it stored.

``update_player_seasons`` brings stored player seasons up to date from newly collected
lines and rewrites only the seasons that these touch.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import columns as C
from courtside.ml import regression as RG
from courtside.ml import win_models as WM
from courtside.operators import careers as K
from courtside.operators import games as G
from courtside.operators import linkage as L
from courtside.operators import players as P
from courtside.operators import rating as R
from courtside.operators import teams as T
from courtside.plans import models as PM
from courtside.plans import serving as SV
from courtside.plans import team_models as TM
from courtside.session import materialize, scratch_path
from courtside.sources import sinks as S
from courtside.sources.tables import read_table

PLAYER_TABLES = ["player_game", "team_game", "roster", "player_season", "ratings", "training_set", "external_metrics", "projections", "player_mart"]
TEAM_TABLES = ["team_game", "team_profile", "team_style", "matchup", "pair_prediction", "fixture_forecast"]


def stored_rows(spark: SparkSession, out: str, tables: list[str]) -> DataFrame:
    """``table_name, season, row_count`` of the published tables; season is NULL where a table has none."""
    counts = []
    for name in tables:
        table = S.read_published(spark, f"{out}/{name}")
        season = next((F.col(c) for c in ("season", "season_projected") if c in table.columns), F.lit(None))
        counts.append(table.groupBy(season.cast("int").alias("season")).count().select(F.lit(name).alias("table_name"), "season", F.col("count").alias("row_count")))
    return reduce(DataFrame.union, counts)


def refresh_player_games(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Publish the latest line of every player and game, and apart from them those that fail a rule.

    Only seasons with new or changed lines are written. Returns both kinds, as statistics use all lines.
    """
    lines = materialize(G.player_games_with_reason(read_table(spark, root, "player_box")))
    S.ingest_new_seasons(lines.where("reason IS NULL").select(*G.PLAYER_GAME_COLUMNS), f"{out}/player_game")
    S.publish(lines.where("reason IS NOT NULL").select(*G.PLAYER_GAME_COLUMNS, "reason"), f"{out}/player_game_quarantine")
    good, bad = (S.read_published(spark, f"{out}/{name}") for name in ("player_game", "player_game_quarantine"))
    return good.unionByName(bad.drop("reason"))


def refresh_team_games(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Publish the team lines, and those of games that lack a side once more apart; returns the stored lines."""
    S.ingest_new_seasons(G.with_completeness(G.distinct_team_lines(read_table(spark, root, "team_box"))).drop("_away"), f"{out}/team_game")
    stored = S.read_published(spark, f"{out}/team_game")
    S.publish(stored.where("complete = 0"), f"{out}/team_game_quarantine")
    return stored


def refresh_all_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and publish every table of the player side under ``out`` (by default a new scratch folder)."""
    out = out or scratch_path(spark, "tables")

    def put(name: str, df: DataFrame, by: str | None = "season") -> DataFrame:
        return S.publish(df, f"{out}/{name}", by)

    games = refresh_player_games(spark, root, out).where("season_type = 'regular'")
    teams = refresh_team_games(spark, root, out).where("season_type = 'regular'")
    roster = put("roster", P.ingest_rosters(read_table(spark, root, "roster_entries")))
    features = put("player_season", P.player_season_features(games, teams, roster, keep_extra=True))
    ratings = put("ratings", R.player_ratings(features))
    names = put("player_name", P.player_names(games), None)

    rated = features.drop("stl36", "blk36").join(ratings, ["player_id", "season"])
    rows = materialize(K.labelled_rows(rated, names))
    training = put("training_set", rows.where("target_next IS NOT NULL AND score_100 IS NOT NULL"))
    PM.store_model(spark, PM.fit_models(training)["ridge"].raw(), f"{out}/projection_model")
    model = PM.load_projection_model(spark, f"{out}/projection_model")
    projections = put("projections", RG.project_ratings(rows.where("score_100 IS NOT NULL"), *model), "season_projected")

    pages = L.extract_stat_table(read_table(spark, root, "stat_pages"))
    spelled = materialize(games.where("player_name IS NOT NULL").select("player_id", "player_name").distinct())
    linked = materialize(L.link_external_metrics(pages, spelled, read_table(spark, root, "name_aliases")))
    external = put("external_metrics", linked.select(*L.LINK_COLUMNS))
    put("unmatched_names", L.unmatched_names(linked), None)
    archetypes = put("player_archetypes", TM.archetypes(features))

    positions = roster.select("player_id", "season", "position")
    mart = SV.build_mart(features.select(*P.FEATURE_COLUMNS), names, read_table(spark, root, "franchises"), positions, ratings, archetypes, L.first_link_per_player_season(external), projections)
    S.write_csv(put("player_mart", mart), f"{out}/player_mart_csv")
    return stored_rows(spark, out, PLAYER_TABLES)


def refresh_team_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and publish every table of the team side under ``out`` (by default a new scratch folder)."""
    out = out or scratch_path(spark, "tables")

    def put(name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        return S.publish(df, f"{out}/{name}", by)

    teams = refresh_team_games(spark, root, out).where("season_type = 'regular'")
    profiles = put("team_profile", T.team_profiles(teams))
    put("team_style", T.team_styles(profiles))
    matchups = put("matchup", T.matchup_set(teams), "season")
    # Each run stores its models in a folder of their own, which the published reports name.
    folder = f"{out}/win_models/{uuid.uuid4().hex}"
    put("win_model_report", TM.store_win_models(TM.split_games(matchups), folder))
    pairs = put("pair_prediction", TM.score_pairs(teams, folder))
    fixtures = read_table(spark, root, "fixtures").dropDuplicates(["fixture_id"]).select("fixture_id", "home_team", "away_team")
    franchises = read_table(spark, root, "franchises")
    resolved = T.resolve_team(T.resolve_team(fixtures, "home_team", franchises, "home_id"), "away_team", franchises, "away_id")
    models = F.explode(F.array(*map(F.lit, WM.KINDS))).alias("model")
    asked = resolved.select("fixture_id", "home_id", "away_id", models)
    put("fixture_forecast", asked.join(pairs, ["model", "home_id", "away_id"], "left").select("fixture_id", "model", "home_id", "away_id", "proba", "pred"))
    return stored_rows(spark, out, TEAM_TABLES)


def publish_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rate and train on the seasons in which every rating feature has a value, and hold back the others.

    A season held back is no season at all for the ratings and labels of the others. The
    ratings, the training rows and the reasons are published under ``out``.
    """
    out = out or scratch_path(spark, "tables")
    games = G.clean_player_games(read_table(spark, root, "player_box"))
    teams = G.clean_team_games(read_table(spark, root, "team_box"))
    roster = P.ingest_rosters(read_table(spark, root, "roster_entries"))
    features = materialize(P.player_season_features(games, teams, roster, keep_extra=True))
    status = F.when(F.col("ok"), "published").otherwise("held_back").alias("status")
    seasons = S.publish(R.feature_coverage(features).select("season", status, "missing"), f"{out}/season_status", None)
    passing = features.join(F.broadcast(seasons.where("status = 'published'")), "season", "left_semi")
    ratings = S.publish(R.player_ratings(passing), f"{out}/ratings")
    rated = passing.drop("stl36", "blk36").join(ratings, ["player_id", "season"])
    training = S.publish(K.training_set(rated, P.player_names(games)), f"{out}/training_set")
    held = [t.groupBy("season").agg(F.count("score_100").alias(n)) for t, n in ((ratings, "rated"), (training, "training_rows"))]
    counted = seasons.join(held[0], "season", "left").join(held[1], "season", "left")
    return counted.select("season", "status", "missing", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("rated", "training_rows")])


SEASON_COLUMNS = ["player_id", "season", "gp", "pts_mean", "ts_pct", "pts36", "usage_rate"]


def _season_rows(lines: DataFrame) -> DataFrame:
    return P.season_stats(P.team_season_sums(lines)).select(*SEASON_COLUMNS)


def add_player_lines(raw: DataFrame, out: str) -> DataFrame:
    """Bring the player seasons stored under ``out`` up to date from newly collected lines.

    ``raw`` has the lines in any order, with copies and corrections. The latest line of
    each player and game is kept beside the statistics, so only stored seasons that a new
    line falls in are read and written, and only player-seasons with a new line are
    computed. Returns each of these before and after.
    """
    spark = raw.sparkSession
    new = materialize(G.parse_player_lines(raw.where(C.is_regular("season_id"))))
    keys, season = ["player_id", "game_id"], ["player_id", "season"]
    touched = materialize(new.groupBy(*season).agg(F.countDistinct("game_id", "ingested_at").alias("new_lines")))
    seasons = [r.season for r in touched.select("season").distinct().collect()]
    lines, rows = (S.read_published(spark, f"{out}/{name}", seasons) for name in ("lines", "player_season"))
    if lines is None:
        lines, rows = new.limit(0), _season_rows(new.limit(0))
    before = materialize(rows)
    latest = materialize(G.latest_version(lines.unionByName(new), keys))
    changed = _season_rows(latest.join(touched, season, "left_semi"))
    after = before.join(touched, season, "left_anti").unionByName(changed)
    # The lines come first: if the run stops between, its repeat still finds the statistics as they were.
    S.publish(latest, f"{out}/lines", replaced=seasons)
    S.publish(after, f"{out}/player_season", replaced=seasons)
    now = S.read_published(spark, f"{out}/player_season")
    was = before.select(*season, F.col("gp").alias("gp_before"), F.col("pts_mean").alias("pts_mean_before"))
    return touched.join(was, season, "left").join(now, season).select(
        *season, "new_lines", "gp_before", "gp", "pts_mean_before", "pts_mean", "ts_pct", "pts36", "usage_rate"
    )


def update_player_seasons(spark: SparkSession, root: str, since: str = "2023-10-01 00:00:00") -> DataFrame:
    """Store the player seasons as known at ``since``, then add the lines collected from then on."""
    out = scratch_path(spark, "player-seasons")
    raw = read_table(spark, root, "player_box")
    late = F.col("ingested_at") >= F.lit(since).cast("timestamp")
    add_player_lines(raw.where(~late), out)
    return add_player_lines(raw.where(late), out)
