"""Team strength, absences and what was known before each game.

Jobs over a folder of raw tables, like the other plans: ratings of attack and defence
adjusted for opponents, score forecasts of fixtures from them, results with and without
a player, shots in clutch time, features of a game from earlier games only, and
forecasts of each season by a model of the seasons before it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.ml import pipelines as MP
from courtside.ml.neighbors import knn
from courtside.operators import games as G
from courtside.operators import sequences as SQ
from courtside.operators import teams as T
from courtside.operators.rating import attach_scalar
from courtside.plans import players as PP
from courtside.plans import teams as PT
from courtside.session import in_fixed_order, materialize, scratch_path, side_by_side
from courtside.sources.sinks import publish
from courtside.sources.tables import read_table

SIMILAR_FEATURES = ["pts_mean", "reb_mean", "ast_mean", "plus_minus_mean", "avail", "height_cm", "bmi", "age"]
PREGAME_FEATURES = ["playoff", *[f"{side}_{x}" for x in ("form", "rest", "talent") for side in ("home", "away")]]


# --- strengths ------------------------------------------------------------------

def _solve_season(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least squares with a penalty on attacks and defences, from sums per pair of teams.

    A season's pairs grow with its teams, not with the table.
    """
    teams = np.unique(pairs[["home_id", "away_id"]])
    n = len(teams)
    gram, right = np.zeros((2 * n + 2, 2 * n + 2)), np.zeros(2 * n + 2)
    gram[range(2 * n), range(2 * n)] = 1
    home, away = (np.searchsorted(teams, pairs[c]) for c in ("home_id", "away_id"))
    for attack, defence, edge, total in ((home, away, 1, pairs.home_pts), (away, home, 0, pairs.away_pts)):
        terms = [(attack, 1), (n + defence, -1), (np.full(len(pairs), 2 * n), 1), (np.full(len(pairs), 2 * n + 1), edge)]
        for i, a in terms:
            np.add.at(right, i, a * total)
            for j, b in terms:
                np.add.at(gram, (i, j), a * b * pairs.games)
    x = np.linalg.solve(gram, right)
    games = np.bincount(home, pairs.games, n) + np.bincount(away, pairs.games, n)
    out = {"season": pairs.season.iloc[0], "team_id": teams, "games": games.astype(int), "attack": x[:n], "defence": x[n : 2 * n], "net": x[:n] + x[n : 2 * n]}
    return pd.DataFrame(out | {"base": x[-2], "home_edge": x[-1]})


def strengths(results: DataFrame) -> DataFrame:
    """Attack and defence of each team and season, adjusted for opponents and home advantage.

    Points are explained by a base, the home side's edge, the attack of one team and
    the defence of the other, with squared attacks and defences added to the squared
    errors. Games are summed up per pair of teams first.
    """
    pairs = results.groupBy("season", "home_id", "away_id").agg(F.count(F.lit(1)).alias("games"), F.sum("home_pts").alias("home_pts"), F.sum("away_pts").alias("away_pts"))
    schema = "season int, team_id long, games long, attack double, defence double, net double, base double, home_edge double"
    return pairs.groupBy("season").applyInPandas(_solve_season, schema)


def team_strengths(spark: SparkSession, root: str) -> DataFrame:
    return strengths(PT.game_results(spark, root))


def fixture_scores(spark: SparkSession, root: str) -> DataFrame:
    """Expected points of both sides of every fixture, from the strengths of the latest season; also published."""
    results = materialize(PT.game_results(spark, root))
    latest = strengths(results.join(results.agg(F.max("season").alias("season")), "season", "left_semi"))
    latest = materialize(latest)
    franchises = read_table(spark, root, "franchises")
    fixtures = read_table(spark, root, "fixtures").dropDuplicates(["fixture_id"]).select("fixture_id", "home_team", "away_team")
    asked = T.resolve_team(T.resolve_team(fixtures, "home_team", franchises, "home_id"), "away_team", franchises, "away_id")
    home = latest.select(F.col("team_id").alias("home_id"), "base", "home_edge", F.col("attack").alias("h_attack"), F.col("defence").alias("h_defence"))
    away = latest.select(F.col("team_id").alias("away_id"), F.col("attack").alias("a_attack"), F.col("defence").alias("a_defence"))
    both = asked.join(F.broadcast(home), "home_id", "left").join(F.broadcast(away), "away_id", "left")
    apart = F.col("home_id") != F.col("away_id")
    home_pts = F.when(apart, F.expr("base + home_edge + h_attack - a_defence"))
    away_pts = F.when(apart, F.expr("base + a_attack - h_defence"))
    scores = both.select("fixture_id", "home_id", "away_id", home_pts.alias("home_pts"), away_pts.alias("away_pts"), (home_pts - away_pts).alias("margin"))
    return publish(scores, scratch_path(spark, "fixture-scores"), None)


# --- absences and clutch time ---------------------------------------------------

def took_part(spark: SparkSession, root: str) -> DataFrame:
    """``player_id, game_id, team_id`` by the latest version of each line; no minutes recorded counts, zero doesn't."""
    lines = read_table(spark, root, "player_box").select("player_id", "game_id", "team_id", "min", "ingested_at")
    latest = G.latest_version(lines, ["player_id", "game_id"])
    return latest.where(F.coalesce(F.col("min") != 0, F.lit(True))).select("player_id", "game_id", "team_id")


def absence_impact(spark: SparkSession, root: str) -> DataFrame:
    """Each team's mean margin with and without a player, between the player's first and last game of the season.

    Games without the player are never spelled out: they are the team's games in that
    span, taken from running totals, less those with the player.
    """
    games = PT.game_results(spark, root)
    sides = [games.select("game_id", "season", "game_date", F.col(f"{s}_id").alias("team_id"), (F.col("margin") * sign).alias("margin")) for s, sign in (("home", 1), ("away", -1))]
    order = Window.partitionBy("season", "team_id").orderBy("game_date", "game_id")
    running = reduce(DataFrame.union, sides).withColumns({"place": F.row_number().over(order), "total": F.sum("margin").over(order.rowsBetween(Window.unboundedPreceding, 0))})
    first, last = (f(F.struct("place", "total", "margin")) for f in (F.min, F.max))
    spans = took_part(spark, root).join(running, ["game_id", "team_id"]).groupBy("player_id", "season", "team_id").agg(
        F.count(F.lit(1)).alias("games_with"), F.sum("margin").alias("_with"), first.alias("f"), last.alias("l")
    )
    missed = F.expr("l.place - f.place + 1 - games_with")
    with_, without = F.col("_with") / F.col("games_with"), F.try_divide(F.expr("l.total - f.total + f.margin - _with"), missed)
    return spans.select(
        "player_id", "season", "team_id", "games_with", missed.cast("long").alias("games_without"),
        with_.alias("margin_with"), without.alias("margin_without"), (with_ - without).alias("impact"),
    )


def clutch_shooting(spark: SparkSession, root: str) -> DataFrame:
    """Each player's points from the field beside what the league makes of the same shots, in clutch time and otherwise."""
    shots = read_table(spark, root, "shot_chart").dropDuplicates(["game_id", "game_event_id"])
    late = (F.col("period") >= 4) & (F.col("minutes_remaining") * 60 + F.col("seconds_remaining") <= 300)
    kinds = shots.groupBy(
        "player_id", F.when(late, "clutch").otherwise("other").alias("situation"), F.coalesce("shot_zone_basic", F.lit("")).alias("zone"), "shot_type"
    ).agg(F.count(F.lit(1)).alias("attempts"), F.sum("shot_made_flag").alias("made"))
    kinds = materialize(kinds.withColumn("worth", F.when(F.col("shot_type").startswith("3PT"), 3).otherwise(2)))
    league = kinds.groupBy("zone", "shot_type").agg((F.sum("made") / F.sum("attempts")).alias("rate"))
    out = kinds.join(F.broadcast(league), ["zone", "shot_type"]).groupBy("player_id", "situation").agg(
        F.sum("attempts").alias("attempts"), F.sum("made").alias("made"), F.sum(F.expr("made * worth")).alias("points"),
        F.sum(F.expr("attempts * worth * rate")).alias("expected_points"),
    )
    return out.withColumn("gain", F.col("points") - F.col("expected_points"))


# --- similar players --------------------------------------------------------------

def similar_players(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each player-season the ``k`` other players whose most alike season comes closest."""
    rows = PP.features(spark, root).select("player_id", "season", *[F.col(f).cast("double").alias(f) for f in SIMILAR_FEATURES])
    rows = materialize(rows)
    means = rows.groupBy("season").agg(*[F.avg(f).alias(f"_m_{f}") for f in SIMILAR_FEATURES])
    filled = rows.join(F.broadcast(means), "season").select("player_id", "season", *[F.coalesce(f, f"_m_{f}").alias(f) for f in SIMILAR_FEATURES]).dropna()
    league = filled.agg(*[F.struct(F.avg(f).alias("m"), F.nullif(F.stddev_pop(f), F.lit(0.0)).alias("s")).alias(f"_{f}") for f in SIMILAR_FEATURES])
    z = [F.coalesce((F.col(f) - F.col(f"_{f}.m")) / F.col(f"_{f}.s"), F.lit(0.0)).alias(f) for f in SIMILAR_FEATURES]
    points = materialize(attach_scalar(filled, league).select("player_id", "season", *z, F.struct("player_id", "season").alias("who")))
    found = knn(points, points.withColumnRenamed("who", "asked"), SIMILAR_FEATURES, k, "season", "asked", ["player_id"], group="player_id", query_group="player_id")
    return found.select("asked.player_id", "asked.season", "rank", F.col("player_id").alias("similar_id"), F.col("season").alias("similar_season"), "distance")


# --- before the game --------------------------------------------------------------

def pregame_features(spark: SparkSession, root: str) -> DataFrame:
    """Every complete game with both sides' form, rest and talent as known before it, and the result.

    Form is the mean margin of a side's last five games, rest the days since its last
    game of the season, and talent the mean rating, in the season before, of the players
    who took part in its last game.
    """
    teams = materialize(G.with_completeness(G.distinct_team_lines(read_table(spark, root, "team_box"))).where("complete = 1"))
    other = teams.select("game_id", F.col("team_id").alias("_other"), F.col("pts").alias("_against"))
    sides = teams.join(other, "game_id").where("team_id <> _other").select("game_id", "team_id", "season", "season_type", "game_date", "is_home", (F.col("pts") - F.col("_against")).alias("margin"))
    game = F.struct("game_date", "game_id", "season")
    season = Window.partitionBy("team_id", "season").orderBy("game_date", "game_id")
    # The game before a season's first one comes from a table of one row per team and season.
    ends = sides.groupBy("team_id", "season").agg(F.max(game).alias("end"))
    ends = ends.select("team_id", "season", F.lag("end").over(Window.partitionBy("team_id").orderBy("season")).alias("end"))
    form = SQ.trailing_means(sides, "team_id", "season", ["game_date", "game_id"], {"form": ("margin", False)}, 5).select("team_id", "game_id", "form")
    known = sides.withColumn("last", F.lag(game).over(season)).join(ends, ["team_id", "season"]).join(form, ["team_id", "game_id"])
    known = materialize(known.withColumn("last", F.coalesce("last", "end")).drop("end"))
    ratings = PP.ratings(spark, root).where("score_100 IS NOT NULL").select("player_id", (F.col("season") + 1).alias("season"), "score_100")
    asked = known.select("game_id", "season", "team_id", F.col("last.game_id").alias("last_id")).where("last_id IS NOT NULL")
    played = took_part(spark, root).withColumnRenamed("game_id", "last_id")
    talent = asked.join(played, ["last_id", "team_id"]).join(ratings, ["player_id", "season"]).groupBy("game_id", "team_id").agg(F.avg("score_100").alias("talent"))
    rest = F.when(F.col("last.season") == F.col("season"), F.datediff("game_date", "last.game_date"))
    rows = known.join(talent, ["game_id", "team_id"], "left").withColumn("rest", rest)
    side = {name: F.max(F.when(F.col("is_home") == flag, F.struct("team_id", "form", "rest", "talent", "margin"))) for name, flag in (("home", 1), ("away", 0))}
    games = rows.groupBy("game_id", "season", "season_type").agg(*[s.alias(n) for n, s in side.items()])
    columns = [F.col(f"{side}.{x}").alias(f"{side}_{x}") for x in ("form", "rest", "talent") for side in ("home", "away")]
    playoff = (F.col("season_type") == "playoffs").cast("int").alias("playoff")
    out = games.select("game_id", "season", playoff, F.col("home.team_id").alias("home_id"), F.col("away.team_id").alias("away_id"), *columns, (F.col("home.margin") > 0).cast("int").alias("home_win"))
    return publish(out, scratch_path(spark, "pregame-features"))


def forecast_seasons(games: DataFrame, folder: str) -> DataFrame:
    """Forecast each season of ``games`` by a model of all earlier seasons; models and scores are stored in ``folder``.

    A missing value counts as the mean of the earlier games, with a flag that it was missing.
    """
    seasons = [r.season for r in games.select("season").distinct().orderBy("season").collect()]
    flags = [f"{f}_missing" for f in PREGAME_FEATURES[1:]]
    games = materialize(in_fixed_order(games.withColumns({f"{f}_missing": F.col(f).isNull().cast("double") for f in PREGAME_FEATURES[1:]}), "game_id"))

    def forecast(season: int) -> DataFrame | None:
        known = games.where(F.col("season") < season)
        means = known.agg(F.avg("home_win").alias("base"), F.count(F.lit(1)).alias("n"), *[F.coalesce(F.avg(f), F.lit(0.0)).alias(f) for f in PREGAME_FEATURES]).first()
        if means.base is None or not 0 < means.base < 1:
            return None
        fill = {f: means[f] for f in PREGAME_FEATURES}
        plain = [F.coalesce(F.col(f).cast("double"), F.lit(v)).alias(f) for f, v in fill.items()]
        train = MP.with_label(known, "home_win").select("label", *plain, *flags)
        model = MP.pipeline([*PREGAME_FEATURES, *flags], MP.classifiers(means.n)["logistic"].setRegParam(0.01), impute=False).fit(train)
        MP.save(model, f"{folder}/models/{season}")
        asked = games.where(F.col("season") == season).select("game_id", "season", "home_win", *plain, *flags)
        return MP.probability_of_one(model.transform(asked)).select("game_id", "season", "proba", (F.col("proba") > 0.5).cast("int").alias("pred"), F.lit(means.base).alias("baseline"), "home_win")

    out = [df for df in side_by_side(forecast, seasons) if df is not None]
    if not out:
        return games.sparkSession.createDataFrame([], "game_id string, season int, proba double, pred int, baseline double, home_win int")
    forecasts = publish(reduce(DataFrame.union, out), f"{folder}/forecasts")
    scores = [x for name in ("proba", "baseline") for x in (F.avg(((F.col(name) > 0.5).cast("int") == F.col("home_win")).cast("int")).alias(f"accuracy_{name}"), F.avg((F.col(name) - F.col("home_win")) ** 2).alias(f"brier_{name}"))]
    publish(forecasts.groupBy("season").agg(*scores), f"{folder}/scores")
    return forecasts


def pregame_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return forecast_seasons(pregame_features(spark, root), scratch_path(spark, "pregame-forecasts"))


# --- reference SQL (DuckDB) ---------------------------------------------------------

_PLAYED = """played AS (
  SELECT player_id, game_id, team_id FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, game_id ORDER BY ingested_at DESC) AS rn FROM player_box
  ) WHERE rn = 1 AND coalesce("min", 1) <> 0
)"""

ABSENCE_IMPACT_SQL = "WITH results AS (" + G.GAME_RESULTS_SQL + "), " + _PLAYED + """,
sides AS (
  SELECT game_id, season, game_date, home_id AS team_id, margin FROM results
  UNION ALL SELECT game_id, season, game_date, away_id, -margin FROM results
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY season, team_id ORDER BY game_date, game_id) AS place FROM sides
), spans AS (
  SELECT player_id, season, team_id, min(place) AS a, max(place) AS b FROM ordered JOIN played USING (game_id, team_id) GROUP BY ALL
), rows_ AS (
  SELECT s.player_id, s.season, s.team_id, o.margin, p.player_id IS NOT NULL AS present
  FROM spans s JOIN ordered o ON o.season = s.season AND o.team_id = s.team_id AND o.place BETWEEN s.a AND s.b
  LEFT JOIN played p ON p.player_id = s.player_id AND p.game_id = o.game_id AND p.team_id = o.team_id
)
SELECT player_id, season, team_id, count(*) FILTER (present) AS games_with, count(*) FILTER (NOT present) AS games_without,
  avg(margin) FILTER (present) AS margin_with, avg(margin) FILTER (NOT present) AS margin_without,
  avg(margin) FILTER (present) - avg(margin) FILTER (NOT present) AS impact
FROM rows_ GROUP BY ALL
"""

CLUTCH_SHOOTING_SQL = """
WITH shots AS (SELECT DISTINCT ON (game_id, game_event_id) * FROM shot_chart),
rated AS (
  SELECT *, CASE WHEN shot_type LIKE '3PT%' THEN 3 ELSE 2 END AS worth,
    CASE WHEN period >= 4 AND 60 * minutes_remaining + seconds_remaining <= 300 THEN 'clutch' ELSE 'other' END AS situation,
    avg(shot_made_flag) OVER (PARTITION BY shot_zone_basic, shot_type) AS rate
  FROM shots
)
SELECT player_id, situation, count(*) AS attempts, CAST(sum(shot_made_flag) AS BIGINT) AS made,
  CAST(sum(shot_made_flag * worth) AS BIGINT) AS points, sum(worth * rate) AS expected_points,
  sum(shot_made_flag * worth) - sum(worth * rate) AS gain
FROM rated GROUP BY ALL
"""

SIMILAR_PLAYERS_SQL = "WITH " + PP._BASE + ", filled AS (SELECT player_id, season, " + ", ".join(
    f"coalesce(CAST({f} AS DOUBLE), avg({f}) OVER (PARTITION BY season)) AS {f}" for f in SIMILAR_FEATURES
) + " FROM features), whole AS (SELECT * FROM filled WHERE " + " AND ".join(f"{f} IS NOT NULL" for f in SIMILAR_FEATURES) + """),
z AS (SELECT player_id, season, """ + ", ".join(f"coalesce(({f} - avg({f}) OVER ()) / nullif(stddev_pop({f}) OVER (), 0), 0) AS {f}" for f in SIMILAR_FEATURES) + """ FROM whole),
pairs AS (
  SELECT a.player_id, a.season, b.player_id AS similar_id, b.season AS similar_season,
    sqrt(""" + " + ".join(f"(a.{f} - b.{f}) ** 2" for f in SIMILAR_FEATURES) + """) AS distance
  FROM z a JOIN z b ON a.player_id <> b.player_id
), best AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY player_id, season, similar_id ORDER BY distance, similar_season) = 1
)
SELECT player_id, season, CAST(row_number() OVER w AS INTEGER) AS rank, similar_id, similar_season, distance
FROM best WINDOW w AS (PARTITION BY player_id, season ORDER BY distance, similar_id) QUALIFY row_number() OVER w <= 5
"""

PREGAME_FEATURES_SQL = "WITH " + PP._BASE + "," + PP.R.ratings_cte().strip() + ", games AS (" + G.INGEST_TEAM_GAMES_SQL + "), " + _PLAYED + """,
sides AS (
  SELECT a.*, a.pts - b.pts AS margin FROM games a JOIN games b ON b.game_id = a.game_id AND b.team_id <> a.team_id WHERE a.complete = 1
), known AS (
  SELECT *, avg(margin) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form,
    lag(game_id) OVER w AS last_id, lag(season) OVER w AS last_season, lag(game_date) OVER w AS last_date
  FROM sides WINDOW w AS (PARTITION BY team_id ORDER BY game_date, game_id)
), talent AS (
  SELECT k.game_id, k.team_id, avg(r.score_100) AS talent
  FROM known k JOIN played p ON p.game_id = k.last_id AND p.team_id = k.team_id
  JOIN ratings r ON r.player_id = p.player_id AND r.season = k.season - 1 GROUP BY ALL
), side AS (
  SELECT k.*, t.talent, CAST(CASE WHEN last_season = season THEN game_date - last_date END AS INTEGER) AS rest
  FROM known k LEFT JOIN talent t ON t.game_id = k.game_id AND t.team_id = k.team_id
)
SELECT h.game_id, h.season, CAST(h.season_type = 'playoffs' AS INTEGER) AS playoff, h.team_id AS home_id, a.team_id AS away_id,
  h.form AS home_form, a.form AS away_form, h.rest AS home_rest, a.rest AS away_rest, h.talent AS home_talent, a.talent AS away_talent,
  CAST(h.margin > 0 AS INTEGER) AS home_win
FROM side h JOIN side a ON a.game_id = h.game_id AND a.is_home = 0 WHERE h.is_home = 1
"""
