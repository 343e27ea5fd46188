"""Forecasts from stated models: weights come from a table instead of a fit.

``rating_model`` (term, weight) forecasts a player's next rating and
``win_models`` (model, term, weight) a home win. Both tables are fixed and
small, so their weights become constants of the plan. Unknown features count
as 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.ml import regression as RG
from courtside.operators import careers as K
from courtside.operators import players as P
from courtside.operators import sequences as S
from courtside.operators import teams as T
from courtside.operators.rating import attach_scalar
from courtside.plans import players as PP
from courtside.plans import serving as SV
from courtside.plans import team_models as TM
from courtside.plans import teams as PT
from courtside.session import materialize
from courtside.sources.tables import read_table

# A forecast is good enough when it errs by at most this much and explains at least this share.
GOAL_RMSE, GOAL_R2 = 10.0, 0.6
# Ratios of single games whose means are part of a team's profile.
# Scores of a team profile, from its other means.
PROFILE_SCORES = {"off_score": ["pts", "ast", "fg3m", "oreb"], "def_score": ["reb", "stl", "blk", "-tov"]}
GAME_RATIOS = {"ast_tov": ("ast", "tov"), "oreb_share": ("oreb", "reb"), "fg3_rate": ("fg3a", "fga")}


def split_intercept(weights: dict[str, float]) -> tuple[float, dict[str, float]]:
    return weights.get("intercept", 0.0), {k: v for k, v in weights.items() if k != "intercept"}


def linear(b: float, weights: dict[str, float], column=F.col) -> Column:
    """``b`` plus the weighted sum of the columns, NULL as 0."""
    return reduce(lambda a, b: a + b, [F.lit(float(w)) * F.coalesce(column(k).cast("double"), F.lit(0.0)) for k, w in weights.items()], F.lit(float(b)))


# --- ratings -------------------------------------------------------------------

def forecast_rows(rated: DataFrame) -> DataFrame:
    """Rated player-seasons with the features that need a player's other seasons.

    ``prev_delta`` is the change from the last known rating, ``season_idx``
    counts from the first season of the table, ``recent_mean`` is the mean of
    the last three ratings and ``target_next`` the next season's rating.
    """
    career = K.career_window()
    before = F.last("score_100", ignorenulls=True).over(career.rowsBetween(Window.unboundedPreceding, -1))
    rows = rated.withColumns({
        "prev_delta": F.col("score_100") - before,
        "recent_mean": F.avg("score_100").over(career.rowsBetween(-2, 0)),
        "target_next": F.lead("score_100").over(career),
    }).where(F.col("score_100").isNotNull())
    first = rated.agg(F.min("season").alias("_first"))
    return attach_scalar(rows, first).withColumn("season_idx", F.col("season") - F.col("_first")).drop("_first")


def rating_weights(spark: SparkSession, root: str) -> tuple[float, dict[str, float]]:
    return split_intercept({r["term"]: r["weight"] for r in read_table(spark, root, "rating_model").collect()})


def project_given(spark: SparkSession, root: str, rated: DataFrame) -> DataFrame:
    return RG.project_ratings(forecast_rows(rated), *rating_weights(spark, root))


def rating_projections_given(spark: SparkSession, root: str) -> DataFrame:
    """Each player's rating five seasons ahead by the stated model."""
    return project_given(spark, root, materialize(PP.ratings(spark, root, keep_features=True)))


def projection_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Each player's past ratings followed by their five projected seasons."""
    rated = materialize(PP.ratings(spark, root, keep_features=True))
    past = rated.where(F.col("score_100").isNotNull()).select(
        "player_id", "season", F.lit("rated").alias("kind"), F.lit(0).alias("horizon"), F.col("score_100").alias("score")
    )
    ahead = project_given(spark, root, rated).select(
        "player_id", F.col("season_projected").alias("season"), F.lit("projected").alias("kind"), "horizon", F.col("pred_score").alias("score")
    )
    return past.unionByName(ahead)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well four ways to forecast the next rating did in each past season.

    The trend is fitted to earlier seasons only; ``gain`` compares with the
    moving average.
    """
    rated = materialize(PP.ratings(spark, root, keep_features=True))
    rows = materialize(forecast_rows(rated).where(F.col("target_next").isNotNull()))
    forecasts = {
        "moving_average": F.col("recent_mean"),
        "drift": F.col("score_100") + 2,
        "given_model": F.least(F.greatest(linear(*rating_weights(spark, root)), F.lit(0.0)), F.lit(100.0)),
    }
    stacked = F.stack(F.lit(len(forecasts)), *[x for k, v in forecasts.items() for x in (F.lit(k), v)]).alias("method", "p")
    y, miss = F.col("target_next"), F.col("target_next") - F.col("p")
    sst = F.regr_syy("target_next", "target_next")
    scored = rows.select("season", "target_next", stacked).groupBy("method", "season").agg(
        F.count(y).alias("n"), F.sqrt(F.avg(miss * miss)).alias("rmse"), F.when(sst > 0, 1 - F.sum(miss * miss) / sst).alias("r2")
    )
    trend = RG.walk_forward_backtest(rows).select(F.lit("trend").alias("method"), "season", F.col("n_test").alias("n"), "rmse", "r2")
    scored = materialize(scored.unionByName(trend))
    base = scored.where(F.col("method") == "moving_average").select("season", F.col("rmse").alias("_base"))
    good = F.coalesce((F.col("rmse") <= GOAL_RMSE) & (F.col("r2") >= GOAL_R2), F.lit(False))
    return scored.join(base, "season", "left").select(
        "method", "season", "n", "rmse", "r2", (1 - F.try_divide("rmse", "_base")).alias("gain"), good.alias("meets_goal")
    )


def compare_players(spark: SparkSession, root: str) -> DataFrame:
    """Each player's ratings beside those of their reference peer."""
    rows = materialize(SV.peer_rows(spark, root))
    ratings = rows.where(F.col("score_100").isNotNull()).select(F.col("player_id").alias("subject_id"), "season", "score_100")
    peers = SV.reference_peer(rows).where(F.col("peer_id").isNotNull())
    subjects = peers.select("player_id", F.stack(F.lit(2), F.lit("player"), "player_id", F.lit("peer"), "peer_id").alias("role", "subject_id"))
    return subjects.join(ratings, "subject_id").select("player_id", "role", "subject_id", "season", "score_100")


# --- home wins -----------------------------------------------------------------

def win_weights(spark: SparkSession, root: str) -> dict[str, tuple[float, dict[str, float]]]:
    """Intercept and weights of each stated win model."""
    models: dict[str, dict[str, float]] = {}
    for r in read_table(spark, root, "win_models").collect():
        models.setdefault(r["model"], {})[r["term"]] = r["weight"]
    return {name: split_intercept(w) for name, w in sorted(models.items())}


def pair_predictions_given(spark: SparkSession, root: str) -> DataFrame:
    """Every ordered pair of active teams scored by each stated win model."""
    stats = [c for c in T.PROFILE_COLUMNS if c != "team_id"]
    teams = PT.clean_teams(spark, root)
    active = materialize(TM.team_list(teams, T.team_profiles(teams), stats))
    scored = [TM.pair_scores(active, b, w, stats, name) for name, (b, w) in win_weights(spark, root).items()]
    return reduce(DataFrame.unionByName, scored)


def win_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well each stated win model did in each season, from the games before each game.

    Each side's part of the score is formed on its own line of the game, so
    that one sum per game replaces a join of both sides' profiles.
    """
    models = win_weights(spark, root)
    means = sorted({k.split("_", 1)[1] for _, w in models.values() for k in w})
    teams = PT.clean_teams(spark, root)
    lines = teams.withColumns({k: F.col(a) / (F.col(b) + F.lit(T.EPS)) for k, (a, b) in GAME_RATIOS.items()})
    parts = {p.removeprefix("-") for m in means for p in PROFILE_SCORES.get(m, [m])} - {"games"}
    if relative := parts & {"off_z", "def_z"}:
        raise ValueError(f"{sorted(relative)} compare teams at one time and aren't known game by game")
    lines = S.prefix_means(lines.select("team_id", "season", "game_date", "game_id", "is_home", *sorted(parts)), "team_id", "season", ["game_date", "game_id"], {f"{m}_before": m for m in parts})
    for score in PROFILE_SCORES.keys() & set(means):
        lines = lines.withColumn(f"{score}_before", sum((F.col(f"{p}_before") if p[0] != "-" else -F.col(f"{p[1:]}_before") for p in PROFILE_SCORES[score]), F.lit(0.0)))
    if "games" in means:
        # Games of earlier seasons come from a table of one row per team and season.
        earlier = F.coalesce(F.sum("n").over(Window.partitionBy("team_id").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        seasons = teams.groupBy("team_id", "season").agg(F.count(F.lit(1)).alias("n")).select("team_id", "season", earlier.alias("earlier"))
        place = F.row_number().over(Window.partitionBy("team_id", "season").orderBy("game_date", "game_id"))
        lines = lines.withColumn("place", place).join(seasons, ["team_id", "season"]).withColumn("games_before", F.expr("earlier + place - 1"))

    def side(weights: dict[str, float], name: str) -> Column:
        return linear(0.0, {k.removeprefix(f"{name}_"): w for k, w in weights.items() if k.startswith(f"{name}_")}, lambda c: F.col(f"{c}_before"))

    parts = {name: F.when(F.col("is_home") == 1, side(w, "home")).otherwise(side(w, "away")) for name, (_, w) in models.items()}
    scores = lines.groupBy("game_id").agg(*[F.sum(v).alias(f"s{i}") for i, v in enumerate(parts.values())])
    games = T.matchup_set(teams).select("game_id", "season", "home_win").join(scores, "game_id")
    each = [x for i, (name, (b, _)) in enumerate(models.items()) for x in (F.lit(name), 1 / (1 + F.exp(-(F.col(f"s{i}") + F.lit(float(b))))))]
    games = games.select("season", "home_win", F.stack(F.lit(len(models)), *each).alias("model", "proba"))
    miss = F.col("proba") - F.col("home_win")
    return games.groupBy("model", "season").agg(
        F.count("*").alias("n"),
        F.avg(((F.col("proba") >= 0.5).cast("int") == F.col("home_win")).cast("double")).alias("accuracy"),
        F.avg(miss * miss).alias("brier"),
        F.avg("home_win").alias("home_win_rate"),
    )


# --- reference SQL (DuckDB) ------------------------------------------------------

PAIR_PREDICTIONS_GIVEN_SQL = "WITH " + P.CLEAN_TEAMS_CTE.strip() + ", profiles AS (" + PT.TEAM_PROFILES_SQL + """),
act AS (SELECT DISTINCT team_id FROM tclean WHERE season = (SELECT max(season) FROM tclean)),
w AS (SELECT DISTINCT model, term, weight FROM win_models),
val AS (UNPIVOT (SELECT team_id, COLUMNS(* EXCLUDE (team_id))::DOUBLE FROM profiles) ON * EXCLUDE (team_id) INTO NAME stat VALUE v),
home AS (SELECT model, team_id, sum(weight * v) AS s FROM w JOIN val ON term = 'home_' || stat GROUP BY model, team_id),
away AS (SELECT model, team_id, sum(weight * v) AS s FROM w JOIN val ON term = 'away_' || stat GROUP BY model, team_id),
b AS (SELECT model, coalesce(max(weight) FILTER (term = 'intercept'), 0) AS b FROM w GROUP BY model),
p AS (
  SELECT b.model, x.team_id AS home_id, y.team_id AS away_id,
    1 / (1 + exp(-(b.b + coalesce(home.s, 0) + coalesce(away.s, 0)))) AS proba
  FROM b CROSS JOIN act x JOIN act y ON x.team_id <> y.team_id
  LEFT JOIN home ON home.model = b.model AND home.team_id = x.team_id
  LEFT JOIN away ON away.model = b.model AND away.team_id = y.team_id
)
SELECT model, home_id, away_id, proba, CAST(proba >= 0.5 AS INTEGER) AS pred FROM p
"""
