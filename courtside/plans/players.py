"""Player pipeline jobs over a folder of raw tables.

Each function takes a session and the folder holding the raw Parquet tables
and returns the lazy result; nothing is collected. Shared stages (clean
games, features, ratings) are plain functions, so Catalyst sees one plan
from the raw scan to the result and prunes every unused column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import games as G
from courtside.operators import players as P
from courtside.operators import rating as R
from courtside.session import materialize
from courtside.sources.tables import read_table


def clean_games(spark: SparkSession, root: str) -> DataFrame:
    return G.clean_player_games(read_table(spark, root, "player_box"))


def clean_teams(spark: SparkSession, root: str) -> DataFrame:
    return G.clean_team_games(read_table(spark, root, "team_box"))


def rosters(spark: SparkSession, root: str) -> DataFrame:
    return P.ingest_rosters(read_table(spark, root, "roster_entries"))


def features(spark: SparkSession, root: str, keep_extra: bool = False) -> DataFrame:
    return P.player_season_features(clean_games(spark, root), clean_teams(spark, root), rosters(spark, root), keep_extra)


def ratings(spark: SparkSession, root: str, keep_features: bool = False) -> DataFrame:
    """Ratings from the feature table, which is stored once first.

    The rating reads the features three times (season moments, season
    range, the rows themselves), each with different columns, so without a
    stored copy Spark would rebuild them from the box scores each time.
    """
    rated = R.player_ratings(materialize(features(spark, root, keep_extra=True)), keep_features=keep_features)
    return rated.drop("stl36", "blk36") if keep_features else rated


# --- registered jobs ---------------------------------------------------------

def ingest_player_games(spark: SparkSession, root: str) -> DataFrame:
    return G.ingest_player_games(read_table(spark, root, "player_box"))


def ingest_team_games(spark: SparkSession, root: str) -> DataFrame:
    return G.ingest_team_games(read_table(spark, root, "team_box"))


def ingest_rosters(spark: SparkSession, root: str) -> DataFrame:
    return rosters(spark, root)


def player_season_features(spark: SparkSession, root: str) -> DataFrame:
    return features(spark, root)


def player_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings(spark, root)


def training_set(spark: SparkSession, root: str) -> DataFrame:
    from courtside.operators import careers

    names = P.player_names(clean_games(spark, root))
    return careers.training_set(ratings(spark, root, keep_features=True), names)


def primary_affiliation(spark: SparkSession, root: str) -> DataFrame:
    return P.primary_affiliation(clean_games(spark, root), read_table(spark, root, "franchises"))


def player_averages(spark: SparkSession, root: str) -> DataFrame:
    return P.player_averages(clean_games(spark, root))


def active_players(spark: SparkSession, root: str) -> DataFrame:
    return P.active_players(features(spark, root)).select("player_id", "season", "pts_mean")


def player_note_presets(spark: SparkSession, root: str) -> DataFrame:
    return R.player_note_presets(features(spark, root))


def rating_ablation(spark: SparkSession, root: str) -> DataFrame:
    games = clean_games(spark, root)
    bpm = games.groupBy("player_id", "season").agg(F.avg(P.bpm_contrib()).alias("bpm_contrib"))
    feats = features(spark, root).join(bpm, ["player_id", "season"], "left")
    return R.rating_ablation(feats)


def feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    return R.feature_coverage(features(spark, root, keep_extra=True))


# --- reference SQL (DuckDB) over the raw tables --------------------------------

_BASE = ",".join(x.strip() for x in (P.CLEAN_GAMES_CTE, P.CLEAN_TEAMS_CTE, P.ROSTER_CTE, P.FEATURES_CTE))

PLAYER_RATINGS_SQL = "WITH " + _BASE + "," + R.ratings_cte().strip() + """
SELECT player_id, season, score_100 FROM ratings
"""

NAMES_CTE = """
names AS (
  SELECT player_id, player_name FROM (
    SELECT player_id, player_name,
      row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC NULLS LAST, game_id DESC) AS rn
    FROM clean WHERE player_name IS NOT NULL
  ) WHERE rn = 1
)"""

TRAINING_CTE = """
labelled AS (
  SELECT r.player_id, r.season, r.score_100,
    r.score_100 - lag(r.score_100) OVER (PARTITION BY r.player_id ORDER BY r.season) AS prev_delta,
    lead(r.score_100) OVER (PARTITION BY r.player_id ORDER BY r.season) AS target_next
  FROM ratings r
), training AS (
  SELECT l.player_id, l.season, n.player_name, l.score_100, l.prev_delta, l.target_next, f.*
  EXCLUDE (player_id, season)
  FROM labelled l JOIN features f ON f.player_id = l.player_id AND f.season = l.season
  LEFT JOIN names n ON n.player_id = l.player_id
  WHERE l.target_next IS NOT NULL AND l.score_100 IS NOT NULL
)"""

TRAINING_SET_SQL = "WITH " + _BASE + "," + R.ratings_cte().strip() + "," + NAMES_CTE.strip() + "," + TRAINING_CTE.strip() + """
SELECT player_id, season, player_name, score_100, prev_delta, target_next, gp, team_id, pts_mean, reb_mean,
  ast_mean, plus_minus_mean, min_per_game, stl_mean, blk_mean, tov_mean, efg_pct, ts_pct, fg3_pct, ft_pct,
  pts36, reb36, ast36, tov36, pm36, usage_rate, ast_tov_ratio, esv_mean, avail, pace, height_cm, bmi, age, exp
FROM training
"""

FEATURE_COVERAGE_SQL = "WITH " + _BASE + """,
counts AS (SELECT season, """ + ", ".join(f"count({f}) AS c_{f}" for f in sorted(R.RATING_FEATURES)) + """
  FROM features GROUP BY season)
SELECT season, list_filter([""" + ", ".join(f"CASE WHEN c_{f} = 0 THEN '{f}' END" for f in sorted(R.RATING_FEATURES)) + """],
  lambda x: x IS NOT NULL) AS missing,
  len(list_filter([""" + ", ".join(f"CASE WHEN c_{f} = 0 THEN '{f}' END" for f in sorted(R.RATING_FEATURES)) + """],
  lambda x: x IS NOT NULL)) = 0 AS ok
FROM counts
"""
