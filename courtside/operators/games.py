"""Curated game tables from raw box scores.

Raw player lines arrive more than once: exact copies, and corrections of the
same player and game sent later with a newer ``ingested_at``. The latest
version of each (player, game) is the truth. Rows are dealt by that key, which
never concentrates a hot team in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import columns as C

COUNTS = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "pts"]

PLAYER_GAME_COLUMNS = [
    "player_id", "game_id", "season", "season_type", "game_date", "team_id", "player_name",
    "is_home", "opponent", "win", "minutes", "plus_minus", *COUNTS,
]

TEAM_GAME_COLUMNS = [
    "team_id", "game_id", "season", "season_type", "game_date", "is_home", "opponent", "win",
    "pts", "fga", "fta", "oreb", "tov", "reb", "ast", "plus_minus", "complete",
]


def latest_version(df: DataFrame, keys: list[str], order: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Rows equal in the keys and ``order`` are copies, so the pick is
    deterministic. Written as ``row_number() = 1`` over the key, so that columns
    a later step does not use are pruned from the scan, which a packed ``max_by``
    struct would keep. Rows are dealt by key first: otherwise Spark applies the
    limit before the shuffle too, and each scan task sorts all it reads.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last())
    return df.repartition(*keys).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def parse_player_lines(raw: DataFrame) -> DataFrame:
    """Typed player lines: season, season type, date, venue, opponent, result."""
    return raw.select(
        "player_id",
        "game_id",
        C.season_from_id("season_id").alias("season"),
        C.season_type("season_id").alias("season_type"),
        C.game_date("game_date").alias("game_date"),
        "team_id",
        F.trim("player_name").alias("player_name"),
        C.is_home("matchup").alias("is_home"),
        C.opponent("matchup").alias("opponent"),
        C.win_flag("wl").alias("win"),
        F.col("min").alias("minutes"),
        C.finite("plus_minus").alias("plus_minus"),
        *COUNTS,
        "ingested_at",
    )


def validation_reason(df: DataFrame) -> F.Column:
    """First failed rule of a player line, or NULL when the line is valid."""
    c = F.col
    return (
        F.when((c("fgm") > c("fga")) | (c("fg3m") > c("fg3a")) | (c("ftm") > c("fta")), F.lit("made_over_attempted"))
        .when(c("reb") != c("oreb") + c("dreb"), F.lit("rebound_sum"))
        .when(c("pts") != F.lit(2) * c("fgm") + c("fg3m") + c("ftm"), F.lit("points_formula"))
    )


def player_games_with_reason(raw: DataFrame) -> DataFrame:
    """Latest version of every (player, game), typed, with its validation result."""
    latest = latest_version(parse_player_lines(raw), ["player_id", "game_id"])
    return latest.withColumn("reason", validation_reason(latest))


def ingest_player_games(raw: DataFrame) -> DataFrame:
    """Curated player games: one valid row per (player, game), all season types."""
    return player_games_with_reason(raw).where(F.col("reason").isNull()).select(*PLAYER_GAME_COLUMNS)


def quarantined_player_games(raw: DataFrame) -> DataFrame:
    """Latest player lines that failed validation, with the failed rule."""
    return player_games_with_reason(raw).where(F.col("reason").isNotNull()).select(*PLAYER_GAME_COLUMNS, "reason")


def clean_player_games(raw: DataFrame, regular_only: bool = True) -> DataFrame:
    """Latest version of each regular-season player line, typed.

    This is the game table every player statistic is built from.
    """
    df = raw.where(C.is_regular("season_id")) if regular_only else raw
    return latest_version(parse_player_lines(df), ["player_id", "game_id"]).drop("ingested_at")


# --- team games -------------------------------------------------------------

def parse_team_lines(raw: DataFrame) -> DataFrame:
    return raw.select(
        "team_id",
        "game_id",
        C.season_from_id("season_id").alias("season"),
        C.season_type("season_id").alias("season_type"),
        C.game_date("game_date").alias("game_date"),
        C.is_home("matchup").alias("is_home"),
        C.opponent("matchup").alias("opponent"),
        C.win_flag("wl").alias("win"),
        F.col("matchup").contains("@").cast("int").alias("_away"),
        F.col("min").alias("minutes"),
        *COUNTS,
        C.finite("plus_minus").alias("plus_minus"),
    )


def distinct_team_lines(raw: DataFrame, regular_only: bool = False) -> DataFrame:
    """One typed row per (team, game); copies of a team line are identical."""
    df = raw.where(C.is_regular("season_id")) if regular_only else raw
    return parse_team_lines(df).dropDuplicates(["team_id", "game_id"])


def with_completeness(teams: DataFrame) -> DataFrame:
    """Adds ``complete``: the game has one home and one away row of two teams.

    Computed per game with an aggregate and an equi-join on ``game_id``.
    """
    per_game = teams.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("is_home").alias("_home"),
        F.countDistinct("team_id").alias("_teams"),
    )
    flag = ((F.col("_rows") == 2) & (F.col("_home") == 1) & (F.col("_teams") == 2)).cast("int")
    return teams.join(per_game.select("game_id", flag.alias("complete")), "game_id")


def ingest_team_games(raw: DataFrame) -> DataFrame:
    """Curated team games: one row per (team, game) with the ``complete`` flag."""
    return with_completeness(distinct_team_lines(raw)).select(*TEAM_GAME_COLUMNS)


def clean_team_games(raw: DataFrame) -> DataFrame:
    """Regular-season team lines, one per (team, game), typed."""
    return distinct_team_lines(raw, regular_only=True)


def game_results(teams: DataFrame) -> DataFrame:
    """One row per complete game: home and away ids and points, margin, winner.

    ``teams`` is ``clean_team_games``. A game is kept when it has exactly one
    home row (``vs.``) and one away row (``@``) of different teams.
    """
    g = teams.select("game_id", "season", "game_date", "team_id", "pts", "is_home", "_away")
    per_game = g.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_home").alias("homes"),
        F.sum("_away").alias("aways"),
        F.max_by(F.struct("team_id", "pts", "season", "game_date"), F.col("is_home")).alias("h"),
        F.min_by(F.struct("team_id", "pts"), F.col("is_home")).alias("a"),
    )
    ok = (
        (F.col("rows") == 2) & (F.col("homes") == 1) & (F.col("aways") == 1)
        & (F.col("h.team_id") != F.col("a.team_id"))
    )
    margin = F.col("h.pts") - F.col("a.pts")
    return per_game.where(ok).select(
        "game_id",
        F.col("h.season").alias("season"),
        F.col("h.game_date").alias("game_date"),
        F.col("h.team_id").alias("home_id"),
        F.col("a.team_id").alias("away_id"),
        F.col("h.pts").alias("home_pts"),
        F.col("a.pts").alias("away_pts"),
        margin.alias("margin"),
        (F.col("h.pts") + F.col("a.pts")).alias("total_pts"),
        (margin > 0).cast("int").alias("home_win"),
        F.abs(margin).alias("abs_margin"),
    )


# --- reference SQL (DuckDB) --------------------------------------------------

CLEAN_PLAYER_GAMES_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id, game_id ORDER BY ingested_at DESC) AS rn
  FROM player_box WHERE substr(season_id, 1, 1) = '2'
) WHERE rn = 1
"""

INGEST_PLAYER_GAMES_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, game_id ORDER BY ingested_at DESC) AS rn
    FROM player_box
  ) WHERE rn = 1
)
SELECT player_id, game_id,
  TRY_CAST(substr(season_id, -4) AS INTEGER) AS season,
  CASE substr(season_id, 1, 1) WHEN '2' THEN 'regular' WHEN '4' THEN 'playoffs' END AS season_type,
  TRY_CAST(TRY_STRPTIME(substr(game_date, 1, 10), '%Y-%m-%d') AS DATE) AS game_date,
  team_id, trim(player_name) AS player_name,
  CASE WHEN matchup LIKE '%vs.%' THEN 1 ELSE 0 END AS is_home,
  NULLIF(trim(regexp_extract(matchup, '(?:vs\\.|@)(.*)$', 1)), '') AS opponent,
  CASE wl WHEN 'W' THEN 1 WHEN 'L' THEN 0 END AS win,
  "min" AS minutes, CASE WHEN isnan(plus_minus) OR isinf(plus_minus) THEN NULL ELSE plus_minus END AS plus_minus,
  fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, stl, blk, tov, pf, pts
FROM latest
WHERE fgm <= fga AND fg3m <= fg3a AND ftm <= fta
  AND reb = oreb + dreb AND pts = 2 * fgm + fg3m + ftm
"""

INGEST_TEAM_GAMES_SQL = """
WITH t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id, game_id ORDER BY ingested_at) AS rn FROM team_box
  ) WHERE rn = 1
), g AS (
  SELECT game_id,
    CASE WHEN count(*) = 2 AND sum(CASE WHEN matchup LIKE '%vs.%' THEN 1 ELSE 0 END) = 1
              AND count(DISTINCT team_id) = 2 THEN 1 ELSE 0 END AS complete
  FROM t GROUP BY game_id
)
SELECT team_id, t.game_id,
  TRY_CAST(substr(season_id, -4) AS INTEGER) AS season,
  CASE substr(season_id, 1, 1) WHEN '2' THEN 'regular' WHEN '4' THEN 'playoffs' END AS season_type,
  TRY_CAST(TRY_STRPTIME(substr(game_date, 1, 10), '%Y-%m-%d') AS DATE) AS game_date,
  CASE WHEN matchup LIKE '%vs.%' THEN 1 ELSE 0 END AS is_home,
  NULLIF(trim(regexp_extract(matchup, '(?:vs\\.|@)(.*)$', 1)), '') AS opponent,
  CASE wl WHEN 'W' THEN 1 WHEN 'L' THEN 0 END AS win,
  pts, fga, fta, oreb, tov, reb, ast, plus_minus, g.complete
FROM t JOIN g ON t.game_id = g.game_id
"""

GAME_RESULTS_SQL = """
WITH t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id, game_id ORDER BY ingested_at) AS rn
    FROM team_box WHERE substr(season_id, 1, 1) = '2'
  ) WHERE rn = 1
), g AS (
  SELECT game_id FROM t GROUP BY game_id
  HAVING count(*) = 2 AND sum(CASE WHEN matchup LIKE '%vs.%' THEN 1 ELSE 0 END) = 1
     AND sum(CASE WHEN matchup LIKE '%@%' THEN 1 ELSE 0 END) = 1 AND count(DISTINCT team_id) = 2
)
SELECT h.game_id, TRY_CAST(substr(h.season_id, -4) AS INTEGER) AS season,
  TRY_CAST(TRY_STRPTIME(substr(h.game_date, 1, 10), '%Y-%m-%d') AS DATE) AS game_date,
  h.team_id AS home_id, a.team_id AS away_id, h.pts AS home_pts, a.pts AS away_pts,
  h.pts - a.pts AS margin, h.pts + a.pts AS total_pts,
  CASE WHEN h.pts > a.pts THEN 1 ELSE 0 END AS home_win, abs(h.pts - a.pts) AS abs_margin
FROM g JOIN t h ON h.game_id = g.game_id AND h.matchup LIKE '%vs.%'
       JOIN t a ON a.game_id = g.game_id AND a.matchup NOT LIKE '%vs.%'
"""
