"""Team pipeline jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import games as G
from courtside.operators import players as P
from courtside.operators import teams as T
from courtside.sources.tables import read_table

# Calendar years summarised by the period summary job when none are given.
DEFAULT_PERIOD = (2018, 2023)


def clean_teams(spark: SparkSession, root: str) -> DataFrame:
    return G.clean_team_games(read_table(spark, root, "team_box"))


def profiles(spark: SparkSession, root: str) -> DataFrame:
    return T.team_profiles(clean_teams(spark, root))


def team_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles(spark, root)


def team_scores_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Offence and defence scores from fixed weights on each team's mean statistics."""
    return T.team_scores_weighted(profiles(spark, root))


def team_styles(spark: SparkSession, root: str) -> DataFrame:
    return T.team_styles(profiles(spark, root))


def game_results(spark: SparkSession, root: str) -> DataFrame:
    return G.game_results(clean_teams(spark, root))


def team_records(spark: SparkSession, root: str) -> DataFrame:
    return T.team_records(clean_teams(spark, root))


def team_trends(spark: SparkSession, root: str, period: str = "season") -> DataFrame:
    return T.team_trends(clean_teams(spark, root), period)


def home_away_splits(spark: SparkSession, root: str) -> DataFrame:
    return T.home_away_splits(clean_teams(spark, root))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return T.head_to_head(clean_teams(spark, root))


def schedule_counts(spark: SparkSession, root: str) -> DataFrame:
    return T.schedule_counts(clean_teams(spark, root))


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    return T.rolling_form(clean_teams(spark, root))


def recent_games(spark: SparkSession, root: str) -> DataFrame:
    return T.recent_games(clean_teams(spark, root))


def team_leaders(spark: SparkSession, root: str) -> DataFrame:
    return T.team_leaders(profiles(spark, root))


def team_scores_learned(spark: SparkSession, root: str) -> DataFrame:
    return T.team_scores_learned(clean_teams(spark, root))


def points_allowed(spark: SparkSession, root: str) -> DataFrame:
    return T.points_allowed(clean_teams(spark, root))


def compare_teams(spark: SparkSession, root: str, team_a: int | None = None, team_b: int | None = None) -> DataFrame:
    """Two teams side by side; by default the two lowest team ids with games."""
    teams = clean_teams(spark, root)
    if team_a is None or team_b is None:
        ids = [r[0] for r in teams.select("team_id").distinct().orderBy("team_id").limit(2).collect()]
        team_a, team_b = (ids + ids)[:2]
    return T.compare_teams(teams, team_a, team_b)


def team_period_summary(spark: SparkSession, root: str, y1: int | None = None, y2: int | None = None) -> DataFrame:
    lo, hi = DEFAULT_PERIOD
    return T.team_period_summary(clean_teams(spark, root), y1 if y1 is not None else lo, y2 if y2 is not None else hi)


def matchup_set(spark: SparkSession, root: str, profile_scope: str = "prior") -> DataFrame:
    return T.matchup_set(clean_teams(spark, root), profile_scope).select(*T.MATCHUP_COLUMNS)


# --- reference SQL (DuckDB) --------------------------------------------------

_TC = "WITH " + P.CLEAN_TEAMS_CTE.strip()

PROFILES_CTE = """,
prof0 AS (
  SELECT team_id, count(*) AS games, avg(pts) AS pts, avg(reb) AS reb, avg(ast) AS ast, avg(stl) AS stl,
    avg(blk) AS blk, avg(tov) AS tov, avg(fg3m) AS fg3m, avg(oreb) AS oreb, avg(plus_minus) AS plus_minus,
    avg(ast / (tov + 0.00001)) AS ast_tov, avg(oreb / (reb + 0.00001)) AS oreb_share,
    avg(fg3a / (fga + 0.00001)) AS fg3_rate
  FROM tclean GROUP BY team_id
), prof1 AS (
  SELECT *, pts + ast + fg3m + oreb AS off_score, reb + stl + blk - tov AS def_score FROM prof0
), zs AS (
  SELECT avg(off_score) AS mo, stddev_samp(off_score) AS so, min(off_score) = max(off_score) AS ko,
    avg(def_score) AS md, stddev_samp(def_score) AS sd, min(def_score) = max(def_score) AS kd, count(*) AS n FROM prof1
), profiles AS (
  SELECT p.*,
    CASE WHEN n >= 2 AND NOT ko AND so > 0 THEN (off_score - mo) / so END AS off_z,
    CASE WHEN n >= 2 AND NOT kd AND sd > 0 THEN (def_score - md) / sd END AS def_z
  FROM prof1 p, zs
)"""

TEAM_PROFILES_SQL = _TC + PROFILES_CTE + """
SELECT team_id, games, pts, reb, ast, stl, blk, tov, fg3m, oreb, plus_minus, ast_tov, oreb_share, fg3_rate,
  off_score, def_score, off_z, def_z FROM profiles
"""

TEAM_STYLES_SQL = _TC + PROFILES_CTE + """
SELECT team_id, off_z, def_z,
  CASE WHEN off_z > 0.5 THEN 'offensive' WHEN def_z > 0.5 THEN 'defensive' ELSE 'balanced' END AS style_absolute,
  CASE WHEN off_z > def_z + 0.5 THEN 'offensive' WHEN def_z > off_z + 0.5 THEN 'defensive' ELSE 'balanced' END AS style_relative
FROM profiles
"""

TEAM_RECORDS_SQL = _TC + """
SELECT team_id, season, count(*) AS games, count(win) AS decided, count(*) FILTER (WHERE win = 1) AS wins,
  CASE WHEN count(win) > 0 THEN (count(*) FILTER (WHERE win = 1)) / count(win) END AS win_rate
FROM tclean GROUP BY team_id, season
"""

TEAM_TRENDS_SQL = _TC + """
SELECT team_id, season AS period_value, count(*) AS games, avg(pts) AS pts, avg(reb) AS reb, avg(ast) AS ast,
  avg(stl) AS stl, avg(blk) AS blk, avg(tov) AS tov, avg(fg3m) AS fg3m, avg(plus_minus) AS plus_minus
FROM tclean GROUP BY team_id, season
"""

HOME_AWAY_SPLITS_SQL = _TC + """
SELECT team_id, is_home, count(*) AS games, count(*) FILTER (WHERE win = 1) AS wins, avg(pts) AS pts,
  avg(reb) AS reb, avg(ast) AS ast, avg(plus_minus) AS plus_minus
FROM tclean GROUP BY team_id, is_home
"""

_OPP = """,
opp AS (
  SELECT t.*, (SELECT avg(o.pts) FROM tclean o WHERE o.game_id = t.game_id AND o.team_id <> t.team_id) AS opp_pts
  FROM tclean t
)"""

HEAD_TO_HEAD_SQL = _TC + _OPP + """
SELECT team_id, opponent, count(win) AS decided, avg(win) AS win_rate, avg(pts) AS points_for,
  avg(opp_pts) AS points_against
FROM opp WHERE opponent IS NOT NULL GROUP BY team_id, opponent
"""

POINTS_ALLOWED_SQL = _TC + _OPP + """
SELECT team_id, count(*) AS games, avg(opp_pts) AS pts_allowed FROM opp WHERE opp_pts IS NOT NULL GROUP BY team_id
"""

SCHEDULE_COUNTS_SQL = _TC + """,
g AS (SELECT season, game_id, count(*) AS sides FROM tclean GROUP BY season, game_id)
SELECT g.season, count(*) AS games, (SELECT count(DISTINCT team_id) FROM tclean t WHERE t.season = g.season) AS teams,
  count(*) FILTER (WHERE sides = 1) AS lone_side_games
FROM g GROUP BY g.season
"""

ROLLING_FORM_SQL = _TC + """
SELECT team_id, game_id, game_date,
  avg(pts) OVER w5 AS pts_form, avg(reb) OVER w5 AS reb_form, avg(ast) OVER w5 AS ast_form,
  avg(pts) OVER wp AS prior_pts
FROM tclean WHERE game_date IS NOT NULL
WINDOW w5 AS (PARTITION BY team_id ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       wp AS (PARTITION BY team_id ORDER BY game_date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

RECENT_GAMES_SQL = _TC + """
SELECT team_id, CAST(row_number() OVER (PARTITION BY team_id ORDER BY game_date, game_id) AS INTEGER) AS rank,
  game_id, game_date, pts, win
FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date DESC, game_id DESC) AS r
  FROM tclean WHERE game_date IS NOT NULL
) WHERE r <= 5
"""

TEAM_LEADERS_SQL = _TC + PROFILES_CTE + """,
long AS (
  UNPIVOT (SELECT team_id, CAST(pts AS DOUBLE) AS pts, CAST(reb AS DOUBLE) AS reb, CAST(ast AS DOUBLE) AS ast,
    CAST(stl AS DOUBLE) AS stl, CAST(blk AS DOUBLE) AS blk, CAST(fg3m AS DOUBLE) AS fg3m, off_z, def_z FROM profiles)
  ON pts, reb, ast, stl, blk, fg3m, off_z, def_z INTO NAME metric VALUE value
)
SELECT metric, CAST(rank AS INTEGER) AS rank, team_id, value FROM (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, team_id) AS rank FROM long
  WHERE value IS NOT NULL
) WHERE rank <= 10
"""


def _learned_sql() -> str:
    stats = T.LEARNED_OFFENCE + T.LEARNED_DEFENCE
    r = ", ".join(
        f"coalesce(CASE WHEN regr_sxx({s}, win) > 0 AND regr_syy({s}, win) > 0 "
        f"THEN regr_sxy({s}, win) / sqrt(regr_sxx({s}, win) * regr_syy({s}, win)) END, 0.0) AS r_{s}"
        for s in stats
    )
    tot = " + ".join(f"abs(r_{s})" for s in stats)
    w = ", ".join(f"abs(r_{s}) / NULLIF({tot}, 0) AS w_{s}" for s in stats)
    off = " + ".join(f"coalesce(w_{s}, 0) * {s}" for s in T.LEARNED_OFFENCE)
    de = " + ".join(f"coalesce(w_{s}, 0) * {s}" for s in T.LEARNED_DEFENCE)
    means = ", ".join(f"avg({s}) AS {s}" for s in stats)
    return _TC + f""",
r AS (SELECT {r} FROM tclean WHERE win IS NOT NULL),
w AS (SELECT {w} FROM r),
m AS (SELECT team_id, {means} FROM tclean GROUP BY team_id),
s AS (SELECT team_id, {off} AS off, {de} AS def FROM m, w),
z AS (SELECT avg(off) AS mo, stddev_samp(off) AS so, min(off) = max(off) AS ko,
        avg(def) AS md, stddev_samp(def) AS sd, min(def) = max(def) AS kd, count(*) AS n FROM s)
SELECT team_id, off, def,
  CASE WHEN n >= 2 AND NOT ko AND so > 0 THEN (off - mo) / so END AS off_z,
  CASE WHEN n >= 2 AND NOT kd AND sd > 0 THEN (def - md) / sd END AS def_z
FROM s, z
"""


TEAM_SCORES_LEARNED_SQL = _learned_sql()

COMPARE_TEAMS_SQL = _TC + """,
two AS (SELECT DISTINCT team_id FROM tclean ORDER BY team_id LIMIT 2),
m AS (SELECT team_id, avg(pts) AS pts, avg(reb) AS reb, avg(ast) AS ast, avg(stl) AS stl, avg(blk) AS blk,
        avg(tov) AS tov, avg(fg3m) AS fg3m FROM tclean WHERE team_id IN (SELECT team_id FROM two) GROUP BY team_id)
UNPIVOT m ON pts, reb, ast, stl, blk, tov, fg3m INTO NAME metric VALUE value
"""

TEAM_PERIOD_SUMMARY_SQL = _TC + f"""
SELECT team_id, count(*) AS games, 100.0 * avg(win) AS win_pct, avg(pts) AS pts, avg(reb) AS reb, avg(ast) AS ast,
  avg(stl) AS stl, avg(blk) AS blk
FROM tclean WHERE game_date IS NOT NULL AND year(game_date) BETWEEN {DEFAULT_PERIOD[0]} AND {DEFAULT_PERIOD[1]}
GROUP BY team_id
"""

MATCHUP_SET_SQL = _TC + """,
pairs AS (
  SELECT game_id FROM tclean GROUP BY game_id
  HAVING count(*) = 2 AND sum(is_home) = 1 AND count(DISTINCT team_id) = 2
), prior AS (
  SELECT team_id, game_id,
    avg(pts) OVER w AS pts_p, avg(reb) OVER w AS reb_p, avg(ast) OVER w AS ast_p,
    avg(stl) OVER w AS stl_p, avg(blk) OVER w AS blk_p, avg(tov) OVER w AS tov_p
  FROM tclean
  WINDOW w AS (PARTITION BY team_id ORDER BY game_date, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT p.game_id, h.season, h.team_id AS home_id, a.team_id AS away_id,
  CASE WHEN h.pts > a.pts THEN 1 ELSE 0 END AS home_win,
  hp.pts_p AS home_pts_prior, ap.pts_p AS away_pts_prior, hp.reb_p AS home_reb_prior, ap.reb_p AS away_reb_prior,
  hp.ast_p AS home_ast_prior, ap.ast_p AS away_ast_prior
FROM pairs p
JOIN tclean h ON h.game_id = p.game_id AND h.is_home = 1
JOIN tclean a ON a.game_id = p.game_id AND a.is_home = 0
JOIN prior hp ON hp.game_id = p.game_id AND hp.team_id = h.team_id
JOIN prior ap ON ap.game_id = p.game_id AND ap.team_id = a.team_id
WHERE hp.pts_p IS NOT NULL AND ap.pts_p IS NOT NULL AND hp.reb_p IS NOT NULL AND ap.reb_p IS NOT NULL
  AND hp.ast_p IS NOT NULL AND ap.ast_p IS NOT NULL AND hp.stl_p IS NOT NULL AND ap.stl_p IS NOT NULL
  AND hp.blk_p IS NOT NULL AND ap.blk_p IS NOT NULL AND hp.tov_p IS NOT NULL AND ap.tov_p IS NOT NULL
"""

GAME_RESULTS_SQL = G.GAME_RESULTS_SQL

TEAM_SCORES_WEIGHTED_SQL = "WITH p AS (" + TEAM_PROFILES_SQL + """),
s AS (
  SELECT team_id, 0.5 * pts + 0.2 * ast + 0.2 * fg3m + 0.1 * reb AS off_score, 0.3 * reb + 0.25 * stl + 0.25 * blk - 0.2 * tov AS def_score FROM p
)
SELECT team_id, off_score, def_score,
  (off_score - avg(off_score) OVER ()) / NULLIF(stddev_samp(off_score) OVER (), 0) AS off_z,
  (def_score - avg(def_score) OVER ()) / NULLIF(stddev_samp(def_score) OVER (), 0) AS def_z
FROM s
"""
