"""Career, leaderboard, statistics and data-quality jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import columns as C
from courtside.operators import careers as K
from courtside.operators import players as P
from courtside.operators import stats as ST
from courtside.operators import rating as R
from courtside.plans import linkage as PL
from courtside.plans import players as PP
from courtside.plans import teams as PT
from courtside.sources.tables import read_table

# Default season range checked for gaps.
DEFAULT_SEASONS = (1999, 2023)
# Default search text of the player search job.
DEFAULT_SEARCH = "ar"
# Box-score columns summarised by approximate deciles.
QUANTILE_COLUMNS = ["pts", "reb", "ast", "minutes", "fga"]
# Team game columns correlated within each season.
SEASON_CORR_COLUMNS = ["pts", "reb", "ast", "stl", "blk", "tov", "fg3m", "plus_minus", "win"]


def career_summary(spark: SparkSession, root: str) -> DataFrame:
    return K.career_summary(PP.ratings(spark, root))


def career_leaders(spark: SparkSession, root: str, k: int = 10, positions: list[str] | None = None) -> DataFrame:
    return K.career_leaders(PP.ratings(spark, root), k, positions, PP.rosters(spark, root) if positions else None)


def season_leaders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return K.season_leaders(PP.ratings(spark, root), k)


def leader_trajectories(spark: SparkSession, root: str) -> DataFrame:
    return K.leader_trajectories(PP.ratings(spark, root))


def densify_seasons(spark: SparkSession, root: str) -> DataFrame:
    return K.densify_seasons(PP.ratings(spark, root))


def moving_average_baseline(spark: SparkSession, root: str) -> DataFrame:
    return K.moving_average_baseline(PP.ratings(spark, root))


def project_linear_drift(spark: SparkSession, root: str) -> DataFrame:
    return K.project_linear_drift(PP.ratings(spark, root))


def veterans(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return K.veterans(PP.clean_games(spark, root), PP.rosters(spark, root), k)


def season_calendar(spark: SparkSession, root: str, first: int | None = None, last: int | None = None) -> DataFrame:
    return K.season_calendar_of(read_table(spark, root, "player_box", ["season_id"]), first, last)


def missing_seasons(spark: SparkSession, root: str, first: int | None = None, last: int | None = None, table: str = "games") -> DataFrame:
    """Expected seasons without clean ``games``, or without ``external_metrics``."""
    lo, hi = first or DEFAULT_SEASONS[0], last or DEFAULT_SEASONS[1]
    stored = {"games": PP.clean_games, "external_metrics": PL.external_metrics_link}[table]
    return K.missing_seasons(K.season_calendar(spark, lo, hi), stored(spark, root))


def game_timeline(spark: SparkSession, root: str, kind: str = "player", entity_id: int | None = None) -> DataFrame:
    """A player's (or team's) dated games in order; by default the lowest player id."""
    games = PP.clean_games(spark, root) if kind == "player" else PT.clean_teams(spark, root)
    id_col = "player_id" if kind == "player" else "team_id"
    if entity_id is None:
        entity_id = games.agg(F.min(id_col)).first()[0]
    return K.game_timeline(games, id_col, entity_id)


def search_players(spark: SparkSession, root: str, text: str = DEFAULT_SEARCH) -> DataFrame:
    return K.search_players(PP.clean_games(spark, root), text)


def season_summary(spark: SparkSession, root: str, column: str = "score_100") -> DataFrame:
    """A column of the ratings, of the team records or of the player-season features, by season."""
    if column == "score_100":
        return K.season_summary(PP.ratings(spark, root), column)
    records = PT.team_records(spark, root)
    return K.season_summary(records if column in records.columns else PP.features(spark, root), column)


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return ST.describe_columns(PP.features(spark, root))


def null_report(spark: SparkSession, root: str, table: str = "player_box") -> DataFrame:
    return ST.null_report(read_table(spark, root, table))


def histogram(spark: SparkSession, root: str, column: str = "pts_mean", bins: int = 30) -> DataFrame:
    return ST.histogram(PP.features(spark, root), column, bins)


def density_curve(spark: SparkSession, root: str, column: str = "pts_mean", points: int = 200) -> DataFrame:
    return ST.density_curve(PP.features(spark, root), column, points)


def box_stats(spark: SparkSession, root: str, column: str = "pts_mean", group: str = "season") -> DataFrame:
    """Box statistics by season, ``position``, ``age_bucket``, or ``result`` (W or L) of single games."""
    if group == "result":
        result = F.when(F.col("win") == 1, "W").when(F.col("win") == 0, "L")
        return ST.box_stats(PP.clean_games(spark, root), column, result)
    feats = PP.features(spark, root)
    if group == "position":
        feats = feats.join(PP.rosters(spark, root).select("player_id", "season", "position"), ["player_id", "season"])
    return ST.box_stats(feats, column, C.age_bucket("age") if group == "age_bucket" else group)


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    feats = PP.features(spark, root)
    return ST.iqr_outliers(feats, ST.numeric_columns(feats), ["player_id", "season"])


def sigma_outliers(spark: SparkSession, root: str) -> DataFrame:
    feats = PP.features(spark, root)
    return ST.sigma_outliers(feats, ST.numeric_columns(feats))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ST.correlation_matrix(PP.features(spark, root))


def correlation_by_season(spark: SparkSession, root: str) -> DataFrame:
    return ST.correlation_by_group(PT.clean_teams(spark, root), SEASON_CORR_COLUMNS, "season")


def trend_line(spark: SparkSession, root: str, x: str = "score_100", y: str = "target_next") -> DataFrame:
    """Rating persistence by default: this season's rating against the next."""
    return ST.trend_line(PP.training_set(spark, root), x, y)


def table_profile(spark: SparkSession, root: str, table: str = "roster_entries") -> DataFrame:
    return ST.table_profile(read_table(spark, root, table))


def approx_stat_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ST.approx_quantiles(PP.clean_games(spark, root), QUANTILE_COLUMNS)


def data_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rule-violation counts over ratings, rosters and raw game lines."""
    ratings = PP.ratings(spark, root)
    box = read_table(spark, root, "player_box")
    roster = read_table(spark, root, "roster_entries")
    team = read_table(spark, root, "team_box")
    r = ratings.agg(
        F.count_if((F.col("score_100") < 0) | (F.col("score_100") > 100)).alias("rating_out_of_range"),
        F.count_if(F.col("score_100").isNull()).alias("rating_null"),
    )
    ro = roster.agg(
        F.count_if(F.col("exp") == "0").alias("exp_zero_coded"),
        F.count_if(C.height_cm("height").isNull()).alias("unparsable_height"),
    )
    # Dealt by key first, so that no scan task holds all the different rows that it reads.
    rows = box.repartition("player_id", "game_id").groupBy(*box.columns).agg(F.count(F.lit(1)).alias("n"))
    keys = rows.groupBy("player_id", "game_id").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("copies"))
    lines = keys.agg(
        F.count_if(F.col("n") > 1).alias("duplicate_player_game"), F.coalesce(F.sum("copies"), F.lit(0)).alias("exact_copy_rows")
    )
    made = box.agg(F.count_if((F.col("fgm") > F.col("fga")) | (F.col("fg3m") > F.col("fg3a")) | (F.col("ftm") > F.col("fta"))).alias("made_over_attempted"))
    lone = team.groupBy("game_id").agg(F.countDistinct("team_id").alias("t")).agg(
        F.count_if(F.col("t") == 1).alias("lone_side_games")
    )
    one = r
    for part in (ro, lines, made, lone):
        one = R.attach_scalar(one, part)
    rules = ["rating_out_of_range", "rating_null", "exp_zero_coded", "duplicate_player_game", "exact_copy_rows",
             "made_over_attempted", "lone_side_games", "unparsable_height"]
    return one.select(F.stack(F.lit(len(rules)), *[x for k in rules for x in (F.lit(k), F.col(k).cast("long"))]).alias("rule", "hits"))


def shot_profile(spark: SparkSession, root: str) -> DataFrame:
    from courtside.operators import shots

    return shots.shot_profile(read_table(spark, root, "shot_chart"))


def rookie_potential(spark: SparkSession, root: str) -> DataFrame:
    from courtside.operators import teams as T

    prospects = read_table(spark, root, "prospects")
    resolved = T.resolve_team(prospects, "team_name", read_table(spark, root, "franchises"))
    return resolved.select("prospect_id", C.rookie_potential("height_cm", "age").alias("potential"), "team_id")


# --- reference SQL (DuckDB) --------------------------------------------------

_R = "WITH " + PP._BASE + "," + R.ratings_cte().strip()

CAREER_CTE = """,
career AS (
  SELECT player_id, avg(score_100) AS career_mean, count(DISTINCT season) AS seasons,
    stddev_samp(score_100) AS career_sd, max(score_100) AS peak,
    max(score_100) / NULLIF(avg(score_100), 0) AS peak_ratio
  FROM ratings WHERE score_100 IS NOT NULL GROUP BY player_id
)"""

CAREER_SUMMARY_SQL = _R + CAREER_CTE + "\nSELECT * FROM career\n"

CAREER_LEADERS_SQL = _R + CAREER_CTE + """
SELECT CAST(row_number() OVER (ORDER BY career_mean DESC, player_id) AS INTEGER) AS rank, player_id, career_mean, seasons
FROM career ORDER BY career_mean DESC, player_id LIMIT 10
"""

SEASON_LEADERS_SQL = _R + """
SELECT season, CAST(rank AS INTEGER) AS rank, player_id, score_100 FROM (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY score_100 DESC, player_id) AS rank
  FROM ratings WHERE score_100 IS NOT NULL
) WHERE rank <= 10
"""

LEADER_TRAJECTORIES_SQL = _R + CAREER_CTE + """,
top AS (SELECT player_id FROM career ORDER BY career_mean DESC, player_id LIMIT 5),
cal AS (SELECT CAST(s AS INTEGER) AS season FROM range((SELECT min(season) FROM ratings), (SELECT max(season) FROM ratings) + 1) t(s))
SELECT t.player_id, c.season, r.score_100 FROM top t CROSS JOIN cal c
LEFT JOIN ratings r ON r.player_id = t.player_id AND r.season = c.season
"""

DENSIFY_SEASONS_SQL = _R + """,
span AS (SELECT player_id, min(season) AS lo, max(season) AS hi FROM ratings GROUP BY player_id),
grid AS (SELECT player_id, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS season FROM span)
SELECT g.player_id, g.season, r.score_100, CASE WHEN r.player_id IS NULL THEN 0 ELSE 1 END AS played
FROM grid g LEFT JOIN ratings r ON r.player_id = g.player_id AND r.season = g.season
"""

MOVING_AVERAGE_BASELINE_SQL = _R + """
SELECT player_id, season,
  avg(score_100) OVER (PARTITION BY player_id ORDER BY season ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS forecast,
  lead(score_100) OVER (PARTITION BY player_id ORDER BY season) AS actual_next,
  lead(score_100) OVER (PARTITION BY player_id ORDER BY season)
    - avg(score_100) OVER (PARTITION BY player_id ORDER BY season ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS error
FROM ratings
"""

PROJECT_LINEAR_DRIFT_SQL = _R + """,
last AS (SELECT player_id, arg_max(score_100, season) AS score_100 FROM ratings WHERE score_100 IS NOT NULL GROUP BY player_id)
SELECT player_id, CAST(h AS INTEGER) AS horizon, score_100 + 2 * h AS pred_score FROM last, range(1, 6) t(h)
"""

VETERANS_SQL = "WITH " + P.CLEAN_GAMES_CTE.strip() + "," + P.ROSTER_CTE.strip() + """,
active AS (SELECT DISTINCT player_id FROM clean WHERE season = (SELECT max(season) FROM clean)),
s AS (SELECT player_id, count(DISTINCT season) AS seasons FROM clean WHERE player_id IN (SELECT player_id FROM active) GROUP BY player_id),
a AS (SELECT player_id, max(age) AS max_age FROM roster GROUP BY player_id)
SELECT CAST(row_number() OVER (ORDER BY seasons DESC, s.player_id) AS INTEGER) AS rank, s.player_id, seasons, max_age
FROM s LEFT JOIN a ON a.player_id = s.player_id ORDER BY seasons DESC, s.player_id LIMIT 5
"""

SEASON_CALENDAR_SQL = """
WITH b AS (SELECT min(TRY_CAST(substr(season_id, -4) AS INTEGER)) AS lo, max(TRY_CAST(substr(season_id, -4) AS INTEGER)) AS hi FROM player_box)
SELECT CAST(y AS INTEGER) AS season, printf('%d-%02d', y, (y + 1) % 100) AS season_label, '2' || CAST(y AS VARCHAR) AS season_id
FROM b, range(b.lo, b.hi + 1) t(y)
"""

MISSING_SEASONS_SQL = "WITH " + P.CLEAN_GAMES_CTE.strip() + f"""
SELECT CAST(y AS INTEGER) AS season, printf('%d-%02d', y, (y + 1) % 100) AS season_label
FROM range({DEFAULT_SEASONS[0]}, {DEFAULT_SEASONS[1] + 1}) t(y)
WHERE y NOT IN (SELECT season FROM clean WHERE season IS NOT NULL)
"""

GAME_TIMELINE_SQL = "WITH " + P.CLEAN_GAMES_CTE.strip() + """
SELECT CAST(row_number() OVER w AS INTEGER) AS seq, game_id, game_date, pts, sum(pts) OVER w AS cumulative_pts
FROM clean WHERE player_id = (SELECT min(player_id) FROM clean) AND game_date IS NOT NULL
WINDOW w AS (ORDER BY game_date, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SEASON_SUMMARY_SQL = _R + """
SELECT season, count(score_100) AS n, min(score_100) AS min, max(score_100) AS max, avg(score_100) AS mean
FROM ratings GROUP BY season
"""

_FEATURE_COLS = [
    "gp", "pts_mean", "reb_mean", "ast_mean", "plus_minus_mean", "min_per_game", "stl_mean", "blk_mean", "tov_mean",
    "efg_pct", "ts_pct", "fg3_pct", "ft_pct", "pts36", "reb36", "ast36", "tov36", "pm36", "usage_rate",
    "ast_tov_ratio", "esv_mean", "avail", "pace", "height_cm", "bmi", "age", "exp",
]
_F = "WITH " + PP._BASE
_LONG = """,
long AS (
  UNPIVOT (SELECT player_id, season, """ + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _FEATURE_COLS) + """ FROM features)
  ON """ + ", ".join(_FEATURE_COLS) + """ INTO NAME "column" VALUE value
)"""

DESCRIBE_COLUMNS_SQL = _F + """,
long AS (
  SELECT * FROM (SELECT """ + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _FEATURE_COLS) + """ FROM features)
  UNPIVOT INCLUDE NULLS (value FOR "column" IN (""" + ", ".join(_FEATURE_COLS) + """))
)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
  quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM long GROUP BY "column"
"""

_BOX_TYPES = [
    ("season_id", "string"), ("season_year", "string"), ("player_id", "bigint"), ("player_name", "string"),
    ("team_id", "bigint"), ("team_abbreviation", "string"), ("team_name", "string"), ("game_id", "string"),
    ("game_date", "string"), ("matchup", "string"), ("wl", "string"), ("min", "double"), ("fgm", "bigint"),
    ("fga", "bigint"), ("fg_pct", "double"), ("fg3m", "bigint"), ("fg3a", "bigint"), ("fg3_pct", "double"),
    ("ftm", "bigint"), ("fta", "bigint"), ("ft_pct", "double"), ("oreb", "bigint"), ("dreb", "bigint"),
    ("reb", "bigint"), ("ast", "bigint"), ("stl", "bigint"), ("blk", "bigint"), ("tov", "bigint"),
    ("pf", "bigint"), ("pts", "bigint"), ("plus_minus", "double"), ("ingested_at", "timestamp"),
]

NULL_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", '{t}' AS type, count(*) FILTER (WHERE "{c}" IS NULL{' OR isnan("' + c + '")' if t == 'double' else ''}) AS nulls,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE "{c}" IS NULL{' OR isnan("' + c + '")' if t == 'double' else ''}) / count(*) END AS null_pct
  FROM player_box"""
    for c, t in _BOX_TYPES
)

HISTOGRAM_SQL = _F + """,
v AS (SELECT CAST(pts_mean AS DOUBLE) AS x FROM features WHERE pts_mean IS NOT NULL),
r AS (SELECT min(x) AS a, max(x) AS b, (max(x) - min(x)) / 30 AS w FROM v HAVING count(*) > 0),
c AS (SELECT CASE WHEN a = b THEN 1 ELSE least(CAST(floor((x - a) / w) AS INTEGER) + 1, 30) END AS bin, count(*) AS n FROM v, r GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin, a, b, w FROM r, range(1, (CASE WHEN a = b THEN 1 ELSE 30 END) + 1) t(i))
SELECT g.bin, CASE WHEN a = b THEN a ELSE a + (g.bin - 1) * w END AS lo, CASE WHEN a = b THEN b ELSE a + g.bin * w END AS hi,
  coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON c.bin = g.bin
"""

DENSITY_CURVE_SQL = _F + """,
v AS (SELECT CAST(pts_mean AS DOUBLE) AS x FROM features WHERE pts_mean IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS a, max(x) AS b FROM v HAVING count(*) > 0),
g AS (SELECT a + j * (b - a) / 199 AS gx, h, n FROM s, range(0, 200) t(j))
SELECT g.gx AS x, CASE WHEN g.h > 0 THEN sum(exp(-((g.gx - v.x) / g.h) * ((g.gx - v.x) / g.h) / 2) / (g.h * sqrt(2 * pi()))) / g.n END AS density
FROM g, v GROUP BY g.gx, g.h, g.n
"""

BOX_STATS_SQL = _F + """,
v AS (SELECT CAST(season AS VARCHAR) AS group_value, CAST(pts_mean AS DOUBLE) AS value FROM features
      WHERE season IS NOT NULL AND pts_mean IS NOT NULL),
q AS (SELECT group_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3 FROM v GROUP BY group_value)
SELECT q.group_value, q1, median, q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q ON q.group_value = v.group_value GROUP BY q.group_value, q1, median, q3
"""

IQR_OUTLIERS_SQL = _F + _LONG + """,
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY "column")
SELECT l."column", player_id, season, value FROM long l JOIN q ON q."column" = l."column"
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""

SIGMA_OUTLIERS_SQL = _F + _LONG + """,
m AS (SELECT "column", avg(value) AS mu, stddev_samp(value) AS sd FROM long GROUP BY "column")
SELECT l."column", count(*) AS n, count(*) FILTER (WHERE abs(value - mu) > 3 * sd) AS outliers,
  (count(*) FILTER (WHERE abs(value - mu) > 3 * sd)) / count(*) AS share
FROM long l JOIN m ON m."column" = l."column" GROUP BY l."column"
"""


def _corr_sql(cols: list[str], source: str, by: str | None) -> str:
    sel, rows = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            tag = f"{a}__{b}"
            sel.append(f'count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS "n_{tag}"')
            sel.append(
                f'CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 '
                f'THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS "r_{tag}"'
            )
            r = f'"r_{tag}"' if a != b else f'CASE WHEN "r_{tag}" IS NOT NULL THEN 1.0 END'
            r = f'CASE WHEN "n_{tag}" >= 2 THEN {r} END'
            key = f"{by}, " if by else ""
            rows.append(f"SELECT {key}'{a}' AS col_a, '{b}' AS col_b, \"n_{tag}\" AS n, {r} AS r FROM agg")
            if a != b:
                rows.append(f"SELECT {key}'{b}' AS col_a, '{a}' AS col_b, \"n_{tag}\" AS n, {r} AS r FROM agg")
    group = f" GROUP BY {by}" if by else ""
    key = f"{by}, " if by else ""
    return f",\nagg AS (SELECT {key}{', '.join(sel)} FROM {source}{group})\n" + "\nUNION ALL\n".join(rows)


CORRELATION_MATRIX_SQL = _F + ",\nfx AS (SELECT " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _FEATURE_COLS) + " FROM features)" + _corr_sql(_FEATURE_COLS, "fx", None)

CORRELATION_BY_SEASON_SQL = "WITH " + P.CLEAN_TEAMS_CTE.strip() + ",\ntx AS (SELECT season, " + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in SEASON_CORR_COLUMNS) + " FROM tclean)" + _corr_sql(SEASON_CORR_COLUMNS, "tx", "season")

TREND_LINE_SQL = _R + "," + PP.NAMES_CTE.strip() + "," + PP.TRAINING_CTE.strip() + """,
p AS (SELECT score_100 AS x, target_next AS y FROM training WHERE score_100 IS NOT NULL AND target_next IS NOT NULL)
SELECT 'score_100' AS x, 'target_next' AS y, count(*) AS n,
  CASE WHEN regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
  avg(y) - (CASE WHEN regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END) * avg(x) AS intercept,
  CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
FROM p
"""

DATA_AUDIT_SQL = _R + """
SELECT 'rating_out_of_range' AS rule, (SELECT count(*) FROM ratings WHERE score_100 < 0 OR score_100 > 100) AS hits
UNION ALL SELECT 'rating_null', (SELECT count(*) FROM ratings WHERE score_100 IS NULL)
UNION ALL SELECT 'exp_zero_coded', (SELECT count(*) FROM roster_entries WHERE exp = '0')
UNION ALL SELECT 'duplicate_player_game', (SELECT count(*) FROM (SELECT player_id, game_id FROM player_box GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'exact_copy_rows', (SELECT count(*) FROM player_box) - (SELECT count(*) FROM (SELECT DISTINCT * FROM player_box))
UNION ALL SELECT 'made_over_attempted', (SELECT count(*) FROM player_box WHERE fgm > fga OR fg3m > fg3a OR ftm > fta)
UNION ALL SELECT 'lone_side_games', (SELECT count(*) FROM (SELECT game_id FROM team_box GROUP BY game_id HAVING count(DISTINCT team_id) = 1))
UNION ALL SELECT 'unparsable_height', (SELECT count(*) FROM roster_entries
  WHERE NOT coalesce(regexp_full_match(regexp_replace(height, '^\\s+|\\s+$', '', 'g'), '[0-9]+-[0-9]+'), false))
"""

_ROSTER_TYPES = [
    ("season", "string"), ("team_id", "bigint"), ("player_id", "bigint"), ("player", "string"), ("num", "string"),
    ("position", "string"), ("height", "string"), ("weight", "string"), ("birth_date", "string"), ("age", "double"),
    ("exp", "string"), ("school", "string"),
]

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", '{t}' AS type,
  (SELECT count(*) FROM roster_entries WHERE "{c}" IS NULL{' OR isnan("' + c + '")' if t == 'double' else ''}) AS nulls,
  (SELECT count(DISTINCT CAST("{c}" AS VARCHAR)) FROM roster_entries) AS "distinct",
  {f'(SELECT avg(CAST("{c}" AS DOUBLE)) FROM roster_entries)' if t in ('bigint', 'double') else 'CAST(NULL AS DOUBLE)'} AS mean,
  {f'(SELECT stddev_samp(CAST("{c}" AS DOUBLE)) FROM roster_entries)' if t in ('bigint', 'double') else 'CAST(NULL AS DOUBLE)'} AS sd,
  coalesce((SELECT list(v ORDER BY n DESC, v ASC)[1:5] FROM (SELECT CAST("{c}" AS VARCHAR) AS v, count(*) AS n
     FROM roster_entries WHERE "{c}" IS NOT NULL GROUP BY 1)), []) AS top_values"""
    for c, t in _ROSTER_TYPES
)

ROOKIE_POTENTIAL_SQL = """
WITH aliases AS (
  SELECT lower(trim(CAST(team_id AS VARCHAR))) AS k, 1 AS p, team_id FROM franchises
  UNION ALL SELECT lower(trim(abbreviation)), 2, team_id FROM franchises
  UNION ALL SELECT lower(trim(full_name)), 3, team_id FROM franchises
  UNION ALL SELECT lower(trim(nickname)), 4, team_id FROM franchises
), best AS (SELECT k, arg_min(team_id, p * 1e12 + team_id) AS team_id FROM aliases WHERE k IS NOT NULL GROUP BY k)
SELECT prospect_id, 50 + 0.1 * (height_cm - 200) + 0.3 * (age - 20) AS potential, b.team_id
FROM prospects LEFT JOIN best b ON b.k = lower(trim(team_name))
"""

SEARCH_PLAYERS_SQL = "WITH " + P.CLEAN_GAMES_CTE.strip() + f""",
hits AS (SELECT DISTINCT player_id FROM clean WHERE player_name IS NOT NULL
         AND contains(lower(strip_accents(player_name)), lower(strip_accents('{DEFAULT_SEARCH}')))),
names AS (SELECT player_id, arg_max(player_name, (game_date IS NOT NULL, game_date, game_id)) AS name
          FROM clean WHERE player_name IS NOT NULL GROUP BY player_id)
SELECT h.player_id, n.name FROM hits h JOIN names n ON n.player_id = h.player_id
"""
