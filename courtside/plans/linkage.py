"""Outside-metrics jobs: extraction, linkage, unmatched names, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import columns as C
from courtside.operators import games as G
from courtside.operators import linkage as L
from courtside.operators import players as P
from courtside.operators import rating as R
from courtside.plans import players as PP
from courtside.session import materialize, scratch_path
from courtside.sources.sinks import publish
from courtside.sources.tables import read_table


def linked(spark: SparkSession, root: str) -> DataFrame:
    table = L.extract_stat_table(read_table(spark, root, "stat_pages"))
    # Exact, fuzzy and alias matching all read the player names: store the distinct pairs once.
    names = materialize(PP.clean_games(spark, root).where(F.col("player_name").isNotNull()).select("player_id", "player_name").distinct())
    return L.link_external_metrics(table, names, read_table(spark, root, "name_aliases"))


def external_metrics_link(spark: SparkSession, root: str) -> DataFrame:
    return linked(spark, root).select(*L.LINK_COLUMNS)


def unmatched_names(spark: SparkSession, root: str) -> DataFrame:
    return L.unmatched_names(linked(spark, root))


def external_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One matched outside row per (player, season)."""
    return L.first_link_per_player_season(linked(spark, root))


def link_check(spark: SparkSession, root: str) -> DataFrame:
    """How many linked outside rows the box scores confirm, by season and matching method.

    A row is confirmed if its player has a clean game for the row's team in that season.
    Else a namesake may have one. The rows not confirmed are published for review.
    """
    team = F.trim("Tm").alias("team")
    teams = L.extract_stat_table(read_table(spark, root, "stat_pages"), ("Player", "Tm")).select("page_id", "row_pos", team)
    rows = materialize(linked(spark, root).where("player_id IS NOT NULL").select(*L.LINK_COLUMNS).join(teams, ["page_id", "row_pos"], "left"))
    raw = read_table(spark, root, "player_box").where(C.is_regular("season_id"))
    games = G.latest_version(raw.select("player_id", "game_id", "season_id", "team_abbreviation", "player_name", "ingested_at"), ["player_id", "game_id"])
    seen = materialize(games.select("player_id", C.season_from_id("season_id").alias("season"), "team_abbreviation", F.trim("player_name").alias("name")).distinct())
    played = seen.select("player_id", "season", F.explode(F.array("team_abbreviation", F.lit("TOT"))).alias("team")).distinct()
    names = seen.where("name IS NOT NULL").select("player_id", "name").distinct().select("player_id", C.normalize_name("name").alias("norm")).where("norm <> ''").distinct()
    sure = rows.join(played, ["player_id", "season", "team"], "left_semi").select("page_id", "row_pos", F.lit("confirmed").alias("verdict"))
    open_rows = rows.join(sure, ["page_id", "row_pos"], "left_anti").select("page_id", "row_pos", "player_id", "season", "team")
    others = open_rows.join(names, "player_id").join(names.withColumnRenamed("player_id", "other"), "norm").where("other <> player_id")
    fits = played.withColumnRenamed("player_id", "other")
    sake = others.join(fits, ["other", "season", "team"], "left_semi").select("page_id", "row_pos", F.lit("namesake").alias("verdict")).distinct()
    judged = rows.join(sure.union(sake), ["page_id", "row_pos"], "left").withColumn("verdict", F.coalesce("verdict", F.lit("unexplained")))
    judged = materialize(judged)
    publish(judged.where("verdict <> 'confirmed'"), scratch_path(spark, "links-to-review"))
    counts = [F.count_if(F.col("verdict") == v).alias(v) for v in ("confirmed", "namesake", "unexplained")]
    out = judged.groupBy("season", "match_method").agg(F.count(F.lit(1)).alias("linked"), *counts)
    return out.withColumn("confirmed_share", F.col("confirmed") / F.col("linked"))


def external_validation(spark: SparkSession, root: str, goal: float = 0.7) -> DataFrame:
    """Pearson r of the rating with outside win shares and VORP."""
    both = PP.ratings(spark, root).join(external_metrics(spark, root), ["player_id", "season"])
    agg = both.agg(
        F.count_if(F.col("score_100").isNotNull() & F.col("win_shares").isNotNull()).alias("n_ws"),
        R.pearson("score_100", "win_shares").alias("r_ws"),
        F.count_if(F.col("score_100").isNotNull() & F.col("vorp").isNotNull()).alias("n_vorp"),
        R.pearson("score_100", "vorp").alias("r_vorp"),
    )
    long = agg.select(
        F.stack(F.lit(2), F.lit("win_shares"), F.col("n_ws"), F.col("r_ws"), F.lit("vorp"), F.col("n_vorp"), F.col("r_vorp"))
        .alias("metric", "n", "r")
    )
    r = F.when(F.col("n") >= 2, F.col("r"))
    return long.select("metric", "n", r.alias("r"), (r >= goal).alias("meets_goal"))


# --- reference SQL (DuckDB): brute-force matching over every candidate ------------

def _norm_sql(x: str) -> str:
    s = f"regexp_replace(strip_accents(coalesce({x}, '')), '[-–]', ' ', 'g')"
    s = f"trim(regexp_replace(lower({s}), '[^a-z0-9 ]+', '', 'g'))"
    s = f"regexp_replace({s}, '\\b(jr|sr|ii|iii|iv)\\b', '', 'g')"
    return f"trim(regexp_replace({s}, '\\s+', ' ', 'g'))"


_CELL_SQL = "'(?s)<t[dh][^>]*>(.*?)</t[dh]>'"
_TXT = "lambda x: trim(regexp_replace(x, '<[^>]+>', '', 'g'))"


def _sorted(x: str) -> str:
    return f"array_to_string(list_sort(string_split({x}, ' ')), ' ')"


def _score(a: str, b: str) -> str:
    return f"100.0 * (1 - levenshtein({a}, {b}) / greatest(length({a}), length({b})))"


LINK_BODY = f"""
pg AS (SELECT * FROM stat_pages WHERE page_id IN (SELECT min(page_id) FROM stat_pages GROUP BY html)),
t AS (SELECT page_id, end_year, regexp_extract(html, '(?s)<table.*?</table>', 0) AS t FROM pg),
h AS (SELECT page_id, end_year,
        regexp_extract_all(regexp_extract(t, '(?s)<thead[^>]*>(.*?)</thead>', 1), '(?s)<tr[^>]*>(.*?)</tr>', 1) AS hr,
        regexp_extract_all(regexp_extract(t, '(?s)<tbody[^>]*>(.*?)</tbody>', 1), '(?s)<tr[^>]*>(.*?)</tr>', 1) AS body
      FROM t),
hd AS (SELECT page_id, end_year, list_transform(regexp_extract_all(hr[-1], {_CELL_SQL}, 1), {_TXT}) AS header, body FROM h),
ix AS (SELECT page_id, end_year, list_position(header, 'Player') AS ip, list_position(header, 'WS') AS iw,
         list_position(header, 'VORP') AS iv, body FROM hd
       WHERE list_position(header, 'Player') > 0 AND list_position(header, 'WS') > 0 AND list_position(header, 'VORP') > 0),
r AS (SELECT page_id, end_year, ip, iw, iv, unnest(body) AS row, generate_subscripts(body, 1) AS pos FROM ix),
c AS (SELECT page_id, end_year, pos, ip, iw, iv, list_transform(regexp_extract_all(row, {_CELL_SQL}, 1), {_TXT}) AS cells FROM r),
e AS (SELECT page_id, end_year, pos, cells[ip] AS player, cells[iw] AS ws, cells[iv] AS vorp FROM c
      WHERE coalesce(cells[ip] <> 'Player', true)),
ext AS (SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY pos) AS INTEGER) AS row_pos,
          end_year - 1 AS season, player AS player_name, {_norm_sql('player')} AS norm,
          TRY_CAST(NULLIF(ws, '') AS DOUBLE) AS win_shares, TRY_CAST(NULLIF(vorp, '') AS DOUBLE) AS vorp FROM e),
cands AS (SELECT norm, min(player_id) AS player_id FROM (
            SELECT {_norm_sql('player_name')} AS norm, player_id FROM clean WHERE player_name IS NOT NULL)
          WHERE norm <> '' GROUP BY norm),
misses AS (SELECT DISTINCT norm FROM ext WHERE norm <> '' AND norm NOT IN (SELECT norm FROM cands)),
scored AS (SELECT m.norm, c.player_id,
             greatest({_score('m.norm', 'c.norm')}, {_score(_sorted('m.norm'), _sorted('c.norm'))}) AS score
           FROM misses m, cands c),
fuzzy AS (SELECT norm, arg_max(player_id, score * 1e12 - player_id) AS player_id FROM scored WHERE score >= 90 GROUP BY norm),
alias AS (SELECT a.alias_norm AS norm, min(c.player_id) AS player_id FROM name_aliases a JOIN cands c ON c.norm = a.target_norm
          GROUP BY a.alias_norm),
linked AS (
  SELECT x.page_id, x.row_pos, x.season, x.player_name, coalesce(ex.player_id, f.player_id, al.player_id) AS player_id,
    CASE WHEN ex.player_id IS NOT NULL THEN 'exact' WHEN f.player_id IS NOT NULL THEN 'fuzzy'
         WHEN al.player_id IS NOT NULL THEN 'alias' END AS match_method, x.win_shares, x.vorp, x.norm
  FROM ext x LEFT JOIN cands ex ON ex.norm = x.norm LEFT JOIN fuzzy f ON f.norm = x.norm LEFT JOIN alias al ON al.norm = x.norm
)"""

LINK_CTE = "WITH " + P.CLEAN_GAMES_CTE.strip() + "," + LINK_BODY

EXTERNAL_METRICS_LINK_SQL = LINK_CTE + """
SELECT page_id, row_pos, season, player_name, player_id, match_method, win_shares, vorp FROM linked
"""

UNMATCHED_NAMES_SQL = LINK_CTE + """
SELECT DISTINCT player_name, norm AS name_norm FROM linked WHERE player_id IS NULL
"""

EXTERNAL_VALIDATION_SQL = "WITH " + PP._BASE + "," + LINK_BODY + "," + R.ratings_cte().strip() + """,
ext1 AS (SELECT player_id, season, arg_min(win_shares, page_id * 1e6 + row_pos) AS win_shares,
           arg_min(vorp, page_id * 1e6 + row_pos) AS vorp
         FROM linked WHERE player_id IS NOT NULL GROUP BY player_id, season),
b AS (SELECT r.score_100, e.win_shares, e.vorp FROM ratings r JOIN ext1 e ON e.player_id = r.player_id AND e.season = r.season),
m AS (
  SELECT 'win_shares' AS metric, count(*) FILTER (WHERE score_100 IS NOT NULL AND win_shares IS NOT NULL) AS n,
    CASE WHEN regr_sxx(win_shares, score_100) > 0 AND regr_syy(win_shares, score_100) > 0
      THEN regr_sxy(win_shares, score_100) / sqrt(regr_sxx(win_shares, score_100) * regr_syy(win_shares, score_100)) END AS r FROM b
  UNION ALL
  SELECT 'vorp', count(*) FILTER (WHERE score_100 IS NOT NULL AND vorp IS NOT NULL),
    CASE WHEN regr_sxx(vorp, score_100) > 0 AND regr_syy(vorp, score_100) > 0
      THEN regr_sxy(vorp, score_100) / sqrt(regr_sxx(vorp, score_100) * regr_syy(vorp, score_100)) END FROM b
)
SELECT metric, n, CASE WHEN n >= 2 THEN r END AS r, CASE WHEN n >= 2 THEN r END >= 0.7 AS meets_goal FROM m
"""
