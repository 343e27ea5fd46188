"""Jobs that check and trace the collected box scores themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions import columns as C
from courtside.operators import games as G
from courtside.operators import players as P
from courtside.plans import players as PP
from courtside.sources.tables import read_table, table_path


def player_game_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each player's game line, when it held and what it changed.

    Copies are dropped and versions compared in windows over the same key, so
    the lines are shuffled once.
    """
    # Read with the file's own schema, which keeps ``ingested_at`` free of a time zone.
    lines = spark.read.parquet(table_path(root, "player_box")).select("player_id", "game_id", F.col("ingested_at").cast("timestamp_ntz").alias("valid_from"), *G.COUNTS)
    order = Window.partitionBy("player_id", "game_id").orderBy("valid_from")
    copy = (F.row_number().over(order) > 1) & F.lag("valid_from").over(order).eqNullSafe(F.col("valid_from"))
    lines = lines.withColumn("_copy", copy).where(~F.col("_copy"))
    version = F.row_number().over(order)
    differs = [F.when((version > 1) & ~F.col(c).eqNullSafe(F.lag(c).over(order)), F.lit(c)) for c in sorted(G.COUNTS)]
    return lines.select(
        "player_id", "game_id", version.alias("version"), "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
        "pts", "reb", "ast", F.array_compact(F.array(*differs)).alias("changed"),
    )


def reconcile_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Where a team's box score differs from the sum of its players' latest lines, or one of the two is absent."""
    keys = ["game_id", "team_id"]
    players = G.latest_version(read_table(spark, root, "player_box").select("player_id", *keys, "ingested_at", *G.COUNTS), ["player_id", "game_id"])
    players = players.select(*keys, F.lit(False).alias("team"), *G.COUNTS)
    teams = read_table(spark, root, "team_box").select(*keys, F.lit(True).alias("team"), *G.COUNTS)
    own = F.col("team")
    both = players.unionByName(teams).groupBy(*keys).agg(
        (F.max(own) != F.min(own)).alias("_both"),
        *[x for c in G.COUNTS for x in (F.max(F.when(own, F.col(c))).alias(f"t_{c}"), F.sum(F.when(~own, F.col(c))).alias(f"p_{c}"))],
    )
    each = F.stack(F.lit(len(G.COUNTS)), *[x for c in G.COUNTS for x in (F.lit(c), F.col(f"t_{c}"), F.col(f"p_{c}"))])
    long = both.select(*keys, "_both", each.alias("statistic", "team_total", "player_total"))
    return long.where(~F.col("_both") | ~F.col("team_total").eqNullSafe(F.col("player_total"))).select(
        *keys, "statistic", "team_total", "player_total", (F.col("team_total") - F.col("player_total")).alias("difference")
    )


def shooting_splits(spark: SparkSession, root: str) -> DataFrame:
    """Mean two-point, three-point and free-throw rates of a player's games in each season."""
    two = C.ratio(F.col("fgm") - F.col("fg3m"), F.col("fga") - F.col("fg3a"))
    return PP.clean_games(spark, root).groupBy("player_id", "season").agg(
        F.avg(two).alias("fg2_pct"), F.avg(C.ratio("fg3m", "fg3a")).alias("fg3_pct"), F.avg(C.ratio("ftm", "fta")).alias("ft_pct")
    )


# --- reference SQL (DuckDB) ------------------------------------------------------

PLAYER_GAME_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (player_id, game_id, ingested_at) * FROM player_box),
v AS (
  SELECT *, row_number() OVER w AS version, lead(ingested_at) OVER w AS valid_to,
    """ + ", ".join(f"lag({c}) OVER w AS p_{c}" for c in G.COUNTS) + """
  FROM d WINDOW w AS (PARTITION BY player_id, game_id ORDER BY ingested_at NULLS FIRST)
)
SELECT player_id, game_id, CAST(version AS INTEGER) AS version, ingested_at AS valid_from, valid_to, pts, reb, ast,
  list_filter([""" + ", ".join(f"CASE WHEN version > 1 AND {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in sorted(G.COUNTS)) + """],
    lambda x: x IS NOT NULL) AS changed
FROM v
"""

RECONCILE_BOX_SCORES_SQL = """
WITH t AS (SELECT DISTINCT ON (team_id, game_id) *, 1 AS here FROM team_box),
latest AS (SELECT DISTINCT ON (player_id, game_id) * FROM player_box ORDER BY player_id, game_id, ingested_at DESC NULLS LAST),
p AS (SELECT team_id, game_id, 1 AS here, """ + ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in G.COUNTS) + """ FROM latest GROUP BY team_id, game_id),
j AS (
""" + "\n  UNION ALL ".join(
    f"SELECT coalesce(t.game_id, p.game_id) AS game_id, coalesce(t.team_id, p.team_id) AS team_id, '{c}' AS statistic, "
    f"t.{c} AS team_total, p.{c} AS player_total, t.here IS NULL OR p.here IS NULL AS lone "
    f"FROM t FULL JOIN p ON t.team_id = p.team_id AND t.game_id = p.game_id"
    for c in G.COUNTS
) + """
)
SELECT game_id, team_id, statistic, team_total, player_total, team_total - player_total AS difference
FROM j WHERE lone OR team_total IS DISTINCT FROM player_total
"""

SHOOTING_SPLITS_SQL = "WITH " + P.CLEAN_GAMES_CTE.strip() + """
SELECT player_id, season, avg((fgm - fg3m) / NULLIF(fga - fg3a, 0)) AS fg2_pct,
  avg(fg3m / NULLIF(fg3a, 0)) AS fg3_pct, avg(ftm / NULLIF(fta, 0)) AS ft_pct
FROM clean GROUP BY player_id, season
"""
