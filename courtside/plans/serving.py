"""The player serving table and the dashboard queries over it.

``player_mart`` joins every player-season table on (player_id, season):
features, rating, archetype, outside metrics and, on each player's latest
season, the five-season projection. All inputs share that grain and key,
so Spark shuffles each once on the key and chains the merge joins; the
franchise table is a fixed, small dimension and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions import columns as C
from courtside.ml import regression as RG
from courtside.operators import careers as K
from courtside.operators import players as P
from courtside.operators import stats as ST
from courtside.operators.rating import attach_scalar
from courtside.plans import linkage as PL
from courtside.plans import models as PM
from courtside.plans import players as PP
from courtside.plans import team_models as TM
from courtside.session import materialize
from courtside.sources.tables import read_table

# Metrics set beside the league mean when none are given.
VERSUS_METRICS = ["pts_mean", "reb_mean", "ast_mean", "score_100"]
# Raw features averaged per archetype.
SEGMENT_FEATURES = ["pts_mean", "reb_mean", "ast_mean", "plus_minus_mean", "avail", "height_cm", "bmi", "age"]
MART_FRONT = [
    "player_id", "season", "player_name", "team_abbreviation", "team_name", "position_name", "score_100",
    "win_shares", "vorp", "proj_1", "proj_2", "proj_3", "proj_4", "proj_5",
]


def build_mart(
    features: DataFrame,
    names: DataFrame,
    franchises: DataFrame,
    positions: DataFrame,
    ratings: DataFrame | None = None,
    archetypes: DataFrame | None = None,
    external: DataFrame | None = None,
    projections: DataFrame | None = None,
) -> DataFrame:
    """One wide row per player-season; an absent optional input gives NULL columns, never fewer rows.

    ``projections`` is ``rating_projections`` output; its values attach to
    the season the projection started from (each player's latest rated
    season) and are NULL on other rows.
    """
    keys = ["player_id", "season"]
    out = features.join(positions, keys, "left")
    if ratings is not None:
        out = out.join(ratings.select(*keys, "score_100"), keys, "left")
    else:
        out = out.withColumn("score_100", F.lit(None).cast("double"))
    if archetypes is not None:
        out = out.join(archetypes.select(*keys, "cluster", "profile_name"), keys, "left")
    else:
        out = out.withColumns({"cluster": F.lit(None).cast("int"), "profile_name": F.lit(None).cast("string")})
    if external is not None:
        out = out.join(external.select(*keys, "win_shares", "vorp"), keys, "left")
    else:
        out = out.withColumns({"win_shares": F.lit(None).cast("double"), "vorp": F.lit(None).cast("double")})
    if projections is not None:
        wide = RG.projections_wide(projections).join(
            projections.groupBy("player_id").agg((F.min("season_projected") - 1).cast("int").alias("season")), "player_id"
        )
        out = out.join(wide, keys, "left")
    else:
        out = out.withColumns({f"proj_{h}": F.lit(None).cast("double") for h in range(1, 6)})
    teams = franchises.select("team_id", F.col("abbreviation").alias("team_abbreviation"), F.col("full_name").alias("team_name"))
    out = out.join(F.broadcast(teams), "team_id", "left").join(names, "player_id", "left")
    out = out.withColumn("position_name", C.position_name("position"))
    rest = [c for c in out.columns if c not in MART_FRONT]
    return out.select(*MART_FRONT, *rest)


def mart(spark: SparkSession, root: str, projections: bool = True, profiles: bool = True, external: bool = True) -> DataFrame:
    """The serving table from the raw tables.

    The rated feature table is stored once; features, ratings, archetypes,
    the training rows and the projections all branch from that copy rather
    than each recomputing it from the box scores. A part that is switched off
    leaves its columns NULL.
    """
    games = PP.clean_games(spark, root)
    names = materialize(P.player_names(games))
    rated = materialize(PP.ratings(spark, root, keep_features=True))
    feats = rated.select(*P.FEATURE_COLUMNS)
    proj = None
    if projections:
        rows = K.labelled_rows(rated, names)
        training = materialize(rows.where(F.col("target_next").isNotNull() & F.col("score_100").isNotNull()))
        b, w = PM.fit_models(training)["ridge"].raw()
        proj = RG.project_ratings(rows.where(F.col("score_100").isNotNull()), b, w)
    return build_mart(
        feats,
        names,
        read_table(spark, root, "franchises"),
        PP.rosters(spark, root).select("player_id", "season", "position"),
        ratings=rated.select("player_id", "season", "score_100"),
        archetypes=TM.archetypes(feats) if profiles else None,
        external=PL.external_metrics(spark, root) if external else None,
        projections=proj,
    )


# --- operators over the mart -------------------------------------------------------

def player_snapshot(m: DataFrame) -> DataFrame:
    """Latest season's rating and bio, and the debut season's team and position, per player."""
    last = F.max_by(F.struct("season", "score_100", "age", "position_name"), "season")
    first = F.min_by(F.struct("season", "team_abbreviation", "position_name"), "season")
    agg = m.groupBy("player_id").agg(last.alias("l"), first.alias("d"))
    return agg.select(
        "player_id",
        F.col("l.season").alias("latest_season"), F.col("l.score_100").alias("score_100"),
        F.col("l.age").alias("age"), F.col("l.position_name").alias("position_name"),
        F.col("d.season").alias("debut_season"), F.col("d.team_abbreviation").alias("debut_team"),
        F.col("d.position_name").alias("debut_position"),
    )


def league_overview(m: DataFrame) -> DataFrame:
    """Headline figures: players, seasons, archetypes, mean career rating, mean TS% and usage."""
    career = m.groupBy("player_id").agg(F.avg("score_100").alias("career"))
    rows = m.agg(
        F.countDistinct("player_id").alias("players"),
        F.countDistinct("season").alias("seasons"),
        F.countDistinct("profile_name").alias("profiles"),
        F.avg("ts_pct").alias("mean_ts"),
        F.avg("usage_rate").alias("mean_usage"),
    )
    return attach_scalar(rows, career.agg(F.avg("career").alias("mean_career"))).select(
        "players", "seasons", "profiles", "mean_career", "mean_ts", "mean_usage"
    )


def player_vs_league(m: DataFrame, player_id: int, metrics: list[str] | None = None) -> DataFrame:
    """The player's metric values beside each season's league mean, as (season, metric) rows."""
    metrics = metrics or VERSUS_METRICS
    mine = m.where(F.col("player_id") == F.lit(player_id)).groupBy("season").agg(*[F.first(x).alias(x) for x in metrics])
    league = m.join(mine.select("season"), "season", "left_semi").groupBy("season").agg(*[F.avg(x).alias(f"_l_{x}") for x in metrics])
    both = mine.join(league, "season")
    stacked = F.stack(F.lit(len(metrics)), *[y for x in metrics for y in (F.lit(x), F.col(x).cast("double"), F.col(f"_l_{x}"))])
    return both.select("season", stacked.alias("metric", "player_value", "league_mean"))


def segment_sizes(df: DataFrame, segment: str, member: str) -> DataFrame:
    """Rows and distinct members per non-NULL segment."""
    return df.where(F.col(segment).isNotNull()).groupBy(F.col(segment).alias("segment")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(member).alias("members")
    )


def segment_profiles(m: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Mean raw features per archetype, rounded half to even to two places."""
    features = features or SEGMENT_FEATURES
    return m.where(F.col("profile_name").isNotNull()).groupBy("profile_name").agg(
        *[F.bround(F.avg(f), 2).alias(f) for f in features]
    )


def rating_by_age_bucket(m: DataFrame) -> DataFrame:
    """Count, mean and exact quartiles of the rating per age bucket."""
    b = m.select(C.age_bucket("age").alias("bucket"), "score_100").where(F.col("bucket").isNotNull() & F.col("score_100").isNotNull())
    stats = b.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.avg("score_100").alias("mean"))
    q = ST.exact_quantiles(b, "score_100", [0.25, 0.5, 0.75], ["bucket"])
    wide = q.groupBy("bucket").agg(*[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    return stats.join(wide, "bucket").select("bucket", "n", "mean", "q1", "median", "q3")


def reference_peer(m: DataFrame) -> DataFrame:
    """For each player, the best-rated earlier player of the same kind.

    A player's debut is their first rated season. Candidates are other
    players' rated rows before the debut, or all their rows when no rated
    row precedes it. Tiers: same cluster as at the debut, same position,
    same position letter, anyone; the first tier with a candidate wins, and
    the peer has the highest mean rating over its rows in that tier (lower
    id on ties).

    Bests are computed per (debut season, tier, key), not per player: the
    rows are paired only with the few distinct debut seasons after them,
    and a group limit keeps the best two per key (the second covers the
    case where the best is the player.)
    """
    rated = m.where(F.col("score_100").isNotNull()).select(
        "player_id", "season", "score_100",
        F.col("cluster").cast("string").alias("k1"),
        F.col("position").alias("k2"),
        F.substring(F.upper(F.trim("position")), 1, 1).alias("k3"),
    )
    debut = rated.groupBy("player_id").agg(F.min_by(F.struct("season", "k1", "k2", "k3"), "season").alias("d")).select(
        "player_id", F.col("d.season").alias("debut"), "d.k1", "d.k2", "d.k3"
    )
    span = rated.agg(F.min("season").alias("first"), F.max("season").alias("last")).first()
    first, last = span["first"], span["last"]
    debuts = debut.select("debut").distinct()
    # Each row is offered to the later seasons of the calendar (an explode),
    # then kept for those that are someone's debut (an equi-join on the
    # small distinct-debut table).
    later = rated.select("*", F.explode(F.sequence(F.col("season") + 1, F.greatest(F.col("season") + 1, F.lit(last)))).alias("debut"))
    asof = later.join(F.broadcast(debuts), "debut").select("debut", "player_id", "score_100", "k1", "k2", "k3")
    # Players debuting in the first rated season have nothing before them: they use every season.
    every = rated.select(F.lit(first).alias("debut"), "player_id", "score_100", "k1", "k2", "k3").withColumn("_all", F.lit(True))
    cands = asof.withColumn("_all", F.lit(False)).unionByName(every)
    tiers = F.stack(F.lit(4), F.lit(1), F.col("k1"), F.lit(2), F.col("k2"), F.lit(3), F.col("k3"), F.lit(4), F.lit("*")).alias("tier", "key")
    long = cands.select("debut", "_all", "player_id", "score_100", tiers).where(F.col("key").isNotNull())
    means = long.groupBy("debut", "_all", "tier", "key", "player_id").agg(F.avg("score_100").alias("mean"))
    w = Window.partitionBy("debut", "_all", "tier", "key").orderBy(F.col("mean").desc(), "player_id")
    best = means.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    has_prior = asof.select("debut").distinct().withColumn("_prior", F.lit(True))
    me = debut.join(has_prior, "debut", "left").withColumn("_all", F.col("_prior").isNull())
    me_long = me.select("player_id", "debut", "_all", F.stack(F.lit(4), F.lit(1), F.col("k1"), F.lit(2), F.col("k2"), F.lit(3), F.col("k3"), F.lit(4), F.lit("*")).alias("tier", "key"))
    hits = me_long.join(best.withColumnRenamed("player_id", "peer_id"), ["debut", "_all", "tier", "key"]).where(F.col("peer_id") != F.col("player_id"))
    pick = hits.groupBy("player_id").agg(F.min_by(F.struct("peer_id", "tier", "mean"), F.struct("tier", "rn")).alias("p"))
    return debut.select("player_id").join(pick, "player_id", "left").select(
        "player_id", F.col("p.peer_id").alias("peer_id"), F.col("p.tier").cast("int").alias("tier"), F.col("p.mean").alias("peer_mean")
    )


def projection_trajectory(m: DataFrame) -> DataFrame:
    """Each player's projection, back from the ``proj_n`` columns of their latest row to (horizon, season, value) rows."""
    latest = m.groupBy("player_id").agg(F.max_by(F.struct("season", *[f"proj_{h}" for h in range(1, 6)]), "season").alias("r"))
    stacked = F.stack(F.lit(5), *[x for h in range(1, 6) for x in (F.lit(h), F.col(f"r.proj_{h}"))]).alias("horizon", "value")
    return latest.select("player_id", F.col("r.season").alias("_s"), stacked).where(F.col("value").isNotNull()).select(
        "player_id", F.col("horizon").cast("int"), (F.col("_s") + F.col("horizon")).cast("int").alias("season"), "value"
    )


def compare_players(m: DataFrame, player_id: int, other_id: int) -> DataFrame:
    """Two players' rating series stacked, e.g. a player beside their reference peer."""
    return m.where(F.col("player_id").isin(player_id, other_id)).select(
        "season", "player_id", F.when(F.col("player_id") == F.lit(player_id), "player").otherwise("peer").alias("role"), "score_100"
    )


# --- registered jobs ----------------------------------------------------------------

def player_mart(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root)


def player_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return player_snapshot(mart(spark, root, projections=False, profiles=False, external=False))


def league_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return league_overview(mart(spark, root, projections=False, external=False))


def player_vs_league_job(spark: SparkSession, root: str, player_id: int | None = None) -> DataFrame:
    m = mart(spark, root, projections=False, profiles=False, external=False)
    if player_id is None:
        player_id = m.agg(F.min("player_id")).first()[0]
    return player_vs_league(m, player_id)


def segment_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    return segment_sizes(mart(spark, root, projections=False, external=False), "profile_name", "player_id")


def segment_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return segment_profiles(mart(spark, root, projections=False, external=False))


def rating_by_age_bucket_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_by_age_bucket(mart(spark, root, projections=False, profiles=False, external=False))


def peer_rows(spark: SparkSession, root: str) -> DataFrame:
    """What the peer search reads of each player-season: rating, position and archetype."""
    m = mart(spark, root, projections=False, external=False)
    return m.select("player_id", "season", "score_100", "position", "cluster")


def reference_peer_job(spark: SparkSession, root: str) -> DataFrame:
    return reference_peer(materialize(peer_rows(spark, root)))


# --- reference SQL (DuckDB) for the queries that do not depend on fitted models ---------

_POSITION_NAME_SQL = "CASE upper(trim(ro.position)) " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in C.POSITION_NAMES.items()
) + " ELSE ro.position END"

_MART_WITH = "WITH " + PP._BASE + "," + PP.R.ratings_cte().strip() + f""",
mart AS (
  SELECT f.*, r.score_100, ro.position, {_POSITION_NAME_SQL} AS position_name, fr.abbreviation AS team_abbreviation
  FROM features f
  LEFT JOIN ratings r ON r.player_id = f.player_id AND r.season = f.season
  LEFT JOIN roster ro ON ro.player_id = f.player_id AND ro.season = f.season
  LEFT JOIN franchises fr ON fr.team_id = f.team_id
)"""

RATING_BY_AGE_BUCKET_SQL = _MART_WITH + """,
b AS (
  SELECT CASE WHEN age > 18 AND age <= 22 THEN '(18, 22]' WHEN age > 22 AND age <= 26 THEN '(22, 26]'
              WHEN age > 26 AND age <= 30 THEN '(26, 30]' WHEN age > 30 AND age <= 34 THEN '(30, 34]'
              WHEN age > 34 AND age <= 40 THEN '(34, 40]' END AS bucket, score_100
  FROM mart
)
SELECT bucket, count(*) AS n, avg(score_100) AS mean, quantile_cont(score_100, 0.25) AS q1,
  quantile_cont(score_100, 0.5) AS median, quantile_cont(score_100, 0.75) AS q3
FROM b WHERE bucket IS NOT NULL AND score_100 IS NOT NULL GROUP BY bucket
"""

PLAYER_SNAPSHOT_SQL = _MART_WITH + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season DESC) AS last_rn,
    row_number() OVER (PARTITION BY player_id ORDER BY season) AS first_rn
  FROM mart
)
SELECT l.player_id, l.season AS latest_season, l.score_100, l.age, l.position_name,
  d.season AS debut_season, d.team_abbreviation AS debut_team, d.position_name AS debut_position
FROM ranked l JOIN ranked d ON d.player_id = l.player_id AND d.first_rn = 1
WHERE l.last_rn = 1
"""

PLAYER_VS_LEAGUE_SQL = _MART_WITH + """,
p AS (SELECT min(player_id) AS pid FROM mart),
mine AS (SELECT m.* FROM mart m, p WHERE m.player_id = p.pid),
league AS (
  SELECT season, avg(pts_mean) AS pts_mean, avg(reb_mean) AS reb_mean, avg(ast_mean) AS ast_mean,
    avg(score_100) AS score_100
  FROM mart WHERE season IN (SELECT season FROM mine) GROUP BY season
)
""" + "\nUNION ALL\n".join(
    f"SELECT m.season, '{x}' AS metric, CAST(m.{x} AS DOUBLE) AS player_value, l.{x} AS league_mean "
    f"FROM mine m JOIN league l ON l.season = m.season"
    for x in VERSUS_METRICS
) + "\n"
