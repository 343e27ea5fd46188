"""Team profiles, styles, records, splits, form and matchups.

``teams`` below is always the clean team game table
(``games.clean_team_games``): regular season, one row per (team, game).
Per-team aggregates have one row per team or team-season, so joins against
them are small; per-game lookups (the opponent's line) use a window on
``game_id``, whose partitions hold the two sides of one game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators import sequences as S
from courtside.operators.rating import attach_scalar, pearson

EPS = 1e-5

PROFILE_MEANS = ["pts", "reb", "ast", "stl", "blk", "tov", "fg3m", "oreb", "fga", "fta", "plus_minus"]
PROFILE_COLUMNS = [
    "team_id", "games", "pts", "reb", "ast", "stl", "blk", "tov", "fg3m", "oreb", "plus_minus",
    "ast_tov", "oreb_share", "fg3_rate", "off_score", "def_score", "off_z", "def_z",
]
TREND_STATS = ["pts", "reb", "ast", "stl", "blk", "tov", "fg3m", "plus_minus"]
LEADER_METRICS = ["pts", "reb", "ast", "stl", "blk", "fg3m", "off_z", "def_z"]
LEARNED_OFFENCE = ["pts", "ast", "fg3m"]
LEARNED_DEFENCE = ["reb", "stl", "blk", "tov"]


def zscore_across(df: DataFrame, col: str, out: str, ddof: int = 1) -> DataFrame:
    """z-score of ``col`` across all rows (sample sd by default).

    NULL with fewer than two rows or a zero sd.
    """
    sd = F.stddev_samp(col) if ddof == 1 else F.stddev_pop(col)
    stats = df.agg(F.avg(col).alias("_m"), sd.alias("_s"), F.count(col).alias("_n"), (F.min(col) == F.max(col)).alias("_k"))
    z = F.when((F.col("_n") >= 2) & ~F.col("_k") & (F.col("_s") > 0), (F.col(col) - F.col("_m")) / F.col("_s"))
    return attach_scalar(df, stats).withColumn(out, z).drop("_m", "_s", "_n", "_k")


def team_profiles(teams: DataFrame) -> DataFrame:
    """All-time mean box score per team, three ratios and offence/defence scores."""
    c = F.col
    prof = teams.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.avg(m).alias(m) for m in PROFILE_MEANS],
        F.avg(c("ast") / (c("tov") + F.lit(EPS))).alias("ast_tov"),
        F.avg(c("oreb") / (c("reb") + F.lit(EPS))).alias("oreb_share"),
        F.avg(c("fg3a") / (c("fga") + F.lit(EPS))).alias("fg3_rate"),
    ).withColumns({
        "off_score": c("pts") + c("ast") + c("fg3m") + c("oreb"),
        "def_score": c("reb") + c("stl") + c("blk") - c("tov"),
    })
    prof = zscore_across(prof, "off_score", "off_z")
    prof = zscore_across(prof, "def_score", "def_z")
    return prof.select(*PROFILE_COLUMNS)


def team_styles(profiles: DataFrame, t: float = 0.5) -> DataFrame:
    """Absolute and relative style labels from the offence and defence z-scores."""
    off, de = F.col("off_z"), F.col("def_z")
    absolute = F.when(off > t, "offensive").when(de > t, "defensive").otherwise("balanced")
    relative = F.when(off > de + t, "offensive").when(de > off + t, "defensive").otherwise("balanced")
    return profiles.select("team_id", "off_z", "def_z", absolute.alias("style_absolute"), relative.alias("style_relative"))


def team_records(teams: DataFrame) -> DataFrame:
    """Games, decided games, wins and win rate per (team, season)."""
    out = teams.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count("win").alias("decided"),
        F.count_if(F.col("win") == 1).alias("wins"),
    )
    return out.withColumn("win_rate", F.try_divide(F.col("wins").cast("double"), F.col("decided").cast("double")))


def team_trends(teams: DataFrame, period: str = "season") -> DataFrame:
    """Mean statistics per team and season, or per calendar year of the date."""
    if period == "season":
        df, key = teams, F.col("season")
    elif period == "year":
        df, key = teams.where(F.col("game_date").isNotNull()), F.year("game_date")
    else:
        raise ValueError("period must be 'season' or 'year'")
    out = df.withColumn("period_value", key.cast("int")).groupBy("team_id", "period_value").agg(
        F.count(F.lit(1)).alias("games"), *[F.avg(s).alias(s) for s in TREND_STATS]
    )
    return out.select("team_id", "period_value", "games", *TREND_STATS)


def home_away_splits(teams: DataFrame) -> DataFrame:
    """Games, wins and mean statistics per team and venue."""
    return teams.groupBy("team_id", "is_home").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("win") == 1).alias("wins"),
        *[F.avg(s).alias(s) for s in ("pts", "reb", "ast", "plus_minus")],
    )


def with_opponent_points(teams: DataFrame) -> DataFrame:
    """Adds ``opp_pts``: mean points of the other rows of the same game.

    A window on ``game_id`` sees only the sides of one game.
    """
    g = Window.partitionBy("game_id")
    total, rows = F.sum("pts").over(g), F.count(F.lit(1)).over(g)
    return teams.withColumn("opp_pts", F.when(rows > 1, (total - F.col("pts")) / (rows - 1)))


def head_to_head(teams: DataFrame) -> DataFrame:
    """Results and points for and against per team and opponent code, both venues."""
    df = with_opponent_points(teams).where(F.col("opponent").isNotNull())
    return df.groupBy("team_id", "opponent").agg(
        F.count("win").alias("decided"),
        F.avg("win").alias("win_rate"),
        F.avg("pts").alias("points_for"),
        F.avg("opp_pts").alias("points_against"),
    )


def points_allowed(teams: DataFrame) -> DataFrame:
    """Mean points scored against each team, over games with an opponent row."""
    df = with_opponent_points(teams).where(F.col("opp_pts").isNotNull())
    return df.groupBy("team_id").agg(F.count(F.lit(1)).alias("games"), F.avg("opp_pts").alias("pts_allowed"))


def schedule_counts(teams: DataFrame) -> DataFrame:
    """Distinct games and teams per season, and games with only one side."""
    per_game = teams.groupBy("season", "game_id").agg(F.count(F.lit(1)).alias("sides"))
    lone = per_game.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("sides") == 1).alias("lone_side_games")
    )
    distinct_teams = teams.groupBy("season").agg(F.countDistinct("team_id").alias("teams"))
    return lone.join(distinct_teams, "season").select("season", "games", "teams", "lone_side_games")


def rolling_form(teams: DataFrame, n: int = 5) -> DataFrame:
    """Trailing ``n``-game means of points, rebounds and assists, across seasons."""
    dated = teams.where(F.col("game_date").isNotNull())
    order = ["game_date", "game_id"]
    cols = {
        "pts_form": ("pts", True), "reb_form": ("reb", True), "ast_form": ("ast", True), "prior_pts": ("pts", False),
    }
    out = S.trailing_means(dated, "team_id", "season", order, cols, n)
    return out.select("team_id", "game_id", "game_date", "pts_form", "reb_form", "ast_form", "prior_pts")


def recent_games(teams: DataFrame, n: int = 5) -> DataFrame:
    """Each team's last ``n`` dated games, rank 1 the oldest of them."""
    dated = teams.where(F.col("game_date").isNotNull())
    latest = Window.partitionBy("team_id").orderBy(F.desc("game_date"), F.desc("game_id"))
    last = dated.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= n)
    oldest = Window.partitionBy("team_id").orderBy("game_date", "game_id")
    return last.select("team_id", F.row_number().over(oldest).alias("rank"), "game_id", "game_date", "pts", "win")


def team_leaders(profiles: DataFrame, metrics: list[str] | None = None, k: int = 10) -> DataFrame:
    """Top ``k`` teams per profile metric, ties to the lower team id."""
    metrics = metrics or LEADER_METRICS
    long = profiles.select(
        "team_id",
        F.stack(F.lit(len(metrics)), *[x for m in metrics for x in (F.lit(m), F.col(m).cast("double"))]).alias("metric", "value"),
    ).where(F.col("value").isNotNull())
    w = Window.partitionBy("metric").orderBy(F.desc("value"), "team_id")
    ranked = long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("metric", "rank", "team_id", "value")


def team_scores_learned(teams: DataFrame, signed: bool = False) -> DataFrame:
    """Offence and defence scores weighted by each statistic's correlation with winning.

    weight = |r| / sum |r| over the seven statistics (``signed`` keeps the
    sign of r instead). One aggregate gives all seven correlations.
    """
    stats = LEARNED_OFFENCE + LEARNED_DEFENCE
    decided = teams.where(F.col("win").isNotNull())
    corr = decided.agg(*[F.coalesce(pearson(s, "win"), F.lit(0.0)).alias(f"_r_{s}") for s in stats])
    size = (lambda x: x) if signed else F.abs
    total = None
    for s in stats:
        total = F.abs(F.col(f"_r_{s}")) if total is None else total + F.abs(F.col(f"_r_{s}"))
    weights = corr.select(*[F.try_divide(size(F.col(f"_r_{s}")), total).alias(f"_w_{s}") for s in stats])
    means = teams.groupBy("team_id").agg(*[F.avg(s).alias(s) for s in stats])

    def score(cols):
        out = None
        for s in cols:
            term = F.coalesce(F.col(f"_w_{s}"), F.lit(0.0)) * F.col(s)
            out = term if out is None else out + term
        return out

    scored = attach_scalar(means, weights).select(
        "team_id", score(LEARNED_OFFENCE).alias("off"), score(LEARNED_DEFENCE).alias("def")
    )
    scored = zscore_across(scored, "off", "off_z")
    return zscore_across(scored, "def", "def_z")


def compare_teams(teams: DataFrame, team_a: int, team_b: int, stats: list[str] | None = None) -> DataFrame:
    """Mean statistics of two teams as a long (team, metric, value) table."""
    stats = stats or ["pts", "reb", "ast", "stl", "blk", "tov", "fg3m"]
    two = teams.where(F.col("team_id").isin(team_a, team_b))
    means = two.groupBy("team_id").agg(*[F.avg(s).alias(s) for s in stats])
    return means.select(
        "team_id", F.stack(F.lit(len(stats)), *[x for s in stats for x in (F.lit(s), F.col(s))]).alias("metric", "value")
    )


def team_period_summary(teams: DataFrame, y1: int, y2: int) -> DataFrame:
    """Games, win percentage and mean statistics per team over calendar years."""
    yr = F.year("game_date")
    df = teams.where(F.col("game_date").isNotNull() & (yr >= y1) & (yr <= y2))
    return df.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("games"),
        (F.lit(100.0) * F.avg("win")).alias("win_pct"),
        *[F.avg(s).alias(s) for s in ("pts", "reb", "ast", "stl", "blk")],
    )


PRIOR_STATS = ["pts", "reb", "ast", "stl", "blk", "tov"]


def prior_profiles(teams: DataFrame, stats: list[str] | None = None) -> DataFrame:
    """Each team's means over its games strictly before each game."""
    stats = stats or PRIOR_STATS
    return S.prefix_means(teams, "team_id", "season", ["game_date", "game_id"], {f"{s}_prior": s for s in stats})


def complete_pairs(teams: DataFrame) -> DataFrame:
    """(game, home team, away team, home_win) for games with one home and one away row."""
    per_game = teams.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_home").alias("homes"),
        F.max_by(F.struct("team_id", "pts", "season"), F.col("is_home")).alias("h"),
        F.min_by(F.struct("team_id", "pts"), F.col("is_home")).alias("a"),
    )
    ok = (F.col("rows") == 2) & (F.col("homes") == 1) & (F.col("h.team_id") != F.col("a.team_id"))
    return per_game.where(ok).select(
        "game_id",
        F.col("h.season").alias("season"),
        F.col("h.team_id").alias("home_id"),
        F.col("a.team_id").alias("away_id"),
        (F.col("h.pts") > F.col("a.pts")).cast("int").alias("home_win"),
    )


def matchup_set(teams: DataFrame, profile_scope: str = "prior", stats: list[str] | None = None) -> DataFrame:
    """One row per complete game with both sides' profiles and the home-win label.

    ``prior`` profiles use only games before this one (for honest
    evaluation); ``all`` uses the team's all-time means, games after this
    one included.
    """
    stats = stats or PRIOR_STATS
    pairs = complete_pairs(teams)
    if profile_scope == "prior":
        prof = prior_profiles(teams, stats).select("team_id", "game_id", *[f"{s}_prior" for s in stats])
        home = prof.select(F.col("game_id"), F.col("team_id").alias("home_id"), *[F.col(f"{s}_prior").alias(f"home_{s}_prior") for s in stats])
        away = prof.select(F.col("game_id"), F.col("team_id").alias("away_id"), *[F.col(f"{s}_prior").alias(f"away_{s}_prior") for s in stats])
        out = pairs.join(home, ["game_id", "home_id"]).join(away, ["game_id", "away_id"])
        feats = [f"{side}_{s}_prior" for s in stats for side in ("home", "away")]
    elif profile_scope == "all":
        prof = teams.groupBy("team_id").agg(*[F.avg(s).alias(s) for s in stats])
        home = prof.select(F.col("team_id").alias("home_id"), *[F.col(s).alias(f"home_{s}_prior") for s in stats])
        away = prof.select(F.col("team_id").alias("away_id"), *[F.col(s).alias(f"away_{s}_prior") for s in stats])
        out = pairs.join(home, "home_id").join(away, "away_id")
        feats = [f"{side}_{s}_prior" for s in stats for side in ("home", "away")]
    else:
        raise ValueError("profile_scope must be 'prior' or 'all'")
    out = out.dropna(subset=feats)
    return out.select("game_id", "season", "home_id", "away_id", "home_win", *feats)


MATCHUP_COLUMNS = [
    "game_id", "season", "home_id", "away_id", "home_win",
    "home_pts_prior", "away_pts_prior", "home_reb_prior", "away_reb_prior", "home_ast_prior", "away_ast_prior",
]


def active_teams(teams: DataFrame) -> DataFrame:
    """Teams with a clean game in the latest season present."""
    latest = teams.agg(F.max("season").alias("season"))
    return teams.join(latest, "season", "left_semi").select("team_id").distinct()


def resolve_team(df: DataFrame, col: str, franchises: DataFrame, out: str = "team_id") -> DataFrame:
    """Resolve free team text to a team id.

    The text is trimmed and compared case-blind with the id digits, the
    abbreviation, the full name and the nickname, first hit in that order.
    The franchise table is unpivoted into (alias, priority, id), reduced to
    the best id per alias, and joined on the alias.
    """
    aliases = franchises.select(
        "team_id",
        F.stack(
            F.lit(4),
            F.lit(1), F.col("team_id").cast("string"),
            F.lit(2), F.col("abbreviation"),
            F.lit(3), F.col("full_name"),
            F.lit(4), F.col("nickname"),
        ).alias("_prio", "_alias"),
    ).select("team_id", "_prio", F.lower(F.trim("_alias")).alias("_key")).where(F.col("_key").isNotNull())
    best = aliases.groupBy("_key").agg(F.min_by("team_id", F.struct("_prio", "team_id")).alias(out))
    keyed = df.withColumn("_key", F.lower(F.trim(F.col(col))))
    return keyed.join(F.broadcast(best), "_key", "left").drop("_key")


def team_scores_weighted(profiles: DataFrame) -> DataFrame:
    """Weighted offence and defence scores of the profile means, with sample z-scores across teams.

    Weights: offence .5 pts + .2 ast + .2 fg3m + .1 reb; defence .3 reb +
    .25 stl + .25 blk - .2 tov.
    """
    c = F.col
    out = profiles.select("team_id", "pts", "reb", "ast", "stl", "blk", "tov", "fg3m").withColumns({
        "off_score": 0.5 * c("pts") + 0.2 * c("ast") + 0.2 * c("fg3m") + 0.1 * c("reb"),
        "def_score": 0.3 * c("reb") + 0.25 * c("stl") + 0.25 * c("blk") - 0.2 * c("tov"),
    })
    out = zscore_across(out, "off_score", "off_z")
    out = zscore_across(out, "def_score", "def_z")
    return out.select("team_id", "off_score", "def_score", "off_z", "def_z")
