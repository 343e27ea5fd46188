"""Careers: labels for the next season, career statistics and leaderboards.

Per-player windows are partitioned by ``player_id`` (a career is at most a
few dozen rows) and never by season, so no task holds a whole season.
Leaderboards use ``row_number`` under a partition with a limit, which Spark
plans as a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions import columns as C


def career_window():
    """A player's seasons in order; careers are short, so partitions stay small."""
    return Window.partitionBy("player_id").orderBy("season")


def labelled_rows(rated: DataFrame, names: DataFrame, consecutive_only: bool = False) -> DataFrame:
    """Every rated player-season with ``prev_delta``, ``target_next`` (NULL when none) and the name.

    ``rated`` is ``player_ratings(..., keep_features=True)`` and ``names`` one
    name per player. ``prev_delta`` is the change from the previous rated
    season; the forward change is never a column, so it cannot leak into a
    model. ``consecutive_only`` keeps labels only when the next season
    directly follows.
    """
    career = career_window()
    nxt = F.lead("score_100").over(career)
    if consecutive_only:
        nxt = F.when(F.lead("season").over(career) == F.col("season") + 1, nxt)
    labelled = rated.withColumns({
        "target_next": nxt,
        "prev_delta": F.col("score_100") - F.lag("score_100").over(career),
    })
    out = labelled.join(names, "player_id", "left")
    front = ["player_id", "season", "player_name", "score_100", "prev_delta", "target_next"]
    rest = [c for c in rated.columns if c not in front]
    return out.select(*front, *rest)


def training_set(rated: DataFrame, names: DataFrame, consecutive_only: bool = False) -> DataFrame:
    """Each rated player-season labelled with the next observed season's rating."""
    rows = labelled_rows(rated, names, consecutive_only)
    return rows.where(F.col("target_next").isNotNull() & F.col("score_100").isNotNull())


def career_summary(ratings: DataFrame) -> DataFrame:
    """Career mean, seasons, sample sd, peak and peak over mean per player."""
    scored = ratings.where(F.col("score_100").isNotNull())
    out = scored.groupBy("player_id").agg(
        F.avg("score_100").alias("career_mean"),
        F.countDistinct("season").alias("seasons"),
        F.stddev_samp("score_100").alias("career_sd"),
        F.max("score_100").alias("peak"),
    )
    return out.withColumn("peak_ratio", F.try_divide(F.col("peak"), F.nullif(F.col("career_mean"), F.lit(0.0))))


def latest_position(ratings: DataFrame, rosters: DataFrame) -> DataFrame:
    """Roster position of each player's latest rated season."""
    last = ratings.groupBy("player_id").agg(F.max("season").alias("season"))
    return last.join(rosters.select("player_id", "season", "position"), ["player_id", "season"], "left")


def career_leaders(
    ratings: DataFrame, k: int = 10, positions: list[str] | None = None, rosters: DataFrame | None = None
) -> DataFrame:
    """Top ``k`` players by career mean, optionally within position codes."""
    summary = career_summary(ratings)
    if positions:
        pos = latest_position(ratings, rosters)
        wanted = [p.strip() for p in positions]
        keep = pos.where(F.trim("position").isin(wanted)).select("player_id")
        summary = summary.join(keep, "player_id", "left_semi")
    w = Window.orderBy(F.desc("career_mean"), "player_id")
    top = summary.orderBy(F.desc("career_mean"), "player_id").limit(k)
    return top.select(F.row_number().over(w).alias("rank"), "player_id", "career_mean", "seasons")


def season_leaders(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` rated players within each season."""
    w = Window.partitionBy("season").orderBy(F.desc("score_100"), "player_id")
    ranked = ratings.where(F.col("score_100").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("season", "rank", "player_id", "score_100")


def leader_trajectories(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Rating in every calendar season for the top ``k`` players by career mean."""
    from courtside.operators.rating import attach_scalar

    top = career_leaders(ratings, k).select("player_id")
    bounds = ratings.agg(F.min("season").alias("lo"), F.max("season").alias("hi"))
    grid = attach_scalar(top, bounds).select("player_id", F.explode(F.sequence("lo", "hi")).alias("season"))
    return grid.join(ratings, ["player_id", "season"], "left").select("player_id", "season", "score_100")


def densify_seasons(ratings: DataFrame) -> DataFrame:
    """One row per player and season between the first and last rated season.

    The grid comes from each player's own span (``sequence`` + ``explode``),
    so it grows with the careers, not with players x seasons.
    """
    span = ratings.groupBy("player_id").agg(F.min("season").alias("lo"), F.max("season").alias("hi"))
    grid = span.select("player_id", F.explode(F.sequence("lo", "hi")).alias("season"))
    rated = ratings.select("player_id", "season", "score_100", F.lit(1).alias("played"))
    out = grid.join(rated, ["player_id", "season"], "left")
    return out.select("player_id", "season", "score_100", F.coalesce("played", F.lit(0)).alias("played"))


def moving_average_baseline(ratings: DataFrame, n: int = 3) -> DataFrame:
    """Forecast = mean of this and up to ``n - 1`` previous ratings."""
    career = career_window()
    frame = career.rowsBetween(1 - n, 0)
    out = ratings.withColumns({
        "forecast": F.avg("score_100").over(frame),
        "actual_next": F.lead("score_100").over(career),
    })
    return out.select("player_id", "season", "forecast", "actual_next", (F.col("actual_next") - F.col("forecast")).alias("error"))


def latest_rated(ratings: DataFrame) -> DataFrame:
    """Each player's latest season with a non-NULL rating."""
    scored = ratings.where(F.col("score_100").isNotNull())
    return scored.groupBy("player_id").agg(
        F.max("season").alias("season"), F.max_by("score_100", "season").alias("score_100")
    )


def project_linear_drift(ratings: DataFrame, horizon: int = 5, step: float = 2.0) -> DataFrame:
    """Naive projection: latest rating plus ``step`` points per season ahead."""
    last = latest_rated(ratings)
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    return last.select("player_id", "score_100", h).select(
        "player_id", "horizon", (F.col("score_100") + F.lit(step) * F.col("horizon")).alias("pred_score")
    )


def veterans(games: DataFrame, rosters: DataFrame, k: int = 5) -> DataFrame:
    """Active players ranked by seasons played, with their highest age."""
    latest = games.agg(F.max("season").alias("season"))
    active = games.join(latest, "season", "left_semi").select("player_id").distinct()
    seasons = games.join(active, "player_id", "left_semi").groupBy("player_id").agg(
        F.countDistinct("season").alias("seasons")
    )
    ages = rosters.groupBy("player_id").agg(F.max("age").alias("max_age"))
    ranked = seasons.join(ages, "player_id", "left")
    w = Window.orderBy(F.desc("seasons"), "player_id")
    top = ranked.orderBy(F.desc("seasons"), "player_id").limit(k)
    return top.select(F.row_number().over(w).alias("rank"), "player_id", "seasons", "max_age")


def season_calendar(spark: SparkSession, first: int, last: int) -> DataFrame:
    """One row per season start year in [first, last]."""
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("season"))
    return years.select(
        "season",
        C.season_label("season").alias("season_label"),
        F.concat(F.lit("2"), F.col("season").cast("string")).alias("season_id"),
    )


def season_calendar_of(raw_player_box: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Calendar over the start years found in the raw player lines.

    Bounds not given are the smallest and largest start year in the data;
    the range is expanded with ``sequence``.
    """
    years = raw_player_box.select(C.season_from_id("season_id").alias("y"))
    bounds = years.agg(
        (F.lit(first) if first is not None else F.min("y")).cast("int").alias("lo"),
        (F.lit(last) if last is not None else F.max("y")).cast("int").alias("hi"),
    )
    seasons = bounds.select(F.explode(F.sequence("lo", "hi")).alias("season"))
    return seasons.select(
        "season",
        C.season_label("season").alias("season_label"),
        F.concat(F.lit("2"), F.col("season").cast("string")).alias("season_id"),
    )


def missing_seasons(calendar: DataFrame, stored: DataFrame, season_col: str = "season") -> DataFrame:
    """Expected seasons with no row in ``stored``."""
    have = stored.select(F.col(season_col).alias("season")).distinct()
    return calendar.join(have, "season", "left_anti").select("season", "season_label")


def game_timeline(games: DataFrame, id_col: str, entity_id: int) -> DataFrame:
    """An entity's dated games in order with a running points total."""
    mine = games.where((F.col(id_col) == F.lit(entity_id)) & F.col("game_date").isNotNull())
    w = Window.partitionBy(id_col).orderBy("game_date", "game_id")
    return mine.select(
        F.row_number().over(w).alias("seq"),
        "game_id",
        "game_date",
        "pts",
        F.sum("pts").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_pts"),
    )


def search_players(games: DataFrame, text: str) -> DataFrame:
    """Players whose name contains ``text``, case- and accent-blind."""
    needle = F.lower(C.strip_accents(F.lit(text)))
    hits = games.where(F.col("player_name").isNotNull()).where(
        F.instr(C.fold_text("player_name"), needle) > 0
    ).select("player_id").distinct()
    named = games.where(F.col("player_name").isNotNull())
    order = F.struct(F.col("game_date").isNotNull(), F.col("game_date"), F.col("game_id"))
    latest = named.groupBy("player_id").agg(F.max_by("player_name", order).alias("name"))
    return hits.join(latest, "player_id")


def season_summary(df: DataFrame, column: str, by: str = "season") -> DataFrame:
    """Count, min, max and mean of one column per season."""
    x = F.col(column).cast("double")
    return df.groupBy(by).agg(
        F.count(x).alias("n"), F.min(x).alias("min"), F.max(x).alias("max"), F.avg(x).alias("mean")
    ).select(F.col(by).alias("season"), "n", "min", "max", "mean")
