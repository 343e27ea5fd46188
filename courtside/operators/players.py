"""Player-season features from clean games, rosters and team pace.

All per-season statistics come from sums per player, season and team, taken in one
pass over the clean game table. A small second aggregate adds up a player's teams,
forms the means and rates, and picks the main team. Dimensions (roster, main team, pace) are made
unique on their keys before they are joined, so no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import columns as C

FEATURE_COLUMNS = [
    "player_id", "season", "gp", "team_id", "pts_mean", "reb_mean", "ast_mean", "plus_minus_mean",
    "min_per_game", "stl_mean", "blk_mean", "tov_mean", "efg_pct", "ts_pct", "fg3_pct", "ft_pct",
    "pts36", "reb36", "ast36", "tov36", "pm36", "usage_rate", "ast_tov_ratio", "esv_mean", "avail",
    "pace", "height_cm", "bmi", "age", "exp",
]

ROSTER_COLUMNS = ["player_id", "season", "team_id", "position", "height_cm", "weight_kg", "bmi", "age", "exp"]


def ingest_rosters(raw: DataFrame, rookie_exp: int | None = 0) -> DataFrame:
    """One roster row per (player, season): the entry with the lowest team id.

    Height becomes centimetres, weight kilograms, with BMI; experience ``R``
    becomes ``rookie_exp``.
    """
    parsed = raw.select(
        "player_id",
        C.season_start("season").alias("season"),
        "team_id",
        F.nullif(F.trim("position"), F.lit("")).alias("position"),
        C.height_cm("height").alias("height_cm"),
        C.weight_kg("weight").alias("weight_kg"),
        C.finite("age").alias("age"),
        C.experience("exp", rookie_exp).alias("exp"),
    ).withColumn("bmi", C.bmi("weight_kg", "height_cm"))
    rest = [c for c in ROSTER_COLUMNS if c not in ("player_id", "season")]
    return (
        parsed.groupBy("player_id", "season")
        .agg(F.min_by(F.struct(*rest), F.col("team_id")).alias("r"))
        .select("player_id", "season", *[F.col(f"r.{c}").alias(c) for c in rest])
    )


def team_pace(teams: DataFrame) -> DataFrame:
    """Mean team possessions per game, per (team, season).

    Team possessions are ``fga + 0.4 fta - oreb + tov``. ``teams`` is the
    clean team game table.
    """
    poss = F.col("fga") + F.lit(0.4) * F.col("fta") - F.col("oreb") + F.col("tov")
    return teams.groupBy("team_id", "season").agg(F.avg(poss).alias("pace"))


def main_team(games: DataFrame) -> DataFrame:
    """Team with the most clean games per (player, season); lowest id on ties.

    Also returns that count and the number of distinct teams played for.
    """
    per_team = games.groupBy("player_id", "season", "team_id").agg(F.count(F.lit(1)).alias("games"))
    return per_team.groupBy("player_id", "season").agg(
        _main_team().alias("team_id"),
        F.max("games").alias("games_with_team"),
        F.count(F.lit(1)).alias("teams_played"),
    )


def _main_team() -> F.Column:
    return F.max_by(F.col("team_id"), F.struct(F.col("games"), -F.col("team_id")))


def _possessions() -> F.Column:
    return F.col("fga") + F.lit(0.44) * F.col("fta") + F.col("tov")


def _per_game() -> dict[str, F.Column]:
    """What a season's means are taken of, game by game."""
    c = F.col
    plain = {f"{x}_mean": c(x) for x in ("pts", "reb", "ast", "plus_minus", "stl", "blk", "tov")}
    return plain | {
        "min_per_game": c("minutes"),
        "efg_pct": C.ratio(c("fgm") + F.lit(0.5) * c("fg3m"), "fga"),
        "ts_pct": C.ratio("pts", F.lit(2.0) * (c("fga") + F.lit(0.44) * c("fta"))),
        "fg3_pct": C.ratio("fg3m", "fg3a"),
        "ft_pct": C.ratio("ftm", "fta"),
    }


def team_season_sums(games: DataFrame) -> DataFrame:
    """Games, sums and numbers of values per (player, season, team), which later games can be added to."""
    sums = {f"sum_{n}": F.sum(x) for n, x in _per_game().items()}
    counts = {f"n_{n}": F.count(x) for n, x in _per_game().items()}
    totals = {"sum_fgm": F.sum("fgm"), "sum_fg3m": F.sum("fg3m"), "sum_possessions": F.sum(_possessions())}
    aggs = [x.alias(n) for n, x in (sums | counts | totals).items()]
    return games.groupBy("player_id", "season", "team_id").agg(F.count(F.lit(1)).alias("games"), *aggs)


def season_stats(sums: DataFrame) -> DataFrame:
    """Per (player, season) the main team, box-score means, per-36 rates and usage, from ``team_season_sums``.

    Shooting percentages are means of per-game ratios; per-36 rates, usage
    and assist ratio are ratios of season sums. Zero denominators give NULL.
    """
    def total(name: str) -> F.Column:
        return F.sum(f"sum_{name}")

    def per36(name: str) -> F.Column:
        return F.lit(36.0) * C.ratio(total(f"{name}_mean"), total("min_per_game"))

    gp = F.sum("games")
    points = F.lit(2) * (total("fgm") - total("fg3m")) + F.lit(3) * total("fg3m")
    return sums.groupBy("player_id", "season").agg(
        gp.alias("gp"),
        _main_team().alias("team_id"),
        *[C.ratio(total(n), F.sum(f"n_{n}")).alias(n) for n in _per_game()],
        *[per36(n).alias(f"{short}36") for n, short in (("pts", "pts"), ("reb", "reb"), ("ast", "ast"), ("tov", "tov"), ("plus_minus", "pm"), ("stl", "stl"), ("blk", "blk"))],
        C.ratio(total("possessions"), total("min_per_game") / F.lit(48.0)).alias("usage_rate"),
        C.ratio(total("ast_mean"), total("tov_mean")).alias("ast_tov_ratio"),
        C.ratio(points, gp).alias("esv_mean"),
        C.availability(gp).alias("avail"),
    )


def player_season_features(games: DataFrame, teams: DataFrame, rosters: DataFrame, keep_extra: bool = False) -> DataFrame:
    """The player-season feature table.

    ``games`` is ``clean_player_games``, ``teams`` ``clean_team_games`` and
    ``rosters`` ``ingest_rosters``. ``keep_extra`` also returns ``stl36`` and
    ``blk36``, which the rating uses.
    """
    stats = season_stats(team_season_sums(games))
    pace = team_pace(teams)
    body = rosters.select("player_id", "season", "height_cm", "bmi", "age", "exp")
    out = (
        stats.join(pace, ["team_id", "season"], "left")
        .join(body, ["player_id", "season"], "left")
    )
    cols = FEATURE_COLUMNS + (["stl36", "blk36"] if keep_extra else [])
    return out.select(*cols)


def primary_affiliation(games: DataFrame, franchises: DataFrame) -> DataFrame:
    """Main team per (player, season) with its code and full name."""
    teams = franchises.select(
        "team_id", F.col("abbreviation").alias("team_abbreviation"), F.col("full_name").alias("team_name")
    )
    return main_team(games).join(teams, "team_id", "left").select(
        "player_id", "season", "team_id", "games_with_team", "teams_played", "team_abbreviation", "team_name"
    )


def bpm_contrib() -> F.Column:
    """Per-game box contribution used as an impact measure."""
    c = F.col
    return (
        c("pts") - c("fga") + F.lit(0.7) * c("reb") + F.lit(1.3) * c("ast") + F.lit(1.7) * c("stl")
        + c("blk") - F.lit(1.2) * c("tov") - F.lit(0.5) * c("pf")
    )


def player_averages(games: DataFrame) -> DataFrame:
    """Career means per player of box-score columns and per-game impact."""
    c = F.col
    return games.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("pts").alias("pts"),
        F.avg("reb").alias("reb"),
        F.avg("ast").alias("ast"),
        F.avg("minutes").alias("minutes"),
        F.avg(C.ratio(c("fgm") + F.lit(0.5) * c("fg3m"), "fga")).alias("efg_pct"),
        F.avg(C.ratio(c("fga") + F.lit(0.44) * c("fta") + c("tov"), c("minutes") / F.lit(5.0))).alias("usg"),
        F.avg(bpm_contrib()).alias("bpm_contrib"),
    )


def player_names(games: DataFrame) -> DataFrame:
    """Each player's latest non-NULL name (latest date, then highest game id)."""
    named = games.where(F.col("player_name").isNotNull())
    order = F.struct(F.col("game_date").isNotNull(), F.col("game_date"), F.col("game_id"))
    return named.groupBy("player_id").agg(F.max_by(F.col("player_name"), order).alias("player_name"))


def active_players(features: DataFrame) -> DataFrame:
    """All rows of players who have a row in the latest season present."""
    latest = features.agg(F.max("season").alias("season"))
    current = features.join(latest, "season").select("player_id").distinct()
    return features.join(current, "player_id", "left_semi")


# --- reference SQL (DuckDB) --------------------------------------------------

CLEAN_GAMES_CTE = """
clean AS (
  SELECT player_id, game_id, TRY_CAST(substr(season_id, -4) AS INTEGER) AS season, team_id,
    trim(player_name) AS player_name, TRY_CAST(TRY_STRPTIME(substr(game_date, 1, 10), '%Y-%m-%d') AS DATE) AS game_date,
    "min" AS minutes, plus_minus, fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, stl, blk, tov, pf, pts
  FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, game_id ORDER BY ingested_at DESC) AS rn
    FROM player_box WHERE substr(season_id, 1, 1) = '2'
  ) WHERE rn = 1
)"""

CLEAN_TEAMS_CTE = """
tclean AS (
  SELECT team_id, game_id, TRY_CAST(substr(season_id, -4) AS INTEGER) AS season,
    TRY_CAST(TRY_STRPTIME(substr(game_date, 1, 10), '%Y-%m-%d') AS DATE) AS game_date, matchup,
    CASE WHEN matchup LIKE '%vs.%' THEN 1 ELSE 0 END AS is_home,
    NULLIF(trim(regexp_extract(matchup, '(?:vs\\.|@)(.*)$', 1)), '') AS opponent,
    CASE wl WHEN 'W' THEN 1 WHEN 'L' THEN 0 END AS win,
    pts, reb, ast, stl, blk, tov, fg3m, fg3a, oreb, fga, fta, plus_minus
  FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id, game_id ORDER BY ingested_at) AS rn
    FROM team_box WHERE substr(season_id, 1, 1) = '2'
  ) WHERE rn = 1
)"""

ROSTER_CTE = """
roster AS (
  SELECT player_id, season, team_id, position, height_cm, weight_kg,
    weight_kg / ((height_cm / 100) * (height_cm / 100)) AS bmi, age, exp
  FROM (
    SELECT player_id, TRY_CAST(substr(season, 1, 4) AS INTEGER) AS season, team_id,
      NULLIF(trim(position), '') AS position,
      CASE WHEN regexp_full_match(regexp_replace(height, '^\\s+|\\s+$', '', 'g'), '[0-9]+-[0-9]+')
        THEN 30.48 * CAST(split_part(regexp_replace(height, '^\\s+|\\s+$', '', 'g'), '-', 1) AS DOUBLE)
           + 2.54 * CAST(split_part(regexp_replace(height, '^\\s+|\\s+$', '', 'g'), '-', 2) AS DOUBLE) END AS height_cm,
      TRY_CAST(trim(weight) AS DOUBLE) / 2.205 AS weight_kg,
      age,
      CASE WHEN trim(exp) = 'R' THEN 0
           WHEN regexp_full_match(trim(exp), '[+-]?[0-9]+') THEN TRY_CAST(trim(exp) AS INTEGER) END AS exp,
      row_number() OVER (PARTITION BY player_id, TRY_CAST(substr(season, 1, 4) AS INTEGER) ORDER BY team_id) AS rn
    FROM roster_entries
  ) WHERE rn = 1
)"""

FEATURES_CTE = """
stats AS (
  SELECT player_id, season, count(DISTINCT game_id) AS gp,
    avg(pts) AS pts_mean, avg(reb) AS reb_mean, avg(ast) AS ast_mean, avg(plus_minus) AS plus_minus_mean,
    avg(minutes) AS min_per_game, avg(stl) AS stl_mean, avg(blk) AS blk_mean, avg(tov) AS tov_mean,
    avg((fgm + 0.5 * fg3m) / NULLIF(fga, 0)) AS efg_pct,
    avg(pts / NULLIF(2.0 * (fga + 0.44 * fta), 0)) AS ts_pct,
    avg(fg3m / NULLIF(fg3a, 0)) AS fg3_pct, avg(ftm / NULLIF(fta, 0)) AS ft_pct,
    36.0 * sum(pts) / NULLIF(sum(minutes), 0) AS pts36, 36.0 * sum(reb) / NULLIF(sum(minutes), 0) AS reb36,
    36.0 * sum(ast) / NULLIF(sum(minutes), 0) AS ast36, 36.0 * sum(tov) / NULLIF(sum(minutes), 0) AS tov36,
    36.0 * sum(plus_minus) / NULLIF(sum(minutes), 0) AS pm36,
    36.0 * sum(stl) / NULLIF(sum(minutes), 0) AS stl36, 36.0 * sum(blk) / NULLIF(sum(minutes), 0) AS blk36,
    sum(fga + 0.44 * fta + tov) / NULLIF(sum(minutes) / 48.0, 0) AS usage_rate,
    sum(ast) / NULLIF(sum(tov), 0) AS ast_tov_ratio,
    (2 * (sum(fgm) - sum(fg3m)) + 3 * sum(fg3m)) / count(DISTINCT game_id) AS esv_mean,
    count(DISTINCT game_id) / 82.0 AS avail
  FROM clean GROUP BY player_id, season
), teamcount AS (
  SELECT player_id, season, team_id, count(*) AS n FROM clean GROUP BY player_id, season, team_id
), mainteam AS (
  SELECT player_id, season, team_id, n AS games_with_team, teams_played FROM (
    SELECT *, count(*) OVER (PARTITION BY player_id, season) AS teams_played,
      row_number() OVER (PARTITION BY player_id, season ORDER BY n DESC, team_id) AS rn FROM teamcount
  ) WHERE rn = 1
), pace AS (
  SELECT team_id, season, avg(fga + 0.4 * fta - oreb + tov) AS pace FROM tclean GROUP BY team_id, season
), features AS (
  SELECT s.player_id, s.season, s.gp, m.team_id, s.pts_mean, s.reb_mean, s.ast_mean, s.plus_minus_mean,
    s.min_per_game, s.stl_mean, s.blk_mean, s.tov_mean, s.efg_pct, s.ts_pct, s.fg3_pct, s.ft_pct,
    s.pts36, s.reb36, s.ast36, s.tov36, s.pm36, s.usage_rate, s.ast_tov_ratio, s.esv_mean, s.avail,
    p.pace, r.height_cm, r.bmi, r.age, r.exp, s.stl36, s.blk36
  FROM stats s
  LEFT JOIN mainteam m ON m.player_id = s.player_id AND m.season = s.season
  LEFT JOIN pace p ON p.team_id = m.team_id AND p.season = s.season
  LEFT JOIN roster r ON r.player_id = s.player_id AND r.season = s.season
)"""

INGEST_ROSTERS_SQL = "WITH " + ROSTER_CTE.strip() + """
SELECT player_id, season, team_id, position, height_cm, weight_kg, bmi, age, exp FROM roster
"""

PLAYER_SEASON_FEATURES_SQL = (
    "WITH " + ",".join(x.strip() for x in (CLEAN_GAMES_CTE, CLEAN_TEAMS_CTE, ROSTER_CTE, FEATURES_CTE))
    + """
SELECT player_id, season, gp, team_id, pts_mean, reb_mean, ast_mean, plus_minus_mean, min_per_game,
  stl_mean, blk_mean, tov_mean, efg_pct, ts_pct, fg3_pct, ft_pct, pts36, reb36, ast36, tov36, pm36,
  usage_rate, ast_tov_ratio, esv_mean, avail, pace, height_cm, bmi, age, exp
FROM features
"""
)

PRIMARY_AFFILIATION_SQL = (
    "WITH " + CLEAN_GAMES_CTE.strip() + """,
teamcount AS (
  SELECT player_id, season, team_id, count(*) AS n FROM clean GROUP BY player_id, season, team_id
), mainteam AS (
  SELECT player_id, season, team_id, n AS games_with_team, teams_played FROM (
    SELECT *, count(*) OVER (PARTITION BY player_id, season) AS teams_played,
      row_number() OVER (PARTITION BY player_id, season ORDER BY n DESC, team_id) AS rn FROM teamcount
  ) WHERE rn = 1
)
SELECT m.player_id, m.season, m.team_id, m.games_with_team, m.teams_played,
  f.abbreviation AS team_abbreviation, f.full_name AS team_name
FROM mainteam m LEFT JOIN franchises f ON f.team_id = m.team_id
"""
)

PLAYER_AVERAGES_SQL = (
    "WITH " + CLEAN_GAMES_CTE.strip() + """
SELECT player_id, count(*) AS games, avg(pts) AS pts, avg(reb) AS reb, avg(ast) AS ast,
  avg(minutes) AS minutes, avg((fgm + 0.5 * fg3m) / NULLIF(fga, 0)) AS efg_pct,
  avg((fga + 0.44 * fta + tov) / NULLIF(minutes / 5.0, 0)) AS usg,
  avg(pts - fga + 0.7 * reb + 1.3 * ast + 1.7 * stl + blk - 1.2 * tov - 0.5 * pf) AS bpm_contrib
FROM clean GROUP BY player_id
"""
)

ACTIVE_PLAYERS_SQL = (
    "WITH " + ",".join(x.strip() for x in (CLEAN_GAMES_CTE, CLEAN_TEAMS_CTE, ROSTER_CTE, FEATURES_CTE))
    + """
SELECT player_id, season, pts_mean FROM features
WHERE player_id IN (SELECT player_id FROM features WHERE season = (SELECT max(season) FROM features))
"""
)
