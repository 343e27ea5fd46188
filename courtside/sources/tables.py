"""Declared schemas of the raw tables and a reader that applies them.

Raw tables are read with their schema declared up front, so a file with a
drifting or missing column fails loudly at the boundary instead of deep in a
plan, and Parquet column pruning and filter pushdown apply to every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _I, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampType()

_COUNTS = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "pts"]


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


def _box_block():
    return [
        ("min", _D),
        ("fgm", _L), ("fga", _L), ("fg_pct", _D),
        ("fg3m", _L), ("fg3a", _L), ("fg3_pct", _D),
        ("ftm", _L), ("fta", _L), ("ft_pct", _D),
        ("oreb", _L), ("dreb", _L), ("reb", _L), ("ast", _L), ("stl", _L),
        ("blk", _L), ("tov", _L), ("pf", _L), ("pts", _L),
        ("plus_minus", _D), ("ingested_at", _TS),
    ]


SCHEMAS: dict[str, T.StructType] = {
    "player_box": _fields(
        ("season_id", _S), ("season_year", _S), ("player_id", _L), ("player_name", _S),
        ("team_id", _L), ("team_abbreviation", _S), ("team_name", _S), ("game_id", _S),
        ("game_date", _S), ("matchup", _S), ("wl", _S), *_box_block(),
    ),
    "team_box": _fields(
        ("season_id", _S), ("team_id", _L), ("team_abbreviation", _S), ("team_name", _S),
        ("game_id", _S), ("game_date", _S), ("matchup", _S), ("wl", _S), *_box_block(),
    ),
    "roster_entries": _fields(
        ("season", _S), ("team_id", _L), ("player_id", _L), ("player", _S), ("num", _S),
        ("position", _S), ("height", _S), ("weight", _S), ("birth_date", _S), ("age", _D),
        ("exp", _S), ("school", _S),
    ),
    "franchises": _fields(
        ("team_id", _L), ("abbreviation", _S), ("nickname", _S), ("city", _S),
        ("full_name", _S), ("year_founded", _I), ("first_season", _I), ("last_season", _I),
    ),
    "stat_pages": _fields(
        ("page_id", _L), ("end_year", _I), ("url", _S), ("html", _S), ("fetched_at", _TS),
    ),
    "rating_model": _fields(("term", _S), ("weight", _D)),
    "win_models": _fields(("model", _S), ("term", _S), ("weight", _D)),
    "name_aliases": _fields(("alias_norm", _S), ("target_norm", _S)),
    "shot_chart": _fields(
        ("game_id", _S), ("game_event_id", _L), ("player_id", _L), ("team_id", _L),
        ("period", _I), ("minutes_remaining", _I), ("seconds_remaining", _I),
        ("action_type", _S), ("shot_type", _S), ("shot_zone_basic", _S),
        ("shot_distance", _I), ("loc_x", _I), ("loc_y", _I), ("shot_made_flag", _I),
        ("game_date", _S),
    ),
    "prospects": _fields(
        ("prospect_id", _L), ("full_name", _S), ("position", _S), ("team_name", _S),
        ("height_cm", _D), ("weight_kg", _D), ("age", _D), ("school", _S),
    ),
    "fixtures": _fields(
        ("fixture_id", _L), ("home_team", _S), ("away_team", _S), ("game_date", _S),
        ("created_at", _TS),
    ),
}

COUNT_COLUMNS = list(_COUNTS)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema.

    ``columns`` prunes the scan to those columns.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header row, read with a declared schema."""
    return spark.read.option("header", True).schema(schema).csv(path)
