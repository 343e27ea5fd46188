"""Generic table helpers: conforming columns, filters, coercion, de-duplication,
recoding, reconciliation and unions.

Each returns a lazy DataFrame or Column built from the input schema, so the
result is one projection or filter that Catalyst merges with its neighbours
and pushes toward the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, columns: dict[str, list[str]], required: list[str] | None = None) -> DataFrame:
    """Select and rename columns by their accepted names.

    ``columns`` maps each output name to the names it may arrive under
    (compared case-blind, first present wins). An absent optional column
    becomes NULL; an absent required one raises.
    """
    present = {f.name.lower(): f.name for f in df.schema.fields}
    out = []
    for target, names in columns.items():
        hit = next((present[n.lower()] for n in [target, *names] if n.lower() in present), None)
        if hit is None:
            if required and target in required:
                raise ValueError(f"column {target} is missing (accepted: {[target, *names]})")
            out.append(F.lit(None).alias(target))
        else:
            out.append(F.col(hit).alias(target))
    return df.select(*out)


def numeric_features(df: DataFrame, exclude: list[str] | None = None, suffix: str | None = None) -> list[str]:
    """Numeric columns, optionally only those ending in ``suffix``."""
    skip = set(exclude or [])
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in skip and (suffix is None or f.name.endswith(suffix))
    ]


def filter_games(
    df: DataFrame,
    team: int | None = None,
    years: tuple[int, int] | None = None,
    seasons: list[int] | None = None,
    ids: list[str] | None = None,
    team_col: str = "team_id",
    date_col: str = "game_date",
) -> DataFrame:
    """Equality on the team, inclusive calendar-year range, season and game-id membership."""
    cond = F.lit(True)
    if team is not None:
        cond = cond & (F.col(team_col) == F.lit(team))
    if years is not None:
        cond = cond & F.year(date_col).between(years[0], years[1])
    if seasons is not None:
        cond = cond & F.col("season").isin(list(seasons))
    if ids is not None:
        cond = cond & F.col("game_id").isin(list(ids))
    return df.where(cond)


def filter_contains(df: DataFrame, col: str, text: str, case: bool = False, regex: bool = False) -> DataFrame:
    """Rows whose ``col`` contains ``text`` (or matches it as a regex); NULL never matches."""
    c = F.col(col)
    if regex:
        cond = c.rlike(text if case else f"(?i){text}")
    else:
        cond = c.contains(text) if case else F.lower(c).contains(text.lower())
    return df.where(F.coalesce(cond, F.lit(False)))


def complete_cases(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.dropna(subset=cols)


def coerce_numeric(df: DataFrame, cols: list[str], fill: float | None = None, to_int: bool = False) -> DataFrame:
    """Bad text becomes NULL, then an optional constant fill and truncation to integer."""
    out = {}
    for c in cols:
        v = F.col(c).cast("string").try_cast("double")
        if fill is not None:
            v = F.coalesce(v, F.lit(float(fill)))
        out[c] = v.cast("long") if to_int else v
    return df.withColumns(out)


def dedupe(df: DataFrame, keys: list[str] | None = None, order: list[Column] | None = None) -> DataFrame:
    """Distinct rows, or the first row per key in ``order`` (lowest first)."""
    if not keys:
        return df.distinct()
    w = Window.partitionBy(*keys).orderBy(*(order or [F.col(k) for k in keys]))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def map_labels(col: str | Column, mapping: dict, keep_unknown: bool = False) -> Column:
    """Dictionary recode; unknown values become NULL, or pass through with ``keep_unknown``."""
    c = F.col(col) if isinstance(col, str) else col
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(m, c)
    return F.coalesce(hit, c) if keep_unknown else hit


def prefer(primary: str | Column, fallback: str | Column) -> Column:
    """The primary value, or the fallback where it is NULL (reconciling two versions after a join)."""
    return F.coalesce(primary, fallback)


def union_seasons(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by column name; absent columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-NULL values of a column."""
    return df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)


def season_index(df: DataFrame, mode: str = "training") -> DataFrame:
    """Season position: ``training`` = start year minus the earliest; ``scoring`` = dense rank minus 1.

    They differ when a season is missing. The earliest season and the
    ranks come from the small distinct-season table.
    """
    seasons = df.select("season").distinct()
    if mode == "training":
        whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        idx = seasons.select("season", (F.col("season") - F.min("season").over(whole)).alias("season_idx"))
    else:
        idx = seasons.select("season", (F.dense_rank().over(Window.orderBy("season")) - 1).alias("season_idx"))
    return df.join(F.broadcast(idx), "season", "left")
