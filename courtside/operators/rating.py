"""The 0-100 player rating and its variants.

Per season every feature is filled with the season mean, standardised with
the population sd of the filled values, and combined with fixed weights; the
weighted sum is min-max scaled to 0-100 within the season.

Season statistics are computed with two grouped aggregates (moments, then
range) joined back on ``season``: each aggregate has one row per season, so
the join side is tiny and adaptive execution broadcasts it at run time. A
window over ``season`` would instead put a whole season in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rating weights per feature (they sum to 1.28).
FULL_WEIGHTS = {
    "pts_mean": 0.25, "plus_minus_mean": 0.15, "reb_mean": 0.10, "ast_mean": 0.10,
    "efg_pct": 0.10, "ts_pct": 0.10, "pts36": 0.10, "avail": 0.05, "stl_mean": 0.05,
    "blk_mean": 0.05, "reb36": 0.05, "ast36": 0.05, "pm36": 0.05, "esv_mean": 0.05,
    "pace": 0.05, "exp": 0.05, "stl36": 0.03, "blk36": 0.03, "height_cm": 0.02,
    "tov_mean": -0.05, "tov36": -0.03, "bmi": -0.02, "age": -0.05,
}

# Core preset: box-score production and availability only.
CORE_WEIGHTS = {"pts_mean": 0.35, "plus_minus_mean": 0.25, "reb_mean": 0.15, "ast_mean": 0.15, "avail": 0.10}

# Physical preset: the core preset plus body measures.
PHYSICAL_WEIGHTS = {**CORE_WEIGHTS, "height_cm": 0.10, "bmi": -0.05, "age": -0.10}

# Weights of the ablation study.
ABLATION_WEIGHTS = {
    "pts_mean": 0.25, "plus_minus_mean": 0.20, "reb_mean": 0.15, "ast_mean": 0.15,
    "ts_pct": 0.10, "min_per_game": 0.10, "bpm_contrib": 0.05,
}

RATING_FEATURES = list(FULL_WEIGHTS)


def season_zscores(df: DataFrame, features: list[str], by: str = "season", prefix: str = "z_") -> DataFrame:
    """Adds ``z_<f>`` per feature: season-mean fill, then population z-score.

    The sd is that of the filled values, ``stddev_pop(x) * sqrt(n_x / n)``,
    so one aggregate gives it. A feature that is constant or entirely NULL in
    a season gets z = 0.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in features:
        x = F.col(f).cast("double")
        aggs += [
            F.avg(x).alias(f"_m_{f}"),
            F.stddev_pop(x).alias(f"_s_{f}"),
            F.count(x).alias(f"_c_{f}"),
            (F.min(x) == F.max(x)).alias(f"_k_{f}"),
        ]
    moments = df.groupBy(by).agg(*aggs)
    out = df.join(moments, by, "left")
    zs = {}
    for f in features:
        m, s, c, k = (F.col(f"_{t}_{f}") for t in "msck")
        sd = s * F.sqrt(c.cast("double") / F.col("_n").cast("double"))
        filled = F.coalesce(F.col(f).cast("double"), m)
        zs[prefix + f] = F.when(m.isNull() | k | (sd == 0), F.lit(0.0)).otherwise((filled - m) / sd)
    out = out.withColumns(zs)
    return out.drop("_n", *[f"_{t}_{f}" for f in features for t in "msck"])


def weighted_sum(weights: dict[str, float], prefix: str = "z_") -> F.Column:
    terms = [F.lit(float(w)) * F.col(prefix + f) for f, w in weights.items()]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def minmax_0_100(df: DataFrame, col: str, out: str, by: str = "season") -> DataFrame:
    """``100 (x - min) / (max - min)`` within each group; NULL when max = min."""
    rng = df.groupBy(by).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    frac = (F.col(col) - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    # Clamped and rounded to 1e-9 so summation noise never leaves [0, 100]
    # and equal scores compare equal.
    scaled = F.when(F.col("_hi") > F.col("_lo"), F.round(F.least(F.greatest(F.lit(100.0) * frac, F.lit(0.0)), F.lit(100.0)), 9))
    return df.join(rng, by, "left").withColumn(out, scaled).drop("_lo", "_hi")


def group_zscore(df: DataFrame, col: str, out: str, by: str | None = "season", ddof: int = 0) -> DataFrame:
    """z-score of ``col`` within each group (population sd for ddof 0).

    NULL when the sd is 0 or undefined.
    """
    sd_fn = F.stddev_pop if ddof == 0 else F.stddev_samp
    aggs = [F.avg(col).alias("_m"), sd_fn(col).alias("_s"), (F.min(col) == F.max(col)).alias("_k")]
    if by is None:
        joined = attach_scalar(df, df.agg(*aggs))
    else:
        joined = df.join(df.groupBy(by).agg(*aggs), by, "left")
    z = F.when(~F.col("_k") & (F.col("_s") > 0), (F.col(col) - F.col("_m")) / F.col("_s"))
    return joined.withColumn(out, z).drop("_m", "_s", "_k")


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    An equi-join on a constant key; the one-row side is broadcast.
    """
    key = "_attach"
    return df.withColumn(key, F.lit(0)).join(F.broadcast(one_row.withColumn(key, F.lit(0))), key).drop(key)


def player_ratings(features: DataFrame, weights: dict[str, float] | None = None, keep_features: bool = False) -> DataFrame:
    """Rate every player-season 0-100 within its season.

    ``features`` must hold every weighted feature (``player_season_features``
    with ``keep_extra=True`` for the default weights). ``keep_features``
    returns the input columns beside the score.
    """
    weights = weights or FULL_WEIGHTS
    z = season_zscores(features, list(weights))
    rated = minmax_0_100(z.withColumn("_raw", weighted_sum(weights)), "_raw", "score_100")
    cols = features.columns if keep_features else ["player_id", "season"]
    return rated.select(*cols, "score_100")


def player_note(features: DataFrame, weights: dict[str, float], preset: str) -> DataFrame:
    """A preset score: 10 x the season z-score of the weighted feature sum."""
    z = season_zscores(features, list(weights)).withColumn("_raw", weighted_sum(weights))
    noted = group_zscore(z, "_raw", "_zraw")
    return noted.select("player_id", "season", F.lit(preset).alias("preset"), (F.lit(10.0) * F.col("_zraw")).alias("note"))


def player_note_presets(features: DataFrame) -> DataFrame:
    """Scores under the CORE and PHYSICAL presets, one row per preset."""
    return player_note(features, CORE_WEIGHTS, "CORE").unionByName(player_note(features, PHYSICAL_WEIGHTS, "PHYSICAL"))


def rating_ablation(features: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """How much the score changes when each feature is left out.

    The full score and every leave-one-out score (remaining weights rescaled
    to sum 1) are columns of one frame, so all correlations come from a single
    aggregate. importance = 1 - r.
    """
    weights = weights or ABLATION_WEIGHTS
    z = season_zscores(features, list(weights))
    variants = {"_full": weighted_sum(weights)}
    for f in weights:
        rest = {g: w for g, w in weights.items() if g != f}
        total = sum(rest.values())
        variants[f"_wo_{f}"] = weighted_sum({g: w / total for g, w in rest.items()})
    scored = z.withColumns(variants)
    rows = scored.agg(*[pearson("_full", f"_wo_{f}").alias(f) for f in weights])
    stack = F.stack(F.lit(len(weights)), *[x for f in weights for x in (F.lit(f), F.col(f))])
    return rows.select(stack.alias("feature", "r")).withColumn("importance", F.lit(1.0) - F.col("r"))


def pearson(a: str, b: str) -> F.Column:
    """Pearson r over rows where both are non-NULL; NULL if either is constant.

    Unlike ``corr``, this never raises and deletes NULLs pairwise.
    """
    sxy, sxx, syy = F.regr_sxy(b, a), F.regr_sxx(b, a), F.regr_syy(b, a)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def feature_coverage(features: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Per season: the required features with no value at all, sorted."""
    required = sorted(required or RATING_FEATURES)
    counts = features.groupBy("season").agg(*[F.count(F.col(f)).alias(f) for f in required])
    missing = F.array_compact(F.array(*[F.when(F.col(f) == 0, F.lit(f)) for f in required]))
    return counts.select("season", missing.alias("missing")).withColumn("ok", F.size("missing") == 0)


def _zscore_sql(features: list[str], source: str = "features") -> str:
    parts = []
    for f in features:
        parts.append(
            f"avg({f}) AS m_{f}, stddev_pop({f}) * sqrt(count({f}) / count(*)) AS s_{f}, "
            f"min({f}) = max({f}) AS k_{f}"
        )
    return f"SELECT season, {', '.join(parts)} FROM {source} GROUP BY season"


def _weighted_sql(weights: dict[str, float]) -> str:
    terms = []
    for f, w in weights.items():
        terms.append(
            f"({w!r}) * (CASE WHEN m.m_{f} IS NULL OR m.k_{f} OR m.s_{f} = 0 THEN 0.0 "
            f"ELSE (coalesce(CAST(x.{f} AS DOUBLE), m.m_{f}) - m.m_{f}) / m.s_{f} END)"
        )
    return " + ".join(terms)


def ratings_cte(weights: dict[str, float] | None = None) -> str:
    """DuckDB CTEs ``moments``, ``raw`` and ``ratings`` over ``features``."""
    weights = weights or FULL_WEIGHTS
    return f"""
moments AS ({_zscore_sql(list(weights))}),
raw AS (SELECT x.player_id, x.season, {_weighted_sql(weights)} AS raw
        FROM features x JOIN moments m ON m.season = x.season),
rng AS (SELECT season, min(raw) AS lo, max(raw) AS hi FROM raw GROUP BY season),
ratings AS (SELECT r.player_id, r.season,
  CASE WHEN g.hi > g.lo THEN round(least(greatest(100.0 * (r.raw - g.lo) / (g.hi - g.lo), 0.0), 100.0), 9) END AS score_100
  FROM raw r JOIN rng g ON g.season = r.season)"""

