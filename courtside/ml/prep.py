"""Splits, imputation and standardisation learned on training rows.

Splits are decided per row from a hash of its key and a seed, so they are
repeatable and independent of partitioning. Fitted preprocessing constants
are model-sized (one row per feature) and are applied as column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Features of the next-season rating models.
MODEL_FEATURES = [
    "score_100", "prev_delta", "pts_mean", "reb_mean", "ast_mean", "plus_minus_mean", "min_per_game",
    "stl_mean", "blk_mean", "tov_mean", "efg_pct", "ts_pct", "fg3_pct", "ft_pct", "pts36", "reb36", "ast36",
    "tov36", "pm36", "usage_rate", "ast_tov_ratio", "esv_mean", "avail", "pace", "age", "exp",
]

TRAIN_CUTOFF = 2021


def unit_hash(keys: list[str], seed: int) -> F.Column:
    """A value in [0, 1) fixed by the row's key and the seed."""
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))


def temporal_split(df: DataFrame, cutoff: int = TRAIN_CUTOFF) -> DataFrame:
    """side = train for seasons up to ``cutoff``, test after it."""
    return df.withColumn("side", F.when(F.col("season") <= cutoff, "train").otherwise("test"))


def random_split(df: DataFrame, keys: list[str], test: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded, repeatable split: side = test for a ``test`` share of rows."""
    return df.withColumn("side", F.when(unit_hash(keys, seed) < test, "test").otherwise("train"))


def stratified_split(df: DataFrame, keys: list[str], label: str, test: float = 0.2, seed: int = 42, accuracy: int = 100000) -> DataFrame:
    """Split keeping each class's test share at ``test``.

    Per class, the ``test`` quantile of the row hashes is the cut; the
    quantile comes from a fixed-size sketch, so no class is gathered in one
    task.
    """
    u = df.withColumn("_u", unit_hash(keys, seed))
    cuts = u.groupBy(label).agg(F.percentile_approx("_u", test, accuracy).alias("_cut"))
    out = u.join(F.broadcast(cuts), label, "left")
    return out.withColumn("side", F.when(F.col("_u") <= F.col("_cut"), "test").otherwise("train")).drop("_u", "_cut")


def fold_column(df: DataFrame, keys: list[str], folds: int = 5, seed: int = 42) -> DataFrame:
    """Shuffled fold number 0..folds-1 from the key hash."""
    return df.withColumn("fold", F.floor(unit_hash(keys, seed) * folds).cast("int"))


@dataclass
class ImputeScale:
    """Per-feature fill value (median), mean and population sd after filling."""

    features: list[str]
    fill: dict[str, float]
    mean: dict[str, float]
    sd: dict[str, float]

    def columns(self, prefix: str = "") -> dict[str, F.Column]:
        """Standardised feature expressions; a zero or missing sd gives 0."""
        out = {}
        for f in self.features:
            fill, m, s = self.fill.get(f), self.mean.get(f), self.sd.get(f)
            x = F.coalesce(F.col(f).cast("double"), F.lit(fill))
            out[prefix + f] = F.lit(0.0) if not s or m is None else (x - F.lit(m)) / F.lit(s)
        return out

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        return df.withColumns(self.columns(prefix))

    def table(self, spark) -> DataFrame:
        rows = [(f, self.fill.get(f), self.mean.get(f), self.sd.get(f)) for f in self.features]
        return spark.createDataFrame(rows, "feature string, fill double, mean double, sd double")


#: Values around a median that are looked at one by one.
BRACKET = 100_000


def _narrowed(df: DataFrame, bounds: dict[str, tuple[int, float, float]], accuracy: int) -> dict[str, tuple[int, float, float]]:
    """Brackets ``(n, low, high)`` around the middle of each column, narrowed until each holds few values or a single one."""
    wide = {f for f, (_, lo, hi) in bounds.items() if lo < hi}
    while wide:
        x = {f: F.col(f).cast("double") for f in wide}
        inside = {f: F.when(x[f].between(bounds[f][1], bounds[f][2]), x[f]) for f in wide}
        held = df.agg(*[c for f in wide for c in (F.count(inside[f]).alias(f"_i_{f}"), F.count_if(x[f] < bounds[f][1]).alias(f"_u_{f}"))]).first()
        wide = {f for f in wide if held[f"_i_{f}"] > BRACKET}
        if not wide:
            break
        asked = {}
        for f in wide:
            n, own, under = bounds[f][0], held[f"_i_{f}"], held[f"_u_{f}"]
            asked[f] = [min(max(((k - under) / own) + side * 3.0 / accuracy, 0.0), 1.0) for k, side in (((n - 1) // 2, -1), (n // 2 + 1, 1))]
        found = df.agg(*[F.percentile_approx(inside[f], asked[f], accuracy).alias(f) for f in wide]).first()
        new = {f: (bounds[f][0], *found[f]) for f in wide}
        wide = {f for f in wide if new[f] != bounds[f] and new[f][1] < new[f][2]}
        bounds = bounds | new
    return bounds


def exact_medians(df: DataFrame, features: list[str], accuracy: int = 10000) -> dict[str, float | None]:
    """Exact interpolated median of each column, without gathering a column in one task.

    Pass 1 finds, per column, approximate quantiles just below and above
    the middle; their rank error is bounded by ``n / accuracy``, so the two
    middle values lie between them or are the nearest values outside. While a
    bracket holds more than ``BRACKET`` values, it is narrowed by quantiles of
    what it holds. Pass 2 then collects the distinct values (with counts) inside,
    so what reaches the driver doesn't grow with the table. Walking those counts
    gives the exact middle values.
    """
    eps = 3.0 / accuracy
    lo_p, hi_p = max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.count(x).alias(f"_n_{f}"), F.percentile_approx(x, [lo_p, hi_p], accuracy).alias(f"_b_{f}")]
    first = df.agg(*aggs).first()
    bounds = {}
    for f in features:
        n, b = first[f"_n_{f}"], first[f"_b_{f}"]
        if n and b:
            bounds[f] = (n, b[0], b[1])
    out: dict[str, float | None] = {f: None for f in features}
    if not bounds:
        return out
    bounds = _narrowed(df, bounds, accuracy)
    below = [F.count(F.when(F.col(f).cast("double") < F.lit(lo), 1)).alias(f"_u_{f}") for f, (_, lo, _) in bounds.items()]
    # The first value above a bracket can hold the upper middle rank when columns are short.
    below += [F.min(F.when(F.col(f).cast("double") > F.lit(hi), F.col(f).cast("double"))).alias(f"_a_{f}") for f, (_, _, hi) in bounds.items()]
    below += [F.max(F.when(F.col(f).cast("double") < F.lit(lo), F.col(f).cast("double"))).alias(f"_z_{f}") for f, (_, lo, _) in bounds.items()]
    under = df.agg(*below).first()
    pairs = []
    for f, (_, lo, hi) in bounds.items():
        x = F.col(f).cast("double")
        pairs += [F.lit(f), F.when((x >= F.lit(lo)) & (x <= F.lit(hi)), x)]
    inside = (
        df.select(F.stack(F.lit(len(bounds)), *pairs).alias("feature", "value"))
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value").count()
        .collect()
    )
    by: dict[str, list[tuple[float, int]]] = {}
    for r in inside:
        by.setdefault(r["feature"], []).append((r["value"], r["count"]))
    for f, (n, _, _) in bounds.items():
        ks = [(n - 1) // 2, n // 2]
        seen = under[f"_u_{f}"]
        vals = {}
        extra = [(under[f"_a_{f}"], 1)] if under[f"_a_{f}"] is not None else []
        if under[f"_z_{f}"] is not None:
            extra.append((under[f"_z_{f}"], 1))
            seen -= 1
        for v, c in sorted(by.get(f, []) + extra):
            for k in ks:
                if k not in vals and seen <= k < seen + c:
                    vals[k] = v
            seen += c
        if all(k in vals for k in ks):
            out[f] = (vals[ks[0]] + vals[ks[1]]) / 2.0
    return out


def impute_scale_stats(spark, train: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: median fill, and mean and population sd after filling."""
    return fit_impute_scale(train, features).table(spark)


def fit_impute_scale(train: DataFrame, features: list[str]) -> ImputeScale:
    """Learn fill values and standardisation constants on training rows.

    Exact medians (see ``exact_medians``), then one aggregate for the
    moments of the filled columns. Only per-feature constants reach the
    driver.
    """
    fill = exact_medians(train, features)
    aggs = []
    for f in features:
        x = F.coalesce(F.col(f).cast("double"), F.lit(fill[f]).cast("double"))
        aggs += [F.avg(x).alias(f"_m_{f}"), F.stddev_pop(x).alias(f"_s_{f}")]
    r = train.agg(*aggs).first()
    return ImputeScale(
        list(features), fill,
        {f: r[f"_m_{f}"] for f in features},
        {f: r[f"_s_{f}"] for f in features},
    )
