"""Descriptive statistics, profiling and data-quality reports.

Reports over many columns are computed in one aggregate pass (or one
unpivot and grouped aggregate), never one Spark job per column. Exact
quantiles (linear interpolation between order statistics) come from
``exact_quantiles``: a fixed-memory sketch brackets each wanted rank and
only the values inside the bracket are counted exactly, so no group is
gathered in one task. ``approx_quantiles`` gives sketch-only deciles.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.rating import attach_scalar, pearson


def numeric_columns(df: DataFrame, exclude: list[str] | None = None) -> list[str]:
    """Numeric columns except ids (``*_id``), ``season`` and ``exclude``."""
    skip = set(exclude or [])
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and not f.name.endswith("_id") and f.name != "season" and f.name not in skip
    ]


def _stack(pairs: list[tuple[str, F.Column]], names: tuple[str, str]) -> F.Column:
    return F.stack(F.lit(len(pairs)), *[x for k, v in pairs for x in (F.lit(k), v)]).alias(*names)


def unpivot_values(df: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """Long (keys..., column, value) rows with the value as DOUBLE."""
    keys = keys or []
    return df.select(*keys, _stack([(c, F.col(c).cast("double")) for c in cols], ("column", "value")))


def describe_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample sd, min, interpolated quartiles and max per column."""
    cols = cols or numeric_columns(df)
    long = unpivot_values(df, cols)
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = quartiles(long.where(F.col("value").isNotNull()), ["column"])
    return moments.join(q, "column", "left").select("column", "count", "mean", "sd", "min", "q1", "median", "q3", "max")


def null_report(df: DataFrame) -> DataFrame:
    """NULL count, share and Spark type of every column; NaN counts as NULL."""
    def missing(f: T.StructField) -> F.Column:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return F.count_if(c.isNull() | F.isnan(c))
        return F.count_if(c.isNull())

    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[missing(f).alias(f"_n{i}") for i, f in enumerate(fields)])
    long = counts.select(
        "_rows",
        F.stack(
            F.lit(len(fields)),
            *[x for i, f in enumerate(fields) for x in (F.lit(f.name), F.lit(f.dataType.simpleString()), F.col(f"_n{i}"))],
        ).alias("column", "type", "nulls"),
    )
    pct = F.when(F.col("_rows") > 0, F.lit(100.0) * F.col("nulls") / F.col("_rows"))
    return long.select("column", "type", "nulls", pct.alias("null_pct"))


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram; the last bin is closed; empty bins appear with 0."""
    x = F.col(column).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    rng = vals.agg(F.min("x").alias("a"), F.max("x").alias("b"))
    nb = F.when(F.col("a") == F.col("b"), F.lit(1)).otherwise(F.lit(bins))
    rng = rng.where(F.col("a").isNotNull()).withColumns({"nb": nb, "w": (F.col("b") - F.col("a")) / F.lit(bins)})
    idx = F.when(F.col("a") == F.col("b"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("a")) / F.col("w")).cast("int") + 1, F.lit(bins))
    )
    counts = attach_scalar(vals, rng).select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("a", "b", "w", F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin"))
    lo = F.when(F.col("a") == F.col("b"), F.col("a")).otherwise(F.col("a") + (F.col("bin") - 1) * F.col("w"))
    hi = F.when(F.col("a") == F.col("b"), F.col("b")).otherwise(F.col("a") + F.col("bin") * F.col("w"))
    return grid.join(counts, "bin", "left").select(
        "bin", lo.alias("lo"), hi.alias("hi"), F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


#: Bandwidths within which a value adds to a density.
REACH = 9.0


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid, Scott bandwidth ``s n^(-1/5)``.

    Values are first reduced to (value, count); each distinct value then
    adds its kernel to the grid points within ``REACH`` bandwidths, beyond which
    it is below 1e-17 of its height. Bandwidths shrink as values grow in number.
    The per-point sums are combined map-side, so only ``points`` partial sums
    per task are shuffled.
    """
    x = F.col(column).cast("double")
    vals = df.select(x.alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("a"), F.max("v").alias("b")
    ).where(F.col("n") > 0)
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    step = F.when(F.lit(points) > 1, (F.col("b") - F.col("a")) / F.lit(max(points - 1, 1))).otherwise(F.lit(0.0))
    stats = stats.withColumn("step", step)
    distinct = vals.groupBy("v").agg(F.count(F.lit(1)).alias("k"))
    near = lambda edge: F.coalesce(F.try_divide(F.col("v") + edge * F.col("h") - F.col("a"), F.col("step")), F.lit(0.0))
    last = F.lit(points - 1)
    first, final = F.floor(near(F.lit(-REACH))), F.ceil(near(F.lit(REACH)))
    j = F.explode(F.sequence(F.greatest(first, F.lit(0)).cast("int"), F.greatest(F.least(final, last), F.lit(0)).cast("int"))).alias("j")
    spread = attach_scalar(distinct, stats).select("v", "k", "n", "h", "a", "step", j)
    gx = F.col("a") + F.col("j") * F.col("step")
    u = (gx - F.col("v")) / F.col("h")
    kern = F.col("k") * F.exp(-u * u / 2) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    sums = spread.groupBy("j").agg(F.sum(F.when(F.col("h") > 0, kern)).alias("_s"))
    grid = stats.select("n", "h", "a", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    out = grid.join(sums, "j", "left")
    dens = F.when(F.col("h") > 0, F.col("_s") / F.col("n"))
    return out.select((F.col("a") + F.col("j") * F.col("step")).alias("x"), dens.alias("density"))


def quartiles(df: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """Exact interpolated q1, median and q3 per group (see ``exact_quantiles``)."""
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], by)
    return q.groupBy(*by).agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    )


def quartile_fences(df: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    return quartiles(df, by, value).withColumns({
        "iqr": F.col("q3") - F.col("q1"),
        "lo_fence": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
        "hi_fence": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
    })


def box_stats(df: DataFrame, column: str, group: str | F.Column) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts of a column per group."""
    g = F.col(group) if isinstance(group, str) else group
    vals = df.select(g.cast("string").alias("group_value"), F.col(column).cast("double").alias("value")).where(
        F.col("group_value").isNotNull() & F.col("value").isNotNull()
    )
    fences = quartile_fences(vals, ["group_value"])
    joined = vals.join(fences, "group_value")
    inside_lo = F.col("value") >= F.col("lo_fence")
    inside_hi = F.col("value") <= F.col("hi_fence")
    return joined.groupBy("group_value", "q1", "median", "q3").agg(
        F.min(F.when(inside_lo, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside_hi, F.col("value"))).alias("upper_whisker"),
        F.count_if(~inside_lo | ~inside_hi).alias("outliers"),
    )


def iqr_outliers(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """Rows strictly outside the 1.5-IQR fences, one row per (column, key)."""
    long = unpivot_values(df, cols, keys).where(F.col("value").isNotNull())
    fences = quartile_fences(long, ["column"])
    out = long.join(F.broadcast(fences), "column")
    hit = (F.col("value") < F.col("lo_fence")) | (F.col("value") > F.col("hi_fence"))
    return out.where(hit).select("column", *keys, "value")


def sigma_outliers(df: DataFrame, cols: list[str], k: float = 3.0) -> DataFrame:
    """Values more than ``k`` sample sd from the mean, counted per column."""
    long = unpivot_values(df, cols).where(F.col("value").isNotNull())
    moments = long.groupBy("column").agg(F.avg("value").alias("_m"), F.stddev_samp("value").alias("_s"))
    out = long.join(F.broadcast(moments), "column").groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.abs(F.col("value") - F.col("_m")) > F.lit(k) * F.col("_s")).alias("outliers"),
    )
    return out.withColumn("share", F.col("outliers") / F.col("n"))


def pairwise_moments(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Per group and column pair (i <= j): shared-row count, sums, squares, cross products, min and max.

    Values are centred by their group-free column means first (one small
    aggregate), then each Arrow batch computes its partial statistics as
    masked matrix products in numpy (``mapInPandas``); a grouped sum over
    (group, i, j) combines them. The plan has the same size for any number
    of columns, and only p*p rows per batch cross the shuffle.
    """
    import numpy as np
    import pandas as pd

    by = list(by or [])
    p = len(cols)
    x = df.select(*by, *[F.col(c).cast("double").alias(f"_x{k}") for k, c in enumerate(cols)])
    means = x.agg(*[F.avg(f"_x{k}").alias(f"_x{k}") for k in range(p)]).first()
    centre = [float(means[f"_x{k}"]) if means[f"_x{k}"] is not None else 0.0 for k in range(p)]
    key_fields = [f for f in x.schema.fields if f.name in by]
    out_schema = T.StructType(key_fields + [
        T.StructField(n, t) for n, t in [
            ("i", T.IntegerType()), ("j", T.IntegerType()), ("n", T.DoubleType()), ("sa", T.DoubleType()),
            ("sb", T.DoubleType()), ("saa", T.DoubleType()), ("sbb", T.DoubleType()), ("sab", T.DoubleType()),
            ("amin", T.DoubleType()), ("amax", T.DoubleType()), ("bmin", T.DoubleType()), ("bmax", T.DoubleType()),
        ]
    ])
    iu, ju = np.triu_indices(p)

    def stats(frame: pd.DataFrame) -> dict:
        a = frame[[f"_x{k}" for k in range(p)]].to_numpy(dtype="float64") - np.array(centre)
        m = ~np.isnan(a)
        a0 = np.where(m, a, 0.0)
        mf = m.astype("float64")
        n = mf.T @ mf
        sa = a0.T @ mf
        saa = (a0 * a0).T @ mf
        sab = a0.T @ a0
        lo = np.full((p, p), np.inf)
        hi = np.full((p, p), -np.inf)
        for j in range(p):
            rows = m[:, j]
            if rows.any():
                sub = np.where(m[rows], a[rows], np.nan)
                with np.errstate(all="ignore"):
                    lo[:, j] = np.where(m[rows].any(axis=0), np.nanmin(np.where(m[rows], sub, np.inf), axis=0), np.inf)
                    hi[:, j] = np.where(m[rows].any(axis=0), np.nanmax(np.where(m[rows], sub, -np.inf), axis=0), -np.inf)
        return {
            "i": iu, "j": ju, "n": n[iu, ju], "sa": sa[iu, ju], "sb": sa[ju, iu], "saa": saa[iu, ju], "sbb": saa[ju, iu],
            "sab": sab[iu, ju], "amin": lo[iu, ju], "amax": hi[iu, ju], "bmin": lo[ju, iu], "bmax": hi[ju, iu],
        }

    def partials(batches):
        for frame in batches:
            if frame.empty:
                continue
            groups = frame.groupby(by, dropna=False, sort=False) if by else [((), frame)]
            for key, g in groups:
                d = stats(g)
                key = key if isinstance(key, tuple) else (key,)
                for name, v in zip(by, key):
                    d[name] = [v] * len(iu)
                out = pd.DataFrame(d)
                yield out[[f.name for f in out_schema.fields]]

    part = x.mapInPandas(partials, out_schema)
    inf = float("inf")
    return part.groupBy(*by, "i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")],
        F.min(F.when(F.col("amin") != inf, F.col("amin"))).alias("amin"),
        F.max(F.when(F.col("amax") != -inf, F.col("amax"))).alias("amax"),
        F.min(F.when(F.col("bmin") != inf, F.col("bmin"))).alias("bmin"),
        F.max(F.when(F.col("bmax") != -inf, F.col("bmax"))).alias("bmax"),
    )


def _pairs_from_moments(mom: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    n = F.col("n")
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    constant = (F.col("amin") == F.col("amax")) | (F.col("bmin") == F.col("bmax"))
    r = F.when((n >= 2) & ~constant & (sxx > 0) & (syy > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
    r = F.when(F.col("i") == F.col("j"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    names = F.array(*[F.lit(c) for c in cols])
    base = mom.select(*by, "i", "j", n.cast("long").alias("n"), r.alias("r"))
    fwd = base.select(*by, F.element_at(names, F.col("i") + 1).alias("col_a"), F.element_at(names, F.col("j") + 1).alias("col_b"), "n", "r")
    back = base.where(F.col("i") != F.col("j")).select(
        *by, F.element_at(names, F.col("j") + 1).alias("col_a"), F.element_at(names, F.col("i") + 1).alias("col_b"), "n", "r"
    )
    return fwd.unionByName(back)


def correlation_matrix(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson r of every ordered pair of columns with pairwise deletion.

    r is NULL when fewer than two rows share both values or a column is
    constant on the shared rows.
    """
    cols = cols or numeric_columns(df)
    return _pairs_from_moments(pairwise_moments(df, cols), cols, [])


def correlation_by_group(df: DataFrame, cols: list[str], by: str = "season") -> DataFrame:
    """The correlation matrix within each group."""
    return _pairs_from_moments(pairwise_moments(df.where(F.col(by).isNotNull()), cols, [by]), cols, [by])


def trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares slope and intercept and Pearson r of y on x."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    pairs = df.select(xs.alias("x"), ys.alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        pearson("x", "y").alias("r"),
    )
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    return agg.select(
        F.lit(x).alias("x"), F.lit(y).alias("y"), "n", slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"), F.when(F.col("sxx") > 0, F.col("r")).alias("r"),
    )


def table_profile(df: DataFrame, top: int = 5) -> DataFrame:
    """Type, NULLs, exact distinct count, moments and top values per column.

    Values are unpivoted to text once; one grouped count per (column, value)
    gives both the distinct count and the most frequent values (a per-column
    top-k over the grouped counts).
    """
    from pyspark.sql import Window

    fields = df.schema.fields
    nums = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    text = df.select(_stack([(f.name, F.col(f.name).cast("string")) for f in fields], ("column", "value")))
    counts = text.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("column").orderBy(F.desc("cnt"), "value")
    tops = (
        counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top)
        .groupBy("column").agg(F.sort_array(F.collect_list(F.struct("_r", "value"))).alias("_t"))
        .select("column", F.transform("_t", lambda s: s["value"]).alias("top_values"))
    )
    distinct = counts.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    nulls = null_report(df).select("column", "type", "nulls")
    if nums:
        mom = df.agg(*[x for c in nums for x in (F.avg(F.col(c).cast("double")).alias(f"_m_{c}"), F.stddev_samp(F.col(c).cast("double")).alias(f"_s_{c}"))])
        moments = mom.select(F.stack(F.lit(len(nums)), *[x for c in nums for x in (F.lit(c), F.col(f"_m_{c}"), F.col(f"_s_{c}"))]).alias("column", "mean", "sd"))
        nulls = nulls.join(moments, "column", "left")
    else:
        nulls = nulls.withColumns({"mean": F.lit(None).cast("double"), "sd": F.lit(None).cast("double")})
    out = nulls.join(distinct, "column", "left").join(tops, "column", "left")
    return out.select(
        "column", "type", "nulls", F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"), "mean", "sd",
        F.coalesce("top_values", F.array().cast("array<string>")).alias("top_values"),
    )


def approx_quantiles(df: DataFrame, cols: list[str], by: str = "season", accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of each column per group (fixed-size sketches)."""
    long = unpivot_values(df, cols, [by]).where(F.col("value").isNotNull())
    probs = [k / 10 for k in range(1, 10)]
    q = long.groupBy(by, "column").agg(F.percentile_approx("value", probs, accuracy).alias("_q"))
    return q.select(by, "column", F.posexplode("_q").alias("_pos", "value")).select(
        by, "column", (F.col("_pos") + 1).alias("decile"), "value"
    )


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction", group: str | None = None) -> DataFrame:
    """n, MSE, RMSE and R2 (1 - SSE/SST around the group's label mean)."""
    df = pred.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    g = F.col(group).cast("string") if group else F.lit(None).cast("string")
    df = df.select(g.alias("group_value"), F.col(label).cast("double").alias("y"), F.col(prediction).cast("double").alias("p"))
    agg = df.groupBy("group_value").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("y") - F.col("p")) ** 2).alias("mse"),
        F.sum((F.col("y") - F.col("p")) ** 2).alias("_sse"),
        F.regr_syy("y", "y").alias("_sst"),
    )
    return agg.select(
        "group_value", "n", "mse", F.sqrt("mse").alias("rmse"),
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def confusion_matrix(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts of actual against predicted class, zero cells included."""
    df = pred.select(F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted"))
    counts = df.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    labels = df.select(F.array("actual", "predicted").alias("_l")).select(F.explode("_l").alias("c"))
    classes = labels.where(F.col("c").isNotNull()).agg(F.collect_set("c").alias("_c"))
    grid = classes.select(F.explode("_c").alias("actual"), "_c").select("actual", F.explode("_c").alias("predicted"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def classification_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, macro and weighted means, accuracy."""
    cm = confusion_matrix(pred, label, prediction)
    per = cm.groupBy("actual").agg(F.sum("count").alias("support"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count"))).alias("tp"))
    predicted = cm.groupBy(F.col("predicted").alias("actual")).agg(F.sum("count").alias("pred_n"))
    rows = per.join(predicted, "actual", "outer").select(
        F.col("actual").cast("string").alias("class"),
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("pred_n", F.lit(0)).alias("pred_n"),
    )
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pred_n").cast("double")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")), F.lit(0.0))
    rows = rows.withColumns({"precision": prec, "recall": rec})
    f1 = F.when(F.col("precision") + F.col("recall") > 0, F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    classes = rows.withColumn("f1", f1).select("class", "precision", "recall", "f1", "support", "tp")
    total = classes.agg(F.sum("support").alias("n"), F.sum("tp").alias("tp"))
    macro = classes.agg(F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), F.sum("support").alias("support"))
    wsum = F.sum("support")
    weighted = classes.agg(
        (F.sum(F.col("precision") * F.col("support")) / wsum).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / wsum).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / wsum).alias("f1"),
        wsum.alias("support"),
    )
    acc = total.select(
        F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"), F.lit(None).cast("double").alias("recall"),
        F.try_divide(F.col("tp").cast("double"), F.col("n").cast("double")).alias("f1"), F.col("n").cast("long").alias("support"),
    )
    return (
        classes.drop("tp")
        .unionByName(macro.select(F.lit("macro avg").alias("class"), "precision", "recall", "f1", F.col("support").cast("long")))
        .unionByName(weighted.select(F.lit("weighted avg").alias("class"), "precision", "recall", "f1", F.col("support").cast("long")))
        .unionByName(acc)
    )


def f_screen(df: DataFrame, features: list[str], label: str, k: int = 15) -> DataFrame:
    """Univariate F statistic of each feature against ``label``; the best ``k`` are selected.

    ``r`` is Pearson's correlation over the given rows (NULL for a constant
    column), ``F = (n - 2) r^2 / (1 - r^2)`` (NULL when r is NULL or |r| = 1).
    One aggregate pass; the ranking runs on one row per feature.
    """
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.regr_sxy(y, x).alias(f"_xy_{f}"), F.regr_sxx(y, x).alias(f"_xx_{f}"), F.regr_syy(y, x).alias(f"_yy_{f}")]
    one = df.agg(*aggs)
    parts = []
    for f in features:
        xx, yy, xy = F.col(f"_xx_{f}"), F.col(f"_yy_{f}"), F.col(f"_xy_{f}")
        parts += [F.lit(f), F.when((xx > 0) & (yy > 0), xy / F.sqrt(xx * yy))]
    long = one.select("_n", F.stack(F.lit(len(features)), *parts).alias("feature", "r"))
    fs = long.withColumn(
        "f_score",
        F.when(F.col("r").isNotNull() & (F.abs("r") < 1), (F.col("_n") - 2) * F.col("r") * F.col("r") / (1 - F.col("r") * F.col("r"))),
    )
    rank = F.row_number().over(Window.orderBy(F.col("f_score").desc_nulls_last(), "feature"))
    return fs.select("feature", "r", "f_score", rank.cast("int").alias("rank")).withColumn("selected", F.col("rank") <= k)


def exact_quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Exact interpolated quantiles (rank ``p * (n - 1)``) per group, without holding a group in one task.

    Pass 1 sketches each group's values (``percentile_approx``, bounded
    memory) and takes bounds just below and above every wanted rank; the
    sketch's rank error is under ``n / accuracy``, so the exact values lie
    inside. Pass 2 counts the values under each lower bound and the
    distinct values inside each bracket, a small share of the data; a
    running count over those brackets finds the two values around the rank.
    Returns (by..., p, quantile).
    """
    by = list(by or [])
    m = len(probs)
    eps = 3.0 / accuracy
    v = F.col(value).cast("double")
    base = df.select(*by, v.alias("_v")).where(F.col("_v").isNotNull())
    bounds = [max(0.0, p - eps) for p in probs] + [min(1.0, p + eps) for p in probs]
    sk = base.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", bounds, accuracy).alias("_b"))
    joined = base.join(sk, by) if by else attach_scalar(base, sk)
    lo = [F.col("_b")[i] for i in range(m)]
    hi = [F.col("_b")[m + i] for i in range(m)]
    below = joined.groupBy(*by).agg(
        F.first("_n").alias("_n"),
        *[F.count_if(F.col("_v") < lo[i]).alias(f"_u{i}") for i in range(m)],
        *[F.min(F.when(F.col("_v") > hi[i], F.col("_v"))).alias(f"_a{i}") for i in range(m)],
        *[F.max(F.when(F.col("_v") < lo[i], F.col("_v"))).alias(f"_z{i}") for i in range(m)],
    )
    hit = F.filter(F.sequence(F.lit(0), F.lit(m - 1)), lambda i: (F.col("_v") >= F.col("_b")[i]) & (F.col("_v") <= F.col("_b")[i + m]))
    inside = joined.select(*by, "_v", F.explode(hit).alias("_i")).groupBy(*by, "_i", "_v").agg(F.count(F.lit(1)).alias("_c"))
    under = below.select(*by, "_n", F.stack(F.lit(m), *[x for i in range(m) for x in (F.lit(i), F.col(f"_u{i}"), F.col(f"_a{i}"), F.col(f"_z{i}"))]).alias("_i", "_u", "_a", "_z"))
    # The sketch's ranks follow p * n, the interpolation p * (n - 1): on short
    # groups a wanted rank can sit one place outside the bracket, so the last
    # value below and the first value above it join the bracket as one rank each.
    edge = lambda c: under.where(F.col(c).isNotNull()).select(*by, "_i", F.col(c).alias("_v"), F.lit(1).cast("long").alias("_c"))
    inside = inside.unionByName(edge("_a")).unionByName(edge("_z"))
    under = under.select(*by, "_n", "_i", (F.col("_u") - F.when(F.col("_z").isNotNull(), 1).otherwise(0)).alias("_u"))
    w = Window.partitionBy(*by, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = inside.join(under, [*by, "_i"]).withColumn("_end", F.col("_u") + F.sum("_c").over(w))
    ranks = ranks.withColumn("_start", F.col("_end") - F.col("_c"))
    p = F.element_at(F.array(*[F.lit(float(x)) for x in probs]), F.col("_i") + 1)
    pos = p * (F.col("_n") - 1)
    k0, k1 = F.floor(pos), F.ceil(pos)
    at = lambda k: F.max(F.when((F.col("_start") <= k) & (k < F.col("_end")), F.col("_v")))
    got = ranks.groupBy(*by, "_i").agg(at(k0).alias("_v0"), at(k1).alias("_v1"), F.first(pos - k0).alias("_f"))
    return got.select(
        *by, p.alias("p"), (F.col("_v0") + F.col("_f") * (F.col("_v1") - F.col("_v0"))).alias("quantile")
    )
