"""Model selection and explanation jobs for the next-season rating and the win models.

* ``next_season_model``: MLlib impute-scale-model pipelines compared on the
  held-out seasons; the best is stored as a ``PipelineModel``.
* ``grid_search_ridge``: shuffled k-fold cross-validation of the ridge
  penalty from per-fold Gram statistics: one aggregate serves every fold
  and every penalty, each fold standardised by its own training rows.
* ``permutation_importance``: every feature of the ridge model shuffled
  twenty times over the test rows. Rows are paired with a random partner
  inside hash buckets of bounded size, so no shuffle gathers the table in
  one task; the RMSE of every (repeat, feature) comes from one aggregate.
* ``stack_models``: out-of-fold base predictions plus the features feed a
  ridge meta-model.
* ``kernel_regressor``: ridge on random Fourier features of an RBF kernel.
* ``win_drivers``: which same-game statistics separate wins from losses.
"""

from __future__ import annotations

import math
import time
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from courtside.ml import linear as L
from courtside.ml import pipelines as MP
from courtside.ml import prep as M
from courtside.ml import regression as RG
from courtside.operators import stats as ST
from courtside.plans import models as PM
from courtside.plans import teams as PT
from courtside.session import in_fixed_order, materialize, scratch_path, side_by_side

# Ridge penalties tried by the grid search: 0.001 to 100 in powers of ten.
RIDGE_ALPHAS = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
# Same-game team statistics the win drivers are ranked over (the margin itself is left out).
DRIVER_STATS = ["pts", "reb", "ast", "stl", "blk", "tov", "fg3m", "fgm", "fga", "ftm", "fta", "oreb", "dreb", "pf"]


def held_out(spark: SparkSession, root: str):
    train, test = PM.split_train(spark, root)
    return MP.with_label(train, "target_next"), MP.with_label(test, "target_next")


def next_season_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit every candidate pipeline on the training seasons, score the later ones, store the best."""
    train, test = held_out(spark, root)
    n = train.count()
    folder = scratch_path(spark, "next-season-model")
    rows, best = [], None
    for name, est in MP.regressors(n).items():
        t = time.time()
        model = MP.pipeline(M.MODEL_FEATURES, est).fit(train)
        secs = time.time() - t
        m = ST.regression_metrics(model.transform(test), label="label", prediction="prediction").first()
        rows.append((name, m["n"], m["rmse"], m["r2"], secs))
        if m["rmse"] is not None and (best is None or m["rmse"] < best[1]):
            best = (name, m["rmse"], model)
    path = MP.save(best[2], f"{folder}/{best[0]}") if best else None
    out = [(r[0], int(r[1] or 0), r[2], r[3], float(r[4]), best is not None and r[0] == best[0], path if best and r[0] == best[0] else None) for r in rows]
    return spark.createDataFrame(out, "model string, n_test long, rmse double, r2 double, fit_seconds double, best boolean, model_path string")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by |ridge coefficient| (standardised) and by forest impurity importance."""
    ridge = PM.fitted_models(spark, root)["ridge"]
    rows = [("ridge", f, abs(w)) for f, w in ridge.weights.items()]
    train, _ = held_out(spark, root)
    forest = MP.pipeline(M.MODEL_FEATURES, MP.regressors(train.count())["forest"]).fit(train)
    rows += [("forest", f, v) for f, v in MP.importances(forest, M.MODEL_FEATURES)]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.col("importance").desc(), "feature"))
    return df.withColumn("rank", rank.cast("int"))


def global_positions(rows: DataFrame, code: Column, keys: list[str]) -> DataFrame:
    """Number the rows of each ``_rep`` by ``code``, in ``_pos`` from 1.

    Rows are sorted in slices by the code's leading bits; the sizes of the
    slices before give each slice its start, so no task sorts a whole repeat
    and the numbers don't depend on how many slices there are.
    """
    rows = rows.withColumn("_code", code).withColumn("_slice", F.shiftright("_code", 54))
    before = Window.partitionBy("_rep").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_rep", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_rep", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("_rep", "_slice").orderBy("_code", *keys))
    return rows.join(starts, ["_rep", "_slice"]).withColumn("_pos", F.col("_start") + own).drop("_code", "_slice", "_start")


def pair_rows(df: DataFrame, keys: list[str], repeats: int, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Two numberings of the rows per repeat; equal ``_rep`` and ``_pos`` pair each row with its random partner.

    Together they are one permutation of the whole table. It is set by hashes
    of the keys, so a retried task pairs the same rows.
    """
    rep = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("_rep"))

    def code(salt: int) -> Column:
        return F.xxhash64(*[F.col(k) for k in keys], F.col("_rep"), F.lit(seed), F.lit(salt))

    return global_positions(rep, code(1), keys), global_positions(rep, code(2), keys)


def permutation_importance(spark: SparkSession, root: str, repeats: int = 20, seed: int = 42) -> DataFrame:
    ridge = PM.fitted_models(spark, root)["ridge"]
    _, test = held_out(spark, root)
    feats = list(ridge.weights)
    z = ridge.prep.columns("z_")
    base = test.select("player_id", "season", F.col("label").alias("y"), *[z[f"z_{f}"].alias(f"z_{f}") for f in feats])
    base = base.withColumn("_r", F.col("y") - F.lit(float(ridge.intercept)) - sum((F.lit(ridge.weights[f]) * F.col(f"z_{f}") for f in feats), F.lit(0.0)))
    base = materialize(base.where(F.col("y").isNotNull()))
    me, partner = pair_rows(base, ["player_id", "season"], repeats, seed)
    donor = partner.select("_rep", "_pos", *[F.col(f"z_{f}").alias(f"d_{f}") for f in feats])
    paired = me.join(donor, ["_rep", "_pos"])
    err = lambda f: F.col("_r") - F.lit(ridge.weights[f]) * (F.col(f"d_{f}") - F.col(f"z_{f}"))
    sse = paired.groupBy("_rep").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(err(f) * err(f)).alias(f) for f in feats])
    base_rmse = base.agg(F.sqrt(F.avg(F.col("_r") * F.col("_r")))).first()[0]
    long = sse.select("_n", F.stack(F.lit(len(feats)), *[x for f in feats for x in (F.lit(f), F.col(f))]).alias("feature", "_sse"))
    inc = long.withColumn("_inc", F.sqrt(F.col("_sse") / F.col("_n")) - F.lit(base_rmse))
    out = inc.groupBy("feature").agg(F.avg("_inc").alias("mean_rmse_increase"), F.stddev_samp("_inc").alias("sd_rmse_increase"))
    rank = F.row_number().over(Window.orderBy(F.col("mean_rmse_increase").desc(), "feature"))
    return out.withColumn("rank", rank.cast("int")).withColumn("base_rmse", F.lit(base_rmse))


def ridge_from_gram(g: L.Gram, alpha: float) -> tuple[float, np.ndarray]:
    """Ridge on features standardised by the rows of ``g`` (population sd), returned on the raw scale."""
    mx, my, cxx, cxy = g.centred()
    sd = np.sqrt(np.clip(np.diag(cxx) / g.n, 0, None))
    keep = sd > 1e-12
    d = np.where(keep, sd, 1.0)
    a = cxx / np.outer(d, d)
    c = cxy / d
    a = a[np.ix_(keep, keep)]
    v = np.linalg.solve(a + alpha * np.eye(a.shape[0]), c[keep])
    w = np.zeros(len(mx))
    w[keep] = v / d[keep]
    return float(my - mx @ w), w


def grid_search_ridge(spark: SparkSession, root: str, alphas: list[float] | None = None, folds: int = 5, seed: int = 42) -> DataFrame:
    alphas = alphas or RIDGE_ALPHAS
    train, _ = PM.split_train(spark, root)
    prep = M.fit_impute_scale(train, M.MODEL_FEATURES)
    filled = train.select(
        "player_id", "season", "target_next",
        *[F.coalesce(F.col(f).cast("double"), F.lit(prep.fill[f])).alias(f) for f in M.MODEL_FEATURES],
    )
    per = L.grams_by(M.fold_column(filled, ["player_id", "season"], folds, seed), "fold", M.MODEL_FEATURES, "target_next")
    total = None
    for g in per.values():
        total = g if total is None else total + g
    rows = []
    for alpha in alphas:
        scores = []
        for k, gk in sorted(per.items()):
            if gk.n == 0 or total.n - gk.n < 2:
                continue
            b, w = ridge_from_gram(total - gk, alpha)
            scores.append(math.sqrt(max(L.sse(gk, b, w), 0.0) / gk.n))
        rows.append((alpha, float(np.mean(scores)), float(np.std(scores, ddof=1)) if len(scores) > 1 else None, len(scores)))
    best = min(rows, key=lambda r: (r[1], r[0]))[0]
    df = spark.createDataFrame([(*r, r[0] == best) for r in rows], "alpha double, mean_rmse double, sd_rmse double, folds int, best boolean")
    return df.withColumn("rank", F.row_number().over(Window.orderBy("mean_rmse", "alpha")).cast("int"))


def stack_models(spark: SparkSession, root: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Ridge and forest out-of-fold predictions plus the features, into a ridge meta-model."""
    train, test = PM.split_train(spark, root)
    # Spread over tasks: a small table lies in few files, and a forest would grow in as few tasks.
    train = in_fixed_order(MP.with_label(train, "target_next"), "player_id", "season")
    train = materialize(M.fold_column(train, ["player_id", "season"], folds, seed))
    test = MP.with_label(test, "target_next")
    n = train.count()
    feats = M.MODEL_FEATURES

    def bases(fit_rows: DataFrame, score_rows: DataFrame) -> DataFrame:
        ridge = RG.fit_ridge(fit_rows, feats)
        forest = MP.pipeline(feats, MP.regressors(n, seed)["forest"]).fit(fit_rows)
        scored = forest.transform(score_rows.withColumn("p_ridge", ridge.prediction()))
        return scored.withColumnRenamed("prediction", "p_forest").select("player_id", "season", "p_ridge", "p_forest")

    parts = [(train.where(F.col("fold") != k), train.where(F.col("fold") == k)) for k in range(folds)]
    *oof, tested = side_by_side(lambda rows: bases(*rows), [*parts, (train, test)])
    meta_train = materialize(train.join(reduce(DataFrame.unionByName, oof), ["player_id", "season"]))
    meta_test = test.join(tested, ["player_id", "season"])
    meta_feats = feats + ["p_ridge", "p_forest"]
    meta = RG.fit_ridge(meta_train, meta_feats, label="label")
    scored = meta_test.withColumn("prediction", meta.prediction())
    m = ST.regression_metrics(scored, label="label", prediction="prediction").select(F.lit("stack").alias("model"), "n", "mse", "rmse", "r2")
    return m.withColumns({"p_ridge": F.lit(float(meta.weights["p_ridge"])), "p_forest": F.lit(float(meta.weights["p_forest"]))})


def fourier_features(w: np.ndarray, b: np.ndarray):
    """Arrow-batched ``sqrt(2 / D) cos(x W + b)`` over an array column: one matrix product per batch."""
    scale = math.sqrt(2.0 / w.shape[1])

    @pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        m = np.stack(x.to_numpy()) if len(x) else np.zeros((0, w.shape[0]))
        return pd.Series(list(scale * np.cos(m @ w + b)))

    return project


def kernel_regressor(spark: SparkSession, root: str, dim: int = 100, alpha: float = 1.0, seed: int = 42) -> DataFrame:
    """Ridge on ``dim`` random Fourier features of the standardised features (RBF, gamma = 1 / p)."""
    train, test = held_out(spark, root)
    prep = M.fit_impute_scale(train, M.MODEL_FEATURES)
    z = prep.columns("z_")
    p = len(M.MODEL_FEATURES)
    gamma = 1.0 / p
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2 * gamma), size=(p, dim))
    b = rng.uniform(0.0, 2 * math.pi, size=dim)
    feats = array_to_vector(fourier_features(w, b)(F.array(*[z[f"z_{f}"] for f in M.MODEL_FEATURES]))).alias("features")
    tr = train.select(feats, "label")
    te = test.select(feats, "label")
    n = tr.count()
    model = LinearRegression(labelCol="label", regParam=alpha / max(n, 1), elasticNetParam=0.0, solver="normal").fit(tr)
    m = ST.regression_metrics(model.transform(te), label="label", prediction="prediction")
    return m.select(F.lit("rff_ridge").alias("model"), F.lit(dim).alias("dim"), F.lit(gamma).alias("gamma"), "n", "mse", "rmse", "r2")


def win_drivers(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Rank same-game statistics by how they separate wins from losses (logistic and forest).

    Explanatory only: the statistics are the game's own, so this is not a
    forecast.
    """
    games = PT.clean_teams(spark, root).where(F.col("win").isNotNull()).dropna(subset=DRIVER_STATS)
    data = materialize(M.random_split(MP.with_label(games, "win"), ["team_id", "game_id"], 0.2, seed))
    train, test = data.where(F.col("side") == "train"), data.where(F.col("side") == "test")
    n = train.count()
    rows = []
    for name in ("logistic", "forest"):
        model = MP.pipeline(DRIVER_STATS, MP.classifiers(n, seed)[name], impute=False).fit(train)
        acc = model.transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        signs = {}
        if name == "logistic":
            signs = {f: math.copysign(1.0, c) for f, c in zip(DRIVER_STATS, MP.estimator_of(model).coefficients.toArray())}
        for f, v in MP.importances(model, DRIVER_STATS):
            rows.append((name, f, v, signs.get(f), acc))
    df = spark.createDataFrame(rows, "model string, feature string, importance double, direction double, test_accuracy double")
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.col("importance").desc(), "feature"))
    return df.withColumn("rank", rank.cast("int"))
