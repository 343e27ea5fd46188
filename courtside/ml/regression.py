"""Next-season rating models: linear fits, batch scoring, back-tests and projections.

Linear models are fitted from the Gram statistics of the standardised
features (one distributed aggregate, see ``courtside.ml.linear``); a fitted
model is a handful of constants, applied back to any table as one column
expression. Back-tests use per-season sufficient statistics, so a
season-by-season refit costs one aggregate, not one job per season.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import columns as C
from courtside.ml import linear as L
from courtside.ml.prep import MODEL_FEATURES, ImputeScale, fit_impute_scale


@dataclass
class LinearModel:
    """Fill, standardise, then ``b + sum w * x'`` over the standardised features."""

    name: str
    prep: ImputeScale
    intercept: float
    weights: dict[str, float] = field(default_factory=dict)

    def prediction(self) -> F.Column:
        z = self.prep.columns()
        out = F.lit(float(self.intercept))
        for f, w in self.weights.items():
            out = out + F.lit(float(w)) * z[f]
        return out

    def raw(self) -> tuple[float, dict[str, float]]:
        """The same line on unstandardised features (fill not applied)."""
        b = float(self.intercept)
        w = {}
        for f, v in self.weights.items():
            s, m = self.prep.sd.get(f), self.prep.mean.get(f)
            if not s or m is None:
                w[f] = 0.0
                continue
            w[f] = float(v) / s
            b -= float(v) * m / s
        return b, w

    def coefficients(self) -> list[tuple[str, str, float]]:
        return [(self.name, "intercept", float(self.intercept))] + [
            (self.name, f, float(v)) for f, v in self.weights.items()
        ]


def standardised(df: DataFrame, prep: ImputeScale, prefix: str = "z_") -> DataFrame:
    return df.withColumns(prep.columns(prefix))


def fit_linear_models(
    train: DataFrame,
    prep: ImputeScale,
    label: str = "target_next",
    models: dict | None = None,
) -> dict[str, LinearModel]:
    """Least squares, ridge, lasso and elastic net on the standardised training rows."""
    models = models or L.LINEAR_MODELS
    z = standardised(train.where(F.col(label).isNotNull()), prep)
    zf = [f"z_{f}" for f in prep.features]
    g = L.gram(z, zf, label)
    out = {}
    for name, solve in models.items():
        b, w = solve(g)
        out[name] = LinearModel(name, prep, b, dict(zip(prep.features, (float(v) for v in w))))
    return out


def fit_ridge(train: DataFrame, features: list[str] | None = None, alpha: float = 1.0, label: str = "target_next") -> LinearModel:
    prep = fit_impute_scale(train, features or MODEL_FEATURES)
    return fit_linear_models(train, prep, label, {"ridge": lambda g: L.solve_ridge(g, alpha)})["ridge"]


def score(df: DataFrame, model: LinearModel, keys: list[str] | None = None, out: str = "prediction", carry: list[str] | None = None) -> DataFrame:
    """Batch prediction, clipped to 0-100, one row per input row; ``carry`` columns ride along."""
    keys = keys or ["player_id", "season"]
    return df.select(*keys, C.clip(model.prediction()).alias(out), *(carry or []))


def walk_forward_backtest(df: DataFrame, x: str = "score_100", y: str = "target_next", by: str = "season") -> DataFrame:
    """Fit ``y = a + b x`` on all seasons before N and test on season N, for every N.

    One aggregate gives each season's sums (n, x, y, xx, xy, yy); running
    sums over the seasons before N give the training fit, and season N's own
    sums give its test error exactly. The season table is tiny, so its
    un-partitioned running window is cheap.
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    per = df.where(xd.isNotNull() & yd.isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(xd).alias("sx"), F.sum(yd).alias("sy"),
        F.sum(xd * xd).alias("sxx"), F.sum(xd * yd).alias("sxy"), F.sum(yd * yd).alias("syy"),
    )
    before = Window.orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    sums = ["n", "sx", "sy", "sxx", "sxy"]
    cum = per.select("*", *[F.sum(c).over(before).alias(f"t_{c}") for c in sums])
    tn = F.col("t_n").cast("double")
    sxx_c = F.col("t_sxx") - F.col("t_sx") * F.col("t_sx") / tn
    sxy_c = F.col("t_sxy") - F.col("t_sx") * F.col("t_sy") / tn
    fit = cum.where((F.col("t_n") >= 2) & (sxx_c > F.lit(1e-9) * F.greatest(F.lit(1.0), F.col("t_sxx")))).withColumns({
        "b": sxy_c / sxx_c,
    }).withColumn("a", (F.col("t_sy") - F.col("b") * F.col("t_sx")) / tn)
    a, b, n = F.col("a"), F.col("b"), F.col("n").cast("double")
    sse = F.col("syy") - 2 * a * F.col("sy") - 2 * b * F.col("sxy") + n * a * a + 2 * a * b * F.col("sx") + b * b * F.col("sxx")
    sst = F.col("syy") - F.col("sy") * F.col("sy") / n
    sse = F.greatest(sse, F.lit(0.0))
    return fit.select(
        F.col(by).alias("season"),
        F.col("t_n").cast("long").alias("n_train"),
        F.col("n").cast("long").alias("n_test"),
        F.sqrt(sse / n).alias("rmse"),
        F.when(sst > 0, 1 - sse / sst).alias("r2"),
    )


def project_ratings(
    rows: DataFrame,
    intercept: float,
    weights: dict[str, float],
    horizon: int = 5,
) -> DataFrame:
    """Roll each player's latest season forward ``horizon`` seasons with a raw-scale linear model.

    Step h predicts ``clip(b + sum w x)`` (NULL features count as 0), then
    feeds the prediction back as ``score_100``, sets ``prev_delta`` to the
    change, and ages age, experience, season and season index by one. The features that
    never change are summed once; the steps run inside one ``aggregate``
    over ``sequence(1, horizon)``, so the plan stays the same size for any
    horizon and each player's row is rolled forward in a single task.
    """
    moving = ["score_100", "prev_delta", "age", "exp", "season", "season_idx"]
    keep = [c for c in rows.columns if c != "player_id" and (c in weights or c in moving)]
    latest = rows.groupBy("player_id").agg(F.max_by(F.struct(*keep), "season").alias("r"))
    state = latest.select("player_id", "r.*")

    def x(c: str) -> F.Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in state.columns else F.lit(0.0)

    base = F.lit(float(intercept))
    for f, w in weights.items():
        if f not in moving:
            base = base + F.lit(float(w)) * x(f)
    def raw(c: str) -> F.Column:
        return F.col(c).cast("double") if c in state.columns else F.lit(None).cast("double")

    # Unknown age or experience stays unknown as it is carried forward, and counts as 0.
    start = F.struct(*[raw(c).alias(c) for c in moving], F.array().cast("array<double>").alias("preds"))
    wt = {c: F.lit(float(weights.get(c, 0.0))) for c in moving}

    def step(acc, _h):
        lin = F.col("_base") + sum((wt[c] * F.coalesce(acc[c], F.lit(0.0)) for c in moving), F.lit(0.0))
        pred = F.least(F.greatest(lin, F.lit(0.0)), F.lit(100.0))
        return F.struct(
            pred.alias("score_100"), (pred - acc["score_100"]).alias("prev_delta"),
            (acc["age"] + 1).alias("age"), (acc["exp"] + 1).alias("exp"), (acc["season"] + 1).alias("season"),
            (acc["season_idx"] + 1).alias("season_idx"),
            F.concat(acc["preds"], F.array(pred)).alias("preds"),
        )

    rolled = state.select("player_id", F.col("season").alias("_start"), base.alias("_base"), start.alias("_s"))
    preds = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), F.col("_s"), step)["preds"]
    out = rolled.select("player_id", "_start", F.posexplode(preds).alias("_i", "pred_score"))
    return out.select(
        "player_id",
        (F.col("_i") + 1).cast("int").alias("horizon"),
        (F.col("_start") + F.col("_i") + 1).cast("int").alias("season_projected"),
        F.col("pred_score").cast("double").alias("pred_score"),
    )


def projections_wide(projections: DataFrame, horizon: int = 5) -> DataFrame:
    """One row per player with ``proj_1`` .. ``proj_<horizon>`` (a keyed pivot without a value scan)."""
    return projections.groupBy("player_id").agg(
        *[F.max(F.when(F.col("horizon") == h, F.col("pred_score"))).alias(f"proj_{h}") for h in range(1, horizon + 1)]
    )


def residuals(pred: DataFrame, label: str = "target_next", prediction: str = "prediction") -> DataFrame:
    return pred.where(F.col(label).isNotNull() & F.col(prediction).isNotNull()).withColumn(
        "residual", F.col(label) - F.col(prediction)
    )


def residual_report(pred: DataFrame, bins: int = 30, worst: int = 10, label: str = "target_next", prediction: str = "prediction") -> DataFrame:
    """A 30-bin residual histogram and the ten worst misses, as one long table."""
    from courtside.operators import stats as ST

    res = residuals(pred, label, prediction)
    hist = ST.histogram(res, "residual", bins).select(
        F.lit("bin").alias("kind"), F.col("bin").cast("int").alias("item"), F.col("count").cast("double").alias("value"),
        F.lit(None).cast("long").alias("player_id"), F.lit(None).cast("int").alias("season"),
    )
    w = Window.orderBy(F.abs("residual").desc(), "player_id", "season")
    top = res.select("player_id", "season", "residual").orderBy(F.abs("residual").desc(), "player_id", "season").limit(worst)
    top = top.select("*", F.row_number().over(w).alias("item"))
    miss = top.select(
        F.lit("worst").alias("kind"), F.col("item").cast("int"), F.col("residual").alias("value"),
        F.col("player_id").cast("long"), F.col("season").cast("int"),
    )
    return hist.unionByName(miss)
