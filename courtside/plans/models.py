"""Next-season rating model jobs: splits, preprocessing, linear fits, scoring,
metrics, back-tests and five-season projections.

The training table (one row per labelled player-season) is stored once in
the shared checkpoint folder, since fits read it several times. Fitted
models are constants applied back as column expressions; model tables
returned here are model-sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.ml import linear as L
from courtside.ml import prep as M
from courtside.ml import regression as RG
from courtside.operators import careers as K
from courtside.operators import players as P
from courtside.operators import stats as ST
from courtside.plans import players as PP
from courtside.session import materialize, scratch_path
from courtside.sources.sinks import publish, read_published


def training(spark: SparkSession, root: str) -> DataFrame:
    """The training table, materialised for repeated passes."""
    return materialize(PP.training_set(spark, root))


def rated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training-shaped rows for every rated player-season, label not required."""
    names = P.player_names(PP.clean_games(spark, root))
    rated = PP.ratings(spark, root, keep_features=True)
    return K.labelled_rows(rated, names).where(F.col("score_100").isNotNull())


def split_train(spark: SparkSession, root: str, cutoff: int = M.TRAIN_CUTOFF) -> tuple[DataFrame, DataFrame]:
    t = M.temporal_split(training(spark, root), cutoff)
    return t.where(F.col("side") == "train"), t.where(F.col("side") == "test")


def fit_models(training_rows: DataFrame, cutoff: int = M.TRAIN_CUTOFF) -> dict[str, RG.LinearModel]:
    """The four linear models fitted on the training seasons of ``training_rows``."""
    train = M.temporal_split(training_rows, cutoff).where(F.col("side") == "train")
    prep = M.fit_impute_scale(train, M.MODEL_FEATURES)
    return RG.fit_linear_models(train, prep)


def fitted_models(spark: SparkSession, root: str, cutoff: int = M.TRAIN_CUTOFF) -> dict[str, RG.LinearModel]:
    return fit_models(training(spark, root), cutoff)


# --- registered jobs ---------------------------------------------------------

def temporal_split(spark: SparkSession, root: str, cutoff: int = M.TRAIN_CUTOFF) -> DataFrame:
    return M.temporal_split(PP.training_set(spark, root), cutoff).select("player_id", "season", "side")


def random_split(spark: SparkSession, root: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    return M.random_split(PP.training_set(spark, root), ["player_id", "season"], test, seed).select("player_id", "season", "side")


def train_impute_scale(spark: SparkSession, root: str, cutoff: int = M.TRAIN_CUTOFF) -> DataFrame:
    train, _ = split_train(spark, root, cutoff)
    return M.fit_impute_scale(train, M.MODEL_FEATURES).table(spark)


def fit_linear_models(spark: SparkSession, root: str) -> DataFrame:
    models = fitted_models(spark, root)
    rows = [row for m in models.values() for row in m.coefficients()]
    return spark.createDataFrame(rows, "model string, term string, coefficient double")


def held_out_predictions(spark: SparkSession, root: str, model: str = "ridge") -> DataFrame:
    """Ridge predictions with labels on the seasons after the training cutoff."""
    m = fitted_models(spark, root)[model]
    _, test = split_train(spark, root)
    return RG.score(test, m, carry=["target_next"])


def score_players(spark: SparkSession, root: str, model: str = "ridge") -> DataFrame:
    m = fitted_models(spark, root)[model]
    return RG.score(rated_rows(spark, root), m)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ST.regression_metrics(held_out_predictions(spark, root), label="target_next", prediction="prediction")


def residual_report(spark: SparkSession, root: str) -> DataFrame:
    return RG.residual_report(held_out_predictions(spark, root))


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    return RG.walk_forward_backtest(PP.training_set(spark, root))


def projection_model(spark: SparkSession, root: str) -> tuple[float, dict[str, float]]:
    """The ridge model on raw features, as the projection's linear model."""
    return fitted_models(spark, root)["ridge"].raw()


def store_model(spark: SparkSession, model: tuple[float, dict[str, float]], path: str) -> None:
    """Publish a linear model as a table of terms and weights."""
    intercept, weights = model
    publish(spark.createDataFrame([("intercept", intercept), *weights.items()], "term string, weight double").coalesce(1), path, None)


def load_projection_model(spark: SparkSession, path: str) -> tuple[float, dict[str, float]]:
    weights = {r.term: r.weight for r in read_published(spark, path).collect()}
    return weights.pop("intercept"), weights


def rating_projections(spark: SparkSession, root: str, horizon: int = 5, model: str | None = None) -> DataFrame:
    """Each player's next seasons, by the model stored at ``model``; without one, a model is fitted and stored first."""
    if model is None:
        model = scratch_path(spark, "projection-model")
        store_model(spark, projection_model(spark, root), model)
    b, w = load_projection_model(spark, model)
    return RG.project_ratings(rated_rows(spark, root), b, w, horizon)


def projections_wide(spark: SparkSession, root: str) -> DataFrame:
    return RG.projections_wide(rating_projections(spark, root))


# --- reference SQL (DuckDB) ----------------------------------------------------

_TRAINING_WITH = "WITH " + PP._BASE + "," + PP.R.ratings_cte().strip() + "," + PP.NAMES_CTE.strip() + "," + PP.TRAINING_CTE.strip()

TEMPORAL_SPLIT_SQL = _TRAINING_WITH + f"""
SELECT player_id, season, CASE WHEN season <= {M.TRAIN_CUTOFF} THEN 'train' ELSE 'test' END AS side FROM training
"""

TRAIN_IMPUTE_SCALE_SQL = _TRAINING_WITH + f""",
train AS (SELECT * FROM training WHERE season <= {M.TRAIN_CUTOFF}),
fills AS (
""" + "\n  UNION ALL ".join(
    f"SELECT '{f}' AS feature, (SELECT median(CAST({f} AS DOUBLE)) FROM train) AS fill" for f in M.MODEL_FEATURES
) + """
)
SELECT feature, fill, mean, sd FROM (
""" + "\n  UNION ALL ".join(
    f"SELECT '{f}' AS feature, any_value(fl.fill) AS fill, avg(coalesce(CAST({f} AS DOUBLE), fl.fill)) AS mean, "
    f"stddev_pop(coalesce(CAST({f} AS DOUBLE), fl.fill)) AS sd FROM train, fills fl WHERE fl.feature = '{f}'"
    for f in M.MODEL_FEATURES
) + """
)
"""

WALK_FORWARD_BACKTEST_SQL = _TRAINING_WITH + """,
t AS (SELECT season, CAST(score_100 AS DOUBLE) AS x, CAST(target_next AS DOUBLE) AS y FROM training
      WHERE score_100 IS NOT NULL AND target_next IS NOT NULL),
seasons AS (SELECT DISTINCT season FROM t),
fits AS (
  SELECT s.season, count(*) AS n_train, regr_slope(t.y, t.x) AS b, regr_intercept(t.y, t.x) AS a,
    var_pop(t.x) AS vx
  FROM seasons s JOIN t ON t.season < s.season GROUP BY s.season
)
SELECT f.season, f.n_train, count(*) AS n_test,
  sqrt(avg((t.y - f.a - f.b * t.x) * (t.y - f.a - f.b * t.x))) AS rmse,
  CASE WHEN var_pop(t.y) > 0 THEN 1 - sum((t.y - f.a - f.b * t.x) * (t.y - f.a - f.b * t.x)) / (var_pop(t.y) * count(*)) END AS r2
FROM fits f JOIN t ON t.season = f.season
WHERE f.n_train >= 2 AND f.vx > 0
GROUP BY f.season, f.n_train
"""
