"""Home-win classifiers of several kinds, fitted, stored and loaded together.

``logistic``, ``forest`` and ``boosted`` are MLlib pipelines. ``knn`` keeps the
standardised games that it learned from and answers with the share of home wins among
the nearest ones. A stored model needs nothing but its folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.ml import pipelines as MP
from courtside.ml.neighbors import knn
from courtside.session import in_fixed_order, materialize

NEIGHBOURS = 5
KINDS = ["logistic", "forest", "boosted", "knn"]


@dataclass
class Fitted:
    """An MLlib classifier."""

    model: PipelineModel

    def probabilities(self, games: DataFrame, keys: list[str]) -> DataFrame:
        return MP.probability_of_one(self.model.transform(games)).select(*keys, "proba")

    def save(self, path: str) -> None:
        MP.save(self.model, path)


@dataclass
class Neighbours:
    """Games with their standardised features and the result, and the mean and spread of each feature."""

    games: DataFrame
    scale: dict[str, tuple[float, float]]

    def probabilities(self, games: DataFrame, keys: list[str]) -> DataFrame:
        # Games with equal features get equal answers, so each point is asked for once.
        point = F.xxhash64(*self.scale)
        asked = games.select(*keys, point.alias("_point"), *[z.alias(f) for f, z in standard_columns(self.scale).items()])
        near = knn(self.games, asked.dropDuplicates(["_point"]).drop(*keys), list(self.scale), NEIGHBOURS, "game_id", "_point", ["label"])
        return asked.join(near.groupBy("_point").agg(F.avg("label").alias("proba")), "_point").select(*keys, "proba")

    def save(self, path: str) -> None:
        self.games.write.parquet(f"{path}/games")
        rows = [(f, *v) for f, v in self.scale.items()]
        self.games.sparkSession.createDataFrame(rows, "feature string, mean double, sd double").coalesce(1).write.parquet(f"{path}/scale")


def scale_of(train: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population sd of each feature."""
    row = train.agg(*[x for f in features for x in (F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}"))]).first()
    return {f: (row[f"m_{f}"], row[f"s_{f}"]) for f in features}


def standard_columns(scale: dict[str, tuple[float, float]]) -> dict[str, F.Column]:
    """Columns centred by the mean and divided by the sd (0 when constant)."""
    return {f: (F.col(f) - F.lit(m)) / F.lit(s) if s else F.lit(0.0) for f, (m, s) in scale.items()}


def fit(train: DataFrame, features: list[str]) -> dict[str, Fitted | Neighbours]:
    """All four models; ``train`` has ``game_id``, the features and ``label``.

    Trees draw their rows by their place in the table, so the games are first put in a fixed order.
    """
    train = materialize(in_fixed_order(train, "game_id"))
    models = {name: Fitted(MP.pipeline(features, est, impute=False).fit(train)) for name, est in MP.classifiers(train.count()).items()}
    scale = scale_of(train, features)
    games = train.select("game_id", "label", *[z.alias(f) for f, z in standard_columns(scale).items()])
    return models | {"knn": Neighbours(games, scale)}


def save(models: dict[str, Fitted | Neighbours], folder: str) -> None:
    for name, model in models.items():
        model.save(f"{folder}/{name}")


def load(spark: SparkSession, folder: str) -> dict[str, Fitted | Neighbours]:
    models = {name: Fitted(MP.load(f"{folder}/{name}")) for name in MP.classifiers(1)}
    scale = {r.feature: (r.mean, r.sd) for r in spark.read.parquet(f"{folder}/knn/scale").collect()}
    return models | {"knn": Neighbours(spark.read.parquet(f"{folder}/knn/games"), scale)}
