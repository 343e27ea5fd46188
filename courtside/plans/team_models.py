"""Team and segment model jobs: win classifiers, nearest-neighbour win
probabilities, pair and fixture predictions, win-rate regression, team
clusters, player archetypes, principal components and feature screening.

Fits run on MLlib (distributed) or on model-sized sufficient statistics.
The team dimension is bounded by the franchise table, so pair tables are
generated from a checked, small list of teams rather than by a join of the
game data with itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.ml import linear as L
from courtside.ml import pipelines as MP
from courtside.ml import prep as M
from courtside.ml import win_models as WM
from courtside.ml.neighbors import knn
from courtside.operators import rating as R
from courtside.operators import stats as ST
from courtside.operators import teams as T
from courtside.plans import players as PP
from courtside.plans import teams as PT
from courtside.session import in_fixed_order, materialize, scratch_path
from courtside.sources.tables import read_table

# Nearest-neighbour features: the means of both sides before the game.
KNN_FEATURES = [f"{side}_{s}_prior" for s in T.PRIOR_STATS for side in ("home", "away")]
# First season of the nearest-neighbour test side; earlier seasons train.
KNN_CUTOFF = 2022
# Player-season features the archetypes are clustered on.
ARCHETYPE_FEATURES = ["pts_mean", "reb_mean", "ast_mean", "plus_minus_mean", "avail", "height_cm", "bmi", "age"]
# What an archetype is called by the feature in which its centre stands out: when above and when below the league.
ARCHETYPE_TRAITS = {
    "pts_mean": ("high scoring", "low scoring"),
    "reb_mean": ("strong rebounding", "little rebounding"),
    "ast_mean": ("much passing", "little passing"),
    "plus_minus_mean": ("winning margins", "losing margins"),
    "avail": ("always available", "rarely available"),
    "height_cm": ("tall", "short"),
    "bmi": ("heavy", "light"),
    "age": ("veteran", "young"),
}
# Team profile columns placed on the two-coordinate map.
MAP_COLUMNS = ["pts", "reb", "ast", "stl", "blk", "tov", "fg3m", "oreb", "plus_minus", "ast_tov", "oreb_share", "fg3_rate"]
# Team-season means the win-rate forest regresses on.
WIN_RATE_FEATURES = ["pts", "ast", "reb", "stl", "blk", "tov", "plus_minus"]
# Per-player means screened against plus-minus.
SCREEN_FEATURES = ["pts", "reb", "ast", "stl", "blk", "tov", "minutes", "fga", "fta", "fg3a", "oreb", "dreb", "pf", "efg_pct", "usg", "bpm_contrib"]


def matchup_features(stats: list[str] | None = None) -> list[str]:
    stats = stats or T.PRIOR_STATS
    return [f"{side}_{s}_prior" for s in stats for side in ("home", "away")]


# --- nearest neighbours -------------------------------------------------------

def knn_win_probability(spark: SparkSession, root: str, cutoff: int = KNN_CUTOFF, k: int = 5) -> DataFrame:
    m = materialize(T.matchup_set(PT.clean_teams(spark, root)).select("game_id", "season", "home_win", *KNN_FEATURES))
    train = m.where(F.col("season") < cutoff)
    test = m.where(F.col("season") >= cutoff)
    z = WM.standard_columns(WM.scale_of(train, KNN_FEATURES))
    zt = train.select("game_id", "home_win", *[z[f].alias(f) for f in KNN_FEATURES])
    zq = test.select(F.col("game_id").alias("qid"), *[z[f].alias(f) for f in KNN_FEATURES])
    nn = knn(zt, zq, KNN_FEATURES, k=k, train_key="game_id", query_key="qid", carry=["home_win"])
    share = nn.groupBy("qid").agg(F.avg(F.col("home_win").cast("double")).alias("proba"))
    return share.select(F.col("qid").alias("game_id"), "proba", (F.col("proba") > 0.5).cast("int").alias("pred"))


# --- logistic pair and fixture predictions -------------------------------------

def fit_pair_logistic(spark: SparkSession, root: str, stats: list[str] | None = None) -> tuple[float, dict[str, float]]:
    """Logistic home-win model on all-time profile means; returns (b, w) over home_*/away_* means."""
    stats = stats or T.PRIOR_STATS
    feats = matchup_features(stats)
    ms = MP.with_label(T.matchup_set(PT.clean_teams(spark, root), "all", stats), "home_win")
    n = ms.count()
    model = MP.pipeline(feats, MP.classifiers(n)["logistic"], impute=False)
    fitted = model.fit(ms)
    # Undo the scaler so the weights apply to raw means.
    scaler = fitted.stages[-2]
    est = fitted.stages[-1]
    mean, sd = scaler.mean.toArray(), scaler.std.toArray()
    b = float(est.intercept)
    w = {}
    for f, c, mu, s in zip(feats, est.coefficients.toArray(), mean, sd):
        wf = float(c) / s if s else 0.0
        b -= wf * mu
        w[f.replace("_prior", "")] = wf
    return b, w


def team_list(teams: DataFrame, profiles: DataFrame, stats: list[str]) -> DataFrame:
    """Active teams with their profile means."""
    return T.active_teams(teams).join(profiles.select("team_id", *stats), "team_id", "left")


def all_pairs(act: DataFrame, stats: list[str]) -> DataFrame:
    """Every ordered pair of distinct teams, ``home_id, away_id``, with ``home_`` and ``away_`` means."""
    listed = act.agg(F.collect_list(F.struct("team_id", *stats)).alias("t"))
    pairs = listed.select(F.explode("t").alias("h"), "t").select("h", F.explode("t").alias("a")).where("h.team_id != a.team_id")
    means = [F.col(f"{side}.{s}").cast("double").alias(f"{name}_{s}") for s in stats for side, name in (("h", "home"), ("a", "away"))]
    return pairs.select(F.col("h.team_id").alias("home_id"), F.col("a.team_id").alias("away_id"), *means)


def pair_scores(act: DataFrame, b: float, w: dict[str, float], stats: list[str], model: str = "logistic") -> DataFrame:
    """Every ordered pair of distinct teams scored with ``sigmoid(b + w.x)``; NULL means count as 0."""
    lin = F.lit(float(b))
    for s in stats:
        for c in (f"home_{s}", f"away_{s}"):
            lin = lin + F.lit(w.get(c, 0.0)) * F.coalesce(c, F.lit(0.0))
    proba = F.lit(1.0) / (F.lit(1.0) + F.exp(-lin))
    scored = all_pairs(act, stats).select(F.lit(model).alias("model"), "home_id", "away_id", proba.alias("proba"))
    return scored.withColumn("pred", (F.col("proba") >= 0.5).cast("int"))


def pair_predictions(spark: SparkSession, root: str) -> DataFrame:
    stats = T.PRIOR_STATS
    teams = PT.clean_teams(spark, root)
    b, w = fit_pair_logistic(spark, root, stats)
    profiles = teams.groupBy("team_id").agg(*[F.avg(s).alias(s) for s in stats])
    return pair_scores(team_list(teams, profiles, stats), b, w, stats)


def fixture_verdicts(fixtures: DataFrame, franchises: DataFrame, pairs: DataFrame) -> DataFrame:
    """Resolve both team texts, then look the pair up; unresolved or same-team fixtures get NULL verdicts."""
    fx = fixtures.dropDuplicates(["fixture_id"]).select("fixture_id", "home_team", "away_team")
    fx = T.resolve_team(fx, "home_team", franchises, "home_id")
    fx = T.resolve_team(fx, "away_team", franchises, "away_id")
    j = fx.join(pairs.select("home_id", "away_id", "proba", "pred"), ["home_id", "away_id"], "left")
    ok = F.col("home_id").isNotNull() & F.col("away_id").isNotNull() & (F.col("home_id") != F.col("away_id")) & F.col("pred").isNotNull()
    return j.select(
        "fixture_id", "home_id", "away_id",
        F.when(ok, F.when(F.col("pred") == 1, F.col("home_id")).otherwise(F.col("away_id"))).alias("winner_id"),
        F.when(ok, F.when(F.col("pred") == 1, 100.0 * F.col("proba")).otherwise(100.0 * (1.0 - F.col("proba")))).alias("confidence"),
    )


def fixture_predictions(spark: SparkSession, root: str) -> DataFrame:
    return fixture_verdicts(read_table(spark, root, "fixtures"), read_table(spark, root, "franchises"), pair_predictions(spark, root))


# --- classifiers on the matchup table -------------------------------------------

def split_games(ms: DataFrame, seed: int = 42) -> DataFrame:
    """The matchups with ``label`` and ``side``: a fifth is for testing, with the same share of home wins."""
    return materialize(M.stratified_split(MP.with_label(ms, "home_win"), ["game_id"], "home_win", 0.2, seed))


def split_matchups(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return split_games(T.matchup_set(PT.clean_teams(spark, root), "prior"), seed)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    ms = T.matchup_set(PT.clean_teams(spark, root), "prior")
    return M.stratified_split(ms, ["game_id"], "home_win").select("game_id", "home_win", "side")


def logistic_test_predictions(spark: SparkSession, root: str) -> DataFrame:
    split = split_matchups(spark, root)
    train, test = split.where(F.col("side") == "train"), split.where(F.col("side") == "test")
    feats = matchup_features()
    model = MP.pipeline(feats, MP.classifiers(train.count())["logistic"], impute=False).fit(train)
    return model.transform(test).select("game_id", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ST.confusion_matrix(logistic_test_predictions(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return ST.classification_report(logistic_test_predictions(spark, root))


def store_win_models(split: DataFrame, folder: str) -> DataFrame:
    """Fit the four win models on the training side, store them in ``folder`` and report on the test side.

    ``split`` has the matchup features, ``label`` and ``side``. The reports, each with
    the model's accuracy, are stored beside the models.
    """
    spark = split.sparkSession
    train, test = split.where(F.col("side") == "train"), split.where(F.col("side") == "test")
    WM.save(WM.fit(train, matchup_features()), folder)
    reports = []
    for name, model in WM.load(spark, folder).items():
        chance = model.probabilities(test, ["game_id", "label"])
        pred = chance.select(F.col("label").cast("int").alias("label"), (F.col("proba") > 0.5).cast("int").alias("prediction"))
        reports.append(ST.classification_report(pred).select(F.lit(name).alias("model"), "*", F.lit(f"{folder}/{name}").alias("model_path")))
    reduce(DataFrame.unionByName, reports).write.parquet(f"{folder}/reports")
    return spark.read.parquet(f"{folder}/reports")


def win_classifiers(spark: SparkSession, root: str) -> DataFrame:
    """Fit, store and report the logistic, forest, boosted and nearest-neighbour win models."""
    return store_win_models(split_matchups(spark, root), scratch_path(spark, "win-classifiers"))


def score_pairs(teams: DataFrame, folder: str) -> DataFrame:
    """Every ordered pair of active teams scored by each model stored in ``folder``, from the teams' means so far."""
    means = teams.groupBy("team_id").agg(*[F.avg(s).alias(s) for s in T.PRIOR_STATS])
    pairs = all_pairs(team_list(teams, means, T.PRIOR_STATS), T.PRIOR_STATS)
    pairs = materialize(pairs.withColumnsRenamed({f.removesuffix("_prior"): f for f in matchup_features()}))
    scored = [m.probabilities(pairs, ["home_id", "away_id"]).withColumn("model", F.lit(name)) for name, m in WM.load(teams.sparkSession, folder).items()]
    return reduce(DataFrame.unionByName, scored).select("model", "home_id", "away_id", "proba", (F.col("proba") > 0.5).cast("int").alias("pred"))


def pair_predictions_by_model(spark: SparkSession, root: str) -> DataFrame:
    folder = scratch_path(spark, "win-models")
    store_win_models(split_matchups(spark, root), folder)
    return score_pairs(PT.clean_teams(spark, root), folder)


# --- win-rate regression and team clusters ---------------------------------------

def team_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season: win rate over decided games and the mean statistics."""
    teams = PT.clean_teams(spark, root)
    return teams.groupBy("team_id", "season").agg(
        F.try_divide(F.sum("win").cast("double"), F.count("win").cast("double")).alias("win_rate"),
        *[F.avg(s).alias(s) for s in WIN_RATE_FEATURES],
    )


def win_rate_model(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    data = team_seasons(spark, root).where(F.col("win_rate").isNotNull()).dropna(subset=WIN_RATE_FEATURES)
    data = materialize(M.random_split(MP.with_label(data, "win_rate"), ["team_id", "season"], 0.2, seed))
    train, test = data.where(F.col("side") == "train"), data.where(F.col("side") == "test")
    model = MP.pipeline(WIN_RATE_FEATURES, MP.regressors(train.count(), seed)["forest"], impute=False).fit(train)
    pred = model.transform(test)
    m = ST.regression_metrics(pred, label="label", prediction="prediction")
    base = train.agg(F.avg("label")).first()[0]
    naive = ST.regression_metrics(test.withColumn("prediction", F.lit(base)), label="label", prediction="prediction")
    return m.select(F.lit("forest").alias("model"), "n", "mse", "rmse", "r2").unionByName(
        naive.select(F.lit("train_mean").alias("model"), "n", "mse", "rmse", "r2")
    ).withColumn("n_train", F.lit(train.count()))


def kmeans_labels(df: DataFrame, features: list[str], k: int, order_by: str, seed: int = 42) -> DataFrame:
    """K-means on standardised features; clusters renumbered by descending mean of ``order_by``."""
    data = materialize(in_fixed_order(df.dropna(subset=features), *features))
    vec = VectorAssembler(inputCols=features, outputCol="_raw").transform(data)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_c").fit(scaled)
    # Stored once: the numbering and the names of the clusters read it again.
    labelled = materialize(model.transform(scaled).drop("_raw", "features"))
    order = labelled.groupBy("_c").agg(F.avg(order_by).alias("_m"))
    order = order.select("_c", (F.row_number().over(Window.orderBy(F.col("_m").desc(), "_c")) - 1).alias("cluster"))
    return labelled.join(F.broadcast(order), "_c").drop("_c")


def team_clusters(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    prof = PT.profiles(spark, root)
    return kmeans_labels(prof, ["off_z", "def_z"], k, "off_z").select("team_id", "cluster", "off_z", "def_z")


def archetypes(features: DataFrame, k: int = 5) -> DataFrame:
    """Clusters of player-seasons, each named after the two traits in which its centre differs most from all players."""
    labelled = kmeans_labels(features, ARCHETYPE_FEATURES, k, "pts_mean")
    league = labelled.agg(*[F.struct(F.avg(f).alias("mean"), F.stddev(f).alias("sd")).alias(f) for f in ARCHETYPE_FEATURES])
    centres = labelled.groupBy("cluster").agg(*[F.avg(f).alias(f"c_{f}") for f in ARCHETYPE_FEATURES]).join(F.broadcast(league))
    off = {f: F.coalesce((F.col(f"c_{f}") - F.col(f"{f}.mean")) / F.nullif(F.col(f"{f}.sd"), F.lit(0.0)), F.lit(0.0)) for f in ARCHETYPE_FEATURES}
    traits = [F.struct(F.abs(z).alias("size"), F.when(z >= 0, up).otherwise(down).alias("name")) for (up, down), z in ((ARCHETYPE_TRAITS[f], off[f]) for f in off)]
    top = F.slice(F.sort_array(F.array(*traits), asc=False), 1, 2)
    named = centres.select("cluster", F.array_join(F.transform(top, lambda t: t["name"]), ", ").alias("profile_name"))
    return labelled.join(F.broadcast(named), "cluster").select("player_id", "season", F.col("cluster").cast("int").alias("cluster"), "profile_name")


def player_archetypes(spark: SparkSession, root: str) -> DataFrame:
    # The scaler and k-means passes read the features repeatedly: store them once.
    return archetypes(materialize(PP.features(spark, root)))


# --- components, map and screening -----------------------------------------------

def principal_components(spark: SparkSession, root: str) -> DataFrame:
    feats = PP.features(spark, root, keep_extra=True).dropna(subset=R.RATING_FEATURES)
    return L.principal_components(spark, materialize(feats.select(*R.RATING_FEATURES)), R.RATING_FEATURES)


def profile_map(spark: SparkSession, root: str) -> DataFrame:
    prof = materialize(PT.profiles(spark, root).select("team_id", *MAP_COLUMNS))
    return L.profile_map(prof, "team_id", MAP_COLUMNS)


def player_means(spark: SparkSession, root: str) -> DataFrame:
    """Per-player means of the screened box-score columns, impact measures and plus-minus."""
    from courtside.functions import columns as C
    from courtside.operators import players as P

    c = F.col
    games = PP.clean_games(spark, root)
    per_game = {
        "efg_pct": C.ratio(c("fgm") + F.lit(0.5) * c("fg3m"), "fga"),
        "usg": C.ratio(c("fga") + F.lit(0.44) * c("fta") + c("tov"), c("minutes") / F.lit(5.0)),
        "bpm_contrib": P.bpm_contrib(),
    }
    return games.groupBy("player_id").agg(
        *[F.avg(per_game.get(f, c(f))).alias(f) for f in SCREEN_FEATURES],
        F.avg("plus_minus").alias("plus_minus"),
    )


def select_k_best(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    data = player_means(spark, root).dropna(subset=SCREEN_FEATURES + ["plus_minus"])
    return ST.f_screen(data, SCREEN_FEATURES, "plus_minus", k)


# --- reference SQL (DuckDB) ------------------------------------------------------

_ALL_PRIORS = PT.MATCHUP_SET_SQL.replace(
    "AS away_ast_prior", "AS away_ast_prior, " + ", ".join(f"{side[0]}p.{s}_p AS {side}_{s}_prior" for s in ("stl", "blk", "tov") for side in ("home", "away"))
)

KNN_WIN_PROBABILITY_SQL = "WITH matchups AS (" + _ALL_PRIORS + f"""),
m AS (SELECT game_id, season, home_win, {", ".join(KNN_FEATURES)} FROM matchups),
tr AS (SELECT * FROM m WHERE season < {KNN_CUTOFF}),
st AS (SELECT {", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in KNN_FEATURES)} FROM tr),
z AS (SELECT game_id, season, home_win, {", ".join(f"CASE WHEN s_{f} > 0 THEN ({f} - m_{f}) / s_{f} ELSE 0 END AS {f}" for f in KNN_FEATURES)}
      FROM m, st),
d AS (
  SELECT q.game_id AS qid, t.game_id AS tid, t.home_win,
    sqrt({" + ".join(f"(q.{f} - t.{f}) * (q.{f} - t.{f})" for f in KNN_FEATURES)}) AS dist
  FROM z q JOIN z t ON q.season >= {KNN_CUTOFF} AND t.season < {KNN_CUTOFF}
),
r AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY dist, tid) AS rn FROM d)
SELECT qid AS game_id, avg(CAST(home_win AS DOUBLE)) AS proba, CAST(avg(CAST(home_win AS DOUBLE)) > 0.5 AS INTEGER) AS pred
FROM r WHERE rn <= 5 GROUP BY qid
"""

SELECT_K_BEST_SQL = "WITH " + PP.P.CLEAN_GAMES_CTE.strip() + """,
means AS (
  SELECT player_id, """ + ", ".join(
    f"avg({ {'efg_pct': 'CASE WHEN fga <> 0 THEN (fgm + 0.5 * fg3m) / fga END', 'usg': 'CASE WHEN minutes / 5.0 <> 0 THEN (fga + 0.44 * fta + tov) / (minutes / 5.0) END', 'bpm_contrib': '(pts - fga + 0.7 * reb + 1.3 * ast + 1.7 * stl + blk - 1.2 * tov - 0.5 * pf)'}.get(f, f) }) AS {f}"
    for f in SCREEN_FEATURES
) + """, avg(plus_minus) AS plus_minus
  FROM clean GROUP BY player_id
),
complete AS (SELECT * FROM means WHERE """ + " AND ".join(f"{f} IS NOT NULL" for f in SCREEN_FEATURES + ["plus_minus"]) + """),
r AS (
""" + "\n  UNION ALL ".join(
    f"SELECT '{f}' AS feature, CASE WHEN regr_sxx(plus_minus, {f}) > 0 AND regr_syy(plus_minus, {f}) > 0 THEN regr_sxy(plus_minus, {f}) / sqrt(regr_sxx(plus_minus, {f}) * regr_syy(plus_minus, {f})) END AS r, count(*) AS n FROM complete"
    for f in SCREEN_FEATURES
) + """
),
f AS (SELECT feature, r, CASE WHEN r IS NOT NULL AND abs(r) < 1 THEN (n - 2) * r * r / (1 - r * r) END AS f_score FROM r)
SELECT feature, r, f_score, CAST(row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature) AS INTEGER) AS rank,
  row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature) <= 15 AS selected
FROM f
"""
