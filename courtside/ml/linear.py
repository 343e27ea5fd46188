"""Linear models and principal components from distributed sufficient statistics.

Spark computes the cross-product sums of the feature matrix in one pass:
each Arrow batch forms ``[1, X, y]'[1, X, y]`` with numpy and a grouped sum
adds the batches, optionally per group (fold, season). Every fit below is then an exact solve on that p x p matrix:
least squares, ridge, and lasso / elastic net by coordinate descent on the
Gram matrix, and eigenvalues for principal components. The data pass is
distributed and combines map-side; only the p x p statistics reach the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Gram:
    """Sufficient statistics of (X, y): n, column sums, X'X, X'y, y sum and y'y."""

    features: list[str]
    n: float
    sx: np.ndarray
    xx: np.ndarray
    sy: float
    xy: np.ndarray
    yy: float

    def __add__(self, other: "Gram") -> "Gram":
        return Gram(self.features, self.n + other.n, self.sx + other.sx, self.xx + other.xx,
                    self.sy + other.sy, self.xy + other.xy, self.yy + other.yy)

    def __sub__(self, other: "Gram") -> "Gram":
        return Gram(self.features, self.n - other.n, self.sx - other.sx, self.xx - other.xx,
                    self.sy - other.sy, self.xy - other.xy, self.yy - other.yy)

    def centred(self):
        mx = self.sx / self.n
        my = self.sy / self.n
        cxx = self.xx - self.n * np.outer(mx, mx)
        cxy = self.xy - self.n * mx * my
        return mx, my, cxx, cxy


def _augmented_products(df: DataFrame, features: list[str], label: str | None, by: str | None) -> list:
    """Rows of ``[1, X, y]' [1, X, y]`` per group, summed over Arrow batches.

    Each batch forms its product with numpy (``mapInPandas``); a grouped sum
    over (group, i, j) adds the batches. The plan is the same size for any
    number of features, and only (p+2)^2 rows per batch cross the shuffle.
    """
    import pandas as pd
    from pyspark.sql import types as T

    cols = features + ([label] if label else [])
    data = df.dropna(subset=cols).select(*([by] if by else []), *[F.col(c).cast("double").alias(f"_x{k}") for k, c in enumerate(cols)])
    m = len(cols) + 1
    iu, ju = np.triu_indices(m)
    key = [f for f in data.schema.fields if by and f.name == by]
    schema = T.StructType(key + [T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()), T.StructField("v", T.DoubleType())])

    def partials(batches):
        for frame in batches:
            if frame.empty:
                continue
            groups = frame.groupby(by, sort=False) if by else [(None, frame)]
            for g, part in groups:
                z = np.column_stack([np.ones(len(part)), part[[f"_x{k}" for k in range(m - 1)]].to_numpy(dtype="float64")])
                prod = z.T @ z
                out = {"i": iu, "j": ju, "v": prod[iu, ju]}
                if by:
                    out[by] = [g] * len(iu)
                yield pd.DataFrame(out)[[f.name for f in schema.fields]]

    summed = data.mapInPandas(partials, schema).groupBy(*([by] if by else []), "i", "j").agg(F.sum("v").alias("v"))
    return summed.collect()


def _gram_from_matrix(a: np.ndarray, features: list[str], label: str | None) -> Gram:
    p = len(features)
    n = a[0, 0]
    sx = a[0, 1:p + 1]
    xx = a[1:p + 1, 1:p + 1]
    if label:
        return Gram(features, n, sx.copy(), xx.copy(), a[0, p + 1], a[1:p + 1, p + 1].copy(), a[p + 1, p + 1])
    return Gram(features, n, sx.copy(), xx.copy(), 0.0, np.zeros(p), 0.0)


def _matrices(rows, m: int, by: str | None) -> dict:
    mats: dict = {}
    for r in rows:
        g = r[by] if by else None
        a = mats.setdefault(g, np.zeros((m, m)))
        a[r["i"], r["j"]] = a[r["j"], r["i"]] = r["v"]
    return mats


def gram(df: DataFrame, features: list[str], label: str | None = None) -> Gram:
    """Sufficient statistics over complete rows of ``df``."""
    m = len(features) + (1 if label else 0) + 1
    mats = _matrices(_augmented_products(df, features, label, None), m, None)
    return _gram_from_matrix(mats.get(None, np.zeros((m, m))), features, label)


def grams_by(df: DataFrame, by: str, features: list[str], label: str | None = None) -> dict:
    """Sufficient statistics per group value (one pass for all groups)."""
    m = len(features) + (1 if label else 0) + 1
    mats = _matrices(_augmented_products(df, features, label, by), m, by)
    return {g: _gram_from_matrix(a, features, label) for g, a in mats.items()}


def solve_ols(g: Gram) -> tuple[float, np.ndarray]:
    mx, my, cxx, cxy = g.centred()
    w = np.linalg.lstsq(cxx, cxy, rcond=None)[0]
    return float(my - mx @ w), w


def solve_ridge(g: Gram, alpha: float) -> tuple[float, np.ndarray]:
    """Minimise ||y - b - Xw||^2 + alpha ||w||^2 (intercept unpenalised)."""
    mx, my, cxx, cxy = g.centred()
    w = np.linalg.solve(cxx + alpha * np.eye(len(mx)), cxy)
    return float(my - mx @ w), w


def solve_elastic_net(g: Gram, l1: float, l2: float, iters: int = 10000, tol: float = 1e-12) -> tuple[float, np.ndarray]:
    """Minimise (1/2n)||y - b - Xw||^2 + l1 ||w||_1 + l2 ||w||^2.

    Cyclic coordinate descent on the centred Gram matrix.
    """
    mx, my, cxx, cxy = g.centred()
    n, p = g.n, len(mx)
    a = cxx / n
    c = cxy / n
    w = np.zeros(p)
    for _ in range(iters):
        biggest = 0.0
        for j in range(p):
            if a[j, j] <= 0:
                continue
            rho = c[j] - a[j] @ w + a[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (a[j, j] + 2 * l2)
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest < tol:
            break
    else:
        raise ArithmeticError(f"coordinate descent still moves by {biggest:g} after {iters} passes")
    return float(my - mx @ w), w


def sse(g: Gram, b: float, w: np.ndarray) -> float:
    """Sum of squared errors of b + Xw on the rows summarised by ``g``."""
    return float(g.yy - 2 * (b * g.sy + w @ g.xy) + g.n * b * b + 2 * b * (w @ g.sx) + w @ g.xx @ w)


def sst(g: Gram) -> float:
    return float(g.yy - g.sy * g.sy / g.n) if g.n else 0.0


LINEAR_MODELS = {
    "ols": lambda g: solve_ols(g),
    "ridge": lambda g: solve_ridge(g, 1.0),
    "lasso": lambda g: solve_elastic_net(g, 1.0, 0.0),
    "elastic_net": lambda g: solve_elastic_net(g, 0.5, 0.25),
}


def coefficient_table(spark, fits: dict[str, tuple[float, np.ndarray]], features: list[str]) -> DataFrame:
    rows = []
    for name, (b, w) in fits.items():
        rows.append((name, "intercept", float(b)))
        rows += [(name, f, float(v)) for f, v in zip(features, w)]
    return spark.createDataFrame(rows, "model string, term string, coefficient double")


def linear_prediction(b: float, w: dict[str, float], prefix: str = "", null_as_zero: bool = False) -> F.Column:
    """``b + sum w_f x_f`` as a column expression."""
    out = F.lit(float(b))
    for f, v in w.items():
        x = F.col(prefix + f).cast("double")
        out = out + F.lit(float(v)) * (F.coalesce(x, F.lit(0.0)) if null_as_zero else x)
    return out


def pca_eigen(df: DataFrame, features: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Eigen-decomposition of the correlation matrix of complete rows.

    Features are centred and divided by their population sd; constant
    features are dropped. Returns the kept features, eigenvalues (descending)
    and eigenvectors (columns).
    """
    g = gram(df, features)
    mx = g.sx / g.n
    cov = (g.xx - g.n * np.outer(mx, mx)) / g.n
    sd = np.sqrt(np.clip(np.diag(cov), 0, None))
    keep = [i for i in range(len(features)) if sd[i] > 1e-12]
    sub = cov[np.ix_(keep, keep)] / np.outer(sd[keep], sd[keep])
    vals, vecs = np.linalg.eigh(sub)
    order = np.argsort(vals)[::-1]
    return [features[i] for i in keep], np.clip(vals[order], 0, None), vecs[:, order]


def principal_components(spark, df: DataFrame, features: list[str], variance: float = 0.95) -> DataFrame:
    """Explained and cumulative variance ratio per component, and which to keep."""
    _, vals, _ = pca_eigen(df, features)
    ratio = vals / vals.sum() if vals.sum() > 0 else vals
    cum = np.cumsum(ratio)
    reach = int(np.argmax(cum >= variance - 1e-12)) + 1 if len(cum) else 0
    rows = [(k + 1, float(ratio[k]), float(cum[k]), k + 1 <= reach) for k in range(len(ratio))]
    return spark.createDataFrame(rows, "component int, explained_ratio double, cumulative double, keep boolean")


def profile_map(df: DataFrame, key: str, features: list[str]) -> DataFrame:
    """Two map coordinates per row: projections on the first two principal axes.

    Each axis's sign makes its largest-magnitude loading positive; the
    projection is a column expression over the standardised features.
    """
    kept, _, vecs = pca_eigen(df, features)
    g = gram(df, kept)
    mx = g.sx / g.n
    sd = np.sqrt(np.clip(np.diag(g.xx / g.n - np.outer(mx, mx)), 0, None))
    coords = []
    for a in range(min(2, vecs.shape[1])):
        v = vecs[:, a]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        expr = F.lit(0.0)
        for f, m, s, l in zip(kept, mx, sd, v):
            expr = expr + F.lit(float(l)) * (F.col(f).cast("double") - F.lit(float(m))) / F.lit(float(s))
        coords.append(expr)
    while len(coords) < 2:
        coords.append(F.lit(None).cast("double"))
    return df.select(key, coords[0].alias("x"), coords[1].alias("y"))
