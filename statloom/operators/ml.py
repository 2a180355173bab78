"""Machine-learning baselines on encoded features.

Linear, ridge and lasso regressions are solved from one centred Gram
aggregate (two passes: means, then centred cross-products), so they are
exact and cost the same whatever the row count. Trees, forests and
gradient boosting use Spark MLlib on an assembled feature vector. A forest
remembers the node of each row in each tree, so that a level costs the same
however deep it lies. Large tables are first summed up in cells, one for each
combination of bins, so that trees grow on these and not on the rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.design import linear_predictor
from statloom.session import in_threads

TREE_DEPTH = 10
FOREST_DEPTH = 10
MAX_BINS = 64
#: Stages of gradient boosting.
STAGES = 100


@dataclass
class LinearModel:
    intercept: float
    coef: np.ndarray

    def predict(self, fcols: list[Column]) -> Column:
        return F.lit(self.intercept) + linear_predictor(fcols, self.coef)


def centred_gram(df: DataFrame, fcols: list[Column], y: Column, weight: Column | None = None):
    """n, feature means, target mean, centred X'X and X'y (two aggregates)."""
    w = weight if weight is not None else F.lit(1.0)
    r = df.agg(F.sum(w).alias("n"), *[F.sum(w * x).alias(f"m{i}") for i, x in enumerate(fcols)],
               F.sum(w * y).alias("my")).collect()[0]
    n = float(r["n"] or 0.0)
    mx = np.array([float(r[f"m{i}"] or 0.0) / n for i in range(len(fcols))])
    my = float(r["my"] or 0.0) / n
    xc = [x - F.lit(float(m)) for x, m in zip(fcols, mx)]
    yc = y - F.lit(my)
    p = len(fcols)
    aggs = []
    for i in range(p):
        aggs.append(F.sum(w * xc[i] * yc).alias(f"b{i}"))
        for j in range(i, p):
            aggs.append(F.sum(w * xc[i] * xc[j]).alias(f"g{i}_{j}"))
    r = df.agg(*aggs).collect()[0]
    C = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            C[i, j] = C[j, i] = float(r[f"g{i}_{j}"] or 0.0)
    cy = np.array([float(r[f"b{i}"] or 0.0) for i in range(p)])
    return n, mx, my, C, cy


def solve_linear(n, mx, my, C, cy, kind: str = "linear", alpha: float = 1.0, max_iter: int = 10000,
                 start: np.ndarray | None = None) -> LinearModel:
    """linear: minimum-norm least squares; ridge: summed squared error +
    alpha |w|^2; lasso: squared error / 2n + alpha |w|_1 (coordinate descent, from the coefficients ``start``)."""
    p = len(cy)
    if kind == "linear":
        w = np.linalg.pinv(C, rcond=1e-12, hermitian=True) @ cy if p else np.zeros(0)
    elif kind == "ridge":
        w = np.linalg.solve(C + alpha * np.eye(p), cy)
    elif kind == "lasso":
        A, b = C / n, cy / n
        w = np.zeros(p) if start is None else start.copy()
        for _ in range(max_iter):
            biggest = 0.0
            for j in range(p):
                if A[j, j] <= 0:
                    continue
                rho = b[j] - A[j] @ w + A[j, j] * w[j]
                new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / A[j, j]
                biggest = max(biggest, abs(new - w[j]))
                w[j] = new
            if biggest < 1e-12:
                break
    else:
        raise ValueError(kind)
    return LinearModel(float(my - mx @ w), w)


def fit_linear(train: DataFrame, fcols: list[Column], y: Column, kind: str = "linear", alpha: float = 1.0,
               weight: Column | None = None) -> LinearModel:
    return solve_linear(*centred_gram(train, fcols, y, weight), kind=kind, alpha=alpha)


def assemble(df: DataFrame, names: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=names, outputCol=out, handleInvalid="keep").transform(df)


def feature_bins(rows: DataFrame, names: list[str]) -> Bucketizer:
    """Cuts each feature into ``MAX_BINS`` bins of about equally many rows, or between all of its values if they are no more."""
    def cuts(name: str) -> list[float]:
        values = sorted(r[0] for r in rows.select(name).where(F.col(name).isNotNull()).distinct().limit(MAX_BINS + 1).collect())
        if len(values) <= MAX_BINS:
            inner = [(a + b) / 2 for a, b in zip(values, values[1:])] or [0.0]
        else:
            inner = sorted(set(rows.approxQuantile(name, [i / MAX_BINS for i in range(1, MAX_BINS)], 0.001)))
        return [-math.inf, *inner, math.inf]

    return Bucketizer(splitsArray=in_threads(rows.sparkSession, cuts, names), inputCols=names, outputCols=[f"{n}_bin" for n in names], handleInvalid="keep")


def _numbered(rows: DataFrame, bins: Bucketizer) -> DataFrame:
    """``rows`` with the bins of their features as plain numbers: marked as categories, as they come, they would lose their order in a tree."""
    return bins.transform(rows).withColumns({n: F.col(n) + 0.0 for n in bins.getOutputCols()})


def in_bins(rows: DataFrame, bins: Bucketizer) -> DataFrame:
    """``rows`` with the bins of their features as the vector ``features``."""
    names = bins.getOutputCols()
    return assemble(_numbered(rows.drop("features"), bins), names).drop(*names)


def binned_cells(rows: DataFrame, bins: Bucketizer, classes: bool) -> DataFrame:
    """All ``rows`` summed up by their bins: ``features``, ``y`` and ``weight``.

    Trees see features by their bins only, so their splits are those of the
    rows: ``y`` is the mean of a cell, or each class in it has a cell of its own.
    """
    names = bins.getOutputCols()
    cells = _numbered(rows, bins).groupBy(*names, *(["y"] if classes else [])) \
        .agg(F.count("*").cast("double").alias("weight"), *([] if classes else [F.avg("y").alias("y")]))
    return assemble(cells, names).select("features", "y", "weight")


def in_portions(cells: DataFrame, most: float) -> DataFrame:
    """``cells`` with each cut into equal portions of ``most`` rows or fewer, which a forest draws one by one."""
    n = F.ceil(F.col("weight") / most).cast("int")
    return cells.select("features", "y", (F.col("weight") / n).alias("weight"), F.explode(F.sequence(F.lit(1), n)).alias("portion")).drop("portion")


def regressor(kind: str, seed: int = 42):
    if kind == "decision_tree":
        return DecisionTreeRegressor(maxDepth=TREE_DEPTH, maxBins=MAX_BINS, seed=seed)
    if kind == "random_forest":
        return RandomForestRegressor(numTrees=100, featureSubsetStrategy="all", maxDepth=FOREST_DEPTH,
                                     maxBins=MAX_BINS, cacheNodeIds=True, seed=seed)
    if kind == "gradient_boosting":
        return GBTRegressor(maxIter=STAGES, stepSize=0.1, maxDepth=3, maxBins=MAX_BINS, seed=seed, subsamplingRate=1.0)
    raise ValueError(kind)


def classifier(kind: str, n_train: int, seed: int = 42, multiclass: bool = False):
    if kind in ("logistic", "softmax"):
        return LogisticRegression(regParam=1.0 / n_train, elasticNetParam=0.0, standardization=False,
                                  maxIter=1000, tol=1e-10,
                                  family="multinomial" if multiclass else "binomial")
    if kind == "decision_tree":
        return DecisionTreeClassifier(maxDepth=TREE_DEPTH, maxBins=MAX_BINS, seed=seed, impurity="gini")
    if kind == "random_forest":
        return RandomForestClassifier(numTrees=100, featureSubsetStrategy="sqrt", maxDepth=FOREST_DEPTH,
                                      maxBins=MAX_BINS, cacheNodeIds=True, seed=seed)
    if kind == "gradient_boosting":
        return GBTClassifier(maxIter=STAGES, stepSize=0.1, maxDepth=3, maxBins=MAX_BINS, seed=seed)
    raise ValueError(kind)


def positive_probability(pred: DataFrame, col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def one_vs_rest_gbt(train: DataFrame, label: str, n_classes: int, seed: int = 42):
    """Gradient boosting for several classes: one binary booster per class;
    scoring normalises the per-class probabilities to sum to 1."""
    def fit(k: int):
        d = train.withColumn("__bin", (F.col(label) == k).cast("double"))
        booster = GBTClassifier(maxIter=STAGES, stepSize=0.1, maxDepth=3, maxBins=MAX_BINS, seed=seed, labelCol="__bin")
        return (booster.setWeightCol("weight") if "weight" in d.columns else booster).fit(d)

    return in_threads(train.sparkSession, fit, range(n_classes))


def score_one_vs_rest(models, df: DataFrame) -> DataFrame:
    out = df
    for k, m in enumerate(models):
        out = m.setProbabilityCol(f"__p{k}").setPredictionCol(f"__yhat{k}").setRawPredictionCol(f"__raw{k}") \
            .transform(out)
        out = out.withColumn(f"__q{k}", vector_to_array(F.col(f"__p{k}"))[1]) \
            .drop(f"__p{k}", f"__yhat{k}", f"__raw{k}")
    total = sum((F.col(f"__q{k}") for k in range(1, len(models))), F.col("__q0"))
    return out.withColumn("probs", F.array(*[F.col(f"__q{k}") / total for k in range(len(models))])) \
        .drop(*[f"__q{k}" for k in range(len(models))])
