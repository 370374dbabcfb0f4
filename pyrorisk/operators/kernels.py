"""Gaussian-kernel support vector classifier by random Fourier features, with Platt scaling.

The kernel exp(-gamma * ||x - y||^2) is approximated by the explicit map
z(x) = sqrt(2 / D) * cos(x W + b), W ~ N(0, 2 gamma), b ~ U(0, 2 pi) (Rahimi and Recht,
2007), so a linear soft-margin machine on z is a kernel machine on x. The map is an
Arrow-batched matrix product in a pandas UDF; the linear machine is MLlib's
``LinearSVC`` with class weights, fitted distributed. gamma is 1 / (slots * variance of
all training feature values). Margins become probabilities with a sigmoid fitted on
5-fold out-of-fold training margins (Platt, 1999); the class always comes from the margin.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LinearSVCModel, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANDOM_FEATURES = 512
FOLDS = 5
PROBABILITY_FLOOR = 1e-12


def kernel_gamma(train: DataFrame) -> tuple[float, int]:
    """gamma = 1 / (d * Var(all training feature values)); 1 / d when that variance is 0."""
    f = vector_to_array("features")
    row = train.agg(F.sum(F.aggregate(f, F.lit(0.0), lambda a, x: a + x)).alias("s"),
                    F.sum(F.aggregate(f, F.lit(0.0), lambda a, x: a + x * x)).alias("ss"),
                    F.sum(F.size(f)).alias("m"), F.max(F.size(f)).alias("d")).first()
    m, d = float(row["m"]), int(row["d"])
    var = row["ss"] / m - (row["s"] / m) ** 2
    return (1.0 / (d * var) if var > 0 else 1.0 / d), d


@dataclass
class RandomFourierMap:
    w: np.ndarray
    b: np.ndarray

    @classmethod
    def draw(cls, d: int, gamma: float, dims: int = RANDOM_FEATURES, seed: int = 42) -> "RandomFourierMap":
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0.0, math.sqrt(2.0 * gamma), size=(d, dims)), rng.uniform(0.0, 2 * math.pi, size=dims))

    def apply(self, df: DataFrame, out: str = "rff") -> DataFrame:
        w, b = self.w, self.b
        scale = math.sqrt(2.0 / w.shape[1])

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def project(f: pd.Series) -> pd.Series:
            x = np.vstack(f.to_numpy()).astype(np.float64)
            z = scale * np.cos(x @ w + b)
            return pd.Series(list(z))

        return df.withColumn(out, array_to_vector(project(vector_to_array("features"))))


def _fit_linear(train: DataFrame, c: float) -> LinearSVCModel:
    total = float(train.agg(F.sum("weight")).first()[0])
    svc = LinearSVC(featuresCol="rff", labelCol="label", weightCol="weight", regParam=1.0 / (c * total),
                    standardization=False, fitIntercept=True, maxIter=100, tol=1e-6)
    return svc.fit(train)


def _margin(model: LinearSVCModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("margin", vector_to_array("rawPrediction")[1]).drop(
        "rawPrediction", "prediction")


def fit_sigmoid(margins: DataFrame) -> tuple[float, float]:
    """(a, b) of P(y=1 | m) = 1 / (1 + exp(a*m + b)) by maximum likelihood (unregularised logistic fit)."""
    data = margins.select(array_to_vector(F.array("margin")).alias("m"), "label")
    lr = LogisticRegression(featuresCol="m", labelCol="label", regParam=0.0, standardization=False,
                            maxIter=200, tol=1e-10).fit(data)
    return -float(lr.coefficients[0]), -float(lr.intercept)


@dataclass
class RbfSvmModel:
    features_map: RandomFourierMap
    svc: LinearSVCModel
    a: float
    b: float

    def margins(self, df: DataFrame) -> DataFrame:
        return _margin(self.svc, self.features_map.apply(df)).drop("rff")

    def score(self, df: DataFrame) -> DataFrame:
        m = self.margins(df)
        prob = 1.0 / (1.0 + F.exp(F.lit(self.a) * F.col("margin") + F.lit(self.b)))
        # Keep the probability inside (0, 1): for far-out margins it rounds to exactly 0 or 1 in double.
        bounded = F.least(F.greatest(prob, F.lit(PROBABILITY_FLOOR)), F.lit(1.0 - PROBABILITY_FLOOR))
        return m.withColumn("prediction", (F.col("margin") > 0).cast("int")).withColumn("score", bounded)


def fold_of(seed: int, folds: int = FOLDS) -> F.Column:
    """A seeded fold number from the row's key and feature values, independent of partitioning."""
    return F.pmod(F.xxhash64(F.lit(seed), "region", "biome", "obs_date", vector_to_array("features")), F.lit(folds))


def fit_rbf_svm(train: DataFrame, c: float = 1.0, seed: int = 42, dims: int = RANDOM_FEATURES,
                folds: int = FOLDS) -> RbfSvmModel:
    gamma, d = kernel_gamma(train)
    fmap = RandomFourierMap.draw(d, gamma, dims, seed)
    mapped = fmap.apply(train).withColumn("_fold", fold_of(seed, folds))
    mapped = mapped.checkpoint(eager=True)
    out_of_fold = []
    for k in range(folds):
        model = _fit_linear(mapped.where(F.col("_fold") != k), c)
        out_of_fold.append(_margin(model, mapped.where(F.col("_fold") == k)).select("margin", "label"))
    oof = out_of_fold[0]
    for part in out_of_fold[1:]:
        oof = oof.unionByName(part)
    a, b = fit_sigmoid(oof)
    final = _fit_linear(mapped, c)
    return RbfSvmModel(fmap, final, a, b)

