"""The nine classifier families compared on the panel, behind one fit / score interface.

Each ``fit_*`` takes the prepared training rows (``features`` vector, ``label`` int,
``weight`` double) and returns a :class:`Fitted` whose ``score`` adds ``prediction``
(int) and ``score`` (probability-like, double) to any prepared rows. Training stays
distributed: MLlib's logistic regression, the tree learners of
:mod:`pyrorisk.operators.trees`, :mod:`pyrorisk.operators.forests` and
:mod:`pyrorisk.operators.boosting`, the blocked distance join of
:mod:`pyrorisk.operators.neighbors` and the random-feature kernel machine of
:mod:`pyrorisk.operators.kernels`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrorisk.operators import boosting, forests, kernels, neighbors, trees

SEED = 42
# Candidate thresholds per feature for the binned tree learners.
TREE_BINS = 256
MODEL_NAMES = ["logistic_regression", "decision_tree", "random_forest", "extra_trees", "gradient_boosting",
               "adaboost", "hist_gradient_boosting", "knn", "svm_rbf"]


@dataclass
class Fitted:
    """A fitted classifier: ``score(df)`` adds prediction and score (and margin for the SVM)."""

    name: str
    model: Any
    score: Callable[[DataFrame], DataFrame]


#: How each MLlib family turns its class-1 share into a class: from a half on, or above it.
CLASS_RULES = {"logistic_regression": ">="}


def scorer(name: str, model: Any) -> Fitted:
    """The fit / score interface for a fitted model of family ``name``."""
    rule = CLASS_RULES.get(name)
    return Fitted(name, model, (lambda df: _positive_share(df, model, rule)) if rule else model.score)


def _positive_share(df: DataFrame, model, rule: str) -> DataFrame:
    """MLlib output → score = P(class 1); prediction by the model's own rule ('>=' or '>')."""
    out = model.transform(df).withColumn("score", vector_to_array("probability")[1])
    cut = F.col("score") >= 0.5 if rule == ">=" else F.col("score") > 0.5
    return out.withColumn("prediction", cut.cast("int")).drop("rawPrediction", "probability")


def total_weight(train: DataFrame) -> float:
    return float(train.agg(F.sum("weight")).first()[0])


def fit_logistic_regression(train: DataFrame, c: float = 1.0, max_iter: int = 2000) -> Fitted:
    """Balanced L2 logistic regression minimising 0.5*||beta||^2 + C * sum(w * log loss).

    MLlib minimises (1/sum w) * sum(w * loss) + regParam/2 * ||beta||^2 with the intercept
    unpenalised, so regParam = 1 / (C * sum w) gives the same optimum.
    """
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=1.0 / (c * total_weight(train)), elasticNetParam=0.0,
                            standardization=False, maxIter=max_iter, tol=1e-10, family="binomial")
    model = lr.fit(train)
    return scorer("logistic_regression", model)


def fit_decision_tree(train: DataFrame, max_depth: int = 30, seed: int = SEED) -> Fitted:
    """Balanced Gini tree grown to pure leaves or the depth of 30."""
    return scorer("decision_tree", forests.fit_forest(train, 1, max_depth, 1, TREE_BINS, seed))


def fit_random_forest(train: DataFrame, trees_count: int = 100, max_depth: int = 30, min_leaf: int = 1,
                      seed: int = SEED, name: str = "random_forest") -> Fitted:
    """Balanced forest of bootstrapped Gini trees with sqrt(slots) candidate features per split."""
    return scorer(name, forests.fit_forest(train, trees_count, max_depth, min_leaf, TREE_BINS, seed))


def fit_gradient_boosting(train: DataFrame, rounds: int = 100, depth: int = 3, rate: float = 0.1) -> Fitted:
    """Unweighted log-loss boosting of depth-3 trees."""
    return scorer("gradient_boosting", boosting.fit_boosted_trees(train, rounds, depth, rate, TREE_BINS))


def fit_hist_gradient_boosting(train: DataFrame, rounds: int = 100, bins: int = 255, min_leaf: int = 20,
                               depth: int = 5, rate: float = 0.1) -> Fitted:
    """Histogram boosting: 255 bins, at least 20 rows per leaf; level-wise depth 5 bounds the leaves at 32."""
    return scorer("hist_gradient_boosting", boosting.fit_boosted_trees(train, rounds, depth, rate, bins, min_leaf))


def fit_extra_trees(train: DataFrame, trees_count: int = 100, seed: int = SEED) -> Fitted:
    model = trees.fit_extra_trees(train, trees_count=trees_count, seed=seed)
    return scorer("extra_trees", model)


def fit_adaboost(train: DataFrame, rounds: int = 50, seed: int = SEED) -> Fitted:
    model = trees.fit_adaboost(train, rounds=rounds)
    return scorer("adaboost", model)


def fit_knn(train: DataFrame, k: int = 7) -> Fitted:
    model = neighbors.ExactKnn(train, k=k)
    return scorer("knn", model)


def fit_svm_rbf(train: DataFrame, c: float = 1.0, seed: int = SEED) -> Fitted:
    model = kernels.fit_rbf_svm(train, c=c, seed=seed)
    return scorer("svm_rbf", model)


FITTERS: dict[str, Callable[[DataFrame], Fitted]] = {
    "logistic_regression": fit_logistic_regression,
    "decision_tree": fit_decision_tree,
    "random_forest": fit_random_forest,
    "extra_trees": fit_extra_trees,
    "gradient_boosting": fit_gradient_boosting,
    "adaboost": fit_adaboost,
    "hist_gradient_boosting": fit_hist_gradient_boosting,
    "knn": fit_knn,
    "svm_rbf": fit_svm_rbf,
}
