"""Model jobs over the labelled panel: split, encode, fit, score, compare, report, publish.

Each public function takes ``(spark, base)`` like :mod:`pyrorisk.plans.tables`.
The panel is built once per call, split once, and the encoded rows are
checkpointed, so every fit of a job reads the same persisted training rows.
Fitting is eager (it runs Spark jobs); the returned scores are DataFrames.

The protocol follows the original study and is optimistic by design: thresholds
and imputation means use all panel rows, the split is random over a time series,
and the winner is chosen and reported on the same test rows. Encoders, scaler and
class weights see training rows only.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyrorisk.operators import classifiers as clf
from pyrorisk.operators import evaluation as ev
from pyrorisk.operators import features as fx
from pyrorisk.operators import neighbors
from pyrorisk.operators import panel as pn
from pyrorisk.operators.components import staged
from pyrorisk.operators.input_effects import with_shuffled_inputs
from pyrorisk.operators.saved_models import load_classifier, save_classifier
from pyrorisk.plans import tables
from pyrorisk.session import checkpoint_dir
from pyrorisk.sources import TableStore

SCORE_COLUMNS = ["region", "biome", "obs_date", "label", "prediction", "score"]
CRITERION = "highest recall of the high-risk class, ties by F1 then ROC AUC"
IMPORTANCE_TEST_SIZE = 0.25
TOP_FEATURES = 12
BACKTEST = ("month date, model string, train_rows bigint, test_rows bigint, positives bigint, accuracy double, precision double, "
            "recall double, f1 double, roc_auc double")


@dataclass
class Prepared:
    """Encoded panel rows (checkpointed) with the fitted preprocessing and class weights."""

    rows: DataFrame
    prep: fx.Preprocessing
    weights: dict[int, tuple[int, float]]

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def split_panel(panel: DataFrame, test_size: float = fx.TEST_SIZE, seed: int = fx.SEED) -> DataFrame:
    """The panel with its ``split`` column, checkpointed so every later step reads one copy."""
    checkpoint_dir(panel.sparkSession)
    return fx.stratified_split(panel.checkpoint(eager=True), test_size=test_size, seed=seed).checkpoint(eager=True)


def prepare(panel: DataFrame, test_size: float = fx.TEST_SIZE, seed: int = fx.SEED, scale: bool = True) -> Prepared:
    return encode_split(split_panel(panel, test_size, seed), scale)


def encode_split(split: DataFrame, scale: bool = True) -> Prepared:
    """Encode labelled rows that have a ``split`` column, with everything fitted on their training rows."""
    train = split.where(F.col("split") == "train")
    prep = fx.fit_preprocessing(train, scale=scale)
    weights = fx.class_weights(train)
    encoded = prep.transform(split).select(
        "region", "biome", "obs_date", "split", F.col(fx.LABEL).cast("int").alias("label"), "features")
    encoded = fx.with_weights(encoded, weights).withColumn("row_id", F.monotonically_increasing_id())
    return Prepared(encoded.checkpoint(eager=True), prep, weights)


def prepared(spark: SparkSession, base: str, test_size: float = fx.TEST_SIZE, scale: bool = True) -> Prepared:
    return prepare(tables.build_risk_panel(spark, base), test_size=test_size, scale=scale)


# --- training-set preparation -----------------------------------------------------

def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    split = split_panel(tables.build_risk_panel(spark, base))
    return split.select("region", "biome", "obs_date", F.col(fx.LABEL).cast("int").alias("high_risk"), "split")


def feature_slots(spark: SparkSession, base: str) -> DataFrame:
    split = split_panel(tables.build_risk_panel(spark, base))
    prep = fx.fit_preprocessing(split.where(F.col("split") == "train"))
    schema = T.StructType([T.StructField("slot", T.IntegerType()), T.StructField("feature", T.StringType()),
                           T.StructField("kind", T.StringType())])
    return spark.createDataFrame(fx.feature_slots(prep), schema)


def standardized_features(spark: SparkSession, base: str) -> DataFrame:
    split = split_panel(tables.build_risk_panel(spark, base))
    prep = fx.fit_preprocessing(split.where(F.col("split") == "train"))
    scaled = fx.standardized_columns(prep, split)
    return scaled.select("region", "biome", "obs_date", "split", *[F.col(c).cast("double") for c in fx.NUMERIC])


def feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    p = prepared(spark, base)
    return fx.feature_array(p.rows).select("region", "biome", "obs_date", "split", "features", "label")


def balanced_class_weights(spark: SparkSession, base: str) -> DataFrame:
    split = split_panel(tables.build_risk_panel(spark, base))
    weights = fx.class_weights(split.where(F.col("split") == "train"))
    schema = T.StructType([T.StructField("high_risk", T.IntegerType()), T.StructField("training_rows", T.LongType()),
                           T.StructField("weight", T.DoubleType())])
    return spark.createDataFrame([(int(c), int(n), float(w)) for c, (n, w) in sorted(weights.items())], schema)


# --- single models ----------------------------------------------------------------

def fit_and_score(p: Prepared, name: str) -> tuple[clf.Fitted, DataFrame]:
    fitted = clf.FITTERS[name](p.train)
    return fitted, fitted.score(p.test)


def _model_query(name: str, spark: SparkSession, base: str) -> DataFrame:
    _, scored = fit_and_score(prepared(spark, base), name)
    return scored.select(*SCORE_COLUMNS)


def logistic_regression(spark: SparkSession, base: str) -> DataFrame:
    return _model_query("logistic_regression", spark, base)


def decision_tree(spark: SparkSession, base: str) -> DataFrame:
    return _model_query("decision_tree", spark, base)


def random_forest(spark: SparkSession, base: str) -> DataFrame:
    return _model_query("random_forest", spark, base)


def extra_trees(spark: SparkSession, base: str) -> DataFrame:
    return _model_query("extra_trees", spark, base)


def gradient_boosting(spark: SparkSession, base: str) -> DataFrame:
    return _model_query("gradient_boosting", spark, base)


def adaboost(spark: SparkSession, base: str) -> DataFrame:
    return _model_query("adaboost", spark, base)


def hist_gradient_boosting(spark: SparkSession, base: str) -> DataFrame:
    return _model_query("hist_gradient_boosting", spark, base)


def knn(spark: SparkSession, base: str) -> DataFrame:
    return _model_query("knn", spark, base)


def svm_rbf(spark: SparkSession, base: str) -> DataFrame:
    _, scored = fit_and_score(prepared(spark, base), "svm_rbf")
    return scored.select("region", "biome", "obs_date", "label", "prediction", "margin", "score")


def calibrated_svm_scores(spark: SparkSession, base: str) -> DataFrame:
    _, scored = fit_and_score(prepared(spark, base), "svm_rbf")
    return scored.select("region", "biome", "obs_date", "label", "margin", "score")


def approx_knn(spark: SparkSession, base: str) -> DataFrame:
    """k = 7 votes from the cluster-probing search instead of the exact blocked join."""
    p = prepared(spark, base)
    model = neighbors.ClusterProbeKnn(p.train, k=7)
    return model.score(p.test).select(*SCORE_COLUMNS)


# --- comparison -------------------------------------------------------------------

@dataclass
class Comparison:
    prepared: Prepared
    fitted: dict[str, clf.Fitted]
    scores: DataFrame
    board: DataFrame

    @property
    def winner(self) -> str:
        return self.board.where(F.col("rank") == 1).first()["model"]


def compare(p: Prepared, names: list[str] | None = None) -> Comparison:
    """Fit every model on the shared training rows, score the test rows, rank by recall, F1, AUC."""
    fitted, parts = {}, []
    for name in names or clf.MODEL_NAMES:
        model, scored = fit_and_score(p, name)
        fitted[name] = model
        part = scored.select(F.lit(name).alias("model"), "label", F.col("prediction").alias("predicted"), "score")
        parts.append(part.checkpoint(eager=True))
    scores = parts[0]
    for part in parts[1:]:
        scores = scores.unionByName(part)
    metrics = ev.classification_metrics(scores, ["model"])
    board = ev.rank_models(metrics).select(
        "model", "rank", "accuracy", "precision", "recall", "f1", "roc_auc", "tn", "fp", "fn", "tp")
    return Comparison(p, fitted, scores, board.checkpoint(eager=True))


def winner_report_of(cmp: Comparison) -> DataFrame:
    """One nested row for the rank-1 model: criterion, inputs, metrics, confusion, per-class averages."""
    win = cmp.board.where(F.col("rank") == 1)
    report = ev.classification_report(win.select("model", "tn", "fp", "fn", "tp"), ["model"])
    avgs = report.groupBy("model").agg(
        *[F.max(F.when(F.col("entry") == e, F.col(m))).alias(f"{p}_{m}")
          for e, p in (("macro avg", "macro"), ("weighted avg", "weighted")) for m in ("precision", "recall", "f1")])
    return win.join(avgs, "model").select(
        "model", F.lit(CRITERION).alias("criterion"),
        F.array(*[F.lit(c) for c in fx.CATEGORICAL]).alias("categorical_features"),
        F.array(*[F.lit(c) for c in fx.NUMERIC]).alias("numeric_features"),
        "accuracy", "precision", "recall", "f1", "roc_auc",
        F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion"),
        "macro_precision", "macro_recall", "macro_f1", "weighted_precision", "weighted_recall", "weighted_f1")


def compare_classifiers(spark: SparkSession, base: str) -> DataFrame:
    return compare(prepared(spark, base)).board


def winner_report(spark: SparkSession, base: str) -> DataFrame:
    return winner_report_of(compare(prepared(spark, base)))


def score_all_rows(cmp: Comparison) -> DataFrame:
    """The winner, with its training-fitted preprocessing, applied to every panel row."""
    name = cmp.winner
    scored = cmp.fitted[name].score(cmp.prepared.rows)
    return scored.select("region", "biome", "obs_date", F.lit(name).alias("model"), "prediction", "score")


def score_panel_with_winner(spark: SparkSession, base: str) -> DataFrame:
    return score_all_rows(compare(prepared(spark, base)))


def run_comparison(spark: SparkSession, base: str, out: str) -> Comparison:
    """The whole comparison job, published in the :class:`TableStore` ``out``; a rerun replaces it.

    It holds ``leaderboard``, ``winner_report`` (one nested JSON document), ``panel_scores``
    with the winner's score of every row, and in the folder ``winner`` the winning model
    with its preprocessing, ready for :func:`load_classifier`.
    """
    cmp = compare(prepared(spark, base))
    run = TableStore(spark, out).new_run()
    run.write("leaderboard", cmp.board)
    run.write("winner_report", winner_report_of(cmp), file_format="json")
    save_classifier(spark, cmp.fitted[cmp.winner], cmp.prepared.prep, run.folder("winner"))
    run.write("panel_scores", score_all_rows(cmp))
    run.publish()
    return cmp


# --- forecasting with the winner ---------------------------------------------------

def newest_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each series' last row with its model inputs; nothing follows it yet, so the panel leaves it out."""
    features = pn.panel_features(tables.clean_hotspot_rows(spark, base), tables.primary_weather(spark, base))
    return features.where(F.col("hotspots_next").isNull() & F.col("region").isNotNull())


def score_newest_rows(newest: DataFrame, model_folder: str) -> DataFrame:
    """Forecasts of the saved model for the day after each row."""
    fitted, prep = load_classifier(newest.sparkSession, model_folder)
    encoded = prep.transform(newest).select("region", "biome", "obs_date", "features")
    rows = staged(encoded, "newest-rows").withColumn("row_id", F.monotonically_increasing_id())
    return fitted.score(rows).select(
        "region", "biome", "obs_date", F.date_add("obs_date", 1).alias("target_date"), F.lit(fitted.name).alias("model"),
        F.col("prediction").alias("predicted"), "score")


def issue_next_day_forecasts(spark: SparkSession, base: str, out: str | None = None, names: list[str] | None = None) -> DataFrame:
    """Save the comparison's winner, load it again and forecast the coming day of every series.

    The model and the table ``forecasts`` are published in ``out``, by default a new folder;
    a rerun replaces them. ``names`` limits the families compared.
    """
    cmp = compare(prepared(spark, base), names)
    run = TableStore(spark, out or f"{checkpoint_dir(spark).rstrip('/')}/forecasts-{uuid.uuid4().hex}").new_run()
    save_classifier(spark, cmp.fitted[cmp.winner], cmp.prepared.prep, run.folder("winner"))
    forecasts = run.write("forecasts", score_newest_rows(newest_rows(spark, base), run.folder("winner")))
    run.publish()
    return forecasts


# --- backtest -----------------------------------------------------------------------

def backtest_rows(features: DataFrame) -> DataFrame:
    """Labelled-to-be rows with ``next_date``, the day of their series' next observation, when their label becomes known."""
    dated = features.withColumn("next_date", F.lead("obs_date").over(pn.series_window()))
    return dated.where(F.col("hotspots_next").isNotNull() & F.col("region").isNotNull())


def split_by_month(rows: DataFrame, month: date) -> DataFrame:
    """Rows whose label was known before ``month`` as 'train', rows of the month as 'test', labelled by the training rows' thresholds.

    Biomes without training rows have no threshold and are left out.
    """
    known, inside = F.col("next_date") < F.lit(month), F.trunc("obs_date", "month") == F.lit(month)
    thresholds = rows.where(known).groupBy("biome").agg(F.percentile("hotspots_next", F.lit(pn.RISK_QUANTILE)).alias("risk_threshold"))
    return (rows.where(known | inside).join(thresholds, "biome")
            .withColumn("split", F.when(known, "train").otherwise("test"))
            .withColumn(fx.LABEL, (F.col("hotspots_next") >= F.col("risk_threshold")).cast("int")))


def backtest(rows: DataFrame, name: str) -> DataFrame:
    """Fit family ``name`` anew for each month on what was known before it, and measure its forecasts of that month.

    Months without test rows, or whose training rows all have one label, are left out.
    """
    spark, scores = rows.sparkSession, []
    rows = staged(rows, "backtest-rows")
    months = [r[0] for r in rows.select(F.trunc("obs_date", "month")).distinct().collect()]
    for month in sorted(months):
        split = staged(split_by_month(rows, month), "backtest-split")
        classes = split.where("split = 'train'").agg(F.count_distinct(fx.LABEL)).first()[0]
        if classes < 2 or split.where("split = 'test'").isEmpty():
            continue
        p = encode_split(split)
        _, scored = fit_and_score(p, name)
        train_rows = sum(n for n, _ in p.weights.values())
        scores.append(staged(scored.select(
            F.lit(month).alias("month"), F.lit(name).alias("model"), F.lit(train_rows).cast("long").alias("train_rows"), "label",
            F.col("prediction").alias("predicted"), "score"), "backtest-scores"))
    if not scores:
        return spark.createDataFrame([], BACKTEST)
    metrics = ev.classification_metrics(reduce(DataFrame.unionByName, scores), ["month", "model", "train_rows"])
    return metrics.select("month", "model", "train_rows", F.col("rows").alias("test_rows"), (F.col("tp") + F.col("fn")).alias("positives"),
                          "accuracy", "precision", "recall", "f1", "roc_auc")


def monthly_backtest(spark: SparkSession, base: str) -> DataFrame:
    """The comparison's winning family, tested as it would be used: trained on the past, judged on the next month."""
    name = compare(prepared(spark, base)).winner
    features = pn.panel_features(tables.clean_hotspot_rows(spark, base), tables.primary_weather(spark, base), "series")
    return backtest(backtest_rows(features), name)


# --- what the winner relies on ------------------------------------------------------

def winner_input_effects(spark: SparkSession, base: str, names: list[str] | None = None) -> DataFrame:
    """How far the winner's recall and ROC AUC on the test rows fall when the values of one input are shuffled.

    The winner is never fitted again. Region and biome are shuffled as a whole, not per
    encoded slot. ``names`` limits the families compared.
    """
    split = split_panel(tables.build_risk_panel(spark, base))
    cmp = compare(encode_split(split), names)
    inputs = [*fx.CATEGORICAL, *fx.NUMERIC]
    test = split.where("split = 'test'").select(*inputs, "obs_date", F.col(fx.LABEL).cast("int").alias("label"))
    encoded = cmp.prepared.prep.transform(with_shuffled_inputs(test, inputs, fx.SEED))
    rows = staged(encoded.select("region", "biome", "obs_date", "shuffled", "label", "features", F.monotonically_increasing_id().alias("row_id")),
                  "shuffled-rows")
    scored = cmp.fitted[cmp.winner].score(rows).select("row_id", "label", F.col("prediction").alias("predicted"), "score")
    shuffled = ev.classification_metrics(scored.join(rows.select("row_id", F.col("shuffled").alias("feature")), "row_id"), ["feature"])
    best = cmp.board.where(F.col("rank") == 1).first()
    return shuffled.select("feature", F.lit(best["model"]).alias("model"), "recall", (F.lit(best["recall"]) - F.col("recall")).alias("recall_drop"),
                           "roc_auc", (F.lit(best["roc_auc"]) - F.col("roc_auc")).alias("roc_auc_drop"))


# --- feature importance -----------------------------------------------------------

def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Impurity importance from a separate balanced forest on unscaled inputs and a 75/25 split."""
    p = prepared(spark, base, test_size=IMPORTANCE_TEST_SIZE, scale=False)
    forest = clf.fit_random_forest(p.train, trees_count=100, max_depth=10, min_leaf=4, name="importance_forest")
    names = [name for name, _ in p.prep.slots]
    values = forest.model.importances(len(names))
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, values)], schema)


def top_features(spark: SparkSession, base: str, k: int = TOP_FEATURES) -> DataFrame:
    ranked = feature_importance(spark, base).orderBy(F.desc("importance"), F.asc("feature")).limit(k)
    from pyspark.sql import Window
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "importance",
                         F.regexp_replace("feature", "_", " ").alias("label"))
