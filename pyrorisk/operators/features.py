"""Training-set preparation: exact stratified split, one-hot and scaled inputs, class weights.

Everything that is fitted (category lists, means, deviations, class weights) is
fitted on training rows only and then applied to every row, so test rows never
leak into the preprocessing. The fitted preprocessing is a plain ``PipelineModel``
of Spark stages (``StringIndexer``, ``OneHotEncoder``, ``SQLTransformer``,
``VectorAssembler``), so it runs JVM-side and can be saved with the model.
"""

from __future__ import annotations

import math
from fractions import Fraction
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL = ["region", "biome"]
# The 16 numeric model inputs, in slot order. Today's count, the next count and the
# threshold are never inputs: the newest count a model sees is the previous row's.
NUMERIC = [
    "month", "day_of_year", "temp_c", "temp_max_c", "temp_min_c", "humidity_pct", "precip_mm", "wind_kmh",
    "dry_streak", "precip_sum7", "humidity_mean7", "temp_mean7",
    "hotspots_lag1", "hotspots_sum7", "hotspots_mean7", "hotspots_mean15",
]
LABEL = "high_risk"
KEYS = ["region", "biome", "obs_date"]
SEED = 42
TEST_SIZE = 0.2
# Hash buckets of the split: rows are counted per (class, bucket) so that only the one
# bucket holding each class's cut point needs an ordering of its rows.
SPLIT_BUCKETS = 4096


def seeded_hash(seed: int, rows: DataFrame) -> F.Column:
    """md5 of the seed and all columns of ``rows``: a repeatable order that ignores partitioning.

    Doubles count to six places, as the last bits of a mean depend on the order in which its rows were summed.
    """
    values = [F.round(c, 6) if kind == "double" else F.col(c) for c, kind in rows.dtypes]
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.coalesce(v.cast("string"), F.lit("")) for v in values]))


def class_quotas(class_counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: ceil(test_size * n) in all, shared by largest remainder, ties to the lower label."""
    n = sum(class_counts.values())
    # Exact fractions, since equal remainders must tie.
    share = Fraction(str(test_size))
    n_test = math.ceil(share * n)
    exact = {c: share * k for c, k in class_counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = n_test - sum(quotas.values())
    order = sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(panel: DataFrame, label: str = LABEL, keys: list[str] | None = None,
                     test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Add ``split`` ('train' / 'test') with exact per-class test counts.

    Within a class, rows are ordered by a seeded md5 of their key and every other
    column (so repeated keys still order deterministically), and the first quota rows
    go to test. Rows are bucketed by hash prefix; the per-(class, bucket) counts are a
    small table whose running sum locates the cut bucket, and only rows are numbered
    within their (class, bucket) window, so no task orders a whole class.
    """
    keys = keys or KEYS
    tie_cols = keys + [c for c in panel.columns if c not in keys]
    hashed = panel.withColumn("_h", seeded_hash(seed, panel.select(*tie_cols))).withColumn(
        "_b", F.conv(F.substring("_h", 1, 3), 16, 10).cast("int"))
    counts = hashed.groupBy(label, "_b").count()
    class_counts = {r[0]: r[1] for r in counts.groupBy(label).agg(F.sum("count")).collect()}
    quotas = class_quotas(class_counts, test_size)
    quota_col = F.coalesce(*[F.when(F.col(label) == c, F.lit(q)) for c, q in quotas.items()], F.lit(0))
    cum = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = (counts.withColumn("_upto", F.sum("count").over(cum))
               .withColumn("_before", F.col("_upto") - F.col("count"))
               .withColumn("_need", F.least(F.greatest(quota_col - F.col("_before"), F.lit(0)), F.col("count")))
               .select(label, "_b", "_need"))
    within = Window.partitionBy(label, "_b").orderBy("_h", *[F.asc_nulls_first(c) for c in tie_cols])
    return (hashed.join(F.broadcast(offsets), [label, "_b"])
            .withColumn("split", F.when(F.row_number().over(within) <= F.col("_need"), "test").otherwise("train"))
            .drop("_h", "_b", "_need"))


@dataclass
class Preprocessing:
    """The fitted preprocessing: slot names and the Spark pipeline that encodes a row."""

    model: PipelineModel
    slots: list[tuple[str, str]]
    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL))
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features`` (a vector with one value per slot) to every row."""
        return self.model.transform(df).drop(*[f"_{c}_idx" for c in self.categorical],
                                             *[f"_{c}_ohe" for c in self.categorical],
                                             *[f"_{c}_z" for c in self.numeric])


def _scaler(train: DataFrame, numeric: list[str], scale: bool) -> SQLTransformer:
    """z-score by training mean and population deviation (a constant column keeps scale 1).

    The statistics come from one aggregate over the training rows and are written into
    a SQLTransformer, so applying them is a JVM projection and saving the model keeps them.
    A value missing on a row encodes as 0.0, the training mean after centring.
    """
    if scale:
        stats = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in numeric],
                          *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in numeric]).first()
    exprs = []
    for c in numeric:
        if scale:
            mean = stats[f"m_{c}"] if stats[f"m_{c}"] is not None else 0.0
            std = stats[f"s_{c}"] if stats[f"s_{c}"] else 1.0
            exprs.append(f"coalesce((CAST(`{c}` AS DOUBLE) - {mean!r}) / {std!r}, 0.0) AS `_{c}_z`")
        else:
            exprs.append(f"coalesce(CAST(`{c}` AS DOUBLE), 0.0) AS `_{c}_z`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def fit_preprocessing(train: DataFrame, categorical: list[str] | None = None, numeric: list[str] | None = None,
                      scale: bool = True) -> Preprocessing:
    """Fit one-hot encoders (training categories, sorted, none dropped) and the scaler on ``train``.

    ``StringIndexer(alphabetAsc, keep)`` gives the unseen-category index the last
    position and ``OneHotEncoder(dropLast=True)`` drops exactly that slot, so a category
    unseen in training encodes as all zeros.
    """
    categorical = list(categorical or CATEGORICAL)
    numeric = list(numeric or NUMERIC)
    indexers = StringIndexer(inputCols=categorical, outputCols=[f"_{c}_idx" for c in categorical],
                             stringOrderType="alphabetAsc", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"_{c}_idx" for c in categorical], outputCols=[f"_{c}_ohe" for c in categorical],
                            dropLast=True)
    assembler = VectorAssembler(inputCols=[f"_{c}_ohe" for c in categorical] + [f"_{c}_z" for c in numeric],
                                outputCol="features", handleInvalid="keep")
    pipeline = Pipeline(stages=[indexers, encoder, _scaler(train, numeric, scale), assembler])
    model = pipeline.fit(train)
    labels = model.stages[0].labelsArray
    slots = [(f"{c}_{v}", "categorical") for c, values in zip(categorical, labels) for v in values]
    slots += [(c, "numeric") for c in numeric]
    return Preprocessing(model, slots, categorical, numeric)


def feature_slots(prep: Preprocessing) -> list[tuple[int, str, str]]:
    """(slot, feature, kind) for every encoded position."""
    return [(i, name, kind) for i, (name, kind) in enumerate(prep.slots)]


def class_weights(train: DataFrame, label: str = LABEL) -> dict[int, tuple[int, float]]:
    """{class: (training rows, weight)} with weight n / (classes * n_class); a tiny aggregate."""
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    n, k = sum(counts.values()), len(counts)
    return {c: (m, n / (k * m)) for c, m in counts.items()}


def with_weights(df: DataFrame, weights: dict[int, tuple[int, float]], label: str = "label", out: str = "weight") -> DataFrame:
    """Attach each row's class weight; classes absent from training get weight 0."""
    expr = F.coalesce(*[F.when(F.col(label) == c, F.lit(w)) for c, (_, w) in weights.items()], F.lit(0.0))
    return df.withColumn(out, expr)


def standardized_columns(prep: Preprocessing, df: DataFrame) -> DataFrame:
    """The scaled numeric inputs under their own names (the last block of the feature vector)."""
    scaled = prep.model.stages[2].transform(df)
    return scaled.select(*[c for c in df.columns if c not in prep.numeric],
                         *[F.col(f"_{c}_z").alias(c) for c in prep.numeric])


def feature_array(df: DataFrame) -> DataFrame:
    """Replace the ``features`` vector by an ``array<double>`` of the same values."""
    return df.withColumn("features", vector_to_array("features"))
