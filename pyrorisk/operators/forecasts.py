"""Issued risk forecasts: current versions, realised outcomes and per-model scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrorisk.operators import evaluation as ev
from pyrorisk.sources.tables import require_columns

FORECAST_COLUMNS = ["forecast_id", "model", "issued_at", "target_date", "region", "biome", "score", "predicted"]
FORECAST_KEY = ["model", "target_date", "region", "biome"]


def merge_risk_forecasts(forecasts: DataFrame) -> DataFrame:
    """The latest issue of each (model, target_date, region, biome); ties by the highest forecast_id.

    Idempotent: applied to its own output it returns the same rows. A re-issue
    needs only its key's rows, so the window partitions are as small as the key.
    """
    require_columns(forecasts, FORECAST_COLUMNS, "risk_forecasts")
    latest = Window.partitionBy(*FORECAST_KEY).orderBy(F.desc("issued_at"), F.desc("forecast_id"))
    return (
        forecasts.select(*FORECAST_COLUMNS)
        .withColumn("_rn", F.row_number().over(latest))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def forecast_outcomes(current: DataFrame, panel: DataFrame) -> DataFrame:
    """Each current forecast for day D with the high_risk of the panel row of day D - 1 in its series.

    A panel row's label is about its series' next observation, which the forecast
    for the following day predicts. Equi-join on (region, biome, day).
    """
    labels = panel.select("region", "biome", F.date_add("obs_date", 1).alias("target_date"), F.col("high_risk").alias("label"))
    joined = current.join(labels, ["region", "biome", "target_date"])
    return joined.select("forecast_id", "model", "target_date", "region", "biome", "predicted", "score", "label")


def forecast_confusion_matrix(outcomes: DataFrame) -> DataFrame:
    return ev.confusion_matrix(outcomes, ["model"])


def forecast_roc_auc(outcomes: DataFrame) -> DataFrame:
    return ev.roc_auc(outcomes, ["model"])


def alert_cutoff_curve(outcomes: DataFrame) -> DataFrame:
    return ev.cutoff_curve(outcomes, ["model"])


def forecast_metrics(outcomes: DataFrame) -> DataFrame:
    m = ev.classification_metrics(outcomes, ["model"])
    return m.select("model", "rows", "accuracy", "precision", "recall", "f1", "roc_auc")


def forecast_classification_report(outcomes: DataFrame) -> DataFrame:
    return ev.classification_report(forecast_confusion_matrix(outcomes), ["model"])


def forecast_leaderboard(outcomes: DataFrame) -> DataFrame:
    ranked = ev.rank_models(forecast_metrics(outcomes))
    return ranked.select("rank", "model", "accuracy", "precision", "recall", "f1", "roc_auc")


def best_forecast_model(outcomes: DataFrame) -> DataFrame:
    """The rank-1 model of the leaderboard with its metrics and confusion counts."""
    m = ev.classification_metrics(outcomes, ["model"])
    ranked = ev.rank_models(m)
    return ranked.where(F.col("rank") == 1).select(
        "model", "accuracy", "precision", "recall", "f1", "roc_auc", "tn", "fp", "fn", "tp")


def forecast_metric_rankings(outcomes: DataFrame) -> DataFrame:
    return ev.metric_rankings(forecast_metrics(outcomes))


def forecast_metrics_by_biome(outcomes: DataFrame) -> DataFrame:
    m = ev.classification_metrics(outcomes, ["model", "biome"])
    return m.select("model", "biome", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "roc_auc")


# Reference SQL (DuckDB) over views risk_forecasts, hotspot_daily, weather_payloads and weather_sites.
def _metric_sql(by: str, outcomes: str) -> str:
    return f"""
WITH o AS ({outcomes}),
cm AS (
  SELECT {by},
    count(*) FILTER (WHERE label = 0 AND predicted = 0)::BIGINT AS tn,
    count(*) FILTER (WHERE label = 0 AND predicted = 1)::BIGINT AS fp,
    count(*) FILTER (WHERE label = 1 AND predicted = 0)::BIGINT AS fn,
    count(*) FILTER (WHERE label = 1 AND predicted = 1)::BIGINT AS tp
  FROM o GROUP BY {by}
),
s AS (SELECT {by}, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM o WHERE score IS NOT NULL GROUP BY {by}, score),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {by} ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s),
a AS (SELECT {by}, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
             CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
      FROM c GROUP BY {by}),
m AS (
  SELECT cm.*, (tn + fp + fn + tp)::BIGINT AS rows,
    coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    a.roc_auc, a.positives, a.negatives
  FROM cm LEFT JOIN a USING ({by})
)
"""


MERGE_RISK_FORECASTS_SQL = """
SELECT forecast_id, model, issued_at, target_date, region, biome, score, predicted FROM risk_forecasts
QUALIFY row_number() OVER (PARTITION BY model, target_date, region, biome ORDER BY issued_at DESC, forecast_id DESC) = 1
"""


def _outcomes_sql() -> str:
    from pyrorisk.operators.panel import BUILD_RISK_PANEL_SQL

    return f"""
SELECT f.forecast_id, f.model, f.target_date, f.region, f.biome, f.predicted, f.score, p.high_risk AS label
FROM ({MERGE_RISK_FORECASTS_SQL}) f
JOIN ({BUILD_RISK_PANEL_SQL}) p ON p.region = f.region AND p.biome = f.biome AND p.obs_date + INTERVAL 1 DAY = f.target_date
"""


FORECAST_OUTCOMES_SQL = _outcomes_sql()
_BY_MODEL = _metric_sql("model", FORECAST_OUTCOMES_SQL)

FORECAST_CONFUSION_MATRIX_SQL = _BY_MODEL + "SELECT model, tn, fp, fn, tp FROM m"
FORECAST_METRICS_SQL = _BY_MODEL + "SELECT model, rows, accuracy, precision, recall, f1, roc_auc FROM m"
FORECAST_ROC_AUC_SQL = _BY_MODEL + "SELECT model, positives, negatives, roc_auc FROM a"
FORECAST_LEADERBOARD_SQL = _BY_MODEL + """
SELECT (row_number() OVER (ORDER BY recall DESC, f1 DESC, roc_auc DESC NULLS LAST, model))::INTEGER AS rank,
       model, accuracy, precision, recall, f1, roc_auc FROM m
"""
BEST_FORECAST_MODEL_SQL = _BY_MODEL + """
SELECT model, accuracy, precision, recall, f1, roc_auc, tn, fp, fn, tp FROM m
ORDER BY recall DESC, f1 DESC, roc_auc DESC NULLS LAST, model LIMIT 1
"""
FORECAST_METRIC_RANKINGS_SQL = _BY_MODEL + """,
l AS (UNPIVOT (SELECT model, accuracy, precision, recall, f1, roc_auc FROM m)
      ON accuracy, precision, recall, f1, roc_auc INTO NAME metric VALUE value)
SELECT metric, (row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, model))::INTEGER AS rank, model, value
FROM l
"""
FORECAST_CLASSIFICATION_REPORT_SQL = _BY_MODEL + """,
r AS (
  SELECT model, tn, fp, fn, tp,
    coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
    coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
    (tp + fn) AS s1, (tn + fp) AS s0
  FROM m
), f AS (
  SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1_1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f1_0,
         s0 + s1 AS n FROM r
)
SELECT model, '0' AS entry, p0 AS precision, r0 AS recall, f1_0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1_1, s1::BIGINT FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n::BIGINT FROM f
UNION ALL SELECT model, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
  coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0), coalesce((f1_0 * s0 + f1_1 * s1) / nullif(n, 0), 0), n::BIGINT FROM f
"""
FORECAST_METRICS_BY_BIOME_SQL = _metric_sql("model, biome", FORECAST_OUTCOMES_SQL) + """
SELECT model, biome, tn, fp, fn, tp, accuracy, precision, recall, f1, roc_auc FROM m
"""
ALERT_CUTOFF_CURVE_SQL = f"""
WITH o AS (SELECT model, score AS cutoff, label FROM ({FORECAST_OUTCOMES_SQL}) WHERE score IS NOT NULL),
c AS (SELECT a.model, a.cutoff, count(*) FILTER (WHERE o.label = 1 AND o.cutoff >= a.cutoff) AS tp,
             count(*) FILTER (WHERE o.label = 0 AND o.cutoff >= a.cutoff) AS fp,
             count(*) FILTER (WHERE o.label = 1 AND o.cutoff < a.cutoff) AS fn
      FROM (SELECT DISTINCT model, cutoff FROM o) a JOIN o ON o.model = a.model GROUP BY a.model, a.cutoff)
SELECT model, cutoff, tp, fp, fn, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c
"""
