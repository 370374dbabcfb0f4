"""Reference SQL per job name, gathered from the operator modules.

Each statement states a job's result in DuckDB SQL over views named after the
landed tables; the test suite runs both and compares the rows.
"""

from __future__ import annotations

from pyrorisk.operators import detections as det
from pyrorisk.operators import forecasts as fc
from pyrorisk.operators import hotspots as hs
from pyrorisk.operators import known_inputs, municipal, nearby_fires
from pyrorisk.operators import panel as pn
from pyrorisk.operators import profile as pf
from pyrorisk.operators import weather as wx


def reference_sql() -> dict[str, str]:
    return {
        "clean_hotspot_rows": hs.CLEAN_HOTSPOT_ROWS_SQL,
        "quarantine_hotspot_rows": hs.QUARANTINE_HOTSPOT_ROWS_SQL,
        "hotspot_key_duplicates": hs.HOTSPOT_KEY_DUPLICATES_SQL,
        "series_gap_report": hs.SERIES_GAP_REPORT_SQL,
        "weather_requests": wx.WEATHER_REQUESTS_SQL,
        "validate_weather_payloads": wx.VALIDATE_WEATHER_PAYLOADS_SQL,
        "weather_long_readings": wx.WEATHER_LONG_READINGS_SQL,
        "build_weather_table": wx.BUILD_WEATHER_TABLE_SQL,
        "upsert_weather_table": wx.BUILD_WEATHER_TABLE_SQL,
        "build_risk_panel": pn.BUILD_RISK_PANEL_SQL,
        "build_risk_panel_series_scope": pn.BUILD_RISK_PANEL_SERIES_SCOPE_SQL,
        "dedupe_detections": det.DEDUPE_DETECTIONS_SQL,
        "detection_latency_profile": det.DETECTION_LATENCY_PROFILE_SQL,
        "daily_detection_counts": det.DAILY_DETECTION_COUNTS_SQL,
        "monthly_detection_totals": det.MONTHLY_DETECTION_TOTALS_SQL,
        "detections_by_satellite_day": det.DETECTIONS_BY_SATELLITE_DAY_SQL,
        "hot_municipality_ranking": det.HOT_MUNICIPALITY_RANKING_SQL,
        "reconcile_hotspot_sources": det.RECONCILE_HOTSPOT_SOURCES_SQL,
        "municipal_risk_panel": municipal.MUNICIPAL_RISK_PANEL_SQL,
        "nearby_fire_history": nearby_fires.NEARBY_FIRE_HISTORY_SQL,
        "forecast_inputs_as_known": known_inputs.FORECAST_INPUTS_AS_KNOWN_SQL,
        "alert_cutoff_curve": fc.ALERT_CUTOFF_CURVE_SQL,
        "merge_risk_forecasts": fc.MERGE_RISK_FORECASTS_SQL,
        "forecast_outcomes": fc.FORECAST_OUTCOMES_SQL,
        "forecast_confusion_matrix": fc.FORECAST_CONFUSION_MATRIX_SQL,
        "forecast_metrics": fc.FORECAST_METRICS_SQL,
        "forecast_roc_auc": fc.FORECAST_ROC_AUC_SQL,
        "forecast_classification_report": fc.FORECAST_CLASSIFICATION_REPORT_SQL,
        "forecast_leaderboard": fc.FORECAST_LEADERBOARD_SQL,
        "best_forecast_model": fc.BEST_FORECAST_MODEL_SQL,
        "forecast_metric_rankings": fc.FORECAST_METRIC_RANKINGS_SQL,
        "forecast_metrics_by_biome": fc.FORECAST_METRICS_BY_BIOME_SQL,
        **pf.reference_sql(pn.BUILD_RISK_PANEL_SQL),
    }
