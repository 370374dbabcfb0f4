"""Table-level jobs: each reads the landed tables under a folder and returns the lazy result.

Every function takes ``(spark, base)``, where ``base`` holds ``<table>.parquet``
folders, and composes the operators of :mod:`pyrorisk.operators`. Nothing is
collected; the caller runs or writes the returned DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrorisk.operators import detections as det
from pyrorisk.operators import fire_danger, fires, input_drift, known_inputs, municipal, nearby_fires, recalibration
from pyrorisk.operators import forecasts as fc
from pyrorisk.operators import hotspots as hs
from pyrorisk.operators import panel as pn
from pyrorisk.operators import profile as pf
from pyrorisk.operators import weather as wx
from pyrorisk.session import checkpoint_dir
from pyrorisk.functions.parse import utc_date
from pyrorisk.sources.store import Run, TableStore
from pyrorisk.sources.tables import HOTSPOT_REQUIRED, read_table, require_columns
from pyrorisk.streaming import jobs as stream_jobs


def _hotspots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "hotspot_daily")


def _payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "weather_payloads")


def _sites(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "weather_sites")


def _detections(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fire_detections")


# --- hotspot file -----------------------------------------------------------------

def clean_hotspot_rows(spark: SparkSession, base: str) -> DataFrame:
    return hs.clean_hotspot_rows(_hotspots(spark, base))


def quarantine_hotspot_rows(spark: SparkSession, base: str) -> DataFrame:
    return hs.quarantine_hotspot_rows(_hotspots(spark, base))


def hotspot_key_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return hs.hotspot_key_duplicates(clean_hotspot_rows(spark, base))


def series_gap_report(spark: SparkSession, base: str) -> DataFrame:
    return hs.series_gap_report(clean_hotspot_rows(spark, base))


# --- weather ----------------------------------------------------------------------

def weather_requests(spark: SparkSession, base: str) -> DataFrame:
    return wx.weather_requests(_sites(spark, base))


def validate_weather_payloads(spark: SparkSession, base: str) -> DataFrame:
    return wx.validate_weather_payloads(_payloads(spark, base))


def weather_long_readings(spark: SparkSession, base: str) -> DataFrame:
    return wx.weather_long_readings(_payloads(spark, base))


def weather_coverage(spark: SparkSession, base: str) -> DataFrame:
    return wx.weather_coverage(_payloads(spark, base))


def build_weather_table(spark: SparkSession, base: str) -> DataFrame:
    return wx.build_weather_table(_payloads(spark, base), _sites(spark, base))


def daily_fire_danger(spark: SparkSession, base: str) -> DataFrame:
    return fire_danger.daily_fire_danger(build_weather_table(spark, base))


UPSERT_CUTOFF = "2025-07-10 00:00:00"


def upsert_weather_table(spark: SparkSession, base: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Build the weather table from fetches before ``cutoff``, then merge the later fetches into it.

    The merge is run twice to show that a repeated merge changes nothing; the
    result equals :func:`build_weather_table` over all payloads. The store lives in a
    fresh folder under the session's checkpoint folder.
    """
    payloads = _payloads(spark, base)
    out = _new_folder(spark, "weather-store")
    before = F.col("fetched_at") < F.to_timestamp(F.lit(cutoff))
    stream_jobs.merge_weather_fetches(payloads.where(before), out, 0)
    stream_jobs.merge_weather_fetches(payloads.where(~before), out, 1)
    stream_jobs.merge_weather_fetches(payloads.where(~before), out, 1)
    return stream_jobs.weather_table(spark, _sites(spark, base), out)


def primary_weather(spark: SparkSession, base: str) -> DataFrame:
    return wx.primary_weather(_payloads(spark, base), _sites(spark, base))


# --- panel steps ------------------------------------------------------------------

def join_weather_to_hotspots(spark: SparkSession, base: str) -> DataFrame:
    return pn.join_weather_to_hotspots(clean_hotspot_rows(spark, base), primary_weather(spark, base))


def impute_weather_gaps(spark: SparkSession, base: str) -> DataFrame:
    return pn.impute_weather_gaps(join_weather_to_hotspots(spark, base))


def hotspot_history_features(spark: SparkSession, base: str) -> DataFrame:
    feats = pn.hotspot_history_features(clean_hotspot_rows(spark, base))
    return feats.select("region", "biome", "obs_date", "hotspots", "loaded_at",
                        "hotspots_lag1", "hotspots_sum7", "hotspots_mean7", "hotspots_mean15")


def weather_history_features(spark: SparkSession, base: str, scope: str = "biome") -> DataFrame:
    feats = pn.weather_history_features(impute_weather_gaps(spark, base), scope)
    return feats.select("region", "biome", "obs_date", "hotspots", "loaded_at", "precip_sum7", "humidity_mean7", "temp_mean7")


def dry_streaks(spark: SparkSession, base: str, scope: str = "biome") -> DataFrame:
    feats = pn.dry_streaks(impute_weather_gaps(spark, base), scope)
    return feats.select("region", "biome", "obs_date", "hotspots", "loaded_at", "precip_mm", "dry_streak")


def next_day_risk_labels(spark: SparkSession, base: str) -> DataFrame:
    return pn.next_day_risk_labels(clean_hotspot_rows(spark, base))


def biome_risk_thresholds(spark: SparkSession, base: str) -> DataFrame:
    return pn.biome_risk_thresholds(next_day_risk_labels(spark, base))


def approx_biome_thresholds(spark: SparkSession, base: str) -> DataFrame:
    return pn.approx_biome_thresholds(clean_hotspot_rows(spark, base))


def biome_high_risk_rate(spark: SparkSession, base: str) -> DataFrame:
    return pn.biome_high_risk_rate(next_day_risk_labels(spark, base))


def build_risk_panel(spark: SparkSession, base: str) -> DataFrame:
    return pn.build_risk_panel(_hotspots(spark, base), _payloads(spark, base), _sites(spark, base), "biome")


def build_risk_panel_series_scope(spark: SparkSession, base: str) -> DataFrame:
    return pn.build_risk_panel(_hotspots(spark, base), _payloads(spark, base), _sites(spark, base), "series")


def _panel_with_load_time(spark: SparkSession, base: str) -> DataFrame:
    return pn.build_risk_panel(_hotspots(spark, base), _payloads(spark, base), _sites(spark, base), "biome", ("loaded_at",))


# --- jobs that write their tables; a rerun replaces them --------------------------

def write_risk_panel(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the sorted panel and the hotspot rows that cleaning dropped or repaired; return the class shares."""
    run = TableStore(spark, out).new_run()
    run.write("hotspot_quarantine", quarantine_hotspot_rows(spark, base))
    shares = pf.class_distribution(_write_panel(run, _panel_with_load_time(spark, base), "risk_panel"))
    run.publish()
    return shares


def _write_panel(run: Run, panel: DataFrame, name: str, file_format: str = "parquet") -> DataFrame:
    return run.write(name, panel.orderBy(*pn.panel_sort_order()).drop("loaded_at"), file_format=file_format)


def write_weather_table(spark: SparkSession, base: str, out: str) -> None:
    """Write the weather table and the payloads that validation rejected."""
    run = TableStore(spark, out).new_run()
    run.write("weather_quarantine", wx.rejected_payloads(_payloads(spark, base)))
    run.write("weather", build_weather_table(spark, base))
    run.publish()


def write_detection_tables(spark: SparkSession, base: str, out: str) -> None:
    """Write the deduplicated detections and their daily counts, both partitioned by UTC month."""
    run = TableStore(spark, out).new_run()
    _write_detections(run, spark, base)
    run.publish()


def _write_detections(run: Run, spark: SparkSession, base: str) -> None:
    for name, table, day in (("detections", dedupe_detections(spark, base), utc_date("detected_at")),
                             ("daily_counts", daily_detection_counts(spark, base), F.col("obs_date"))):
        run.write(name, table.withColumn("month", F.date_format(day, "yyyy-MM")), partition_by=("month",))


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def refresh_risk_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The daily batch: build all tables from the raw landings, publish them together, return their manifest.

    Readers of ``out`` (a new folder by default) see the tables of the last complete run
    until all of this one are written.
    """
    # Missing input columns stop the batch before it writes anything.
    for table, columns in ((_hotspots(spark, base), HOTSPOT_REQUIRED), (_detections(spark, base), det.DETECTION_COLUMNS),
                           (_payloads(spark, base), wx.PAYLOAD_COLUMNS), (_sites(spark, base), wx.SITE_COLUMNS)):
        require_columns(table, columns, "the landed data")
    run = TableStore(spark, out or _new_folder(spark, "risk-tables")).new_run()
    run.write("weather", build_weather_table(spark, base))
    run.write("rejected_payloads", wx.rejected_payloads(_payloads(spark, base)))
    run.write("hotspot_quarantine", quarantine_hotspot_rows(spark, base))
    _write_detections(run, spark, base)
    panel = _write_panel(run, _panel_with_load_time(spark, base), "panel")
    run.write("class_shares", pf.class_distribution(panel))
    return run.publish()


def panel_from_csv_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the hotspot rows and the primary sites' weather as CSV, then run the panel job from CSV to CSV.

    The panel is returned as read back from its file. All files lie in ``out``, by default a new folder.
    """
    run = TableStore(spark, out or _new_folder(spark, "csv-panel")).new_run()
    run.write("hotspots", _hotspots(spark, base), file_format="csv")
    run.write("weather", primary_weather(spark, base).drop("site_id"), file_format="csv")
    panel = _write_panel(run, pn.panel_from_csv(spark, run.folder("hotspots"), run.folder("weather")), "panel", "csv")
    run.publish()
    return panel


# --- detections -------------------------------------------------------------------

def dedupe_detections(spark: SparkSession, base: str) -> DataFrame:
    return det.dedupe_detections(_detections(spark, base))


def detection_latency_profile(spark: SparkSession, base: str) -> DataFrame:
    return det.detection_latency_profile(dedupe_detections(spark, base))


def daily_detection_counts(spark: SparkSession, base: str) -> DataFrame:
    return det.daily_detection_counts(_detections(spark, base))


def reconcile_hotspot_sources(spark: SparkSession, base: str) -> DataFrame:
    return det.reconcile_hotspot_sources(clean_hotspot_rows(spark, base), daily_detection_counts(spark, base))


def monthly_detection_totals(spark: SparkSession, base: str) -> DataFrame:
    return det.monthly_detection_totals(daily_detection_counts(spark, base))


def detections_by_satellite_day(spark: SparkSession, base: str) -> DataFrame:
    return det.detections_by_satellite_day(dedupe_detections(spark, base))


def hot_municipality_ranking(spark: SparkSession, base: str) -> DataFrame:
    return det.hot_municipality_ranking(dedupe_detections(spark, base))


def approx_daily_active_municipalities(spark: SparkSession, base: str) -> DataFrame:
    return det.approx_daily_active_municipalities(dedupe_detections(spark, base))


def fire_events(spark: SparkSession, base: str) -> DataFrame:
    return fires.fire_events(dedupe_detections(spark, base))


def nearby_fire_history(spark: SparkSession, base: str) -> DataFrame:
    return nearby_fires.nearby_fire_history(dedupe_detections(spark, base))


def municipal_risk_panel(spark: SparkSession, base: str) -> DataFrame:
    return municipal.municipal_risk_panel(dedupe_detections(spark, base), build_weather_table(spark, base))


def panel_from_detections(spark: SparkSession, base: str) -> DataFrame:
    counts = pn.hotspot_input_from_counts(daily_detection_counts(spark, base))
    return pn.panel_from_clean(counts, primary_weather(spark, base), "biome")


# --- forecasts --------------------------------------------------------------------

def merge_risk_forecasts(spark: SparkSession, base: str) -> DataFrame:
    return fc.merge_risk_forecasts(read_table(spark, base, "risk_forecasts"))


def forecast_inputs_as_known(spark: SparkSession, base: str) -> DataFrame:
    forecasts = merge_risk_forecasts(spark, base).select("forecast_id", "model", "issued_at", "target_date", "region", "biome")
    return known_inputs.forecast_inputs_as_known(forecasts, dedupe_detections(spark, base))


def forecast_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return fc.forecast_outcomes(merge_risk_forecasts(spark, base), build_risk_panel(spark, base))


def recalibrate_forecasts(spark: SparkSession, base: str) -> DataFrame:
    return recalibration.recalibrate_forecasts(merge_risk_forecasts(spark, base), forecast_outcomes(spark, base))


def forecast_confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return fc.forecast_confusion_matrix(forecast_outcomes(spark, base))


def alert_cutoff_curve(spark: SparkSession, base: str) -> DataFrame:
    return fc.alert_cutoff_curve(forecast_outcomes(spark, base))


def forecast_metrics(spark: SparkSession, base: str) -> DataFrame:
    return fc.forecast_metrics(forecast_outcomes(spark, base))


def forecast_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return fc.forecast_roc_auc(forecast_outcomes(spark, base))


def forecast_classification_report(spark: SparkSession, base: str) -> DataFrame:
    return fc.forecast_classification_report(forecast_outcomes(spark, base))


def forecast_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return fc.forecast_leaderboard(forecast_outcomes(spark, base))


def best_forecast_model(spark: SparkSession, base: str) -> DataFrame:
    return fc.best_forecast_model(forecast_outcomes(spark, base))


def forecast_metric_rankings(spark: SparkSession, base: str) -> DataFrame:
    return fc.forecast_metric_rankings(forecast_outcomes(spark, base))


def forecast_metrics_by_biome(spark: SparkSession, base: str) -> DataFrame:
    return fc.forecast_metrics_by_biome(forecast_outcomes(spark, base))


# --- panel profiles ---------------------------------------------------------------

def class_distribution(spark: SparkSession, base: str) -> DataFrame:
    return pf.class_distribution(build_risk_panel(spark, base))


def panel_summary(spark: SparkSession, base: str) -> DataFrame:
    return pf.panel_summary(build_risk_panel(spark, base))


def distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    return pf.distinct_keys(build_risk_panel(spark, base))


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    raw = pf.null_profile(_hotspots(spark, base), "hotspot_daily")
    return raw.unionByName(pf.null_profile(build_risk_panel(spark, base), "panel"))


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    return pf.describe_numeric(build_risk_panel(spark, base))


def approx_describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    return pf.approx_describe_numeric(build_risk_panel(spark, base))


def monthly_input_drift(spark: SparkSession, base: str) -> DataFrame:
    return input_drift.monthly_input_drift(build_risk_panel(spark, base))


def monthly_hotspot_totals(spark: SparkSession, base: str) -> DataFrame:
    return pf.monthly_totals(build_risk_panel(spark, base))


def biome_profile(spark: SparkSession, base: str) -> DataFrame:
    return pf.biome_profile(build_risk_panel(spark, base))


def dry_streak_correlation(spark: SparkSession, base: str) -> DataFrame:
    return pf.pair_correlation(build_risk_panel(spark, base))


def feature_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return pf.correlation_matrix(build_risk_panel(spark, base))


def scatter_sample(spark: SparkSession, base: str) -> DataFrame:
    return pf.scatter_sample(build_risk_panel(spark, base))


def panel_preview(spark: SparkSession, base: str) -> DataFrame:
    return pf.panel_preview(_panel_with_load_time(spark, base))


def profile_panel(spark: SparkSession, base: str) -> DataFrame:
    """Every exploratory table in one run: the panel is built once and checkpointed, then profiled."""
    panel = build_risk_panel(spark, base)
    checkpoint_dir(spark)
    persisted = panel.checkpoint(eager=True)
    return pf.profile_rows(pf.profile_tables(persisted, _hotspots(spark, base)))


def write_panel_profile(spark: SparkSession, base: str, out: str) -> None:
    """Publish each exploratory table in ``out``, from one persisted panel."""
    panel = build_risk_panel(spark, base)
    checkpoint_dir(spark)
    persisted = panel.checkpoint(eager=True)
    run = TableStore(spark, out).new_run()
    for name, df in pf.profile_tables(persisted, _hotspots(spark, base)).items():
        run.write(name, df)
    run.publish()
