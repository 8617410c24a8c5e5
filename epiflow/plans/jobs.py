"""Runnable jobs: each reads the landed tables under a folder and returns a DataFrame.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the landed
Parquet tables (``notification_lines``, ``weather_lines``, ...).  Jobs that
must write (history files, the training file, the model, the predictions
store, stream checkpoints) write under the session's shared checkpoint
folder, see ``epiflow.workspace``.  Jobs with a parameter (a year, a day, a
seed) use the module constants below; the operators they call take the
parameter as an argument.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiflow.operators import curated, forecast, model, model_studies, municipalities, notifications, profiling, register, serving, store, training, weather
from epiflow.plans import changes, panel
from epiflow.sources import catalog, landing
from epiflow.sources.lines import (
    CURATED_FEATURE_LINES,
    CURATED_LABEL_LINES,
    FORECAST_DOCS,
    MUNICIPALITY_LINES,
    NOTIFICATION_LINES,
    STATION_LINES,
    STORED_PREDICTIONS,
    WEATHER_LINES,
    read_table,
    table_path,
)
from epiflow.sources.versions import current_folder, publish_folder
from epiflow.streaming import cycles
from epiflow.streaming import forecasts as fstream
from epiflow.streaming import history as hstream
from epiflow.workspace import dataset_dir, inputs_key

# The year shown by the dashboard's year-dependent views.
HISTORY_YEAR = 2015
# The prediction day served by the day-dependent views and merged by the upsert job.
PREDICTION_DAY = dt.date(2017, 7, 2)
# Seed of the train/test assignment.
SPLIT_SEED = 42
# Lines shown by the preview.
PREVIEW_LINES = 5
# Time between two cycles of the live predictions.
CYCLE_INTERVAL = "120 seconds"
# Catalog database of the predictions store.
PREDICTIONS_DATABASE = "epiflow_predictions"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, CURATED_FEATURE_LINES)


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, CURATED_LABEL_LINES)


def _run_dir(spark: SparkSession, base_dir: str, kind: str) -> str:
    """A fresh folder for one run of a job that keeps state (store, checkpoints)."""
    return dataset_dir(spark, base_dir, "runs", f"{kind}-{uuid.uuid4().hex[:12]}")


# --- weather and notifications -------------------------------------------------


def clean_weather_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.clean_weather_readings(_t(spark, base_dir, WEATHER_LINES))


def weather_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.weather_quarantine(_t(spark, base_dir, WEATHER_LINES))


def weekly_weather_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.weekly_weather(weather.clean_weather_readings(_t(spark, base_dir, WEATHER_LINES), with_origin=False))


def clean_notifications_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return notifications.clean_notifications(_t(spark, base_dir, NOTIFICATION_LINES))


def notification_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return notifications.notification_quarantine(_t(spark, base_dir, NOTIFICATION_LINES))


def weekly_case_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return notifications.weekly_case_counts(
        notifications.clean_notifications(_t(spark, base_dir, NOTIFICATION_LINES), with_origin=False)
    )


def notification_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return notifications.notification_duplicates(_t(spark, base_dir, NOTIFICATION_LINES))


def late_notifications_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return notifications.late_notifications(_t(spark, base_dir, NOTIFICATION_LINES))


def station_weekly_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.station_weekly_coverage(_t(spark, base_dir, WEATHER_LINES))


def surveillance_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.surveillance_panel(_t(spark, base_dir, WEATHER_LINES), _t(spark, base_dir, NOTIFICATION_LINES))


def weekly_panel_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.weekly_panel_changes(_t(spark, base_dir, WEATHER_LINES), _t(spark, base_dir, NOTIFICATION_LINES))


def case_register_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return register.case_register(_t(spark, base_dir, NOTIFICATION_LINES))


def endemic_channel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return municipalities.endemic_channel(_t(spark, base_dir, NOTIFICATION_LINES), _t(spark, base_dir, MUNICIPALITY_LINES))


def national_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = (NOTIFICATION_LINES, WEATHER_LINES, STATION_LINES, MUNICIPALITY_LINES)
    return municipalities.national_panel(*[_t(spark, base_dir, t) for t in tables])


# --- curated source --------------------------------------------------------------


def curated_zip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return curated.curated_zip(_features(spark, base_dir), _labels(spark, base_dir))


def curated_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return curated.curated_panel(_features(spark, base_dir), _labels(spark, base_dir))


def complete_cases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return curated.complete_cases(_features(spark, base_dir), _labels(spark, base_dir))


def case_timeline_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.case_timeline(_features(spark, base_dir), _labels(spark, base_dir))


# --- profiling of the curated feature file ----------------------------------------


def table_shape_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.table_shape(_features(spark, base_dir))


def missing_by_column_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.missing_by_column(_features(spark, base_dir))


def missing_total_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.missing_total(_features(spark, base_dir))


def describe_numeric_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe_numeric(_features(spark, base_dir))


def approx_describe_numeric_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe_numeric(_features(spark, base_dir), approximate=True)


def row_completeness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.row_completeness(_features(spark, base_dir))


def min_row_completeness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.min_row_completeness(_features(spark, base_dir))


def completeness_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.completeness_distribution(_features(spark, base_dir))


def drop_sparse_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.drop_sparse_rows(_features(spark, base_dir))


def infer_curated_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.infer_schema(_features(spark, base_dir))


def preview_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.preview_rows(_features(spark, base_dir), PREVIEW_LINES)


def one_hot_discovered_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.one_hot_discovered(_features(spark, base_dir))


def impute_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.impute_mean(_features(spark, base_dir))


# --- history, catalog and serving -----------------------------------------------


def history_rows_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unified history's rows, computed from the landed tables."""
    return panel.history_rows(
        _features(spark, base_dir),
        _labels(spark, base_dir),
        _t(spark, base_dir, WEATHER_LINES),
        _t(spark, base_dir, NOTIFICATION_LINES),
    )


HISTORY_INPUTS = (CURATED_FEATURE_LINES, CURATED_LABEL_LINES, WEATHER_LINES, NOTIFICATION_LINES)


def derived_dir(spark: SparkSession, base_dir: str, kind: str) -> str:
    """Where outputs of the history's current input files lie; changed inputs lead elsewhere."""
    key = inputs_key(spark, [table_path(base_dir, t) for t in HISTORY_INPUTS])
    return dataset_dir(spark, base_dir, kind, key)


def served_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history for readers: computed once per state of the inputs, partitioned by year."""
    root = derived_dir(spark, base_dir, "history_by_year")
    path = current_folder(spark, root) or publish_folder(
        spark, root, lambda p: history_rows_of(spark, base_dir).repartition("year").write.partitionBy("year").parquet(p)
    )
    return spark.read.schema(catalog.HISTORY_SCHEMA).parquet(path).select(*catalog.HISTORY_SCHEMA.names)


def incremental_history_job(spark: SparkSession, base_dir: str, run_name: str | None = None) -> DataFrame:
    """Take in the notification and weather lines as streams, and read the history published last.

    A call with the ``run_name`` of an earlier one takes in only what arrived since.
    """
    run = dataset_dir(spark, base_dir, "runs", run_name) if run_name else _run_dir(spark, base_dir, "history")
    lines = hstream.line_stream(spark, *[table_path(base_dir, t) + "*" for t in (WEATHER_LINES, NOTIFICATION_LINES)])
    hstream.start_history_stream(lines, curated_panel_job(spark, base_dir), run)
    return hstream.read_published(spark, run)


def publish_history(spark: SparkSession, base_dir: str) -> str:
    """Write the history as headerless CSV, which replaces what was published before."""
    root = derived_dir(spark, base_dir, "history")
    return publish_folder(spark, root, lambda p: catalog.write_csv_overwrite(history_rows_of(spark, base_dir), p))


def unified_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the history and (re)create ``dengue_history`` over its files."""
    return catalog.register_csv_table(spark, catalog.HISTORY_TABLE, publish_history(spark, base_dir), catalog.HISTORY_SCHEMA)


def history_text_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The files of ``unified_history_job``, published first if need be, through the all-text table definition."""
    path = current_folder(spark, derived_dir(spark, base_dir, "history")) or publish_history(spark, base_dir)
    return catalog.register_csv_table(spark, catalog.HISTORY_TABLE, path, catalog.HISTORY_SCHEMA, all_text=True)


def history_ordered_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.history_ordered(served_history(spark, base_dir))


def history_for_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.history_for_year(served_history(spark, base_dir), HISTORY_YEAR)


def city_week_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.city_week_series(served_history(spark, base_dir), HISTORY_YEAR)


def year_range_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.year_range(served_history(spark, base_dir))


def distinct_years_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.distinct_years(served_history(spark, base_dir))


def cities_in_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.cities_in_year(served_history(spark, base_dir), HISTORY_YEAR)


# --- training matrix and model ---------------------------------------------------


def training_matrix_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.training_matrix(served_history(spark, base_dir))


def publish_training_file(spark: SparkSession, base_dir: str) -> str:
    """Write the matrix as headerless CSV, which replaces what was published before."""
    root = derived_dir(spark, base_dir, "training_matrix")
    return publish_folder(spark, root, lambda p: catalog.write_csv_overwrite(training_matrix_of(spark, base_dir), p))


def training_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the training file, and return its rows."""
    return catalog.read_strict_csv(spark, publish_training_file(spark, base_dir), training.MATRIX_SCHEMA)


def strict_training_read_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of the file of ``training_matrix_job``, published first if need be; a bad value fails the job."""
    path = current_folder(spark, derived_dir(spark, base_dir, "training_matrix")) or publish_training_file(spark, base_dir)
    return catalog.read_strict_csv(spark, path, training.MATRIX_SCHEMA)


def feature_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.feature_vectors(training_matrix_of(spark, base_dir))


def holdout_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.holdout_split(training_matrix_of(spark, base_dir), SPLIT_SEED)


def model_dir(spark: SparkSession, base_dir: str) -> str:
    return derived_dir(spark, base_dir, "case_model")


def evaluate_and_refit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out errors of the case model; the refitted model is saved beside earlier ones."""
    metrics = []
    matrix = training_matrix_of(spark, base_dir)
    publish_folder(spark, model_dir(spark, base_dir), lambda p: metrics.append(model.evaluate_and_refit(matrix, p, SPLIT_SEED)))
    return metrics[0]


def saved_case_model(spark: SparkSession, base_dir: str) -> PipelineModel:
    """The model saved by ``evaluate_and_refit_job``, trained first when absent."""
    root = model_dir(spark, base_dir)
    if not current_folder(spark, root):
        evaluate_and_refit_job(spark, base_dir)
    return model.load_model(current_folder(spark, root))


def fit_case_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    m = model.fit_case_model(training_matrix_of(spark, base_dir))
    model.save_model(m, dataset_dir(spark, base_dir, "case_model_full_fit"))
    return model.describe_trees(spark, m)


def yearly_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_studies.yearly_backtest(served_history(spark, base_dir))


def tune_case_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of all settings; the model of the best one is saved apart from the regular case model."""
    errors, best = model_studies.tune_case_model(training_matrix_of(spark, base_dir), SPLIT_SEED)
    publish_folder(spark, derived_dir(spark, base_dir, "tuned_case_model"), best.save)
    return errors


def missing_value_strategies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_studies.missing_value_strategies(_features(spark, base_dir), _labels(spark, base_dir), SPLIT_SEED)


def score_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    m = saved_case_model(spark, base_dir)
    matrix = training_matrix_of(spark, base_dir)
    return model.score(m, matrix).select(*matrix.columns, "prediction")


# --- forecasts and predictions ------------------------------------------------------


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, FORECAST_DOCS)


def forecast_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_days(_docs(spark, base_dir))


def forecast_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_quarantine(_docs(spark, base_dir))


def forecast_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_rollup(_docs(spark, base_dir))


def forecast_error_by_lead_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_error_by_lead(_docs(spark, base_dir))


def forecast_batch_predictions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    m = saved_case_model(spark, base_dir)
    scored = fstream.score_features(m, forecast.forecast_features(_docs(spark, base_dir)))
    return scored.select("doc_id", "city", "polled_at", "num_cases")


def stream_forecast_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the forecast table's documents into feature rows and read them back."""
    run = _run_dir(spark, base_dir, "features")
    docs = fstream.forecast_stream(spark, table_path(base_dir, FORECAST_DOCS) + "*")
    out, bad = os.path.join(run, "features"), os.path.join(run, "quarantine")
    fstream.start_feature_stream(docs, out, bad, os.path.join(run, "checkpoint"))
    return spark.read.parquet(out).select("doc_id", "city", "polled_at", *training.FEATURE_COLUMNS)


def new_prediction_store(spark: SparkSession, base_dir: str, run: str) -> str:
    """Create the predictions store of a run and load the stored predictions; keep it if it exists."""
    table = "predictions_" + os.path.basename(run).replace("-", "_")
    if spark.catalog.tableExists(f"{PREDICTIONS_DATABASE}.{table}"):
        return f"{PREDICTIONS_DATABASE}.{table}"
    name = store.create_prediction_store(
        spark, PREDICTIONS_DATABASE, table, os.path.join(run, "store"), dataset_dir(spark, base_dir, "catalog")
    )
    store.seed_store(spark, name, _t(spark, base_dir, STORED_PREDICTIONS))
    return name


def prediction_store_setup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set the store up, load it, and set it up again: the second setup changes nothing."""
    run = _run_dir(spark, base_dir, "store")
    name = new_prediction_store(spark, base_dir, run)
    table = name.split(".", 1)[1]
    store.create_prediction_store(
        spark, PREDICTIONS_DATABASE, table, os.path.join(run, "store"), dataset_dir(spark, base_dir, "catalog")
    )
    return store.read_store(spark, name)


def upsert_predictions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge one day's scored forecasts into a store holding the stored predictions."""
    run = _run_dir(spark, base_dir, "upsert")
    name = new_prediction_store(spark, base_dir, run)
    m = saved_case_model(spark, base_dir)
    feats = forecast.forecast_features(_docs(spark, base_dir)).filter(F.to_date("polled_at") == F.lit(PREDICTION_DAY))
    rows = store.scored_to_store_rows(fstream.score_features(m, feats))
    store.upsert_predictions(spark, name, rows)
    return store.read_store(spark, name)


class LivePredictions(NamedTuple):
    """A prediction stream: its query, the name of its store and the folder of its cycle log."""

    query: StreamingQuery
    store: str
    cycles: str


def start_live_predictions(
    spark: SparkSession, base_dir: str, run_name: str | None = None, trigger: dict | None = None, wait: bool = True
) -> LivePredictions:
    """Stream the forecast table through the model into a store.

    A call with the ``run_name`` of an earlier one resumes it: same store, same checkpoint, only
    documents that arrived since.  Without a name, each call starts anew.  Without a ``trigger``, the stream
    ends when it has taken in what is there; with an interval and ``wait=False`` it runs until stopped.
    """
    run = dataset_dir(spark, base_dir, "runs", run_name) if run_name else _run_dir(spark, base_dir, "live")
    name = new_prediction_store(spark, base_dir, run)
    m = saved_case_model(spark, base_dir)
    docs = fstream.forecast_stream(spark, table_path(base_dir, FORECAST_DOCS) + "*")
    folders = [os.path.join(run, f) for f in ("quarantine", "checkpoint", "cycles")]
    query = fstream.start_prediction_stream(docs, m, name, *folders[:2], trigger, wait, folders[2])
    return LivePredictions(query, name, folders[2])


def live_prediction_stream_job(spark: SparkSession, base_dir: str, run_name: str | None = None) -> DataFrame:
    """The store after the stream has taken in the forecast table."""
    return store.read_store(spark, start_live_predictions(spark, base_dir, run_name).store)


def live_cycle_log_job(spark: SparkSession, base_dir: str, run_name: str | None = None, interval: str = CYCLE_INTERVAL) -> DataFrame:
    """Run the live predictions at a set interval until all present documents are in; return the log of cycles."""
    present = _docs(spark, base_dir).count()
    live = start_live_predictions(spark, base_dir, run_name, {"processingTime": interval}, wait=False)
    try:
        cycles.wait_for_documents(live.query, present)
    finally:
        live.query.stop()
    return cycles.read_cycles(spark, live.cycles)


def predictions_for_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.predictions_for_day(_t(spark, base_dir, STORED_PREDICTIONS), PREDICTION_DAY)


def live_prediction_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.live_prediction_feed(_t(spark, base_dir, STORED_PREDICTIONS), PREDICTION_DAY)


# --- raw zone --------------------------------------------------------------------------


def land_raw_zone_job(spark: SparkSession, base_dir: str) -> DataFrame:
    curated_lines = landing.paste_lines(_features(spark, base_dir), _labels(spark, base_dir), "curated.csv")
    datasets = {
        "notifications": _t(spark, base_dir, NOTIFICATION_LINES),
        "weather": _t(spark, base_dir, WEATHER_LINES),
        "stations": _t(spark, base_dir, STATION_LINES),
        "municipalities": _t(spark, base_dir, MUNICIPALITY_LINES),
        "curated": curated_lines,
    }
    return landing.land_raw_zone(spark, datasets, dataset_dir(spark, base_dir, "raw"))
