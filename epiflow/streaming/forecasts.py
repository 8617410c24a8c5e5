"""Structured Streaming over arriving forecast documents.

Documents land as Parquet files in a folder; the stream reads them with a
declared schema.  Every micro-batch is handled in ``foreachBatch``: rejected
documents go to a quarantine folder with their reason, accepted ones become
the model's features and, for the live job, are scored by a model loaded once
at start and upserted into the predictions store.  Each output is written so
that replaying a batch after a failure or a restart changes nothing: feature
and quarantine files are written per batch id (a replay overwrites its own
folder) and the store keeps, per city and day, the newest poll whatever the
arrival order.
"""

from __future__ import annotations

import os
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from epiflow.functions.units import clamp_non_negative
from epiflow.operators.forecast import DOC_SCHEMA, forecast_features, with_reason
from epiflow.operators.store import scored_to_store_rows, upsert_predictions
from epiflow.streaming.cycles import write_cycle
from epiflow.workspace import make_folder


def forecast_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Forecast documents arriving as Parquet files at ``path``, which may hold wildcards."""
    r = spark.readStream.schema(DOC_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def _write_batch_folder(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, f"batch={batch_id}"))


def score_features(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Model prediction per feature row, negatives clamped to zero."""
    scored = model.transform(features)
    return scored.withColumn("num_cases", clamp_non_negative(F.col("prediction"))).drop("features", "prediction")


def _run(stream: DataFrame, handler, checkpoint: str, trigger: dict, wait: bool):
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if wait:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def start_feature_stream(
    docs: DataFrame, features_dir: str, quarantine_dir: str, checkpoint: str, trigger: dict | None = None, wait: bool = True
):
    """Turn each arriving document into the model's 11 features.

    Rejected documents are written to ``quarantine_dir`` with their reason.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            judged = with_reason(batch)
            _write_batch_folder(judged.filter(F.col("reason").isNotNull()).select("doc_id", "city", "reason"), quarantine_dir, batch_id)
            _write_batch_folder(forecast_features(batch), features_dir, batch_id)
        finally:
            batch.unpersist()

    return _run(docs, handle, checkpoint, trigger or {"availableNow": True}, wait)


def start_prediction_stream(
    docs: DataFrame,
    model: PipelineModel,
    store: str,
    quarantine_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    wait: bool = True,
    cycles_dir: str | None = None,
):
    """Score arriving forecasts and keep one prediction per city and day.

    ``model`` is loaded once by the caller, before the stream starts.  Each
    micro-batch changes the store in one commit, which also notes the batch: one that
    is replayed after a stop changes nothing.  With a ``trigger`` that never ends, such as
    ``{"processingTime": "120 seconds"}``, pass ``wait=False``: the running query comes back, which the
    caller can watch and stop.  ``cycles_dir`` is where each cycle is logged, see ``epiflow.streaming.cycles``.
    """
    spark = docs.sparkSession
    if cycles_dir:
        make_folder(spark, cycles_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        started, seen = time.time(), Observation()
        batch = batch.persist()
        try:
            counts = F.count(F.lit(1)).alias("n_docs"), F.count("reason").alias("n_rejected")
            rejected = with_reason(batch).observe(seen, *counts).filter(F.col("reason").isNotNull())
            _write_batch_folder(rejected.select("doc_id", "city", "reason"), quarantine_dir, batch_id)
            scored = score_features(model, forecast_features(batch))
            n_new = upsert_predictions(spark, store, scored_to_store_rows(scored), checkpoint, batch_id)
            if cycles_dir and seen.get["n_docs"]:
                write_cycle(spark, cycles_dir, batch_id, started, seen.get["n_docs"], seen.get["n_rejected"], n_new)
        finally:
            batch.unpersist()

    return _run(docs, handle, checkpoint, trigger or {"availableNow": True}, wait)
