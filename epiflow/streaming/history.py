"""Keep the published city-week history current while notification and weather files arrive.

Each micro-batch is reduced to sums per city-week and merged into those of all earlier batches, so a
line is parsed once, and a late one corrects the week it belongs to. The merged sums are stored under
the batch's number: a batch that is replayed after a stop finds them and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.operators.notifications import clean_notifications
from epiflow.operators.weather import WEATHER_MEASURES, clean_weather_readings
from epiflow.plans.panel import PANEL_COLUMNS, PANEL_KEYS, union_panels
from epiflow.sources.catalog import HISTORY_SCHEMA
from epiflow.sources.versions import current_folder, publish_folder
from epiflow.workspace import remove_own

LINE_SCHEMA = "file_name string, line_no long, line string"
MEANS = ["avg_temp_K", "dew_pt_temp_K", "rel_hum_pct", "avg_temp_C"]
COUNTS = ["num_cases", "n_readings", "n_undefined"]


def line_stream(spark: SparkSession, weather_path: str, notification_path: str, max_files: int | None = None) -> DataFrame:
    """Both kinds of lines as one stream; ``is_weather`` tells them apart. Paths may hold wildcards."""
    reader = spark.readStream.schema(LINE_SCHEMA).options(**({"maxFilesPerTrigger": max_files} if max_files else {}))
    weather, notifications = reader.parquet(weather_path), reader.parquet(notification_path)
    return weather.withColumn("is_weather", F.lit(True)).unionByName(notifications.withColumn("is_weather", F.lit(False)))


def _merged(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*PANEL_KEYS).agg(
        *[F.sum(c).alias(c) for c in COUNTS + MEANS], F.max("max_temp_K").alias("max_temp_K"), F.min("min_temp_K").alias("min_temp_K")
    )


def weekly_sums(lines: DataFrame) -> DataFrame:
    """What the lines of a batch add to each city-week."""
    readings = clean_weather_readings(lines.where("is_weather"), with_origin=False).select(
        *PANEL_KEYS, *WEATHER_MEASURES, F.lit(1).alias("n_readings"), F.col("dew_pt_temp_K").isNull().cast("int").alias("n_undefined")
    )
    cases = clean_notifications(lines.where("NOT is_weather"), with_origin=False).select(*PANEL_KEYS, F.lit(1).alias("num_cases"))
    return _merged(readings.unionByName(cases, allowMissingColumns=True))


def panel_from_sums(sums: DataFrame) -> DataFrame:
    """The surveillance panel: weeks that have both notifications and weather."""
    means = {m: F.col(m) / F.col("n_readings") for m in MEANS}
    means["dew_pt_temp_K"] = F.when(F.col("n_undefined") == 0, means["dew_pt_temp_K"])
    return sums.where("num_cases > 0 AND n_readings > 0").withColumns(means).select(*PANEL_COLUMNS)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete history under ``folder``, partitioned by year."""
    path = current_folder(spark, f"{folder}/published")
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_SCHEMA.names)


def start_history_stream(lines: DataFrame, curated: DataFrame, folder: str, trigger: dict | None = None, wait: bool = True):
    """Publish the history anew under ``folder`` after each batch of ``lines`` (see ``line_stream``).

    ``curated`` is the panel of the curated source. Starting again with the same folder resumes. Of
    the tables that this run wrote, the last two versions are kept, so that readers can finish.
    """
    spark = lines.sparkSession
    versions: list[list[str]] = []

    def take_in(batch: DataFrame, batch_id: int) -> None:
        sums_path = current_folder(spark, f"{folder}/sums/{batch_id}")
        if not sums_path:
            sums = weekly_sums(batch)
            if batch_id > 0:
                earlier = current_folder(spark, f"{folder}/sums/{batch_id - 1}")
                if not earlier:
                    raise FileNotFoundError(f"{folder} no longer holds the sums of batch {batch_id - 1}; start anew in another folder")
                sums = _merged(sums.unionByName(spark.read.schema(sums.schema).parquet(earlier)))
            sums_path = publish_folder(spark, f"{folder}/sums/{batch_id}", lambda p: sums.coalesce(1).write.parquet(p))
        history = union_panels(curated, panel_from_sums(spark.read.parquet(sums_path)))
        published = publish_folder(
            spark, f"{folder}/published", lambda p: history.repartition("year").write.partitionBy("year").parquet(p)
        )
        versions.append([sums_path, published])
        if len(versions) > 2:
            for path in versions.pop(0):
                remove_own(spark, path)

    query = lines.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{folder}/progress")
    query = query.trigger(**(trigger or {"availableNow": True})).start()
    if wait:
        query.awaitTermination()
    return query
