"""The predictions store: one row per city and prediction day.

Rows lie in Parquet files by ``wkfrstday`` (the day of the poll) and ``version``. A small commit file
lists the version of each day that counts, and the highest index given so far. An upsert reads only the
days that its batch touches, merges the batch in (newest poll wins, stored rows keep their ``index``, new
keys get indexes above every stored one), writes the merged days as new versions and then publishes one
commit. Readers see all of a batch or none of it, and a writer that is stopped before the commit has changed
nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.operators.forecast import FORECAST_MEASURES
from epiflow.sources.versions import Versions
from epiflow.workspace import note_written

KEY = ["city", "wkfrstday"]
VALUE_COLUMNS = FORECAST_MEASURES + ["num_cases", "polled_at"]
PREDICTION_COLUMNS = ["index", "city", "wkfrstday"] + VALUE_COLUMNS

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("index", T.LongType(), False),
        T.StructField("city", T.StringType(), False),
        T.StructField("wkfrstday", T.DateType(), False),
        *[T.StructField(m, T.DoubleType(), False) for m in FORECAST_MEASURES],
        T.StructField("num_cases", T.DoubleType(), False),
        T.StructField("polled_at", T.TimestampNTZType(), False),
    ]
)


def create_prediction_store(spark: SparkSession, database: str, table: str, location: str, database_location: str) -> str:
    """Create the database and the store when absent; existing rows are kept.

    ``<table>_states`` is the table of all files, partitioned by day and version, and
    ``<table>_commits`` that of the commits. The view ``<table>`` joins them to the current rows, for SQL.
    Returns the qualified name of the view, by which the functions here find the store.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{database_location}'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in PREDICTION_SCHEMA.fields if f.name != "wkfrstday")
    name = f"{database}.{table}"
    if spark.catalog.tableExists(name):
        return name
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name}_states ({columns}, wkfrstday DATE, version STRING) USING parquet "
        f"PARTITIONED BY (wkfrstday, version) LOCATION '{location}/days'"
    )
    if _versions(spark, location)[1]["days"]:
        spark.sql(f"ALTER TABLE {name}_states RECOVER PARTITIONS")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name}_commits (number BIGINT, highest_index BIGINT, "
        f"days ARRAY<STRUCT<wkfrstday: DATE, version: STRING>>) USING json LOCATION '{location}/commits'"
    )
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {', '.join(f'`{c}`' for c in PREDICTION_COLUMNS)} FROM {name}_states "
        f"JOIN (SELECT inline(max_by(days, number)) FROM {name}_commits) USING (wkfrstday, version)"
    )
    return name


def _location(spark: SparkSession, name: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}_states").where("col_name = 'Location'").first()
    return described["data_type"].removesuffix("/days")


def _versions(spark: SparkSession, location: str) -> tuple[Versions, dict]:
    versions = Versions(spark, f"{location}/commits")
    return versions, {"highest_index": 0, "days": [], "batches": {}} | versions.latest()


def _folder(location: str, day: dict) -> str:
    return f"{location}/days/wkfrstday={day['wkfrstday']}/version={day['version']}"


def _read_days(spark: SparkSession, location: str, days: list[dict]) -> DataFrame:
    if not days:
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    stored = T.StructType([f for f in PREDICTION_SCHEMA.fields if f.name != "wkfrstday"] + [PREDICTION_SCHEMA["wkfrstday"]])
    files = spark.read.schema(stored).option("basePath", f"{location}/days").parquet(*[_folder(location, d) for d in days])
    return files.select(*PREDICTION_COLUMNS)


def read_store(spark: SparkSession, name: str) -> DataFrame:
    """The store's rows as of the latest commit."""
    location = _location(spark, name)
    return _read_days(spark, location, _versions(spark, location)[1]["days"])


def require_not_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fail the job when a stored column holds a NULL (Parquet ignores NOT NULL)."""
    columns = df.columns if columns is None else columns
    return df.select(
        *[
            F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in stored column {c}"))).otherwise(F.col(c)).alias(c)
            if c in columns
            else F.col(c)
            for c in df.columns
        ]
    )


def latest_per_key(batch: DataFrame) -> DataFrame:
    """Per city and day, the batch row with the latest ``polled_at``.

    ``max_by`` is an aggregate, so it combines map-side like ``max``.
    """
    vals = F.max_by(F.struct(*[F.col(c) for c in VALUE_COLUMNS]), F.col("polled_at")).alias("v")
    return batch.groupBy(*KEY).agg(vals).select(*KEY, *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS])


def merge_predictions(stored: DataFrame, batch: DataFrame, first_index: dict[dt.date, int]) -> DataFrame:
    """Merge a de-duplicated batch into the stored rows of the same days.

    Matched keys take the batch's values unless the stored poll is newer and
    keep their ``index``; unmatched stored rows stay as they are. The new keys of
    each day are numbered by city from its ``first_index`` on.
    """
    s = stored.select(*[F.col(c).alias(f"s_{c}") if c not in KEY else F.col(c) for c in PREDICTION_COLUMNS])
    b = batch.select(*KEY, *[F.col(c).alias(f"b_{c}") for c in VALUE_COLUMNS])
    take_batch = F.col("b_polled_at").isNotNull() & (
        F.col("s_polled_at").isNull() | (F.col("b_polled_at") >= F.col("s_polled_at"))
    )
    place = F.row_number().over(Window.partitionBy("wkfrstday", F.col("s_index").isNull()).orderBy("city"))
    first = F.create_map(*[F.lit(v) for pair in first_index.items() for v in pair])[F.col("wkfrstday")]
    return s.join(b, KEY, "full_outer").select(
        F.coalesce(F.col("s_index"), (first + place - 1).cast("bigint")).alias("index"),
        *KEY,
        *[F.when(take_batch, F.col(f"b_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in VALUE_COLUMNS],
    )


def upsert_predictions(spark: SparkSession, name: str, batch: DataFrame, source: str = "", batch_id: int | None = None) -> int:
    """Merge ``batch`` (city, wkfrstday, measures, num_cases, polled_at) into the store in one commit.

    Only the days present in the batch are read and written; all others stay untouched. The touched
    days with their numbers of rows are the only thing brought to the driver. A batch of a stream is
    told by ``source`` and ``batch_id``: when it comes again after its commit, nothing is written.
    Returns the number of new rows.
    """
    location = _location(spark, name)
    versions, state = _versions(spark, location)
    last = state["batches"].get(source, {"batch_id": -1})
    if batch_id is not None and batch_id <= last["batch_id"]:
        return last["n_new"] if batch_id == last["batch_id"] else 0
    dedup = latest_per_key(batch).persist()
    try:
        touched = sorted(dedup.groupBy("wkfrstday").count().collect())
        first_index, following = {}, state["highest_index"] + 1
        for day, rows in touched:
            first_index[day] = following
            following += rows
        old = [d for d in state["days"] if dt.date.fromisoformat(d["wkfrstday"]) in first_index]
        n_new, highest, version = 0, state["highest_index"], uuid.uuid4().hex
        if touched:
            merged = merge_predictions(_read_days(spark, location, old), dedup, first_index)
            n_new, highest = _write_days(name, merged, version, highest)
    finally:
        dedup.unpersist()
    new = [{"wkfrstday": day.isoformat(), "version": version} for day in first_index]
    state = {**state, "highest_index": highest, "days": [d for d in state["days"] if d not in old] + new}
    if batch_id is not None:
        state["batches"] = {**state["batches"], source: {"batch_id": batch_id, "n_new": n_new}}
    _commit(spark, name, location, versions, state, new, old)
    return n_new


def _write_days(name: str, rows: DataFrame, version: str, highest: int) -> tuple[int, int]:
    """Write whole days as a new version; returns how many rows have an index above ``highest``, and the new highest."""
    seen = Observation()
    rows = require_not_null(rows).observe(seen, F.count_if(F.col("index") > highest).alias("n_new"), F.max("index").alias("highest"))
    columns = rows.sparkSession.table(f"{name}_states").columns
    rows.withColumn("version", F.lit(version)).select(*columns).write.insertInto(f"{name}_states")
    found = seen.get
    return found["n_new"], max(highest, found["highest"] or 0)


def _commit(spark: SparkSession, name: str, location: str, versions: Versions, state: dict, new: list[dict], old: list[dict]) -> None:
    for day in new:
        note_written(_folder(location, day))
    versions.publish(state, [_folder(location, d) for d in old])
    spark.catalog.refreshTable(f"{name}_states")
    spark.catalog.refreshTable(f"{name}_commits")


def seed_store(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Load rows that already have an index into an empty store."""
    location = _location(spark, name)
    versions, state = _versions(spark, location)
    if state["days"]:
        raise ValueError(f"{name} holds rows already")
    version = uuid.uuid4().hex
    days = [{"wkfrstday": r[0].isoformat(), "version": version} for r in rows.select("wkfrstday").distinct().collect()]
    _, highest = _write_days(name, rows.select(*PREDICTION_COLUMNS), version, 0)
    _commit(spark, name, location, versions, {**state, "highest_index": highest, "days": days}, days, [])


def scored_to_store_rows(scored: DataFrame) -> DataFrame:
    """Scored forecast rows (city, polled_at, measures, num_cases) keyed by poll day.

    ``polled_at`` has no time zone (UTC wall clock), so its date does not
    depend on the session time zone.
    """
    return scored.select(
        "city",
        F.to_date(F.col("polled_at")).alias("wkfrstday"),
        *FORECAST_MEASURES,
        F.col("num_cases").cast("double").alias("num_cases"),
        "polled_at",
    )
