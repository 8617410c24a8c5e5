"""Landed text files as DataFrames of lines.

Each landed table holds one row per line of a source file: ``file_name``,
``line_no`` (1-based position in its file) and ``line`` (the text without
the line break).  Line 1 of every file is its header.  Reading through
Parquet lets Catalyst prune to the columns a job needs and push the
``line_no > 1`` header filter into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.functions.parsing import split_fields

NOTIFICATION_LINES = "notification_lines"
WEATHER_LINES = "weather_lines"
CURATED_FEATURE_LINES = "curated_feature_lines"
CURATED_LABEL_LINES = "curated_label_lines"
STATION_LINES = "station_lines"
MUNICIPALITY_LINES = "municipality_lines"
FORECAST_DOCS = "forecast_docs"
STORED_PREDICTIONS = "stored_predictions"


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def data_lines(lines: DataFrame) -> DataFrame:
    """The lines of every file except its header (line 1)."""
    return lines.filter(F.col("line_no") > F.lit(1))


def header_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") == F.lit(1))


def with_fields(lines: DataFrame, name: str = "fields", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """The ``keep`` columns plus the line split at every comma (no quoting rule).

    The split happens once per line.  With a plain projection Catalyst would
    substitute the split expression into every filter conjunct that reads a
    field, splitting each line once per field; passing the array through a
    one-element ``inline`` generator keeps it a single evaluated column.
    """
    row = F.struct(*[F.col(c) for c in keep], split_fields("line").alias(name))
    return lines.select(F.inline(F.array(row)))


def header_names(lines: DataFrame) -> list[str]:
    """Column names from the header line of a single-file landed table.

    Only the one header line reaches the driver.
    """
    first = header_lines(lines).orderBy("file_name").select("line").limit(1).collect()
    if not first:
        raise ValueError("the table has no header line")
    return first[0]["line"].split(",")
