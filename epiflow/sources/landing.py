"""Landing raw source files into a raw zone.

Each dataset gets its own folder, fully replaced on every landing.  Header
lines are removed and values are left untouched; every source file keeps its
own sub-folder (``file_name=...``) and its lines stay in file order.  The
curated features and labels are pasted side by side, line n beside line n.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.sources.lines import data_lines

MANIFEST_SCHEMA = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("n_lines", T.LongType())])


#: Lines of a file that one task writes.
LINES_PER_PART = 1_000_000


def paste_lines(left: DataFrame, right: DataFrame, file_name: str) -> DataFrame:
    """Line n of ``left`` + ',' + line n of ``right`` (headers removed).

    A side missing for some line contributes an empty part.
    """
    a = data_lines(left).select("line_no", F.col("line").alias("a"))
    b = data_lines(right).select("line_no", F.col("line").alias("b"))
    j = a.join(b, "line_no", "full_outer")
    return j.select(
        F.lit(file_name).alias("file_name"),
        "line_no",
        F.concat(F.coalesce("a", F.lit("")), F.lit(","), F.coalesce("b", F.lit(""))).alias("line"),
    )


def land_lines(lines: DataFrame, folder: str, block: int = LINES_PER_PART) -> int:
    """Write the lines under ``folder``, one sub-folder per source file, in line order; returns their number.

    Blocks of ``block`` lines of a file follow each other, and each goes to the task of its number. The
    numbers follow from the last line of each file, so the texts are read once: they are neither sampled to
    find ranges nor read back to count them. They are also shuffled once: the list of files is cached before
    the join is planned, so Spark knows its size and moves the lines only if that list is too large to send.
    """
    files = lines.groupBy("file_name").agg((F.floor(F.max("line_no") / block) + 1).cast("int").alias("_blocks"))
    before = F.sum("_blocks").over(Window.orderBy("file_name")) - F.col("_blocks")
    files = files.select("file_name", "_blocks", before.cast("int").alias("_before")).cache()
    parts = files.agg(F.sum("_blocks")).first()[0] or 1
    written = Observation()
    dealt = lines.join(files.drop("_blocks"), "file_name").observe(written, F.count(F.lit(1)).alias("n"))
    dealt = dealt.repartitionById(parts, (F.col("_before") + F.floor(F.col("line_no") / block)).cast("int"))
    ordered = dealt.sortWithinPartitions("file_name", "line_no").select("file_name", F.col("line").alias("value"))
    ordered.write.mode("overwrite").partitionBy("file_name").text(folder)
    files.unpersist()
    return written.get["n"]


def land_raw_zone(spark: SparkSession, datasets: dict[str, DataFrame], root: str) -> DataFrame:
    """Land each dataset's data lines under ``root/<dataset>``; return a manifest.

    ``datasets`` maps a dataset name to its landed lines (file_name, line_no,
    line), header lines still included.  The manifest counts the lines as they were written.
    """
    counts = [(name, land_lines(data_lines(lines), os.path.join(root, name))) for name, lines in datasets.items()]
    return spark.createDataFrame(counts, MANIFEST_SCHEMA)


# Reference SQL (DuckDB dialect): lines each landed dataset must hold.
LAND_RAW_ZONE_SQL = """
SELECT 'notifications' AS dataset, CAST(count(*) AS BIGINT) AS n_lines FROM notification_lines WHERE line_no > 1
UNION ALL SELECT 'weather', count(*) FROM weather_lines WHERE line_no > 1
UNION ALL SELECT 'stations', count(*) FROM station_lines WHERE line_no > 1
UNION ALL SELECT 'municipalities', count(*) FROM municipality_lines WHERE line_no > 1
UNION ALL SELECT 'curated', count(*) FROM (
  SELECT line_no FROM curated_feature_lines WHERE line_no > 1
  UNION SELECT line_no FROM curated_label_lines WHERE line_no > 1)
"""
