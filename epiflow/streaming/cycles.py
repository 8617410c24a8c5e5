"""The log of a live prediction stream: one row for each cycle that took in documents.

Each cycle writes its row under its batch number as its last step. A cycle that is repeated after a stop
replaces its row, and a restarted stream goes on numbering where it stopped. The log can be read while
the stream runs.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

CYCLE_SCHEMA = "started_at timestamp_ntz, seconds double, n_docs long, n_rejected long, n_new long"


def write_cycle(spark: SparkSession, folder: str, batch_id: int, started: float, n_docs: int, n_rejected: int, n_new: int) -> None:
    at = dt.datetime.fromtimestamp(started, dt.UTC).replace(tzinfo=None)
    row = spark.createDataFrame([(at, time.time() - started, n_docs, n_rejected, n_new)], CYCLE_SCHEMA)
    row.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """All cycles so far, numbered from 1, with the mean duration up to each.

    A log has one row per cycle, so it is small enough to be put in order by one task.
    """
    so_far = Window.orderBy("batch")
    rows = spark.read.schema(f"{CYCLE_SCHEMA}, batch long").parquet(folder)
    return rows.select(
        F.row_number().over(so_far).cast("long").alias("cycle"),
        "started_at",
        "seconds",
        F.avg("seconds").over(so_far).alias("avg_seconds"),
        "n_docs",
        "n_rejected",
        "n_new",
    )


def wait_for_documents(query: StreamingQuery, n_docs: int, seconds: float = 0.2) -> None:
    """Return as soon as the running ``query`` has taken in ``n_docs`` documents since it started.

    Unlike ``processAllAvailable``, this doesn't wait for the next cycle to find that nothing is left.
    """
    taken: dict[int, int] = {}
    while sum(taken.values()) < n_docs:
        if not query.isActive:
            raise query.exception() or RuntimeError("the stream was stopped before it had taken in all documents")
        taken |= {p.batchId: p.numInputRows for p in query.recentProgress}
        time.sleep(seconds)
