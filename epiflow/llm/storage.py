"""Intermediate tables in the cluster's shared folder, and small schema helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.workspace import shared_dir


class Scratch:
    """A new folder under the shared checkpoint folder for the tables of one run.

    A written table cuts lineage: a lost executor costs a re-read, not a recomputation of
    everything before it. Tables that a later step has replaced can be dropped.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.path = f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a Parquet table of this run and return it read back."""
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this run saved and no longer reads."""
        if name in self._made:
            self._made.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` doesn't have yet (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
