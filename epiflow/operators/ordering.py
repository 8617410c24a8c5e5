"""Ordered outputs with an explicit position column.

A DataFrame has no order of its own, so a sorted report carries a 1-based
``pos``.  A window ``row_number()`` without a partition would pull every row
into one task; instead rows are numbered within each leading key (a week or a
day), and a running sum of the rows per key, one row for each, turns these into
global positions.  Neither part depends on how a sort was partitioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.workspace import computed_once


def with_position(df: DataFrame, keys: list[str], rest: list[Column | str], name: str = "pos") -> DataFrame:
    """``df`` plus ``name``: the 1-based position of each row by ``keys``, then ``rest``.

    ``keys`` are columns with far fewer distinct values than there are rows.
    Rows that tie take consecutive positions in some order.
    """
    counts = df.groupBy(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)]).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(*[f"_key_{i}" for i in range(len(keys))]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    own = df.withColumn("_own", F.row_number().over(Window.partitionBy(*keys).orderBy(*rest)))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)])
    position = (F.col("_before") + F.col("_own")).cast("bigint").alias(name)
    return own.join(offsets, same).select(position, *df.columns)


def with_range_position(df: DataFrame, order: list[Column | str], name: str = "pos") -> DataFrame:
    """``df`` plus ``name``: the 1-based position of each row by ``order``, whatever the columns hold.

    Rows are dealt to tasks by ranges and numbered within each; the rows of all ranges before, one sum for
    each task, make the numbers global. So no key has to fit into one task. The numbered rows are written once, because
    ranges may fall differently when they are computed again.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    numbered = computed_once(ordered).withColumn("_range", F.shiftright("_id", 33))
    ranges = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    position = F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1) + 1
    return numbered.join(ranges.select("_range", before.alias("_before")), "_range").select(position.alias(name), *df.columns)
