"""Publishing a table to a relational database over JDBC.

Outside readers of the predictions get a snapshot copy in a relational
database: the whole table replaces the previous content of the target table
(truncated, so its definition and grants stay), and is read back to confirm
what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_snapshot(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Replace ``table`` at ``url`` with the rows of ``df`` and read it back."""
    props = dict(properties or {})
    df.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=props)
    back = df.sparkSession.read.jdbc(url, table, properties=props)
    return back.select(*[back[c].cast(df.schema[c].dataType).alias(c) for c in df.columns])
