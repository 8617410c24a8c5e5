"""Headerless CSV outputs and catalog tables defined over them.

The history and the training matrix are published as comma-separated text
without a header, replacing the previous output, and the history is exposed
as a SQL table defined over those files.  The table is external (it has a
``LOCATION``), so dropping and recreating it never touches the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTORY_TABLE = "dengue_history"

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("avg_temp_K", T.DoubleType()),
        T.StructField("dew_pt_temp_K", T.DoubleType()),
        T.StructField("max_temp_K", T.DoubleType()),
        T.StructField("min_temp_K", T.DoubleType()),
        T.StructField("rel_hum_pct", T.DoubleType()),
        T.StructField("avg_temp_C", T.DoubleType()),
        T.StructField("num_cases", T.LongType()),
    ]
)

# The text layout of the published files: comma separator, double-quote
# quoting, backslash escape.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": "\\"}


def write_csv_overwrite(df: DataFrame, path: str) -> None:
    """Replace the directory ``path`` with ``df`` as headerless CSV."""
    df.write.mode("overwrite").options(header=False, **CSV_OPTIONS).csv(path)


def read_strict_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless CSV in which every value must be there and parse as its type.

    Each row is checked in a filter over all columns. So a bad value fails every action, also one that
    needs no column, like a count, or only others.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    rows = spark.read.schema(text).options(mode="FAILFAST", header=False, **CSV_OPTIONS).csv(path)
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    faults = [F.when(value.isNull(), F.concat(F.lit(f"{name}: "), F.coalesce(name, F.lit("nothing")))) for name, value in typed.items()]
    fault = F.coalesce(*faults)
    checked = rows.filter(F.when(fault.isNull(), True).otherwise(F.raise_error(F.concat(F.lit("bad value in column "), fault)).cast("boolean")))
    return checked.select(*[value.alias(name) for name, value in typed.items()])


def _ddl(schema: T.StructType, all_text: bool) -> str:
    cols = [f"`{f.name}` {'STRING' if all_text else f.dataType.simpleString().upper()}" for f in schema.fields]
    return ", ".join(cols)


def register_csv_table(
    spark: SparkSession, name: str, path: str, schema: T.StructType, all_text: bool = False
) -> DataFrame:
    """Drop ``name`` if present and recreate it over the CSV files at ``path``.

    With ``all_text`` every column is declared STRING, as the original
    catalog did; otherwise the schema's types are used.
    """
    opts = ", ".join(f"'{k}' '{v.replace(chr(92), chr(92) * 2)}'" for k, v in CSV_OPTIONS.items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(schema, all_text)}) USING csv "
        f"OPTIONS ({opts}, 'header' 'false') LOCATION '{path}'"
    )
    return spark.table(name)
