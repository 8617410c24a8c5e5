"""The model's training matrix and feature vectors.

Five fixed city indicators (Salvador, unknown and NULL cities are all zeros),
six weather measures and the case count.  Year, week and city are not
features.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.functions.cities import INDICATOR_COLUMNS, city_indicators
from epiflow.operators.weather import WEATHER_MEASURES

FEATURE_COLUMNS = INDICATOR_COLUMNS + WEATHER_MEASURES
LABEL_COLUMN = "num_cases"
MATRIX_COLUMNS = FEATURE_COLUMNS + [LABEL_COLUMN]

MATRIX_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in INDICATOR_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in WEATHER_MEASURES]
    + [T.StructField(LABEL_COLUMN, T.LongType())]
)


def encode_cities(df: DataFrame, city_col: str = "city") -> list:
    return city_indicators(F.col(city_col))


def training_matrix(history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Indicators, measures and label; rows with a NULL or NaN value are dropped.

    ``keep`` names history columns to carry along; they may be NULL.
    """
    m = history.select(
        *keep,
        *encode_cities(history),
        *[F.col(c).cast("double").alias(c) for c in WEATHER_MEASURES],
        F.col("num_cases").cast("bigint").alias(LABEL_COLUMN),
    )
    ok = F.lit(True)
    for c in WEATHER_MEASURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    ok = ok & F.col(LABEL_COLUMN).isNotNull()
    return m.filter(ok)


def feature_assembler(output_col: str = "features") -> VectorAssembler:
    """The fixed 11-slot feature vector: indicators, then measures."""
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol=output_col, handleInvalid="error")


def feature_vectors(matrix: DataFrame) -> DataFrame:
    """Each row as its 11-double feature array and a double label."""
    v = feature_assembler().transform(matrix)
    return v.select(vector_to_array("features").alias("features"), F.col(LABEL_COLUMN).cast("double").alias("label"))


def holdout_split(matrix: DataFrame, seed: int, test_fraction: float = 0.2) -> DataFrame:
    """Each row once with ``split`` = 'train' or 'test', repeatable under ``seed``.

    The draw is a 64-bit hash of the row's values and the seed mapped to
    [0, 1), so it depends neither on partitioning nor on row order and a
    recomputed partition (after a lost executor) lands on the same sides.
    Identical rows land on the same side.
    """
    u = (F.xxhash64(*[F.col(c) for c in matrix.columns], F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(
        float(1 << 53)
    )
    return matrix.withColumn("split", F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train")))


def training_matrix_sql(history_sql: str) -> str:
    """Reference SQL (DuckDB dialect) of the matrix over a history query."""
    return f"""
SELECT CAST(coalesce(city = 'San Juan', false) AS INTEGER) AS city_San_Juan,
       CAST(coalesce(city = 'Iquitos', false) AS INTEGER) AS city_Iquitos,
       CAST(coalesce(city = 'Rio de Janeiro', false) AS INTEGER) AS city_Rio_de_Janeiro,
       CAST(coalesce(city = 'Brasilia', false) AS INTEGER) AS city_Brasilia,
       CAST(coalesce(city = 'Sao Paulo', false) AS INTEGER) AS city_Sao_Paulo,
       avg_temp_K, dew_pt_temp_K, max_temp_K, min_temp_K, rel_hum_pct, avg_temp_C, num_cases
FROM ({history_sql})
WHERE avg_temp_K IS NOT NULL AND NOT isnan(avg_temp_K) AND dew_pt_temp_K IS NOT NULL AND NOT isnan(dew_pt_temp_K)
  AND max_temp_K IS NOT NULL AND NOT isnan(max_temp_K) AND min_temp_K IS NOT NULL AND NOT isnan(min_temp_K)
  AND rel_hum_pct IS NOT NULL AND NOT isnan(rel_hum_pct) AND avg_temp_C IS NOT NULL AND NOT isnan(avg_temp_C)
  AND num_cases IS NOT NULL
"""


def feature_vectors_sql(matrix_sql: str) -> str:
    return f"""
SELECT [CAST(city_San_Juan AS DOUBLE), CAST(city_Iquitos AS DOUBLE), CAST(city_Rio_de_Janeiro AS DOUBLE),
        CAST(city_Brasilia AS DOUBLE), CAST(city_Sao_Paulo AS DOUBLE), avg_temp_K, dew_pt_temp_K, max_temp_K,
        min_temp_K, rel_hum_pct, avg_temp_C] AS features, CAST(num_cases AS DOUBLE) AS label
FROM ({matrix_sql})
"""
