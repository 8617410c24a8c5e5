"""The modelled cities and the codes by which each source names them.

These are the reference data of the domain: six cities, the weather stations
and municipality geocodes of the four Brazilian ones, and the two city codes of
the curated weekly source.  Lookups are expressed as literal maps so that they
compile into the scan's projection (no join, no Python).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Airport weather stations of the tracked Brazilian cities, in city order.
STATION_CITY = {
    "SBRJ": "Rio de Janeiro",
    "SBBR": "Brasilia",
    "SBSP": "Sao Paulo",
    "SBSV": "Salvador",
}

# Municipality geocodes of the same four cities, in the same order.
GEOCODE_CITY = {
    "3304557": "Rio de Janeiro",
    "5300108": "Brasilia",
    "3550308": "Sao Paulo",
    "2927408": "Salvador",
}

# City codes of the curated weekly source.
CURATED_CODE_CITY = {
    "sj": "San Juan",
    "iq": "Iquitos",
}

# The six modelled cities with latitude and longitude, in indicator order.
CITY_COORDINATES = [
    ("San Juan", 18.4374, -66.0045),
    ("Iquitos", -3.7847, -73.3086),
    ("Rio de Janeiro", -22.9111, -43.1649),
    ("Brasilia", -15.8697, -47.9172),
    ("Sao Paulo", -23.6273, -46.6566),
    ("Salvador", -12.9111, -38.3312),
]

# Cities that get a 0/1 indicator; the last modelled city (Salvador) is the
# reference level and is encoded as all zeros, like any unknown city.
INDICATOR_CITIES = [name for name, _, _ in CITY_COORDINATES[:-1]]

MODELLED_CITIES = [name for name, _, _ in CITY_COORDINATES]


def indicator_name(city: str) -> str:
    """Column name of a city indicator: ``city_`` plus the name, spaces as underscores."""
    return "city_" + city.replace(" ", "_")


INDICATOR_COLUMNS = [indicator_name(c) for c in INDICATOR_CITIES]


def lookup(code: Column, mapping: dict[str, str]) -> Column:
    """Exact-text dictionary lookup; an unknown code (or NULL) gives NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), code)


def city_indicators(city: Column, levels: list[str] | None = None) -> list[Column]:
    """One INT 0/1 column per level, 1 when ``city`` equals it exactly."""
    levels = INDICATOR_CITIES if levels is None else levels
    return [
        F.when(city == F.lit(name), F.lit(1)).otherwise(F.lit(0)).cast("int").alias(indicator_name(name))
        for name in levels
    ]


CITY_DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType(), False),
        T.StructField("lat", T.DoubleType(), False),
        T.StructField("long", T.DoubleType(), False),
    ]
)


def city_dimension(spark: SparkSession) -> DataFrame:
    """The six-row city dimension (name, latitude, longitude).

    It has a fixed size, so joins against it are always broadcast.
    """
    return spark.createDataFrame(CITY_COORDINATES, CITY_DIMENSION_SCHEMA)
