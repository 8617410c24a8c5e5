"""Weather forecast documents: parsing, quarantine, daily rows and roll-up.

A forecast document is a weather-service response: JSON with a list of days
at ``daily.data``, today first, each day holding ``temperatureMax``,
``temperatureMin`` and ``dewPoint`` (Celsius) and ``humidity`` (a fraction).
Everything here is a per-row expression (a ``VARIANT`` value plus higher-order
array functions), so it needs no shuffle and runs unchanged on a batch or a
stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.functions.cities import MODELLED_CITIES, city_indicators
from epiflow.functions.units import KELVIN_OFFSET

DAY_FIELDS = ["temperatureMax", "temperatureMin", "dewPoint", "humidity"]

DOC_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("polled_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

FORECAST_MEASURES = ["avg_temp_K", "dew_pt_temp_K", "max_temp_K", "min_temp_K", "rel_hum_pct", "avg_temp_C"]


def parse_documents(docs: DataFrame) -> DataFrame:
    """Add ``days``: the list at ``daily.data``, NULL when the body is unreadable.

    The body must be valid JSON to the letter. It is parsed as the only element of a list, because text
    after a valid document would otherwise go unnoticed. Elements are typed one by one: whatever
    an element is, it leaves the others intact, and what isn't a number in it becomes NULL. The list comes out
    of a generator: as a plain expression, each of its many uses in later filters would parse the body again.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    listed = F.try_variant_get("_j", "$[0].daily.data", "array<variant>")
    single = F.size(F.try_variant_get("_j", "$", "array<variant>")) == 1
    numbers = F.transform(listed, lambda d: F.struct(*[F.try_variant_get(d, f"$.{n}", "double").alias(n) for n in DAY_FIELDS]))
    return docs.withColumn("_j", whole).select("*", F.explode(F.array(F.when(single, numbers))).alias("days")).drop("_j")


def future_days(days: Column) -> Column:
    """The days after today (element 0), however many there are."""
    return F.slice(days, 2, F.greatest(F.size(days), F.lit(1)))


def rejection_reason(days: Column, city: Column) -> Column:
    """Why a parsed document cannot be scored, or NULL when it can."""
    fut = future_days(days)
    incomplete = F.exists(fut, lambda d: reduce(lambda a, b: a | b, [d[n].isNull() for n in DAY_FIELDS]))
    return (
        F.when(days.isNull(), F.lit("unreadable"))
        .when(F.size(days) < F.lit(2), F.lit("no_future_day"))
        .when(incomplete, F.lit("missing_field"))
        .when(~city.isin(*MODELLED_CITIES), F.lit("unknown_city"))
    )


def with_reason(docs: DataFrame) -> DataFrame:
    p = parse_documents(docs)
    return p.withColumn("reason", rejection_reason(F.col("days"), F.col("city")))


def forecast_quarantine(docs: DataFrame) -> DataFrame:
    """Documents that cannot be scored, with the first reason that applies."""
    return with_reason(docs).filter(F.col("reason").isNotNull()).select("doc_id", "city", "reason")


def accepted(docs: DataFrame) -> DataFrame:
    return with_reason(docs).filter(F.col("reason").isNull()).drop("reason")


def forecast_days(docs: DataFrame) -> DataFrame:
    """One row per listed day of each readable document, today as index 0."""
    p = parse_documents(docs).filter(F.col("days").isNotNull())
    x = p.select("doc_id", F.posexplode("days").alias("day_index", "d"))
    return x.select(
        "doc_id",
        F.col("day_index").cast("int"),
        F.col("d.temperatureMax").alias("temperature_max"),
        F.col("d.temperatureMin").alias("temperature_min"),
        F.col("d.dewPoint").alias("dew_point"),
        F.col("d.humidity").alias("humidity"),
    )


def _mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)


def rollup_measures(days: Column) -> list[Column]:
    """The six model measures over the days after today.

    Mean temperature pools every maximum and minimum; extremes are the
    highest maximum and lowest minimum; humidity becomes a percentage.
    """
    fut = future_days(days)
    tmax = F.transform(fut, lambda d: d["temperatureMax"])
    tmin = F.transform(fut, lambda d: d["temperatureMin"])
    dew = F.transform(fut, lambda d: d["dewPoint"])
    hum = F.transform(fut, lambda d: d["humidity"])
    avg_c = _mean(F.concat(tmax, tmin))
    k = F.lit(KELVIN_OFFSET)
    return [
        (avg_c + k).alias("avg_temp_K"),
        (_mean(dew) + k).alias("dew_pt_temp_K"),
        (F.array_max(tmax) + k).alias("max_temp_K"),
        (F.array_min(tmin) + k).alias("min_temp_K"),
        (_mean(hum) * F.lit(100.0)).alias("rel_hum_pct"),
        avg_c.alias("avg_temp_C"),
    ]


def forecast_rollup(docs: DataFrame) -> DataFrame:
    """One row of six measures per accepted document."""
    a = accepted(docs)
    return a.select("doc_id", "city", "polled_at", *rollup_measures(F.col("days")))


def forecast_features(docs: DataFrame) -> DataFrame:
    """The model's 11 features per accepted document (indicators, then measures).

    Each row depends only on its own document, so the same function serves
    a batch and a stream.
    """
    a = accepted(docs)
    return a.select("doc_id", "city", "polled_at", *city_indicators(F.col("city")), *rollup_measures(F.col("days")))


def forecast_error_by_lead(docs: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts, per city and number of days ahead.

    What a day turned out to be is taken from the last poll of that day that describes it fully.
    Of several accepted documents of one city and poll, the one with the lowest id counts. Forecasts
    for days without an outcome are left out.
    """
    polls = accepted(docs).groupBy("city", "polled_at").agg(F.min_by("days", "doc_id").alias("days"))
    complete = reduce(lambda a, b: a & b, [F.col("days")[0][n].isNotNull() for n in DAY_FIELDS])
    outcomes = polls.where(complete).groupBy("city", F.to_date("polled_at").alias("day")).agg(
        F.max_by(F.col("days")[0], "polled_at").alias("outcome")
    )
    ahead = polls.select("city", "polled_at", F.posexplode("days").alias("lead_days", "forecast")).where("lead_days > 0")
    ahead = ahead.select("city", "lead_days", "forecast", F.date_add(F.to_date("polled_at"), F.col("lead_days")).alias("day"))

    def error(name: str) -> Column:
        return F.avg(F.abs(F.col("forecast")[name] - F.col("outcome")[name]))

    return ahead.join(outcomes, ["city", "day"]).groupBy("city", "lead_days").agg(
        F.count("*").alias("n_forecasts"),
        error("temperatureMax").alias("temp_max_mae"),
        error("temperatureMin").alias("temp_min_mae"),
        error("dewPoint").alias("dew_point_mae"),
        (error("humidity") * 100).alias("humidity_mae"),
    )


# Reference SQL (DuckDB dialect) over ``forecast_docs``: each document with its
# typed list of days (NULL when unreadable) and its rejection reason.
_DOCS_SQL = """
SELECT doc_id, city, polled_at, days,
  CASE WHEN days IS NULL THEN 'unreadable'
       WHEN len(days) < 2 THEN 'no_future_day'
       WHEN len(list_filter(days[2:], lambda d: d.tmax IS NULL OR d.tmin IS NULL OR d.dew IS NULL OR d.hum IS NULL)) > 0
            THEN 'missing_field'
       WHEN city NOT IN ('San Juan', 'Iquitos', 'Rio de Janeiro', 'Brasilia', 'Sao Paulo', 'Salvador')
            THEN 'unknown_city'
  END AS reason
FROM (
  SELECT doc_id, city, polled_at,
    CASE WHEN json_type(jb, '$.daily.data') = 'ARRAY' THEN
      list_transform(CAST(json_extract(jb, '$.daily.data') AS JSON[]), lambda e: {
        'tmax': TRY_CAST(json_extract_string(e, '$.temperatureMax') AS DOUBLE),
        'tmin': TRY_CAST(json_extract_string(e, '$.temperatureMin') AS DOUBLE),
        'dew': TRY_CAST(json_extract_string(e, '$.dewPoint') AS DOUBLE),
        'hum': TRY_CAST(json_extract_string(e, '$.humidity') AS DOUBLE)})
    END AS days
  FROM (SELECT doc_id, city, polled_at, CASE WHEN json_valid(body) THEN body END AS jb FROM forecast_docs)
)
"""

FORECAST_QUARANTINE_SQL = f"SELECT doc_id, city, reason FROM ({_DOCS_SQL}) WHERE reason IS NOT NULL"

FORECAST_DAYS_SQL = f"""
SELECT doc_id, CAST(i - 1 AS INTEGER) AS day_index, days[i].tmax AS temperature_max, days[i].tmin AS temperature_min,
       days[i].dew AS dew_point, days[i].hum AS humidity
FROM (SELECT doc_id, days, unnest(range(1, len(days) + 1)) AS i FROM ({_DOCS_SQL}) WHERE days IS NOT NULL)
"""

_ROLLUP_COLUMNS = """
  list_avg(list_concat(list_transform(days[2:], lambda d: d.tmax), list_transform(days[2:], lambda d: d.tmin))) + 273.15
      AS avg_temp_K,
  list_avg(list_transform(days[2:], lambda d: d.dew)) + 273.15 AS dew_pt_temp_K,
  list_max(list_transform(days[2:], lambda d: d.tmax)) + 273.15 AS max_temp_K,
  list_min(list_transform(days[2:], lambda d: d.tmin)) + 273.15 AS min_temp_K,
  list_avg(list_transform(days[2:], lambda d: d.hum)) * 100 AS rel_hum_pct,
  list_avg(list_concat(list_transform(days[2:], lambda d: d.tmax), list_transform(days[2:], lambda d: d.tmin))) AS avg_temp_C
"""

FORECAST_ROLLUP_SQL = f"""
SELECT doc_id, city, polled_at, {_ROLLUP_COLUMNS}
FROM ({_DOCS_SQL}) WHERE reason IS NULL
"""

STREAM_FORECAST_FEATURES_SQL = f"""
SELECT doc_id, city, polled_at,
  CAST(city = 'San Juan' AS INTEGER) AS city_San_Juan, CAST(city = 'Iquitos' AS INTEGER) AS city_Iquitos,
  CAST(city = 'Rio de Janeiro' AS INTEGER) AS city_Rio_de_Janeiro, CAST(city = 'Brasilia' AS INTEGER) AS city_Brasilia,
  CAST(city = 'Sao Paulo' AS INTEGER) AS city_Sao_Paulo, {_ROLLUP_COLUMNS}
FROM ({_DOCS_SQL}) WHERE reason IS NULL
"""

FORECAST_ERROR_BY_LEAD_SQL = f"""
WITH polls AS (
  SELECT city, polled_at, days FROM ({_DOCS_SQL}) WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY city, polled_at ORDER BY doc_id) = 1
), outcomes AS (
  SELECT city, CAST(polled_at AS DATE) AS day, days[1] AS o FROM polls
  WHERE days[1].tmax IS NOT NULL AND days[1].tmin IS NOT NULL AND days[1].dew IS NOT NULL AND days[1].hum IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city, day ORDER BY polled_at DESC) = 1
), ahead AS (
  SELECT city, CAST(i AS INTEGER) AS lead_days, days[i + 1] AS f, CAST(polled_at AS DATE) + CAST(i AS INTEGER) AS day
  FROM (SELECT *, unnest(range(1, len(days))) AS i FROM polls)
)
SELECT city, lead_days, count(*) AS n_forecasts, avg(abs(f.tmax - o.tmax)) AS temp_max_mae, avg(abs(f.tmin - o.tmin)) AS temp_min_mae,
  avg(abs(f.dew - o.dew)) AS dew_point_mae, avg(abs(f.hum - o.hum)) * 100 AS humidity_mae
FROM ahead JOIN outcomes USING (city, day)
GROUP BY city, lead_days
"""
