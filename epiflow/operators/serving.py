"""Read-side views of the history and the predictions store.

These feed the dashboard: the history in time order, one year's slice and
per-city weekly series, the year selector's bounds, a day's predictions and
the map-ready prediction feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.functions.cities import city_dimension
from epiflow.functions.units import celsius_text, kelvin_to_celsius, marker_size, round_half_up_text, whole_cases
from epiflow.operators.ordering import with_position


def history_ordered(history: DataFrame) -> DataFrame:
    """City, year, week and cases in numeric time order, with a position.

    Sorted by year, week (as numbers, so 2 precedes 10), city (NULL last)
    and cases.
    """
    slim = history.select(
        "city",
        F.col("year").cast("int").alias("year"),
        F.col("week_of_year").cast("int").alias("week_of_year"),
        F.col("num_cases").cast("bigint").alias("num_cases"),
    )
    return with_position(slim, ["year", "week_of_year"], [F.col("city").asc_nulls_last(), "num_cases"])


def history_for_year(history: DataFrame, year: int, city: str | None = None) -> DataFrame:
    """The history rows of one year and, when given, one city (exact text)."""
    cond = F.col("year") == F.lit(year)
    if city is not None:
        cond = cond & (F.col("city") == F.lit(city))
    return history.filter(cond)


def city_week_series(history: DataFrame, year: int) -> DataFrame:
    """Per city, its weeks of ``year`` in order and the cases in the same order.

    A city-year holds at most one point per history row of that year, a
    bounded group, so the series is built with one sorted collect per city.
    """
    pts = history.filter((F.col("year") == F.lit(year)) & F.col("city").isNotNull())
    grouped = pts.groupBy("city").agg(
        F.sort_array(F.collect_list(F.struct(F.col("week_of_year").alias("w"), F.col("num_cases").alias("c")))).alias("s")
    )
    return grouped.select(
        "city",
        F.transform("s", lambda p: p["w"]).cast("array<int>").alias("weeks"),
        F.transform("s", lambda p: p["c"]).cast("array<bigint>").alias("cases"),
    )


def year_range(history: DataFrame) -> DataFrame:
    return history.agg(F.min("year").cast("int").alias("min_year"), F.max("year").cast("int").alias("max_year"))


def distinct_years(history: DataFrame) -> DataFrame:
    return history.select(F.col("year").cast("int").alias("year")).distinct()


def cities_in_year(history: DataFrame, year: int) -> DataFrame:
    return history.filter((F.col("year") == F.lit(year)) & F.col("city").isNotNull()).select("city").distinct()


def predictions_for_day(store: DataFrame, day: dt.date) -> DataFrame:
    """Every stored prediction for the week starting on ``day``.

    The filter is on the store's partition column, so only that day's files
    are read.
    """
    return store.filter(F.col("wkfrstday") == F.lit(day))


def live_prediction_feed(store: DataFrame, day: dt.date) -> DataFrame:
    """One day's predictions as map-ready rows.

    Coordinates come from the six-row city dimension (broadcast); other
    cities are dropped.  Temperatures are shown in Celsius, cases as a whole
    number, the marker size as ``10*log10(cases)`` (0 below one case), and a
    label text with two-decimal values rounded half up.
    """
    rows = predictions_for_day(store, day).join(F.broadcast(city_dimension(store.sparkSession)), "city", "inner")
    cases = whole_cases(F.col("num_cases"))
    rows = rows.select(
        "city",
        "lat",
        "long",
        cases.alias("cases"),
        kelvin_to_celsius(F.col("avg_temp_K")).alias("avg_C"),
        kelvin_to_celsius(F.col("max_temp_K")).alias("max_C"),
        kelvin_to_celsius(F.col("min_temp_K")).alias("min_C"),
        kelvin_to_celsius(F.col("dew_pt_temp_K")).alias("dew_C"),
        *[celsius_text(F.col(f"{k}_K")).alias(f"{k}_text") for k in ("avg_temp", "max_temp", "min_temp", "dew_pt_temp")],
        "rel_hum_pct",
        F.date_format(F.col("wkfrstday"), "MMM. dd, yyyy").alias("day_label"),
    )
    label = F.concat(
        F.col("city"),
        F.lit("<br>Predicted number of cases: "),
        F.col("cases").cast("string"),
        F.lit("<br><br>Weather Forecast:<br>Temperature: "),
        F.col("avg_temp_text"),
        F.lit("°C (average), "),
        F.col("max_temp_text"),
        F.lit("°C (max), "),
        F.col("min_temp_text"),
        F.lit("°C (min)<br>Dew Point: "),
        F.col("dew_pt_temp_text"),
        F.lit("°C<br>Relative Humidity: "),
        round_half_up_text(F.col("rel_hum_pct")),
        F.lit("%"),
    )
    return rows.select(
        "city",
        "lat",
        "long",
        "cases",
        marker_size(F.col("cases")).alias("size"),
        "avg_C",
        "max_C",
        "min_C",
        "dew_C",
        "rel_hum_pct",
        "day_label",
        label.alias("label"),
    )


def history_ordered_sql(history_sql: str) -> str:
    """Reference SQL (DuckDB dialect) of ``history_ordered`` over a history query."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY year, week_of_year, city NULLS LAST, num_cases) AS BIGINT) AS pos,
       city, year, week_of_year, num_cases
FROM ({history_sql})
"""


def history_for_year_sql(history_sql: str, year: int) -> str:
    return f"SELECT * FROM ({history_sql}) WHERE year = {int(year)}"


def city_week_series_sql(history_sql: str, year: int) -> str:
    return f"""
SELECT city, list(week_of_year ORDER BY week_of_year, num_cases) AS weeks,
       list(num_cases ORDER BY week_of_year, num_cases) AS cases
FROM ({history_sql}) WHERE year = {int(year)} AND city IS NOT NULL GROUP BY city
"""


def year_range_sql(history_sql: str) -> str:
    return f"SELECT CAST(min(year) AS INTEGER) AS min_year, CAST(max(year) AS INTEGER) AS max_year FROM ({history_sql})"


def distinct_years_sql(history_sql: str) -> str:
    return f"SELECT DISTINCT year FROM ({history_sql})"


def cities_in_year_sql(history_sql: str, year: int) -> str:
    return f"SELECT DISTINCT city FROM ({history_sql}) WHERE year = {int(year)} AND city IS NOT NULL"


def predictions_for_day_sql(day) -> str:
    return f"SELECT * FROM stored_predictions WHERE wkfrstday = DATE '{day.isoformat()}'"


def live_prediction_feed_sql(day) -> str:
    """Reference SQL of the map feed; two-decimal texts rounded half up via DECIMAL."""

    def txt(x: str) -> str:
        return f"CAST(CAST(round(CAST({x} AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2)) AS VARCHAR)"

    def celsius(kelvin: str) -> str:
        return txt(f"CAST({kelvin} AS DECIMAL(28, 10)) - CAST('273.15' AS DECIMAL(28, 10))")

    return f"""
SELECT city, lat, long, cases, CASE WHEN cases >= 1 THEN 10 * log10(cases) ELSE 0.0 END AS size,
       avg_C, max_C, min_C, dew_C, rel_hum_pct, strftime(wkfrstday, '%b. %d, %Y') AS day_label,
       city || '<br>Predicted number of cases: ' || CAST(cases AS VARCHAR)
         || '<br><br>Weather Forecast:<br>Temperature: ' || {celsius('p_avg')} || '°C (average), '
         || {celsius('p_max')} || '°C (max), ' || {celsius('p_min')} || '°C (min)<br>Dew Point: '
         || {celsius('p_dew')} || '°C<br>Relative Humidity: ' || {txt('rel_hum_pct')} || '%' AS label
FROM (
  SELECT p.city, c.lat, c.long, p.wkfrstday,
         CASE WHEN p.num_cases < 0 THEN 0 ELSE CAST(trunc(p.num_cases) AS BIGINT) END AS cases,
         p.avg_temp_K - 273.15 AS avg_C, p.max_temp_K - 273.15 AS max_C, p.min_temp_K - 273.15 AS min_C,
         p.dew_pt_temp_K - 273.15 AS dew_C, p.rel_hum_pct,
         p.avg_temp_K AS p_avg, p.max_temp_K AS p_max, p.min_temp_K AS p_min, p.dew_pt_temp_K AS p_dew
  FROM stored_predictions p
  JOIN (SELECT city, CAST(lat AS DOUBLE) AS lat, CAST(long AS DOUBLE) AS long
        FROM (VALUES ('San Juan', 18.4374, -66.0045), ('Iquitos', -3.7847, -73.3086),
                     ('Rio de Janeiro', -22.9111, -43.1649), ('Brasilia', -15.8697, -47.9172),
                     ('Sao Paulo', -23.6273, -46.6566), ('Salvador', -12.9111, -38.3312)) v(city, lat, long)) c
    ON p.city = c.city
  WHERE p.wkfrstday = DATE '{day.isoformat()}'
)
"""
