"""The weekly city panels and the unified history.

``surveillance_panel`` combines the Brazilian notifications and station
weather; ``curated_panel`` (in ``epiflow.operators.curated``) reads the
curated weekly source; ``history_rows`` is their bag union, the table every
model and dashboard feed is derived from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.operators.curated import CURATED_PANEL_SQL, curated_panel
from epiflow.operators.notifications import WEEKLY_CASE_COUNTS_SQL, clean_notifications, weekly_case_counts
from epiflow.operators.weather import WEATHER_MEASURES, WEEKLY_WEATHER_SQL, clean_weather_readings, weekly_weather

PANEL_KEYS = ["city", "year", "wkofyear"]
PANEL_COLUMNS = PANEL_KEYS + WEATHER_MEASURES + ["num_cases"]
HISTORY_COLUMNS = ["city", "year", "week_of_year"] + WEATHER_MEASURES + ["num_cases"]


def surveillance_panel(weather_lines: DataFrame, notification_lines: DataFrame) -> DataFrame:
    """Weekly case counts beside weekly weather, for city-weeks in both.

    Both sides are aggregated before the join, so repeated weather lines
    never multiply counts, and the join sees one row per city-week on each
    side: a few thousand rows however large the raw files grow, which adaptive
    execution broadcasts once it has measured them.  A week missing on either
    side is absent, not zero.  Notification weeks are epidemiological and
    weather weeks ISO; they are matched by number.
    """
    weather = weekly_weather(clean_weather_readings(weather_lines, with_origin=False))
    cases = weekly_case_counts(clean_notifications(notification_lines, with_origin=False))
    return weather.join(cases, PANEL_KEYS, "inner").select(*PANEL_COLUMNS)


def union_panels(curated: DataFrame, surveillance: DataFrame) -> DataFrame:
    """Bag union of two panels by column name; duplicates stay.

    The week column is renamed ``week_of_year`` and the count widened to
    BIGINT, the history's schema.
    """
    def norm(df: DataFrame) -> DataFrame:
        return df.select(
            F.col("city").cast("string").alias("city"),
            F.col("year").cast("int").alias("year"),
            F.col("wkofyear").cast("int").alias("week_of_year"),
            *[F.col(m).cast("double").alias(m) for m in WEATHER_MEASURES],
            F.col("num_cases").cast("bigint").alias("num_cases"),
        )

    return norm(curated).unionByName(norm(surveillance))


def history_rows(
    feature_lines: DataFrame, label_lines: DataFrame, weather_lines: DataFrame, notification_lines: DataFrame
) -> DataFrame:
    """The unified history: curated panel plus surveillance panel."""
    return union_panels(curated_panel(feature_lines, label_lines), surveillance_panel(weather_lines, notification_lines))


# Reference SQL (DuckDB dialect) of the flagship panel over the landed tables.
SURVEILLANCE_PANEL_SQL = f"""
SELECT w.city, w.year, w.wkofyear, w.avg_temp_K, w.dew_pt_temp_K, w.max_temp_K, w.min_temp_K,
       w.rel_hum_pct, w.avg_temp_C, c.num_cases
FROM ({WEEKLY_WEATHER_SQL}) w
JOIN ({WEEKLY_CASE_COUNTS_SQL}) c USING (city, year, wkofyear)
"""

UNIFIED_HISTORY_SQL = f"""
SELECT city, year, wkofyear AS week_of_year, avg_temp_K, dew_pt_temp_K, max_temp_K, min_temp_K,
       rel_hum_pct, avg_temp_C, CAST(num_cases AS BIGINT) AS num_cases
FROM ({CURATED_PANEL_SQL})
UNION ALL
SELECT city, year, wkofyear AS week_of_year, avg_temp_K, dew_pt_temp_K, max_temp_K, min_temp_K,
       rel_hum_pct, avg_temp_C, CAST(num_cases AS BIGINT) AS num_cases
FROM ({SURVEILLANCE_PANEL_SQL})
"""
