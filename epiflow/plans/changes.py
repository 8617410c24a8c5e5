"""What the latest arrival files changed in the surveillance panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.functions.cities import GEOCODE_CITY, STATION_CITY, lookup
from epiflow.operators.notifications import counted
from epiflow.operators.weather import WEATHER_MEASURES, readings, weekly_measures
from epiflow.plans.panel import PANEL_KEYS, SURVEILLANCE_PANEL_SQL

#: Measures that differ by no more than this are equal.
TOLERANCE = 1e-6
#: The arrival year of a file: the four digits between the first two underscores of its name.
ARRIVAL_YEAR = "^[^_]*_([0-9]{4})_"


def _arrival_year() -> Column:
    return F.regexp_extract("file_name", ARRIVAL_YEAR, 1).try_cast("int")


def weekly_panel_changes(weather_lines: DataFrame, notification_lines: DataFrame) -> DataFrame:
    """City-weeks that the files of the latest arrival year added to the panel or changed in it.

    The panel before and after comes from one pass over each table: every aggregate is computed
    over all lines and over those of earlier files.
    """
    files = weather_lines.select("file_name").unionByName(notification_lines.select("file_name"))
    latest = files.agg(F.max(_arrival_year())).scalar()

    def marked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("earlier", F.coalesce(_arrival_year() != latest, F.lit(True)))

    weather = marked(readings(weather_lines, lookup(F.col("station"), STATION_CITY), ("file_name",))).groupBy(*PANEL_KEYS).agg(
        F.bool_or("earlier").alias("had_weather"),
        *[m.alias(f"{name}_before") for name, m in weekly_measures(F.col("earlier")).items()],
        *[m.alias(f"{name}_after") for name, m in weekly_measures(F.lit(True)).items()],
    )
    cases = marked(counted(notification_lines, lookup(F.col("geocode"), GEOCODE_CITY), ("file_name",))).groupBy(*PANEL_KEYS).agg(
        F.count_if("earlier").alias("num_cases_before"), F.count("*").alias("num_cases_after")
    )
    both = weather.join(cases, PANEL_KEYS)
    existed = F.col("had_weather") & (F.col("num_cases_before") > 0)
    measures = ["num_cases", *WEATHER_MEASURES]
    both = both.select(
        *PANEL_KEYS,
        existed.alias("existed"),
        *[F.when(existed, F.col(f"{m}_before")).alias(f"{m}_before") for m in measures],
        *[f"{m}_after" for m in measures],
    )

    def differs(m: str) -> Column:
        before, after = F.col(f"{m}_before"), F.col(f"{m}_after")
        return F.coalesce(F.abs(before - after) > TOLERANCE, before.isNull() != after.isNull())

    changed = reduce(lambda a, b: a | b, map(differs, measures))
    change = F.when(~F.col("existed"), "added").when(changed, "changed")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        *PANEL_KEYS,
        "change",
        "num_cases_before",
        "num_cases_after",
        (F.col("num_cases_after") - F.coalesce("num_cases_before", F.lit(0))).alias("num_cases_change"),
        *[f"{m}_{side}" for m in WEATHER_MEASURES for side in ("before", "after")],
    )


def _earlier_panel_sql() -> str:
    sql = SURVEILLANCE_PANEL_SQL
    for table in ("weather_lines", "notification_lines"):
        earlier = f"(SELECT * FROM {table} WHERE coalesce(TRY_CAST(regexp_extract(file_name, '{ARRIVAL_YEAR}', 1) AS INTEGER) <> "
        sql = sql.replace(f"FROM {table}", f"FROM {earlier}(SELECT y FROM latest), true))")
    return sql


# Reference SQL (DuckDB dialect) over ``weather_lines`` and ``notification_lines``.
WEEKLY_PANEL_CHANGES_SQL = f"""
WITH latest AS (
  SELECT max(TRY_CAST(regexp_extract(file_name, '{ARRIVAL_YEAR}', 1) AS INTEGER)) AS y
  FROM (SELECT file_name FROM weather_lines UNION ALL SELECT file_name FROM notification_lines)
), a AS ({SURVEILLANCE_PANEL_SQL}), b AS ({_earlier_panel_sql()})
SELECT a.city, a.year, a.wkofyear, CASE WHEN b.city IS NULL THEN 'added' ELSE 'changed' END AS change,
  b.num_cases AS num_cases_before, a.num_cases AS num_cases_after, a.num_cases - coalesce(b.num_cases, 0) AS num_cases_change,
  {", ".join(f"b.{m} AS {m}_before, a.{m} AS {m}_after" for m in WEATHER_MEASURES)}
FROM a LEFT JOIN b ON a.city = b.city AND a.year = b.year AND a.wkofyear = b.wkofyear
WHERE b.city IS NULL OR a.num_cases <> b.num_cases
  OR {" OR ".join(f"coalesce(abs(a.{m} - b.{m}) > {TOLERANCE}, (a.{m} IS NULL) <> (b.{m} IS NULL))" for m in WEATHER_MEASURES)}
"""
