"""Station weather reports: parsing, quarantine and the weekly roll-up.

A weather line has at least 11 comma-separated fields: 0 minimum, 1 maximum
and 2 mean temperature (Celsius), 3 observation date, 5 relative humidity (%)
and 10 station code.  Lines of the tracked stations become typed readings with
ISO week keys; malformed lines are reported by ``weather_quarantine``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.functions.cities import STATION_CITY, lookup
from epiflow.functions.parsing import field, is_number_text, parse_double, parse_loose_date
from epiflow.functions.units import celsius_to_kelvin, dew_point_kelvin, iso_week, iso_week_year
from epiflow.sources.lines import data_lines, with_fields

MIN_FIELDS = 11
MIN_C, MAX_C, MEAN_C, DATE, HUMIDITY, STATION = 0, 1, 2, 3, 5, 10

WEATHER_MEASURES = ["avg_temp_K", "dew_pt_temp_K", "max_temp_K", "min_temp_K", "rel_hum_pct", "avg_temp_C"]


def _parsed(lines: DataFrame, origin: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    f = with_fields(data_lines(lines), keep=origin)
    return f.select(
        *origin,
        F.size("fields").alias("n_fields"),
        parse_double(field("fields", MIN_C)).alias("min_c"),
        parse_double(field("fields", MAX_C)).alias("max_c"),
        parse_double(field("fields", MEAN_C)).alias("mean_c"),
        parse_double(field("fields", HUMIDITY)).alias("hum"),
        parse_loose_date(field("fields", DATE)).alias("obs_date"),
        field("fields", STATION).alias("station"),
        *[is_number_text(field("fields", i)).alias(f"ok{i}") for i in (MIN_C, MAX_C, MEAN_C, HUMIDITY)],
    )


def weather_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed weather lines with the first reason that applies.

    ``field_count`` (fewer than 11 fields), ``bad_number`` (field 0, 1, 2 or 5
    empty or not a decimal number) or ``bad_date`` (field 3 not an existing
    year-month-day date).  Stations are not checked.
    """
    p = _parsed(lines)
    reason = (
        F.when(F.col("n_fields") < F.lit(MIN_FIELDS), F.lit("field_count"))
        .when(~(F.col("ok0") & F.col("ok1") & F.col("ok2") & F.col("ok5")), F.lit("bad_number"))
        .when(F.col("obs_date").isNull(), F.lit("bad_date"))
    )
    return p.select("file_name", "line_no", reason.alias("reason")).filter(F.col("reason").isNotNull())


def clean_weather_readings(
    lines: DataFrame, stations: dict[str, str] | None = None, with_origin: bool = True
) -> DataFrame:
    """Typed readings of the tracked stations, one per well-formed line.

    Repeated lines each give a row.  Temperatures are converted to Kelvin,
    the dew point comes from the Magnus formula (NULL when humidity <= 0) and
    the week keys are the ISO week-based year and ISO week of the date.
    Without ``with_origin`` the ``file_name`` and ``line_no`` columns are left
    out, so a roll-up reads only the line text.
    """
    origin = ("file_name", "line_no") if with_origin else ()
    return _clean(lines, stations, origin)


def _clean(lines: DataFrame, stations: dict[str, str] | None, origin: tuple[str, ...]) -> DataFrame:
    return readings(lines, lookup(F.col("station"), STATION_CITY if stations is None else stations), origin)


def readings(lines: DataFrame, city: Column, origin: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings of the well-formed lines whose ``city`` is not NULL.

    ``city`` is computed from the column ``station``; pass that column itself to
    get the readings of every station under its code.
    """
    p = _parsed(lines, origin).withColumn("city", city)
    kept = p.filter(
        (F.col("n_fields") >= F.lit(MIN_FIELDS))
        & F.col("city").isNotNull()
        & F.col("min_c").isNotNull()
        & F.col("max_c").isNotNull()
        & F.col("mean_c").isNotNull()
        & F.col("hum").isNotNull()
        & F.col("obs_date").isNotNull()
    )
    return kept.select(
        *origin,
        "city",
        "obs_date",
        iso_week_year(F.col("obs_date")).alias("year"),
        iso_week(F.col("obs_date")).alias("wkofyear"),
        celsius_to_kelvin(F.col("min_c")).alias("min_temp_K"),
        celsius_to_kelvin(F.col("max_c")).alias("max_temp_K"),
        celsius_to_kelvin(F.col("mean_c")).alias("avg_temp_K"),
        F.col("mean_c").alias("avg_temp_C"),
        F.col("hum").alias("rel_hum_pct"),
        dew_point_kelvin(F.col("mean_c"), F.col("hum")).alias("dew_pt_temp_K"),
    )


def weekly_weather(readings: DataFrame) -> DataFrame:
    """Per city and ISO week: means, extremes and the mean dew point.

    The dew point of a week is NULL as soon as one reading's is undefined, so
    a week with a day at 0% humidity keeps its row but cannot be used for
    training.  The aggregation is algebraic (partial sums and counts), so the
    shuffle carries one small row per key and map task, however skewed the
    stations are.
    """
    return readings.groupBy("city", "year", "wkofyear").agg(
        *[m.alias(name) for name, m in weekly_measures(F.lit(True)).items()]
    )


def weekly_measures(kept: Column) -> dict[str, Column]:
    """The aggregates of a week's measures over the readings that are ``kept``."""
    def of(name: str) -> Column:
        return F.when(kept, F.col(name))

    undefined = F.count_if(kept & F.col("dew_pt_temp_K").isNull())
    return {
        "avg_temp_K": F.avg(of("avg_temp_K")),
        "dew_pt_temp_K": F.when(undefined == 0, F.avg(of("dew_pt_temp_K"))),
        "max_temp_K": F.max(of("max_temp_K")),
        "min_temp_K": F.min(of("min_temp_K")),
        "rel_hum_pct": F.avg(of("rel_hum_pct")),
        "avg_temp_C": F.avg(of("avg_temp_C")),
    }


def station_weekly_coverage(lines: DataFrame, stations: dict[str, str] | None = None) -> DataFrame:
    """How many reports each weekly weather row rests on.

    Per city and ISO week of the kept readings: ``n_reports`` (every kept
    line), ``n_days`` (distinct observation days) and ``distinct_reports``
    (exact repeated lines counted once).  A week with few days or many
    repeats has a less reliable mean.
    """
    r = _clean(lines, stations, ("line",))
    texts = r.groupBy("city", "year", "wkofyear", "obs_date", "line").agg(F.count("*").alias("n"))
    days = texts.groupBy("city", "year", "wkofyear", "obs_date").agg(F.sum("n").alias("n"), F.count("*").alias("n_texts"))
    return days.groupBy("city", "year", "wkofyear").agg(
        F.sum("n").alias("n_reports"), F.count("*").alias("n_days"), F.sum("n_texts").alias("distinct_reports")
    )


# Reference SQL (DuckDB dialect) over the landed table ``weather_lines``,
# stating the same rules; the tests compare the operators with it.
WEATHER_READINGS_SQL = r"""
SELECT file_name, line_no, city, obs_date,
       CAST(isoyear(obs_date) AS INTEGER) AS year,
       CAST(weekofyear(obs_date) AS INTEGER) AS wkofyear,
       min_c + 273.15 AS min_temp_K, max_c + 273.15 AS max_temp_K, mean_c + 273.15 AS avg_temp_K,
       mean_c AS avg_temp_C, hum AS rel_hum_pct,
       CASE WHEN hum > 0 THEN 243.04 * g / (17.625 - g) + 273.15 END AS dew_pt_temp_K
FROM (
  SELECT *, CASE WHEN hum > 0 THEN ln(hum / 100) + 17.625 * mean_c / (243.04 + mean_c) END AS g
  FROM (
    SELECT file_name, line_no,
      CASE f[11] WHEN 'SBRJ' THEN 'Rio de Janeiro' WHEN 'SBBR' THEN 'Brasilia'
                 WHEN 'SBSP' THEN 'Sao Paulo' WHEN 'SBSV' THEN 'Salvador' END AS city,
      CASE WHEN regexp_matches(f[1], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[1] AS DOUBLE) END AS min_c,
      CASE WHEN regexp_matches(f[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[2] AS DOUBLE) END AS max_c,
      CASE WHEN regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[3] AS DOUBLE) END AS mean_c,
      CASE WHEN regexp_matches(f[6], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[6] AS DOUBLE) END AS hum,
      CASE WHEN regexp_matches(f[4], '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
           THEN CAST(try_strptime(f[4], '%Y-%m-%d') AS DATE) END AS obs_date
    FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM weather_lines WHERE line_no > 1)
    WHERE len(f) >= 11
  )
  WHERE city IS NOT NULL AND min_c IS NOT NULL AND max_c IS NOT NULL AND mean_c IS NOT NULL
    AND hum IS NOT NULL AND obs_date IS NOT NULL
)
"""

WEEKLY_WEATHER_SQL = f"""
SELECT city, year, wkofyear,
       avg(avg_temp_K) AS avg_temp_K,
       CASE WHEN count(*) = count(dew_pt_temp_K) THEN avg(dew_pt_temp_K) END AS dew_pt_temp_K,
       max(max_temp_K) AS max_temp_K, min(min_temp_K) AS min_temp_K,
       avg(rel_hum_pct) AS rel_hum_pct, avg(avg_temp_C) AS avg_temp_C
FROM ({WEATHER_READINGS_SQL})
GROUP BY city, year, wkofyear
"""

WEATHER_QUARANTINE_SQL = r"""
SELECT file_name, line_no,
  CASE WHEN len(f) < 11 THEN 'field_count'
       WHEN NOT (coalesce(regexp_matches(f[1], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false)
             AND coalesce(regexp_matches(f[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false)
             AND coalesce(regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false)
             AND coalesce(regexp_matches(f[6], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false)) THEN 'bad_number'
       WHEN NOT coalesce(regexp_matches(f[4], '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                         AND try_strptime(f[4], '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
  END AS reason
FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM weather_lines WHERE line_no > 1)
WHERE reason IS NOT NULL
"""

STATION_WEEKLY_COVERAGE_SQL = r"""
SELECT city, CAST(isoyear(obs_date) AS INTEGER) AS year, CAST(weekofyear(obs_date) AS INTEGER) AS wkofyear,
       CAST(count(*) AS BIGINT) AS n_reports, CAST(count(DISTINCT obs_date) AS BIGINT) AS n_days,
       CAST(count(DISTINCT line) AS BIGINT) AS distinct_reports
FROM (
  SELECT line,
    CASE f[11] WHEN 'SBRJ' THEN 'Rio de Janeiro' WHEN 'SBBR' THEN 'Brasilia'
               WHEN 'SBSP' THEN 'Sao Paulo' WHEN 'SBSV' THEN 'Salvador' END AS city,
    CASE WHEN regexp_matches(f[1], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[1] AS DOUBLE) END AS min_c,
    CASE WHEN regexp_matches(f[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[2] AS DOUBLE) END AS max_c,
    CASE WHEN regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[3] AS DOUBLE) END AS mean_c,
    CASE WHEN regexp_matches(f[6], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[6] AS DOUBLE) END AS hum,
    CASE WHEN regexp_matches(f[4], '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
         THEN CAST(try_strptime(f[4], '%Y-%m-%d') AS DATE) END AS obs_date
  FROM (SELECT line, string_split(line, ',') AS f FROM weather_lines WHERE line_no > 1)
  WHERE len(f) >= 11
)
WHERE city IS NOT NULL AND min_c IS NOT NULL AND max_c IS NOT NULL AND mean_c IS NOT NULL
  AND hum IS NOT NULL AND obs_date IS NOT NULL
GROUP BY ALL
"""
