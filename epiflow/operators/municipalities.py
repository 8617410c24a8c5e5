"""Weekly case counts of every municipality: outbreak zones, and a panel with the nearest station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.functions.parsing import field, parse_double
from epiflow.operators.notifications import counted, weekly_case_counts
from epiflow.operators.weather import WEATHER_MEASURES, readings, weekly_weather
from epiflow.sources.lines import data_lines, with_fields
from epiflow.workspace import computed_once

EARTH_RADIUS_KM = 6371.0
#: Fields of the municipality and of the station file, and where latitude and longitude are.
N_PLACE_FIELDS = 6
MUNICIPALITY_COORDINATES, STATION_COORDINATES = (3, 4), (2, 3)


def municipality_case_counts(notification_lines: DataFrame) -> DataFrame:
    """``geocode``, ``year``, ``wkofyear`` and ``num_cases`` of every geocode, listed or not."""
    return weekly_case_counts(counted(notification_lines, F.col("geocode"))).withColumnRenamed("city", "geocode")


def endemic_channel(notification_lines: DataFrame, municipality_lines: DataFrame) -> DataFrame:
    """Rate each municipality's weekly count against the same week of all earlier years.

    A count up to the lower quartile of those years is a ``success``, up to the median ``safety``, up
    to the upper quartile an ``alert``, and above it ``epidemic``; without earlier years it has no
    zone. The calendar holds the weeks in which any listed municipality has a case; in each of
    them, every municipality with a case at some time has a row, with zero cases if need be.
    """
    codes = with_fields(data_lines(municipality_lines), keep=()).select(field("fields", 0).alias("geocode")).where("geocode <> ''")
    counts = computed_once(municipality_case_counts(notification_lines).join(codes, "geocode", "left_semi"))
    calendar = counts.agg(F.collect_set(F.struct("year", "wkofyear"))).scalar()
    weeks = counts.select("geocode").distinct().select("geocode", F.inline(calendar))
    counts = weeks.join(counts, ["geocode", "year", "wkofyear"], "left").na.fill(0, ["num_cases"])
    earlier = "OVER (PARTITION BY geocode, wkofyear ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    rated = counts.select(
        "*",
        F.expr(f"CAST(count(*) {earlier} AS int)").alias("n_years"),
        F.expr(f"percentile(num_cases, array(0.25, 0.5, 0.75)) {earlier}").alias("q"),
    ).select("geocode", "year", "wkofyear", "num_cases", "n_years", *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])])
    zone = (
        F.when(F.col("n_years") == 0, None)
        .when(F.col("num_cases") <= F.col("q25"), "success")
        .when(F.col("num_cases") <= F.col("q50"), "safety")
        .when(F.col("num_cases") <= F.col("q75"), "alert")
        .otherwise("epidemic")
    )
    return rated.withColumn("zone", zone)


def _places(lines: DataFrame, coordinates: tuple[int, int]) -> DataFrame:
    """``code``, ``name``, ``lat`` and ``lon`` by the first usable line of each code."""
    lat, lon = (parse_double(field("fields", i)) for i in coordinates)
    rows = with_fields(data_lines(lines), keep=("line_no",)).where(F.size("fields") == N_PLACE_FIELDS)
    name = F.regexp_replace(field("fields", 1), '^"(.*)"$', "$1")
    rows = rows.select("line_no", field("fields", 0).alias("code"), name.alias("name"), lat.alias("lat"), lon.alias("lon"))
    rows = rows.where("lat IS NOT NULL AND lon IS NOT NULL")
    return rows.groupBy("code").agg(F.min_by(F.struct("name", "lat", "lon"), "line_no").alias("p")).select("code", "p.*")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere between two points in degrees (haversine)."""
    across = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    along = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), across + along)))


def national_panel(
    notification_lines: DataFrame, weather_lines: DataFrame, station_lines: DataFrame, municipality_lines: DataFrame
) -> DataFrame:
    """Weekly cases of every municipality beside the weather of its nearest reporting station.

    Only stations with a valid report are candidates; of equally near ones, the smallest code wins.
    The stations form one list, which each municipality searches, so no pairs are stored.
    """
    weather = computed_once(weekly_weather(readings(weather_lines, F.col("station")))).withColumnRenamed("city", "station")
    stations = _places(station_lines, STATION_COORDINATES).join(weather.select(F.col("station").alias("code")), "code", "left_semi")
    known = stations.agg(F.collect_list(F.struct("code", "lat", "lon"))).scalar()
    distances = F.transform(
        "stations", lambda s: F.struct(great_circle_km(F.col("lat"), F.col("lon"), s["lat"], s["lon"]).alias("distance_km"), s["code"].alias("station"))
    )
    places = _places(municipality_lines, MUNICIPALITY_COORDINATES).withColumn("stations", known)
    places = places.select(F.col("code").alias("geocode"), F.col("name").alias("city"), F.array_min(distances).alias("nearest"))
    cases = municipality_case_counts(notification_lines)
    panel = cases.join(places.select("geocode", "city", "nearest.*"), "geocode").join(weather, ["station", "year", "wkofyear"])
    return panel.select("geocode", "city", "station", "distance_km", "year", "wkofyear", *WEATHER_MEASURES, "num_cases")


_COUNTS_SQL = r"""
SELECT f[10] AS geocode, CAST(f[4] AS INTEGER) AS year, CAST(f[3] AS INTEGER) AS wkofyear, count(*) AS num_cases
FROM (SELECT string_split(line, ',') AS f FROM notification_lines WHERE line_no > 1)
WHERE len(f) = 12 AND regexp_matches(f[4], '^[+-]?[0-9]+$') AND regexp_matches(f[3], '^[+-]?[0-9]+$')
GROUP BY ALL
"""

# Reference SQL (DuckDB dialect) over ``notification_lines`` and ``municipality_lines``.
ENDEMIC_CHANNEL_SQL = f"""
WITH counts AS (
  SELECT * FROM ({_COUNTS_SQL})
  WHERE geocode <> '' AND geocode IN (SELECT string_split(line, ',')[1] FROM municipality_lines WHERE line_no > 1)
), grid AS (
  SELECT geocode, year, wkofyear, coalesce(num_cases, 0) AS num_cases
  FROM (SELECT DISTINCT geocode FROM counts) CROSS JOIN (SELECT DISTINCT year, wkofyear FROM counts)
  LEFT JOIN counts USING (geocode, year, wkofyear)
), rated AS (
  SELECT g.geocode, g.year, g.wkofyear, g.num_cases, CAST(count(e.year) AS INTEGER) AS n_years,
    quantile_cont(CAST(e.num_cases AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(e.num_cases AS DOUBLE), 0.5) AS q50,
    quantile_cont(CAST(e.num_cases AS DOUBLE), 0.75) AS q75
  FROM grid g LEFT JOIN grid e ON g.geocode = e.geocode AND g.wkofyear = e.wkofyear AND e.year < g.year
  GROUP BY ALL
)
SELECT *, CASE WHEN n_years = 0 THEN NULL WHEN num_cases <= q25 THEN 'success' WHEN num_cases <= q50 THEN 'safety'
               WHEN num_cases <= q75 THEN 'alert' ELSE 'epidemic' END AS zone
FROM rated
"""

_PLACES_SQL = r"""
SELECT f[1] AS code, regexp_replace(f[2], '^"(.*)"$', '\1') AS name, TRY_CAST(f[{lat}] AS DOUBLE) AS lat, TRY_CAST(f[{lon}] AS DOUBLE) AS lon
FROM (SELECT line_no, string_split(line, ',') AS f FROM {table} WHERE line_no > 1)
WHERE len(f) = 6 AND lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no) = 1
"""

# Reference SQL (DuckDB dialect) over all four landed tables of lines.
NATIONAL_PANEL_SQL = rf"""
WITH reports AS (
  SELECT f[11] AS station, TRY_STRPTIME(f[4], '%Y-%m-%d') AS d, TRY_CAST(f[1] AS DOUBLE) AS low, TRY_CAST(f[2] AS DOUBLE) AS high,
    TRY_CAST(f[3] AS DOUBLE) AS mean, TRY_CAST(f[6] AS DOUBLE) AS hum
  FROM (SELECT string_split(line, ',') AS f FROM weather_lines WHERE line_no > 1)
  WHERE len(f) >= 11 AND d IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL AND mean IS NOT NULL AND hum IS NOT NULL
), dew AS (
  SELECT *, CASE WHEN hum > 0 THEN ln(hum / 100) + 17.625 * mean / (243.04 + mean) END AS g FROM reports
), weather AS (
  SELECT station, CAST(isoyear(d) AS INTEGER) AS year, CAST(week(d) AS INTEGER) AS wkofyear, avg(mean) + 273.15 AS avg_temp_K,
    CASE WHEN count(*) = count(g) THEN avg(243.04 * g / (17.625 - g)) + 273.15 END AS dew_pt_temp_K,
    max(high) + 273.15 AS max_temp_K, min(low) + 273.15 AS min_temp_K, avg(hum) AS rel_hum_pct, avg(mean) AS avg_temp_C
  FROM dew GROUP BY ALL
), stations AS (
  SELECT * FROM ({_PLACES_SQL.format(table="station_lines", lat=3, lon=4)}) WHERE code IN (SELECT station FROM weather)
), places AS (
  SELECT m.code AS geocode, m.name AS city, s.code AS station,
    12742 * asin(sqrt(sin(radians(s.lat - m.lat) / 2) ** 2 + cos(radians(m.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - m.lon) / 2) ** 2))
      AS distance_km
  FROM ({_PLACES_SQL.format(table="municipality_lines", lat=4, lon=5)}) m CROSS JOIN stations s
  QUALIFY row_number() OVER (PARTITION BY m.code ORDER BY distance_km, s.code) = 1
)
SELECT geocode, city, station, distance_km, year, wkofyear, avg_temp_K, dew_pt_temp_K, max_temp_K, min_temp_K, rel_hum_pct, avg_temp_C, num_cases
FROM ({_COUNTS_SQL}) JOIN places USING (geocode) JOIN weather USING (station, year, wkofyear)
"""
