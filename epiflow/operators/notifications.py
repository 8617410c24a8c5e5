"""Case notifications: parsing, quarantine and weekly counts.

A notification line has exactly 12 comma-separated fields; the jobs use
2 (epidemiological week), 3 (epidemiological year), 9 (municipality geocode)
and 10 (notification id).  A quoted comma is not honoured, so a line with a
quoted unit name has 13 fields and is rejected, as the loader always did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.functions.cities import GEOCODE_CITY, lookup
from epiflow.functions.parsing import field, parse_int
from epiflow.sources.lines import data_lines, with_fields

N_FIELDS = 12
NOTIFIED_ON, WEEK, YEAR, GEOCODE, NOTIFICATION_ID = 0, 2, 3, 9, 10


def _parsed(lines: DataFrame, origin: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    f = with_fields(data_lines(lines), keep=origin)
    return f.select(
        *origin,
        F.size("fields").alias("n_fields"),
        parse_int(field("fields", YEAR)).alias("year"),
        parse_int(field("fields", WEEK)).alias("wkofyear"),
        field("fields", GEOCODE).alias("geocode"),
        field("fields", NOTIFICATION_ID).alias("notification_id"),
        field("fields", NOTIFIED_ON).alias("notified_on"),
    )


def notification_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed notification lines with field count and first reason.

    ``field_count`` when a line does not have exactly 12 fields (an empty line
    has one), ``bad_key`` when the year or week is not a decimal integer.
    Well-formed lines of untracked municipalities are not reported.
    """
    p = _parsed(lines)
    reason = (
        F.when(F.col("n_fields") != F.lit(N_FIELDS), F.lit("field_count"))
        .when(F.col("year").isNull() | F.col("wkofyear").isNull(), F.lit("bad_key"))
    )
    return p.select("file_name", "line_no", F.col("n_fields").cast("int").alias("n_fields"), reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def clean_notifications(
    lines: DataFrame, geocodes: dict[str, str] | None = None, with_origin: bool = True
) -> DataFrame:
    """Typed notifications of the tracked municipalities.

    Repeated lines and repeated ids each give a row (a notification is a
    line; ids are not de-duplicated).  Weeks are taken as written.  Without
    ``with_origin`` the ``file_name`` and ``line_no`` columns are left out, so
    a roll-up reads only the line text.
    """
    origin = ("file_name", "line_no") if with_origin else ()
    return _clean(lines, geocodes, origin).select(*origin, "city", "year", "wkofyear", "notification_id")


def _clean(lines: DataFrame, geocodes: dict[str, str] | None, origin: tuple[str, ...]) -> DataFrame:
    return counted(lines, lookup(F.col("geocode"), GEOCODE_CITY if geocodes is None else geocodes), origin)


def counted(lines: DataFrame, city: Column, origin: tuple[str, ...] = ()) -> DataFrame:
    """The well-formed notifications whose ``city``, computed from the column ``geocode``, is not NULL."""
    p = _parsed(lines, origin).withColumn("city", city)
    kept = p.filter(
        (F.col("n_fields") == F.lit(N_FIELDS))
        & F.col("city").isNotNull()
        & F.col("year").isNotNull()
        & F.col("wkofyear").isNotNull()
    )
    return kept


def weekly_case_counts(notifications: DataFrame) -> DataFrame:
    """Number of kept notification lines per city, year and week.

    ``count(*)`` is combined map-side, so a municipality holding a large share
    of all lines costs one partial row per map task, not a hot partition.
    """
    return notifications.groupBy("city", "year", "wkofyear").agg(F.count(F.lit(1)).alias("num_cases"))


def notification_duplicates(lines: DataFrame, geocodes: dict[str, str] | None = None) -> DataFrame:
    """How much of each weekly count rests on repeated lines and ids.

    Per city, year and week of the counted notifications: ``num_lines`` (the
    count used by the panel), ``distinct_lines`` (exact repeats counted once),
    ``distinct_ids`` (non-empty ids counted once) and ``empty_ids``.

    Equal lines are merged first, then the lines of an id, then the ids of a
    week, so each line is shuffled at most once and a hot municipality's lines
    spread over many tasks.
    """
    rows = _clean(lines, geocodes, ("line",)).withColumn("id", F.coalesce("notification_id", F.lit("")))
    texts = rows.groupBy("city", "year", "wkofyear", "id", "line").agg(F.count("*").alias("n"))
    ids = texts.groupBy("city", "year", "wkofyear", "id").agg(F.sum("n").alias("n"), F.count("*").alias("n_texts"))
    return ids.groupBy("city", "year", "wkofyear").agg(
        F.sum("n").alias("num_lines"),
        F.sum("n_texts").alias("distinct_lines"),
        F.count_if(F.col("id") != "").alias("distinct_ids"),
        F.sum(F.when(F.col("id") == "", F.col("n")).otherwise(0)).alias("empty_ids"),
    )


def late_notifications(lines: DataFrame, geocodes: dict[str, str] | None = None) -> DataFrame:
    """Per city, year and week: counted lines and those that arrived late.

    A line is late when the year in its file's name (the arrival batch,
    ``..._<year>_...``) is after the year of its notification date (field 0).
    Late lines mean a week's count was still moving after its year closed.
    """
    rows = _clean(lines, geocodes, ("file_name",))
    arrival = F.regexp_extract(F.col("file_name"), r"_([0-9]{4})_", 1).try_cast("int")
    notified = F.substring(F.col("notified_on"), 1, 4).try_cast("int")
    late = F.coalesce(arrival > notified, F.lit(False))
    return rows.groupBy("city", "year", "wkofyear").agg(
        F.count(F.lit(1)).alias("num_lines"), F.count_if(late).alias("late_lines")
    )


# Reference SQL (DuckDB dialect) over the landed table ``notification_lines``.
CLEAN_NOTIFICATIONS_SQL = r"""
SELECT file_name, line_no, city, year, wkofyear, notification_id
FROM (
  SELECT file_name, line_no,
    CASE f[10] WHEN '3304557' THEN 'Rio de Janeiro' WHEN '5300108' THEN 'Brasilia'
               WHEN '3550308' THEN 'Sao Paulo' WHEN '2927408' THEN 'Salvador' END AS city,
    CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') THEN TRY_CAST(f[4] AS INTEGER) END AS year,
    CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS INTEGER) END AS wkofyear,
    f[11] AS notification_id
  FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM notification_lines WHERE line_no > 1)
  WHERE len(f) = 12
)
WHERE city IS NOT NULL AND year IS NOT NULL AND wkofyear IS NOT NULL
"""

WEEKLY_CASE_COUNTS_SQL = f"""
SELECT city, year, wkofyear, CAST(count(*) AS BIGINT) AS num_cases
FROM ({CLEAN_NOTIFICATIONS_SQL})
GROUP BY city, year, wkofyear
"""

NOTIFICATION_QUARANTINE_SQL = r"""
SELECT file_name, line_no, CAST(len(f) AS INTEGER) AS n_fields,
  CASE WHEN len(f) <> 12 THEN 'field_count'
       WHEN NOT (coalesce(regexp_matches(f[4], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
             AND coalesce(regexp_matches(f[3], '^[+-]?[0-9]+$'), false) AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
            THEN 'bad_key'
  END AS reason
FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM notification_lines WHERE line_no > 1)
WHERE reason IS NOT NULL
"""

NOTIFICATION_DUPLICATES_SQL = r"""
SELECT city, year, wkofyear, CAST(count(*) AS BIGINT) AS num_lines, CAST(count(DISTINCT line) AS BIGINT) AS distinct_lines,
       CAST(count(DISTINCT CASE WHEN notification_id <> '' THEN notification_id END) AS BIGINT) AS distinct_ids,
       CAST(count(*) FILTER (WHERE coalesce(notification_id, '') = '') AS BIGINT) AS empty_ids
FROM (
  SELECT line,
    CASE f[10] WHEN '3304557' THEN 'Rio de Janeiro' WHEN '5300108' THEN 'Brasilia'
               WHEN '3550308' THEN 'Sao Paulo' WHEN '2927408' THEN 'Salvador' END AS city,
    CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') THEN TRY_CAST(f[4] AS INTEGER) END AS year,
    CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS INTEGER) END AS wkofyear,
    f[11] AS notification_id
  FROM (SELECT line, string_split(line, ',') AS f FROM notification_lines WHERE line_no > 1)
  WHERE len(f) = 12
)
WHERE city IS NOT NULL AND year IS NOT NULL AND wkofyear IS NOT NULL
GROUP BY city, year, wkofyear
"""

LATE_NOTIFICATIONS_SQL = r"""
SELECT city, year, wkofyear, CAST(count(*) AS BIGINT) AS num_lines,
       CAST(count(*) FILTER (WHERE coalesce(arrival > notified, false)) AS BIGINT) AS late_lines
FROM (
  SELECT TRY_CAST(regexp_extract(file_name, '_([0-9]{4})_', 1) AS INTEGER) AS arrival,
    TRY_CAST(substring(f[1], 1, 4) AS INTEGER) AS notified,
    CASE f[10] WHEN '3304557' THEN 'Rio de Janeiro' WHEN '5300108' THEN 'Brasilia'
               WHEN '3550308' THEN 'Sao Paulo' WHEN '2927408' THEN 'Salvador' END AS city,
    CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') THEN TRY_CAST(f[4] AS INTEGER) END AS year,
    CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS INTEGER) END AS wkofyear
  FROM (SELECT file_name, string_split(line, ',') AS f FROM notification_lines WHERE line_no > 1)
  WHERE len(f) = 12
)
WHERE city IS NOT NULL AND year IS NOT NULL AND wkofyear IS NOT NULL
GROUP BY city, year, wkofyear
"""
