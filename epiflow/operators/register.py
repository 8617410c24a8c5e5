"""The case register: one current row per notified case.

A case may be notified several times: lines are sent again, and corrected ones carry the same
notification id. Files arrive in the order of their names, and the last line to arrive counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.functions.parsing import field, parse_int, parse_loose_date
from epiflow.operators.notifications import GEOCODE, N_FIELDS, NOTIFICATION_ID, NOTIFIED_ON
from epiflow.sources.lines import data_lines, with_fields

AGE_YEARS, CLASSIFICATION = 6, 11
#: An id on more than this share of the lines is too common for one task, so there are fewer than ``1 / COMMON`` of them.
COMMON = 0.001


def _common_ids(rows: DataFrame) -> list[str]:
    """The non-empty ids that more than ``COMMON`` of the lines carry, counted in one pass without a shuffle."""
    most = int(1 / COMMON)
    counts = rows.where("id <> ''").agg(F.expr(f"approx_top_k(id, {most}, {10 * most})").alias("top"), F.count("*").alias("n")).first()
    return [found["item"] for found in counts["top"] if found["count"] > COMMON * counts["n"]]


def _merge(rows: DataFrame) -> DataFrame:
    """One row per case: its last line, its first file, and how many lines and distinct texts it has."""
    return rows.groupBy("id", "alone").agg(
        F.max(F.struct("place", "line")).alias("last"),
        F.min("place.file_name").alias("first_file"),
        F.count("*").alias("n_lines"),
        F.count_distinct("line").alias("n_versions"),
    )


def case_register(lines: DataFrame) -> DataFrame:
    """Merge notification lines into cases by their non-empty id.

    A line without an id is a case of its own. ``n_lines`` counts a case's lines, ``n_versions``
    the distinct texts among them, and ``first_file`` is where it first appeared.

    All lines of a case go to one task, so each text is shuffled once. Ids that are too common for that
    are merged apart: their texts are spread over many tasks, and each task then sends one row per id.
    """
    rows = with_fields(data_lines(lines), keep=("file_name", "line_no", "line")).where(F.size("fields") == N_FIELDS)
    rows = rows.select(F.struct("file_name", "line_no").alias("place"), "line", field("fields", NOTIFICATION_ID).alias("id"))
    common = _common_ids(rows)
    rows = rows.withColumn("alone", F.when(F.col("id") == "", F.col("place")))
    cases = _merge(rows.where(~F.col("id").isin(common)).repartition("id", "alone"))
    if common:
        cases = cases.union(_merge(rows.where(F.col("id").isin(common))))
    cases = cases.select("last.place.*", "last.line", "first_file", "n_lines", "n_versions")
    return with_fields(cases, keep=("file_name", "line_no", "first_file", "n_lines", "n_versions")).select(
        "file_name",
        "line_no",
        field("fields", NOTIFICATION_ID).alias("notification_id"),
        parse_loose_date(field("fields", NOTIFIED_ON)).alias("notified_on"),
        field("fields", GEOCODE).alias("geocode"),
        parse_int(field("fields", AGE_YEARS)).alias("age_years"),
        field("fields", CLASSIFICATION).alias("classification"),
        "first_file",
        "n_lines",
        "n_versions",
    )


# Reference SQL (DuckDB dialect) over ``notification_lines``.
CASE_REGISTER_SQL = r"""
SELECT file_name, line_no, f[11] AS notification_id,
  CASE WHEN regexp_matches(f[1], '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(TRY_STRPTIME(f[1], '%Y-%m-%d') AS DATE) END
    AS notified_on,
  f[10] AS geocode,
  CASE WHEN regexp_matches(f[7], '^[+-]?[0-9]+$') THEN TRY_CAST(f[7] AS INTEGER) END AS age_years,
  f[12] AS classification, first_file, n_lines, n_versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY file_name DESC, line_no DESC) AS nth,
    min(file_name) OVER (PARTITION BY case_id) AS first_file,
    count(*) OVER (PARTITION BY case_id) AS n_lines,
    count(DISTINCT line) OVER (PARTITION BY case_id) AS n_versions
  FROM (
    SELECT *, CASE WHEN f[11] = '' THEN 'line ' || file_name || ' ' || line_no ELSE 'id ' || f[11] END AS case_id
    FROM (SELECT *, string_split(line, ',') AS f FROM notification_lines WHERE line_no > 1)
    WHERE len(f) = 12
  )
)
WHERE nth = 1
"""
