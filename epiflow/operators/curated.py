"""The curated weekly source: features and labels side by side.

The curated source ships two files that belong together line by line: a
24-field feature file and a 4-field label file whose first three fields repeat
the city code, year and week.  Lines are paired by position (``line_no``), as
the original loader pasted the files together; the repeated keys are compared
only to flag mismatches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.functions.cities import CURATED_CODE_CITY, lookup
from epiflow.functions.parsing import (
    field,
    is_missing_text,
    parse_double_or_nan,
    parse_int,
    parse_long,
    parse_loose_date,
    split_fields,
)
from epiflow.sources.lines import data_lines

N_FEATURE_FIELDS = 24
N_LABEL_FIELDS = 4

# Feature-file positions of the history's measures, in history column order.
CURATED_MEASURE_FIELDS = {
    "avg_temp_K": 10,
    "dew_pt_temp_K": 11,
    "max_temp_K": 12,
    "min_temp_K": 13,
    "rel_hum_pct": 15,
    "avg_temp_C": 19,
}


def _pairs(feature_lines: DataFrame, label_lines: DataFrame, how: str) -> DataFrame:
    f = data_lines(feature_lines).select("line_no", F.col("line").alias("feature_line"))
    lab = data_lines(label_lines).select("line_no", F.col("line").alias("label_line"))
    return f.join(lab, "line_no", how)


def curated_zip(feature_lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Feature and label lines paired by position, with a key check.

    One row per ``line_no`` present in either file.  ``joined`` is the pasted
    line (NULL when a side is missing) and ``key_match`` tells whether the
    label's city, year and week equal the feature line's (integers compared as
    numbers, so ``05`` equals ``5``).
    """
    p = _pairs(feature_lines, label_lines, "full_outer")
    ff = split_fields("feature_line")
    lf = split_fields("label_line")
    fy, fw = parse_int(field(ff, 1)), parse_int(field(ff, 2))
    ly, lw = parse_int(field(lf, 1)), parse_int(field(lf, 2))
    both = F.col("feature_line").isNotNull() & F.col("label_line").isNotNull()
    parsed = fy.isNotNull() & fw.isNotNull() & ly.isNotNull() & lw.isNotNull()
    match = F.when(
        both & parsed,
        F.coalesce(field(ff, 0) == field(lf, 0), F.lit(False)) & (fy == ly) & (fw == lw),
    )
    return p.select(
        "line_no",
        "feature_line",
        "label_line",
        F.concat(F.col("feature_line"), F.lit(","), F.col("label_line")).alias("joined"),
        match.alias("key_match"),
    )


def curated_panel(feature_lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Typed history rows for San Juan and Iquitos.

    Lines pair by ``line_no`` (a line in only one file gives no row).  A pair
    is dropped when any of its ten used fields is absent, empty or does not
    parse; the text ``NaN`` in a measure gives NaN and is kept.  Unused fields
    do not matter.  An unknown city code gives a NULL city and the row stays.
    """
    p = _pairs(feature_lines, label_lines, "inner")
    ff = split_fields("feature_line")
    lf = split_fields("label_line")
    cols = [
        lookup(field(ff, 0), CURATED_CODE_CITY).alias("city"),
        field(ff, 0).alias("code"),
        parse_int(field(ff, 1)).alias("year"),
        parse_int(field(ff, 2)).alias("wkofyear"),
        *[parse_double_or_nan(field(ff, i)).alias(name) for name, i in CURATED_MEASURE_FIELDS.items()],
        parse_long(field(lf, 3)).alias("num_cases"),
    ]
    typed = p.select(*cols)
    required = ["code", "year", "wkofyear", *CURATED_MEASURE_FIELDS, "num_cases"]
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    cond = cond & (F.col("code") != F.lit(""))
    return typed.filter(cond).select(
        "city", "year", "wkofyear", *CURATED_MEASURE_FIELDS.keys(), "num_cases"
    )


def complete_cases(feature_lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Feature-label pairs with all 28 values present.

    Both lines must exist, the feature line must have exactly 24 fields and the
    label line exactly 4, and no field may be missing (empty, absent or
    ``NaN``).  Pairs whose year, week, week start or cases do not parse are
    dropped.
    """
    p = _pairs(feature_lines, label_lines, "inner")
    p = p.select("line_no", split_fields("feature_line").alias("ff"), split_fields("label_line").alias("lf"))
    shape_ok = (F.size("ff") == F.lit(N_FEATURE_FIELDS)) & (F.size("lf") == F.lit(N_LABEL_FIELDS))
    all_present = F.lit(True)
    for i in range(N_FEATURE_FIELDS):
        all_present = all_present & ~is_missing_text(field("ff", i))
    for i in range(N_LABEL_FIELDS):
        all_present = all_present & ~is_missing_text(field("lf", i))
    typed = p.filter(shape_ok & all_present).select(
        "line_no",
        field("ff", 0).alias("city"),
        parse_int(field("ff", 1)).alias("year"),
        parse_int(field("ff", 2)).alias("weekofyear"),
        parse_loose_date(field("ff", 3)).alias("week_start_date"),
        parse_long(field("lf", 3)).alias("total_cases"),
    )
    return typed.filter(
        F.col("year").isNotNull()
        & F.col("weekofyear").isNotNull()
        & F.col("week_start_date").isNotNull()
        & F.col("total_cases").isNotNull()
    )


# Reference SQL (DuckDB dialect) over ``curated_feature_lines`` and ``curated_label_lines``.
_PAIRS_SQL = """
  SELECT coalesce(f.line_no, l.line_no) AS line_no, f.line AS feature_line, l.line AS label_line
  FROM (SELECT line_no, line FROM curated_feature_lines WHERE line_no > 1) f
  {join} JOIN (SELECT line_no, line FROM curated_label_lines WHERE line_no > 1) l ON f.line_no = l.line_no
"""

CURATED_ZIP_SQL = r"""
SELECT line_no, feature_line, label_line,
       feature_line || ',' || label_line AS joined,
       CASE WHEN feature_line IS NOT NULL AND label_line IS NOT NULL
                 AND fy IS NOT NULL AND fw IS NOT NULL AND ly IS NOT NULL AND lw IS NOT NULL
            THEN coalesce(ff[1] = lf[1], false) AND fy = ly AND fw = lw END AS key_match
FROM (
  SELECT *,
    CASE WHEN regexp_matches(ff[2], '^[+-]?[0-9]+$') THEN TRY_CAST(ff[2] AS INTEGER) END AS fy,
    CASE WHEN regexp_matches(ff[3], '^[+-]?[0-9]+$') THEN TRY_CAST(ff[3] AS INTEGER) END AS fw,
    CASE WHEN regexp_matches(lf[2], '^[+-]?[0-9]+$') THEN TRY_CAST(lf[2] AS INTEGER) END AS ly,
    CASE WHEN regexp_matches(lf[3], '^[+-]?[0-9]+$') THEN TRY_CAST(lf[3] AS INTEGER) END AS lw
  FROM (SELECT *, string_split(feature_line, ',') AS ff, string_split(label_line, ',') AS lf
        FROM (""" + _PAIRS_SQL.format(join="FULL OUTER") + """))
)
"""

_NUM_OR_NAN = r"""CASE WHEN {v} = 'NaN' THEN CAST('NaN' AS DOUBLE)
     WHEN regexp_matches({v}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST({v} AS DOUBLE) END"""

CURATED_PANEL_SQL = (
    r"""
SELECT CASE code WHEN 'sj' THEN 'San Juan' WHEN 'iq' THEN 'Iquitos' END AS city,
       year, wkofyear, avg_temp_K, dew_pt_temp_K, max_temp_K, min_temp_K, rel_hum_pct, avg_temp_C, num_cases
FROM (
  SELECT ff[1] AS code,
    CASE WHEN regexp_matches(ff[2], '^[+-]?[0-9]+$') THEN TRY_CAST(ff[2] AS INTEGER) END AS year,
    CASE WHEN regexp_matches(ff[3], '^[+-]?[0-9]+$') THEN TRY_CAST(ff[3] AS INTEGER) END AS wkofyear,
    """
    + _NUM_OR_NAN.format(v="ff[11]") + " AS avg_temp_K,\n"
    + _NUM_OR_NAN.format(v="ff[12]") + " AS dew_pt_temp_K,\n"
    + _NUM_OR_NAN.format(v="ff[13]") + " AS max_temp_K,\n"
    + _NUM_OR_NAN.format(v="ff[14]") + " AS min_temp_K,\n"
    + _NUM_OR_NAN.format(v="ff[16]") + " AS rel_hum_pct,\n"
    + _NUM_OR_NAN.format(v="ff[20]") + " AS avg_temp_C,\n"
    + r"""    CASE WHEN regexp_matches(lf[4], '^[+-]?[0-9]+$') THEN TRY_CAST(lf[4] AS BIGINT) END AS num_cases
  FROM (SELECT string_split(feature_line, ',') AS ff, string_split(label_line, ',') AS lf
        FROM (""" + _PAIRS_SQL.format(join="INNER") + """))
)
WHERE code IS NOT NULL AND code <> '' AND year IS NOT NULL AND wkofyear IS NOT NULL
  AND avg_temp_K IS NOT NULL AND dew_pt_temp_K IS NOT NULL AND max_temp_K IS NOT NULL
  AND min_temp_K IS NOT NULL AND rel_hum_pct IS NOT NULL AND avg_temp_C IS NOT NULL AND num_cases IS NOT NULL
"""
)

COMPLETE_CASES_SQL = r"""
SELECT line_no, city, year, weekofyear, week_start_date, total_cases FROM (
  SELECT line_no, ff[1] AS city,
    CASE WHEN regexp_matches(ff[2], '^[+-]?[0-9]+$') THEN TRY_CAST(ff[2] AS INTEGER) END AS year,
    CASE WHEN regexp_matches(ff[3], '^[+-]?[0-9]+$') THEN TRY_CAST(ff[3] AS INTEGER) END AS weekofyear,
    CASE WHEN regexp_matches(ff[4], '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
         THEN CAST(try_strptime(ff[4], '%Y-%m-%d') AS DATE) END AS week_start_date,
    CASE WHEN regexp_matches(lf[4], '^[+-]?[0-9]+$') THEN TRY_CAST(lf[4] AS BIGINT) END AS total_cases
  FROM (SELECT line_no, string_split(feature_line, ',') AS ff, string_split(label_line, ',') AS lf
        FROM (""" + _PAIRS_SQL.format(join="INNER") + r"""))
  WHERE len(ff) = 24 AND len(lf) = 4
    AND len(list_filter(list_concat(ff, lf), lambda x: x IS NULL OR x = '' OR x = 'NaN')) = 0
)
WHERE year IS NOT NULL AND weekofyear IS NOT NULL AND week_start_date IS NOT NULL AND total_cases IS NOT NULL
"""
