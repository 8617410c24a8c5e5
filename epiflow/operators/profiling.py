"""Profiling of a headed, comma-separated landed file (the curated features).

The file's line 1 names its columns; every other line, split at every comma,
is a row.  A field is *missing* when it is absent (the line is shorter),
empty, or exactly ``NaN``.  Per-column statistics unpivot the frame to one
row per cell and aggregate by column position (partial aggregates combine
map-side), so the work grows with the data, not with a Python loop on the
driver, and the generated code stays small however wide the file is.  Only
the header line is read on the driver, to learn the column names.
"""

from __future__ import annotations

from pyspark.ml.feature import Imputer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.functions.parsing import (
    ISO_DATE_PATTERN,
    NAN_TEXT,
    field,
    is_int_text,
    is_missing_text,
    is_number_text,
    parse_double,
    parse_int,
)
from epiflow.operators.curated import COMPLETE_CASES_SQL, complete_cases
from epiflow.operators.ordering import with_range_position
from epiflow.sources.lines import data_lines, header_names, with_fields

QUARTILES = [0.25, 0.5, 0.75]

# Output names of the 20 curated measure fields (positions 4 to 23).
CURATED_MEASURE_NAMES = [
    "veg_index_ne",
    "veg_index_nw",
    "veg_index_se",
    "veg_index_sw",
    "precip_mm",
    "air_temp_K",
    "mean_temp_K",
    "dew_point_K",
    "max_air_temp_K",
    "min_air_temp_K",
    "precip_kg_m2",
    "rel_humidity_pct",
    "sat_precip_mm",
    "spec_humidity_g_kg",
    "diurnal_range_K",
    "stn_mean_temp_C",
    "stn_diurnal_range_C",
    "stn_max_temp_C",
    "stn_min_temp_C",
    "stn_precip_mm",
]
FIRST_MEASURE_FIELD = 4


def frame_rows(lines: DataFrame) -> DataFrame:
    """The data rows: ``line_no`` and the split ``fields``."""
    return with_fields(data_lines(lines), keep=("line_no",))


def frame_cells(lines: DataFrame, names: list[str]) -> DataFrame:
    """One row per (data line, header column): ``line_no``, ``position``, ``v``.

    ``v`` is NULL where the line is shorter than the header; fields beyond
    the header are ignored.
    """
    positions = F.sequence(F.lit(0), F.lit(len(names) - 1))
    values = F.transform(positions, lambda i: F.get(F.col("fields"), i))
    return frame_rows(lines).select("line_no", F.posexplode(values).alias("position", "v"))


def _with_names(spark, per_position: DataFrame, names: list[str]) -> DataFrame:
    """Every header column with its per-position row, if there is one."""
    header = spark.createDataFrame(list(enumerate(names)), "position int, column_name string")
    return header.join(per_position, "position", "left")


def table_shape(lines: DataFrame) -> DataFrame:
    """Rows (lines other than the header, empty ones included) and header columns."""
    return lines.agg(
        F.count_if(F.col("line_no") > F.lit(1)).cast("bigint").alias("n_rows"),
        F.max(F.when(F.col("line_no") == F.lit(1), F.size(F.split("line", ",", -1)))).cast("int").alias("n_cols"),
    )


def missing_by_column(lines: DataFrame) -> DataFrame:
    """Missing values per header column."""
    names = header_names(lines)
    per = frame_cells(lines, names).groupBy("position").agg(F.count_if(is_missing_text(F.col("v"))).alias("n_missing"))
    return _with_names(lines.sparkSession, per, names).select(
        "column_name", F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing")
    )


def missing_total(lines: DataFrame) -> DataFrame:
    """Missing cells in the whole frame."""
    return missing_by_column(lines).agg(F.coalesce(F.sum("n_missing"), F.lit(0)).cast("bigint").alias("n_missing"))


def row_completeness(lines: DataFrame) -> DataFrame:
    """Per data line, how many of its header-width fields are present."""
    n = len(header_names(lines))
    present = sum((F.when(is_missing_text(field("fields", i)), 0).otherwise(1) for i in range(n)), F.lit(0))
    return frame_rows(lines).select("line_no", present.cast("int").alias("n_present"))


def min_row_completeness(lines: DataFrame) -> DataFrame:
    return row_completeness(lines).agg(F.min("n_present").cast("int").alias("min_present"))


def completeness_distribution(lines: DataFrame) -> DataFrame:
    """How many rows have each number of present values."""
    return row_completeness(lines).groupBy("n_present").agg(F.count(F.lit(1)).alias("n_rows"))


def drop_sparse_rows(lines: DataFrame, min_present: int = 9) -> DataFrame:
    """Rows with at least ``min_present`` values present (keys count)."""
    return row_completeness(lines).filter(F.col("n_present") >= F.lit(min_present))


def describe_numeric(lines: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per numeric column.

    A column is numeric when all its non-missing values are decimal numbers.
    Exact quartiles interpolate linearly between neighbours; with
    ``approximate`` they come from ``percentile_approx`` (rank error about
    ``1/accuracy`` of the count), a mergeable sketch that suits tables too
    large to sort.  The frame is unpivoted to one row per cell and grouped by
    column position, so partial aggregates combine map-side.
    """
    names = header_names(lines)
    v = F.col("v")
    present = ~is_missing_text(v)
    x = F.when(present, parse_double(v))
    q = (
        F.percentile_approx(x, QUARTILES, accuracy)
        if approximate
        else F.percentile(x, F.array(*[F.lit(p) for p in QUARTILES]))
    )
    per = frame_cells(lines, names).groupBy("position").agg(
        F.count_if(present & ~is_number_text(v)).alias("bad"),
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        q.alias("q"),
        F.max(x).alias("max"),
    )
    per = _with_names(lines.sparkSession, per, names).filter(F.col("bad") == F.lit(0))
    return per.select(
        "column_name",
        F.col("count").cast("bigint"),
        "mean",
        "std",
        "min",
        F.col("q")[0].cast("double").alias("q25"),
        F.col("q")[1].cast("double").alias("q50"),
        F.col("q")[2].cast("double").alias("q75"),
        "max",
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """A type per column: ``int``, ``double``, ``date`` or ``string``.

    Empty and absent fields are ignored; the text ``NaN`` is a double value.
    ``int`` needs every value to be a decimal integer fitting 32 bits,
    ``double`` a decimal number or ``NaN``, ``date`` a valid yyyy-mm-dd date.
    """
    names = header_names(lines)
    v = F.col("v")
    has = v.isNotNull() & (v != F.lit(""))
    is_int = is_int_text(v) & parse_int(v).isNotNull()
    is_dbl = is_number_text(v) | (v == F.lit(NAN_TEXT))
    is_date = F.coalesce(v.rlike(ISO_DATE_PATTERN) & F.try_to_date(v, "yyyy-MM-dd").isNotNull(), F.lit(False))
    per = frame_cells(lines, names).groupBy("position").agg(
        F.count_if(has).alias("n"),
        F.count_if(has & ~is_int).alias("ni"),
        F.count_if(has & ~is_dbl).alias("nd"),
        F.count_if(has & ~is_date).alias("nt"),
    )
    kind = (
        F.when(F.coalesce("n", F.lit(0)) == 0, F.lit("string"))
        .when(F.col("ni") == 0, F.lit("int"))
        .when(F.col("nd") == 0, F.lit("double"))
        .when(F.col("nt") == 0, F.lit("date"))
        .otherwise(F.lit("string"))
    )
    per = _with_names(lines.sparkSession, per, names)
    return per.select(F.col("position").cast("int"), "column_name", kind.alias("inferred_type"))


def preview_rows(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` first data lines, text unchanged (a distributed top-n)."""
    return data_lines(lines).orderBy("line_no").limit(n).select("line_no", "line")


def one_hot_discovered(lines: DataFrame, column: int = 0) -> DataFrame:
    """Replace one column by a 0/1 column per distinct non-missing value, sorted.

    The distinct values reach the driver, as they name the output's columns.
    """
    names = header_names(lines)
    rows = frame_rows(lines)
    v = field("fields", column)
    levels_df = rows.select(v.alias("v")).filter(~is_missing_text(F.col("v"))).distinct().orderBy("v")
    levels = [r["v"] for r in levels_df.collect()]
    kept = [field("fields", i).alias(name) for i, name in enumerate(names) if i != column]
    dummies = [F.when(v == F.lit(lv), 1).otherwise(0).cast("int").alias(f"{names[column]}_{lv}") for lv in levels]
    return rows.select("line_no", *kept, *dummies)


def impute_mean(lines: DataFrame, min_present: int = 9) -> DataFrame:
    """Fill missing curated measures with the column mean over the kept rows.

    Rows kept are those of ``drop_sparse_rows``; means are over all cities
    together.  A measure with no present value makes the job fail, as does a
    present value that is not a number.  The means
    are computed by ``pyspark.ml.feature.Imputer`` in one distributed pass.
    """
    kept = drop_sparse_rows(lines, min_present).select("line_no")
    rows = frame_rows(lines).join(kept, "line_no", "left_semi")

    def measure(i: int):
        v = field("fields", i)
        bad = F.raise_error(F.concat(F.lit("not a number: "), v)).cast("double")
        return F.when(~is_missing_text(v), F.coalesce(parse_double(v), bad))

    measures = [measure(FIRST_MEASURE_FIELD + j).alias(name) for j, name in enumerate(CURATED_MEASURE_NAMES)]
    typed = rows.select(
        "line_no",
        field("fields", 0).alias("city"),
        parse_int(field("fields", 1)).alias("year"),
        parse_int(field("fields", 2)).alias("weekofyear"),
        *measures,
    )
    imputer = Imputer(strategy="mean", inputCols=CURATED_MEASURE_NAMES, outputCols=[f"{n}__filled" for n in CURATED_MEASURE_NAMES])
    filled = imputer.fit(typed).transform(typed)
    return filled.select("line_no", "city", "year", "weekofyear", *[F.col(f"{n}__filled").alias(n) for n in CURATED_MEASURE_NAMES])


def case_timeline(feature_lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Weekly cases over time per curated city, complete cases only, in order."""
    cc = complete_cases(feature_lines, label_lines)
    ordered = with_range_position(cc, ["city", "week_start_date", "line_no"])
    return ordered.select("pos", "city", "week_start_date", "total_cases")


# Reference SQL (DuckDB dialect) over ``curated_feature_lines``: the frame as
# one row per (line, column position), absent fields included.
_CELLS_SQL = """
  SELECT d.line_no, p.i AS position, h.names[p.i + 1] AS column_name, d.f[p.i + 1] AS v
  FROM (SELECT line_no, string_split(line, ',') AS f FROM curated_feature_lines WHERE line_no > 1) d
  CROSS JOIN (SELECT string_split(line, ',') AS names FROM curated_feature_lines WHERE line_no = 1) h
  CROSS JOIN (SELECT unnest(range(0, (SELECT len(string_split(line, ',')) FROM curated_feature_lines
                                       WHERE line_no = 1))) AS i) p
"""

TABLE_SHAPE_SQL = """
SELECT CAST(count(*) FILTER (WHERE line_no > 1) AS BIGINT) AS n_rows,
       CAST(max(CASE WHEN line_no = 1 THEN len(string_split(line, ',')) END) AS INTEGER) AS n_cols
FROM curated_feature_lines
"""

MISSING_BY_COLUMN_SQL = f"""
SELECT column_name, CAST(count(*) FILTER (WHERE v IS NULL OR v = '' OR v = 'NaN') AS BIGINT) AS n_missing
FROM ({_CELLS_SQL}) GROUP BY position, column_name
"""

MISSING_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum(n_missing), 0) AS BIGINT) AS n_missing FROM ({MISSING_BY_COLUMN_SQL})
"""

ROW_COMPLETENESS_SQL = f"""
SELECT line_no, CAST(count(*) FILTER (WHERE NOT (v IS NULL OR v = '' OR v = 'NaN')) AS INTEGER) AS n_present
FROM ({_CELLS_SQL}) GROUP BY line_no
"""

MIN_ROW_COMPLETENESS_SQL = f"SELECT CAST(min(n_present) AS INTEGER) AS min_present FROM ({ROW_COMPLETENESS_SQL})"

COMPLETENESS_DISTRIBUTION_SQL = f"""
SELECT n_present, CAST(count(*) AS BIGINT) AS n_rows FROM ({ROW_COMPLETENESS_SQL}) GROUP BY n_present
"""

DROP_SPARSE_ROWS_SQL = f"SELECT line_no, n_present FROM ({ROW_COMPLETENESS_SQL}) WHERE n_present > 8"

DESCRIBE_NUMERIC_SQL = (
    r"""
SELECT column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (
  SELECT position, column_name,
    CASE WHEN NOT (v IS NULL OR v = '' OR v = 'NaN') THEN
      CASE WHEN regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(v AS DOUBLE) END END AS x,
    (NOT (v IS NULL OR v = '' OR v = 'NaN')) AND NOT regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS bad
  FROM ("""
    + _CELLS_SQL
    + """)
)
GROUP BY position, column_name
HAVING count(*) FILTER (WHERE bad) = 0
"""
)

INFER_CURATED_SCHEMA_SQL = (
    r"""
SELECT CAST(position AS INTEGER) AS position, column_name,
  CASE WHEN count(*) FILTER (WHERE has) = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE has AND NOT (regexp_matches(v, '^[+-]?[0-9]+$')
                                                AND TRY_CAST(v AS INTEGER) IS NOT NULL)) = 0 THEN 'int'
       WHEN count(*) FILTER (WHERE has AND NOT (regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                                                OR v = 'NaN')) = 0 THEN 'double'
       WHEN count(*) FILTER (WHERE has AND NOT (regexp_matches(v, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                                AND try_strptime(v, '%Y-%m-%d') IS NOT NULL)) = 0 THEN 'date'
       ELSE 'string' END AS inferred_type
FROM (SELECT *, v IS NOT NULL AND v <> '' AS has FROM ("""
    + _CELLS_SQL
    + """))
GROUP BY position, column_name
"""
)

PREVIEW_ROWS_SQL = """
SELECT line_no, line FROM curated_feature_lines WHERE line_no > 1 ORDER BY line_no LIMIT 5
"""

CASE_TIMELINE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY city, week_start_date, line_no) AS BIGINT) AS pos,
       city, week_start_date, total_cases
FROM ({COMPLETE_CASES_SQL})
"""

_MEASURE_TYPED = ",\n".join(
    f"    CASE WHEN NOT (f[{FIRST_MEASURE_FIELD + j + 1}] IS NULL OR f[{FIRST_MEASURE_FIELD + j + 1}] = '' "
    f"OR f[{FIRST_MEASURE_FIELD + j + 1}] = 'NaN') AND regexp_matches(f[{FIRST_MEASURE_FIELD + j + 1}], "
    "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    f"THEN TRY_CAST(f[{FIRST_MEASURE_FIELD + j + 1}] AS DOUBLE) END AS {name}"
    for j, name in enumerate(CURATED_MEASURE_NAMES)
)

IMPUTE_MEAN_SQL = (
    """
SELECT line_no, city, year, weekofyear, """
    + ", ".join(f"coalesce({n}, avg({n}) OVER ()) AS {n}" for n in CURATED_MEASURE_NAMES)
    + """
FROM (
  SELECT line_no, f[1] AS city,
    CASE WHEN regexp_matches(f[2], '^[+-]?[0-9]+$') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
    CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS INTEGER) END AS weekofyear,
"""
    + _MEASURE_TYPED
    + """
  FROM (SELECT line_no, string_split(line, ',') AS f FROM curated_feature_lines WHERE line_no > 1)
  WHERE line_no IN (SELECT line_no FROM ("""
    + DROP_SPARSE_ROWS_SQL
    + """))
)
"""
)
