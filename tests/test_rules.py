"""Rules for odd input: numbers with exponents, header-only files, forecasts and labels."""

import os
import pathlib

import pytest
from pyspark.sql import functions as F

from epiflow.functions.units import celsius_text
from epiflow.operators import forecast, profiling
from epiflow.plans import jobs
from epiflow.sources.lines import CURATED_FEATURE_LINES, FORECAST_DOCS, read_table
from epiflow.sources.versions import current_folder, publish_folder


def lines(spark, *texts):
    return spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")


def test_exponents_are_numbers(spark):
    frame = lines(spark, "a,b", "1,-7.68048e-05", "2,0.5")
    assert {r.column_name: r.inferred_type for r in profiling.infer_schema(frame).collect()} == {"a": "int", "b": "double"}
    assert profiling.describe_numeric(frame).where("column_name = 'b'").first()["min"] == -7.68048e-05


def test_all_measures_of_the_curated_file_are_described(spark, data_root):
    frame = read_table(spark, os.path.join(data_root, "sf0.1"), CURATED_FEATURE_LINES)
    assert profiling.describe_numeric(frame).count() == 22
    assert profiling.impute_mean(frame).where("line_no = 1283").first()["veg_index_nw"] == -7.68048e-05


def test_present_value_that_is_no_number_fails_the_imputation(spark, sf001):
    good = read_table(spark, sf001, CURATED_FEATURE_LINES)
    broken = good.withColumn("line", F.when(F.col("line_no") == 5, F.regexp_replace("line", "[^,]*$", "wet")).otherwise(F.col("line")))
    with pytest.raises(Exception, match="not a number: wet"):
        profiling.impute_mean(broken).collect()


def test_header_only_file_lists_its_columns(spark):
    frame = lines(spark, "a,b")
    assert [tuple(r) for r in profiling.missing_by_column(frame).orderBy("column_name").collect()] == [("a", 0), ("b", 0)]
    assert {r.inferred_type for r in profiling.infer_schema(frame).collect()} == {"string"}


def test_more_codes_than_any_limit_become_columns(spark):
    frame = lines(spark, "c,x", "b,1", "a,2", ",3")
    found = [r.asDict() for r in profiling.one_hot_discovered(frame).orderBy("line_no").collect()]
    assert found == [
        {"line_no": 2, "x": "1", "c_a": 0, "c_b": 1},
        {"line_no": 3, "x": "2", "c_a": 1, "c_b": 0},
        {"line_no": 4, "x": "3", "c_a": 0, "c_b": 0},
    ]


DAY = '{"temperatureMax": 30, "temperatureMin": 20.5, "dewPoint": 18, "humidity": %s}'


@pytest.mark.parametrize(
    "days, after, reason",
    [
        (['"wet"', "0.5"], "", None),
        (["0.5", '"wet"'], "", "missing_field"),
        (["0.5", "null"], "", "missing_field"),
        (["0.5", "0.5"], " more", "unreadable"),
        (["0.5", "0.5"], ", {}", "unreadable"),
        (["0.5"], "", "no_future_day"),
    ],
)
def test_forecast_reasons(spark, days, after, reason):
    body = '{"daily": {"data": [' + ", ".join(DAY % d for d in days) + "]}}" + after
    docs = spark.createDataFrame([(1, "Iquitos", body)], "doc_id long, city string, body string")
    assert forecast.with_reason(docs).first()["reason"] == reason


def test_celsius_labels_round_decimals(spark):
    row = spark.range(1).select(celsius_text(F.lit(298.905)).alias("a"), celsius_text(F.lit(273.15)).alias("b")).first()
    assert tuple(row) == ("25.76", "0.00")


def copy_tables(spark, source, target, parts):
    for table in (*jobs.HISTORY_INPUTS, FORECAST_DOCS, "stored_predictions"):
        rows = read_table(spark, source, table)
        (rows.repartition(parts) if table == FORECAST_DOCS else rows).write.parquet(f"{target}/{table}.parquet")


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    copy_tables(spark, sf001, tmp_path, 3)
    features = [jobs.stream_forecast_features_job(spark, str(d)).orderBy("doc_id").collect() for d in (sf001, tmp_path)]
    assert features[0] and features[0] == features[1]


def test_history_is_served_by_year_and_rebuilt_for_changed_inputs(spark, sf001, tmp_path):
    copy_tables(spark, sf001, tmp_path, 1)
    plan = jobs.history_for_year_job(spark, str(tmp_path))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "notification_lines" not in plan
    before = jobs.derived_dir(spark, str(tmp_path), "x")
    rows = jobs.served_history(spark, str(tmp_path)).count()
    labels = spark.read.parquet(f"{tmp_path}/curated_label_lines.parquet")
    labels.where("line_no < 0").write.mode("append").parquet(f"{tmp_path}/curated_label_lines.parquet")
    assert jobs.derived_dir(spark, str(tmp_path), "x") != before
    assert jobs.served_history(spark, str(tmp_path)).count() == rows


@pytest.mark.parametrize("damage", [(5, "wet"), (5, ""), (11, "1.5"), (0, "")])
def test_a_bad_value_fails_every_use_of_the_training_file(spark, sf001, tmp_path, damage):
    base = str(tmp_path / "base")
    os.makedirs(base)
    for table in jobs.HISTORY_INPUTS:
        os.symlink(os.path.join(sf001, f"{table}.parquet"), os.path.join(base, f"{table}.parquet"))
    good = jobs.training_matrix_job(spark, base).count()
    assert jobs.strict_training_read_job(spark, base).count() == good > 0
    folder = current_folder(spark, jobs.derived_dir(spark, base, "training_matrix"))
    part = next(p for p in pathlib.Path(folder.removeprefix("file:")).glob("part-*") if p.stat().st_size)
    part.with_name(f".{part.name}.crc").unlink(missing_ok=True)
    lines = part.read_text().splitlines()
    values = lines[-1].split(",")
    values[damage[0]] = damage[1]
    part.write_text("\n".join([*lines[:-1], ",".join(values)]) + "\n")
    read = jobs.strict_training_read_job(spark, base)
    for use in (read.count, read.select("city_Iquitos").collect, read.select("num_cases").distinct().count):
        with pytest.raises(Exception, match="bad value in column"):
            use()


def test_the_folder_published_last_counts(spark, tmp_path):
    for i in range(3):
        publish_folder(spark, str(tmp_path), lambda p: spark.range(i + 1).write.parquet(p))
        assert spark.read.parquet(current_folder(spark, str(tmp_path))).count() == i + 1
