"""Positions and upserts keep every row, however a sort is partitioned."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from epiflow.operators import store
from epiflow.operators.ordering import with_position, with_range_position
from epiflow.sources.landing import land_lines
from epiflow.sources.lines import NOTIFICATION_LINES, read_table
from epiflow.sources.versions import KEPT_STATES, Versions
from epiflow.workspace import note_written


def test_positions_with_payload_over_many_partitions(spark, tmp_path):
    rows = spark.range(100_000, numPartitions=40).select(
        (F.col("id") % 37).alias("week"), F.xxhash64("id").alias("x"), F.repeat(F.col("id").cast("string"), 5).alias("payload")
    )
    with_position(rows, ["week"], ["x"]).write.parquet(str(tmp_path / "out"))
    found = spark.read.parquet(str(tmp_path / "out"))
    assert found.agg(F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()[:] == (100_000, 100_000, 1, 100_000)
    ordered = [(r.week, r.x) for r in found.orderBy("pos").select("week", "x").collect()]
    assert ordered == sorted(ordered)


def test_positions_of_one_key_are_dealt_over_many_tasks(spark):
    rows = spark.range(1_000_000, numPartitions=8).select(F.lit("one city").alias("city"), F.xxhash64("id").alias("x"))
    found = with_range_position(rows, ["city", "x"])
    assert found.agg(F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()[:] == (1_000_000, 1_000_000, 1, 1_000_000)
    tasks = found.withColumn("later", F.lead("x").over(Window.partitionBy(F.expr("pos div 5000")).orderBy("pos")))
    assert tasks.where("later < x").count() == 0
    assert with_range_position(rows.limit(0), ["x"]).count() == 0


def test_landed_files_keep_their_line_order(spark, tmp_path):
    rows = spark.range(3000).select(F.concat(F.lit("f"), F.col("id") % 3, F.lit(".csv")).alias("file_name"), F.expr("id div 3 + 2").alias("line_no"))
    rows = rows.withColumn("line", F.concat("file_name", F.lit(" "), "line_no")).repartition(7)
    assert land_lines(rows, str(tmp_path / "raw"), block=100) == 3000
    for i in range(3):
        parts = sorted((tmp_path / "raw" / f"file_name=f{i}.csv").glob("part-*"))
        assert len(parts) > 5
        assert [line for p in parts for line in p.read_text().splitlines()] == [f"f{i}.csv {n}" for n in range(2, 1002)]


def test_landed_lines_are_shuffled_once(spark, sf01, tmp_path, monkeypatch):
    plans, write = [], DataFrameWriter.text

    def noted(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "text", noted)
    lines = read_table(spark, sf01, NOTIFICATION_LINES)
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        assert land_lines(lines, str(tmp_path / "raw"), block=1000) == lines.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert "SortMergeJoin" not in plans[0] and "hashpartitioning(file_name" not in plans[0].split("InMemoryRelation")[0]


def test_landing_odd_lines(spark, tmp_path):
    rows = [("a.csv", 2, "x"), ("a.csv", 2, "x"), ("b.csv", 250, None), ("b.csv", 3, ""), (None, 4, "no file")]
    frame = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert land_lines(frame, str(tmp_path / "raw"), block=100) == 4
    found = {d.name: "".join(p.read_text() for p in sorted(d.glob("part-*"))) for d in (tmp_path / "raw").glob("file_name=*")}
    assert found == {"file_name=a.csv": "x\nx\n", "file_name=b.csv": "\n\n"}


def predictions(spark, n):
    day = F.date_add(F.lit(dt.date(2017, 7, 1)), (F.col("id") % 3).cast("int"))
    values = [F.lit(1.0).alias(c) for c in store.VALUE_COLUMNS[:-1]]
    return spark.range(n, numPartitions=16).select(
        F.concat(F.lit("city "), "id").alias("city"), day.alias("wkfrstday"), *values, F.expr("timestamp_ntz'2017-07-01 00:00:00'").alias("polled_at")
    )


def new_store(spark, tmp_path, name):
    return store.create_prediction_store(spark, f"db_{name}", "p", str(tmp_path / "store"), str(tmp_path / "db"))


def test_upsert_keeps_thousands_of_new_keys(spark, tmp_path):
    name = new_store(spark, tmp_path, "many")
    store.upsert_predictions(spark, name, predictions(spark, 6000))
    found = store.read_store(spark, name)
    assert found.agg(F.count("*"), F.countDistinct("index"), F.max("index")).first()[:] == (6000, 6000, 6000)


def in_sql(spark, name):
    return sorted(tuple(r) for r in spark.table(name).collect())


def test_a_batch_of_several_days_is_seen_whole_or_not_at_all(spark, tmp_path, monkeypatch):
    name = new_store(spark, tmp_path, "replay")
    store.upsert_predictions(spark, name, predictions(spark, 30), "stream", 0)
    before, batch = in_sql(spark, name), predictions(spark, 60)
    assert before == sorted(tuple(r) for r in store.read_store(spark, name).collect()) and len(before) == 30

    def stopped(*_):
        assert in_sql(spark, name) == before
        raise OSError("made-up stop between the last day and the commit")

    with monkeypatch.context() as m:
        m.setattr(store.Versions, "publish", stopped)
        with pytest.raises(OSError):
            store.upsert_predictions(spark, name, batch, "stream", 1)
    assert in_sql(spark, name) == before
    assert [store.upsert_predictions(spark, name, batch, "stream", 1) for _ in range(2)] == [30, 30]
    found = store.read_store(spark, name)
    assert found.agg(F.count("*"), F.countDistinct("city"), F.countDistinct("index")).first()[:] == (60, 60, 60)
    kept = {r.city: r["index"] for r in found.collect()}
    assert sorted(kept[f"city {i}"] for i in range(30)) == list(range(1, 31))
    assert in_sql(spark, name) == sorted(tuple(r) for r in found.collect())


def test_an_upsert_reads_and_writes_only_the_days_it_touches(spark, tmp_path):
    name = new_store(spark, tmp_path, "days")
    store.upsert_predictions(spark, name, predictions(spark, 30))
    days = tmp_path / "store" / "days"
    untouched = days / "wkfrstday=2017-07-02"
    for file in untouched.rglob("*.parquet"):
        file.write_bytes(b"unreadable")
    batch = predictions(spark, 60).where("wkfrstday <> DATE'2017-07-02'")
    assert store.upsert_predictions(spark, name, batch) == 20
    assert sorted(len(list(d.iterdir())) for d in days.glob("wkfrstday=*")) == [1, 2, 2]


def test_two_writers_of_one_state(spark, tmp_path):
    versions = Versions(spark, str(tmp_path / "v"))
    first = versions.publish({**versions.latest(), "a": 1})
    assert versions.latest() == first == {"number": 1, "a": 1}
    versions.publish(first)
    with pytest.raises(RuntimeError, match="another writer"):
        versions.publish(first)


def test_replaced_folders_go_if_this_process_made_them(spark, tmp_path):
    versions, state = Versions(spark, str(tmp_path / "v")), {"number": 0}
    folders = [tmp_path / f"data-{i}" for i in range(KEPT_STATES + 2)]
    for i, folder in enumerate(folders):
        folder.mkdir()
        if i:
            note_written(str(folder))
        state = versions.publish(state, [str(folder)])
    assert [f.exists() for f in folders] == [True, False] + [True] * KEPT_STATES
