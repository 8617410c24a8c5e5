"""The forecast stream equals the batch computation, across batches and restarts."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from epiflow.operators import forecast, store
from epiflow.plans import jobs
from epiflow.sources.lines import FORECAST_DOCS, STORED_PREDICTIONS, read_table
from epiflow.streaming import cycles
from epiflow.streaming import forecasts as fstream
from tests.oracle import spark_bag


def land_in_chunks(docs, folder, n_chunks):
    """Write the documents as ``n_chunks`` Parquet files in arrival order."""
    ranked = docs.withColumn("_chunk", F.ntile(n_chunks).over(Window.orderBy("received_at", "doc_id")))
    chunks = []
    for i in range(1, n_chunks + 1):
        path = os.path.join(folder, f"chunk-{i:03d}")
        ranked.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(path)
        chunks.append(path)
    return chunks


def test_stream_features_equal_batch(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, FORECAST_DOCS)
    land = tmp_path / "land"
    land_in_chunks(docs, str(land), 4)
    stream = fstream.forecast_stream(spark, str(land) + "/*", max_files_per_trigger=1)
    fstream.start_feature_stream(stream, str(tmp_path / "f"), str(tmp_path / "q"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "f")).drop("batch")
    want = forecast.forecast_features(docs)
    assert spark_bag(got.select(*want.columns))[1] == spark_bag(want)[1]
    bad = spark.read.parquet(str(tmp_path / "q")).drop("batch")
    assert spark_bag(bad)[1] == spark_bag(forecast.forecast_quarantine(docs))[1]


def expected_store(spark, sf001, m):
    """Brute force: per city and day, the row with the latest poll among stored and scored."""
    stored = read_table(spark, sf001, STORED_PREDICTIONS).drop("index")
    scored = store.scored_to_store_rows(fstream.score_features(m, forecast.forecast_features(read_table(spark, sf001, FORECAST_DOCS))))
    rows = [r.asDict() for r in stored.collect()] + [r.asDict() for r in scored.collect()]
    best = {}
    for r in rows:
        k = (r["city"], r["wkfrstday"])
        if k not in best or r["polled_at"] > best[k]["polled_at"]:
            best[k] = r
    return best


@pytest.mark.parametrize("n_chunks,restarts", [(1, 1), (5, 5)])
def test_prediction_stream_restarts_end_as_one_run(spark, sf001, tmp_path, n_chunks, restarts):
    m = jobs.saved_case_model(spark, sf001)
    run = str(tmp_path / "run")
    name = jobs.new_prediction_store(spark, sf001, run)
    docs = read_table(spark, sf001, FORECAST_DOCS)
    land = tmp_path / "land"
    chunks = land_in_chunks(docs, str(land), n_chunks)
    ck = str(tmp_path / "ck")
    for i in range(restarts):
        stream = fstream.forecast_stream(spark, str(land) + "/*", max_files_per_trigger=1)
        fstream.start_prediction_stream(stream, m, name, str(tmp_path / "q"), ck)
    final = {(r.city, r.wkfrstday): r for r in store.read_store(spark, name).collect()}
    want = expected_store(spark, sf001, m)
    assert set(final) == set(want)
    for k, r in final.items():
        w = want[k]
        assert r.polled_at == w["polled_at"]
        assert r.num_cases == pytest.approx(w["num_cases"])
        assert r.avg_temp_K == pytest.approx(w["avg_temp_K"])
        assert r.num_cases >= 0
    stored_idx = {(r.city, r.wkfrstday): r["index"] for r in read_table(spark, sf001, STORED_PREDICTIONS).collect()}
    assert all(final[k]["index"] == i for k, i in stored_idx.items())
    new_idx = [r["index"] for k, r in final.items() if k not in stored_idx]
    assert len(set(new_idx)) == len(new_idx) and min(new_idx) > max(stored_idx.values())
    assert len(chunks) == n_chunks


def test_replaying_the_same_documents_changes_nothing(spark, sf001, tmp_path):
    m = jobs.saved_case_model(spark, sf001)
    name = jobs.new_prediction_store(spark, sf001, str(tmp_path / "run"))
    docs = read_table(spark, sf001, FORECAST_DOCS)
    rows = store.scored_to_store_rows(fstream.score_features(m, forecast.forecast_features(docs)))
    store.upsert_predictions(spark, name, rows)
    once = spark_bag(store.read_store(spark, name))[1]
    store.upsert_predictions(spark, name, rows)
    assert spark_bag(store.read_store(spark, name))[1] == once


def test_cycles_are_logged_while_the_stream_runs_and_after_a_restart(spark, sf001, tmp_path):
    m = jobs.saved_case_model(spark, sf001)
    name = jobs.new_prediction_store(spark, sf001, str(tmp_path / "run"))
    before = store.read_store(spark, name).count()
    docs = read_table(spark, sf001, FORECAST_DOCS)
    land, log = tmp_path / "land", str(tmp_path / "cycles")
    land_in_chunks(docs, str(land), 4)

    def start(pattern):
        stream = fstream.forecast_stream(spark, f"{land}/{pattern}", max_files_per_trigger=1)
        return fstream.start_prediction_stream(
            stream, m, name, str(tmp_path / "q"), str(tmp_path / "ck"), {"processingTime": "1 second"}, wait=False, cycles_dir=log
        )

    for pattern, done in (("chunk-00[12]", 2), ("*", 4)):
        query = start(pattern)
        assert cycles.read_cycles(spark, log).count() >= done - 2
        n_docs = sum(spark.read.parquet(str(p)).count() for p in sorted(land.iterdir())[done - 2 : done])
        cycles.wait_for_documents(query, n_docs)
        assert query.isActive and cycles.read_cycles(spark, log).count() == done
        query.stop()
    rows = cycles.read_cycles(spark, log).orderBy("cycle").collect()
    assert [r.cycle for r in rows] == [1, 2, 3, 4]
    assert rows[2].avg_seconds == pytest.approx(sum(r.seconds for r in rows[:3]) / 3)
    assert sum(r.n_docs for r in rows) == docs.count()
    assert sum(r.n_rejected for r in rows) == forecast.forecast_quarantine(docs).count()
    assert sum(r.n_new for r in rows) == store.read_store(spark, name).count() - before


def test_waiting_for_a_stopped_stream_is_an_error(spark, sf001, tmp_path):
    stream = fstream.forecast_stream(spark, os.path.join(sf001, "forecast_docs.parquet") + "*")
    query = fstream.start_feature_stream(stream, str(tmp_path / "f"), str(tmp_path / "q"), str(tmp_path / "ck"))
    with pytest.raises(RuntimeError, match="was stopped"):
        cycles.wait_for_documents(query, 10**9)
