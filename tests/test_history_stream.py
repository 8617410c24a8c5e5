"""The streamed history equals the batch one, however the lines are cut into files and runs."""

import pytest
from pyspark.sql import functions as F

from epiflow.plans import jobs
from epiflow.sources.lines import NOTIFICATION_LINES, WEATHER_LINES, read_table
from epiflow.streaming import history
from tests.oracle import spark_bag


def land(lines, folder, name, parts, part):
    """Append one of several parts of a table as a file; lines are spread by their hash."""
    lines.where(F.pmod(F.xxhash64("file_name", "line_no"), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_restarted_stream_equals_the_whole_history(spark, sf001, tmp_path):
    weather, notifications = (read_table(spark, sf001, t) for t in (WEATHER_LINES, NOTIFICATION_LINES))
    curated = jobs.curated_panel_job(spark, sf001)
    for part in range(3):
        land(notifications, tmp_path, "n", 3, part)
        if part != 1:
            land(weather, tmp_path, "w", 2, part // 2)
        lines = history.line_stream(spark, f"{tmp_path}/w", f"{tmp_path}/n", max_files=1)
        history.start_history_stream(lines, curated, f"{tmp_path}/run")
    assert spark_bag(history.read_published(spark, f"{tmp_path}/run"))[1] == spark_bag(jobs.history_rows_of(spark, sf001))[1]


def test_batch_that_stops_half_way_counts_once(spark, sf001, tmp_path, monkeypatch):
    weather, notifications = (read_table(spark, sf001, t) for t in (WEATHER_LINES, NOTIFICATION_LINES))
    land(weather, tmp_path, "w", 1, 0)
    land(notifications, tmp_path, "n", 1, 0)
    curated = jobs.curated_panel_job(spark, sf001)

    def run():
        history.start_history_stream(history.line_stream(spark, f"{tmp_path}/w", f"{tmp_path}/n"), curated, f"{tmp_path}/run")

    with monkeypatch.context() as m:
        m.setattr(history, "union_panels", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            run()
    run()
    assert spark_bag(history.read_published(spark, f"{tmp_path}/run"))[1] == spark_bag(jobs.history_rows_of(spark, sf001))[1]
