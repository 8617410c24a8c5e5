"""Physical plans stay JVM-side, prune columns, push filters and broadcast the dimension."""

import pytest

from epiflow.plans import jobs


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


@pytest.mark.parametrize(
    "job",
    [
        jobs.surveillance_panel_job,
        jobs.unified_history_job,
        jobs.training_matrix_job,
        jobs.forecast_rollup_job,
        jobs.describe_numeric_job,
        jobs.history_ordered_job,
        jobs.live_prediction_feed_job,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(n in plan for n in PYTHON_NODES), plan


def test_flagship_prunes_and_pushes_the_header_filter(spark, sf001):
    df = jobs.surveillance_panel_job(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(line_no,1)" in text
    assert "ReadSchema: struct<line_no:bigint,line:string>" in text
    assert "file_name" not in text.split("ReadSchema")[1].split("\n")[0]


def test_city_dimension_is_broadcast(spark, sf001):
    plan = plan_of(jobs.live_prediction_feed_job(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("job", [jobs.notification_duplicates_job, jobs.station_weekly_coverage_job])
def test_distinct_counts_do_not_copy_rows(spark, sf001, job):
    assert "Expand" not in job(spark, sf001)._jdf.queryExecution().toString()


def test_each_forecast_document_is_parsed_once(spark, sf001):
    for job in (jobs.forecast_rollup_job, jobs.forecast_quarantine_job):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1
