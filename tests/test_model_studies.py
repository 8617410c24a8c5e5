"""The model studies keep to their laws, and agree with plain calculations."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from epiflow.operators import model, model_studies, training
from epiflow.operators.weather import WEATHER_MEASURES
from epiflow.plans import jobs


@pytest.fixture(scope="module")
def history(spark):
    """Made-up weeks of three years: two cities, one of them new in the last year, and one row without a city."""
    rows = [(c, y, w) for y in (2001, 2002, 2003) for w in range(1, 21) for c in ("Iquitos", "Salvador") if c == "Iquitos" or y == 2003]
    frame = spark.createDataFrame([*rows, (None, 2002, 1)], "city string, year int, week_of_year int")
    cases = F.col("week_of_year") * 3 + F.col("year") % 5
    return frame.select("*", *[(F.col("week_of_year") + i).cast("double").alias(m) for i, m in enumerate(WEATHER_MEASURES)], cases.alias("num_cases"))


def test_backtest_baseline(spark, history):
    found = {(r.year, r.city): r for r in model_studies.yearly_backtest(history).collect()}
    assert set(found) == {(2002, "Iquitos"), (2003, "Iquitos"), (2003, "Salvador")}
    rows = history.collect()
    for (year, city), got in found.items():
        earlier = [r for r in rows if r.year < year]
        groups = defaultdict(list)
        for r in earlier:
            for key in {(r.city, r.week_of_year), r.city, "all"}:
                groups[key].append(r.num_cases)
        tested = [r for r in rows if r.year == year and r.city == city]
        errors = []
        for r in tested:
            known = groups.get((city, r.week_of_year)) or groups.get(city) or groups["all"]
            errors.append(abs(sum(known) / len(known) - r.num_cases))
        assert (got.n_train, got.n_test) == (len(earlier), len(tested))
        assert got.mae_baseline == pytest.approx(sum(errors) / len(errors))


def test_later_years_do_not_change_a_backtest(history):
    def of_2002(df):
        return [tuple(r) for r in model_studies.yearly_backtest(df).where("year = 2002").collect()]

    assert of_2002(history) == of_2002(history.where("year < 2003"))


def test_tuning_equals_separate_fits(history):
    matrix = training.training_matrix(history)
    errors, best = model_studies.tune_case_model(matrix, seed=1, depths=(1, 3), tree_counts=(2, 4), k=2)
    found = errors.collect()
    chosen = [r for r in found if r.chosen]
    assert len(found) == 4 and len(chosen) == 1 and chosen[0].mae == min(r.mae for r in found)
    assert len(model.trees_of(best).trees) == chosen[0].n_trees
    total = 0.0
    folds = matrix.withColumn("fold", model_studies._draw(1, *matrix.columns) % 2)
    for fold in (0, 1):
        fitted = model.fit_case_model(folds.where(F.col("fold") != fold).drop("fold"), max_depth=3, max_iter=2)
        scored = model.score(fitted, folds.where(F.col("fold") == fold))
        total += scored.agg(F.sum(F.abs(F.col("prediction") - F.col("num_cases")))).first()[0]
    shorter = next(r for r in found if (r.max_depth, r.n_trees) == (3, 2))
    assert shorter.n_rows == matrix.count() and shorter.mae == pytest.approx(total / shorter.n_rows)


def test_missing_value_strategies(spark, sf001):
    found = {r.strategy: r for r in jobs.missing_value_strategies_job(spark, sf001).collect()}
    assert {s: r.n_rows for s, r in found.items()}["drop_missing"] == jobs.complete_cases_job(spark, sf001).count()
    assert found["drop_missing"].n_filled == 0 < found["fill_dense"].n_filled < found["fill_all"].n_filled
    assert all(r.n_train + r.n_test == r.n_rows for r in found.values())
    assert len({r.n_test for r in found.values()}) == 1
