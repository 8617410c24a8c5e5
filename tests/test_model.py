"""Invariants of the case model, the split and the feature layout."""

import pytest
from pyspark.sql import functions as F

from epiflow.operators import model, training
from epiflow.plans import jobs


@pytest.fixture(scope="module")
def planted(spark):
    """A matrix whose label is a clean function of the mean temperature."""
    base = spark.range(0, 600).select(
        *[(F.col("id") % 6 == i).cast("int").alias(c) for i, c in enumerate(training.INDICATOR_COLUMNS)],
        (F.col("id") % 40 + 280.0).alias("avg_temp_K"),
        (F.col("id") % 7 + 285.0).alias("dew_pt_temp_K"),
        (F.col("id") % 40 + 285.0).alias("max_temp_K"),
        (F.col("id") % 40 + 275.0).alias("min_temp_K"),
        (F.col("id") % 30 + 50.0).alias("rel_hum_pct"),
        (F.col("id") % 40 + 6.85).alias("avg_temp_C"),
    )
    return base.withColumn("num_cases", (F.col("avg_temp_C") * 10).cast("bigint"))


def test_trees_shape_and_weights(spark, planted):
    m = model.fit_case_model(planted)
    trees = model.describe_trees(spark, m).orderBy("tree").collect()
    assert len(trees) == 20
    assert trees[0].weight == 1.0 and all(t.weight == pytest.approx(0.1) for t in trees[1:])
    assert all(0 <= t.depth <= 3 and t.num_features == 11 for t in trees)


def test_model_beats_the_median_on_a_planted_signal(spark, planted):
    split = training.holdout_split(planted, 3)
    train = split.filter("split = 'train'").drop("split")
    test = split.filter("split = 'test'").drop("split")
    m = model.fit_case_model(train)
    scored = model.score(m, model.with_label(test))
    mae = model.regression_metrics(scored).first().mae
    median = train.approxQuantile("num_cases", [0.5], 0.0)[0]
    base = test.agg(F.avg(F.abs(F.col("num_cases") - F.lit(median)))).first()[0]
    assert mae < base / 2


def test_reloaded_model_predicts_the_same(spark, planted, tmp_path):
    m = model.fit_case_model(planted)
    path = str(tmp_path / "m")
    model.save_model(m, path)
    a = model.score(m, planted).select("prediction").collect()
    b = model.score(model.load_model(path), planted).select("prediction").collect()
    assert a == b


def test_split_is_disjoint_complete_repeatable(spark, planted):
    s1 = training.holdout_split(planted, 11)
    s2 = training.holdout_split(planted.repartition(7), 11)
    n = planted.count()
    assert s1.count() == n
    test_share = s1.filter("split = 'test'").count() / n
    sd = (0.2 * 0.8 / n) ** 0.5
    assert abs(test_share - 0.2) < 4 * sd
    key = planted.columns
    assert s1.exceptAll(s2).count() == 0 and s2.exceptAll(s1).count() == 0
    assert s1.select(*key).exceptAll(planted).count() == 0


def test_feature_vectors_layout(spark, planted):
    row = training.feature_vectors(planted.limit(1)).first()
    src = planted.limit(1).first()
    assert row.features == [float(src[c]) for c in training.FEATURE_COLUMNS]
    assert row.label == float(src.num_cases)


def test_evaluate_and_refit_laws(spark, sf001):
    out = jobs.evaluate_and_refit_job(spark, sf001).first()
    n = jobs.training_matrix_of(spark, sf001).count()
    assert out.n_train + out.n_test == n
    assert out.rmse ** 2 == pytest.approx(out.mse)
    assert out.mse >= out.mae ** 2 - 1e-9
    saved = jobs.saved_case_model(spark, sf001)
    m = jobs.training_matrix_of(spark, sf001)
    assert model.score(saved, m).count() == n
