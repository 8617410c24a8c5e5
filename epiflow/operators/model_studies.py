"""Studies of the case model: tests on unseen years, tuning, and ways to treat missing values.

Their inputs are weekly rows per city, small however large the raw files are. Fits that don't depend
on each other run as concurrent Spark jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.functions.parsing import field, is_missing_text, parse_double, parse_long, split_fields
from epiflow.functions.units import clamp_non_negative
from epiflow.operators.curated import complete_cases, curated_zip
from epiflow.operators.model import case_model_pipeline, fit_case_model, score, trees_of, with_label
from epiflow.operators.profiling import drop_sparse_rows
from epiflow.operators.training import MATRIX_COLUMNS, training_matrix
from epiflow.workspace import computed_once

CONCURRENT_FITS = 8
#: Where the measures of the curated feature file are.
MEASURE_FIELDS = range(4, 24)


def _draw(seed: int, *columns: str) -> Column:
    """A number from 0 to 999,999 that a row's values and the seed decide."""
    return F.pmod(F.xxhash64(*columns, F.lit(seed)), F.lit(1_000_000))


def yearly_backtest(history: DataFrame) -> DataFrame:
    """Predict each year from all earlier ones, and compare with a seasonal average.

    ``mae_baseline`` is the error of predicting the earlier mean of the same city and week, else of the
    city, else of all rows. Rows without a city are learned from but not tested.
    """
    rows = computed_once(training_matrix(history, keep=("city", "year", "week_of_year")).coalesce(1))
    years = sorted(r["year"] for r in rows.select("year").distinct().collect())

    def tested(year: int) -> DataFrame:
        earlier = rows.where(F.col("year") < year)
        model = fit_case_model(earlier.select(*MATRIX_COLUMNS))
        known = earlier.select("city", "week_of_year", "num_cases")
        by_week = known.groupBy("city", "week_of_year").agg(F.avg("num_cases").alias("of_week"))
        by_city = known.groupBy("city").agg(F.avg("num_cases").alias("of_city"))
        overall = known.agg(F.avg("num_cases").alias("of_all"), F.count("*").alias("n_train")).first()
        scored = score(model, rows.where((F.col("year") == year) & F.col("city").isNotNull()))
        scored = scored.join(by_week, ["city", "week_of_year"], "left").join(by_city, "city", "left")
        usual = F.coalesce("of_week", "of_city", F.lit(overall["of_all"]))
        return scored.groupBy("year", "city").agg(
            F.lit(overall["n_train"]).cast("long").alias("n_train"),
            F.count("*").alias("n_test"),
            F.avg(F.abs(clamp_non_negative(F.col("prediction")) - F.col("num_cases"))).alias("mae_model"),
            F.avg(F.abs(usual - F.col("num_cases"))).alias("mae_baseline"),
        )

    def result(year: int) -> list:
        return tested(year).collect()

    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        found = [row for part in pool.map(result, years[1:]) for row in part]
    schema = "year int, city string, n_train long, n_test long, mae_model double, mae_baseline double"
    return history.sparkSession.createDataFrame(found, schema)


def tune_case_model(
    matrix: DataFrame, seed: int, depths: tuple[int, ...] = (2, 3, 5), tree_counts: tuple[int, ...] = (10, 20), k: int = 3
) -> tuple[DataFrame, PipelineModel]:
    """Compare depths and numbers of trees by ``k``-fold cross-validation.

    Returns one row per setting, and the model of the best one fitted on all rows. Boosting adds one
    tree after another, so the longest model of a depth and fold also tells the error of the shorter ones.
    """
    rows = computed_once(matrix.withColumn("fold", _draw(seed, *matrix.columns) % k).coalesce(1))
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}

    def errors(task: tuple[int, int]) -> list[float]:
        depth, fold = task
        train = rows.where(F.col("fold") != fold).drop("fold")
        model = fit_case_model(train, max_depth=depth, max_iter=max(tree_counts))
        held_out = model.stages[0].transform(with_label(rows.where(F.col("fold") == fold)))
        return trees_of(model).evaluateEachIteration(held_out, "absolute")

    tasks = [(depth, fold) for depth in depths for fold in sizes]
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        found = dict(zip(tasks, pool.map(errors, tasks)))
    n = sum(sizes.values())
    mae = {(t, d): sum(found[d, f][t - 1] * size for f, size in sizes.items()) / n for d in depths for t in tree_counts}
    best = min(mae, key=lambda setting: (mae[setting], setting))
    table = [(d, t, n, error, (t, d) == best) for (t, d), error in mae.items()]
    schema = "max_depth int, n_trees int, n_rows long, mae double, chosen boolean"
    model = fit_case_model(rows.drop("fold"), max_depth=best[1], max_iter=best[0])
    return matrix.sparkSession.createDataFrame(table, schema), model


def missing_value_strategies(feature_lines: DataFrame, label_lines: DataFrame, seed: int, test_fraction: float = 0.2) -> DataFrame:
    """Compare dropping incomplete rows, filling all but sparse rows, and filling every row.

    All three are tested on the same complete rows, drawn by ``seed``. A filled measure gets the mean of
    its present values over the strategy's own training rows. A present measure that is no number is an error.
    """
    fields, cases = split_fields("feature_line"), parse_long(field(split_fields("label_line"), 3))

    def measure(i: int) -> Column:
        text = field(fields, i)
        wrong = F.raise_error(F.concat(F.lit("not a number: "), text)).cast("double")
        return F.when(~is_missing_text(text), F.coalesce(parse_double(text), wrong)).alias(f"m{i}")

    measures = [f"m{i}" for i in MEASURE_FIELDS]
    complete = complete_cases(feature_lines, label_lines).select("line_no", F.lit(True).alias("drop_missing"))
    dense = drop_sparse_rows(feature_lines).select("line_no", F.lit(True).alias("fill_dense"))
    pairs = curated_zip(feature_lines, label_lines).where("joined IS NOT NULL").where(cases.isNotNull())
    pairs = pairs.select("line_no", field(fields, 0).alias("code"), *map(measure, MEASURE_FIELDS), cases.cast("double").alias("label"))
    pairs = pairs.join(complete, "line_no", "left").join(dense, "line_no", "left").withColumn("fill_all", F.lit(True))
    in_test = F.coalesce("drop_missing", F.lit(False)) & (_draw(seed, "line_no") < int(test_fraction * 1_000_000))
    rows = computed_once(pairs.withColumn("test", in_test).coalesce(1))
    codes = sorted(r["code"] for r in rows.select("code").distinct().collect())
    inputs = measures + [f"code{i}" for i in range(len(codes))]

    def result(strategy: str) -> tuple:
        kept = rows.where(strategy)
        means = kept.where("NOT test").agg(*[F.avg(m).alias(m) for m in measures]).first().asDict()
        filled = kept.select(
            "test",
            "label",
            sum((F.col(m).isNull().cast("int") for m in measures), F.lit(0)).alias("n_filled"),
            *[F.coalesce(m, F.lit(means[m])).alias(m) for m in measures],
            *[(F.col("code") == code).cast("int").alias(f"code{i}") for i, code in enumerate(codes)],
        )
        assembler = VectorAssembler(inputCols=inputs, outputCol="features")
        model = Pipeline(stages=[assembler, case_model_pipeline().getStages()[-1]]).fit(filled.where("NOT test"))
        mae = model.transform(filled.where("test")).agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
        n = filled.agg(F.count("*"), F.sum("n_filled"), F.count_if(~F.col("test")), F.count_if("test")).first()
        return (strategy, *n, mae)

    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        found = list(pool.map(result, ["drop_missing", "fill_dense", "fill_all"]))
    schema = "strategy string, n_rows long, n_filled long, n_train long, n_test long, mae double"
    return feature_lines.sparkSession.createDataFrame(found, schema)
