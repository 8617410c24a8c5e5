"""The boosted-tree case model: fit, score, measure, save and reload.

The model predicts weekly cases from the 11 features of
``epiflow.operators.training``: gradient-boosted regression trees with
absolute-error loss, 20 iterations, depth 3, learning rate 0.1 and 32 bins,
every feature continuous.  It is a ``PipelineModel`` (assembler plus trees),
so batch and streaming scoring apply the same feature layout.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.operators.training import LABEL_COLUMN, feature_assembler, holdout_split

DEFAULT_PARAMS = {"max_iter": 20, "loss": "absolute", "max_depth": 3, "step_size": 0.1, "max_bins": 32}


def case_model_pipeline(
    max_iter: int = 20,
    loss: str = "absolute",
    max_depth: int = 3,
    step_size: float = 0.1,
    max_bins: int = 32,
    seed: int = 7,
) -> Pipeline:
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="label",
        predictionCol="prediction",
        maxIter=max_iter,
        lossType=loss,
        maxDepth=max_depth,
        stepSize=step_size,
        maxBins=max_bins,
        seed=seed,
    )
    return Pipeline(stages=[feature_assembler(), gbt])


def with_label(matrix: DataFrame) -> DataFrame:
    return matrix.withColumn("label", F.col(LABEL_COLUMN).cast("double"))


def fit_case_model(matrix: DataFrame, **params) -> PipelineModel:
    return case_model_pipeline(**params).fit(with_label(matrix))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus the model's ``prediction``; other columns unchanged."""
    return model.transform(df).drop("features")


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Mean absolute error, mean squared error and its root, in one aggregation."""
    e = F.col(prediction) - F.col(label)
    m = scored.agg(F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"))
    return m.select("mae", "mse", F.sqrt("mse").alias("rmse"))


def save_model(model: PipelineModel, path: str) -> None:
    """Write the model to ``path``, replacing any model saved there.

    Callers fit first and save after, so a failed fit never removes the
    previous model.
    """
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def trees_of(model: PipelineModel) -> GBTRegressionModel:
    return model.stages[-1]


TREE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("num_features", T.IntegerType()),
    ]
)


def describe_trees(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per tree of the ensemble: index, weight, depth, feature count."""
    gbt = trees_of(model)
    rows = [(i, float(w), int(t.depth), int(t.numFeatures)) for i, (t, w) in enumerate(zip(gbt.trees, gbt.treeWeights))]
    return spark.createDataFrame(rows, TREE_SCHEMA)


METRICS_SCHEMA = T.StructType(
    [
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
    ]
)


def evaluate_and_refit(matrix: DataFrame, model_path: str, seed: int, **params) -> DataFrame:
    """Fit on ~80%, measure on the held-out ~20%, refit on all rows and save.

    Returns one row: train and test sizes and the hold-out MAE, MSE, RMSE.
    The matrix is cached across the two fits; it is a city-week table, small
    whatever the size of the raw files.  The two fits do not depend on each
    other, so they are submitted as concurrent Spark jobs; the refitted model
    is saved only after both have succeeded.
    """
    spark = matrix.sparkSession
    split = holdout_split(matrix, seed).persist()
    try:
        split.count()
        train = split.filter(F.col("split") == "train").drop("split")
        test = split.filter(F.col("split") == "test").drop("split")
        with ThreadPoolExecutor(max_workers=2) as pool:
            held_out = pool.submit(fit_case_model, train, **params)
            refit = pool.submit(fit_case_model, split.drop("split"), **params)
            model, full = held_out.result(), refit.result()
        scored = model.transform(with_label(test))
        n = split.agg(
            F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test")
        ).first()
        m = regression_metrics(scored).first()
        save_model(full, model_path)
    finally:
        split.unpersist()
    row = {"n_train": n["n_train"], "n_test": n["n_test"], "mae": m["mae"], "mse": m["mse"], "rmse": m["rmse"]}
    return spark.createDataFrame([(row["n_train"], row["n_test"], row["mae"], row["mse"], row["rmse"])], METRICS_SCHEMA)
