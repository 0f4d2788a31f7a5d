"""Linear models over hashed categorical features, trained with Spark ML."""

from collections.abc import Callable, Mapping

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, lit, xxhash64

from fleetlake.functions.columns import ColumnOrName
from fleetlake.plans.evaluation import cached

_MIN_ROWS_PER_TASK = 40_000
_MAX_ROWS_PER_TASK = 5_000_000


def hash_feature(name: str, value: ColumnOrName) -> Column:
    """Hash a categorical feature's name and value; null is treated as its own category."""
    return xxhash64(lit(name), value)


def hash_features(features: Mapping[str, ColumnOrName]) -> Column:
    """Return an array of the row's hashed categorical features."""
    return array(*[hash_feature(name, value) for name, value in features.items()])


def fit_ridge_regression(
    training: DataFrame,
    row_count: int,
    prior_rows: float,
    num_features: int = 1 << 16,
    max_iterations: int = 20,
) -> Callable[[DataFrame], DataFrame]:
    """Fit a ridge regression of ``label`` on the categorical features in ``traits``.

    Each coefficient is regularized as if ``prior_rows`` extra rows showed no effect. Features are
    hashed into ``num_features`` buckets, so the model has a fixed size and needs no vocabulary.
    Rows with identical features are aggregated into one weighted example before the shuffle.
    Returns a function that adds ``prediction`` to a DataFrame with a ``traits`` column.
    """
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features, binary=True
    )
    regression = LinearRegression(
        weightCol="weight",
        solver="l-bfgs",
        regParam=prior_rows / row_count,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-3,
    )
    examples = training.groupBy("traits").agg(
        avg("label").alias("label"), count("*").alias("weight")
    )
    # Every iteration is a job that returns one gradient per task, so keep the task count low.
    parallelism = training.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(parallelism, row_count // _MIN_ROWS_PER_TASK),
        row_count // _MAX_ROWS_PER_TASK,
        1,
    )
    with cached(
        hashing_tf.transform(examples.coalesce(num_tasks)).drop("traits")
    ) as cached_examples:
        model = regression.fit(cached_examples)
    return lambda rows: model.transform(hashing_tf.transform(rows)).drop("features")
