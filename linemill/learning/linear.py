"""Linear models over named feature columns, saved as Spark ML pipelines.

Feature hashing avoids collecting a category index, and missing or unseen values need no special
handling when scoring. A saved pipeline adds one column, ``estimate``.
"""

from collections.abc import Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, percentile

from linemill import files
from linemill.errors import ConvergenceError
from linemill.sinks.outputs import cached

MAX_ITERATIONS = 2000

_HASH_BUCKETS = 2**14

# Regularisation strength as an equivalent row count. It shrinks rare categories towards the mean.
_PRIOR_ROWS = 5.0


def fit_classifier(
    rows: DataFrame, label: str, features: Sequence[str]
) -> PipelineModel:
    """Fit a logistic regression on a boolean label, or a constant 0.5 if a class is missing."""
    hasher = _build_hasher(features)
    with cached(_build_training_examples(rows, label, hasher)) as examples:
        count, positive_rate = examples.agg(F.count("*"), avg("label")).first()
        if positive_rate in (None, 0.0, 1.0):
            return _build_constant_model(0.5)
        estimator = LogisticRegression(probabilityCol="estimate")
        return PipelineModel(
            [hasher, fit_to_convergence(estimator, examples, _PRIOR_ROWS / count)]
        )


def fit_regressor(
    rows: DataFrame, label: str, features: Sequence[str]
) -> PipelineModel:
    """Fit a linear regression on a bounded integer label, or a constant 0 for empty input.

    Labels are clipped to their 2nd and 98th percentiles to limit the influence of outliers.
    """
    hasher = _build_hasher(features)
    with cached(_build_training_examples(rows, label, hasher)) as examples:
        count, bounds = examples.agg(
            F.count("*"), percentile("label", [0.02, 0.98])
        ).first()
        low, high = bounds or (0.0, 0.0)
        if low == high:
            return _build_constant_model(low)
        clipped = examples.withColumn(
            "label", expr(f"least(greatest(label, {low}D), {high}D)")
        )
        estimator = LinearRegression(predictionCol="estimate")
        return PipelineModel(
            [hasher, fit_to_convergence(estimator, clipped, _PRIOR_ROWS / count)]
        )


def fit_to_convergence(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    reg_param: float,
) -> Model:
    """Fit the estimator, raising ``ConvergenceError`` if it reaches ``MAX_ITERATIONS``.

    Spark's optimiser scales features to unit variance; regularisation uses their original scale.
    """
    estimator.setParams(
        regParam=reg_param, standardization=False, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    model = estimator.fit(examples)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"the loss is still falling after {MAX_ITERATIONS} iterations"
        )
    return model


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted model, overwriting any existing one."""
    files.require_safe_overwrite(SparkSession.active(), path)
    model.write().overwrite().save(path)


def score(path: str, rows: DataFrame, output_col: str) -> DataFrame:
    """Score rows with the model saved at ``path``, adding a scalar prediction as ``output_col``."""
    scored = PipelineModel.load(path).transform(rows)
    is_scalar = dict(scored.dtypes)["estimate"] == "double"
    estimate = col("estimate") if is_scalar else vector_to_array("estimate")[1]
    return scored.select(*rows.columns, estimate.alias(output_col))


def signed_log(value: str) -> str:
    """Return SQL for sign(x) * ln(1 + |x|), which compresses long tails. Null is treated as 0."""
    return f"nvl(signum({value}) * log1p(abs(double({value}))), 0D)"


def _build_hasher(features: Sequence[str]) -> FeatureHasher:
    return FeatureHasher(
        numFeatures=_HASH_BUCKETS, inputCols=list(features), outputCol="features"
    )


def _build_training_examples(
    rows: DataFrame, label: str, hasher: FeatureHasher
) -> DataFrame:
    return hasher.transform(rows).select(
        "features", col(label).cast("double").alias("label")
    )


def _build_constant_model(value: float) -> PipelineModel:
    statement = f"SELECT *, {value!r}D AS estimate FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])
