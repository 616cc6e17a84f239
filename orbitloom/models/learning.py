"""Linear models on categorical features, shared by the run and error models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, ln

from orbitloom.sources.scratch import materialise

# Feature hashing avoids collecting a vocabulary of hosts or receivers and handles unseen categories.
NUM_HASHED_FEATURES = 1 << 14
# Regularisation shrinks each category's coefficient towards zero, as if by this many zero-effect rows.
PRIOR_ROWS = 2.0

_ESTIMATOR_PARAMS = {
    "weightCol": "rows",
    "standardization": False,
    "maxIter": 100,
    "tol": 1e-4,
}


def _fit(
    weighted_rows: DataFrame,
    features: Sequence[str],
    estimator: LinearRegression | LogisticRegression,
) -> PipelineModel | None:
    """Fit on one weighted row per combination of features, so the training rows are read only once."""
    weighted_rows = materialise(weighted_rows)
    row_count = weighted_rows.agg(F.sum("rows")).first()[0]
    if not row_count:
        return None
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
    )
    return Pipeline(stages=[hasher, estimator.setRegParam(PRIOR_ROWS / row_count)]).fit(
        weighted_rows
    )


def fit_log_target_regressor(
    training: DataFrame, features: Sequence[str], target: str
) -> PipelineModel | None:
    """Fit a regression on the log of a positive target to dampen outliers. Return None for empty input."""
    weighted_rows = training.groupBy(*features).agg(
        avg(ln(target)).alias("label"), count("*").alias("rows")
    )
    return _fit(weighted_rows, features, LinearRegression(**_ESTIMATOR_PARAMS))


def fit_classifier(
    training: DataFrame, features: Sequence[str], target: str
) -> PipelineModel | None:
    """Fit a logistic regression on a boolean target. Return None for empty input."""
    weighted_rows = training.groupBy(
        *features, col(target).cast("double").alias("label")
    ).agg(count("*").alias("rows"))
    return _fit(
        weighted_rows,
        features,
        LogisticRegression(family="binomial", **_ESTIMATOR_PARAMS),
    )


def predict(model: PipelineModel | None, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted value or positive-class probability as `output_col`; null if there is no model."""
    if model is None:
        return df.withColumn(output_col, lit(None).cast("double"))
    scored = model.transform(df)
    prediction = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else exp("prediction")
    )
    return scored.select(*df.columns, prediction.alias(output_col))
