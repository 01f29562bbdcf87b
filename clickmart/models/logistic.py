"""Logistic regression classifier shared by the purchase models."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

CATEGORY_HASH_BUCKETS = 512
"""Number of hash buckets for categorical features, which keeps the model size fixed."""


def with_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    numeric_features: Mapping[str, Column],
    categorical_cols: Sequence[str] = (),
    shrinkage: float = 1.0,
) -> DataFrame:
    """Fit a ridge logistic regression on the 0/1 `label_col` and add `probability` to `scoring_df`.

    Uses iteratively reweighted least squares, which needs about ten passes over `train_df` versus a
    hundred for a gradient method. `shrinkage` is a fixed L2 penalty whose effect decreases with more
    data. If the training data lacks either class, every row gets the smoothed base rate.
    """
    num_examples, num_positives = train_df.agg(
        count("*"), count_if(col(label_col) == 1)
    ).first()
    if num_positives in (0, num_examples):
        return scoring_df.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )

    # Constant features, such as unused hash buckets, would make the solver's equations singular.
    variance_selector = VarianceThresholdSelector(outputCol="varying")
    regression = GeneralizedLinearRegression(
        family="binomial",
        featuresCol="varying",
        labelCol=label_col,
        predictionCol="probability",
        # The solver divides its loss by the total variance of the labels.
        regParam=shrinkage / (num_positives * (1 - num_positives / num_examples)),
        tol=1e-3,
    )
    encoded_df = (
        _with_features(train_df, numeric_features, categorical_cols)
        .select("features", label_col)
        .persist()
    )
    try:
        model = Pipeline(stages=[variance_selector, regression]).fit(encoded_df)
    finally:
        encoded_df.unpersist()
    predictions = model.transform(
        _with_features(scoring_df, numeric_features, categorical_cols)
    )
    return predictions.select(*scoring_df.columns, "probability")


def _with_features(
    df: DataFrame,
    numeric_features: Mapping[str, Column],
    categorical_cols: Sequence[str],
) -> DataFrame:
    inputs = {
        f"_{name}": value.cast("double") for name, value in numeric_features.items()
    }
    df = df.withColumns(inputs)
    input_cols = list(inputs)
    if categorical_cols:
        hasher = FeatureHasher(
            numFeatures=CATEGORY_HASH_BUCKETS,
            inputCols=list(categorical_cols),
            outputCol="_categories",
        )
        df = hasher.transform(df)
        input_cols = [*input_cols, "_categories"]
    return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)
