"""Linear models fitted with MLlib and returned as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.amounts import safe_divide
from tallyard.primitives.measures import running_sum
from tallyard.primitives.ordered import OrderedGroups
from tallyard.sources.scratch import stage

# A small ridge penalty keeps the fit stable with collinear features or separable classes.
RIDGE_PENALTY = 1e-3

# Floating-point sums vary in their last digits with task completion order. Rounding each weight
# to this many decimals makes the scores reproducible for the same input.
WEIGHT_DECIMALS = 5


def fit_linear_regression(
    examples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Return the least-squares prediction of the label as an expression over the features."""
    train_df, (min_label, max_label, _) = _prepare_training_data(
        examples, features, label
    )
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    return _fit_linear_predictor(
        LinearRegression(solver="normal", regParam=RIDGE_PENALTY), train_df, features
    )


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Return the positive class probability as an expression over the features.

    If the training data is empty or has only one class, return the Laplace-smoothed positive rate.
    """
    train_df, (min_label, max_label, count) = _prepare_training_data(
        examples, features, label
    )
    if min_label == max_label:
        return F.lit(((min_label or 0.0) * count + 1) / (count + 2))
    logit = _fit_linear_predictor(
        LogisticRegression(regParam=RIDGE_PENALTY), train_df, features
    )
    return 1 / (1 + F.exp(-logit))


def evaluate_classifier(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the sample count, ROC AUC, mean probability and actual positive rate."""
    class_counts = (
        predictions.where(F.col(label_col).isNotNull())
        .groupBy(probability_col)
        .agg(
            F.count_if(label_col).alias("hits"),
            F.count_if(~F.col(label_col)).alias("misses"),
        )
    )
    ranked = OrderedGroups.of(stage(class_counts), [], [probability_col]).measured(
        misses_below=running_sum("misses", own_row=False)
    )
    positives = F.col("hits")
    negatives = F.col("misses")
    concordant_pairs = F.sum(positives * (F.col("misses_below") + negatives / 2))
    sample_count = F.sum(positives + negatives)
    return ranked.rows.agg(
        F.coalesce(sample_count, F.lit(0)).alias("tested"),
        safe_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
        safe_divide(
            F.sum(F.col(probability_col) * (positives + negatives)), sample_count
        ).alias("mean_probability"),
        safe_divide(F.sum(positives), sample_count).alias("observed_share"),
    )


def _prepare_training_data(
    examples: DataFrame, features: Sequence[str], label: Column
) -> tuple[DataFrame, tuple[float | None, float | None, int]]:
    train_df = stage(examples.select(*features, label.cast("double").alias("label")))
    return train_df, train_df.agg(F.min("label"), F.max("label"), F.count("*")).first()


def _fit_linear_predictor(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str]
) -> Column:
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.array(*features)))
    )
    terms = [
        F.col(name) * round(float(weight), WEIGHT_DECIMALS)
        for name, weight in zip(features, model.coefficients)
    ]
    return sum(terms, F.lit(round(model.intercept, WEIGHT_DECIMALS)))
