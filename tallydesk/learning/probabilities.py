"""Helpers for binary classification with logistic regression.

Each example has a boolean ``outcome`` label, which is null if unknown, and an array of ``features``.
"""

from collections.abc import Iterable, Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from tallydesk.functions.expressions import named_columns, quoted
from tallydesk.functions.numbers import safe_divide

REGULARIZATION = 0.005
MAX_ITERATIONS = 50
TOLERANCE = 1e-4
# Scores are rounded to this many decimals for ranking, which leaves at most 10,001 distinct values to sort.
SCORE_DECIMALS = 4


def one_hot_features(column: str, values: Iterable[str]) -> dict[str, str]:
    """Return one indicator expression per listed value. Unlisted values match none of them."""
    return {f"{column}={value}": f"{column} = {quoted(value)}" for value in values}


def log_scale(expr: str) -> str:
    """Return a log1p expression for a count or duration, treating null and negative values as zero."""
    return f"log1p(greatest({expr}, 0))"


def feature_array(features: Mapping[str, str]) -> str:
    """Return an expression that assembles the features into an array of doubles, filling nulls with zero."""
    return f"array({', '.join(f'coalesce(CAST({expr} AS DOUBLE), 0D)' for expr in features.values())})"


def fit(examples: DataFrame, features: Mapping[str, str]) -> LogisticRegressionModel:
    """Fit a logistic regression model on the labelled examples.

    One all-zero example per class is added, so training works even if a class is missing from the data.
    """
    dummy_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS outcome", f"array_repeat(0D, {len(features)}) AS features"
    )
    labelled_examples = (
        examples.where("outcome IS NOT NULL")
        .select("outcome", "features")
        .unionByName(dummy_examples)
    )
    training_data = labelled_examples.select(
        *named_columns(label="CAST(outcome AS DOUBLE)"),
        array_to_vector("features").alias("features"),
    )
    return LogisticRegression(
        regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(training_data)


def with_score(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace ``features`` with ``score``, the predicted probability of the positive class."""
    predictions = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return predictions.select(
        *examples.drop("features").columns,
        vector_to_array("probability")[1].alias("score"),
    )


def evaluate_scores(predictions: DataFrame) -> DataFrame:
    """Return one row with the count, calibration metrics and ROC AUC of the labelled predictions."""
    score_buckets = (
        predictions.where("outcome IS NOT NULL")
        .groupBy(*named_columns(step=f"rint(score * {10**SCORE_DECIMALS})"))
        .agg(
            *named_columns(
                yes="count_if(outcome)", no="count_if(NOT outcome)", scores="sum(score)"
            )
        )
        .selectExpr("*", "sum(no) OVER (ORDER BY step) - no / 2 AS outranked")
    )
    return score_buckets.agg(
        *named_columns(
            held_out="coalesce(sum(yes + no), 0)",
            outcome_share=safe_divide("sum(yes)", "sum(yes + no)"),
            mean_score=safe_divide("sum(scores)", "sum(yes + no)"),
            roc_auc=safe_divide(
                safe_divide("sum(yes * outranked)", "sum(yes)"), "sum(no)"
            ),
        )
    )
