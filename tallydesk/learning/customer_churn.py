"""Compute a churn score for each customer from company attributes and support history."""

from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tallydesk.domain import TIERS
from tallydesk.functions.dates import days_apart, timestamp_literal
from tallydesk.functions.expressions import named_columns
from tallydesk.functions.numbers import safe_divide
from tallydesk.learning.probabilities import (
    feature_array,
    fit,
    one_hot_features,
    log_scale,
    evaluate_scores,
    with_score,
)
from tallydesk.learning.storage import load_models, save_models
from tallydesk.plans.warehouse import Warehouse
from tallydesk.session import run_concurrently
from tallydesk.sources.scratch import materialize, resolve_target

NUM_FOLDS = 3

# Exclude status and anything that depends on it, such as health or last update time, to avoid target leakage.
FEATURES = {
    **one_hot_features("company_tier", TIERS),
    "company_has_left": "NOT company_is_active",
    "tenure": log_scale("days_as_customer"),
    "never_wrote": "total_threads = 0",
    "silence": log_scale("days_silent"),
    "silence_in_years": "least(days_silent / 365, 1)",
    "threads": log_scale("total_threads"),
    "escalations": log_scale("escalated_threads"),
    "escalated_share": safe_divide("escalated_threads", "total_threads"),
    "open_share": safe_divide("open_threads", "total_threads"),
    "response_time": log_scale("avg_first_response_time_mins"),
    "resolution_time": log_scale("avg_resolution_time_mins"),
}


def customer_health_score(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Score how likely each customer is to have churned, using out-of-fold predictions.

    Customers are hashed into folds by id, and each fold is scored by a model trained on the others.
    """
    examples = materialize(build_customer_examples(Warehouse.open(spark, folder)))
    models = run_concurrently(
        spark,
        lambda fold: fit(examples.where(f"fold <> {fold}"), FEATURES),
        range(NUM_FOLDS),
    )
    predictions = _score_by_fold(examples, models)
    save_models(
        models,
        evaluate_scores(predictions),
        resolve_target(spark, target, "customer-churn"),
    )
    return _published(predictions)


def rescore(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Score current customers using the models saved in ``target``."""
    examples = materialize(build_customer_examples(Warehouse.open(spark, folder)))
    return _published(
        _score_by_fold(examples, load_models(spark, target, LogisticRegressionModel))
    )


def build_customer_examples(warehouse: Warehouse) -> DataFrame:
    """Build one example per customer, as of the run time."""
    run_time = timestamp_literal(warehouse.run_time)
    duration_columns = named_columns(
        days_as_customer=days_apart("created_at", run_time),
        days_silent=days_apart("last_thread_at", run_time),
    )
    example_columns = named_columns(
        fold=f"pmod(xxhash64(customer_id), {NUM_FOLDS})",
        outcome="is_churned",
        features=feature_array(FEATURES),
    )
    return (
        warehouse["dim_customer"]
        .select("*", *duration_columns)
        .select("customer_id", *example_columns)
    )


def _score_by_fold(
    examples: DataFrame, models: list[LogisticRegressionModel]
) -> DataFrame:
    fold_predictions = (
        with_score(examples.where(f"fold = {fold}"), model)
        for fold, model in enumerate(models)
    )
    return reduce(DataFrame.unionByName, fold_predictions)


def _published(predictions: DataFrame) -> DataFrame:
    return predictions.selectExpr(
        "customer_id", "outcome AS is_churned", "score AS churn_score"
    )
