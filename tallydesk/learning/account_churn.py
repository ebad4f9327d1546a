"""Predict the probability that an active account churns in the following month."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tallydesk.domain import BILLED_TIERS, IS_BILLED
from tallydesk.functions.dates import date_literal, start_of
from tallydesk.functions.expressions import named_columns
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
from tallydesk.sources.scratch import materialize, resolve_target

HOLDOUT_START = date(2024, 10, 1)

FEATURES = {
    **one_hot_features("company_tier", BILLED_TIERS),
    "revenue": log_scale("mrr_usd"),
    "revenue_fell": "mrr_usd < recent_peak_mrr",
    "tenure": log_scale("months_seen"),
    "left_before": "months_inactive > 0",
    "recent_threads": log_scale("recent_threads"),
    "recent_escalations": "recent_escalations / (greatest(recent_threads, recent_escalations) + 2)",
    "recent_breaches": "recent_breaches / (greatest(recent_threads, recent_breaches) + 2)",
    "escalations": "all_escalations / (greatest(all_threads, all_escalations) + 5)",
    "breaches": "all_breaches / (greatest(all_threads, all_breaches) + 5)",
}


def company_churn_score(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    held_out_from: date = HOLDOUT_START,
) -> DataFrame:
    """Score how likely each active account is to churn in the following month.

    The model is trained on the months before ``held_out_from`` and scores the remaining months.
    """
    examples = materialize(build_account_examples(Warehouse.open(spark, folder)))
    is_holdout = f"snapshot_month >= {date_literal(held_out_from)}"
    model = fit(examples.where(f"NOT {is_holdout}"), FEATURES)
    predictions = with_score(examples.where(is_holdout), model)
    save_models(
        [model],
        evaluate_scores(predictions),
        resolve_target(spark, target, "account-churn"),
    )
    return _published(predictions)


def rescore(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Score account-months with an unknown outcome using the model saved in ``target``."""
    (model,) = load_models(spark, target, LogisticRegressionModel)
    return _published(
        with_score(
            build_account_examples(Warehouse.open(spark, folder)).where(
                "outcome IS NULL"
            ),
            model,
        )
    )


def build_account_examples(warehouse: Warehouse) -> DataFrame:
    """Build one example per active, billed account and month, with point-in-time features as of month end.

    Events and breaches are pre-aggregated by month, so each window has one row per month.
    """
    events = warehouse["stg_thread_events"].where(
        "event_type IN ('thread_created', 'thread_escalated')"
    )
    breaches = warehouse["stg_sla_breaches"].selectExpr(
        "company_id", "breach_month", "'breach'", "thread_id"
    )
    metric_event_types = {
        "threads": "thread_created",
        "escalations": "thread_escalated",
        "breaches": "breach",
    }
    monthly_activity = (
        events.select(
            "company_id",
            *named_columns(snapshot_month=start_of("month", "occurred_at")),
            "event_type",
            "thread_id",
        )
        .union(breaches)
        .distinct()
        .groupBy("company_id", "snapshot_month")
        .agg(
            *named_columns(
                **{
                    metric: f"count_if(event_type = '{event_type}')"
                    for metric, event_type in metric_event_types.items()
                }
            )
        )
    )
    company_window = "PARTITION BY company_id ORDER BY snapshot_month"
    rolling_window = (
        f"{company_window} RANGE BETWEEN INTERVAL 2 MONTHS PRECEDING AND CURRENT ROW"
    )
    has_next_month = (
        f"lead(snapshot_month) OVER ({company_window}) = add_months(snapshot_month, 1)"
    )
    account_months = warehouse["stg_company_snapshots"].join(
        monthly_activity, ["company_id", "snapshot_month"], "full"
    )
    window_columns = named_columns(
        outcome=f"IF({has_next_month}, NOT lead(is_active) OVER ({company_window}), NULL)",
        months_seen=f"count(is_active) OVER ({company_window})",
        months_inactive=f"count_if(NOT is_active) OVER ({company_window})",
        recent_peak_mrr=f"max(mrr_usd) OVER ({rolling_window})",
        **{
            f"all_{metric}": f"sum({metric}) OVER ({company_window})"
            for metric in metric_event_types
        },
        **{
            f"recent_{metric}": f"sum({metric}) OVER ({rolling_window})"
            for metric in metric_event_types
        },
    )
    return (
        account_months.select("*", *window_columns)
        .where(f"is_active AND {IS_BILLED}")
        .select(
            "company_id",
            "snapshot_month",
            "outcome",
            *named_columns(features=feature_array(FEATURES)),
        )
    )


def _published(predictions: DataFrame) -> DataFrame:
    return predictions.selectExpr(
        "company_id",
        "snapshot_month",
        "outcome AS churned_next_month",
        "score AS churn_score",
    )
