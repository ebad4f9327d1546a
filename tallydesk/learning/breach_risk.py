"""Predict the probability that a new thread breaches its first-response SLA, using features known at creation."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tallydesk.domain import BILLED_TIERS, CHANNELS, PRIORITIES
from tallydesk.functions.dates import date_literal
from tallydesk.functions.expressions import named_columns
from tallydesk.learning.probabilities import (
    feature_array,
    fit,
    one_hot_features,
    evaluate_scores,
    with_score,
)
from tallydesk.learning.storage import load_models, save_models
from tallydesk.operators.joins import join_dimension
from tallydesk.plans.measures import FRT
from tallydesk.plans.sla import TARGET_MINUTES
from tallydesk.plans.warehouse import Warehouse
from tallydesk.sources.scratch import materialize, resolve_target

HOLDOUT_START = date(2025, 1, 1)
# Pseudocounts that smooth each agent's breach odds, so small samples stay close to the prior.
PRIOR_MISSED, PRIOR_MET = 4, 16

FEATURES = {
    **one_hot_features("company_tier", BILLED_TIERS),
    **one_hot_features("channel", CHANNELS),
    **one_hot_features("priority", PRIORITIES),
    "weekend": "weekday(created_at) >= 5",
    "unassigned": "assigned_agent_id IS NULL",
    "agent_record": f"ln((coalesce(missed, 0) + {PRIOR_MISSED}) / (coalesce(met, 0) + {PRIOR_MET}))",
}


def sla_breach_risk(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    held_out_from: date = HOLDOUT_START,
) -> DataFrame:
    """Score how likely each new thread is to breach its first-response SLA.

    The model is trained on the threads created before ``held_out_from`` and scores the later ones.
    """
    is_training = f"created_at < {date_literal(held_out_from)}"
    examples = materialize(
        build_thread_examples(Warehouse.open(spark, folder), on_record=is_training)
    )
    model = fit(examples.where(is_training), FEATURES)
    predictions = with_score(examples.where(f"NOT {is_training}"), model)
    save_models(
        [model],
        evaluate_scores(predictions),
        resolve_target(spark, target, "breach-risk"),
    )
    return _published(predictions)


def rescore(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Score threads awaiting a first response using the model saved in ``target``."""
    (model,) = load_models(spark, target, LogisticRegressionModel)
    return _published(
        with_score(
            build_thread_examples(Warehouse.open(spark, folder)).where(
                "outcome IS NULL"
            ),
            model,
        )
    )


def build_thread_examples(warehouse: Warehouse, on_record: str = "true") -> DataFrame:
    """Build one example per thread with an SLA. Agent history covers earlier months' threads matching ``on_record``."""
    threads = materialize(
        warehouse["stg_threads"]
        .where(f"{TARGET_MINUTES} IS NOT NULL")
        .select(
            *(
                "thread_id",
                "company_tier",
                "channel",
                "priority",
                "assigned_agent_id",
                "created_at",
                "created_month",
            ),
            *named_columns(outcome=f"{FRT} > {TARGET_MINUTES}"),
        )
    )
    agent_month_keys = ("assigned_agent_id", "created_month")
    history_window = "PARTITION BY assigned_agent_id ORDER BY created_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    agent_history = (
        threads.groupBy(*agent_month_keys)
        .agg(
            *named_columns(
                missed=f"count_if({on_record} AND outcome)",
                met=f"count_if({on_record} AND NOT outcome)",
            )
        )
        .select(
            *agent_month_keys,
            *named_columns(
                missed=f"sum(missed) OVER ({history_window})",
                met=f"sum(met) OVER ({history_window})",
            ),
        )
    )
    enriched_threads = join_dimension(threads, agent_history, *agent_month_keys)
    return enriched_threads.select(
        "thread_id",
        "created_at",
        "outcome",
        *named_columns(features=feature_array(FEATURES)),
    )


def _published(predictions: DataFrame) -> DataFrame:
    return predictions.selectExpr(
        "thread_id", "outcome AS breached", "score AS breach_score"
    )
