"""Reports on monthly and annual recurring revenue (MRR and ARR)."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.domain import ACCOUNT_AT_RISK_PCT, IS_BILLED
from tallydesk.functions.expressions import named_columns
from tallydesk.functions.numbers import cast_money, sum_money
from tallydesk.operators.ranking import filter_latest_period, summary_rank_expr
from tallydesk.plans.growth import (
    CHURNED_MRR,
    NEW_MRR,
    REVENUE_GRAIN,
    compute_account_movements,
)
from tallydesk.plans.warehouse import Warehouse

# Use integer arithmetic: the account view's rounded percentage could misclassify accounts near the threshold.
_IS_AT_RISK = f"is_active AND 100 * (at_risk_customers + needs_attention_customers) > {ACCOUNT_AT_RISK_PCT} * total_customers"
ACCOUNTS_AT_RISK = f"count_if({_IS_AT_RISK})"
MRR_AT_RISK = f"coalesce(sum(mrr_usd) FILTER (WHERE {_IS_AT_RISK}), 0)"


def current_arr(spark: SparkSession, folder: str) -> DataFrame:
    """Return ARR by tier for the latest available month."""
    latest = filter_latest_period(
        Warehouse.open(spark, folder)["fact_mrr_monthly"], "snapshot_month"
    )
    return latest.selectExpr(
        "company_tier", "active_arr AS arr_usd", "active_companies"
    )


def mrr_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return MRR and its movements by tier, ordered by month and then active MRR, both descending."""
    rank_expr = summary_rank_expr(
        "active_mrr", descending=True, within=["snapshot_month"]
    )
    return (
        Warehouse.open(spark, folder)["fact_mrr_monthly"]
        .select(
            *REVENUE_GRAIN,
            "active_mrr",
            "new_mrr",
            "churned_mrr",
            "net_new_mrr",
            *named_columns(list_rank=rank_expr),
        )
        .orderBy(
            "snapshot_month", "list_rank", "company_tier", ascending=[False, True, True]
        )
    )


def net_new_mrr_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly net new MRR (new minus churned) across all tiers."""
    by_month = Warehouse.open(spark, folder)["fact_mrr_monthly"].groupBy(
        "snapshot_month"
    )
    return by_month.agg(*named_columns(total_net_new_mrr=sum_money("net_new_mrr")))


def mrr_expansion_contraction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full MRR waterfall: new, expansion, contraction and churned MRR."""
    is_expansion = "is_active AND was_active AND mrr > previous_mrr"
    is_contraction = "is_active AND was_active AND mrr < previous_mrr"
    movements = compute_account_movements(
        Warehouse.open(spark, folder)["stg_company_snapshots"]
    )
    waterfall = movements.groupBy(*REVENUE_GRAIN).agg(
        *named_columns(
            expanded_companies=f"count_if({is_expansion})",
            contracted_companies=f"count_if({is_contraction})",
            new_mrr=NEW_MRR,
            expansion_mrr=sum_money("mrr - previous_mrr", is_expansion),
            contraction_mrr=sum_money("previous_mrr - mrr", is_contraction),
            churned_mrr=CHURNED_MRR,
        )
    )
    net_change = cast_money("new_mrr + expansion_mrr - contraction_mrr - churned_mrr")
    return waterfall.select("*", *named_columns(net_mrr_change=net_change))


def revenue_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and MRR of active accounts with a high share of unhealthy customers, by tier."""
    by_tier = (
        Warehouse.open(spark, folder)["dim_company"]
        .where(IS_BILLED)
        .groupBy("company_tier")
    )
    return by_tier.agg(
        *named_columns(accounts_at_risk=ACCOUNTS_AT_RISK, mrr_at_risk=MRR_AT_RISK)
    )
