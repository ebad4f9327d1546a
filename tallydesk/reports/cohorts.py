"""Reports on acquisition cohorts: companies grouped by sign-up month and tier."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.domain import IS_BILLED
from tallydesk.functions.dates import start_of
from tallydesk.functions.expressions import named_columns
from tallydesk.functions.numbers import percent
from tallydesk.operators.ranking import filter_latest_period, summary_rank_expr
from tallydesk.plans.growth import COHORT_GRAIN
from tallydesk.plans.warehouse import Warehouse
from tallydesk.reports.revenue import ACCOUNTS_AT_RISK, MRR_AT_RISK

_COHORT_KEYS = ["cohort_month", "company_tier"]
_RETENTION_COLUMNS = ("logo_retention_pct", "mrr_retention_pct")


def retention_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Return logo and MRR retention, ordered by cohort month, cohort age and tier."""
    key_columns = ("cohort_month", "months_into_cohort", "company_tier")
    return (
        _read_cohorts(spark, folder)
        .select(*key_columns, *_RETENTION_COLUMNS)
        .orderBy(*key_columns)
    )


def cohort_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare logo retention at months 1 and 3, ranking the lowest month-1 retention first."""
    retention_aggs = {
        f"m{age}_retention": f"max(IF(months_into_cohort = {age}, logo_retention_pct, NULL))"
        for age in (1, 3)
    }
    return (
        _read_cohorts(spark, folder)
        .where("months_into_cohort IN (1, 3)")
        .groupBy(*_COHORT_KEYS)
        .agg(*named_columns(**retention_aggs))
        .where("m1_retention IS NOT NULL")
        .select(
            "*",
            *named_columns(
                list_rank=summary_rank_expr("m1_retention", descending=False)
            ),
        )
    )


def cohort_month6(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's MRR retention at month 6, ranking the lowest first."""
    rank_expr = summary_rank_expr("mrr_retention_pct", descending=False)
    return (
        _read_cohorts(spark, folder)
        .where("months_into_cohort = 6")
        .select(
            *_COHORT_KEYS,
            "retained_mrr_usd",
            "churned_mrr_usd",
            "mrr_retention_pct",
            *named_columns(list_rank=rank_expr),
        )
    )


def cohort_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's retention for the latest available month, newest cohort first."""
    return (
        filter_latest_period(_read_cohorts(spark, folder), "period_month")
        .selectExpr(
            *_COHORT_KEYS,
            "cohort_size",
            *_RETENTION_COLUMNS,
            "months_into_cohort AS months_since_acquisition",
        )
        .orderBy(*_COHORT_KEYS, ascending=[False, True])
    )


def cohort_net_revenue_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's MRR as a percentage of its starting MRR, reflecting both churn and expansion."""
    first_month_mrr = "max(IF(months_into_cohort = 0, retained_mrr_usd, NULL))"
    starting_mrr = f"{first_month_mrr} OVER (PARTITION BY cohort_month, company_tier)"
    return (
        _read_cohorts(spark, folder)
        .select(
            *COHORT_GRAIN,
            "retained_mrr_usd",
            *named_columns(starting_mrr_usd=starting_mrr),
        )
        .select(
            "*",
            *named_columns(
                net_retention_pct=percent("retained_mrr_usd", "starting_mrr_usd")
            ),
        )
    )


def cohort_at_risk_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and MRR of active accounts with a high share of unhealthy customers, by cohort."""
    return (
        Warehouse.open(spark, folder)["dim_company"]
        .where(IS_BILLED)
        .groupBy(
            *named_columns(cohort_month=start_of("month", "created_at")), "company_tier"
        )
        .agg(
            *named_columns(
                companies="count(*)",
                at_risk_companies=ACCOUNTS_AT_RISK,
                at_risk_mrr_usd=MRR_AT_RISK,
            )
        )
    )


def worst_mrr_churn_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank cohorts at least three months old by MRR churn rate, highest first, and include their at-risk MRR."""
    rank_expr = summary_rank_expr("mrr_churn_rate_pct", descending=True)
    return (
        filter_latest_period(_read_cohorts(spark, folder), "period_month")
        .where("months_into_cohort >= 3")
        .join(cohort_at_risk_revenue(spark, folder), _COHORT_KEYS)
        .select(
            *_COHORT_KEYS,
            "mrr_churn_rate_pct",
            "churned_mrr_usd",
            "at_risk_mrr_usd",
            *named_columns(list_rank=rank_expr),
        )
    )


def _read_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.open(spark, folder)["fact_company_cohorts"]
