"""Monthly recurring revenue (MRR) and cohort retention, computed from month-end company snapshots."""

from pyspark.sql import DataFrame

from tallydesk.domain import IS_BILLED
from tallydesk.functions.dates import months_apart, start_of
from tallydesk.functions.expressions import named_columns
from tallydesk.functions.numbers import cast_money, sum_money, percent

REVENUE_GRAIN = ("snapshot_month", "company_tier")
COHORT_GRAIN = ("cohort_month", "period_month", "company_tier")

IS_NEW = "is_active AND NOT was_active"
IS_CHURNED = "was_active AND NOT is_active"
ACTIVE_MRR = sum_money("mrr", "is_active")
NEW_MRR = sum_money("mrr", IS_NEW)
CHURNED_MRR = sum_money("previous_mrr", IS_CHURNED)


def compute_account_movements(snapshots: DataFrame) -> DataFrame:
    """Return each billed company-month with the previous billed month's active flag and MRR, ignoring gaps.

    Free months are dropped first, so an upgrade from free is new revenue, and a missing month is
    neither churn nor reactivation. A company has one row per month, which bounds the window partition size.
    """
    company_window = "PARTITION BY company_id ORDER BY snapshot_month"
    return snapshots.where(IS_BILLED).selectExpr(
        *REVENUE_GRAIN,
        "is_active",
        "coalesce(mrr_usd, 0) AS mrr",
        f"lag(is_active, 1, false) OVER ({company_window}) AS was_active",
        f"coalesce(lag(mrr_usd) OVER ({company_window}), 0) AS previous_mrr",
    )


def fact_mrr_monthly(snapshots: DataFrame) -> DataFrame:
    """Active, new and churned companies and revenue per month and tier. Churn is valued at the previous MRR."""
    movements = compute_account_movements(snapshots)
    return movements.groupBy(*REVENUE_GRAIN).agg(
        *named_columns(
            active_companies="count_if(is_active)",
            active_mrr=ACTIVE_MRR,
            active_arr=cast_money(f"12 * {ACTIVE_MRR}"),
            new_companies=f"count_if({IS_NEW})",
            new_mrr=NEW_MRR,
            churned_companies=f"count_if({IS_CHURNED})",
            churned_mrr=CHURNED_MRR,
            net_new_mrr=cast_money(f"{NEW_MRR} - {CHURNED_MRR}"),
        )
    )


def fact_company_cohorts(companies: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Monthly logo and revenue retention by sign-up month and current tier.

    Percentages use the period's own company count and revenue as denominators. For revenue relative to the
    cohort's first month, see ``cohort_net_revenue_retention``.
    """
    cohort_members = companies.where(IS_BILLED).select(
        "company_id",
        "company_tier",
        *named_columns(cohort_month=start_of("month", "created_at")),
    )
    period_snapshots = snapshots.selectExpr(
        "company_id", "snapshot_month AS period_month", "is_active", "mrr_usd AS mrr"
    )
    totals = (
        cohort_members.join(period_snapshots, "company_id")
        .where("period_month >= cohort_month")
        .groupBy(*COHORT_GRAIN)
        .agg(
            *named_columns(
                months_into_cohort=months_apart("cohort_month", "period_month"),
                cohort_size="count(*)",
                active_companies="count_if(is_active)",
                churned_companies="count_if(NOT is_active)",
                period_mrr_usd=sum_money("mrr"),
                retained_mrr_usd=ACTIVE_MRR,
                churned_mrr_usd=sum_money("mrr", "NOT is_active"),
            )
        )
    )
    return totals.select(
        "*",
        *named_columns(
            logo_retention_pct=percent("active_companies", "cohort_size"),
            logo_churn_pct=percent("churned_companies", "cohort_size"),
            mrr_retention_pct=percent("retained_mrr_usd", "period_mrr_usd"),
            mrr_churn_rate_pct=percent("churned_mrr_usd", "period_mrr_usd"),
        ),
    )
