"""Data tests for the warehouse. ``folder`` contains source tables or a built warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.domain import (
    BILLED_TIERS,
    CUSTOMER_STATUSES,
    HEALTH_STATUSES,
    RISK_FLAGS,
    TIERS,
    WORKLOAD_STATUSES,
)
from tallydesk.plans.catalog import MODELS, TABLE_LAYERS, get_models_in_layers
from tallydesk.plans.warehouse import Warehouse
from tallydesk.quality.checks import (
    accepted_values,
    find_failing_rows,
    in_range,
    not_null,
    run_checks,
    unique,
    unique_together,
)

# Single-column primary keys, which must be unique and non-null.
ID_COLUMNS = {
    "time_spine": "date_day",
    "dim_customer": "customer_id",
    "dim_company": "company_id",
    "dim_agent_workload": "agent_id",
    "mart_customer_health": "company_tier",
}

# Additional columns that must be non-null.
NOT_NULL_COLUMNS = {
    "dim_customer": ("company_id", "health_status"),
    "fact_thread_measures": ("created_date", "total_threads"),
    "fact_sla_performance": ("company_id",),
    "fact_agent_daily": ("activity_date", "agent_id"),
    "fact_company_cohorts": ("cohort_month", "company_tier", "cohort_size"),
    "fact_mrr_monthly": ("snapshot_month", "company_tier"),
    "mart_support_monthly": ("report_month", "company_tier"),
    "mart_revenue_monthly": ("report_month", "company_tier"),
    "mart_sla_monthly": ("report_month", "company_tier"),
}

COLUMN_TESTS = (
    *(
        test(model, column)
        for model, column in ID_COLUMNS.items()
        for test in (unique, not_null)
    ),
    *(
        not_null(model, column)
        for model, columns in NOT_NULL_COLUMNS.items()
        for column in columns
    ),
    accepted_values("dim_customer", "customer_status", CUSTOMER_STATUSES),
    accepted_values("dim_customer", "company_tier", TIERS),
    accepted_values("dim_company", "company_tier", TIERS),
    accepted_values("fact_company_cohorts", "company_tier", BILLED_TIERS),
    accepted_values("fact_sla_performance", "risk_flag", RISK_FLAGS),
    accepted_values("dim_agent_workload", "workload_status", WORKLOAD_STATUSES),
)

INVARIANTS = (
    *(
        unique_together(model, MODELS[model].key)
        for model in get_models_in_layers(*TABLE_LAYERS)
    ),
    accepted_values("dim_customer", "health_status", HEALTH_STATUSES),
    in_range("mart_support_monthly", "resolution_rate_pct", 0, 100),
    in_range("fact_sla_performance", "sla_compliance_pct", 0, 100),
    in_range("fact_company_cohorts", "logo_retention_pct", 0, 100),
)


class DataTestsFailed(Exception):
    """Raised when at least one data test fails."""


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the not-null, uniqueness and accepted-value tests, and return the failure count for each."""
    return run_checks(_open_warehouse_for_tests(spark, folder), COLUMN_TESTS)


def data_test_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that fail the data tests, identified by key so they can be traced and fixed."""
    return find_failing_rows(_open_warehouse_for_tests(spark, folder), COLUMN_TESTS)


def check_model_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Check that declared keys are unique, health statuses are valid and percentages are between 0 and 100."""
    return run_checks(_open_warehouse_for_tests(spark, folder), INVARIANTS)


def raise_on_failures(results: DataFrame) -> None:
    """Raise ``DataTestsFailed`` listing every failed test, if there are any."""
    failed_tests = sorted(results.where("NOT passed").collect())
    if failed_tests:
        lines = (
            f"{row.model}.{row.column_name} {row.test}: {row.failures}"
            for row in failed_tests
        )
        raise DataTestsFailed(
            "\n".join([f"{len(failed_tests)} data tests failed", *lines])
        )


def _open_warehouse_for_tests(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.open(spark, folder)
    warehouse.stage_threads_once()
    return warehouse
