"""PII-masked exports for consumers outside the data team."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators.masking import mask_pii
from tallydesk.plans.warehouse import Warehouse
from tallydesk.sources.scratch import resolve_target
from tallydesk.sources.tables import StoredTable


def export_masked(df: DataFrame, target: str) -> DataFrame:
    """Write a model or report to ``target`` with its PII columns masked, and return the stored data."""
    return StoredTable(df.sparkSession, target).replace(mask_pii(df))


def masked_customer_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export customers with names omitted and email addresses tokenized."""
    customers = Warehouse.open(spark, folder)["stg_customers"].selectExpr(
        "customer_id",
        "company_id",
        "company_tier",
        "status AS customer_status",
        "cohort_month",
        "email",
    )
    return export_masked(customers, resolve_target(spark, target, "customer-export"))
