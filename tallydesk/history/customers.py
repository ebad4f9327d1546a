"""Monthly status counts and identity resolution from the full version history of customer records."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tallydesk.domain import CUSTOMER_STATUSES
from tallydesk.functions.expressions import named_columns
from tallydesk.operators.components import connected_components
from tallydesk.operators.joins import skew_aware_join
from tallydesk.operators.periods import count_at_period_end
from tallydesk.plans.staging import IS_NOT_SPAM
from tallydesk.plans.warehouse import Warehouse


def customer_status_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Count active, idle and churned customers by tier as of each month end."""
    warehouse = Warehouse.open(spark, folder)
    status_filters = {
        f"{status}_customers": f"status = '{status}'" for status in CUSTOMER_STATUSES
    }
    return count_at_period_end(
        warehouse["raw_customers"],
        "month",
        "report_month",
        where=IS_NOT_SPAM,
        by=["company_tier"],
        counts={"total_customers": "true", **status_filters},
        through=warehouse.run_time,
    )


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer records linked directly or transitively by a current or past email address.

    Each record is linked only to the smallest id that used its address, so the edge count is linear
    rather than quadratic in the users of an address. Only ASCII letters are case-folded.
    """
    versions = Warehouse.open(spark, folder)["raw_customers"]
    normalized_email = (
        f"translate(trim(email), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    customer_emails = versions.select(
        "id", *named_columns(address=normalized_email)
    ).where("address <> ''")
    shared_emails = (
        customer_emails.groupBy("address")
        .agg(*named_columns(first_id="min(id)", last_id="max(id)"))
        .where("first_id < last_id")
    )
    components = connected_components(
        skew_aware_join(customer_emails, shared_emails, ["address"]).select(
            "id", "first_id"
        )
    )

    group_sizes = components.groupBy(*named_columns(group_id="root")).agg(
        *named_columns(group_size="count(*) + 1")
    )
    members = (
        versions.selectExpr("id AS node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr("node AS customer_id", "coalesce(root, node) AS group_id")
    )
    return (
        skew_aware_join(members, group_sizes, ["group_id"], "left")
        .fillna(1)
        .select(*members.columns, "group_size")
    )
