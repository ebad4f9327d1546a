"""Source data quality audits. Each returns an empty DataFrame if there are no violations."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallydesk.domain import CHANNELS, LABELS, PRIORITIES, THREAD_STATUSES, TIERS
from tallydesk.functions.expressions import explode_records, named_columns, quoted
from tallydesk.plans.warehouse import Warehouse
from tallydesk.quality.checks import accepted_values, find_violations

THREAD_ACCEPTED_VALUES = {
    "status": THREAD_STATUSES,
    "priority": PRIORITIES,
    "channel": CHANNELS,
    "company_tier": TIERS,
    "label": LABELS,
}

# Primary and foreign keys per model. Each foreign key has the same name as the primary key it references.
PRIMARY_KEYS = {
    "stg_companies": "company_id",
    "stg_tenants": "tenant_id",
    "stg_customers": "customer_id",
    "stg_threads": "thread_id",
}
FOREIGN_KEYS = {
    "stg_tenants": ("company_id",),
    "stg_customers": ("company_id", "tenant_id"),
    "stg_threads": ("company_id", "customer_id", "tenant_id"),
    "stg_thread_events": ("thread_id",),
    "stg_sla_breaches": ("thread_id",),
}


def check_unique_source_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate event and breach IDs. Staging does not deduplicate them, so they inflate counts."""
    warehouse = Warehouse.open(spark, folder)
    aggregations = named_columns(
        row_count="count(*)",
        first_synced_at="min(synced_at)",
        last_synced_at="max(synced_at)",
    )
    duplicate_dfs = (
        warehouse[table]
        .groupBy(*named_columns(source_table=quoted(table)), "id")
        .agg(*aggregations)
        .where("row_count > 1")
        for table in ("raw_thread_events", "raw_sla_breaches")
    )
    return reduce(DataFrame.unionByName, duplicate_dfs)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find values in the latest thread records that are not among their column's accepted values."""
    checks = [
        accepted_values("stg_threads", column, values)
        for column, values in THREAD_ACCEPTED_VALUES.items()
    ]
    violations = find_violations(Warehouse.open(spark, folder), checks)
    return violations.selectExpr("column_name", "value AS bad_value", "row_count")


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and orphaned foreign keys in the staging tables.

    Each table is scanned once for its primary and foreign keys. They are matched in a single
    aggregation, which avoids join skew on hot keys.
    """
    warehouse = Warehouse.open(spark, folder)

    def unpivot_keys(model: str) -> DataFrame:
        used_by_exprs = dict.fromkeys(FOREIGN_KEYS.get(model, ()), quoted(model))
        if model in PRIMARY_KEYS:
            used_by_exprs[PRIMARY_KEYS[model]] = "CAST(NULL AS STRING)"
        key_records = (
            {"column_name": quoted(column), "missing_id": column, "used_by": expr}
            for column, expr in used_by_exprs.items()
        )
        return warehouse[model].selectExpr(explode_records(key_records))

    reference_counts = {
        model: f"count_if(used_by = {quoted(model)})" for model in FOREIGN_KEYS
    }
    return (
        reduce(DataFrame.unionByName, map(unpivot_keys, PRIMARY_KEYS | FOREIGN_KEYS))
        .groupBy("column_name", "missing_id")
        .agg(*named_columns(is_defined="any(used_by IS NULL)", **reference_counts))
        .where("NOT is_defined")
        .selectExpr(
            "*",
            explode_records(
                {"model": quoted(model), "row_count": model}
                for model in reference_counts
            ),
        )
        .where("row_count > 0")
        .select("model", "column_name", "missing_id", "row_count")
    )
