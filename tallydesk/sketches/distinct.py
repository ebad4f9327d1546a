"""Approximate distinct counts of companies with SLA breaches, per agent."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.functions.dates import start_of
from tallydesk.functions.expressions import named_columns
from tallydesk.plans.warehouse import Warehouse
from tallydesk.sources.scratch import resolve_target
from tallydesk.sources.tables import StoredTable

# A HyperLogLog sketch with 2^14 buckets takes at most 16 KB and has a standard error of 0.8%.
HLL_LOG_BUCKETS = 14


def build_daily_company_sketches(breaches: DataFrame) -> DataFrame:
    """Compute an exact distinct count and a mergeable HLL sketch of companies with breaches, per agent and day."""
    key_columns = named_columns(
        agent_id="assigned_agent_id", breach_date=start_of("day", "breached_at")
    )
    return (
        breaches.select(*key_columns, "company_id")
        .distinct()
        .groupBy("agent_id", "breach_date")
        .agg(
            *named_columns(
                companies="count(*)",
                company_sketch=f"hll_sketch_agg(xxhash64(company_id), {HLL_LOG_BUCKETS})",
            )
        )
    )


def roll_up_company_sketches(sketches: DataFrame) -> DataFrame:
    """Return each agent's estimated distinct company count and the sum of daily counts, which overcounts it."""
    return sketches.groupBy("agent_id").agg(
        *named_columns(
            breach_days="count(*)",
            summed_daily_companies="sum(companies)",
            distinct_companies="least(hll_sketch_estimate(hll_union_agg(company_sketch)), sum(companies))",
        )
    )


def approx_distinct_rollup(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Store daily sketches of companies with breaches, then merge them to estimate distinct counts per agent."""
    sketches = build_daily_company_sketches(
        Warehouse.open(spark, folder)["stg_sla_breaches"]
    )
    stored_sketches = StoredTable(
        spark, resolve_target(spark, target, "company-sketches")
    ).replace(sketches)
    return roll_up_company_sketches(stored_sketches)
