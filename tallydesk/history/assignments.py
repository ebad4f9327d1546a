"""Agent assignment history and daily backlog, derived from thread versions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators.periods import count_at_period_end
from tallydesk.operators.sequences import (
    Sequences,
    first_after,
    last_before,
    total_before,
)
from tallydesk.operators.versions import first_per_key
from tallydesk.plans.staging import IS_HIGH_PRIORITY, IS_RESOLVED
from tallydesk.plans.warehouse import Warehouse


def thread_assignment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per contiguous interval in which a thread was assigned to the same agent or unassigned."""
    versions = Warehouse.open(spark, folder)["raw_threads"].withColumnRenamed(
        "id", "thread_id"
    )
    sequences = Sequences.sized_on(versions, "thread_id")
    # Wrap the agent ID in a struct to distinguish "unassigned" from "no previous version".
    assignments = first_per_key(
        versions, ["thread_id", "updated_at"], "synced_at DESC"
    ).selectExpr(
        "thread_id",
        "updated_at AS valid_from",
        "struct(assigned_agent_id AS agent_id) AS holder",
    )
    changes = sequences.scan(
        assignments, ["valid_from"], previous=last_before("holder")
    ).where("NOT holder <=> previous")
    intervals = sequences.scan(
        changes,
        ["valid_from"],
        earlier=total_before("1"),
        valid_to=first_after("valid_from"),
    )
    return intervals.selectExpr(
        "thread_id",
        "earlier + 1 AS assignment_no",
        "holder.agent_id",
        "valid_from",
        "valid_to",
    )


def open_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count open threads per agent at the end of each past day, accounting for reassignments and reopens."""
    warehouse = Warehouse.open(spark, folder)
    return count_at_period_end(
        warehouse["raw_threads"].withColumnRenamed("assigned_agent_id", "agent_id"),
        "day",
        "backlog_date",
        where=f"NOT {IS_RESOLVED}",
        by=["agent_id"],
        counts={"open_threads": "true", "open_high_priority": IS_HIGH_PRIORITY},
        through=warehouse.run_time - timedelta(days=1),
    )
