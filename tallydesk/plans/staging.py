"""Staging models: rename columns, add flags and deduplicate versioned sources so they are safe to join."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallydesk.domain import HIGH_PRIORITIES, PAYING_TIERS
from tallydesk.functions.dates import start_of
from tallydesk.functions.expressions import is_in
from tallydesk.operators.versions import NEWEST_FIRST, current_versions, position

IS_RESOLVED = "(status = 'done')"
IS_HIGH_PRIORITY = is_in("priority", HIGH_PRIORITIES)
IS_NOT_SPAM = "is_spam = false"


@dataclass(frozen=True)
class StagingModel:
    """A staging model, defined declaratively so it can produce both a DataFrame and a SQL view.

    The ``keep`` filter is applied after deduplication, so filtering out the latest record never
    exposes an older version.
    """

    description: str
    columns: tuple[str, ...]
    versioned: bool = False
    keep: str = "true"

    def __call__(self, raw: DataFrame) -> DataFrame:
        current_df = current_versions(raw) if self.versioned else raw
        return current_df.where(self.keep).selectExpr(*self.columns)

    def as_query(self, relation: str) -> str:
        """Return the equivalent SQL query over ``relation``, for use in a view definition."""
        if self.versioned:
            ranked_query = (
                f"SELECT *, {position(['id'], NEWEST_FIRST)} AS _place FROM {relation}"
            )
            relation = f"(SELECT * FROM ({ranked_query}) WHERE _place = 1)"
        return f"SELECT {', '.join(self.columns)} FROM {relation} WHERE {self.keep}"


companies = StagingModel(
    "Each company's current row, with tier flags.",
    versioned=True,
    columns=(
        "id AS company_id",
        "name AS company_name",
        "domain_name",
        "tier AS company_tier",
        "region",
        "is_active",
        "mrr_usd",
        f"{is_in('tier', PAYING_TIERS)} AS is_paying",
        "tier = 'enterprise' AS is_enterprise",
        "created_at",
        "updated_at",
    ),
)

customers = StagingModel(
    "Each customer's current row, if that row is known not to be spam.",
    versioned=True,
    keep=IS_NOT_SPAM,
    columns=(
        "id AS customer_id",
        "full_name",
        "short_name",
        "email",
        "company_id",
        "tenant_id",
        "company_tier",
        "is_spam",
        "status",
        "status = 'active' AS is_active",
        "status = 'churned' AS is_churned",
        "created_at",
        "updated_at",
        f"{start_of('month', 'created_at')} AS cohort_month",
    ),
)

tenants = StagingModel(
    "Each tenant's current row.",
    versioned=True,
    columns=(
        "id AS tenant_id",
        "external_id",
        "company_id",
        "name AS tenant_name",
        "tier AS company_tier",
        "created_at",
        "updated_at",
    ),
)

threads = StagingModel(
    "Each thread's current row, with status flags and calendar keys.",
    versioned=True,
    columns=(
        "id AS thread_id",
        "external_id",
        "customer_id",
        "company_id",
        "tenant_id",
        "company_tier",
        "title",
        "status",
        "status_detail",
        "priority",
        "channel",
        "label",
        "assigned_agent_id",
        "assigned_agent_name",
        "first_response_time_mins",
        "resolution_time_mins",
        "message_count",
        f"{IS_RESOLVED} AS is_resolved",
        "is_escalated",
        f"{IS_HIGH_PRIORITY} AS is_high_priority",
        "assigned_agent_id IS NOT NULL AS is_assigned",
        "created_at",
        "updated_at",
        "resolved_at",
        f"{start_of('week', 'created_at')} AS created_week",
        f"{start_of('month', 'created_at')} AS created_month",
    ),
)

thread_events = StagingModel(
    "Every thread event as often as it arrived, without its payload.",
    columns=(
        "id AS event_id",
        "thread_id",
        "customer_id",
        "company_id",
        "event_type",
        "actor_type",
        "actor_id",
        "occurred_at",
    ),
)

sla_breaches = StagingModel(
    "Every reported SLA breach as often as it arrived, with calendar keys.",
    columns=(
        "id AS breach_id",
        "thread_id",
        "customer_id",
        "company_id",
        "company_tier",
        "sla_type",
        "target_minutes",
        "actual_minutes",
        "breach_by_minutes",
        "priority",
        "channel",
        "assigned_agent_id",
        "assigned_agent_name",
        "breached_at",
        f"{start_of('week', 'breached_at')} AS breach_week",
        f"{start_of('month', 'breached_at')} AS breach_month",
    ),
)

company_snapshots = StagingModel(
    "Each company's state at the end of each month.",
    columns=(
        "company_id",
        "snapshot_month",
        "company_tier",
        "is_active",
        "CAST(mrr_usd AS DECIMAL(18, 3)) AS mrr_usd",
    ),
)
