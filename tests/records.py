"""Source record factories with default values, so that tests override only the relevant fields.

All names and addresses are fake test data.
"""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallydesk.sources.schemas import DECIMAL, DATE, TIMESTAMP_NTZ, SCHEMAS

RECENT_TIMESTAMP = "2025-03-03 09:00"
_PARSERS = {
    TIMESTAMP_NTZ: datetime.fromisoformat,
    DATE: date.fromisoformat,
    DECIMAL: Decimal,
}


def company(key="acme", **overrides) -> dict:
    defaults = {
        "name": key.title(),
        "tier": "pro",
        "region": "eu-west",
        "is_active": True,
        "mrr_usd": 100,
    }
    return _make_versioned_record(key, defaults | overrides)


def make_tenant(key="main", **overrides) -> dict:
    return _make_versioned_record(
        key, {"company_id": "acme", "name": key, "tier": "pro"} | overrides
    )


def make_customer(key="kim", **overrides) -> dict:
    defaults = {
        "full_name": key.title(),
        "email": f"{key}@acme.example",
        "company_id": "acme",
        "company_tier": "pro",
    }
    return _make_versioned_record(
        key,
        defaults
        | {"tenant_id": "main", "is_spam": False, "status": "active"}
        | overrides,
    )


def make_thread(key="t1", **overrides) -> dict:
    defaults = {
        "customer_id": "kim",
        "company_id": "acme",
        "tenant_id": "main",
        "company_tier": "pro",
        "status": "todo",
    }
    defaults |= {
        "priority": "normal",
        "channel": "email",
        "message_count": 1,
        "is_escalated": False,
    }
    return _make_versioned_record(
        key, defaults | {"assigned_agent_id": "ana"} | overrides
    )


def make_event(
    key="e1", event_type="message_sent", occurred_at=RECENT_TIMESTAMP, **overrides
) -> dict:
    defaults = {
        "thread_id": "t1",
        "company_id": "acme",
        "actor_type": "user",
        "synced_at": occurred_at,
    }
    return (
        {"id": key, "event_type": event_type, "occurred_at": occurred_at}
        | defaults
        | overrides
    )


def make_breach(key="b1", breached_at=RECENT_TIMESTAMP, **overrides) -> dict:
    defaults = {
        "thread_id": "t1",
        "customer_id": "kim",
        "company_id": "acme",
        "company_tier": "pro",
    }
    defaults |= {
        "sla_type": "first_response_time",
        "target_minutes": 240,
        "priority": "normal",
        "channel": "email",
    }
    return (
        {"id": key, "breached_at": breached_at, "synced_at": breached_at}
        | defaults
        | overrides
    )


def make_snapshot(month: str, mrr_usd=100, **overrides) -> dict:
    defaults = {"company_id": "acme", "company_tier": "pro", "is_active": True}
    return {"snapshot_month": f"{month}-01", "mrr_usd": mrr_usd} | defaults | overrides


def make_request(request_id: int, endpoint: str, **overrides) -> dict:
    return {
        "request_id": request_id,
        "endpoint": endpoint,
        "company_id": "acme",
        "requested_at": RECENT_TIMESTAMP,
    } | overrides


def deliver(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given source table. Missing tables are created, empty if no records are given."""
    assert tables.keys() <= SCHEMAS.keys()
    for table, schema in SCHEMAS.items():
        table_path = folder / f"{table}.parquet"
        if table in tables or not table_path.exists():
            table_path.mkdir(parents=True, exist_ok=True)
            records = tables.get(table, [])
            columns = {
                field.name: [
                    _parse_value(row.get(field.name), field.dataType) for row in records
                ]
                for field in schema
            }
            part_file = (
                table_path / f"part-{len(list(table_path.iterdir())):05}.parquet"
            )
            pq.write_table(pa.table(columns, to_arrow_schema(schema)), part_file)
    return str(folder)


def list_table_files(folder: str, table: str) -> list[str]:
    table_path = Path(folder) / f"{table}.parquet"
    return (
        [str(table_path)]
        if table_path.is_file()
        else [str(part_file) for part_file in table_path.glob("*.parquet")]
    )


def _make_versioned_record(key: str, values: dict) -> dict:
    created_at = values.get("created_at", RECENT_TIMESTAMP)
    updated_at = values.get("updated_at", created_at)
    return {
        "id": key,
        "created_at": created_at,
        "updated_at": updated_at,
        "synced_at": updated_at,
    } | values


def _parse_value(value, data_type):
    return (
        _PARSERS[data_type](str(value))
        if value is not None and data_type in _PARSERS
        else value
    )
