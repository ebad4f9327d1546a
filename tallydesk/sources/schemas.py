"""Explicit schemas for the source tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallydesk.operators.masking import PII_METADATA, PII_COLUMNS

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DECIMAL = DecimalType(18, 3)
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [
            StructField(
                name, data_type, metadata=PII_METADATA if name in PII_COLUMNS else None
            )
            for name, data_type in columns.items()
        ]
    )


_COMPANY_FIELDS = {
    "id": STRING,
    "name": STRING,
    "tier": STRING,
    "domain_name": STRING,
    "region": STRING,
    "is_active": BOOLEAN,
    "mrr_usd": INT,
    "created_at": TIMESTAMP_NTZ,
    "updated_at": TIMESTAMP_NTZ,
}

SCHEMAS = {
    "raw_companies": _table(**_COMPANY_FIELDS, synced_at=TIMESTAMP_NTZ),
    "raw_tenants": _table(
        id=STRING,
        external_id=STRING,
        company_id=STRING,
        name=STRING,
        tier=STRING,
        created_at=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
        synced_at=TIMESTAMP_NTZ,
    ),
    "raw_customers": _table(
        id=STRING,
        full_name=STRING,
        short_name=STRING,
        email=STRING,
        company_id=STRING,
        tenant_id=STRING,
        company_tier=STRING,
        is_spam=BOOLEAN,
        status=STRING,
        created_at=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
        synced_at=TIMESTAMP_NTZ,
    ),
    "raw_threads": _table(
        id=STRING,
        external_id=STRING,
        customer_id=STRING,
        company_id=STRING,
        tenant_id=STRING,
        company_tier=STRING,
        title=STRING,
        status=STRING,
        status_detail=STRING,
        priority=STRING,
        channel=STRING,
        label=STRING,
        assigned_agent_id=STRING,
        assigned_agent_name=STRING,
        first_response_time_mins=INT,
        resolution_time_mins=INT,
        message_count=INT,
        is_escalated=BOOLEAN,
        created_at=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
        resolved_at=TIMESTAMP_NTZ,
        synced_at=TIMESTAMP_NTZ,
    ),
    "raw_thread_events": _table(
        id=STRING,
        thread_id=STRING,
        customer_id=STRING,
        company_id=STRING,
        event_type=STRING,
        actor_type=STRING,
        actor_id=STRING,
        payload_summary=STRING,
        occurred_at=TIMESTAMP_NTZ,
        synced_at=TIMESTAMP_NTZ,
    ),
    "raw_sla_breaches": _table(
        id=STRING,
        thread_id=STRING,
        customer_id=STRING,
        company_id=STRING,
        company_tier=STRING,
        sla_type=STRING,
        target_minutes=INT,
        actual_minutes=INT,
        breach_by_minutes=INT,
        priority=STRING,
        channel=STRING,
        assigned_agent_id=STRING,
        assigned_agent_name=STRING,
        breached_at=TIMESTAMP_NTZ,
        synced_at=TIMESTAMP_NTZ,
    ),
    "raw_company_snapshots": _table(
        company_id=STRING,
        snapshot_month=DATE,
        company_tier=STRING,
        is_active=BOOLEAN,
        mrr_usd=DECIMAL,
    ),
    "company_extracts": _table(**_COMPANY_FIELDS, extracted_at=TIMESTAMP_NTZ),
    "panel_requests": _table(
        request_id=LONG,
        endpoint=STRING,
        company_id=STRING,
        date_from=TIMESTAMP_NTZ,
        date_to=TIMESTAMP_NTZ,
        channel=STRING,
        priority=STRING,
        sla_type=STRING,
        requested_at=TIMESTAMP_NTZ,
    ),
    "export_lines": _table(
        line_id=LONG, file_name=STRING, entity=STRING, line_no=INT, line=STRING
    ),
}

RAW_TABLES = tuple(name for name in SCHEMAS if name.startswith("raw_"))
SYNCED_TABLES = tuple(name for name in RAW_TABLES if "synced_at" in SCHEMAS[name].names)
