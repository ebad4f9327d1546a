"""Generate small random source tables that cover the edge cases the sources allow.

The tables contain many ties, duplicates, nulls, orphaned foreign keys, boundary timestamps and extreme values.
Keys are skewed: one id per entity accounts for about a third of the rows. All data is synthetic.
"""

from datetime import date, datetime, timedelta
from random import Random

from tallydesk import domain
from tallydesk.sources.exports import EXPORT_FIELDS

# Reporting period and run date boundaries, plus times that fall in a daylight saving gap.
BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2024-02-29",
        "2024-03-10 02:30",
        "2024-09-01",
        "2025-01-01",
        "2025-01-03",
        "2025-01-27",
        "2025-01-31",
        "2025-02-26",
        "2025-03-01",
        "2025-03-09 02:15",
        "2025-03-27",
        "2025-03-28",
        "2025-04-01",
    )
]
TIME_OFFSETS = [timedelta(microseconds=micros) for micros in (0, 0, 1, -1, 999_999)] + [
    timedelta(hours=1),
    timedelta(hours=-4),
]
TIERS = [*domain.TIERS, "enterprise", "pro", None, "Pro", "free ", ""]
MINUTES = [
    None,
    None,
    -5,
    0,
    1,
    2,
    7,
    60,
    61,
    240,
    241,
    480,
    1440,
    1441,
    10080,
    10081,
    2**31 - 1,
    -(2**31),
]
TEXTS = [
    None,
    "",
    " padded ",
    'a "quoted", text',
    "back\\slash\\",
    "#hash",
    "Zoë",
    "～",
    "\U0001f600",
    "it's",
]
EVENT_TYPES = ["message_sent", "message_received"] * 3 + [
    "thread_created",
    "thread_escalated",
    "Message_Sent",
]
MALFORMED_VALUES = [
    "x",
    " 1",
    "+1",
    "1.0",
    "2147483648",
    "true",
    "2023-02-29",
    "2024-05-17T24:00:00Z",
    "١",
    '"',
    'a"b',
    "",
]


class FuzzGenerator(Random):
    def key(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}-{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"

    def maybe(self, value):
        return None if self.random() < 0.15 else value

    def moment(self) -> datetime:
        if self.random() < 0.5:
            return self.choice(BOUNDARY_TIMESTAMPS) + self.choice(TIME_OFFSETS)
        return datetime(2025, 3, 28) - timedelta(
            seconds=int(self.expovariate(1 / (60 * 86400)))
        )

    def times(self) -> dict:
        return {
            "created_at": self.moment(),
            "updated_at": self.moment(),
            "synced_at": self.moment(),
        }

    def table(self, row_factory, size: int, *key_columns: str) -> list[dict]:
        """Generate random rows, where rows that match on ``key_columns`` are exact duplicates."""
        rows = (row_factory(self) for _ in range(size))
        unique_rows = list(
            {tuple(row[column] for column in key_columns): row for row in rows}.values()
        )
        records = unique_rows + self.choices(unique_rows, k=size // 10)
        self.shuffle(records)
        return records


def generate_fuzz_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = FuzzGenerator(seed)
    version_key = ("id", "updated_at", "synced_at")
    tables = {
        "raw_companies": rng.table(_random_company, 150, *version_key),
        "raw_tenants": rng.table(_random_tenant, 40, *version_key),
        "raw_customers": rng.table(_random_customer, 300, *version_key),
        "raw_threads": rng.table(_random_thread, 1500, *version_key),
        "raw_thread_events": rng.table(_random_event, 3000, "id", "synced_at"),
        "raw_sla_breaches": rng.table(_random_breach, 600, "id", "synced_at"),
        "raw_company_snapshots": _random_snapshots(rng),
        "company_extracts": rng.table(_random_extract, 700, "id", "extracted_at"),
        "panel_requests": [
            _random_request(rng) | {"request_id": request_id}
            for request_id in range(900)
        ],
    }
    return tables | {"export_lines": _random_export_lines(rng, tables)}


def _random_company(dice: FuzzGenerator) -> dict:
    return dice.times() | {
        "id": dice.key("company", 40),
        "name": dice.choice(TEXTS),
        "tier": dice.choice(TIERS),
        "domain_name": dice.choice(TEXTS),
        "region": dice.choice(["us-east", "eu-west", None]),
        "is_active": dice.random() < 0.8,
        "mrr_usd": dice.choice([None, 0, 99, 250, 2**31 - 1]),
    }


def _random_extract(dice: FuzzGenerator) -> dict:
    return _random_company(dice) | {
        "extracted_at": dice.choice(BOUNDARY_TIMESTAMPS[2:10])
    }


def _random_tenant(dice: FuzzGenerator) -> dict:
    ids = {"id": dice.key("tenant", 20), "company_id": dice.key("company", 45)}
    return dice.times() | ids | {"name": dice.choice(TEXTS)}


def _random_customer(dice: FuzzGenerator) -> dict:
    email = f"{dice.choice(['box', 'BOX', ' box', 'Öl', 'öl'])}{dice.randrange(90)}@mail.example"
    return dice.times() | {
        "id": dice.key("customer", 120),
        "full_name": dice.choice(TEXTS),
        "email": dice.choice([email] * 6 + [None, "", "  "]),
        "company_id": dice.maybe(dice.key("company", 45)),
        "tenant_id": dice.maybe(dice.key("tenant", 25)),
        "company_tier": dice.choice(TIERS),
        "is_spam": dice.choice([False] * 8 + [True, None]),
        "status": dice.choice([*domain.CUSTOMER_STATUSES, "active", "Active"]),
    }


def _random_support_fields(dice: FuzzGenerator) -> dict:
    return {
        "customer_id": dice.key("customer", 70),
        "company_id": dice.key("company", 45),
        "company_tier": dice.choice(TIERS),
        "priority": dice.choice([*domain.PRIORITIES, "High"]),
        "channel": dice.choice([*domain.CHANNELS, "email", "phone"]),
        "assigned_agent_id": dice.maybe(dice.key("agent", 14)),
        "assigned_agent_name": dice.choice(TEXTS),
    }


def _random_thread(dice: FuzzGenerator) -> dict:
    return {
        **dice.times(),
        **_random_support_fields(dice),
        "id": dice.key("thread", 700),
        "tenant_id": dice.maybe(dice.key("tenant", 25)),
        "title": dice.choice(TEXTS),
        "status": dice.choice([*domain.THREAD_STATUSES, "done", "Done"]),
        "label": dice.choice([*domain.LABELS, None, "Bug "]),
        "first_response_time_mins": dice.choice(MINUTES),
        "resolution_time_mins": dice.choice(MINUTES),
        "message_count": dice.randrange(9),
        "is_escalated": dice.random() < 0.3,
        "resolved_at": dice.maybe(dice.moment()),
    }


def _random_event(dice: FuzzGenerator) -> dict:
    return {
        "id": dice.key("event", 4000),
        "thread_id": dice.key("thread", 300),
        "company_id": dice.key("company", 45),
        "event_type": dice.choice(EVENT_TYPES),
        "actor_type": dice.choice(["user", "user", "machine", "customer", None]),
        "occurred_at": dice.moment(),
        "synced_at": dice.moment(),
    }


def _random_breach(dice: FuzzGenerator) -> dict:
    return _random_support_fields(dice) | {
        "id": dice.key("breach", 800),
        "thread_id": dice.key("thread", 800),
        "sla_type": dice.choice(["first_response_time", "resolution_time"]),
        "target_minutes": 60,
        "breach_by_minutes": dice.choice(MINUTES),
        "breached_at": dice.moment(),
        "synced_at": dice.moment(),
    }


def _random_snapshots(dice: FuzzGenerator) -> list[dict]:
    return [
        {
            "company_id": f"company-{company}",
            "snapshot_month": date(2024 + month // 12, month % 12 + 1, 1),
            "company_tier": dice.choice(TIERS),
            "is_active": dice.random() < 0.7,
            "mrr_usd": dice.choice(
                [None, "0", "0.001", "12.5", "-30", "99.995", "123456789.125"]
            ),
        }
        for company in range(3, 45)
        for month in range(16)
        if dice.random() < 0.8
    ]


def _random_request(dice: FuzzGenerator) -> dict:
    return {
        "endpoint": dice.choice(
            ["thread_metrics", "sla_performance", "customer_health"] * 9 + ["billing"]
        ),
        "company_id": dice.maybe(dice.key("company", 50)),
        "date_from": dice.choice([None, dice.moment(), dice.moment()]),
        "date_to": dice.choice([None, dice.moment()]),
        "channel": dice.choice([None, None, "email", "Email"]),
        "priority": dice.choice([None, None, "high"]),
        "sla_type": dice.choice([None, None, "resolution_time"]),
        "requested_at": dice.moment(),
    }


def to_csv_fields(entity: str, record: dict) -> list[str]:
    """Serialize a record's fields in the entity's CSV export format."""

    def format_value(value) -> str:
        text = (
            ""
            if value is None
            else (
                f"{value:%Y-%m-%dT%H:%M:%SZ}"
                if isinstance(value, datetime)
                else str(value)
            )
        )
        return (
            '"' + text.replace('"', '""') + '"' if '"' in text or "," in text else text
        )

    return [format_value(record.get(field.name)) for field in EXPORT_FIELDS[entity]]


def _random_export_lines(
    dice: FuzzGenerator, tables: dict[str, list[dict]]
) -> list[dict]:
    """Generate CSV export lines from the other tables, deliberately corrupting about half of them."""
    files = {"invoices": ["id,amount", "", "1,2"]}
    for entity, columns in EXPORT_FIELDS.items():
        files[entity] = [",".join(column.name for column in columns)]
        for record in dice.choices(tables[f"raw_{entity}"], k=300):
            fields = to_csv_fields(entity, record)
            if dice.random() < 0.4:
                fields[dice.randrange(len(fields))] = dice.choice(MALFORMED_VALUES)
            line = ",".join(fields)
            files[entity].append(
                dice.choice(
                    [line] * 12 + ["", f"{line},", line[: dice.randrange(len(line))]]
                )
            )
    lines = [
        {
            "entity": entity,
            "file_name": f"{entity}.csv",
            "line_no": line_no,
            "line": line,
        }
        for entity, file_lines in files.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]
