"""Tests for data quality checks, audits and PII masking. All email addresses are synthetic."""

from collections import Counter

import pytest

from tallydesk import settings
from tallydesk.plans import models
from tallydesk.plans.warehouse import Warehouse
from tallydesk.quality import checks, parity, source_audits, warehouse_tests
from tallydesk.quality.sharing import export_masked, masked_customer_export
from tests.records import (
    make_breach,
    company,
    make_customer,
    make_event,
    make_snapshot,
    make_tenant,
    make_thread,
)
from tests.results import collect_dict, collect_rows


@pytest.fixture
def clean(desk) -> str:
    return desk(
        raw_companies=[company()],
        raw_tenants=[make_tenant()],
        raw_customers=[make_customer()],
        raw_threads=[make_thread()],
        raw_thread_events=[make_event()],
        raw_sla_breaches=[make_breach()],
        raw_company_snapshots=[make_snapshot("2025-03")],
    )


def test_thirty_four_column_tests_are_declared():
    counts_by_type = Counter(check.test for check in set(warehouse_tests.COLUMN_TESTS))
    assert counts_by_type == {"not_null": 23, "unique": 5, "accepted_values": 6}


def test_run_checks_counts_failures_for_each_check_type(spark, desk):
    tiers = [None, None, None, "pro", "pro", "Pro", "Pro", "trial"]
    source = desk(
        raw_sla_breaches=[
            make_breach(company_tier=tier, target_minutes=n)
            for n, tier in enumerate(tiers)
        ]
    )
    model = "stg_sla_breaches"
    model_checks = [
        checks.not_null(model, "company_tier"),
        checks.unique(model, "company_tier"),
        checks.unique_together(model, ["company_tier", "channel"]),
        checks.accepted_values(model, "company_tier", ["pro"]),
        checks.in_range(model, "target_minutes", 1, 7),
        checks.unique(model, "target_minutes"),
    ]
    assert collect_rows(
        checks.run_checks(Warehouse(spark, source), model_checks),
        "test",
        "column_name",
        "failures",
        "passed",
    ) == [
        ("accepted_values", "company_tier", 2, False),
        ("in_range", "target_minutes", 1, False),
        ("not_null", "company_tier", 3, False),
        ("unique", "company_tier", 2, False),
        ("unique", "company_tier,channel", 3, False),
        ("unique", "target_minutes", 0, True),
    ]


def test_clean_data_passes_every_test_and_audit(spark, clean):
    warehouse_tests.raise_on_failures(warehouse_tests.run_data_tests(spark, clean))
    assert source_audits.check_references(spark, clean).isEmpty()
    assert source_audits.check_accepted_values(spark, clean).isEmpty()
    assert source_audits.check_unique_source_ids(spark, clean).isEmpty()


def test_error_message_lists_every_failed_data_test(spark, clean, desk):
    desk(raw_customers=[make_customer("orphan", company_id="gone")])
    with pytest.raises(warehouse_tests.DataTestsFailed) as exc_info:
        warehouse_tests.raise_on_failures(warehouse_tests.run_data_tests(spark, clean))
    assert str(exc_info.value).splitlines() == [
        "2 data tests failed",
        "dim_customer.company_id not_null: 1",
        "mart_customer_health.company_tier not_null: 1",
    ]
    assert collect_rows(warehouse_tests.data_test_failures(spark, clean)) == [
        ("dim_customer", "company_id", "not_null", None, '{"customer_id":"orphan"}'),
        (
            "mart_customer_health",
            "company_tier",
            "not_null",
            None,
            '{"company_tier":null}',
        ),
    ]


def test_find_failing_rows_returns_all_rows_with_duplicate_or_invalid_values(
    spark, desk
):
    tiers = {"a": "pro", "b": "pro", "c": "Pro", "d": None, "e": None}
    warehouse = Warehouse(
        spark,
        desk(raw_companies=[company(key, tier=tier) for key, tier in tiers.items()]),
    )
    column = ("stg_companies", "company_tier")
    failing_df = checks.find_failing_rows(
        warehouse, [checks.unique(*column), checks.accepted_values(*column, ["pro"])]
    )
    assert collect_rows(failing_df, "test", "value", "row_key") == [
        ("accepted_values", "Pro", '{"company_id":"c"}'),
        ("unique", "pro", '{"company_id":"a"}'),
        ("unique", "pro", '{"company_id":"b"}'),
    ]


def test_model_keys_stay_unique_on_dirty_data(spark, unruly):
    results = collect_rows(
        warehouse_tests.check_model_invariants(spark, unruly),
        "model",
        "column_name",
        "passed",
    )
    assert len(results) == len(warehouse_tests.INVARIANTS)
    assert [row[:2] for row in results if not row[2]] == [
        ("fact_sla_performance", "sla_compliance_pct")
    ]


def test_email_tokens_are_deterministic_and_depend_on_secret(spark, desk, configure):
    emails = {
        "a": "kim@acme.example",
        "b": " KIM@acme.example",
        "c": "lee@acme.example",
        "d": "",
        "e": None,
    }
    source = desk(
        raw_customers=[make_customer(key, email=email) for key, email in emails.items()]
    )

    def collect_tokens() -> dict:
        return collect_dict(
            masked_customer_export(spark, source), "customer_id", "email_token"
        )

    initial_tokens = collect_tokens()
    assert initial_tokens == collect_tokens()
    assert initial_tokens["a"] == initial_tokens["b"] != initial_tokens["c"]
    assert [key for key, token in initial_tokens.items() if token is None] == ["e"]
    # Dummy secret used only in this test.
    configure({settings.MASKING_SECRET_CONF: "not-a-real-secret"})
    assert set(collect_tokens().values()) & set(initial_tokens.values()) == {None}


def test_export_masks_renamed_pii_column(spark, clean, target):
    exported_df = export_masked(models.dim_thread(spark, clean), target)
    assert "customer_email_token" in exported_df.columns
    assert "@" not in str(
        spark.read.option("recursiveFileLookup", True).parquet(target).collect()
    )


def test_export_masks_untagged_email_column_and_warns_on_missing_secret(
    spark, target, caplog
):
    assert export_masked(
        spark.sql("SELECT 'kim@acme.example' AS Email"), target
    ).columns == ["Email_token"]
    assert settings.MASKING_SECRET_CONF in caplog.text


def test_metric_parity_holds_until_thread_is_reopened(spark, desk, caplog):
    source = desk(
        raw_threads=[make_thread(status="done", resolution_time_mins=100)],
        raw_sla_breaches=[make_breach()] * 2,
    )
    assert parity.count_divergences(parity.check_metric_parity(spark, source)) == {}
    parity_df = parity.check_metric_parity(
        spark, desk(raw_threads=[make_thread("reopened", resolution_time_mins=50)])
    )
    assert collect_rows(
        parity_df, "metric", "central_value", "panel_value", "agrees"
    ) == [
        ("avg_first_response_time", None, None, True),
        ("avg_resolution_time", 150, 75, False),
        ("resolution_rate", 0.5, 0.5, True),
        ("sla_breach_count", 2, 2, True),
        ("thread_volume", 2, 2, True),
    ]
    assert "{'avg_resolution_time': 1}" in caplog.text
