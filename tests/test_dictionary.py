"""Tests for the published data dictionary."""

from pathlib import Path

import pytest

from tallydesk.dictionary import publish_data_dictionary
from tallydesk.metrics.definitions import METRICS
from tallydesk.plans.catalog import MODELS
from tallydesk.plans.descriptions import JOIN_GUIDES
from tallydesk.quality.warehouse_tests import COLUMN_TESTS
from tests.results import collect_rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("dictionary")


@pytest.fixture(scope="module")
def entries(spark, unruly, folder) -> dict:
    return {
        (row.model, row.column_name): row
        for row in publish_data_dictionary(spark, unruly, str(folder)).collect()
    }


def test_entries_include_types_keys_tests_and_pii_flags(entries):
    assert entries["time_spine", "date_day"][2:7] == (
        "dwh",
        "date",
        True,
        False,
        "not_null,unique",
    )
    assert entries["mart_revenue_monthly", "active_arr"][2:7] == (
        "mart",
        "decimal(28,3)",
        False,
        False,
        "",
    )
    assert (
        entries["fact_company_cohorts", "company_tier"].tests
        == "accepted_values,not_null"
    )
    assert sum(
        len(entry.tests.split(",")) for entry in entries.values() if entry.tests
    ) == len(COLUMN_TESTS)
    pii_columns = {key for key, entry in entries.items() if entry.is_personal}
    assert pii_columns == {("dim_customer", "email"), ("dim_thread", "customer_email")}


def test_join_guides_map_existing_columns_to_primary_keys(entries):
    for guide in JOIN_GUIDES:
        assert all((guide.model, column) in entries for column in guide.on)
        assert set(guide.on.values()) == set(MODELS[guide.other].key)


def test_markdown_includes_all_descriptions_and_no_emails(entries, folder):
    text = (folder / "dictionary-1.md").read_text(encoding="utf-8")
    assert all(entry.description in text for entry in entries.values())
    assert all(
        metric.label in text and metric.formula in text for metric in METRICS.values()
    )
    assert "Built from: `fact_threads`, `stg_customers`" in text
    assert "@" not in text


def test_empty_models_are_documented(spark, desk, entries):
    dictionary_df = publish_data_dictionary(spark, desk()).where(
        "model <> 'time_spine'"
    )
    assert collect_rows(dictionary_df, "row_count", "null_count") == [(0, 0)] * (
        len(entries) - 1
    )
