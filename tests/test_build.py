"""Tests for building, rebuilding and reading the published warehouse."""

from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallydesk.jobs import JOBS
from tallydesk.operators.masking import get_pii_columns
from tallydesk.plans.build import build_warehouse
from tallydesk.plans.catalog import MODELS
from tallydesk.plans.namespaces import Namespaces, attach_warehouse
from tallydesk.plans.warehouse import Warehouse
from tallydesk.quality.sharing import export_masked
from tallydesk.sources.schemas import RAW_TABLES
from tallydesk.sources.tables import StoredTable
from tests.records import make_thread
from tests.results import (
    assert_results_equal,
    collect_dict,
    run_duckdb_query,
    collect_rows,
)


@pytest.fixture(scope="module")
def built(spark, unruly, tmp_path_factory) -> str:
    target = str(tmp_path_factory.mktemp("built"))
    build_warehouse(spark, unruly, target, prefix="built_")
    return target


def test_models_are_in_dependency_order_and_only_staging_reads_raw():
    available = set(RAW_TABLES)
    for name, model in MODELS.items():
        assert available >= set(model.inputs)
        assert bool(set(model.inputs) & set(RAW_TABLES)) == (model.layer == "staging")
        available.add(name)


@pytest.mark.usefixtures("built")
@pytest.mark.parametrize("table", RAW_TABLES)
def test_raw_views_match_source_tables(spark, unruly, table):
    assert_results_equal(
        spark.table(f"built_raw.{table}"), run_duckdb_query(unruly, f"FROM {table}")
    )


@pytest.mark.usefixtures("built")
def test_published_tables_preserve_pii_tags(spark):
    assert get_pii_columns(spark.table("built_dwh.dim_customer")) == ["email"]
    assert get_pii_columns(spark.table("built_dwh.dim_thread")) == ["customer_email"]


@pytest.mark.usefixtures("built")
def test_export_masks_renamed_email_columns_in_views_and_tables(
    spark, unruly, tmp_path
):
    JOBS["load_source_files"](spark, unruly, str(tmp_path / "loaded"))
    table_names = (
        "raw.raw_customers",
        "staging.stg_customers",
        "dwh.dim_customer",
        "dwh.dim_thread",
    )
    pii_dfs = [
        *(spark.table(f"built_{name}") for name in table_names),
        StoredTable(spark, str(tmp_path / "loaded/raw_customers")).read(),
        JOBS["serving_sync_customers"](spark, unruly),
    ]
    for i, df in enumerate(pii_dfs):
        assert "@" in str(df.collect())
        renamed_df = df.withColumnsRenamed(
            {"email": "contact", "customer_email": "contact"}
        )
        export_masked(renamed_df, str(tmp_path / f"shared/{i}"))
    assert "@" not in str(
        [
            pq.read_table(file).to_pylist()
            for file in tmp_path.glob("shared/**/*.parquet")
        ]
    )


def test_warehouse_can_be_attached_with_another_prefix(spark, built):
    attach_warehouse(spark, built, "attached_")
    assert_results_equal(
        spark.table("attached_mart.mart_sla_monthly"),
        spark.table("built_mart.mart_sla_monthly"),
    )
    assert_results_equal(
        spark.table("attached_staging.stg_tenants"),
        spark.table("built_staging.stg_tenants"),
    )


def test_interrupted_rebuild_leaves_tables_intact_and_can_be_retried(
    spark, desk, target, monkeypatch
):
    def get_thread_volume() -> list[tuple]:
        return collect_rows(
            spark.table("again_mart.mart_support_monthly"), "thread_volume"
        )

    source = desk(raw_threads=[make_thread("a")])
    build_warehouse(spark, source, target, prefix="again_")
    assert get_thread_volume() == [(1,)]

    desk(raw_threads=[make_thread("b")])
    original_commit = StoredTable._commit

    def fail_on_mart_commit(table, version):
        if "/mart/" in table.folder:
            raise InterruptedError
        original_commit(table, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_commit", fail_on_mart_commit)
        build_warehouse(spark, source, target, prefix="again_")
    assert get_thread_volume() == [(1,)]

    row_counts = collect_dict(
        build_warehouse(spark, source, target, datetime(2025, 4, 1), "again_"),
        "model",
        "row_count",
    )
    assert get_thread_volume() == [(2,)]
    assert (
        row_counts["stg_threads"],
        row_counts["fact_threads"],
        row_counts["dim_company"],
    ) == (2, 2, 0)
    assert Warehouse.open(spark, target).run_time == datetime(2025, 4, 1)


def test_republished_mart_is_recomputed_and_visible_in_sql(spark, desk, target):
    source = desk(raw_threads=[make_thread("1")])
    build_warehouse(spark, source, target, prefix="fresh_")
    for volume, input_dir in ((2, target), (3, source)):
        desk(raw_threads=[make_thread(str(volume))])
        assert collect_rows(
            JOBS["mart_support_monthly"](spark, input_dir, target), "thread_volume"
        ) == [(volume,)]
        catalog_df = spark.table("fresh_mart.mart_support_monthly")
        assert collect_rows(catalog_df, "thread_volume") == [(volume,)]
        superseded_dirs = StoredTable(
            spark, f"{target}/mart/mart_support_monthly"
        ).superseded()
        assert len(superseded_dirs) == volume - 1 and not any(
            old_dir in file
            for old_dir in superseded_dirs
            for file in catalog_df.inputFiles()
        )


@pytest.mark.parametrize(
    ("name", "definition"),
    [
        ("managed_dwh.time_spine", "TABLE {name} USING parquet"),
        (
            "external_mart.mart_sla_monthly",
            "TABLE {name} USING parquet LOCATION '{folder}/theirs'",
        ),
        ("view_staging.stg_threads", "VIEW {name}"),
        ("beneath_raw.raw_threads", "VIEW {name}"),
    ],
)
def test_name_collision_preserves_existing_object_and_publishes_nothing(
    spark, unruly, tmp_path, name, definition
):
    spark.sql(f"CREATE DATABASE {name.partition('.')[0]} LOCATION '{tmp_path}'")
    spark.sql(
        f"CREATE {definition.format(name=name, folder=tmp_path)} AS SELECT * FROM range(3)"
    )
    with pytest.raises(FileExistsError, match="was not made by this library"):
        build_warehouse(
            spark, unruly, str(tmp_path / "target"), prefix=name[: name.index("_") + 1]
        )
    assert spark.table(name).count() == 3
    assert not list(tmp_path.glob("target/**/*.parquet"))


def test_fact_files_are_clustered_by_date_for_data_skipping(
    spark, sample, target, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    Warehouse(spark, sample).publish("fact_threads", target)
    dates_per_file = (
        pq.read_table(file)["created_date"].to_pylist()
        for file in Path(target).rglob("*.parquet")
    )
    date_ranges = sorted((min(dates), max(dates)) for dates in dates_per_file)
    assert len(date_ranges) == 8 and all(
        earlier[1] <= later[0] for earlier, later in pairwise(date_ranges)
    )


def test_date_filter_is_pushed_down_to_published_table_scan(spark, built, whole_plan):
    assert "GreaterThanOrEqual(created_date,2025-02-26)" in whole_plan(
        JOBS["resolution_by_tier"](spark, built)
    )


def test_rejects_sql_injection_in_prefix(spark, target):
    with pytest.raises(ValueError, match="prefix"):
        Namespaces(spark, target, "x; --")
