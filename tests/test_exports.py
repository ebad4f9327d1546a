"""Tests for loading CSV exports. The malformed lines are synthetic."""

import gzip
from datetime import date
from decimal import Decimal

import pytest

from tallydesk.plans.build import build_warehouse
from tallydesk.sources.exports import (
    EXPORT_FIELDS,
    load_source_files,
    load_thread_files,
)
from tallydesk.sources.tables import StoredTable
from tests.records import company, make_thread
from tests.results import collect_dict, collect_rows
from tests.unruly import to_csv_fields

SAMPLE_TIMESTAMP = "2024-05-17T09:30:00Z"


def make_header(entity: str) -> str:
    return ",".join(field.name for field in EXPORT_FIELDS[entity])


def make_export_lines(entity: str, lines: list[str]) -> list[dict]:
    return [
        {
            "line_id": line_no,
            "file_name": f"{entity}.csv",
            "entity": entity,
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in enumerate([make_header(entity), *lines], start=1)
    ]


def test_rejected_lines_are_quarantined_with_first_matching_reason(spark, desk, target):
    rejected_lines = {
        "a,2024-05-01,pro,True": "bad_shape",
        "a,2024-05-01,pro,True,1,": "bad_shape",
        'a,2024-05-01,"pro,True,1': "bad_shape",
        'a,2024-05-01,"p"ro,True,1': "bad_shape",
        ',never,p"ro,True,1': "bad_shape",
        ",never,pro,True,1": "missing_id",
        '"",2024-05-01,pro,True,1': "missing_id",
        "a,2023-02-29,pro,True,1": "bad_value",
        "a,2024-5-1,pro,True,1": "bad_value",
        "a,2024-05-01,pro,true,1": "bad_value",
        "a,2024-05-01,pro,True,1e3": "bad_value",
        "a,2024-05-01,pro,True,1\n": "bad_value",
        "a,2024-05-01,pro,True,1234567890123456": "bad_value",
        "a,2024-05-01,pro,True,999999999999999.9995": "bad_value",
    }
    valid_lines = [
        'a,"2024-02-29",,False,-1.4995',
        "b,,,,999999999999999.9994",
        "b,,,,999999999999999.9994",
    ]
    source = desk(
        export_lines=make_export_lines(
            "company_snapshots", [*rejected_lines, "", *valid_lines]
        )
    )

    report_df = load_source_files(spark, source, target)
    assert collect_rows(report_df) == [
        ("company_snapshots", "company_snapshots.csv", 19, 2, 5, 2, 7, 3)
    ]
    assert (
        collect_dict(
            StoredTable(spark, f"{target}/quarantine").read(), "line", "reason"
        )
        == rejected_lines
    )
    assert collect_rows(
        StoredTable(spark, f"{target}/raw_company_snapshots").read().drop("synced_at")
    ) == [
        ("a", date(2024, 2, 29), None, False, Decimal("-1.5")),
        *[("b", None, None, None, Decimal("999999999999999.999"))] * 2,
    ]


def test_text_round_trips_and_load_is_idempotent(spark, desk, target):
    titles = [
        " padded ",
        'say "hi", twice',
        "C:\\temp\\",
        "請求書 \U0001f600",
        '"',
        "#1",
        '"a",' * 20_000,
    ]
    lines = [
        ",".join(
            to_csv_fields(
                "threads", make_thread(title=title, created_at=SAMPLE_TIMESTAMP)
            )
        )
        for title in titles
    ]
    source = desk(export_lines=make_export_lines("threads", lines))
    for _ in range(2):
        assert [
            title
            for (title,) in collect_rows(
                load_thread_files(spark, source, target), "title"
            )
        ] == sorted(titles)


def test_missing_exports_do_not_truncate_tables(spark, tmp_path, target):
    with pytest.raises(FileNotFoundError, match="no CSV exports"):
        load_source_files(spark, str(tmp_path), target)
    assert StoredTable(spark, f"{target}/raw_threads").version().number == 0


def test_csv_files_are_identified_by_header_and_loaded_into_warehouse(
    spark, tmp_path, target, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    export_dir = tmp_path / "exports"
    (export_dir / "may").mkdir(parents=True)
    thread_lines = [
        ",".join(
            to_csv_fields("threads", make_thread(f"t{i}", created_at=SAMPLE_TIMESTAMP))
        )
        for i in range(100)
    ]
    company_lines = [
        make_header("companies"),
        ",".join(to_csv_fields("companies", company(created_at=SAMPLE_TIMESTAMP))),
    ]
    (export_dir / "may" / "tickets.csv").write_text(
        "\r\n".join([make_header("threads"), *thread_lines]), "utf-8-sig", newline=""
    )
    (export_dir / "accounts.csv.gz").write_bytes(
        gzip.compress("\n".join(company_lines).encode())
    )
    (export_dir / "other.csv").write_text("x,y\n1,2\n")
    (export_dir / "notes.txt").write_text("not an export")

    report_df = load_source_files(spark, str(export_dir), target)
    assert collect_rows(report_df, "entity", "skipped", "bad_shape", "loaded") == [
        ("companies", 1, 0, 1),
        ("threads", 1, 0, 100),
        (None, 1, 1, 0),
    ]
    for _ in range(2):
        build_warehouse(
            spark, target, str(tmp_path / "team's warehouse"), prefix="loaded_"
        )
        assert collect_rows(
            spark.table("loaded_mart.mart_support_monthly"),
            "company_name",
            "thread_volume",
        ) == [("Acme", 100)]

    (export_dir / "june.csv").write_text(
        "\n".join([make_header("threads"), thread_lines[0].replace("t0", "later")])
    )
    load_source_files(spark, str(export_dir), target)
    staged_df = spark.table("loaded_staging.stg_threads")
    assert staged_df.count() == 101
    (superseded_dir,) = StoredTable(spark, f"{target}/raw_threads").superseded()
    assert not any(superseded_dir in file for file in staged_df.inputFiles())


def test_only_first_line_is_treated_as_header(spark, tmp_path, target, configure):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    lines = [make_header("company_snapshots"), *["a,2024-05-01,pro,True,1"] * 60, ""]
    (tmp_path / "joined.csv").write_text("\n".join([*lines, *lines, "cut off"]))
    assert collect_rows(
        load_source_files(spark, str(tmp_path), target), "skipped", "loaded"
    ) == [(3, 120)]
    quarantine_df = StoredTable(spark, f"{target}/quarantine").read()
    assert collect_rows(quarantine_df, "line_no", "reason") == [
        (63, "bad_value"),
        (125, "bad_shape"),
    ]
