"""Load CSV exports into typed tables, tracking the outcome of every line.

Loaded rows have ``synced_at`` set to the run time, so any other job can use the load target as its source folder.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField

from tallydesk import settings
from tallydesk.functions.csv_fields import parse_field, split_fields
from tallydesk.functions.dates import timestamp_literal
from tallydesk.functions.expressions import classify, case_when, named_columns, quoted
from tallydesk.operators.joins import join_dimension
from tallydesk.operators.masking import mark_personal, get_pii_columns
from tallydesk.session import run_concurrently
from tallydesk.sources.files import SharedPath
from tallydesk.sources.raw import read_source
from tallydesk.sources.schemas import RAW_TABLES, SCHEMAS
from tallydesk.sources.scratch import materialize, materialized, resolve_target
from tallydesk.sources.tables import StoredTable

# Each entity's export has the same columns as its raw table, except for synced_at.
EXPORT_FIELDS: dict[str, list[StructField]] = {
    table.removeprefix("raw_"): [
        field for field in SCHEMAS[table] if field.name != "synced_at"
    ]
    for table in RAW_TABLES
}
OUTCOMES = ("skipped", "bad_shape", "missing_id", "bad_value", "loaded")


def load_source_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the exports of all entities into ``target``, and return each file's line counts by outcome."""
    return load_lines(
        _read_export_lines(spark, source),
        resolve_target(spark, target, "load"),
        list(EXPORT_FIELDS),
    )


def load_thread_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load only the thread exports into ``target``, and return the typed rows."""
    target = resolve_target(spark, target, "load")
    load_lines(
        _read_export_lines(spark, source).where("entity = 'threads'"),
        target,
        ["threads"],
    )
    return StoredTable(spark, f"{target}/raw_threads").read().drop("synced_at")


def _read_export_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read lines from the ``export_lines`` table in ``source``, falling back to its ``*.csv`` files."""
    if not SharedPath(spark, f"{source}/export_lines.parquet").exists():
        return _read_csv_lines(spark, source)
    return read_source(spark, source, "export_lines").select(
        "entity", "file_name", "line_no", "line"
    )


def _read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines from all CSV files under ``folder``. The header, not the file name, determines the entity.

    Large files are read as parallel splits, so line numbers are offset by the line counts of preceding splits.
    """
    text = spark.read.text(
        folder, pathGlobFilter="*.{csv,csv.gz}", recursiveFileLookup=True
    )
    if text.isEmpty():
        raise FileNotFoundError(f"{folder} holds no CSV exports")
    entity_by_header = {
        ",".join(field.name for field in fields): entity
        for entity, fields in EXPORT_FIELDS.items()
    }
    entity_expr = case_when(
        (f"line = {quoted(header)}", quoted(entity))
        for header, entity in entity_by_header.items()
    )
    metadata_columns = named_columns(
        file_name="_metadata.file_path", piece="_metadata.file_block_start"
    )
    lines = materialize(
        text.select(
            *metadata_columns,
            *named_columns(read="monotonically_increasing_id()", line="value"),
        )
    )
    file_window = "OVER (PARTITION BY file_name ORDER BY piece)"
    window_columns = named_columns(
        shift=f"sum(size) {file_window} - size - first",
        entity=f"first(entity) {file_window}",
    )
    splits = (
        lines.groupBy("file_name", "piece")
        .agg(
            *named_columns(
                first="min(read)",
                size="count(*)",
                entity=f"min_by({entity_expr}, read)",
            )
        )
        .select("file_name", "piece", *window_columns)
    )
    lines_with_offsets = join_dimension(
        lines, materialize(splits), "file_name", "piece"
    )
    return lines_with_offsets.selectExpr(
        "entity", "file_name", "read + shift + 1 AS line_no", "line"
    )


def load_lines(lines: DataFrame, target: str, entities: Sequence[str]) -> DataFrame:
    """Overwrite the ``raw_<entity>``, ``quarantine`` and ``load_report`` tables, and return the load report.

    Lines are split and validated once; raw and quarantine tables then read only their own partition of the result.
    """
    spark = lines.sparkSession
    with materialized(
        validate_lines(lines, entities), partition_by="destination"
    ) as validated:
        counts = named_columns(
            line_count="count(*)",
            **{outcome: f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES},
        )
        tables = {
            "load_report": validated.groupBy("entity", "file_name").agg(*counts),
            "quarantine": validated.where("destination = 'quarantine'").selectExpr(
                "entity", "file_name", "line_no", "outcome AS reason", "line"
            ),
        }
        for entity in entities:
            tables[f"raw_{entity}"] = _parse_fields(
                validated.where(f"destination = '{entity}'"), EXPORT_FIELDS[entity]
            )
        run_concurrently(
            spark,
            lambda name: StoredTable(spark, f"{target}/{name}").replace(tables[name]),
            tables,
        )
    return StoredTable(spark, f"{target}/load_report").read()


def validate_lines(lines: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Assign each line an ``outcome`` and ``destination``, populating ``fields`` only for lines to be loaded."""
    expected_field_count = case_when(
        (f"entity = '{entity}'", str(len(EXPORT_FIELDS[entity]))) for entity in entities
    )
    has_invalid_value = case_when(
        (f"entity = '{entity}'", _has_invalid_value_expr(EXPORT_FIELDS[entity]))
        for entity in entities
    )
    outcome_conditions = {
        "skipped": "line_no = 1 OR line = ''",
        "bad_shape": f"NOT coalesce(array_size(fields) = {expected_field_count}, false)",
        "missing_id": "fields[0] = ''",
        "bad_value": has_invalid_value,
    }
    return (
        lines.select("*", *named_columns(fields=split_fields("line")))
        .select(
            "*",
            *named_columns(
                outcome=classify(outcome_conditions.items(), otherwise="loaded")
            ),
        )
        .selectExpr(
            "entity",
            "file_name",
            "line_no",
            "outcome",
            "IF(outcome = 'loaded', NULL, line) AS line",
            "IF(outcome = 'loaded', fields, NULL) AS fields",
            "CASE outcome WHEN 'loaded' THEN entity WHEN 'skipped' THEN 'none' ELSE 'quarantine' END AS destination",
        )
    )


def _has_invalid_value_expr(fields: Sequence[StructField]) -> str:
    return " OR ".join(
        f"(fields[{index}] <> '' AND {parse_field(f'fields[{index}]', field.dataType)} IS NULL)"
        for index, field in enumerate(fields)
        if not isinstance(field.dataType, StringType)
    )


def _parse_fields(valid_lines: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    field_exprs = {
        field.name: parse_field(f"fields[{index}]", field.dataType)
        for index, field in enumerate(fields)
    }
    parsed = valid_lines.select(
        *named_columns(
            **field_exprs,
            synced_at=timestamp_literal(settings.run_time(valid_lines.sparkSession)),
        )
    )
    return reduce(mark_personal, get_pii_columns(parsed), parsed)
