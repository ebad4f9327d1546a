"""Declarative column checks and a runner that evaluates them in a single pass per model."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tallydesk.functions.expressions import (
    explode_records,
    named_columns,
    is_in,
    quoted,
)
from tallydesk.operators.joins import skew_aware_join
from tallydesk.plans.catalog import MODELS
from tallydesk.plans.warehouse import Warehouse
from tallydesk.sources.scratch import materialize

_CHECK_KEY_COLUMNS = ("model", "column_name", "test")


@dataclass(frozen=True)
class Check:
    """A data quality check on a model. Rows matching the ``suspect`` predicate are counted by ``value``."""

    model: str
    column_name: str
    test: str
    suspect: str
    value: str


def not_null(model: str, column: str) -> Check:
    """Build a check that reports one failure per row with a null value."""
    return Check(model, column, "not_null", f"{column} IS NULL", column)


def unique(model: str, column: str) -> Check:
    """Build a check that reports one failure per duplicated non-null value."""
    return Check(model, column, "unique", f"{column} IS NOT NULL", column)


def unique_together(model: str, columns: Sequence[str]) -> Check:
    """Build a check that reports one failure per duplicated composite key. Nulls compare as equal."""
    return Check(model, ",".join(columns), "unique", "true", _to_json_expr(columns))


def accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    """Build a check that reports one failure per distinct non-null value not in ``values``."""
    return Check(
        model, column, "accepted_values", f"NOT {is_in(column, values)}", column
    )


def in_range(model: str, column: str, min_value: float, max_value: float) -> Check:
    """Build a check that reports one failure per distinct non-null value outside the inclusive range."""
    return Check(
        model,
        column,
        "in_range",
        f"{column} NOT BETWEEN {min_value} AND {max_value}",
        column,
    )


def find_violations(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check and failing ``value``, with that value's ``row_count``."""
    value_counts = (
        _find_candidate_rows(warehouse, checks)
        .groupBy(*_CHECK_KEY_COLUMNS, "value")
        .agg(*named_columns(row_count="count(*)"))
    )
    return value_counts.where("test <> 'unique' OR row_count > 1")


def run_checks(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` count and ``passed`` flag. Failed checks do not raise."""
    violations = find_violations(warehouse, checks).select(
        *_CHECK_KEY_COLUMNS,
        *named_columns(failures="IF(test = 'not_null', row_count, 1)"),
    )
    check_keys = warehouse.spark.sql(
        f"SELECT {explode_records(map(_check_key_literals, checks))}"
    )
    return (
        violations.unionByName(check_keys, allowMissingColumns=True)
        .groupBy(*_CHECK_KEY_COLUMNS)
        .agg(
            *named_columns(
                failures="coalesce(sum(failures), 0)", passed="count(failures) = 0"
            )
        )
    )


def find_failing_rows(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Return each check's failing rows, with the ``value`` and the model's key as JSON in ``row_key``."""
    candidates = materialize(_find_candidate_rows(warehouse, checks))
    uniqueness_candidates = candidates.where("test = 'unique'")
    join_keys = [*_CHECK_KEY_COLUMNS, "value"]
    duplicates = skew_aware_join(
        uniqueness_candidates,
        uniqueness_candidates.groupBy(*join_keys).count().where("count > 1"),
        join_keys,
        "semi",
    )
    return candidates.where("test <> 'unique'").unionByName(duplicates)


def _find_candidate_rows(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    def evaluate_checks(model: str) -> DataFrame:
        check_records = (
            _check_key_literals(check)
            | {"is_suspect": check.suspect, "value": f"CAST({check.value} AS STRING)"}
            for check in checks
            if check.model == model
        )
        row_key = _to_json_expr(MODELS[model].key or ["*"])
        return warehouse[model].selectExpr(
            explode_records(check_records), f"{row_key} AS row_key"
        )

    models = dict.fromkeys(check.model for check in checks)
    return (
        reduce(DataFrame.unionByName, map(evaluate_checks, models))
        .where("is_suspect")
        .drop("is_suspect")
    )


def _check_key_literals(check: Check) -> dict[str, str]:
    return {name: quoted(getattr(check, name)) for name in _CHECK_KEY_COLUMNS}


def _to_json_expr(columns: Sequence[str]) -> str:
    return f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"
