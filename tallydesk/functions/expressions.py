"""Helpers for writing Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword name."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` expression that explodes each input row into one row per record of named expressions."""
    structs = (
        ", ".join(f"{expression} AS `{name}`" for name, expression in record.items())
        for record in records
    )
    return f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate over string literals. It evaluates to null when ``value`` is null."""
    return f"({value} IN ({', '.join(map(quoted, choices))}))"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression from (condition, result) pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END"


def classify(rules: Iterable[tuple[str, str]], otherwise: str) -> str:
    """Build a ``CASE`` expression that returns the label of the first matching (label, condition) rule."""
    return case_when(
        ((condition, quoted(label)) for label, condition in rules), quoted(otherwise)
    )
