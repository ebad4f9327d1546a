"""Expand time intervals into one row per day or month."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallydesk.functions.dates import date_literal, days_apart, months_apart, start_of
from tallydesk.functions.expressions import named_columns
from tallydesk.operators.versions import NEWEST_FIRST, first_per_key

_DATE_ADD_FUNCTIONS = {"day": "date_add", "month": "add_months"}
_DATE_DIFF_FUNCTIONS = {"day": days_apart, "month": months_apart}


def explode_periods(
    df: DataFrame,
    grain: str,
    period_column: str,
    *,
    start: str,
    stop: str = "NULL",
    through: date,
) -> DataFrame:
    """Explode each row into the days or months at whose end it is valid, labelled by period start date.

    The range runs from the period containing ``start`` (inclusive) to the one containing ``stop`` (exclusive),
    capped at the one containing ``through`` (inclusive). A null ``stop`` means the interval is open-ended.
    """
    date_diff = _DATE_DIFF_FUNCTIONS[grain]
    max_offset_expr = f"least({date_diff(start, stop)} - 1, {date_diff(start, date_literal(through))})"
    return (
        df.selectExpr("*", f"CAST({max_offset_expr} AS INT) AS _steps")
        .where("_steps >= 0")
        .selectExpr("*", "explode(sequence(0, _steps)) AS _step")
        .selectExpr(
            *df.columns,
            f"{_DATE_ADD_FUNCTIONS[grain]}({start_of(grain, start)}, _step) AS {period_column}",
        )
    )


def count_at_period_end(
    versions: DataFrame,
    grain: str,
    period_column: str,
    *,
    where: str,
    by: Sequence[str],
    counts: Mapping[str, str],
    through: date,
) -> DataFrame:
    """Count records as of the end of each day or month, from their raw versions.

    A record is included while its state satisfies ``where``; ``counts`` maps each output column to an
    additional predicate on that state. Each state emits +1 when it begins and -1 when it ends, and only
    the running totals are exploded into periods. Cost therefore scales with the number of versions
    rather than records times periods, and each window partition has at most one row per period.
    """
    with_period = versions.selectExpr(
        "*", f"{start_of(grain, 'updated_at')} AS _begins"
    )
    states = (
        first_per_key(with_period, ["id", "_begins"], NEWEST_FIRST)
        .selectExpr(
            "*", "lead(_begins) OVER (PARTITION BY id ORDER BY _begins) AS _ends"
        )
        .where(where)
    )
    count_predicates = {"_records": "true", **counts}
    deltas = (
        states.selectExpr("*", "stack(2, _begins, 1, _ends, -1) AS (_at, _change)")
        .where("_at IS NOT NULL")
        .groupBy(*by, "_at")
        .agg(
            *named_columns(
                **{
                    name: f"sum(IF({predicate}, _change, 0))"
                    for name, predicate in count_predicates.items()
                }
            )
        )
    )
    window_spec = f"PARTITION BY {', '.join(by)} ORDER BY _at"
    running_totals = deltas.select(
        *by,
        "_at",
        *named_columns(
            _until=f"lead(_at) OVER ({window_spec})",
            **{name: f"sum({name}) OVER ({window_spec})" for name in count_predicates},
        ),
    ).where("_records > 0")
    return explode_periods(
        running_totals,
        grain,
        period_column,
        start="_at",
        stop="_until",
        through=through,
    ).select(period_column, *by, *counts)
