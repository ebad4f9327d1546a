"""Tests for column expression helpers, checked against exact arithmetic in Python."""

import math
from datetime import date, datetime
from fractions import Fraction
from random import Random

import pytest

from tallydesk.functions import dates, numbers
from tallydesk.functions.expressions import named_columns, quoted
from tests.results import collect_rows


def round_half_up(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 10 + Fraction(1, 2)), value) / 10


def evaluate(spark, expression: str):
    return spark.sql(f"SELECT {expression}").first()[0]


def moment(iso_timestamp: str) -> str:
    return dates.timestamp_literal(datetime.fromisoformat(iso_timestamp))


def test_ratios_round_halves_away_from_zero(spark):
    pairs_df = spark.range(401 * 81).selectExpr(
        "id % 401 - 200 AS a", "id DIV 401 - 40 AS b"
    )
    for a, b, ratio in collect_rows(
        pairs_df.select("*", *named_columns(ratio=numbers.rounded_ratio("a", "b")))
    ):
        assert ratio == (round_half_up(Fraction(a, b)) if b else None)


def test_ratio_just_below_midpoint_rounds_down_despite_float_error(spark):
    numerator = 1_000_005 * 10**11 - 1
    denominator = 2 * 10**12 * 5
    assert numerator / denominator == 10_000.05
    assert (
        evaluate(spark, numbers.rounded_ratio(f"{numerator}L", f"{denominator}L"))
        == 10_000.0
    )


def test_mean_of_rounded_values_is_exact(spark):
    assert (
        evaluate(
            spark,
            f"{numbers.mean_of_rounded('x')} FROM VALUES (10.1D), (10.2D), (NULL) t(x)",
        )
        == 10.2
    )


def test_percentiles_interpolate_exactly(spark):
    def compute_percentile(values: list[int], quantile: Fraction) -> float:
        ordered, (index, weight) = sorted(values), divmod(
            quantile * (len(values) - 1), 1
        )
        return float(
            ordered[index]
            + weight * (ordered[min(index + 1, len(values) - 1)] - ordered[index])
        )

    rng = Random(1)
    groups = {
        size: [rng.randrange(-50, 5000) for _ in range(size)] for size in range(1, 60)
    }
    minutes_df = spark.createDataFrame(
        [(g, x) for g, values in groups.items() for x in (*values, None)],
        "g int, x int",
    )
    result_df = minutes_df.groupBy("g").agg(
        *named_columns(median=numbers.median("x"), p90=numbers.p90("x"))
    )
    quantiles = (Fraction(1, 2), Fraction(9, 10))
    assert collect_rows(result_df) == [
        (g, *(compute_percentile(values, q) for q in quantiles))
        for g, values in groups.items()
    ]


@pytest.mark.parametrize(
    ("function", "earlier", "later", "expected"),
    [
        (dates.hours_apart, "2025-01-01 00:59", "2025-01-01 01:01", 1),
        (dates.hours_apart, "2025-03-09 01:30", "2025-03-09 03:30", 2),
        (dates.hours_apart, "2025-01-02 00:00", "2025-01-01 23:59", -1),
        (dates.months_apart, "2025-01-31", "2025-02-01", 1),
        (dates.months_apart, "2023-12-01", "2025-01-31", 13),
        (dates.elapsed_minutes, "2025-03-09 01:59", "2025-03-09 03:00:59.999999", 61),
        (
            dates.elapsed_seconds,
            "1969-12-31 23:59:59.900",
            "1970-01-01 00:00:00.800",
            0,
        ),
    ],
)
def test_time_differences(spark, function, earlier, later, expected):
    assert evaluate(spark, function(moment(earlier), moment(later))) == expected


def test_weeks_start_on_monday(spark):
    assert evaluate(spark, dates.start_of("week", moment("2025-03-30 23:59"))) == date(
        2025, 3, 24
    )


def test_floor_to_quarter_hour_ignores_session_timezone_dst_gap(spark):
    assert evaluate(
        spark, dates.floor_to_quarter_hour(moment("2025-03-09 02:44:59"))
    ) == datetime(2025, 3, 9, 2, 30)


@pytest.mark.parametrize("text", ["it's", "back\\slash\\", "' OR '1' = '1", ""])
def test_quoted_text_round_trips(spark, text):
    assert evaluate(spark, quoted(text)) == text
