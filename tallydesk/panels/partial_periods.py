"""Panel aggregates for days or months only partially covered by a request's time range."""

from itertools import pairwise

from pyspark.sql import DataFrame

from tallydesk.functions.dates import microsecond_of_day, start_of_day, start_of
from tallydesk.functions.expressions import explode_records, named_columns
from tallydesk.functions.numbers import median, p90, rounded_ratio
from tallydesk.operators.joins import fan_out_join, skew_aware_join
from tallydesk.operators.sequences import Sequences, greatest_before, total_before
from tallydesk.panels.endpoints import BREACH_BREAKDOWNS, THREAD_RATIOS
from tallydesk.plans.measures import FRT, VOLUME_COUNTS

_BREACH_GRAIN = ("company_id", "breach_month", "sla_type")
_SPAN_KEYS = ("company_id", "date", "span_start", "span_end")
# Time block hierarchy, in microseconds: day, hour, minute, second and microsecond.
_BLOCK_SIZES_MICROS = (86_400_000_000, 3_600_000_000, 60_000_000, 1_000_000, 1)
_BLOCK_LEVELS_EXPR = explode_records(
    {"outer_size": f"{outer}L", "size": f"{inner}L"}
    for outer, inner in pairwise(_BLOCK_SIZES_MICROS)
)


def aggregate_partial_thread_days(requests: DataFrame, threads: DataFrame) -> DataFrame:
    """Join each request to thread metrics for the days that its ``date_from`` and ``date_to`` partially cover.

    Each distinct span is rolled up from pre-aggregated time blocks shared by all spans. Counts are
    grouped by first response time in minutes, so percentiles remain exact.
    """
    first_day = start_of("day", "date_from")
    last_day = start_of("day", "date_to")
    partial_days_expr = f"array_distinct(array(IF(date_from > {start_of_day('date_from')}, {first_day}, NULL), {last_day}))"
    request_spans = (
        requests.selectExpr("*", f"explode({partial_days_expr}) AS date")
        .where("date IS NOT NULL")
        .selectExpr(
            "*",
            f"IF(date = {first_day}, {microsecond_of_day('date_from')}, 0) AS span_start",
            f"IF(date = {last_day}, {microsecond_of_day('date_to')} + 1, {_BLOCK_SIZES_MICROS[0]}) AS span_end",
        )
    )
    metric_columns = named_columns(
        **{name: f"sum({name})" for name in VOLUME_COUNTS},
        **{
            name: rounded_ratio(f"sum({name}_total)", f"sum({name}_per)")
            for name in THREAD_RATIOS
        },
        median_frt_mins=median(FRT, "total_threads"),
        p90_frt_mins=p90(FRT, "total_threads"),
    )
    grouped = join_covering_blocks(
        request_spans.select(*_SPAN_KEYS).distinct(), threads
    ).groupBy(*_SPAN_KEYS, "channel", "priority")
    # Each span has only one row per channel and priority, so even frequently requested spans need no salting.
    return skew_aware_join(request_spans, grouped.agg(*metric_columns), _SPAN_KEYS)


def join_covering_blocks(spans: DataFrame, threads: DataFrame) -> DataFrame:
    """Join each span to the largest pre-aggregated blocks that fit: whole hours, then minutes at its edges, and so on.

    A span matches at most a few hundred blocks, each with one row per channel, priority and first response
    time in minutes. Thread-level granularity is needed only within the span's first and last second.
    """
    company_day_keys = ["company_id", "date"]
    dated_threads = threads.select(
        "*",
        *named_columns(
            date=start_of("day", "created_at"), at=microsecond_of_day("created_at")
        ),
    )
    agg_exprs = dict(VOLUME_COUNTS)
    for name, (numerator, denominator) in THREAD_RATIOS.items():
        agg_exprs |= {f"{name}_total": numerator, f"{name}_per": denominator}
    block_starts = named_columns(
        outer_start="at - at % outer_size", start="at - at % size"
    )
    blocks = (
        skew_aware_join(
            dated_threads,
            spans.select(*company_day_keys).distinct(),
            company_day_keys,
            "semi",
        )
        .selectExpr("*", _BLOCK_LEVELS_EXPR)
        .groupBy(*company_day_keys, "size", *block_starts, "channel", "priority", FRT)
        .agg(*named_columns(**agg_exprs))
    )
    boundary_starts_expr = "array_distinct(transform(array(span_start, span_end - 1), edge -> edge - edge % outer_size))"
    boundary_blocks = (
        spans.selectExpr("*", _BLOCK_LEVELS_EXPR)
        .selectExpr("*", f"explode({boundary_starts_expr}) AS outer_start")
        .where(
            f"outer_size = {_BLOCK_SIZES_MICROS[0]} OR outer_start < span_start OR outer_start + outer_size > span_end"
        )
    )
    child_blocks = fan_out_join(
        boundary_blocks, blocks, [*company_day_keys, "size", "outer_start"]
    )
    return child_blocks.where("start >= span_start AND start + size <= span_end")


def aggregate_partial_breach_months(
    requests: DataFrame, breaches: DataFrame
) -> DataFrame:
    """Join each request to breach metrics from its ``date_from`` through the end of that month.

    Reverse running totals within each month cover every lower bound in one pass. Each thread is
    counted at its last breach, so the distinct thread count is also a running total.
    """
    bounded_requests = requests.where("date_from IS NOT NULL").select(
        "*", *named_columns(breach_month=start_of("month", "date_from"))
    )
    last_breaches = breaches.groupBy(*_BREACH_GRAIN, "thread_id").agg(
        *named_columns(at="max(breached_at)", is_last="true")
    )
    bounds = skew_aware_join(
        bounded_requests.selectExpr(
            "company_id", "breach_month", "date_from AS at", "true AS is_bound"
        ),
        breaches.select(*_BREACH_GRAIN).distinct(),
        ["company_id", "breach_month"],
    )
    additive_measures = {
        "breach_count": "count(breached_at)",
        "threads_breached": "count_if(is_last)",
        "timed_breaches": "count(breach_by_minutes)",
        "minutes": "coalesce(sum(breach_by_minutes), 0)",
        **BREACH_BREAKDOWNS,
    }
    timeline = (
        breaches.selectExpr("*", "breached_at AS at")
        .unionByName(last_breaches, allowMissingColumns=True)
        .unionByName(bounds, allowMissingColumns=True)
        .groupBy(*_BREACH_GRAIN, "at")
        .agg(
            *named_columns(
                **additive_measures,
                worst="max(breach_by_minutes)",
                is_bound="any(is_bound)",
            )
        )
        .select(
            "*", *named_columns(latest_first=f"{start_of_day('breach_month')} - at")
        )
    )
    calculations = {
        f"later_{name}": total_before(name) for name in additive_measures
    } | {"later_worst": greatest_before("worst")}
    partial_month_metrics = (
        Sequences.sized_on(breaches, *_BREACH_GRAIN)
        .scan(timeline, ["latest_first"], **calculations)
        .where("is_bound")
        .select(
            *_BREACH_GRAIN,
            *named_columns(
                date_from="at", worst_breach_mins="greatest(worst, later_worst)"
            ),
            *named_columns(
                **{name: f"{name} + later_{name}" for name in additive_measures}
            ),
        )
        .where("breach_count > 0")
        .select(
            "*",
            *named_columns(
                avg_breach_by_mins=rounded_ratio("minutes", "timed_breaches")
            ),
        )
    )
    return skew_aware_join(
        bounded_requests,
        partial_month_metrics,
        ["company_id", "breach_month", "date_from"],
    )
