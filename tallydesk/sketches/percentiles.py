"""Approximate medians and 90th percentiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallydesk.functions.dates import start_of
from tallydesk.functions.expressions import named_columns
from tallydesk.plans.measures import FRT, THREAD_COUNT, TTR
from tallydesk.plans.threads import DAILY_GRAIN
from tallydesk.plans.warehouse import Warehouse
from tallydesk.sources.scratch import resolve_target
from tallydesk.sources.tables import StoredTable

# The relative rank error of an estimate is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000
# A KLL sketch of this size retains about 2,400 values and has a worst-case rank error of about 0.4%.
KLL_SIZE = 800


def approx_company_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the monthly median and p90 first response time for each company."""
    percentiles_expr = f"percentile_approx({FRT}, array(0.5, 0.9), {RANK_ACCURACY})"
    threads = Warehouse.open(spark, folder)["fact_threads"]
    return threads.groupBy(
        "company_id", *named_columns(report_month=start_of("month", "created_date"))
    ).agg(
        *named_columns(
            threads=THREAD_COUNT,
            responses=f"count({FRT})",
            median_frt_mins=f"CAST({percentiles_expr}[0] AS DOUBLE)",
            p90_frt_mins=f"CAST({percentiles_expr}[1] AS DOUBLE)",
        )
    )


def build_daily_resolution_sketches(threads: DataFrame) -> DataFrame:
    """Build a mergeable KLL sketch of resolution times per creation date, channel, priority and tier."""
    return threads.groupBy(*DAILY_GRAIN).agg(
        *named_columns(
            ttr_values=f"count({TTR})",
            ttr_sketch=f"kll_sketch_agg_bigint({TTR}, {KLL_SIZE})",
        )
    )


def roll_up_resolution_sketches(
    sketches: DataFrame, grain: str, by: Sequence[str] = ()
) -> DataFrame:
    """Merge daily sketches to estimate the median and p90 resolution time at a coarser grain."""

    def quantile_expr(rank: float) -> str:
        return f"IF(ttr_values > 0, CAST(kll_sketch_get_quantile_bigint(merged, {rank}) AS DOUBLE), NULL)"

    return (
        sketches.groupBy(
            *named_columns(**{f"report_{grain}": start_of(grain, "created_date")}), *by
        )
        .agg(
            *named_columns(
                ttr_values="sum(ttr_values)",
                merged=f"kll_merge_agg_bigint(ttr_sketch, {KLL_SIZE})",
            )
        )
        .select(
            "*",
            *named_columns(
                median_ttr_mins=quantile_expr(0.5), p90_ttr_mins=quantile_expr(0.9)
            ),
        )
        .drop("merged")
    )


def approx_percentile_rollup(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Store daily resolution time sketches, then merge them to estimate the quarterly median and p90 by tier."""
    sketches = build_daily_resolution_sketches(
        Warehouse.open(spark, folder)["fact_threads"]
    )
    stored_sketches = StoredTable(
        spark, resolve_target(spark, target, "resolution-sketches")
    ).replace(sketches)
    return roll_up_resolution_sketches(stored_sketches, "quarter", ["company_tier"])
