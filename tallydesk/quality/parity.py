"""Reconcile the metrics shown in company panels with the central metric definitions."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallydesk.functions.expressions import explode_records, named_columns, quoted
from tallydesk.functions.numbers import safe_divide
from tallydesk.metrics.definitions import METRICS, SLA
from tallydesk.panels.endpoints import THREAD_RATIOS, aggregate_monthly_breaches
from tallydesk.plans.measures import VOLUME_COUNTS
from tallydesk.plans.warehouse import Warehouse
from tallydesk.sources.scratch import materialize

TOLERANCE = 1e-6
# Maps each central thread metric to the thread panel's corresponding unrounded formula.
PANEL_FORMULAS = {
    "thread_volume": VOLUME_COUNTS["total_threads"],
    "resolution_rate": f"{safe_divide(*THREAD_RATIOS['resolution_rate_pct'])} / 100",
    "avg_first_response_time": safe_divide(*THREAD_RATIOS["avg_frt_mins"]),
    "avg_resolution_time": safe_divide(*THREAD_RATIOS["avg_ttr_mins"]),
}

log = logging.getLogger(__name__)


def check_metric_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Return central and panel metric values per company and month, with a flag for whether they match.

    The overall result is logged; ``count_divergences`` returns it. Mean resolution times differ when a thread was
    reopened: the panel divides by all threads with a resolution time, the central metric by resolved threads only.
    """
    warehouse = Warehouse.open(spark, folder).from_sources()
    threads = warehouse["stg_threads"].withColumnRenamed(
        "created_month", "metric_month"
    )
    panel_breaches = aggregate_monthly_breaches(
        warehouse["stg_sla_breaches"], ["company_id"]
    )
    breaches = warehouse[SLA.model].unionByName(
        panel_breaches.selectExpr(
            "company_id", "breach_month", "breach_count AS shown"
        ),
        allowMissingColumns=True,
    )
    parity_df = materialize(
        _compare_metrics(threads, PANEL_FORMULAS).union(
            _compare_metrics(
                breaches.withColumnRenamed("breach_month", "metric_month"),
                {"sla_breach_count": "sum(shown)"},
            )
        )
    )
    if divergence_counts := count_divergences(parity_df):
        log.warning(
            "panels and central metrics diverge; company-months by metric: %s",
            divergence_counts,
        )
    else:
        log.info("panels and central metrics agree")
    return parity_df


def count_divergences(parity_df: DataFrame) -> dict[str, int]:
    """Return the number of mismatched company-months per metric, or an empty dict if all match."""
    return dict(parity_df.where("NOT agrees").groupBy("metric").count().collect())


def _compare_metrics(df: DataFrame, panel_formulas: Mapping[str, str]) -> DataFrame:
    metric_pairs = {
        name: f"array({safe_divide(METRICS[name].total, METRICS[name].per or '1')}, double({formula}))"
        for name, formula in panel_formulas.items()
    }
    metric_records = (
        {
            "metric": quoted(name),
            "central_value": f"{name}[0]",
            "panel_value": f"{name}[1]",
        }
        for name in metric_pairs
    )
    match_condition = f"coalesce(abs(central_value - panel_value) <= {TOLERANCE}, central_value <=> panel_value)"
    return (
        df.groupBy("company_id", "metric_month")
        .agg(*named_columns(**metric_pairs))
        .selectExpr("company_id", "metric_month", explode_records(metric_records))
        .select("*", *named_columns(agrees=match_condition))
    )
