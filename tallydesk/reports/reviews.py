"""Account review report: monthly support and SLA metrics per company, with tier benchmarks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.domain import RISK_FLAGS
from tallydesk.functions.expressions import case_when, named_columns, quoted
from tallydesk.functions.numbers import safe_divide
from tallydesk.operators.joins import join_dimension
from tallydesk.plans import measures
from tallydesk.plans.warehouse import Warehouse
from tallydesk.sources.scratch import materialize

_THREAD_TOTALS = {
    "threads": measures.THREAD_COUNT,
    "resolved": measures.RESOLVED_COUNT,
    **measures.DURATION_TOTALS,
}
_THREAD_METRICS = {
    "resolution_rate_pct": safe_divide("100 * sum(resolved)", "sum(threads)"),
    "avg_frt_mins": safe_divide("sum(sum_frt_mins)", "sum(frt_response_count)"),
    "avg_ttr_mins": safe_divide("sum(sum_ttr_mins)", "sum(ttr_resolved_count)"),
}
_TIER_BENCHMARKS = {f"tier_{name}": expr for name, expr in _THREAD_METRICS.items()}
_SLA_METRICS = {
    "breach_count": "coalesce(sum(breach_count), 0)",
    "worst_compliance_pct": "min(sla_compliance_pct)",
    "risk_flag": case_when(
        (f"any(risk_flag = '{flag}')", quoted(flag)) for flag in RISK_FLAGS
    ),
}


def account_review(
    spark: SparkSession, folder: str, company_id: str | None = None
) -> DataFrame:
    """Return monthly support and SLA metrics for each account, with its tier's benchmarks.

    If ``company_id`` is given, return only that company's rows, newest month first. Benchmarks always cover all
    threads in the tier, including those from unknown companies.
    """
    warehouse = Warehouse.open(spark, folder)
    grain = ("company_id", "company_tier", "created_month")
    warehouse.stage_threads_once(*grain, "is_resolved", measures.FRT, measures.TTR)
    thread_totals = materialize(
        warehouse["stg_threads"].groupBy(*grain).agg(*named_columns(**_THREAD_TOTALS))
    )
    thread_totals = thread_totals.withColumnRenamed("created_month", "report_month")
    sla_performance = warehouse["fact_sla_performance"].selectExpr(
        "company_id",
        "breach_month AS report_month",
        "breach_count",
        "sla_compliance_pct",
        "risk_flag",
    )
    monthly_metrics = (
        thread_totals.unionByName(sla_performance, allowMissingColumns=True)
        .groupBy("company_id", "report_month")
        .agg(
            *named_columns(
                thread_volume="coalesce(sum(threads), 0)",
                **_THREAD_METRICS,
                **_SLA_METRICS,
            )
        )
        .join(
            warehouse["stg_companies"].select(
                "company_id", "company_name", "company_tier"
            ),
            "company_id",
        )
    )
    tier_benchmarks = thread_totals.groupBy("company_tier", "report_month").agg(
        *named_columns(**_TIER_BENCHMARKS)
    )
    id_columns = ("company_id", "report_month", "company_name", "company_tier")
    benchmarked = join_dimension(
        monthly_metrics, tier_benchmarks, "company_tier", "report_month"
    )
    review = benchmarked.select(
        *id_columns, "thread_volume", *_THREAD_METRICS, *_TIER_BENCHMARKS, *_SLA_METRICS
    )
    if company_id is None:
        return review
    return review.where(F.col("company_id") == company_id).orderBy(
        F.desc("report_month")
    )
