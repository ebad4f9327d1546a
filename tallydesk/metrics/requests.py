"""Query metrics by dimension, time grain and filter."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import reduce
from itertools import combinations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.dates import GRAINS, date_literal, start_of
from tallydesk.functions.expressions import named_columns
from tallydesk.functions.numbers import safe_divide, cast_money
from tallydesk.metrics.definitions import (
    CUSTOMERS,
    IS_PERIOD_END,
    METRICS,
    NON_ADDITIVE_METRICS,
    SUPPORTING_TOTALS,
    Metric,
    SemanticModel,
)
from tallydesk.plans.warehouse import Warehouse


class MetricRequestError(ValueError):
    """Raised for an invalid metric request, before any data is read."""


@dataclass(frozen=True)
class MetricRequest:
    """A request for metrics, grouped by the ``by`` dimensions and a time ``grain``.

    ``where`` maps a dimension to one or more allowed values, which may include ``None``; it is safe
    for untrusted values. ``condition`` is an arbitrary SQL predicate on the dimensions. ``since`` and
    ``through`` are inclusive date bounds on each metric's own time column. For monthly metrics, they
    must be the first and last day of a month, respectively.
    """

    metrics: Sequence[str]
    by: Sequence[str] = ()
    grain: str | None = None
    where: Mapping[str, str | None | Collection[str | None]] = field(
        default_factory=dict
    )
    since: date | None = None
    through: date | None = None
    condition: str | None = None

    def __post_init__(self):
        if not self.metrics:
            raise MetricRequestError("name at least one metric")
        if len({*self.metrics, *self.by}) < len(self.metrics) + len(self.by):
            raise MetricRequestError("name each metric and dimension only once")
        if self.grain not in (None, *GRAINS):
            raise MetricRequestError(
                f"unknown time grain {self.grain!r}; choose from {', '.join(GRAINS)}"
            )
        for name in self.metrics:
            semantic_model = _get_metric(name).subject
            for dimension in (*self.by, *self.where):
                if dimension not in semantic_model.dimensions:
                    valid_dimensions = ", ".join(semantic_model.dimensions)
                    raise MetricRequestError(
                        f"{name} has no dimension {dimension!r}; choose from {valid_dimensions}"
                    )
            if self.grain and GRAINS.index(self.grain) < GRAINS.index(
                semantic_model.finest_grain
            ):
                raise MetricRequestError(
                    f"{name} is recorded by {semantic_model.finest_grain}, not by {self.grain}"
                )
            if semantic_model.finest_grain == "month" and self._cuts_a_month():
                raise MetricRequestError(
                    f"{name} is recorded by month; ask since a first and through a last day"
                )

    def _cuts_a_month(self) -> bool:
        bounds = [self.since, self.through and self.through + timedelta(days=1)]
        return any(bound and bound.day != 1 for bound in bounds)

    @property
    def period(self) -> list[str]:
        """The result's time column name as a list, empty if no grain is set."""
        return [f"metric_{self.grain}"] if self.grain else []


def query_metrics(warehouse: Warehouse, request: MetricRequest) -> DataFrame:
    """Return one row per period and combination of dimension values found in any metric's model.

    Models are aggregated separately and then unioned rather than joined, so null dimension values
    are grouped together. A metric is null where its own model has no rows.
    """
    return (
        _aggregate_measures(warehouse, request)
        .groupBy(*request.period, *request.by)
        .agg(*_metric_columns(request))
    )


def query_all_slices(warehouse: Warehouse, request: MetricRequest) -> DataFrame:
    """Return metrics for every subset of the requested dimensions, identified by ``grouped_by``.

    Grouping sets are rolled up from the finest aggregate to avoid replicating source rows for each set.
    """
    subsets = [
        subset
        for size in range(len(request.by) + 1)
        for subset in combinations(request.by, size)
    ]
    concat_args = ", ".join(
        ["','", *(f"IF(grouping({name}) = 0, '{name}', NULL)" for name in request.by)]
    )
    return (
        _aggregate_measures(warehouse, request)
        .groupingSets(
            [[*request.period, *subset] for subset in subsets],
            *request.period,
            *request.by,
        )
        .agg(
            *named_columns(grouped_by=f"concat_ws({concat_args})"),
            *_metric_columns(request),
        )
        .select(*request.period, "grouped_by", *request.by, *request.metrics)
    )


def _get_metric(name: str) -> Metric:
    if name in NON_ADDITIVE_METRICS:
        raise MetricRequestError(
            f"{name} is not a metric: {NON_ADDITIVE_METRICS[name]}"
        )
    metric = METRICS.get(name) or SUPPORTING_TOTALS.get(name)
    if metric is None:
        raise MetricRequestError(
            f"unknown metric {name!r}; choose from {', '.join(METRICS)}"
        )
    return metric


def _aggregate_measures(warehouse: Warehouse, request: MetricRequest) -> DataFrame:
    """Aggregate each model's additive measures at the finest requested grain and union the results."""
    measures_by_model: dict[SemanticModel, dict[str, str]] = {}
    for name in request.metrics:
        metric = _get_metric(name)
        measures_by_model.setdefault(metric.subject, {})[f"{name}_total"] = metric.total
        if metric.per:
            measures_by_model[metric.subject][f"{name}_per"] = metric.per
    for semantic_model in measures_by_model if request.condition else ():
        _validate_condition(warehouse.spark, semantic_model, request.condition)
    warehouse.share_threads(
        semantic_model.model
        for semantic_model in measures_by_model
        if _needs_threads(semantic_model, request)
    )
    aggregated_dfs = []
    for semantic_model, agg_exprs in measures_by_model.items():
        period_columns = named_columns(
            **{
                name: start_of(request.grain, semantic_model.time_column)
                for name in request.period
            }
        )
        filtered = _apply_filters(
            warehouse[semantic_model.model], semantic_model, request
        )
        aggregated_dfs.append(
            filtered.groupBy(*period_columns, *request.by).agg(
                *named_columns(**agg_exprs)
            )
        )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregated_dfs
    )


def _needs_threads(semantic_model: SemanticModel, request: MetricRequest) -> bool:
    """Return whether thread data is needed. Sign-up counts skip it, though it also feeds the customer spine."""
    requested_fields = {*request.metrics, *request.by, *request.where}
    return semantic_model != CUSTOMERS or not requested_fields.isdisjoint(
        {"at_risk_customers", "health_status"}
    )


def _apply_filters(
    df: DataFrame, semantic_model: SemanticModel, request: MetricRequest
) -> DataFrame:
    day_expr = start_of("day", semantic_model.time_column)
    if request.since:
        df = df.where(f"{day_expr} >= {date_literal(request.since)}")
    if request.through:
        df = df.where(f"{day_expr} <= {date_literal(request.through)}")
    if any(
        metric.is_level and metric.subject == semantic_model
        for metric in map(_get_metric, request.metrics)
    ):
        df = df.selectExpr(
            "*", f"{_is_period_end(semantic_model, request.grain)} AS {IS_PERIOD_END}"
        )
    for dimension, filter_value in request.where.items():
        values = (
            [filter_value]
            if filter_value is None or isinstance(filter_value, str)
            else list(filter_value)
        )
        predicate = F.col(dimension).isin(
            [value for value in values if value is not None]
        )
        df = df.where(predicate | F.isnull(dimension) if None in values else predicate)
    return df.where(request.condition) if request.condition else df


def _is_period_end(semantic_model: SemanticModel, grain: str | None) -> str:
    """Build the period-end predicate. Snapshot metrics are stored per month and tier, so the window is small."""
    if grain == semantic_model.finest_grain:
        return "true"
    partition_clause = (
        f"PARTITION BY {start_of(grain, semantic_model.time_column)}" if grain else ""
    )
    return f"{semantic_model.time_column} = max({semantic_model.time_column}) OVER ({partition_clause})"


def _validate_condition(
    spark: SparkSession, semantic_model: SemanticModel, condition: str
) -> None:
    """Raise ``MetricRequestError`` unless the condition resolves against the dimension columns alone."""
    dimensions_df = spark.createDataFrame(
        [], ", ".join(f"{name} STRING" for name in semantic_model.dimensions)
    )
    try:
        dimensions_df.where(condition)
    except AnalysisException as error:
        raise MetricRequestError(
            f"{condition!r} is not a condition on {', '.join(semantic_model.dimensions)}"
        ) from error


def _metric_columns(request: MetricRequest) -> list[Column]:
    def build_metric_expr(name: str) -> str:
        metric = _get_metric(name)
        total = f"sum({name}_total)"
        if metric.per:
            return safe_divide(total, f"sum({name}_per)")
        return cast_money(total) if metric.is_money else total

    return named_columns(**{name: build_metric_expr(name) for name in request.metrics})
