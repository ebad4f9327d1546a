"""Generate the data dictionary from the glossary and the job, metric and model definitions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallydesk import domain
from tallydesk.functions.expressions import explode_records, quoted
from tallydesk.metrics.definitions import METRICS
from tallydesk.operators.masking import get_pii_columns
from tallydesk.plans.build import publish_tables
from tallydesk.plans.catalog import MODELS, TABLE_LAYERS, get_models_in_layers
from tallydesk.plans.descriptions import JOIN_GUIDES, get_column_description
from tallydesk.plans.warehouse import Warehouse
from tallydesk.quality.warehouse_tests import COLUMN_TESTS
from tallydesk.sources.files import SharedPath
from tallydesk.sources.scratch import resolve_target
from tallydesk.sources.tables import StoredTable

GLOSSARY = {
    "Company, account, logo": "A business that uses the desk. Its tenants are workspaces, its customers people.",
    "Thread": "One conversation that a customer opened. It is resolved when its status is `done`, and open otherwise.",
    "FRT, TTR": "Minutes from a thread's creation to its first response, and to its resolution.",
    "SLA": "The service level that a tier is promised. First-response targets in minutes: "
    + ", ".join(
        f"{tier} {minutes}"
        for tier, minutes in domain.FIRST_RESPONSE_TARGET_MINS.items()
    )
    + ".",
    "MRR, ARR": "Monthly recurring revenue in US dollars, and twelve times that.",
    "Billed": "Of any stated tier but `free`. Only billed rows take part in revenue and compliance.",
    "New, churned": "Active after not being active in the previous billed month, and the reverse.",
    "bop": "At the beginning of the period.",
    "Cohort": "The companies or customers that signed up in one month.",
    "Distressed": f"Not churned, and either `at_risk` (over {domain.AT_RISK_ESCALATIONS} escalated threads) "
    f"or `needs_attention` (over {domain.NEEDS_ATTENTION_OPEN_THREADS} open ones).",
    "Idle": f"Has written in before, but not in the last {domain.IDLE_DAYS} days.",
    "Account at risk": f"An active company with over {domain.ACCOUNT_AT_RISK_PCT}% of its customers distressed.",
    "Run time": 'The moment that stands for "now" in a job.',
}


def publish_data_dictionary(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the data dictionary and return each published column's description, type, tests and null count.

    Writes the ``dictionary`` table to ``target``, plus one Markdown file per table version. Neither contains
    data values. If ``folder`` has only source tables, the warehouse tables are published to ``target`` first.
    """
    target = resolve_target(spark, target, "dictionary")
    warehouse = Warehouse.open(spark, folder)
    if not warehouse.is_built:
        publish_tables(warehouse, target)
    table = StoredTable(spark, f"{target}/dictionary")
    profiles = (
        _profile_columns(name, warehouse[name])
        for name in get_models_in_layers(*TABLE_LAYERS)
    )
    dictionary_df = table.replace(reduce(DataFrame.union, profiles).coalesce(1))
    SharedPath(spark, f"{target}/dictionary-{table.version().number}.md").create(
        render_data_dictionary(warehouse).encode()
    )
    return dictionary_df


def render_data_dictionary(
    warehouse: Warehouse, jobs: Mapping[str, Mapping[str, str]] | None = None
) -> str:
    """Render the data dictionary as Markdown, with ``jobs`` summaries grouped by area. Only schemas are read."""
    metric_rows = (
        (
            f"`{name}`",
            metric.label,
            metric.description,
            f"`{metric.formula}` over `{metric.subject.model}`",
            metric.subject.finest_grain,
            _names(metric.subject.dimensions),
        )
        for name, metric in METRICS.items()
    )
    join_rows = (
        (
            f"`{guide.model}`",
            f"`{guide.other}`",
            _names(map(" = ".join, guide.on.items())),
            guide.purpose,
        )
        for guide in JOIN_GUIDES
    )
    job_tables = [
        _table(
            (area, "What it gives"),
            ((f"`{name}`", summary) for name, summary in summaries.items()),
        )
        for area, summaries in (jobs or {}).items()
    ]
    sections = [
        "# Data dictionary",
        "Generated from the library's definitions; `python -m tallydesk docs` prints it.",
        "## Terms",
        _table(("Term", "Meaning"), GLOSSARY.items()),
        *(["## Jobs", *job_tables] if job_tables else []),
        "## Metrics",
        _table(
            ("Metric", "Label", "Meaning", "Formula", "Finest grain", "Dimensions"),
            metric_rows,
        ),
        "## Joins",
        "Each row of the first model meets at most one of the second. Use a left join: no reference is enforced.",
        _table(("From", "To", "On", "For"), join_rows),
        "## Models",
        "Means, percentiles and percentages skip nulls, are rounded to one decimal, and are null without values.",
        *(_render_model_section(name, warehouse[name]) for name in MODELS),
    ]
    return "\n\n".join(sections)


def _profile_columns(name: str, df: DataFrame) -> DataFrame:
    """Profile a model in a single pass, returning one row per column."""
    pii_columns = get_pii_columns(df)
    counts = df.selectExpr(
        "count(*) AS _rows", *(f"count({column}) AS {column}" for column in df.columns)
    )
    return counts.selectExpr(
        explode_records(
            {
                "model": quoted(name),
                "column_name": quoted(column),
                "layer": quoted(MODELS[name].layer),
                "data_type": quoted(data_type),
                "in_key": str(column in MODELS[name].key),
                "is_personal": str(column in pii_columns),
                "tests": quoted(",".join(_get_column_tests(name, column))),
                "row_count": "_rows",
                "null_count": f"_rows - {column}",
                "description": quoted(get_column_description(name, column)),
            }
            for column, data_type in df.dtypes
        )
    )


def _render_model_section(name: str, df: DataFrame) -> str:
    model = MODELS[name]
    pii_columns = get_pii_columns(df)
    header = ["Column", "Type", "Notes"]
    table_rows = [
        [
            f"`{column}`",
            data_type,
            ", ".join(
                ["personal data"] * (column in pii_columns)
                + _get_column_tests(name, column)
            ),
        ]
        for column, data_type in df.dtypes
    ]
    if model.layer in TABLE_LAYERS:
        header.append("Meaning")
        for cells, column in zip(table_rows, df.columns, strict=True):
            cells.append(get_column_description(name, column))
    downstream = [
        other_name
        for other_name, other_model in MODELS.items()
        if name in other_model.inputs
    ]
    grain = _names(model.key) if model.key else "delivered row"
    return "\n\n".join(
        [
            f"### {model.layer}.{name}",
            model.description,
            f"- One row per: {grain}\n- Built from: {_names(model.inputs)}\n- Feeds: {_names(downstream)}",
            _table(header, table_rows),
        ]
    )


def _get_column_tests(model: str, column: str) -> list[str]:
    return sorted(
        check.test
        for check in COLUMN_TESTS
        if (check.model, check.column_name) == (model, column)
    )


def _names(names: Iterable[str]) -> str:
    return ", ".join(f"`{name}`" for name in names) or "none"


def _table(header: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    return "\n".join(
        f"| {' | '.join(cells)} |" for cells in (header, ["---"] * len(header), *rows)
    )
