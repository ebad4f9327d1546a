"""The full warehouse build, from the source tables to the marts."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from itertools import groupby
from operator import call

from pyspark.sql import DataFrame, SparkSession

from tallydesk.plans.catalog import MODELS, TABLE_LAYERS, get_models_in_layers
from tallydesk.plans.namespaces import Namespaces
from tallydesk.plans.warehouse import Warehouse, get_build_metadata_table
from tallydesk.session import run_concurrently
from tallydesk.sources.files import SharedPath
from tallydesk.sources.scratch import resolve_target


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
    prefix: str = "",
) -> DataFrame:
    """Build and publish every model, and return the row count of each.

    Raw and staging models become views; the rest are written as tables under ``target``. Each table is
    fully replaced only after its write completes, so an interrupted build is safe to rerun.
    """
    target = resolve_target(spark, target, "warehouse")
    warehouse = Warehouse(spark, source, run_time)
    namespaces = Namespaces(spark, target, prefix)
    namespaces.create()
    view_tasks = [
        partial(namespaces.expose_view, model, source)
        for model in get_models_in_layers("staging")
    ]
    run_concurrently(
        spark,
        call,
        [
            partial(publish_tables, warehouse, target, then=namespaces.expose_table),
            *view_tasks,
        ],
    )

    row_count_query = " UNION ALL ".join(
        f"SELECT '{name}' AS model, '{model.layer}' AS layer, count(*) AS row_count FROM {namespaces.full_name(name)}"
        for name, model in MODELS.items()
    )
    return get_build_metadata_table(spark, target).replace(
        spark.sql(row_count_query).coalesce(1),
        source=SharedPath(spark, source).qualified(),
        run_time=warehouse.run_time.isoformat(),
    )


def publish_tables(
    warehouse: Warehouse, target: str, then: Callable[[str], None] = lambda model: None
) -> None:
    """Publish the dwh and mart tables in dependency order, calling ``then`` with each published model's name."""

    def publish(model: str) -> None:
        warehouse.publish(model, target)
        then(model)

    warehouse.stage_threads_once()
    for _, independent_models in groupby(
        sorted(get_models_in_layers(*TABLE_LAYERS), key=_get_dependency_depth),
        key=_get_dependency_depth,
    ):
        run_concurrently(warehouse.spark, publish, independent_models)


def _get_dependency_depth(model: str) -> int:
    """Return the length of the model's longest chain of upstream tables."""
    tables = get_models_in_layers(*TABLE_LAYERS)
    return max(
        (
            1 + _get_dependency_depth(upstream)
            for upstream in MODELS[model].inputs
            if upstream in tables
        ),
        default=0,
    )
