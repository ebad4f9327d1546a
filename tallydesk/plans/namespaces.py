"""Exposing the warehouse to SQL, with one namespace per layer: ``SELECT * FROM mart.mart_sla_monthly``."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallydesk.functions.expressions import quoted
from tallydesk.plans.catalog import (
    MODELS,
    TABLE_LAYERS,
    VIEW_LAYERS,
    get_models_in_layers,
)
from tallydesk.plans.warehouse import get_build_metadata_table, get_model_table
from tallydesk.session import run_concurrently
from tallydesk.sources.files import SharedPath
from tallydesk.sources.raw import resolve_source_path, find_stored_source
from tallydesk.sources.schemas import RAW_TABLES, SCHEMAS
from tallydesk.sources.sql_names import QualifiedName


@dataclass(frozen=True)
class Namespaces:
    """Catalog entries for the warehouse in ``target``. ``prefix`` avoids name collisions between warehouses."""

    spark: SparkSession
    target: str
    prefix: str = ""

    def __post_init__(self):
        if not re.fullmatch(r"\w*", self.prefix, re.ASCII):
            raise ValueError(
                f"a namespace prefix may hold only letters, digits and underscores: {self.prefix!r}"
            )

    def full_name(self, model: str) -> str:
        """Return the qualified SQL name of a model or raw table."""
        return f"{self.prefix}{'raw' if model in RAW_TABLES else MODELS[model].layer}.{model}"

    def create(self) -> None:
        """Create missing namespaces. Fail before anything is published if an unrelated object uses a required name."""
        for layer in (*VIEW_LAYERS, *TABLE_LAYERS):
            self.create_layer(layer)
        names = (
            QualifiedName(self.spark, self.full_name(model))
            for model in (*RAW_TABLES, *MODELS)
        )
        run_concurrently(self.spark, QualifiedName.require_replaceable, names)

    def create_layer(self, layer: str) -> str:
        """Create a layer's namespace if it does not exist, and return its name."""
        location = SharedPath(self.spark, f"{self.target}/{layer}").qualified()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION {quoted(location)}"
        )
        return f"{self.prefix}{layer}"

    def expose_view(self, model: str, source: str) -> None:
        """Register a staging view and its underlying raw view. Both reflect subsequent source loads."""
        (table,) = MODELS[model].inputs
        raw_view = self.full_name(table)
        source_uri = SharedPath(self.spark, source).qualified()
        if stored_table := find_stored_source(self.spark, source, table):
            stored_table.name_in_sql(raw_view, as_view=True)
        else:
            QualifiedName(self.spark, raw_view).view_files(
                [resolve_source_path(self.spark, source_uri, table)],
                SCHEMAS[table],
                source_uri,
            )
        QualifiedName(self.spark, self.full_name(model)).define_view(
            MODELS[model].define.as_query(raw_view), source_uri
        )

    def expose_table(self, model: str) -> None:
        """Register a published model in the catalog. The entry stays current when the model is republished."""
        table = get_model_table(self.spark, self.target, model)
        table.name_in_sql(
            self.full_name(model), as_view=False, comment=MODELS[model].description
        )


def attach_warehouse(spark: SparkSession, target: str, prefix: str = "") -> None:
    """Register a built warehouse in a session that has no persistent catalog."""
    build_metadata = get_build_metadata_table(spark, target).version().note
    if not build_metadata:
        raise FileNotFoundError(f"no warehouse has been built in {target}")
    namespaces = Namespaces(spark, target, prefix)
    namespaces.create()
    run_concurrently(
        spark,
        lambda model: namespaces.expose_view(model, build_metadata["source"]),
        get_models_in_layers("staging"),
    )
    run_concurrently(
        spark, namespaces.expose_table, get_models_in_layers(*TABLE_LAYERS)
    )
