"""Access models by name, whether computed from the sources or read from published tables."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallydesk import settings
from tallydesk.plans.catalog import (
    MODELS,
    TABLE_LAYERS,
    depends_on,
    get_models_in_layers,
)
from tallydesk.sources.raw import read_source
from tallydesk.sources.schemas import SCHEMAS
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import StoredTable

# Free-text columns that no table downstream of staging includes. Titles account for most of a thread's row size.
_THREAD_TEXT_COLUMNS = ("external_id", "title", "status_detail")


class Warehouse:
    """Model accessor: ``warehouse["dim_company"]`` returns a lazy DataFrame over the tables in ``source``."""

    def __init__(
        self, spark: SparkSession, source: str, run_time: datetime | None = None
    ):
        self.spark = spark
        self.source = source
        self.run_time = (
            settings.to_naive_utc(run_time) if run_time else settings.run_time(spark)
        )
        self._frames: dict[str, DataFrame] = {}
        self._published: dict[str, StoredTable] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._load(name)
        return self._frames[name]

    @property
    def is_built(self) -> bool:
        """Whether the dwh and mart models are read from a build's published tables."""
        return bool(self._published)

    def publish(self, name: str, target: str) -> DataFrame:
        """Overwrite the model's table under ``target``. Models loaded afterwards read from that table."""
        self._frames[name] = get_model_table(self.spark, target, name).replace(
            self[name]
        )
        return self._frames[name]

    def from_sources(self) -> "Warehouse":
        """Return a copy of this warehouse that recomputes every model from the source tables."""
        return Warehouse(self.spark, self.source, self.run_time)

    def narrow(self, name: str, condition: str) -> None:
        """Push down a report filter that Spark cannot infer to a staging model. No-op on a built warehouse."""
        if not self.is_built:
            self._stand_in(name, self[name].where(condition))

    def stage_threads_once(self, *columns: str) -> None:
        """Materialize ``stg_threads``, or just the given columns, so a job that reuses it deduplicates only once."""
        if not self.is_built:
            threads = self["stg_threads"].drop(*_THREAD_TEXT_COLUMNS)
            self._stand_in(
                "stg_threads", materialize(threads.select(*columns or threads.columns))
            )

    def share_threads(self, models: Iterable[str]) -> None:
        """Materialize ``stg_threads`` if more than one of the given models depends on it."""
        if sum(depends_on(model, "stg_threads") for model in models) > 1:
            self.stage_threads_once()

    def _stand_in(self, name: str, df: DataFrame) -> None:
        self._frames = {
            model: model_df
            for model, model_df in self._frames.items()
            if not depends_on(model, name)
        }
        self._frames[name] = df

    def _load(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_source(self.spark, self.source, name)
        if name in self._published:
            return self._published[name].read()
        model = MODELS[name]
        inputs = [self[upstream] for upstream in model.inputs] or [self.spark]
        return (
            model.define(*inputs, self.run_time)
            if model.timed
            else model.define(*inputs)
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Open the warehouse in ``folder``, which contains either source tables or build output.

        A built warehouse is read from its published tables and keeps the run time of its build.
        """
        build_metadata = get_build_metadata_table(spark, folder).version().note
        if not build_metadata:
            return cls(spark, folder)
        warehouse = cls(
            spark,
            build_metadata["source"],
            datetime.fromisoformat(build_metadata["run_time"]),
        )
        warehouse._published = {
            name: get_model_table(spark, folder, name)
            for name in get_models_in_layers(*TABLE_LAYERS)
        }
        return warehouse


def get_model_table(spark: SparkSession, target: str, name: str) -> StoredTable:
    """Return the model's output table under ``target``."""
    model = MODELS[name]
    sort_columns = (
        list(dict.fromkeys([model.dated_by, *model.key])) if model.dated_by else []
    )
    return StoredTable(spark, f"{target}/{model.layer}/{name}", sort_by=sort_columns)


def get_build_metadata_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of row counts for the last complete build, with its source folder and run time as metadata."""
    return StoredTable(spark, f"{target}/build_record")
