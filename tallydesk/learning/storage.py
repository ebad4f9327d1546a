"""Save and load trained models and their evaluation metrics."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession

from tallydesk.session import run_concurrently
from tallydesk.sources.tables import StoredTable


def save_models(models: Sequence[MLWritable], metrics: DataFrame, target: str) -> None:
    """Save models to new folders. They become the current version only when their metrics are committed."""
    spark = metrics.sparkSession
    models_by_folder = {f"model-{uuid4().hex}": model for model in models}
    run_concurrently(
        spark,
        lambda folder: models_by_folder[folder].save(f"{target}/{folder}"),
        models_by_folder,
    )
    _metrics_table(spark, target).replace(metrics, models=list(models_by_folder))


def load_models[Model: MLReadable](
    spark: SparkSession, target: str, model_class: type[Model]
) -> list[Model]:
    """Load the models from the latest completed training run."""
    table_version = _metrics_table(spark, target).version()
    if not table_version.number:
        raise FileNotFoundError(f"no model has been saved to {target}")
    return [
        model_class.load(f"{target}/{folder}")
        for folder in table_version.note["models"]
    ]


def read_model_metrics(spark: SparkSession, target: str) -> DataFrame:
    """Read the holdout metrics of the current models."""
    return _metrics_table(spark, target).read()


def _metrics_table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(spark, f"{target}/quality")
