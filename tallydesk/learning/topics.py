"""Predict topics for unlabelled threads with a classifier trained on labelled thread titles."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
)
from pyspark.sql import DataFrame, SparkSession

from tallydesk.functions.dates import date_literal
from tallydesk.functions.expressions import named_columns
from tallydesk.functions.numbers import safe_divide
from tallydesk.learning.storage import load_models, save_models
from tallydesk.plans.warehouse import Warehouse
from tallydesk.sources.scratch import materialize, resolve_target

HOLDOUT_START = date(2025, 1, 1)
# Words are hashed into this many buckets, so model size is independent of vocabulary size.
WORD_BUCKETS = 2**16
# Cap the model size: it stores one weight per bucket per label, and label cardinality is unbounded.
MAX_LABELS = 200
SMOOTHING = 0.1


def thread_topic_prediction(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    held_out_from: date = HOLDOUT_START,
) -> DataFrame:
    """Predict topics from titles so that topic reports can include unlabelled threads.

    The model is trained on the labelled threads created before ``held_out_from`` and labels all others.
    """
    threads = materialize(_select_thread_titles(Warehouse.open(spark, folder)))
    is_training = f"(label IS NOT NULL AND created_at < {date_literal(held_out_from)})"
    model = fit_topic_classifier(threads.where(is_training))
    predictions = _predict(threads.where(f"NOT {is_training}"), model)
    metrics = predictions.where("label IS NOT NULL").agg(
        *named_columns(
            held_out="count(*)",
            accuracy=safe_divide("count_if(predicted_label = label)", "count(*)"),
        )
    )
    save_models([model], metrics, resolve_target(spark, target, "topics"))
    return predictions


def rescore(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Predict labels for unlabelled threads using the model saved in ``target``."""
    (model,) = load_models(spark, target, PipelineModel)
    return _predict(
        _select_thread_titles(Warehouse.open(spark, folder)).where("label IS NULL"),
        model,
    )


def fit_topic_classifier(examples: DataFrame) -> PipelineModel:
    """Fit a naive Bayes pipeline mapping ``title`` to ``predicted_label``. With no examples, it predicts null."""
    num_labels = examples.select("label").distinct().count()
    if num_labels > MAX_LABELS:
        raise ValueError(
            f"the threads have {num_labels} different labels; merge them into at most {MAX_LABELS} topics"
        )
    if not num_labels:
        return PipelineModel(
            [
                SQLTransformer(
                    statement="SELECT *, string(NULL) AS predicted_label FROM __THIS__"
                )
            ]
        )
    label_indexer = StringIndexer(inputCol="label", outputCol="topic").fit(examples)
    stages = [
        RegexTokenizer(
            inputCol="title", outputCol="words", pattern=r"\p{L}+", gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=WORD_BUCKETS,
            binary=True,
        ),
        NaiveBayes(labelCol="topic", smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_label",
            labels=label_indexer.labelsArray[0],
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(examples))


def _select_thread_titles(warehouse: Warehouse) -> DataFrame:
    return warehouse["stg_threads"].selectExpr(
        "thread_id", "label", "created_at", "coalesce(title, '') AS title"
    )


def _predict(threads: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(threads).select("thread_id", "label", "predicted_label")
