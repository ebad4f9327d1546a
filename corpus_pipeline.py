"""Convert raw documents to token IDs: language ID, line dedup, near-dedup, decontamination and BPE.

Each stage takes the session, the previous stage's output, and the corpus directory. All stages but the last
preserve their input columns, regardless of column names, and every stage accepts an empty DataFrame. Null IDs
are preserved and sort last.
"""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.llm.bpe import round_trip
from tallydesk.llm.corpus import read_table
from tallydesk.llm.decontamination import drop_contaminated
from tallydesk.llm.language_id import filter_by_language_score, train_language_model
from tallydesk.llm.line_dedup import drop_repeated_lines
from tallydesk.llm.near_dedup import drop_near_duplicates
from tallydesk.llm.queries import WORD_VOCABULARY, with_digests
from tallydesk.llm.vocabularies import Vocabulary
from tallydesk.sources.scratch import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least 50% of their text in a single language known to the model.

    Documents with null text or no letters are dropped. The model is trained on rows with a ``lang``
    label, then scores both labeled and unlabeled rows.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated line spans, keeping the first occurrence.

    Documents left empty by deduplication are dropped. Rows with null text pass through.
    """
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% similarity on five-word shingles).

    Duplicate rows are reduced to one. Texts with no words are not considered duplicates of each other.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their text in the corpus benchmark. Rows with null text pass through."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (none for null text), token count, and digests of the IDs and decoded text."""
    return with_digests(round_trip(docs, Vocabulary.load(WORD_VOCABULARY)))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, encode) = STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir)
