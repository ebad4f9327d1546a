"""Jobs that run the operators with production settings on the tables in a corpus folder.

Large outputs such as token ids are returned as digests so that runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.llm.bpe import round_trip
from tallydesk.llm.corpus import read_table
from tallydesk.llm.decontamination import find_contamination
from tallydesk.llm.language_id import identify_languages, train_language_model
from tallydesk.llm.line_dedup import dedup_lines
from tallydesk.llm.minhash import Similarity
from tallydesk.llm.near_dedup import group_near_duplicates
from tallydesk.llm.quality_rules import calibrate, apply_quality_rules, measure_quality
from tallydesk.llm.secret_scan import (
    BASE_PATTERNS,
    LEARNED_KIND,
    generate_training_samples,
    scan_secrets,
    train_randomness_model,
)
from tallydesk.llm.seekable import TOKEN_DTYPE
from tallydesk.llm.sharding import assign_shards
from tallydesk.llm.token_counts import count_tokens
from tallydesk.llm.token_files import read_token_files, write_token_files
from tallydesk.llm.vocabularies import Vocabulary
from tallydesk.sources.scratch import resolve_target

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096
EOS_TOKEN_ID = 1
NUM_SHARDS = 8
IS_HOLDOUT = "(crc32(string(doc_id)) % 4 <=> 2)"


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark and which items it matches."""
    overlaps = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus from each document and report the removed ranges."""
    return dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        "document.*",
        "n_lines",
        "n_removed",
        "array_join(transform(removed_runs, run -> run.start || ':' || run.end), ',') AS removed_runs",
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    return group_near_duplicates(
        read_table(spark, folder, "documents"), Similarity(shingle_words=3, percent=85)
    )


def bpe_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    vocabulary = Vocabulary.load(WORD_VOCABULARY, tokenizer_folder)
    return with_digests(
        round_trip(read_table(spark, folder, "documents"), vocabulary)
    ).drop("ids")


def with_digests(encoded: DataFrame) -> DataFrame:
    """Add the token count and digests to a BPE round-trip result and drop the decoded text."""
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        Vocabulary.load(PIECE_VOCABULARY, tokenizer_folder),
    )
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Locate credentials in each document. The secret values are not returned."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> span.kind || ':' || span.start || ':' || span.end), ',')"

    docs = read_table(spark, folder, "documents")
    base_spans = f"filter(secrets, span -> span.kind <> '{LEARNED_KIND}')"
    return scan_secrets(
        docs, train_randomness_model(generate_training_samples(docs))
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_PATTERNS
        ),
        f"sha2({format_spans(base_spans)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% holdout split."""
    docs = read_table(spark, folder, "documents")
    return identify_languages(
        docs, train_language_model(docs.where(f"NOT {IS_HOLDOUT}"))
    ).selectExpr(
        "doc_id",
        f"{IS_HOLDOUT} AS held_out",
        "lang_pred",
        "score",
        "greatest(size(stretches) - 1, 0) AS n_switches",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that pass the quality rules, with the false rejection rate bounded per language."""
    metrics = measure_quality(read_table(spark, folder, "documents"))
    return apply_quality_rules(
        metrics, calibrate(metrics, read_table(spark, folder, "labels"))
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def stored_tokens(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset and checksum."""
    target = resolve_target(spark, target, "tokens")
    vocabulary = Vocabulary.load(WORD_VOCABULARY, tokenizer_folder)
    write_token_files(
        read_table(spark, folder, "documents"), vocabulary, target, end_id=EOS_TOKEN_ID
    )
    return read_token_files(spark, target).selectExpr(
        "doc_id",
        "start",
        f"length(tokens) DIV {TOKEN_DTYPE.itemsize} AS n_tokens",
        "crc32(tokens) AS ids_crc32",
    )


def shard_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of similar byte size, co-locating identical texts."""
    return assign_shards(
        read_table(spark, folder, "documents"), shards=NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


JOBS = {
    job.__name__: job
    for job in (
        benchmark_overlap,
        deduplicated_lines,
        near_copy_groups,
        bpe_digests,
        token_counts,
        secret_spans,
        predicted_languages,
        quality_verdicts,
        stored_tokens,
        shard_slots,
    )
}
