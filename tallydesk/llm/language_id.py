"""Identify the language of each document, and of each span in mixed-language documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.arrays import to_list_array, to_struct_array
from tallydesk.llm.corpus import deterministic_uniform
from tallydesk.llm.tasks import BATCH_BYTES, apply_text_udf
from tallydesk.llm.word_tagger import WordTagger, extract_words_with_letters
from tallydesk.llm.words import Words

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SAMPLE_PARTS = 50
PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, stretches ARRAY<STRUCT<lang: STRING, start: BIGINT, end: BIGINT>>"


def train_language_model(
    docs: DataFrame, max_documents: int = 500, max_chars: int = 500_000
) -> WordTagger:
    """Fit the tagger on a stratified sample of documents that have a ``lang`` and at least one letter.

    Each language is capped at ``max_documents`` and a total of ``max_chars``, so that rare languages are
    learned as well as common ones. Texts are deduplicated and limited to a fiftieth of ``max_chars`` each
    (or an equal share, if there are fewer texts), so that one mislabelled document cannot dominate a
    language. If no documents qualify, the only language is ``und``.
    """
    labelled = docs.where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").selectExpr(
        "lang",
        "make_valid_utf8(text) AS text",
        f"{deterministic_uniform('languages', 'text')} AS draw",
    )
    lang_counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it a column of language codes?"
        )
    if not lang_counts:
        return WordTagger.fit({UNDETERMINED: UNDETERMINED})
    fractions = F.create_map(
        *(
            F.lit(entry)
            for lang, count in lang_counts
            for entry in (lang, 2 * max_documents / count)
        )
    )
    sampled_docs = labelled.where(F.col("draw") < fractions[F.col("lang")]).distinct()
    return WordTagger.fit(
        dict(_build_training_texts(sampled_docs, max_documents, max_chars).collect())
    )


def identify_languages(docs: DataFrame, model: WordTagger) -> DataFrame:
    """Predict each document's language (``lang_pred``), its ``score`` and its single-language spans (``stretches``).

    Forward-backward assigns per-language probabilities to every word in the text. The prediction is the
    language with the highest mean probability, with ties broken alphabetically, and the score is that mean.
    Span offsets are zero-based and end exclusive, and count only words that contain a letter.

    Null texts and texts without letters get ``und`` with score 0. Predictions depend only on the text, not on
    ids or other columns, so duplicate rows get identical results. Empty input returns no rows.
    """
    return docs.select(
        "doc_id", _prediction_column(docs.sparkSession, model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: WordTagger, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose top language scores at least ``min_score``. Texts without letters score 0."""
    return docs.where(
        _prediction_column(docs.sparkSession, model)["score"] >= min_score
    )


def _build_training_texts(
    sampled_docs: DataFrame, max_documents: int, max_chars: int
) -> DataFrame:
    """Concatenate the sample into one text per ``lang``, preferring documents that need no truncation."""
    n_parts = (
        f"least(count(*) OVER (PARTITION BY lang), {max_documents}, {SAMPLE_PARTS})"
    )
    lang_window = "OVER (PARTITION BY lang ORDER BY chars < length(text), draw, text)"
    excerpt = rf"substr(text, regexp_instr(text, '\\p{{L}}'), int(least(chars, {max_chars} - used)))"
    return (
        sampled_docs.selectExpr(
            "*", f"least(length(text), ceil({max_chars} / {n_parts})) AS chars"
        )
        .selectExpr(
            "*",
            f"row_number() {lang_window} AS place",
            f"sum(chars) {lang_window} - chars AS used",
        )
        .where(f"place <= {max_documents} AND used < {max_chars}")
        .selectExpr("lang", "place", f"{excerpt} AS text")
        .groupBy("lang")
        .agg(
            F.expr(
                "array_join(array_sort(collect_list(struct(place, text))).text, ' ')"
            )
        )
    )


def _prediction_column(spark: SparkSession, model: WordTagger) -> Column:
    def predict(texts: pa.LargeStringArray) -> pa.Array:
        words = extract_words_with_letters(texts)
        marginals = model.marginals(words)
        lang_codes = pa.array([*model.languages, UNDETERMINED])
        has_words = words.counts > 0
        scores = np.zeros((len(model.languages), len(texts)))
        scores[:, has_words] = np.add.reduceat(
            marginals, words.bounds[:-1][has_words], axis=1, dtype=np.float64
        )
        scores = (scores / np.maximum(words.counts, 1)).round(5)
        return to_struct_array(
            lang_pred=lang_codes.take(
                np.where(has_words, scores.argmax(axis=0), len(model.languages))
            ),
            score=scores.max(axis=0),
            stretches=_build_language_spans(
                words, marginals.argmax(axis=0), lang_codes
            ),
        )

    # Batch memory scales with words times languages, so use smaller batches when there are many languages.
    return apply_text_udf(
        spark,
        predict,
        PREDICTION_SCHEMA,
        min(BATCH_BYTES, 8 * BATCH_BYTES // len(model.languages)),
    )


def _build_language_spans(
    words: Words, labels: np.ndarray, lang_codes: pa.Array
) -> pa.ListArray:
    splits = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.bounds)
    offsets = np.searchsorted(splits, words.bounds)
    doc_starts = np.repeat(words.bounds[:-1], np.diff(offsets))
    spans = to_struct_array(
        lang=lang_codes.take(labels[splits[:-1]]),
        start=splits[:-1] - doc_starts,
        end=splits[1:] - doc_starts,
    )
    return to_list_array(spans, offsets)
