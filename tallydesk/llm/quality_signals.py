"""Text statistics used by the quality rules. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from tallydesk.llm.arrays import to_struct_array, segment_sums, utf8_buffers
from tallydesk.llm.tasks import apply_text_udf
from tallydesk.llm.words import NOT_WHITESPACE, ByteClass, Words

NOT_NEWLINE = ByteClass(rb"[^\n]")
# Character classes counted within words. Every UTF-8 code point has exactly one non-continuation byte.
CHARACTER_CLASSES = {
    "word_chars": ByteClass(rb"[^\x80-\xBF]"),
    "n_symbols": ByteClass(rb"[#*$%&|<>]"),
    "n_punctuation": ByteClass(rb"[!-/:-@\[-`{-~]"),
    "n_capitals": ByteClass(rb"[A-Z]"),
    "n_digits": ByteClass(rb"[0-9]"),
}
COUNT_FIELDS = [
    "n_words",
    *CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]


def text_counts(spark: SparkSession) -> Column:
    """Return a struct of the exact ``COUNT_FIELDS`` for the ``text`` column. All counts are 0 for null text.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a word trigram that occurs more than once in the text.
    """
    return apply_text_udf(
        spark, _compute_counts, ", ".join(f"{name} BIGINT" for name in COUNT_FIELDS)
    )


def _compute_counts(texts: pa.LargeStringArray) -> pa.StructArray:
    words = Words.split(texts, NOT_WHITESPACE)
    word_bytes, word_offsets = utf8_buffers(words.distinct)
    char_counts = {
        name: segment_sums(
            segment_sums(byte_class.matches(word_bytes), word_offsets)[words.codes],
            words.bounds,
        )
        for name, byte_class in CHARACTER_CLASSES.items()
    }
    lines = Words.split(texts, NOT_NEWLINE)
    has_words = pc.match_substring_regex(lines.distinct, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )[lines.codes]
    is_duplicate = has_words.copy()
    is_duplicate[
        np.unique(lines.owners * len(lines.distinct) + lines.codes, return_index=True)[
            1
        ]
    ] = False
    return to_struct_array(
        n_words=words.counts,
        **char_counts,
        n_lines=segment_sums(has_words, lines.bounds),
        n_dup_lines=segment_sums(is_duplicate, lines.bounds),
        n_repeat_words=segment_sums(_in_repeated_window(words), words.bounds),
    )


def _in_repeated_window(words: Words, ngram_size: int = 3) -> np.ndarray:
    """Flag words in repeated n-grams. Collision-free ids are built word by word, pruning unique prefixes."""
    starts = np.flatnonzero(words.remaining >= ngram_size)
    ngram_ids = words.owners[starts]
    for offset in range(ngram_size):
        extended_ids = ngram_ids * len(words.distinct) + words.codes[starts + offset]
        _, ngram_ids, counts = np.unique(
            extended_ids, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.codes), np.bool_)
    is_covered[starts[:, None] + np.arange(ngram_size)] = True
    return is_covered
