"""Deduplicate runs of lines with a suffix array over line ids, keeping the first occurrence. Uses no Python UDFs.

A unique line cannot be part of a duplicate run. Documents are therefore split into segments of lines that
each occur more than once in the corpus, and only those segments enter the suffix array.

A long duplicate run need not be matched to its end from every line. Each of its lines is covered by either
the shortest qualifying run ending at that line or the run's shortest qualifying prefix, and these are
duplicates themselves. Intervals are therefore read only at those depths, prefix doubling stops at the
largest one, and overlapping matches are merged into maximal runs. The result is exact, and the number of
passes does not grow with document length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import named_columns
from tallydesk.llm.corpus import DOC_KEY, broadcast_if_small, wrap_with_doc_key
from tallydesk.llm.ordering import merge_spans
from tallydesk.llm.suffix_array import find_duplicate_spans, build_suffix_array
from tallydesk.operators.joins import skew_aware_join
from tallydesk.sources.scratch import materialize


def dedup_lines(docs: DataFrame, min_chars: int = 50) -> DataFrame:
    """Remove every run of whole lines that has at least ``min_chars`` characters and an earlier occurrence.

    Lines end at a line feed, which counts as a character, and are matched exactly using a 128-bit digest. An
    occurrence is earlier if its document has a smaller id, or it starts earlier in the same document. The
    first occurrence of every line is therefore kept, as are short lines that repeat by chance.

    Returns the input row with its deduplicated text as the ``document`` struct, the original ``n_lines``, the
    ``n_removed`` line count, and the merged ``removed_runs`` (zero-based line numbers, end exclusive).

    Null text stays null and has no lines; empty text stays empty. Duplicate rows count as one document and get
    identical results. Texts that share an id are ordered by hash, and null ids sort last. Other columns pass
    through inside the struct, and empty input returns no rows.
    """
    repeated_lines = materialize(_find_repeated_lines(docs, min_chars))
    max_depth = repeated_lines.selectExpr("max(longest)").first()[0] or 1
    suffix_matches = (
        build_suffix_array(repeated_lines, max_depth)
        .where("lcp >= shortest")
        .selectExpr("*", "explode(sequence(shortest, least(longest, lcp))) AS depth")
    )
    duplicate_runs = materialize(merge_spans(find_duplicate_spans(suffix_matches)))
    return _remove_line_runs(
        docs, broadcast_if_small(duplicate_runs, "sum(size(spans))")
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 50) -> DataFrame:
    """Apply ``dedup_lines``, keeping the input schema and dropping documents that deduplication made blank.

    If an ``n_chars`` column exists, it is recomputed for the texts that changed.
    """
    deduped = dedup_lines(docs, min_chars).where(
        r"n_removed = 0 OR document.text RLIKE '\\S'"
    )
    if "n_chars" in docs.columns:
        text_length = F.length("document.text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, text_length).otherwise(
            F.col("document.n_chars")
        )
        deduped = deduped.withColumn(
            "document", F.col("document").withField("n_chars", n_chars)
        )
    return deduped.select("document.*")


def _find_repeated_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the lines that occur more than once, encoded as symbols and grouped into contiguous segments.

    ``shortest`` and ``longest`` bound the lengths to check for runs starting at a line: from the shortest run
    that reaches ``min_chars`` to the longest that needs this line to reach it. Both are null if no run qualifies.
    """
    hash_cols = ["high", "low"]
    lines = materialize(
        docs.selectExpr(f"{DOC_KEY} AS doc", "text")
        .selectExpr("doc", r"posexplode(split(text, '\n')) AS (position, line)")
        .select(
            "doc",
            "position",
            *named_columns(
                chars="length(line) + 1", high="xxhash64(line)", low="xxhash64(1, line)"
            ),
        )
    )
    duplicate_hashes = lines.groupBy(*hash_cols).count().where("count > 1")
    symbols = materialize(
        duplicate_hashes.selectExpr(
            *hash_cols, "monotonically_increasing_id() AS symbol"
        )
    )

    doc_window = "OVER (PARTITION BY doc ORDER BY position)"
    range_window = f"OVER (PARTITION BY doc, segment ORDER BY {{}} RANGE BETWEEN CURRENT ROW AND {min_chars - 1} FOLLOWING)"
    segment_window = "OVER (PARTITION BY doc, segment)"
    return (
        skew_aware_join(lines, symbols, hash_cols)
        .select("doc", "position", "chars", "symbol")
        .distinct()
        .select(
            "*",
            *named_columns(
                segment=f"position - row_number() {doc_window}",
                end=f"sum(chars) {doc_window}",
            ),
        )
        .selectExpr("*", "end - chars AS start")
        .select(
            "*",
            *named_columns(
                starting=f"int(count(*) {range_window.format('start')})",
                ending=f"int(count(*) {range_window.format('end')})",
                qualifies=f"max(end) {segment_window} - start >= {min_chars}",
                segment_chars=f"sum(chars) {segment_window}",
            ),
        )
        .where(f"segment_chars >= {min_chars}")
        .select(
            "doc",
            "segment",
            "position",
            "symbol",
            *named_columns(
                shortest="IF(qualifies, starting, NULL)",
                longest="IF(qualifies, greatest(starting, ending), NULL)",
            ),
        )
    )


def _remove_line_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    retained_slices = (
        "zip_with(array_prepend(spans.end, 0), array_append(spans.start, size(lines)), "
        "(start, end) -> slice(lines, start + 1, end - start))"
    )
    # Bind the lines to a lambda variable to split the text once. As a column, filter pushdown would split it per run.
    deduped_text = rf"transform(array(split(document.text, '\n')), lines -> array_join(flatten({retained_slices}), '\n'))[0]"
    text = F.expr(f"IF(spans IS NULL, document.text, {deduped_text})")
    return skew_aware_join(wrap_with_doc_key(docs), runs, ["doc"], "left").select(
        F.col("document").withField("text", text).alias("document"),
        *named_columns(
            n_lines=r"coalesce(array_size(split(document.text, '\n')), 0L)",
            n_removed="coalesce(covered, 0)",
            removed_runs="coalesce(spans, array())",
        ),
    )
