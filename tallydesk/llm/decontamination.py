"""Detect benchmark passages in training documents by winnowing.

See Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (SIGMOD 2003). Only the minimum
k-gram hash in each sliding window is kept. Two texts that share a full window select the same k-gram in it,
so joining on fingerprints finds every shared span of that length. Each match is then extended in both
directions by comparing the actual words, so hash collisions cannot cause false positives.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallydesk.functions.expressions import named_columns
from tallydesk.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
)
from tallydesk.llm.corpus import DOC_KEY, exclude_documents
from tallydesk.llm.ordering import common_prefix_length, merge_spans
from tallydesk.llm.tasks import apply_text_udf
from tallydesk.llm.words import ByteClass, Words, hash_ngrams, mix64
from tallydesk.operators.joins import skew_aware_join
from tallydesk.sources.scratch import materialize

WORD_BYTES = ByteClass(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
# Each fingerprint stores its context within a window: the preceding words, nearest first, and those from it onward.
FINGERPRINT_SCHEMA = (
    "n_words BIGINT, "
    "prints ARRAY<STRUCT<fingerprint: BIGINT, position: BIGINT, behind: ARRAY<STRING>, ahead: ARRAY<STRING>>>"
)
MAX_FILTER_CELLS = 2**22
# Offsets of the fingerprint bit fields that select its four bits within a Bloom filter cell.
FILTER_SHIFTS = (40, 46, 52, 58)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    gram: int = 7,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Compute each document's overlap with ``benchmark``, a table of ``item_id`` and ``text`` of any size.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is ``window``
    consecutive words of an item, or the entire item if it is shorter. The result has ``n_words``, ``n_hit``
    (words covered by a matching window), their merged ``spans`` (word indices, end exclusive), the matching
    ``items`` sorted as strings, and ``contaminated``, which is true if coverage is at least ``min_hit_percent``.

    Null and empty texts in either input have no words. An item with a null id still matches but is not listed,
    and duplicate items count once. Duplicate documents get identical results, null ids are preserved, other
    columns are ignored, and an empty benchmark flags no documents.
    """
    return _compute_overlaps(docs, benchmark, window, gram, min_hit_percent).selectExpr(
        "doc.id AS doc_id", "* EXCEPT (doc)"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    gram: int = 7,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving the other rows unchanged."""
    overlaps = _compute_overlaps(docs, benchmark, window, gram, min_hit_percent)
    return exclude_documents(
        docs, materialize(overlaps.where("contaminated").select("doc"))
    )


@dataclass(frozen=True)
class BloomFilter:
    """Prunes non-benchmark fingerprints before the shuffle. Reaching the 32 MiB cap only adds false positives."""

    cells: np.ndarray

    @classmethod
    def of(cls, prints: DataFrame) -> "BloomFilter":
        size = min(2 ** prints.count().bit_length(), MAX_FILTER_CELLS)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
            for shift in FILTER_SHIFTS
        )
        cell_masks = (
            prints.groupBy(*named_columns(cell=f"fingerprint & {size - 1}"))
            .agg(*named_columns(bits=f"bit_or({mask_expr})"))
            .toArrow()
        )
        cells = np.zeros(size, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def may_contain(self, fingerprints: np.ndarray) -> np.ndarray:
        cells = self.cells[fingerprints & (len(self.cells) - 1)]
        return np.logical_and.reduce(
            [(cells >> ((fingerprints >> shift) & 63)) & 1 for shift in FILTER_SHIFTS]
        )


def winnow(words: Words, window_size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and fingerprint of each window's minimum ``gram``-word hash, taking the leftmost on ties."""
    hashes = hash_ngrams(words.hashes, words.remaining, min(gram, window_size))
    min_hashes = hashes.copy()
    offsets = np.zeros(len(hashes), np.int16)
    for shift in range(1, window_size - gram + 1):
        is_smaller = hashes[shift:] < min_hashes[:-shift]
        np.maximum(offsets[:-shift], is_smaller * np.int16(shift), out=offsets[:-shift])
        np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
    starts = np.flatnonzero(words.remaining >= window_size)
    min_positions = starts + offsets[starts]
    positions = min_positions[np.diff(min_positions, prepend=-1) > 0]
    return positions, mix64(hashes[positions] + np.uint64(window_size)).view(np.int64)


@dataclass(frozen=True)
class _Fingerprinter:
    window: int
    gram: int

    def span_for(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each item's winnowing window size. Items shorter than a window keep every k-gram, or their full text."""
        return np.where(
            word_counts >= self.window, self.window, np.minimum(word_counts, self.gram)
        )

    def of_items(self, texts: pa.LargeStringArray) -> pa.StructArray:
        words = Words.split(pc.ascii_lower(texts), WORD_BYTES)
        window_sizes = self.span_for(words.counts)[words.owners]
        return self._described(
            words,
            np.unique(window_sizes).tolist(),
            lambda size, indices, _: window_sizes[indices] == size,
        )

    def of_documents(
        self, texts: pa.LargeStringArray, window_sizes: list[int], known: BloomFilter
    ) -> pa.StructArray:
        words = Words.split(pc.ascii_lower(texts), WORD_BYTES)
        return self._described(
            words,
            window_sizes,
            lambda _size, _indices, hashes: known.may_contain(hashes),
        )

    def _described(
        self,
        words: Words,
        window_sizes: Iterable[int],
        predicate: Callable[..., np.ndarray],
    ) -> pa.StructArray:
        selected = [np.empty((2, 0), np.int64)]
        for window_size in window_sizes:
            indices, hashes = winnow(words, window_size, self.gram)
            selected.append(
                np.array([indices, hashes])[:, predicate(window_size, indices, hashes)]
            )
        unsorted = np.hstack(selected)
        indices, hashes = unsorted[:, unsorted[0].argsort()]
        offsets = np.searchsorted(indices, words.bounds)
        positions = indices - np.repeat(words.bounds[:-1], np.diff(offsets))
        n_behind = np.minimum(positions, self.window - self.gram)
        n_ahead = np.minimum(words.remaining[indices], self.window)
        fingerprints = to_struct_array(
            fingerprint=hashes,
            position=positions,
            behind=to_list_array(
                words.distinct.take(words.codes[-concat_ranges(1 - indices, n_behind)]),
                lengths_to_offsets(n_behind),
            ),
            ahead=to_list_array(
                words.distinct.take(words.codes[concat_ranges(indices, n_ahead)]),
                lengths_to_offsets(n_ahead),
            ),
        )
        return to_struct_array(
            n_words=words.counts, prints=to_list_array(fingerprints, offsets)
        )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int, min_hit_percent: int
) -> DataFrame:
    """Compute overlaps, reading texts once without shuffling them. Only fingerprints passing the Bloom filter are joined."""
    if not 1 <= gram <= window:
        raise ValueError("gram must be at least 1 and at most the window")
    spark = docs.sparkSession
    fingerprinter = _Fingerprinter(window, gram)
    item_fingerprints = materialize(
        benchmark.select(
            "item_id",
            apply_text_udf(spark, fingerprinter.of_items, FINGERPRINT_SCHEMA).alias(
                "found"
            ),
        )
        .selectExpr(
            "string(item_id) AS item",
            f"least(found.n_words, {window}) AS needed",
            "inline(found.prints)",
        )
        .selectExpr(
            "item",
            "needed",
            "fingerprint",
            "behind AS item_behind",
            "ahead AS item_ahead",
        )
        .distinct()
    )
    min_lengths = (
        item_fingerprints.select("needed").distinct().toArrow()["needed"].to_numpy()
    )
    window_sizes = np.unique(fingerprinter.span_for(min_lengths)).tolist()
    bloom_filter = BloomFilter.of(item_fingerprints)
    fingerprint_col = apply_text_udf(
        spark,
        lambda texts: fingerprinter.of_documents(texts, window_sizes, bloom_filter),
        FINGERPRINT_SCHEMA,
    )
    doc_fingerprints = materialize(
        docs.select(*named_columns(doc=DOC_KEY), fingerprint_col.alias("found")).select(
            "doc", "found.*"
        )
    )

    matches = skew_aware_join(
        doc_fingerprints.selectExpr("doc", "inline(prints)"),
        item_fingerprints,
        ["fingerprint"],
    ).selectExpr(
        "doc",
        "item",
        "needed",
        f"position - {common_prefix_length('behind', 'item_behind')} AS start",
        f"position + {common_prefix_length('ahead', 'item_ahead')} AS end",
    )
    hits = merge_spans(
        matches.where("end - start >= needed").distinct(),
        items="array_sort(collect_set(item))",
    )
    return skew_aware_join(
        doc_fingerprints.select("doc", "n_words"), hits, ["doc"], "left"
    ).selectExpr(
        "doc",
        "n_words",
        "coalesce(covered, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(items, array()) AS items",
        f"(100 * covered >= {min_hit_percent} * n_words) IS TRUE AS contaminated",
    )
