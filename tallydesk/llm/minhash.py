"""Shingle sets, circulant MinHash signatures and LSH banding.

See Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (ICML 2022). An initial
permutation is applied to a set's elements. Coordinate k of the signature is their minimum under a second
permutation, circularly shifted by k. All coordinates of an element are therefore contiguous in one lookup table.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tallydesk.llm.arrays import to_list_array, to_struct_array, lengths_to_offsets
from tallydesk.llm.words import NOT_WHITESPACE, Words, hash_ngrams, mix64
from tallydesk.llm.worker_memory import kept_for_operator

UNIVERSE_SIZE = 2**22
SHINGLES_PER_PASS = 2_048
SKETCH_SCHEMA = "n_shingles BIGINT, set_key BINARY, buckets ARRAY<BIGINT>"


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate settings. Texts match if the Jaccard similarity of their word shingles is at least ``percent``.

    The band count is chosen so that a pair exactly at the threshold is missed with at most ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 80
    rows_per_band: int = 5
    miss_probability: float = 1e-7

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent < 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 99 percent"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-((self.percent / 100) ** self.rows_per_band))
        )

    def links[Size](
        self, intersection_size: Size, left_size: Size, right_size: Size
    ) -> Size:
        """Return whether two sets meet the Jaccard threshold, given their sizes. Accepts columns or arrays."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )

    def shingles(self, texts: pa.LargeStringArray) -> pa.ListArray:
        """Return each text's shingle set as sorted 64-bit hashes."""
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        return to_list_array(
            np.concatenate(shingle_sets),
            lengths_to_offsets(np.array(list(map(len, shingle_sets)))),
        )

    def sketch(self, texts: pa.LargeStringArray) -> pa.StructArray:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and its LSH bucket in every band."""
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        signatures = np.array(
            [
                compute_signature(shingles, self.bands * self.rows_per_band)
                for shingles in shingle_sets
            ]
        )
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows_per_band):
            buckets = mix64(buckets + signatures[:, row :: self.rows_per_band])
        return to_struct_array(
            n_shingles=np.array(list(map(len, shingle_sets))),
            set_key=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            buckets=to_list_array(
                buckets.ravel().view(np.int64),
                np.arange(len(shingle_sets) + 1) * self.bands,
            ),
        )


def build_shingle_sets(
    texts: pa.LargeStringArray, shingle_size: int
) -> list[np.ndarray]:
    """Return each text's distinct word shingles, with A-Z lowercased. Texts under ``shingle_size`` words form one."""
    words = Words.split(pc.ascii_lower(texts), NOT_WHITESPACE)
    hashes = hash_ngrams(words.hashes, words.remaining, shingle_size).view(np.int64)
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(words.bounds, counts, strict=False)
    ]


def compute_signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Compute the circulant MinHash signature of a set of 64-bit hashes."""
    initial_perm, shifted_perms = _get_permutations(coordinates)
    indices = initial_perm[shingles & (UNIVERSE_SIZE - 1)]
    signature = np.full(coordinates, UNIVERSE_SIZE, np.uint32)
    for start in range(0, len(indices), SHINGLES_PER_PASS):
        np.minimum(
            signature,
            shifted_perms[indices[start : start + SHINGLES_PER_PASS]].min(axis=0),
            out=signature,
        )
    return signature


@kept_for_operator
def _get_permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and a view of the second in which column k is circularly shifted by k."""
    rng = np.random.RandomState(0)
    initial_perm, second_perm = (
        rng.permutation(np.arange(UNIVERSE_SIZE, dtype=np.uint32)) for _ in range(2)
    )
    return initial_perm, sliding_window_view(
        np.append(second_perm, second_perm[: coordinates - 1]), coordinates
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
