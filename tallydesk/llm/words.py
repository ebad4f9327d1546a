"""Split text batches into words, dictionary-encoded as integer arrays."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tallydesk.llm.arrays import to_string_array, utf8_buffers

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ByteClass:
    """A lookup table of the bytes matched by a single-character regex."""

    def __init__(self, pattern: bytes):
        self._flags = bytes(
            bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)
        )

    @classmethod
    def of(cls, members: bytes) -> "ByteClass":
        return cls(b"|".join(re.escape(bytes([member])) for member in members))

    def matches(self, data: np.ndarray) -> np.ndarray:
        return np.frombuffer(data.tobytes().translate(self._flags), np.bool_)


NOT_WHITESPACE = ByteClass(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """The words of a text batch, in order. Word ``i`` is ``distinct[codes[i]]``; text ``t`` starts at ``bounds[t]``."""

    distinct: pa.LargeStringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.LargeStringArray, word_bytes: ByteClass) -> "Words":
        """Split texts into maximal runs of ``word_bytes``, which must include all non-ASCII bytes."""
        data, offsets = utf8_buffers(texts)
        in_word = word_bytes.matches(data)
        is_word_start = in_word.copy()
        is_word_start[1:] &= ~in_word[:-1]
        text_starts = offsets[offsets < len(data)]
        is_word_start[text_starts] = in_word[text_starts]
        word_data = data[in_word]
        encoded = to_string_array(
            word_data, np.append(np.flatnonzero(is_word_start[in_word]), len(word_data))
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(np.flatnonzero(is_word_start), offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return suffix_lengths(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        utf8_words = self.distinct.view(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, utf8_words), np.uint64, len(utf8_words)
        )[self.codes]


def suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    """For each element of concatenated sequences, return the length of its sequence's suffix starting there."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def hash_ngrams(values: np.ndarray, remaining: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` values starting at each position, truncated at the end of its sequence."""
    hashes = values + np.uint64(length)
    for shift in range(1, length):
        hashes *= HASH_MULTIPLIER
        hashes[:-shift] += values[shift:] * (remaining[:-shift] > shift)
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    mixed = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))
