"""Split texts at safe token boundaries so that each distinct piece is encoded only once.

Texts are split before a space or newline that follows a visible character, and before punctuation that follows
a letter. Byte-level, word-level and SentencePiece vocabularies all start a new token at these positions. This
reduces a text of any length to roughly word-sized pieces, most of which the task has already cached.
"""

import re
from collections.abc import Callable, Iterable
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallydesk.llm.arrays import (
    to_list_array,
    to_string_array,
    batch_by_bytes,
    segment_sums,
    utf8_buffers,
)
from tallydesk.llm.words import ByteClass

BatchEncoder = Callable[[list[str]], list[list[int]]]

TEXT_BATCH_BYTES = 4 * 2**20
ENCODER_BATCH_BYTES = 2**16
CACHE_BYTES = 32 * 2**20

# Prepended to each text, because a tokenizer may treat the start of a text differently.
START_MARKER = "\x00"
# Non-ASCII Unicode whitespace, plus the SentencePiece space marker.
UNICODE_WHITESPACE = "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u2581\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
PUNCTUATION = b'.,;:!?)"'
LETTER = ByteClass(rb"[A-Za-z]")
# Candidate sets of separator bytes, ordered from the finest split to no split.
SEPARATOR_CHOICES = [b" \n" + PUNCTUATION, b" \n", b" ", b""]
PROBE_TEXTS = list(
    map(
        "".join,
        product(
            ["", " a", "7", ".", "of"],
            [" ", "\n", "  ", " \n\n", ",", "?!"],
            ["", "s", "1"],
        ),
    )
)
# Maps the space and newline markers in vocabulary tokens back to plain whitespace.
WHITESPACE_MARKER_TABLE = str.maketrans({"▁": " ", "Ġ": " ", "Ċ": "\n"})


def split_into_pieces(
    texts: pa.LargeStringArray, separators: bytes
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return all pieces and each text's offsets into them. A text's first piece starts with ``START_MARKER``."""
    start_marker, empty_string = pa.array([START_MARKER, ""], pa.large_string())
    data, offsets = utf8_buffers(
        pc.binary_join_element_wise(start_marker, texts, empty_string)
    )
    positions = np.flatnonzero(ByteClass.of(separators).matches(data))
    prev_bytes = data[positions - 1]
    is_safe = np.where(
        data[positions] > ord(" "), LETTER.matches(prev_bytes), prev_bytes > ord(" ")
    )
    multibyte_indices = np.flatnonzero(prev_bytes >= 0x80)
    last_bytes = sum(
        data[positions[multibyte_indices] - 1 - i].astype(np.int32) << (8 * i)
        for i in range(3)
    )
    space_codes = [int.from_bytes(char.encode()) for char in UNICODE_WHITESPACE]
    is_safe[
        multibyte_indices[
            np.isin(last_bytes, space_codes) | np.isin(last_bytes & 0xFFFF, space_codes)
        ]
    ] = False
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[positions[is_safe]] = is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return to_string_array(data, bounds), np.searchsorted(bounds, offsets)


class PieceCache:
    """Memoizes a function's result for each piece in size-bounded Arrow arrays."""

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        result_type: pa.DataType,
        max_bytes: int,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)

    def __call__(self, pieces: pa.LargeStringArray) -> pa.Array:
        cached_pieces, results = self._pieces, self._results
        while cached_pieces.nbytes + results.nbytes > self._max_bytes:
            # Frequent pieces tend to be cached early, so evict the newest entries first.
            num_retained = len(cached_pieces) * 3 // 4
            cached_pieces, results = (
                cached_pieces[:num_retained],
                results[:num_retained],
            )
        dict_encoded = pieces.dictionary_encode()
        dict_indices = pc.index_in(cached_pieces, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        if len(misses):
            cache_indices[cache_indices < 0] = len(cached_pieces) + np.arange(
                len(misses)
            )
            batches = batch_by_bytes(misses, ENCODER_BATCH_BYTES)
            computed = [
                pa.array(self._compute(batch.to_pylist()), results.type)
                for batch in batches
            ]
            cached_pieces, results = pa.concat_arrays(
                [cached_pieces, misses]
            ), pa.concat_arrays([results, *computed])
        self._pieces, self._results = cached_pieces, results
        return results.take(cache_indices[dict_encoded.indices.to_numpy()])


class PiecewiseEncoder:
    """Produces the same tokens as calling ``encode`` on whole texts, but only encodes uncached pieces.

    Separators are validated against the probe texts and against any vocabulary ``tokens`` that contain a
    split point. If no separator set is safe, texts are encoded without splitting.
    """

    def __init__(
        self,
        encode: BatchEncoder,
        tokens: Iterable[str] = (),
        cache_bytes: int = CACHE_BYTES,
    ):
        self._encode = encode
        self._memo_bytes = cache_bytes
        has_split_point = re.compile(
            rf"\S[ \n]|[A-Za-z][{re.escape(PUNCTUATION.decode())}]"
        ).search
        probes = [
            *PROBE_TEXTS,
            *filter(
                has_split_point,
                (token.translate(WHITESPACE_MARKER_TABLE) for token in tokens),
            ),
        ]
        expected_ids = encode(probes)
        for separators, prefix in product(SEPARATOR_CHOICES, ["", "a"]):
            self._use(separators, prefix)
            if (
                self.ids(pa.array(probes, pa.large_string())).to_pylist()
                == expected_ids
            ):
                break

    def ids(self, texts: pa.LargeStringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        pieces, bounds = split_into_pieces(texts, self.separators)
        encoded = self._ids(pieces)
        return to_list_array(encoded.values, encoded.offsets.to_numpy()[bounds])

    def lengths(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return the token count of each text without storing token ids."""
        pieces, bounds = split_into_pieces(texts, self.separators)
        return segment_sums(self._lengths(pieces).to_numpy(), bounds)

    def _use(self, separators: bytes, prefix: str) -> None:
        """Set ``separators`` and reset the caches. ``prefix`` stops later pieces being encoded as a text start."""
        self.separators, self._lead_in = separators, prefix
        self._lead_tokens = len(self._encode([prefix])[0])
        self._ids = PieceCache(
            self._encode_pieces, pa.list_(pa.int32()), self._memo_bytes
        )
        self._lengths = PieceCache(self._measure_pieces, pa.int32(), self._memo_bytes)

    def _measure_pieces(self, pieces: list[str]) -> list[int]:
        return list(map(len, self._encode_pieces(pieces)))

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        encoded = self._encode(
            [
                piece[1:] if piece[0] == START_MARKER else self._lead_in + piece
                for piece in pieces
            ]
        )
        prefix_len = self._lead_tokens
        return [
            ids if piece[0] == START_MARKER else ids[prefix_len:]
            for piece, ids in zip(pieces, encoded, strict=True)
        ]
