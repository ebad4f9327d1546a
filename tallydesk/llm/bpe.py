"""Encode and decode documents with a byte-level BPE vocabulary.

Encoding applies merges with the backtracking encoder, and decoding uses an offset table. The tokenizers
library only supplies the tokenizer file's normalizer and pre-tokenizer, since they define its Unicode rules.
"""

import json
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.arrays import (
    to_string_array,
    to_struct_array,
    lengths_to_offsets,
    utf8_buffers,
)
from tallydesk.llm.backtracking import BacktrackingEncoder
from tallydesk.llm.pieces import PiecewiseEncoder
from tallydesk.llm.tasks import prepare_python_workers, apply_text_udf
from tallydesk.llm.vocabularies import Vocabulary
from tallydesk.llm.worker_memory import kept_for_operator

# The byte-level alphabet lies below this code point; adding the offset marks a word's last character.
END_OF_WORD_OFFSET = 0x200
# Encoding runs last in a pipeline, when the executor's JVM has reached its full size and little memory is left.
CACHE_BYTES = 16 * 2**20


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each document as token ``ids``, matching the tokenizers library with ``add_special_tokens=False``.

    Special tokens in the text map to their ids. Null and empty texts produce no ids, and encoding time is
    linear in text length, even for a single long word. Rows are encoded independently, regardless of ``doc_id``;
    other columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    _load_tokenizer_spec(vocabulary)

    def encode(texts: pa.LargeStringArray) -> pa.Array:
        return _get_encoder(vocabulary).ids(texts)

    return docs.select(
        "doc_id", apply_text_udf(docs.sparkSession, encode, "ARRAY<INT>").alias("ids")
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    _load_tokenizer_spec(vocabulary)
    prepare_python_workers(encoded_df.sparkSession)

    @F.arrow_udf("STRING")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_get_offset_table(vocabulary).decode, batches)

    return encoded_df.select("doc_id", decode("ids").alias("decoded"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each document in a single Python UDF, returning ``ids`` and ``decoded``."""
    _load_tokenizer_spec(vocabulary)

    def encode_and_decode(texts: pa.LargeStringArray) -> pa.Array:
        ids = _get_encoder(vocabulary).ids(texts)
        return to_struct_array(
            ids=ids, decoded=_get_offset_table(vocabulary).decode(ids)
        )

    result = apply_text_udf(
        docs.sparkSession, encode_and_decode, "ids ARRAY<INT>, decoded STRING"
    )
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


class TextEncoder:
    """Encodes text by splitting on special tokens, normalizing, pre-tokenizing and applying backtracking BPE."""

    def __init__(self, spec: dict):
        model = spec["model"]
        tokenizer = tokenizers.Tokenizer.from_str(
            json.dumps(
                spec
                | {
                    "added_tokens": [],
                    "model": {"type": "BPE", "vocab": {}, "merges": []},
                }
            )
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        suffix = model.get("end_of_word_suffix") or ""
        self._shift = END_OF_WORD_OFFSET if suffix else 0
        alphabet = {
            char: char
            for char in sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        }
        alphabet |= {char + suffix: chr(ord(char) + self._shift) for char in alphabet}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        tokens = [*alphabet, *map("".join, merges)]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        merge_pairs = [(ranks[left], ranks[right]) for left, right in merges]
        if len(ranks) < len(tokens) or any(
            max(pair) >= rank for rank, pair in enumerate(merge_pairs, len(alphabet))
        ):
            raise ValueError("each merge must make a new token out of two earlier ones")
        self._words = BacktrackingEncoder(list(alphabet.values()), merge_pairs)
        self._ids = array("i", (model["vocab"][token] for token in tokens))

    def encode(self, text: str) -> list[int]:
        ids = []
        for part in self._around_special(text):
            if part in self._special:
                ids.append(self._special[part])
                continue
            for word, _ in self._split(self._normalize(part)):
                ids += map(
                    self._ids.__getitem__,
                    self._words.encode(word[:-1] + chr(ord(word[-1]) + self._shift)),
                )
        return ids


class OffsetTable:
    """Lookup table holding the concatenated bytes of all tokens and the start offset for each token id."""

    def __init__(self, spec: dict):
        has_decoder = spec["decoder"] is not None
        to_bytes = _token_to_bytes if has_decoder else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        # Without a decoder, token strings are emitted verbatim, separated by spaces.
        self._gap = b"" if has_decoder else b" "
        self._unknown = max(id_to_bytes) + 1
        entries = [
            self._gap + id_to_bytes[i] if i in id_to_bytes else b""
            for i in range(self._unknown + 1)
        ]
        offsets = lengths_to_offsets(np.array(list(map(len, entries))))
        self._table = to_string_array(
            np.frombuffer(b"".join(entries), np.uint8), offsets
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids into a string."""
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        indices = np.where(
            (flat_ids < 0) | (flat_ids > self._unknown), self._unknown, flat_ids
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        raw_texts = (
            utf8_buffers(self._table.take(indices[start:end]))[0].tobytes()
            for start, end in pairwise(offsets)
        )
        utf8_texts = [
            text.removeprefix(self._gap).decode(errors="replace").encode()
            for text in raw_texts
        ]
        return pa.array(utf8_texts, pa.string())


def _load_tokenizer_spec(vocabulary: Vocabulary) -> dict:
    """The parsed file. It is refused if it asks for anything but plain byte-level merges."""
    spec = json.loads(vocabulary.content)
    model, decoder = spec["model"], spec["decoder"]
    unsupported_model_options = [
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    ]
    unsupported_token_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    ]
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_model_options))
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or (decoder and decoder["type"] != "ByteLevel")
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(f"{vocabulary.name} is not a plain byte-level BPE vocabulary")
    return spec


@kept_for_operator
def _get_encoder(vocabulary: Vocabulary) -> PiecewiseEncoder:
    spec = _load_tokenizer_spec(vocabulary)
    encode = TextEncoder(spec).encode
    tokens = [
        *spec["model"]["vocab"],
        *(token["content"] for token in spec["added_tokens"]),
    ]
    return PiecewiseEncoder(lambda texts: list(map(encode, texts)), tokens, CACHE_BYTES)


@kept_for_operator
def _get_offset_table(vocabulary: Vocabulary) -> OffsetTable:
    return OffsetTable(_load_tokenizer_spec(vocabulary))


# Printable non-space Latin-1 bytes map to themselves; the rest are assigned code points starting at 256.
_UNICODE_TO_BYTE = dict(
    enumerate(
        (byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()), 256
    )
)


def _token_to_bytes(name: str) -> bytes:
    return name.translate(_UNICODE_TO_BYTE).encode("latin-1")
