"""Test BPE, token counts and token files against the tokenizer libraries' output on unsplit texts."""

import hashlib
import io
import json
import random
import weakref
import zlib
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tallydesk.llm import bpe, pieces
from tallydesk.llm.arrays import rebatch_by_bytes
from tallydesk.llm.backtracking import BacktrackingEncoder
from tallydesk.llm.pieces import PiecewiseEncoder
from tallydesk.llm.queries import (
    PIECE_VOCABULARY,
    WORD_VOCABULARY,
    bpe_digests,
    stored_tokens,
    token_counts,
)
from tallydesk.llm.seekable import DamagedFile, FrameReader, write_frames
from tallydesk.llm.token_counts import count_tokens
from tallydesk.llm.token_files import read_token_files, write_token_files
from tallydesk.llm.vocabularies import Vocabulary, library_encoder
from tallydesk.llm.worker_memory import turn_to
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_records,
    make_edge_case_records,
    generate_text,
    make_df_with_colliding_columns,
)
from tests.results import collect_dict, collect_rows

BYTE_VOCABULARY = "byte_bpe_50k.json"
FRAGMENTS = sorted(
    {
        *"".join(EDGE_CASE_TEXTS),
        *pieces.UNICODE_WHITESPACE,
        "<|endoftext|>",
        "'s",
        "the",
    }
)
PARTS = st.sampled_from('  \nat.,)"') | st.sampled_from(FRAGMENTS) | st.text(max_size=3)
TEXTS = st.lists(st.lists(PARTS).map("".join), min_size=1)


@cache
def library(name):
    """Return a function that encodes one unsplit text with the vocabulary's reference library."""
    if name == PIECE_VOCABULARY:
        return sentencepiece.SentencePieceProcessor(
            model_proto=Vocabulary.load(name).content
        ).encode
    return lambda text: tokenizer(name).encode(text, add_special_tokens=False).ids


@cache
def tokenizer(name):
    return tokenizers.Tokenizer.from_buffer(Vocabulary.load(name).content)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def pack_tokens(text):
    return np.array([*library(WORD_VOCABULARY)(text or ""), 1], "<u4").tobytes()


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY, PIECE_VOCABULARY])
@settings(deadline=None, database=None, max_examples=150)
@given(TEXTS)
def test_splitting_at_safe_boundaries_preserves_tokens(name, texts):
    encoder = library_encoder(Vocabulary.load(name))
    batch = pa.array(texts, pa.large_string())
    expected_ids = list(map(library(name), texts))
    assert encoder.separators == pieces.SEPARATOR_CHOICES[0]
    assert encoder.ids(batch).to_pylist() == expected_ids
    assert encoder.lengths(batch).tolist() == list(map(len, expected_ids))


def test_texts_are_not_split_without_safe_boundaries():
    encoder = PiecewiseEncoder(lambda texts: [[len(text)] for text in texts])
    assert encoder.ids(pa.array(["a b\nc"], pa.large_string())).to_pylist() == [[5]]


def test_does_not_split_inside_vocabulary_token():
    extended_tokenizer = tokenizers.Tokenizer.from_buffer(
        Vocabulary.load(BYTE_VOCABULARY).content
    )
    extended_tokenizer.add_tokens(["etc."])
    encoder = library_encoder(
        Vocabulary("extended.json", extended_tokenizer.to_str().encode())
    )
    assert encoder.separators == b" \n"
    assert encoder.lengths(pa.array(["etc."], pa.large_string())).tolist() == [1]


def test_full_cache_evicts_entries_and_returns_correct_results():
    piece_cache = pieces.PieceCache(
        lambda words: list(map(len, words)), pa.int32(), max_bytes=2_000
    )
    for seed in range(20):
        words = generate_text(seed % 7, 100).split()
        assert piece_cache(pa.array(words, pa.large_string())).to_pylist() == list(
            map(len, words)
        )
    assert len(piece_cache._pieces) < 200


def test_worker_caches_encoder_until_operator_changes():
    vocabulary = Vocabulary.load(PIECE_VOCABULARY)
    turn_to("counting")
    encoder_ref = weakref.ref(library_encoder(vocabulary))
    turn_to("counting")
    assert encoder_ref() is library_encoder(vocabulary)
    turn_to("something else")
    assert encoder_ref() is None


@pytest.mark.parametrize("arriving", [1, 3, 7])
def test_rebatch_by_bytes_is_independent_of_input_batch_size(arriving):
    texts = pa.array(["x" * size for size in (4, 6, 1, 30, 0, 9, 2)])
    batches = rebatch_by_bytes(
        (texts[start : start + arriving] for start in range(0, 7, arriving)), 10
    )
    assert list(map(len, batches)) == [2, 1, 1, 2, 1]


def test_rebatch_by_bytes_caps_row_count_for_empty_texts():
    assert list(map(len, rebatch_by_bytes([pa.array([""] * 7_000)] * 3, 10))) == [
        10_000,
        10_000,
        1_000,
    ]


def test_backtracking_matches_merging_by_rank_for_random_vocabularies():
    def merge_by_rank(tokens, merges):
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in merges
        ]:
            rank, pos = min(candidates)
            tokens[pos : pos + 2] = [2 + rank]
        return tokens

    rng = random.Random(4)
    for _ in range(150):
        token_strings, merges = ["0", "1"], []
        while len(merges) < 14:
            left, right = (
                min(rng.choices(range(len(token_strings)), k=2)) for _ in range(2)
            )
            if token_strings[left] + token_strings[right] not in token_strings:
                token_strings.append(token_strings[left] + token_strings[right])
                merges.append((left, right))
        encoder = BacktrackingEncoder("01", merges)
        for _ in range(30):
            word = "".join(rng.choices(token_strings, k=rng.randrange(1, 7)))
            assert encoder.encode(word) == merge_by_rank(list(map(int, word)), merges)


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
@settings(deadline=None, database=None, max_examples=150)
@given(TEXTS)
def test_bpe_encoder_and_decoder_match_reference_library(name, texts):
    vocabulary = Vocabulary.load(name)
    ids = bpe._get_encoder(vocabulary).ids(pa.array(texts, pa.large_string()))
    assert ids.to_pylist() == list(map(library(name), texts))
    decoded = [
        tokenizer(name).decode(row, skip_special_tokens=False)
        for row in ids.to_pylist()
    ]
    assert bpe._get_offset_table(vocabulary).decode(ids).to_pylist() == decoded


def test_bpe_digests(spark, corpus, sample_records):
    records = make_edge_case_records() + sample_records[100:250] + [(7, "ab" * 100_000)]
    encoded = [
        (doc_id, library(WORD_VOCABULARY)(text or "")) for doc_id, text in records
    ]
    decode = tokenizer(WORD_VOCABULARY).decode
    assert collect_rows(bpe_digests(spark, corpus(records))) == sort_records(
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    )


def test_byte_level_vocabulary_round_trips_text(spark):
    records = make_edge_case_records()
    vocabulary = Vocabulary.load(BYTE_VOCABULARY)
    encoded_df = bpe.encode_documents(
        make_df_with_colliding_columns(spark, records), vocabulary
    )
    invalid_ids_df = spark.createDataFrame(
        [(98, None), (99, [None, -5, 64, 10**6])], encoded_df.schema
    )
    expected = [
        *((doc_id, text or "") for doc_id, text in records),
        (98, ""),
        (99, "a"),
    ]
    assert collect_rows(
        bpe.decode_documents(encoded_df.union(invalid_ids_df), vocabulary)
    ) == sort_records(expected)


def test_rejects_unsupported_vocabulary(spark):
    tokenizer_config = json.loads(Vocabulary.load(BYTE_VOCABULARY).content)
    tokenizer_config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.encode_documents(
            make_df_with_colliding_columns(spark, []),
            Vocabulary("noisy.json", json.dumps(tokenizer_config).encode()),
        )


def test_token_counts(spark, corpus, sample_records):
    records = (
        make_edge_case_records()
        + sample_records[100:250]
        + [(7, " ".join("a" * 4_096)), (8, " ".join("a" * 4_097))]
    )
    expected_counts = (
        (doc_id, len((text or "").encode()), len(library(PIECE_VOCABULARY)(text or "")))
        for doc_id, text in records
    )
    assert collect_rows(token_counts(spark, corpus(records))) == sort_records(
        (*row, row[2] > 4_096) for row in expected_counts
    )


def test_count_tokens_with_json_vocabulary_and_colliding_columns(spark):
    counts_df = count_tokens(
        make_df_with_colliding_columns(spark, list(enumerate(EDGE_CASE_TEXTS))),
        Vocabulary.load(BYTE_VOCABULARY),
    )
    expected = [len(library(BYTE_VOCABULARY)(text)) for text in EDGE_CASE_TEXTS]
    assert collect_dict(counts_df, "doc_id", "n_tokens") == dict(enumerate(expected))


def test_stored_tokens_are_read_back_in_id_order(
    spark, corpus, configure, sample_records
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = [*dict(make_edge_case_records()).items(), *sample_records[250:100:-1]]
    ordered = [(doc_id, pack_tokens(text)) for doc_id, text in sort_records(records)]
    offsets = accumulate((len(tokens) // 4 for _, tokens in ordered), initial=0)
    assert collect_rows(stored_tokens(spark, corpus(records))) == [
        (doc_id, offset, len(tokens) // 4, zlib.crc32(tokens))
        for (doc_id, tokens), offset in zip(ordered, offsets, strict=False)
    ]


def test_stores_all_edge_case_rows_and_rejects_overwrite(spark, tmp_path):
    records = make_edge_case_records()
    folder = str(tmp_path / "with blank")
    write_args = (
        make_df_with_colliding_columns(spark, records),
        Vocabulary.load(WORD_VOCABULARY),
        folder,
    )
    manifest = write_token_files(*write_args, end_id=1, documents_per_file=4)
    assert max(collect_rows(manifest, "n_documents")) == (4,)
    Path(folder, "tokens-00000000-000000-failed.zst").write_bytes(
        b"left by an attempt that was cut off"
    )
    stored = collect_rows(read_token_files(spark, folder), "doc_id", "tokens")
    assert stored == sort_records(
        (doc_id, pack_tokens(text)) for doc_id, text in records
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*write_args, end_id=1)


def test_only_requested_frames_are_decompressed(spark, target):
    records = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(12)]
    manifest = write_token_files(
        make_df_with_colliding_columns(spark, records),
        Vocabulary.load(WORD_VOCABULARY),
        target,
        end_id=1,
    )
    # Deliberately corrupt the first frame.
    with Path(target, collect_rows(manifest, "file")[0][0]).open("r+b") as file:
        file.seek(30)
        file.write(b"\xff\x00\xff")
    requested_df = read_token_files(spark, target, [1, 9, 99])
    assert collect_dict(requested_df, "doc_id", "tokens") == {
        doc_id: pack_tokens(generate_text(doc_id, 50)) for doc_id in (1, 9)
    }
    with pytest.raises(Exception, match="DamagedFile"):
        read_token_files(spark, target, [0]).collect()


def test_file_is_zstandard_compatible_and_checksums_detect_corruption():
    contents = [random.Random(seed).randbytes(40) for seed in range(3)]
    file = io.BytesIO()
    write_frames(file, zip([5, 6, None], contents, strict=True), level=3)
    stored = file.getvalue()
    assert zstandard.ZstdDecompressor().stream_reader(
        stored, read_across_frames=True
    ).read() == b"".join(contents)
    assert FrameReader(file).doc_ids == [5, 6, None]
    # Both files are deliberately corrupted. Random bytes are stored uncompressed, so only the checksum detects the swap.
    with pytest.raises(DamagedFile, match="checksum"):
        FrameReader(io.BytesIO(stored.replace(contents[1], contents[0]))).tokens(1)
    with pytest.raises(DamagedFile):
        FrameReader(io.BytesIO(stored[:-3]))
