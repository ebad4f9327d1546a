"""Read and write a tokenized corpus as a folder of seekable Zstandard files.

Tasks write directly to the folder, using file names unique to each attempt. Spark commits the Parquet
``manifest`` table, which lists only files from successful attempts, so an executor failure never exposes
duplicate or truncated documents to readers. The folder can be on any file system accessible to both
Spark and Arrow.
"""

from collections import deque
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, islice
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.arrays import rebatch_by_bytes
from tallydesk.llm.pieces import TEXT_BATCH_BYTES
from tallydesk.llm.seekable import TOKEN_DTYPE, FrameReader, write_frames
from tallydesk.llm.tasks import prepare_python_workers
from tallydesk.llm.vocabularies import Vocabulary, library_encoder
from tallydesk.llm.worker_memory import turn_to
from tallydesk.sources.files import SharedPath

MANIFEST_SCHEMA = (
    "file STRING, first_id BIGINT, last_id BIGINT, n_documents BIGINT, n_tokens BIGINT"
)
DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, tokens BINARY"
WRITE_BUFFER_BYTES = 2**20
READ_BATCH_TOKENS = 2**20


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    *,
    end_id: int,
    level: int = 3,
    documents_per_file: int = 200_000,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and write them to a new folder in ascending id order.

    Returns the manifest; sorting its files by name gives the document order. The only shuffle sorts the texts
    before tokenization, because they are smaller than their token ids.

    Every row becomes a frame, including duplicates. Ties on id are broken by text hash, and null ids sort
    last. Null or empty text encodes to just ``end_id``, and a frame holds up to 2^30 tokens. Other columns are
    ignored. Empty input produces an empty manifest. An existing manifest is never overwritten.
    """
    spark = docs.sparkSession
    prepare_python_workers(spark)
    uri = SharedPath(spark, folder).qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(uri)
        filesystem.create_dir(path)
        documents = _tokenize_batches(batches, vocabulary, end_id)
        for file_index, first_doc in enumerate(documents):
            file_name = f"tokens-{TaskContext.get().partitionId():08}-{file_index:06}-{uuid4().hex}.zst"
            with filesystem.open_output_stream(
                f"{path}/{file_name}", compression=None, buffer_size=WRITE_BUFFER_BYTES
            ) as file:
                write_frames(
                    file,
                    chain([first_doc], islice(documents, documents_per_file - 1)),
                    level,
                )
            with filesystem.open_input_file(f"{path}/{file_name}") as file:
                yield _build_manifest_entry(file_name, FrameReader(file))

    texts_df = docs.selectExpr("doc_id", "coalesce(make_valid_utf8(text), '') AS text")
    sorted_df = texts_df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per token file with its name, id range, document count and token count."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the global token stream, and packed ``tokens``.

    If ``doc_ids`` is given, files are pruned by id range and only the matching frames are decompressed.
    A frame checksum mismatch fails the job.
    """
    prepare_python_workers(spark)
    uri = SharedPath(spark, folder).qualified()
    requested_ids = None if doc_ids is None else frozenset(doc_ids)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _read_frames(
                    FrameReader(file), entry["start"], requested_ids
                )

    # The unpartitioned window is cheap because the manifest has only one row per file.
    offset_expr = "sum(n_tokens) OVER (ORDER BY file) - n_tokens"
    manifest_df = read_manifest(spark, folder).selectExpr(
        "*", f"{offset_expr} AS start"
    )
    if requested_ids is not None:
        ids_expr = f"CAST(array({', '.join(f'{doc_id:d}L' for doc_id in requested_ids)}) AS ARRAY<BIGINT>)"
        manifest_df = manifest_df.where(
            f"exists({ids_expr}, id -> id >= first_id AND id <= last_id)"
        )
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, DOCUMENT_SCHEMA
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[tuple[int | None, bytes]]:
    turn_to(__name__)
    encoder = library_encoder(vocabulary)
    end_bytes = np.array(end_id, TOKEN_DTYPE).tobytes()
    doc_ids: deque[int | None] = deque()

    def enqueue_ids_and_get_texts(batch: pa.RecordBatch) -> pa.Array:
        doc_ids.extend(batch["doc_id"].to_pylist())
        return batch["text"]

    for texts in rebatch_by_bytes(
        map(enqueue_ids_and_get_texts, batches), TEXT_BATCH_BYTES
    ):
        for token_ids in encoder.ids(texts).to_numpy(zero_copy_only=False):
            yield doc_ids.popleft(), token_ids.astype(TOKEN_DTYPE).tobytes() + end_bytes


def _build_manifest_entry(file_name: str, reader: FrameReader) -> pa.RecordBatch:
    doc_ids = [doc_id for doc_id in reader.doc_ids if doc_id is not None] or [None]
    stats = {
        "first_id": doc_ids[0],
        "last_id": doc_ids[-1],
        "n_documents": len(reader.doc_ids),
        "n_tokens": reader.tokens_before[-1],
    }
    return pa.record_batch(
        {"file": [file_name]}
        | {key: pa.array([value], pa.int64()) for key, value in stats.items()}
    )


def _read_frames(
    reader: FrameReader, token_offset: int, requested_ids: frozenset[int] | None
) -> Iterator[pa.RecordBatch]:
    frames = np.flatnonzero(
        [requested_ids is None or doc_id in requested_ids for doc_id in reader.doc_ids]
    )
    batch_ids = reader.tokens_before[frames] // READ_BATCH_TOKENS
    for batch in np.split(frames, np.flatnonzero(np.diff(batch_ids)) + 1):
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    [reader.doc_ids[frame] for frame in batch], pa.int64()
                ),
                "start": token_offset + reader.tokens_before[batch],
                "tokens": pa.array(
                    [reader.tokens(frame) for frame in batch], pa.binary()
                ),
            }
        )
