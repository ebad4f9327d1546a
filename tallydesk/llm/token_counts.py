"""Count tokens per document without transferring token ids out of the Python workers."""

import pyarrow as pa
from pyspark.sql import DataFrame

from tallydesk.functions.expressions import named_columns
from tallydesk.llm.pieces import TEXT_BATCH_BYTES
from tallydesk.llm.tasks import apply_text_udf
from tallydesk.llm.vocabularies import Vocabulary, library_encoder


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's UTF-8 size ``n_bytes`` and its ``n_tokens``, matching the tokenizer library exactly.

    An Arrow UDF receives batches balanced by byte size, splits the texts at safe boundaries, batch-encodes the
    chunks and returns only the counts. No shuffle is needed, and a long text is encoded in one piece only
    if it has no safe boundary.

    Null and empty texts have zero bytes and zero tokens. Rows are counted independently, regardless of id.
    Other columns are ignored. Empty input returns no rows.
    """

    def count_batch_tokens(texts: pa.LargeStringArray) -> pa.Array:
        return pa.array(library_encoder(vocabulary).lengths(texts))

    n_tokens = apply_text_udf(
        docs.sparkSession, count_batch_tokens, "BIGINT", TEXT_BATCH_BYTES
    )
    return docs.select(
        "doc_id",
        *named_columns(n_bytes="coalesce(octet_length(text), 0L)"),
        n_tokens.alias("n_tokens")
    )
