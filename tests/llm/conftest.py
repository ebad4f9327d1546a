"""Corpus fixtures for end-to-end query tests."""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import Document


@pytest.fixture
def corpus(tmp_path):
    """Return a function that writes documents and benchmark items to a per-test directory and returns its path."""

    def write_corpus(
        records: Iterable[Document],
        benchmark: Iterable[Document] = (),
        lang: str | None = "xx",
    ) -> str:
        tables = {
            "documents": (
                [(doc_id, text, lang, None, None) for doc_id, text in records],
                {
                    "doc_id": "int64",
                    "text": "string",
                    "lang": "string",
                    "source": "string",
                    "n_chars": "int64",
                },
            ),
            "benchmark": (list(benchmark), {"item_id": "int64", "text": "string"}),
            "labels": ([], {"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
        }
        for name, (rows, schema) in tables.items():
            batch = pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
            pq.write_table(pa.table(batch), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_corpus


@pytest.fixture(scope="session")
def sample_records(sample) -> list[Document]:
    table = pq.read_table(f"{sample}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
