"""Integration tests for the corpus jobs: parity with the reference SQL, empty inputs and the CLI."""

import duckdb
import pytest

from tallydesk import sql_specs
from tallydesk.llm import corpus as corpus_tables
from tallydesk.llm.__main__ import main
from tallydesk.llm.queries import JOBS
from tests.results import assert_results_equal, collect_rows


@pytest.mark.parametrize("name", [name for name in JOBS if name in sql_specs.names()])
def test_result_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as connection:
        for table in corpus_tables.TABLE_SCHEMAS:
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(sql_specs.statement(name)).to_arrow_table()
    assert_results_equal(JOBS[name](spark, sample), expected)


@pytest.mark.parametrize("name", JOBS)
def test_empty_corpus_returns_no_rows(spark, corpus, name):
    assert JOBS[name](spark, corpus([])).collect() == []


def test_single_small_file_is_repartitioned_to_default_parallelism(
    spark, sample, sample_records, monkeypatch
):
    monkeypatch.setattr(corpus_tables, "SMALL_FILE_BYTES", range(2**30))
    docs = corpus_tables.read_table(spark, sample, "documents")
    assert (
        docs.selectExpr("spark_partition_id()").distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert collect_rows(docs, "doc_id", "text") == sorted(sample_records)


def test_cli_writes_job_result(spark, corpus, target):
    main(["token_counts", corpus([(1, "two words")]), target])
    assert collect_rows(spark.read.parquet(target)) == [(1, 9, 2, False)]
