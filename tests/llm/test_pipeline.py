"""End-to-end tests of the corpus pipeline on synthetic documents."""

import corpus_pipeline
from tallydesk.sources.scratch import materialize
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    make_edge_case_records,
    generate_text,
    make_df_with_colliding_columns,
)
from tests.results import collect_rows


def test_each_stage_removes_only_expected_documents(spark, corpus):
    passage = generate_text(60, 55)
    benchmark_text = generate_text(61, 30)
    stage_cases = [
        (100, f"{generate_text(62, 80)}\n{passage}"),
        (101, f"{passage}\n{generate_text(63, 80)}"),
        (102, generate_text(64, 200)),
        (103, generate_text(64, 199)),
        (104, f"{generate_text(65, 80)} {benchmark_text}"),
        (105, "12 34 56"),
    ]
    records = make_edge_case_records() + stage_cases
    folder = corpus([], benchmark=[(1, benchmark_text)])
    docs = make_df_with_colliding_columns(
        spark, records, lang=[None, *["xx"] * (len(records) - 1)]
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    *filters, (_, encode) = corpus_pipeline.STAGES
    removed_ids = {}
    for name, stage in filters:
        filtered_df = materialize(stage(spark, docs, folder))
        assert filtered_df.dtypes == docs.dtypes
        removed_ids[name] = [
            doc_id
            for (doc_id,) in collect_rows(
                docs.select("doc_id").exceptAll(filtered_df.select("doc_id"))
            )
        ]
        docs = filtered_df
    assert removed_ids == {
        "language_id": [3, 4, 10, 11, 105, None],
        "line_dedup": [2, None],
        "near_dedup": [1, 103],
        "decontamination": [104],
    }
    assert collect_rows(docs.where("doc_id = 101")) == [
        (
            101,
            generate_text(63, 80),
            *COLLIDING_COLUMNS,
            "xx",
            len(generate_text(63, 80)),
        )
    ]
    encoded = encode(spark, docs, folder).toArrow()
    assert collect_rows(encoded, "doc_id") == collect_rows(docs, "doc_id")
    assert all(
        count == len(ids) > 0 for count, ids in collect_rows(encoded, "n_tokens", "ids")
    )


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).collect() == []
