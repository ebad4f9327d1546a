"""All credentials in this file are fake test data."""

import hashlib
import math
import random
import re
import string

import pytest

from tallydesk.llm.corpus import read_table
from tallydesk.llm.queries import secret_spans
from tallydesk.llm.secret_scan import (
    NUM_STATES,
    generate_training_samples,
    scan_secrets,
    train_randomness_model,
)
from tests.llm.corpora import (
    make_documents_df,
    sort_records,
    make_edge_case_records,
    make_df_with_colliding_columns,
)
from tests.results import get_executed_plan, collect_dict, collect_rows

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def brute_force(text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(rank == pattern_index for _, rank, _ in spans) for pattern_index in range(3)
    ]
    return (
        *counts,
        hashlib.sha256(",".join(span for _, _, span in spans).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_randomness_model(
        generate_training_samples(
            read_table(spark, sample, "documents"), max_documents=150
        )
    )


def test_base_spans_match_reference_regexes_and_appear_in_output(spark, corpus):
    rng = random.Random(5)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "AKIA",
        "0123abcd",
        "EXAMPLE",
        "😀é",
        ": ",
        *"=\"' \n",
    ]
    records = make_edge_case_records() + [
        (doc_id, "".join(rng.choices(parts, k=60))) for doc_id in range(100, 400)
    ]
    records += [
        (400, "token=secret: abcdefghijklmnop"),
        (
            401,
            f"😀 token='{'a' * 16}' passwd={'x' * 11} passwd={'x' * 12} {'f' * 15} AKIA{'X' * 13} AKIA{'X' * 14}",
        ),
        (402, "é 0123456789abcdef" * 20_000),
    ]
    result = secret_spans(spark, corpus(records)).toArrow()
    assert collect_rows(result.drop_columns("spans")) == sort_records(
        (doc_id, *brute_force(text)) for doc_id, text in records
    )
    for digest, spans in collect_rows(result, "base_sha256", "spans"):
        base_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("random")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == digest


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, corpus
):
    # These credentials are fake test data.
    cases = [
        (f"token={'x' * 12}", (1, 0, 0), "assign:0:18"),
        (f"password = {'x' * 11}", (0, 0, 0), ""),
        (f"😀é 'Api_Key' : '{'x' * 12}'", (1, 0, 0), "assign:4:28"),
        (
            f"secret={'f' * 16} passwd=AKIA{'X' * 14}",
            (2, 1, 1),
            "assign:0:23,hex:7:23,assign:24:49,access:31:49",
        ),
    ]
    result = secret_spans(spark, corpus(enumerate(text for text, _, _ in cases)))
    assert collect_rows(result) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]


def test_evidence_is_log_likelihood_ratio_of_smoothed_markov_chains(spark):
    samples = [
        ("ab", True),
        ("aa", False),
        ("aa", False),
        (None, True),
        ("bb", None),
        ("", False),
    ]
    fitted_model = train_randomness_model(
        spark.createDataFrame(samples, "value STRING, is_random BOOLEAN")
    )
    total_pseudocount = NUM_STATES / 2
    expected = math.log(
        (1.5 / (1 + total_pseudocount)) ** 2
        / (2.5 / (2 + total_pseudocount) * 0.5 / (2 + total_pseudocount))
    )
    assert spark.sql(f"SELECT {fitted_model.evidence("'ab'")}").first()[
        0
    ] == pytest.approx(expected, abs=2e-3)


def test_detects_unseen_keys_with_low_false_positive_rate(spark, model, sample_records):
    rng = random.Random(6)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
    ]
    secret_records = [
        (-index, f"é {''.join(rng.choices(rng.choice(alphabets), k=32))}.")
        for index in range(1, 201)
    ]
    clean_records = [
        (doc_id, text)
        for doc_id, text in sample_records
        if not re.search("[0-9]", text)
    ]
    detections = collect_dict(
        scan_secrets(
            make_df_with_colliding_columns(spark, secret_records + clean_records), model
        ),
        "doc_id",
        "secrets",
    )
    assert (
        sum(
            detections[doc_id] == [{"kind": "random", "start": 2, "end": 34}]
            for doc_id, _ in secret_records
        )
        >= 196
    )
    assert (
        sum(bool(detections[doc_id]) for doc_id, _ in clean_records)
        <= len(clean_records) / 200
    )


def test_scan_avoids_udfs_shuffles_and_duplicating_base_spans(spark, model):
    key = "q8Zk3Jw0XvB7mYp2Lr9D"
    result = scan_secrets(
        make_documents_df(spark, [(1, f"token={key}.{key} {key}")]), model
    )
    assert [tuple(span.values()) for span in collect_rows(result)[0][1]] == [
        ("assign", 0, 47),
        ("random", 48, 68),
    ]
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Python", "Pandas", "Arrow", "Exchange")
    )
