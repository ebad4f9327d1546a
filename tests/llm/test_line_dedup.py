import os
import random

from tallydesk.llm.corpus import BROADCAST_ROWS_CONF
from tallydesk.llm.line_dedup import dedup_lines, drop_repeated_lines
from tallydesk.llm.suffix_array import build_suffix_array
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    make_documents_df,
    sort_records,
    make_edge_case_records,
    generate_text,
    make_df_with_colliding_columns,
)
from tests.results import get_executed_plan, collect_rows


def brute_force(records, min_chars):
    """At each line, remove the longest previously seen run of lines if it spans at least `min_chars` characters."""
    seen = set()
    for doc_id, text in sorted(records):
        lines, removed = tuple(text.split("\n")), set()
        for start in range(len(lines)):
            runs = [lines[start:end] for end in range(start + 1, len(lines) + 1)]
            longest = max((run for run in runs if run in seen), key=len, default=())
            if sum(len(line) + 1 for line in longest) >= min_chars:
                removed.update(range(start, start + len(longest)))
            seen.update(runs)
        yield doc_id, "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed
        ), len(lines), len(removed)


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(1)
    sequences = [
        [0] * 13,
        *([rng.randrange(2) for _ in range(rng.randrange(1, 14))] for _ in range(30)),
    ]
    elements = [
        (doc, 0, pos, symbol)
        for doc, symbols in enumerate(sequences)
        for pos, symbol in enumerate(symbols)
    ]
    suffix_array_df = build_suffix_array(
        spark.createDataFrame(
            elements, "doc INT, segment INT, position INT, symbol BIGINT"
        ),
        13,
    )
    suffixes = sorted((sequences[doc][pos:], doc, pos) for doc, _, pos, _ in elements)
    previous_suffixes = [[], *(suffix for suffix, _, _ in suffixes)]
    assert collect_rows(suffix_array_df, "slot", "doc", "position", "lcp") == [
        (slot, doc, pos, len(os.path.commonprefix([suffix, previous_suffixes[slot]])))
        for slot, (suffix, doc, pos) in enumerate(suffixes)
    ]


def test_matches_brute_force_with_broadcast_disabled(spark, configure):
    configure(
        {
            BROADCAST_ROWS_CONF: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(2)
    common_lines = ["", "a", "bb", "ccc", "déjà", "a longer line", "e"]

    def generate_line():
        return (
            rng.choice(common_lines)
            if rng.random() < 0.9
            else generate_text(rng.randrange(10**6), 2)
        )

    records = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randrange(1, 25))))
        for doc_id in range(150)
    ]
    records += [(150 + copy, records[7][1]) for copy in range(60)] + [
        (300, "\n" * 90),
        (301, "a\nbb\n" * 70),
    ]
    rng.shuffle(records)
    result = dedup_lines(make_documents_df(spark, records), min_chars=12)
    assert collect_rows(result.select("document.*", "n_lines", "n_removed")) == list(
        brute_force(records, 12)
    )
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Python", "Pandas", "Arrow", "Broadcast")
    )


def test_removes_entire_duplicate_runs_and_keeps_short_repeats(spark):
    passage = ["Note:", "x" * 49, "Bye."]
    texts = [
        [generate_text(1, 9), *passage, "y" * 48],
        [
            *passage,
            generate_text(2, 9),
            "Note:",
            generate_text(3, 9),
            "x" * 49,
            generate_text(4, 9),
            "y" * 48,
        ],
    ]
    result = dedup_lines(make_documents_df(spark, enumerate(map("\n".join, texts))))
    assert collect_rows(result, "n_removed", "removed_runs") == [
        (0, []),
        (4, [{"start": 0, "end": 3}, {"start": 6, "end": 7}]),
    ]


def test_keeps_edge_case_rows_and_drops_fully_duplicated_documents(spark):
    records = make_edge_case_records()
    expected = [
        (*record, *COLLIDING_COLUMNS)
        for record in records
        if record not in records[2:4]
    ]
    assert collect_rows(
        drop_repeated_lines(make_df_with_colliding_columns(spark, records))
    ) == sort_records(expected)


def test_handles_long_document_with_many_duplicate_runs(spark):
    unique_lines = [str(number) for number in range(60_000)]
    docs = make_documents_df(
        spark, [(1, "x" * 50), (2, f"\n{'x' * 50}\n".join(unique_lines))]
    )
    assert collect_rows(drop_repeated_lines(docs)) == [
        (1, "x" * 50),
        (2, "\n".join(unique_lines)),
    ]
