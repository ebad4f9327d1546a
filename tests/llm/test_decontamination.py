import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.llm import decontamination
from tallydesk.llm.decontamination import (
    WORD_BYTES,
    drop_contaminated,
    find_contamination,
    winnow,
)
from tallydesk.llm.queries import benchmark_overlap
from tallydesk.llm.words import Words
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    make_documents_df,
    sort_records,
    make_edge_case_records,
    generate_text,
    make_df_with_colliding_columns,
)
from tests.results import collect_dict, collect_rows


def brute_force(records, items, window=13):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - window + 1, 1)):
                ngram_index[words[start : start + window]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in records:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(matched_positions), len(
            matched_ids
        ), digest, bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def make_items_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("filter_cells", [1, decontamination.MAX_FILTER_CELLS])
def test_overlap_matches_brute_force_even_with_saturated_filter(
    spark, corpus, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(1)

    def make_random_text(length):
        return " ".join(
            rng.choices(["a", "B", "é", "7"], weights=[5, 3, 1, 1], k=length)
        )

    items = [
        *((length, make_random_text(length)) for length in range(5, 40)),
        (100, "a " * 20),
        (101, "Tab"),
        (102, "é ́a"),
    ]
    items += [
        (9, generate_text(1, 40)),
        (9, generate_text(1, 40)),
        (None, generate_text(4, 20)),
        (103, None),
        (104, "?!"),
    ]
    records = make_edge_case_records() + [(500, "a " * 400)]
    for doc_id in range(100, 260):
        excerpt = rng.choice(items[:35])[1].split()[rng.randrange(3) :][
            : rng.randrange(5, 30)
        ]
        records.append(
            (
                doc_id,
                f"{make_random_text(rng.randrange(30))} {',\n'.join(excerpt)} {make_random_text(rng.randrange(30))}",
            )
        )
    assert collect_rows(
        benchmark_overlap(spark, corpus(records, items))
    ) == sort_records(brute_force(records, items))


def test_matched_spans_and_contamination_threshold(spark):
    item_words = generate_text(1, 30).split()
    records = [
        (1, " ".join([generate_text(2, 247), *item_words[:13]])),
        (2, " ".join([generate_text(2, 248), *item_words[:13]])),
        (3, " ".join(item_words[:12])),
        (4, " ".join([*item_words[:14], "gap", *item_words[10:], *item_words[:13]])),
        (None, None),
    ]
    docs = make_df_with_colliding_columns(spark, records)
    benchmark = make_items_df(spark, [(1, " ".join(item_words))])
    assert collect_dict(find_contamination(docs, benchmark), "doc_id", "spans") == {
        1: [{"start": 247, "end": 260}],
        2: [{"start": 248, "end": 261}],
        3: [],
        4: [{"start": 0, "end": 14}, {"start": 15, "end": 48}],
        None: [],
    }
    assert collect_rows(drop_contaminated(docs, benchmark)) == [
        (*records[index], *COLLIDING_COLUMNS) for index in (1, 2, 4)
    ]


def test_empty_benchmark_yields_no_contamination(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, "some words")]), make_items_df(spark, [])
    )
    assert collect_rows(result_df) == [(1, 2, 0, [], [], False)]


@settings(deadline=None, database=None)
@given(*(st.text("ab", min_size=size, max_size=size + 20) for size in (0, 13, 0)))
def test_texts_that_share_a_window_share_a_fingerprint(prefix, shared, suffix):
    def get_fingerprints(letters):
        return set(
            winnow(
                Words.split(
                    pa.array([" ".join(letters)], pa.large_string()), WORD_BYTES
                ),
                13,
                7,
            )[1]
        )

    assert get_fingerprints(shared) and get_fingerprints(shared) <= get_fingerprints(
        prefix + shared + suffix
    )


def test_winnowing_selects_about_a_quarter_of_positions():
    positions, _ = winnow(
        Words.split(
            pa.array([generate_text(1, 20_000)], pa.large_string()), WORD_BYTES
        ),
        13,
        7,
    )
    assert len(positions) == pytest.approx(5_000, rel=0.05)
