import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.llm.best_fit import FreeSpaceTree, pack, find_min_capacity
from tallydesk.llm.queries import shard_slots
from tallydesk.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    make_documents_df,
    sort_records,
    make_edge_case_records,
    make_df_with_colliding_columns,
)
from tests.results import collect_dict, collect_rows

SIZES = st.lists(st.integers(1, 40), max_size=120).map(
    lambda sizes: sorted(sizes, reverse=True)
)


def naive_best_fit(sizes, capacity):
    free_space = []
    for size in sizes:
        _, best_bin = min(
            ((space, index) for index, space in enumerate(free_space) if space >= size),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (best_bin == len(free_space))
        free_space[best_bin] -= size
        yield best_bin


def check_and_get_shard_sizes(result):
    """Return each shard's size in bytes, asserting that its slots are contiguous and ordered by document ID."""
    shards = defaultdict(list)
    for shard, *assignment in collect_rows(result, "shard", "slot", "doc_id", "size"):
        shards[shard].append(assignment)
    for assignments in shards.values():
        assert [slot for slot, _, _ in assignments] == list(range(len(assignments)))
        assert [(doc_id,) for _, doc_id, _ in assignments] == sort_records(
            (doc_id,) for _, doc_id, _ in assignments
        )
    return [sum(size for _, _, size in shards[shard]) for shard in range(len(shards))]


@settings(deadline=None, database=None, max_examples=300)
@given(SIZES, st.integers(1, 90))
def test_run_length_packing_matches_naive_best_fit(sizes, capacity):
    plan = pack(Counter(sizes).items(), capacity)
    assert [step.bin for step in plan for _ in range(step.first, step.end)] == list(
        naive_best_fit(sizes, capacity)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(SIZES, st.integers(1, 9))
def test_min_capacity_fits_items_within_bin_limit(sizes, num_bins):
    capacity = find_min_capacity(list(Counter(sizes).items()), num_bins)
    assert max(naive_best_fit(sizes, capacity), default=0) < num_bins
    assert capacity <= sum(sizes) / num_bins + max(sizes, default=1)


def test_free_space_tree_stays_balanced():
    tree = FreeSpaceTree()
    for free_space in range(4_000):
        tree.add(free_space, free_space)
    assert [tree.pop_tightest(1_000)[0] for _ in range(2_000)] == list(
        range(1_000, 3_000)
    )
    assert tree.height <= 15 and tree.pop_tightest(4_000) is None


def test_eight_shards_are_balanced_and_colocate_duplicates(
    spark, sample, sample_records, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = shard_slots(spark, sample).toArrow()
    sizes = check_and_get_shard_sizes(result)
    shards = collect_dict(result, "doc_id", "shard")
    assert len(sizes) == 8 and max(sizes) <= 1.001 * min(sizes)
    assert len({(text, shards[doc_id]) for doc_id, text in sample_records}) == len(
        set(dict(sample_records).values())
    )
    assert set(collect_rows(result, "law", "grown_shard")) == {("bytes", None)}


def test_oversized_group_gets_own_shard_and_other_shards_are_balanced(spark):
    records = [
        (doc_id, "copy" * 9 if doc_id % 3 == 0 else f"{doc_id:09}")
        for doc_id in range(90)
    ]
    assert check_and_get_shard_sizes(
        assign_shards(make_documents_df(spark, records), shards=4)
    ) == [30 * 37, 200, 200, 200]


def test_edge_case_rows_are_assigned_and_written(spark, target):
    records = make_edge_case_records()
    docs = make_df_with_colliding_columns(spark, records)
    result = assign_shards(docs, capacity=1_200).toArrow()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in records]
    expected = sort_records(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert collect_rows(result, "doc_id", "size", "text_crc32") == expected
    assert max(check_and_get_shard_sizes(result)[2:]) <= 1_200
    write_shards(docs, target, capacity=1_200)
    written = spark.read.parquet(target).select("document.*", "shard").toArrow()
    assert collect_rows(written, "doc_id", "shard") == collect_rows(
        result, "doc_id", "shard"
    )
    assert collect_rows(written.drop_columns("shard")) == sort_records(
        (*record, *COLLIDING_COLUMNS) for record in records
    )


@pytest.mark.parametrize("options", [{}, {"capacity": 5, "shards": 2}, {"shards": 0}])
def test_exactly_one_positive_limit_is_required(spark, options):
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_documents_df(spark, []), **options)
