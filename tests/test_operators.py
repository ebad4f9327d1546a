"""Tests that compare the generic operators with brute-force implementations and check their query plans."""

from datetime import date
from random import Random

import pytest

from tallydesk import settings
from tallydesk.operators import joins, sequences
from tallydesk.operators.components import connected_components
from tallydesk.operators.joins import fan_out_join, distinct_join_keys, join_dimension
from tallydesk.operators.periods import explode_periods
from tallydesk.operators.ranking import with_rank
from tallydesk.operators.sequences import (
    Sequences,
    first_after,
    first_before,
    greatest_before,
    last_before,
    total_before,
)
from tallydesk.operators.versions import first_per_key
from tests.results import get_executed_plan, collect_dict, collect_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_share(df) -> float:
    sizes = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS p")
        .groupBy("p")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_first_per_key_deduplicates_before_shuffle(spark):
    deduplicated_df = first_per_key(
        spark.range(1000).selectExpr("id % 2 AS key", "id"), ["key"], "id DESC"
    )
    assert collect_rows(deduplicated_df) == [(0, 998), (1, 999)]
    assert "row_number(), 1, Partial" in get_executed_plan(deduplicated_df)


def test_join_dimension_does_not_drop_or_duplicate_fact_rows(spark):
    fact_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, fact int"
    )
    dim_df = spark.createDataFrame(
        [("a", "x"), ("a", "x"), (None, "y")], "key string, label string"
    )
    assert collect_dict(join_dimension(fact_df, dim_df, "key"), "fact", "label") == {
        1: "x",
        2: "x",
        3: None,
        4: None,
    }


def test_join_dimension_uses_skew_join_between_operations_on_same_key(spark, configure):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 997) AS key", "xxhash64(id) AS x"
    )
    dim_df = first_per_key(
        spark.range(2000).selectExpr("id % 997 AS key", "id AS label"), ["key"], "label"
    )
    aggregated_df = (
        join_dimension(fact_df, dim_df, "key").groupBy("key", "label").max("x")
    )
    assert "skew=true" in get_executed_plan(aggregated_df)


def test_join_keys_are_broadcast_only_below_size_threshold(
    spark, configure, monkeypatch
):
    configure(NO_BROADCAST)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", 1000)
    for count, is_broadcast in ((10, True), (100, False)):
        matched_df = spark.range(500).join(
            distinct_join_keys(spark.range(count), "id"), "id", "semi"
        )
        assert ("Broadcast" in get_executed_plan(matched_df)) == is_broadcast
        assert matched_df.count() == count


def test_fan_out_join_matches_inner_join_and_distributes_hot_key(spark, configure):
    configure(NO_BROADCAST | NO_COALESCING)
    requests_df = spark.range(4000).selectExpr(
        "id AS request", "IF(id < 3900, 0, id % 50) AS key"
    )
    cells_df = spark.range(120).selectExpr("id % 40 AS key", "id AS cell")
    joined_df = fan_out_join(requests_df, cells_df, ["key"])
    assert collect_rows(joined_df) == collect_rows(requests_df.join(cells_df, "key"))
    assert largest_partition_share(joined_df) < 0.3


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("within", [(), ("team",)])
def test_with_rank_matches_brute_force(spark, descending, within):
    rng = Random(2)
    edge_cases = [None, 0.0, -0.0, 1e300, -1e300, 5e-324, 7.5, 7.5]
    values = edge_cases * 3 + [
        round(rng.lognormvariate(3, 3) * rng.choice([1, 1, -1]), 1) for _ in range(400)
    ]
    records = [(row_id, row_id % 3, value) for row_id, value in enumerate(values)]

    def sorts_before(other, value) -> bool:
        return other is not None and (
            value is None or (other > value if descending else other < value)
        )

    expected = {
        row_id: 1
        + sum(
            sorts_before(other, value)
            for _, other_team, other in records
            if other_team == team or not within
        )
        for row_id, team, value in records
    }
    df = spark.createDataFrame(records, "id int, team int, x double")
    assert (
        collect_dict(
            with_rank(df, "x", descending=descending, within=within), "id", "list_rank"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rows_per_key", "listed_keys"),
    [(1000, 10), (100, 10), (5, 2)],
    ids=["none sliced", "one sliced", "all sliced"],
)
def test_scan_matches_brute_force(
    spark, configure, monkeypatch, rows_per_key, listed_keys
):
    configure(
        NO_COALESCING
        | {
            settings.ROWS_PER_KEY_CONF: str(rows_per_key),
            "spark.sql.shuffle.partitions": "24",
        }
    )
    monkeypatch.setattr(sequences, "MAX_LISTED_KEYS", listed_keys)
    rng = Random(3)
    # The long run of nulls makes some slices entirely null.
    values = [
        None if 100 < position < 400 or position % 3 else rng.randrange(-99, 999)
        for position in range(600)
    ]
    records = [
        (rng.choice([0, rng.randrange(9)]), position, value)
        for position, value in enumerate(values)
    ]
    expected = []
    for key, position, value in records:
        preceding = [
            x for k, t, x in records if k == key and t < position and x is not None
        ]
        following = [
            x for k, t, x in records if k == key and t > position and x is not None
        ]
        first_last_max = (
            (preceding[0], preceding[-1], max(preceding))
            if preceding
            else (None, None, None)
        )
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding),
                *first_last_max,
                next(iter(following), None),
            )
        )

    df = spark.createDataFrame(records, "key int, at int, x int")
    key_sequences = Sequences.sized_on(df, "key")
    assert (key_sequences.crowded is None) == (rows_per_key == 1000)
    aggregates = (total_before, first_before, last_before, greatest_before, first_after)
    result_df = key_sequences.scan(
        df, ["at"], **{aggregate.__name__: aggregate("x") for aggregate in aggregates}
    )
    assert collect_rows(result_df) == sorted(expected)


def test_scan_distributes_single_hot_key_across_partitions(spark, configure):
    configure(NO_COALESCING | {"spark.sql.shuffle.partitions": "32"})
    df = spark.range(200_000).selectExpr("id DIV 200000 AS key", "id")
    result_df = Sequences.sized_on(df, "key").scan(
        df, ["id"], earlier=total_before("1")
    )
    assert result_df.where("earlier = id").count() == 200_000
    assert largest_partition_share(result_df.where("earlier = id")) < 0.06


def test_evenly_distributed_large_keys_are_not_sliced(spark):
    df = spark.range(16 * 120_000).selectExpr("id % 16 AS key")
    assert Sequences.sized_on(df, "key").crowded is None


def test_explode_periods_emits_periods_ending_within_interval(spark):
    intervals_df = spark.createDataFrame(
        [
            ("closed", date(2025, 1, 31), date(2025, 3, 1)),
            ("within a month", date(2025, 1, 2), date(2025, 1, 30)),
            ("reversed", date(2025, 3, 1), date(2025, 1, 1)),
            ("open", date(2025, 3, 15), None),
            ("too late", date(2025, 5, 1), None),
        ],
        "name string, begins date, ends date",
    )
    months_df = explode_periods(
        intervals_df,
        "month",
        "month",
        start="begins",
        stop="ends",
        through=date(2025, 4, 10),
    )
    covered_months = [
        (name, month_start.month)
        for name, month_start in collect_rows(months_df, "name", "month")
    ]
    assert covered_months == [("closed", 1), ("closed", 2), ("open", 3), ("open", 4)]


def _make_shuffled_chain() -> list[tuple[int, int]]:
    nodes = Random(4).sample(range(300), 300)
    return list(zip(nodes, nodes[1:], strict=False))


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(1, 1), (2, 3), (3, 2)],
        [(node, node + 1) for node in range(200)],
        _make_shuffled_chain(),
        [(node, 500) for node in range(1000)],
        [
            (Random(node).randrange(400), Random(-node - 999).randrange(400))
            for node in range(220)
        ],
    ],
    ids=[
        "no links",
        "loop and repeat",
        "sorted chain",
        "shuffled chain",
        "hub",
        "sparse",
    ],
)
def test_connected_components_match_brute_force(spark, links):
    components = {node: {node} for link in links for node in link}
    for left, right in links:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert (
        collect_dict(
            connected_components(spark.createDataFrame(links, "a int, b int")),
            "node",
            "root",
        )
        == expected
    )
