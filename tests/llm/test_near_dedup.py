import random
from itertools import combinations

import numpy as np
import pytest

from tallydesk.llm import minhash, remaining_links
from tallydesk.llm.corpus import BROADCAST_ROWS_CONF
from tallydesk.llm.minhash import Similarity, compute_signature
from tallydesk.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    WORDS,
    make_documents_df,
    sort_records,
    make_edge_case_records,
    generate_text,
    make_df_with_colliding_columns,
)
from tests.results import collect_rows

TRIGRAMS = Similarity(shingle_words=3, percent=85)


def brute_force(records, config):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        length = config.shingle_words
        return {
            tuple(words[pos : pos + length])
            for pos in range(max(len(words) - length + 1, bool(words)))
        }

    shingle_sets = [extract_shingles(text) for _, text in records]
    groups = [{index} for index in range(len(records))]
    for left, right in combinations(range(len(records)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        if intersection_size and 100 * intersection_size >= config.percent * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            merged = groups[left] | groups[right]
            for index in merged:
                groups[index] = merged
    for (doc_id, _), shingles, group in zip(records, shingle_sets, groups, strict=True):
        canonical_id = min(
            {records[index][0] for index in group} - {None}, default=None
        )
        yield doc_id, len(shingles), canonical_id, doc_id == canonical_id


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = rng.choice(WORDS)
    return " ".join(words)


def make_adversarial_corpus():
    """Build near-threshold clusters (one without its original), an edit chain, truncated copies and a shared passage."""
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_text(seed, 120), rng.randrange(6), rng)
        for seed in range(20, 32)
        for _ in range(8)
    ]
    texts += [apply_random_edits(generate_text(40, 60), 1, rng) for _ in range(70)]
    texts += [
        apply_random_edits(generate_text(41, 200), rng.randrange(8), rng)
        for _ in range(60)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 4, rng))
    texts += [generate_text(42, length) for length in (15, 19, 22, 50, 86, 102, 130)]
    texts += [
        f"{generate_text(43, 150)} {generate_text(seed, rng.randrange(8, 60))}"
        for seed in range(100, 160)
    ]
    texts += [
        "one",
        "ONE",
        "one two",
        "one\ttwo ",
        "one two one two one",
        "two one two one",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_matches_all_pairs_comparison(spark):
    records = make_adversarial_corpus() + make_edge_case_records()
    assert collect_rows(
        group_near_duplicates(make_df_with_colliding_columns(spark, records), TRIGRAMS)
    ) == sort_records(brute_force(records, TRIGRAMS))


def test_matches_brute_force_with_small_blocks_and_shuffle_joins(
    spark, configure, monkeypatch
):
    configure({BROADCAST_ROWS_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(remaining_links, "BLOCK_SETS", 3)
    records = make_adversarial_corpus()
    assert collect_rows(
        group_near_duplicates(make_documents_df(spark, records))
    ) == sort_records(brute_force(records, Similarity()))


def test_keeps_one_row_per_duplicate_group(spark):
    records = make_edge_case_records()
    expected = [(*record, *COLLIDING_COLUMNS) for record in records[:1] + records[4:]]
    assert collect_rows(
        drop_near_duplicates(make_df_with_colliding_columns(spark, records))
    ) == sort_records(expected)


def test_signature_values_are_minima_of_circularly_shifted_permutation():
    shingles = np.random.default_rng(1).integers(-(2**63), 2**63, 5_000)
    first_permutation, shifts = minhash._get_permutations(16)
    second_permutation = shifts[:, 0]
    positions = first_permutation[shingles % minhash.UNIVERSE_SIZE]
    assert all(
        np.array_equal(np.sort(table), np.arange(minhash.UNIVERSE_SIZE))
        for table in (first_permutation, second_permutation)
    )
    assert compute_signature(shingles, 16).tolist() == [
        np.roll(second_permutation, -shift)[positions].min() for shift in range(16)
    ]


def test_band_collision_rate_matches_theoretical_probability():
    rng, collisions = np.random.default_rng(2), []
    for _ in range(300):
        union = rng.integers(-(2**63), 2**63, 200)
        left, right = (
            compute_signature(shingles, 5 * TRIGRAMS.bands)
            for shingles in (union[:185], union[15:])
        )
        collisions.append((left == right).reshape(-1, 5).all(axis=1))
    assert np.mean(collisions) == pytest.approx(0.85**5, abs=0.02)
    assert np.any(collisions, axis=1).all()
