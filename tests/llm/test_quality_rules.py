import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallydesk.functions.expressions import named_columns
from tallydesk.llm.corpus import read_table
from tallydesk.llm.quality_rules import calibrate, apply_quality_rules, measure_quality
from tallydesk.llm.queries import quality_verdicts
from tallydesk.llm.risk_control import (
    binomial_cdf,
    certify,
    clopper_pearson_upper_bound,
)
from tests.llm.corpora import (
    sort_records,
    make_edge_case_records,
    generate_text,
    make_df_with_colliding_columns,
)
from tests.results import collect_dict, collect_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
        not failed,
        "",
    )


def test_metrics_match_brute_force_and_only_base_rules_apply_without_labels(
    spark, corpus, sample_records
):
    rng = random.Random(8)
    records = make_edge_case_records() + sample_records[100:300]
    parts = ["a", "A", "é#", " ", " ", "\n", "\x0b"]
    records += [
        (doc_id, "".join(rng.choices(parts, k=200))) for doc_id in range(300, 400)
    ]
    records += [(400, generate_text(1, 49)), (401, generate_text(1, 50))]
    records += [
        (
            400 + filler_words,
            f"{generate_text(1, 15)} {generate_text(2, filler_words)} {generate_text(1, 15)}",
        )
        for filler_words in (29, 30)
    ]
    expected = sort_records(
        (doc_id, *brute_force(text or "")) for doc_id, text in records
    )
    assert collect_rows(quality_verdicts(spark, corpus(records))) == expected


def test_drops_low_quality_and_keeps_high_quality_holdout_documents(spark, sample):
    metrics_df = measure_quality(read_table(spark, sample, "documents"))
    labels_df = read_table(spark, sample, "labels")
    verdicts_df = apply_quality_rules(
        metrics_df, calibrate(metrics_df, labels_df.where("doc_id % 4 > 0"))
    )
    holdout_df = verdicts_df.where("NOT base_failed AND doc_id % 4 = 0").join(
        labels_df, "doc_id"
    )
    pass_rates = collect_dict(
        holdout_df.groupBy("quality").agg(*named_columns(share="avg(int(kept))")),
        "quality",
        "share",
    )
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.2


def test_relaxes_thresholds_for_stratum_prone_to_false_rejections(spark):
    rng = random.Random(9)
    records = []
    strata = []
    labels = []
    document_specs = [
        ("prose", 1, 500, (0, 5)),
        ("prose", 0, 900, (30, 90)),
        ("code", 1, 400, (20, 60)),
    ]
    for stratum, quality, count, symbol_range in document_specs:
        for doc_id in range(len(records), len(records) + count):
            records.append(
                (doc_id, generate_text(doc_id, 60) + "#" * rng.randrange(*symbol_range))
            )
            strata.append(stratum)
            labels.append((doc_id, quality))
    docs = make_df_with_colliding_columns(
        spark, records + records[:1], source=[*strata, None]
    )
    invalid_labels = [(None, 1), (0, None), (1, 0), labels[2]]
    metrics_df = measure_quality(docs, stratum="source")
    calibration = calibrate(
        metrics_df,
        spark.createDataFrame(labels + invalid_labels, "doc_id BIGINT, quality INT"),
    )
    keep_mask = np.array(
        [
            kept
            for _, kept in collect_rows(
                apply_quality_rules(metrics_df, calibration), "doc_id", "kept"
            )
        ]
    )
    assert (
        keep_mask[:501].all()
        and not keep_mask[501:1401].any()
        and keep_mask[1401:].mean() >= 0.95
    )
    leniency = collect_dict(calibration.certificates, "stratum", "leniency")
    assert leniency["code"] > leniency["prose"] == 0
    assert max(collect_rows(calibration.certificates, "risk_bound")) <= (0.05,)


def test_risk_bound_holds_jointly_across_strata_and_small_strata_reject_nothing(spark):
    """Severities are uniform from 1 to 100, so a leniency of 90 has a true risk of exactly 0.1."""
    rng = np.random.default_rng(10)
    histogram = [("small", 0, 20)] + [
        (str(stratum), severity, int(count))
        for stratum in range(200)
        for severity, count in enumerate(rng.multinomial(3_000, [0.01] * 100), 1)
    ]
    histogram_df = spark.createDataFrame(
        histogram, "stratum STRING, severity BIGINT, count BIGINT"
    )
    leniency = collect_dict(
        certify(histogram_df, 100, max_risk=0.0999, error_probability=0.05),
        "stratum",
        "leniency",
    )
    assert leniency.pop("small") == 100
    assert 90 < min(leniency.values()) <= max(leniency.values()) <= 95


@pytest.mark.parametrize("events", [0, 3, 10, 11, 40, 200])
def test_binomial_cdf_matches_exact_sum(events):
    expected = sum(
        math.comb(200, count) * 0.05**count * 0.95 ** (200 - count)
        for count in range(events + 1)
    )
    assert binomial_cdf(events, 200, 0.05) == pytest.approx(expected, rel=1e-9)


def test_upper_bound_matches_closed_form_for_zero_events():
    assert clopper_pearson_upper_bound(0, 300, 0.01) == pytest.approx(
        1 - 0.01 ** (1 / 300)
    )
