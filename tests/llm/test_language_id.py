import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydesk.llm import crf
from tallydesk.llm.corpus import read_table
from tallydesk.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tallydesk.llm.queries import IS_HOLDOUT, predicted_languages
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    make_documents_df,
    sort_records,
    make_edge_case_records,
    generate_text,
    make_df_with_colliding_columns,
)
from tests.results import assert_results_equal, collect_dict, collect_rows


@pytest.fixture(scope="module")
def docs(spark, sample):
    return read_table(spark, sample, "documents")


@pytest.fixture(scope="module")
def model(docs):
    return train_language_model(docs.where(f"NOT {IS_HOLDOUT}"))


@pytest.mark.parametrize("stickiness", [0, 12])
def test_forward_backward_matches_brute_force_enumeration(monkeypatch, stickiness):
    monkeypatch.setattr(crf, "LANE_LENGTH", 2)
    rng = np.random.default_rng(7)
    bounds = [0, 7, 7, 8, 13]
    scores = rng.normal(size=(3, 13))
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    marginals = np.zeros((3, 13))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        positions = np.arange(start, end)
        weights = np.exp(
            scores[paths, positions].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = crf.forward_backward(scores, transitions, np.array(bounds))
    assert posterior.marginals() == pytest.approx(marginals, abs=1e-5)
    assert posterior.expected_transitions() == pytest.approx(
        transition_counts, abs=1e-4
    )


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, docs, sample, tmp_path
):
    predicted = predicted_languages(spark, sample).toArrow()
    labels = collect_dict(docs, "doc_id", "lang")
    holdout = {
        doc_id: lang
        for doc_id, held_out, lang in collect_rows(
            predicted, "doc_id", "held_out", "lang_pred"
        )
        if held_out
    }
    assert holdout.keys() == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert np.mean([lang == labels[doc_id] for doc_id, lang in holdout.items()]) >= 0.97
    mislabelled_df = docs.withColumn("lang", F.expr(f"IF({IS_HOLDOUT}, 'xx', lang)"))
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_results_equal(predicted_languages(spark, str(tmp_path)), predicted)


def test_detects_language_boundaries_and_filters_mixed_documents(spark, docs, model):
    holdout_df = docs.where(
        rf"{IS_HOLDOUT} AND n_chars > 2000 AND text NOT RLIKE '[|#!0-9]'"
    )
    texts = collect_dict(
        holdout_df.groupBy("lang").agg(F.expr("min_by(text, doc_id) AS text")),
        "lang",
        "text",
    )
    mixed_text = " ".join(
        word for lang in ("de", "en", "fr") for word in texts[lang].split()[40:100]
    )
    records = [(1, mixed_text), (2, texts["es"]), (3, "12 + 3"), (4, None)]
    spans = collect_dict(
        identify_languages(make_documents_df(spark, records), model),
        "doc_id",
        "stretches",
    )[1]
    assert [span["lang"] for span in spans] == ["de", "en", "fr"]
    assert [span["end"] for span in spans] == pytest.approx([60, 120, 180], abs=2)
    assert collect_rows(
        filter_by_language_score(make_df_with_colliding_columns(spark, records), model)
    ) == [(*records[1], *COLLIDING_COLUMNS)]


def test_only_texts_without_letters_are_undetermined(spark, model):
    records = make_edge_case_records() + [(50, "1 + 2 = ３ 😀"), (51, "…ж")]
    result = collect_rows(
        identify_languages(make_df_with_colliding_columns(spark, records), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    expected = sort_records(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in records
    )
    assert (
        sort_records((doc_id, lang == "und") for doc_id, lang, _ in result) == expected
    )
    assert all(
        score == 0 if lang == "und" else 0.25 <= score <= 1 for _, lang, score in result
    )


def test_learns_rare_language_within_sampling_limits(spark):
    records = [
        *((doc_id, "lorem ipsum dolor " * 50) for doc_id in range(300)),
        (300, "1 жук жил"),
        (301, None),
        (302, "ab"),
    ]
    docs = make_documents_df(spark, records, lang=[*["la"] * 300, "ru", "xx", None])
    model = train_language_model(docs, max_documents=20, max_chars=100)
    assert model.languages == ["la", "ru"]
    assert (
        collect_dict(identify_languages(docs, model), "doc_id", "lang_pred")[300]
        == "ru"
    )


@pytest.mark.parametrize(("words", "copies"), [(60_000, 1), (200, 2_000)])
def test_training_is_robust_to_long_or_duplicated_mislabelled_text(
    spark, words, copies
):
    # Two synthetic languages that share their consonants.
    vowel_map = str.maketrans("aeiou", "äéïöü")
    texts = [generate_text(seed, 200) for seed in range(60)] + [
        generate_text(seed, 200).translate(vowel_map) for seed in range(60, 120)
    ]
    texts += [generate_text(120, words).translate(vowel_map)] * copies
    model = train_language_model(
        make_documents_df(
            spark, enumerate(texts), lang=["aa"] * 60 + ["bb"] * 60 + ["aa"] * copies
        )
    )
    predictions = collect_rows(
        identify_languages(make_documents_df(spark, enumerate(texts[:121])), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in predictions] == ["aa"] * 60 + ["bb"] * 61
    assert min(score for _, _, score in predictions) >= 0.8


def test_predicts_undetermined_without_training_labels(spark, corpus):
    assert collect_rows(
        predicted_languages(spark, corpus([(1, "words")], lang=None)), "lang_pred"
    ) == [("und",)]
