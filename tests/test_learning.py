"""Tests for the ML models: holdout metrics, data leakage and model persistence."""

from datetime import date

import pandas as pd
import pytest

from tallydesk.learning import account_churn, breach_risk, customer_churn, topics
from tallydesk.learning.storage import read_model_metrics
from tallydesk.plans.warehouse import Warehouse
from tests.records import (
    make_breach,
    make_customer,
    make_event,
    make_snapshot,
    make_thread,
)
from tests.results import collect_dict, run_duckdb_query, collect_rows
from tests.unruly import generate_fuzz_tables


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


def load_verified_quality_report(
    spark, target: str, scored_df, label_column: str, score_column: str
):
    """Return the saved model metrics after checking them against an independent calculation."""
    scores_pdf = pd.DataFrame(
        collect_rows(scored_df, label_column, score_column),
        columns=["outcome", "score"],
    )
    assert scores_pdf.score.between(0, 1).all()
    labelled_pdf = scores_pdf.dropna().astype({"outcome": bool})
    n_pos = labelled_pdf.outcome.sum()
    n_neg = (~labelled_pdf.outcome).sum()
    roc_auc = (
        labelled_pdf.score.rank()[labelled_pdf.outcome].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    metrics = read_model_metrics(spark, target).first()
    assert tuple(metrics) == pytest.approx(
        (
            len(labelled_pdf),
            labelled_pdf.outcome.mean(),
            labelled_pdf.score.mean(),
            roc_auc,
        ),
        abs=1e-3,
    )
    return metrics


def test_customer_scores_meet_auc_and_calibration_thresholds(spark, large, target):
    scored_df = customer_churn.customer_health_score(spark, large, target)
    metrics = load_verified_quality_report(
        spark, target, scored_df, "is_churned", "churn_score"
    )
    assert metrics.roc_auc >= 0.66
    assert metrics.mean_score == pytest.approx(metrics.outcome_share, abs=0.03)
    assert collect_rows(customer_churn.rescore(spark, large, target)) == collect_rows(
        scored_df
    )


def test_customer_status_does_not_leak_into_own_score(spark, desk):
    source = desk(**generate_fuzz_tables())
    desk(raw_customers=[make_customer("kim", status="active")])
    before = collect_dict(
        customer_churn.customer_health_score(spark, source),
        "customer_id",
        "churn_score",
    )
    assert (
        before.keys()
        == collect_dict(
            Warehouse(spark, source)["stg_customers"], "customer_id", "status"
        ).keys()
    )
    desk(
        raw_customers=[make_customer("kim", status="churned", updated_at="2025-03-20")]
    )
    after = collect_dict(
        customer_churn.customer_health_score(spark, source),
        "customer_id",
        "churn_score",
    )
    assert after["kim"] == pytest.approx(before["kim"], abs=1e-9)
    assert after != pytest.approx(before, abs=1e-9)


def test_account_scores_meet_auc_and_calibration_thresholds(spark, large, target):
    scored_df = account_churn.company_churn_score(spark, large, target)
    metrics = load_verified_quality_report(
        spark, target, scored_df, "churned_next_month", "churn_score"
    )
    assert metrics.roc_auc >= 0.55
    assert metrics.outcome_share / 2 <= metrics.mean_score <= metrics.outcome_share * 2
    unlabelled_df = scored_df.where("churned_next_month IS NULL")
    assert set(collect_rows(unlabelled_df)) <= set(
        collect_rows(account_churn.rescore(spark, large, target))
    )


def test_account_labels_use_only_next_calendar_month(spark, unruly):
    expected = run_duckdb_query(
        unruly,
        """SELECT this.company_id, this.snapshot_month, NOT next.is_active
        FROM raw_company_snapshots this LEFT JOIN raw_company_snapshots next
            ON next.company_id = this.company_id AND next.snapshot_month = this.snapshot_month + INTERVAL 1 MONTH
        WHERE this.is_active AND this.company_tier <> 'free' AND this.snapshot_month >= DATE '2024-10-01'""",
    )
    assert collect_rows(
        account_churn.company_churn_score(spark, unruly).drop("churn_score")
    ) == collect_rows(expected)


def test_account_features_do_not_leak_future_data(spark, desk):
    def build_features(**tables) -> list[float]:
        examples_df = account_churn.build_account_examples(
            Warehouse(spark, desk(**tables))
        )
        return collect_dict(examples_df, "snapshot_month", "features")[date(2025, 1, 1)]

    baseline = build_features(
        raw_company_snapshots=[make_snapshot("2024-12"), make_snapshot("2025-01")]
    )
    assert baseline == build_features(
        raw_company_snapshots=[make_snapshot("2025-02", 0, is_active=False)],
        raw_thread_events=[make_event("e1", "thread_escalated", "2025-02-01")],
        raw_sla_breaches=[make_breach(breached_at="2025-02-01")],
    )
    assert baseline != build_features(
        raw_thread_events=[make_event("e2", "thread_escalated", "2025-01-31 23:59")]
    )


def test_breach_scores_meet_auc_and_calibration_thresholds(spark, large, target):
    scored_df = breach_risk.sla_breach_risk(spark, large, target)
    metrics = load_verified_quality_report(
        spark, target, scored_df, "breached", "breach_score"
    )
    assert metrics.roc_auc >= 0.68
    assert metrics.mean_score == pytest.approx(metrics.outcome_share, abs=0.08)
    pending_scores = collect_dict(
        breach_risk.rescore(spark, large, target), "thread_id", "breach_score"
    )
    assert (
        pending_scores.keys()
        >= collect_dict(
            scored_df.where("breached IS NULL"), "thread_id", "breach_score"
        ).keys()
    )


def test_holdout_labels_do_not_leak_into_breach_scores(spark, desk):
    months = ["2024-11", "2024-12", "2025-01", "2025-02", "2025-03"]
    source = desk(
        raw_threads=[
            make_thread(
                f"{month}/{minutes}",
                created_at=f"{month}-03",
                first_response_time_mins=minutes,
            )
            for month in months
            for minutes in (5, 240, 241, None)
        ]
    )
    before_df = breach_risk.sla_breach_risk(spark, source)
    labels = collect_dict(before_df, "thread_id", "breached")
    assert len(labels) == 12
    assert [labels[f"2025-01/{minutes}"] for minutes in (240, 241, None)] == [
        False,
        True,
        None,
    ]
    updated_thread = make_thread(
        "2025-01/5",
        created_at="2025-01-03",
        updated_at="2025-03-01",
        first_response_time_mins=999,
    )
    desk(raw_threads=[updated_thread])
    after_df = breach_risk.sla_breach_risk(spark, source)
    assert collect_dict(after_df, "thread_id", "breach_score") == pytest.approx(
        collect_dict(before_df, "thread_id", "breach_score")
    )


def test_topic_predictions_meet_holdout_accuracy_threshold(spark, large, target):
    predictions_df = topics.thread_topic_prediction(spark, large, target)
    labelled_rows = collect_rows(
        predictions_df.where("label IS NOT NULL"), "label", "predicted_label"
    )
    accuracy = sum(label == prediction for label, prediction in labelled_rows) / len(
        labelled_rows
    )
    assert accuracy >= 0.7
    assert tuple(read_model_metrics(spark, target).first()) == (
        len(labelled_rows),
        pytest.approx(accuracy),
    )
    assert collect_rows(topics.rescore(spark, large, target)) == collect_rows(
        predictions_df.where("label IS NULL")
    )


def test_topic_prediction_uses_full_title_and_always_returns_known_label(spark, desk):
    training_examples = {
        "refund my invoice": "billing",
        "the app crashes": "bug",
        "editor crashes": "bug",
    }
    titles = {
        "shouted": "INVOICE!",
        "long": "12345 " * 5000 + "invoice",
        "empty": "",
        "missing": None,
    }
    source = desk(
        raw_threads=[
            *(
                make_thread(title, title=title, label=label, created_at="2024-06-01")
                for title, label in training_examples.items()
            ),
            *(
                make_thread(thread_id, title=title, label="never seen before")
                for thread_id, title in titles.items()
            ),
        ]
    )
    predictions = collect_dict(
        topics.thread_topic_prediction(spark, source), "thread_id", "predicted_label"
    )
    assert predictions == {
        "shouted": "billing",
        "long": "billing",
        "empty": "bug",
        "missing": "bug",
    }


def test_topic_model_trains_on_single_example_with_empty_label_and_no_tokens(
    spark, desk
):
    source = desk(
        raw_threads=[
            make_thread("example", label="", created_at="2024-06-01"),
            make_thread(title="invoice"),
        ]
    )
    assert collect_rows(topics.thread_topic_prediction(spark, source)) == [
        ("t1", None, "")
    ]


def test_topic_prediction_is_null_without_training_data(spark, desk):
    source = desk(raw_threads=[make_thread(title="invoice", label="billing")])
    assert collect_rows(topics.thread_topic_prediction(spark, source)) == [
        ("t1", "billing", None)
    ]
