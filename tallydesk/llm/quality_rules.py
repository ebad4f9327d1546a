"""Rule-based quality filtering with cutoffs calibrated to bound the false rejection rate.

One third of the labelled documents is used to propose a cutoff for each rule. The rest form the holdout set,
which determines how far all cutoffs must be jointly relaxed for the guarantee to hold in each stratum.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import explode_records, named_columns, quoted
from tallydesk.llm.corpus import deterministic_uniform
from tallydesk.llm.quality_signals import COUNT_FIELDS, text_counts
from tallydesk.llm.risk_control import certify
from tallydesk.operators.joins import skew_aware_join
from tallydesk.sources.scratch import materialize

FAILS_BASE_RULES = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# Each rule caps the ratio of two counts, given as (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# Ratios and cutoffs are integer thousandths. A leniency of n moves every cutoff n percent of the way to 1.
RATIO_SCALE = 1_000
MAX_LENIENCY = 100
PROPOSAL_FRACTION = 1 / 3


@dataclass(frozen=True)
class Calibration:
    """The proposed ``cutoffs`` in thousandths, with each stratum's leniency and risk bound in ``certificates``.

    The certificate with a null stratum covers the pooled group: small strata and documents with no stratum.
    """

    cutoffs: dict[str, int]
    certificates: DataFrame


def measure_quality(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return each document's text counts, its ``stratum``, and whether it fails the fixed base rules.

    Texts are scanned once and the narrow result is materialized. Null and empty texts have no words, so they fail.
    Rows are processed independently, other columns are ignored, and empty input returns no rows.
    """
    counts = text_counts(docs.sparkSession).alias("counts")
    doc_counts = docs.select(
        "doc_id", F.col(stratum).cast("string").alias("stratum"), counts
    )
    return materialize(
        doc_counts.select("doc_id", "stratum", "counts.*").select(
            "*", *named_columns(base_failed=FAILS_BASE_RULES)
        )
    )


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    min_holdout: int = 200,
) -> Calibration:
    """Find cutoffs that keep every stratum's false rejection rate within ``max_false_rejection`` at ``confidence``.

    The guarantee applies to documents that pass the base rules and share the labelled data's distribution.
    ``labels`` has a ``doc_id`` and a ``quality`` of 1 or 0. All labels are used, deduplicated by id, except null
    or conflicting ones. Strata with fewer than ``min_holdout`` good holdout documents are pooled under a single
    guarantee. Unless both classes are labelled, no rule rejects anything.
    """
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(
            *named_columns(
                good="min(quality) = 1", agreed="min(quality) = max(quality)"
            )
        )
        .where("agreed")
    )
    labelled = materialize(
        metrics.where("NOT base_failed").distinct().join(consistent_labels, "doc_id")
    )
    in_proposal_split = f"{deterministic_uniform('quality')} < {PROPOSAL_FRACTION}"
    cutoffs = _propose_cutoffs(labelled.where(in_proposal_split))
    holdout = labelled.where(f"good AND NOT {in_proposal_split}")
    histogram = (
        holdout.groupBy(
            "stratum",
            *named_columns(
                severity=f"greatest({', '.join(_severity_expressions(cutoffs).values())})"
            ),
        )
        .count()
        .withColumn(
            "stratum",
            F.expr(
                f"IF(sum(count) OVER (PARTITION BY stratum) >= {min_holdout}, stratum, NULL)"
            ),
        )
        .groupBy("stratum", "severity")
        .agg(*named_columns(count="sum(count)"))
    )
    certificates = certify(
        materialize(histogram), MAX_LENIENCY, max_false_rejection, 1 - confidence
    )
    return Calibration(cutoffs, materialize(certificates))


def apply_quality_rules(metrics: DataFrame, calibration: Calibration) -> DataFrame:
    """Add each document's ``failed_rules`` and a ``kept`` flag, true if it passes all calibrated and base rules.

    A ratio equal to its cutoff passes. Null strata and strata without a certificate use the pooled leniency.
    """
    pooled_certificate = calibration.certificates.where("stratum IS NULL").first()
    leniency = f"coalesce(leniency, {pooled_certificate.leniency if pooled_certificate else MAX_LENIENCY})"
    severities = _severity_expressions(calibration.cutoffs)
    failures = (
        f"IF({severity} > {leniency}, {quoted(rule)}, NULL)"
        for rule, severity in severities.items()
    )
    return (
        skew_aware_join(
            metrics,
            calibration.certificates.select("stratum", "leniency"),
            ["stratum"],
            "left",
        )
        .selectExpr(
            "doc_id",
            *COUNT_FIELDS,
            "base_failed",
            f"array_compact(array({', '.join(failures)})) AS failed_rules",
        )
        .selectExpr("*", "NOT base_failed AND size(failed_rules) = 0 AS kept")
    )


def _rule_ratio(rule: str) -> str:
    numerator, denominator = RULES[rule]
    return f"ceil({RATIO_SCALE} * {numerator} / greatest({denominator}, 1))"


def _severity_expressions(cutoffs: dict[str, int]) -> dict[str, str]:
    """Build a SQL expression per rule for the minimum leniency at which a document passes it."""
    return {
        rule: f"ceil({MAX_LENIENCY} * greatest({_rule_ratio(rule)} - {cutoff}, 0) / {max(RATIO_SCALE - cutoff, 1)})"
        for rule, cutoff in cutoffs.items()
    }


def _propose_cutoffs(labelled: DataFrame) -> dict[str, int]:
    """Greedily select the rule that most reduces errors, repeating on the passing documents until none helps.

    Redundant rules stay disabled. Each iteration collects at most one row per rule and ratio value.
    """
    selected_cutoffs: dict[str, int] = {}
    while remaining_rules := [rule for rule in RULES if rule not in selected_cutoffs]:
        ratios = labelled.selectExpr(
            "good",
            explode_records(
                {"rule": quoted(rule), "share": _rule_ratio(rule)}
                for rule in remaining_rules
            ),
        )
        gains: dict[str, Counter] = defaultdict(Counter)
        for rule, ratio, gain in (
            ratios.groupBy("rule", "share")
            .agg(F.expr("sum(IF(good, -1, 1))"))
            .collect()
        ):
            gains[rule][ratio] = gain
        candidates = {rule: _find_best_cutoff(gains[rule]) for rule in remaining_rules}
        best_rule = max(candidates, key=lambda rule: candidates[rule].gain)
        if candidates[best_rule].gain == 0:
            break
        selected_cutoffs[best_rule] = candidates[best_rule].cutoff
        labelled = labelled.where(
            f"{_rule_ratio(best_rule)} <= {selected_cutoffs[best_rule]}"
        )
    return dict.fromkeys(RULES, RATIO_SCALE) | selected_cutoffs


class _CutoffCandidate(NamedTuple):
    cutoff: int
    gain: int


def _find_best_cutoff(gain_by_ratio: Counter) -> _CutoffCandidate:
    """Return the cutoff with the highest gain: bad documents rejected minus good documents rejected.

    Ties are broken toward the stricter end, because holdout calibration can only relax the cutoff.
    """
    gain_by_cutoff = {RATIO_SCALE: 0}
    for cutoff in reversed(range(RATIO_SCALE)):
        gain_by_cutoff[cutoff] = gain_by_cutoff[cutoff + 1] + gain_by_ratio[cutoff + 1]
    max_gain = max(gain_by_cutoff.values())
    best_cutoffs = sorted(
        cutoff for cutoff, gain in gain_by_cutoff.items() if gain == max_gain
    )
    return _CutoffCandidate(best_cutoffs[len(best_cutoffs) // 4], max_gain)
