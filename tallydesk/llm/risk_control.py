"""Select a cutoff per stratum with a finite-sample guarantee on the false rejection rate.

Uses fixed-sequence testing as in Angelopoulos et al., "Learn then Test" (2021). Cutoffs are tested from the
most lenient to the strictest with an exact binomial test, stopping at the first failure. The error probability
is split equally across strata (Bonferroni correction), so all guarantees hold simultaneously.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame

from tallydesk.llm.tasks import prepare_python_workers

CERTIFICATE_SCHEMA = "stratum STRING, n_holdout BIGINT, leniency INT, n_rejected BIGINT, risk_bound DOUBLE"


def certify(
    histogram: DataFrame, max_leniency: int, max_risk: float, error_probability: float
) -> DataFrame:
    """Find the lowest ``leniency`` per ``stratum`` with a false rejection rate certified to be within ``max_risk``.

    ``histogram`` holds the ``count`` of good holdout rows per ``stratum`` and ``severity``, an integer from 0 to
    ``max_leniency``. A row is rejected if its severity exceeds the leniency. ``risk_bound`` is the exact upper
    confidence bound at the selected leniency. If no cutoff can be certified, nothing in the stratum is rejected.
    """
    prepare_python_workers(histogram.sparkSession)
    alpha = error_probability / max(histogram.select("stratum").distinct().count(), 1)

    def certify_stratum(stratum: pa.Table) -> pa.Table:
        counts = dict(
            zip(
                stratum["severity"].to_pylist(),
                stratum["count"].to_pylist(),
                strict=True,
            )
        )
        n_holdout = sum(counts.values())
        leniency = max_leniency
        n_rejected = 0
        while (
            leniency > 0
            and binomial_cdf(n_rejected + counts.get(leniency, 0), n_holdout, max_risk)
            <= alpha
        ):
            leniency, n_rejected = leniency - 1, n_rejected + counts.get(leniency, 0)
        return pa.table(
            {
                "stratum": stratum["stratum"][:1],
                "n_holdout": [n_holdout],
                "leniency": pa.array([leniency], pa.int32()),
                "n_rejected": [n_rejected],
                "risk_bound": [
                    (
                        clopper_pearson_upper_bound(n_rejected, n_holdout, alpha)
                        if leniency < max_leniency
                        else 0.0
                    )
                ],
            }
        )

    return histogram.groupBy("stratum").applyInArrow(
        certify_stratum, CERTIFICATE_SCHEMA
    )


def binomial_cdf(events: int, trials: int, probability: float) -> float:
    """Return P(X <= ``events``). Terms are summed outward from the mean until they become negligible."""
    if events >= trials:
        return 1.0
    if events > trials * probability:
        return 1 - binomial_cdf(trials - events - 1, trials, 1 - probability)
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(events + 1)
        - math.lgamma(trials - events + 1)
    )
    term = math.exp(
        log_coefficient
        + events * math.log(probability)
        + (trials - events) * math.log1p(-probability)
    )
    total = 0.0
    while total + term > total:
        total += term
        term *= events * (1 - probability) / ((trials - events + 1) * probability)
        events -= 1
    return total


def clopper_pearson_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the event probability at which P(X <= ``events``) equals ``alpha``."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if binomial_cdf(events, trials, middle) > alpha
            else (low, middle)
        )
    return high
