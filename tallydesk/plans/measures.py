"""Thread aggregate expressions, shared by models, metrics, panels and streams to keep results consistent."""

from tallydesk.functions.numbers import median, p90, percent

# FRT is first response time and TTR is time to resolution, both in minutes.
FRT = "first_response_time_mins"
TTR = "resolution_time_mins"
# A reopened thread keeps its old resolution time, which should not count as a resolution.
RESOLVED_TTR = f"IF(is_resolved, {TTR}, NULL)"

THREAD_COUNT = "count(*)"
RESOLVED_COUNT = "count_if(is_resolved)"
OPEN_COUNT = "count_if(NOT is_resolved)"
ESCALATED_COUNT = "count_if(is_escalated)"
HIGH_PRIORITY_COUNT = "count_if(is_high_priority)"
RESOLVED_PCT = percent(RESOLVED_COUNT, THREAD_COUNT)

VOLUME_COUNTS = {
    "total_threads": THREAD_COUNT,
    "resolved_threads": RESOLVED_COUNT,
    "open_threads": OPEN_COUNT,
    "escalated_threads": ESCALATED_COUNT,
}

# Store counts and sums instead of means, so rollups can compute correctly weighted means.
DURATION_TOTALS = {
    "frt_response_count": f"count({FRT})",
    "sum_frt_mins": f"sum({FRT})",
    "ttr_resolved_count": f"count({RESOLVED_TTR})",
    "sum_ttr_mins": f"sum({RESOLVED_TTR})",
}

# Percentiles are non-additive: they are valid only at their original grain and cannot be rolled up.
DURATION_PERCENTILES = {
    "median_frt_mins": median(FRT),
    "p90_frt_mins": p90(FRT),
    "median_ttr_mins": median(TTR),
    "p90_ttr_mins": p90(TTR),
}
