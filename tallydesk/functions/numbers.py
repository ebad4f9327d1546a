"""SQL expressions for ratios, means, percentiles and monetary amounts.

Published metrics are exact values rounded half away from zero. Rounding uses integer
arithmetic, so results are unaffected by floating-point error or partition order.
"""


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return f"try_divide(CAST({numerator} AS DOUBLE), {denominator})"


def rounded_ratio(numerator: str, denominator: str, decimals: int = 1) -> str:
    """Return the rounded quotient of two integers or decimals, or null if the denominator is zero."""
    scale = 10**decimals
    half_steps = f"(({numerator}) * {2 * scale}L DIV nullif({denominator}, 0))"
    return f"(({half_steps} - {half_steps} DIV 2) / {scale}D)"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_ratio(f"100L * ({part})", total)


def mean(value: str) -> str:
    """Build an aggregate for the mean of non-null integers, rounded to one decimal place."""
    return rounded_ratio(f"sum({value})", f"count({value})")


def to_tenths(value: str) -> str:
    """Convert a value with one decimal place to an integer number of tenths."""
    return f"CAST(rint({value} * 10) AS BIGINT)"


def mean_of_rounded(value: str) -> str:
    """Build an aggregate for the unweighted mean of one-decimal values, rounded to one decimal place."""
    return rounded_ratio(f"sum({to_tenths(value)})", f"10 * count({value})")


def median(minutes: str, frequency: str = "1") -> str:
    """Build an aggregate for the exact median of integer minutes, weighted by ``frequency``."""
    return _percentile(minutes, 0, frequency)


def p90(minutes: str, frequency: str = "1") -> str:
    """Build an aggregate for the exact, interpolated 90th percentile of integer minutes, weighted by ``frequency``."""
    return _percentile(minutes, 1, frequency)


def _percentile(minutes: str, index: int, frequency: str) -> str:
    """Select the median (index 0) or p90 (index 1) from a shared aggregation buffer.

    A group's rows are never collected. Partial aggregation counts rows per distinct minute before the
    shuffle, so the buffer is bounded by the range of durations: half a million entries per year.
    For integer inputs, both percentiles are multiples of 0.1, so rounding only removes floating-point noise.
    """
    return f"(rint(percentile({minutes}, array(0.5D, 0.9D), {frequency})[{index}] * 10) / 10 + 0D)"


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used for all published revenue totals."""
    return f"CAST({amount} AS DECIMAL(28, 3))"


def sum_money(amount: str, where: str = "true") -> str:
    """Build an aggregate for the exact sum of ``amount`` over matching rows, defaulting to zero."""
    return cast_money(f"coalesce(sum({amount}) FILTER (WHERE {where}), 0)")
