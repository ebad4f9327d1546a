"""Date arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc`` and ``timestampdiff`` use the session time zone and are affected by daylight saving
transitions. These helpers are time zone independent, so results are the same in every session.
"""

from datetime import date, datetime

GRAINS = ("day", "week", "month", "quarter", "year")


def timestamp_literal(moment: datetime) -> str:
    """Format a datetime as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def date_literal(day: date) -> str:
    """Format a date as a ``DATE`` literal, dropping any time component."""
    return f"DATE '{day.year:04}-{day.month:02}-{day.day:02}'"


def start_of(grain: str, moment: str) -> str:
    """Truncate ``moment`` to the start date of its day, week (Monday), month, quarter or year."""
    if grain not in GRAINS:
        raise ValueError(
            f"unknown time grain {grain!r}; choose from {', '.join(GRAINS)}"
        )
    day = f"CAST({moment} AS DATE)"
    return day if grain == "day" else f"trunc({day}, '{grain}')"


def start_of_day(moment: str) -> str:
    """Truncate ``moment`` to a timestamp at midnight."""
    return f"CAST({start_of('day', moment)} AS TIMESTAMP_NTZ)"


def microsecond_of_day(moment: str) -> str:
    """Return the time of day of ``moment`` in microseconds since midnight."""
    return f"(({moment} - {start_of_day(moment)}) DIV INTERVAL '0.000001' SECOND)"


def floor_to_quarter_hour(moment: str) -> str:
    """Round ``moment`` down to a 15-minute boundary."""
    return f"({start_of_day(moment)} + make_dt_interval(0, hour({moment}), minute({moment}) - minute({moment}) % 15))"


def days_apart(earlier: str, later: str) -> str:
    """Count the day boundaries between two timestamps."""
    return f"CAST(datediff({start_of('day', later)}, {start_of('day', earlier)}) AS BIGINT)"


def months_apart(earlier: str, later: str) -> str:
    """Count the month boundaries between two timestamps, e.g. January 31 to February 1 is 1."""
    return (
        f"(12L * (year({later}) - year({earlier})) + month({later}) - month({earlier}))"
    )


def hours_apart(earlier: str, later: str) -> str:
    """Count the hour boundaries between two timestamps, e.g. 00:59 to 01:01 is 1."""
    return f"(24 * {days_apart(earlier, later)} + hour({later}) - hour({earlier}))"


def elapsed_seconds(earlier: str, later: str) -> str:
    """Return the elapsed time between two timestamps in whole seconds."""
    return f"CAST({later} - {earlier} AS BIGINT)"


def elapsed_minutes(earlier: str, later: str) -> str:
    """Return the elapsed time between two timestamps in whole minutes."""
    return f"({elapsed_seconds(earlier, later)} DIV 60)"
