"""Slowly changing dimensions (SCD Type 2): one row per record version, with its validity interval."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tallydesk.functions.dates import timestamp_literal
from tallydesk.operators.versions import first_per_key


def apply_scd2_extracts(
    open_versions: DataFrame,
    extracts: DataFrame,
    run_times: Sequence[datetime],
    key: str,
) -> DataFrame:
    """Apply full extracts to the open SCD2 versions, and return those versions along with the new ones.

    Both inputs contain the record's columns, including ``updated_at``, and the extract timestamp in
    ``opened_by_run``. ``run_times`` lists the extract timestamps in order. A later ``updated_at`` closes
    the open version and opens a new one; an equal or earlier one is ignored. A record missing from an
    extract is closed at that extract's timestamp and gets a new version if it reappears.

    All runs are processed in one pass using gaps and islands. Within an island of consecutive runs, a row is
    a version exactly when it is newer than all preceding rows. Each window partition has at most one row per run.
    """
    columns = extracts.columns
    run_times_expr = f"array({', '.join(map(timestamp_literal, run_times))})"
    snapshots = (
        first_per_key(extracts, [key, "opened_by_run"], "updated_at DESC")
        .selectExpr(
            *columns,
            f"CAST(array_position({run_times_expr}, opened_by_run) AS INT) AS _run",
        )
        .unionByName(open_versions.selectExpr(*columns, "0 AS _run"))
        .selectExpr(
            "*",
            f"_run - row_number() OVER (PARTITION BY {key} ORDER BY _run) AS _streak",
        )
    )
    island_window = f"PARTITION BY {key}, _streak ORDER BY _run"
    versions = snapshots.selectExpr(
        "*",
        f"max(updated_at) OVER ({island_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _newest_before",
        f"max(_run) OVER ({island_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _last_seen",
    ).where("_newest_before IS NULL OR updated_at > _newest_before")
    return versions.selectExpr(
        *columns,
        f"sha2(concat_ws('|', {key}, CAST(updated_at AS STRING)), 256) AS scd_id",
        "updated_at AS valid_from",
        f"coalesce(lead(updated_at) OVER ({island_window}), try_element_at({run_times_expr}, _last_seen + 1)) AS valid_to",
    )
