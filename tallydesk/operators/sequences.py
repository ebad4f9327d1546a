"""Skew-aware window calculations that do not require a key's rows to fit in one task.

Non-skewed keys use a regular window. Skewed keys are range-partitioned into consecutive slices. The
same window runs within each slice and again over one summary row per slice, and the two results
are merged. Both paths produce the same output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk import settings
from tallydesk.functions.expressions import named_columns
from tallydesk.sources.scratch import materialize

# A key is skewed when its row count exceeds the average rows per core, clamped to these limits.
MIN_ROWS_PER_KEY = 100_000
MAX_ROWS_PER_KEY = 10_000_000
MAX_LISTED_KEYS = 1_000

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FIRST_NON_NULL_AGG = "min_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"
_LAST_NON_NULL_AGG = "max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"


@dataclass(frozen=True)
class WindowCalculation:
    """SQL templates for a calculation's window expression, per-slice aggregate and merge expression."""

    value: str
    windowed: str
    summary: str
    merged: str = "coalesce({inside}, {outside})"


def total_before(value: str) -> WindowCalculation:
    """Sum the key's preceding rows, yielding zero for the first row."""
    window_template = (
        f"coalesce(sum({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME}), 0)"
    )
    return WindowCalculation(
        value, window_template, "sum({value})", "{inside} + {outside}"
    )


def first_before(value: str) -> WindowCalculation:
    """Take the first non-null value from the key's preceding rows."""
    window_template = (
        f"first({{value}}, true) OVER ({{window}} {_PRECEDING_ROWS_FRAME})"
    )
    return WindowCalculation(
        value, window_template, _FIRST_NON_NULL_AGG, "coalesce({outside}, {inside})"
    )


def last_before(value: str) -> WindowCalculation:
    """Take the last non-null value from the key's preceding rows."""
    return WindowCalculation(
        value,
        f"last({{value}}, true) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        _LAST_NON_NULL_AGG,
    )


def greatest_before(value: str) -> WindowCalculation:
    """Take the maximum value from the key's preceding rows."""
    window_template = f"max({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})"
    return WindowCalculation(
        value, window_template, "max({value})", "greatest({inside}, {outside})"
    )


def first_after(value: str) -> WindowCalculation:
    """Take the first non-null value from the key's following rows."""
    return WindowCalculation(
        value, "lead({value}) IGNORE NULLS OVER ({window})", _FIRST_NON_NULL_AGG
    )


@dataclass(frozen=True)
class Sequences:
    """Window partitioning by non-null ``keys``, with a ``crowded`` predicate matching skewed keys, if any.

    ``large`` matches those keys plus any that would count as skewed on a cluster with more cores.
    """

    keys: tuple[str, ...]
    crowded: Column | None = None
    large: Column | None = None

    @classmethod
    def sized_on(cls, df: DataFrame, *keys: str) -> "Sequences":
        """Detect skewed keys from row counts in ``df``. If there are too many to list, all keys are sliced.

        Keys are counted by hash, which is cheaper to shuffle. A collision only causes an extra key to be sliced.
        """
        key_hash, threshold = F.xxhash64(*keys), settings.rows_per_key(df.sparkSession)
        key_counts = (
            df.groupBy(key_hash)
            .count()
            .where(f"count > {threshold or MIN_ROWS_PER_KEY}")
        )
        largest_keys = key_counts.orderBy(F.desc("count")).take(MAX_LISTED_KEYS + 1)
        if largest_keys and not threshold:
            threshold = min(
                df.count() // df.sparkSession.sparkContext.defaultParallelism,
                MAX_ROWS_PER_KEY,
            )
        skewed_hashes = [
            value for value, row_count in largest_keys if row_count > threshold
        ]
        return cls(
            keys,
            _build_hash_filter(key_hash, skewed_hashes),
            _build_hash_filter(key_hash, [value for value, _ in largest_keys]),
        )

    def scan(
        self, df: DataFrame, order: Sequence[str], **calculations: WindowCalculation
    ) -> DataFrame:
        """Add one column per calculation. The ascending ``order`` columns must uniquely identify rows within a key."""
        if self.crowded is None:
            return _apply_window(df, self.keys, order, calculations)
        non_skewed = _apply_window(
            df.where(~self.crowded), self.keys, order, calculations
        )
        return non_skewed.unionByName(
            _apply_sliced_window(df.where(self.crowded), self.keys, order, calculations)
        )


def _build_hash_filter(key_hash: Column, hash_values: list[int]) -> Column | None:
    if len(hash_values) > MAX_LISTED_KEYS:
        return F.lit(True)
    return key_hash.isin(hash_values) if hash_values else None


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    calculations: dict[str, WindowCalculation],
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    window_exprs = {
        name: calc.windowed.format(value=calc.value, window=window_spec)
        for name, calc in calculations.items()
    }
    return df.select("*", *named_columns(**window_exprs))


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    calculations: dict[str, WindowCalculation],
) -> DataFrame:
    # Materialize to fix the range boundaries, which could otherwise differ between the two downstream reads.
    sliced = materialize(
        df.repartitionByRange(*keys, *order).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    slice_keys = [*keys, "_slice"]
    sort_key = f"struct({', '.join(order)})"
    cross_slice_window = f"PARTITION BY {', '.join(keys)} ORDER BY _slice"
    summary_exprs = {}
    cross_slice_exprs = {}
    merge_exprs = {}
    for name, calc in calculations.items():
        summary_exprs[name] = calc.summary.format(value=calc.value, order=sort_key)
        cross_slice_exprs[f"_outside_{name}"] = calc.windowed.format(
            value=name, window=cross_slice_window
        )
        merge_exprs[name] = calc.merged.format(inside=name, outside=f"_outside_{name}")
    cross_slice_results = (
        sliced.groupBy(*slice_keys)
        .agg(*named_columns(**summary_exprs))
        .select(*slice_keys, *named_columns(**cross_slice_exprs))
    )
    # Partition by slice ID so each slice gets its own task; hash partitioning would co-locate some slices.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_results = _apply_window(
        sliced.repartitionById(num_partitions, "_slice"),
        slice_keys,
        order,
        calculations,
    )
    return slice_results.join(materialize(cross_slice_results), slice_keys).select(
        *df.columns, *named_columns(**merge_exprs)
    )


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    sequences: Sequences,
    *,
    fact_id: str,
    at: str,
    valid_from: str,
) -> DataFrame:
    """Join each fact to the latest version of its key with ``valid_from`` at or before ``at``.

    Facts and versions are unioned into one timeline and the latest version is forward-filled, which
    avoids joining each fact to every version of its key. Versions must be unique per key and
    ``valid_from``.
    """
    keys = sequences.keys
    attributes = ", ".join(versions.drop(*keys).columns)
    changes = versions.selectExpr(
        *keys, f"{valid_from} AS {at}", f"struct({attributes}) AS _version"
    )
    # Versions have a null fact ID and nulls sort first, so they precede facts with the same timestamp.
    timeline = facts.unionByName(changes, allowMissingColumns=True)
    forward_filled = sequences.scan(
        timeline, [at, fact_id], _held=last_before("_version")
    )
    return forward_filled.where("_version IS NULL").select(*facts.columns, "_held.*")
