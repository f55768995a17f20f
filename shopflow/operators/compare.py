"""Lining up one measure across labelled sources: tagged union, pivot and ratios.

The pivot's labels are passed in (the sources are known), so Spark does not scan for distinct
values, and the result is one aggregation shuffled on the key. A cell given twice for the same
key and label is an error rather than silently merged; a missing cell is NULL. Ratios use
``try_divide``: a NULL or zero denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def pivot_measurements(
    long: DataFrame, key: str | list[str], label_column: str, value: str, labels: list[str]
) -> DataFrame:
    """One row per key, one column per label (sorted), NULL where a label lacks the key."""
    ordered = sorted(labels)
    cell = F.when(
        F.count(F.lit(1)) > 1,
        F.raise_error(F.lit(f"duplicate {value} for one {', '.join(_keys(key))} and {label_column}")),
    ).otherwise(F.max(value))
    return long.groupBy(*_keys(key)).pivot(label_column, ordered).agg(cell.cast("double"))


def add_ratios(wide: DataFrame, ratios: dict[str, tuple[str, str]]) -> DataFrame:
    """Append ``name = numerator / denominator`` for each ratio whose two columns exist."""
    present = {
        name: F.try_divide(F.col(f"`{num}`"), F.col(f"`{den}`")).cast("double")
        for name, (num, den) in ratios.items()
        if num in wide.columns and den in wide.columns
    }
    return wide.withColumns(present) if present else wide


def compare_measurements(
    frames: dict[str, DataFrame],
    key: str | list[str],
    value: str,
    ratios: dict[str, tuple[str, str]] | None = None,
    label_column: str = "label",
) -> DataFrame:
    """Tagged union, pivot by label and ratio columns, ordered by the key column(s)."""
    from shopflow.sources.labelled import tagged_union

    long = tagged_union(frames, label_column)
    wide = pivot_measurements(long, key, label_column, value, list(frames))
    return add_ratios(wide, ratios or {}).orderBy(*_keys(key))
