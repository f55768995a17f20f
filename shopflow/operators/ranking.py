"""Grouped counts, full rankings and top-k, the building blocks of the count analyses.

Counting is a hash aggregate with a map-side partial count, so a key that holds a large share of
the rows costs one partial row per input partition, not one task full of rows. Ties are broken
by the key (ascending, NULL last) so that a cut at ``k`` is deterministic and the result for
``k`` is a prefix of the result for ``k + 1``. Keeping ``orderBy`` and ``limit`` adjacent lets
Catalyst plan a ``TakeOrderedAndProject`` instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: str | Column, alias: str, key_name: str | None = None) -> DataFrame:
    """``(key, alias)`` with the exact number of rows per key; NULL keys form their own group."""
    key_col = F.col(key) if isinstance(key, str) else key
    if key_name is not None:
        key_col = key_col.alias(key_name)
    return df.groupBy(key_col).agg(F.count(F.lit(1)).alias(alias))


def sort_aggregated(rows: DataFrame, *order: Column) -> DataFrame:
    """Globally sort an aggregated result (one row per group) in a single partition.

    The final aggregation still runs on all shuffle partitions; only its output, one row per
    group, moves to one partition, so the sort needs no range-partitioning sample job.
    """
    return rows.repartition(1).orderBy(*order)


def order_by_count(counts: DataFrame, count_col: str, key: str) -> DataFrame:
    """Highest count first, ties by key ascending with NULL last (aggregated rows only)."""
    return sort_aggregated(counts, F.col(count_col).desc(), F.col(key).asc_nulls_last())


def top_k(counts: DataFrame, count_col: str, key: str, k: int) -> DataFrame:
    """At most ``k`` rows in :func:`order_by_count` order; rows tied at the cutoff beyond ``k``
    are cut. Planned as a per-partition top-k merged once (``TakeOrderedAndProject``)."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return counts.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last()).limit(k)


def top_k_per_group(
    counts: DataFrame,
    group_cols: list[str],
    count_col: str,
    key: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` highest-count keys within each group, numbered 1..k without gaps.

    ``counts`` is already aggregated (one row per group and key), so the window's partitions
    hold distinct keys, not raw events. Spark plans the ``rank <= k`` filter as a per-partition
    group limit before the window, so each group keeps at most ``k`` rows per input partition
    ahead of the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last())
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
