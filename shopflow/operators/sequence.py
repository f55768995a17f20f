"""Ordered per-key scans that stay parallel when one key holds a large share of the rows.

A plain ``lag`` or running sum over ``Window.partitionBy(key)`` sends every row of a key to one
task, so a hot user or product (a crawler, a best seller) becomes one huge task. Here each key's
rows are also split by a coarse, order-preserving bucket (for example the hour of the event):

1. the rows are exchanged once on (key, bucket), to more tasks the more rows there are; rows with
   equal order values are merged with a count, and one sort feeds all window functions: the
   previous row's values and a running count of segment starts, plus each bucket's first and last
   values and its total of starts;
2. the first row of each bucket carries that summary; a window over these summary rows per key
   (a key has at most one per bucket, so this stays small) decides whether each bucket's first
   row starts a segment and how many starts come before the bucket;
3. the summaries are joined back on (key, bucket), which the rows are already partitioned by.

Key and bucket are held in one struct, which is never NULL itself. So the join compares it plainly and finds the rows
where they are; with nullable columns it would exchange and sort all rows again, in about as many tasks as cores.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.spread import tasks_for

BUCKET = "_bucket"
PLACE = "_place"

# is_start(prev, cur) -> BOOLEAN Column; prev(c) and cur(c) give the previous and current row's
# value of carried column c. prev(c) is NULL on a key's first row.
StartRule = Callable[[Callable[[str], Column], Callable[[str], Column]], Column]


def ordered_segments(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    is_start: StartRule,
    carry: list[str] | None = None,
    number_col: str = "segment",
    weight_col: str = "n",
    prev_prefix: str = "prev_",
    next_prefix: str | None = None,
) -> DataFrame:
    """Number the segments of each key's rows in ``order``.

    Returns one row per distinct (keys, order) with ``weight_col`` (how many input rows it
    stands for), ``prev_<c>`` for each carried column (its value on the previous distinct row of
    the key, NULL on the key's first) and ``number_col``: 1 + the number of distinct rows up to
    this one, after the key's first, where ``is_start`` holds. Carried columns must be among
    ``order``; ``bucket`` must not decrease as ``order`` increases. Keys must not be NULL.

    With ``next_prefix`` (for example ``"next_"``) each carried column also gets the value on the
    next distinct row of the key (NULL on its last), stitched across buckets the same way.

    Rows whose first order value is NULL are left out. They are dropped after the first window
    rather than by the caller: a filter there is not pushed back into the scan, so an expensive
    order expression (a parsed time) is evaluated once per row instead of twice.
    """
    carry = list(carry or order)
    rows = (
        df.select(*keys, *order)
        .withColumn(BUCKET, bucket)
        .select(F.struct(*keys, BUCKET).alias(PLACE), *order)
        .repartition(tasks_for(df), PLACE)
        .groupBy(PLACE, *order)
        .agg(F.count(F.lit(1)).alias(weight_col))
    )
    within = Window.partitionBy(PLACE).orderBy(*order)
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_first", F.row_number().over(within) == 1)
    if next_prefix is not None:
        rows = rows.withColumn("_last", F.row_number().over(within) == F.count(F.lit(1)).over(whole))
    for c in carry:
        rows = (
            rows.withColumn(f"_lag_{c}", F.lag(c).over(within))
            .withColumn(f"_head_{c}", F.first(c).over(whole))
            .withColumn(f"_tail_{c}", F.last(c).over(whole))
        )
        if next_prefix is not None:
            rows = rows.withColumn(f"_lead_{c}", F.lead(c).over(within))
    inner = is_start(lambda c: F.col(f"_lag_{c}"), F.col)
    rows = rows.withColumn("_inner", F.when(F.col("_first"), F.lit(0)).otherwise(inner.cast("int")))
    rows = rows.withColumn("_inner_run", F.sum("_inner").over(running)).withColumn(
        "_inner_total", F.sum("_inner").over(whole)
    )
    # NULL first order values sort first and form buckets of their own (their bucket is NULL
    # too), so dropping them here leaves every other bucket's windows unchanged.
    rows = rows.where(F.col(order[0]).isNotNull())

    summary = rows.where(F.col("_first")).select(
        PLACE,
        F.struct(*[F.col(f"_head_{c}").alias(c) for c in carry]).alias("_head"),
        F.struct(*[F.col(f"_tail_{c}").alias(c) for c in carry]).alias("_tail"),
        "_inner_total",
    )
    by_bucket = Window.partitionBy(*[F.col(PLACE)[c] for c in keys]).orderBy(F.col(PLACE)[BUCKET])
    summary = summary.withColumn("_prev_tail", F.lag("_tail").over(by_bucket))
    if next_prefix is not None:
        summary = summary.withColumn("_next_head", F.lead("_head").over(by_bucket))
    head_start = is_start(lambda c: F.col(f"_prev_tail.{c}"), lambda c: F.col(f"_head.{c}"))
    summary = summary.withColumn(
        "_head_start", F.when(F.col("_prev_tail").isNull(), F.lit(1)).otherwise(head_start.cast("int"))
    )
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        PLACE,
        "_prev_tail",
        *(["_next_head"] if next_prefix is not None else []),
        "_head_start",
        F.coalesce(F.sum(F.col("_inner_total") + F.col("_head_start")).over(earlier), F.lit(0)).alias(
            "_before"
        ),
    )

    joined = rows.join(summary, PLACE)
    for c in carry:
        joined = joined.withColumn(
            f"{prev_prefix}{c}",
            F.when(F.col("_first"), F.col(f"_prev_tail.{c}")).otherwise(F.col(f"_lag_{c}")),
        )
        if next_prefix is not None:
            joined = joined.withColumn(
                f"{next_prefix}{c}",
                F.when(F.col("_last"), F.col(f"_next_head.{c}")).otherwise(F.col(f"_lead_{c}")),
            )
    joined = joined.withColumn(
        number_col, F.col("_before") + F.col("_head_start") + F.col("_inner_run")
    )
    nexts = [f"{next_prefix}{c}" for c in carry] if next_prefix is not None else []
    return joined.select(
        *[F.col(PLACE)[c].alias(c) for c in keys], *order, weight_col, *[f"{prev_prefix}{c}" for c in carry], *nexts, number_col
    )
