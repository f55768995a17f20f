"""Run the five analyses, save their results and time them; check both forms agree.

``analysis_report`` runs the DataFrame forms and ``analysis_report_sql`` the SQL forms. Each
analysis is timed from the start of planning to its result being written as a headed CSV, which
is when it is fully materialised; nothing is collected to the driver. The timing log
``(analysis, seconds)`` is itself saved as a headed CSV and returned.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.plans.analyses import ANALYSES, ANALYSIS_NAMES, RESULT_FILES
from shopflow.plans.analyses_sql import SQL_ANALYSES
from shopflow.schema import TIMING_SCHEMA
from shopflow.sources.result_csv import write_result_csv

TIMING_FILE = "timings.csv"


def _run_and_time(
    spark: SparkSession,
    results: dict[str, Callable[[], DataFrame]],
    output_dir: str,
) -> DataFrame:
    timings = []
    for name in ANALYSIS_NAMES:
        start = time.perf_counter()
        write_result_csv(results[name](), os.path.join(output_dir, RESULT_FILES[name]))
        timings.append((name, float(time.perf_counter() - start)))
    log = spark.createDataFrame(timings, TIMING_SCHEMA)
    write_result_csv(log, os.path.join(output_dir, TIMING_FILE))
    return log


def analysis_report(spark: SparkSession, events: DataFrame, output_dir: str) -> DataFrame:
    """DataFrame forms: write ``01_activity_distribution.csv`` .. ``05_daily_purchase_trend.csv``
    and ``timings.csv`` under ``output_dir`` (each replaced on rerun); return the timing log."""
    results = {name: (lambda f=f: f(events)) for name, f in ANALYSES.items()}
    return _run_and_time(spark, results, output_dir)


def analysis_report_sql(spark: SparkSession, events: DataFrame, output_dir: str) -> DataFrame:
    """SQL forms of :func:`analysis_report`, with the same files and timing log."""
    results = {name: (lambda f=f: f(spark, events)) for name, f in SQL_ANALYSES.items()}
    return _run_and_time(spark, results, output_dir)


def _with_position(df: DataFrame) -> DataFrame:
    # The id grows with partition index and with row order inside a partition, so numbering by
    # it follows the result's order. Results compared here are aggregates (a few rows per
    # event type, day or top-k slot), so the single ordered window stays small.
    return df.withColumn(
        "_pos", F.row_number().over(Window.orderBy(F.monotonically_increasing_id()))
    )


def compare_results(name: str, frame: DataFrame, sql: DataFrame) -> DataFrame:
    """One row ``(analysis, rows_frame, rows_sql, same)``: ``same`` is true exactly when both
    results have equal column names, types, rows and row order (NULL equal to NULL)."""
    same_schema = [(f.name, f.dataType) for f in frame.schema] == [
        (f.name, f.dataType) for f in sql.schema
    ]
    a, b = _with_position(frame).alias("a"), _with_position(sql).alias("b")
    if same_schema:
        row_equal: Column = F.lit(True)
        for c in frame.columns:
            row_equal = row_equal & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    else:
        row_equal = F.lit(False)
    joined = a.join(b, F.col("a._pos") == F.col("b._pos"), "full_outer")
    mismatch = F.when(
        F.col("a._pos").isNull() | F.col("b._pos").isNull() | ~row_equal, 1
    ).otherwise(0)
    return joined.agg(
        F.lit(name).alias("analysis"),
        F.count(F.col("a._pos")).alias("rows_frame"),
        F.count(F.col("b._pos")).alias("rows_sql"),
        (F.lit(same_schema) & (F.coalesce(F.sum(mismatch), F.lit(0)) == 0)).alias("same"),
    )


def result_parity(spark: SparkSession, events: DataFrame) -> DataFrame:
    """``(analysis, rows_frame, rows_sql, same)`` for the five analyses, in report order."""
    rows = [
        compare_results(name, ANALYSES[name](events), SQL_ANALYSES[name](spark, events))
        for name in ANALYSIS_NAMES
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
