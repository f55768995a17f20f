"""The monthly run: ingest the raw files, run both forms of the five analyses, compare timings.

Artifacts under ``output_dir``: ``events.parquet`` (the event table), ``dataframe/`` and
``sql/`` (five result CSVs and a timing log each) and ``comparison_table.csv`` (one row per
analysis, one seconds column per form and their ratio). A rerun replaces every artifact. If
ingest fails, nothing else runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators.compare import compare_measurements
from shopflow.plans.analyses import ANALYSIS_NAMES, RESULT_FILES
from shopflow.plans.ingest import ingest
from shopflow.plans.report import analysis_report, analysis_report_sql
from shopflow.sources.result_csv import write_result_csv

ARTIFACT_SCHEMA = "artifact STRING, rows BIGINT"
FORMS = ("dataframe", "sql")


def _csv_rows(spark: SparkSession, path: str) -> int:
    return spark.read.option("header", "true").option("multiLine", "true").csv(path).count()


def monthly_report(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Run the month end to end; returns ``(artifact, rows)`` for every artifact written."""
    events_path = os.path.join(output_dir, "events.parquet")
    written = ingest(spark, input_path, events_path)
    events = spark.read.parquet(events_path)
    logs = {
        "dataframe": analysis_report(spark, events, os.path.join(output_dir, "dataframe")),
        "sql": analysis_report_sql(spark, events, os.path.join(output_dir, "sql")),
    }
    comparison = compare_measurements(
        logs, key="analysis", value="seconds", ratios={"dataframe_over_sql": ("dataframe", "sql")}
    )
    comparison_path = os.path.join(output_dir, "comparison_table.csv")
    write_result_csv(comparison, comparison_path)
    artifacts = [("events", written)]
    for name in ANALYSIS_NAMES:
        file = RESULT_FILES[name]
        counts = {
            form: _csv_rows(spark, os.path.join(output_dir, form, file))
            for form in FORMS
        }
        if counts["dataframe"] != counts["sql"]:
            raise RuntimeError(f"{file}: the two forms wrote {counts} rows")
        artifacts.append((file.removesuffix(".csv"), counts["dataframe"]))
    artifacts.append(("comparison_table", _csv_rows(spark, comparison_path)))
    return spark.createDataFrame(artifacts, ARTIFACT_SCHEMA)
