"""Cutting the lineage of intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopflow.sources.tables import shared_work_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the session's shared checkpoint folder."""
    shared_work_dir(df.sparkSession)
    return df.checkpoint()
