"""Locating input tables and scratch space.

Input tables are Parquet files named ``<table>.parquet`` inside a tables folder. Jobs that write
intermediate or result files put them under the shared folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster must be storage every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet``; filters and column selection reach the scan."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_work_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir). Only a
    ``local[...]`` session without one gets a fresh folder of its own, which is then set as the
    session's checkpoint dir; a cluster session without the setting is an error, because a
    machine-local folder is not visible to executors.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if configured:
        if not current:
            # DataFrame.checkpoint() writes under the SparkContext's folder.
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors before running jobs "
            "that write intermediate tables"
        )
    folder = tempfile.mkdtemp(prefix="shopflow-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    sc.setCheckpointDir(folder)
    return folder


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder path for one run of ``job`` under :func:`shared_work_dir`.

    The folder is not created here; Spark's writers create it. Results returned lazily over
    files in it stay readable after the function returns.
    """
    return os.path.join(shared_work_dir(spark), "shopflow-runs", f"{job}-{uuid.uuid4().hex}")
