"""Labelled sources: one file set per label, read under one schema and stacked with the label."""

from __future__ import annotations

import logging
import warnings

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.sources.result_csv import read_result_csv

log = logging.getLogger(__name__)


class MissingSourceWarning(UserWarning):
    """A labelled source path does not exist and was skipped."""


def _is_missing_path(err: AnalysisException) -> bool:
    cls = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    condition = cls() if cls else None
    return condition == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_labelled_csv(
    spark: SparkSession, sources: dict[str, str], schema: T.StructType | str
) -> dict[str, DataFrame]:
    """``{label: DataFrame}`` for every source whose path exists.

    A missing path gives one :class:`MissingSourceWarning` naming its label and is skipped;
    if every path is missing, :class:`FileNotFoundError` is raised.
    """
    found: dict[str, DataFrame] = {}
    for label, path in sources.items():
        try:
            df = read_result_csv(spark, path, schema)
            df.schema  # resolves the path listing now
            found[label] = df
        except AnalysisException as err:
            if not _is_missing_path(err):
                raise
            message = f"source {label!r} skipped: {path} does not exist"
            log.warning(message)
            warnings.warn(message, MissingSourceWarning, stacklevel=2)
    if not found:
        raise FileNotFoundError(f"none of the {len(sources)} labelled sources exists")
    return found


def tagged_union(frames: dict[str, DataFrame], label_column: str = "label") -> DataFrame:
    """Stack the frames by column name with each frame's label in ``label_column``.

    Duplicates are kept; a column missing from one frame is NULL for its rows.
    """
    tagged = [df.select(F.lit(label).alias(label_column), *df.columns) for label, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
