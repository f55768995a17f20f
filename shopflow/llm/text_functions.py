"""Turning a Python function of one text into a Spark column function over Arrow batches."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Texts held as Python objects at a time.
SLICE = 250


def release_memory() -> None:
    """Hands free memory back to the system at the end of a task, as Python workers stay for other tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def per_text(
    make: Callable[[], Callable[[str], object]], spark_type: str, arrow_type: pa.DataType
) -> Callable[[Column], Column]:
    """A column function applying what ``make`` returns to every text; NULL counts as empty.

    ``make`` runs once per task, so what is costly to build is built there.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make()
        for texts in batches:
            slices = (texts.slice(start, SLICE).to_pylist() for start in range(0, len(texts), SLICE))
            results = [pa.array([function(text or "") for text in part], type=arrow_type) for part in slices]
            yield pa.concat_arrays(results) if results else pa.array([], type=arrow_type)
        release_memory()

    return lambda text: arrow_udf(apply, spark_type)(text)
