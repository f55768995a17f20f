"""How many tasks a step over a whole table is dealt to.

Spark merges the parts of a shuffle until there are about as many as cores, and cuts a scan by bytes of compressed
files. Either way a larger table means more rows, and more memory, per task. Steps that sort or group most rows of a
table therefore name their number of tasks, which grows with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame, least: int | None = None) -> int:
    """As many tasks as give each about ``ROWS_PER_TASK`` rows of ``df``, and at least ``least`` (one per core).

    The rows are counted; for a stored table this reads only the footers of its files.
    """
    return max(least or df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
