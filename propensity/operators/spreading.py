"""Hash partitions whose number follows the number of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def spread(df: DataFrame, cols: Sequence[str], n_rows: int) -> DataFrame:
    """``df`` partitioned by ``cols``, with about ``ROWS_PER_TASK`` of its at most ``n_rows`` rows in a partition.

    Adaptive execution joins small partitions by their compressed bytes, and
    scans cut files by theirs.  Rows that compress well can need thirty times
    as much in a sort or a hash table; a stated number of partitions is kept.
    """
    if n_rows <= ROWS_PER_TASK:
        return df
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, math.ceil(n_rows / ROWS_PER_TASK)), *cols)
