"""Lineage cuts and size-checked broadcasts.

A plan that reads the same derived rows twice (for example rows and their
per-window summary) would otherwise parse the raw JSON twice.  ``materialize``
writes the rows once to the shared checkpoint folder; both uses then read that
copy, and a lost executor recomputes nothing upstream of it.

The copy is a Parquet table, so joins are planned by its real size.  For decoded rows
Spark's own estimate is a hundred times too small, since it takes parsed payloads for wide
ones; it would broadcast all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.config import new_work_dir

# Largest row count of a summary table that is broadcast to every task.
MAX_BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a reader of it."""
    path = new_work_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a summary table and mark it for broadcast if its measured row
    count is within ``max_rows``; otherwise leave it to a shuffle join, where
    adaptive execution splits skewed keys."""
    small = materialize(df)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small
