"""Sizes that follow from measured row counts: what to broadcast, and how many tasks share a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task of a shuffled table is given.
TASK_ROWS = 1_000_000


def tasks_for(df: DataFrame) -> int:
    """How many partitions to shuffle ``df`` into, so that a task's rows do not grow with the table.

    Adaptive execution sizes partitions by their compressed bytes; ids compress so well that
    the rows of one partition can exceed a task's memory by far. Never fewer than the session's
    own number, for which Spark would shuffle again. Counts ``df``, so call this on stored frames.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // TASK_ROWS))


def together(df: DataFrame, key: str, tasks: int | None) -> DataFrame:
    """``df`` with all rows of a ``key`` in one of ``tasks`` partitions; unchanged without ``tasks``."""
    return df if tasks is None else df.repartition(tasks, key)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs one job over ``df``; call this on stored or cheap frames
    (a Parquet table answers a count from its footers). Over the limit the
    frame is returned unchanged and Spark plans a shuffle join, which
    adaptive execution may still turn into a broadcast from measured sizes.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
