"""Writing tables: Parquet directories and headerless CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the Parquet directory at ``path`` with ``df``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_compacted(df: DataFrame, path: str, files: int | None = 1) -> None:
    """Replace ``path`` with ``df`` in exactly ``files`` part files.

    ``repartition`` (not ``coalesce``) keeps the upstream stage parallel and
    only the final write narrows. ``files=None`` keeps the frame's own
    partitioning, the right choice for large tables.
    """
    if files is not None:
        df = df.repartition(files)
    write_parquet(df, path)


def export_csv(df: DataFrame, path: str, columns: Sequence[str], keys: Sequence[str] = (),
               files: int = 1) -> None:
    """Replace ``path`` with a headerless CSV of ``columns``, sorted by ``keys`` in each file.

    Rows are hash-partitioned on ``keys`` into ``files`` files, so two exports
    of frames with the same keys and the same ``files`` place every key in
    the same-numbered file at the same position: they align row by row. With
    one file the output is fully sorted. NULL is written as an empty field.
    """
    keys = list(keys)
    out = df.repartition(files, *keys) if keys else df.repartition(files)
    if keys:
        out = out.sortWithinPartitions(*keys)
    out.select(*columns).write.mode("overwrite").option("header", "false").csv(path)
