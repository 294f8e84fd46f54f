"""Intermediate tables that several steps read, stored once on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketry.workspace import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then read files that every executor reaches, instead of
    recomputing the table or depending on the executor that made it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
