"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopstream.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under `spark.checkpoint.dir` and return it read back.

    Later steps then start from files that every executor can read, so the loss
    of an executor never repeats the work before them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
