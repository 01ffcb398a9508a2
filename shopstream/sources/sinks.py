"""Sinks: idempotent batch writes for `foreachBatch`, and CSV and text exports."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_folder(root: str, batch_id: int) -> str:
    """Where one attempt of a micro-batch writes: a new folder per attempt,
    under its batch id, named so that later attempts sort later. Nothing is
    overwritten or deleted; a batch replayed after a failure writes a second
    attempt, and readers keep only the latest attempt of each batch
    (`read_batches`), so replays never duplicate rows."""
    attempt = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    return os.path.join(root, f"batch={batch_id}", f"attempt={attempt}")


def write_batch_parquet(df: DataFrame, root: str, batch_id: int,
                        partition_by: list[str] | None = None) -> str:
    """Write one attempt of a micro-batch as Parquet; returns its folder."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    folder = batch_folder(root, batch_id)
    w.parquet(folder)
    return folder


def write_batch_text(df: DataFrame, column: str, root: str, batch_id: int,
                     partition_by: list[str] | None = None) -> None:
    """Write one attempt of a micro-batch as text lines of `column`."""
    cols = [column] + (partition_by or [])
    w = df.select(*cols).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """Rows written by `write_batch_*`, keeping the latest attempt of every
    batch; the `batch` column stays, `attempt` is dropped. With `schema`, the
    batches may also all be empty."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(f"{schema}, batch BIGINT, attempt STRING")
    rows = reader.load(root)
    latest = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return rows.join(latest, ["batch", "attempt"], "left_semi").drop("attempt")


def earlier_batches(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """Rows with the columns of `schema` that the batches before `batch_id`
    wrote. A batch that is replayed sees the same rows again."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return read_batches(spark, root, schema=schema).where(F.col("batch") < batch_id).drop("batch")


def as_csv_value(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows as CSV text in a `value` column, for a topic or a text sink."""
    return df.select(F.to_csv(F.struct(*columns)).alias("value"))
