"""Lateness of rows against an event-time watermark, computed in batch.

A row is late when its event time is earlier than M - allowed, M being the
largest event time among rows that arrived strictly before it. This is the
watermark an event-time stream would hold when the row arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.session import written


def with_watermark_max(df: DataFrame, time_ms: str, arrival: str, keys: list[str] | None = None,
                       bucket_ms: int = 1000) -> DataFrame:
    """Add `wm_max`: the largest `time_ms` among rows (of the same `keys`)
    with a strictly earlier `arrival` timestamp, or null for first arrivals.

    Arrivals are cut into buckets of `bucket_ms`. The maxima of whole earlier
    buckets come from a per-bucket table (one row per key and bucket, small
    next to the rows) with a running maximum; the rest comes from a window
    inside each bucket. No task ever sorts a whole stream. Both read the rows,
    which are therefore computed once and written to the work folder.
    """
    keys = keys or []
    rows = written(df, "arrived-rows").withColumn("_arr_us", F.unix_micros(F.col(arrival))).withColumn(
        "_bkt", F.floor(F.col("_arr_us") / F.lit(bucket_ms * 1000)))
    per_bucket = rows.groupBy(*keys, "_bkt").agg(F.max(time_ms).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, "_bkt", F.max("_bmax").over(before).alias("_carry"))
    within = (Window.partitionBy(*keys, "_bkt").orderBy("_arr_us")
              .rangeBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_inner", F.max(time_ms).over(within))
    rows = rows.join(carried, [*keys, "_bkt"], "left")
    wm = F.when(F.col("_carry").isNull(), F.col("_inner")).when(
        F.col("_inner").isNull(), F.col("_carry")).otherwise(F.greatest("_carry", "_inner"))
    return rows.withColumn("wm_max", wm).drop("_arr_us", "_bkt", "_carry", "_inner")


def late_flags(df: DataFrame, time_ms: str, arrival: str, allowed_ms: int,
               keys: list[str] | None = None, bucket_ms: int = 1000) -> DataFrame:
    """Add `is_late` and `lateness_ms` (M - time for late rows)."""
    out = with_watermark_max(df, time_ms, arrival, keys, bucket_ms)
    late = F.coalesce(F.col(time_ms) < F.col("wm_max") - F.lit(allowed_ms), F.lit(False))
    return out.withColumn("is_late", late).withColumn(
        "lateness_ms", F.when(late, F.col("wm_max") - F.col(time_ms)))
