"""Data-quality audits: repeated deliveries, late arrivals and dimension misses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import LOCAL_OFFSET, epoch_ms, parse_local_time
from shopstream.operators.lateness import late_flags
from shopstream.plans.dimensions import current_names


def duplicate_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct records and repeated rows per table. A record is the
    row without its arrival time (for app_log, the line alone); nulls
    compare equal, as in grouping."""
    parts = []
    for name, df in tables.items():
        cols = ["line"] if name == "app_log" else [c for c in df.columns if c != "recv_time"]
        records = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(records.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_records"),
        ).select(F.lit(name).alias("table_name"), "total_rows", "distinct_records",
                 (F.col("total_rows") - F.col("distinct_records")).alias("repeated_rows")))
    return reduce(DataFrame.unionByName, parts)


def late_row_report(inputs: dict[str, DataFrame], allowed_ms: int = 2000,
                    bucket_ms: int = 1000) -> DataFrame:
    """Per input: rows considered, rows later than the allowed disorder, and
    the largest lateness. Each input is a frame of (time_ms, recv_time);
    all inputs are processed together, keyed by their name, so the report
    costs one set of shuffles whatever the number of inputs."""
    tagged = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("input_name"), "time_ms", "recv_time")
        for name, df in inputs.items()])
    flagged = late_flags(tagged.where(F.col("time_ms").isNotNull()), "time_ms", "recv_time",
                         allowed_ms, keys=["input_name"], bucket_ms=bucket_ms)
    counts = flagged.groupBy("input_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_late"), F.lit(1))).alias("late_rows"),
        F.max("lateness_ms").cast("bigint").alias("max_lateness_ms"))
    # An input without usable rows still has its line in the report.
    names = tagged.sparkSession.createDataFrame([(n,) for n in inputs], "input_name string")
    return names.join(counts, "input_name", "left").fillna(0, ["rows", "late_rows"])


def fact_times(df: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """(local create time in ms, arrival time) of a business table, for the lateness report."""
    return df.select(epoch_ms(parse_local_time("create_time", offset)).alias("time_ms"),
                     "recv_time")


MISS_KINDS = ("sku", "spu", "trademark", "category3")


def dimension_miss_audit(wide: DataFrame, sku_info: DataFrame, current: DataFrame) -> DataFrame:
    """Order lines whose SKU, family, brand or category has no current
    dimension row, with the amount at stake; a line can miss several."""
    sku = sku_info.select(F.col("id").alias("sku_id"), "spu_id", "tm_id", "category3_id",
                          F.lit(True).alias("_sku"))
    lines = wide.select("sku_id", "split_total_amount").join(sku, "sku_id", "left")
    for table, col, flag in (("spu_info", "spu_id", "_spu"), ("base_trademark", "tm_id", "_tm"),
                             ("base_category3", "category3_id", "_cat")):
        names = current_names(current, table, col, "_n").select(col, F.lit(True).alias(flag))
        lines = lines.join(names, col, "left")
    has_sku = F.coalesce(F.col("_sku"), F.lit(False))
    miss = {
        "sku": ~has_sku,
        "spu": has_sku & F.col("_spu").isNull(),
        "trademark": has_sku & F.col("_tm").isNull(),
        "category3": has_sku & F.col("_cat").isNull(),
    }
    aggs = []
    for kind, cond in miss.items():
        aggs.append(F.count(F.when(cond, F.lit(1))).alias(f"{kind}_lines"))
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("split_total_amount"))),
                               F.lit(0)).cast("decimal(26,2)").alias(f"{kind}_amount"))
    totals = lines.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(k).alias("miss_kind"), F.col(f"{k}_lines").alias("lines"),
                              F.col(f"{k}_amount").alias("amount")) for k in MISS_KINDS])
    return totals.select(F.inline(rows))
