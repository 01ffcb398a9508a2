"""Captured database changes routed to topics and dimension tables by a rules table."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FACTS = ("order_info", "order_detail", "payment_info", "cart_info", "favor_info", "refund_info", "comment_info")
DIMENSIONS = ("spu_info", "base_trademark", "base_category3")


def default_rules(spark: SparkSession) -> DataFrame:
    """(source_table, sink, target): facts go to topics, dimensions to their tables."""
    topics = {t: f"dwd_{t}" for t in FACTS} | {"refund_info": "dwd_order_refund_info"}
    rows = [(t, "topic", target) for t, target in topics.items()]
    rows += [(t, "table", f"DIM_{t.upper()}") for t in DIMENSIONS]
    return spark.createDataFrame(rows, "source_table string, sink string, target string")


def fact_changes(name: str, rows: DataFrame, *keep: Column) -> DataFrame:
    """Rows of a fact table as changes (source_table, op, payload): inserts, or updates once operated on."""
    op = F.lit("insert")
    if name == "order_info":
        op = F.when(F.col("operate_time").isNotNull(), "update").otherwise(op)
    values = F.struct(*[c for c in rows.columns if c != "recv_time"])
    return rows.select(F.lit(name).alias("source_table"), op.alias("op"), F.to_json(values).alias("payload"), *keep)


def dimension_changes(changes: DataFrame, *keep: Column) -> DataFrame:
    """Captured dimension changes; the payload is the new row, or the old one of a deletion."""
    image = F.when(F.col("op") == "delete", F.col("before")).otherwise(F.col("after"))
    return changes.select(F.col("table_name").alias("source_table"), "op",
                          F.to_json(F.map_filter(image, lambda _, v: v.isNotNull())).alias("payload"), *keep)


def route_changes(dim_changes: DataFrame, facts: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Every change with the sink and target of its table's rule; both null without a rule."""
    changes = reduce(DataFrame.unionByName, [fact_changes(n, df) for n, df in facts.items()],
                     dimension_changes(dim_changes))
    return changes.join(rules, "source_table", "left").select("source_table", "op", "sink", "target", "payload")


def write_routed(routed: DataFrame, out: str) -> None:
    """Write each target's changes apart under the new folder `out`, and those without a rule to `quarantine`."""
    routed.where(F.col("target").isNotNull()).write.partitionBy("sink", "target").parquet(os.path.join(out, "routed"))
    routed.where(F.col("target").isNull()).write.parquet(os.path.join(out, "quarantine"))
