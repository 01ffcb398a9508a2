"""Dimension upkeep from captured changes, version history and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions.text import integer_or_null

# Column of the display name in each captured dimension table.
NAME_FIELD = {"spu_info": "spu_name", "base_trademark": "tm_name", "base_category3": "name"}
CHANGE_OPS = ("insert", "update", "delete")


def _changes(dim_changes: DataFrame) -> DataFrame:
    """Insert, update and delete rows with an integer id; a delete takes its
    id from the row image before the change."""
    ch = dim_changes.where(F.col("op").isin(*CHANGE_OPS))
    id_text = F.when(F.col("op") == "delete", F.col("before")["id"]).otherwise(F.col("after")["id"])
    name = F.lit(None).cast("string")
    for table, field in NAME_FIELD.items():
        name = F.when(F.col("table_name") == table, F.col("after")[field]).otherwise(name)
    return ch.select(
        "table_name", integer_or_null(id_text).alias("id"), "op", "seq", "commit_time",
        name.alias("name"), F.col("after").alias("attrs"),
    ).where(F.col("id").isNotNull())


def dim_upkeep(dim_changes: DataFrame) -> DataFrame:
    """Current row per (table_name, id): the change with the largest seq
    decides, and a delete leaves no row. Replayed changes (same seq) are
    copies, so they cannot change the result; rerunning is idempotent."""
    latest = _changes(dim_changes).groupBy("table_name", "id").agg(
        F.max_by(F.struct("op", "name", "attrs"), F.col("seq")).alias("cur"))
    return latest.where(F.col("cur.op") != "delete").select(
        "table_name", "id", F.col("cur.name").alias("name"), F.col("cur.attrs").alias("attrs"))


def dim_version_history(dim_changes: DataFrame) -> DataFrame:
    """Every inserted or updated version of a dimension row with its validity
    interval [valid_from, valid_to); the next change of the same row (any op)
    closes it."""
    ch = _changes(dim_changes).dropDuplicates(["table_name", "id", "seq"])
    w = Window.partitionBy("table_name", "id").orderBy("seq")
    versions = ch.withColumn("valid_to", F.lead("commit_time").over(w))
    return versions.where(F.col("op") != "delete").select(
        "table_name", "id", "seq", "name",
        F.col("commit_time").alias("valid_from"), "valid_to")


def current_names(current: DataFrame, table: str, id_col: str, name_col: str) -> DataFrame:
    """(id, name) of one current dimension table under the given names."""
    return current.where(F.col("table_name") == table).select(
        F.col("id").alias(id_col), F.col("name").alias(name_col))


def sku_attributes(sku_info: DataFrame) -> DataFrame:
    """SKU dimension columns under product-stats names."""
    return sku_info.select(
        F.col("id").alias("sku_id"), "sku_name", F.col("price").alias("sku_price"),
        "spu_id", "tm_id", "category3_id")


def enrich_with_dims(df: DataFrame, sku_info: DataFrame, current: DataFrame) -> DataFrame:
    """Left lookups: SKU attributes, then family, brand and category names.
    A missing dimension row leaves nulls and keeps the fact row. The
    dimension sides are catalogue-sized; Spark broadcasts them only when its
    size estimate is under the configured threshold."""
    out = df.join(sku_attributes(sku_info), "sku_id", "left")
    out = out.join(current_names(current, "spu_info", "spu_id", "spu_name"), "spu_id", "left")
    out = out.join(current_names(current, "base_trademark", "tm_id", "tm_name"), "tm_id", "left")
    out = out.join(current_names(current, "base_category3", "category3_id", "category3_name"),
                   "category3_id", "left")
    return out
