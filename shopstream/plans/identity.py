"""Devices and logged-in users linked into people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.components import connected_components
from shopstream.session import written


def device_user_links(pages: DataFrame) -> DataFrame:
    """Each device's group: devices and users connected through page logs
    that carry both. group_id is the smallest device id of the group."""
    # Written once, since edges and single devices both come from these pairs.
    links = written(pages.where(F.col("mid").isNotNull()).select(
        "mid", F.when(F.length("uid") > 0, F.col("uid")).alias("uid")).distinct(), "device-users")
    pairs = links.where(F.col("uid").isNotNull())
    # Node ids carry their kind so device and user ids never collide.
    edges = pairs.select(F.concat(F.lit("d:"), "mid").alias("u"),
                         F.concat(F.lit("u:"), "uid").alias("v"))
    comp = connected_components(edges)
    members = comp.select(
        "component",
        F.when(F.col("node").startswith("d:"), F.expr("substring(node, 3)")).alias("mid"),
        F.when(F.col("node").startswith("u:"), F.expr("substring(node, 3)")).alias("uid"))
    groups = members.groupBy("component").agg(
        F.min("mid").alias("group_id"), F.count("mid").alias("devices"),
        F.count("uid").alias("users"))
    linked = members.where(F.col("mid").isNotNull()).join(groups, "component").select(
        "mid", "group_id", "devices", "users")
    alone = links.select("mid").distinct().join(linked.select("mid"), "mid", "left_anti").select(
        "mid", F.col("mid").alias("group_id"), F.lit(1).cast("bigint").alias("devices"),
        F.lit(0).cast("bigint").alias("users"))
    return linked.unionByName(alone)
