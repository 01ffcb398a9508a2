"""The warehouse layers derived from one folder of input tables.

`Warehouse` wires the layer functions together: raw tables in, parsed logs,
order-wide and payment-wide lines, current dimensions, product events and
the statistics tables out. Layers are lazy DataFrames; nothing runs until a
report is computed or written.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopstream.functions.time import LOCAL_OFFSET
from shopstream.plans import dimensions, logs, orders, products, sensors, traffic
from shopstream.plans.keywords import product_keyword_stats, search_keyword_stats
from shopstream.session import ensure_checkpoint_dir
from shopstream.sources.tables import Tables

#: Number of partitions over which raw log lines are dealt before they are parsed.
LOG_PARTITIONS = "spark.shopstream.log.partitions"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, offset: str = LOCAL_OFFSET,
                 reuse_pages: bool = False):
        self.spark = spark
        self.t = Tables(spark, root)
        self.offset = offset
        # Set when a job reads page logs through several layers.
        self.reuse_pages = reuse_pages

    @cached_property
    def app_log(self) -> DataFrame:
        """The raw log table. Its lines cost much to parse, so a log of few large
        splits can be dealt over more tasks with the session setting
        `LOG_PARTITIONS`; leave it unset where the log has splits for all cores."""
        partitions = self.spark.conf.get(LOG_PARTITIONS, None)
        return self.t.app_log.repartition(int(partitions)) if partitions else self.t.app_log

    @cached_property
    def page_rows(self) -> DataFrame:
        return logs.page_rows(self.app_log)

    @cached_property
    def page_layer(self) -> DataFrame:
        """Parsed page logs written once to the checkpoint folder, for jobs
        that read them several times (each read would parse every line
        again). The written layer also cuts the lineage, so a lost executor
        recomputes from it rather than from the raw lines."""
        ensure_checkpoint_dir(self.spark)
        return self.page_rows.checkpoint(eager=True)

    @cached_property
    def visit_layer(self) -> DataFrame:
        """The page-log columns the visitor statistics read, written once:
        the three visitor measures each read them."""
        ensure_checkpoint_dir(self.spark)
        cols = ("kafka_offset", "mid", "vc", "ch", "ar", "is_new", "last_page_id", "duration_ms",
                "event_time")
        return self.page_rows.select(*cols).checkpoint(eager=True)

    @cached_property
    def pages(self) -> DataFrame:
        return logs.page_log_parse(self.app_log)

    @cached_property
    def order_wide(self) -> DataFrame:
        return orders.order_wide(self.t.order_detail, self.t.order_info, self.t.base_province)

    @cached_property
    def payment_wide(self) -> DataFrame:
        return orders.payment_wide(self.t.payment_info, self.order_wide, offset=self.offset)

    @cached_property
    def orders_current(self) -> DataFrame:
        return orders.order_state_upsert(self.t.order_info, self.offset)

    @cached_property
    def dims(self) -> DataFrame:
        return dimensions.dim_upkeep(self.t.dim_changes)

    @cached_property
    def dim_history(self) -> DataFrame:
        return dimensions.dim_version_history(self.t.dim_changes)

    @cached_property
    def product_events(self) -> DataFrame:
        t = self.t
        return products.product_events(
            self.page_layer if self.reuse_pages else self.page_rows, t.favor_info, t.cart_info, self.order_wide, self.payment_wide,
            t.refund_info, t.comment_info, offset=self.offset)

    @cached_property
    def product_stats(self) -> DataFrame:
        return products.product_stats(self.product_events, self.t.sku_info, self.dims,
                                      offset=self.offset)

    @cached_property
    def province_stats(self) -> DataFrame:
        return orders.province_stats(self.order_wide, offset=self.offset)

    @cached_property
    def visitor_stats(self) -> DataFrame:
        return traffic.visitor_stats(self.visit_layer, offset=self.offset)

    @cached_property
    def keyword_stats(self) -> DataFrame:
        search = search_keyword_stats(self.page_layer, offset=self.offset)
        return search.unionByName(product_keyword_stats(self.product_stats, self.offset))

    @cached_property
    def readings(self) -> DataFrame:
        return sensors.sensor_parse(self.t.sensor_log)

    STATS_TABLES = ("product_stats", "province_stats", "visitor_stats", "keyword_stats")

    def write_layers(self, out: str) -> None:
        """Write the detail layers the statistics jobs read: order-wide
        lines, payment-wide JSON values, unique visits and one current
        snapshot per dimension table. Each is a deterministic function of
        the inputs, so a rerun on the same inputs writes the same rows.
        `out` is a new folder per run; nothing existing is replaced."""
        self.order_wide.write.parquet(os.path.join(out, "order_wide"))
        orders.payment_wide_json(self.payment_wide).write.text(os.path.join(out, "payment_wide"))
        traffic.unique_visits(self.pages, self.offset).write.partitionBy("day").parquet(
            os.path.join(out, "unique_visits"))
        self.dims.write.partitionBy("table_name").parquet(os.path.join(out, "dims"))
        orders.order_state_upsert(self.t.order_info, self.offset, keep_arrival=True).write.parquet(
            os.path.join(out, "order_state"))

    def write_stats(self, out: str, tables: tuple[str, ...] = STATS_TABLES) -> None:
        """Write the statistics tables under `out` (a new folder per run),
        partitioned by `dt`, for the dashboard queries to read one day's
        partition at a time."""
        for name in tables:
            getattr(self, name).write.partitionBy("dt").parquet(os.path.join(out, name))


def read_stats(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A stored statistics table; filters on `dt` prune its partitions."""
    return spark.read.parquet(os.path.join(out, name))
