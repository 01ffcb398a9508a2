"""Access to the warehouse's input tables stored as Parquet.

Each input is one Parquet dataset named after the table under a root folder.
Reads are lazy: Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the warehouse, as they arrive from the log topic and the
# captured business database.
FACT_TABLES = (
    "order_info", "order_detail", "payment_info", "cart_info",
    "favor_info", "refund_info", "comment_info",
)
INPUT_TABLES = ("app_log", *FACT_TABLES, "sku_info", "base_province", "dim_changes", "sensor_log")

_MONEY = "DECIMAL(16,2)"
# Declared schemas of the inputs: nothing is inferred from the files, and a
# read needs no job to discover the schema.
SCHEMAS = {
    "app_log": "kafka_offset BIGINT, recv_time TIMESTAMP, line STRING",
    "order_info": f"id BIGINT, user_id BIGINT, province_id BIGINT, order_status STRING, "
                  f"total_amount {_MONEY}, activity_reduce_amount {_MONEY}, "
                  f"coupon_reduce_amount {_MONEY}, original_total_amount {_MONEY}, "
                  f"create_time STRING, operate_time STRING, recv_time TIMESTAMP",
    "order_detail": f"id BIGINT, order_id BIGINT, sku_id BIGINT, order_price {_MONEY}, "
                    f"sku_num BIGINT, sku_name STRING, create_time STRING, "
                    f"split_total_amount {_MONEY}, split_activity_amount {_MONEY}, "
                    f"split_coupon_amount {_MONEY}, create_ts BIGINT, recv_time TIMESTAMP",
    "payment_info": f"id BIGINT, order_id BIGINT, user_id BIGINT, total_amount {_MONEY}, "
                    f"subject STRING, payment_type STRING, create_time STRING, "
                    f"callback_time STRING, recv_time TIMESTAMP",
    "cart_info": f"id BIGINT, user_id BIGINT, sku_id BIGINT, cart_price {_MONEY}, sku_num BIGINT, "
                 f"sku_name STRING, source_type STRING, is_ordered BOOLEAN, order_time STRING, "
                 f"create_time STRING, recv_time TIMESTAMP",
    "favor_info": "id BIGINT, user_id BIGINT, sku_id BIGINT, spu_id BIGINT, is_cancel STRING, "
                  "create_time STRING, cancel_time STRING, recv_time TIMESTAMP",
    "refund_info": f"id BIGINT, user_id BIGINT, order_id BIGINT, sku_id BIGINT, refund_type STRING, "
                   f"refund_num BIGINT, refund_amount {_MONEY}, refund_reason_type STRING, "
                   f"refund_reason_txt STRING, refund_status STRING, create_time STRING, "
                   f"recv_time TIMESTAMP",
    "comment_info": "id BIGINT, user_id BIGINT, nick_name STRING, sku_id BIGINT, spu_id BIGINT, "
                    "order_id BIGINT, appraise STRING, comment_txt STRING, create_time STRING, "
                    "recv_time TIMESTAMP",
    "sku_info": f"id BIGINT, spu_id BIGINT, price {_MONEY}, sku_name STRING, sku_desc STRING, "
                f"weight DOUBLE, tm_id BIGINT, category3_id BIGINT, is_sale BOOLEAN, "
                f"create_time STRING",
    "base_province": "id BIGINT, name STRING, region_id BIGINT, area_code STRING, "
                     "iso_code STRING, iso_3166_2 STRING",
    "dim_changes": "table_name STRING, op STRING, before MAP<STRING,STRING>, "
                   "after MAP<STRING,STRING>, seq BIGINT, commit_time TIMESTAMP",
    "sensor_log": "kafka_offset BIGINT, line STRING",
}


class Tables:
    """Named input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def schema(self, name: str):
        return self.get(name).schema
