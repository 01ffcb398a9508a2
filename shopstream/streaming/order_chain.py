"""From order, line and payment changes to statistics, as live streams.

    order_info, order_detail -> topic of order-wide lines -+-> order statistics
                                                           |        ^
                             payment_info -> topic of payment-wide rows

Each job reads what the one before published. Rows can arrive in any order and
however late: a job keeps the rows it has read, and joins each micro-batch with
them in both directions, so nothing depends on a watermark. If a change alters
rows that were already published, these are taken back and published anew.

Rows of earlier batches are found by the range of order ids in the batch at hand.
Ids rise with time, so Parquet's statistics leave out nearly all old files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.time import LOCAL_OFFSET, local_date, parse_local_time
from shopstream.plans import orders, products
from shopstream.sources.sinks import earlier_batches, read_batches, write_batch_parquet
from shopstream.sources.topics import ENVELOPE, FolderTopic, Topic, decode, encode, new_records
from shopstream.streaming.jobs import Trigger

WIDE = ("detail_id BIGINT, order_id BIGINT, user_id BIGINT, sku_id BIGINT, sku_num BIGINT, "
        "split_total_amount DECIMAL(16,2), create_time STRING, province_id BIGINT, province_name STRING, "
        "province_area_code STRING, province_iso_code STRING, province_3166_2_code STRING")
WIDE_REQUIRED = ("detail_id", "order_id", "split_total_amount", "create_time")
PAYMENT_WIDE = ("payment_id BIGINT, payment_type STRING, payment_create_time STRING, detail_id BIGINT, "
                "order_id BIGINT, sku_id BIGINT, split_total_amount DECIMAL(16,2), order_create_time STRING, "
                "province_id BIGINT")
PAYMENT_WIDE_REQUIRED = ("payment_id", "order_id", "split_total_amount", "payment_create_time")

_HEADS = "order_id BIGINT, user_id BIGINT, province_id BIGINT"
_LINES = ("id BIGINT, order_id BIGINT, sku_id BIGINT, sku_num BIGINT, split_total_amount DECIMAL(16,2), "
          "create_time STRING")
_AMOUNT = "DECIMAL(28,2)"
_PRODUCT_TOTALS = (f"w_ms BIGINT, sku_id BIGINT, order_id BIGINT, paid_order_id BIGINT, n BIGINT, ts BIGINT, "
                   f"order_sku_num {_AMOUNT}, order_amount {_AMOUNT}, payment_amount {_AMOUNT}, dt DATE")
_PROVINCE_TOTALS = (f"w_ms BIGINT, province_id BIGINT, province_name STRING, province_area_code STRING, "
                    f"province_iso_code STRING, province_3166_2_code STRING, order_id BIGINT, n BIGINT, "
                    f"order_amount {_AMOUNT}, dt DATE")
_PAYMENTS = "id BIGINT, order_id BIGINT, payment_type STRING, create_time STRING"


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _near(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored `rows` within the batch's range of order ids."""
    low, high = batch.agg(F.min("order_id"), F.max("order_id")).first()
    return rows.where(F.col("order_id").between(low, high)) if low is not None else rows.where("false")


def _latest_heads(heads: DataFrame) -> DataFrame:
    return heads.groupBy("order_id").agg(F.max("user_id").alias("user_id"), F.max("province_id").alias("province_id"))


def order_wide_changes(heads: DataFrame, lines: DataFrame, old_heads: DataFrame, old_lines: DataFrame,
                       base_province: DataFrame) -> DataFrame:
    """What new order headers and lines change in the order-wide lines, given the earlier ones.

    New lines are completed with their order's header, and earlier lines with a
    header that arrives after them. If a header's user or province changes, its
    earlier lines are taken back and come again with the new values.
    """
    before = _latest_heads(old_heads)
    after = _latest_heads(old_heads.unionByName(heads))
    was = before.select("order_id", F.struct("user_id", "province_id").alias("was"))
    changed = (after.join(heads.select("order_id").distinct(), "order_id", "left_semi").join(was, "order_id", "left")
               .where(~F.struct("user_id", "province_id").eqNullSafe(F.col("was"))))
    retold = old_lines.join(changed, "order_id")
    rows = (lines.join(after, "order_id").withColumn("change", F.lit(1))
            .unionByName(retold.drop("was").withColumn("change", F.lit(1)))
            .unionByName(retold.where("was IS NOT NULL").withColumns({
                "user_id": F.col("was.user_id"), "province_id": F.col("was.province_id"), "change": F.lit(-1)}).drop("was")))
    return rows.join(orders.province_dim(base_province), "province_id", "left").withColumnRenamed(
        "id", "detail_id").select(*orders.ORDER_WIDE_COLUMNS, "change")


def order_wide_stream(spark: SparkSession, order_info: DataFrame, order_detail: DataFrame, base_province: DataFrame,
                      topic: Topic, state: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Publish order-wide lines from streams of order headers and order lines, kept under `state`."""
    heads = order_info.select(F.lit(True).alias("is_head"), F.col("id").alias("order_id"), "user_id", "province_id")
    lines = order_detail.select(F.lit(False).alias("is_head"), *_columns(_LINES))
    old = {name: os.path.join(state, name) for name in ("heads", "lines")}

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new_heads = batch.where("is_head").select(*_columns(_HEADS))
        new_lines = batch.where("NOT is_head").select(*_columns(_LINES))
        write_batch_parquet(_latest_heads(new_heads).sort("order_id"), old["heads"], batch_id)
        write_batch_parquet(new_lines.sort("order_id"), old["lines"], batch_id)
        changes = order_wide_changes(
            new_heads, new_lines, _near(earlier_batches(spark, old["heads"], batch_id, _HEADS), batch),
            _near(earlier_batches(spark, old["lines"], batch_id, _LINES), batch), base_province)
        topic.publish(encode(changes, batch_id), batch_id)
        batch.unpersist()

    both = heads.unionByName(lines, allowMissingColumns=True)
    return trigger.apply(both.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)).start()


def _read_topic(spark: SparkSession, values: DataFrame, schema: str, required: tuple[str, ...], state: str,
                batch_id: int) -> DataFrame:
    """New typed records of a batch of topic text; what does not decode goes to `state`/rejected with its text."""
    rows, rejected = decode(values, schema, required)
    write_batch_parquet(rejected, os.path.join(state, "rejected"), batch_id)
    return new_records(spark, rows, os.path.join(state, "seen"), batch_id)


def payment_wide_stream(spark: SparkSession, payment_info: DataFrame, wide_topic: Topic, topic: Topic, state: str,
                        checkpoint: str, trigger: Trigger = Trigger(), offset: str = LOCAL_OFFSET) -> StreamingQuery:
    """Publish payment-wide rows from a stream of payments and the topic of order-wide lines.

    New payments meet all lines so far, and new lines all earlier payments, so a
    match is found whichever side comes last and however late.
    """
    payments = payment_info.select(*_columns(_PAYMENTS))
    old = {name: os.path.join(state, name) for name in ("payments", "wide")}

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new_payments = batch.where("value IS NULL").select(*_columns(_PAYMENTS))
        new_lines = _read_topic(spark, batch.where("value IS NOT NULL").select("value"), WIDE, WIDE_REQUIRED, state,
                                batch_id).persist()
        write_batch_parquet(new_payments.sort("order_id"), old["payments"], batch_id)
        write_batch_parquet(new_lines.sort("order_id"), old["wide"], batch_id)
        old_lines = _near(earlier_batches(spark, old["wide"], batch_id, f"{ENVELOPE}, {WIDE}"), new_payments)
        old_payments = _near(earlier_batches(spark, old["payments"], batch_id, _PAYMENTS), new_lines)

        def matches(some_payments: DataFrame, some_lines: DataFrame) -> DataFrame:
            return orders.payment_wide(some_payments, some_lines, offset=offset, keep=("change",))

        changes = matches(new_payments, old_lines.unionByName(new_lines)).unionByName(matches(old_payments, new_lines))
        topic.publish(encode(changes, batch_id), batch_id)
        new_lines.unpersist()
        batch.unpersist()

    both = payments.unionByName(wide_topic.stream(spark), allowMissingColumns=True)
    return trigger.apply(both.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)).start()


def order_stats_stream(spark: SparkSession, wide_topic: Topic, payment_topic: Topic, state: str, checkpoint: str,
                       window_ms: int = 10_000, trigger: Trigger = Trigger(), offset: str = LOCAL_OFFSET
                       ) -> StreamingQuery:
    """Partial order totals of both topics, for `product_totals` and `province_stats` to add up.

    A partial has one row per window, SKU or province, and order, so rows taken
    back cancel out and orders are counted exactly.
    """
    values = wide_topic.stream(spark).withColumn("is_payment", F.lit(False)).unionByName(
        payment_topic.stream(spark).withColumn("is_payment", F.lit(True)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        wide = _read_topic(spark, batch.where("NOT is_payment").select("value"), WIDE, WIDE_REQUIRED,
                           os.path.join(state, "order_wide"), batch_id).persist()
        paid = _read_topic(spark, batch.where("is_payment").select("value"), PAYMENT_WIDE, PAYMENT_WIDE_REQUIRED,
                           os.path.join(state, "payment_wide"), batch_id)
        start = F.col("event_ms") - F.pmod("event_ms", F.lit(window_ms))
        events = products.order_events(wide, paid, offset, keep=("change",)).withColumn("w_ms", start)
        day = local_date(F.timestamp_millis("w_ms"), offset)
        by_sku = events.groupBy("w_ms", "sku_id", "order_id", "paid_order_id").agg(
            F.sum("change").alias("n"), F.min("event_ms").alias("ts"),
            *[_changed(name).alias(name) for name in ("order_sku_num", "order_amount", "payment_amount")])
        write_batch_parquet(by_sku.withColumn("dt", day), os.path.join(state, "product_totals"), batch_id, ["dt"])
        lines = wide.withColumn("event_ms", F.unix_millis(parse_local_time("create_time", offset))).where(
            "event_ms IS NOT NULL").withColumns({"w_ms": start, "order_amount": F.round("split_total_amount", 0)})
        by_province = lines.groupBy("w_ms", "province_id", *orders.PROVINCE_COLUMNS, "order_id").agg(
            F.sum("change").alias("n"), _changed("order_amount").alias("order_amount"))
        write_batch_parquet(by_province.withColumn("dt", day), os.path.join(state, "province_totals"), batch_id, ["dt"])
        wide.unpersist()
        batch.unpersist()

    return trigger.apply(values.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)).start()


def _changed(column: str):
    return F.sum(F.col(column) * F.col("change").cast("decimal(1,0)")).cast(_AMOUNT)


def _window(window_ms: int) -> list:
    return [F.timestamp_millis("w_ms").alias("stt"), F.timestamp_millis(F.col("w_ms") + F.lit(window_ms)).alias("edt")]


def product_stats(spark: SparkSession, state: str, sku_info: DataFrame, current_dims: DataFrame,
                  window_ms: int = 10_000) -> DataFrame:
    """The product statistics table of all partial totals so far, in its usual form; only orders and payments count."""
    by_order = read_batches(spark, os.path.join(state, "product_totals"), schema=_PRODUCT_TOTALS).groupBy(
        "w_ms", "dt", "sku_id", "order_id", "paid_order_id").agg(F.sum("n").alias("n"), F.min("ts").alias("ts"), *[
            F.sum(name).alias(name) for name in ("order_sku_num", "order_amount", "payment_amount")])
    totals = by_order.where("n > 0").groupBy("w_ms", "dt", "sku_id").agg(
        F.min("ts").alias("ts"), F.count("order_id").alias("order_ct"), F.count("paid_order_id").alias("paid_order_ct"),
        F.sum("order_sku_num").cast("bigint").alias("order_sku_num"),
        F.sum("order_amount").alias("order_amount"), F.sum("payment_amount").alias("payment_amount"))
    unset = [name for name in (*products.STAT_SUMS, *products.ORDER_COUNTS) if name not in totals.columns]
    totals = totals.select("*", *_window(window_ms), *[F.lit(0).cast("bigint").alias(name) for name in unset])
    return products.product_stats_from_totals(totals, sku_info, current_dims)


def province_stats(spark: SparkSession, state: str, window_ms: int = 10_000) -> DataFrame:
    """The province statistics table of all partial totals so far, in its usual form."""
    place = ["province_id", *orders.PROVINCE_COLUMNS]
    by_order = read_batches(spark, os.path.join(state, "province_totals"), schema=_PROVINCE_TOTALS).groupBy(
        "w_ms", "dt", *place, "order_id").agg(F.sum("n").alias("n"), F.sum("order_amount").alias("order_amount"))
    stats = by_order.where("n > 0").groupBy("w_ms", "dt", *place).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("order_amount").cast("decimal(20,0)").alias("order_amount"))
    return stats.select(*_window(window_ms), *place, "order_count", "order_amount", "dt")


def topic_rows(spark: SparkSession, topic: Topic, schema: str) -> DataFrame:
    """The rows that a topic stands for now: published and not taken back, repeats kept."""
    rows = decode(topic.read(spark), schema)[0].dropDuplicates(["key"])
    net = rows.groupBy(*_columns(schema)).agg(F.sum("change").alias("n")).where("n > 0")
    return net.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).drop("n", "_copy")


def reconcile(wide: DataFrame, paid: DataFrame, product: DataFrame, province: DataFrame,
              offset: str = LOCAL_OFFSET) -> DataFrame:
    """(day, layer, amount): the amounts of each layer per local day, to show that none was lost or counted twice."""

    def by_day(rows: DataFrame, day, **amounts: str) -> DataFrame:
        return rows.select(day.alias("day"), F.inline(F.array(*[
            F.struct(F.lit(layer).alias("layer"), F.coalesce(F.col(c), F.lit(0)).cast("decimal(26,2)").alias("amount"))
            for layer, c in amounts.items()])))

    wide = by_day(wide, local_date(parse_local_time("create_time", offset), offset), order_wide="split_total_amount")
    paid = by_day(paid, local_date(parse_local_time("payment_create_time", offset), offset),
                  payment_wide="split_total_amount")
    stats = by_day(product, F.col("dt"), product_order="order_amount", product_payment="payment_amount").unionByName(
        by_day(province, F.col("dt"), province_order="order_amount"))
    layers = F.array(*map(F.lit, ("order_wide", "payment_wide", "product_order", "product_payment", "province_order")))
    days = wide.unionByName(paid).where("day IS NOT NULL").select("day").distinct().select(
        "day", F.explode(layers).alias("layer"), F.lit(0).cast("decimal(26,2)").alias("amount"))
    all_rows = days.withColumn("wanted", F.lit(True)).unionByName(
        wide.unionByName(paid).unionByName(stats), allowMissingColumns=True)
    return all_rows.groupBy("day", "layer").agg(
        F.sum("amount").cast("decimal(36,2)").alias("amount"), F.max("wanted").alias("wanted")).where("wanted").drop("wanted")


@dataclass(frozen=True)
class OrderChain:
    """The three jobs with their topics and state under one shared folder."""
    spark: SparkSession
    root: str
    base_province: DataFrame
    trigger: Trigger = field(default_factory=Trigger)
    offset: str = LOCAL_OFFSET

    def _at(self, *names: str) -> str:
        return os.path.join(self.root, *names)

    @property
    def wide_topic(self) -> Topic:
        return FolderTopic(self._at("topics", "dwm_order_wide"))

    @property
    def payment_topic(self) -> Topic:
        return FolderTopic(self._at("topics", "dwm_payment_wide"))

    @property
    def stats_state(self) -> str:
        return self._at("state", "order_stats")

    def drain(self, order_info: DataFrame, order_detail: DataFrame, payment_info: DataFrame) -> None:
        """Carry all that has arrived on the three streams through every job, then stop."""
        checkpoint = partial(self._at, "checkpoints")
        order_wide_stream(self.spark, order_info, order_detail, self.base_province, self.wide_topic,
                          self._at("state", "order_wide"), checkpoint("order_wide"), self.trigger).awaitTermination()
        payment_wide_stream(self.spark, payment_info, self.wide_topic, self.payment_topic,
                            self._at("state", "payment_wide"), checkpoint("payment_wide"), self.trigger,
                            self.offset).awaitTermination()
        order_stats_stream(self.spark, self.wide_topic, self.payment_topic, self.stats_state,
                           checkpoint("order_stats"), trigger=self.trigger, offset=self.offset).awaitTermination()

    def write_stats(self, out: str, sku_info: DataFrame, current_dims: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Write the product and province statistics tables to the new folder `out` by `dt`, and read them back."""
        tables = {"product_stats": product_stats(self.spark, self.stats_state, sku_info, current_dims),
                  "province_stats": province_stats(self.spark, self.stats_state)}
        for name, table in tables.items():
            table.write.partitionBy("dt").parquet(os.path.join(out, name))
        return tuple(self.spark.read.schema(table.schema).parquet(os.path.join(out, name)) for name, table in tables.items())

    def reconciled(self, product: DataFrame, province: DataFrame) -> DataFrame:
        """The amounts of all layers per day; see `reconcile`."""
        return reconcile(topic_rows(self.spark, self.wide_topic, WIDE),
                         topic_rows(self.spark, self.payment_topic, PAYMENT_WIDE), product, province, self.offset)
