"""Streaming jobs of the warehouse.

Each job reads unbounded inputs, keeps its progress in a checkpoint folder
and writes through sinks that tolerate replays: Spark's file sink commits
each micro-batch exactly once, and `foreachBatch` writers use a new folder
for each attempt of a batch, of which readers take the latest. Restarting a job with
the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from shopstream.functions.time import LOCAL_OFFSET, local_date
from shopstream.plans import dimensions, logs, orders, products, sensors, words
from shopstream.sources.sinks import read_batches, write_batch_parquet, write_batch_text


@dataclass
class Trigger:
    """How a job is driven: `available_now` drains what is there and stops
    (scheduled runs, tests); otherwise it polls every `interval`."""
    available_now: bool = True
    interval: str = "10 seconds"
    options: dict = field(default_factory=dict)

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def land_raw_logs(app_log: DataFrame, archive: str, store: str, checkpoint: str,
                  trigger: Trigger = Trigger(), offset: str = LOCAL_OFFSET) -> StreamingQuery:
    """Land every raw line unchanged: a text archive partitioned by arrival
    day and a Parquet raw store (offset, arrival day, line) for the
    downstream jobs. Both writes of a batch are keyed by its id."""
    landed = logs.raw_log_landing(app_log, offset)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch_parquet(batch, store, batch_id, ["arrival_day"])
        text = batch.withColumn("line", F.coalesce(F.col("line"), F.lit("")))
        write_batch_text(text, "line", archive, batch_id, ["arrival_day"])
        batch.unpersist()

    w = landed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger.apply(w).start()


def split_logs(app_log: DataFrame, out: str, checkpoint: str,
               trigger: Trigger = Trigger()) -> StreamingQuery:
    """Route each line by kind to `kind=page|start|other|malformed` under
    `out`; malformed lines keep their offset and raw text."""
    routed = logs.parse_logs(app_log).select("kafka_offset", "recv_time", "kind", "line")
    w = (routed.writeStream.format("parquet").partitionBy("kind")
         .option("path", out).option("checkpointLocation", checkpoint))
    return trigger.apply(w).start()


def _stream_events(page_rows, favor, cart, wide, pay_wide, refund, comment, offset):
    events = products.product_events(page_rows, favor, cart, wide, pay_wide, refund, comment,
                                     offset=offset)
    return events.withColumn("event_time", F.timestamp_millis("event_ms"))


def product_stats_stream(spark: SparkSession, app_log: DataFrame, favor_info: DataFrame,
                         cart_info: DataFrame, wide: DataFrame, pay_wide: DataFrame,
                         refund_info: DataFrame, comment_info: DataFrame, sku_info_path: str,
                         dim_changes_path: str, out: str, checkpoint: str,
                         delay: str = "2 seconds", window: str = "10 seconds",
                         trigger: Trigger = Trigger(), offset: str = LOCAL_OFFSET
                         ) -> StreamingQuery:
    """Product stats from seven streams: events are unioned, watermarked
    once after the union (allowed disorder `delay`), summed per SKU and
    window, and each closed window is enriched with the dimension snapshot
    current at that batch and written partitioned by dt.

    Rows arriving behind the watermark are dropped by Spark and counted in
    the query progress (`numRowsDroppedByWatermark`); `LateRowCounter` adds it up.
    """
    events = _stream_events(logs.page_rows(app_log), favor_info, cart_info, wide, pay_wide,
                            refund_info, comment_info, offset)
    totals = (events.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", window).alias("w"), "sku_id")
              .agg(*[F.sum(c).alias(c) for c in products.STAT_SUMS],
                   F.size(F.collect_set("order_id")).cast("bigint").alias("order_ct"),
                   F.size(F.collect_set("paid_order_id")).cast("bigint").alias("paid_order_ct"),
                   F.size(F.collect_set("refund_order_id")).cast("bigint").alias("refund_order_ct"),
                   F.min("event_ms").alias("ts")))
    totals = totals.select(F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), "sku_id",
                           *products.STAT_SUMS, "order_ct", "paid_order_ct", "refund_order_ct",
                           "ts")

    def write(batch: DataFrame, batch_id: int) -> None:
        # The dimension snapshot is re-read per batch, so new versions apply.
        sku = spark.read.parquet(sku_info_path)
        current = dimensions.dim_upkeep(spark.read.parquet(dim_changes_path))
        enriched = products.product_stats_from_totals(
            batch.withColumn("dt", local_date("stt", offset)), sku, current)
        write_batch_parquet(enriched, out, batch_id, ["dt"])

    w = (totals.writeStream.outputMode("append").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    return trigger.apply(w).start()


def product_partials_stream(app_log: DataFrame, favor_info: DataFrame, cart_info: DataFrame,
                            wide: DataFrame, pay_wide: DataFrame, refund_info: DataFrame,
                            comment_info: DataFrame, out: str, checkpoint: str,
                            window_ms: int = 10_000, trigger: Trigger = Trigger(),
                            offset: str = LOCAL_OFFSET) -> StreamingQuery:
    """Product activity from seven streams that loses no late row: every
    micro-batch writes its own partial window totals (sums and order-id
    sets), keyed by batch id, and `merged_product_stats` combines all
    partials into the table. No state is kept between batches, so late rows
    simply land in a later partial and correct their window."""
    events = _stream_events(logs.page_rows(app_log), favor_info, cart_info, wide, pay_wide,
                            refund_info, comment_info, offset)

    def write(batch: DataFrame, batch_id: int) -> None:
        w_ms = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(window_ms))
        partial = batch.groupBy(w_ms.alias("w_ms"), "sku_id").agg(
            *[F.sum(c).alias(c) for c in products.STAT_SUMS],
            F.collect_set("order_id").alias("order_ids"),
            F.collect_set("paid_order_id").alias("paid_order_ids"),
            F.collect_set("refund_order_id").alias("refund_order_ids"),
            F.min("event_ms").alias("ts"))
        partial = partial.withColumn("dt", local_date(F.timestamp_millis("w_ms"), offset))
        write_batch_parquet(partial, out, batch_id, ["dt"])

    w = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger.apply(w).start()


def merged_product_stats(spark: SparkSession, partials: str, sku_info: DataFrame,
                         current_dims: DataFrame, window_ms: int = 10_000) -> DataFrame:
    """The product stats table from all partials written so far: sums add
    up and id sets are united, so distinct order counts stay exact. Filters
    on `dt` prune the partials' day partitions."""
    p = read_batches(spark, partials)

    def distinct_ids(c):
        return F.size(F.array_distinct(F.flatten(F.collect_list(c)))).cast("bigint")

    totals = p.groupBy("w_ms", "sku_id", "dt").agg(
        *[F.sum(c).alias(c) for c in products.STAT_SUMS],
        distinct_ids("order_ids").alias("order_ct"),
        distinct_ids("paid_order_ids").alias("paid_order_ct"),
        distinct_ids("refund_order_ids").alias("refund_order_ct"),
        F.min("ts").alias("ts"))
    totals = totals.select(
        F.timestamp_millis("w_ms").alias("stt"),
        F.timestamp_millis(F.col("w_ms") + F.lit(window_ms)).alias("edt"),
        "sku_id", *products.STAT_SUMS, "order_ct", "paid_order_ct", "refund_order_ct", "ts", "dt")
    return products.product_stats_from_totals(totals, sku_info, current_dims)


def late_rows(query: StreamingQuery) -> int:
    """Rows dropped behind the watermark over the query's recent progress,
    of which Spark keeps the last reports only; see `LateRowCounter`."""
    return sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators)


class LateRowCounter(StreamingQueryListener):
    """Adds up the rows that queries drop behind their watermarks, from every
    progress report as it arrives. Register it with `spark.streams.addListener`
    before the query starts; `dropped` has the totals by query id, and
    `ended` the ids of the runs whose reports are all counted."""

    def __init__(self) -> None:
        self.dropped: Counter[str] = Counter()
        self.ended: set[str] = set()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.dropped[str(event.progress.id)] += sum(
            op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.add(str(event.runId))


def province_stats_stream(wide: DataFrame, out: str, checkpoint: str, delay: str = "1 second",
                          window: str = "10 seconds", trigger: Trigger = Trigger(),
                          offset: str = LOCAL_OFFSET) -> StreamingQuery:
    """Province stats from a stream of order-wide lines, with 1 s allowed
    disorder on order time, written by the exactly-once file sink."""
    from shopstream.functions.time import parse_local_time
    lines = wide.withColumn("t", parse_local_time("create_time", offset)).where(
        F.col("t").isNotNull())
    stats = (lines.withWatermark("t", delay)
             .groupBy(F.window("t", window).alias("w"), "province_id", *orders.PROVINCE_COLUMNS)
             .agg(F.size(F.collect_set("order_id")).cast("bigint").alias("order_count"),
                  F.sum(F.round("split_total_amount", 0)).cast("decimal(20,0)").alias("order_amount")))
    stats = stats.select(F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), "province_id",
                         *orders.PROVINCE_COLUMNS, "order_count", "order_amount",
                         local_date(F.col("w.start"), offset).alias("dt"))
    w = (stats.writeStream.outputMode("append").format("parquet").partitionBy("dt")
         .option("path", out).option("checkpointLocation", checkpoint))
    return trigger.apply(w).start()


def province_partials_stream(wide: DataFrame, out: str, checkpoint: str,
                             window_ms: int = 10_000, trigger: Trigger = Trigger(),
                             offset: str = LOCAL_OFFSET) -> StreamingQuery:
    """Province stats from a stream of order-wide lines that loses no late
    line: each micro-batch writes partial window amounts and order-id sets,
    which `merged_province_stats` combines."""
    from shopstream.functions.time import epoch_ms, parse_local_time

    def write(batch: DataFrame, batch_id: int) -> None:
        ms = epoch_ms(parse_local_time("create_time", offset))
        rows = batch.withColumn("ms", ms).where(F.col("ms").isNotNull())
        w_ms = F.col("ms") - F.pmod(F.col("ms"), F.lit(window_ms))
        partial = rows.groupBy(w_ms.alias("w_ms"), "province_id", *orders.PROVINCE_COLUMNS).agg(
            F.collect_set("order_id").alias("order_ids"),
            F.sum(F.round("split_total_amount", 0)).cast("decimal(20,0)").alias("order_amount"))
        partial = partial.withColumn("dt", local_date(F.timestamp_millis("w_ms"), offset))
        write_batch_parquet(partial, out, batch_id, ["dt"])

    w = wide.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger.apply(w).start()


def merged_province_stats(spark: SparkSession, partials: str,
                          window_ms: int = 10_000) -> DataFrame:
    """The province stats table from all partials written so far."""
    p = read_batches(spark, partials)
    g = p.groupBy("w_ms", "province_id", *orders.PROVINCE_COLUMNS, "dt").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("order_ids")))).cast("bigint")
        .alias("order_count"),
        F.sum("order_amount").cast("decimal(20,0)").alias("order_amount"))
    return g.select(
        F.timestamp_millis("w_ms").alias("stt"),
        F.timestamp_millis(F.col("w_ms") + F.lit(window_ms)).alias("edt"),
        "province_id", *orders.PROVINCE_COLUMNS, "order_count", "order_amount", "dt")


def _snapshot_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_parquet(batch, out, batch_id)
    return write


def word_count_stream(comment_info: DataFrame, out: str, checkpoint: str,
                      trigger: Trigger = Trigger()) -> StreamingQuery:
    """Running word counts of review texts; every batch writes the updated
    counts (update mode), so the newest batch folder holding a word has its
    current count."""
    counts = words.word_count(words.comment_words(comment_info))
    w = (counts.writeStream.outputMode("update").foreachBatch(_snapshot_writer(out))
         .option("checkpointLocation", checkpoint))
    return trigger.apply(w).start()


def sensor_stats_stream(sensor_log: DataFrame, out: str, checkpoint: str,
                        trigger: Trigger = Trigger()) -> StreamingQuery:
    """Per-sensor count and mean kept up to date; updated keys per batch."""
    stats = sensors.running_stats(sensors.sensor_parse(sensor_log))
    w = (stats.writeStream.outputMode("update").foreachBatch(_snapshot_writer(out))
         .option("checkpointLocation", checkpoint))
    return trigger.apply(w).start()


def sensor_window_stream(sensor_log: DataFrame, out: str, checkpoint: str,
                         trigger: Trigger = Trigger()) -> StreamingQuery:
    """Per-sensor window counts and sums of each micro-batch, for
    `merged_sensor_windows` to add up. Late readings count in their window."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_parquet(sensors.window_totals(batch), out, batch_id)

    w = (sensors.sensor_parse(sensor_log).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    return trigger.apply(w).start()


def merged_sensor_windows(spark: SparkSession, partials: str) -> DataFrame:
    """Per-sensor window counts and means over all readings so far."""
    return sensors.window_means(read_batches(
        spark, partials, schema="id STRING, window_end TIMESTAMP, cnt BIGINT, total DOUBLE"))


def sensor_export_stream(sensor_log: DataFrame, out: str, checkpoint: str,
                         sensor_id: str = "sensor_1", trigger: Trigger = Trigger()) -> StreamingQuery:
    """One sensor's readings appended as `id,temperature` CSV lines."""
    lines = sensors.filter_export(sensors.sensor_parse(sensor_log), sensor_id).select(
        F.col("csv_line").alias("value"))
    w = (lines.writeStream.format("text").option("path", out)
         .option("checkpointLocation", checkpoint))
    return trigger.apply(w).start()


def latest_snapshot(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Current value per key from update-mode batch folders: the row of the
    highest batch id wins."""
    rows = read_batches(spark, out)
    cols = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])
