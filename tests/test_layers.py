"""Written layers: reruns and replays leave them unchanged, and merged order
state equals the state computed in one pass."""

import os

from pyspark.sql import functions as F

from shopstream.plans import orders
from shopstream.sources.streams import file_stream
from shopstream.streaming import jobs
from shopstream.warehouse import Warehouse
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_layers_rerun_unchanged(spark, scratch):
    w = Warehouse(spark, data_dir("odd"))
    w.write_layers(os.path.join(scratch, "a"))
    w.write_layers(os.path.join(scratch, "b"))
    for name in ("order_wide", "unique_visits", "dims", "order_state"):
        a = spark.read.parquet(os.path.join(scratch, "a", name))
        b = spark.read.parquet(os.path.join(scratch, "b", name))
        assert spark_rows(a) == spark_rows(b), name
    dims = spark.read.parquet(os.path.join(scratch, "a", "dims"))
    assert spark_rows(dims.select("table_name", "id", "name", "attrs")) == spark_rows(
        w.dims.select("table_name", "id", "name", "attrs"))


def test_order_state_merge_any_batching(spark):
    info = Warehouse(spark, data_dir("odd")).t.order_info
    one_pass = orders.order_state_upsert(info)
    parts = info.randomSplit([0.3, 0.3, 0.4], seed=11)
    state = orders.order_state_upsert(parts[2], keep_arrival=True)
    state = orders.merge_order_state(state, parts[0])
    state = orders.merge_order_state(state, parts[1])
    state = orders.merge_order_state(state, parts[0])  # a replayed batch
    cols = list(orders.ORDER_STATE_COLUMNS)
    assert spark_rows(state.select(*cols)) == spark_rows(one_pass.select(*cols))


def test_split_logs_stream_routes_every_line(spark, scratch):
    app_log = Warehouse(spark, data_dir("odd")).t.app_log
    src = os.path.join(scratch, "app_log")
    app_log.write.parquet(src)
    out, ckpt = os.path.join(scratch, "routed"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        jobs.split_logs(file_stream(spark, src, app_log.schema), out, ckpt).awaitTermination()
    routed = spark.read.parquet(out)
    assert routed.count() == app_log.count()
    kinds = {r.kind for r in routed.select("kind").distinct().collect()}
    assert {"page", "start", "malformed"} <= kinds <= {"page", "start", "other", "malformed"}
    bad = routed.where(F.col("kind") == "malformed").select("kafka_offset", "line")
    assert bad.count() > 0 and bad.where(F.col("kafka_offset").isNull()).count() == 0


def test_province_stream_restart_adds_nothing(spark, scratch):
    w = Warehouse(spark, data_dir("sf0.001"))
    src = os.path.join(scratch, "wide")
    flush = w.order_wide.limit(1).withColumn("create_time", F.lit("2030-01-01 00:00:00"))
    w.order_wide.unionByName(flush).write.parquet(src)
    out, ckpt = os.path.join(scratch, "prov"), os.path.join(scratch, "ckpt")
    jobs.province_stats_stream(file_stream(spark, src, w.order_wide.schema), out, ckpt).awaitTermination()
    first = spark.read.parquet(out).count()
    jobs.province_stats_stream(file_stream(spark, src, w.order_wide.schema), out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == first == w.province_stats.count()


def test_replayed_batch_is_read_once(spark, scratch):
    from shopstream.sources.sinks import read_batches, write_batch_parquet
    df = spark.range(5).withColumnRenamed("id", "x")
    root = os.path.join(scratch, "batches")
    write_batch_parquet(df, root, 0)
    write_batch_parquet(df, root, 1)
    write_batch_parquet(df, root, 1)  # the same batch written again after a failure
    got = read_batches(spark, root)
    assert got.count() == 10
    assert sorted(r.batch for r in got.select("batch").distinct().collect()) == [0, 1]
