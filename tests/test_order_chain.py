"""Order, line and payment changes as live streams give the batch tables, in any order and across restarts."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.sources.sinks import read_batches
from shopstream.sources.streams import file_stream
from shopstream.sources.topics import FolderTopic, decode, encode, new_records
from shopstream.streaming.jobs import Trigger
from shopstream.streaming.order_chain import PAYMENT_WIDE, WIDE, OrderChain, topic_rows
from shopstream.warehouse import Warehouse
from tests.compare import diff, spark_rows
from tests.conftest import data_dir

TABLES = ("order_info", "order_detail", "payment_info")


def in_files(df, folder, files, order):
    """`df` in `folder` as `files` files, dealt in the given order; returns a function that adds the next ones."""
    dealt = df.withColumn("_file", F.ntile(files).over(Window.orderBy(*order))).persist()

    def add(first, last):
        for k in range(first, last + 1):
            dealt.where(F.col("_file") == k).drop("_file").coalesce(1).write.mode("append").parquet(folder)
    return add


@pytest.mark.parametrize("order", ["arrival", "shuffled"])
def test_streams_give_the_batch_tables_across_restarts(spark, scratch, order):
    w = Warehouse(spark, data_dir("odd" if order == "shuffled" else "sf0.001"))
    files = 16 if order == "arrival" else 4
    by = ["recv_time"] if order == "arrival" else [F.xxhash64("id", "recv_time")]
    folders = {name: os.path.join(scratch, name) for name in TABLES}
    add = {name: in_files(w.t.get(name), folders[name], files, by) for name in TABLES}
    chain = OrderChain(spark, os.path.join(scratch, "chain"), w.t.base_province)
    half = files // 2
    # Headers come before their lines in the first half and after them in the second.
    for first, last in ((1, half), (half + 1, files)):
        for name in TABLES:
            add[name](first, last)
        chain.drain(*[file_stream(spark, folders[name], w.t.schema(name), 4) for name in TABLES])
    for topic, schema, expected in ((chain.wide_topic, WIDE, w.order_wide), (chain.payment_topic, PAYMENT_WIDE, w.payment_wide)):
        got, want = spark_rows(topic_rows(spark, topic, schema)), spark_rows(expected)
        assert got == want, diff(got, want)
    product, province = chain.write_stats(os.path.join(scratch, "stats"), w.t.sku_info, w.dims)
    assert spark_rows(province) == spark_rows(w.province_stats.select(*province.columns))
    counts = ["stt", "sku_id", "sku_name", "order_sku_num", "order_amount", "order_ct", "payment_amount", "paid_order_ct", "dt"]
    expected = w.product_stats.where("order_ct + paid_order_ct > 0").select(*counts)
    got, want = spark_rows(product.select(*counts)), spark_rows(expected)
    assert got == want, diff(got, want)
    for state in ("payment_wide", "order_stats/order_wide", "order_stats/payment_wide"):
        assert read_batches(spark, os.path.join(scratch, "chain", "state", state, "rejected")).count() == 0


def test_a_changed_header_takes_its_lines_back(spark, scratch):
    w = Warehouse(spark, data_dir("sf0.001"))
    head = w.t.order_info.where("province_id IS NOT NULL").limit(1).persist()
    order = head.first().id
    lines, payments = w.t.order_detail.where(F.col("order_id") == order), w.t.payment_info.where(F.col("order_id") == order)
    chain = OrderChain(spark, os.path.join(scratch, "chain"), w.t.base_province)
    folders = {name: os.path.join(scratch, name) for name in TABLES}
    steps = [{"order_detail": lines}, {"order_info": head.withColumn("province_id", F.lit(None).cast("long"))},
             {"payment_info": payments}, {"order_info": head}]
    for name, df in zip(TABLES, (head, lines, payments), strict=True):
        df.where("false").write.parquet(folders[name])
    for step in steps:
        for name, df in step.items():
            df.write.mode("append").parquet(folders[name])
        chain.drain(*[file_stream(spark, folders[name], w.t.schema(name)) for name in TABLES])
    _, province = chain.write_stats(os.path.join(scratch, "stats"), w.t.sku_info, w.dims)
    expected = w.province_stats.where("false").columns
    assert {r.province_id for r in province.select(*expected).collect()} == {head.first().province_id}
    assert topic_rows(spark, chain.wide_topic, WIDE).count() == lines.count()
    paid = topic_rows(spark, chain.payment_topic, PAYMENT_WIDE)
    assert spark_rows(paid) == spark_rows(w.payment_wide.where(F.col("order_id") == order))


def test_a_replayed_batch_adds_nothing_for_the_reader(spark, scratch):
    rows = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, None, 1), (3, "b", -1)], "n int, t string, change int")
    topic = FolderTopic(os.path.join(scratch, "topic"))
    topic.publish(encode(rows, 0), 0)
    topic.publish(encode(rows.repartition(3), 0), 0)
    topic.publish(encode(rows.limit(1), 1), 1)
    seen, got = os.path.join(scratch, "seen"), []

    def read(batch, batch_id):
        good, _ = decode(batch, "n INT, t STRING")
        got.extend((r.n, r.t, r.change) for r in new_records(spark, good, seen, batch_id).collect())

    for _ in range(2):
        stream = topic.stream(spark).writeStream.foreachBatch(read).option("checkpointLocation", os.path.join(scratch, "c"))
        Trigger().apply(stream).start().awaitTermination()
        topic.publish(encode(rows, 0), 0)
    assert sorted(got, key=str) == sorted([(1, "a", 1)] * 3 + [(2, None, 1), (3, "b", -1)], key=str)


def test_text_that_does_not_decode_is_kept(spark):
    good = '{"origin":1,"key":"k","change":1,"n":5,"money":1234567890123.45,"more":[]}'
    # Made-up broken records.
    bad = ['{"origin":1,"key":"k","change":1,"n":"five"}', '{"origin":1,"key":"k","change":1}', "", "null", "[1]", '{"n":',
           '{"origin":1,"key":"k","n":5}', "text"]
    rows, rejected = decode(spark.createDataFrame([(v,) for v in [good, *bad]], "value string"),
                            "n INT, money DECIMAL(16,2)", ("n",))
    assert [(r.n, str(r.money)) for r in rows.collect()] == [(5, "1234567890123.45")]
    assert sorted(r.value for r in rejected.collect()) == sorted(bad)
