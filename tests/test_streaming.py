"""Streaming jobs give the batch answer, and restarts neither lose nor
repeat rows."""

import os
import time

from pyspark.sql import functions as F

from shopstream.sources.sinks import read_batches
from shopstream.sources.streams import file_stream
from shopstream.streaming import jobs
from shopstream.warehouse import Warehouse
from tests.compare import spark_rows
from tests.conftest import data_dir

SMALL = "sf0.001"
FLUSH_TIME = "2030-01-01 00:00:00"


def stage(df, folder, chunks=1, order="recv_time"):
    """Write `df` to `folder` as `chunks` files in `order`, oldest first."""
    if chunks == 1:
        df.coalesce(1).write.mode("append").parquet(folder)
        return
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy(order)))
    for i in range(1, chunks + 1):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    return query


def test_raw_landing_resumes_without_loss_or_repeats(spark, scratch):
    app_log = spark.read.parquet(os.path.join(data_dir(SMALL), "app_log.parquet"))
    src = os.path.join(scratch, "app_log")
    halves = app_log.randomSplit([0.5, 0.5], seed=7)
    stage(halves[0], src)
    store, archive, ckpt = (os.path.join(scratch, n) for n in ("store", "archive", "ckpt"))
    run(jobs.land_raw_logs(file_stream(spark, src, app_log.schema), archive, store, ckpt))
    stage(halves[1], src)
    run(jobs.land_raw_logs(file_stream(spark, src, app_log.schema), archive, store, ckpt))
    run(jobs.land_raw_logs(file_stream(spark, src, app_log.schema), archive, store, ckpt))
    landed = read_batches(spark, store)
    assert landed.count() == app_log.count()
    assert landed.select("kafka_offset").distinct().count() == app_log.count()
    same = landed.select("line").exceptAll(app_log.select("line")).count()
    assert same == 0
    assert read_batches(spark, archive, "text").count() == app_log.count()


def _with_flush(df, time_col="create_time"):
    flush = df.limit(1).withColumn(time_col, F.lit(FLUSH_TIME))
    return df.unionByName(flush)


def test_product_stats_stream_matches_batch(spark, scratch):
    root = data_dir(SMALL)
    w = Warehouse(spark, root)
    t = w.t
    folders = {}
    inputs = {
        "app_log": t.app_log, "favor_info": _with_flush(t.favor_info), "cart_info": t.cart_info,
        "order_wide": w.order_wide, "payment_wide": w.payment_wide, "refund_info": t.refund_info,
        "comment_info": t.comment_info,
    }
    for name, df in inputs.items():
        folders[name] = os.path.join(scratch, name)
        stage(df, folders[name], order=df.columns[0])

    def streams():
        return {n: file_stream(spark, folders[n], inputs[n].schema) for n in inputs}

    out, ckpt = os.path.join(scratch, "product_stats"), os.path.join(scratch, "ckpt")
    s = streams()
    q = run(jobs.product_stats_stream(
        spark, s["app_log"], s["favor_info"], s["cart_info"], s["order_wide"], s["payment_wide"],
        s["refund_info"], s["comment_info"], t.path("sku_info"), t.path("dim_changes"), out, ckpt))
    assert jobs.late_rows(q) == 0
    got = read_batches(spark, out).drop("batch")
    expected = w.product_stats
    cols = expected.columns
    assert spark_rows(got.select(*cols)) == spark_rows(expected.select(*cols))
    before = got.count()
    s = streams()
    run(jobs.product_stats_stream(
        spark, s["app_log"], s["favor_info"], s["cart_info"], s["order_wide"], s["payment_wide"],
        s["refund_info"], s["comment_info"], t.path("sku_info"), t.path("dim_changes"), out, ckpt))
    assert read_batches(spark, out).count() == before


def test_province_stream_matches_batch(spark, scratch):
    w = Warehouse(spark, data_dir(SMALL))
    wide_dir = os.path.join(scratch, "wide")
    stage(_with_flush(w.order_wide), wide_dir, order="detail_id")
    wide_schema = w.order_wide.schema
    out, ckpt = os.path.join(scratch, "province"), os.path.join(scratch, "ckpt1")
    run(jobs.province_stats_stream(file_stream(spark, wide_dir, wide_schema), out, ckpt))
    got = spark.read.parquet(out).where(F.col("dt") < "2030-01-01")
    expected = w.province_stats
    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)


def test_word_count_stream_matches_batch(spark, scratch):
    from shopstream.plans import words
    w = Warehouse(spark, data_dir(SMALL))
    src = os.path.join(scratch, "comments")
    stage(w.t.comment_info, src, chunks=3)
    out, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        run(jobs.word_count_stream(file_stream(spark, src, w.t.comment_info.schema, 1), out, ckpt))
    got = jobs.latest_snapshot(spark, out, ["word"])
    expected = words.word_count(words.comment_words(w.t.comment_info))
    assert spark_rows(got.select("word", "cnt")) == spark_rows(expected)


def _sensor_source(spark, scratch, lines, chunks):
    folder = os.path.join(scratch, "sensor_log")
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "kafka_offset bigint, line string")
    stage(df, folder, chunks=chunks, order="kafka_offset")
    return file_stream(spark, folder, df.schema, max_files_per_trigger=1), df


def _drain(df, scratch, name, mode="append"):
    out, ckpt = os.path.join(scratch, name), os.path.join(scratch, name + "_ckpt")
    q = (df.writeStream.outputMode(mode).format("parquet").option("path", out)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    return out


def test_keyed_running_state_matches_batch(spark, scratch):
    from shopstream.plans import sensors
    from shopstream.streaming import stateful
    lines = [f"s{i % 3},{1000 + (i * 7) % 23},{(i * 13) % 17 + 0.5}" for i in range(60)]
    stream, batch = _sensor_source(spark, scratch, lines, chunks=4)
    readings = sensors.sensor_parse(stream)
    out = _drain(stateful.changelog_stream(readings), scratch, "changelog")
    expected = sensors.running_changelog(sensors.sensor_parse(batch))
    assert spark_rows(spark.read.parquet(out)) == spark_rows(expected)
    out = _drain(stateful.rolling_max_stream(sensors.sensor_parse(stream)), scratch, "rollmax")
    expected = sensors.rolling_max(sensors.sensor_parse(batch))
    assert spark_rows(spark.read.parquet(out)) == spark_rows(expected)


def test_word_updates_stream_matches_batch(spark, scratch):
    from shopstream.plans import words
    from shopstream.streaming import stateful
    w = Warehouse(spark, data_dir(SMALL))
    src = os.path.join(scratch, "comments")
    stage(w.t.comment_info, src, chunks=3)
    stream = file_stream(spark, src, w.t.comment_info.schema, 1)
    out = _drain(stateful.word_updates_stream(words.comment_words(stream)), scratch, "updates")
    expected = words.word_count_updates(words.word_count(words.comment_words(w.t.comment_info)))
    assert spark_rows(spark.read.parquet(out)) == spark_rows(expected)


def test_moving_avg_stream_waits_for_watermark(spark, scratch):
    from shopstream.plans import sensors
    from shopstream.streaming import stateful
    # In-order readings in four files, then a far-future reading to flush.
    lines = [f"s{i % 2},{1000 + i},{(i * 11) % 19 + 0.25}" for i in range(40)]
    lines += ["s0,99999,1.0", "s1,99999,1.0"]
    stream, batch = _sensor_source(spark, scratch, lines, chunks=4)
    out = _drain(stateful.moving_avg_stream(sensors.sensor_parse(stream)), scratch, "moving")
    got = spark.read.parquet(out)
    expected = sensors.moving_avg(sensors.sensor_parse(batch)).where("ts < 99999")
    assert spark_rows(got) == spark_rows(expected.select(*got.columns))


def test_partials_stream_counts_late_rows(spark, scratch):
    root = data_dir(SMALL)
    w = Warehouse(spark, root)
    t = w.t
    inputs = {
        "app_log": t.app_log, "favor_info": t.favor_info, "cart_info": t.cart_info,
        "order_wide": w.order_wide, "payment_wide": w.payment_wide, "refund_info": t.refund_info,
        "comment_info": t.comment_info,
    }
    folders = {}
    for name, df in inputs.items():
        folders[name] = os.path.join(scratch, name)
        # Several files in arrival order where the table has arrival times,
        # so rows that arrive late reach the job in a later micro-batch.
        order = "recv_time" if "recv_time" in df.columns else df.columns[0]
        stage(df, folders[name], chunks=3 if df.count() > 30 else 1, order=order)
    s = {n: file_stream(spark, folders[n], inputs[n].schema, 1) for n in inputs}
    out, ckpt = os.path.join(scratch, "partials"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        run(jobs.product_partials_stream(
            s["app_log"], s["favor_info"], s["cart_info"], s["order_wide"], s["payment_wide"],
            s["refund_info"], s["comment_info"], out, ckpt))
    merged = jobs.merged_product_stats(spark, out, t.sku_info, w.dims)
    expected = w.product_stats
    assert spark_rows(merged.select(*expected.columns)) == spark_rows(expected)


def test_sensor_streams_match_batch(spark, scratch):
    from shopstream.plans import sensors
    lines = [f"sensor_{i % 3},{1547718000 + i},{(i * 7) % 13 + 0.5}" for i in range(60)]
    lines += ["sensor_0,1547719999,1.0", "sensor_0,1547718001,9.0"]  # the last one is half an hour late
    stream, batch = _sensor_source(spark, scratch, lines, chunks=3)
    out, ckpt = os.path.join(scratch, "win"), os.path.join(scratch, "win_ckpt")
    run(jobs.sensor_window_stream(stream, out, ckpt))
    expected = sensors.window_stats(sensors.sensor_parse(batch))
    assert spark_rows(jobs.merged_sensor_windows(spark, out)) == spark_rows(expected)
    export, ckpt2 = os.path.join(scratch, "export"), os.path.join(scratch, "export_ckpt")
    run(jobs.sensor_export_stream(stream, export, ckpt2, "sensor_1"))
    got = sorted(r.value for r in spark.read.text(export).collect())
    want = sorted(r.csv_line for r in sensors.filter_export(sensors.sensor_parse(batch)).collect())
    assert got == want
    stats, ckpt3 = os.path.join(scratch, "stats"), os.path.join(scratch, "stats_ckpt")
    run(jobs.sensor_stats_stream(stream, stats, ckpt3))
    latest = jobs.latest_snapshot(spark, stats, ["id"])
    assert spark_rows(latest.select("id", "cnt", "avg_temp")) == spark_rows(
        sensors.running_stats(sensors.sensor_parse(batch)))


def test_watermark_stream_reports_dropped_rows(spark, scratch):
    w = Warehouse(spark, data_dir("sf0.01"))
    t = w.t
    inputs = {
        "app_log": t.app_log, "favor_info": _with_flush(t.favor_info), "cart_info": t.cart_info,
        "order_wide": w.order_wide, "payment_wide": w.payment_wide, "refund_info": t.refund_info,
        "comment_info": t.comment_info,
    }
    folders = {}
    for name, df in inputs.items():
        folders[name] = os.path.join(scratch, name)
        order = "recv_time" if "recv_time" in df.columns else df.columns[0]
        stage(df, folders[name], chunks=4 if name == "app_log" else 1, order=order)
    s = {n: file_stream(spark, folders[n], inputs[n].schema, 1) for n in inputs}
    out, ckpt = os.path.join(scratch, "stats"), os.path.join(scratch, "ckpt")
    q = run(jobs.product_stats_stream(
        spark, s["app_log"], s["favor_info"], s["cart_info"], s["order_wide"], s["payment_wide"],
        s["refund_info"], s["comment_info"], t.path("sku_info"), t.path("dim_changes"), out, ckpt))
    dropped = jobs.late_rows(q)
    streamed = read_batches(spark, out).agg(F.sum("display_ct")).first()[0]
    complete = w.product_stats.agg(F.sum("display_ct")).first()[0]
    assert dropped > 0
    assert streamed < complete


def test_province_partials_count_late_lines(spark, scratch):
    w = Warehouse(spark, data_dir("sf0.01"))
    src = os.path.join(scratch, "wide")
    wide = w.order_wide
    # Lines in four files in detail-id order, so windows receive lines
    # across several micro-batches.
    stage(wide, src, chunks=4, order="detail_id")
    out, ckpt = os.path.join(scratch, "prov"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        run(jobs.province_partials_stream(file_stream(spark, src, wide.schema, 1), out, ckpt))
    merged = jobs.merged_province_stats(spark, out)
    assert spark_rows(merged) == spark_rows(w.province_stats)


def test_late_rows_are_counted_beyond_recent_progress(spark, scratch):
    # Each file after the first repeats an hour-old row, in more files than progress reports are kept.
    src = os.path.join(scratch, "src")
    rows = [(k, f"2024-03-08 {hour}:00:{k:02d}") for k in range(8) for hour in ((12,) if k == 0 else (11, 12))]
    df = spark.createDataFrame(rows, "k int, at string").select("k", F.to_timestamp("at").alias("t"))
    stage(df, src, chunks=8, order="k")
    counter, key = jobs.LateRowCounter(), "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(key, 2)
    spark.streams.addListener(counter)
    try:
        counts = (file_stream(spark, src, df.schema, 1).withWatermark("t", "1 second")
                  .groupBy(F.window("t", "1 second")).count())
        q = run(counts.writeStream.outputMode("append").format("noop").trigger(availableNow=True)
                .option("checkpointLocation", os.path.join(scratch, "ckpt")).start())
        end = time.time() + 30
        while str(q.runId) not in counter.ended and time.time() < end:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(counter)
        spark.conf.unset(key)
    assert counter.dropped[str(q.id)] > jobs.late_rows(q)
    assert counter.dropped[str(q.id)] >= 5
