"""Retention, change routing, the daily report and bounces on small rows built here."""

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from shopstream.functions.time import day_number, local_time_text
from shopstream.plans import audits, reports, routing, traffic

D = decimal.Decimal
PAGE = "mid string, event_time timestamp, last_page_id string, kafka_offset bigint, vc string, ch string, ar string, is_new string"


def _pages(spark, rows):
    """Page logs from (device, seconds after midnight UTC on 2024-03-08, previous page)."""
    base = dt.datetime(2024, 3, 8, tzinfo=dt.UTC)
    return spark.createDataFrame([(m, base + dt.timedelta(seconds=s), last, i, "v1", "web", "110000", "1")
                                  for i, (m, s, last) in enumerate(rows)], PAGE)


def test_bounces_end_at_the_timeout(spark):
    pages = _pages(spark, [("a", 5, None), ("a", 15, "home"), ("b", 5, None), ("b", 15.001, "home"),
                           ("c", 5, None), ("c", 5, "home"), ("d", 5, None), ("d", 6, None)])
    got = sorted(r.kafka_offset for r in traffic.bounce_visits(pages).collect())
    assert got == [2, 4, 6, 7]


def test_retention_counts_devices_by_their_first_day(spark):
    day = 86400
    pages = _pages(spark, [("a", 0, None), ("a", 9, None), ("a", 2 * day, None), ("b", 0, None), ("c", day, None)])
    got = sorted((str(r.cohort_day), r.day_no, r.devices, r.active, r.retention)
                 for r in traffic.visitor_retention(pages).collect())
    assert got == [("2024-03-08", 0, 2, 2, 1.0), ("2024-03-08", 2, 2, 1, 0.5), ("2024-03-09", 0, 1, 1, 1.0)]


def test_changes_go_where_their_rule_says(spark, tmp_path):
    image = "map<string,string>"
    changes = spark.createDataFrame(
        [("spu_info", "insert", None, {"id": "1", "spu_name": None}), ("spu_info", "delete", {"id": "1"}, None),
         ("unknown", "update", {"id": "1"}, None)], f"table_name string, op string, before {image}, after {image}")
    refunds = spark.createDataFrame([(7, D("1.50"), None, "x")], "id bigint, refund_amount decimal(16,2), note string, recv_time string")
    routed = routing.route_changes(changes, {"refund_info": refunds}, routing.default_rules(spark))
    got = {(r.source_table, r.op): (r.sink, r.target, r.payload and json.loads(r.payload)) for r in routed.collect()}
    assert got == {
        ("spu_info", "insert"): ("table", "DIM_SPU_INFO", {"id": "1"}),
        ("spu_info", "delete"): ("table", "DIM_SPU_INFO", {"id": "1"}),
        ("unknown", "update"): (None, None, None),
        ("refund_info", "insert"): ("topic", "dwd_order_refund_info", {"id": 7, "refund_amount": 1.5})}
    routing.write_routed(routed, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 1
    assert spark.read.parquet(str(tmp_path / "out/routed/sink=table/target=DIM_SPU_INFO")).count() == 2


def test_daily_report_compares_with_the_day_before(spark):
    days = [dt.date(2024, 3, d) for d in (8, 9, 11)]
    sales = spark.createDataFrame([(days[0], D(10), D(5), D(0)), (days[1], D(15), D(5), D(1)), (days[2], D(1), D(0), D(0))],
                                  "dt date, order_amount decimal(26,2), payment_amount decimal(26,2), refund_amount decimal(26,2)")
    visits = spark.createDataFrame([(days[0], 4, 9, 5, 1)], "dt date, uv_ct bigint, pv_ct bigint, sv_ct bigint, uj_ct bigint")
    wide = spark.createDataFrame([("2024-03-08 10:00:00", 1), ("2024-03-08 11:00:00", 1), ("2024-03-09 11:00:00", 2)],
                                 "create_time string, order_id bigint")
    got = [(r.day.day, r.gmv, r.orders, r.visitors, r.orders_per_visitor, r.gmv_change) for r in
           reports.daily_business_report(sales, visits, wide, "20240311").orderBy("day").collect()]
    assert got == [(8, D(10), 1, 4, 0.25, None), (9, D(15), 1, 0, None, 0.5), (11, D(1), 0, 0, None, None)]


def test_report_lists_inputs_without_usable_rows(spark):
    empty = spark.createDataFrame([(None, None)], "time_ms bigint, recv_time timestamp")
    got = audits.late_row_report({"quiet": empty}).collect()
    assert [tuple(r) for r in got] == [("quiet", 0, 0, None)]


def test_local_text_and_the_current_day(spark):
    row = spark.range(1).select(
        local_time_text(F.timestamp_seconds(F.lit(1709913600))).alias("text"),
        (day_number(0) == F.to_date(F.substring(local_time_text(F.current_timestamp()), 1, 10))).alias("today")).first()
    assert tuple(row) == ("2024-03-09 00:00:00", True)
