"""Warehouse rules on small rows built here."""

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from shopstream.functions.time import epoch_ms, local_date, parse_local_time
from shopstream.plans import dashboard, orders, products
from shopstream.plans.logs import log_split

D = decimal.Decimal
BASE = dt.datetime(2024, 3, 9, 10, 0, 0)


def local(seconds: int) -> str:
    return (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def test_local_time_parsing(spark):
    df = spark.createDataFrame([("2022-01-22 10:00:00",), ("2024-03-09 10:00:00",), ("2024-3-09 10:00:00",),
                                ("2024-02-30 10:00:00",), (" 2024-03-09 10:00:00",), (None,)], "t string")
    got = [r.ms for r in df.select(epoch_ms(parse_local_time("t")).alias("ms")).collect()]
    assert got == [1642816800000, 1709949600000, None, None, None, None]
    days = df.select(local_date(parse_local_time("t")).alias("d")).collect()
    assert days[1].d == dt.date(2024, 3, 9)


def _wide(spark, lines):
    return spark.createDataFrame(lines, "detail_id bigint, order_id bigint, user_id bigint, sku_id bigint, "
                                        "sku_num bigint, split_total_amount decimal(16,2), create_time string, "
                                        "province_id bigint, province_name string, province_area_code string, "
                                        "province_iso_code string, province_3166_2_code string")


def test_payment_range_is_inclusive(spark):
    lines = [(i, 7, 1, 5, 1, D("1.00"), local(s), 1, "p", "a", "i", "c")
             for i, s in enumerate([99, 100, 1005, 1006])]
    pays = spark.createDataFrame([(1, 7, 1, D("4.00"), "x", "alipay", local(1000), None)],
                                 "id bigint, order_id bigint, user_id bigint, total_amount decimal(16,2), "
                                 "subject string, payment_type string, create_time string, callback_time string")
    got = sorted(r.order_create_time for r in orders.payment_wide(pays, _wide(spark, lines)).collect())
    assert got == [local(100), local(1005)]


def test_province_amount_rounds_each_line(spark):
    lines = [(1, 1, 1, 5, 1, D("10.50"), local(1), 3, "p", "a", "i", "c"),
             (2, 2, 1, 5, 1, D("10.50"), local(2), 3, "p", "a", "i", "c")]
    got = orders.province_stats(_wide(spark, lines)).collect()
    assert [(r.order_count, r.order_amount) for r in got] == [(2, D("22"))]
    exact = orders.province_stats(_wide(spark, lines), amount_scale=2).collect()
    assert exact[0].order_amount == D("21.00")


def test_window_totals_count_distinct_orders(spark):
    # One SKU: (order, second, amount) = (1, 0, 10), (1, 3, 5), (2, 9, 1), (2, 10, 2).
    base_ms = 1709949600000
    rows = [(o, base_ms + s * 1000, D(a)) for o, s, a in [(1, 0, "10.00"), (1, 3, "5.00"),
                                                          (2, 9, "1.00"), (2, 10, "2.00")]]
    ev = spark.createDataFrame(rows, "order_id bigint, event_ms bigint, order_amount decimal(16,2)")
    zero = F.lit(0).cast("bigint")
    ev = ev.select(
        F.lit("order").alias("source"), F.lit(5).cast("bigint").alias("sku_id"), "event_ms",
        *[zero.alias(c) for c in ("display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num")],
        "order_amount", F.lit(0).cast("decimal(16,2)").alias("payment_amount"),
        F.lit(0).cast("decimal(16,2)").alias("refund_amount"), zero.alias("comment_ct"),
        zero.alias("good_comment_ct"), "order_id", F.lit(None).cast("bigint").alias("paid_order_id"),
        F.lit(None).cast("bigint").alias("refund_order_id"))
    got = sorted((r.stt, r.order_ct, r.order_amount) for r in products.window_totals(ev).collect())
    assert [(c, a) for _, c, a in got] == [(2, D("16.00")), (1, D("2.00"))]


def _vstats(spark, rows):
    return spark.createDataFrame(
        [(dt.date(2024, 3, 9), *r) for r in rows],
        "dt date, is_new string, uv_ct bigint, pv_ct bigint, sv_ct bigint, uj_ct bigint, dur_sum bigint")


def test_visitor_compare_ratios(spark):
    by_flag = dashboard.visitor_by_new_flag(_vstats(spark, [("1", 1, 5, 2, 1, 2099)]))
    got = {r.metric: (r.new, r.old) for r in dashboard.visitor_compare(by_flag).collect()}
    assert got["bounce_rate"] == (D("50.00"), D("0.00"))
    assert got["sec_per_visit"] == (D("1.10"), D("0.00"))
    assert got["pages_per_visit"] == (D("2.50"), D("0.00"))
    zero = dashboard.visitor_compare(dashboard.visitor_by_new_flag(
        _vstats(spark, [("1", 0, 5, 2, 1, 100), (None, 1, 5, 0, 1, 100), ("0", 0, 0, 0, 0, 0)])))
    got = {r.metric: (r.new, r.old) for r in zero.collect()}
    assert got["bounce_rate"] == (D("0.00"), D("0.00"))
    assert got["visitors"] == (D("0.00"), D("1.00"))


def test_empty_day_figures(spark):
    empty = _wide(spark, [])
    assert dashboard.gmv(empty, "20240309").first().gmv == D("0.00")
    vs = spark.createDataFrame([], "dt date, stt timestamp, is_new string, uv_ct bigint, pv_ct bigint, "
                                   "sv_ct bigint, uj_ct bigint, dur_sum bigint")
    hours = dashboard.hourly_traffic(spark, vs).collect()
    assert len(hours) == 24 and hours[7].hr_label == "07" and hours[7].uv_ct == 0
    rows = dashboard.visitor_compare(dashboard.visitor_by_new_flag(vs)).collect()
    assert [r.seq for r in rows] == [1, 2, 3, 4, 5] and all(r.new == 0 and r.old == 0 for r in rows)


def test_keyword_cloud_ranks_by_raw_count(spark):
    ks = spark.createDataFrame([(dt.date(2024, 3, 9), "a", "SEARCH", 1), (dt.date(2024, 3, 9), "b", "CLICK", 5)],
                               "dt date, keyword string, source string, ct bigint")
    got = dashboard.keyword_cloud(ks, limit=1).collect()
    assert [(r.keyword, r.score, r.raw_ct) for r in got] == [("b", 5, 5)]


def test_log_classification_cases(spark):
    # Log lines made up for the test, including broken ones.
    lines = [
        '{"common":{"mid":"m1"},"page":{"page_id":"home"},"ts":1}',
        '{"common":{"mid":"m1"},"start":{"entry":"icon"},"page":{"page_id":"home"},"ts":"2"}',
        '{"common":{"mid":"m1"},"ts":3}',
        '{"common":{"mid":""},"ts":3}',
        '{"common":{"mid":"m1"},"ts":1.5}',
        '{"common":{"mid":"m1"},"ts":4',
        'GET /favicon.ico 404',
        '   ',
        None,
        '{"page":{"page_id":"home"},"ts":5}',
        '  {"common":{"mid":"m2"},"page":{"page_id":""},"ts":6}  ',
        '{"common":{"mid":7},"page":{"page_id":"home"},"ts":7}',
        '{"common":{"mid":"m3"},"page":{"page_id":5},"ts":8}',
        '{"common":{"mid":"m3"},"page":"home","ts":9}',
        '{"common":{"mid":"m3"},"page":{"page_id":"home"},"ts":"1.5"}',
        '{"common":{"mid":"m1"},"page":{"page_id":"home"},"ts":1} trailing',
    ]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "kafka_offset bigint, line string")
    got = [(r.kind, r.mid, r.event_ms) for r in log_split(df).orderBy("kafka_offset").collect()]
    assert got == [("page", "m1", 1), ("start", "m1", 2), ("other", "m1", 3), ("malformed", None, None),
                   ("malformed", None, None), ("malformed", None, None), ("malformed", None, None),
                   ("malformed", None, None), ("malformed", None, None), ("malformed", None, None),
                   ("other", "m2", 6), ("malformed", None, None), ("other", "m3", 8),
                   ("other", "m3", 9), ("malformed", None, None), ("malformed", None, None)]


def test_page_fields_keep_json_types(spark):
    from shopstream.plans.logs import error_logs, page_log_parse
    # Log lines made up for the test.
    lines = [
        '{"common":{"mid":"m1","uid":12},"page":{"page_id":"good_detail","item":49,"duration_ms":"5"},'
        '"displays":[{"item":7,"item_type":"sku_id"},3],"err":{"error_code":"1201"},"ts":1}',
        '{"common":{"mid":"m1"},"page":{"page_id":"home","duration_ms":1.5},"displays":null,"ts":2}',
        '{"common":{"mid":"m1"},"page":{"page_id":"home","duration_ms":300},"err":{"error_code":1.5},"ts":3}',
    ]
    df = spark.createDataFrame([(i, dt.datetime(2024, 3, 9), l) for i, l in enumerate(lines)],
                               "kafka_offset bigint, recv_time timestamp, line string")
    rows = page_log_parse(df).orderBy("kafka_offset").collect()
    assert [(r.uid, r.item, r.duration_ms, r.display_ct, r.has_err) for r in rows] == [
        ("12", "49", None, 2, True), (None, None, None, 0, False), (None, None, 300, 0, True)]
    codes = {r.kafka_offset: r.error_code for r in error_logs(df).collect()}
    assert codes == {0: 1201, 2: None}


def test_payment_json_round_trip(spark):
    lines = [(1, 7, 1, 5, 1, D("1.05"), local(0), None, None, None, None, None)]
    pays = spark.createDataFrame([(9, 7, 1, D("4.00"), "x", "alipay", local(60), None)],
                                 "id bigint, order_id bigint, user_id bigint, total_amount decimal(16,2), "
                                 "subject string, payment_type string, create_time string, callback_time string")
    pw = orders.payment_wide(pays, _wide(spark, lines))
    value = orders.payment_wide_json(pw).first().value
    obj = json.loads(value, parse_float=D)
    assert obj["split_total_amount"] == D("1.05") and "province_id" not in obj
    back = orders.payment_wide_json(pw).select(F.from_json("value", pw.schema).alias("r")).select("r.*")
    assert back.collect() == pw.collect()
