"""Raw logs as live streams give the batch tables, in any order and across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from shopstream.plans import logs
from shopstream.plans.keywords import search_keyword_stats
from shopstream.plans.traffic import bounce_rows, unique_visits
from shopstream.sources.streams import file_stream
from shopstream.streaming.traffic_chain import TrafficChain
from shopstream.warehouse import Warehouse
from tests.compare import diff, spark_rows
from tests.conftest import data_dir
from tests.test_order_chain import in_files


@pytest.mark.parametrize("order", ["arrival", "shuffled"])
def test_streams_give_the_batch_tables_across_restarts(spark, scratch, order):
    w = Warehouse(spark, data_dir("sf0.001"))
    folder = os.path.join(scratch, "app_log")
    add = in_files(w.t.app_log, folder, 6, ["recv_time"] if order == "arrival" else [F.xxhash64("kafka_offset")])
    chain = TrafficChain(spark, os.path.join(scratch, "chain"))
    for first, last in ((1, 3), (4, 6), (7, 6)):
        add(first, last)
        chain.drain(file_stream(spark, folder, w.t.schema("app_log"), 1), max_files_per_trigger=2)
    visitors, keywords = chain.write_stats(os.path.join(scratch, "stats"))
    pairs = [(chain.pages(), w.pages), (chain.unique_visits(), unique_visits(w.pages)),
             (chain.bounces(), bounce_rows(w.pages)), (visitors, w.visitor_stats),
             (keywords, search_keyword_stats(w.page_rows))]
    for got, want in pairs:
        got, want = spark_rows(got.select(*want.columns)), spark_rows(want)
        assert got == want, diff(got, want)
    lines = spark.read.parquet(os.path.join(scratch, "chain", "lines"))
    bad = lines.where("kind = 'malformed'").select("kafka_offset", "line")
    assert lines.count() == w.t.app_log.count()
    assert spark_rows(bad) == spark_rows(logs.quarantine(w.t.app_log).select("kafka_offset", "line"))


def test_a_late_log_undoes_a_bounce_and_a_first_visit(spark, scratch):
    # Made-up logs of one device.
    def log(offset, second, last=None):
        page = '"page_id":"home"' + (f',"last_page_id":"{last}"' if last else "")
        return offset, f'{{"common":{{"mid":"m1","vc":"1","ch":"c","ar":"a","is_new":"0"}},"page":{{{page}}},"ts":{1709860000000 + second * 1000}}}'

    folder = os.path.join(scratch, "app_log")
    chain = TrafficChain(spark, os.path.join(scratch, "chain"))
    seen = []
    for rows in ([log(1, 100)], [log(2, 109, "home")], [log(3, 50)]):
        lines = spark.createDataFrame(rows, "kafka_offset bigint, line string").withColumn("recv_time", F.current_timestamp())
        lines.coalesce(1).write.mode("append").parquet(folder)
        chain.drain(file_stream(spark, folder, "kafka_offset BIGINT, line STRING, recv_time TIMESTAMP"))
        seen.append((sorted(r.kafka_offset for r in chain.bounces().collect()),
                     [r.kafka_offset for r in chain.unique_visits().collect()]))
    assert seen == [([1], [1]), ([], [1]), ([3], [3])]
    visitors, _ = chain.write_stats(os.path.join(scratch, "stats"))
    assert sorted((r.uv_ct, r.pv_ct, r.sv_ct, r.uj_ct) for r in visitors.collect()) == [(0, 2, 1, 0), (1, 1, 1, 1)]
