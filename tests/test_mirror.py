"""Mirrored tables hold the deciding change of each row, whatever the order and repeats of the messages."""

import json
import os

from pyspark.sql import functions as F

from shopstream.plans.orders import order_state_upsert
from shopstream.plans.routing import FACTS
from shopstream.sources.sinks import read_batches
from shopstream.sources.topics import FolderTopic
from shopstream.streaming import mirror
from shopstream.warehouse import Warehouse
from tests.conftest import data_dir


def payloads(df):
    rows = [(r.id, json.loads(r.payload, parse_float=str)) for r in df.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_mirror_keeps_the_deciding_changes(spark, scratch):
    w = Warehouse(spark, data_dir("odd"))
    messages = mirror.change_messages(w.t.dim_changes, {n: w.t.get(n) for n in FACTS})
    # Made-up texts that are no messages of a mirrored table.
    bad = ["", "text", '{"source_table":"other","op":"insert","payload":"{}"}',
           '{"source_table":"cart_info","op":"insert","payload":"{\\"id\\":\\"x\\"}"}',
           '{"source_table":"cart_info","op":"insert"}']
    topic, out = FolderTopic(os.path.join(scratch, "topic")), os.path.join(scratch, "mirror")
    parts = messages.withColumn("part", F.pmod(F.xxhash64("value"), F.lit(3))).persist()
    for batch, part in enumerate((2, 0, 1, 0)):
        topic.publish(parts.where(F.col("part") == part).select("value"), batch)
        if batch == 1:
            topic.publish(spark.createDataFrame([(v,) for v in bad], "value string"), 9)
        mirror.mirror_stream(topic.stream(spark), out, os.path.join(scratch, "c")).awaitTermination()
    rejected = [r.value for r in read_batches(spark, os.path.join(out, "rejected")).collect()]
    # One captured change of the odd tables has no row image.
    assert sorted(v for v in rejected if '"seq"' not in v) == sorted(bad)
    assert all("payload" not in v for v in rejected if '"seq"' in v)

    dims = {(r.table_name, r.id): {k: v for k, v in r.attrs.items() if v is not None} for r in w.dims.collect()}
    got = {(n, i): p for n in mirror.DIMENSIONS for i, p in payloads(mirror.current_rows(spark, out, n)).items()}
    assert got == dims
    state = order_state_upsert(w.t.order_info)
    want = state.select("id", F.to_json(F.struct(*state.columns)).alias("payload"))
    assert payloads(mirror.current_rows(spark, out, "order_info")) == payloads(want)
    for name in set(FACTS) - {"order_info"}:
        columns = [c for c in w.t.get(name).columns if c != "recv_time"]
        latest = {}
        for row in w.t.get(name).collect():
            rank = (row.recv_time, [(row[c] is not None, row[c]) for c in columns])
            latest[row.id] = max(latest.get(row.id, rank), rank)
        got = payloads(mirror.current_rows(spark, out, name))
        assert got.keys() == latest.keys()
        for key, (_, values) in latest.items():
            row = {c: v for c, (there, v) in zip(columns, values, strict=True) if there}
            assert {c: str(v) for c, v in got[key].items()} == {c: str(v) for c, v in row.items()}, (name, key)
