"""Operators checked against brute force on rows built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shopstream.operators.components import connected_components
from shopstream.operators.frequent import frequent_items
from shopstream.operators.intervals import interval_join
from shopstream.operators.lateness import late_flags


def brute_late(rows, allowed):
    out = {}
    for i, (key, t, arr) in enumerate(rows):
        earlier = [t2 for k2, t2, a2 in rows if k2 == key and a2 < arr]
        m = max(earlier) if earlier else None
        out[i] = m is not None and t < m - allowed
    return out


@pytest.mark.parametrize("bucket_ms", [1, 1000, 60_000])
def test_late_flags_match_brute_force(spark, bucket_ms):
    rnd = random.Random(5)
    base = dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(300):
        arr = base + dt.timedelta(milliseconds=rnd.randrange(0, 20_000))
        rows.append((rnd.choice(["a", "b"]), rnd.randrange(0, 20_000), arr))
    rows += [("a", 5, rows[0][2]), ("a", 5, rows[0][2])]  # repeated arrival instant
    df = spark.createDataFrame([(i, k, t, a) for i, (k, t, a) in enumerate(rows)],
                               "i int, k string, t long, arr timestamp")
    got = {r.i: r.is_late for r in late_flags(df, "t", "arr", 2000, ["k"], bucket_ms).collect()}
    assert got == brute_late(rows, 2000)


def test_late_flags_compute_their_input_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(t):
        computed.add(1)
        return t

    rows = spark.range(50).select(F.udf(counted, "long")("id").alias("t"), F.timestamp_seconds("id").alias("arr"))
    assert late_flags(rows, "t", "arr", 2000).where("is_late").count() == 0
    assert computed.value == 50


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(70)] + [(7, 7), (100, 101)]
    df = spark.createDataFrame(edges, "u long, v long")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = {n for e in edges for n in e}
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    expected = {n: min(members) for members in comp.values() for n in members}
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expected


def test_frequent_items_bounds(spark):
    rnd = random.Random(9)
    words = [f"w{min(int(rnd.paretovariate(1.2)), 400)}" for _ in range(20_000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    got = {r.item: r.est for r in frequent_items(df, "word", 0.01, 0.002).collect()}
    n = len(words)
    counts = {w: words.count(w) for w in set(words)}
    for w, c in counts.items():
        if c >= 0.01 * n:
            assert w in got
        if c < 0.008 * n:
            assert w not in got
    for w, est in got.items():
        assert counts[w] - 0.002 * n <= est <= counts[w]


def test_interval_join_bounds(spark):
    left = spark.createDataFrame([(1, 1000)], "k long, t long")
    right = spark.createDataFrame([(1, t) for t in (99, 100, 1005, 1006)] + [(2, 500)], "k2 long, t2 long")
    got = sorted(r.t2 for r in interval_join(left, right, ("k", "k2"), "t", "t2", -900, 5).collect())
    assert got == [100, 1005]


def test_times_out_of_range_are_null(spark):
    from shopstream.functions.text import integer_or_null
    from shopstream.functions.time import instant
    from shopstream.plans.sensors import sensor_parse

    rows = spark.createDataFrame([(99999999999999999, "12\n"), (1000, "12")], "ms long, t string")
    got = rows.select(instant("ms").isNull().alias("a"), integer_or_null("t").alias("b")).collect()
    assert [tuple(r) for r in got] == [(True, None), (False, 12)]
    lines = spark.createDataFrame([(1, "sensor_1,1547718199000000000,35.8")], "kafka_offset long, line string")
    assert [r.event_time for r in sensor_parse(lines).collect()] == [None]


def test_asof_join_finds_the_latest_earlier_row(spark):
    import random

    from shopstream.operators.asof import asof_join
    rng = random.Random(1)
    left = [(rng.choice(["a", "b", None]), rng.randint(-40, 90), n) for n in range(200)]
    right = [(rng.choice(["a", "a", "b", None]), rng.randint(-40, 90), n) for n in range(60)] * 2
    got = asof_join(spark.createDataFrame(left, "k string, t int, n int"),
                    spark.createDataFrame(right, "k string, t int, id int"), ["k"], "t", 7, "id")
    for row in got.collect():
        near = [(t, i) for k, t, i in right if k == row.k and k and row.t - 7 <= t <= row.t]
        assert (row.match and (row.match.t, row.match.id)) == max(near, default=None)
    assert got.count() == len(left)
