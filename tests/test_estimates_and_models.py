"""Jobs without a single exact answer, checked against brute force or
held-out accuracy on the test tables."""

import bisect
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopstream import queries
from shopstream.plans.keywords import search_words
from shopstream.warehouse import Warehouse
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_visitors_within_five_percent(spark, folder):
    root = data_dir(folder)
    est = queries.daily_distinct_visitors_approx(spark, root)
    pages = Warehouse(spark, root).pages
    from shopstream.functions.time import local_date
    exact = pages.groupBy(local_date("event_time").alias("day"), "ch").agg(
        F.count_distinct("mid").alias("n"), F.count(F.lit(1)).alias("logs"))
    joined = est.join(exact, ["day", "ch"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r.logs is not None and abs(r.visitors_est - r.n) <= 0.05 * r.n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_quantiles_are_close_in_rank(spark, folder):
    root = data_dir(folder)
    w = Warehouse(spark, root)
    got = {r.payment_type: r for r in queries.payment_delay_quantiles(spark, root).collect()}
    from shopstream.functions.time import parse_local_time
    o = w.orders_current.select(F.col("id").alias("order_id"),
                                F.unix_seconds(parse_local_time("create_time")).alias("o"))
    p = w.t.payment_info.select("order_id", "payment_type",
                                F.unix_seconds(parse_local_time("create_time")).alias("p"))
    vals = {}
    for r in p.join(o, "order_id").where("o is not null and p is not null").collect():
        vals.setdefault(r.payment_type, []).append(r.p - r.o)
    assert set(vals) == set(got)
    for ptype, xs in vals.items():
        xs.sort()
        assert got[ptype].n == len(xs)
        for q, v in ((0.5, got[ptype].p50), (0.9, got[ptype].p90), (0.99, got[ptype].p99)):
            assert v in xs
            frac = bisect.bisect_right(xs, v) / len(xs)
            assert abs(frac - q) <= 0.01 or xs[bisect.bisect_left(xs, v)] == v and (
                bisect.bisect_left(xs, v) / len(xs) <= q <= frac)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_words_bounds(spark, folder):
    root = data_dir(folder)
    words = [r.keyword for r in search_words(Warehouse(spark, root).page_rows).collect()]
    counts, n = Counter(words), len(words)
    got = {r.keyword: r.est_count for r in queries.top_keywords_approx(spark, root).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0009 * n:
            assert w not in got
    for w, est in got.items():
        assert counts[w] - 0.0001 * n <= est <= counts[w]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_device_groups_match_union_find(spark, folder):
    root = data_dir(folder)
    rows = Warehouse(spark, root).pages.select("mid", "uid").where("mid is not null").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        find(("d", r.mid))
        if r.uid:
            a, b = find(("d", r.mid)), find(("u", r.uid))
            if a != b:
                parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for members in groups.values():
        mids = sorted(m for k, m in members if k == "d")
        users = sum(1 for k, _ in members if k == "u")
        for m in mids:
            expected[m] = (mids[0], len(mids), users)
    got = {r.mid: (r.group_id, r.devices, r.users) for r in queries.device_user_links(spark, root).collect()}
    assert got == expected


def auc(scores):
    pos = [p for p, y in scores if y]
    neg = [p for p, y in scores if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_appraise_classifier_held_out_auc(spark):
    root = data_dir("sf0.1")
    rows = [(r.p_good, r.label) for r in queries.comment_appraise_classifier(spark, root).collect()]
    assert all(0.0 <= p <= 1.0 for p, _ in rows)
    pos = sum(1 for _, y in rows if y)
    if pos >= 50 and len(rows) - pos >= 50:
        assert auc(rows) >= 0.70


def test_demand_forecast_backtest(spark):
    from shopstream.plans.models import forecast_backtest, sku_demand_forecast
    w = Warehouse(spark, data_dir("sf0.01"))
    fc = sku_demand_forecast(w.order_wide, w.t.sku_info, 6)
    rows = fc.collect()
    assert rows and all(r.forecast_qty >= 0 for r in rows)
    assert {r.step for r in rows} == set(range(1, 7))
    assert fc.select("sku_id").distinct().count() == w.order_wide.select("sku_id").distinct().count()
    bt = forecast_backtest(w.order_wide, w.t.sku_info, 6).collect()
    assert bt and all(r.forecast_qty >= 0 for r in bt)
