"""Dashboards read from stored statistics tables give the same figures as
over freshly derived ones, and read only the day's partition."""

from shopstream.plans import dashboard
from shopstream.warehouse import Warehouse, read_stats
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_dashboards_on_stored_tables(spark, scratch):
    w = Warehouse(spark, data_dir("sf0.01"))
    w.write_stats(scratch)
    ps = read_stats(spark, scratch, "product_stats")
    assert spark_rows(dashboard.top_trademark(ps)) == spark_rows(dashboard.top_trademark(w.product_stats))
    vs = read_stats(spark, scratch, "visitor_stats")
    assert spark_rows(dashboard.hourly_traffic(spark, vs)) == spark_rows(
        dashboard.hourly_traffic(spark, w.visitor_stats))
    ks = read_stats(spark, scratch, "keyword_stats")
    assert spark_rows(dashboard.keyword_cloud(ks)) == spark_rows(dashboard.keyword_cloud(w.keyword_stats))
    pv = read_stats(spark, scratch, "province_stats")
    assert spark_rows(dashboard.province_amount(pv)) == spark_rows(dashboard.province_amount(w.province_stats))
    plan = dashboard.top_trademark(ps)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "= 2024-03-09" in plan
