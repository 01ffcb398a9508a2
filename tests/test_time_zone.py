"""Results do not depend on the session time zone: local times are read at
their fixed offset and days and hours are computed from instants."""

import pytest

from shopstream import queries
from tests.compare import spark_rows
from tests.conftest import data_dir

JOBS = ["event_time_normalize", "unique_visits", "visitor_stats", "hourly_gmv_by_province",
        "province_stats", "dashboard_hourly_traffic", "sensor_window_stats", "payment_type_mix"]


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_in_another_session_zone(spark, name):
    root = data_dir("sf0.001")
    job = getattr(queries, name)
    utc = spark_rows(job(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = spark_rows(job(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
