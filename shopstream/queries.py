"""Ready-to-run jobs: each takes a Spark session and the folder holding the
input tables and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls; each one wires
the layer functions of `shopstream.plans` over the tables in that folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.time import epoch_ms
from shopstream.operators.frequent import frequent_items
from shopstream.operators.lateness import late_flags
from shopstream.plans import (
    audits, dashboard, logs, models, orders, products, reports, routing, sensors, traffic, words,
)
from shopstream.plans.identity import device_user_links as _device_user_links
from shopstream.plans.keywords import (
    product_keyword_stats as _product_keyword_stats,
    search_keyword_stats as _search_keyword_stats,
    search_words,
)
from shopstream.session import work_dir, written
from shopstream.sources.streams import table_stream
from shopstream.sources.tables import FACT_TABLES
from shopstream.sources.topics import FolderTopic
from shopstream.streaming import mirror
from shopstream.streaming.order_chain import OrderChain
from shopstream.streaming.traffic_chain import TrafficChain
from shopstream.warehouse import Warehouse

BUSINESS_TABLES = ("order_detail", "payment_info", "cart_info", "favor_info", "refund_info",
                   "comment_info")


# Logs -----------------------------------------------------------------------

def raw_log_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every raw log line unchanged, with its arrival day, as landed for downstream jobs."""
    return logs.raw_log_landing(Warehouse(spark, root).t.app_log)


def log_split(spark: SparkSession, root: str) -> DataFrame:
    """Each raw log line classified as page, start, other or malformed, with its device and time."""
    return logs.log_split(Warehouse(spark, root).app_log)


def page_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Page logs as typed rows: device, page, item, dwell time, event time, display count."""
    return Warehouse(spark, root).pages


def error_log_summary(spark: SparkSession, root: str) -> DataFrame:
    """App errors per day, error code and app version, with affected devices."""
    return traffic.error_log_summary(logs.error_logs(Warehouse(spark, root).app_log))


def traffic_chain_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Six traffic measures per day, in the detail layers that raw logs pass as live streams and in the
    statistics tables made from them."""
    w = Warehouse(spark, root)
    folder = work_dir(spark, "traffic-chain")
    chain = TrafficChain(spark, folder, offset=w.offset)
    chain.drain(table_stream(w.t, "app_log"))
    return chain.reconciled(*chain.write_stats(f"{folder}/stats"))


def change_routing(spark: SparkSession, root: str) -> DataFrame:
    """Every captured change with the topic or dimension table that its rule names."""
    t = Warehouse(spark, root).t
    return routing.route_changes(t.dim_changes, {n: t.get(n) for n in routing.FACTS}, routing.default_rules(spark))


def source_mirror(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of the shop database's tables, mirrored from a stream of JSON change messages."""
    t = Warehouse(spark, root).t
    folder = work_dir(spark, "mirror")
    topic = FolderTopic(f"{folder}/messages")
    topic.publish(mirror.change_messages(t.dim_changes, {n: t.get(n) for n in routing.FACTS}), 0)
    mirror.mirror_stream(topic.stream(spark), f"{folder}/tables", f"{folder}/checkpoint").awaitTermination()
    return reduce(DataFrame.unionByName, [mirror.current_rows(spark, f"{folder}/tables", n) for n in mirror.TABLES])


def daily_business_report(spark: SparkSession, root: str, last_day: str | int = "20240310") -> DataFrame:
    """One row per day of sales, payments, refunds and traffic, with the change against the day before."""
    w = Warehouse(spark, root, reuse_pages=True)
    return reports.daily_business_report(w.product_stats, w.visitor_stats, w.order_wide, last_day, w.offset)


# Orders and payments ----------------------------------------------------------

def event_time_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Event time of every business row: local create time, or arrival time when it does not parse."""
    w = Warehouse(spark, root)
    return orders.event_time_normalize({n: w.t.get(n) for n in BUSINESS_TABLES})


def order_wide(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with their order's user and province attributes."""
    return Warehouse(spark, root).order_wide


def payment_wide(spark: SparkSession, root: str) -> DataFrame:
    """Payments matched to their order's lines placed from 15 minutes before to 5 seconds after."""
    return Warehouse(spark, root).payment_wide


def payment_wide_json(spark: SparkSession, root: str) -> DataFrame:
    """Payment-wide rows as JSON values for the payment-wide topic."""
    return orders.payment_wide_json(Warehouse(spark, root).payment_wide)


def order_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every order after merging its change rows."""
    return Warehouse(spark, root).orders_current


def order_chain_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Amounts per day in each layer that order, line and payment changes pass as live streams:
    order-wide and payment-wide topics, product and province statistics."""
    w = Warehouse(spark, root)
    folder = work_dir(spark, "order-chain")
    chain = OrderChain(spark, folder, w.t.base_province, offset=w.offset)
    chain.drain(*[table_stream(w.t, name) for name in ("order_info", "order_detail", "payment_info")])
    return chain.reconciled(*chain.write_stats(f"{folder}/stats", w.t.sku_info, w.dims))


def province_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders and whole-unit line amounts per province and 10-second window."""
    return Warehouse(spark, root).province_stats


def unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with no payment in the matching range of any of their lines."""
    w = Warehouse(spark, root)
    return reports.unpaid_orders(w.order_wide, w.payment_wide)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders paid twice, paid too little, or in a status that doesn't fit the money received."""
    w = Warehouse(spark, root)
    return reports.payment_reconciliation(w.orders_current, w.t.payment_info)


def order_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Order lines by the page from which their buyer last clicked on the product."""
    w = Warehouse(spark, root)
    return reports.order_attribution(w.order_wide, w.pages)


def payment_join_misses(spark: SparkSession, root: str) -> DataFrame:
    """Payments that match no order line in range, with the gap to the nearest line."""
    w = Warehouse(spark, root)
    return reports.payment_join_misses(w.t.payment_info, w.order_wide)


def hourly_gmv_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Ordered amount, orders and lines per province and local hour."""
    return reports.hourly_gmv_by_province(Warehouse(spark, root).order_wide)


def flash_sale_peak_windows(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest 10-second windows by ordered amount."""
    return reports.flash_sale_peak_windows(Warehouse(spark, root).order_wide)


def payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payments, paid amount and orders per day and payment type."""
    return reports.payment_type_mix(Warehouse(spark, root).t.payment_info)


def order_discount_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per order day: orders and original value split into discounts and final amount."""
    return reports.order_discount_summary(Warehouse(spark, root).orders_current)


def order_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per order day and current status: orders and their amount."""
    return reports.order_status_summary(Warehouse(spark, root).orders_current)


def user_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per user and day: orders placed, ordered amount, payments and paid amount."""
    w = Warehouse(spark, root)
    return reports.user_daily_spend(w.orders_current, w.t.payment_info)


def sku_copurchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    """SKU pairs bought together in at least two orders."""
    return reports.sku_copurchase_pairs(Warehouse(spark, root).t.order_detail)


def payment_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order-to-payment delay per payment type."""
    w = Warehouse(spark, root)
    return reports.payment_delay_quantiles(w.t.payment_info, w.orders_current)


def province_moving_avg_amount(spark: SparkSession, root: str) -> DataFrame:
    """Per province, the moving average of window amounts over its last three windows."""
    return reports.province_moving_avg_amount(Warehouse(spark, root).province_stats)


# Dimensions -------------------------------------------------------------------

def dim_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """Current product-family, brand and category rows from captured changes."""
    return Warehouse(spark, root).dims


def dim_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each dimension row with its validity interval."""
    return Warehouse(spark, root).dim_history


def dimension_miss_audit(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose SKU, family, brand or category has no current dimension row."""
    w = Warehouse(spark, root)
    return audits.dimension_miss_audit(w.order_wide, w.t.sku_info, w.dims)


def brand_province_top(spark: SparkSession, root: str) -> DataFrame:
    """Per province and day, the top brand by ordered amount and its share."""
    w = Warehouse(spark, root)
    return reports.brand_province_top(w.order_wide, w.t.sku_info, w.dims)


def refund_rate_by_trademark(spark: SparkSession, root: str) -> DataFrame:
    """Per brand, refunded against ordered amount over the whole period."""
    w = Warehouse(spark, root)
    return reports.refund_rate_by_trademark(w.order_wide, w.t.refund_info, w.t.sku_info, w.dims)


def good_comment_rate_by_spu(spark: SparkSession, root: str) -> DataFrame:
    """Per product family, the share of reviews rated good."""
    w = Warehouse(spark, root)
    return reports.good_comment_rate_by_spu(w.t.comment_info, w.dims)


# Products ---------------------------------------------------------------------

def product_events(spark: SparkSession, root: str) -> DataFrame:
    """Page views, displays, favourites, cart adds, order, paid and refunded lines and reviews as one per-SKU event stream."""
    return Warehouse(spark, root).product_events


def product_stats(spark: SparkSession, root: str) -> DataFrame:
    """The product stats table: per SKU and 10-second window, activity sums, distinct orders and names."""
    return Warehouse(spark, root).product_stats


def product_stats_as_of_dims(spark: SparkSession, root: str) -> DataFrame:
    """Product stats names as they were at each window's start."""
    w = Warehouse(spark, root)
    return products.product_stats_as_of(w.product_stats, w.dim_history)


def sku_running_order_amount(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU, running ordered amount and orders over its windows in time order."""
    return reports.sku_running_order_amount(Warehouse(spark, root).product_stats)


def sku_daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU and day, the funnel from displays and clicks to ordered and paid orders."""
    return reports.sku_daily_funnel(Warehouse(spark, root).product_events)


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU, cart additions never ordered and their value."""
    return reports.cart_abandonment(Warehouse(spark, root).t.cart_info)


def product_stats_streaming_late_drop(spark: SparkSession, root: str,
                                      allowed_ms: int = 2000) -> DataFrame:
    """Product stats as an event-time stream produces them: the watermark is
    taken over the union of all product inputs (allowed disorder 2 s), and
    an event that arrives when its time is already below the watermark is
    dropped before aggregation."""
    w = Warehouse(spark, root)
    events = _product_events_with_arrival(w)
    flagged = late_flags(events, "event_ms", "recv_time", allowed_ms)
    kept = flagged.where(~F.col("is_late")).drop("recv_time", "wm_max", "is_late", "lateness_ms")
    return products.product_stats(kept, w.t.sku_info, w.dims, offset=w.offset)


def _product_events_with_arrival(w: Warehouse) -> DataFrame:
    """Product events with the arrival time of the row they came from (for
    payment matches, the later arrival of the payment and the line)."""
    t = w.t
    wide = orders.order_wide(t.order_detail, t.order_info, t.base_province, with_arrival=True)
    pay_wide = orders.payment_wide(t.payment_info, wide, offset=w.offset, with_arrival=True)
    return products.product_events(
        w.page_rows, t.favor_info, t.cart_info, wide, pay_wide, t.refund_info, t.comment_info,
        offset=w.offset, keep=("recv_time",))


# Traffic ----------------------------------------------------------------------

def unique_visits(spark: SparkSession, root: str) -> DataFrame:
    """The first page log of each device per day."""
    w = Warehouse(spark, root)
    return traffic.unique_visits(w.pages, w.offset)


def bounce_visits(spark: SparkSession, root: str) -> DataFrame:
    """Entry page logs with no follow-on page from the same device within 10 seconds."""
    return traffic.bounce_visits(Warehouse(spark, root).pages)


def visitor_stats(spark: SparkSession, root: str) -> DataFrame:
    """The visitor stats table: visitors, page views, visits, bounces and dwell per window and app attributes."""
    return Warehouse(spark, root).visitor_stats


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each app visit: device, start, pages, dwell time, entry and exit page."""
    # Visits are numbered in two passes over the page logs, which are parsed and written once.
    pages = Warehouse(spark, root).pages.select(
        "mid", "kafka_offset", "event_time", "page_id", "last_page_id", "duration_ms")
    return traffic.visitor_sessions(written(pages, "visit-pages"))


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of the devices first seen on a day that come back on later days."""
    return traffic.visitor_retention(Warehouse(spark, root).pages)


def page_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Page-to-page moves per day, with the devices making them."""
    return traffic.page_transition_counts(Warehouse(spark, root).pages)


def page_dwell_stats(spark: SparkSession, root: str) -> DataFrame:
    """Views and dwell-time statistics per page type and day."""
    return traffic.page_dwell_stats(Warehouse(spark, root).pages)


def daily_distinct_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct devices per day and channel."""
    return traffic.daily_distinct_visitors_approx(Warehouse(spark, root).pages)


def device_user_links(spark: SparkSession, root: str) -> DataFrame:
    """Devices and users linked into groups through shared page logs."""
    return _device_user_links(Warehouse(spark, root).pages)


# Keywords ---------------------------------------------------------------------

def search_keyword_stats(spark: SparkSession, root: str) -> DataFrame:
    """Searched words per 10-second window, source SEARCH."""
    return _search_keyword_stats(Warehouse(spark, root).page_rows)


def product_keyword_stats(spark: SparkSession, root: str) -> DataFrame:
    """Words of family names credited with click, cart and order counts per window."""
    return _product_keyword_stats(Warehouse(spark, root).product_stats)


def top_keywords_approx(spark: SparkSession, root: str, support: float = 0.001,
                        error: float = 0.0001) -> DataFrame:
    """Frequent search words over the whole period from mergeable
    Misra-Gries summaries (no exact count of every word)."""
    occurrences = search_words(Warehouse(spark, root).page_rows)
    found = frequent_items(occurrences, "keyword", support, error)
    return found.select(F.col("item").alias("keyword"), F.col("est").alias("est_count"))


# Dashboard --------------------------------------------------------------------

def dashboard_gmv(spark: SparkSession, root: str, day: str = dashboard.DEFAULT_DAY) -> DataFrame:
    """Gross merchandise value of one day."""
    return dashboard.gmv(Warehouse(spark, root).order_wide, day)


def dashboard_top_spu(spark: SparkSession, root: str, day: str = dashboard.DEFAULT_DAY,
                      limit: int = 10) -> DataFrame:
    """Top product families of a day by ordered amount."""
    return dashboard.top_spu(Warehouse(spark, root).product_stats, day, limit)


def dashboard_top_category3(spark: SparkSession, root: str, day: str = dashboard.DEFAULT_DAY,
                            limit: int = 4) -> DataFrame:
    """Top leaf categories of a day by ordered amount."""
    return dashboard.top_category3(Warehouse(spark, root).product_stats, day, limit)


def dashboard_top_trademark(spark: SparkSession, root: str, day: str = dashboard.DEFAULT_DAY,
                            limit: int = 20) -> DataFrame:
    """Top brands of a day by ordered amount."""
    return dashboard.top_trademark(Warehouse(spark, root).product_stats, day, limit)


def dashboard_trademark_series(spark: SparkSession, root: str,
                               day: str = dashboard.DEFAULT_DAY, limit: int = 20) -> DataFrame:
    """The day's top brands as two parallel chart series."""
    return dashboard.trademark_series(Warehouse(spark, root).product_stats, day, limit)


def dashboard_province_amount(spark: SparkSession, root: str,
                              day: str = dashboard.DEFAULT_DAY) -> DataFrame:
    """Ordered amount per province of one day, for the map."""
    return dashboard.province_amount(Warehouse(spark, root).province_stats, day)


def dashboard_visitor_by_new_flag(spark: SparkSession, root: str,
                                  day: str = dashboard.DEFAULT_DAY) -> DataFrame:
    """Visitor figures of one day split by the new-visitor flag."""
    return dashboard.visitor_by_new_flag(Warehouse(spark, root).visitor_stats, day)


def dashboard_hourly_traffic(spark: SparkSession, root: str,
                             day: str = dashboard.DEFAULT_DAY) -> DataFrame:
    """Visitors, page views and new visitors per hour of one day, all 24 hours."""
    return dashboard.hourly_traffic(spark, Warehouse(spark, root).visitor_stats, day)


def dashboard_pv_rows(spark: SparkSession, root: str, day: str = dashboard.DEFAULT_DAY) -> DataFrame:
    """The day's page-view figure as visitor stats rows, next to the true sum."""
    return dashboard.row_count_figure(Warehouse(spark, root).visitor_stats, "pv_ct", "pv", day)


def dashboard_uv_rows(spark: SparkSession, root: str, day: str = dashboard.DEFAULT_DAY) -> DataFrame:
    """The day's visitor figure as visitor stats rows, next to the true sum."""
    return dashboard.row_count_figure(Warehouse(spark, root).visitor_stats, "uv_ct", "uv", day)


def dashboard_keyword_cloud(spark: SparkSession, root: str, day: str = dashboard.DEFAULT_DAY,
                            limit: int = 20) -> DataFrame:
    """Top keywords of a day by raw count, with their weighted score."""
    w = Warehouse(spark, root, reuse_pages=True)
    return dashboard.keyword_cloud(w.keyword_stats, day, limit)


def dashboard_visitor_compare(spark: SparkSession, root: str,
                              day: str = dashboard.DEFAULT_DAY) -> DataFrame:
    """New against returning visitors of one day: five metrics side by side."""
    by_flag = dashboard.visitor_by_new_flag(Warehouse(spark, root).visitor_stats, day)
    return dashboard.visitor_compare(by_flag)


# Sensors and words ------------------------------------------------------------

def sensor_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed sensor readings from raw CSV lines."""
    return Warehouse(spark, root).readings


def sensor_filter_export(spark: SparkSession, root: str, sensor_id: str = "sensor_1") -> DataFrame:
    """One sensor's readings as id,temperature CSV lines."""
    return sensors.filter_export(Warehouse(spark, root).readings, sensor_id)


def sensor_running_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, count and mean temperature over all readings."""
    return sensors.running_stats(Warehouse(spark, root).readings)


def sensor_running_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Retraction and insertion pairs of the per-sensor count and mean."""
    return sensors.running_changelog(Warehouse(spark, root).readings)


def sensor_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 10-second window, reading count and mean temperature."""
    return sensors.window_stats(Warehouse(spark, root).readings)


def sensor_moving_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per reading, count and mean over its sensor's last three readings."""
    return sensors.moving_avg(Warehouse(spark, root).readings)


def sensor_rolling_max(spark: SparkSession, root: str) -> DataFrame:
    """Per reading, the hottest reading of its sensor so far."""
    return sensors.rolling_max(Warehouse(spark, root).readings)


def sensor_id_hash(spark: SparkSession, root: str, factor: int = 23) -> DataFrame:
    """Each reading with the 32-bit hash of its sensor id times a factor."""
    return sensors.id_hash(Warehouse(spark, root).readings, factor)


def sensor_id_split(spark: SparkSession, root: str, sep: str = "_") -> DataFrame:
    """The words of each sensor id with their lengths."""
    return sensors.id_split(Warehouse(spark, root).readings, sep)


def comment_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of review texts."""
    return words.word_count(words.comment_words(Warehouse(spark, root).t.comment_info))


def comment_word_count_updates(spark: SparkSession, root: str) -> DataFrame:
    """One running-count update per word occurrence of review texts."""
    counts = words.word_count(words.comment_words(Warehouse(spark, root).t.comment_info))
    return words.word_count_updates(counts)


# Audits and models ------------------------------------------------------------

def duplicate_fact_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct records and repeated deliveries per fact table."""
    w = Warehouse(spark, root)
    return audits.duplicate_audit({n: w.t.get(n) for n in ("app_log", *FACT_TABLES)})


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per input, rows arriving later than the allowed disorder."""
    w = Warehouse(spark, root)
    # The report reads its inputs twice, so the log's times are parsed and written once.
    times = w.page_rows.select(epoch_ms("event_time").alias("time_ms"), "recv_time")
    inputs = {"page_log": written(times, "page-times")}
    for name in BUSINESS_TABLES:
        inputs[name] = audits.fact_times(w.t.get(name), w.offset)
    return audits.late_row_report(inputs)


def comment_appraise_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a review rates the product good, learned from reviews
    before 2024-03-10 (local time) and scored on the later ones."""
    return models.comment_appraise_classifier(Warehouse(spark, root).t.comment_info)


def sku_demand_forecast(spark: SparkSession, root: str, horizon_hours: int = 6) -> DataFrame:
    """Per SKU, ordered quantity forecast for each of the next hours."""
    w = Warehouse(spark, root)
    return models.sku_demand_forecast(w.order_wide, w.t.sku_info, horizon_hours)


def sku_demand_backtest(spark: SparkSession, root: str, holdout_hours: int = 6) -> DataFrame:
    """Forecast quality: per SKU, the forecast made without the last
    `holdout_hours` hours against the quantity actually ordered in them."""
    w = Warehouse(spark, root)
    return models.forecast_backtest(w.order_wide, w.t.sku_info, holdout_hours)
