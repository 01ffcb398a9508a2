"""Business reports over the warehouse layers: revenue, payments, carts,
reviews, refunds and funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions.text import integer_or_null
from shopstream.functions.time import (
    LOCAL_OFFSET, day_number, epoch_ms, local_date, local_hour_start, local_time_text,
    parse_local_time, tumble_end, tumble_start,
)
from shopstream.operators.asof import asof_join
from shopstream.operators.running import moving_window, running_aggregates
from shopstream.plans.dimensions import current_names
from shopstream.plans.orders import distinct_payments, latest_by_id


def hourly_gmv_by_province(wide: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Exact ordered amount, distinct orders and lines per province and local hour."""
    t = parse_local_time("create_time", offset)
    rows = wide.where(t.isNotNull())
    return rows.groupBy("province_id", local_hour_start(t, offset).alias("hour_start")).agg(
        F.sum("split_total_amount").cast("decimal(26,2)").alias("amount"),
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("lines"))


def _brand_of(df: DataFrame, sku_info: DataFrame) -> DataFrame:
    return df.join(sku_info.select(F.col("id").alias("sku_id"), "tm_id"), "sku_id", "left")


def refund_rate_by_trademark(wide: DataFrame, refund_info: DataFrame, sku_info: DataFrame,
                             current: DataFrame) -> DataFrame:
    """Refunded against ordered amount per brand; rows of unknown SKUs form the null brand."""
    dec0 = F.lit(0).cast("decimal(16,2)")
    ordered = wide.select("sku_id", F.col("split_total_amount").alias("o"), dec0.alias("r"))
    refunded = refund_info.select("sku_id", dec0.alias("o"),
                                  F.coalesce(F.col("refund_amount"), dec0).alias("r"))
    rows = _brand_of(ordered.unionByName(refunded), sku_info)
    g = rows.groupBy("tm_id").agg(F.sum("o").cast("decimal(26,2)").alias("ordered"),
                                  F.sum("r").cast("decimal(26,2)").alias("refunded"))
    g = g.join(current_names(current, "base_trademark", "tm_id", "tm_name"), "tm_id", "left")
    rate = F.when(F.col("ordered") != 0,
                  F.col("refunded").cast("double") / F.col("ordered").cast("double"))
    return g.select("tm_id", "tm_name", "ordered", "refunded", rate.alias("refund_rate"))


def good_comment_rate_by_spu(comment_info: DataFrame, current: DataFrame,
                             good_appraise: str = "1201") -> DataFrame:
    """Share of reviews rated good per product family, with its current name."""
    g = comment_info.groupBy("spu_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(F.when(F.col("appraise") == good_appraise, F.lit(1))).alias("good"))
    g = g.join(current_names(current, "spu_info", "spu_id", "spu_name"), "spu_id", "left")
    return g.select("spu_id", "spu_name", "comments", "good",
                    (F.col("good") / F.col("comments")).alias("good_rate"))


def cart_abandonment(cart_info: DataFrame) -> DataFrame:
    """Cart additions never ordered per SKU, over the latest row of each cart id."""
    carts = latest_by_id(cart_info, ["recv_time"])
    abandoned = ~F.col("is_ordered")
    g = carts.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count(F.when(abandoned, F.lit(1))).alias("abandoned"),
        F.coalesce(F.sum(F.when(abandoned, F.col("cart_price") * F.col("sku_num"))),
                   F.lit(0)).cast("decimal(38,2)").alias("abandoned_value"))
    return g.withColumn("abandon_rate", F.col("abandoned") / F.col("carts"))


def payment_type_mix(payment_info: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Payments, paid amount and orders per day and payment type, one row per payment id."""
    pays = distinct_payments(payment_info)
    return pays.groupBy(local_date(parse_local_time("create_time", offset), offset).alias("day"),
                        "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("total_amount").cast("decimal(26,2)").alias("amount"),
        F.count_distinct("order_id").alias("orders"))


def _order_day(offset: str):
    return local_date(parse_local_time("create_time", offset), offset)


def order_discount_summary(orders: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Per order day, orders and the split of original value into discounts and final amount."""
    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(26,2)")
    return orders.groupBy(_order_day(offset).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        total("original_total_amount").alias("original"),
        total("activity_reduce_amount").alias("activity"),
        total("coupon_reduce_amount").alias("coupon"),
        total("total_amount").alias("final"))


def order_status_summary(orders: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Per order day and current status, orders and their amount."""
    return orders.groupBy(_order_day(offset).alias("day"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(26,2)").alias("amount"))


def user_daily_spend(orders: DataFrame, payment_info: DataFrame,
                     offset: str = LOCAL_OFFSET) -> DataFrame:
    """Orders and payments per user and day, combined by a full outer join
    on (user_id, day) with null-safe keys."""
    o = orders.groupBy("user_id", _order_day(offset).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("ordered"))
    p = distinct_payments(payment_info).groupBy(
        F.col("user_id").alias("p_user"), _order_day(offset).alias("p_day")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("total_amount").alias("paid"))
    cond = o["user_id"].eqNullSafe(p["p_user"]) & o["day"].eqNullSafe(p["p_day"])
    j = o.join(p, cond, "full_outer")
    dec0 = F.lit(0).cast("decimal(26,2)")
    return j.select(
        F.coalesce("user_id", "p_user").alias("user_id"), F.coalesce("day", "p_day").alias("day"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("ordered").cast("decimal(26,2)"), dec0).alias("ordered"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce(F.col("paid").cast("decimal(26,2)"), dec0).alias("paid"))


def sku_copurchase_pairs(order_detail: DataFrame, min_orders: int = 2) -> DataFrame:
    """SKU pairs bought together in at least `min_orders` orders.

    A pair can only qualify when each of its SKUs is in at least
    `min_orders` orders, so rarer SKUs are removed before the self-join on
    order_id (the a-priori rule); pairs are then counted with map-side
    partial aggregation.
    """
    baskets = order_detail.select("order_id", "sku_id").where(
        F.col("order_id").isNotNull() & F.col("sku_id").isNotNull()).distinct()
    frequent = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_orders).select("sku_id")
    kept = baskets.join(frequent, "sku_id", "left_semi")
    a = kept.select("order_id", F.col("sku_id").alias("sku_a"))
    b = kept.select(F.col("order_id").alias("order_b"), F.col("sku_id").alias("sku_b"))
    pairs = a.join(b, (a["order_id"] == b["order_b"]) & (a["sku_a"] < b["sku_b"]))
    return pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders)


def sku_daily_funnel(events: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Per SKU and day, displays, clicks, cart adds, ordered and paid orders and amount."""
    day = local_date(F.timestamp_millis("event_ms"), offset)
    g = events.groupBy("sku_id", day.alias("day")).agg(
        F.sum("display_ct").cast("bigint").alias("displays"),
        F.sum("click_ct").cast("bigint").alias("clicks"),
        F.sum("cart_ct").cast("bigint").alias("carts"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("paid_order_id").alias("paid_orders"),
        F.sum("order_amount").cast("decimal(26,2)").alias("order_amount"))
    return g.withColumn("click_to_order",
                        F.when(F.col("clicks") != 0, F.col("orders") / F.col("clicks")))


def unpaid_orders(wide: DataFrame, pay_wide: DataFrame) -> DataFrame:
    """Orders of order-wide lines with no payment-wide row."""
    paid = pay_wide.select("order_id").distinct()
    g = wide.groupBy("order_id").agg(
        F.max("user_id").alias("user_id"), F.min("create_time").alias("create_time"),
        F.count(F.lit(1)).alias("line_ct"),
        F.sum("split_total_amount").cast("decimal(26,2)").alias("amount"))
    return g.join(paid, "order_id", "left_anti")


def payment_reconciliation(orders_current: DataFrame, payment_info: DataFrame) -> DataFrame:
    """Orders whose payments disagree with them, each with the first issue that
    applies: payments without an order, a paid order without payments, payments
    for an order in another status, or too much or too little paid. Repeated
    deliveries of a payment count once."""
    payments = latest_by_id(payment_info, ["recv_time", "order_id", "total_amount"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("total_amount").cast("decimal(26,2)").alias("paid"))
    due = orders_current.select(F.col("id").alias("order_id"), "order_status", F.col("total_amount").alias("due"))
    both = due.join(payments, "order_id", "full")
    is_paid = F.col("order_status").eqNullSafe("paid")
    issue = (F.when(F.col("order_status").isNull(), "unknown_order")
             .when(F.col("payments").isNull(), F.when(is_paid, "missing_payment"))
             .when(~is_paid, "status_behind")
             .when(F.col("paid") > F.col("due"), "overpaid")
             .when(F.col("paid") < F.col("due"), "underpaid"))
    return both.select("order_id", issue.alias("issue"), "order_status", "due",
                       F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                       F.coalesce("paid", F.lit(0)).cast("decimal(26,2)").alias("paid")).where("issue IS NOT NULL")


def order_attribution(wide: DataFrame, pages: DataFrame, within_ms: int = 24 * 3600 * 1000,
                      offset: str = LOCAL_OFFSET) -> DataFrame:
    """Order lines, orders and amount by the page that led to the buyer's last
    click on the product within `within_ms` before the order. Lines without such
    a click form one row that isn't credited."""
    lines = wide.select(
        "sku_id", F.col("user_id").cast("string").alias("uid"), "order_id", "split_total_amount",
        epoch_ms(parse_local_time("create_time", offset)).alias("ms")).where("ms IS NOT NULL")
    clicks = pages.where((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id")).select(
        integer_or_null("item").alias("sku_id"), "uid", epoch_ms("event_time").alias("ms"), "last_page_id", "kafka_offset")
    credited = asof_join(lines, clicks, ["sku_id", "uid"], "ms", within_ms, "kafka_offset")
    return credited.groupBy(F.col("match").isNotNull().alias("credited"), F.col("match.last_page_id").alias("source")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum("split_total_amount").cast("decimal(26,2)").alias("amount"),
        F.avg((F.col("ms") - F.col("match.ms")) / 1000).alias("avg_delay_s"))


def payment_join_misses(payment_info: DataFrame, wide: DataFrame,
                        before_ms: int = 15 * 60 * 1000, after_ms: int = 5 * 1000,
                        offset: str = LOCAL_OFFSET) -> DataFrame:
    """Payment rows that match no order line in the join range, with the gap
    to the nearest line of their order (positive when the line is earlier).

    A payment's match and gap depend only on (order_id, create_time), so
    they are computed once per distinct pair and joined back to every
    payment row, repeats included.
    """
    keys = payment_info.select("order_id", "create_time").distinct().withColumn(
        "p_ms", epoch_ms(parse_local_time("create_time", offset)))
    lines = wide.select(F.col("order_id").alias("l_order"),
                        epoch_ms(parse_local_time("create_time", offset)).alias("l_ms")).where(
        F.col("l_ms").isNotNull())
    j = keys.join(lines, (keys["order_id"] == lines["l_order"]) & keys["p_ms"].isNotNull(), "left")
    diff = F.col("p_ms") - F.col("l_ms")
    in_range = (diff <= F.lit(before_ms)) & (diff >= F.lit(-after_ms))
    per_key = j.groupBy("order_id", "create_time").agg(
        F.max(F.coalesce(in_range, F.lit(False))).alias("matched"),
        F.min_by(diff, F.struct(F.abs(diff), -diff)).alias("gap_ms"))
    misses = per_key.where(~F.col("matched"))
    rows = payment_info.select(F.col("id").alias("payment_id"), "order_id", "create_time")
    # A payment without an order or a time matches nothing either, and is a miss too.
    keys = misses.select(F.col("order_id").alias("o"), F.col("create_time").alias("c"), "gap_ms")
    out = rows.join(keys, F.col("order_id").eqNullSafe(F.col("o")) & F.col("create_time").eqNullSafe(F.col("c")))
    gap_s = F.when(F.col("gap_ms").isNotNull(), F.floor(F.col("gap_ms") / F.lit(1000)))
    return out.select("payment_id", "order_id", "create_time", gap_s.cast("bigint").alias("gap_s"))


def flash_sale_peak_windows(wide: DataFrame, limit: int = 10, window_ms: int = 10_000,
                            offset: str = LOCAL_OFFSET) -> DataFrame:
    """The busiest 10-second windows by ordered amount; a top-k per task, then a merge."""
    t = parse_local_time("create_time", offset)
    g = wide.where(t.isNotNull()).groupBy(
        tumble_start(t, window_ms).alias("stt"), tumble_end(t, window_ms).alias("edt")).agg(
        F.sum("split_total_amount").cast("decimal(26,2)").alias("amount"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("sku_id").alias("skus"))
    order = [F.col("amount").desc(), F.col("stt").asc()]
    top = g.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "stt", "edt", "amount", "orders", "skus")


def brand_province_top(wide: DataFrame, sku_info: DataFrame, current: DataFrame,
                       offset: str = LOCAL_OFFSET) -> DataFrame:
    """Per province and day, the brand with the largest ordered amount (ties
    to the smallest brand id, unknown brand last) and its share."""
    rows = _brand_of(wide, sku_info).select(
        "province_id", "tm_id", "split_total_amount",
        local_date(parse_local_time("create_time", offset), offset).alias("day"))
    per_brand = rows.groupBy("province_id", "day", "tm_id").agg(
        F.sum("split_total_amount").cast("decimal(26,2)").alias("brand_amount"))
    rank_key = F.struct(F.col("brand_amount"), F.col("tm_id").isNotNull(),
                        -F.coalesce(F.col("tm_id"), F.lit(0)))
    best = per_brand.groupBy("province_id", "day").agg(
        F.max_by(F.struct("tm_id", "brand_amount"), rank_key).alias("b"),
        F.sum("brand_amount").alias("total"))
    best = best.select("province_id", "day", F.col("b.tm_id").alias("tm_id"),
                       F.col("b.brand_amount").alias("brand_amount"), "total")
    best = best.join(current_names(current, "base_trademark", "tm_id", "tm_name"), "tm_id", "left")
    share = F.when(F.col("total") != 0,
                   F.col("brand_amount").cast("double") / F.col("total").cast("double"))
    return best.select("province_id", "day", "tm_id", "tm_name", "brand_amount",
                       share.alias("share"))


def sku_running_order_amount(stats: DataFrame, block_ms: int = 86_400_000) -> DataFrame:
    """Running ordered amount and orders per SKU over its windows in time
    order, combined block-wise so a hot SKU is spread over tasks."""
    rows = stats.select("sku_id", "stt", "order_amount", "order_ct")
    blk = F.floor(F.unix_millis("stt") / F.lit(block_ms))
    out = running_aggregates(rows, ["sku_id"], blk, ["stt"],
                             sums={"cum_order_amount": F.col("order_amount"),
                                   "cum_order_ct": F.col("order_ct")})
    return out.select("sku_id", "stt", "order_amount",
                      F.col("cum_order_amount").cast("decimal(36,2)").alias("cum_order_amount"),
                      F.col("cum_order_ct").cast("bigint").alias("cum_order_ct"))


def province_moving_avg_amount(pstats: DataFrame, rows_back: int = 2,
                               block_ms: int = 86_400_000) -> DataFrame:
    """Mean window amount over each province window and up to two before it."""
    rows = pstats.select("province_id", "stt", F.col("order_amount"),
                         F.col("order_amount").cast("double").alias("_amt"))
    blk = F.floor(F.unix_millis("stt") / F.lit(block_ms))
    out = moving_window(rows, ["province_id"], blk, ["stt"], "_amt", rows_back)
    return out.select("province_id", "stt", "order_amount", F.col("cnt").cast("int").alias("n"),
                      F.col("avg_value").alias("avg3"))


def payment_delay_quantiles(payment_info: DataFrame, orders: DataFrame,
                            accuracy: int = 10_000, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Median, 90th and 99th percentile of order-to-payment delay per
    payment type, from Spark's mergeable quantile sketch (relative rank
    error 1/accuracy); n is exact."""
    o = orders.select(F.col("id").alias("order_id"),
                      F.unix_seconds(parse_local_time("create_time", offset)).alias("o_s"))
    p = payment_info.select("order_id", "payment_type",
                            F.unix_seconds(parse_local_time("create_time", offset)).alias("p_s"))
    d = p.join(o, "order_id", "inner").where(F.col("o_s").isNotNull() & F.col("p_s").isNotNull())
    d = d.select("payment_type", (F.col("p_s") - F.col("o_s")).alias("delay_s"))
    q = d.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("payment_type", "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99"))


def daily_business_report(product_stats: DataFrame, visitor_stats: DataFrame, wide: DataFrame,
                          last_day: str | int = "20240310", offset: str = LOCAL_OFFSET) -> DataFrame:
    """One row per day up to `last_day` (0: today) with its sales, payments, refunds and traffic.

    An order counts once a day, however many windows and SKUs it has. Ratios
    without a divisor are null.
    """
    money = {"gmv": "order_amount", "paid": "payment_amount", "refunded": "refund_amount"}
    traffic = {"visitors": "uv_ct", "page_views": "pv_ct", "visits": "sv_ct", "bounces": "uj_ct"}
    sales = product_stats.groupBy(F.col("dt").alias("day")).agg(*[F.sum(c).alias(n) for n, c in money.items()])
    visits = visitor_stats.groupBy(F.col("dt").alias("day")).agg(*[F.sum(c).alias(n) for n, c in traffic.items()])
    orders = wide.select(local_date(parse_local_time("create_time", offset), offset).alias("day"), "order_id").groupBy(
        "day").agg(F.count_distinct("order_id").alias("orders"))
    days = sales.join(visits, "day", "full").join(orders, "day", "left").where(
        F.col("day") <= day_number(last_day, offset)).select(
        "day", *[F.coalesce(n, F.lit(0)).cast("decimal(36,2)").alias(n) for n in money],
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("orders", *traffic)])
    # One row per day, so a single task orders them.
    before = F.sum(F.col("gmv").cast("double")).over(Window.orderBy(F.unix_date("day")).rangeBetween(-1, -1))
    return days.select(
        "day", "gmv", "orders", "paid", "refunded", *traffic,
        (F.col("orders") / F.nullif("visitors", F.lit(0))).alias("orders_per_visitor"),
        (F.col("gmv").cast("double") / F.nullif(before, F.lit(0.0)) - 1).alias("gmv_change"),
        local_time_text(F.current_timestamp(), offset).alias("emitted_at"))
