"""Product statistics: sparse per-SKU events, 10-second window totals and
their dimension enrichment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import integer_or_null
from shopstream.functions.time import LOCAL_OFFSET, epoch_ms, local_date, local_ms_sql
from shopstream.plans.dimensions import enrich_with_dims

GOOD_APPRAISE = "1201"

MONEY = ("order_amount", "payment_amount", "refund_amount")
ORDER_IDS = ("order_id", "paid_order_id", "refund_order_id")
ORDER_COUNTS = ("order_ct", "paid_order_ct", "refund_order_ct")
EVENT_COLUMNS = ("source", "sku_id", "event_ms", "display_ct", "click_ct", "favor_ct", "cart_ct",
                 "order_sku_num", "order_amount", "payment_amount", "refund_amount",
                 "comment_ct", "good_comment_ct", "order_id", "paid_order_id", "refund_order_id")


def _event(df: DataFrame, source: str, sku: str, ms: str, keep: tuple = (),
           **values: str) -> DataFrame:
    """One sparse event row per input row: unset measures 0, unset ids null.
    All arguments are SQL expressions over `df`; the row is built by one
    `selectExpr`. Columns named in `keep` are carried along. Rows without a
    time or SKU are removed once, after the union (`product_events`)."""
    exprs = [f"{source} AS source", f"CAST({sku} AS BIGINT) AS sku_id", f"{ms} AS event_ms"]
    for name in EVENT_COLUMNS[3:]:
        typ = "DECIMAL(16,2)" if name in MONEY else "BIGINT"
        if name in values:
            v = values[name]
        elif name in ORDER_IDS:
            v = "NULL"
        else:
            v = "0"
        exprs.append(f"CAST({v} AS {typ}) AS {name}")
    return df.selectExpr(*exprs, *keep)


def page_events(pages: DataFrame, keep: tuple = ()) -> DataFrame:
    """Clicks on product detail pages and product impressions, from one scan
    of the page logs: both are unpacked by a single generator."""
    hit_type = "array<struct<is_click:boolean,sku_id:bigint>>"
    is_click = ((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id")
                & integer_or_null("item").isNotNull())
    clicks = F.when(is_click, F.array(F.struct(
        F.lit(True).alias("is_click"), integer_or_null("item").alias("sku_id")))
    ).otherwise(F.array().cast(hit_type))
    shown = F.transform(
        F.filter(F.coalesce(F.col("displays"), F.array()),
                 lambda d: (d["item_type"] == "sku_id") & integer_or_null(d["item"]).isNotNull()),
        lambda d: F.struct(F.lit(False).alias("is_click"), integer_or_null(d["item"]).alias("sku_id")))
    rows = pages.select(epoch_ms("event_time").alias("event_ms"), *keep,
                        F.inline(F.concat(clicks, shown.cast(hit_type))))
    return _event(rows, "IF(is_click, 'click', 'display')", "sku_id", "event_ms", keep,
                  display_ct="IF(is_click, 0, 1)", click_ct="IF(is_click, 1, 0)")


def order_events(wide: DataFrame, pay_wide: DataFrame, offset: str = LOCAL_OFFSET, keep: tuple = ()) -> DataFrame:
    """The order and payment events of `product_events`."""
    events = _event(wide, "'order'", "sku_id", local_ms_sql("create_time", offset), keep,
                    order_sku_num="sku_num", order_amount="split_total_amount", order_id="order_id").union(
        _event(pay_wide, "'payment'", "sku_id", local_ms_sql("payment_create_time", offset), keep,
               payment_amount="split_total_amount", paid_order_id="order_id"))
    return events.where(F.col("event_ms").isNotNull() & F.col("sku_id").isNotNull())


def product_events(pages: DataFrame, favor_info: DataFrame, cart_info: DataFrame,
                   wide: DataFrame, pay_wide: DataFrame, refund_info: DataFrame,
                   comment_info: DataFrame, offset: str = LOCAL_OFFSET,
                   good_appraise: str = GOOD_APPRAISE, keep: tuple = ()) -> DataFrame:
    """All product activity as one sparse per-SKU event stream (a union, so
    repeats are kept and no multi-way join is needed). Columns in `keep`
    (such as the arrival time) must exist in every input and are carried."""
    def ms(c):
        return local_ms_sql(c, offset)

    parts = [
        page_events(pages, keep),
        _event(favor_info, "'favor'", "sku_id", ms("create_time"), keep, favor_ct="1"),
        _event(cart_info, "'cart'", "sku_id", ms("create_time"), keep, cart_ct="1"),
        order_events(wide, pay_wide, offset, keep),
        _event(refund_info, "'refund'", "sku_id", ms("create_time"), keep,
               refund_amount="COALESCE(refund_amount, 0)", refund_order_id="order_id"),
        _event(comment_info, "'comment'", "sku_id", ms("create_time"), keep, comment_ct="1",
               good_comment_ct=f"IF(appraise = '{good_appraise}', 1, 0)"),
    ]
    events = reduce(DataFrame.union, parts)
    return events.where(F.col("event_ms").isNotNull() & F.col("sku_id").isNotNull())


STAT_SUMS = ("display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "order_amount",
             "payment_amount", "refund_amount", "comment_ct", "good_comment_ct")
PRODUCT_STATS_COLUMNS = (
    "stt", "edt", "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id", "tm_name",
    "category3_id", "category3_name", "display_ct", "click_ct", "favor_ct", "cart_ct",
    "order_sku_num", "order_amount", "order_ct", "payment_amount", "paid_order_ct",
    "refund_order_ct", "refund_amount", "comment_ct", "good_comment_ct", "ts", "dt",
)


def window_totals(events: DataFrame, window_ms: int = 10_000,
                  offset: str = LOCAL_OFFSET) -> DataFrame:
    """Per SKU and epoch-aligned window: the ten sums, three exact distinct
    order counts and the earliest event time.

    One aggregation with map-side partial aggregation: the distinct counts
    are sizes of per-window id sets, which merge across tasks and stay small
    (the orders of one SKU in one 10-second window). The same aggregate runs
    on streams, where Spark rejects distinct counts.
    """
    w_start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(window_ms))
    totals = events.groupBy(w_start.alias("w_ms"), "sku_id").agg(
        *[F.sum(c).alias(c) for c in STAT_SUMS],
        F.size(F.collect_set("order_id")).cast("bigint").alias("order_ct"),
        F.size(F.collect_set("paid_order_id")).cast("bigint").alias("paid_order_ct"),
        F.size(F.collect_set("refund_order_id")).cast("bigint").alias("refund_order_ct"),
        F.min("event_ms").alias("ts"),
    )
    return totals.select(
        F.timestamp_millis("w_ms").alias("stt"),
        F.timestamp_millis(F.col("w_ms") + F.lit(window_ms)).alias("edt"),
        "sku_id", *STAT_SUMS, "order_ct", "paid_order_ct", "refund_order_ct", "ts",
        local_date(F.timestamp_millis("w_ms"), offset).alias("dt"),
    )


def _fix_money(df: DataFrame) -> DataFrame:
    """Window sums of money are DECIMAL(26,2): Spark's sum widens
    DECIMAL(16,2) by ten digits; the type is pinned for every caller."""
    return df.select(*[F.col(c).cast("decimal(26,2)").alias(c) if c in MONEY else F.col(c)
                       for c in df.columns])


def product_stats(events: DataFrame, sku_info: DataFrame, current_dims: DataFrame,
                  window_ms: int = 10_000, offset: str = LOCAL_OFFSET) -> DataFrame:
    """The product stats table: window totals enriched after aggregation, so
    the lookups touch one row per SKU and window rather than per event.

    Events are first added up per order id, then per SKU and window, where each
    order id has one row left, so that counting rows counts distinct orders.
    Clicks and displays, most of the events, have no order id and shrink to one
    row per SKU and window in each task.
    """
    w_start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(window_ms))
    by_order = events.groupBy(w_start.alias("w_ms"), "sku_id", *ORDER_IDS).agg(
        *[F.sum(c).alias(c) for c in STAT_SUMS], F.min("event_ms").alias("ts"))
    totals = by_order.groupBy("w_ms", "sku_id").agg(
        *[F.sum(c).alias(c) for c in STAT_SUMS], F.min("ts").alias("ts"),
        *[F.count(c).alias(n) for c, n in zip(ORDER_IDS, ORDER_COUNTS, strict=True)])
    totals = totals.withColumns({
        "stt": F.timestamp_millis("w_ms"), "edt": F.timestamp_millis(F.col("w_ms") + F.lit(window_ms)),
        "dt": local_date(F.timestamp_millis("w_ms"), offset)}).drop("w_ms")
    return product_stats_from_totals(totals, sku_info, current_dims)


def product_stats_from_totals(totals: DataFrame, sku_info: DataFrame,
                              current_dims: DataFrame) -> DataFrame:
    """Enrich window totals (batch or streaming) with the dimensions."""
    return enrich_with_dims(_fix_money(totals), sku_info, current_dims).select(
        *PRODUCT_STATS_COLUMNS)


def product_stats_as_of(stats: DataFrame, history: DataFrame) -> DataFrame:
    """Family, brand and category names valid at each window's start.

    Each lookup is an equi-join on the dimension id with a validity range;
    when versions overlap the one with the largest seq wins.
    """
    out = stats.select("stt", "sku_id", "spu_id", "tm_id", "category3_id")
    for table, id_col, name_col in (("spu_info", "spu_id", "spu_name"),
                                    ("base_trademark", "tm_id", "tm_name"),
                                    ("base_category3", "category3_id", "category3_name")):
        h = history.where(F.col("table_name") == table).select(
            F.col("id").alias(f"{id_col}_h"), F.col("seq").alias(f"{name_col}_seq"),
            F.col("name").alias(name_col), F.col("valid_from").alias(f"{name_col}_from"),
            F.col("valid_to").alias(f"{name_col}_to"))
        cond = ((out[id_col] == h[f"{id_col}_h"]) & (h[f"{name_col}_from"] <= out["stt"])
                & (h[f"{name_col}_to"].isNull() | (out["stt"] < h[f"{name_col}_to"])))
        out = out.join(h, cond, "left").drop(f"{id_col}_h", f"{name_col}_from", f"{name_col}_to")
    picked = out.groupBy("stt", "sku_id").agg(*[
        F.max_by(F.col(n), F.col(f"{n}_seq")).alias(n)
        for n in ("spu_name", "tm_name", "category3_name")])
    return picked.select("stt", "sku_id", "spu_name", "tm_name", "category3_name")
