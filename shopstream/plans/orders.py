"""Order and payment layers: order-wide lines, payment matching, order state
and province statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import (
    LOCAL_OFFSET, epoch_ms, local_date, parse_local_time, tumble_end, tumble_start,
)
from shopstream.operators.intervals import interval_join

PROVINCE_COLUMNS = ("province_name", "province_area_code", "province_iso_code",
                    "province_3166_2_code")

ORDER_WIDE_COLUMNS = (
    "detail_id", "order_id", "user_id", "sku_id", "sku_num", "split_total_amount",
    "create_time", "province_id", *PROVINCE_COLUMNS,
)


def province_dim(base_province: DataFrame) -> DataFrame:
    """The province dimension under order-wide column names (34 rows, a fixed
    size, so it is always broadcast)."""
    return F.broadcast(base_province.select(
        F.col("id").alias("province_id"),
        F.col("name").alias("province_name"),
        F.col("area_code").alias("province_area_code"),
        F.col("iso_code").alias("province_iso_code"),
        F.col("iso_3166_2").alias("province_3166_2_code"),
    ))


def order_wide(order_detail: DataFrame, order_info: DataFrame,
               base_province: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Each order line with its order's user and province attributes.

    Order headers are reduced to one row per id first (largest non-null user
    and province), so the join never multiplies lines; lines of unknown
    orders are dropped.
    """
    heads = order_info.groupBy(F.col("id").alias("order_id")).agg(
        F.max("user_id").alias("user_id"), F.max("province_id").alias("province_id"))
    arrival = ["recv_time"] if with_arrival else []
    lines = order_detail.select(
        F.col("id").alias("detail_id"), "order_id", "sku_id", "sku_num",
        "split_total_amount", "create_time", *arrival)
    wide = lines.join(heads, "order_id", "inner")
    wide = wide.join(province_dim(base_province), "province_id", "left")
    return wide.select(*ORDER_WIDE_COLUMNS, *arrival)


PAYMENT_WIDE_COLUMNS = (
    "payment_id", "payment_type", "payment_create_time", "detail_id", "order_id", "sku_id",
    "split_total_amount", "order_create_time", "province_id",
)


def payment_wide(payment_info: DataFrame, wide: DataFrame,
                 before_ms: int = 15 * 60 * 1000, after_ms: int = 5 * 1000,
                 offset: str = LOCAL_OFFSET, with_arrival: bool = False, keep: tuple = ()) -> DataFrame:
    """Payments matched to the lines of their order placed between
    `before_ms` before and `after_ms` after the payment, bounds inclusive.

    With `with_arrival`, both inputs carry `recv_time` and each match gets
    the later of the two: when a streaming join can emit it. Columns of `wide`
    named in `keep` are carried along."""
    p_arr = [F.col("recv_time").alias("p_recv")] if with_arrival else []
    w_arr = [F.col("recv_time").alias("w_recv")] if with_arrival else []
    pays = payment_info.select(*p_arr,
        F.col("id").alias("payment_id"), "payment_type",
        F.col("create_time").alias("payment_create_time"),
        F.col("order_id").alias("p_order_id"),
        epoch_ms(parse_local_time("create_time", offset)).alias("p_ms"),
    ).where(F.col("p_ms").isNotNull())
    lines = wide.select(
        *w_arr, *keep, "detail_id", "order_id", "sku_id", "split_total_amount",
        F.col("create_time").alias("order_create_time"), "province_id",
        epoch_ms(parse_local_time("create_time", offset)).alias("w_ms"),
    ).where(F.col("w_ms").isNotNull())
    joined = interval_join(pays, lines, ("p_order_id", "order_id"), "p_ms", "w_ms",
                           -before_ms, after_ms)
    arrival = [F.greatest("p_recv", "w_recv").alias("recv_time")] if with_arrival else []
    return joined.select(*PAYMENT_WIDE_COLUMNS, *arrival, *keep)


def payment_wide_json(pw: DataFrame) -> DataFrame:
    """Payment-wide rows as JSON objects for the payment-wide topic; null
    columns are left out and amounts keep their exact decimal value."""
    return pw.select(F.to_json(F.struct(*PAYMENT_WIDE_COLUMNS)).alias("value"))


ORDER_STATE_COLUMNS = ("id", "user_id", "province_id", "order_status", "total_amount",
                       "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount",
                       "create_time", "operate_time")


def order_state_upsert(order_info: DataFrame, offset: str = LOCAL_OFFSET,
                       keep_arrival: bool = False) -> DataFrame:
    """One current row per order id.

    The version time is operate_time, else create_time; the latest version
    wins, then the later arrival, then the greater status text. An
    unparseable version time ranks below all others. Picking the greatest
    key is associative and idempotent, so the result is the same for any
    order or batching of the change rows, replays included. With
    `keep_arrival` the winning row keeps its recv_time, which is what a
    stored state table needs to merge later batches (`merge_order_state`).
    """
    version_text = F.coalesce(F.col("operate_time"), F.col("create_time"))
    version_ms = epoch_ms(parse_local_time(version_text, offset))
    value_cols = [c for c in ORDER_STATE_COLUMNS if c != "id"] + ["recv_time"]
    ranked = order_info.select(
        "id", *value_cols,
        F.struct(
            version_ms.isNotNull().alias("has_version"),
            F.coalesce(version_ms, F.lit(0)).alias("version_ms"),
            F.col("recv_time"),
            F.col("order_status").alias("status_rank"),
        ).alias("rank_key"),
    )
    latest = ranked.groupBy("id").agg(
        F.max_by(F.struct(*value_cols), F.col("rank_key")).alias("cur"))
    cols = list(ORDER_STATE_COLUMNS) + (["recv_time"] if keep_arrival else [])
    return latest.select("id", *[F.col(f"cur.{c}").alias(c) for c in cols if c != "id"])


def merge_order_state(state: DataFrame, changes: DataFrame,
                      offset: str = LOCAL_OFFSET) -> DataFrame:
    """Merge new order change rows into a stored state table (as written
    with `keep_arrival`); replaying rows already merged changes nothing."""
    rows = state.unionByName(changes.select(*ORDER_STATE_COLUMNS, "recv_time"))
    return order_state_upsert(rows, offset, keep_arrival=True)


def latest_by_id(df: DataFrame, order_cols: list, key: str = "id") -> DataFrame:
    """One row per `key`: the row with the greatest `order_cols` tuple."""
    cols = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct(*order_cols)).alias("cur"))
    return latest.select(key, *[F.col(f"cur.{c}").alias(c) for c in cols])


def distinct_payments(payment_info: DataFrame) -> DataFrame:
    """One row per payment id: the latest arrival, then the largest
    create_time, then payment_type."""
    return latest_by_id(payment_info, ["recv_time", "create_time", "payment_type"])


def province_stats(wide: DataFrame, window_ms: int = 10_000, amount_scale: int = 0,
                   offset: str = LOCAL_OFFSET) -> DataFrame:
    """Distinct orders and summed line amounts per province and 10-second
    window of order time.

    Each line amount is first rounded to `amount_scale` places, half away from
    zero, so the window sums can differ from
    the exact gross merchandise value.
    """
    t = parse_local_time("create_time", offset)
    lines = wide.where(t.isNotNull()).select(
        tumble_start(t, window_ms).alias("stt"),
        tumble_end(t, window_ms).alias("edt"),
        "province_id", *PROVINCE_COLUMNS, "order_id",
        F.round("split_total_amount", amount_scale)
        .cast(f"decimal(17,{amount_scale})").alias("amount"),
    )
    stats = lines.groupBy("stt", "edt", "province_id", *PROVINCE_COLUMNS).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("amount").cast(f"decimal(20,{amount_scale})").alias("order_amount"),
    )
    return stats.withColumn("dt", local_date("stt", offset))


def event_time_normalize(tables: dict[str, DataFrame], offset: str = LOCAL_OFFSET) -> DataFrame:
    """Event time of every business row: its local create_time, or its
    arrival time when that text does not parse."""
    frames = []
    for name, df in tables.items():
        parsed = epoch_ms(parse_local_time("create_time", offset))
        frames.append(df.select(
            F.lit(name).alias("table_name"), "id", "create_time",
            F.coalesce(parsed, epoch_ms("recv_time")).alias("event_ms"),
            parsed.isNull().alias("used_fallback"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
