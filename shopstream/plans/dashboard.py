"""Daily dashboard figures over the statistics tables.

Each function takes a statistics table (as stored, or as derived by the
batch jobs) and a `yyyyMMdd` day. They filter on the `dt` partition column,
so a stored table is pruned to one day's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions.time import LOCAL_OFFSET, day_number, local_date, local_hour, parse_local_time

DEFAULT_DAY = "20240309"

# Keyword score weight of each keyword source.
KEYWORD_WEIGHTS = {"SEARCH": 10, "ORDER": 3, "CART": 2, "CLICK": 1}


def _day(df: DataFrame, day: str) -> DataFrame:
    return df.where(F.col("dt") == day_number(day))


def gmv(wide: DataFrame, day: str = DEFAULT_DAY, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Gross merchandise value: summed amount of all order lines placed on
    the day, paid or not; 0.00 for an empty day. Equal to the day's sum of
    product-stats order_amount, read here straight from the lines."""
    t = parse_local_time("create_time", offset)
    lines = wide.where(local_date(t, offset) == day_number(day))
    total = lines.agg(F.sum("split_total_amount").alias("s"))
    return total.select(
        day_number(day).alias("day"),
        F.coalesce(F.col("s"), F.lit(0)).cast("decimal(26,2)").alias("gmv"))


def _ranked(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """Top `limit` rows with rank 1, 2, ...; the sort keys make ties
    deterministic. Spark plans the limit as a top-k per task."""
    top = df.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w))


def top_groups(stats: DataFrame, day: str, keys: tuple[str, str], limit: int,
               with_order_ct: bool = False) -> DataFrame:
    """Groups of the day's product stats by (id, name) ranked by summed
    order_amount; groups with no positive amount are dropped."""
    id_col, name_col = keys
    aggs = [F.sum("order_amount").cast("decimal(36,2)").alias("order_amount")]
    if with_order_ct:
        aggs.append(F.sum("order_ct").cast("bigint").alias("order_ct"))
    groups = _day(stats, day).groupBy(id_col, name_col).agg(*aggs).where(
        F.col("order_amount") > 0)
    order = [F.col("order_amount").desc(), F.col(id_col).asc_nulls_last(),
             F.col(name_col).asc_nulls_last()]
    out = _ranked(groups, order, limit)
    cols = ["rank", id_col, name_col, "order_amount"] + (["order_ct"] if with_order_ct else [])
    return out.select(*cols)


def top_spu(stats: DataFrame, day: str = DEFAULT_DAY, limit: int = 10) -> DataFrame:
    """Top product families of the day, with their summed per-window order counts."""
    return top_groups(stats, day, ("spu_id", "spu_name"), limit, with_order_ct=True)


def top_category3(stats: DataFrame, day: str = DEFAULT_DAY, limit: int = 4) -> DataFrame:
    """Top leaf categories of the day by ordered amount."""
    return top_groups(stats, day, ("category3_id", "category3_name"), limit)


def top_trademark(stats: DataFrame, day: str = DEFAULT_DAY, limit: int = 20) -> DataFrame:
    """Top brands of the day by ordered amount."""
    return top_groups(stats, day, ("tm_id", "tm_name"), limit)


def trademark_series(stats: DataFrame, day: str = DEFAULT_DAY, limit: int = 20) -> DataFrame:
    """The day's top brands folded into two parallel chart series."""
    top = top_trademark(stats, day, limit)
    folded = top.agg(F.sort_array(F.collect_list(
        F.struct("rank", "tm_name", "order_amount"))).alias("s"))
    return folded.select(
        day_number(day).alias("day"),
        F.transform("s", lambda r: r["tm_name"]).alias("categories"),
        F.transform("s", lambda r: r["order_amount"]).alias("amounts"))


def province_amount(pstats: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """Ordered amount per province for the map view (no order, no limit)."""
    g = _day(pstats, day).groupBy("province_id", "province_name").agg(
        F.sum("order_amount").cast("decimal(30,0)").alias("order_amount"))
    return g.select("province_name", "order_amount")


def visitor_by_new_flag(vstats: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """The day's visitor measures summed per new-visitor flag."""
    return _day(vstats, day).groupBy("is_new").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")])


def hourly_traffic(spark: SparkSession, vstats: DataFrame, day: str = DEFAULT_DAY,
                   offset: str = LOCAL_OFFSET) -> DataFrame:
    """Always 24 rows: a 24-row hour spine left-joined to the hourly sums."""
    hours = _day(vstats, day).groupBy(local_hour("stt", offset).alias("hr")).agg(
        F.sum("uv_ct").alias("uv_ct"), F.sum("pv_ct").alias("pv_ct"),
        F.sum("uj_ct").alias("uj_ct"),
        F.sum(F.when(F.col("is_new") == "1", F.col("uv_ct")).otherwise(F.lit(0))).alias("new_uv"))
    spine = F.broadcast(spark.range(24).select(F.col("id").cast("int").alias("hr")))
    out = spine.join(hours, "hr", "left")
    return out.select(
        "hr", F.format_string("%02d", F.col("hr")).alias("hr_label"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("uv_ct", "pv_ct", "uj_ct", "new_uv")]).orderBy("hr")


def row_count_figure(vstats: DataFrame, measure: str, label: str,
                     day: str = DEFAULT_DAY) -> DataFrame:
    """The dashboard's count of stats rows with a non-null measure, next to
    the true sum of that measure."""
    rows = _day(vstats, day)
    return rows.agg(F.count(measure).alias(label),
                    F.sum(measure).alias("_sum")).select(
        day_number(day).alias("day"), label,
        F.coalesce(F.col("_sum"), F.lit(0)).cast("bigint").alias(f"true_{label}"))


def keyword_cloud(keyword_stats: DataFrame, day: str = DEFAULT_DAY, limit: int = 20) -> DataFrame:
    """Top keywords by raw count (not by score), each with its weighted score."""
    weight = F.lit(0)
    for source, w in KEYWORD_WEIGHTS.items():
        weight = F.when(F.col("source") == source, F.lit(w)).otherwise(weight)
    g = _day(keyword_stats, day).groupBy("keyword").agg(
        F.sum(F.col("ct") * weight).cast("bigint").alias("score"),
        F.sum("ct").cast("bigint").alias("raw_ct"))
    order = [F.col("raw_ct").desc(), F.col("keyword").asc()]
    return _ranked(g, order, limit).select("rank", "keyword", "score", "raw_ct")


def _round_ratio(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half up to `places`, as scaled integer arithmetic so
    no intermediate rounding happens (both are non-negative counts)."""
    scale = 10 ** places
    return F.call_function("div", num * F.lit(2 * scale) + den, den * F.lit(2))


def _decimal(scaled: Column, places: int) -> Column:
    return (scaled.cast("decimal(20,0)") / F.lit(10 ** places)).cast("decimal(20,2)")


def visitor_compare(by_flag: DataFrame) -> DataFrame:
    """New against returning visitors: five metrics, with cohort values as
    columns. Any flag other than '1' (null included) is a returning visitor;
    a missing cohort is zeros; a ratio is 0 when visitors or visits are 0."""
    is_new = F.col("is_new") == "1"
    sums = {}
    for cohort, cond in (("new", F.coalesce(is_new, F.lit(False))),
                         ("old", ~F.coalesce(is_new, F.lit(False)))):
        for m in ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"):
            sums[f"{cohort}_{m}"] = F.coalesce(
                F.sum(F.when(cond, F.col(m)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")
    totals = by_flag.agg(*[v.alias(k) for k, v in sums.items()])

    def metrics(c: str) -> list[Column]:
        uv, pv, sv = F.col(f"{c}_uv_ct"), F.col(f"{c}_pv_ct"), F.col(f"{c}_sv_ct")
        uj, dur = F.col(f"{c}_uj_ct"), F.col(f"{c}_dur_sum")
        ok = (uv != 0) & (sv != 0)
        zero = F.lit(0)
        bounce = F.when(ok, _round_ratio(uj * F.lit(100), sv, 2)).otherwise(zero)
        whole_ms = F.when(ok, _round_ratio(dur, sv, 0)).otherwise(zero)
        sec = F.floor((whole_ms * F.lit(20) + F.lit(1000)) / F.lit(2000))
        pages = F.when(ok, _round_ratio(pv, sv, 2)).otherwise(zero)
        return [_decimal(uv, 0), _decimal(pv, 0), _decimal(bounce, 2), _decimal(sec, 1),
                _decimal(pages, 2)]

    names = ["visitors", "page_views", "bounce_rate", "sec_per_visit", "pages_per_visit"]
    new_vals, old_vals = metrics("new"), metrics("old")
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("seq"), F.lit(n).alias("metric"),
                 new_vals[i].alias("new"), old_vals[i].alias("old"))
        for i, n in enumerate(names)])
    return totals.select(F.inline(rows))
