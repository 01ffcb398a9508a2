"""Keyword statistics: searched words and words of product-family names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import lower_words
from shopstream.functions.time import LOCAL_OFFSET, local_date, tumble_end, tumble_start

KEYWORD_COLUMNS = ("stt", "edt", "keyword", "source", "ct", "dt")


def search_words(pages: DataFrame) -> DataFrame:
    """One row per searched word occurrence, with the search time."""
    searches = pages.where((F.col("page_id") == "good_list") & (F.col("item_type") == "keyword")
                           & F.col("item").isNotNull())
    return searches.select("event_time", F.explode(lower_words("item")).alias("keyword"))


def search_keyword_stats(pages: DataFrame, window_ms: int = 10_000,
                         offset: str = LOCAL_OFFSET) -> DataFrame:
    """Searched words counted per 10-second window, source SEARCH."""
    words = search_words(pages)
    stats = words.groupBy(
        tumble_start("event_time", window_ms).alias("stt"),
        tumble_end("event_time", window_ms).alias("edt"), "keyword",
    ).agg(F.count(F.lit(1)).alias("ct"))
    return stats.select("stt", "edt", "keyword", F.lit("SEARCH").alias("source"), "ct",
                        local_date("stt", offset).alias("dt"))


def product_keyword_stats(stats: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Words of family names credited with click, cart and order counts per
    window; zero counts are left out."""
    rows = stats.where(F.col("spu_name").isNotNull()).select(
        "stt", "edt", F.explode(F.array_distinct(lower_words("spu_name"))).alias("keyword"),
        "click_ct", "cart_ct", "order_ct")
    credited = rows.select(
        "stt", "edt", "keyword",
        F.inline(F.array(
            F.struct(F.lit("CLICK").alias("source"), F.col("click_ct").alias("ct")),
            F.struct(F.lit("CART").alias("source"), F.col("cart_ct").alias("ct")),
            F.struct(F.lit("ORDER").alias("source"), F.col("order_ct").alias("ct")),
        )))
    out = credited.groupBy("stt", "edt", "keyword", "source").agg(
        F.sum("ct").cast("bigint").alias("ct")).where(F.col("ct") != 0)
    return out.withColumn("dt", local_date("stt", offset)).select(*KEYWORD_COLUMNS)
