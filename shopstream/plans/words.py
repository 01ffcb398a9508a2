"""Word counts over review texts, as a table and as per-occurrence updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import split_dropping_trailing

# Updates per generated chunk when a word's running counts are expanded;
# chunks are spread over tasks so a very frequent word is not one task.
UPDATE_CHUNK = 100_000


def comment_words(comment_info: DataFrame) -> DataFrame:
    """Words of non-null review texts split on single spaces after removing
    trailing spaces; case and all other characters are kept."""
    texts = comment_info.where(F.col("comment_txt").isNotNull())
    return texts.select(F.explode(split_dropping_trailing("comment_txt", " ")).alias("word"))


def word_count(words: DataFrame) -> DataFrame:
    """Total count per distinct word."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_updates(counts: DataFrame, chunk: int = UPDATE_CHUNK) -> DataFrame:
    """The running-count updates (w, 1) ... (w, n) of each word's n
    occurrences, which is what a keyed running sum emits whatever the
    arrival order. Counts are expanded in chunks of `chunk` values."""
    chunks = counts.select(
        "word", "cnt",
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             F.floor((F.col("cnt") - 1) / F.lit(chunk)).cast("bigint"))).alias("c"))
    chunks = chunks.repartition("word", "c")
    lo = F.col("c") * F.lit(chunk) + F.lit(1)
    hi = F.least(F.col("cnt"), (F.col("c") + 1) * F.lit(chunk))
    return chunks.select("word", F.explode(F.sequence(lo, hi)).alias("running_cnt"))
