"""As-of join: each row with the latest earlier row of the same keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], time: str, within: int, ties: str) -> DataFrame:
    """`left` with a column `match`: the row of `right` with equal `keys` and
    the latest `time` from left's time - `within` up to left's time, both
    inclusive; null if there is none, or if a key is null. Of equal times the
    largest `ties` wins. Times are integers.

    Rows meet in partitions by key and span of `within`, which one sorted pass
    fills; rows of `right` also go to the next span. So a key that is busy over a
    long time is spread, and no pairs are formed.
    """
    span = F.floor(F.col(time) / F.lit(within))
    rows = left.select(*keys, time, span.alias("_span"), F.struct(*left.columns).alias("_row"))
    matches = right.dropna(subset=[*keys, time]).select(
        *keys, time, F.explode(F.array(span, span + 1)).alias("_span"), F.struct(*right.columns).alias("match"))
    both = rows.unionByName(matches, allowMissingColumns=True)
    # At equal times matches stand before the rows that look for them.
    so_far = Window.partitionBy(*keys, "_span").orderBy(
        time, F.col("_row").isNotNull(), F.col(f"match.{ties}")).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("match", F.last("match", ignorenulls=True).over(so_far)).where("_row IS NOT NULL")
    near = F.col(time) - F.col(f"match.{time}") <= F.lit(within)
    return found.select("_row.*", F.when(near, F.col("match")).alias("match"))
