"""Running and moving aggregates that stay parallel under hot keys.

A plain `Window.partitionBy(key)` puts all rows of a key in one task; when
one key holds a large share of the data (a crawler device, a hot sensor, a
hot SKU) that task holds it all. These operators split each key's ordered
rows into blocks, aggregate each block in parallel, carry a small per-block
summary across blocks, and finish inside each (key, block) partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_UNB = Window.unboundedPreceding


def running_aggregates(df: DataFrame, keys: list[str], block: Column, order: list[str],
                       sums: dict[str, Column] | None = None,
                       maxes: dict[str, Column] | None = None,
                       inclusive: bool = True) -> DataFrame:
    """Add running sums and running maxima per key in `order`.

    `block` must be non-decreasing in `order` within a key (for example the
    order column divided into ranges). With `inclusive` the current row is
    counted, otherwise only the rows before it. Sums and maxima are
    associative, so the block summaries combine exactly.
    """
    sums = sums or {}
    maxes = maxes or {}
    base = df.withColumn("_blk", block)
    for name, expr in {**sums, **maxes}.items():
        base = base.withColumn(f"_v_{name}", expr)

    block_aggs = ([F.sum(f"_v_{n}").alias(f"_b_{n}") for n in sums]
                  + [F.max(f"_v_{n}").alias(f"_b_{n}") for n in maxes])
    per_block = base.groupBy(*keys, "_blk").agg(*block_aggs)
    before_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(_UNB, -1)
    carried = per_block.select(
        *keys, "_blk",
        *[F.sum(f"_b_{n}").over(before_blocks).alias(f"_c_{n}") for n in sums],
        *[F.max(f"_b_{n}").over(before_blocks).alias(f"_c_{n}") for n in maxes],
    )

    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(_UNB, end)
    out = base
    for n in sums:
        out = out.withColumn(f"_w_{n}", F.sum(f"_v_{n}").over(within))
    for n in maxes:
        out = out.withColumn(f"_w_{n}", F.max(f"_v_{n}").over(within))
    out = out.join(carried, [*keys, "_blk"], "left")
    for n in sums:
        out = out.withColumn(n, _add_nullable(F.col(f"_c_{n}"), F.col(f"_w_{n}")))
    for n in maxes:
        out = out.withColumn(n, _max_nullable(F.col(f"_c_{n}"), F.col(f"_w_{n}")))
    helpers = [c for c in out.columns if c.startswith(("_v_", "_b_", "_c_", "_w_"))] + ["_blk"]
    return out.drop(*helpers)


def _add_nullable(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def _max_nullable(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.greatest(a, b))


def moving_window(df: DataFrame, keys: list[str], block: Column, order: list[str],
                  value: str, rows_back: int) -> DataFrame:
    """Count and mean of `value` over each row and up to `rows_back` rows
    before it, per key in `order` (`block` non-decreasing in that order).

    Each (key, block) partition is completed with the last `rows_back` rows
    of the earlier blocks, found from a table of at most `rows_back` rows per
    block, so no task ever holds a whole key.
    """
    base = df.withColumn("_blk", block).withColumn("_ctx", F.lit(False))
    desc_in_block = Window.partitionBy(*keys, "_blk").orderBy(*[F.col(c).desc() for c in order])
    row_struct = F.struct(*[F.col(c) for c in order], F.col(value).alias("_val"))
    tails = (base.withColumn("_rn", F.row_number().over(desc_in_block))
             .where(F.col("_rn") <= rows_back)
             .select(*keys, "_blk", *order, row_struct.alias("_row")))
    by_order = Window.partitionBy(*keys).orderBy(*order)
    first_of_block = Window.partitionBy(*keys, "_blk").orderBy(*order)
    prev = tails.select(
        *keys, "_blk", F.row_number().over(first_of_block).alias("_first"),
        *[F.lag("_row", i).over(by_order).alias(f"_p{i}") for i in range(1, rows_back + 1)],
    ).where(F.col("_first") == 1)
    context = prev.select(
        *keys, "_blk",
        F.explode(F.filter(F.array(*[F.col(f"_p{i}") for i in range(1, rows_back + 1)]),
                           lambda r: r.isNotNull())).alias("_row"))
    # Earlier blocks' rows join this block's frame as context only.
    context = context.select(*keys, "_blk", *[F.col(f"_row.{c}").alias(c) for c in order],
                             F.col("_row._val").alias(value), F.lit(True).alias("_ctx"))
    full = base.unionByName(context, allowMissingColumns=True)
    frame = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(-rows_back, 0)
    out = full.select(
        "*", F.count(F.lit(1)).over(frame).alias("cnt"), F.avg(value).over(frame).alias("avg_value"))
    return out.where(~F.col("_ctx")).drop("_ctx", "_blk")
