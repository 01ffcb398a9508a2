"""Mixing document sources to target amounts of words by entropy balancing.

Each document gets a rate, the number of times it should be read. Of all rates
that give each source its target and none above `most`, entropy balancing takes
those closest to 1 in relative entropy: exp(t * size), cut at `most`, with one
multiplier t per source. Newton steps on the convex dual find t; each step sums
over a histogram of document sizes. The rates are then rounded to whole copies
so that rounding errors cancel within each source.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"


def share_targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share sum(sizes) by weight, with no share above `most` times its size; the excess is shared again."""
    targets, open_ones, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_ones:
        total = sum(weights[i] for i in open_ones)
        over = {i for i in open_ones if left * weights[i] / total > most * sizes[i]}
        for i in over or open_ones:
            targets[i] = float(most * sizes[i]) if over else left * weights[i] / total
        if not over:
            break
        left -= sum(targets[i] for i in over)
        open_ones -= over
    return targets


def _rate(most: float):
    return F.when(F.col("t") * F.col("size") >= math.log(most), F.lit(float(most))).otherwise(
        F.exp(F.col("t") * F.col("size")))


def balance(histogram: DataFrame, totals: dict[int, int], targets: dict[int, float], most: float) -> dict[int, float]:
    """The multiplier of each source, for a histogram (k, size, n) of sizes per source number k.

    A safeguarded Newton iteration: a step that leaves the bracket of the root is
    replaced by a bisection. Only one row per source reaches the driver.
    """
    spark = histogram.sparkSession
    done = {k: (math.inf if targets[k] > 0 else -math.inf) for k in totals
            if totals[k] == 0 or targets[k] <= 0 or targets[k] >= most * totals[k] * (1 - 1e-12)}
    # A word counts 1 at least, so these multipliers put every rate at its limit.
    state = {k: (0.0, -50.0, math.log(most)) for k in totals if k not in done}
    while state:
        steps = spark.createDataFrame([(k, t) for k, (t, _, _) in state.items()], "k int, t double")
        rate, words = _rate(most), F.col("n") * F.col("size")
        sums = (histogram.join(F.broadcast(steps), "k").groupBy("k")
                .agg(F.sum(words * rate).alias("got"),
                     F.sum(F.when(rate < most, words * F.col("size") * rate).otherwise(0.0)).alias("slope")).collect())
        for k, got, slope in sums:
            t, low, high = state[k]
            error = got - targets[k]
            low, high = (t, high) if error < 0 else (low, t)
            if abs(error) <= 1e-6 * targets[k] or high - low <= 1e-15 * max(1.0, abs(t)):
                done[k] = t
                del state[k]
                continue
            step = t - error / slope if slope > 0 else math.nan
            state[k] = (step if low < step < high else (low + high) / 2, low, high)
    return done


def _whole_copies(sizes: pd.DataFrame) -> pd.DataFrame:
    # From the longest documents down, each size takes up the words that rounding has left over.
    sizes = sizes.sort_values("size", ascending=False)
    over, copies = 0.0, []
    for size, n, rate in zip(sizes["size"], sizes["n"], sizes["rate"], strict=True):
        base = math.floor(rate)
        wanted = n * (rate - base) + (over / size if size else 0.0)
        extra = min(n, max(0, math.floor(wanted + 0.5))) if rate > base or over > 0 and base < sizes["most"].iat[0] else 0
        over = (wanted - extra) * size if size else over
        copies.append((base, extra))
    return sizes.assign(base=[c[0] for c in copies], extra=[c[1] for c in copies])[["k", "size", "base", "extra"]]


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """One row per row of `docs(doc_id, source, text)` with how often the mix takes it.

    Returns doc_id, source, size, source_size, target, copies and taken (copies
    times size). A size is the text's number of words, 0 for null. Sources are
    sorted by code point, null last, and get the weights in turn. The mix has as
    many words as all documents; a source gives at most `most` times its own. A
    text without words is taken once. Results depend on doc_id, source and
    size only, so reruns agree. Sources are a configured set, of which the driver
    holds one row each.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col("doc_id"), F.col("source"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = stored(sized, "document-sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] for r in found]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], most)
    sources = F.broadcast(spark.createDataFrame(
        [(i, r["source"], sizes[i], targets[i]) for i, r in enumerate(found)],
        "k int, source string, source_size long, target double"))
    # Parts of a group of equal sizes: as many as rows in each, even if all rows are one group.
    parts = max(1, math.isqrt(sum(r["rows"] for r in found)))
    keyed = (sized.withColumnRenamed("source", "named").join(sources, F.col("named").eqNullSafe(F.col("source")))
             .drop("named").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")))
    counts = stored(keyed.groupBy("k", "size", "part").agg(F.count(F.lit(1)).alias("m")), "size-counts")
    histogram = stored(counts.groupBy("k", "size").agg(F.sum("m").alias("n")), "size-histogram")
    multipliers = balance(histogram, dict(enumerate(sizes)), dict(enumerate(targets)), most)
    solved = F.broadcast(spark.createDataFrame(
        [(k, max(-1e3, min(1e3, t))) for k, t in multipliers.items()], "k int, t double"))
    # One group is a source's distinct sizes: d of them take d * d / 2 words at least.
    copies = (histogram.join(solved, "k")
              .select("k", "size", "n", _rate(most).alias("rate"), F.lit(most).alias("most"))
              .groupBy("k").applyInPandas(_whole_copies, "k int, size long, base int, extra long"))
    group = Window.partitionBy("k", "size")
    upto = F.sum("m").over(group.orderBy("part"))
    plan = (counts.withColumns({"upto": upto, "n": F.sum("m").over(group)}).join(copies, ["k", "size"])
            .select("k", "size", "part", "base",
                    (F.floor(F.col("extra") * F.col("upto") / F.col("n"))
                     - F.floor(F.col("extra") * (F.col("upto") - F.col("m")) / F.col("n"))).alias("extra")))
    rank = F.row_number().over(Window.partitionBy("k", "size", "part").orderBy("doc_id"))
    taken = F.when(F.col("size") == 0, 1).otherwise(F.col("base") + (F.col("rank") <= F.col("extra")).cast("int"))
    return (keyed.withColumn("rank", rank).join(plan, ["k", "size", "part"]).withColumn("copies", taken.cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
