"""Frequent items with bounded error (Misra-Gries summaries).

Each task keeps at most k counters while it reads its rows, batch by batch
(vectorised counting per Arrow batch, then the Misra-Gries reduction).
Summaries are mergeable (Agarwal et al., "Mergeable Summaries", 2012):
summing them per item gives counts that never exceed the true count and
undercount by at most N / (k + 1) over all N occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-task code ships by value, so executors need only pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    out = counts - cut
    return out[out > 0]


def _summarise(k: int, column: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            batch_counts = batch[column].value_counts(dropna=True)
            counters = _reduce(counters.add(batch_counts, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"item": counters.index.astype(object), "est": counters.values})
    return run


def frequent_items(items: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items occurring at least `support` * N times, each with a count
    estimate in [true - error * N, true]; no item under
    (support - error) * N is returned. N is counted exactly."""
    k = int(1.0 / error)
    summaries = items.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summarise(k, column), "item string, est long")
    merged = summaries.groupBy("item").agg(F.sum("est").alias("est"))
    n = items.agg(F.count(F.col(column)).alias("n")).first()["n"]
    return merged.where(F.col("est") >= F.lit((support - error) * n)).select("item", "est")
