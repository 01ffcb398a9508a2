"""Interval join: equal keys and the right side's time within a range of the
left side's time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(left: DataFrame, right: DataFrame, keys: tuple[str, str],
                  left_time: str, right_time: str, lower: int, upper: int,
                  how: str = "inner") -> DataFrame:
    """Rows of `left` and `right` with equal keys and
    left_time + lower <= right_time <= left_time + upper (inclusive).

    The key equality lets Spark hash-partition both sides on the key and
    evaluate the range inside each key group, so no pair outside a key is
    ever formed. Works unchanged on two watermarked streams.
    """
    lk, rk = keys
    cond = (
        (left[lk] == right[rk])
        & (right[right_time] >= left[left_time] + F.lit(lower))
        & (right[right_time] <= left[left_time] + F.lit(upper))
    )
    return left.join(right, cond, how)
