"""Sets of 64-bit keys as bit filters of a fixed size, which travel with the tasks.

A filter lets all keys of its set through and a few others, so what passes still has to be joined or counted exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Highest bytes of a key that matter to a filter.
KEY_BYTES = 5
#: Bits of a filter, as a power of two: 8 MB.
FILTER_BITS = 26


def key_filter(keys: DataFrame) -> np.ndarray:
    """Bits that are set for every `key`, two for each; a few other keys have theirs set too."""
    low = F.shiftrightunsigned("key", 64 - 8 * KEY_BYTES).bitwiseAND((1 << FILTER_BITS) - 1)
    high = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bits = keys.select(F.explode(F.array(low, high)).alias("bit"))
    # 2 ** FILTER_BITS / 64 rows at most.
    words = bits.groupBy(F.shiftright("bit", 6).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS int))")).alias("word")).toArrow()
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    out[words["place"].to_numpy()] = words["word"].to_numpy()
    return out.view(np.uint64)


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys a filter lets through."""
    through = np.ones(len(keys), bool)
    for bit in (keys >> np.uint64(64 - 8 * KEY_BYTES) & np.uint64((1 << FILTER_BITS) - 1), keys >> np.uint64(64 - FILTER_BITS)):
        through &= (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    return through


def split_by_filter(rows: DataFrame, key: Column, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The `rows` whose `key` is surely none of `wanted(key)`, and all others. Nothing is shuffled but the bits of the filter."""
    shared = rows.sparkSession.sparkContext.broadcast(key_filter(wanted))

    @F.arrow_udf("boolean")
    def passing(keys: pa.Array) -> pa.Array:
        return pa.array(passes(shared.value, keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    return rows.where(~passing(key)), rows.where(passing(key))


def likely_among(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """The `rows` whose `key` is one of `wanted(key)`, and a few others."""
    return split_by_filter(rows, key, wanted)[1]
