"""Functions registered by name for SQL and the DataFrame API.

`hash_code` is a SQL function over native expressions (it stays inside
whole-stage code generation). `split_id` is a Python table function for
lateral joins in SQL; the DataFrame jobs use the native split instead.
`avg_temp` is a mean built from a running (sum, count) accumulator.
"""

from __future__ import annotations

import re
import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

# The table function's code ships by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _hash_sql(factor: int) -> str:
    units = "encode(s, 'UTF-16BE')"
    fold = (
        f"aggregate(IF(octet_length({units}) > 0, sequence(0, CAST(octet_length({units}) / 2 AS INT) - 1),"
        " array()), CAST(0 AS BIGINT),"
        f" (h, i) -> pmod(h * 31 + CAST(conv(hex(substring({units}, i * 2 + 1, 2)), 16, 10) AS BIGINT),"
        " 4294967296))"
    )
    scaled = f"pmod(({fold}) * {int(factor)}, 4294967296)"
    return (f"CREATE OR REPLACE TEMPORARY FUNCTION hash_code(s STRING) RETURNS INT RETURN "
            f"CAST(IF({scaled} >= 2147483648, {scaled} - 4294967296, {scaled}) AS INT)")


def make_split_udtf(sep: str = "_"):
    """Table function splitting a text like Java's `String.split` on a
    literal separator, returning (word, length) rows with the length in
    UTF-16 code units."""

    @udtf(returnType="pos: int, word: string, length: int")
    class SplitId:
        def eval(self, text: str):
            if text is None:
                return
            stripped = re.sub(f"({re.escape(sep)})+$", "", text)
            if stripped == "" and text != "":
                return
            for pos, word in enumerate(stripped.split(sep)):
                yield pos, word, len(word.encode("utf-16-be")) // 2

    return SplitId


AVG_SQL = ("CREATE OR REPLACE TEMPORARY FUNCTION avg_temp_of(total DOUBLE, n BIGINT) "
           "RETURNS DOUBLE RETURN total / n")


def register_all(spark: SparkSession, factor: int = 23, sep: str = "_") -> None:
    """Register `hash_code`, `split_id` and `avg_temp_of` in the session."""
    spark.sql(_hash_sql(factor))
    spark.udtf.register("split_id", make_split_udtf(sep))
    spark.sql(AVG_SQL)
