"""Text expressions with Java string semantics where the warehouse needs them."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space, Unicode-aware, as used to cut search text into words.
WHITESPACE_RUN = r"(?U)\s+"
INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_or_null(text: Column | str) -> Column:
    """Text of an integer to bigint, null for anything else."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def split_dropping_trailing(text: Column | str, sep: str) -> Column:
    """Split like Java's `String.split(sep)` with a literal separator.

    Trailing separators are removed first; an empty text gives one empty
    token and a text of separators alone gives none.
    """
    t = _col(text)
    quoted = re.escape(sep)
    stripped = F.regexp_replace(t, rf"({quoted})+\z", "")
    parts = F.split(stripped, quoted, -1)
    return F.when(t.isNull(), F.lit(None)).when(
        (F.length(stripped) == 0) & (F.length(t) > 0), F.array().cast("array<string>")
    ).otherwise(parts)


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units, as Java's `String.length()`."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / F.lit(2)).cast("int")


def java_string_hash(text: Column | str) -> Column:
    """Java's `String.hashCode()`: h = 31*h + unit over UTF-16 code units,
    wrapped to a signed 32-bit integer, computed natively as a fold."""
    units = F.encode(_col(text), "UTF-16BE")
    n = F.octet_length(units) / F.lit(2)
    positions = F.sequence(F.lit(0), (n - 1).cast("int"))
    folded = F.aggregate(
        F.when(n > 0, positions).otherwise(F.array().cast("array<int>")),
        F.lit(0).cast("bigint"),
        lambda h, i: F.pmod(
            h * F.lit(31)
            + F.conv(F.hex(F.substring(units, i * 2 + 1, 2)), 16, 10).cast("bigint"),
            F.lit(1 << 32),
        ),
    )
    return to_int32(folded)


def to_int32(value: Column) -> Column:
    """Wrap a non-negative value below 2^32 to a signed 32-bit integer."""
    v = F.pmod(value, F.lit(1 << 32))
    return F.when(v >= F.lit(1 << 31), v - F.lit(1 << 32)).otherwise(v).cast("int")


def scaled_hash(text: Column | str, factor: int) -> Column:
    """Java string hash times `factor`, wrapped to 32 bits."""
    h = java_string_hash(text).cast("bigint")
    return to_int32(F.pmod(h * F.lit(factor), F.lit(1 << 32)))


def lower_words(text: Column | str) -> Column:
    """Lower-cased maximal runs of non-white-space characters."""
    parts = F.split(F.lower(_col(text)), WHITESPACE_RUN, -1)
    return F.filter(parts, lambda w: F.length(w) > 0)
