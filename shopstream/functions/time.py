"""Event-time expressions.

Business rows carry local time as `yyyy-MM-dd HH:mm:ss` text at a fixed UTC
offset (UTC+8, no daylight saving). Every conversion here is explicit about
that offset and is independent of the session time zone, so results do not
change with the cluster's clock settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET = "+08:00"
LOCAL_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
_LOCAL_TEXT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def offset_seconds(offset: str = LOCAL_OFFSET) -> int:
    """'+08:00' -> 28800."""
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60)


def parse_local_time(text: Column | str, offset: str = LOCAL_OFFSET) -> Column:
    """Local time text to an instant; null unless the text has exactly that form
    and names a real date and time."""
    t = _col(text)
    return F.when(
        t.rlike(_LOCAL_TEXT_SHAPE),
        F.try_to_timestamp(F.concat(t, F.lit(offset)), F.lit(LOCAL_TEXT_FORMAT + "XXX")),
    )


def local_ms_sql(column: str, offset: str = LOCAL_OFFSET) -> str:
    """SQL text of `epoch_ms(parse_local_time(column))`, for plans built
    from many expressions at once with `selectExpr`."""
    return (f"CASE WHEN {column} RLIKE '{_LOCAL_TEXT_SHAPE}' THEN unix_millis(try_to_timestamp("
            f"concat({column}, '{offset}'), '{LOCAL_TEXT_FORMAT}XXX')) END")


def epoch_ms(ts: Column | str) -> Column:
    """Milliseconds since the epoch of an instant."""
    return F.unix_millis(_col(ts))


def local_date(ts: Column | str, offset: str = LOCAL_OFFSET) -> Column:
    """Calendar date of an instant at the local offset."""
    secs = F.unix_seconds(_col(ts)) + F.lit(offset_seconds(offset))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def local_hour(ts: Column | str, offset: str = LOCAL_OFFSET) -> Column:
    """Hour of day (0 to 23) of an instant at the local offset."""
    secs = F.unix_seconds(_col(ts)) + F.lit(offset_seconds(offset))
    return F.floor(F.pmod(secs, F.lit(86400)) / F.lit(3600)).cast("int")


def local_hour_start(ts: Column | str, offset: str = LOCAL_OFFSET) -> Column:
    """The instant truncated to the start of its local hour."""
    off = offset_seconds(offset)
    secs = F.unix_seconds(_col(ts)) + F.lit(off)
    return F.timestamp_seconds(F.floor(secs / F.lit(3600)) * F.lit(3600) - F.lit(off))


def local_time_text(ts: Column | str, offset: str = LOCAL_OFFSET) -> Column:
    """An instant as local `yyyy-MM-dd HH:mm:ss` text."""
    secs = F.unix_seconds(_col(ts)) + F.lit(offset_seconds(offset))
    return (F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=secs)).cast("string")


def day_number(day: str | int, offset: str = LOCAL_OFFSET) -> Column:
    """A `yyyyMMdd` day parameter as a date; 0 is the current local day."""
    if str(day) == "0":
        return local_date(F.current_timestamp(), offset)
    return F.to_date(F.lit(str(day)), "yyyyMMdd")


def tumble_start(ts: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of `size_ms` holding `ts`."""
    ms = F.unix_millis(_col(ts))
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)))


def tumble_end(ts: Column | str, size_ms: int) -> Column:
    """End of the epoch-aligned tumbling window of `size_ms` holding `ts`."""
    ms = F.unix_millis(_col(ts))
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)) + F.lit(size_ms))


def with_fallback(primary: Column, fallback: Column) -> Column:
    """Event time from text, or the arrival time when the text does not parse."""
    return F.coalesce(primary, fallback)


#: The first millisecond of the year 1 and the last of the year 9999.
FIRST_MS = -62_135_596_800_000
LAST_MS = 253_402_300_799_999


def instant(ms: str) -> Column:
    """The time so many milliseconds after the epoch; null outside the years 1 to 9999, as broken clocks send."""
    return F.when(F.col(ms).between(FIRST_MS, LAST_MS), F.timestamp_millis(F.col(ms)))
