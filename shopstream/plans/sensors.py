"""Keyed time series of sensor readings: parsing, running, windowed and
moving aggregates, and the registered sensor-id functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import FIRST_MS, LAST_MS
from shopstream.functions.text import integer_or_null, scaled_hash, split_dropping_trailing, utf16_length
from shopstream.operators.running import moving_window, running_aggregates

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_WS = " \t\r\n\f\u000b"

# Offsets per block when running aggregates are split: a sensor's readings
# are cut into ranges of this many log offsets.
OFFSET_BLOCK = 1 << 20
# Event-time block for moving windows (one minute).
TIME_BLOCK_SECONDS = 60


def _fields(sensor_log: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), ",", -1)
    return sensor_log.select(
        "kafka_offset", "line", F.size(parts).alias("_n"),
        F.btrim(parts[0], F.lit(_WS)).alias("_id"),
        F.btrim(parts[1], F.lit(_WS)).alias("_ts"),
        F.btrim(parts[2], F.lit(_WS)).alias("_temp"))


def _valid(df: DataFrame):
    return (F.col("line").isNotNull() & (F.col("_n") == 3) & (F.length("_id") > 0)
            & integer_or_null("_ts").isNotNull()
            & F.col("_temp").rlike(_DECIMAL))


def sensor_parse(sensor_log: DataFrame) -> DataFrame:
    """Typed readings from `id,epoch_seconds,temperature` lines; lines that do
    not parse give no row."""
    f = _fields(sensor_log)
    ok = f.where(F.coalesce(_valid(f), F.lit(False)))
    ts = F.col("_ts").cast("bigint")
    return ok.select("kafka_offset", F.col("_id").alias("id"), ts.alias("ts"),
                     F.when(ts.between(FIRST_MS // 1000, LAST_MS // 1000), F.timestamp_seconds(ts)).alias("event_time"),
                     F.col("_temp").cast("double").alias("temperature"))


def sensor_rejects(sensor_log: DataFrame) -> DataFrame:
    """Lines that do not parse, with offset and raw text (the quarantine)."""
    f = _fields(sensor_log)
    return f.where(~F.coalesce(_valid(f), F.lit(False))).select("kafka_offset", "line")


def filter_export(readings: DataFrame, sensor_id: str = "sensor_1") -> DataFrame:
    """One sensor's readings with a CSV line `id,temperature`, the temperature
    in shortest round-trip form."""
    one = readings.where(F.col("id") == sensor_id)
    return one.select("kafka_offset", "id", "temperature",
                      F.concat_ws(",", F.col("id"), F.col("temperature").cast("string"))
                      .alias("csv_line"))


def running_stats(readings: DataFrame) -> DataFrame:
    """Count and mean temperature per sensor over all readings."""
    return readings.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"),
                                      F.avg("temperature").alias("avg_temp"))


RUNNING_STATS_SQL = """
SELECT id, COUNT(*) AS cnt, AVG(temperature) AS avg_temp
FROM {view}
GROUP BY id
"""


# The same jobs written in Spark SQL over a view of parsed readings, for users
# who register the readings as a table and query them by name.
FILTER_SQL = """
SELECT kafka_offset, id, temperature, concat_ws(',', id, CAST(temperature AS STRING)) AS csv_line
FROM {view}
WHERE id = '{sensor_id}'
"""

WINDOW_STATS_SQL = """
SELECT id, window.end AS window_end, COUNT(*) AS cnt, AVG(temperature) AS avg_temp
FROM {view}
GROUP BY id, window(event_time, '10 seconds')
"""

MOVING_AVG_SQL = """
SELECT kafka_offset, id, event_time,
       COUNT(*) OVER w AS cnt, AVG(temperature) OVER w AS avg_temp
FROM {view}
WINDOW w AS (PARTITION BY id ORDER BY event_time, kafka_offset
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def running_changelog(readings: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Retraction and insertion pairs of the per-sensor count and mean, one
    pair per reading in offset order (no retraction before the first)."""
    blk = F.floor(F.col("kafka_offset") / F.lit(block))
    vals = {"_cnt": F.lit(1).cast("bigint"), "_sum": F.col("temperature")}
    before = running_aggregates(readings, ["id"], blk, ["kafka_offset"], sums=vals,
                                inclusive=False)
    cnt_after = F.coalesce(F.col("_cnt"), F.lit(0)) + F.lit(1)
    sum_after = F.coalesce(F.col("_sum"), F.lit(0.0)) + F.col("temperature")
    pairs = before.select(
        "kafka_offset", "id",
        F.inline(F.array(
            F.struct(F.lit(False).alias("is_add"), F.col("_cnt").alias("cnt"),
                     (F.col("_sum") / F.col("_cnt")).alias("avg_temp")),
            F.struct(F.lit(True).alias("is_add"), cnt_after.alias("cnt"),
                     (sum_after / cnt_after).alias("avg_temp")))))
    return pairs.where(F.col("cnt").isNotNull() & (F.col("cnt") > 0)).select(
        "kafka_offset", "is_add", "id", F.col("cnt").cast("bigint").alias("cnt"), "avg_temp")


def window_stats(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Count and mean temperature per sensor and epoch-aligned window."""
    g = readings.groupBy("id", F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))
    return g.select("id", F.col("w.end").alias("window_end"), "cnt", "avg_temp")


def window_totals(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Count and summed temperature per sensor and window; totals of parts of the readings add up."""
    g = readings.groupBy("id", F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("temperature").alias("total"))
    return g.select("id", F.col("w.end").alias("window_end"), "cnt", "total")


def window_means(totals: DataFrame) -> DataFrame:
    """Count and mean temperature per sensor and window from any number of totals."""
    return totals.groupBy("id", "window_end").agg(
        F.sum("cnt").alias("cnt"), (F.sum("total") / F.sum("cnt")).alias("avg_temp"))


def moving_avg(readings: DataFrame, rows_back: int = 2,
               block_seconds: int = TIME_BLOCK_SECONDS) -> DataFrame:
    """Count and mean over each reading and up to two before it, per sensor
    in event-time order (ties by offset)."""
    blk = F.floor(F.col("ts") / F.lit(block_seconds))
    out = moving_window(readings.select("kafka_offset", "id", "event_time", "ts", "temperature"),
                        ["id"], blk, ["event_time", "kafka_offset"], "temperature", rows_back)
    return out.select("kafka_offset", "id", "event_time", F.col("cnt").cast("bigint").alias("cnt"),
                      F.col("avg_value").alias("avg_temp"))


def rolling_max(readings: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """For every reading, the hottest reading of its sensor so far (offset
    order); the earliest wins a tie. The running maximum of
    (temperature, -offset) is associative, so it is combined block-wise."""
    blk = F.floor(F.col("kafka_offset") / F.lit(block))
    best = F.struct(F.col("temperature").alias("t"), (-F.col("kafka_offset")).alias("neg_off"),
                    F.col("ts").alias("ts"))
    out = running_aggregates(readings, ["id"], blk, ["kafka_offset"], maxes={"_best": best})
    return out.select("kafka_offset", "id", F.col("_best.ts").alias("max_ts"),
                      F.col("_best.t").alias("max_temperature"))


def id_hash(readings: DataFrame, factor: int = 23) -> DataFrame:
    """Each reading with the scaled 32-bit hash of its sensor id."""
    return readings.select("kafka_offset", "id", "ts", scaled_hash("id", factor).alias("hash_code"))


def register_functions(spark, factor: int = 23, sep: str = "_") -> None:
    """Register the sensor functions for SQL: `hash_code(id)` (scalar, native
    expression), `split_id(id)` (table function) and `avg_temp(x)` (a mean
    built from a running sum and count)."""
    from shopstream.functions.udfs import register_all
    register_all(spark, factor=factor, sep=sep)


def id_split(readings: DataFrame, sep: str = "_") -> DataFrame:
    """(word, length) rows of each id split on `sep`, laterally joined."""
    words = split_dropping_trailing("id", sep)
    out = readings.select("kafka_offset", "id", F.posexplode(words).alias("pos", "word"))
    return out.select("kafka_offset", "id", F.col("pos").cast("int").alias("pos"), "word",
                      utf16_length("word").alias("length"))
