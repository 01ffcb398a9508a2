"""Traffic layer: unique visits, bounces, visits, visitor statistics and
page-flow reports, all built on parsed page logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions.time import LOCAL_OFFSET, local_date, tumble_end, tumble_start
from shopstream.operators.running import running_aggregates

ATTRS = ("vc", "ch", "ar", "is_new")


def unique_visits(pages: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """First page log of each device per local day (ties: smallest offset).
    Each task keeps one row per device and day before the shuffle, so a hot
    device stays small."""
    rows = pages.where(F.col("event_time").isNotNull()).withColumn(
        "day", local_date("event_time", offset))
    first = rows.groupBy("mid", "day").agg(F.min_by(
        F.struct("event_time", "kafka_offset", *ATTRS),
        F.struct("event_time", "kafka_offset")).alias("f"))
    return first.select(
        "mid", "day", F.col("f.event_time").alias("first_time"),
        F.col("f.kafka_offset").alias("kafka_offset"), *[F.col(f"f.{a}").alias(a) for a in ATTRS])


def bounce_rows(pages: DataFrame, timeout_ms: int = 10_000) -> DataFrame:
    """Entry page logs (null last_page_id) with no follow-on page log of the
    same device within (t, t + timeout].

    Rows are placed in (device, time bucket of `timeout_ms`) partitions; each
    follow-on row is also copied to the previous bucket, so every entry sees
    all follow-ons that could end its visit, and a busy device is spread
    over many partitions.
    """
    us = timeout_ms * 1000
    rows = pages.where(F.col("event_time").isNotNull()).select(
        "kafka_offset", "mid", "event_time", *ATTRS,
        F.unix_micros("event_time").alias("_us"),
        F.col("last_page_id").isNull().alias("_entry"),
    ).withColumn("_bkt", F.floor(F.col("_us") / F.lit(us)))
    entries = rows.where(F.col("_entry"))
    follow = rows.where(~F.col("_entry")).select(
        "mid", "_us", F.lit(False).alias("_entry"),
        F.explode(F.array(F.col("_bkt"), F.col("_bkt") - 1)).alias("_bkt"))
    both = entries.unionByName(follow, allowMissingColumns=True)
    # Latest first, the frame of all later rows only ever grows, so one pass finds each next follow-on.
    later = Window.partitionBy("mid", "_bkt").orderBy(F.col("_us").desc()).rangeBetween(
        Window.unboundedPreceding, -1)
    flagged = both.withColumn("_next", F.min(F.when(~F.col("_entry"), F.col("_us"))).over(later))
    ends = F.col("_next").isNull() | (F.col("_next") > F.col("_us") + us)
    return flagged.where(F.col("_entry") & ends).select(
        "kafka_offset", "mid", "event_time", *ATTRS)


def bounce_visits(pages: DataFrame, timeout_ms: int = 10_000) -> DataFrame:
    """Bouncing entry page logs: offset, device and time."""
    return bounce_rows(pages, timeout_ms).select("kafka_offset", "mid", "event_time")


VISITOR_MEASURES = ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")


def visitor_totals(pages: DataFrame, visits: DataFrame, bounces: DataFrame, window_ms: int = 10_000,
                   offset: str = LOCAL_OFFSET) -> DataFrame:
    """Visitors, page views, visits, bounces and dwell time per window and
    (vc, ch, ar, is_new). Each contribution is placed by its own time and
    attributes; the sparse rows are unioned and summed in one aggregation.
    Unique visits and bounces count as their `change` says."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")

    def sparse(df, time_col, **m):
        return df.select(F.col(time_col).alias("t"), *ATTRS,
                         *[m.get(k, zero).cast("bigint").alias(k) for k in VISITOR_MEASURES])

    parts = [
        sparse(visits, "first_time", uv_ct=F.col("change")),
        sparse(pages.where(F.col("event_time").isNotNull()), "event_time", pv_ct=one,
               sv_ct=F.when(F.col("last_page_id").isNull(), one).otherwise(zero),
               dur_sum=F.coalesce(F.col("duration_ms"), zero)),
        sparse(bounces, "event_time", uj_ct=F.col("change")),
    ]
    rows = reduce(DataFrame.unionByName, parts)
    stats = rows.groupBy(
        tumble_start("t", window_ms).alias("stt"), tumble_end("t", window_ms).alias("edt"), *ATTRS
    ).agg(*[F.sum(m).alias(m) for m in VISITOR_MEASURES])
    return stats.withColumn("dt", local_date("stt", offset))


def visitor_stats(pages: DataFrame, window_ms: int = 10_000, timeout_ms: int = 10_000,
                  offset: str = LOCAL_OFFSET) -> DataFrame:
    """The visitor statistics table of all page logs; see `visitor_totals`."""
    one = F.lit(1)
    return visitor_totals(pages, unique_visits(pages, offset).withColumn("change", one),
                          bounce_rows(pages, timeout_ms).withColumn("change", one), window_ms, offset)


def visitor_sessions(pages: DataFrame, block_ms: int = 60_000) -> DataFrame:
    """One row per visit: an entry page log and the device's following page
    logs up to its next entry. Visits are numbered by a running count of
    entries per device, computed block by block so a busy device does not
    land in one task."""
    rows = pages.where(F.col("event_time").isNotNull()).select(
        "mid", "kafka_offset", "event_time", "page_id", "duration_ms",
        F.unix_millis("event_time").alias("_ms"),
        F.when(F.col("last_page_id").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("_entry"))
    numbered = running_aggregates(
        rows, ["mid"], F.floor(F.col("_ms") / F.lit(block_ms)), ["_ms", "kafka_offset"],
        sums={"_visit": F.col("_entry").cast("bigint")})
    visits = numbered.where(F.col("_visit") > 0).groupBy("mid", "_visit").agg(
        F.min_by("kafka_offset", F.struct("_ms", "kafka_offset")).alias("start_offset"),
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.coalesce(F.col("duration_ms"), F.lit(0))).cast("bigint").alias("dur_sum"),
        F.min_by("page_id", F.struct("_ms", "kafka_offset")).alias("entry_page"),
        F.max_by("page_id", F.struct("_ms", "kafka_offset")).alias("exit_page"),
    )
    return visits.select("mid", "start_offset", "start_time", "end_time", "pages", "dur_sum",
                         "entry_page", "exit_page")


def page_transition_counts(pages: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Moves from previous to current page per day, with distinct devices."""
    rows = pages.where(F.col("last_page_id").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy(
        local_date("event_time", offset).alias("day"),
        F.col("last_page_id").alias("from_page"), F.col("page_id").alias("to_page"),
    ).agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("mid").alias("devices"))


def page_dwell_stats(pages: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Views and dwell-time statistics per page type and local day."""
    return pages.groupBy("page_id", local_date("event_time", offset).alias("day")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count("duration_ms").alias("timed"),
        F.sum("duration_ms").cast("bigint").alias("dur_sum"),
        F.avg("duration_ms").alias("dur_avg"),
        F.max("duration_ms").alias("dur_max"),
    )


def visitor_retention(pages: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Devices that come back, per day of their first visit, channel and new-visitor flag.

    A device belongs to the day, channel and flag of its first visit; `day_no`
    counts the days since then. Only days with a returning device have a row.
    """
    cohort = ("cohort_day", "ch", "is_new")
    devices = unique_visits(pages, offset).groupBy("mid").agg(
        F.min(F.struct(F.col("day").alias("cohort_day"), "ch", "is_new")).alias("first"),
        F.collect_list("day").alias("days"))
    seen = devices.select("first.*", F.explode("days").alias("day"))
    active = seen.groupBy(*cohort, F.date_diff("day", "cohort_day").alias("day_no")).agg(
        F.count(F.lit(1)).alias("active"))
    # All devices of a cohort are active on its first day.
    total = F.max("active").over(Window.partitionBy(*cohort))
    return active.select(*cohort, "day_no", total.alias("devices"), "active",
                         (F.col("active") / total).alias("retention"))


def error_log_summary(errors: DataFrame) -> DataFrame:
    """Errors and affected devices per day, error code and app version."""
    return errors.groupBy("day", "error_code", "vc").agg(
        F.count(F.lit(1)).alias("errors"), F.count_distinct("mid").alias("devices"))


def daily_distinct_visitors_approx(pages: DataFrame, rsd: float = 0.01,
                                   offset: str = LOCAL_OFFSET) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day and channel;
    sketches merge across tasks, so no device list is ever gathered."""
    return pages.groupBy(local_date("event_time", offset).alias("day"), "ch").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("visitors_est"),
        F.count(F.lit(1)).alias("logs"))
