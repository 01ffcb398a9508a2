"""From raw app logs to visitor and keyword statistics, as live streams.

    app_log -> lines by kind, malformed ones aside
            -> page logs -> unique visits, bounces -> visitor statistics
                        \\-> searched words -> keyword statistics

Lines can arrive in any order and however late. A late page log can come before a
device's first one of the day, or follow an entry page that counted as a bounce.
So visits and bounces are kept as changes: `change` is 1 for a record that holds
from now on and -1 for one that no longer does. For each micro-batch they are
worked out twice, without and with its page logs, from the stored ones around
them; the difference is what changes. Statistics add up the changes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.time import LOCAL_OFFSET, local_date
from shopstream.plans import logs, traffic
from shopstream.plans.keywords import search_keyword_stats, search_words
from shopstream.sources.sinks import earlier_batches, read_batches, write_batch_parquet
from shopstream.sources.streams import file_stream
from shopstream.streaming.jobs import Trigger, split_logs

PAGES = ("kafka_offset BIGINT, mid STRING, uid STRING, vc STRING, ch STRING, ar STRING, is_new STRING, page_id STRING, "
         "last_page_id STRING, item_type STRING, item STRING, duration_ms BIGINT, event_time TIMESTAMP, display_ct INT, "
         "has_err BOOLEAN")
_ATTRS = "vc STRING, ch STRING, ar STRING, is_new STRING"
_VISITS = f"mid STRING, first_time TIMESTAMP, kafka_offset BIGINT, {_ATTRS}, change BIGINT, day DATE"
_BOUNCES = f"kafka_offset BIGINT, mid STRING, event_time TIMESTAMP, {_ATTRS}, change BIGINT"
_ENTRIES = f"kafka_offset BIGINT, mid STRING, event_time TIMESTAMP, {_ATTRS}, last_page_id STRING, hour BIGINT"
_VISITOR_TOTALS = (f"stt TIMESTAMP, edt TIMESTAMP, {_ATTRS}, uv_ct BIGINT, pv_ct BIGINT, sv_ct BIGINT, uj_ct BIGINT, "
                   "dur_sum BIGINT, dt DATE")
_KEYWORD_TOTALS = "stt TIMESTAMP, edt TIMESTAMP, keyword STRING, source STRING, ct BIGINT, dt DATE"


def page_log_stream(app_log: DataFrame, out: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Write typed page logs; the file sink lets readers see each of them once."""
    pages = logs.page_log_parse(app_log)
    return trigger.apply(pages.writeStream.format("parquet").option("path", out)
                         .option("checkpointLocation", checkpoint)).start()


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of `after` that `before` lacks with `change` 1, and those it has too many with -1."""
    columns = before.columns
    both = after.withColumn("change", F.lit(1)).unionByName(before.withColumn("change", F.lit(-1)))
    return both.groupBy(*columns).agg(F.sum("change").alias("change")).where("change != 0")


def standing(changes: DataFrame) -> DataFrame:
    """The rows that hold after all `changes`."""
    columns = [c for c in changes.columns if c != "change"]
    return changes.groupBy(*columns).agg(F.sum("change").alias("change")).where("change > 0").drop("change")


def visit_changes(pages: DataFrame, old_visits: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """How new page logs change the unique visits, given the earlier ones of their days."""
    keys = pages.select("mid", local_date("event_time", offset).alias("day")).distinct()
    before = old_visits.join(keys, ["mid", "day"], "left_semi")
    rows = pages.select("mid", "event_time", "kafka_offset", *traffic.ATTRS).unionByName(
        before.drop("day").withColumnRenamed("first_time", "event_time"))
    after = traffic.unique_visits(rows, offset)
    return difference(before.select(*after.columns), after)


def bounce_changes(pages: DataFrame, old_pages: DataFrame, timeout_ms: int = 10_000) -> DataFrame:
    """How new page logs change the bounces, given the earlier ones up to `timeout_ms` around them."""
    near = old_pages.join(pages.select("mid").distinct(), "mid", "left_semi")
    return difference(traffic.bounce_rows(near, timeout_ms),
                      traffic.bounce_rows(near.unionByName(pages.select(*near.columns)), timeout_ms))


def visit_stream(spark: SparkSession, pages: DataFrame, out: str, checkpoint: str, timeout_ms: int = 10_000,
                 trigger: Trigger = Trigger(), offset: str = LOCAL_OFFSET) -> StreamingQuery:
    """Write changes of unique visits and bounces, and partial visitor and keyword statistics made from them.

    Earlier page logs are stored by hour and visits by day, and a batch reads only
    the hours and days that its own page logs touch.
    """
    at = partial(os.path.join, out)

    def hour(shift_ms: int = 0):
        return F.floor((F.unix_millis("event_time") + F.lit(shift_ms)) / F.lit(3_600_000))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("event_time IS NOT NULL").withColumn("hour", hour()).persist()
        # As many as the batch spans, late lines included.
        days = [r.day for r in rows.select(local_date("event_time", offset).alias("day")).distinct().collect()]
        hours = [r.hour for r in rows.select(F.explode(F.array(
            hour(-timeout_ms), hour(), hour(timeout_ms))).alias("hour")).distinct().collect()]
        old_visits = earlier_batches(spark, at("unique_visits"), batch_id, _VISITS).where(F.col("day").isin(days))
        old_pages = earlier_batches(spark, at("entries"), batch_id, _ENTRIES).where(F.col("hour").isin(hours))
        write_batch_parquet(rows.select(*old_pages.columns), at("entries"), batch_id, ["hour"])
        visits = write_batch_parquet(visit_changes(rows, standing(old_visits), offset), at("unique_visits"), batch_id, ["day"])
        bounces = write_batch_parquet(bounce_changes(rows, old_pages, timeout_ms), at("bounces"), batch_id)
        totals = traffic.visitor_totals(rows, spark.read.schema(_VISITS).parquet(visits),
                                        spark.read.schema(_BOUNCES).parquet(bounces), offset=offset)
        write_batch_parquet(totals, at("visitor_totals"), batch_id, ["dt"])
        write_batch_parquet(search_keyword_stats(rows, offset=offset), at("keyword_totals"), batch_id, ["dt"])
        rows.unpersist()

    return trigger.apply(pages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)).start()


def _added_up(partials: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    keys = [c for c in partials.columns if c not in measures]
    return partials.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


@dataclass(frozen=True)
class TrafficChain:
    """The jobs from raw log lines to statistics, with their layers under one shared folder."""
    spark: SparkSession
    root: str
    trigger: Trigger = field(default_factory=Trigger)
    offset: str = LOCAL_OFFSET

    def _at(self, *names: str) -> str:
        return os.path.join(self.root, *names)

    def drain(self, app_log: DataFrame, max_files_per_trigger: int | None = None) -> None:
        """Carry all lines that have arrived through every job, then stop."""
        checkpoint = partial(self._at, "checkpoints")
        split_logs(app_log, self._at("lines"), checkpoint("lines"), self.trigger).awaitTermination()
        page_log_stream(app_log, self._at("pages"), checkpoint("pages"), self.trigger).awaitTermination()
        visit_stream(self.spark, file_stream(self.spark, self._at("pages"), PAGES, max_files_per_trigger),
                     self._at("visits"), checkpoint("visits"), trigger=self.trigger, offset=self.offset).awaitTermination()

    def _written(self, name: str, schema: str) -> DataFrame:
        return read_batches(self.spark, self._at("visits", name), schema=schema).drop("batch")

    def pages(self) -> DataFrame:
        return self.spark.read.schema(PAGES).parquet(self._at("pages"))

    def unique_visits(self) -> DataFrame:
        return standing(self._written("unique_visits", _VISITS))

    def bounces(self) -> DataFrame:
        return standing(self._written("bounces", _BOUNCES))

    def write_stats(self, out: str) -> tuple[DataFrame, DataFrame]:
        """Write the visitor and keyword statistics tables to the new folder `out` by `dt`, and read them back."""
        visitors = _added_up(self._written("visitor_totals", _VISITOR_TOTALS), traffic.VISITOR_MEASURES)
        tables = {"visitor_stats": visitors.where("pv_ct > 0"),
                  "keyword_stats": _added_up(self._written("keyword_totals", _KEYWORD_TOTALS), ("ct",))}
        for name, table in tables.items():
            table.write.partitionBy("dt").parquet(os.path.join(out, name))
        return tuple(self.spark.read.schema(table.schema).parquet(os.path.join(out, name)) for name, table in tables.items())

    def reconciled(self, visitors: DataFrame, keywords: DataFrame) -> DataFrame:
        """(day, measure, detail, stats): each measure of a day in the detail layers and in the statistics tables."""
        pages = self.pages().where("event_time IS NOT NULL")

        def figures(rows: DataFrame, day, side: str, **measures) -> DataFrame:
            return rows.select(day.alias("day"), F.inline(F.array(*[
                F.struct(F.lit(name).alias("measure"), value.cast("bigint").alias(side)) for name, value in measures.items()])))

        one, at = F.lit(1), local_date("event_time", self.offset)
        detail = figures(pages, at, "detail", page_views=one, visits=F.col("last_page_id").isNull(),
                         dwell_ms=F.coalesce("duration_ms", F.lit(0)), visitors=one * 0, bounces=one * 0, search_words=one * 0)
        for rows, day, name in ((self.unique_visits(), F.col("day"), "visitors"), (self.bounces(), at, "bounces"),
                                (search_words(pages), at, "search_words")):
            detail = detail.unionByName(figures(rows, day, "detail", **{name: one}))
        stats = figures(visitors, F.col("dt"), "stats", visitors=F.col("uv_ct"), page_views=F.col("pv_ct"),
                        visits=F.col("sv_ct"), bounces=F.col("uj_ct"), dwell_ms=F.col("dur_sum")).unionByName(
            figures(keywords, F.col("dt"), "stats", search_words=F.col("ct")))
        both = detail.unionByName(stats, allowMissingColumns=True)
        return both.groupBy("day", "measure").agg(*[
            F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in ("detail", "stats")])
