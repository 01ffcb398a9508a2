"""Current copies of the shop database's tables, kept from one stream of JSON change messages.

A message names its table and operation and holds the row as JSON. Of all changes
to a row one decides, by a rank that doesn't depend on when the message is read.
Each micro-batch therefore stores the deciding change per row among its own
messages, and readers take the highest rank over all batches: messages may
repeat, come in any order or be replayed without changing the result.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.text import integer_or_null
from shopstream.functions.time import LOCAL_OFFSET, epoch_ms, parse_local_time
from shopstream.plans.dimensions import CHANGE_OPS
from shopstream.plans.routing import DIMENSIONS, FACTS, dimension_changes, fact_changes
from shopstream.sources.sinks import read_batches, write_batch_parquet
from shopstream.sources.tables import SCHEMAS
from shopstream.streaming.jobs import Trigger

MESSAGE = "source_table STRING, op STRING, payload STRING, arrived BIGINT, seq BIGINT"
TABLES = (*FACTS, *DIMENSIONS)


def change_messages(dim_changes: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Captured changes of the mirrored tables as JSON messages in `value`.

    Changes of facts carry their arrival in microseconds, those of dimensions their commit order.
    """
    none = F.lit(None).cast("bigint")
    arrived = F.unix_micros("recv_time").alias("arrived")
    changes = reduce(DataFrame.unionByName, [fact_changes(n, df, arrived, none.alias("seq")) for n, df in facts.items()],
                     dimension_changes(dim_changes, none.alias("arrived"), F.col("seq")))
    changes = changes.where(F.col("source_table").isin(*TABLES))
    return changes.select(F.to_json(F.struct("source_table", "op", "payload", "arrived", "seq")).alias("value"))


def _row_schema(name: str) -> str:
    """The fields of a message's row in table order; those of dimensions are all text."""
    return SCHEMAS[name].removesuffix(", recv_time TIMESTAMP") if name in FACTS else "id STRING"


def _rank(name: str, offset: str) -> Column:
    """What decides between changes of one row: the greatest rank wins, ties go to the greater row."""
    if name in DIMENSIONS:
        return F.struct("seq", "op", "payload")
    if name != "order_info":
        return F.struct("arrived", "row")
    version = epoch_ms(parse_local_time(F.coalesce("row.operate_time", "row.create_time"), offset))
    return F.struct(version.isNotNull().alias("has_version"), version.alias("version"), "arrived",
                    F.col("row.order_status").alias("status"), "row")


def deciding(changes: DataFrame) -> DataFrame:
    """The change of the greatest rank per id."""
    return changes.groupBy("id").agg(F.max(F.struct("rank", "op", "payload")).alias("last")).select("id", "last.*")


def mirror_stream(messages: DataFrame, out: str, checkpoint: str, trigger: Trigger = Trigger(),
                  offset: str = LOCAL_OFFSET) -> StreamingQuery:
    """Keep one table per source table under `out` from a stream of messages in `value`.

    Text that is no insert, update or delete message of a mirrored table, or whose
    row does not decode or has no integer id, goes to `out`/rejected.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select("value", F.from_json("value", MESSAGE).alias("m")).select("value", "m.*").persist()
        rejected = [parsed.where(~F.coalesce(F.col("source_table").isin(*TABLES), F.lit(False)))]
        for name in TABLES:
            rows = parsed.where(F.col("source_table") == name).withColumn("row", F.from_json(
                "payload", f"{_row_schema(name)}, _rejected STRING", {"columnNameOfCorruptRecord": "_rejected"}))
            number = F.col("row.id") if name in FACTS else integer_or_null("row.id")
            whole = F.col("row._rejected").isNull() & number.isNotNull() & F.col("op").isin(*CHANGE_OPS)
            good = rows.where(whole).withColumn("id", number).withColumn("row", F.col("row").dropFields("_rejected"))
            write_batch_parquet(deciding(good.withColumn("rank", _rank(name, offset))), os.path.join(out, name), batch_id)
            rejected.append(rows.where(~F.coalesce(whole, F.lit(False))))
        texts = reduce(DataFrame.union, [r.select("value") for r in rejected])
        write_batch_parquet(texts, os.path.join(out, "rejected"), batch_id)
        parsed.unpersist()

    return trigger.apply(messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)).start()


def current_rows(spark: SparkSession, out: str, name: str) -> DataFrame:
    """(source_table, id, payload) of the rows of one mirrored table that exist now."""
    latest = deciding(read_batches(spark, os.path.join(out, name)))
    return latest.where("op <> 'delete'").select(F.lit(name).alias("source_table"), "id", "payload")
