"""Topics of JSON records between jobs: publishing that readers can replay, and decoding with a quarantine.

A job that fails while it publishes a micro-batch publishes it again. So every
record carries `origin`, the batch that it comes from, and a `key` that is the
same in each attempt; readers drop what they have read before (`new_records`).
`change` is 1 for a new row and -1 for one that is taken back, because a row it
was made from has changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.sources.sinks import earlier_batches, write_batch_parquet, write_batch_text

ENVELOPE = "origin BIGINT, key STRING, change INT"


@dataclass(frozen=True)
class FolderTopic:
    """A topic kept as text files in a shared folder."""
    path: str

    def publish(self, records: DataFrame, batch_id: int) -> None:
        write_batch_text(records, "value", self.path, batch_id)

    def stream(self, spark: SparkSession) -> DataFrame:
        """All values as they arrive, those of repeated attempts too."""
        return spark.readStream.option("recursiveFileLookup", "true").text(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """All values published so far."""
        return spark.read.option("recursiveFileLookup", "true").text(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; needs Spark's Kafka connector on the cluster."""
    servers: str
    name: str

    def publish(self, records: DataFrame, batch_id: int) -> None:
        (records.write.format("kafka").option("kafka.bootstrap.servers", self.servers)
         .option("topic", self.name).save())

    def _values(self, reader) -> DataFrame:
        rows = (reader.format("kafka").option("kafka.bootstrap.servers", self.servers)
                .option("subscribe", self.name).option("startingOffsets", "earliest").load())
        return rows.select(F.col("value").cast("string").alias("value"))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._values(spark.readStream)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._values(spark.read)


Topic = FolderTopic | KafkaTopic


def encode(rows: DataFrame, batch_id: int) -> DataFrame:
    """(key, value) records of a batch's `rows`, which have a column `change`.

    A key holds the batch, a hash of the row and a number among rows of equal hash,
    so an attempt with the same rows in another order has the same keys.
    """
    columns = rows.columns
    same = Window.partitionBy("_hash").orderBy(*columns)
    keyed = rows.withColumn("_hash", F.xxhash64(*columns)).withColumn("_n", F.row_number().over(same))
    key = F.concat_ws("/", F.lit(batch_id), "_hash", "_n")
    return keyed.select(key.alias("key"), F.to_json(F.struct(
        F.lit(batch_id).cast("bigint").alias("origin"), key.alias("key"), *columns)).alias("value"))


def decode(values: DataFrame, schema: str, required: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of topic text in `value`.

    Text that is no JSON object, holds a value of another type than `schema` names
    or lacks one of the `required` fields is rejected and keeps its text. Other
    missing fields are null, and unknown ones are ignored.
    """
    parsed = values.select("value", F.from_json(
        "value", f"{ENVELOPE}, {schema}, _rejected STRING", {"columnNameOfCorruptRecord": "_rejected"}).alias("row"))
    whole = F.col("row._rejected").isNull()
    for name in ("origin", "key", "change", *required):
        whole &= F.col(f"row.{name}").isNotNull()
    return parsed.where(whole).select("row.*").drop("_rejected"), parsed.where(~whole).select("value")


def new_records(spark: SparkSession, records: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The `records` that no earlier batch of this reader had, once each; their keys are noted under `seen`.

    Only keys of the publisher's batches at hand are compared, and normally no earlier batch has any.
    """
    once = records.dropDuplicates(["key"])
    write_batch_parquet(once.select("key", "origin"), seen, batch_id, ["origin"])
    # One number for each batch that the publisher has written since the last read.
    origins = [row.origin for row in once.select("origin").distinct().collect()]
    before = earlier_batches(spark, seen, batch_id, "key STRING, origin BIGINT")
    return once.join(before.where(F.col("origin").isin(origins)).select("key"), "key", "left_anti")
