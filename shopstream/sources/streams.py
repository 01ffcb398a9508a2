"""Streaming sources: the same input tables read as unbounded file streams
(a folder that receives new Parquet files), and the log topic when a Kafka
connector is on the class path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.sources.tables import Tables


def file_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Parquet files arriving in `folder`, read in arrival order."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(tables: Tables, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table as a stream of its files. The pattern at the end of the
    path lets the table be a single file as well as a folder."""
    return file_stream(tables.spark, f"{tables.path(name)}*", tables.schema(name), max_files_per_trigger)


def topic_stream(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "latest") -> DataFrame:
    """A Kafka topic as (kafka_offset, recv_time, line) rows. Needs the
    spark-sql-kafka connector package on the cluster."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.selectExpr("offset AS kafka_offset", "timestamp AS recv_time",
                          "CAST(value AS STRING) AS line")
