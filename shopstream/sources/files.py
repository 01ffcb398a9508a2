"""Plain file inputs: text lines and headerless CSV with a declared schema,
in batch and as folders that receive new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schema of headerless sensor CSV files: id, epoch seconds, temperature.
SENSOR_CSV_SCHEMA = "id STRING, ts BIGINT, temperature DOUBLE"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (`value`)."""
    return spark.read.text(path)


def line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of text files as they arrive in `folder`."""
    return spark.readStream.text(folder)


def read_csv_table(spark: SparkSession, path: str, schema: str = SENSOR_CSV_SCHEMA,
                   view: str | None = None) -> DataFrame:
    """A headerless CSV file read with a declared schema (never inferred);
    lines with a missing or unparseable field are dropped (a filter on the
    parsed fields, so the result does not depend on which columns a query
    reads). Optionally registered as a temporary view for SQL."""
    df = spark.read.schema(schema).option("header", "false").csv(path).dropna(how="any")
    if view:
        df.createOrReplaceTempView(view)
    return df


def csv_stream(spark: SparkSession, folder: str, schema: str = SENSOR_CSV_SCHEMA) -> DataFrame:
    """Headerless CSV files arriving in `folder`, incomplete lines dropped."""
    return spark.readStream.schema(schema).option("header", "false").csv(folder).dropna(how="any")


def write_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Append rows as headerless CSV; `columns` name the sink's fields in
    order, and the rows bind to them by position."""
    df.toDF(*columns).write.mode("append").option("header", "false").csv(path)
