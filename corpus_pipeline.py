"""From crawled documents to packed token ids, in five stages.

Low-quality documents go first, then near-duplicates but one of each class, then
documents that contain benchmark items. The rest is mixed to the target weights of
its sources, by leaving documents out or repeating them, and written as token ids.
Each stage's result is written as Parquet and read back, so that the next one
starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import queries
from shopstream.llm.decontaminate import contaminations
from shopstream.llm.filters import likely_among, split_by_filter
from shopstream.llm.mixing import mix_sources
from shopstream.llm.near_dedup import near_duplicates
from shopstream.llm.quality import good_documents
from shopstream.llm.store import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, learned from all labels, does not reject."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def _keyed(docs: DataFrame) -> DataFrame:
    """(row, doc): the rows of `docs` as one column each, beside a key of their own.

    A doc_id may be null or repeat. `docs` is read from files, so that a row gets the same key each time.
    """
    return docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return _keyed(docs).join(rows, "row", "left_anti").select("doc.*")


def _texts(docs: DataFrame) -> DataFrame:
    return _keyed(docs).select(F.col("row").alias("doc_id"), "doc.text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return _without(docs, stored(near_duplicates(_texts(docs)).where("NOT kept").select(F.col("doc_id").alias("row")), "near-duplicates"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = contaminations(_texts(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, stored(leaks.select(F.col("doc_id").alias("row")).distinct(), "leaking-documents"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them; those it leaves out go. Rows that share a doc_id are taken equally often."""
    copies = stored(mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")), "copies")
    # Most documents are taken once or not at all. Filters tell nearly all of these, so that few texts are shuffled.
    key = F.xxhash64("doc_id")
    used = likely_among(docs, key, copies.where("copies > 0").select(key.alias("key")))
    once, others = split_by_filter(used, key, copies.where("copies != 1").select(key.alias("key")))
    repeated = (others.select(F.struct("*").alias("doc")).join(copies, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")))
                .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*"))
    return once.unionByName(repeated)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed token ids of all documents, as read back from their files."""
    return queries.stored_token_ids(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` of `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
