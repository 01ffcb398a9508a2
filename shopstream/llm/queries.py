"""The training-data jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import bpe_automaton, collocations, lexical_search
from shopstream.llm import exact_dedup as exact
from shopstream.llm import token_files
from shopstream.llm.context_tree import corpus_scores
from shopstream.llm.decontaminate import contaminations
from shopstream.llm.html_text import page_texts
from shopstream.llm.licenses import license_notices
from shopstream.llm.mixing import mix_sources
from shopstream.llm.near_dedup import near_duplicates
from shopstream.llm.quality import quality_scores
from shopstream.session import work_dir

END_OF_TEXT = 2
TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays of each group of equal documents."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def stored_token_ids(docs: DataFrame) -> DataFrame:
    """Write `docs` as packed token ids and read each document back from the files."""
    path = work_dir(docs.sparkSession, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    token_files.write_token_files(docs, path, tokenizer, END_OF_TEXT)
    return token_files.read_token_files(docs.sparkSession, path)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Packed token ids of all documents, checked in their files."""
    return stored_token_ids(_table(spark, folder, "documents"))


def mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with set source weights takes each document."""
    return mix_sources(_table(spark, folder, "documents"))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a third of the labels is held out to judge them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, folder, "labels").where(~held_out)
    scores = quality_scores(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return contaminations(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each document by a model of nine tenths of them; the rest is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scores = corpus_scores(_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "bits_per_byte")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages."""
    return page_texts(_table(spark, folder, "pages"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses whose notices stand in each document."""
    return license_notices(_table(spark, folder, "documents"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents' byte-level token ids and of the texts decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE)
    ids = bpe_automaton.encode_texts(_table(spark, folder, "documents"), tokenizer)
    return bpe_automaton.decode_ids(ids, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
