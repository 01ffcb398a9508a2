"""Exact deduplication of texts with a heavy-hitter split.

A third of a crawl can be copies of one text, so a plain shuffle on the text's
digest would send a third of the rows to one task. Misra-Gries summaries of
each partition name the digests that can be that frequent. Their exact counts
make a small table that is broadcast and decides their rows on the map side;
every other digest is rare enough for an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.store import stored

#: Counters of a Misra-Gries summary: a digest with more than this share of all rows is found for certain.
COUNTERS = 1024


def summarise(batches: Iterator[pa.RecordBatch], counters: int = COUNTERS) -> Iterator[pa.RecordBatch]:
    """Misra-Gries summary of a partition's `digest` column: (digest, count, missed).

    A count is too low by at most the summary's `missed`.
    """
    digests, counts, missed = pa.array([], pa.binary()), np.zeros(0, np.int64), 0
    for batch in batches:
        tally = pa.table({"digest": pa.chunked_array([digests, batch["digest"].cast(pa.binary())]),
                          "n": np.concatenate([counts, np.ones(batch.num_rows, np.int64)])})
        tally = tally.group_by("digest").aggregate([("n", "sum")])
        counts = tally["n_sum"].to_numpy()
        digests = tally["digest"].combine_chunks()
        if len(counts) > counters:
            least = int(np.partition(counts, -counters - 1)[-counters - 1])
            missed += least
            left = counts > least
            digests, counts = digests.filter(pa.array(left)), counts[left] - least
    if isinstance(digests, pa.ChunkedArray):
        digests = pa.concat_arrays(digests.chunks)
    yield pa.RecordBatch.from_pydict({
        "digest": digests, "n": pa.array(counts, pa.int64()),
        "missed": pa.array(np.full(len(counts), missed), pa.int64())})


def heavy_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Digests that may hold over 2 / counters of all rows; at most `counters` rows."""
    summary = digests.select("digest").mapInArrow(
        lambda it: summarise(it, counters), "digest binary, n long, missed long")
    merged = summary.groupBy("digest").agg(F.sum("n").alias("n"))
    return (merged.where(F.col("n") >= max(2, digests.count() / counters))
            .orderBy(F.desc("n"), "digest").limit(counters).select("digest"))


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per row of `docs(doc_id, text)`: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A to Z; a null
    text counts as empty. The row with the largest doc_id of its group stays; of
    several rows with that id, one does. A null doc_id is smaller than any
    other. Other columns are ignored.
    """
    plain = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    digests = stored(docs.select("doc_id", F.unhex(F.sha2(plain, 256)).alias("digest"), F.monotonically_increasing_id().alias("row")),
                     "digests")
    heavy = stored(heavy_digests(digests, counters), "heavy-digests")
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    winners = (digests.join(F.broadcast(heavy), "digest").groupBy("digest")
               .agg(F.max("doc_id").alias("keep_id"), F.max_by("row", order).alias("keeper"), F.count(F.lit(1)).alias("group_size")))
    # At most `counters` rows of 56 bytes by construction, whatever the input's size.
    winners = stored(winners, "heavy-groups")
    split = digests.join(F.broadcast(winners), "digest", "left")
    frequent = split.where("group_size IS NOT NULL")
    group = Window.partitionBy("digest")
    rare = split.where("group_size IS NULL").select(
        "digest", "doc_id", "row", F.max("doc_id").over(group).alias("keep_id"), F.max_by("row", order).over(group).alias("keeper"),
        F.count(F.lit(1)).over(group).alias("group_size"))
    return frequent.unionByName(rare).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keeper")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
