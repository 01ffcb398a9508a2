"""Benchmark items inside training documents, by size-partitioned MinHash containment search.

A test item is far shorter than the documents that may quote it, so whole texts
have next to no similarity. Items are therefore partitioned by size, and both
sides are cut into windows whose length fits the partition: an item at every
offset, a document at every second one or so. An item that is contained to four
fifths leaves an unbroken run that holds a whole document window, and equal
windows have equal MinHashes. A Bloom filter of the items' MinHashes, of fixed
size, lets each task drop the other windows at once. What is left is joined with
the items and verified by exact containment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.store import stored
from shopstream.llm.words import SHINGLE_WORDS, mix, shingles, slices, split_words

CONTAINMENT = 0.8
#: Window lengths in shingles; an item of n shingles uses the longest one up to a quarter of n, or the first.
WINDOWS = (1, 2, 4, 8)
HASHES = 2
FILTER_BITS = 1 << 26


def _seed(k: int) -> np.uint64:
    return np.uint64(k * 0xD6E8FEB86659FD93 % 2**64)


def window_keys(offsets: np.ndarray, hashes: np.ndarray, length: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, keys) of the windows of `length` shingles, HASHES MinHash keys each, that lie within one text."""
    counts = np.diff(offsets)
    within = np.arange(len(hashes)) - np.repeat(offsets[:-1], counts)
    starts = np.flatnonzero((within % step == 0) & (within + length <= np.repeat(counts, counts)))
    keys = np.empty((len(starts), HASHES), np.uint64)
    for k in range(HASHES):
        least = mix(hashes + _seed(k + 1))
        size = 1
        while size < length:  # the least of 2 * size values is the lesser of two neighbouring leasts
            least = np.minimum(least[:len(least) - size], least[size:]) if len(least) > size else least[:0]
            size *= 2
        keys[:, k] = mix(least[starts] + _seed(length * HASHES + k))
    return starts, keys


def _bits(keys: np.ndarray) -> list[np.ndarray]:
    return [(mix(keys + _seed(k)) % np.uint64(FILTER_BITS)).astype(np.int64) for k in range(3)]


def item_windows(items: DataFrame) -> DataFrame:
    """(item_id, shingles, keys) of each item that has words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            offsets, hashes = shingles(batch["text"])
            rows = []
            for item, a, b in zip(batch["item_id"].to_pylist(), offsets, offsets[1:], strict=False):
                if b > a:
                    length = max(w for w in WINDOWS if w == 1 or 4 * w <= b - a)
                    _, keys = window_keys(np.array([0, b - a]), hashes[a:b], length, 1)
                    rows.append((item, np.unique(hashes[a:b]).view(np.int64), np.unique(keys).view(np.int64)))
            ids, sets, keys = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))],
                ["item_id", "shingles", "keys"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(
        run, "item_id long, shingles array<long>, keys array<long>")


def _key_filter(windows: DataFrame) -> np.ndarray:
    # One filter of FILTER_BITS per task, from a fixed number of tasks.
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FILTER_BITS // 8, np.uint8)
        for batch in batches:
            for bits in _bits(batch["keys"].flatten().to_numpy().view(np.uint64)):
                np.bitwise_or.at(found, bits >> 3, np.uint8(1) << (bits & 7).astype(np.uint8))
        yield pa.RecordBatch.from_pydict({"bits": pa.array([found.tobytes()], pa.binary())})

    total = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in windows.select("keys").coalesce(4).mapInArrow(run, "bits binary").toLocalIterator():
        total |= np.frombuffer(row["bits"], np.uint8)
    return total


def _short_items(items: DataFrame) -> DataFrame:
    """(item_id, words, keys) of the items with fewer words than a shingle; the one key stands for all its words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = np.diff(split_words(batch["text"])[0])
            for n in range(1, SHINGLE_WORDS):
                found = np.flatnonzero(counts == n)
                offsets, hashes = shingles(batch["text"].take(pa.array(found)), n)
                yield pa.RecordBatch.from_pydict({
                    "item_id": batch["item_id"].take(pa.array(found)), "words": pa.array(np.full(len(found), n), pa.int32()),
                    "keys": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))})

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(run, "item_id long, words int, keys array<long>")


def _short_contaminations(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """(doc_id, item_id, containment) of short items, found as runs of their own length; None if there are no such items."""
    short = stored(_short_items(items), "short-items")
    lengths = [r["words"] for r in short.select("words").distinct().collect()]
    if not lengths:
        return None
    known = docs.sparkSession.sparkContext.broadcast(_key_filter(short))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = known.value
        for batch in slices(batches):
            for n in lengths:
                offsets, hashes = shingles(batch["text"], n)
                hit = np.ones(len(hashes), bool)
                for bits in _bits(hashes):
                    hit &= bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 == 1
                owner = np.repeat(np.arange(batch.num_rows), np.diff(offsets))[hit]
                found = np.unique(np.rec.fromarrays([owner, hashes[hit].view(np.int64)], names="owner,key"))
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].take(pa.array(found.owner)), "key": pa.array(found.key)})

    runs = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, key long")
    return (runs.join(short.select("item_id", F.col("keys")[0].alias("key")), "key")
            .select("doc_id", "item_id", F.lit(1.0).alias("containment")))


def contaminations(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, containment) for each item that a document contains to four fifths or more.

    Containment is the share of the item's distinct five-word shingles that occur
    close together in the document: within the item's own length, or a little more.
    Words are lower-cased and separated by ASCII white space. An item of one
    to four words is found wherever these stand in a row; items and documents
    without words match nothing. Rows
    that repeat a doc_id or item_id count as one, with the largest containment.
    """
    windows = stored(item_windows(items), "item-windows")
    spark = docs.sparkSession
    longest = windows.agg(F.max(F.size("shingles"))).first()[0] or 0
    known = spark.sparkContext.broadcast(_key_filter(windows))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = known.value
        for batch in slices(batches):
            offsets, hashes = shingles(batch["text"])
            places, keys = [], []
            for length in WINDOWS:
                starts, found = window_keys(offsets, hashes, length, max(1, length // 2))
                hit = np.ones(found.shape, bool)
                for bits in _bits(found):
                    hit &= bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 == 1
                places.append(np.repeat(starts, HASHES)[hit.ravel()])
                keys.append(found[hit])
            place, key = np.concatenate(places), np.concatenate(keys)
            if not len(place):
                continue
            order = np.argsort(place, kind="stable")
            place, key = place[order], key[order]
            owner = np.searchsorted(offsets, place, side="right") - 1
            # Hits of one text that lie close together share the stretch of text around them.
            new = np.ones(len(place), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (place[1:] - place[:-1] > longest)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(place))
            texts = owner[first]
            low = np.maximum(place[first] - 2 * longest, offsets[texts])
            high = np.minimum(place[last - 1] + 2 * longest + WINDOWS[-1], offsets[texts + 1])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(texts)),
                pa.array([np.unique(k).view(np.int64) for k in np.split(key, first[1:])], pa.list_(pa.int64())),
                pa.array([hashes[a:b].view(np.int64) for a, b in zip(low, high, strict=True)], pa.list_(pa.int64()))],
                ["doc_id", "keys", "near"])

    stretches = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, keys array<long>, near array<long>")
        .withColumn("stretch", F.monotonically_increasing_id()), "candidate-stretches")
    candidates = (stretches.select("stretch", F.explode("keys").alias("key"))
                  .join(windows.select("item_id", F.explode("keys").alias("key")), "key")
                  .select("stretch", "item_id").distinct())
    shared = F.size(F.array_intersect("shingles", "near")) / F.size("shingles")
    found = (candidates.join(stretches.select("stretch", "doc_id", "near"), "stretch")
             .join(windows.select("item_id", "shingles"), "item_id")
             .select("doc_id", "item_id", shared.alias("containment")).where(F.col("containment") >= CONTAINMENT))
    short = _short_contaminations(docs, items)
    return ((found if short is None else found.unionByName(short))
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))
