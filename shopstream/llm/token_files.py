"""Token-id datasets: tokenised documents packed with Simple-8b.

A dataset is a folder of Parquet files, one per shard, with one row per document
in ascending document id. A row's `words` holds 64-bit little-endian words. The
top four bits of a word select how many ids it packs and how wide they are:

    selector   0   1   2   3   4   5   6   7   8   9  10  11  12  13
    ids       60  30  20  15  12  10   8   7   6   5   4   3   2   1
    bits       1   2   3   4   5   6   7   8  10  12  15  20  30  60

Selector 14 is an escape: the next word is one value of up to 64 bits. Ids are
cut into blocks of BLOCK; `blocks` holds the index of each block's first word, so
a reader can start at any block, and all words of one selector are unpacked with
a single array operation.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopstream.llm.words import slices, split_words

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 14
BLOCK = 4096
_PACKED = "doc_id long, shard int, n_tokens long, words binary, blocks array<int>"
_STORED = f"{_PACKED}, start long"
_MARK = "\x01"


def pack(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Pack many documents at once; document i has ids[offsets[i]:offsets[i + 1]].

    Returns (words, word offsets of the documents, first words of each document's blocks).
    """
    ids = np.asarray(ids, np.uint64)
    lengths = np.diff(offsets)
    within = np.arange(len(ids)) - np.repeat(offsets[:-1], lengths)
    left = np.minimum(np.repeat(lengths, lengths) - within, BLOCK - within % BLOCK)
    best = np.full(len(ids), ESCAPE)
    for s in range(len(COUNTS) - 1, -1, -1):
        count = int(COUNTS[s])
        if count > len(ids):
            break
        wide = np.concatenate([[0], np.cumsum(ids >> np.uint64(WIDTHS[s]) != 0)])
        fits = (wide[count:] == wide[:len(wide) - count]) & (left[:len(ids) - count + 1] >= count)
        best[:len(fits)][fits] = s
    steps = np.append(COUNTS, 1)[best].tolist()
    starts, i, n = [], 0, len(steps)
    add = starts.append
    while i < n:
        add(i)
        i += steps[i]
    starts = np.array(starts, np.int64)
    chosen = best[starts]
    packed = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen[chosen < ESCAPE]):
        rows = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s]):
            packed[rows] |= ids[starts[rows] + k] << np.uint64(k * WIDTHS[s])
    escaped = chosen == ESCAPE
    ends = np.concatenate([[0], np.cumsum(1 + escaped)])
    words = np.zeros(ends[-1], np.uint64)
    words[ends[:-1]] = packed
    words[ends[:-1][escaped] + 1] = ids[starts[escaped]]
    cuts = ends[np.searchsorted(starts, offsets)]
    opening = within[starts] % BLOCK == 0
    owner = np.searchsorted(offsets, starts[opening], side="right") - 1
    first = ends[:-1][opening] - cuts[owner]
    return words, cuts, np.split(first, np.searchsorted(owner, np.arange(1, len(lengths))))


def unpack(words: np.ndarray) -> np.ndarray:
    """The values in a run of whole blocks; also of several documents in turn."""
    words = np.asarray(words, np.uint64)
    kinds = (words >> np.uint64(60)).astype(np.int64)
    last = -1
    for at in np.flatnonzero(kinds == ESCAPE).tolist():
        if at > last:  # else it is itself an escaped value
            last = at + 1
            kinds[at], kinds[last] = -1, -2
    sizes = np.where(kinds >= 0, COUNTS[np.clip(kinds, 0, 13)], kinds == -2)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    values = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    values[starts[kinds == -2]] = words[kinds == -2]
    for s in np.unique(kinds[kinds >= 0]):
        rows = np.flatnonzero(kinds == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            values[starts[rows] + k] = words[rows] >> np.uint64(k * WIDTHS[s]) & mask
    return values


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, one distinct word at a time.

    No token of such a tokenizer crosses a white-space character, so a text's
    ids are its words' ids in turn, and each distinct word is encoded once.
    """

    #: Distinct words kept between batches, at about 250 bytes each.
    REMEMBERED = 600_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        #: Whether the tokenizer itself lower-cases, so that one entry serves all spellings of a word.
        self.caseless = normal(ascii_uppercase) == ascii_lowercase
        self.known: dict[str, int] = {}
        #: The ids of each known word as 32-bit integers, and in how many batches it was.
        self.ids, self.uses = pa.array([], pa.large_binary()), np.zeros(0, np.int64)

    def _make_room(self) -> None:
        # Most words of a corpus are rare; those that came again are worth their place.
        kept = np.flatnonzero(self.uses > 1)
        if len(kept) > self.REMEMBERED // 2:
            kept = kept[:0]
        words = list(self.known)
        self.known = {words[i]: k for k, i in enumerate(kept.tolist())}
        self.ids, self.uses = self.ids.take(pa.array(kept)), np.ones(len(kept), np.int64)

    def _learn(self, words: list[str]) -> None:
        odd = [w for w in words if _MARK in w]
        plain = [w for w in words if _MARK not in w] if odd else words
        ids, lengths = [], []
        groups = [f" {_MARK} ".join(plain[i:i + 2000]) for i in range(0, len(plain), 2000)]
        for found in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False):
            got = np.array(found.ids, np.uint32)
            marks = got == self.mark[0]
            ids.append(got[~marks])
            at = np.concatenate([[-1], np.flatnonzero(marks), [len(got)]])
            lengths.append(np.diff(at) - 1)
        for word in odd:
            got = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32)
            ids.append(got)
            lengths.append(np.array([len(got)]))
        base = len(self.known)
        self.known.update(zip(plain + odd, range(base, base + len(words)), strict=True))
        cuts = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        self.ids = pa.concat_arrays([self.ids, _binary(np.concatenate(ids), cuts)])
        self.uses = np.append(self.uses, np.zeros(len(words), np.int64))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids) of all texts; null is empty."""
        offsets, codes, vocabulary = split_words(texts, self.caseless)
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(words) > self.REMEMBERED:
            self._make_room()
        if new := [w for w in words if w not in self.known]:
            self._learn(new)
        entry = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        self.uses[entry] += 1
        if not len(codes):
            return offsets, np.zeros(0, np.uint32)
        _, ends, data = self.ids.take(pa.array(entry)).take(pa.array(codes)).buffers()
        ends = np.frombuffer(ends, np.int64, len(codes) + 1) // 4
        return ends[offsets], np.frombuffer(data, np.uint32, ends[-1])


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of values[cuts[i]:cuts[i + 1]] for each i."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * values.itemsize).astype(np.int64)), pa.py_buffer(values)])


@functools.cache
def _encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(path)


def encoded(docs: DataFrame, tokenizer: str, end_id: int, edges: list[float]) -> DataFrame:
    """Packed ids of each document, with the shard that its doc_id falls into."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in slices(batches):
            offsets, ids = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            words, cuts, blocks = pack(ids, offsets)
            keys = pc.fill_null(batch["doc_id"], np.iinfo(np.int64).min).to_numpy()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "shard": pa.array(np.searchsorted(edges, keys, side="right"), pa.int32()),
                "n_tokens": pa.array(np.diff(offsets), pa.int64()),
                "words": _binary(words.astype("<u8"), cuts).cast(pa.binary()),
                "blocks": pa.array(blocks, pa.list_(pa.int32()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PACKED)


def _with_starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        counts = batch["n_tokens"].to_numpy()
        yield batch.append_column("start", pa.array(total + np.cumsum(counts) - counts, pa.int64()))
        total += int(counts.sum())


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, shards: int | None = None) -> None:
    """Tokenise `docs(doc_id, text)` and write the ids to the new folder `path`.

    Each document's ids end with `end_id`; a null text has that id only. Shard
    numbers rise with doc_id, and a shard's rows are sorted by it; a null doc_id
    comes first, and rows of one doc_id are ordered by their content. Only packed
    ids are shuffled, never texts. `shards` defaults to the session's number of
    shuffle partitions. `tokenizer` is a file of the tokenizers library whose
    pre-tokenizer drops white space; all executors must be able to open it.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [k / shards for k in range(1, shards)]
    ids = docs.select(F.col("doc_id").cast("double"))
    edges = sorted(set(ids.approxQuantile("doc_id", cuts, 0.2 / shards))) if cuts else []
    (encoded(docs, tokenizer, end_id, edges)
     .repartitionById(shards, F.col("shard"))
     .sortWithinPartitions("doc_id", "n_tokens", "words")
     .mapInArrow(_with_starts, _STORED)
     .write.option("compression", "uncompressed").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of a written dataset, from its packed ids.

    `start` counts the ids of all documents before this one. The checksum is the
    unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "words"):
            packed = batch["words"]
            low, high = packed.offset, packed.offset + len(packed)
            bounds = np.frombuffer(packed.buffers()[1], np.int32)[low:high + 1]
            data = np.frombuffer(packed.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
            ids = unpack(data.view("<u8")).astype("<u4")
            ends = np.cumsum(batch["n_tokens"].to_numpy())
            sums = [zlib.crc32(part) for part in np.split(ids, ends[:-1])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "shard": batch["shard"], "start": batch["start"],
                "n_tokens": batch["n_tokens"], "ids_crc32": pa.array(sums, pa.int64())})

    rows = spark.read.schema(_STORED).parquet(path)
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    # One row per shard, so one task can add them up.
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    decoded = rows.select("doc_id", "shard", "start", "n_tokens", "words").mapInArrow(
        run, "doc_id long, shard int, start long, n_tokens long, ids_crc32 long")
    return decoded.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
