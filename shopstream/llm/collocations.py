"""Collocations by partitioned phrase mining.

Phrases are mined length by length, as a frequent phrase consists of frequent
shorter ones. For each length a first pass finds the candidates. Every task counts
64-bit keys of the phrases whose shorter parts are frequent, in shards of
SHARD_WORDS words; a shard sends its counts on as one packed row for each range of
keys, and the tasks that own a range add them up. A second pass counts just the
phrases whose keys reach the support exactly, over all texts.

Sets of phrases travel to the tasks as bit filters of a fixed size. Equal keys and
filters only ever add candidates; these are counted exactly like the rest, so that
this costs time but changes no result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.filters import KEY_BYTES, key_filter, passes
from shopstream.llm.store import stored
from shopstream.llm.words import mix, slices

#: Words whose phrases a task counts before it sends them on, at about 30 bytes each.
SHARD_WORDS = 4_000_000
#: Ranges of phrase keys that are added up apart from each other.
RANGES = 1024
#: Text that a task counts together. It needs about 20 times as much memory.
COUNTED_BYTES = 8 << 20
_COUNTED = "lang string, phrase string, key long, a long"

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[0x41:0x5B] += 32
_PLAIN[9] = 32
for _mark in b".,;:!?\n\v\f\r":
    _PLAIN[_mark] = 10


@dataclass
class Words:
    """The words of many texts in order; no phrase crosses the end of a piece."""
    langs: pa.Array
    vocabulary: pa.Array
    lang: np.ndarray     # of each word, as a position in `langs`
    word: np.ndarray     # as a position in `vocabulary`
    left: np.ndarray     # how many words its piece has from this one on
    lang_keys: np.ndarray
    word_keys: np.ndarray

    @classmethod
    def of(cls, batches: list[pa.RecordBatch]) -> Words:
        table = pa.Table.from_batches(batches).combine_chunks()
        texts = pa.concat_arrays(table["text"].cast(pa.large_string()).fill_null("").chunks)
        langs = pa.concat_arrays(table["lang"].cast(pa.string()).fill_null("und").chunks).dictionary_encode()
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = _PLAIN[np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]]
        bounds = bounds - bounds[0]
        letters = (raw != 32) & (raw != 10)
        opens = letters.copy()
        opens[1:] &= ~letters[:-1]
        first = bounds[:-1][np.diff(bounds) > 0]
        opens[first] = letters[first]
        starts = np.flatnonzero(opens)
        doc = np.searchsorted(bounds, starts, side="right") - 1
        piece = np.searchsorted(np.flatnonzero(raw == 10), starts) + doc
        kept = np.append(np.flatnonzero(opens[letters]), np.count_nonzero(letters)).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(kept), pa.py_buffer(raw[letters]))
        coded = words.dictionary_encode()
        ends = np.append(np.flatnonzero(np.diff(piece)), len(piece) - 1)[:len(piece)] + 1
        left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(piece))
        return cls(langs.dictionary, coded.dictionary, langs.indices.to_numpy()[doc], coded.indices.to_numpy(),
                   left.astype(np.int32), _hashes(langs.dictionary), _hashes(coded.dictionary))

    def marks(self, lang: np.ndarray, word: np.ndarray) -> np.ndarray:
        """64-bit values that stand for words of a language."""
        return mix(self.lang_keys[lang] ^ self.word_keys[word])

    def phrases(self, size: int, at: np.ndarray) -> list[pa.RecordBatch]:
        """lang, phrase, key and count `a` of the distinct phrases of `size` words that start at the words `at`."""
        names = [f"w{k}" for k in range(size)]
        rows = pa.table([self.lang[at], *(self.word[at + k] for k in range(size))], names=["lang", *names])
        found = rows.group_by(["lang", *names], use_threads=False).aggregate([("lang", "count")])
        found = found.combine_chunks()
        lang = found["lang"].to_numpy()
        keys = phrase_keys(self.marks(lang, found[name].to_numpy()) for name in names).view(np.int64)
        words = [self.vocabulary.take(found[f"w{k}"].combine_chunks()) for k in range(size)]
        phrase = pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())).cast(pa.string())
        return pa.table({"lang": self.langs.take(found["lang"].combine_chunks()), "phrase": phrase, "key": keys,
                         "a": found["lang_count"]}).to_batches(max_chunksize=100_000)


def phrase_keys(marks: Iterable[np.ndarray]) -> np.ndarray:
    """64-bit keys of phrases, given by the marks of their first words, of their second words, and so on."""
    return functools.reduce(lambda keys, mark: mix(keys * np.uint64(3) ^ mark), marks)


def _hashes(names: pa.Array) -> np.ndarray:
    return pd.util.hash_array(names.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def counted_together(batches: Iterable[pa.RecordBatch]) -> Iterator[Words]:
    """The words of a partition of (lang, text) rows. Used with map(), which keeps none while the next are read."""
    held, size = [], 0
    for batch in slices(batches):
        held.append(batch)
        size += batch["text"].nbytes
        if size >= COUNTED_BYTES:
            yield Words.of(held)
            held, size = [], 0
            pa.default_memory_pool().release_unused()
    if held:
        yield Words.of(held)


def _word_counts(docs: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(map(lambda words: words.phrases(1, np.arange(len(words.word))),
                                       counted_together(batches)))

    return _added_up(docs.mapInArrow(run, _COUNTED))


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "phrase").agg(F.first("key").alias("key"), F.sum("a").alias("a"))


def _packed(values: np.ndarray, lowest: int = 0) -> bytes:
    """The bytes of ascending or small integers by their place from `lowest` on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T[lowest:].tobytes()


def _unpacked(packed: pa.Scalar, kind: type, size: int) -> np.ndarray:
    """The integers of which `packed` has the highest `size` bytes; the others are 0."""
    planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(size, -1)
    whole = np.zeros((planes.shape[1], np.dtype(kind).itemsize), np.uint8)
    whole[:, whole.shape[1] - size:] = planes.T
    return whole.view(kind).ravel()


def _shard_counts(keys: np.ndarray) -> pa.RecordBatch:
    """One row for each range of keys with those of a shard, and how often it has them."""
    keys = np.sort(keys >> np.uint64(64 - 8 * KEY_BYTES) << np.uint64(64 - 8 * KEY_BYTES))
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    counts, keys = np.diff(starts, append=len(keys)).astype(np.uint32), keys[starts]
    cuts = np.searchsorted(keys, np.arange(1, RANGES, dtype=np.uint64) * np.uint64(2**64 // RANGES))
    parts = [(k, _packed(x, 8 - KEY_BYTES), _packed(n))
             for k, (x, n) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts), strict=True)) if len(x)]
    part, packed, times = zip(*parts, strict=True) if parts else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(packed, pa.binary()), pa.array(times, pa.binary())],
                                      ["part", "keys", "counts"])


def candidates(docs: DataFrame, size: int, shorter: np.ndarray, support: int) -> DataFrame:
    """Keys of the phrases of `size` words that occur `support` times or more.

    Both phrases that such a phrase leaves without its first or last word must pass the filter `shorter`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shorter)

    def phrases(words: Words) -> np.ndarray:
        marks = words.marks(words.lang, words.word)
        frequent = np.zeros(len(marks) + 1, bool)
        at = np.flatnonzero(words.left >= size - 1)
        frequent[at] = passes(shared.value, phrase_keys(marks[at + k] for k in range(size - 1)))
        at = np.flatnonzero(frequent[:-1] & frequent[1:] & (words.left >= size))
        return phrase_keys(marks[at + k] for k in range(size))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in slices(batches):
            held.append(phrases(Words.of([batch])))
            total += len(held[-1])
            if total >= SHARD_WORDS:
                yield _shard_counts(np.concatenate(held))
                held, total = [], 0
        if total:
            yield _shard_counts(np.concatenate(held))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)]
        for batch in batches:
            keys += [_unpacked(x, np.uint64, KEY_BYTES) for x in batch["keys"]]
            counts += [_unpacked(x, np.uint32, 4) for x in batch["counts"]]
        found = np.concatenate(keys)
        order = np.argsort(found)
        found = found[order]
        starts = np.flatnonzero(np.diff(found, prepend=~found[:1]))
        if len(starts):
            total = np.add.reduceat(np.concatenate(counts)[order], starts, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[starts[total >= support]].view(np.int64))], ["key"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.mapInArrow(count, "part int, keys binary, counts binary").repartition(parts, "part")
            .select("keys", "counts").mapInArrow(add, "key long"))


def exact_counts(docs: DataFrame, size: int, wanted: np.ndarray) -> DataFrame:
    """How often each phrase of `size` words that passes the filter `wanted` occurs in all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def counted(words: Words) -> list[pa.RecordBatch]:
        at = np.flatnonzero(words.left >= size)
        marks = words.marks(words.lang, words.word)
        return words.phrases(size, at[passes(shared.value, phrase_keys(marks[at + k] for k in range(size)))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(map(counted, counted_together(batches)))

    return _added_up(docs.mapInArrow(run, _COUNTED))


def frequent_phrases(docs: DataFrame, support: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals) of `docs(lang, text)`.

    `phrases` has lang, phrase, size and count `a` of each phrase of up to `longest` words that occurs `support` times
    or more; `totals` has the number `n` of all words of each lang.
    """
    docs = docs.select("lang", "text")
    words = stored(_word_counts(docs), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    levels = [words.where(F.col("a") >= support)]
    for size in range(2, longest + 1):
        counts = exact_counts(docs, size, key_filter(candidates(docs, size, key_filter(levels[-1]), support)))
        levels.append(stored(counts.where(F.col("a") >= support), f"phrases-{size}"))
    phrases = [level.select("lang", "phrase", F.lit(size).alias("size"), "a") for size, level in enumerate(levels, 1)]
    found = phrases[0]
    for level in phrases[1:]:
        found = found.unionByName(level)
    return found, totals


def collocations(docs: DataFrame, top: int = 2000, support: int = 100, longest: int = 5) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the `top` phrases of each language whose words attract each other most.

    Texts of `docs(lang, text)` are lower-cased (A to Z), cut into pieces at
    `. , ; : ! ?` and line ends, and into words at spaces and tabs. A phrase has
    2 to `longest` words of one piece and occurs `a` >= `support` times. Cut in
    two, its parts occur l and r times; its score is floor(1000 a n / (l r)) at the
    cut that gives the lowest, the first of equal ones. A phrase is left out if a
    longer one with it inside occurs as often.

    A null lang is `und`, a null text empty, and every repeated row counts. Without
    frequent phrases the result is empty. Other columns are ignored.
    """
    phrases, totals = frequent_phrases(docs, support, longest)
    long = phrases.where("size > 1")
    parts = phrases.select("lang", "phrase", "a")
    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("rest"))
    cuts = (cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"])
            .join(parts.toDF("lang", "rest", "r"), ["lang", "rest"]).join(totals, "lang"))
    # Decimals of 38 digits: the products pass 64 bits.
    score = F.expr("(CAST(1000 AS decimal(4)) * CAST(a AS decimal(16)) * CAST(n AS decimal(16)))"
                   " div (CAST(l AS decimal(18)) * CAST(r AS decimal(18)))")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # Between a phrase and a much longer one that is as frequent lies one that is one word longer.
    inner = long.where("size > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    scored = scored.join(inner, ["lang", "phrase", "a"], "left_anti").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each of 64 groups of a language, so that no task sorts all of a large one.
    group = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return best.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
