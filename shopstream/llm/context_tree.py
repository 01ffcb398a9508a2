"""Language-model scores by context-tree weighting over bytes.

A text is coded word by word, each word's bytes followed by a space. A byte is
eight binary decisions, from its highest bit down. Each decision is predicted in
contexts of 0 to DEPTH preceding bytes of the text, earlier words included (spaces
stand before its first one), by a Krichevsky-Trofimov estimate of the bits seen there. Context-tree weighting
mixes the estimates of all depths by how well each has coded the training texts.

A gram, a byte with its longest context, is counted in each task before the shuffle, and
a text's score is the sum over its distinct grams. The deep contexts are handled in groups that share their last two
bytes, in parallel; the contexts above them are few enough for the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.store import stored
from shopstream.llm.words import slices, split_words

DEPTH = 7
TOP = 2  # contexts shorter than this are weighted on the driver
#: Words, and grams, whose counts or scores travel with the tasks; rarer ones are joined.
FREQUENT = 1 << 16
FREQUENT_GRAMS = 1 << 19
#: Grams that a task counts before it passes them on, at about 50 bytes each.
COUNTED_GRAMS = 1 << 21
BASE_SMOOTHING = 0.1
_LN2 = np.log(2)


def _log_factorials(x: np.ndarray) -> np.ndarray:
    """log gamma(x) for x >= 0.5, by Stirling's series after a shift by 6."""
    shift = np.zeros_like(x)
    for k in range(6):
        shift += np.log(x + k)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - shift


_COUNTS = np.arange(1 << 16, dtype=float)
_SMALL = {shift: _log_factorials(_COUNTS + shift) for shift in (0.5, 1.0)}


def _log_gamma(counts: np.ndarray, shift: float) -> np.ndarray:
    # Nearly all counts are small, and looked up.
    small = counts < len(_COUNTS)
    out = _SMALL[shift][np.where(small, counts, 0).astype(np.int64)]
    out[~small] = _log_factorials(counts[~small] + shift)
    return out


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that a Krichevsky-Trofimov estimator gives to a sequence with these counts."""
    return _log_gamma(zeros, 0.5) + _log_gamma(ones, 0.5) - _log_gamma(zeros + ones, 1.0) - np.log(np.pi)


class Level:
    """The nodes of one context length and one bit position, with their weights."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.keys, self.zeros, self.ones = keys, zeros, ones
        own = log_kt(zeros, ones)
        #: Log probability of the training bits at and below each node; `below`: that of its children.
        self.total = own if below is None else np.logaddexp(own, below) - _LN2
        self.weight = np.ones(len(keys)) if below is None else np.exp(own - _LN2 - self.total)

    def above(self, mask: np.uint64) -> tuple[Level, np.ndarray]:
        """The nodes with one byte of context less, and which of them each node here belongs to."""
        keys, parent = np.unique(self.keys & mask, return_inverse=True)
        sums = [np.bincount(parent, x, minlength=len(keys)) for x in (self.zeros, self.ones, self.total)]
        return Level(keys, *sums), parent

    def predict(self, bit: np.ndarray, node: np.ndarray, deeper: np.ndarray | None) -> np.ndarray:
        """Probability of a bit at a node, mixed with the deeper contexts' one."""
        seen = np.where(bit, self.ones[node], self.zeros[node])
        own = (seen + 0.5) / (self.zeros[node] + self.ones[node] + 1)
        return own if deeper is None else self.weight[node] * own + (1 - self.weight[node]) * deeper


def _context_mask(depth: int) -> np.uint64:
    # A key holds the preceding bytes, the last one lowest, and below them the known bits of the coded byte after a 1.
    return np.uint64((1 << 8 * depth + 8) - 1)


def weigh(grams: np.ndarray, counts: np.ndarray, top: int = TOP) -> tuple[np.ndarray, list[Level]]:
    """For each gram the probability of its eight bits by contexts of `top` bytes and more; and the top levels.

    A gram is a context shifted by 8 bits, and the byte that follows it. All grams
    that share their last `top` bytes of context must be given together.
    """
    symbol = (grams & np.uint64(255)).astype(np.int64)
    context = grams & ~np.uint64(255)
    probabilities, tops = np.empty((len(grams), 8)), []
    for k in range(8):
        bit = symbol >> (7 - k) & 1 == 1
        keys, node = np.unique(context | (symbol >> (8 - k) | 1 << k).astype(np.uint64), return_inverse=True)
        level = Level(keys, np.bincount(node, counts * ~bit, minlength=len(keys)),
                      np.bincount(node, counts * bit, minlength=len(keys)), None)
        mixed = level.predict(bit, node, None)
        for depth in range(DEPTH - 1, top - 1, -1):
            level, parent = level.above(_context_mask(depth))
            node = parent[node]
            mixed = level.predict(bit, node, mixed)
        probabilities[:, k] = mixed
        tops.append(level)
    return probabilities, tops


def text_grams(offsets: np.ndarray, codes: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, gram) for each byte of each text: its words, a space after each, and one more for the end of text."""
    before, space, glue = (pa.scalar(x, pa.large_string()) for x in (" " * DEPTH, " ", ""))
    spaced = pc.binary_join_element_wise(words.cast(pa.large_string()), space, glue)
    joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), spaced.take(pa.array(codes))), glue)
    padded = pc.binary_join_element_wise(before, joined, space, glue)
    ends = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset:padded.offset + len(padded) + 1]
    raw = np.frombuffer(padded.buffers()[2], np.uint8).astype(np.uint64)
    sizes = np.diff(ends) - DEPTH
    owner = np.repeat(np.arange(len(padded)), sizes)
    at = np.arange(len(owner)) + np.repeat(ends[:-1] + DEPTH - (np.cumsum(sizes) - sizes), sizes)
    gram = raw[at]
    for k in range(1, DEPTH + 1):
        gram |= raw[at - k] << np.uint64(8 * k)
    return owner, gram


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sum of the counts of each."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[starts], np.add.reduceat(counts[order], starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)


def _gram_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row_batch(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, n = _summed(*(np.concatenate(x) for x in zip(*held, strict=True)))
        return pa.RecordBatch.from_pydict({"gram": keys.view(np.int64), "n": n})

    held, size = [], 0
    for batch in slices(batches):
        owner, gram = text_grams(*split_words(batch["text"]))
        held.append(_summed(gram, batch["learned"].to_numpy(zero_copy_only=False)[owner]))
        size += len(held[-1][0])
        if size >= COUNTED_GRAMS:
            yield row_batch(held)
            held, size = [], 0
    if held:
        yield row_batch(held)


def gram_probabilities(rows: DataFrame) -> DataFrame:
    """(gram, n, log10p) of each gram in `rows(text, learned)`; n is how often the learned texts have it."""
    grams = (rows.select("text", "learned").mapInArrow(_gram_counts, "gram long, n long")
             .groupBy("gram").agg(F.sum("n").alias("n")))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A task holds all grams of its last bytes of context, 16 bytes each.
    together = F.shiftright("gram", 8).bitwiseAND(256**TOP - 1)
    grams = stored(grams, "grams").repartition(parts, together)

    def whole(batches: Iterable[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray]:
        held = pd.concat([pd.DataFrame({"gram": [], "n": []}, dtype=np.int64), *batches])
        return held["gram"].to_numpy(np.int64).view(np.uint64), held["n"].to_numpy(float)

    def roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for k, level in enumerate(weigh(*whole(batches))[1]):
            yield pd.DataFrame({"k": k, "node": level.keys.view(np.int64), "zeros": level.zeros,
                                "ones": level.ones, "total": level.total})

    # The contexts of TOP bytes have at most 255 * 256**TOP nodes, whatever the corpus.
    found = grams.mapInPandas(roots, "k int, node long, zeros double, ones double, total double").toPandas()
    upper: list[list[Level]] = []
    for k in range(8):
        part = found[found["k"] == k]
        level = Level(part["node"].to_numpy(np.uint64), part["zeros"].to_numpy(), part["ones"].to_numpy(), None)
        level.total = part["total"].to_numpy()
        upper.append([level := level.above(_context_mask(depth))[0] for depth in range(TOP - 1, -1, -1)])
    shared = rows.sparkSession.sparkContext.broadcast(upper)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, n = whole(batches)
        mixed, _ = weigh(gram, n)
        symbol = (gram & np.uint64(255)).astype(np.int64)
        total = np.zeros(len(gram))
        for k in range(8):
            bit, p = symbol >> (7 - k) & 1 == 1, mixed[:, k]
            key = gram & ~np.uint64(255) | (symbol >> (8 - k) | 1 << k).astype(np.uint64)
            for depth, level in zip(range(TOP - 1, -1, -1), shared.value[k], strict=True):
                p = level.predict(bit, np.searchsorted(level.keys, key & _context_mask(depth)), p)
            total += np.log10(p)
        yield pd.DataFrame({"gram": gram.view(np.int64), "n": n.astype(np.int64), "log10p": total})

    return grams.mapInPandas(finish, "gram long, n long, log10p double")


def _usual(scores: DataFrame) -> DataFrame:
    """(gram, log10p) of the most frequent grams, about FREQUENT_GRAMS at most."""
    step = F.floor(8 * F.log2(F.greatest("n", F.lit(1))))
    sizes = scores.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    sums = np.cumsum([r["count"] for r in sizes])
    lowest = sizes[max(int(np.searchsorted(sums, FREQUENT_GRAMS, side="right")) - 1, 0)]["step"] if sizes else 0
    return scores.where(step >= lowest).select("gram", "log10p")


def _looked_up(owner: np.ndarray, ids: np.ndarray, table: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Places in the sorted `table` and owners of the ids that it has; the other distinct ids of each owner, and how often."""
    spot = np.minimum(np.searchsorted(table, ids), len(table) - 1)
    common = table[spot] == ids
    names, codes = np.unique(ids[~common], return_inverse=True)
    base = max(len(names), 1)
    pairs, times = np.unique(owner[~common] * base + codes, return_counts=True)
    cuts = pa.array(np.searchsorted(pairs, np.arange(n + 1) * base).astype(np.int32))
    return (spot[common], owner[common], pa.ListArray.from_arrays(cuts, pa.array(names[pairs % base])),
            pa.ListArray.from_arrays(cuts, pa.array(times, pa.int64())))


def _hashes(vocabulary: pa.Array) -> np.ndarray:
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False).view(np.int64)


def corpus_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Score each row of `docs(doc_id, text)`, learning from the rows where `learn` holds.

    Returns doc_id, learned, n_tokens, n_known, train_tokens, base_score, score, bytes
    and bits_per_byte. Letters A to Z are lower-cased; tokens are the words and one end
    of text, whose count is the number of texts. base_score is the log10 probability by
    single tokens with additive smoothing; score is that of the context tree, which
    codes each text in its word order and its end as an empty word. A null text is empty.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(learn, F.lit(False)).alias("learned"), "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            offsets, codes, words = split_words(batch["text"])
            learned = np.repeat(batch["learned"].to_numpy(zero_copy_only=False), np.diff(offsets))
            yield pa.RecordBatch.from_pydict({
                "h": _hashes(words),
                "c": pa.array(np.bincount(codes, learned, minlength=len(words)).astype(np.int64))})

    words = rows.mapInArrow(count, "h long, c long").groupBy("h").agg(F.sum("c").alias("c"))
    ends = rows.where("learned").count()
    # The end of text has the key 0.
    end = docs.sparkSession.createDataFrame([(0, ends)], "h long, c long")
    vocabulary = stored(words.unionByName(end), "vocabulary")
    total, distinct = vocabulary.agg(F.sum("c"), F.count(F.when(F.col("c") > 0, 1))).first()
    total, distinct = total or 0, distinct or 0
    scores = stored(gram_probabilities(rows), "gram-scores")
    frequent = vocabulary.select("h", "c").orderBy(F.desc("c"), "h").limit(FREQUENT).toPandas().sort_values("h")
    usual = _usual(scores).toPandas().sort_values("gram")
    known = docs.sparkSession.sparkContext.broadcast(
        {k: frame[k].to_numpy() for frame in (frequent, usual) for k in frame.columns})
    floor = total + BASE_SMOOTHING * (distinct + 1)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row per text with the sums over its frequent words and grams, and its others as lists.
        table = known.value
        for batch in slices(batches):
            n = batch.num_rows
            offsets, codes, words = split_words(batch["text"])
            h = np.append(_hashes(words), 0)[np.concatenate([codes, np.full(n, len(words))])]
            owner = np.concatenate([np.repeat(np.arange(n), np.diff(offsets)), np.arange(n)])
            at, who, rare, times = _looked_up(owner, h, table["h"], n)
            seen = table["c"][at]
            owner, grams = text_grams(offsets, codes, words)
            spot, whose, rare_grams, gram_times = _looked_up(owner, grams.view(np.int64), table["gram"], n)
            yield pa.RecordBatch.from_pydict({
                "row": batch["row"], "doc_id": batch["doc_id"], "learned": batch["learned"],
                "n_tokens": pa.array(np.diff(offsets) + 1, pa.int64()),
                "bytes": pa.array(np.bincount(owner, minlength=n), pa.int64()),
                "known": pa.array(np.bincount(who, seen > 0, minlength=n).astype(np.int64)),
                "base": np.bincount(who, np.log10((seen + BASE_SMOOTHING) / floor), minlength=n),
                "model": np.bincount(whose, table["log10p"][spot], minlength=n),
                "rare": rare, "times": times, "rare_grams": rare_grams, "gram_times": gram_times})

    schema = ("row long, doc_id long, learned boolean, n_tokens long, bytes long, known long, base double, model double, "
              "rare array<long>, times array<long>, rare_grams array<long>, gram_times array<long>")
    texts = stored(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(score, schema), "text-sums")
    rare = (texts.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w"))
            .select("row", F.col("w.rare").alias("h"), F.col("w.times").alias("m")).join(vocabulary, "h")
            .groupBy("row").agg(
                F.sum(F.when(F.col("c") > 0, F.col("m")).otherwise(0)).alias("rare_known"),
                F.sum(F.col("m") * F.log10((F.col("c") + BASE_SMOOTHING) / floor)).alias("rare_base")))
    rare_grams = (texts.select("row", F.explode(F.arrays_zip("rare_grams", "gram_times")).alias("g"))
                  .select("row", F.col("g.rare_grams").alias("gram"), F.col("g.gram_times").alias("m")).join(scores, "gram")
                  .groupBy("row").agg(F.sum(F.col("m") * F.col("log10p")).alias("rare_model")))
    whole = (texts.drop("rare", "times", "rare_grams", "gram_times").join(rare, "row", "left").join(rare_grams, "row", "left")
             .fillna(0, ["rare_known", "rare_base", "rare_model"]))
    model = F.col("model") + F.col("rare_model")
    return whole.select(
        "doc_id", "learned", "n_tokens", (F.col("known") + F.col("rare_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.col("rare_base")).alias("base_score"),
        model.alias("score"), "bytes", (-model / float(np.log10(2)) / F.col("bytes")).alias("bits_per_byte"))
