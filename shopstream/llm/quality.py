"""A text quality classifier on document statistics.

Random Fourier features turn a few statistics of a text into an approximate
Gaussian kernel. Each partition of the labelled rows sums its normal equations, the
driver solves the ridge regression, and isotonic regression on labelled rows that
the fit has not seen turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.store import stored
from shopstream.llm.words import slices, split_words

#: Common short words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it was on with as be at by are this from or an have not "
    "le la les de des du un une et en est que qui dans pour sur au pas ne se par avec "
    "der die das und den dem ein eine zu von mit ist im auf für nicht sich als auch es "
    "el los las y del por con para una no su al lo como más").split()
FEATURES = 400
RIDGE = 1.0
#: Labelled documents that the fit may use; with more, an even share by doc_id is taken.
MOST_ROWS = 200_000
FOLDS = 4  # one of them calibrates


def _shares(texts: pa.Array) -> np.ndarray:
    # Share of each kind of byte in each text.
    _, _, data = texts.buffers()
    kinds = np.zeros((256, 7), bool)
    kinds[65:91, 0] = True
    kinds[97:123, 1] = True
    kinds[48:58, 2] = True
    kinds[[ord(c) for c in ".,;:?'\"-()"], 3] = True
    kinds[[ord(c) for c in "#$%&*+/<=>@[]^_`{|}~\\!"], 4] = True
    kinds[10, 5] = True
    kinds[128:, 6] = True
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    out = np.zeros((len(texts), 7))
    for k in range(7):
        total = np.concatenate([[0], np.cumsum(kinds[:, k][raw])])
        out[:, k] = total[offsets[1:]] - total[offsets[:-1]]
    return out / np.maximum(np.diff(offsets), 1)[:, None]


def _per_text(values: np.ndarray, owner: np.ndarray, texts: int, counts: np.ndarray) -> np.ndarray:
    return np.bincount(owner, values, minlength=texts) / np.maximum(counts, 1)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: length, word lengths, repetition, kinds of characters, common words."""
    n = len(texts)
    kinds = _shares(pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")]))
    offsets, codes, vocabulary = split_words(texts)
    counts = np.diff(offsets)
    owner = np.repeat(np.arange(n), counts)
    size = pc.utf8_length(vocabulary).to_numpy(zero_copy_only=False)[codes].astype(float)
    common = pc.is_in(vocabulary, pa.array(COMMON_WORDS, vocabulary.type)).to_numpy(zero_copy_only=False)[codes]
    mean = _per_text(size, owner, n, counts)
    base = max(len(vocabulary), 1)
    keys, times = np.unique(owner * base + codes, return_counts=True)
    distinct = np.bincount(keys // base, minlength=n)
    most = np.zeros(n)
    np.maximum.at(most, keys // base, times)
    inside = np.arange(len(codes)) + 1 < np.repeat(offsets[1:], counts)
    # A slice has few enough texts and words for these products to fit 64 bits.
    pairs = np.unique((owner * base + codes)[inside] * base + np.append(codes[1:], 0)[inside])
    pair_share = np.bincount(pairs // base**2, minlength=n) / np.maximum(counts - 1, 1)
    return np.column_stack([
        np.log1p(counts), mean, np.sqrt(np.maximum(_per_text(size**2, owner, n, counts) - mean**2, 0)),
        distinct / np.maximum(counts, 1), most / np.maximum(counts, 1), pair_share,
        _per_text(common.astype(float), owner, n, counts), _per_text((size > 12).astype(float), owner, n, counts), kinds])


@dataclass
class QualityModel:
    """A fitted classifier; small enough to travel with each task."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1. A hundredth of it follows the uncalibrated value, so few scores tie."""
        raw = kernel(features, self.mean, self.scale) @ self.weights
        return 0.99 * np.interp(raw, self.raw, self.calibrated) + 0.01 / (1 + np.exp(-4 * (raw - 0.5)))


def kernel(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, with the statistics themselves and a constant."""
    x = np.clip((features - mean) / scale, -6, 6)
    rng = np.random.default_rng(7)
    directions = rng.normal(size=(x.shape[1], FEATURES)) / np.sqrt(2 * x.shape[1])
    shifts = rng.uniform(0, 2 * np.pi, FEATURES)
    return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(x @ directions + shifts), x / 10, np.ones(len(x))])


def isotonic(values: np.ndarray, means: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising step heights for means at ascending values, as points to interpolate (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, mean, count in zip(values, means, counts, strict=True):
        pools.append([value * count, mean * count, count])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    total = np.array(pools)
    return total[:, 0] / total[:, 2], total[:, 1] / total[:, 2]


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, quality, features) of the documents that `labels(doc_id, quality)` names, MOST_ROWS labels at most.

    Labels that repeat a doc_id count as one, with their mean; null labels are left out.
    """
    labels = stored(labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("double")).dropna()
                    .groupBy("doc_id").agg(F.avg("quality").alias("quality")), "labels")
    share = int(1_000_000 * min(1, MOST_ROWS / max(1, labels.count())))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                              "features": _lists(statistics(batch["text"]))})

    # About MOST_ROWS labels of 16 bytes each are broadcast, so that texts stay where they are read.
    return (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(picked), "doc_id")
            .select("doc_id", "quality", "text").mapInArrow(run, "doc_id long, quality double, features array<double>"))


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def fit(labelled: DataFrame) -> QualityModel:
    """Fit `labelled(doc_id, quality, features)`. Without rows to learn from, every score is 0.5."""
    # A few numbers for each of a bounded number of rows.
    rows = stored(labelled.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS))).repartition(16),
                  "labelled-statistics")
    width = statistics(pa.array([""])).shape[1]
    if rows.isEmpty():
        return QualityModel(np.zeros(width), np.ones(width), np.append(np.zeros(FEATURES + width), 0.5), np.zeros(1), np.full(1, 0.5))
    moments = rows.select(*[f(F.col("features")[i]) for i in range(width) for f in (F.avg, F.stddev_pop)]).first()
    mean = np.array(moments[0::2])
    scale = np.maximum(np.array(moments[1::2]), 1e-6)

    def normal_equations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            z = kernel(_matrix(batch["features"]), mean, scale)
            total = total + z.T @ np.column_stack([z, batch["quality"].to_numpy()])
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    def solve(part: DataFrame) -> np.ndarray:
        sums = sum(np.frombuffer(r["sums"]) for r in
                   part.select("features", F.col("quality").cast("double")).mapInArrow(normal_equations, "sums binary").toLocalIterator())
        sums = sums.reshape(-1, FEATURES + width + 2)
        return np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(len(sums)), sums[:, -1])

    learning, judging = rows.where("fold > 0"), rows.where("fold = 0")
    if learning.isEmpty() or judging.isEmpty():
        learning = judging = rows
    weights = solve(learning)

    def raw_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = kernel(_matrix(batch["features"]), mean, scale) @ weights
            yield pa.RecordBatch.from_pydict({"raw": np.round(np.clip(raw, -1, 2), 3), "quality": batch["quality"]})

    # Raw scores are rounded, so that at most 3,001 of them reach the driver.
    steps = (judging.select("features", F.col("quality").cast("double")).mapInArrow(raw_scores, "raw double, quality double")
             .groupBy("raw").agg(F.avg("quality").alias("mean"), F.count(F.lit(1)).alias("n")).orderBy("raw").collect())
    raw, calibrated = isotonic(*(np.array([r[k] for r in steps], float) for k in range(3)))
    return QualityModel(mean, scale, weights, raw, calibrated)


def _scores(model: QualityModel, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in slices(batches):
        yield batch, model.score(statistics(batch["text"]))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of each row of `docs(doc_id, text)`; the score is the probability of quality 1.

    A null text counts as empty, and empty texts get a score like others. Scores
    depend on texts alone, so rows that repeat get the same one. Labels without a
    document, and null labels, are not used. Other columns are ignored.
    """
    model = fit(labelled_statistics(docs, labels))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in _scores(model, batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": scores})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of `docs` with a score of `least` or more, with all their columns.

    Texts are scored where they are read and are never shuffled.
    """
    model = fit(labelled_statistics(docs, labels))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(scores for _, scores in _scores(model, [batch]))]))

    return docs.where(score("text") >= least)
