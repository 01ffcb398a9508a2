"""Ranked search of many short items by scanning the documents, without an index.

All terms of the items form one Aho-Corasick automaton. Each term is guarded by a
space on both sides, and so are the words of a text, which makes every match a
whole word. One scan of the texts counts the terms of each document; these small
rows are kept, since the weights need counts over all documents. They are then
scored for all items at once, a block of documents at a time, and each task keeps
only the best of its documents for each item.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.store import stored
from shopstream.llm.words import slices

#: Distinct terms in one automaton, at about 500 bytes each. Items with more terms together are searched in turns.
TERMS = 200_000
#: Scores computed at once in a task, at 8 bytes each.
CELLS = 4_000_000

# Digits, letters and all bytes of other characters than ASCII belong to terms; the rest parts them.
_PLAIN = np.full(256, 32, np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _PLAIN[_first:_last + 1] = np.arange(_first, _last + 1)
_PLAIN[0x41:0x5B] += 32


def guarded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of all texts, lower-cased, with a space for each parting character and around each text."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    out = np.full(len(raw) + len(texts) + 1, 32, np.uint8)
    out[np.arange(len(raw)) + np.repeat(np.arange(1, len(texts) + 1), np.diff(bounds))] = _PLAIN[raw]
    return out, bounds + np.arange(len(texts) + 1)


def terms_of(text: str | None) -> set[str]:
    """The distinct terms of a text, each byte as one character."""
    return set(guarded(pa.array([text], pa.string()))[0].tobytes().decode("latin-1").split())


def term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """(doc_id, n, terms, counts) of each document with any term: its length in terms, and how often it holds those of
    `terms`, by their position there."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, term in enumerate(shared.value):
            automaton.add_word(f" {term} ", number)
        automaton.make_automaton()
        width = len(shared.value)
        for batch in slices(batches):
            data, offsets = guarded(batch["text"])
            opens = np.flatnonzero((data[:-1] == 32) & (data[1:] != 32))
            lengths = np.diff(np.searchsorted(opens, offsets))
            matches = np.array(list(automaton.iter(data.tobytes().decode("latin-1"))) if width else [], np.int64)
            ends, found = matches.reshape(-1, 2).T
            owner = np.searchsorted(offsets, ends - 1, side="right") - 1
            cells, counts = np.unique(owner * max(width, 1) + found, return_counts=True)
            rows = np.searchsorted(cells, np.arange(batch.num_rows + 1) * max(width, 1))
            filled = pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n": pa.array(lengths, pa.int64()),
                "terms": pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(cells % max(width, 1), pa.int32())),
                "counts": pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(counts, pa.int64()))})
            yield filled.filter(pa.array(lengths > 0))

    return docs.selectExpr("CAST(doc_id AS long) doc_id", "text").mapInArrow(
        run, "doc_id long, n long, terms array<int>, counts array<long>")


def best_documents(rows: DataFrame, items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int,
                   top: int) -> DataFrame:
    """(item, doc_id, score): of each partition of `term_counts` rows, the `top` best documents for each item.

    `items` holds the positions of each item's terms, `weights` the weight of each term.
    """
    shared = rows.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best = np.zeros((0, 3), np.int64)  # item, doc_id, score
        floor = np.ones(len(items), np.int64)
        step = max(1, CELLS // max(len(weights), len(items), 1))
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                terms, counts = part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy()
                owner = np.repeat(np.arange(part.num_rows), np.diff(part["terms"].offsets.to_numpy()))
                long = 50 + 50 * part["n"].to_numpy() * n_docs // n_terms
                values = np.zeros((len(weights), part.num_rows), np.int64)
                values[terms, owner] = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * long[owner]))
                scores = np.array([values[own].sum(axis=0) for own in items]).reshape(len(items), -1)
                item, doc = np.nonzero(scores >= floor[:, None])
                ids = part["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
                best = np.concatenate([best, np.stack([item, ids[doc], scores[item, doc]], axis=1)])
                best = best[np.lexsort((best[:, 1], -best[:, 2], best[:, 0]))]
                starts = np.searchsorted(best[:, 0], np.arange(len(items)))
                best = best[np.arange(len(best)) - starts[best[:, 0]] < top]
                full = np.flatnonzero(np.bincount(best[:, 0], minlength=len(items)) == top)
                floor[full] = best[np.searchsorted(best[:, 0], full, side="right") - 1, 2]
        ids = pa.array(best[:, 1], mask=best[:, 1] == np.iinfo(np.int64).min)
        yield pa.RecordBatch.from_arrays([pa.array(best[:, 0]), ids, pa.array(best[:, 2])], ["item", "doc_id", "score"])

    return rows.mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` documents of `docs(doc_id, text)` for each of `items(item_id, text)`.

    Terms are runs of digits, letters and characters beyond ASCII, with A to Z
    lower-cased. With N documents that have terms, L terms in all of them, and
    df documents that hold a term, its weight is floor(1000 ln((2N + 2) / (2df + 1))).
    A document of n terms that holds it tf times adds weight * (10^9 tf div
    (1000 tf + 20 m)), where m = 50 + (50 n N) div L. All divisions round down.

    Only scores above 0 are ranked, equal ones by ascending doc_id, a null
    first. Rows of one item_id, or without any, make one item together; items
    without terms have no documents. Rows that repeat a document are ranked each.
    Other columns are ignored. The items are the queries: their terms are read by
    the driver, `TERMS` at a time.
    """
    spark = docs.sparkSession
    found = None
    for ids, terms in _blocks(items):
        place = {term: k for k, term in enumerate(sorted(set().union(*terms)))}
        rows = stored(term_counts(docs, list(place)), "term-counts")
        n_docs, n_terms = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
        held = np.zeros(len(place), np.int64)
        for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held], np.int64)
        places = [np.array([place[term] for term in own]) for own in terms]
        best = best_documents(rows, places, weights, n_docs, n_terms, top)
        names = spark.createDataFrame(list(enumerate(ids)), "item long, item_id " + items.schema["item_id"].dataType.simpleString())
        ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
        best = (best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
                .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
        found = best if found is None else found.unionByName(best)
    return found if found is not None else _no_documents(spark, items)


def _no_documents(spark: SparkSession, items: DataFrame) -> DataFrame:
    kind = items.schema["item_id"].dataType.simpleString()
    return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[set[str]]]]:
    """The items with terms, in blocks of up to TERMS terms (one item at least): (ids, terms of each)."""
    rows = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    ids, terms, size = [], [], 0
    for item, text in rows.orderBy("item_id").toLocalIterator():
        own = terms_of(text)
        if ids and size + len(own) > TERMS:
            yield ids, terms
            ids, terms, size = [], [], 0
        if own:
            ids.append(item)
            terms.append(own)
            size += len(own)
    if ids:
        yield ids, terms
