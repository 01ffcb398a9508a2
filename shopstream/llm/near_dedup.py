"""Near-duplicate documents by BagMinHash signatures of their five-word shingles.

A text is a bag: a shingle's weight is how often it occurs. The similarity of
two bags is the sum of the smaller weights over the sum of the larger ones.
BagMinHash (Ertl, 2018) gives two texts an equal signature component with just
that probability: every shingle owns Poisson processes over ranges of weight, and
a component is the earliest point at a weight that the text reaches. As points
come in time order, a text's processes stop once all components are known.

Bands of the signature propose links, and the bags themselves confirm them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.filters import likely_among
from shopstream.llm.store import stored
from shopstream.llm.words import mix, shingles, slices
from shopstream.operators.components import connected_components

BANDS, ROWS = 32, 4
SIMILARITY = 0.8
#: Share of equal signature components below which a pair's bags are not compared: four deviations under SIMILARITY.
ESTIMATE = 0.65
#: Different texts in a group up to which all its pairs are compared.
WHOLE = 32
#: Texts of larger groups that each of their others is compared with first.
HUBS = 2
#: Counters that tell rare elements of bags from common ones.
COUNTERS = 1 << 22
#: Neighbouring counters that travel in one row.
COUNTERS_PER_ROW = 1 << 14
#: Bytes of text sketched at once; each takes some fifty bytes of arrays.
SKETCHED_BYTES = 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, shingle, weight) of the distinct shingles of each text, sorted by owner and shingle."""
    offsets, hashes = shingles(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    starts = np.flatnonzero(new)
    return owner[starts], hashes[starts], np.diff(np.append(starts, len(owner)))


def signatures(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int,
               size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signature of each text, one row of `size` times each; infinite without shingles."""
    # Ranges of weight (0, 1], (1, 2], (2, 4], (4, 8] ...; the last one that a weight reaches may be partly above it.
    levels = 1 + np.ceil(np.log2(weights)).astype(np.int64)
    element = np.repeat(np.arange(len(owner)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    below = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.maximum(below, 1)
    total = np.bincount(owner, weights, minlength=texts)
    result = np.full(texts * size, np.inf)
    limit = np.full(texts, np.log(size) + 6.0)
    pending = total > 0
    while pending.any():
        row = np.flatnonzero(pending[owner[element]])
        text, weight = owner[element[row]], weights[element[row]]
        until = (limit / np.maximum(total, 1))[text]
        state = mix(hashes[element[row]] + _GOLDEN * (level[row] + 1).astype(np.uint64))
        at, rate, base = np.zeros(len(row)), size * width[row], below[row]
        while len(at):
            state = mix(state + _GOLDEN)
            at = at - np.log(((state >> np.uint64(11)) + 0.5) * 2.0**-53) / rate
            on = at < until
            state, at, rate, until, text, weight, base = (x[on] for x in (state, at, rate, until, text, weight, base))
            spot = mix(state ^ _GOLDEN)
            height = base + 1 + np.floor((spot >> np.uint64(32)) * 2.0**-32 * (rate // size))
            hit = height <= weight
            np.minimum.at(result, text[hit] * size + (spot[hit] & np.uint64(0xFFFFFFFF)).astype(np.int64) % size, at[hit])
        # Few texts still lack a component; theirs are searched for longer.
        pending &= np.isinf(result.reshape(texts, size)).any(axis=1)
        limit[pending] *= 2
    return result.reshape(texts, size)


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per band of each signature."""
    parts = np.ascontiguousarray(signature).view(np.uint64).reshape(len(signature), bands, -1)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64) * _GOLDEN, (len(signature), 1))
    for k in range(parts.shape[2]):
        keys = mix(keys ^ parts[:, :, k]) + _GOLDEN
    return keys


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices([whole], size=SKETCHED_BYTES):
            n = batch.num_rows
            owner, hashes, weights = bags(batch["text"])
            signature = signatures(owner, hashes, weights, n)
            keys = band_keys(signature).view(np.int64)
            short = mix(signature.view(np.uint64)).astype(np.uint8)
            # The k-th occurrence of a shingle is an element of its own, so that plain sets compare bags.
            element = np.repeat(np.arange(len(owner)), weights)
            turn = np.arange(len(element)) - np.repeat(np.cumsum(weights) - weights, weights)
            members = (mix(hashes[element] + turn.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
            ends = np.cumsum(np.bincount(owner[element], minlength=n))
            sets = [np.sort(x).tobytes() for x in np.split(members, ends[:-1])]
            full = np.split(hashes[element], ends[:-1])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "row": batch["row"], "size": pa.array(np.diff(ends, prepend=0), pa.int64()),
                "digest": pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in full], pa.binary()),
                "keys": pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(keys.ravel())),
                "signature": pa.array([x.tobytes() for x in short], pa.binary()),
                "bag": pa.array(sets, pa.binary())})


def _likely(batches: Iterable[pa.RecordBatch], estimate: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.array([np.frombuffer(x.as_buffer(), np.uint8) for x in batch[c]]) for c in ("signature", "other"))
        if len(a):
            yield batch.select(["u", "v"]).filter(pa.array((a == b).mean(axis=1) >= estimate))


def _confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = []
        for a, b in zip(batch["bag"], batch["other"], strict=True):
            x, y = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
            if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
                alike.append(False)
                continue
            both = np.concatenate([x, y])
            both.sort()
            shared = np.count_nonzero(both[1:] == both[:-1])
            alike.append(shared >= SIMILARITY * (len(both) - shared))
        yield batch.select(["u", "v"]).filter(pa.array(alike, pa.bool_()))


def _beside(pairs: DataFrame, payload: DataFrame, column: str) -> DataFrame:
    """(u, v, column, other): the pairs with a column of both their texts."""
    # Both joins select alike, so that Spark shuffles the payload once.
    return (pairs.join(payload.select(F.col("node").alias("u"), F.col(column).alias("one")), "u")
            .join(payload.select(F.col("node").alias("v"), F.col(column).alias("other")), "v")
            .select("u", "v", F.col("one").alias(column), "other"))


def _group_members(keys: DataFrame) -> DataFrame:
    """(text, met, key, n): the texts of `keys(text, key)` in groups with several labels.

    n is the size of the group, and met the sum of these over a text's groups.
    """
    label = F.col("text.label")
    shared = (keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(label).alias("low"), F.max(label).alias("high"))
              .where("low < high").select("key", "n"))
    return (keys.join(shared, "key").groupBy("text")
            .agg(F.sum("n").alias("met"), F.collect_list(F.struct("key", "n")).alias("groups"))
            .select("text", "met", F.inline("groups")))


def _candidates(members: DataFrame) -> DataFrame:
    """(u, v), u < v: the pairs of texts to compare first, without those whose labels or sizes make that needless.

    In a group of up to WHOLE texts these are all its pairs. A larger one has two hubs: the text that meets most others
    over all groups, which is the likely origin of many copies, and one picked at random. A text meets the HUBS of them
    that it shares most groups with, so that the pairs grow no faster than the texts.
    """
    fits = F.col("n") <= WHOLE
    small = (members.where(fits).groupBy("key").agg(F.array_sort(F.collect_list("text")).alias("texts"))
             .select("texts", F.posexplode("texts").alias("at", "a"))
             .select("a", F.explode(F.expr("slice(texts, at + 2, size(texts))")).alias("b")))
    large = members.where(~fits)
    central = F.max(F.struct("met", F.xxhash64("text"), "text"))["text"]
    picked = F.min(F.struct(F.xxhash64("text"), "text"))["text"]
    hubs = large.groupBy("key").agg(F.array(central, picked).alias("hubs"))
    met = large.join(hubs, "key").groupBy("text").agg(F.flatten(F.collect_list("hubs")).alias("hubs"))
    often = F.transform(F.array_distinct("hubs"), lambda hub: F.struct(F.size(F.filter("hubs", lambda x: x == hub)), hub.alias("hub")))
    nearest = F.slice(F.sort_array(F.filter(often, lambda x: x["hub"] != F.col("text")), asc=False), 1, HUBS)
    return _comparable(small.unionByName(met.select(F.col("text").alias("a"), F.explode(nearest).alias("b")).select("a", F.col("b.hub").alias("b"))))


def _comparable(pairs: DataFrame) -> DataFrame:
    """(u, v) of the `pairs(a, b)` that could add a link between two labels."""
    return (pairs.where("a.label != b.label")
            .where(F.least("a.size", "b.size") >= SIMILARITY * F.greatest("a.size", "b.size"))
            .select(F.least("a.node", "b.node").alias("u"), F.greatest("a.node", "b.node").alias("v")).distinct())


def _mixed_groups(placed: DataFrame) -> DataFrame:
    """The rows of `placed(text, key)` in groups with several labels, with `main`, the label of most texts of the group."""
    mixed = (placed.groupBy("key", F.col("text.label").alias("label")).agg(F.count(F.lit(1)).alias("n"))
             .groupBy("key").agg(F.max(F.struct("n", "label")).alias("top"), F.sum("n").alias("n")).where("n > top.n"))
    return placed.join(mixed.select("key", F.col("top.label").alias("main")), "key")


def _flat(bag: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(sizes, elements) of a column of bags."""
    return pc.binary_length(bag).to_numpy() // 4, np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in bag])


def _place_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counters of a task that are not 0, packed: those of all bags, and those of the bags outside a main class."""
    totals = np.zeros((2, COUNTERS), np.int32)
    for batch in slices(batches, "bag", SKETCHED_BYTES):
        for total, part in zip(totals, (batch, batch.filter(batch["outside"])), strict=True):
            if part.num_rows:
                places, n = np.unique(_flat(part["bag"])[1] % COUNTERS, return_counts=True)
                total[places] += n.astype(np.int32)
    places = np.flatnonzero(totals[0])
    starts = np.flatnonzero(np.diff(places // COUNTERS_PER_ROW, prepend=-1))
    found = np.stack([places, *totals[:, places]]).astype(np.int32)
    yield pa.RecordBatch.from_pydict({
        "part": pa.array(places[starts] // COUNTERS_PER_ROW, pa.int32()),
        "counts": pa.array([x.tobytes() for x in np.split(found, starts[1:], axis=1)] if len(starts) else [], pa.binary())})


def _added_counts(rows: pa.Table) -> pa.Table:
    part = rows["part"][0].as_py()
    totals = np.zeros((2, COUNTERS_PER_ROW), np.int64)
    for row in rows["counts"]:
        places, *counts = np.frombuffer(row.as_buffer(), np.int32).reshape(3, -1)
        totals[:, places - part * COUNTERS_PER_ROW] += counts
    # Only the order of small counts matters.
    return pa.table({"part": pa.array([part], pa.int32()), "counts": pa.array([np.minimum(totals, 2**31 - 1).astype(np.int32).tobytes()], pa.binary())})


def rarest(sizes: np.ndarray, elements: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, element, rest): the rarest fifth of each bag, and one more; rest counts the elements from there on."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    elements = elements[np.lexsort((elements, counts[elements % COUNTERS], owner))]
    size = sizes[owner]
    rest = size - np.arange(len(owner)) + np.repeat(np.cumsum(sizes) - sizes, sizes)
    # The small addend keeps rounding from leaving one out.
    kept = size - rest <= np.floor(size * (1 - SIMILARITY) + 1e-6)
    return owner[kept], elements[kept], rest[kept]


def _rare_elements(bags: DataFrame) -> DataFrame:
    """(text, key, rest): the rarest elements of each of `bags(node, size, label, outside, bag)` that another bag may share.

    Two bags with a similarity of four fifths share four fifths of the larger one, so they have one of these in common.
    That holds for any order that all bags share. This one goes by counters, each of which some elements share. A link
    that is still missing has an end that is `outside`, so elements that no such bag holds, or only one bag at all, are left out.
    """
    found = (bags.select("bag", "outside").mapInArrow(_place_counts, "part int, counts binary")
             .groupBy("part").applyInArrow(_added_counts, "part int, counts binary").toArrow())
    counts = np.zeros((2, COUNTERS), np.int32)
    for part, row in zip(found["part"].to_pylist(), found["counts"], strict=True):
        counts[:, part * COUNTERS_PER_ROW:(part + 1) * COUNTERS_PER_ROW] = np.frombuffer(row.as_buffer(), np.int32).reshape(2, -1)
    shared = bags.sparkSession.sparkContext.broadcast((counts[0], (counts[0] > 1) & (counts[1] > 0)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, useful = shared.value
        for batch in slices(batches, "bag", SKETCHED_BYTES):
            owner, elements, rest = rarest(*_flat(batch["bag"]), totals)
            met = useful[elements % COUNTERS]
            owner, elements, rest = owner[met], elements[met], rest[met]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(owner)) for c in ("node", "size", "label")), pa.array(elements.view(np.int32)), pa.array(rest)],
                ["node", "size", "label", "key", "rest"])

    return (bags.mapInArrow(run, "node long, size long, label long, key int, rest long")
            .select(F.struct("node", "size", "label").alias("text"), "key", "rest"))


def _rivals(groups: DataFrame) -> DataFrame:
    """(a, b): each text outside its group's main class with every text of the group that can be similar to it.

    Where two texts first meet, in order of rarity, all that they share is still to come.
    """
    outside = groups.where("text.label != main").select("key", F.col("text").alias("b"), F.col("rest").alias("rest_b"))
    needed = (F.col("a.size") + F.col("b.size")) * SIMILARITY / (1 + SIMILARITY) - 1e-6
    return (groups.select("key", F.col("text").alias("a"), "rest").join(outside, "key")
            .where(F.least("rest", "rest_b") >= needed).select("a", "b"))


def _links(texts: DataFrame, nodes: DataFrame, estimate: float) -> DataFrame:
    """(u, v): links between the texts `texts(node)` that join all of each class, from their signatures and bags in `nodes`."""

    def among(wanted: DataFrame, column: str) -> DataFrame:
        return likely_among(nodes.select("node", column), F.xxhash64("node"), wanted.select(F.xxhash64("node").alias("key")))

    def members(pairs: DataFrame, column: str) -> DataFrame:
        return among(pairs.select(F.explode(F.array("u", "v")).alias("node")), column)

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "pairs")
        signed = stored(members(pairs, "signature"), "compared-signatures")
        likely = stored(_beside(pairs, signed, "signature").mapInArrow(lambda it: _likely(it, estimate), "u long, v long"), "likely-pairs")
        compared = stored(members(likely, "bag"), "compared-bags")
        return stored(_beside(likely, compared, "bag").mapInArrow(_confirmed, "u long, v long"), "links")

    # Most keys belong to one bag alone; these are left out before the joins. Four bytes tell bags apart here: two that
    # differ look equal once in four billion pairs.
    bag = F.hash("digest")
    shared = stored(nodes.select(bag.alias("bag"), F.explode("keys").alias("key")).groupBy("key")
                    .agg(F.min("bag").alias("low"), F.max("bag").alias("high")).where("low < high").select("key"), "shared-keys")
    keys = stored(likely_among(nodes.select("node", "size", F.explode("keys").alias("key")), F.col("key"), shared)
                  .join(texts.select("node"), "node", "left_semi")
                  .select(F.struct("node", "size", F.col("node").alias("label")).alias("text"), "key"), "band-keys")
    grouped = stored(_group_members(keys), "group-members")
    links = confirmed(_candidates(grouped))
    large = grouped.where(F.col("n") > WHOLE)
    if large.isEmpty():
        return links
    labels = connected_components(links).select("node", F.col("component").alias("label"))
    placed = stored(large.select("text.node", "text.size", "key").join(labels, "node", "left")
                    .select(F.struct("node", "size", F.coalesce("label", "node").alias("label")).alias("text"), "key"), "labelled-members")
    undecided = stored(_mixed_groups(placed).groupBy("text").agg(F.max(F.col("text.label") != F.col("main")).alias("outside"))
                       .select("text.*", "outside"), "undecided-texts")
    unclear = stored(undecided.join(among(undecided, "bag"), "node"), "undecided-bags")
    groups = stored(_mixed_groups(stored(_rare_elements(unclear), "rare-elements")), "mixed-groups")
    return links.unionByName(confirmed(_comparable(_rivals(groups))))


def near_duplicates(docs: DataFrame, estimate: float = ESTIMATE) -> DataFrame:
    """One row per row of `docs(doc_id, text)`: doc_id, class_id, class_size, kept.

    Two texts are linked when their bags of five-word shingles have a similarity
    of 0.8 or more; a class is all texts joined by links, named by its smallest
    doc_id, whose row is kept. Words are lower-cased and separated by ASCII
    white space. A text of one to four words has one shingle; texts without
    words, null included, are one class. Rows that repeat a doc_id count as
    further texts, one of which is kept; a null doc_id comes after all others.

    Texts with equal bags are handled as one. Groups of up to WHOLE different texts
    with a band in common are compared in full. In larger groups every text is first
    compared with a few hubs, which joins most copies of one origin. The texts of groups that
    still hold several classes are grouped anew by the rarest parts of their bags, and
    there each is compared with all texts of other classes. Pairs with a smaller share of equal
    signature components than `estimate` are not compared exactly; 0 compares all.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row", F.monotonically_increasing_id())
    sketches = stored(rows.mapInArrow(_sketch, "doc_id long, row long, size long, digest binary, keys array<long>, signature binary, bag binary"), "bags")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row"))
    texts = stored(sketches.groupBy("digest").agg(first.alias("f"), F.count(F.lit(1)).alias("n"))
                   .select("digest", F.col("f.row").alias("node"), F.col("f.doc_id").alias("doc_id"), "n"), "texts")
    nodes = sketches.where("size > 0").withColumnRenamed("row", "node")
    labels = connected_components(_links(texts, nodes, estimate)).select("node", F.col("component").alias("label"))
    placed = texts.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    classes = stored(placed.groupBy("label").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "node")).alias("f"), F.sum("n").alias("class_size"))
        .where("class_size > 1").select("label", F.col("f.doc_id").alias("class_id"), F.col("f.node").alias("keeper"), "class_size"),
        "classes")
    groups = stored(placed.join(classes, "label").select("digest", "class_id", "keeper", "class_size"), "grouped-texts")
    return sketches.select("doc_id", "row", "digest").join(groups, "digest", "left").select(
        "doc_id", F.when(F.col("keeper").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("row") == F.col("keeper"), F.lit(True)).alias("kept"))
