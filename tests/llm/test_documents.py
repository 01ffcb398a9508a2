"""Document operators on small tables with odd rows: nulls, empty texts, repeats, clashing columns."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shopstream.llm import context_tree, decontaminate, exact_dedup, licenses, mixing, near_dedup, quality, store, token_files, words

WORDS = [f"{a}{b}" for a in ("ba", "co", "du", "fe", "gi", "ho", "ju") for b in ("lan", "mer", "nis", "por", "ques", "tra")]


def text(seed: int, n: int = 80) -> str:
    """Invented words, made up for the tests."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    base = text(1)
    near = base.split()
    near[40] = "other"
    rows = [(1, base), (2, base.upper()), (3, " ".join(near)), (4, text(2)), (5, None), (6, ""), (7, " \n"),
            (8, "one two"), (9, "One  two"), (10, text(3, 6000)), (11, text(4)), (11, text(4)), (None, text(5))]
    # Other columns, here with names that operators use themselves, are ignored.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, row int")


def test_equal_texts_keep_the_largest_id(docs):
    got = {(r.doc_id, r.text_sha256): r for r in exact_dedup.exact_duplicates(docs, counters=2).collect()}
    digest = hashlib.sha256(text(1).encode()).hexdigest()
    assert (got[1, digest].keep_id, got[1, digest].group_size, got[1, digest].kept) == (2, 2, False)
    empty = hashlib.sha256(b"").hexdigest()
    assert got[5, empty].keep_id == 6 and got[6, empty].kept
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    # The first text is frequent enough to be handled apart; ids repeat and are null.
    rows = [(n % 7 or None, "Frequent") for n in range(300)] + [(n // 3, f"text {n // 3}") for n in range(90)] + [(None, "x"), (None, "X")]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), counters=8).toPandas()
    groups = got.groupby("text_sha256")
    assert len(got) == len(rows) and (groups["kept"].sum() == 1).all() and (groups["group_size"].first() == groups.size()).all()
    kept = got[got["kept"]].set_index("text_sha256").sort_index()
    assert (kept["doc_id"].fillna(-1) == groups["doc_id"].max().fillna(-1)).all()


def test_near_copies_share_a_class(docs):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect() if r.doc_id != 11}
    assert {got[i].class_id for i in (1, 2, 3)} == {1} and {got[i].class_id for i in (5, 6, 7)} == {5}
    assert got[9].class_id == 8 and got[4].class_id == 4 and got[None].kept
    assert sum(r.kept for r in near_dedup.near_duplicates(docs).where("doc_id = 11").collect()) == 1
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    owner = np.repeat([0, 1], 50)
    hashes = np.tile(np.arange(50, dtype=np.uint64), 2)
    weights = np.concatenate([np.full(50, 6), np.full(50, 3)])
    a, b = near_dedup.signatures(owner, hashes, weights, 2, size=4096)
    assert abs((a == b).mean() - 0.5) < 0.04


def test_contained_items_are_found(spark, docs):
    quote = text(3, 6000).split()[3000:3030]
    quote[3] = "changed"
    items = spark.createDataFrame([(1, " ".join(quote)), (2, text(99, 30)), (3, None), (4, "one TWO"), (5, "")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.contaminations(docs, items).collect()}
    assert got == {(10, 1), (8, 4), (9, 4)}
    rows = [(n, f"{text(n)} {end} {text(n + 50)}") for n, end in enumerate(["Blue  moon rising", "blue rising moon", "blue moon", "moon"])]
    short = spark.createDataFrame([(1, "blue moon"), (2, "BLUE moon rising"), (3, "moon"), (3, "moon"), (4, "sun")], items.schema)
    found = decontaminate.contaminations(spark.createDataFrame(rows, "doc_id long, text string"), short).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (0, 2), (0, 3), (1, 3), (2, 1), (2, 3), (3, 3)]
    assert decontaminate.contaminations(docs, items.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, ("b", "a", None)[i % 3], text(i, 5 + i % 40)) for i in range(600)] + [(600, "a", None), (601, "z", "")]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).toPandas()
    assert (got["taken"] <= 3 * got["size"]).all()
    sums = got.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(sums["taken"] - sums["target"]) <= 0.01 * sums["target"]).all()
    assert sums["target"].sum() == pytest.approx(got["size"].sum())


def test_targets_stop_at_the_limit():
    assert mixing.share_targets([100, 10, 90], [1, 2, 3], 3) == pytest.approx([42.5, 30, 127.5])


def test_token_files_round_trip(spark, docs, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer, 2, shards=3)
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    encode = token_files.WordEncoder(tokenizer).tokenizer.encode
    want = Counter()
    for r in docs.collect():
        ids = np.array([*encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        want[r.doc_id, len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:k]) for k in range(len(got))]
    assert [r.doc_id or 0 for r in got] == sorted(r.doc_id or 0 for r in got)


def test_frequent_words_stay_known(monkeypatch):
    monkeypatch.setattr(token_files.WordEncoder, "REMEMBERED", 60)
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    learned, learn = Counter(), encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda new: (learned.update(new), learn(new)))
    for n in range(12):
        texts = [f"Often, \x01 don't {' '.join(f'rare{n}x{k}' for k in range(20))}", None, "OFTEN\u00c9 often,"]
        offsets, ids = encoder.encode(pa.array(texts))
        want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)] == want
    assert learned["often,"] == learned["don't"] == 1 and len(encoder.known) <= 60


def test_similar_bags_share_a_rare_element():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 5, near_dedup.COUNTERS)
    for size in (1, 4, 5, 9, 50):
        base = rng.choice(2**32, 2 * size, replace=False).astype(np.uint32)
        shared = size - size // 9
        a, b = base[:size], np.concatenate([base[:shared], base[size:2 * size - shared]])
        owner, elements, rest = near_dedup.rarest(np.array([size, size]), np.concatenate([a, b]), counts)
        mine, other = ({e: r for e, r in zip(elements[owner == k], rest[owner == k], strict=True)} for k in (0, 1))
        assert len(mine) == size // 5 + 1
        # All that two bags share still lies ahead where they first meet.
        assert max(min(mine[e], other[e]) for e in mine.keys() & other.keys()) >= shared


def test_packed_values_round_trip():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**63, 20_000, dtype=np.uint64) * 2 >> rng.integers(0, 64, 20_000, dtype=np.uint64)
    offsets = np.array([0, 0, 1, 9000, 20_000])
    words, cuts, blocks = token_files.pack(values, offsets)
    assert (token_files.unpack(words) == values).all()
    start = cuts[3] + blocks[3][1]
    assert (token_files.unpack(words[start:]) == values[9000 + token_files.BLOCK:]).all()


def test_quality_separates_unseen_texts(spark):
    rows = [(i, text(i, 60) if i % 2 else " ".join([text(i, 2)] * 30), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    odd = spark.createDataFrame([(1000, None, None), (1001, "", None)], table.schema)
    scores = quality.quality_scores(table.unionByName(odd), table.where("doc_id < 300").select("doc_id", "quality"))
    got = {r.doc_id: r.score for r in scores.collect()}
    assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == i % 2 for i in range(300, 400)]) > 0.95
    assert quality.quality_scores(table.limit(0), table).count() == 0
    # Without labels nothing is known, and nothing is rejected.
    assert {r.score for r in quality.quality_scores(odd, table.limit(0)).collect()} == {0.5}
    assert quality.good_documents(odd, table.limit(0)).count() == 2


def test_scores_count_tokens_and_form_a_distribution(spark, docs):
    got = context_tree.corpus_scores(docs, docs["doc_id"] != 4).collect()
    held = next(r for r in got if r.doc_id == 4)
    assert (held.n_tokens, held.n_known, held.learned) == (81, 81, False) and held.score < 0
    assert len(got) == docs.count()
    # All bytes that can follow one context: their probabilities add up to 1.
    context = np.uint64(int.from_bytes(b"abcdefg", "big") << 8)
    counts = np.random.default_rng(1).integers(0, 5, 256).astype(float)
    found, _ = context_tree.weigh(context | np.arange(256, dtype=np.uint64), counts)
    assert found.prod(axis=1).sum() == pytest.approx(1)


def test_license_notices(spark):
    rows = [(1, f"{text(1)}\nReleased under the MIT License. {text(2)}"), (2, text(3)), (3, None), (4, "the license"),
            (5, "LICENSED UNDER THE APACHE LICENSE\n version 2.0")]
    got = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "MIT"), (5, "Apache-2.0")}


def test_large_group_of_near_copies_is_one_class(spark):
    # Each copy changes other words of one original, so that copies resemble the original more than each other.
    words = [f"w{k}" for k in range(400)]
    copies = []
    for n in range(120):
        changed = list(words)
        for k in range(8):
            changed[(n * 37 + k * 53) % 400] = f"x{n}-{k}"
        copies.append((n + 1, " ".join(changed)))
    others = [(1000 + n, " ".join(f"o{n}-{k}" for k in range(60))) for n in range(5)]
    docs = spark.createDataFrame([(0, " ".join(words)), *copies, *others], "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_dedup.near_duplicates(docs).collect()}
    assert {got[n] for n in range(121)} == {(0, 121)}
    assert all(got[n] == (n, 1) for n, _ in others)


def test_near_copies_are_found_among_many_texts_of_one_form(spark):
    # All texts share three quarters of their words, which alone makes no two of them near copies.
    form, rows = [f"w{k}" for k in range(150)], []
    for n in range(1000):
        own = [f"o{n}-{k}" for k in range(45)]
        rows.append((n, " ".join(form + own)))
        if n % 20 == 0:
            rows.append((1000 + n, " ".join([*form, *own[:-1], "changed"])))
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_dedup.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: (i % 1000, 2 if i % 20 == 0 else 1) for i, _ in rows}


def test_texts_of_large_groups_are_compared_with_two_hubs_each(spark):
    # 300 texts, each in 16 of 32 groups of 150.
    rows = [((n, 100, n), 16 * 150, key, 150) for n in range(300) for key in range(32) if (n * 7 + key * 13) % 32 < 16]
    members = spark.createDataFrame(rows, "text struct<node long, size long, label long>, met long, key long, n long")
    pairs = near_dedup._candidates(members).collect()
    assert {n for pair in pairs for n in pair} == set(range(300)) and len(pairs) <= 2 * 300


def test_rare_elements_that_no_other_text_shares_are_left_out(spark):
    bags = {1: [100, *range(9)], 2: [200, *range(9)], 3: [300, *range(10, 19)], 4: [400, *range(10, 19)]}
    rows = [(n, 10, n, n < 3, np.array(bag, np.uint32).tobytes()) for n, bag in bags.items()]
    table = spark.createDataFrame(rows, "node long, size long, label long, outside boolean, bag binary")
    # The third and the fourth belong to main classes, so only what they share with the others would count.
    assert sorted((r.text.node, r.key) for r in near_dedup._rare_elements(table).collect()) == [(1, 0), (1, 1), (2, 0), (2, 1)]


def test_word_order_tells_in_scores(spark):
    phrase = WORDS[:12]
    rows = [(n, " ".join(phrase * 5)) for n in range(20)] + [(100, " ".join(phrase * 3)), (101, " ".join(phrase[::-1] * 3))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in context_tree.corpus_scores(table, table["doc_id"] < 100).collect()}
    assert got[100].base_score == pytest.approx(got[101].base_score)
    assert got[100].score > 0.5 * got[101].score and got[100].bytes == len(rows[-1][1]) + 2


def test_only_texts_that_share_words_with_a_notice_are_searched_for_licenses(spark, monkeypatch):
    tables = {}

    def kept(df, name):
        tables[name] = store.stored(df, name)
        return tables[name]

    monkeypatch.setattr(licenses, "stored", kept)
    rows = [(1, "This tool was released under the MIT License in spring"), (2, "a license of another kind, released by mozilla and apache")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "MIT")]
    assert [r.doc_id for r in tables["text-shingles"].collect()] == [1]


def test_sliced_batches_give_free_memory_back(monkeypatch):
    class Pool:
        released = 0

        def release_unused(self):
            self.released += 1

    pool = Pool()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    batch = pa.RecordBatch.from_pydict({"text": ["one", "two", None]})
    assert [b.num_rows for b in words.slices([batch, batch], size=3)] == [1, 2, 1, 2]
    assert pool.released == 2


def test_licenses_are_told_from_their_relatives(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
              "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    notices = {
        "GPL-2.0": header.format("General", "2"), "GPL-3.0": header.format("General", "3"), "LGPL-3.0": header.format("Lesser General", "3"),
        "LGPL-2.1": header.format("Lesser General", "2.1"), "AGPL-3.0": header.format("Affero General", "3"),
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "EPL-2.0": "made available under the terms of the Eclipse Public License v2.0",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
               "provided that the above copyright notice and this permission notice appear in all copies."}
    rows = [(i, f"{text(i)} {notice} {text(i + 50)}") for i, notice in enumerate(notices.values())]
    rows.append((100, "licensed under the GNU General Public License, version 2"))
    got = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [*enumerate(notices), (100, "GPL-2.0")]


def test_only_keys_and_bags_of_possible_copies_are_joined(spark, monkeypatch):
    tables = {}

    def kept(df, name):
        tables[name] = store.stored(df, name)
        return tables[name]

    monkeypatch.setattr(near_dedup, "stored", kept)
    changed = text(50, 300).split()
    changed[150] = "other"
    rows = [(n, text(n, 300)) for n in range(51)] + [(51, " ".join(changed))]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("class_size > 1").collect()
    assert {(r.doc_id, r.class_id) for r in got} == {(50, 50), (51, 50)}
    assert tables["band-keys"].select("text.node").distinct().count() == 2


def test_grams_are_counted_over_slices():
    batch = pa.RecordBatch.from_pydict({"text": ["same text"] * 5, "learned": [True] * 4 + [False]})
    counts = pa.Table.from_batches(context_tree._gram_counts(batch.slice(k, 1) for k in range(5))).to_pydict()
    assert len(counts["gram"]) == len(set(counts["gram"])) == 11 and set(counts["n"]) == {4}
