"""Token automaton, collocations and lexical search against plain versions of the same results."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopstream.llm import collocations as mining
from shopstream.llm.bpe_automaton import Labels, TextEncoder, TokenAutomaton, decode_ids, encode_texts
from shopstream.llm.filters import FILTER_BITS
from shopstream.llm.lexical_search import search

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, lang string, ids string, item int"


def merged(word, merges):
    """The tokens that are left when each merge in turn joins its pairs from the left."""
    parts = list(word)
    for left, right in merges:
        k = 0
        while k < len(parts) - 1:
            if (parts[k], parts[k + 1]) == (left, right):
                parts[k:k + 2] = [left + right]
            k += 1
    return parts


def test_automaton_has_the_path_that_merging_leaves():
    rng = random.Random(5)
    for _ in range(60):
        tokens, merges = list("abc"), []
        for _ in range(rng.randint(1, 12)):
            pair = (rng.choice(tokens), rng.choice(tokens))
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        automaton = TokenAutomaton({t: k for k, t in enumerate(tokens)}, merges)
        for _ in range(60):
            word = "".join(rng.choice("abc") for _ in range(rng.randint(0, 14)))
            assert [tokens[t] for t in automaton.encode(word)] == merged(word, merges)


def test_token_ids_equal_the_tokenizers_and_decode_to_the_text():
    rng = random.Random(7)
    parts = ["a", "th", "The", "ing", " ", "  ", "\n", "\t", "\r\n", "'s", "'ll", "<|endoftext|>", "é", "中", "😀", ".",
             "12", "_", "<", "\x1c", "\x85", " ", "　", " ", "​", "́"]
    texts = [None, "", " ", "a" * 3000, "ab" * 900, "!" * 501, " " * 700 + "x"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    library = Tokenizer.from_file(TOKENIZER)
    ids = TextEncoder(TOKENIZER).encode(pa.array(texts, pa.string())).to_pylist()
    labels = Labels(TOKENIZER)
    for text, got in zip(texts, ids, strict=True):
        assert got == library.encode(text or "", add_special_tokens=False).ids
        assert labels.decode(np.array(got, np.int64)) == (text or "")
    cut = np.array(library.encode("😀", add_special_tokens=False).ids[:1])
    assert labels.decode(cut) == library.decode(cut.tolist(), skip_special_tokens=False)


def test_encoded_rows_keep_nulls_and_repeats(spark):
    rows = [(1, "Some text", "en", "x", 1), (1, "Some text", "en", "x", 1), (None, None, None, None, None), (2, "", "", "", 0)]
    back = decode_ids(encode_texts(spark.createDataFrame(rows, DOCS), TOKENIZER), TOKENIZER)
    assert sorted((r.doc_id or 0, r.text, len(r.ids)) for r in back.collect()) == [
        (0, "", 0), (1, "Some text", 2), (1, "Some text", 2), (2, "", 0)]
    assert encode_texts(spark.createDataFrame([], DOCS), TOKENIZER).count() == 0


def plain_collocations(rows, support, top):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            counts[lang].update(" ".join(words[i:i + s]) for s in range(1, 6) for i in range(len(words) - s + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= support}
        ranked = []
        for phrase, a in frequent.items():
            words = phrase.split(" ")
            inside = any(b >= a and f" {phrase} " in f" {p} " for p, b in frequent.items() if len(p) > len(phrase))
            if len(words) > 1 and not inside:
                cuts = [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]
                score, _, left, right = min((1000 * a * n[lang] // (found[x] * found[y]), k, found[x], found[y])
                                            for k, (x, y) in enumerate(cuts))
                ranked.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shard_words", [200, 1 << 20])
def test_collocations_equal_plain_counts(spark, monkeypatch, shard_words):
    # Tiny shards have a local support of one, large ones drop most phrases at once.
    monkeypatch.setattr(mining, "SHARD_WORDS", shard_words)
    rng = random.Random(3)
    words = ["New", "york", "new", "é", "x", "the", "The", "of", "a\tb", "中文", "end.", "so,", "and\nso", "zz"]
    rows = [(k, " ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "en", "en", "de", None]), "", 0)
            for k in range(400)]
    rows += [(9, None, "en", None, None), (9, "", None, None, None), (10, "...", "xx", "", 0)] + rows[:5]
    rows += [(11, "one two three four five six " * 40, "und", "", 0)]
    got = mining.collocations(spark.createDataFrame(rows, DOCS).repartition(5), top=60, support=12)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 12, 60)


def test_candidates_are_the_frequent_phrases_however_many_shards_there_are(spark, monkeypatch):
    monkeypatch.setattr(mining, "SHARD_WORDS", 20)
    rows = [("en", f"often seen a{k} b{k} c{k}") for k in range(60)] + [("en", "rarely seen")] * 9
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(6)
    every = np.full(1 << FILTER_BITS - 6, ~np.uint64(0))
    assert mining.candidates(docs, 2, every, 10).count() == 1
    assert mining.candidates(docs, 2, every, 9).count() == 2


def test_collocations_of_no_texts(spark):
    assert mining.collocations(spark.createDataFrame([], DOCS)).collect() == []


def plain_search(docs, items, top):
    def terms(text):
        return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    held = [(doc, Counter(terms(text))) for doc, text, *_ in docs]
    held = [(doc, c) for doc, c in held if c]
    total = sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted = defaultdict(set)
    for item, text, *_ in items:
        wanted[item] |= set(terms(text))
    out = []
    for item, own in wanted.items():
        scores = []
        for doc, c in held:
            m = 50 + 50 * c.total() * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c)
            if score > 0:
                scores.append((-score, doc is not None, doc))
        out += [(item, rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return out


def test_search_equals_plain_scores(spark, monkeypatch):
    rng = random.Random(9)
    words = ["New", "york", "é", "x1", "the", "The", "of", "a-b", "中文", "end.", "\x00", "zz", "r2", "longer", "<tag>"]
    docs = [(k % 290 if k else None, " ".join(rng.choices(words, k=rng.randint(0, 40))), "", "", 0) for k in range(300)]
    docs += [(500, None, None, None, None), (501, "", "", "", 0), (502, "the " * 5000, "", "", 0)]
    items = [(k, " ".join(rng.sample(words, 4)), "clash") for k in range(12)]
    items += [(12, None, ""), (13, "...", ""), (3, "once more", ""), (None, "zz the", "")]
    tables = (spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(items, "item_id int, text string, doc_id string"))
    expected = sorted(plain_search(docs, items, 50), key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    for terms, cells in ((200_000, 4_000_000), (6, 40)):
        monkeypatch.setattr("shopstream.llm.lexical_search.TERMS", terms)
        monkeypatch.setattr("shopstream.llm.lexical_search.CELLS", cells)
        got = sorted(map(tuple, search(*tables).collect()), key=lambda row: (row[0] is None, row[0] or 0, row[1]))
        assert got == expected
    empty = spark.createDataFrame([], DOCS)
    assert search(empty, tables[1]).collect() == []
    assert search(tables[0], tables[1].where("false")).collect() == []
