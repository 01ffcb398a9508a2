"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton's arcs are labelled with tokens, and its paths spell exactly the
texts that merging would leave: each text has one path. It starts with the single
bytes, all of which may follow each other. Every merge of `left` and `right`
then adds one gadget, in the tokenizer's order:

- the state behind `left` becomes a copy of its own without the arc `right`;
- every state that has an arc `left` gets an arc for the merged token, which ends
  in the state that `right` led to so far.

States are copies of earlier ones but for a few arcs, so only those differences
are stored; a full table of 50,000 tokens would have 2.5 billion entries. Encoding
follows arcs through a word, the longest token first, and steps back from a dead
end. As each prefix has one path too, no position is tried twice.
Decoding joins the labels of the arcs.
"""

from __future__ import annotations

import functools
import json
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shopstream.llm.words import slices

_ENCODED = "doc_id long, ids array<int>"
_DECODED = "doc_id long, ids array<int>, text string"
_START = -1


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, to the byte.

    Visible Latin-1 characters stand for themselves, all other bytes for the letters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class TokenAutomaton:
    """The automaton of `merges` over the tokens of `vocabulary` (letters to id)."""

    #: Steps between two tokens whose answers are kept; emptied when full.
    STEPS = 500_000

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]):
        size = max(vocabulary.values(), default=-1) + 1
        self.arcs = {text: token for text, token in vocabulary.items() if len(text) == 1}
        self.left, self.right, self.made = [_START] * size, [_START] * size, [-1] * size
        self.closed: dict[tuple[int, int], int] = {}
        self.steps: dict[int, bool] = {}
        for order, (left, right) in enumerate(merges):
            # A part that never results has no arc.
            if left in self.arcs and right in self.arcs and left + right not in self.arcs:
                self._add_gadget(order, self.arcs[left], self.arcs[right], left + right, vocabulary[left + right])
        self.length = [0] * size
        self.shorter = [_START] * size
        # For each beginning of a token, the longest token that it starts with.
        self.heads: dict[str, int] = {}
        for text, token in sorted(self.arcs.items()):
            self.length[token] = len(text)
            for end in range(1, len(text)):
                self.heads.setdefault(text[:end], self.heads.get(text[:end - 1], _START))
            self.shorter[token] = self.heads.get(text[:-1], _START)
            self.heads[text] = token

    def _add_gadget(self, order: int, left: int, right: int, text: str, token: int) -> None:
        # Without such a step, an earlier merge always takes one of the two away: the token never results.
        if self.has_step(left, right, order):
            self.closed[left, right] = order
            self.left[token], self.right[token], self.made[token] = left, right, order
            self.arcs[text] = token

    def has_step(self, before: int, token: int, merges: int) -> bool:
        """Whether the state behind `before` had the arc `token` after so many merges."""
        made, closed = self.made, self.closed
        while closed.get((before, token), merges) >= merges:
            if made[before] > made[token]:  # its state is a copy of the one behind its right part
                merges, before = made[before], self.right[before]
            elif made[token] >= 0:  # the arc was added wherever its left part was left then
                merges, token = made[token] + 1, self.left[token]
            else:
                return True
        return False

    def _follows(self, before: int, token: int) -> bool:
        if len(self.steps) >= self.STEPS:
            self.steps.clear()
        known = self.steps[before << 32 | token] = self.has_step(before, token, len(self.made))
        return known

    def encode(self, word: str) -> list[int]:
        """The tokens of `word`, which is written in the vocabulary's letters."""
        heads, steps = self.heads, self.steps
        path: list[int] = []
        before, at, size = _START, 0, len(word)
        while at < size:
            end = at + 3
            while (token := heads.get(word[at:end])) is None:
                end -= 1
            while end < size and (longer := heads.get(word[at:end + 1])) is not None and end - at > 2:
                token, end = longer, end + 1
            while before != _START and token != _START:
                allowed = steps.get(before << 32 | token)
                if self._follows(before, token) if allowed is None else allowed:
                    break
                token = self.shorter[token]
                while token == _START:  # a dead end: the last token was too long
                    last = path.pop()
                    at -= self.length[last]
                    token, before = self.shorter[last], path[-1] if path else _START
            path.append(token)
            at += self.length[token]
            before = token
        return path


def split_units(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(offsets, units): text i consists of units[offsets[i]:offsets[i + 1]]; null is empty.

    A unit is white space and the word behind it. The tokenizer always cuts a text between a word and the white space
    that follows, so units are encoded apart.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if bounds[0] == bounds[-1]:
        return np.zeros(len(texts) + 1, np.int64), pa.array([], pa.large_string())
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
    white = (raw == 32) | ((raw >= 9) & (raw <= 13))
    cuts = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    # Not behind other white space: U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
    last, middle, first = raw[cuts - 1], raw[cuts - 2], raw[cuts - 3]
    other = (last >= 0x1C) & (last <= 0x1F)
    other |= (middle == 0xC2) & ((last == 0x85) | (last == 0xA0))
    other |= (first == 0xE1) & (middle == 0x9A) & (last == 0x80)
    other |= (first == 0xE2) & (middle == 0x80) & ((last <= 0x8A) | np.isin(last, [0xA8, 0xA9, 0xAF]))
    other |= (first == 0xE2) & (middle == 0x81) & (last == 0x9F)
    other |= (first == 0xE3) & (middle == 0x80) & (last == 0x80)
    opens = np.zeros(len(raw) + 1, bool)
    opens[cuts[~other]] = True
    opens[bounds - bounds[0]] = True
    starts = np.flatnonzero(opens)
    units = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(raw))
    return np.searchsorted(starts, bounds - bounds[0]), units


class TextEncoder:
    """Encodes whole texts as the byte-level BPE tokenizer file at `path` says."""

    #: Distinct words whose ids are kept between batches (about 200 bytes each); emptied when full.
    REMEMBERED = 300_000
    #: Units that are cut into words by one call.
    TOGETHER = 1000

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.automaton = TokenAutomaton(model["vocab"], merges)
        tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.pre_split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.known: dict[str, bytes] = {}

    def _word_ids(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            if len(self.known) >= self.REMEMBERED:
                self.known.clear()
            ids = self.known[word] = array("i", self.automaton.encode(word)).tobytes()
        return ids

    def _odd_ids(self, unit: str) -> bytes:
        """The ids of a unit that holds names of special tokens, or stands at an end of its text."""
        found = min(((at, -len(s), s) for s in self.special if (at := unit.find(s)) >= 0), default=None)
        if found:
            at, _, name = found
            special = array("i", [self.special[name]]).tobytes()
            return self._odd_ids(unit[:at]) + special + self._odd_ids(unit[at + len(name):])
        return b"".join(self._word_ids(word) for word, _ in self.pre_split(unit))

    def _unit_ids(self, units: list[str]) -> list[bytes]:
        """The ids of each unit, as 32-bit integers."""
        ids = [b""] * len(units)
        # Units from white space to a word may stand side by side: the tokenizer cuts before each.
        plain = []
        for at, unit in enumerate(units):
            if unit[0] in " \t\n\v\f\r" and not unit[-1].isspace() and not any(name in unit for name in self.special):
                plain.append(at)
            else:
                ids[at] = self._odd_ids(unit)
        for first in range(0, len(plain), self.TOGETHER):
            group = plain[first:first + self.TOGETHER]
            ends = accumulate(len(units[at]) for at in group)
            owner, end = -1, 0
            for word, (start, _) in self.pre_split("".join(units[at] for at in group)):
                if start >= end:
                    owner, end = owner + 1, next(ends)
                ids[group[owner]] += self._word_ids(word)
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; none for a null text."""
        offsets, units = split_units(texts)
        coded = units.dictionary_encode()
        ids = self._unit_ids(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        picked, ends = _gather(flat, np.cumsum(sizes) - sizes, sizes, coded.indices.to_numpy())
        return pa.ListArray.from_arrays(pa.array(ends[offsets], pa.int32()), pa.array(picked))


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, picks: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """(joined runs data[starts[p]:starts[p] + sizes[p]] for p in picks, their offsets)."""
    lengths = sizes[picks]
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return data[np.arange(ends[-1]) + np.repeat(starts[picks] - ends[:-1], lengths)], ends


class Labels:
    """The bytes that each token of a tokenizer file stands for."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        letters = byte_letters()
        labels = [b""] * (max(tokenizer.get_vocab().values()) + 1)
        for text, token in tokenizer.get_vocab().items():
            known = all(c in letters for c in text)
            labels[token] = bytes(letters[c] for c in text) if known else text.encode()
        self.sizes = np.array([len(label) for label in labels])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(labels), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of `ids`; bytes that are no UTF-8 become U+FFFD."""
        return _gather(self.data, self.starts, self.sizes, ids)[0].tobytes().decode("utf-8", "replace")


# One of each per Python worker, so that later tasks find them built.
@functools.cache
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


@functools.cache
def _labels(path: str) -> Labels:
    return Labels(path)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids): the token ids of each row of `docs(doc_id, text)`.

    They equal those of the `tokenizers` library for the byte-level BPE file `tokenizer`, without the special tokens of
    a template; the name of a special token in a text becomes its id. A null or empty text has no ids. Rows that repeat
    stay, and other columns are ignored. All executors must be able to open the file.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], encoder.encode(batch["text"])], ["doc_id", "ids"])

    return docs.selectExpr("CAST(doc_id AS long) doc_id", "text").mapInArrow(run, _ENCODED)


def decode_ids(rows: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, text) for `rows(doc_id, ids)`; no ids, or null, give an empty text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = _labels(tokenizer)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                texts = [labels.decode(i.values.to_numpy()) if i.is_valid else "" for i in part["ids"]]
                yield part.append_column("text", pa.array(texts, pa.string()))

    return rows.select("doc_id", "ids").mapInArrow(run, _DECODED)
