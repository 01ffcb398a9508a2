"""Vectorised word handling shared by the text operators.

A word is a run of characters other than ASCII white space. Texts are handled in slices of about a megabyte, so a task's
memory does not depend on how long its texts are or how many it has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; its words take some fifty times as much memory in arrays.
SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[9:14] = 32
_LOWER = _SPACED.copy()
_LOWER[65:91] += 32


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about `size` bytes of text (one row at least).

    After each batch, Arrow's free memory goes back to the system: a Python worker runs tasks of many steps in turn.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, end - start)
            start = end
        pa.default_memory_pool().release_unused()


def plain_bytes(texts: pa.Array, lower: bool = True) -> pa.Array:
    """The texts with every ASCII white-space character as a space and A-Z lower-cased; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    if data is None or not data.size:
        return texts
    table = _LOWER if lower else _SPACED
    return pa.LargeStringArray.from_buffers(
        len(texts), offsets, pa.py_buffer(table[np.frombuffer(data, np.uint8)]), None, 0, texts.offset)


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(offsets, codes, vocabulary): text i has the words vocabulary[codes[offsets[i]:offsets[i + 1]]].

    Null texts have no words.
    """
    lists = pc.split_pattern(plain_bytes(texts, lower), " ")
    words = lists.flatten()
    counts = np.diff(lists.offsets.to_numpy())
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if not filled.all():
        owner = np.repeat(np.arange(len(counts)), counts)[filled]
        counts = np.bincount(owner, minlength=len(counts))
        words = words.filter(pa.array(filled))
    coded = words.dictionary_encode()
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    return offsets, coded.indices.to_numpy().astype(np.int64), coded.dictionary


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, hashes): the hashes of each text's runs of `size` lower-cased words, in text order.

    A text of fewer words has one shingle, of all of them; a text without
    words has none.
    """
    offsets, codes, vocabulary = split_words(texts, lower=False)
    if not len(codes):
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64)
    names = pc.utf8_lower(vocabulary).to_numpy(zero_copy_only=False).astype(object)
    word = pd.util.hash_array(names, categorize=False)[codes]
    counts = np.diff(offsets)
    length = np.minimum(size, np.repeat(counts, counts))
    position = np.arange(len(word)) - np.repeat(offsets[:-1], counts)
    starts = position + length <= np.repeat(counts, counts)
    starts &= (position == 0) | (np.repeat(counts, counts) >= size)
    total = np.zeros(len(word), np.uint64)
    for k in range(size):
        following = np.zeros(len(word), np.uint64)
        following[: max(0, len(word) - k)] = word[k:]
        following[length <= k] = 0
        total = (total ^ following) * _MULTIPLIER
        total ^= total >> np.uint64(29)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return np.concatenate([[0], np.cumsum(kept)]).astype(np.int64), mix(total[starts])
