"""License notices inside documents, with DataFrame functions only.

Notices and documents are cut into overlapping windows of five-word shingles whose
length fits the notice, a notice at every offset. A window's MinHashes are its bands,
of one hash each, so that any equal one retrieves the notice: two windows that share
four fifths of their shingles meet with probability 1 - 0.2 ** 3, over 99 in 100, in
each of the windows that a notice spans, and equal windows always meet. What is
retrieved is verified by exact containment of the notice's shingles, among them one
with each phrase that tells the license from its relatives.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.quality import COMMON_WORDS
from shopstream.llm.store import stored

WORD = r"[\p{L}\p{N}]+"
SHINGLE_WORDS = 5
CONTAINMENT = 0.8
WINDOWS = (1, 2, 4, 8)
BANDS = 3

_GNU = (("GPL", "General", ("1", "2", "3")), ("LGPL", "Library General", ("2",)), ("LGPL", "Lesser General", ("2.1", "3")),
        ("AGPL", "Affero General", ("3",)))
_CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))


def _gnu_notices() -> list[tuple[str, str]]:
    found = []
    for code, title, versions in _GNU:
        for v in versions:
            name = f"{code}-{v}" if "." in v else f"{code}-{v}.0"
            # The license's own title and most short notices, then the standard header of source files.
            found.append((name, f"GNU {title} Public License version {v}"))
            found.append((name, f"you can redistribute it and/or modify it under the terms of the [GNU {title}] Public License as "
                                f"published by the Free Software Foundation, either [version {v} of] the License"))
    return found


def _creative_commons_notices() -> list[tuple[str, str]]:
    return [(f"CC-{code}-{v}", text) for code, title in _CREATIVE_COMMONS for v in ("2.0", "2.5", "3.0", "4.0")
            for text in (f"Creative Commons {title} {v}", f"licensed under CC {code} {v}")]


#: Usual notices of common licenses, and the titles or first sentences of their full texts. Phrases in brackets, of up to
#: five words, must be there; notices of up to eight words must be there as a whole.
NOTICES = (
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("Artistic-2.0", "The Artistic License 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    *_creative_commons_notices(),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-1.0", "Eclipse Public License v 1.0"),
    ("EPL-1.0", "Eclipse Public License version 1.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("EPL-2.0", "Eclipse Public License v 2.0"),
    ("EPL-2.0", "Eclipse Public License version 2.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    *_gnu_notices(),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the [above copyright notice] and this permission notice appear in all copies"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, [v. 2.0]"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software"),
)


def _telling(notice: str) -> list[str]:
    """For each phrase in brackets, the passage of the notice whose shingles are all those with the phrase."""
    found = []
    for m in re.finditer(r"\[(.*?)\]", notice):
        before, phrase, after = (re.findall(r"[^\W_]+", x) for x in (notice[:m.start()], m[1], notice[m.end():]))
        room = SHINGLE_WORDS - len(phrase)
        found.append(" ".join([*before[len(before) - min(room, len(before)):], *phrase, *after[:room]]))
    return found


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _shingles(text: Column) -> Column:
    # The one-element array binds the words to a name, so that they are split once and not per shingle.
    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1)
        return F.when(F.size(words) >= SHINGLE_WORDS,
                      F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))
                      ).otherwise(F.array().cast("array<long>"))

    return F.transform(F.array(_words(text)), hashes)[0]


def _key(window: Column, length: int, band: int) -> Column:
    return F.xxhash64(F.array_min(F.transform(window, lambda s: F.xxhash64(s, F.lit(band)))), F.lit(length), F.lit(band))


def _starts(shingles: Column, length: int, step: int) -> Column:
    return F.when(F.size(shingles) >= length, F.sequence(F.lit(1), F.size(shingles) - length + 1, F.lit(step))
                  ).otherwise(F.array().cast("array<int>"))


def _keys(shingles: Column, length: int, band: int) -> Column:
    """The keys of all windows of one length, in one band."""
    return F.transform(_starts(shingles, length, 1), lambda i: _key(F.slice(shingles, i, length), length, band))


def _anchors(notices: list[list[str]]) -> list[str]:
    """A few words of which each text with a notice has one."""
    # A notice of up to four shingles is only found whole, so any one of its words will do.
    left = [set(part) for words in notices for part in (
        [words] if len(words) < SHINGLE_WORDS + 4 else
        [words[i:i + SHINGLE_WORDS] for i in range(len(words) - SHINGLE_WORDS + 1)])]
    chosen = []
    while left:
        words = sorted({w for shingle in left for w in shingle})
        best = max(words, key=lambda w: (w not in COMMON_WORDS and len(w) > 3, sum(w in s for s in left)))
        chosen.append(best)
        left = [s for s in left if best not in s]
    return chosen


def license_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """(doc_id, license, containment) for each license with a notice in a row of `docs(doc_id, text)`.

    Containment is the largest share of a notice's distinct shingles found together
    in the text, 0.8 at least, with every phrase that the notice has in brackets. Case and punctuation do not count. Notices of fewer
    than five words, and texts that are null or shorter, match nothing. `notices` is a
    short configured list of (license, text) that becomes part of the query. Rows that
    repeat a doc_id count as one document.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, *n, _telling(n[1])) for i, n in enumerate(notices)],
                                  "notice int, license string, text string, telling array<string>")
    known = known.select("notice", "license", _words(F.col("text")).alias("words"), _shingles(F.col("text")).alias("all"),
                         F.transform("telling", _shingles).alias("telling"))
    known = stored(known.where(F.size("all") > 0), "notice-shingles")
    fits = [(F.size("all") >= 4 * w if w > 1 else F.lit(True)) & (F.size("all") < 8 * w if w < WINDOWS[-1] else F.lit(True))
            for w in WINDOWS]
    keys = [F.when(fit, _keys(F.col("all"), w, b))
            for w, fit in zip(WINDOWS, fits, strict=True) for b in range(BANDS)]
    present = F.flatten(F.array_compact(F.array(*keys)))
    windows = stored(known.select("notice", "license", "telling", F.array_distinct("all").alias("whole"), F.explode(F.array_distinct(present)).alias("key")),
                     "notice-windows")
    literals = [r["key"] for r in windows.select("key").distinct().collect()]
    parts = [r["words"] for r in known.select("words").collect()]
    shingles = [r["s"] for r in known.select(F.explode("all").alias("s")).distinct().collect()]
    if not literals:
        return docs.select(F.col("doc_id").cast("long"), F.lit("").alias("license"), F.lit(0.0).alias("containment")).limit(0)
    longest = max(map(len, parts))

    # A text with a notice has one of these words, and a window that meets one of a notice's windows has their least shingle
    # in common with it, so no match is lost here. Few texts are left whose windows need keys.
    text, some = F.lower("text"), F.lit(False)
    for word in _anchors(parts):
        some = some | text.contains(word)
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").where(some)
                   .select("doc_id", _shingles(F.col("text")).alias("found"))
                   .where(F.arrays_overlap("found", F.lit(shingles))), "text-shingles")

    def hits(length: int, band: int) -> Column:
        places = _starts(F.col("found"), length, max(1, length // 2))
        near = F.filter(places, lambda i: _key(F.slice("found", i, length), length, band).isin(literals))
        return F.transform(near, lambda i: F.struct(
            _key(F.slice("found", i, length), length, band).alias("key"),
            F.slice("found", F.greatest(F.lit(1), i - 2 * longest), F.lit(4 * longest)).alias("near")))

    met = texts.select("doc_id", F.explode(F.flatten(F.array(*[hits(w, b) for w in WINDOWS for b in range(BANDS)]))).alias("hit"))
    shared = F.size(F.array_intersect("whole", "hit.near")) / F.size("whole")
    told = F.forall("telling", lambda phrase: F.arrays_overlap(phrase, F.col("hit.near")))
    return (met.join(F.broadcast(windows), F.col("hit.key") == F.col("key")).where(told)
            .select("doc_id", "license", shared.alias("containment")).where(F.col("containment") >= CONTAINMENT)
            .groupBy("doc_id", "license").agg(F.max("containment").alias("containment")))
