"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass decides blocks by
their share of common words, length and share of linked text; the second gives
short or unclear blocks the label of the nearest decided ones. Where the common words
don't fit a text's language, length and linked text decide alone. Menus, adverts and the
like that the markup itself names are left out from the start, and if the page
marks its article, only blocks inside it are considered, by the same rules.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.quality import COMMON_WORDS
from shopstream.llm.words import slices

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|math|iframe|object|select|textarea|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+(?:>|\Z)|[^>]*(?:>|\Z))""", re.I | re.S)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q ruby s samp "
                   "small source span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset("head nav footer aside form menu dialog".split())
#: Words in a class, id or role that name something other than the article.
NAMED = re.compile(
    r"\b(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notice|alert|newsletter|"
    r"subscribe|popup|modal|sidebar|nav(?:bar|igation)?|menu|breadcrumbs?|footer|masthead|site-header|page-header|"
    r"contentinfo|complementary|comments?|disqus|repl(?:y|ies)|social|share|sharing|related|recommended|widget|login|"
    r"search|pagination|pager)\b", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
MAIN = re.compile(r"""\brole\s*=\s*["']?main\b|\bitemprop\s*=\s*["']?articleBody\b""", re.I)
COMMON = frozenset(COMMON_WORDS)
LETTERS = re.compile(r"[^\W\d_]+")
#: Letters of the script that the common words are written in.
LATIN = re.compile(r"[A-Za-z\u00c0-\u024f]+")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Characters from which a block is long enough to be judged by its words.
LONG = 70


@dataclass
class Block:
    text: str
    linked: float
    inside: bool
    heading: bool

    def common(self) -> float | None:
        """Share of common words; None if the text is short, mostly linked or mostly in another script."""
        if len(self.text) < LONG or self.linked > 0.5:
            return None
        words = LETTERS.findall(self.text.lower())
        if 2 * sum(map(len, LATIN.findall(self.text))) < sum(map(len, words)):
            return None
        return sum(w in COMMON for w in words) / max(len(words), 1)

    def verdict(self, common: float | None) -> bool | None:
        """True: main text; False: other; None: too short or unclear to tell. `common` is None where no common words fit."""
        if self.linked > 0.5:
            return None if self.heading else False
        if len(self.text) < LONG:
            return None
        if common is None or common >= 0.2:
            return True
        return False if len(self.text) >= 2 * LONG and common < 0.05 else None


def verdicts_of(found: list[Block]) -> list[bool | None]:
    """The first pass over a page's blocks."""
    shares = [b.common() for b in found]
    sizes = [(len(b.text), share) for b, share in zip(found, shares, strict=True) if share is not None]
    # Of a page in a language of the common words, a good part of the long blocks has many of them.
    fits = 4 * sum(n for n, share in sizes if share >= 0.2) >= sum(n for n, _ in sizes)
    return [b.verdict(share if fits else None) for b, share in zip(found, shares, strict=True)]


def blocks(page: str) -> list[Block]:
    """The blocks of a page outside its skipped elements, in page order."""
    found: list[Block] = []
    parts: list[str] = []
    linked, at = 0, 0
    # Open elements: (tag, skipped, inside the article, link).
    stack: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked / len(text), stack[-1][2], any(x[0] in HEADINGS for x in stack)))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1][1]:
            parts.append(text)
            linked += len(text) if stack[-1][3] else 0

    for m in MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
            while len(stack) > 1 and (stack[-1][0] in INLINE or stack[-1][0] == "p"):
                stack.pop()  # a new block ends open paragraphs and whatever they left open
        elif tag == "br":
            add(" ")
        if m[2]:
            if any(x[0] == tag for x in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            _, skipped, inside, link = stack[-1]
            if tag == "body":
                skipped = False
            names = " ".join(NAMES.findall(m[4])).replace("_", " ")
            inside = inside or tag in ("article", "main") or bool(MAIN.search(m[4]))
            skipped = (skipped or tag in SKIPPED or tag == "header" and not inside
                       or tag not in ("html", "body", "article", "main") and bool(NAMED.search(names)))
            stack.append((tag, skipped, inside, link or tag == "a"))
    add(page[at:])
    close()
    return found


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks separated by an empty line."""
    found = blocks(page or "")
    if any(b.inside for b in found):
        found = [b for b in found if b.inside]
    verdicts = verdicts_of(found)
    decided = [i for i, v in enumerate(verdicts) if v is not None]
    kept, k = [], 0
    for i, (block, verdict) in enumerate(zip(found, verdicts, strict=True)):
        if verdict is None:
            while k < len(decided) and decided[k] < i:
                k += 1
            near = [decided[j] for j in (k - 1, k) if 0 <= j < len(decided)]
            if block.inside and any(verdicts):
                # In a marked article, what stands beside main text on either side belongs to it.
                verdict = any(verdicts[j] for j in near)
            elif block.inside or not near:
                verdict = block.inside
            else:
                least = min(abs(j - i) for j in near)
                verdict = any(verdicts[j] for j in near if abs(j - i) == least)
        if verdict:
            kept.append(block.text)
    return "\n\n".join(kept)


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of each row of `pages(page_id, url, html)`.

    The text is empty for a null or empty page and for one without main text;
    n_chars counts its characters (code points). Character references are decoded,
    and white space within a block becomes one space. Nothing is shuffled.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
