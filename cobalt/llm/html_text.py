"""Main text of web pages, found by how text is spread over the page's lines.

Markup is stripped and each block element becomes one line. Text lengths are summed over a sliding window of
lines: the sums surge where an article begins and dive where it ends. Elements of page furniture
are dropped: menus, headers, footers, comments leave a gap of empty lines behind, so the sums always dive
there; sidebars, notices, adverts and forms, which may stand amid an article, leave none. Every stretch between
a surge and a dive is kept; on a page where no stretch is dense enough, the one with the most text. Menus and imprints can
also touch the text, in elements without any name. So a stretch begins at its first long line, with what leads up to it, and ends
at its last, with what follows, but no further than the next short line that is a link or no sentence.

An element is also furniture for its class, id or role, unless all dense text of the page stands in it. Names with
other uses, as ``related`` or ``header``, count only where the element looks like furniture: much of it is links, or it
has neither a dense line nor a main heading. Elements within a line, as links and emphasis, are never furniture. Headings are never judged by name, nor sections by id, which often repeats a heading.

Text that the page marks as an article weighs more. As teasers and reader posts may be marked so too, the heaviest
stretch tells whether the main text is the marked or the unmarked one; the other kind must come close to its weight.

Defined results: a NULL or empty page, and a page without text, give the empty string; unclosed and
stray tags are tolerated; repeated rows give repeated results.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobalt.llm.tables import col, read_corpus

# Lines summed together; also the number of empty lines that furniture leaves behind.
WINDOW = 3
# A window with this many characters starts a stretch of main text.
SURGE_CHARS = 80
# How much more a character in a marked article weighs.
ARTICLE_WEIGHT = 2
# Marked text beside unmarked main text, or the reverse, is kept from this share of the heaviest stretch's weight.
OTHER_SHARE = 0.5

# One comment, element whose content is no markup, declaration, or tag with its name and attributes.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe|object|title)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>"
    r".*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S | re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr img".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav header footer aside form button menu dialog head".split())
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|header|menu|modal|nav\w*|newsletter|"
    r"notice|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# Names that main text has as well.
_AMBIGUOUS_NAMES = re.compile(r"(?:^|(?<=[\s_-]))(?:banner|header|menu|notice|related|share|sharing|social|widget)(?=$|[\s_-])", re.I)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A line with this share of its text in links is an entry of a menu.
ENTRY_LINK_SHARE = 0.8
_SENTENCE_ENDS = frozenset(".!?:;,\u2026\u3002\uff01\uff1f\"'\u201d\u2019\u00bb)")
# An element with this share of its text in links looks like furniture.
LINK_SHARE = 0.3
# Furniture that stands around an article rather than in it.
_AROUND = re.compile(r"\b(?:nav\w*|menu|header|footer|comments?|related|breadcrumbs?)\b", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_CLASSES = re.compile(_NAMES.pattern.replace("class|id|role", "class|role"), re.I)
_WHITE_SPACE = re.compile(r"\s+")


def page_lines(page: str) -> tuple[list[str], list[bool], list[bool]]:
    """One entry per block of text, empty ones for gaps; whether each lies in the marked article; whether each looks like an entry of a menu.

    Such an entry is short, no heading, and a link or no sentence.
    """
    lines: list[str] = []
    inside: list[bool] = []
    entries: list[bool] = []
    parts: list[str] = []
    open_tags: list[tuple[str, bool, bool, tuple | None]] = []  # name, starts furniture, starts the article, judged by name
    judged: list[tuple[int, int, bool, bool, bool]] = []  # first line, line after the last, name is certain, looks like furniture, leaves a gap
    furniture = article = at = linked = headings = linked_before = 0
    in_link = False

    def flush(heading: bool = False) -> None:
        nonlocal linked_before
        text = _WHITE_SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            lines.append(text)
            inside.append(article > 0)
            links = linked - linked_before >= len(text) * ENTRY_LINK_SHARE
            entries.append(len(text) < SURGE_CHARS and not heading and not article and (links or text[-1] not in _SENTENCE_ENDS))
        linked_before = linked

    def gap() -> None:
        flush()
        lines.extend([""] * WINDOW)
        inside.extend([False] * WINDOW)
        entries.extend([False] * WINDOW)

    def judge(first: int, certain: bool, around: bool, links: int, heads: int) -> None:
        own = lines[first:]
        looks = linked - links >= LINK_SHARE * sum(map(len, own)) or headings == heads and max(map(len, own), default=0) < SURGE_CHARS
        judged.append((first, len(lines), certain, looks, around))

    for found in _MARKUP.finditer(page):
        if not furniture:
            parts.append(page[at:found.start()])
            linked += in_link * len(parts[-1].strip())
        at = found.end()
        name = (found[3] or "").lower()
        if name == "a":
            in_link = not found[2]
        if not name or name in _INLINE:
            continue
        flush(bool(found[2]) and name in _HEADINGS)
        if name in _VOID:
            continue
        if not found[2]:
            headings += name in ("h1", "h2") and not furniture
            names = "" if name in _HEADINGS else " ".join(map("".join, (_CLASSES if name == "section" else _NAMES).findall(found[4])))
            by_name = name not in ("html", "body", "main", "article") and bool(_FURNITURE_NAMES.search(names))
            # A header inside the article holds its headline.
            starts = name in _FURNITURE and not (name == "header" and article)
            marks = name in ("article", "main") and not furniture
            around = not article and bool(_AROUND.search(f"{name} {names}"))
            certain = bool(_FURNITURE_NAMES.search(_AMBIGUOUS_NAMES.sub("", names)))
            open_tags.append((name, starts, marks, (len(lines), certain, around, linked, headings) if by_name and not starts and not furniture else None))
            if starts and not furniture and around:
                gap()
            if marks and not article:
                gap()
            furniture, article = furniture + starts, article + marks
        elif any(t[0] == name for t in open_tags):
            while open_tags:
                closed, started, marked, named = open_tags.pop()
                if named:
                    flush()
                    judge(*named)
                if marked and article == 1:
                    gap()
                furniture, article = furniture - started, article - marked
                if closed == name:
                    break
    if not furniture:
        parts.append(page[at:])
    flush()
    for *_, named in reversed(open_tags):
        if named:
            judge(*named)
    dense = [i for i, line in enumerate(lines) if len(line) >= SURGE_CHARS]
    # From the last to the first, so that places before a dropped element stay valid; one inside another goes with it.
    dropped = [e for e in judged if (e[2] or e[3]) and (not dense or not e[0] <= dense[0] <= dense[-1] < e[1])]
    outermost = []
    for first, end, *_, around in sorted(dropped, key=lambda e: (e[0], -e[1])):
        if not outermost or first >= outermost[-1][1]:
            outermost.append((first, end, around))
    for first, end, around in reversed(outermost):
        lines[first:end], inside[first:end], entries[first:end] = [""] * WINDOW * around, [False] * WINDOW * around, [False] * WINDOW * around
    return lines, inside, entries


def _surge_and_dive(lines: list[str], entries: list[bool], start: int, end: int) -> tuple[int, int]:
    """Where the text of a stretch begins and ends: entries of menus and imprints before its surge and after its dive are left out."""
    long = [i for i in range(start, end) if len(lines[i]) >= SURGE_CHARS]
    if not long:
        return start, end
    first, last = long[0], long[-1]
    while first > start and not entries[first - 1]:
        first -= 1
    while last + 1 < end and not entries[last + 1]:
        last += 1
    return first, last + 1


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by line breaks."""
    lines, inside, entries = page_lines(page or "")
    sums, window = [], 0
    for i, line in enumerate(lines):
        window += len(line) - (len(lines[i - WINDOW]) if i >= WINDOW else 0)
        sums.append(window)
    stretches: list[tuple[int, int, int]] = []  # highest window sum, first line, line after the last
    first = None
    for i, chars in enumerate([*sums, 0]):
        if chars and first is None:
            first = i
        elif not chars and first is not None:
            stretches.append((max(sums[first:i]), first, i))
            first = None
    if not stretches:
        return ""
    marked = [any(inside[start:end]) for _, start, end in stretches]
    weights = [sum(map(len, lines[start:end])) * (ARTICLE_WEIGHT if m else 1) for (_, start, end), m in zip(stretches, marked)]
    top = weights.index(max(weights))
    dense = [s for s, m, weight in zip(stretches, marked, weights) if s[0] >= SURGE_CHARS and (
        m == marked[top] or weight >= OTHER_SHARE * weights[top])] or [stretches[top]]
    return "\n".join(line for _, start, end in dense for line in lines[slice(*_surge_and_dive(lines, entries, start, end))] if line)


def extract(page: Column) -> Column:
    """Column expression for :func:`main_text`."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype="object")

    return run(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = read_corpus(spark, folder, "pages")
    return pages.select("page_id", "url", extract(col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
