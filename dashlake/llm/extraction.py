"""Main-text extraction from web pages by the maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Words score by where they
stand, tags cost a little, and one scan finds the contiguous region with the
highest total: the content.  The scores are learned from pages that mark their
content with <article> or <main>, and apply to pages that don't: for each
place, for links, and for the class and id names and page parts that hold
nothing but text outside the content.  Inside the region, only blocks that such
a name marks as page furniture (an advert between two paragraphs) are left out.
A few common names are known beforehand, since the labelled pages can't show
every one and adverts or comments also stand inside marked content.

Some names of page furniture also stand on elements around the whole content
("content with-sidebar"), as does <form>.  Such a wrapper is told by holding the
marked content or most of the text; what is in it scores like any other text.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never shown as text. Without an end tag, the first ones reach to the end of the page and the others hide nothing.
RAW = "script style title iframe textarea".split()
HIDDEN = [*RAW, *"noscript template svg object select datalist button canvas math".split()]
# Elements and class or id words that hold page furniture.
FURNITURE = set("nav footer aside dialog menu".split())
FURNITURE_WORDS = set("""
ad ads advert advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice notices alert
menu nav navigation navbar breadcrumb breadcrumbs footer sidebar related recommended share sharing social comment comments
reply replies discussion disqus respond newsletter subscribe subscription signup login popup modal overlay widget toolbar pagination pager copyright
""".split())
# Names of navigation: in marked content, a list so named without a link is text (the dishes of a restaurant).
NAVIGATION = set("menu nav navigation related recommended".split())
# These mean furniture in a compound name only at its end or before layout words: a notice-box is a notice, a notice-board isn't.
LOOSE_WORDS = set("alert notice notices menu share sharing copyright banner login subscription".split())
LAYOUT_WORDS = set("""
area bar block body bottom box button buttons center column container content footer group header inner item items left link links list main outer
panel right row section slot text title top unit wrap wrapper
""".split())
# Page parts whose own names are learned, like class names.
PARTS = set("nav footer aside dialog menu header form search".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Any other element counts as "other", so that there are few places and tags to learn weights for.
ELEMENTS = set("""
html head body title base link meta style script noscript template slot article section nav aside h1 h2 h3 h4 h5 h6 hgroup header footer address main search
p hr pre blockquote ol ul menu li dl dt dd figure figcaption div table caption colgroup col tbody thead tfoot tr td th form fieldset legend label input button
select datalist optgroup option textarea output progress meter details summary dialog picture source img iframe embed object param video audio track map area
svg math canvas br center dir frame frameset noframes marquee
""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY = {"p": "p", "li": "li", "tr": "tr", "td": "td", "th": "td", "dt": "dd", "dd": "dt"}
MARKED = ("article", "main")
TRAINING_PAGES = 20_000
# Used for places that the labelled pages don't show.
PLAIN, FURNISHED, LINKED, TAG = 1.0, -2.0, -2.0, -0.1
# A name is learned from so many pages, if so clearly (log-odds) in or outside the content.
NAME_PAGES, NAME_ODDS = 10, 3.0
WORST_BLOCK = -4.0
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(HIDDEN) + r""")\b(?:[^>"']|"[^"]*"|'[^']*')*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""",
    re.S | re.I)
_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in HIDDEN}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _known(tag: str) -> str:
    return tag if tag in ELEMENTS else "other"


def _names(attributes: str) -> list[str]:
    """The words of an element's class, id and role."""
    return [name for m in _NAMES.findall(attributes) for name in m.strip("\"'").split()] if "=" in attributes else []


def _sounds_like_furniture(name: str) -> bool:
    parts = [part.lower() for part in _PART.findall(name)]
    if not FURNITURE_WORDS.isdisjoint({*parts} - LOOSE_WORDS):
        return True
    telling = next((part for part in reversed(parts) if part not in LAYOUT_WORDS), "")
    return telling in FURNITURE_WORDS


def _says_nothing_else(name: str) -> bool:
    """True for "comments" and "comment-list", false for "with-sidebar"."""
    return {part.lower() for part in _PART.findall(name)} <= FURNITURE_WORDS | LAYOUT_WORDS


def _furniture_names(attributes: str, weights: dict[str, float]) -> list[str]:
    """The names that mark an element as furniture: known ones, then learned ones, then those that sound like it."""
    return [name for name in _names(attributes) if name.lower() in FURNITURE_WORDS
            or (weights[f"name {name}"] < 0 if f"name {name}" in weights else _sounds_like_furniture(name))]


def _markup(page: str) -> Iterator[tuple[re.Match[str], int]]:
    """Each tag, comment or hidden element of a page, and where it ends."""
    at, unclosed = 0, set()
    while m := _MARKUP.search(page, at):
        at = m.end()
        tag = (m[1] or "").lower()
        if tag and tag not in unclosed and not (tag in ("svg", "math") and m[0].endswith("/>")):
            if end := _END[tag].search(page, at):
                at = end.end()
            elif tag in RAW:
                at = len(page)
            else:
                unclosed.add(tag)
        yield m, at


@dataclass
class _Suspect:
    """An element that may be furniture by its name: the one around it, the number of blocks before it, and its words."""

    around: _Suspect | None
    start: int
    wrapper: bool = False
    certain: bool = False
    navigation: bool = False
    own: int = 0
    words: int = 0
    links: int = 0


@dataclass
class Block:
    """A text block: the element it stands in, its text, the tags since the last block, and what is known of its place."""

    element: str
    text: str
    tags: list[str]
    marked: bool
    fixed: bool
    suspect: _Suspect | None
    linked: bool
    names: tuple[str, ...]
    furniture: bool = False

    @property
    def size(self) -> int:
        return self.text.count(" ") + 1

    @property
    def place(self) -> str:
        return f"furniture {self.element}" if self.furniture else self.element


def _find_wrappers(suspects: list[_Suspect], found: list[Block], marked: bool) -> None:
    """A suspect on a page without marked content, or in the marked content, is a wrapper if it is large there.

    It then has at least a quarter of the words around it, more than all plain
    text has, and hardly any plain text before it.
    """
    sizes = [0 if block.fixed or marked and not block.marked else block.size for block in found]
    total, plain = sum(sizes), 0
    for size, block in zip(sizes, found):
        if block.suspect and not block.suspect.wrapper:
            block.suspect.own += size
        else:
            plain += size
    for suspect in reversed(suspects):
        suspect.words += suspect.own
        if suspect.around:
            suspect.around.words += suspect.words
    at = before = 0
    for suspect in suspects:
        for size, block in zip(sizes[at : suspect.start], found[at : suspect.start]):
            before += size if not block.suspect or block.suspect.wrapper else 0
        at = suspect.start
        if suspect.wrapper or suspect.certain:
            continue
        whole = suspect.around.words if suspect.around and not (marked and suspect.around.wrapper) else total
        if (not suspect.around or suspect.around.wrapper) and 4 * suspect.words >= whole and suspect.words > max(plain, 10 * before):
            suspect.wrapper = True
            plain += suspect.own


def blocks(page: str, weights: dict[str, float]) -> list[Block]:
    """The text blocks of a page in order."""
    # Of each open element: its tag, and the furniture, suspect and names around it.
    stack: list[tuple[str, int, _Suspect | None, tuple[str, ...]]] = []
    names: tuple[str, ...] = ()
    furniture = marked = 0
    suspect: _Suspect | None = None
    suspects: list[_Suspect] = []
    found: list[Block] = []
    any_marked = in_link = False
    linked = 0
    text: list[str] = []
    tags: list[str] = []
    # An inline element left out: its tag, how many of these are open, and the elements open around it.
    left_out, nested, level = "", 0, 0
    at = 0

    def end_block() -> None:
        nonlocal tags, linked
        if words := " ".join(html.unescape("".join(text)).split()):
            element = _known(next((t for t, *_ in reversed(stack) if t not in INLINE), "body"))
            found.append(Block(element, words, tags, marked > 0, furniture > 0, suspect, 2 * linked > len(words), names))
            tags = []
        text.clear()
        linked = 0

    def close(tag: str) -> None:
        nonlocal furniture, marked, suspect, names, left_out
        while stack:
            top, furniture, suspect, names = stack.pop()
            marked -= top in MARKED
            if top == tag:
                break
        if len(stack) < level:
            left_out = ""

    for m, end in _markup(page):
        if not left_out:
            text.append(page[at : m.start()])
            linked += len(text[-1].strip()) if in_link else 0
        at = end
        tag = (m[3] or "").lower()
        if not tag or tag == "head":
            continue
        if tag in INLINE and tag != "img":
            if tag == "a":
                in_link = not m[2]
                if suspect and in_link:
                    suspect.links += 1
            if tag == left_out:
                nested += -1 if m[2] else 1
                left_out = tag if nested else ""
            # In <pre>, names such as "comment" colour program text.
            elif not left_out and not m[2] and tag not in VOID and _furniture_names(m[4], weights) and all(t != "pre" for t, *_ in stack):
                left_out, nested, level = tag, 1, len(stack)
            continue
        if tag == "br":
            text.append(" ")
            continue
        end_block()
        tags.append(_known(tag))
        if m[2]:
            if any(t == tag for t, *_ in stack):
                close(tag)
        elif tag not in VOID:
            if stack and stack[-1][0] in (tag, CLOSED_BY.get(tag)) and tag in CLOSED_BY:
                close(stack[-1][0])
            stack.append((tag, furniture, suspect, names))
            own = _names(m[4]) if tag not in ("html", "body") else []
            names += (*own, *([tag] if tag in PARTS else []))
            if tag in MARKED:
                # Later articles in such an element are comments or links to other pages.
                if tag == "main" or not any_marked:
                    around, furniture = suspect, 0 if tag == "main" else furniture
                    while around:
                        around.wrapper, around = True, around.around
                marked += 1
                any_marked = True
            elif tag in FURNITURE or tag == "header" and not marked or tag != "form" and tag in PARTS and not marked and weights.get(f"name {tag}", 0) < 0:
                furniture += 1
            elif (telling := _furniture_names(m[4], weights) if own else []) or tag == "form":
                suspect = _Suspect(suspect, len(found))
                suspects.append(suspect)
                if marked and telling:
                    # Long comments under a short article don't make them the content.
                    suspect.certain = any(map(_says_nothing_else, telling))
                    suspect.navigation = {name.lower() for name in telling} <= NAVIGATION
    if not left_out:
        text.append(page[at:])
    end_block()
    if suspects:
        for inner in reversed(suspects):
            if inner.around:
                inner.around.links += inner.links
        for inner in suspects:
            inner.wrapper = inner.wrapper or inner.navigation and not inner.links
        _find_wrappers(suspects, found, any_marked)
    # Around comes before inside, so one look at the element around is enough.
    for inner in suspects:
        inner.wrapper = inner.wrapper and (not inner.around or inner.around.wrapper)
    for block in found:
        block.furniture = block.fixed or block.suspect is not None and not block.suspect.wrapper
    return found


def learn_weights(pages: DataFrame, html_col: str = "html", id_col: str = "page_id", rows: int = TRAINING_PAGES) -> dict[str, float]:
    """Scores of words by place and of tags, from at most `rows` pages that mark their content.

    A word's score is the log-odds of lying in the content, a tag's its share
    outside it, below zero.  Places and tags are few (names of HTML elements).
    A class or id name counts if it stands in ten pages or more and its text
    lies almost only outside the content, or almost only in it.
    """
    labelled = pages.where(pages[html_col].rlike("(?i)<(article|main)[ >]")).select(pages[id_col].alias("id"), pages[html_col].alias("html"))
    sample = labelled.select("id").orderBy(F.xxhash64("id"), "id").limit(rows).distinct()
    chosen = labelled.join(F.broadcast(sample), "id").select("html")
    odds = F.log((F.col("inside") + 1) / (F.col("outside") + 1))

    names = _count_words(chosen, _by_name).where((F.col("pages") >= NAME_PAGES) & (F.abs(odds) >= NAME_ODDS))
    weights = {r.what: max(-4.0, min(4.0, r.odds)) for r in names.select("what", odds.alias("odds")).collect()}
    known = dict(weights)
    for what, inside, outside, _ in _count_words(chosen, lambda page: _by_place(page, known)).collect():
        if what.startswith("tag "):
            weights[what] = -0.01 - 0.5 * outside / (inside + outside)
        elif inside + outside:
            weights[what] = max(-4.0, min(4.0, math.log((inside + 1) / (outside + 1))))
    return weights


def _by_name(page: str) -> Iterator[tuple[str, bool, int]]:
    """The words under each class name, id and page part, and whether they are in the marked content."""
    for block in blocks(page, {}):
        for name in set(block.names):
            yield f"name {name}", block.marked, block.size


def _by_place(page: str, weights: dict[str, float]) -> Iterator[tuple[str, bool, int]]:
    """The words in each element and in links, and the tags, with names already learned."""
    for block in blocks(page, weights):
        content = block.marked and not block.furniture
        yield f"word {block.place}", content, block.size
        yield "linked", content, block.size * block.linked
        for tag in block.tags:
            yield f"tag {tag}", content, 1


def _count_words(pages: DataFrame, counted: Callable[[str], Iterator[tuple[str, bool, int]]]) -> DataFrame:
    """Sums of what `counted` finds in pages: `what`, `inside` and `outside` the content, and the `pages` that have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, list[int]] = {}
            for page in batch.column(0).to_pylist():
                seen = set()
                for what, content, n in counted(page):
                    total = sums.setdefault(what, [0, 0, 0])
                    total[not content] += n
                    total[2] += what not in seen
                    seen.add(what)
            columns = zip(*sums.values()) if sums else [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), *[pa.array(c, pa.int64()) for c in columns]], ["what", "inside", "outside", "pages"])

    found = pages.mapInArrow(run, "what string, inside long, outside long, pages long")
    return found.groupBy("what").agg(*[F.sum(c).alias(c) for c in ("inside", "outside", "pages")])


def _best_region(scores: list[tuple[float, float]]) -> slice:
    """The contiguous blocks with the highest total of tags and words; the tags before the first one don't count."""
    best, region, total, start = 0.0, slice(0, 0), 0.0, 0
    for i, (cost, words) in enumerate(scores):
        if total + cost <= 0:
            total, start = 0.0, i
        else:
            total += cost
        total += words
        if total > best:
            best, region = total, slice(start, i + 1)
    return region


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The content of a page: its blocks joined by one space; empty if it has none."""
    found = blocks(page or "", weights)

    def region(least: float) -> slice:
        scores = []
        for block in found:
            if block.furniture:
                # An advert in marked content is left out, but is no sign that the content ends.
                each = 0.0 if block.marked else min(weights.get(f"word {block.place}", FURNISHED), FURNISHED)
            else:
                each = max(weights.get(f"word {block.place}", PLAIN), least)
                # The mark says more about a linked paragraph than its link does.
                each += min(weights.get("linked", LINKED), 0.0) if block.linked and not block.marked else 0.0
            # A long advert costs no more than a short one, or it would cut the article in two.
            scores.append((sum(weights.get(f"tag {t}", TAG) for t in block.tags), max(WORST_BLOCK, each * block.size)))
        return _best_region(scores)

    # A page made only of elements that elsewhere hold no content still has its text.
    chosen = found[region(-4.0)] or found[region(0.2)]
    return " ".join(block.text for block in chosen if not block.furniture)


def extract_text(pages: DataFrame, weights: dict[str, float], html_col: str = "html") -> DataFrame:
    """Replace each page's html by `text`, its main text; other columns stay.

    A null or empty page, or one without content, has an empty text.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    at = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py(), weights) for x in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts], [*kept, "text"])

    chosen = pages.select(*kept, html_col)
    schema = chosen.schema[:at].add("text", "string")
    return chosen.mapInArrow(run, schema)
