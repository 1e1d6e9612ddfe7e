"""The main text of web pages, as the region of a page with the greatest sum of word and tag scores."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that the scores are learned from, and the characters up to which a page is taken for that.
SAMPLE_PAGES, SAMPLE_CHARS = 500, 100_000

#: Elements that hold the article of a page, where a page says so. Learning takes what they hold as its main text.
ARTICLE = frozenset(("article", "main"))
#: Elements whose text is never part of an article.
ASIDE = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea".split()
)
#: Words that name such parts in the class, id or role of other elements, and those that name the head of a page or of its article.
ASIDE_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert\w*|alert|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disclaimer|disqus|footer|menu"
    r"|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|promotion|related|replies|share|sharing|sidebar|social|sponsor"
    r"|sponsored|subscribe|toolbar)(?![a-z])"
)
HEADER_NAMES = re.compile(r"(?<![a-z])(banner|header|masthead)(?![a-z])")
#: How names begin that say what a whole page has or lacks.
ABOUT_PAGE = ("has-", "is-", "no-", "with-", "without-")
#: Elements that stand within a line of text. All others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end, those that end where the next of their kind begins, and those with text that is no markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OPEN_ENDED = frozenset("dd dt li option p td th tr".split())
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())

NAME = re.compile(r"/?[a-zA-Z][^\s/>]*")
ATTRIBUTES = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
NAMING = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: What a tag or a word adds to the score of a region; the word's own score stands under WORD.
Scores = dict[str, float]
WORD = " word"


def main_text_column(scores: Scores):
    r"""A function of a string column of web pages that gives the main text of each.

    A page is a row of words, which score above zero, and tags, which score below. The region with the greatest sum is
    found in one pass, and taken in whole blocks. Its text is given without the parts that are marked as something else (ASIDE and ASIDE_NAMES), such
    as menus, adverts, forms or readers' comments; these don't count in the sum either. Character references are decoded,
    white space in a block becomes one space, and two `\n` part the blocks. A page that is null or without words gives "".
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "", scores) for x in pages], pa.string())

    return extract


def main_text(page: str, scores: Scores) -> str:
    parts = [(tag, text) for tag, text, aside, _ in page_parts(page) if not aside]
    first, end = best_region(_score(tag, text, scores) for tag, text in parts)
    while first < end and first > 0 and _in_line(parts[first - 1][0]):
        first -= 1
    while first < end < len(parts) and _in_line(parts[end][0]):
        end += 1
    blocks = [[]]
    for tag, text in parts[first:end]:
        if _in_line(tag):
            blocks[-1].append(" " if tag == "br" else text)
        else:
            blocks.append([])
    blocks = ["".join(x) for x in blocks]
    return "\n\n".join(filter(None, (" ".join(x.split()) for x in blocks)))


def _in_line(tag: str) -> bool:
    """Whether a tag, or a text, which has none, stands within a line."""
    return not tag or tag.lstrip("/") in INLINE


def best_region(scores: Iterable[float]) -> tuple[int, int]:
    """First place and end of the run with the greatest sum; (0, 0) if none is above zero."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def _score(tag: str, text: str, scores: Scores) -> float:
    return scores.get(tag, scores[""]) if tag else scores[WORD] * len(text.split())


def learned_scores(pages: DataFrame) -> Scores:
    """Learn the scores from pages that mark their article: a sample of SAMPLE_PAGES of them, drawn by a hash of the page.

    `pages` needs `html`. A tag scores the lower the more often it stands outside articles. The score of a word is chosen so
    that the best regions of the sample match the articles, although names that tell other parts are ignored there.
    """
    html = F.col("html")
    marked = pages.where(html.rlike("(?i)<(article|main)[ >]") & (F.char_length(html) <= SAMPLE_CHARS))
    marked = marked.select("html", (F.shiftright(F.xxhash64("html"), 1) / (1 << 62)).alias("draw"))
    # Only about twice as many pages as needed leave their tasks; equal ones count once.
    drawn = marked.where(F.abs("draw") <= 2 * SAMPLE_PAGES / max(1, marked.count())).dropDuplicates(["draw"])
    sample = drawn.orderBy("draw").limit(SAMPLE_PAGES).collect()
    return fitted_scores([x.html for x in sample])


def fitted_scores(pages: list[str]) -> Scores:
    read = [[(tag, text, inside) for tag, text, aside, inside in page_parts(page, named=False) if not aside] for page in pages]
    counts: Counter = Counter()
    for tag, text, inside in (x for page in read for x in page):
        counts[tag or WORD, inside] += 1 if tag else len(text.split())

    # A tag that no page has gets a small score, as most kinds of tags are found in some article.
    scores = {name: -math.log1p((counts[name, False] + 1) / (counts[name, True] + 4)) for name in {"", *(name for name, _ in counts)}}
    word = math.log1p((counts[WORD, True] + 1) / (counts[WORD, False] + 1))

    def match(by: float) -> float:
        return sum(_overlap(page, scores | {WORD: word * by}) for page in read)

    return scores | {WORD: word * max((2.0**k for k in range(2, -8, -1)), key=match)}


def _overlap(page: list[tuple[str, str, bool]], scores: Scores) -> float:
    """The words that the best region and the article share, out of those that either has."""
    first, end = best_region(_score(tag, text, scores) for tag, text, _ in page)
    both = either = 0
    for i, (_, text, inside) in enumerate(page):
        found, words = first <= i < end, len(text.split())
        both += words * (found and inside)
        either += words * (found or inside)
    return both / either if either else 1.0


def page_parts(page: str, named: bool = True) -> Iterator[tuple[str, str, bool, bool]]:
    """The tags and texts of a page in order: `tag` (with / for an end), `text`, whether it is aside, and whether in an article.

    Elements that are not closed end with the one around them. What is read once is not read again, so broken pages
    take no longer than others. Without `named`, only the kind of an element says that it is aside, not its class, id or role.
    """
    open_: list[str] = []
    names: Counter = Counter()
    aside = 0  # how many elements are open with the first one that is aside

    def close(count: int) -> None:
        nonlocal aside
        while len(open_) > count:
            names[open_.pop()] -= 1
        aside = 0 if aside > count else aside

    for tag, attributes, text in _tokens(page):
        name, was_aside = tag.lstrip("/"), aside
        if tag.startswith("/"):
            if names[name]:
                count = len(open_) - 1
                while open_[count] != name:
                    count -= 1
                close(count)
        elif tag and tag not in VOID:
            if open_ and open_[-1] in OPEN_ENDED and (open_[-1] == tag or open_[-1] == "p" and tag not in INLINE):
                close(len(open_) - 1)
        inside = any(names[x] for x in ARTICLE)
        starts_aside = not aside and tag == name and tag and _is_aside(tag, attributes if named else "", inside)
        yield tag, text, bool(was_aside and tag != name or aside or starts_aside), inside
        if tag and tag == name and tag not in VOID and (aside or starts_aside or tag not in INLINE):
            open_.append(tag)
            names[tag] += 1
            aside = len(open_) if starts_aside else aside


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ARTICLE or tag in ("html", "body"):
        return False
    named = " ".join("".join(x) for x in NAMING.findall(attributes)).lower()
    named = " ".join(x for x in named.split() if not x.startswith(ABOUT_PAGE))
    return bool(ASIDE_NAMES.search(named) or not in_article and HEADER_NAMES.search(named))


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Each tag with its attributes, and each text between tags, decoded."""
    at, quotes = 0, True
    text_from = 0
    while (start := page.find("<", at)) >= 0:
        name = NAME.match(page, start + 1)
        if not name and page[start + 1 : start + 2] not in ("!", "?", "/"):
            at = start + 1  # a sign in the text
            continue
        if start > text_from:
            yield "", "", unescape(page[text_from:start])
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4) + 3
            end = end if end > 2 else len(page)
        else:
            closed = ATTRIBUTES.match(page, name.end()) if name and quotes else None
            quotes = quotes and (closed is not None or not name)  # a quote that never ends is the last that is heeded
            end = closed.end() if closed else page.find(">", start) + 1 or len(page)
        at = text_from = end
        if not name:
            continue
        tag = name[0].lower()
        yield tag, page[name.end() : end - 1], ""
        if tag in RAW:
            last = re.compile(f"</{tag}(?![^\\s/>])", re.IGNORECASE).search(page, end)
            at = text_from = last.start() if last else len(page)
            if at > end:
                yield "", "", unescape(page[end:at])
    if len(page) > text_from:
        yield "", "", unescape(page[text_from:])
