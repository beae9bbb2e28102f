"""The main text of web pages.

A page becomes a flat list of text blocks. A decision tree, trained on the small
labelled table below, tells article text from menus, notices and the like by the
words and link density of a block and its neighbours and by the elements it is in.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .tokens import chunks

#: Labelled blocks. Columns: place (2 in an article or main element, 0 outside the
#: page's one, 1 if the page has none); 1 in a frame element or one named like it; words and
#: percentage of them in links; the same of the block before and the block after;
#: 1 if it is main text.
LABELLED = """
2 0    9 0     0 0      120 0    1
2 0    1 0     85 2     40 0     1
2 0    3 0     60 0     0 0      1
2 0    1 0     1 0      1 0      1
2 0    5 0     6 100    200 0    1
2 0    14 40   12 0     50 0     1
2 0    400 1   2 0      0 0      1
2 0    60 0    3 100    2 100    1
2 0    2 0     4 100    3 100    1
2 0    12 55   200 0    6 0      1
2 0    85 3    1 0      9 100    1
2 0    30 20   300 0    500 0    1
2 0    150 0   150 0    150 0    1
2 0    7 0     25 0     1 0      1
2 0    20 0    1 0      25 0     1
2 0    900 0   10 30    80 10    1
2 0    6 100   80 0     5 100    1
2 0    4 100   6 100    7 100    1
2 0    25 96   90 0     30 90    1
2 0    12 92   30 90    3 100    1
2 1    40 5    90 0     35 0     0
2 1    150 0   40 0     20 0     0
2 1    4 0     35 0     60 0     0
2 1    12 30   60 0     70 0     0
2 1    1 0     2 0      3 0      0
2 1    60 0    4 0      500 0    0
2 1    25 0    1 0      1 0      0
2 1    300 0   200 0    0 0      0
2 1    8 0     0 0      90 0     0
2 1    18 0    300 2    250 0    0
0 1    1 100   1 100    1 100    0
0 1    15 0    1 100    9 0      0
0 1    60 0    1 100    9 0      0
0 1    25 0    80 0     0 0      0
0 1    9 10    120 0    0 0      0
0 0    3 100   0 0      1 100    0
0 0    18 0    5 100    9 0      0
0 0    70 0    4 0      100 0    0
0 0    45 0    200 0    3 0      0
0 0    8 0     100 0    0 0      0
0 0    3 0     150 0    0 0      0
0 0    200 0   90 0     60 0     0
0 0    12 0    2 0      7 0      0
0 0    30 10   60 0     150 0    0
1 1    30 0    0 0      1 100    0
1 1    60 0    70 0     50 0     0
1 1    9 0     50 0     80 0     0
1 1    22 0    1 100    90 0     0
1 1    120 0   60 0     70 0     0
1 1    45 3    80 0     0 0      0
1 1    16 0    90 0     90 0     0
1 1    5 100   2 100    1 100    0
1 1    90 0    7 0      95 0     0
1 0    95 0    7 0      80 4     1
1 0    30 10   95 0     45 0     1
1 0    20 0    80 4     3 0      1
1 0    16 15   45 0     50 0     1
1 0    55 5    3 100    2 100    1
1 0    25 0    2 100    8 0      1
1 0    300 0   0 0      0 0      1
1 0    40 30   9 0      2 100    1
1 0    14 0    3 0      4 0      1
1 0    7 0     2 100    95 0     1
1 0    10 0    1 100    60 3     1
1 0    5 0     50 0     70 0     1
1 0    3 0     60 0     25 0     1
1 0    6 0     100 0    40 0     1
1 0    2 0     0 0      30 0     1
1 0    8 0     4 100    18 0     1
1 0    1 0     20 0     15 0     1
1 0    6 0     0 0      0 0      1
1 0    2 0     0 0      0 0      1
1 0    3 0     0 0      5 0      1
1 0    5 0     3 0      0 0      1
1 0    4 0     0 0      9 0      1
1 0    9 0     4 0      0 0      1
1 0    5 100   50 0     60 0     1
1 0    9 100   80 0     45 0     1
1 0    4 0     70 0     2 100    0
1 0    5 40    90 0     0 0      0
1 0    7 0     60 0     0 0      0
1 0    8 0     2 100    0 0      0
1 0    4 0     2 100    3 100    0
1 0    3 0     5 0      4 0      0
1 0    6 0     0 0      2 100    0
1 0    5 0     3 100    2 100    0
1 0    2 100   0 0      2 100    0
1 0    1 100   2 100    8 0      0
1 0    7 100   60 0     6 100    0
1 0    28 85   6 100    5 100    0
1 0    40 75   30 80    30 90    0
1 0    9 80    90 0     70 0     0
"""

#: Elements whose text is never shown.
HIDDEN = "script|style|noscript|template|title|svg|iframe|object|canvas|annotation-xml|annotation"
#: Elements that hold what surrounds an article.
FRAMES = frozenset("nav footer aside form menu dialog button select textarea label fieldset".split())
ARTICLES = frozenset(["article", "main"])
#: Elements that do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr "
    "math semantics mrow mi mn mo ms mtext mspace mstyle merror mpadded mphantom mfrac msqrt mroot "
    "msub msup msubsup munder mover munderover mmultiscripts mprescripts mtable mtr mtd".split()
)
#: Elements without an end tag, and those whose end tag may be missing.
LEAVES = frozenset("area base br col embed hr img input link meta param source track wbr p li dt dd tr td th option".split())
#: Parts of class names and ids of what surrounds an article.
NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promotion related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words beside these in such a name. Inside an article a name counts only if it has no other word.
NEUTRAL = frozenset(
    "area bar block bottom box button buttons container count footer form frame group header inline inner item items left "
    "links list message module outer panel post right row section slot thread title top unit wrap wrapper".split()
)
#: Elements of an article whose names say what they are about, not what they are for.
CONTENT = frozenset("h1 h2 h3 h4 h5 h6 table thead tbody tfoot blockquote pre figure p ul ol dl".split())

#: A marked element is a wrapper around the article, not what surrounds it, if it holds more
#: than this share of the page's unlinked words and starts before that many others. Comments
#: can be longer than the article, but follow it. Words outside articles count if there are none.
MOST, PREFACE = 0.75, 20

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|annotation-xml|annotation)\b{_ATTRIBUTES}(?<=/)>|<({HIDDEN})\b{_ATTRIBUTES}(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES}(?:>|\Z)|[^>]*(?:>|\Z))|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_CONCEALED = re.compile(r"""\shidden(?=[\s>=/])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _named(name: str, attributes: str, article: bool) -> bool:
    """Whether an element is named like what surrounds an article."""
    if "=" not in attributes or (article and name in CONTENT):
        return False
    for token in " ".join(_NAMED.findall(attributes)).replace('"', " ").replace("'", " ").split():
        parts = {part.lower() for part in _PART.findall(token)}
        if parts & NAMES and (not article or parts <= NAMES | NEUTRAL):
            return True
    return False


def _framed(found: list[tuple], marks: list[tuple]) -> list[bool]:
    """Whether each mark holds for the text in its element: those of wrappers around the article do not."""
    in_article = any(b[3] for b in found)
    plain = [words * (100 - linked) / 100 if article or not in_article else 0 for _, words, linked, article, _ in found]
    held = [0.0] * (len(marks) + 1)  # the last one is for text without a mark
    for block, words in zip(found, plain):
        held[block[4]] += words
    total = sum(held)
    for k in range(len(marks) - 1, -1, -1):
        held[marks[k][0]] += held[k]
    framed, before, at = [False] * (len(marks) + 1), 0.0, 0
    for k, (outer, may_wrap, start) in enumerate(marks):
        before += sum(words for block, words in zip(found[at:start], plain[at:start]) if not framed[block[4]])
        at = start
        wraps = may_wrap and before < PREFACE and held[k] > MOST * total
        framed[k] = framed[outer] or not wraps
    return framed


def blocks(html: str) -> list[tuple]:
    """The text blocks of a page in order: text, words, percentage of words in
    links, in an article, in a frame."""
    found, text, linked = [], [], 0
    stack: list[tuple[str, bool, int]] = []  # open elements: name, in an article, innermost mark or -1
    marks: list[tuple[int, bool, int]] = []  # marked elements: mark around it, may be a wrapper, blocks before it
    link = False
    at = 0

    def end_block():
        nonlocal text, linked
        joined = " ".join("".join(text).split())
        if joined:
            words = joined.count(" ") + 1
            inside = stack[-1][1:] if stack else (False, -1)
            found.append((joined, words, min(100, 100 * linked // words), *inside))
        text, linked = [], 0

    for tag in _MARKUP.finditer(html):
        if tag.start() > at:
            piece = unescape(html[at : tag.start()])
            text.append(piece)
            if link:
                linked += len(piece.split())
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        closes = bool(tag[2])
        if name == "a":
            link = not closes
        if name == "br":
            text.append(" ")
        if name in INLINE:
            continue
        end_block()
        link = False
        if closes:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name not in LEAVES:
            article, mark = stack[-1][1:] if stack else (False, -1)
            article = article or name in ARTICLES
            surrounds = (name in FRAMES and name != "form") or (name == "header" and not article)
            if name not in ("html", "body"):
                surrounds = surrounds or bool(_CONCEALED.search(tag[4]))
                if surrounds or name == "form" or _named(name, tag[4], article and name not in ARTICLES):
                    marks.append((mark, not surrounds, len(found)))
                    mark = len(marks) - 1
            stack.append((name, article, mark))
    if at < len(html):
        text.append(unescape(html[at:]))
    end_block()
    framed = _framed(found, marks)
    return [(*block[:4], framed[block[4]]) for block in found]


def train_tree(rows: np.ndarray, least: int = 1):
    """A decision tree on rows whose last column is the class: (column, limit, tree
    up to the limit, tree above it), or the class for a leaf. Each split is the one that
    leaves the least Gini impurity."""
    x, y = rows[:, :-1], rows[:, -1]
    if y.min() == y.max():
        return bool(y[0])
    best = None
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, column] <= limit
            a, b = y[low], y[~low]
            if min(len(a), len(b)) >= least:
                impurity = len(a) * a.mean() * (1 - a.mean()) + len(b) * b.mean() * (1 - b.mean())
                if best is None or impurity < best[0] - 1e-9:
                    best = (impurity, column, float(limit), low)
    if best is None:
        return bool(y.mean() >= 0.5)
    _, column, limit, low = best
    return column, limit, train_tree(rows[low], least), train_tree(rows[~low], least)


@lru_cache
def block_tree():
    return train_tree(np.array([line.split() for line in LABELLED.strip().splitlines()], float))


def main_text(html: str | None) -> str:
    """The article's blocks joined by two line feeds; white space inside a block is one
    space. Empty for a null or empty page and one without main text."""
    found = blocks(html or "")
    has_article, tree = any(b[3] for b in found), block_tree()
    sizes = [(0, 0), *(b[1:3] for b in found), (0, 0)]
    kept = []
    for k, (text, *_, article, frame) in enumerate(found):
        place = 2 if article else 0 if has_article else 1
        features = (place, frame, *sizes[k + 1], *sizes[k], *sizes[k + 2])
        node = tree
        while not isinstance(node, bool):
            column, limit, low, high = node
            node = low if features[column] <= limit else high
        if node:
            kept.append(text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of each row's whole ``html``."""

    def extract(batches):
        for batch in chunks(batches):
            text = pa.array([main_text(h) for h in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], text], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = extract_text(spark.read.parquet(table_path(tables_dir, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
