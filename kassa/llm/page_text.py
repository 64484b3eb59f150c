"""Main text of web pages: the contiguous part of a page with the highest score.

A page is a row of words and tags. Words score positive, foreign words and tags negative, so the
best contiguous part is long text with few foreign words in it. Which elements are foreign is
learned from the pages that label their article themselves, with an <article> or <main> element:
those that are common beside it and rare inside. What is learned only lowers the score of
words outside labelled articles; it removes nothing from the part that is found. Elements whose name
says menu, footer, advert or the like are left out of the text, unless they are around all of it.

Character references are decoded, white space inside a block becomes one space, and blocks are
joined by one space. A null, empty or wordless page has an empty text; repeated pages repeat theirs.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import read_table, rows_of, stored

_PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title|textarea|select|iframe)\b"
    r"[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that can hold other blocks; the others end by themselves or hold a phrase.
_CONTAINERS = frozenset("""address article aside blockquote body details dialog div dl fieldset
figure footer form header html main menu nav ol section table ul""".split())
# Elements within a line of text: their tags don't separate words.
_INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark
q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
_LABELS = ("article", "main")
_ALIEN_ELEMENTS = frozenset("nav footer header aside form menu dialog button fieldset".split())
_ALIEN_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer"
    r"|header|login|menu|modal|nav\w*|newsletter|notice|pager|pagination|popup|promo\w*|related"
    r"|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:$|[\s_-])", re.I)


def _key(name: str, attributes: str) -> str:
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if attributes else ""
    return f"{name}.{names}" if names else name


def parts(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, content) of a page: text; open and close tags with the key of the element."""
    done = 0
    for m in _PARTS.finditer(page):
        if m.start() > done:
            yield "text", "", page[done : m.start()]
        done = m.end()
        if m[3]:
            name = m[3].lower()
            yield ("close" if m[2] else "open"), name, _key(name, m[4])
        else:
            yield "open", "", ""  # a comment, script or the like
    if done < len(page):
        yield "text", "", page[done:]


def _side_boxes(page: str, label: str) -> tuple[list[str], list[str]]:
    """The containers inside the articles of a page, and the largest ones that hold no article.
    A list in a menu belongs to the menu: it says nothing about lists."""
    inside, outside, depth = [], [], 0
    held: list[tuple[str, str, list[str]]] = []  # open outside: name, key, boxes within
    around = 0  # so many of them hold an article

    def close() -> None:
        nonlocal around
        _, key, within = held.pop()
        holds = len(held) < around
        around = min(around, len(held))
        (held[-1][2] if held else outside).extend(within if holds else [key])

    for kind, name, key in parts(page):
        if name == label:
            depth = max(0, depth + (1 if kind == "open" else -1))
            around = len(held)
        elif name not in _CONTAINERS:
            continue
        elif depth:
            if kind == "open":
                inside.append(key)
        elif kind == "open":
            held.append((name, key, []))
        elif any(name == one for one, *_ in held):
            while held[-1][0] != name:
                close()
            close()
    while held:
        close()
    return inside, outside


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each container stands inside and beside the article of labelled pages."""
    inside, outside = Counter(), Counter()
    for batch in batches:
        for page in batch.column("html").to_pylist():
            label = next((x for x in _LABELS if f"<{x}" in (page or "")), None)
            if label:
                own, others = _side_boxes(page, label)
                inside.update(own)
                outside.update(others)
    keys = list(inside | outside)
    yield pa.record_batch([pa.array(keys, pa.string()), pa.array([inside[k] for k in keys], pa.int64()),
                           pa.array([outside[k] for k in keys], pa.int64())],
                          ["element", "inside", "outside"])


# Elements are foreign to articles if they are so many times as common beside them.
_FOREIGN = 20


def foreign_elements(pages: DataFrame) -> DataFrame:
    """(element) of every container that is foreign to the articles of all labelled pages."""
    return (pages.select("html").mapInArrow(_counts, "element string, inside long, outside long")
            .groupBy("element").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
            .where((F.col("outside") + 1) >= _FOREIGN * (F.col("inside") + 1)).select("element"))


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct containers of each page."""
    for batch in batches:
        for part in rows_of(iter([batch]), 1000):
            found = [(page_key, element) for page_key, page in zip(
                part.column("page_key").to_pylist(), part.column("html").to_pylist())
                for element in {key for kind, name, key in parts(page or "")
                                if kind == "open" and name in _CONTAINERS}]
            yield pa.record_batch([pa.array([x for x, _ in found], pa.int64()),
                                   pa.array([x for _, x in found], pa.string())],
                                  ["page_key", "element"])


def _with_foreign(pages: DataFrame, foreign: DataFrame) -> DataFrame:
    """``pages`` with the foreign elements that each page has, by joins that no table outgrows."""
    keyed = pages.withColumn("page_key", F.xxhash64("html"))
    own = (keyed.select("page_key", "html").mapInArrow(_elements, "page_key long, element string")
           .join(foreign, "element").groupBy("page_key").agg(F.collect_set("element").alias("foreign")))
    return keyed.join(own, "page_key", "left").drop("page_key")


# So many of the words have to stand at a level for the page's own text to be there.
_SHARE = 0.1


def _alien(name: str, key: str, inside: bool) -> int:
    """How surely the element (2) or its name (1) says that it is no part of an article. A form can
    hold a whole page; the header inside an article holds its title."""
    if name in ("html", "body", *_LABELS) or inside and name == "header":
        return 0
    if name in _ALIEN_ELEMENTS:
        return 1 if name == "form" else 2
    named = _ALIEN_NAMES.search(key[len(name) + 1 :]) if key != name else None
    return int(named is not None and not (inside and "header" in named[0].lower()))


# Words of a labelled article weigh so much more than those beside it, or less if it is in an alien
# container. The longest article decides: teasers and comments are labelled too, but short.
_BONUS = 2.0


class _Piece(NamedTuple):
    text: str
    words: int  # 0 for tags
    level: int  # how surely it is in alien containers, counted from the article if it is in one
    around: int  # how surely the article is in alien containers, as those of comments are; or -1
    foreign: bool  # by what is learned


def _pieces(page: str, foreign_ones: Container[str]) -> Iterator[_Piece]:
    # Open containers: name, level, level around the article, learned to be foreign: by name, by tag
    held: list[tuple[str, int, int, bool, bool]] = [("", 0, -1, False, False)]
    linked = False
    for kind, name, content in parts(page):
        _, level, around, named, bare = held[-1]
        if kind == "text":
            # Menus and articles share tags without a name: there only links count against.
            yield _Piece(content, len(content.split()), level, around, named or bare and linked)
            continue
        if name == "a":
            linked = kind == "open"
        if name in _CONTAINERS:
            if kind == "open" and name in _LABELS and around < 0:
                held.append((name, 0, level, False, False))
            elif kind == "open":
                foreign = around < 0 and content in foreign_ones
                held.append((name, level + _alien(name, content, around >= 0), around,
                             named or foreign and content != name, bare or foreign and content == name))
            elif any(name == one for one, *_ in held):
                while held.pop()[0] != name:
                    pass
        yield _Piece("" if name in _INLINE else " ", 0, level, around, False)


def _own_level(words: Iterable[tuple[int, int]]) -> int:
    """Of (level, words), the lowest level with a fair share of the words: containers around the
    whole text, whatever their names, are no menus or adverts."""
    sums = Counter()
    for level, count in words:
        sums[level] += count
    return next((x for x in sorted(sums) if sums[x] > 0 and sums[x] >= _SHARE * sums.total()), 0)


def _level_beside(pieces: list[_Piece]) -> int:
    """The level of the page's own text beside its articles, no deeper than the articles are."""
    return min([_own_level((p.level, p.words) for p in pieces if p.around < 0),
                *(p.around for p in pieces if p.around >= 0 and p.words)])


def _best(pieces: list[_Piece], labelled: bool) -> tuple[float, str]:
    """Score and text of the best contiguous part, inside labelled articles or beside them."""
    around = _own_level((p.around, p.words) for p in pieces if p.around >= 0) if labelled else -1
    own = [labelled == (p.around >= 0) and p.around <= around for p in pieces]
    level = (_own_level((p.level, p.words) for p, mine in zip(pieces, own) if mine) if labelled
             else _level_beside(pieces))
    blocks: list[tuple[float, str]] = []  # (score, text); text is "" for what is no content
    for piece, mine in zip(pieces, own):
        whole = labelled and mine  # a labelled article stays in one piece
        if not piece.words:
            blocks.append((0.0 if whole else -0.01, piece.text))
        elif not mine or piece.level > level:
            blocks.append((0.0 if whole else -float(piece.words), ""))
        else:
            blocks.append((float(-piece.words if piece.foreign else piece.words), piece.text))
    best, best_sum, first, total = (0, 0), 0.0, 0, 0.0
    for place, (score, _) in enumerate(blocks):
        if total <= 0:
            first, total = place, 0.0
        total += score
        if total > best_sum:
            best, best_sum = (first, place + 1), total
    text = "".join(text for _, text in blocks[best[0] : best[1]])
    return best_sum, " ".join(html.unescape(text).split())


def main_text(page: str | None, foreign: Container[str]) -> str:
    """The text of the best-scoring contiguous part of a page, given the foreign elements."""
    pieces = list(_pieces(page or "", foreign))
    beside, text = _best(pieces, False)
    level, longest, words = _level_beside(pieces), 0.0, 0
    for piece in pieces:
        words = words + piece.words if piece.around >= 0 else 0
        longest = max(longest, words * (_BONUS if piece.around <= level else 1 / _BONUS))
    return _best(pieces, True)[1] if longest and longest >= beside else text


def extract_text(pages: DataFrame, most: int = 50_000) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars, its characters.
    Up to ``most`` foreign elements are sent to all tasks; more are joined to the pages."""
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string"))
    foreign = stored(foreign_elements(rows), "foreign-elements")
    few = [r["element"] for r in foreign.limit(most + 1).collect()]
    joined = len(few) > most
    shared = pages.sparkSession.sparkContext.broadcast(frozenset() if joined else frozenset(few))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches, 1000):
            html_pages = batch.column("html").to_pylist()
            own = ([frozenset(x or ()) for x in batch.column("foreign").to_pylist()] if joined
                   else [shared.value] * len(html_pages))
            texts = [main_text(page, foreign) for page, foreign in zip(html_pages, own)]
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return (_with_foreign(rows, foreign) if joined else rows).mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
