"""The main text of web pages, by two passes over their text blocks.

A page is cut into blocks where its block elements begin and end. Menus, forms, adverts, comments
and the like are known by their elements and class names and are left out at once. The first pass
judges each other block by itself: many links make it a list of links, and a fair length with many
stop words makes it prose. Short blocks, and long ones in a language without known stop words, stay
undecided. In the second pass these take the verdict of the nearest decided block; a heading that of
the text below it.

Where a page marks its article, only blocks inside it count. There, one neighbour that is prose is
enough, and blocks that no neighbour decides belong to the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import text as t

HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that begin a new block.
BLOCKS = HEADINGS | frozenset("""address article aside blockquote body caption center dd details dialog
    div dl dt fieldset figcaption figure footer form header hr html li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())
#: An open element of these ends where the next of its kind begins.
SIBLINGS = frozenset("dd dt li p td th tr".split())
#: Elements whose content is not parsed, up to their end tag.
RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
#: Elements that never hold the article's text.
OUTSIDE = frozenset("""aside button canvas dialog footer form menu nav object select svg template
    """.split())
ARTICLE = frozenset(("article", "main"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in class names, ids and roles that mark what surrounds an article ...
AROUND = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent
    contentinfo cookie cookies footer gdpr login menu modal nav navbar navigation newsletter notice
    overlay pager pagination popup promo promotion search sidebar signup skip sponsor sponsored
    subscribe subscription toolbar widget""".split())
#: ... and what readers or the site add to it, which may be articles themselves.
ADDED = frozenset("""comment comments complementary discussion disqus recommendations recommended
    related replies reply respond share sharing social teaser teasers""".split())
#: Class names such as ``has-sidebar`` speak of other elements.
ABOUT_OTHERS = ("has", "hide", "no", "with", "without")

#: Frequent words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
    a an and are as at be by for from he in is it of on or that the this to was were which with
    als auch auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu
    au aux ce dans de du elle est et il la le les ne par pas pour que qui sur un une
    al como con del el en es los las más no para por se su una y
    che di gli nel non per sono della i e o os um uma não do da com em ao na
    het een van dat niet op te zijn met voor""".split())
#: A block of this many characters, with this share of stop words, is prose.
PROSE_CHARS, PROSE_STOP_WORDS = 60, 0.2
#: A block with a larger share of its characters in links is a list of links.
LINKS = 0.5

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
TAG_WITH_OPEN_QUOTE = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none", re.IGNORECASE)
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    text: str
    links: int
    heading: bool
    #: The number of the article that holds the block; 0 outside of articles.
    article: int
    #: True for prose, False for anything else, None while undecided.
    good: bool | None


def marks(attributes: str) -> set[str]:
    """The words in an element's class names, id and role."""
    found: set[str] = set()
    for value in NAMES.findall(attributes):
        for name in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value.strip("\"'")).lower().split():
            parts = re.split(r"[^a-z]+", name)
            if parts[0] not in ABOUT_OTHERS:
                found.update(parts)
    return found


class Page:
    """Cuts a page into blocks in one pass. ``left_out`` is 0 inside text that may count, 1 in what
    surrounds an article, and 2 in what is added to one; an article inside the former still counts."""

    def __init__(self, source: str) -> None:
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, int, bool]] = []
        self.counts: Counter[str] = Counter()
        self.left_out = self.article = self.articles = self.in_link = self.links = 0
        self.header = self.heading = False
        self.parts: list[str] = []
        self.read(source)
        self.end_block()

    def read(self, source: str) -> None:
        at = 0
        while (found := source.find("<", at)) >= 0:
            self.add(source[at:found])
            if source.startswith("<!--", found):
                at = source.find("-->", found + 2) + 3
                if at == 2:
                    return
            elif source[found + 1:found + 2] in ("!", "?"):
                at = source.find(">", found) + 1
                if not at:
                    return
            elif tag := TAG.match(source, found) or TAG_WITH_OPEN_QUOTE.match(source, found):
                at = tag.end()
                name = tag[2].lower()
                if tag[1]:
                    self.end(name)
                elif name in RAW:
                    close = re.compile(f"</{name}[^>]*>", re.IGNORECASE).search(source, at)
                    if not close:
                        return
                    at = close.end()
                else:
                    self.start(name, tag[3])
            elif re.match(r"</?[a-zA-Z]", source[found:found + 3]):
                return  # the page breaks off inside a tag
            else:
                self.add("<")
                at = found + 1
        self.add(source[at:])

    def add(self, text: str) -> None:
        if text and not self.left_out:
            text = html.unescape(text)
            self.parts.append(text)
            if self.in_link:
                self.links += len("".join(text.split()))

    def start(self, name: str, attributes: str) -> None:
        if name == "a":
            self.in_link = 1
        elif name == "br":
            self.parts.append(" ")
        if name in BLOCKS:
            self.end_block()
        if name in VOID or name not in BLOCKS and name not in OUTSIDE:
            return
        if self.open and self.open[-1][0] in SIBLINGS and (
                self.open[-1][0] == "p" or self.open[-1][0] == name):
            self.close()
        self.open.append((name, self.left_out, self.article, self.header))
        self.counts[name] += 1
        found = marks(attributes) if attributes and name not in ("html", "body") else set()
        if found & ADDED:
            self.left_out = 2
        elif name in ARTICLE and self.left_out < 2:
            self.left_out = 0
            if not self.article:
                self.articles += 1
                self.article = self.articles
        elif not self.left_out and (name in OUTSIDE or found & AROUND or HIDDEN.search(attributes)):
            self.left_out = 1
        # Of a header only the headings count, and outside of an article nothing.
        self.header = self.header or name == "header" or "header" in found
        self.heading = name in HEADINGS

    def close(self) -> str:
        name, self.left_out, self.article, self.header = self.open.pop()
        self.counts[name] -= 1
        return name

    def end(self, name: str) -> None:
        if name == "a":
            self.in_link = 0
        if name in BLOCKS:
            self.end_block()
        if self.counts[name]:
            while self.close() != name:
                pass
            self.heading = False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and not (self.header and not (self.heading and self.article)):
            self.blocks.append(Block(text, self.links, self.heading, self.article, None))
        self.parts, self.links, self.in_link = [], 0, self.in_link


def judge(block: Block) -> bool | None:
    """The first pass: what a block's own text says."""
    if block.links > LINKS * len(block.text) and not block.heading:
        return False
    found = WORD.findall(block.text.lower())
    stops = sum(word in STOP_WORDS for word in found)
    if len(block.text) >= PROSE_CHARS and stops >= PROSE_STOP_WORDS * len(found) > 0:
        return True
    return None


def settle(blocks: list[Block]) -> list[Block]:
    """The second pass: the blocks of the main text."""
    for block in blocks:
        block.good = judge(block)
    inside = [block for block in blocks if block.article]
    blocks = inside or blocks
    default = bool(inside) or not any(block.good for block in blocks)
    # Distance to, and verdict of, the nearest decided block before and after, in the same article.
    near: list[list[tuple[float, bool]]] = [[], []]
    for side, order in enumerate((blocks, blocks[::-1])):
        last, distance, article = default, float("inf"), -1
        for block in order:
            if block.article != article:
                last, distance, article = default, float("inf"), block.article
            near[side].append((distance, last))
            last, distance = (last, distance + 1) if block.good is None else (block.good, 1)
    kept = []
    for block, before, after in zip(blocks, near[0], near[1][::-1], strict=True):
        if block.good is not None:
            good = block.good
        elif block.heading and after[0] < float("inf"):
            good = after[1]
        elif inside:
            good = before[1] or after[1]
        elif before[0] == after[0]:
            good = before[1] and after[1]
        else:
            good = min(before, after)[1]
        if good:
            kept.append(block)
    return kept


def main_text(source: str) -> str:
    """The main text of one page: its blocks in page order, with single spaces."""
    return " ".join(block.text for block in settle(Page(source).blocks))


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    A page that is null, empty or has no article gives an empty text. A page that breaks off counts
    up to there. Repeated rows each give a row; other columns are left out."""

    def read(batch: pa.RecordBatch) -> dict:
        texts = [main_text(source) for source in t.texts_of(batch, "html")]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts,
                "n_chars": [len(text) for text in texts]}

    return t.map_batches(pages.select("page_id", "url", "html"), read,
                         "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{base_dir}/pages.parquet"))
