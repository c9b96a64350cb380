"""Main text of web pages, by a conditional random field over their blocks of text.

A page is read into leaf blocks. Each has features of its ancestors (tags, and words
in their classes and ids) and of its text. The field labels the blocks of a page
together, so that a short paragraph between article paragraphs stays and a long
advert between menus goes. It is trained on pages built by rule, whose main text is
known.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Container, Iterable
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.crf import ChainField, fit_chains
from tripyard.llm.tables import read_table
from tripyard.llm.workers import prepare_workers

_HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "select", "textarea", "button"}
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end when the next one of their kind starts.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
_ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
_IN_HEAD = {"html", "head", "title", "meta", "link", "base", "style", "script", "noscript", "template"}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class BlockReader(HTMLParser):
    """Reads a page into (ancestor features, text, characters in links) blocks.

    With ``known``, only those features are kept. Every open element has the features of
    all its ancestors at hand, mostly as the same set, so deep nesting costs no more than
    wide pages do.
    """

    def __init__(self, known: Container[str] | None = None):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[frozenset[str], str, int]] = []
        self._known = known
        #: Tag, features, and whether text inside is hidden.
        self._open: list[tuple[str, frozenset[str], bool]] = []
        self._counts: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = 0

    def _enter(self, tag: str, features: Iterable[str] = ()) -> None:
        around, hidden = self._open[-1][1:] if self._open else (frozenset(), False)
        new = [feature for feature in features if feature not in around and (self._known is None or feature in self._known)]
        self._open.append((tag, around.union(new) if new else around, hidden or tag in _HIDDEN))
        self._counts[tag] += 1

    def _leave(self, place: int, alone: bool = False) -> None:
        """Close the element at a place, and all inside it unless ``alone``."""
        end = place + 1 if alone else len(self._open)
        self._counts.subtract(tag for tag, _, _ in self._open[place:end])
        del self._open[place:end]

    def _leave_head(self) -> None:
        """A head ends at the first thing that can't stand in it; its end tag is optional."""
        if self._counts["head"]:
            self._leave(next(place for place, item in enumerate(self._open) if item[0] == "head"))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._leave_head()
        if tag in _INLINE:
            if tag == "br":
                self._text.append(" ")
            elif tag != "img" and tag != "wbr":
                self._enter(tag)
            return
        self.end_block()
        ends = _SIBLINGS.get(tag, {"p"} if tag in _ENDS_PARAGRAPH else ())
        if any(self._counts[name] for name in ends):
            for place in range(len(self._open) - 1, -1, -1):
                if self._open[place][0] in ends:
                    self._leave(place)
                    break
                if self._open[place][0] not in _INLINE:
                    break
        if tag not in _EMPTY:
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            self._enter(tag, [f"in {tag}", *(f"named {part.lower()}" for part in _NAME_PART.findall(names))])

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        for place in range(len(self._open) - 1, -1, -1) if self._counts[tag] else ():
            if self._open[place][0] == tag:
                self._leave(place, alone=tag in _INLINE)
                break
            if tag in _INLINE and self._open[place][0] not in _INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1][0] == "head" and data.strip():
            self._leave_head()
        if not self._open or not self._open[-1][2]:
            self._text.append(data)
            if self._counts["a"]:
                self._linked += len(data)

    def end_block(self) -> None:
        """Close the current block, if it has text."""
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1][1] if self._open else frozenset(), text, self._linked))
        self._text, self._linked = [], 0


def read_blocks(html: str, known: Container[str] | None = None) -> list[tuple[frozenset[str], str, int]]:
    """A page's visible blocks of text, in order."""
    reader = BlockReader(known)
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


@lru_cache(100_000)
def _block_features(path: frozenset[str], size: int, linked: int, ends: bool, sign: bool) -> frozenset[str]:
    return frozenset(["any", *path, f"size {size}", f"linked {linked}", *["sentence"] * ends, *["copyright"] * sign])


def block_features(block: tuple[frozenset[str], str, int]) -> frozenset[str]:
    """What the field sees of a block."""
    path, text, linked = block
    return _block_features(
        path, min(4, len(text).bit_length() // 2), min(2, 3 * linked // len(text)), text[-1] in ".!?…”\"'", "©" in text
    )


_MAIN = ["article", "main", 'div class="article-body"', 'div class="post-content"', 'div id="content"', 'section class="story"', 'div class="entry text"']
_OTHER = {
    "before": ["nav", 'div class="menu"', 'ul class="nav-links"', "header", 'div class="top-bar"', 'div class="ad"', 'div class="cookie-notice"', 'div class="banner ads"', 'div class="breadcrumb"'],
    "within": ['div class="ad"', 'div class="advert sponsored"', "aside", 'div class="related"', "form", 'div class="share social"', 'div class="newsletter signup"', 'div class="notice"'],
    "after": ['section class="comments"', 'div id="comment-list"', 'div class="comment"', "aside", 'div class="sidebar"', 'div class="related-posts"', "form", "footer", 'div class="footer"', 'div class="ad"', 'div class="widget"'],
}


def built_pages(count: int = 400, seed: int = 11) -> list[tuple[str, set[str]]]:
    """Invented pages for training, each with the set of its main blocks' texts."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("bdfgklmnprstvz") + pick.choice("aeiou") for _ in range(pick.randint(1, 4)))
    sentence = lambda: " ".join(word() for _ in range(pick.choice([1, 3, 8, 14]))).capitalize() + "."
    text = lambda: " ".join(sentence() for _ in range(pick.choice([1, 1, 2, 5, 9])))

    def other(kind: str) -> str:
        opening = pick.choice(_OTHER[kind])
        links = "".join(f'<li><a href="/{word()}">{word()}</a></li>' for _ in range(pick.randint(2, 7)))
        inner = pick.choice([text(), f"<p>{text()}</p>", f"<p>{text()}</p><p>{text()}</p>", f"<ul>{links}</ul>", f"&copy; {word()} {text()}"])
        return f"<{opening}>{inner}</{opening.split()[0]}>"

    pages = []
    for _ in range(count):
        main: set[str] = set()

        def own(tag: str) -> str:
            main.add(line := text())
            return f"<{tag}>{line}" + f"</{tag}>" * (pick.random() < 0.9)

        body = [own("h1")] if pick.random() < 0.7 else []
        for _ in range(pick.randint(1, 8)):
            body.append(own(pick.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "td", "figcaption"])))
            if pick.random() < 0.12:
                body.append(other("within"))
        opening = pick.choice(_MAIN)
        parts = [other("before") for _ in range(pick.randint(0, 3))]
        parts += [f"<{opening}>{''.join(body)}{other('after') if pick.random() < 0.15 else ''}</{opening.split()[0]}>"]
        parts += [other("after") for _ in range(pick.randint(0, 3))]
        pages.append((f"<html><head><title>{word()}</title></head><body>{''.join(parts)}</body></html>", main))
    return pages


def fit_main_text(pages: list[tuple[str, set[str]]]) -> ChainField:
    """Train the field on pages whose main blocks are known."""
    blocks = [read_blocks(html) for html, _ in pages]
    return fit_chains(
        [[block_features(block) for block in page] for page in blocks],
        [[int(block[1] in main) for block in page] for page, (_, main) in zip(blocks, pages)],
    )


def main_text(field: ChainField, html: str | None) -> str:
    """A page's main blocks, joined by one space; empty where it has none."""
    blocks = read_blocks(html or "", field.weights)
    labels = field.decode([field.score(block_features(block)) for block in blocks])
    return " ".join(text for (_, text, _), label in zip(blocks, labels) if label)


def _extracting(field: Broadcast):
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(field.value, html.as_py()) for html in pages], pa.string())

    return extract


def extract_main_text(pages: DataFrame, *, html_col: str = "html", into: str = "text") -> DataFrame:
    """Add each page's main text, without menus, adverts, notices, forms, comments and markup.

    Null and empty pages, and pages without a main text, give an empty string.
    """
    prepare_workers(pages.sparkSession)
    field = pages.sparkSession.sparkContext.broadcast(fit_main_text(built_pages()))
    return pages.withColumn(into, _extracting(field)(F.col(html_col)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
