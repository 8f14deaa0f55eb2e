"""Main text of web pages by line-block distribution.

A page is cut into lines at its block elements. Markup, scripts, styles and forms have no text, and elements that
call themselves menus, notices, adverts, sidebars, comments and the like leave empty lines. Text lengths are then
summed over a window that slides along the lines. Where a sum first surges, the main text starts; after the last
surge, it ends where the sum dives. All text between is kept, short lines included.

If a page marks its article (``article`` or ``main``), only lines inside count, and any text there is a surge.
Elsewhere the text of links does not count, so lists of links never surge.

A null or empty page has an empty text. Repeated rows give a row each, and an empty table gives none. Other columns
of the input are not read, whatever their names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalyze.functions.html import AUTO_CLOSE, BLOCK, HIDDEN, VOID

#: Lines in a window, and the length at which its text surges in a page without a marked article.
WINDOW = 3
SURGE = 80

_ASIDE_TAGS = frozenset({"aside", "button", "canvas", "dialog", "footer", "form", "iframe", "menu", "nav", "object",
                         "select", "svg", "textarea"})
_ASIDE_ROLES = frozenset({"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu",
                          "navigation", "search"})
# Words in class names and ids of elements that do not belong to the text.
_ASIDE_WORDS = frozenset("""
    ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices
    overlay pager pagination popup promo promotion recommended related replies share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget widgets""".split())
# With these words beside them, the others describe the whole page or article: ``has-sidebar``, ``comments-open``.
_STATES = frozenset({"closed", "has", "no", "open", "with", "without"})
# Blocks that hold text rather than other blocks.
_TEXT_BLOCKS = frozenset({"address", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "li", "p", "pre",
                          "td", "th", "tr"})
_MARKED = frozenset({"article", "main"})
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Lines(HTMLParser):
    """Lines of a page: pieces of text, how much of it counts, and whether it lies in a marked article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.weights: list[int] = []
        self.marked: list[bool] = []
        self._pieces: list[str] = []
        self._unlinked = 0
        self._links = 0
        # Open elements: tag, why their text is left out ("", "name" or "tag"), whether they are marked.
        self._open: list[tuple[str, str, bool]] = [("", "", False)]
        self._open_tags: Counter[str] = Counter()

    def _end_line(self, tag: str) -> None:
        """End a line at an element; only those that hold other blocks leave an empty one."""
        text = " ".join("".join(self._pieces).split())
        if text or tag not in _TEXT_BLOCKS:
            marked = self._open[-1][2]
            self.texts.append(text)
            self.marked.append(marked)
            self.weights.append(len(text) if marked else min(len(text), self._unlinked))
        self._pieces, self._unlinked = [], 0

    def _left_out(self, tag: str, attrs: dict[str, str | None], in_marked: bool) -> str:
        if tag in ("html", "body"):
            return ""
        role = (attrs.get("role") or "").lower()
        if tag in _ASIDE_TAGS or tag in HIDDEN or role in _ASIDE_ROLES or (tag == "header" and not in_marked):
            return "tag"
        style = (attrs.get("style") or "").replace(" ", "").lower()
        if "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in style:
            return "tag"
        for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
            words = {w.lower() for w in _WORD.findall(name)}
            if words & _ASIDE_WORDS and not words & _STATES:
                return "name"
        return ""

    def _close(self, depth: int) -> None:
        for tag, _, _ in self._open[depth:]:
            self._open_tags[tag] -= 1
        del self._open[depth:]

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag in BLOCK:
                self._end_line(tag)
            elif tag == "br":
                self._pieces.append(" ")
            return
        if tag == "a":
            self._links += 1
        if tag in BLOCK:
            self._end_line(tag)
        last = self._open[-1][0]
        if tag == "body":
            self._close(1)
        elif tag in AUTO_CLOSE.get(last, ()) or (last == "head" and tag in BLOCK):
            self._close(-1)
        attributes = dict(attrs)
        _, outer, marked = self._open[-1]
        left_out = self._left_out(tag, attributes, marked)
        is_article = not left_out and (tag in _MARKED or attributes.get("role") == "main")
        # An article inside something named like an advert is the page's own, if it is the first one.
        if is_article and (tag != "article" or not outer or (outer == "name" and not any(self.marked))):
            outer, marked = "", True
        if tag in BLOCK or left_out:
            self._open.append((tag, left_out or outer, marked))
            self._open_tags[tag] += 1

    def handle_startendtag(self, tag, attrs):
        # HTML ignores the slash of <div/>, and what SVG closes this way has no text.
        if tag in BLOCK or tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "a":
            self._links = max(0, self._links - 1)
        if tag in BLOCK:
            self._end_line(tag)
        if self._open_tags[tag]:
            depth = len(self._open) - 1
            while self._open[depth][0] != tag:
                depth -= 1
            self._close(depth)

    def handle_data(self, data):
        if not self._open[-1][1]:
            self._pieces.append(data)
            if not self._links:
                self._unlinked += len(data.strip())

    def close(self):
        super().close()
        self._end_line("")


def main_text(html: str | None) -> str:
    """Blocks of a page's main text, in page order, with an empty line between them."""
    lines = _Lines()
    lines.feed(html or "")
    lines.close()
    weights, marked = np.array(lines.weights), np.array(lines.marked)
    has_article = bool((weights * marked).any())
    if has_article:
        weights *= marked
    # sums[i] belongs to the window that starts at line i.
    sums = np.convolve(weights, np.ones(WINDOW, dtype=np.int64))[WINDOW - 1:]
    if not sums.any():
        return ""
    surges = np.flatnonzero(sums >= (1 if has_article else min(SURGE, (sums.max() + 1) // 2)))
    start, end = int(surges[0]), int(surges[-1])
    while end + 1 < len(sums) and sums[end + 1]:
        end += 1
    # Of the first window, only the lines right before its longest one belong to the text.
    longest = start + int(np.argmax(weights[start:start + WINDOW]))
    gaps = np.flatnonzero(weights[start:longest] == 0)
    start += int(gaps[-1]) + 1 if len(gaps) and not has_article else 0
    return "\n\n".join(text for text, inside in zip(lines.texts[start:end + 1], lines.marked[start:end + 1])
                       if text and (inside or not has_article))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
                      ) -> DataFrame:
    """The main text of every page: (page_id, url, text)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    id_type = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"page_id {id_type}, url string, text string")
