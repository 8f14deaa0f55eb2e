"""Visible-text and link extraction from one HTML page (a small per-page helper).

Pages are often malformed: unclosed ``<p>`` and ``<b>``, entities, comments, and markup inside
scripts. The standard library's tolerant ``html.parser`` tokenizes them; an element stack
closes unclosed descendants when an ancestor ends. Visible text skips comments, ``script`` and
``style``; ``<br>`` starts a new line and block elements start one unless a line was just started.
White space inside a line collapses to one space and lines are stripped.

Fields are addressed by class names: ``("q-date",)`` is the first element in document order whose
class list contains ``q-date``; ``("answer-item", "doctor-city")`` is the first ``doctor-city``
element inside the first ``answer-item`` element.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from html.parser import HTMLParser
from urllib.parse import urljoin

# Elements that never have content.
VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track",
                  "wbr"})
# Elements rendered as blocks (their start and end begin a new line).
BLOCK = frozenset({"address", "article", "aside", "blockquote", "dd", "div", "dl", "dt", "fieldset", "figcaption",
                   "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main",
                   "nav", "ol", "p", "pre", "section", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"})
# Elements whose content is never visible.
HIDDEN = frozenset({"script", "style", "template", "noscript", "head", "title"})
# An open element of the first kind is closed when an element of the second kind starts.
AUTO_CLOSE = {"p": BLOCK, "li": frozenset({"li"}), "dt": frozenset({"dt", "dd"}), "dd": frozenset({"dt", "dd"})}

_INLINE_WS = re.compile(r"[^\S\n]+|\n", re.UNICODE)
_SPACES = re.compile(r"\s+", re.UNICODE)


class _Element:
    __slots__ = ("tag", "classes", "captures", "first_of")

    def __init__(self, tag: str, classes: frozenset[str]):
        self.tag = tag
        self.classes = classes
        self.captures: list[int] = []
        self.first_of: set[str] = set()


class _PageParser(HTMLParser):
    def __init__(self, fields: Sequence[tuple[str, ...]], link_path: tuple[tuple[str | None, str | None], ...]):
        super().__init__(convert_charrefs=True)
        self.fields = list(fields)
        self.texts: list[list[str] | None] = [None] * len(self.fields)
        self.done = [False] * len(self.fields)
        self.first_class_seen: set[str] = set()
        self.stack: list[_Element] = []
        self.link_path = link_path
        self.links: list[str] = []

    # -- text buffers -------------------------------------------------------------------------
    def _active(self) -> Iterable[list[str]]:
        for el in self.stack:
            for i in el.captures:
                yield self.texts[i]

    def _break(self, hard: bool) -> None:
        for buf in self._active():
            if hard or (buf and not buf[-1].endswith("\n")):
                buf.append("\n")

    def _hidden(self) -> bool:
        return any(el.tag in HIDDEN for el in self.stack)

    # -- structure ----------------------------------------------------------------------------
    def _pop_to(self, index: int) -> None:
        while len(self.stack) > index:
            el = self.stack.pop()
            for i in el.captures:
                self.done[i] = True

    def _matches_path(self, el: _Element, path: tuple[str, ...]) -> bool:
        if path[-1] not in el.classes:
            return False
        if len(path) == 1:
            return True
        ancestors = [a for a in self.stack]
        need = list(path[:-1])
        for a in ancestors:
            if need and need[0] in a.first_of:
                need.pop(0)
        return not need

    def _link_match(self, tag: str, classes: frozenset[str]) -> bool:
        *outer, last = self.link_path
        if (last[0] and last[0] != tag) or (last[1] and last[1] not in classes):
            return False
        need = list(outer)
        for a in self.stack:
            if need and (not need[0][0] or need[0][0] == a.tag) and (not need[0][1] or need[0][1] in a.classes):
                need.pop(0)
        return not need

    def handle_starttag(self, tag, attrs):
        attr = dict(attrs)
        classes = frozenset((attr.get("class") or "").split())
        if tag == "a" and self.link_path and not self._hidden() and attr.get("href") is not None \
                and self._link_match(tag, classes):
            self.links.append(attr["href"])
        if tag in VOID:
            if tag == "br" and not self._hidden():
                self._break(hard=True)
            elif tag in BLOCK:
                self._break(hard=False)
            return
        for i in range(len(self.stack) - 1, -1, -1):
            closes = AUTO_CLOSE.get(self.stack[i].tag)
            if closes is not None and tag in closes:
                self._pop_to(i)
                break
            if self.stack[i].tag in BLOCK:
                break
        if tag in BLOCK:
            self._break(hard=False)
        el = _Element(tag, classes)
        for c in classes:
            if c not in self.first_class_seen:
                self.first_class_seen.add(c)
                el.first_of.add(c)
        for i, path in enumerate(self.fields):
            if self.texts[i] is None and self._matches_path(el, path):
                self.texts[i] = []
                el.captures.append(i)
        self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack and self.stack[-1].tag == tag:
            self._pop_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i)
                if tag in BLOCK:
                    self._break(hard=False)
                return

    def handle_data(self, data):
        if not data or self._hidden():
            return
        text = _INLINE_WS.sub(" ", data)
        for buf in self._active():
            buf.append(text)


def _finish(chunks: list[str] | None) -> str | None:
    if chunks is None:
        return None
    lines = [_SPACES.sub(" ", line).strip() for line in "".join(chunks).split("\n")]
    while lines and not lines[0]:
        lines.pop(0)
    while lines and not lines[-1]:
        lines.pop()
    return "\n".join(lines)


def parse_selector(selector: str) -> tuple[tuple[str | None, str | None], ...]:
    """'h3.q-title a' -> ((h3, q-title), (a, None)): descendant steps of ``tag`` and/or ``.class``."""
    steps = []
    for part in selector.split():
        tag, _, cls = part.partition(".")
        steps.append((tag or None, cls or None))
    return tuple(steps)


def extract_page(html: str | None, fields: Sequence[tuple[str, ...]] = (),
                 link_selector: str | None = None, base_url: str | None = None) -> tuple[list, list]:
    """Visible text of each field (None when absent) and the matching links, resolved."""
    parser = _PageParser(fields, parse_selector(link_selector) if link_selector else ())
    if html:
        parser.feed(html)
        parser.close()
    values = [_finish(t) for t in parser.texts]
    links = [urljoin(base_url, href) if base_url else href for href in parser.links]
    return values, links


class _ClassParser(_PageParser):
    """Adds a field for every class the first time it occurs."""

    def __init__(self):
        super().__init__((), ())

    def handle_starttag(self, tag, attrs):
        for c in (dict(attrs).get("class") or "").split():
            if c not in self.first_class_seen and (c,) not in self.fields:
                self.fields.append((c,))
                self.texts.append(None)
                self.done.append(False)
        super().handle_starttag(tag, attrs)


def class_texts(html: str | None) -> dict[str, str]:
    """Visible text of the first element of every class in a page."""
    parser = _ClassParser()
    if html:
        parser.feed(html)
        parser.close()
    return {path[0]: _finish(text) for path, text in zip(parser.fields, parser.texts) if text is not None}
