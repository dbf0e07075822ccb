"""Web pages as trees of blocks, with what is needed to tell the main text from the rest."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

import numpy as np

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+"""
#: Comments and declarations; elements whose content is no text; other tags.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    rf"|<(script|style|title|template|noscript|textarea|iframe|svg|select)(?=[\s/>]){_ATTRIBUTES}(?:>.*?(?:</\1\b[^>]*>?|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*|'[^']*|[^\s>]+)""", re.I)
LETTERS = re.compile(r"[a-z]+")

#: Elements inside a line of text; they make no block of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: An opening tag ends an open element of the same kind, unless one of these lies between.
ENDS_ITSELF = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table", "tr"),
               "th": ("table", "tr")}

#: Words in tag names, classes, ids and roles that tell what a block is for.
MAIN_WORDS = frozenset("article body content entry main post story text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "dialog disqus footer form header login masthead menu meta modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply respond search share sharing sidebar social sponsor sponsored "
    "subscribe subscription tags toolbar widget widgets".split())

#: Words that say nothing about a block's purpose.
PLAIN_WORDS = frozenset("area block bottom box container inner item left list outer page right section site top wrap wrapper".split())

FEATURES = ("depth", "size", "page_share", "link_share", "chars_per_block", "paragraphs", "sibling_share",
            "siblings", "position", "main_words", "other_words", "mixed_words", "main_above", "other_above", "headings")


@lru_cache(10_000)
def purpose(tag: str, names: str) -> tuple[int, int, int]:
    """How many of an element's tag and names speak for main text, for other text, and may do so.

    A name with a word of its own, as in ``tags-politics`` or ``social-policy``,
    may be a subject and not a purpose.
    """
    main = other = mixed = 0
    for name in {tag, *names.replace('"', " ").replace("'", " ").split()}:
        words = set(LETTERS.findall(name))
        main += bool(words & MAIN_WORDS)
        if words & OTHER_WORDS:
            known = words <= OTHER_WORDS | MAIN_WORDS | PLAIN_WORDS
            other, mixed = other + known, mixed + (not known)
    return main, other, mixed


class Page:
    """The block elements of a page, parents first, and its text runs.

    ``parent[i]`` is -1 for the root. A run is (element, text); text runs that
    no block tag parts are one.
    """

    def __init__(self, html: str) -> None:
        self.parent, self.tags, self.names = [-1], [""], [""]
        self.runs: list[tuple[int, str]] = []
        self.links: list[int] = []
        self._read(html)

    def _read(self, html: str) -> None:
        stack, parts, linked, in_link, last = [0], [], 0, False, 0

        def close_run() -> None:
            nonlocal linked
            if not parts:
                return
            text = " ".join(unescape("".join(parts)).split())
            if text:
                self.runs.append((stack[-1], text))
                self.links.append(min(linked, len(text)))
            parts.clear()
            linked = 0

        for m in MARKUP.finditer(html):
            if m.start() > last:
                parts.append(html[last:m.start()])
                linked += in_link * (m.start() - last)
            last = m.end()
            if not m[3]:
                continue
            tag, end = m[3].lower(), bool(m[2])
            if tag in INLINE:
                if tag == "a":
                    in_link = not end
                elif tag == "br":
                    parts.append(" ")
                continue
            close_run()
            in_link = False
            if end:
                at = next((i for i in range(len(stack) - 1, 0, -1) if self.tags[stack[i]] == tag), None)
                if at:
                    del stack[at:]
                continue
            self._end_implied(stack, tag)
            if tag not in EMPTY:
                self.parent.append(stack[-1])
                self.tags.append(tag)
                self.names.append(" ".join(NAMES.findall(m[4])).lower() if m[4] else "")
                stack.append(len(self.tags) - 1)
        parts.append(html[last:])
        close_run()

    def _end_implied(self, stack: list[int], tag: str) -> None:
        """Close what an opening tag ends without a closing tag: a paragraph, or the last item."""
        if tag not in EMPTY or tag == "hr":
            if self.tags[stack[-1]] == "p":
                stack.pop()
        if tag in ENDS_ITSELF:
            for i in range(len(stack) - 1, 0, -1):
                if self.tags[stack[i]] == tag:
                    del stack[i:]
                    break
                if self.tags[stack[i]] in ENDS_ITSELF[tag]:
                    break

    def features(self) -> np.ndarray:
        """One row of FEATURES per element."""
        n = len(self.parent)
        chars, links, blocks, paragraphs, headings = ([0] * n for _ in range(5))
        start, seen = [float("inf")] * n, 0
        for (at, text), linked in zip(self.runs, self.links):
            chars[at] += len(text)
            links[at] += linked
            blocks[at] += 1
            paragraphs[at] += self.tags[at] == "p"
            headings[at] += self.tags[at] in ("h1", "h2")
            start[at] = min(start[at], seen)
            seen += len(text)
        children = [0] * n
        for i in range(n - 1, 0, -1):
            up = self.parent[i]
            children[up] += 1
            chars[up] += chars[i]
            links[up] += links[i]
            blocks[up] += blocks[i]
            paragraphs[up] += paragraphs[i]
            headings[up] += headings[i]
            start[up] = min(start[up], start[i])
        rows, above = [], []
        for i, up in enumerate(self.parent):
            main, other, mixed = purpose(self.tags[i], self.names[i])
            depth, main_above, other_above = above[up] if i else (0, 0, 0)
            above.append((depth + 1, main_above + (main > other), other_above + (other > 0)))
            rows.append((depth, np.log1p(chars[i]), chars[i] / max(seen, 1), links[i] / max(chars[i], 1),
                         chars[i] / max(blocks[i], 1), paragraphs[i], chars[i] / max(chars[up], 1) if i else 1.0,
                         children[up] if i else 1, min(start[i], seen) / max(seen, 1), main, other, mixed, main_above,
                         other_above, headings[i]))
        return np.array(rows, np.float64)
