"""Split web pages into text blocks with the elements that hold them."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple



def _markup(attributes: str) -> re.Pattern:
    return re.compile(
        r"<!--.*?(?:-->|\Z)"
        r"|<svg\b[^>]*/>"
        r"|<(script|style|noscript|template|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
        rf"|<(/?)([a-z][^\s/>]*)({attributes})>"
        r"|<[/!?a-z][^>]*>",
        re.IGNORECASE | re.DOTALL,
    )


#: A ``>`` inside quotes does not end a tag, unless the page has a quote that never ends.
_QUOTED, _UNQUOTED = _markup(r"(?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+"), _markup("[^>]*")
#: An element nested deeper than this takes the place of the one above it, so that no path grows without bound.
DEEPEST = 100
_TAG_START = re.compile(r"</?(?!(?:script|style|noscript|template|svg|iframe)\b)[a-z]", re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_BLANK = re.compile(r"\s+")
#: Elements that run on in a line of text and so do not end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Block(NamedTuple):
    """A run of text without a block element inside."""

    path: tuple[str, ...]
    text: str
    link_share: float


def page_blocks(page: str | None) -> list[Block]:
    """The page's text blocks in order, with references decoded and white space made single.

    Path entries are tag names and ``.name`` for each word of a class, id or role.
    Scripts, styles and comments are left out, and so is a tag that the page ends in.  Unclosed
    elements end with their parent, and a paragraph also ends where the next block element starts.
    The time grows with the length of the page, whatever its markup.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    nested: Counter[str] = Counter()
    parts: list[str] = []
    linked = done = 0
    page = page or ""
    ended = page + ">"
    markup = _QUOTED

    def close() -> None:
        nonlocal linked
        text = _BLANK.sub(" ", "".join(parts)).strip()
        if text:
            blocks.append(Block(tuple(name for _, names in stack for name in names), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw)
            parts.append(text)
            linked += len(text) * any(tag == "a" for tag, _ in stack[-4:])

    def leave(depth: int) -> None:
        nested.subtract(tag for tag, _ in stack[depth:])
        del stack[depth:]

    def innermost(name: str) -> int | None:
        return next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name) if nested[name] else None

    while tag := markup.search(ended, done):
        if markup is _QUOTED and not tag[3] and _TAG_START.match(tag[0]):
            markup = _UNQUOTED
            continue
        add(page[done : tag.start()])
        done = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            close()
        if tag[2]:
            open_at = innermost(name)
            if open_at is not None and (name not in INLINE or all(t in INLINE for t, _ in stack[open_at:])):
                leave(open_at)
        elif name not in _VOID:
            if name not in INLINE:
                paragraph = innermost("p")
                if paragraph is not None:
                    leave(paragraph)
            words = (w for m in _NAMES.finditer(tag[4]) for w in _NAME_WORD.findall(m[1] or m[2] or m[3] or ""))
            leave(DEEPEST - 1)
            nested[name] += 1
            stack.append((name, (name, *(f".{w.lower()}" for w in words))))
    add(page[done:])
    close()
    return blocks
