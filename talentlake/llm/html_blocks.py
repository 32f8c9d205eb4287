"""Cut a web page into leaf blocks of text with what is known about each.

A leaf block is text between two block-level tags.  Pages are read in one pass
by a tokenising pattern, so missing end tags, stray ones and cut-off pages give
the blocks that are there and never an error.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<attrs>(?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)"
    r"|<(?P<end2>/?)(?P<tag2>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<attrs2>[^>]*+)(?:>|\Z)",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

RAW = frozenset("script style title textarea noscript iframe template svg select button object canvas audio video datalist".split())
"""Elements whose content is never text of the page; they are skipped up to their end tag, whatever stands between."""

_RAW_ENDS = {tag: re.compile(f"</{tag}", re.IGNORECASE | re.ASCII) for tag in RAW}

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
"""Elements that begin and end a block."""

CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "td": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}}
"""Open elements on top of the stack that a start tag ends."""

HINTS = {
    "menu": ("nav", "menu", "breadcrumb", "toolbar", "tabs", "pagination", "pager"),
    "advert": ("ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "banner"),
    "comment": ("comment", "comments", "reply", "replies", "disqus", "discussion", "respond"),
    "notice": ("cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "alert", "newsletter", "subscribe", "signup", "login"),
    "side": ("sidebar", "side", "aside", "widget", "related", "recommended", "popular", "share", "social", "complementary", "tags", "meta"),
    "edge": ("header", "footer", "masthead", "contentinfo", "copyright", "legal", "bottom", "top"),
    "main": ("article", "content", "post", "entry", "story", "main", "body", "text"),
}
"""Words in class, id and role that tell what an element is for."""

_HINT_OF = {word: kind for kind, words in HINTS.items() for word in words}


class Block(NamedTuple):
    text: str
    """Decoded, with single spaces."""
    marks: frozenset[str]
    """Tags of the block's ancestors and what their names hint at, as ``.kind``."""
    tag: str
    linked: int
    """Characters inside links."""


def _marks(tag: str, attrs: str) -> frozenset[str]:
    hints = {
        _HINT_OF[word]
        for found in _NAMES.finditer(attrs)
        for word in re.split(r"[^a-z]+", (found[1] or found[2] or found[3] or "").lower())
        if word in _HINT_OF
    }
    return frozenset({tag, *(f".{hint}" for hint in hints)})


def leaf_blocks(html: str | None) -> list[Block]:
    """The page's text blocks in order; a null or empty page has none."""
    html = html or ""
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    parts: list[str] = []
    linked, link = 0, False

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, stack[-1][1], stack[-1][0], min(linked, len(text))))
        parts.clear()
        linked = 0

    at = 0
    while at < len(html):
        sign = html.find("<", at)
        piece = html[at : sign if sign >= 0 else len(html)]
        if piece:
            parts.append(piece)
            linked += len(piece) if link else 0
        if sign < 0:
            break
        token = _TOKEN.match(html, sign)
        if not token:
            parts.append("<")
            at = sign + 1
            continue
        at = token.end()
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag:
            continue
        ends, attrs = bool(token["end"] or token["end2"]), token["attrs"] or token["attrs2"] or ""
        if tag in RAW and not ends:
            stop = _RAW_ENDS[tag].search(html, at)
            # Without its end tag, a script or style runs to the end; others are ignored.
            at = stop.start() if stop else len(html) if tag in ("script", "style") else at
        elif tag == "a":
            link = not ends
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close()
            link = False
            if ends:
                depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == tag), 0)
                if depth:
                    del stack[depth:]
            elif tag != "hr":
                while stack[-1][0] in CLOSES.get(tag, ("p",)):
                    stack.pop()
                stack.append((tag, stack[-1][1] | _marks(tag, attrs)))
    close()
    return blocks
