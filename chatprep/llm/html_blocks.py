"""Web pages as sequences of text blocks, each with the path of elements that holds it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# Elements that start and end a block of text; all others only mark words within one.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main menu nav ol optgroup option p pre search section "
    "select summary table tbody td tfoot th thead title tr ul".split())
# Elements whose content is not text of the page.
_RAW_TAGS = frozenset("script style template noscript svg textarea".split())
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What an opening element closes, as its end tag may be left out.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "option": {"option"}, "body": {"head"}}
_LISTS = frozenset("ul ol dl table select menu".split())

_MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME_PARTS = re.compile(r"[a-z]{2,}")


@dataclass
class Block:
    """White space in ``text`` is normalized; ``path`` lists the open elements and their names."""

    text: str
    path: tuple[str, ...]
    linked: float


def read_blocks(html: str | None) -> list[Block]:
    """The text blocks of a whole page in order; null and empty pages have none.

    Character references are decoded, a line break counts as white space, and scripts, styles and
    comments are left out. Missing and stray end tags are put up with.
    """
    html = html or ""
    blocks: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    links = linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            path = tuple(part for _, parts in open_tags for part in parts)
            blocks.append(Block(text, path, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    at, raw_end = 0, None
    while at < len(html):
        found = _MARKUP.search(html, at)
        text = html[at:found.start() if found else len(html)]
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) if links else 0
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _RAW_TAGS:
            if not closing and not attributes.endswith("/"):
                raw_end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = raw_end.end() if raw_end else len(html)
        elif tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCK_TAGS:
            flush()
            if closing:
                depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
                if depth is not None:
                    del open_tags[depth:]
                continue
            if open_tags and open_tags[-1][0] == "p":
                open_tags.pop()
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] in _CLOSES.get(tag, ()):
                    del open_tags[i:]
                elif open_tags[i][0] in _LISTS:
                    break
            if tag not in _VOID_TAGS:
                names = " ".join(m[1] for m in _NAMES.finditer(attributes)) if "=" in attributes else ""
                open_tags.append((tag, (tag, *["." + part for part in _NAME_PARTS.findall(names.lower())])))
    flush()
    return blocks
