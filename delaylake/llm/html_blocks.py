"""Cutting a web page into leaf blocks: runs of text between block-level tags, each with its ancestors."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"(?:^|[\s/\"'])(?:(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))|(hidden)(?=[\s/]|$))", re.I)
NAME = re.compile(r"[a-z]+|(?<=[a-z])[A-Z][a-z]+|[A-Z]+")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their content is no markup or no text of the page; it is passed over up to the closing tag.
RAW = frozenset(
    "script style textarea title noscript template iframe svg annotation annotation-xml select object audio video canvas".split())
#: Those that a slash at the end of the tag closes, as in XML; elsewhere it means nothing.
CLOSED_BY_SLASH = frozenset("svg annotation annotation-xml".split())
#: Without a closing tag these hold the rest of the page; of the others only the opening tag is passed over then.
TEXT_ONLY = frozenset("script style textarea title template iframe".split())
BLOCK = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
#: Where a drawing ends: at its closing tag or before a block-level tag, but for markup embedded in the drawing.
DRAWING_END = re.compile(rf"<foreignobject\b.*?</foreignobject\s*>|</svg\s*>|(?=</?(?:{'|'.join(sorted(BLOCK))})[\s/>])", re.I | re.S)
#: An element that its own kind ends where no closing tag did.
SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
WITHIN = frozenset("ul ol menu dl table tbody thead tfoot".split())


@dataclass(slots=True)
class Block:
    """A leaf block: its text, its ancestors as (tag, names in class, id and role), and how much of it is links."""

    text: str
    path: tuple[tuple[str, str], ...]
    linked: int


def _names(attributes: str) -> str:
    """The lower-case words of class, id and role, space-joined."""
    found = " ".join("".join(x) for x in ATTRIBUTE.findall(attributes))
    return " ".join(x.lower() for x in NAME.findall(found))


def _end_of_content(page: str, at: int, tag: str) -> int:
    """Where the page goes on after an element whose content is passed over."""
    if tag == "svg":
        ends = (m for m in DRAWING_END.finditer(page, at) if m[0][:2].lower() != "<f")
    else:
        ends = re.compile(rf"</{re.escape(tag)}\s*>", re.I).finditer(page, at)
    found = next(ends, None)
    return found.end() if found else len(page) if tag in TEXT_ONLY else at


def blocks(page: str) -> list[Block]:
    """The leaf blocks of a page in page order; blocks without text are left out.

    Character references are decoded and white space becomes one space. Unclosed and stray tags are borne as browsers do:
    a block-level tag ends an open paragraph, a closing tag without its element is passed over.
    """
    found: list[Block] = []
    path: list[tuple[str, str]] = []
    text: list[str] = []
    linked = links = at = 0

    def end_block() -> None:
        nonlocal linked
        if text:
            whole = " ".join(html.unescape("".join(text)).split())
            if whole:
                found.append(Block(whole, tuple(x for x in path if x[0] in BLOCK or x[1]), linked))
            text.clear()
        linked = 0

    while match := TAG.search(page, at):
        start, stop = match.span()
        if start > at:
            text.append(page[at:start])
            if links:
                linked += start - at
        at = stop
        tag = match[2]
        if not tag:
            continue
        tag = tag.lower()
        if match[1]:
            if tag in BLOCK:
                end_block()
            if any(x[0] == tag for x in path):
                while path.pop()[0] != tag:
                    pass
                links = sum(x[0] == "a" for x in path) if links else 0
            continue
        if tag in RAW:
            if tag in CLOSED_BY_SLASH and match[3].endswith("/"):
                continue
            at = _end_of_content(page, at, tag)
            continue
        if tag == "br":
            text.append(" ")
            continue
        if tag in BLOCK:
            end_block()
            ends = SAME.get(tag, ())
            for k in range(len(path) - 1, -1, -1):
                if path[k][0] in ends or path[k][0] == "p":
                    del path[k:]
                elif path[k][0] in WITHIN or path[k][0] in BLOCK and path[k][0] not in ends:
                    break
        if tag not in VOID and not match[3].endswith("/"):
            path.append((tag, _names(match[3]) if match[3] else ""))
            links += tag == "a"
    if at < len(page):
        text.append(page[at:])
    end_block()
    return found
