"""Cutting an HTML page into its text blocks.

A block is the text between two tags that break a line. Each block knows the names of
the elements around it: tags, classes, ids and roles, as single lower-case words.
Broken markup is read as far as it goes: missing end tags are closed by the end of an
element further out, and stray ones are ignored.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Elements that begin and end a line in HTML.
BREAKING = frozenset("""
    address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre
    search section select summary table tbody td tfoot th thead tr ul""".split())
# Elements whose content is no text of the page.
HIDDEN = "script|style|title|template|noscript|iframe|textarea|noframes|noembed|svg"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_PEERS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
                    "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
# An svg element can end at its own tag. A slash there means nothing for the other hidden elements.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?!svg\b{_ATTRIBUTES}(?<=/)>)({HIDDEN})\b{_ATTRIBUTES}>.*?(?:</\1\b[^>]*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|</?[a-z!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMING = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    names: frozenset[str]
    tag: str
    text: str
    linked: int


def name_words(text: str) -> list[str]:
    """``mainMenu-top2`` becomes main, menu, top."""
    return [w.lower() for w in _WORD.findall(text)]


def text_blocks(page: str | None) -> list[Block]:
    """The non-empty blocks of a page in order. White space in a block is one blank, character references are decoded.

    ``linked`` is the number of characters inside links.
    """
    blocks: list[Block] = []
    open_tags: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    counts: dict[str, int] = {}
    parts: list[str] = []
    linked = link = at = 0
    page = page or ""

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            tag, names = open_tags[-1]
            blocks.append(Block(names, tag, text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def close(tag: str) -> None:
        while len(open_tags) > 1:
            name, _ = open_tags.pop()
            counts[name] -= 1
            if name == tag:
                break

    for mark in _MARKUP.finditer(page):
        if mark.start() > at:
            part = unescape(page[at:mark.start()])
            parts.append(part)
            linked += len(part) if link else 0
        at = mark.end()
        ending, tag, attributes = mark.group(2, 3, 4)
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            link = not ending
        elif tag == "br":
            parts.append(" ")
        if tag not in BREAKING:
            continue
        flush()
        link = 0
        if ending:
            if counts.get(tag):
                close(tag)
            continue
        if open_tags[-1][0] in _CLOSED_BY_PEERS.get(tag, ()) or (open_tags[-1][0] == "p" and tag != "button"):
            close(open_tags[-1][0])
        if tag in VOID:
            continue
        own = {tag}
        for found in _NAMING.finditer(attributes):
            own.update(name_words(found[1] or found[2] or found[3] or ""))
        names = open_tags[-1][1]
        open_tags.append((tag, names if own <= names else names | own))
        counts[tag] = counts.get(tag, 0) + 1
    parts.append(unescape(page[at:]))
    flush()
    return blocks
