"""Text blocks of an HTML page with the containers that hold them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# A comment, an element whose content is not markup, a tag, or a tag that the
# end of the page cuts off.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|select)\b.*?(?:</(?P=raw)\b[^>]*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|<[a-z].*\Z", re.I | re.S)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

CONTAINERS = frozenset("body main article section div aside nav header footer form table tbody tr td th ul ol li dl "
                       "dd dt figure figcaption blockquote details dialog fieldset center".split())
# Elements that end the text before them without holding blocks of their own.
BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 pre hr address caption summary option".split())
# Containers that are not part of an article, by element ...
ASIDE_TAGS = frozenset("nav aside footer form dialog header".split())
# ... and by a word of their class, id or role. Such words on the elements in
# NEVER_ASIDE tell about the page ("right-sidebar", "comments-open"), not about them.
NEVER_ASIDE = frozenset("body main article".split())
COMMENT_WORDS = frozenset("comment comments reply replies respond disqus".split())
ASIDE_WORDS = frozenset("ad ads advert advertisement advertising banner sponsor sponsored promo promotion menu nav "
                        "navbar navigation breadcrumb breadcrumbs sidebar masthead footer cookie cookies consent "
                        "gdpr notice popup modal newsletter subscribe share sharing social related recommended "
                        "widget pagination pager login search".split()) | COMMENT_WORDS
# A container with this share of a page's prose is not beside the article,
# whatever its name, unless it holds the readers' comments.
MOST_PROSE = 0.75


@dataclass
class Block:
    """A piece of running text: ``path`` names its containers from the
    outermost to the innermost, ``linked`` is the length of its link texts."""
    path: str
    text: str
    linked: int
    heading: bool
    aside: bool

    @property
    def prose(self) -> int:
        """Length of the text that is not part of a link."""
        return max(len(self.text) - self.linked, 0)


def _class_names(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """The first class (or id or role) of a tag without digits, whether any
    of them names a part beside the article, and whether it names comments."""
    found = _CLASS.findall(attributes) if "=" in attributes else None
    if not found:
        return "", False, False
    names = " ".join(a or b or c for a, b, c in found).lower().split()
    if tag in NEVER_ASIDE:
        # Comments are often articles of their own; then the whole name says so.
        comment = tag == "article" and not COMMENT_WORDS.isdisjoint(names)
        aside = comment
    else:
        words = re.findall(r"[a-z]+", " ".join(names))
        aside, comment = not ASIDE_WORDS.isdisjoint(words), not COMMENT_WORDS.isdisjoint(words)
    return re.sub(r"\d+", "", names[0]) if names else "", aside, comment


def _leave_out_named(blocks: list[Block], marks: list[int], parents: list[int]) -> None:
    """Mark the blocks in containers whose name tells that they are aside,
    but for containers with most of the page's prose. ``marks`` numbers the
    innermost such container of each block (-1: none), ``parents`` the one
    around each of them."""
    prose = [0] * len(parents)
    total = 0
    for b, mark in zip(blocks, marks):
        total += 0 if b.aside else b.prose
        if mark >= 0 and not b.aside:
            prose[mark] += b.prose
    for i in range(len(parents) - 1, -1, -1):
        if parents[i] >= 0:
            prose[parents[i]] += prose[i]
    aside: list[bool] = []
    for size, parent in zip(prose, parents):
        aside.append(not total or size < MOST_PROSE * total or parent >= 0 and aside[parent])
    for b, mark in zip(blocks, marks):
        b.aside = b.aside or mark >= 0 and aside[mark]


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order, texts decoded and white space collapsed.

    Paths hold the tag and the first class of every container, digits left
    out, so that pages made from one template share them. Missing end tags
    are tolerated; what the end of the page cuts off in a tag is dropped.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, str, bool, int]] = []  # tag, name in the path, whether aside, container aside by name
    marks: list[int] = []
    parents: list[int] = []
    text: list[str] = []
    linked, in_link, heading = 0, False, False

    def flush() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            blocks.append(Block("/".join(name for _, name, _, _ in stack), joined, linked, heading,
                                bool(stack) and stack[-1][2]))
            marks.append(stack[-1][3] if stack else -1)
        text.clear()
        linked = 0

    at, html = 0, html or ""
    for m in _MARKUP.finditer(html):
        piece = html[at:m.start()]
        at = m.end()
        if piece:
            text.append(piece)
            linked += len(piece) * in_link
        tag = (m["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = not m["end"]
        elif tag in BREAKS:
            flush()
            heading = tag[0] == "h" and not m["end"]
        elif tag in CONTAINERS:
            flush()
            heading = False
            if m["end"]:
                for depth in range(len(stack) - 1, -1, -1):
                    if stack[depth][0] == tag:
                        del stack[depth:]
                        break
            else:
                first, named_aside, comment = _class_names(tag, m["attributes"])
                within_aside, mark = stack[-1][2:] if stack else (False, -1)
                aside = within_aside or comment or tag in ASIDE_TAGS and not (
                    tag == "header" and any(t in ("article", "main") for t, _, _, _ in stack))
                if named_aside and not aside:
                    parents.append(mark)
                    mark = len(parents) - 1
                stack.append((tag, f"{tag}.{first}" if first else tag, aside, mark))
    text.append(html[at:])
    flush()
    _leave_out_named(blocks, marks, parents)
    return blocks
