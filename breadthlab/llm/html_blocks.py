"""Cut an HTML page into blocks of text, each with the path of tags that it lies in.

Elements that browsers show on lines of their own end a block, as do line breaks between
paragraphs; inline markup does not. The contents of scripts, styles and other elements that
are never shown as text are skipped, whatever they contain. Unclosed and misplaced tags are
tolerated as browsers do: an end tag closes what was opened inside its element.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"
    r"|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*)>?",
    re.S,
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = frozenset("script style noscript template textarea select svg math iframe object canvas title".split())
#: Of these, a tag that ends in a slash is a whole element.
FOREIGN = frozenset({"svg", "math"})
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong"
    " sub sup time tt u var wbr br button input".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of the first kind closes an open element of the second.
CLOSES = {
    **dict.fromkeys("p div ul ol dl table h1 h2 h3 h4 h5 h6 section article aside nav header footer form pre blockquote".split(), {"p"}),
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "tr": {"p", "tr", "td", "th"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "option": {"option"},
}
SPACE = re.compile(r"\s+")


@dataclass
class Block:
    """A block's text, with white space as single spaces, and its path: tags with their classes, from the outside in."""

    text: str
    path: tuple[str, ...]
    linked: int


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page that hold any text, in page order."""
    found: list[Block] = []
    open_tags: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = at = 0

    def finish() -> None:
        nonlocal linked
        text = SPACE.sub(" ", "".join(parts)).strip()
        if text:
            found.append(Block(text, tuple(words for tag, words in open_tags if tag not in INLINE), linked))
        parts.clear()
        linked = 0

    while token := TOKEN.search(html, at):
        if token.start() > at:
            parts.append(unescape(html[at : token.start()]))
            linked += (token.start() - at) * any(tag == "a" for tag, _ in open_tags)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            finish()
        elif tag == "br":
            parts.append("\n")
        if token["end"]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None and (tag not in INLINE or all(t in INLINE for t, _ in open_tags[depth:])):
                del open_tags[depth:]
        elif tag in FOREIGN and token["rest"].endswith("/"):
            continue
        elif tag in HIDDEN:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in EMPTY:
            closed = CLOSES.get(tag, ())
            while closed and open_tags and (open_tags[-1][0] in closed or open_tags[-1][0] in INLINE):
                if open_tags[-1][0] in INLINE and not any(t in closed for t, _ in open_tags):
                    break
                open_tags.pop()
            names = " ".join(next(x for x in value.groups() if x is not None) for value in ATTRIBUTE.finditer(token["rest"]))
            open_tags.append((tag, f"{tag} {names}".lower().strip()))
    parts.append(unescape(html[at:]))
    finish()
    return found
