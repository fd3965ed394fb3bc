"""Parse HTML into text blocks, each annotated with its tag path."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that never have content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Inline elements, which do not start a new text block.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp small
    span strike strong sub sup time tt u var""".split()
)
# Elements whose content is not part of the visible page text.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Numeric character references this long are invalid and can exceed Python's digit limit for int conversion.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class TagPath:
    """A path from the document root, shared by elements with the same tags and names at every level."""

    parent: TagPath | None
    tag: str
    # Tokens from the last element's class, id and role. Digits are dropped so numbered siblings share a path.
    names: frozenset[str]
    children: dict[tuple[str, frozenset[str]], TagPath] = field(default_factory=dict)


class Block(NamedTuple):
    """A whitespace-normalized text block with its tag path and link text character count."""

    path: TagPath
    text: str
    linked: int


class _Element(NamedTuple):
    tag: str
    path: TagPath
    unseen: bool
    breaks: bool


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return the tag paths (parents first) and visible blocks (in document order). Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    return parser.paths, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.paths = [TagPath(None, "", frozenset())]
        self.blocks: list[Block] = []
        self._open = [_Element("", self.paths[0], unseen=False, breaks=True)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_line_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "hr" or (tag == "br" and self._after_line_break):
                self.end_block()
            elif tag == "br":
                self.handle_data(" ")
                self._after_line_break = True
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        is_block = tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS
        if is_block:
            while (
                (open_tag := self._open[-1].path.tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                if self._open[-1].tag in _INVISIBLE_TAGS:
                    break
                self.handle_endtag(open_tag)
        elif tag == "a":
            self.handle_endtag("a")

        parent = self._open[-1]
        path = parent.path
        is_invisible = parent.unseen or is_hidden or tag in _INVISIBLE_TAGS
        if is_block:
            if not is_invisible:
                self.end_block()
            path = self._step(
                path,
                tag,
                " ".join(attributes.get(name, "") for name in ("class", "id", "role")),
            )
        self._open.append(
            _Element(tag, path, is_invisible, is_block and not is_invisible)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE_TAGS and self._open[-1].tag not in _INLINE_TAGS:
            return
        while self._open_tags[tag]:
            if self._open[-1].breaks:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0
            self._after_line_break &= data.isspace()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...`` sections as browsers do, because the base class rejects unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._open[-1].path, text, min(self._linked, len(text)))
            )
        self._pieces, self._linked, self._after_line_break = [], 0, False

    def _step(self, parent: TagPath, tag: str, names: str) -> TagPath:
        key = (tag, frozenset(part.lower() for part in _NAME_PART.findall(names)))
        if key not in parent.children:
            parent.children[key] = TagPath(parent, *key)
            self.paths.append(parent.children[key])
        return parent.children[key]
