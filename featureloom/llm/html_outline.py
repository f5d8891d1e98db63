"""Parse an HTML page into text fragments and the elements that span them."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

# HTML tag categories: text blocks, all block-level elements, and void elements.
PROSE_TAGS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body caption center details dialog div dl fieldset figure footer form "
    "header hgroup hr html legend main menu nav ol section summary table tbody td tfoot th thead "
    "tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# End of input terminates any unclosed construct, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<(?:
        (script|style|textarea|title)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LONG_NUMBER = re.compile(r"&#0*+([0-9]{0,8}+)[0-9]*+(?<=[0-9]{9})")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning `Outline.pieces[start:stop]`.

    `signature` is a hash of its tag, its direct text and its children's signatures. Attributes
    are excluded because they often vary between pages that share a template.
    """

    tag: str
    attributes: str
    start: int
    stop: int = 0
    signature: int = 0
    n_chars: int = 0
    content: list[str] = field(default_factory=list)


class Outline:
    """Linear-time HTML parser that tolerates malformed markup.

    `pieces` holds text fragments, with None marking block boundaries. `elements` lists the elements
    that contain text, in post-order. Scripts, styles, the title and comments are skipped.
    """

    def __init__(self, page_html: str):
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        root = Element("", "", 0)
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        parts = _MARKUP.split(page_html)
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            *(parts[n::5] for n in range(2, 6))
        ):
            if tag:
                self._add_tag(tag.lower(), attributes, bool(closing_slash))
            if text:
                self._add_text(text)
        while len(self._open) > 1:
            self._close()

    def text(self, excluded_ranges: Iterable[tuple[int, int]]) -> str:
        """Return the text outside the given `pieces` ranges as trimmed blocks joined by blank lines."""
        blocks, cursor, end = [[]], 0, len(self.pieces)
        for start, stop in sorted([*excluded_ranges, (end, end)]):
            for piece in self.pieces[cursor:start]:
                if piece is None:
                    blocks.append([])
                else:
                    blocks[-1].append(piece)
            if None in self.pieces[max(cursor, start) : stop]:
                blocks.append([])
            cursor = max(cursor, stop)
        texts = (" ".join("".join(block).split()) for block in blocks if block)
        return "\n\n".join(filter(None, texts))

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_NUMBER.sub(r"&#0\1", text))
        self.pieces.append(text)
        if trimmed := text.strip():
            self._open[-1].content.append(trimmed)
            self._open[-1].n_chars += len(trimmed)

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in VOID_TAGS:
            self.pieces.append(None if tag in BLOCK_TAGS else " " * (tag == "br"))
        elif is_end_tag:
            # An inline end tag cannot close a block element nested inside it.
            while self._open_tags[tag] and (
                tag in BLOCK_TAGS or self._open[-1].tag not in BLOCK_TAGS
            ):
                if self._close() == tag:
                    break
        elif tag in BLOCK_TAGS or not attributes.endswith("/"):
            element = Element(tag, attributes, 0)
            if tag in BLOCK_TAGS:
                while (
                    open_tag := self._open_blocks[-1].tag
                ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                    self._close()
                self._open_blocks.append(element)
            element.start = len(self.pieces)
            self.pieces.append(None if tag in BLOCK_TAGS else "")
            self._open.append(element)
            self._open_tags[tag] += 1

    def _close(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._open_blocks[-1]:
            self._open_blocks.pop()
            self.pieces.append(None)
        if element.n_chars:
            content = "\0".join([element.tag, *element.content])
            element.stop, element.signature = (
                len(self.pieces),
                xxh3_64_intdigest(content) >> 1,
            )
            self._open[-1].content.append(str(element.signature))
            self._open[-1].n_chars += element.n_chars
            self.elements.append(element)
        return element.tag
