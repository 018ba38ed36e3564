"""Parse a web page into text blocks and the fingerprinted subtrees that contain them."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Standard HTML tags, grouped by how they affect the visible text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing sidebar social
    sponsor sponsored subscribe widget""".split()
)

FURNITURE = "furniture"
ARTICLE = "article"
MAIN = "main"
HEADLINE = "headline"

_NAME_WORDS = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate an element's role.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """The text between two block boundaries, with whitespace collapsed."""

    text: str
    is_mostly_links: bool


class Subtree(NamedTuple):
    """An element spanning the blocks from ``start`` (inclusive) to ``end`` (exclusive)."""

    fingerprint: int
    """A signed 64-bit hash of its tags and text. Attributes are excluded as they often vary."""
    role: str | None
    start: int
    end: int


class Page(NamedTuple):
    blocks: list[Block]
    subtrees: list[Subtree]


def parse_page(html: str) -> Page:
    """Parse any text as HTML. Unclosed elements are closed with their parent or at end of input."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    return Page(parser.blocks, parser.subtrees)


class _OpenElement(NamedTuple):
    tag: str
    role: str | None
    start: int
    is_unshown: bool
    content: list[bytes]
    """The input to the fingerprint hash. An inline element shares its parent's list."""


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._stack = [_OpenElement("html", None, 0, False, [])]
        self._block_depths = [0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self._stack[-1].is_unshown:
                self._end_block()
            return
        is_block = tag in BLOCK_TAGS
        if is_block and not self._stack[-1].is_unshown:
            self._end_block()
        while is_block and self._is_ended_by(tag):
            self._close_from(self._block_depths[-1])
        parent = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        role = _infer_role(tag, attributes, in_article=self._open_tags["article"] > 0)
        is_hidden = (
            parent.is_unshown
            or _is_hidden(tag, attributes)
            or role == FURNITURE
            and not is_block
        )
        if is_block:
            self._block_depths.append(len(self._stack))
        content = [tag.encode()] if is_block else parent.content
        self._stack.append(
            _OpenElement(tag, role, len(self.blocks), is_hidden, content)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        # A misnested formatting tag, as in <b><p></b>, does not close the block inside it.
        crosses_blocks = tag in BLOCK_TAGS or self._stack[-1].is_unshown
        stop_depth = 0 if crosses_blocks else self._block_depths[-1]
        for depth in range(len(self._stack) - 1, stop_depth, -1):
            if self._stack[depth].tag == tag:
                self._close_from(depth)
                break

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unshown:
            self._pieces.append(data)
            self._link_length += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do, instead of failing on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._close_from(1)
        self._end_block()

    def _is_ended_by(self, tag: str) -> bool:
        """Return whether opening the block ``tag`` implicitly closes the innermost open block."""
        block = self._stack[self._block_depths[-1]]
        if self._stack[-1].is_unshown and not block.is_unshown:
            return False
        return block.tag == "p" or block.tag in IMPLICITLY_CLOSED_TAGS.get(tag, ())

    def _end_block(self) -> None:
        if not self._pieces:
            return
        collapsed = b" ".join("".join(self._pieces).encode(errors="replace").split())
        if text := collapsed.decode().strip():
            self.blocks.append(Block(text, 2 * self._link_length > len(text)))
            self._stack[-1].content.append(collapsed)
        self._pieces, self._link_length = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack[-1]
            is_block = element.tag in BLOCK_TAGS
            if is_block and not element.is_unshown:
                self._end_block()
            self._stack.pop()
            self._open_tags[element.tag] -= 1
            if is_block:
                self._block_depths.pop()
                self._record(element)

    def _record(self, element: _OpenElement) -> None:
        if len(self.blocks) > element.start:
            digest = xxh3_64_intdigest(b"\n".join(element.content))
            self._stack[-1].content.append(digest.to_bytes(8))
            fingerprint = digest - (1 << 63)
            end = len(self.blocks)
            self.subtrees.append(Subtree(fingerprint, element.role, element.start, end))


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    if tag in HIDDEN_TAGS or "hidden" in attributes:
        return True
    return "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))


def _infer_role(tag: str, attributes: dict[str, str], in_article: bool) -> str | None:
    """Infer an element's role from its markup. A header inside an article is not boilerplate."""
    aria_role = attributes.get("role", "").lower()
    if MAIN in (tag, aria_role):
        return MAIN
    boilerplate_markers = (
        {tag} if tag in BOILERPLATE_TAGS or aria_role in BOILERPLATE_ROLES else set()
    )
    if ("class" in attributes or "id" in attributes) and tag not in ("html", "body"):
        class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
        words = _NAME_WORDS.findall(_DESCRIPTIVE_NAME.sub("", class_and_id))
        boilerplate_markers |= BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
    if boilerplate_markers - {"header"} or boilerplate_markers and not in_article:
        return FURNITURE
    if ARTICLE in (tag, aria_role):
        return ARTICLE
    return HEADLINE if tag == "h1" else None
