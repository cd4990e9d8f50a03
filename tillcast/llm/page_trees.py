"""Parse a web page into a tree of containers and text blocks that can be merged across a site."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Container roles declared by the markup. FURNITURE is boilerplate, such as navigation or ads.
UNMARKED, ARTICLE, FURNITURE = range(3)

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea
    title video""".split()
)
_PARAGRAPH_TAGS = set(
    "address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary".split()
)
_CONTAINER_TAGS = set(
    """article aside center details dialog div dl fieldset figure footer form header main menu nav
    ol section table td th tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and class name tokens that mark an element as boilerplate.
_BOILERPLATE_NAMES = set(
    """ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer form masthead menu nav navbar
    navigation newsletter notice promo related share sidebar social sponsor sponsored""".split()
)
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LETTERS_PATTERN = re.compile("[a-z]+")


@dataclass
class Node:
    """A container element. Nodes with the same DOM path across a site's pages share a ``key``."""

    key: int
    parent: int
    role: int
    is_wrapped: bool = False
    children: Counter = field(default_factory=Counter)

    @property
    def style(self) -> int:
        """A hash of the node's distinct child labels, in order of first appearance."""
        return hash_text(" ".join(self.children))


@dataclass
class TextBlock:
    """A paragraph with its container's node index (``place``) and its link character count."""

    place: int
    text: str
    link_chars: int


def hash_text(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash of ``text``, which fits in a Spark long."""
    return xxhash.xxh64_intdigest(text.encode(errors="replace"), seed % 2**64) >> 1


def parse_page(html: str, site_key: int) -> tuple[list[Node], list[TextBlock]]:
    """Return a page's container nodes, parents first, and visible text blocks in document order."""
    parser = _PageParser(site_key)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.nodes, parser.blocks


@dataclass(slots=True)
class _Element:
    tag: str
    place: int
    is_block: bool
    is_unseen: bool
    block_depth: int


class _PageParser(HTMLParser):
    def __init__(self, site_key: int):
        super().__init__()
        self.nodes = [Node(site_key, -1, UNMARKED)]
        self.blocks = []
        self._open = [_Element("", 0, True, False, 0)]
        self._open_tags = Counter()
        self._parts, self._link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        if is_block:
            self._end_implied(tag)
        elif tag == "a":
            self.handle_endtag(tag)
        parent, attributes = self._open[-1], dict(attrs)
        name_tokens = _extract_name_tokens(attributes)
        skip_text = (
            parent.is_unseen or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        )
        if is_block:
            node_index = self._place(parent.place, tag, name_tokens)
            self._open.append(
                _Element(tag, node_index, True, skip_text, len(self._open))
            )
        else:
            in_code = self._open_tags["pre"] or self._open_tags["code"]
            skip_text = skip_text or not (
                in_code or _BOILERPLATE_NAMES.isdisjoint(name_tokens)
            )
            self._open.append(
                _Element(tag, parent.place, False, skip_text, parent.block_depth)
            )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if self._open_tags[tag]:
            while self._close_last() != tag:
                pass

    def handle_data(self, data):
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i, report=1):
        # Treat "<![...>" as a comment, as browsers do; some HTMLParser versions fail on it.
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(TextBlock(self._open[-1].place, text, link_chars))
            self._parts, self._link_chars = [], 0

    def _close_last(self) -> str:
        if self._open[-1].is_block:
            self.end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            block_tag := self._open[self._open[-1].block_depth].tag
        ) == "p" or block_tag in tags_to_close:
            self.handle_endtag(block_tag)

    def _place(self, parent_index: int, tag: str, name_tokens: list[str]) -> int:
        """Return the index of the node that holds a block element's text.

        A paragraph without name tokens uses its parent's node; any other element gets a new one.
        """
        parent = self.nodes[parent_index]
        label = ".".join([tag, *name_tokens])
        parent.children[label] += 1
        if tag in _PARAGRAPH_TAGS and not name_tokens:
            return parent_index
        key = hash_text(f"{label} {parent.children[label]}", parent.key)
        # Some sites wrap the whole page in a <form>, which must not make an <article> boilerplate.
        is_wrapped = parent.is_wrapped or tag == "form" and parent.role != FURNITURE
        is_wrapped = is_wrapped and (
            tag == "form" or _BOILERPLATE_NAMES.isdisjoint([tag, *name_tokens])
        )
        inherited_role = UNMARKED if is_wrapped and tag == "article" else parent.role
        self.nodes.append(
            Node(
                key,
                parent_index,
                _infer_role(inherited_role, {tag, *name_tokens}, tag),
                is_wrapped,
            )
        )
        return len(self.nodes) - 1


def _extract_name_tokens(attributes: dict[str, str | None]) -> list[str]:
    raw = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    return (
        sorted(set(_LETTERS_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", raw.lower()))))
        if raw
        else []
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _infer_role(inherited_role: int, name_tokens: set[str], tag: str) -> int:
    if tag == "main":
        return ARTICLE
    if inherited_role == FURNITURE or name_tokens & _BOILERPLATE_NAMES:
        return FURNITURE
    if tag == "article" or inherited_role == ARTICLE:
        return ARTICLE
    return FURNITURE if "header" in name_tokens else UNMARKED
