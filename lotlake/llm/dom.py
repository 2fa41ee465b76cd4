"""Lenient HTML parser that builds a tree of layout branches containing text blocks."""

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

# Deeper elements are merged into their ancestor, and excess siblings of one kind into one branch.
# Both limits only merge branches; no text is dropped.
MAX_DEPTH, MAX_SIBLINGS = 24, 16

# Void elements (no content), layout containers, and elements that hold a single text block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_LAYOUT_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup"
    " main menu nav ol section table td ul".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary th tr".split()
)
# Open blocks that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags and class, id or role keywords that mark a branch as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright footer header masthead menu modal"
    " nav navbar navigation newsletter notice pagination popup promo related replies share sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)
_CONTROL_TAGS = frozenset("audio button canvas object select svg video".split())

_ATTRIBUTE_LIST_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)"
    r"|[!?][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Branch:
    """A tree node for a layout element, or the leaf that holds an element's direct text.

    `key` is stable across all pages of a site that have the same element at the same position.
    `style` counts the node's children by label.
    """

    def __init__(self, label: str, parent: "Branch | None" = None) -> None:
        self.parent = parent
        self.style: Counter[str] = Counter()
        self.leaf: Branch | None = None
        self.is_furniture = self.has_title = False
        self.in_article = bool(parent and parent.in_article)
        self.chars = 0
        if parent:
            parent.style[label] = sibling_index = min(
                parent.style[label] + 1, MAX_SIBLINGS
            )
            label = f"{parent.key}/{label}/{sibling_index}"
        self.key = text_hash(label)
        self.path = [*parent.path, self.key] if parent else [self.key]


class Block(NamedTuple):
    """A text block's leaf node, whitespace-normalised text and non-link character count."""

    leaf: Branch
    text: str
    plain_chars: int


class _OpenElement(NamedTuple):
    """An open element and the parser state that applies to the text inside it."""

    tag: str
    block: str
    branch: Branch
    is_hidden: bool
    is_link: bool


class Page:
    """A parsed page with its `branches` (parents first) and visible `blocks` (in reading order)."""

    def __init__(self, markup: str, site: str) -> None:
        self.branches, self.blocks = [Branch(site)], []
        self._open = [_OpenElement("", "", self.branches[0], False, False)]
        self._depths: dict[str, list[int]] = {"": [0]}
        self._texts, self._link_chars = [], 0
        parts = _MARKUP_PATTERN.split(markup)
        self._text(parts[0])
        for is_end, tag, attributes, text in zip(
            *(parts[group::5] for group in (2, 3, 4, 5))
        ):
            if is_end:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()
        self._settle_furniture()

    def _text(self, text: str) -> None:
        element = self._open[-1]
        if not element.is_hidden:
            self._texts.append(text := html.unescape(text))
            self._link_chars += len(text) if element.is_link else 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _TEXT_BLOCK_TAGS or tag in _LAYOUT_TAGS
        if tag == "br":
            self._text(" ")
        elif is_block or tag == "hr":
            self._end_block()
            while (
                block := self._open[-1].block
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(block)
        is_empty = tag in _VOID_TAGS or (
            attributes.endswith("/") and not is_block and tag != "a"
        )
        if is_empty or tag in ("html", "head", "body"):
            return

        _, block, branch, is_hidden, is_link = self._open[-1]
        keywords, hides_content = _parse_attributes(attributes)
        if not is_block:
            hides_content = hides_content or tag in _CONTROL_TAGS
        elif (keywords or tag in _LAYOUT_TAGS) and len(branch.path) < MAX_DEPTH:
            branch = self._branch(tag, keywords, branch)
        branch.has_title |= tag in ("h1", "main")
        is_link = is_link or (tag == "a" and not branch.in_article)
        self._depths.setdefault(tag, []).append(len(self._open))
        block = tag if is_block else block
        self._open.append(
            _OpenElement(tag, block, branch, is_hidden or hides_content, is_link)
        )

    def _branch(self, tag: str, keywords: list[str], parent: Branch) -> Branch:
        """Add a child branch. An article's header holds its title, so it isn't boilerplate."""
        branch = Branch(".".join([tag, *keywords]), parent)
        markers = _BOILERPLATE_KEYWORDS.intersection(
            keywords
        ) | _BOILERPLATE_TAGS.intersection([tag])
        branch.is_furniture = bool(
            markers - {"header"} if parent.in_article else markers
        )
        branch.in_article |= tag in ("article", "main")
        self.branches.append(branch)
        return branch

    def _end(self, tag: str) -> None:
        """Close the innermost `tag` and its descendants. Inline end tags never close a block."""
        is_block = tag in _TEXT_BLOCK_TAGS or tag in _LAYOUT_TAGS
        if is_block:
            self._end_block()
        depths = self._depths.get(tag)
        if depths and (is_block or depths[-1] > self._depths[self._open[-1].block][-1]):
            self._close(depths[-1])

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            branch = self._open[-1].branch
            if not branch.leaf:
                branch.leaf = Branch("#text", branch)
                self.branches.append(branch.leaf)
            plain_chars = max(len(text) - self._link_chars, 0)
            branch.leaf.chars += plain_chars
            self.blocks.append(Block(branch.leaf, text, plain_chars))
        self._texts, self._link_chars = [], 0

    def _settle_furniture(self) -> None:
        """Propagate boilerplate flags, exempting wrappers around the title and most of the text."""
        root, *descendants = self.branches
        for branch in reversed(descendants):
            branch.parent.chars += branch.chars
            branch.parent.has_title |= branch.has_title
        for branch in descendants:
            is_wrapper = branch.has_title and 2 * branch.chars > root.chars
            branch.is_furniture &= not is_wrapper
            branch.is_furniture |= branch.parent.is_furniture


def text_hash(text: str) -> int:
    """Return a 64-bit hash that fits Spark's signed long type."""
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id and role keywords (without digits) and whether it is hidden."""
    if not attributes:
        return [], False
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return (
        sorted({word.lower() for word in _NAME_WORD_PATTERN.findall(names)}),
        is_hidden,
    )
