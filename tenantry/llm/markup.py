"""Parse an HTML page into a sequence of text blocks, each with its DOM path."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Block-level elements end the current text block; void elements have no end tag.
BLOCK_TAGS = (
    "html body main article section div header footer nav aside menu dialog form fieldset legend label button"
    " select option h1 h2 h3 h4 h5 h6 hgroup p pre blockquote address center ul ol li dl dt dd table caption"
    " thead tbody tfoot tr td th figure figcaption details summary hr"
).split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Maps each page region to the tags and the class, id and role keywords that identify it.
REGIONS = {
    "content": ("main article", "main article content post entry story"),
    "header": ("header", "header masthead topbar logo"),
    "footer": ("footer", "footer foot contentinfo copyright legal"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside complementary widget related recommended popular trending rail",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert modal popup overlay dialog paywall disclaimer",
    ),
    "advert": (
        "",
        "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner",
    ),
    "sharing": ("", "share sharing social tags"),
    "form": (
        "form button select label",
        "form newsletter subscribe signup login search",
    ),
    "comments": ("", "comment comments reply replies respond responses discussion"),
    "hidden": ("", "hidden"),
}

# A path is a set of these tag and region names, encoded as an integer bitmask.
PATH_BITS = {
    name: 1 << bit
    for bit, name in enumerate([*(f"<{tag}>" for tag in [*BLOCK_TAGS, "a"]), *REGIONS])
}
BOILERPLATE_MASK = sum(
    PATH_BITS[region] for region in REGIONS if region not in ("content", "header")
)

_TAG_BITS = {name[1:-1]: bit for name, bit in PATH_BITS.items() if name.startswith("<")}
_TAG_REGIONS = {
    tag: PATH_BITS[region]
    for region, (tags, _) in REGIONS.items()
    for tag in tags.split()
}
_WORD_REGIONS = {
    word: PATH_BITS[region]
    for region, (_, words) in REGIONS.items()
    for word in words.split()
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Class names such as "has-sidebar" describe a layout or a topic, not the element's own role in the page.
_LAYOUT_MODIFIER_PATTERN = re.compile(
    r"(?<![A-Za-z])(?:has|with|no|tag|category)[-_]\S*"
)
# Numbers this large are not valid code points, and Python's int() rejects strings with thousands of digits.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A run of text between two block-level tags."""

    text: str
    path: int
    link_share: float
    # Serial number of the parent of the block's element, and the block's nesting depth.
    parent: int
    depth: int
    # Depth of the lowest common ancestor of this block and the previous one.
    shared_depth: int


class _Element(NamedTuple):
    tag: str
    path: int
    serial: int
    # Stack index of the nearest block-level element (possibly this one), and the block-level nesting depth.
    block_at: int
    depth: int


def parse_text_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed.

    Scripts, styles, comments and the title are skipped. Missing and unmatched end tags are tolerated.
    """
    parser = _BlockParser()
    parts = _MARKUP_PATTERN.split(
        _OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    )
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


def _regions_from_attributes(attributes: str) -> int:
    region_mask = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for word in _NAME_WORD_PATTERN.findall(
                _LAYOUT_MODIFIER_PATTERN.sub("", value)
            ):
                region_mask |= _WORD_REGIONS.get(word.lower(), 0)
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            region_mask |= PATH_BITS["hidden"]
    return region_mask


class _BlockParser:
    """Track the stack of open elements and accumulate text blocks."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.stack = [_Element("", 0, 0, 0, 0)]
        self.open_at = defaultdict(list)
        self.pieces = []
        self.linked = 0
        self.serial = 0
        self.shallowest = 0

    def add_text(self, text: str) -> None:
        self.pieces.append(text := unescape(text))
        if self.stack[-1].path & _TAG_BITS["a"]:
            self.linked += len(text.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            block_index = self.stack[-1].block_at
            element = self.stack[block_index]
            parent = self.stack[self.stack[max(block_index - 1, 0)].block_at]
            link_density = min(self.linked / len(text), 1.0)
            self.blocks.append(
                Block(
                    text,
                    element.path,
                    link_density,
                    parent.serial,
                    element.depth,
                    self.shallowest,
                )
            )
            self.shallowest = element.depth
        self.pieces, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag != "a" and tag in _TAG_BITS
        use_attributes = (
            attributes
            and tag not in ("html", "body")
            and not self.stack[-1].path & _TAG_BITS["pre"]
        )
        region_mask = _TAG_REGIONS.get(tag, 0) | (
            _regions_from_attributes(attributes) if use_attributes else 0
        )
        if is_block:
            self.end_block()
            while (
                enclosing := self.stack[self.stack[-1].block_at]
            ).tag == "p" or enclosing.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop_from(enclosing.block_at)
        if tag in _VOID_TAGS:
            self.pieces.append(" " if tag == "br" else "")
            return
        if region_mask & BOILERPLATE_MASK and not is_block:
            self.end_block()
            is_block = True
        parent = self.stack[-1]
        inherited_path = parent.path
        if tag == "main":
            inherited_path &= ~BOILERPLATE_MASK & ~PATH_BITS["header"]
        elif tag == "article":
            inherited_path &= ~PATH_BITS["form"]
        self.serial += 1
        self.open_at[tag].append(len(self.stack))
        block_index = len(self.stack) if is_block else parent.block_at
        path = inherited_path | _TAG_BITS.get(tag, 0) | region_mask
        self.stack.append(
            _Element(tag, path, self.serial, block_index, parent.depth + is_block)
        )

    def close(self, tag: str) -> None:
        if not self.open_at[tag]:
            if tag in ("p", "br"):
                self.pieces.append(" ")
            return
        index = self.open_at[tag][-1]
        if self.stack[index].block_at == index:
            self.end_block()
            self._pop_from(index)
        elif index > self.stack[-1].block_at:
            self._pop_from(index)

    def _pop_from(self, index: int) -> None:
        while len(self.stack) > index:
            self.open_at[self.stack.pop().tag].pop()
        self.shallowest = min(self.shallowest, self.stack[-1].depth)
