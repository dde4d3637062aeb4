"""Parse HTML pages into leaf text blocks and extract features for block classification."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise
from zlib import crc32

# Block-level elements, void elements, and elements whose content is never rendered as text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"button", "select"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}

# Tags and class/id/role tokens that indicate main content or boilerplate.
_MAIN_TAGS = frozenset({"article", "main"})
_MAIN_WORDS = frozenset("article articlebody content entry main post story".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion footer header masthead menu meta modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond share "
    "sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+>?
        (?P<inside>.*?)(?:</(?P=raw)\b[^>]*+>?|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element with state inherited from its `parent`. `container` is its nearest block-level ancestor.

    `mark` is the semantic hint from its own tag and class/id/role tokens: "main", "surrounding" (boilerplate) or empty.
    `region` is resolved from its own and its ancestors' hints. `prose` counts the non-link characters in its direct
    child blocks, and `all_prose` counts them at any depth.
    """

    tag: str = ""
    parent: "Element | None" = None
    container: "Element | None" = None
    tags: frozenset[str] = frozenset()
    names: tuple[str, ...] = ()
    mark: str = ""
    in_link: bool = False
    unseen: bool = False
    has_headline: bool = False
    region: str = "unmarked"
    prose: int = 0
    all_prose: int = 0


@dataclass
class Block:
    """The text between two block boundaries, with whitespace collapsed, and its enclosing element."""

    text: str
    element: Element
    linked: float

    @property
    def container(self) -> Element:
        """The element that contains this block and its siblings."""
        return self.element.container or self.element


@dataclass
class Page:
    """A page's title and text blocks in document order."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)

    @classmethod
    def of(cls, html: str, ignore_hints: bool = False) -> "Page":
        """Parse arbitrary input in linear time. Like a browser, infer missing end tags and ignore unmatched ones.

        If `ignore_hints`, treat the page as if it had no semantic tags or class/id/role tokens.
        """
        parser, position = _BlockParser(cls()), 0
        for markup in _MARKUP.finditer(html):
            parser.add_text(html[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                parser.end(markup["tag"].lower())
            elif markup["tag"]:
                parser.start(markup["tag"].lower(), markup["attributes"])
            elif markup["raw"] and markup["raw"].lower() == "title":
                parser.page.title = parser.page.title or " ".join(
                    _decode_entities(markup["inside"]).split()
                )
        parser.add_text(html[position:])
        parser.end_block()
        (_remove_semantic_hints if ignore_hints else _assign_regions)(parser.elements)
        return parser.page

    def is_marked(self) -> bool:
        """Return whether the markup identifies any block as main content."""
        return any(block.element.region == "main" for block in self.blocks)

    def joints(self) -> list[int]:
        """Return the transition type into each block: 2 if the region changes, 1 if the container is the same, else 0."""
        return [
            (
                2
                if block.element.region != previous.element.region
                else int(block.container is previous.container)
            )
            for previous, block in pairwise([Block("", Element(), 0), *self.blocks])
        ]

    def features(self, num_features: int) -> list[list[int]]:
        """Hash each block's features into `num_features` buckets, seeding by region so each has its own features."""
        total_prose = max(
            sum(len(block.text) * (1 - block.linked) for block in self.blocks), 1
        )
        hashed_features = []
        after_headline = False
        is_marked = self.is_marked()
        for block in self.blocks:
            element, container = block.element, block.container
            after_headline |= element.tag == "h1"
            feature_names = [
                f"tag {element.tag}",
                f"container {container.tag}",
                *(f"in {tag}" for tag in sorted(element.tags)),
                *(f"name {name}" for name in element.names),
                f"container's share {int(4 * container.prose / total_prose)}",
                f"container's whole share {int(4 * container.all_prose / total_prose)} headline {container.has_headline}",
                f"links {int(3 * block.linked + 0.9)}",
                f"length {min(len(block.text).bit_length(), 10)}",
                f"sentence {block.text[-1] in '.!?。'}",
                f"copyright {'©' in block.text}",
                f"title {self.title.startswith(block.text)} heading {element.tag in _HEADINGS}",
                f"after the headline {after_headline}",
                f"page marks its article {is_marked}",
                f"page of {min(len(self.blocks), 4)} blocks",
            ]
            region_seed = crc32(element.region.encode())
            hashed_features.append(
                [
                    crc32(feature.encode(), region_seed) % num_features
                    for feature in feature_names
                ]
            )
        return hashed_features


class _BlockParser:
    """Tracks the stack of open elements and buffers the current block's text."""

    def __init__(self, page: Page):
        self.page = page
        self.open = [Element()]
        self.open_counts = Counter()
        self.open_blocks, self.elements = self.open.copy(), self.open.copy()
        self.parts, self.linked = [], 0

    def add_text(self, raw: str) -> None:
        if raw and not self.open[-1].unseen:
            self.parts.append(_decode_entities(raw))
            self.linked += len(self.parts[-1].strip()) * self.open[-1].in_link

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            element = self.open_blocks[-1]
            link_chars = min(self.linked, len(text))
            self.page.blocks.append(Block(text, element, link_chars / len(text)))
            self.page.blocks[-1].container.prose += len(text) - link_chars
            element.all_prose += len(text) - link_chars
        self.parts, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.open_blocks[-1].tag, ()):
                self.end(self.open_blocks[-1].tag)
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or tag in _NON_TEXT_TAGS and attributes.endswith("/"):
            return
        self.open.append(
            _create_child(self.open[-1], self.open_blocks[-1], tag, attributes)
        )
        self.elements.append(self.open[-1])
        self.open_counts[tag] += 1
        if tag in _BLOCK_TAGS:
            self.open_blocks.append(self.open[-1])

    def end(self, tag: str) -> None:
        while self.open_counts[tag]:
            if self.open[-1] is self.open_blocks[-1]:
                self.end_block()
                self.open_blocks.pop()
            closed_tag = self.open.pop().tag
            self.open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return


def _decode_entities(raw: str) -> str:
    return unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", raw)) if "&" in raw else raw


def _create_child(
    parent: Element, container: Element, tag: str, attributes: str
) -> Element:
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    identifiers = " ".join(
        attrs[name] for name in ("class", "id", "role") if name in attrs
    )
    tokens = [
        word.lower()
        for word in _NAME_WORD.findall(_STATE_CLASS.sub("", identifiers))
        if tag not in ("html", "body")
    ]
    if tag != "main" and (
        tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(tokens)
    ):
        hint = "surrounding"
    else:
        hint = "main" if tag in _MAIN_TAGS or not _MAIN_WORDS.isdisjoint(tokens) else ""
    is_hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    return Element(
        tag,
        parent,
        container,
        tags=parent.tags | {tag} if tag in _BLOCK_TAGS else parent.tags,
        names=tuple(dict.fromkeys(tokens)) or parent.names,
        mark=hint,
        in_link=parent.in_link or tag == "a" and "href" in attrs,
        unseen=parent.unseen or is_hidden,
        has_headline=tag == "h1",
    )


def _remove_semantic_hints(elements: list[Element]) -> None:
    semantic_tags = _MAIN_TAGS | _BOILERPLATE_TAGS
    for element in elements:
        element.tag, element.names = (
            "div" if element.tag in semantic_tags else element.tag
        ), ()
        element.tags = frozenset(
            "div" if tag in semantic_tags else tag for tag in element.tags
        )


def _assign_regions(elements: list[Element]) -> None:
    """Propagate semantic hints down the tree. Boilerplate regions override nested hints, such as a comment's
    `<article>`, except for the headline in an article's own header. An element containing the headline and most of the
    non-link text, such as a page-wide form or a `content-sidebar` wrapper, does not start a boilerplate region.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.all_prose += element.all_prose
        element.parent.has_headline |= element.has_headline
    for element in descendants:
        parent_region = element.parent.region
        outer_container = element.container.container or root
        is_header = element.tag == "header" or "header" in element.names
        wraps_page = (
            element.has_headline
            and not is_header
            and 2 * element.all_prose > root.all_prose
        )
        if (
            element.tag == "main"
            or element.tag == "h1"
            and outer_container.region == "main"
        ):
            element.region = "main"
        elif (
            parent_region == "surrounding"
            or element.mark == "surrounding"
            and wraps_page
        ):
            element.region = parent_region
        else:
            element.region = element.mark or parent_region
