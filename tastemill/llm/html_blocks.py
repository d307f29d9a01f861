"""Parse possibly malformed HTML into blocks of visible text, each with its DOM path.

An element's features are its tag or role and the tokens in its class and id. A path is the union of the features of
all ancestors, stored as a bitmask so that its size does not depend on nesting depth.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from html import unescape

# Element categories based on the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noframes noembed".split()
_NON_TEXT_TAGS = frozenset(
    "template svg select datalist button object video audio canvas map".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
# For elements with optional end tags: start tag -> (tags it implicitly closes, containers that limit its scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
# ARIA landmark roles, mapped to the elements that have them implicitly.
_ROLE_TAGS = {
    "banner": "header",
    "navigation": "nav",
    "main": "main",
    "article": "article",
    "complementary": "aside",
    "contentinfo": "footer",
    **dict.fromkeys(("form", "search"), "form"),
    **dict.fromkeys(("dialog", "alertdialog", "alert"), "dialog"),
}
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?  # a tag and its attributes
           | !--(?:-?>|.*?(?:-->|\Z))                                                   # a comment
           | [!?/][^>]*+>? )                                                            # a declaration""",
    re.S | re.X,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(slots=True)
class Element:
    """An open or closed HTML element; ``chars`` is the total text length of its children's blocks.

    ``level`` is the depth of the nearest block-level element, so a bold paragraph remains a sibling of plain ones.
    """

    tag: str
    path: int = 0
    visible: bool = True
    level: int = 0
    chars: int = 0


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags; ``up`` and ``down`` count tree levels from the previous block."""

    text: str
    path: int
    link_chars: int
    up: int
    down: int
    parent: Element


def tokenize_html(html: str) -> Iterator[tuple[str, str | None, str, bool]]:
    """Yield ``(preceding_text, tag, attributes, is_end_tag)`` for each tag, skipping raw text such as scripts."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        closing, tag, attributes = match.groups()
        text = html[pos : match.start()]
        tag = tag and tag.lower()
        pos = match.end()
        if tag in _RAW_TEXT_END_PATTERNS:
            if not closing and not attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            tag = None
        yield text, tag, attributes, bool(closing)
    yield html[pos:], "hr", "", False


def extract_element_features(tag: str, attributes: str) -> tuple[list[str], bool]:
    """Return an element's features and visibility. Prefixes of long tokens are included to match concatenated names."""
    if not attributes and "-" not in tag:
        return [f"<{tag}"], tag not in _NON_TEXT_TAGS
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "itemprop", "aria-label")
    )
    tokens = [
        token.lower()
        for token in _NAME_PART_PATTERN.findall(f"{names} {tag if '-' in tag else ''}")
    ]
    hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in values
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    prefixes = (f"{token[:4]}*" for token in tokens if len(token) >= 4)
    return [
        f"<{_ROLE_TAGS.get(values.get('role'), tag)}",
        *tokens,
        *prefixes,
    ], not hidden


class _Parser:
    def __init__(self, vocabulary: Mapping[str, int]):
        self.vocabulary, self.blocks = vocabulary, []
        self.stack, self.depths = [Element("")], {}
        self.parts = []
        self.link_chars = 0
        self.breaks = 0
        # Track the lowest common ancestor of the current block's text, and the minimum depth since its last text.
        self.holder = None
        self.parent = None
        self.depth = 0
        self.low = 0
        self.level_before, self.valley = 0, 0

    def add_text(self, text: str) -> None:
        if text.isspace():
            if self.parts:
                self.parts.append(" ")
            return
        if not self.parts or self.low < self.depth:
            self.valley, self.depth = (
                (self.valley, self.low)
                if self.parts
                else (self.low, len(self.stack) - 1)
            )
            self.holder = self.stack[self.depth]
            self.parent = self.stack[max(self.holder.level - 1, 0)]
        self.parts.append(_decode_entities(text))
        self.link_chars += len(text) if self.depths.get("a") else 0
        self.low, self.breaks = len(self.stack) - 1, 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            ancestor_level = min(self.valley, self.holder.level, self.level_before)
            path = self.holder.path | self.vocabulary.get(f">{self.holder.tag}", 0)
            tree_moves = (
                self.level_before - ancestor_level,
                self.holder.level - ancestor_level,
            )
            self.blocks.append(
                Block(text, path, self.link_chars, *tree_moves, self.parent)
            )
            self.level_before = self.holder.level
            self.parent.chars += len(text)
        self.parts, self.link_chars = [], 0

    def innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self.depths.get(tag))), default=0
        )

    def close(self, depth: int) -> None:
        if depth:
            while len(self.stack) > depth:
                self.depths[self.stack.pop().tag].pop()
            self.low = min(self.low, depth - 1)

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and (paragraph_depths := self.depths.get("p")):
            self.close(paragraph_depths[-1])
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self.innermost(tags_to_close)) and depth > self.innermost(
                scope_tags
            ):
                self.close(depth)
        if tag == "br":
            self.add_text(" ")
            self.breaks += 1
            if self.breaks > 1:
                self.end_block()
        elif tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            features, visible = extract_element_features(tag, attributes)
            path = self.stack[-1].path
            for feature in features:
                path |= self.vocabulary.get(feature, 0)
            self.depths.setdefault(tag, []).append(len(self.stack))
            level = len(self.stack) if tag in _BLOCK_TAGS else self.stack[-1].level
            self.stack.append(
                Element(tag, path, visible and self.stack[-1].visible, level)
            )


def extract_text_blocks(html: str, vocabulary: Mapping[str, int]) -> list[Block]:
    """Return a page's text blocks in document order. ``vocabulary`` maps each tracked path feature to its bit.

    Character references are decoded and whitespace is collapsed. One ``<br>`` counts as whitespace, and two in a row
    end a block. Scripts, styles, comments, form controls and hidden elements contribute no text.
    """
    parser = _Parser(vocabulary)
    for text, tag, attributes, closing in tokenize_html(html.removeprefix("\ufeff")):
        if text and parser.stack[-1].visible:
            parser.add_text(text)
        if parser.parts and tag in _BLOCK_TAGS:
            parser.end_block()
        # Page-level classes, such as has-sidebar, carry no signal about individual blocks.
        if tag in (None, "html", "head", "body"):
            continue
        if closing:
            parser.close(
                parser.innermost(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,))
            )
        else:
            parser.start_tag(tag, attributes)
    return parser.blocks


def build_path_vocabulary(
    pages: list[str], size: int, min_pages: int = 4
) -> dict[str, int]:
    """Assign a bit to each of the top ``size`` element features by document frequency; ``>p`` is a block's own tag."""
    doc_freq = Counter()
    for html in pages:
        start_tags = {
            (tag, attributes)
            for _, tag, attributes, closing in tokenize_html(html)
            if tag and not closing
        }
        doc_freq.update(
            sorted(
                {
                    feature
                    for tag, attributes in start_tags
                    for feature in (
                        f">{tag}",
                        *extract_element_features(tag, attributes)[0],
                    )
                }
            )
        )
    return {
        feature: 1 << bit
        for bit, (feature, count) in enumerate(doc_freq.most_common(size))
        if count >= min_pages
    }


def _decode_entities(text: str) -> str:
    # Truncate numeric references to stay under Python's int conversion limit; such values are outside Unicode anyway.
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)) if "&" in text else text
