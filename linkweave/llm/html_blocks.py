"""Parse HTML into a stream of tag and word tokens, segmented into text blocks."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how the parser treats them.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_IMPLICITLY_CLOSED_TAGS = {"dd", "dt", "li", "td", "th", "tr"}

# ARIA roles and common class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = set(
    "alert banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Modifier classes such as has-sidebar or tag-cookies don't make the element itself boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\S*(?<![a-z])(?:category|has|no|tag|with)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """Text between two block-level tags, at token offsets ``[start, end)`` in the page stream."""

    text: str
    start: int
    end: int
    in_article: bool
    is_title: bool
    is_furniture: bool


class Page(NamedTuple):
    """A parsed page. ``stream`` holds its block-level tags and visible words, joined by spaces."""

    stream: str
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating malformed markup and decoding character references."""
    parser = _BlockParser()
    # Marked sections are not valid HTML. Browsers skip them, but the stdlib parser may raise.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return Page(" ".join(parser.stream), parser.blocks)


class _Element(NamedTuple):
    """An open element and its inherited state. ``furniture`` is the tag marking it boilerplate."""

    tag: str = ""
    block: str = ""
    furniture: str = ""
    in_article: bool = False
    unseen: bool = False


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.stream: list[str] = []
        self.blocks: list[Block] = []
        self._stack = [_Element()]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._n_tokens = 0
        self._has_plain_words = False
        self._has_title = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._pieces.append(" ")
        is_block = (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._stack[-1].unseen
        )
        if is_block:
            parent_block = self._stack[-1].block
            if parent_block == "p" or (
                parent_block == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.handle_endtag(parent_block)
            self._end_block(f"<{tag}>")
        if tag == "h1":
            self._unwrap()
        if tag not in _VOID_TAGS:
            self._stack.append(
                self._opened(tag, is_block, {k: v or "" for k, v in attrs})
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        while True:
            element = self._stack[-1]
            if element.block == element.tag:
                self._end_block(f"</{element.tag}>")
            self._n_open[self._stack.pop().tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            self._has_plain_words |= not self._n_open["a"] and any(
                map(str.isalnum, data)
            )

    def close(self) -> None:
        super().close()
        self._end_block("</>")

    def _unwrap(self) -> None:
        """Clear the boilerplate marker on wrappers of the first article title or a titled form."""
        if self._has_title:
            return
        self._has_title = self._stack[-1].in_article
        boilerplate_flags = (
            elem.tag == "article" and elem.furniture for elem in self._stack
        )
        if (self._has_title and any(boilerplate_flags)) or self._stack[
            -1
        ].furniture == "form":
            self._stack = [elem._replace(furniture="") for elem in self._stack]

    def _opened(self, tag: str, is_block: bool, attributes: dict[str, str]) -> _Element:
        parent = self._stack[-1]
        role = attributes.get("role")
        is_main = "main" in (tag, role)
        is_article = "article" in (tag, role)
        # Classes on html/body or in syntax-highlighted code don't identify layout regions.
        is_layout = not (
            tag in ("html", "body") or self._n_open["pre"] or self._n_open["code"]
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or (tag == "header" and not parent.in_article)
            or (
                is_layout and _has_boilerplate_attributes(attributes, parent.in_article)
            )
        )
        boilerplate_tag = (
            tag
            if is_boilerplate and parent.furniture in ("", "form")
            else parent.furniture
        )
        # Some frameworks wrap the whole page in a form.
        if is_main or (is_article and boilerplate_tag == "form"):
            boilerplate_tag = ""
        is_hidden = (
            parent.unseen
            or tag in _NON_TEXT_TAGS
            or (is_boilerplate and not is_block)
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        in_article = parent.in_article or is_main or is_article
        return _Element(
            tag,
            tag if is_block else parent.block,
            boilerplate_tag,
            in_article,
            is_hidden,
        )

    def _end_block(self, tag: str) -> None:
        if words := "".join(self._pieces).split():
            element = self._stack[-1]
            text = " ".join(words)
            start = self._n_tokens
            is_menu = not (
                self._has_plain_words or element.in_article or element.block == "h1"
            )
            flags = (
                element.in_article,
                element.block == "h1",
                is_menu or bool(element.furniture),
            )
            self.blocks.append(Block(text, start, start + len(words), *flags))
            self.stream.append(text)
        self.stream.append(tag)
        self._n_tokens += len(words) + 1
        self._pieces, self._has_plain_words = [], False


def _has_boilerplate_attributes(attributes: dict[str, str], in_article: bool) -> bool:
    if attributes.keys().isdisjoint(("class", "id", "role")):
        return False
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower()
    )
    words = set(re.findall("[a-z]+", names))
    return (
        attributes.get("role") in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
        or ("header" in words and not in_article)
    )
