"""Parse a web page into nested containers and their text blocks.

Parsing takes a single pass, even for deeply nested, malformed or very long HTML.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Container tags can hold an article, block tags start a text block, and void tags have no end tag.
_CONTAINER_TAGS = _parse_name_set("article center div form main section td")
_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = (_CONTAINER_TAGS | _HEADING_TAGS) | _parse_name_set(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul"
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)

# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": _parse_name_set("li"),
    "dt": _parse_name_set("dd dt"),
    "dd": _parse_name_set("dd dt"),
    "td": _parse_name_set("td th"),
    "th": _parse_name_set("td th"),
    "tr": _parse_name_set("td th tr"),
}

# Boilerplate to exclude from articles, identified by tag, by role, or by class or id.
_BOILERPLATE_TAGS = _parse_name_set(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "template video"
)
_BOILERPLATE_ROLES = _parse_name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_WORDS = _parse_name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb "
    "breadcrumbs comment commentlist comments consent cookie cookies cta disqus foot footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice overlay pager pagination "
    "paywall popup promo recommended related replies reply respond responses share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget"
)
_CONTENT_WORDS = _parse_name_set("article body content entry main post story text")

# Classes such as "has-sidebar" or "tag-cookies" describe an element's state rather than its type.
_STATE_CLASS = re.compile(
    r"^(?:has|no|is|tag|category|author)[-_]|(?:^|[-_])(?:with|open)(?:[-_]|$)"
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s>]){_ATTRIBUTES}(?<!/)>"
    r".*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Maximum number of containers in a path, counted from the innermost.
_MAX_PATH_STEPS = 8


class TagFeatures(NamedTuple):
    """Features of a start tag. ``step`` is the tag plus its first classes, with digits masked."""

    step: str
    is_furniture: bool = False
    is_header: bool = False
    is_article: bool = False
    is_content: bool = False
    may_wrap_page: bool = False


@dataclass(eq=False, slots=True)
class Container:
    """An element that may contain an article, or a boilerplate element."""

    parent: Container | None
    steps: tuple[str, ...]
    traits: TagFeatures
    is_furniture: bool = False
    has_h1: bool = False
    has_title: bool = False
    prose_chars: int = 0
    unnamed_children: int = 0

    @property
    def path(self) -> str:
        """The normalised DOM path, shared by all pages generated from the same template."""
        return ">".join(self.steps)


class Block(NamedTuple):
    """A text block, such as a paragraph, heading or list item, with its link character count."""

    container: Container
    tag: str
    text: str
    link_chars: int


class _Element(NamedTuple):
    tag: str
    block_tag: str
    container: Container
    in_link: bool
    is_muted: bool


@lru_cache(maxsize=4096)
def _parse_tag_features(tag: str, source: str) -> TagFeatures:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    names = [*attrs.get("class", "").split(), *attrs.get("id", "").split()]
    names = [name for name in names if not _STATE_CLASS.search(name)]
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    role = attrs.get("role", "").lower()
    is_main = tag == "main" or role == "main"
    is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    has_boilerplate_name = (
        tag not in _HEADING_TAGS and not is_main and bool(words & _BOILERPLATE_WORDS)
    )
    is_header = tag == "header" or "header" in words
    return TagFeatures(
        ".".join([tag, *(re.sub(r"\d+", "#", name[:40]) for name in names[:2])]),
        is_hidden
        or has_boilerplate_name
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES,
        is_header=is_header,
        is_article=is_article,
        is_content=is_article or is_main or bool(words & _CONTENT_WORDS),
        may_wrap_page=tag in _CONTAINER_TAGS and not (is_hidden or is_header),
    )


class Outline:
    """A parsed page, with ``containers`` ordered parents first and ``blocks`` in document order."""

    def __init__(self, page: str) -> None:
        self.containers = [Container(None, ("body",), TagFeatures("body"))]
        self.blocks: list[Block] = []
        self._open = [_Element("body", "body", self.containers[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False
        offset = 0
        for match in _MARKUP.finditer(page):
            if match.start() > offset:
                self._add_text(page[offset : match.start()])
            offset = match.end()
            _, slash, tag, attributes = match.groups()
            if tag and (tag := tag.lower()) not in ("html", "head", "body"):
                if slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
        self._add_text(page[offset:])
        self._end_block()

    def _add_text(self, source: str) -> None:
        element = self._open[-1]
        if not element.is_muted:
            # Python rejects integers with thousands of digits; no valid code point is that long.
            text = html.unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", source))
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if element.in_link else 0
            self._after_break = self._after_break and text.isspace()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        _, tag, container, _, _ = self._open[-1]
        if (
            tag in _HEADING_TAGS
            and container.traits.is_header
            and container.parent.traits.is_content
        ):
            # Assign the headline to the article, but leave the adjacent byline in the header.
            container = container.parent
        if text:
            opens_content = (
                container.traits.is_content and container is self.containers[-1]
            )
            container.has_h1 |= tag == "h1"
            container.has_title |= tag == "h1" or (tag == "h2" and opens_content)
            container.prose_chars += len(text) - self._link_chars
            self.blocks.append(
                Block(container, tag, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        if tag in _VOID_TAGS or (
            tag != "a" and not is_block and attributes.endswith("/")
        ):
            return
        _, block_tag, container, in_link, skip_text = self._open[-1]
        features = _parse_tag_features(tag, attributes)
        if is_block:
            block_tag = tag
            if tag in _CONTAINER_TAGS or features.is_furniture:
                container = self._add_container(container, tag, features)
        elif not (self._open_tags["pre"] or self._open_tags["code"]):
            skip_text = skip_text or features.is_furniture
        in_link = in_link or (tag == "a" and "href" in attributes.lower())
        self._open.append(_Element(tag, block_tag, container, in_link, skip_text))
        self._open_tags[tag] += 1

    def _add_container(
        self, parent: Container, tag: str, features: TagFeatures
    ) -> Container:
        step = features.step
        if step in ("div", "td"):
            parent.unnamed_children += 1
            step = f"{tag}[{parent.unnamed_children}]"
        steps = (*parent.steps, step)[-_MAX_PATH_STEPS:]
        self.containers.append(
            Container(parent, steps, features, features.is_furniture)
        )
        return self.containers[-1]

    def _end(self, tag: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
        # A formatting element's end tag never closes a block that was opened inside it.
        closes_blocks = is_block or tag in _BOILERPLATE_TAGS
        while self._open_tags[tag] and (
            closes_blocks or self._open[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return
