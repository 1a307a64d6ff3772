"""Tokenize HTML, including malformed HTML, into a sequence of container tags and text blocks.

A token's *role* is a hash of its DOM path and, for a text block, its text. Pages generated from the
same template share roles wherever the content comes from the template rather than the data.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

OPEN, CLOSE = -1, -2

# Text block flags: the block is an <h1>, or sits directly in its container with no block tag.
HEADLINE, BARE = 1, 2
# Container flags. PART is a <section>, or an element named like part of an article.
ARTICLE, MAIN, PART, CELL, HEADER = (4 << n for n in range(5))
# Hints from the element's name: possible boilerplate, definite boilerplate, or comments and ads.
DOUBTFUL, FURNITURE, FOREIGN = (128 << n for n in range(3))
BOILERPLATE_HINTS = DOUBTFUL | FURNITURE | FOREIGN

# HTML elements grouped by their effect on the surrounding text. All others are inline.
_CONTAINER_TAGS = set(
    "article aside center dialog div footer form header main nav section td".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | set(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li menu "
        "ol p pre summary table th tr ul".split()
    )
)
_BREAK_TAGS = {"br", "hr", "body"}
_EMPTY_TAGS = set(
    "area base col embed head html img input link meta source track wbr".split()
)
_CONTROL_TAGS = {
    "button",
    "datalist",
    "label",
    "object",
    "option",
    "select",
    "audio",
    "video",
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
_IMPLIED_END_TAGS |= {
    tag: pair for pair in ({"dd", "dt"}, {"td", "th"}) for tag in pair
}

# Elements that are never article content.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_TAG_FLAGS = {
    "article": ARTICLE,
    "main": MAIN,
    "section": PART,
    "td": CELL,
    "header": HEADER,
}
# Elements classified by tag alone, because their names add no information.
_SEMANTIC_TAGS = _HEADING_TAGS | {"main", "header"}
# Keywords in a class, id or ARIA role. Layout keywords say nothing about an element's content.
_ADVERT_NAMES = set(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_UNRELATED_CONTENT_NAMES = _ADVERT_NAMES | {"comment", "comments", "replies"}
_BOILERPLATE_NAMES = _UNRELATED_CONTENT_NAMES | set(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup related "
    "share sidebar social subscribe widget".split()
)
_ARTICLE_PART_NAMES = set(
    "abstract body intro lead lede standfirst summary text".split()
)
_LAYOUT_NAMES = set(
    "area article articles bar block bottom box buttons col column container content entry inner "
    "item items left links list main news outer page panel post posts primary right secondary "
    "section site stories top wrap wrapper".split()
)
# Weight multiplier for text in <article> or <main>, applied again if its container has an <h1>.
_EMPHASIS = 3

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
      | (script|style|title|textarea|noscript|template|iframe|svg)(?![^\s/>])
        [^>]*+(?: (?<=/)> | .*?(?:</\1\s*>|\Z) )
      | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element.

    ``box`` is the nearest container and ``block`` is the tag of the nearest block element. Both
    may refer to the element itself.
    """

    tag: str
    role: int
    parent: Element | None = None
    box: Element | None = None
    block: str = ""
    marks: int = 0
    is_furniture: bool = False
    in_main: bool = False
    is_muted: bool = False
    is_link: bool = False


class Token(NamedTuple):
    """A container tag or text block.

    ``size`` is OPEN, CLOSE, or the weight of ``text``, based on its non-link character count.
    """

    role: int
    size: int
    marks: int
    text: str


def tokenize(page: bytes) -> list[Token]:
    """Tokenize a page, closing every container and dropping text in boilerplate such as <nav>."""
    source = page.decode("utf-8-sig", errors="replace")
    tokenizer = _HtmlTokenizer()
    position = 0
    for match in _MARKUP_PATTERN.finditer(source):
        if match.start() > position:
            tokenizer.text(source[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            tokenizer.end(tag.lower())
        elif tag:
            tokenizer.start(tag.lower(), attributes)
    tokenizer.text(source[position:])
    return tokenizer.finish()


class _HtmlTokenizer:
    def __init__(self) -> None:
        root = Element("", 0)
        root.box = root
        self._open = [root]
        self._open_tags = Counter()
        self._elements = []
        self._tokens = [(0, OPEN, root, "")]
        self._pieces = []
        self._link_chars = 0

    def text(self, raw: str) -> None:
        if not self._open[-1].is_muted:
            self._pieces.append(_unescape_html(raw) if "&" in raw else raw)
            if self._open[-1].is_link:
                self._link_chars += len(self._pieces[-1]) + 1

    def start(self, tag: str, attributes: str) -> None:
        if is_block := tag in _BLOCK_TAGS:
            self._end_block()
            while (
                block := self._open[-1].block
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(block)
        elif tag in _BREAK_TAGS:
            return self._end_block()
        elif tag in _EMPTY_TAGS or attributes.endswith(('"/', "'/", " /")):
            return

        parent = self._open[-1]
        name, name_words, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", [], False)
        )
        element = Element(tag, parent.role, parent, parent.box, parent.block)
        element.is_link = parent.is_link or (
            tag == "a" and "href" in attributes.lower()
        )
        element.is_muted = parent.is_muted or is_hidden or tag in _CONTROL_TAGS
        if is_block:
            element.role, element.block = _hash_role(f"<{tag} {name}", parent.role), tag
            # Per the HTML standard, a nested <article> is a comment on the outer one.
            is_reply = tag == "article" and self._open_tags[tag] > 0
            element.is_furniture = tag in _BOILERPLATE_TAGS or is_reply
            element.marks = _compute_flags(tag, name_words)
        elif any(words & _ADVERT_NAMES for words in name_words):
            element.is_muted = True
        if tag in _CONTAINER_TAGS or element.marks & BOILERPLATE_HINTS:
            element.box = element
            self._tokens.append((element.role, OPEN, element, ""))
        self._open.append(element)
        self._elements.append(element)
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS or self._open[-1].tag not in _BLOCK_TAGS
        ):
            if self._close() == tag:
                break

    def finish(self) -> list[Token]:
        self._end_block()
        while self._open:
            self._close()
        self._pass_down_marks()
        tokens = [
            token for token in self._tokens if token[1] < 0 or not token[2].is_furniture
        ]
        headline_containers = {
            element.box for _, _, element, _ in tokens if element.block == "h1"
        }

        def build_token(role: int, size: int, element: Element, text: str) -> Token:
            if not text:
                return Token(role, size, element.marks, text)
            multiplier = _EMPHASIS ** (
                element.in_main + (element.box in headline_containers)
            )
            flags = HEADLINE * (element.block == "h1") | BARE * (
                element.block in _CONTAINER_TAGS
            )
            return Token(role, size * multiplier, flags, text)

        return [build_token(*token) for token in tokens]

    def _pass_down_marks(self) -> None:
        """Propagate flags to children, clearing boilerplate hints on main-content wrappers."""
        headline_ancestors, wrappers = set(), set()
        for element in reversed(self._elements):
            if element.tag == "h1" or element in headline_ancestors:
                headline_ancestors.add(element.parent)
            is_titled = (
                element.tag in ("article", "form") and element in headline_ancestors
            )
            if element.tag == "main" or is_titled or element in wrappers:
                wrappers |= {element, element.parent}
        for element in self._elements:
            parent = element.parent
            keep_hints = element not in wrappers
            element.is_furniture = keep_hints and (
                element.is_furniture or parent.is_furniture
            )
            element.marks &= ~0 if keep_hints else ~(BOILERPLATE_HINTS | HEADER)
            element.in_main = parent.in_main or element.tag in ("article", "main")

    def _close(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.box is element:
            self._tokens.append((~element.role, CLOSE, element, ""))
        return element.tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element = self._open[-1]
                size = max(0, len(text) - self._link_chars)
                self._tokens.append(
                    (_hash_role(text, element.role), size, element, text)
                )
            self._pieces, self._link_chars = [], 0


def _unescape_html(raw: str) -> str:
    # Python rejects integers with thousands of digits, which are not valid code points anyway.
    return html.unescape(re.sub(r"&#\d{100,};?", "\ufffd", raw))


def _hash_role(label: str, parent_role: int) -> int:
    return xxh3_64_intdigest(label.encode(errors="replace"), parent_role) >> 1


def _compute_flags(tag: str, name_words: list[set[str]]) -> int:
    flags = _TAG_FLAGS.get(tag, 0)
    for words in name_words if tag not in _SEMANTIC_TAGS else ():
        boilerplate_words = words & _BOILERPLATE_NAMES
        other_words = words - _BOILERPLATE_NAMES - _LAYOUT_NAMES
        if not boilerplate_words:
            flags |= PART if words & _ARTICLE_PART_NAMES else 0
        # A section is often named after its heading, which can contain any word.
        elif boilerplate_words & _UNRELATED_CONTENT_NAMES and not (
            tag == "section" and len(other_words) > 1
        ):
            flags |= FOREIGN
        elif boilerplate_words == {"header"}:
            flags |= HEADER | FURNITURE if tag in _CONTAINER_TAGS else 0
        elif tag != "article":
            flags |= DOUBTFUL if other_words else FURNITURE
    return flags


def _parse_attributes(attributes: str) -> tuple[str, list[set[str]], bool]:
    """Return the element's first name without digits, each name's words, and whether it is hidden.

    Names are the values of the ``class``, ``id`` and ``role`` attributes.
    """
    values = {
        key: "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    # Modifiers such as "has-sidebar" describe an element's context, not the element itself.
    base_names = (
        re.split(r"\b(?:has|with|no|tag|category)-", name)[0] for name in names
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    name = re.sub(r"\d", "", names[0]) if names else ""
    return (
        name,
        [
            set(re.findall(r"(?<![a-z\d])[a-z][a-z\d]*", base_name))
            for base_name in base_names
        ],
        is_hidden,
    )
