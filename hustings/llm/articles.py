"""Executor-side article extraction: select a page's content slots based on its outline."""

from __future__ import annotations

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from hustings.llm import markup
from hustings.llm.markup import CLOSE, HEADLINE, BOILERPLATE_HINTS, OPEN, PART


class ClassifiedToken(NamedTuple):
    """A token with its equivalence class (``group``), if it has one.

    ``varies`` is true if the token's count differs between pages. A role that occurs the same number
    of times on all its pages is treated as one role per occurrence, as with the three unnamed
    columns of a layout. ``role`` distinguishes them.
    """

    role: int
    size: int
    group: int | None
    marks: int
    varies: bool


@dataclass(slots=True, eq=False)
class _Container:
    """A container node spanning token positions ``start`` to ``end``.

    ``weight`` is the weight of the node's direct text. ``prose`` also includes descendant nodes but
    excludes headlines; ``has_paragraphs`` is true if any of that text is wrapped in its own tags.
    """

    token: ClassifiedToken
    parent: _Container | None
    start: int
    end: int = 0
    weight: int = 0
    prose: int = 0
    has_headline: bool = False
    has_paragraphs: bool = False
    is_muted: bool = False
    in_header: bool = False

    def holds(self, pos: int) -> bool:
        return self.start <= pos <= self.end


class Page:
    """A page as a tree of container nodes, excluding text in ``template_classes``.

    A node's text is dropped if its name suggests boilerplate, unless that hint is overridden.
    ``hint_overrides`` holds the host-level decision for each role; other roles fall back to this
    page's own evidence, stored in ``belies``.
    """

    def __init__(
        self,
        tokens: Sequence[ClassifiedToken],
        template_classes: Container[int],
        hint_overrides: Mapping[int, bool],
    ):
        self._tokens = tokens
        self._template = template_classes
        self._boxes, text_blocks = _nested(tokens, template_classes)
        hinted_nodes = (
            node for node in self._boxes if node.token.marks & BOILERPLATE_HINTS
        )
        self.belies = {
            node.token.role: _is_content_despite_hint(node, self._boxes[0].prose)
            for node in hinted_nodes
        }
        for node in self._boxes[1:]:
            role, flags = node.token.role, node.token.marks
            if flags & BOILERPLATE_HINTS and hint_overrides.get(
                role, self.belies[role]
            ):
                flags = 0
            node.in_header = node.parent.in_header or bool(flags & markup.HEADER)
            node.is_muted = node.parent.is_muted or bool(
                flags & BOILERPLATE_HINTS and not flags & markup.HEADER
            )

        # Within a header, only the headline can belong to the article, and it adds no weight.
        self._texts = {
            pos: node
            for pos, node in text_blocks.items()
            if not node.is_muted
            and (not node.in_header or tokens[pos].marks & HEADLINE)
        }
        for pos, node in self._texts.items():
            node.weight += 0 if node.in_header else tokens[pos].size

    def slot_weights(self) -> Counter[int]:
        """Return the maximum direct text weight of any one node for each role, in page order."""
        weights = Counter()
        for node in self._boxes:
            if node.weight > weights[node.token.role]:
                weights[node.token.role] = node.weight
        return weights

    def article(self, main_slot: int, matches_template: bool) -> list[int]:
        """Return the text block positions of the article in ``main_slot``, headline first.

        Unless ``matches_template`` is true, a headline in a header may be the site title, so it is
        not used to locate the article.
        """
        slot_nodes = [node for node in self._boxes if node.token.role == main_slot]
        ancestors = [
            n
            for n in self._boxes
            if n.holds(slot_nodes[0].start) and n.holds(slot_nodes[-1].start)
        ]
        headlines = [pos for pos in self._texts if self._tokens[pos].marks & HEADLINE]
        titles = [
            pos for pos in headlines if matches_template or self._texts[pos].weight
        ]
        roots = self._tops(ancestors, titles)

        body = ancestors[-1]
        required = {*ancestors, *slot_nodes, *roots}
        included = set(roots)
        for node in self._boxes[1:]:
            # Outside the main slot, nodes whose count varies between pages are comments or teasers.
            is_list = (
                node.token.varies
                and not node.token.marks & PART
                and not body.holds(node.start)
            )
            if node.parent in included and (node in required or not is_list):
                included.add(node)
        slot_class = (
            slot_nodes[0].token.group
            if slot_nodes[0].token.group in self._template
            else ()
        )
        has_semantic_root = roots[0].token.marks & (markup.ARTICLE | markup.MAIN)

        def is_article_block(pos: int, node: _Container) -> bool:
            if self._tokens[pos].marks & HEADLINE:
                return not node.in_header or roots[0].parent is not None
            # A link-only node is a menu. Bare text in the same node on every page is another
            # template field, such as an advert, unless semantic markup identifies it as content.
            is_marked_content = node.token.marks & PART or (
                has_semantic_root and not body.holds(pos)
            )
            is_template_field = (
                node.token.group == slot_class and self._tokens[pos].marks & markup.BARE
            )
            is_boilerplate = not node.weight or (
                is_template_field and not is_marked_content
            )
            return (
                not is_boilerplate
                or node in required
                or bool(node.token.marks & markup.CELL)
            )

        blocks = [
            p
            for p, node in self._texts.items()
            if node in included and is_article_block(p, node)
        ]
        if blocks and not any(self._tokens[pos].marks & HEADLINE for pos in blocks):
            return [p for p in headlines if p < blocks[0] and self._texts[p].weight][
                -1:
            ] + blocks
        return blocks

    def _tops(self, ancestors: list[_Container], titles: list[int]) -> list[_Container]:
        """Return the article's root nodes, given the path from the page root to the main slot.

        Prefers <article>, then the innermost node that is <main> or contains a headline. A node
        flagged as ``PART``, such as a section, is grouped with its sibling parts.
        """
        bottom_up = ancestors[:0:-1]
        roots = ancestors[-1:]
        if article_nodes := [
            node for node in bottom_up if node.token.marks & markup.ARTICLE
        ]:
            return article_nodes[:1]
        parts_by_parent = defaultdict(list)
        for node in self._boxes:
            if node.token.marks & PART:
                parts_by_parent[node.parent].append(node)
        for node in bottom_up:
            siblings = (
                parts_by_parent[node.parent] if node.token.marks & PART else [node]
            )
            has_title = any(
                bisect(titles, n.start) < bisect(titles, n.end) for n in siblings
            )
            if has_title or node.token.marks & markup.MAIN:
                return siblings
            roots = siblings if node.token.marks & PART else roots
        return roots


def _nested(
    tokens: Sequence[ClassifiedToken], template_classes: Container[int]
) -> tuple[list[_Container], dict]:
    """Return the nodes in page order and a map from non-template text positions to their nodes."""
    nodes, text_blocks, node = [], {}, None
    for pos, token in enumerate(tokens):
        if token.size == OPEN:
            nodes.append(node := _Container(token, node, pos))
        elif token.size == CLOSE:
            child, node = node, node.parent
            child.end = pos
            if node and (child.has_headline or not child.token.marks & markup.FOREIGN):
                node.prose += child.prose
                node.has_headline |= child.has_headline
                node.has_paragraphs |= child.has_paragraphs
        elif token.group not in template_classes:
            text_blocks[pos] = node
            node.prose += 0 if token.marks & HEADLINE else token.size
            node.has_headline |= bool(token.marks & HEADLINE)
            node.has_paragraphs |= token.size > 0 and not token.marks
    return nodes, text_blocks


def _is_content_despite_hint(node: _Container, page_prose: int) -> bool:
    """Check whether a node contains article text even though its name suggests boilerplate.

    Stronger hints require more evidence to override.
    """
    if node.has_headline and 2 * node.prose > page_prose:
        return True
    if node.token.marks & markup.FOREIGN:
        return False
    if node.has_paragraphs and not node.token.marks & markup.FURNITURE:
        return True
    return 3 * node.prose > 2 * page_prose
