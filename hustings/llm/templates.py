"""Executor-side logic that applies a host's equivalence classes and template to a single page."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from hustings.llm.articles import Page, ClassifiedToken
from hustings.llm.markup import CLOSE, OPEN, Token


class ClassArrangement(NamedTuple):
    """The order and position of an equivalence class on a page.

    Its ``roles`` appear in order after ``gap`` tokens of the ``parent`` class. ``loose`` is true if
    the class has text outside its own containers.
    """

    group: int
    roles: tuple[int, ...]
    parent: int | None
    gap: int
    loose: bool


@dataclass
class _Occurrence:
    parent: int | None
    gap: int
    roles: list[int] = field(default_factory=list)
    depth: int = 0
    loose: bool = False


class Template:
    """A host's template, parsed from JSON. With no ``description``, all tokens are unclassified."""

    def __init__(self, description: str | None):
        spec = json.loads(description or "{}")
        self._tokens = {
            t["role"]: (t["group"], t["times"]) for t in spec.get("tokens", ())
        }
        self._sizes = Counter()
        for group, times in self._tokens.values():
            self._sizes[group] += max(times, 1)
        self._article_slots = set(spec.get("article_slots", ()))
        self._overrules = {
            hint["slot"]: hint["overruled"] for hint in spec.get("hints", ())
        }

        # Add valid classes to the template top-down, each nested in a gap of its parent.
        children = defaultdict(list)
        for valid_class in spec.get("classes", ()):
            children[valid_class.get("parent")].append(valid_class["group"])
        nested = children.pop(None, [])
        for group in nested:
            nested.extend(children.pop(group, ()))
        self._nested = set(nested)

    def place(self, tokens: Iterable[Sequence[int]]) -> list[ClassifiedToken]:
        """Assign equivalence classes to a page's ``(role, size, marks)`` tokens."""
        role_counts, classified = Counter(), []
        for role, size, marks in tokens:
            group, times = self._tokens.get(role, (None, 1))
            if times > 1:
                role_counts[role] += 1
                role ^= role_counts[role]
            classified.append(ClassifiedToken(role, size, group, marks, not times))
        return classified

    def arrangements(self, page: Sequence[ClassifiedToken]) -> list[ClassArrangement]:
        """Return the classes that are consistently ordered and nested on this page.

        All occurrences of such a class have the same role order and lie in the same gap of the same
        parent class.
        """
        open_occurrences: dict[int, _Occurrence] = {}
        arrangements_by_group = defaultdict(set)
        overlapping = set()
        for role, size, group, _, _ in page:
            if group is None or group in overlapping:
                continue
            if group not in open_occurrences:
                parent = next(reversed(open_occurrences), None)
                gap = len(open_occurrences[parent].roles) if open_occurrences else 0
                open_occurrences[group] = _Occurrence(parent, gap)
            while next(reversed(open_occurrences)) != group:
                overlapping.add(open_occurrences.popitem()[0])
            current = open_occurrences[group]
            current.roles.append(role)
            current.depth += (size == OPEN) - (size == CLOSE)
            current.loose |= size >= 0 and not current.depth
            if len(current.roles) == self._sizes[group]:
                del open_occurrences[group]
                arrangements_by_group[group].add(
                    (tuple(current.roles), current.parent, current.gap, current.loose)
                )
        return [
            ClassArrangement(group, *candidates.pop())
            for group, candidates in arrangements_by_group.items()
            if len(candidates) == 1 and group not in overlapping
        ]

    def votes(
        self, tokens: Sequence[ClassifiedToken]
    ) -> list[tuple[int, bool, bool | None]]:
        """Return each frequent container on the page with two flags.

        The first is whether it holds the most page-specific text. The second is whether it
        contradicts the hint in its name, if it has one.
        """
        page = Page(tokens, {token.group for token in tokens} - {None}, {})
        if not (weights := page.slot_weights()):
            return []
        top_slot = max(weights, key=weights.get)
        slots = {t.role for t in tokens if t.size == OPEN and t.group is not None}
        return [(slot, slot == top_slot, page.belies.get(slot)) for slot in slots]

    def extract(self, tokens: Sequence[Token]) -> str:
        """Extract the text in the article slots, excluding template boilerplate."""
        block_indices, _ = self.read(self.place(token[:3] for token in tokens))
        return "\n".join(tokens[index].text for index in block_indices)

    def read(self, tokens: Sequence[ClassifiedToken]) -> tuple[list[int], bool]:
        """Return the article's block indices and whether a known article slot contained text."""
        page = Page(tokens, self._nested, self._overrules)
        if not page.slot_weights():
            # If all pages are duplicates, boilerplate cannot be distinguished from content.
            page = Page(tokens, set(), self._overrules)
        if not (weights := page.slot_weights()):
            return [], False
        slots = (token.role for token in tokens if token.group in self._nested)
        article_slots = [slot for slot in slots if slot in self._article_slots]
        slot = max(article_slots or weights, key=weights.__getitem__)
        matches_template = bool(article_slots and weights[slot])
        return page.article(slot, matches_template), matches_template


def compute_layout_hashes(tokens: Sequence[Token]) -> list[int]:
    """Return two hashes of container roles: one for the outer containers and one for all of them.

    Outer containers extend to the depth where the page first branches, so optional elements nested
    deeper do not affect the first hash. The second distinguishes layouts with the same outer
    structure.
    """
    roles_by_depth, depth = defaultdict(list), 0
    for role, size, *_ in tokens:
        if size == OPEN:
            roles_by_depth[depth].append(role)
        depth += (size == OPEN) - (size == CLOSE)
    branch_depth = next(
        (level for level, roles in roles_by_depth.items() if len(roles) > 1),
        len(roles_by_depth),
    )
    outer_roles = {
        role
        for level, roles in roles_by_depth.items()
        if level <= branch_depth
        for role in roles
    }
    all_roles = {role for roles in roles_by_depth.values() for role in roles}
    return [
        xxh3_64_intdigest(repr(sorted(roles)).encode(), seed) >> 1
        for seed, roles in enumerate([outer_roles, all_roles])
    ]
