"""Select the slot that contains the article, in a template or on a single page.

Selection is based on prose length; element names and tags are only hints. The first step finds an
anchor, an element that reliably is or lies inside the article. The anchor's ancestors are kept
regardless of their names. Other hinted elements are excluded as boilerplate, and the article is
the innermost element that contains nearly all remaining prose.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from tablegraph.llm.markup import LAYOUT, NAMED, NO_HINT, ROOT, Element

# Minimum paragraph length. Shorter blocks, such as dates and counters, do not indicate an article.
PARAGRAPH_CHARS = 60

# Minimum fraction of the prose that an element must contain to be selected as the article.
_ARTICLE_SHARE = 0.8

# Semantic tags that explicitly mark the article, most specific first.
_ARTICLE_MARKERS = ("article", "main")

# Tags that can be part of an article but are never its container.
_ARTICLE_PART_TAGS = frozenset(
    "blockquote dd dl h1 h2 h3 h4 h5 h6 li ol p pre tbody tr ul".split()
)

# Elements keyed by role, with parents ordered before their children.
Elements = Mapping[int, Element]


class ArticleSlot(NamedTuple):
    """The roles of the article element and its anchor."""

    article: int
    anchor: int


def find_article(
    direct_prose: Mapping[int, int], elements: Elements, n_pages: int = 1
) -> ArticleSlot:
    """Find the article slot, given the variable prose directly in each role over ``n_pages``."""
    anchor = _find_anchor(direct_prose, elements, n_pages)
    boilerplate = find_boilerplate_roles(elements, anchor)
    prose = compute_subtree_totals(
        {role: n for role, n in direct_prose.items() if role not in boilerplate},
        elements,
    )
    if not prose[ROOT]:
        return ArticleSlot(ROOT, anchor)
    # An explicitly marked article takes precedence over the rest of the page.
    for tag in _ARTICLE_MARKERS:
        candidates = [
            role
            for role, element in elements.items()
            if element.tag == tag and prose[role]
        ]
        best = max(candidates, key=prose.get, default=None)
        if best is not None and prose[best] >= (1 - _ARTICLE_SHARE) * prose[ROOT]:
            return ArticleSlot(best, anchor)
    min_prose = _ARTICLE_SHARE * prose[ROOT]
    innermost = [
        e
        for role, e in elements.items()
        if prose[role] >= min_prose and e.tag not in _ARTICLE_PART_TAGS
    ][-1]
    # The headline is often a preceding sibling of the element that contains the body.
    headline_parents = {
        element.parent for element in elements.values() if element.tag == "h1"
    }
    is_body = (
        innermost.role not in headline_parents
        and innermost.parent in headline_parents
        and innermost.parent != ROOT
    )
    return ArticleSlot(innermost.parent if is_body else innermost.role, anchor)


def find_boilerplate_roles(elements: Elements, anchor: int) -> set[int]:
    """Return the roles in hinted subtrees, ignoring hints on ``anchor`` and its ancestors."""
    hinted = {role for role, element in elements.items() if element.hint}
    while anchor != ROOT:
        hinted.discard(anchor)
        anchor = elements[anchor].parent
    return find_subtree_roles(hinted, elements)


def find_subtree_roles(roles: set[int], elements: Elements) -> set[int]:
    """Return the given roles and all of their descendants."""
    subtree_roles = set(roles)
    for role, element in elements.items():
        if element.parent in subtree_roles:
            subtree_roles.add(role)
    return subtree_roles


def compute_subtree_totals(
    counts: Mapping[int, int], elements: Elements, past_hints: bool = True
) -> Counter[int]:
    """Sum ``counts`` over each subtree, stopping at hinted descendants unless ``past_hints``."""
    totals = Counter(counts)
    for role, element in reversed(elements.items()):
        if role != ROOT and (past_hints or not element.hint):
            totals[element.parent] += totals[role]
    return totals


def _find_anchor(
    direct_prose: Mapping[int, int], elements: Elements, n_pages: int
) -> int:
    """Return the role with the most article signals, then the fewest hints, then the most prose."""
    prose = compute_subtree_totals(direct_prose, elements, past_hints=False)
    headlines = {role: 1 for role, element in elements.items() if element.tag == "h1"}
    headline_counts = compute_subtree_totals(headlines, elements, past_hints=False)
    hint_depth = {ROOT: 0}
    max_hint = {ROOT: NO_HINT}
    candidates = []
    for role, (_, parent, tag, hint) in elements.items():
        hint_depth[role], max_hint[role] = hint_depth[parent] + bool(hint), max(
            max_hint[parent], hint
        )
        is_marked = tag in _ARTICLE_MARKERS
        is_long = prose[role] >= PARAGRAPH_CHARS * n_pages
        if not (is_marked or is_long):
            continue
        n_signals = is_marked + bool(headline_counts[role])
        # Overriding a name hint requires a headline, or variable prose when nothing else varies.
        if (
            max_hint[role] <= LAYOUT
            or n_signals == 2
            or max_hint[role] == NAMED
            and headline_counts[role]
        ):
            candidates.append((n_signals, -hint_depth[role], prose[role], role))
        elif max_hint[role] == NAMED and (is_marked or n_pages > 1):
            candidates.append((-1, -hint_depth[role], prose[role], role))
    return max(candidates)[-1] if candidates else ROOT
