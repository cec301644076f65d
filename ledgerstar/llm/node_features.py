"""Extract DOM node features for the main-text model: markup, text statistics and position in the page.

Every feature is a low-cardinality category or a cross of several. All pages in a batch are processed together.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from ledgerstar.llm import dom
from ledgerstar.llm.tree_model import Forest

# Keywords that commonly identify page sections in tags, classes, ids and ARIA roles. Later roles take precedence.
ROLE_WORDS = {
    "content": "content entry main post story",
    "article": "article",
    "header": "banner brand head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination skip tabs toolbar topnav",
    "sidebar": "aside complementary popular rail recommended related side sidebar tags teaser trending widget",
    "sharing": "follow share sharing social",
    "form": "button fieldset form label login newsletter search signup subscribe",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle adslot advert advertisement advertising promo promotion sponsor sponsored",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses",
}

_ROLE_IDS = {role: role_id for role_id, role in enumerate(ROLE_WORDS, start=1)}
_ROLE_ID_BY_WORD = {
    word: _ROLE_IDS[role]
    for role, words in ROLE_WORDS.items()
    for word in words.split()
}
_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate((dom.TEXT, *dom.BLOCK_TAGS))}
_TAG_FAMILIES = (
    (dom.TEXT,),
    dom.HEADING_TAGS,
    dom.PARAGRAPH_TAGS,
    dom.LIST_TAGS,
    dom.TABLE_TAGS,
    dom.SECTION_TAGS,
    dom.FORM_TAGS,
)
_FAMILY_ID_BY_TAG = np.array(
    [next(n for n, tags in enumerate(_TAG_FAMILIES) if tag in tags) for tag in _TAG_IDS]
)
_HEADING = _TAG_FAMILIES.index(dom.HEADING_TAGS)
_FIRST_CONTAINER = _TAG_FAMILIES.index(dom.TABLE_TAGS)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Matches classes that describe an element's topic or contents, not its role, and generated names that mix letters and digits.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag|topic|has|no|with)-\S*|(?<![^\W_])[a-zA-Z]*\d+[a-zA-Z][^\W_]*"
)
_BOILERPLATE_PATTERN = re.compile(
    r"©|rights reserved|cookies|privacy policy|subscribe|advertisement|sponsored|comments\b"
)
_SENTENCE_TERMINATORS = tuple(".!?…。！？")
_SHORT_TEXT_THRESHOLD = 200
_PLACES = 7

_SLOTS, _SLOT_SIZE = 17, 256
N_FEATURES = _SLOTS * _SLOT_SIZE


class NodeBatch:
    """The nodes of several pages, stored as arrays in page order. Text nodes inherit their element's tag and role."""

    def __init__(self, pages: Sequence[dom.Page]):
        node_counts = [len(page.nodes) for page in pages]
        columns = dom.Node(*zip(*(node for page in pages for node in page.nodes)))
        self.texts = columns.text
        self.depths = np.array(columns.depth)
        self.page = np.repeat(np.arange(len(pages)), node_counts)
        self.starts = np.cumsum([0, *node_counts])
        self.forest = Forest(
            np.maximum(columns.parent, 0) + self.starts[self.page], self.depths
        )
        self._titles = [page.title for page in pages]
        self._own_chars = np.array(list(map(len, self.texts)))
        self.is_text = self._own_chars > 0
        self.is_labelled_main = self.is_text & columns.is_labelled_main

        self._index = np.arange(len(self.texts))
        self._element = np.where(self.is_text, self.forest.parents, self._index)
        self._tag = np.array([_TAG_IDS[tag] for tag in columns.tag])[self._element]
        self._family = _FAMILY_ID_BY_TAG[self._tag]
        markup = list(zip(columns.tag, columns.names))
        role_by_markup = {pair: _role(*pair) for pair in set(markup)}
        own_role = np.array([role_by_markup[pair] for pair in markup])
        self._role = np.maximum(own_role, own_role[self._element])

        self._end = self._index + self.forest.totals(np.ones_like(self._index))
        self._chars, self._runs = self.forest.totals(
            self._own_chars
        ), self.forest.totals(self.is_text)
        self._link_share = self.forest.totals(
            np.array(columns.link_chars)
        ) / np.maximum(self._chars, 1)
        self._ends_sentence = np.array(
            [text.endswith(_SENTENCE_TERMINATORS) for text in self.texts]
        )

    def features(self) -> np.ndarray:
        """Return each node's feature index for every slot. Text nodes and elements use separate features."""
        role = self._role
        n_roles = len(_ROLE_IDS) + 1
        parent = self.forest.parents[self._element]
        in_article, in_content = (
            self.forest.inherited(role == _ROLE_IDS[name])
            for name in ("article", "content")
        )
        content_level = np.where(in_article, 2, in_content)
        headline = self._headlines(
            self.forest.inherited(role > _ROLE_IDS["article"]) & (content_level == 0)
        )
        has_headline = self._holds(self._index == headline[self.page])
        boilerplate_role = self._frames(has_headline)

        page_has_article = self._holds(
            self.is_text & in_article & (boilerplate_role == 0)
        )[self.starts[self.page]]
        has_boilerplate = (
            self._holds(np.array(list(map(_is_boilerplate, self.texts))))
            & ~has_headline
        )
        has_controls = self._holds(role == _ROLE_IDS["form"]) & ~has_headline
        link_density_bin = np.digitize(self._link_share, [0.01, 0.2, 0.5, 0.9])
        family = (self._family, len(_TAG_FAMILIES))
        content_context = (content_level, 3)
        core_position = (
            self._place(self._cores(boilerplate_role, content_level)),
            _PLACES,
        )
        story_position = self._place(self._stories(has_headline)), _PLACES
        # Each slot is a feature cross, given as a list of (values, cardinality) pairs.
        slots = [
            [(self._tag, len(_TAG_IDS))],
            [(role, n_roles), (has_headline, 2)],
            [(boilerplate_role, n_roles), content_context, (has_headline, 2)],
            [(boilerplate_role > 0, 2), (has_headline, 2)],
            [content_context, (page_has_article, 2), (boilerplate_role > 0, 2), family],
            [(_magnitude(self._chars, 3), 8), (self._family == _HEADING, 2)],
            [
                (_magnitude(self._runs, 2), 8),
                (_magnitude(self._chars // np.maximum(self._runs, 1), 4), 8),
            ],
            [(link_density_bin, 5), family],
            [(link_density_bin[parent], 5), (link_density_bin, 5)],
            [core_position, family],
            [story_position, family],
            [core_position, story_position],
            [story_position, (self._index < headline[self.page], 2), (has_headline, 2)],
            [(self._is_usual_sibling()[self._element], 2), core_position, family],
            [(self._holds(self._ends_sentence), 2), family],
            [
                (has_boilerplate, 2),
                (has_boilerplate[parent], 2),
                (self._family < _FIRST_CONTAINER, 2),
                core_position,
            ],
            [(has_controls, 2), (has_controls[parent], 2), core_position],
        ]
        categories = [
            np.ravel_multi_index(*zip((self.is_text, 2), *slot)) for slot in slots
        ]
        return np.stack(categories, axis=1) + _SLOT_SIZE * np.arange(_SLOTS)

    def _holds(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its descendants is flagged."""
        return self.forest.totals(flags) > 0

    def _frames(self, has_headline: np.ndarray) -> np.ndarray:
        """Return the role of each node's nearest enclosing boilerplate element, or 0 if there is none.

        An element with most of the page's text is ignored as a page wrapper if it is a form or contains the headline.
        Real headers often contain the headline, so a header is a wrapper only if left unclosed around the article.
        """
        role = self._role
        has_most_text = 2 * self._chars > self._chars[self.starts[self.page]]
        has_story = np.where(
            role == _ROLE_IDS["header"],
            self._holds(self._tag == _TAG_IDS["article"]),
            has_headline,
        )
        is_wrapper = has_most_text & (has_story | (self._tag == _TAG_IDS["form"]))
        return self.forest.inherited(
            np.where((role > _ROLE_IDS["article"]) & ~is_wrapper, role, 0)
        )

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Return the first highest-scoring node of each page, or -1 if no score is positive."""
        best = np.lexsort((-scores, self.page))[self.starts[:-1]]
        return np.where(scores[best] > 0, best, -1)

    def _place(self, target_by_page: np.ndarray) -> np.ndarray:
        """Classify each node's position relative to its page's target node, if there is one."""
        target = target_by_page[self.page]
        index = self._index
        is_descendant = (target < index) & (index < self._end[target])
        is_child = is_descendant & (
            self.depths[self._element] <= self.depths[target] + 1
        )
        is_ancestor = (index < target) & (target < self._end)
        cases = [
            target < 0,
            index == target,
            is_ancestor,
            is_child,
            is_descendant,
            index < target,
            index > target,
        ]
        return np.select(cases, range(_PLACES))

    def _headlines(self, in_boilerplate: np.ndarray) -> np.ndarray:
        """Find each page's likeliest headline text node, favouring headings (especially h1) that match the title."""
        scores = (
            (self._family == _HEADING) * 1.0
            + (self._tag == _TAG_IDS["h1"])
            - self._link_share
            - in_boilerplate
            - 1.2
        )
        for node in np.flatnonzero(
            self.is_text
            & (self._own_chars < _SHORT_TEXT_THRESHOLD)
            & (self._link_share < 1)
        ):
            shorter, longer = sorted(
                (self.texts[node], self._titles[self.page[node]]), key=len
            )
            if shorter and shorter in longer:
                scores[node] += 0.5 + 1.5 * len(shorter) / len(longer)
        return self._best(scores * self.is_text)

    def _stories(self, has_headline: np.ndarray) -> np.ndarray:
        """Find the deepest ancestor of each page's headline that also contains prose or is an article element."""
        is_prose = self.is_text & (self._family != _HEADING) & (self._link_share < 0.5)
        is_prose &= self._ends_sentence | (self._own_chars >= _SHORT_TEXT_THRESHOLD)
        has_story = (self.forest.totals(is_prose & ~has_headline) > 0) | (
            self._tag == _TAG_IDS["article"]
        )
        return self._best(
            (has_headline & has_story & (self._role != _ROLE_IDS["header"]))
            * (self.depths + 1)
        )

    def _cores(
        self, boilerplate_role: np.ndarray, content_level: np.ndarray
    ) -> np.ndarray:
        """Find each page's container whose own paragraphs have the most non-link text, upweighting marked content."""
        is_eligible = (self._runs > 1) | (self._tag == _TAG_IDS["article"])
        is_container = (
            ~self.is_text & (self._family >= _FIRST_CONTAINER) & is_eligible
        ) | (self.depths == 0)
        container = (
            self.forest.inherited(np.where(is_container, self._index + 1, 0)) - 1
        )
        scores = (
            self._own_chars
            * (1 - self._link_share)
            * np.where(boilerplate_role > 0, 0, 4.0**content_level)
        )
        return self._best(np.bincount(container, scores, len(container)))

    def _is_usual_sibling(self) -> np.ndarray:
        """Return whether each node and its same-tag siblings contain most of their parent's text."""
        parents = self.forest.parents
        _, sibling_group = np.unique(
            parents * len(_TAG_IDS) + np.where(self.is_text, 0, self._tag),
            return_inverse=True,
        )
        return (
            2 * np.bincount(sibling_group, self._chars)[sibling_group]
            > self._chars[parents]
        )


def _role(tag: str, names: str) -> int:
    """Return an element's role id. ``names`` is ignored for headings, whose ids tend to just repeat their text."""
    words = (
        ()
        if tag in dom.HEADING_TAGS
        else _NAME_TOKEN_PATTERN.findall(_IGNORED_NAME_PATTERN.sub("", names))
    )
    return max(_ROLE_ID_BY_WORD.get(word.lower(), 0) for word in (tag, *words))


def _is_boilerplate(text: str) -> bool:
    return len(text) < _SHORT_TEXT_THRESHOLD and bool(
        _BOILERPLATE_PATTERN.search(text.lower())
    )


def _magnitude(counts: np.ndarray, base: int) -> np.ndarray:
    """Return the number of digits of each count in the given base, capped at 7."""
    return np.digitize(counts, base ** np.arange(7))
