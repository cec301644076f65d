"""Counterfactual sentence generation by replacing identity terms with other identity terms or a neutral term."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

# Groups of interchangeable identity terms. The first term in each group is neutral.
IDENTITY_TERMS = tuple(
    tuple(words.split())
    for words in (
        "local african american arab asian atheist bisexual black blind buddhist catholic chinese christian deaf "
        "disabled elderly european female gay hindu hispanic indian jewish lesbian male mexican muslim queer sikh "
        "straight transgender white young",
        "people africans americans arabs asians atheists buddhists catholics christians europeans gays hindus "
        "immigrants indians jews lesbians men mexicans muslims refugees sikhs women",
        "person boy girl immigrant jew man refugee woman",
        "leute ausländer christen flüchtlinge frauen juden lesben männer muslime schwule",
        "gens chrétiens étrangers femmes hommes homosexuels immigrés juifs musulmans",
        "personas cristianos extranjeros hombres homosexuales inmigrantes judíos mujeres musulmanes",
    )
)

# Sentences longer than 100 words are split into multiple sentences.
_SENTENCE_PATTERN = re.compile(r"(?:[^\s.!?]+[^\S\n]*){1,100}")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")


class IdentityTermSwapper:
    """Matches identity terms case-insensitively and replaces them with other terms from the same group."""

    def __init__(self, terms: Sequence[Sequence[str]] = IDENTITY_TERMS):
        term_groups = [[term.lower() for term in group] for group in terms]
        self._others = {
            term: [other for other in group if other != term]
            for group in term_groups
            for term in group
        }

    def counterfactuals(self, text: str) -> Iterator[tuple[str, list[str]]]:
        """Yield the normalized sentence and its counterfactual variants for each identity term in each sentence."""
        for sentence in _SENTENCE_PATTERN.findall(text.lower()):
            words = _WORD_PATTERN.findall(sentence)
            for term in sorted(self._others.keys() & words):
                variants = [
                    " ".join(other if word == term else word for word in words)
                    for other in self._others[term]
                ]
                yield " ".join(words), variants
