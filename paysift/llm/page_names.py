"""Classify HTML elements into page parts by their class names, ids and roles.

Names are evaluated as a whole rather than by individual keywords: ``comment-list`` is a comment section,
``has-comments`` and ``category-social`` describe an article, and the ambiguous ``legal-background`` is only a hint.
"""

import re
from functools import lru_cache

CONTENT, HINT = "content", "hint"

# Keywords found in names, grouped by the page part they indicate.
PART_WORDS = {
    CONTENT: "article content post entry story main text prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tags toc",
    "header": "header masthead topbar banner",
    "footer": "footer contentinfo copyright legal colophon",
    "sidebar": "sidebar side aside widget rail complementary related recommended share sharing social",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay paywall",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle adslot sponsor sponsored promo",
    "form": "form newsletter subscribe signup login search",
    "comments": "comment comments commentlist reply replies responses discussion disqus",
}
# Ambiguous keywords that could also describe an article's topic.
EVERYDAY_WORDS = frozenset(
    "menu banner copyright legal side rail related recommended share sharing social cookie cookies consent notice "
    "alert dialog sponsor form login search reply responses discussion advertising".split()
)
# Words that describe a container's type or position.
LAYOUT_WORDS = frozenset(
    "site page global top bottom left right primary secondary inline sticky mobile area section box block bar list "
    "item items link links button buttons icons posts articles stories container wrap wrapper inner panel slot unit "
    "body title heading label message info js".split()
)
# Prefixes and suffixes of names that describe a state or topic rather than a page part.
STATE_PREFIXES = frozenset(
    "has with without no not is show hide category cat tag topic format type".split()
)
STATE_SUFFIXES = frozenset("open closed enabled disabled allowed free loaded".split())

_WORD_TO_PART = {
    word: part for part, words in PART_WORDS.items() for word in words.split()
}
_KNOWN_WORDS = LAYOUT_WORDS.union(_WORD_TO_PART)
_MAX_WORD_LENGTH = max(map(len, _KNOWN_WORDS))
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=2**14)
def parts_named(name: str, may_be_anchor: bool = False) -> frozenset[str]:
    """Return the page parts that a name indicates, or just :data:`HINT` if its keyword match is ambiguous.

    ``may_be_anchor`` enables stricter matching, because anchor ids are often generated from heading text.
    """
    words = [
        word
        for token in _WORD_PATTERN.findall(name)
        for word in _split_compound_word(token.lower())
    ]
    if (
        _WORD_TO_PART.keys().isdisjoint(words)
        or words[0] in STATE_PREFIXES
        or words[-1] in STATE_SUFFIXES
    ):
        return frozenset()
    boilerplate_words = [
        word for word in words if _WORD_TO_PART.get(word, CONTENT) != CONTENT
    ]
    if not boilerplate_words:
        return frozenset([CONTENT])
    is_unambiguous = not EVERYDAY_WORDS.issuperset(boilerplate_words)
    is_known = [word in _KNOWN_WORDS for word in words]
    has_known_suffix = all(is_known[words.index(boilerplate_words[-1]) :])
    is_match = (
        is_unambiguous and all(is_known)
        if may_be_anchor
        else is_unambiguous or has_known_suffix
    )
    return frozenset(map(_WORD_TO_PART.get, boilerplate_words) if is_match else [HINT])


def _split_compound_word(word: str) -> tuple[str, ...]:
    """Split a compound of two known words, such as ``cookiebanner``. Leave any other word unsplit."""
    split_points = (
        () if word in _KNOWN_WORDS else range(2, min(len(word), _MAX_WORD_LENGTH + 1))
    )
    return next(
        (
            (word[:i], word[i:])
            for i in split_points
            if word[:i] in _KNOWN_WORDS and word[i:] in _KNOWN_WORDS
        ),
        (word,),
    )
