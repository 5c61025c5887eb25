"""Detect boilerplate HTML elements from their tags and attributes."""

import re
from collections.abc import Iterator
from itertools import takewhile

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup related replies share sidebar social subscribe
    widget""".split()
)
# Words after these qualifiers in a class or id, as in "has-sidebar" or "tag-cookies", do not identify the element.
QUALIFIERS = frozenset("category has no tag with without".split())

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def is_boilerplate(tag: str | None, attributes: dict[str, str]) -> bool:
    """Return whether a block element is hidden or marked as a menu, advert, notice, comment or similar."""
    if tag in BOILERPLATE_TAGS:
        return True
    if not attributes:
        return False
    has_boilerplate_word = not BOILERPLATE_WORDS.isdisjoint(
        _iter_class_and_id_words(tag, attributes)
    )
    return (
        has_boilerplate_word
        or attributes.get("role") in BOILERPLATE_ROLES
        or _is_hidden(attributes)
    )


def is_inline_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an inline element is hidden or an advert.

    Other markers are unreliable inline: a "comment" is usually syntax-highlighted code, and a sponsored link is part
    of its sentence.
    """
    return (
        _is_hidden(attributes)
        or tag != "a"
        and not ADVERT_WORDS.isdisjoint(_iter_class_and_id_words(tag, attributes))
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _iter_class_and_id_words(
    tag: str | None, attributes: dict[str, str]
) -> Iterator[str]:
    # Skip heading ids, which are usually generated from the heading text and do not indicate the element's role.
    for name in (
        *attributes.get("class", "").split(),
        "" if tag in HEADINGS else attributes.get("id", ""),
    ):
        yield from takewhile(
            lambda word: word not in QUALIFIERS,
            map(str.lower, _NAME_WORD_PATTERN.findall(name)),
        )
