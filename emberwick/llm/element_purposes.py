"""Infer the purpose of an HTML element from its tag and attributes."""

import re
from functools import reduce
from operator import or_

# Maps each purpose to the tags that declare it and the keywords in class, id and similar attributes that suggest it.
PURPOSES = {
    "content": (
        "article main",
        "article body content entry hentry main post prose story text",
    ),
    "menu": (
        "menu nav",
        "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar topbar",
    ),
    "header": ("header", "banner brand hdr header logo masthead"),
    "footer": ("footer", "colophon contentinfo copyright foot footer ftr legal"),
    "sidebar": (
        "aside",
        "aside complementary popular rail recommended related share side sidebar social",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    ),
    "advert": (
        "",
        "ad ads adsense adslot advert advertisement advertising promo promotion sponsor sponsored",
    ),
    "form": (
        "button fieldset form label select svg",
        "form login newsletter search signup subscribe",
    ),
    "comments": (
        "",
        "comment commentlist comments discussion feedback replies reply respond responses",
    ),
    "hidden": ("audio canvas datalist object video", "hidden visuallyhidden"),
}
PURPOSE_BITS = {purpose: 1 << index for index, purpose in enumerate(PURPOSES)}
TAG_BITS, _WORD_BITS = (
    {
        name: PURPOSE_BITS[purpose]
        for purpose, names in PURPOSES.items()
        for name in names[index].split()
    }
    for index in (0, 1)
)

# Class names from common CSS frameworks and blog themes that indicate a purpose only on an exact match.
_EXACT_NAME_PURPOSES = {
    "d-none": "hidden",
    "screen-reader-text": "hidden",
    "sr-only": "hidden",
    "widget-area": "sidebar",
}
# Modifier classes, which describe an element's contents, topic or responsive styling rather than its purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:category|has|no|overflow|tag|topic|with|without)[-_A-Z]|hidden-(?:xs|sm|print|mobile)|[^:]*+:"
)
# Responsive classes that make a hidden element visible on wider screens.
_RESPONSIVE_DISPLAY_PATTERN = re.compile(
    r"(?:d-)?(?:sm|md|lg|xl)[-:](?:block|flex|grid|inline)"
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HEADING_TAG_PATTERN = re.compile("h[1-6]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def _words(name: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(name)]


def _infer_purposes_from_names(names: list[str]) -> int:
    """Return the purpose bitmask suggested by class, id and similar names.

    A name made up entirely of two or more content keywords, such as ``article-body``, overrides all other purposes
    except ``hidden`` and ``comments``.
    """
    content_bit = PURPOSE_BITS["content"]
    hidden_bit = PURPOSE_BITS["hidden"]
    bits, allowed_mask = 0, -1
    for name in names:
        if _RESPONSIVE_DISPLAY_PATTERN.match(name):
            allowed_mask &= ~hidden_bit
        elif name in _EXACT_NAME_PURPOSES:
            bits |= PURPOSE_BITS[_EXACT_NAME_PURPOSES[name]]
        elif not _MODIFIER_CLASS_PATTERN.match(name):
            word_bits = [_WORD_BITS.get(word, 0) for word in _words(name)]
            bits = reduce(or_, word_bits, bits)
            if word_bits.count(content_bit) == len(word_bits) > 1:
                allowed_mask &= content_bit | hidden_bit | PURPOSE_BITS["comments"]
    return bits & allowed_mask


def infer_element_purposes(
    tag: str, attributes: str, is_inline: bool, heading: str = ""
) -> int:
    """Return an element's ``PURPOSE_BITS`` mask, inferred from its tag, raw attribute string and leading ``heading``.

    The id of a heading, or of a section named after its heading, can contain arbitrary words. It is therefore ignored,
    except to detect a comments section.
    """
    bits = TAG_BITS.get(tag, 0)
    if not attributes:
        return bits
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    }
    element_id = "" if _HEADING_TAG_PATTERN.fullmatch(tag) else attrs.get("id", "")
    if heading and _words(element_id) == _words(heading):
        bits = (
            bits | _infer_purposes_from_names([element_id]) & PURPOSE_BITS["comments"]
        )
        element_id = ""
    names = " ".join(
        [element_id, *[attrs.get(name, "") for name in ("class", "role", "itemprop")]]
    )
    # Honor aria-hidden only on inline elements: while a dialog is open, a page may set it on all its other blocks.
    is_decorative = is_inline and attrs.get("aria-hidden") == "true"
    if (
        "hidden" in attrs
        or is_decorative
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        bits |= PURPOSE_BITS["hidden"]
    return bits | _infer_purposes_from_names(names.split())
