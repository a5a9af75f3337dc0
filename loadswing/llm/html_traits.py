"""Infer an element's traits from its tag, class, id and role. These are heuristics only."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Confidence that an element holds article text. Anything below TRUSTED is possible boilerplate.
TRUSTED, DOUBTFUL, UNLIKELY = 1.0, 0.25, 0.01

BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
LANDMARK_TAGS = frozenset(("article", "main"))
# Boilerplate keywords. Comment and strong words are rarely ambiguous. The other boilerplate words can
# be topics, so they count only as a name's head noun. Box words wrap the article on some sites.
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies respond".split()
)
_STRONG_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs footer gdpr masthead "
    "nav navbar newsletter pager pagination popup promo sidebar sponsored toolbar topbar".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    "advertising alert alertdialog banner complementary consent contentinfo cookie cookies dialog "
    "logo menu navigation related reply responses share sharing social sponsor subscribe "
    "toc".split()
)
_BOX_WORDS = frozenset("modal notice widget".split())
# Keywords for articles, their content wrappers, and generic layout or position.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content form icons inner "
    "item items left link links list outer panel posts right section slot stories text thread "
    "title top unit wrap wrapper".split()
)
# Keywords for the lead text below a headline, and common classes for screen-reader-only text.
_LEAD_WORDS = frozenset(
    "dek intro lead lede standfirst subhead subheading subtitle".split()
)
_HIDDEN_CLASSES = frozenset(
    "screen-reader-text sr-only visually-hidden visuallyhidden".split()
)

_BONUS_BY_TAG = {"article": 2.0, "main": 1.3}
_NAME_BONUS = 1.2

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Classes such as has-sidebar or tag-ads describe a page's state or topic, not the element.
_QUALIFIER_PATTERN = re.compile(r"^(?:tag|category) .*|\b(?:has|no|with|without) .*")
_AD_LABEL_PATTERN = re.compile(r"ads?|advert(?:isement)?s?", re.IGNORECASE)
_HOME_PAGE_PATTERN = re.compile(r"/|https?://[^/]+/?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True, slots=True)
class ElementTraits:
    """Element features. `step` is its DOM path component and `bonus` scales its container score.

    `anchor` holds the words of the id if only the id lowers `trust` and it may be a heading slug.
    A bookmark is an `a` element with a `name` or `id` but no `href`.
    """

    step: str
    trust: float = TRUSTED
    bonus: float = 1.0
    is_named: bool = False
    is_article: bool = False
    is_header: bool = False
    is_hidden: bool = False
    is_lead: bool = False
    is_sidebar: bool = False
    is_comment: bool = False
    is_bookmark: bool = False
    anchor: frozenset[str] = frozenset()


def get_element_traits(
    tag: str, attributes: str, in_title: bool = False
) -> ElementTraits:
    """Infer element traits. `in_title` means inside an `h1`, where a home link is the site name."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = list(map(words_of, _extract_class_names(attrs)))
    id_words = words_of(attrs.get("id", ""))
    names = [name for name in (*classes, id_words) if name]
    words = {word for name in names for word in name}
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_hidden |= not _HIDDEN_CLASSES.isdisjoint(attrs.get("class", "").split())
    is_site_name = in_title and _HOME_PAGE_PATTERN.fullmatch(attrs.get("href", ""))

    tag_confidence = (
        UNLIKELY if is_hidden or is_site_name or tag in BOILERPLATE_TAGS else TRUSTED
    )
    non_id_confidence = min(
        tag_confidence,
        DOUBTFUL if tag == "form" else TRUSTED,
        *map(_name_confidence, classes),
    )
    confidence = min(non_id_confidence, _name_confidence(id_words))
    is_content = tag in _BONUS_BY_TAG or any(
        _CONTENT_WORDS.issuperset(name) for name in names
    )
    if is_content and confidence == DOUBTFUL:
        confidence = TRUSTED
    may_be_anchor = (
        confidence < non_id_confidence == TRUSTED
        and _COMMENT_WORDS.isdisjoint(id_words)
    )

    # Later names tend to vary between pages, so keep the first name at each confidence level.
    name_by_confidence = {
        _name_confidence(name): "-".join(name) for name in reversed(names)
    }
    step = ".".join([tag, *sorted(name_by_confidence.values())])
    return ElementTraits(
        step=f"{step}:hidden" if is_hidden else step,
        trust=confidence,
        bonus=_BONUS_BY_TAG.get(tag, _NAME_BONUS if words & _CONTENT_WORDS else 1.0),
        is_named=bool(names),
        is_article=tag == "article" or bool(words & _ARTICLE_WORDS),
        is_header=tag == "header" or "header" in words,
        is_hidden=is_hidden,
        is_lead=bool(words & _LEAD_WORDS),
        is_sidebar=tag == "aside" or "sidebar" in words,
        is_comment=bool(words & _COMMENT_WORDS),
        is_bookmark=tag == "a"
        and "href" not in attrs
        and ("name" in attrs or "id" in attrs),
        anchor=frozenset(id_words if may_be_anchor else ()),
    )


def words_of(name: str) -> list[str]:
    """Split a name like `adSlot` or `ad-slot-2` into lowercase words, minus digits and qualifiers."""
    return _QUALIFIER_PATTERN.sub(
        "", " ".join(_WORD_PATTERN.findall(name)).lower()
    ).split()


def _extract_class_names(attrs: dict[str, str]) -> list[str]:
    """Return classes, roles and microdata properties, plus `ad` if other attributes mark an ad."""
    names = [
        name
        for key in ("class", "role", "itemprop")
        for name in attrs.get(key, "").split()
    ]
    is_ad = (
        _AD_LABEL_PATTERN.fullmatch(attrs.get("aria-label", ""))
        or "data-ad-slot" in attrs
    )
    return [*names, "ad"] if is_ad else names


def _name_confidence(name: list[str]) -> float:
    """Score a name by its head noun: `post-comments` is boilerplate, but `related-work` is not."""
    head_noun = next(
        (word for word in reversed(name) if word not in _LAYOUT_WORDS), None
    )
    if head_noun in _BOILERPLATE_WORDS:
        return UNLIKELY
    return (
        DOUBTFUL
        if head_noun in _BOX_WORDS or not _STRONG_BOILERPLATE_WORDS.isdisjoint(name)
        else TRUSTED
    )
