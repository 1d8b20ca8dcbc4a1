"""Classify HTML elements as article content or boilerplate, such as menus and adverts, based on their markup."""

import re
from enum import IntEnum

from loangauge.llm.html_tree import BLOCK_TAGS, PROSE_TAGS, Element

# Tags, and keywords in roles, class names and ids, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsor sponsored".split()
)
COMMENT_WORDS = frozenset("comment commentlist comments disqus respond".split())
BOILERPLATE_WORDS = ADVERT_WORDS.union(
    COMMENT_WORDS,
    "alert alertdialog banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog footer "
    "gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply search share sidebar social subscribe toolbar topbar".split(),
)
# Generic layout words that are ignored when matching, so "comments-area" is equivalent to "comments".
CONTAINER_WORDS = frozenset(
    "area articles bar block body bottom box buttons container form icons inner item left links list main outer page "
    "panel post posts primary right secondary section site slot stories top unit widget wrap wrapper".split()
)
# Keywords that identify parts of an article. A header inside one of these is not the site header.
ARTICLE_WORDS = frozenset("article entry post story".split())
# Tags whose ids are meaningful. On other tags, ids are mostly heading anchors such as "related-work".
CONTAINER_TAGS = frozenset("div ol ul".split())

# Modifier classes, such as "has-sidebar" or "tag-social", describe a property of an element rather than its role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*"
)
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Comment section headings in English, German, French and Spanish, then those that can also title an article section.
COMMENT_HEADINGS = frozenset(
    "comment comments kommentare commentaires comentarios".split()
)
AMBIGUOUS_HEADINGS = frozenset("replies responses".split())


class BoilerplateLevel(IntEnum):
    """Confidence that an element is boilerplate."""

    NONE = 0
    # The name contains a boilerplate keyword, as in "content-sidebar-wrap". Applies only outside the article.
    DOUBTFUL = 1
    # A form is boilerplate unless it wraps the entire page.
    FORM = 2
    # The full name matches, as in "related-posts", although "sidebar-right" may also describe the page layout.
    NAMED = 3
    # The element has a boilerplate tag, is the site header or contains reader comments.
    SURE = 4


def is_article(element: Element) -> bool:
    return element.tag == "article" or element.attributes.get("role") == "article"


def is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def classify_elements(elements: list[Element]) -> dict[Element, BoilerplateLevel]:
    """Map a page's elements to their boilerplate levels, omitting those classified as ``NONE``."""
    levels, article_elements = {}, set()
    for element in elements[1:]:
        names = _tokenize_attributes(element, "class", "role", "id")
        words = {word for name in names for word in name}
        if (
            element.parent in article_elements
            or is_article(element)
            or is_main(element)
            or words & ARTICLE_WORDS
        ):
            article_elements.add(element)
        last_words = [
            name[-1]
            for name in names
            if name and element.tag in BLOCK_TAGS - PROSE_TAGS
        ]
        is_header = "header" in (element.tag, *last_words)
        if level := (
            BoilerplateLevel.SURE
            if is_header and element not in article_elements
            else _classify_element(element, words)
        ):
            levels[element] = level
    return levels


def _classify_element(element: Element, words: set[str]) -> BoilerplateLevel:
    heading = "" if is_article(element) else _get_leading_heading(element)
    matched_words = words & BOILERPLATE_WORDS
    if element.tag in BOILERPLATE_TAGS or heading in COMMENT_HEADINGS:
        return BoilerplateLevel.SURE
    if matched_words and _has_boilerplate_name(element):
        return (
            BoilerplateLevel.SURE
            if matched_words & COMMENT_WORDS
            else BoilerplateLevel.NAMED
        )
    if element.tag == "form":
        return BoilerplateLevel.FORM
    return (
        BoilerplateLevel.DOUBTFUL
        if element.tag in BLOCK_TAGS
        and (matched_words or heading in AMBIGUOUS_HEADINGS)
        else BoilerplateLevel.NONE
    )


def _has_boilerplate_name(element: Element) -> bool:
    def matches_keywords(attribute: str, keywords: frozenset[str]) -> bool:
        names = map(set, _tokenize_attributes(element, attribute))
        return any(
            name & keywords and not name - BOILERPLATE_WORDS - CONTAINER_WORDS
            for name in names
        )

    if element.tag not in BLOCK_TAGS:
        return matches_keywords("class", ADVERT_WORDS)
    id_keywords = BOILERPLATE_WORDS if element.tag in CONTAINER_TAGS else COMMENT_WORDS
    return (
        matches_keywords("class", BOILERPLATE_WORDS)
        or matches_keywords("role", BOILERPLATE_WORDS)
        or matches_keywords("id", id_keywords)
    )


def _tokenize_attributes(element: Element, *attributes: str) -> list[list[str]]:
    """Split each name in the given attributes into lowercase words, ignoring modifier classes."""
    if not element.attributes:
        return []
    names = MODIFIER_CLASS_PATTERN.sub(
        "",
        " ".join([element.attributes.get(attribute, "") for attribute in attributes]),
    )
    return [
        [word.lower() for word in NAME_WORD_PATTERN.findall(name)]
        for name in names.split()
    ]


def _get_leading_heading(element: Element) -> str:
    """Return the lowercased letters of the first child element if it is an h2-h4 heading, otherwise an empty string."""
    first_child = next(
        (child for child in element.children if not isinstance(child, str)), None
    )
    if first_child is None or first_child.tag not in ("h2", "h3", "h4"):
        return ""
    return "".join(
        filter(
            str.isalpha,
            "".join(child for child in first_child.children if isinstance(child, str)),
        )
    ).lower()
