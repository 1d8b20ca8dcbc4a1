"""Main content extraction for a parsed page, given the subtrees that repeat across its site.

The article is located first, with all suspected boilerplate hidden. Filtering within the article then favours
recall: only repeated content and elements clearly labelled as boilerplate are removed.
"""

from collections.abc import Iterable, Iterator, Mapping

from loangauge.llm.furniture import (
    BoilerplateLevel,
    is_article,
    is_main,
    classify_elements,
)
from loangauge.llm.html_tree import BLOCK_TAGS, PROSE_TAGS, Element

TABLE_TAGS = frozenset("table tbody td tr".split())
LIST_TAGS = frozenset("div ol td ul".split())
# Table and list entries. Short ones such as "Yes" repeat by chance, so they are only dropped with their container.
ENTRY_TAGS = frozenset("caption dd dt li tbody td tfoot th thead tr".split())
SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())

# Weight of repeated text when locating the article. Non-zero because an article can itself be published twice.
RECURRING_WEIGHT = 0.25
# Minimum share of the remaining text for an element to be the article, with and without article markup or a headline.
MARKED_SHARE = 0.2
UNMARKED_SHARE = 2 / 3
# A paragraph with fewer characters may be just a byline or a date.
SENTENCE_SIZE = 60


class Page:
    """A parsed page and its site template, which maps fingerprints to the share of site pages that contain them."""

    def __init__(
        self,
        elements: list[Element],
        template: Mapping[int, float],
        sitewide_share: float,
    ):
        self._root = elements[0]
        self._template = template
        self._sitewide_share = sitewide_share
        self._headed = _with_ancestors(
            element for element in elements if element.tag == "h1" and element.size
        )
        self._marks = classify_elements(elements)
        self._in_recurring_entry: set[Element] = set()
        self._spare(
            element
            for element in elements
            if is_main(element) or (is_article(element) and element in self._headed)
        )
        self._spare(self._landmarks())

    def main_text(self) -> str:
        """Return the article's blocks in document order, one per line, with whitespace collapsed to single spaces."""
        self._measure(self._root, below=BoilerplateLevel.DOUBTFUL)
        article = self._find_article()
        if BoilerplateLevel.DOUBTFUL in self._marks.values():
            if article is self._root:
                self._marks |= {
                    element: BoilerplateLevel.NAMED
                    for element in self._marks
                    if not _looks_like_article(element)
                }
            self._measure(article, below=BoilerplateLevel.FORM)

        lines: list[list[str]] = [[]]
        stack: list[Element | str | None] = [article]
        while stack:
            node = stack.pop()
            if node is None:
                lines.append([])
            elif isinstance(node, str):
                lines[-1].append(node)
            else:
                line_break = [None] * (node.tag in BLOCK_TAGS)
                stack += [
                    *line_break,
                    *reversed(self._kept_children(node, article)),
                    *line_break,
                ]
        return "\n".join(
            filter(None, (" ".join("".join(line).split()) for line in lines))
        )

    def _spare(self, elements: Iterable[Element]) -> None:
        """Clear the boilerplate level of these elements and their ancestors, since they contain the article."""
        for element in _with_ancestors(elements):
            self._marks.pop(element, None)

    def _landmarks(self) -> list[Element]:
        """Return the marked-up articles, else the headline, else the containers holding most of the paragraph text.

        Elements inside named boilerplate are skipped. If no paragraphs are found either, fall back to marked-up
        articles even inside named boilerplate.
        """
        visible = [
            element
            for element in self._visible(self._root, below=BoilerplateLevel.NAMED)
            if element.size
        ]
        landmarks = (
            list(filter(is_article, visible))
            or [element for element in visible if element.tag == "h1"][:1]
        )
        if landmarks:
            return landmarks
        paragraph_sizes = dict.fromkeys(visible, 0)
        for element in reversed(visible[1:]):
            paragraph_sizes[element.parent] += (
                element.size if element.tag == "p" else paragraph_sizes[element]
            )
        if not paragraph_sizes.get(self._root):
            return list(
                filter(
                    is_article, self._visible(self._root, below=BoilerplateLevel.SURE)
                )
            )
        return [
            container
            for container, size in paragraph_sizes.items()
            if size > UNMARKED_SHARE * paragraph_sizes[self._root]
        ]

    def _visible(
        self, subtree_root: Element, below: BoilerplateLevel
    ) -> Iterator[Element]:
        """Traverse a subtree in document order, pruning descendants with a boilerplate level of ``below`` or higher."""
        stack = [subtree_root]
        while stack:
            yield (element := stack.pop())
            stack += [
                child
                for child in reversed(_child_elements(element))
                if self._marks.get(child, 0) < below
            ]

    def _share(self, element: Element) -> float:
        return self._template.get(element.fingerprint, 0.0)

    def _measure(self, subtree_root: Element, below: BoilerplateLevel) -> None:
        """Compute each visible element's link text size and its weight, based on page-specific text outside links."""
        self._weights = dict.fromkeys(self._visible(subtree_root, below), 0.0)
        self._link_sizes = dict.fromkeys(self._weights, 0)
        for element in reversed(self._weights):
            if element.tag == "a":
                self._weights[element], self._link_sizes[element] = 0.0, element.size
            elif (share := self._share(element)) >= self._sitewide_share:
                self._weights[element] = 0.0
            else:
                weight = (
                    self._weights[element]
                    + element.size
                    - sum(child.size for child in _child_elements(element))
                )
                self._weights[element] = (
                    min(weight, RECURRING_WEIGHT * element.size) if share else weight
                )
            if element is not subtree_root:
                self._weights[element.parent] += self._weights[element]
                self._link_sizes[element.parent] += self._link_sizes[element]

    def _find_article(self) -> Element:
        """Return the marked-up article, else the headline's container, else the element with most of the text."""
        weights = self._weights
        min_weight = MARKED_SHARE * self._weights[self._root]
        for is_marked in (is_article, is_main):
            candidates = [
                element
                for element in weights
                if is_marked(element)
                and (element in self._headed or weights[element] >= min_weight)
            ]
            if candidates:
                return max(
                    candidates,
                    key=lambda element: (element in self._headed, weights[element]),
                )

        paragraphs = [element for element in weights if element.tag == "p"]
        headline = next(
            (
                element
                for element in weights
                if element.tag == "h1" and weights[element]
            ),
            None,
        )
        if headline:
            article, last_paragraph_ancestors = headline, _with_ancestors(
                paragraphs[-1:]
            )
            while article.parent and not self._holds_body(
                article, headline, ends_prose=article in last_paragraph_ancestors
            ):
                article = article.parent
            return article

        article, paragraph_ancestors = self._root, _with_ancestors(paragraphs)
        while children := [
            child for child in _child_elements(article) if weights.get(child)
        ]:
            largest = max(children, key=weights.get)
            is_region = _is_layout_region(
                largest, children, holds_paragraphs=largest in paragraph_ancestors
            )
            if weights[largest] < UNMARKED_SHARE * weights[article] or not is_region:
                break
            article = largest
        return article

    def _holds_body(
        self, container: Element, headline: Element, ends_prose: bool
    ) -> bool:
        """Check whether a headline's container holds body text rather than just a byline and a date."""
        container_weight, page_weight = (
            self._weights[element] - self._weights[headline]
            for element in (container, self._root)
        )
        paragraph_weights = (
            self._weights.get(child, 0)
            for child in _child_elements(container)
            if child.tag == "p"
        )
        num_long_paragraphs = sum(
            weight >= SENTENCE_SIZE for weight in paragraph_weights
        )
        may_be_byline = container_weight < SENTENCE_SIZE and not ends_prose
        return (
            num_long_paragraphs > 1
            or container_weight
            > (UNMARKED_SHARE if may_be_byline else MARKED_SHARE) * page_weight
        )

    def _kept_children(self, parent: Element, article: Element) -> list[Element | str]:
        visible = [child for child in _child_elements(parent) if child in self._weights]
        unique_children = {
            child
            for child in visible
            if self._weights[child] and not self._share(child)
        }
        content_signatures = set(map(_element_signature, unique_children))
        headings = {
            heading
            for heading, body in zip(visible, visible[1:])
            if heading.tag in SUBHEADINGS and body in unique_children
        }
        retained = headings.union(
            child
            for child in visible
            if self._keeps(child, article, content_signatures)
        )
        return [
            child
            for child in parent.children
            if isinstance(child, str) or child in retained
        ]

    def _keeps(
        self, element: Element, article: Element, content_signatures: set[tuple]
    ) -> bool:
        is_mostly_links = self._link_sizes[element] > UNMARKED_SHARE * element.size
        is_recurring = self._share(element) > self._share(article)
        if element.parent in self._in_recurring_entry or (
            is_recurring and element.tag in ENTRY_TAGS and not is_mostly_links
        ):
            self._in_recurring_entry.add(element)
            return True
        if is_recurring:
            looks_like_content = (
                element.tag in PROSE_TAGS
                or _element_signature(element) in content_signatures
            )
            is_body = 2 * self._weights[element] > self._weights[article]
            return self._share(element) < self._sitewide_share and (
                looks_like_content or is_body
            )
        return (
            is_article(article)
            or element in self._headed
            or not (element.tag in LIST_TAGS and is_mostly_links)
        )


def _child_elements(element: Element) -> list[Element]:
    return [child for child in element.children if not isinstance(child, str)]


def _element_signature(element: Element) -> tuple:
    return element.tag, element.attributes.get("class")


def _looks_like_article(element: Element) -> bool:
    """Check whether suspected boilerplate is content, on pages where the article has no dedicated container."""
    return element.tag in PROSE_TAGS or element.tag == "section"


def _is_layout_region(
    container: Element, siblings: list[Element], holds_paragraphs: bool
) -> bool:
    """Check whether a container is a layout region rather than one of a series of paragraphs, sections or cells."""
    other_siblings = [sibling for sibling in siblings if sibling is not container]
    if container.tag in TABLE_TAGS:
        return holds_paragraphs and not any(
            sibling.tag in PROSE_TAGS - TABLE_TAGS for sibling in other_siblings
        )
    is_in_series = any(
        sibling.tag in PROSE_TAGS
        or sibling.tag not in BLOCK_TAGS
        or _element_signature(sibling) == _element_signature(container)
        for sibling in other_siblings
    )
    return container.tag in BLOCK_TAGS - PROSE_TAGS and not is_in_series


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited: set[Element] = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
