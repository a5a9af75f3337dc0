"""Score a single page to find its article container and flag likely boilerplate.

No text is removed here. A suspected boilerplate element adds no weight to its ancestors and lowers
the scores of its descendants. All text is passed to the host-level vote, which may override both
the chosen container and the boilerplate flags.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate
from sys import maxsize

from loadswing.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_RANKS,
    Element,
    TextSegment,
    parse_html,
)
from loadswing.llm.html_traits import (
    DOUBTFUL,
    LANDMARK_TAGS,
    TRUSTED,
    UNLIKELY,
    ElementTraits,
    words_of,
)

PAGE_FIELDS = {
    "pieces": "array<string>",
    "blocks": "array<int>",
    "paths": "array<struct<path: long, step: string, depth: int, is_suspect: boolean>>",
    "parts": "array<struct<at: int, first: int, end: int, digest: long, size: int, linked: int>>",
    "best": "int",
    "article": "long",
}

# A container's score is the length of its non-link text, decayed for each level of nesting.
_SCORE_DECAY = 0.8
_TITLE_BONUS = 1.6
MENU_LINK_DENSITY = 0.8
# A block is prose if it has this many non-link characters, or is shorter but ends like a sentence.
_MIN_PROSE_CHARS = 80
_SENTENCE_END_PATTERN = re.compile(r""".{9}[.!?…。！？]["'”’»)]*\s*$""")
# With this much text, a `DOUBTFUL` container can qualify as the article even without a title.
_ARTICLE_CHARS = 500
# Maximum word count for bylines and dates in an article's header.
_LABEL_WORDS = 6
# Matches comment counts and reply prompts. A plain "Comments" heading may be an article's topic.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"\d+ (?:comments?|responses?|repl(?:y|ies))(?: (?:on|to) [\"“].*)?"
    r"|(?:comments|responses|replies) ?\(\d+\)|leave a (?:comment|reply)|readers?'? comments",
    re.IGNORECASE,
)


@dataclass(slots=True, eq=False)
class _ElementStats:
    """A node in the element tree, with its text statistics.

    `opening` is the segment index of its first heading or prose, and `own_prose` is the index of
    its first prose outside nested containers. `stretches` counts the child containers that start
    with prose.
    """

    element: Element
    parent: _ElementStats | None
    trust: float
    step: str
    plain: int = 0
    linked: int = 0
    links: int = 0
    opening: int = maxsize
    own_prose: int = maxsize
    stretches: int = 0
    has_title: bool = False
    has_main: bool = False
    has_sidebar: bool = False
    least_trust: float = TRUSTED
    in_content: bool = False
    in_header: bool = False
    text_starts: int = maxsize
    weight: float = 0.0
    path: int = 0
    depth: int = 0

    def holds(self, other: _ElementStats) -> bool:
        return (
            self.element.first <= other.element.first
            and other.element.end <= self.element.end
        )


def read_page(html: str) -> dict[str, object]:
    """Parse and score a page, and return its `PAGE_FIELDS`.

    `pieces` holds all text segments, and `blocks` the block index of each. `paths` lists the
    distinct DOM paths of tags and classes from the body down, each as a hash of the full path plus
    its last `step`. `best` is the index in `paths` that the page votes for, or null if no article is
    found. Ties go to the innermost container, then to the first.

    Each entry in `parts` describes an element: its path index, its segment range, its `size` in
    characters and how many of those are `linked`. It has a `digest` of its text unless the text must
    be kept however often the host repeats it. `article` is a hash shared by copies of an article.
    """
    page = _Page(html)
    page.measure()
    page.judge_parts()
    page.set_labels_apart()
    top_candidate = page.best_container()
    body = top_candidate and page.whole_text_of(top_candidate)
    best = body and page.with_headline(body)
    page.trace_paths()
    return page.ballot(body, best)


class _Page:
    def __init__(self, html: str) -> None:
        elements, self.pieces = parse_html(html)
        self.parts: list[_ElementStats] = []
        for element in elements:
            parent = self.parts[element.parent] if self.parts else None
            self.parts.append(
                _ElementStats(
                    element, parent, element.traits.trust, element.traits.step
                )
            )
        self.owners = [self.parts[segment.owner] for segment in self.pieces]
        self.is_prose = [_is_prose(segment) for segment in self.pieces]
        self.prose_before = list(accumulate(self.is_prose, initial=0))

    def measure(self) -> None:
        """Aggregate text and link counts for every element, including suspected boilerplate."""
        for index, (segment, owner) in enumerate(zip(self.pieces, self.owners)):
            owner.plain += len(segment.text) - segment.linked
            owner.linked += segment.linked
            owner.has_title |= segment.rank == 1
            if self.is_prose[index]:
                is_paragraph = owner.parent and owner.element.tag not in CONTAINER_TAGS
                container = owner.parent if is_paragraph else owner
                container.own_prose = min(container.own_prose, index)
        for node in reversed(self.parts):
            node.links += node.element.links
            node.has_main |= node.element.tag == "main"
            if parent := node.parent:
                parent.plain += node.plain
                parent.linked += node.linked
                parent.links += node.links
                parent.has_title |= node.has_title
                parent.has_main |= node.has_main
                parent.has_sidebar |= node.has_sidebar or node.element.traits.is_sidebar

    def judge_parts(self) -> None:
        """Adjust each element's name-based trust according to its content and position."""
        article_count = sum(node.element.tag == "article" for node in self.parts)
        for node in self.parts[1:]:
            element, parent = node.element, node.parent
            has_most_text = 2 * node.plain > self.parts[0].plain
            node.in_header = parent.in_header
            is_wrapper = node.has_main or (
                has_most_text and self._wraps_article(node, article_count)
            )
            if is_wrapper or self._is_anchor(element):
                node.trust = TRUSTED
            elif self._is_headed_as_comments(element):
                node.trust = UNLIKELY
                node.step += ":comments"
            elif element.traits.is_header and element.tag not in HEADING_RANKS:
                node.in_header = parent.in_content or parent.element.tag == "section"
                node.trust = node.trust if node.in_header else min(node.trust, DOUBTFUL)
            elif self._is_menu(node) and not (has_most_text or node.has_title):
                node.trust = UNLIKELY
                node.step += "" if element.traits.is_named else ":menu"

            node.least_trust = min(parent.least_trust, node.trust)
            node.in_content = parent.in_content or element.traits.bonus > 1
            is_text = element.traits.is_article or node.own_prose < maxsize
            node.text_starts = min(
                parent.text_starts, element.first if is_text else maxsize
            )

    def set_labels_apart(self) -> None:
        """Split short lines in an article's header, such as bylines, into low-trust elements."""
        for index, (segment, owner) in enumerate(zip(self.pieces, self.owners)):
            if not owner.in_header or segment.rank or self.is_prose[index]:
                continue
            if (
                len(segment.text.split()) <= _LABEL_WORDS
                and not owner.element.traits.is_lead
            ):
                label = Element(
                    "p", ElementTraits(":label"), segment.owner, index, index + 1
                )
                self.owners[index] = _ElementStats(
                    label, owner, UNLIKELY, ":label", plain=len(segment.text)
                )
                self.parts.append(self.owners[index])

    def best_container(self) -> _ElementStats | None:
        """Return the highest-scoring container.

        If the page has a landmark element with a title, only containers in marked-up content qualify.
        """
        for index, (segment, owner) in enumerate(zip(self.pieces, self.owners)):
            owner.weight += len(segment.text) - segment.linked + 1
            if segment.rank or self.is_prose[index]:
                owner.opening = min(owner.opening, index)
        best = None
        best_score = 0.0
        has_landmark = any(map(self._is_titled_landmark, self.parts))
        for node in reversed(self.parts):
            is_container = node.element.tag in CONTAINER_TAGS or not node.parent
            is_eligible = is_container and (node.in_content or not has_landmark)
            score = self._score(node) if is_eligible else 0.0
            if score > best_score or (score == best_score > 0 and not node.holds(best)):
                best, best_score = node, score
            if (parent := node.parent) and node.trust == TRUSTED:
                should_decay = is_container and not node.holds(parent)
                parent.weight += node.weight * (_SCORE_DECAY if should_decay else 1)
                parent.opening = min(parent.opening, node.opening)
                parent.stretches += self._is_stretch(node)
        return best

    def whole_text_of(self, candidate: _ElementStats) -> _ElementStats:
        """Expand `candidate` to the full article body if it is only the longest section."""
        body = node = candidate
        while (parent := node.parent) and parent.parent and node.trust == TRUSTED:
            is_complete = (
                node.element.traits.bonus > 1 and parent.element.tag != "article"
            )
            if is_complete or self._opening_rank(node) == 1:
                break
            has_more_prose = parent.stretches > 1 or parent.own_prose < maxsize
            if parent.own_prose < node.element.first or (
                has_more_prose and self._is_stretch(node)
            ):
                body = parent
            elif not node.holds(parent):
                break
            node = parent
        return body

    def with_headline(self, body: _ElementStats) -> _ElementStats:
        """Expand the selection to include a title and introduction next to the body's container."""
        ancestors = set(_get_self_and_ancestors(body))
        title_index = self._headline_before(body, ancestors)
        if title_index is None:
            return body
        common_ancestor = next(
            node
            for node in _get_self_and_ancestors(self.owners[title_index])
            if node in ancestors
        )
        inner_ancestors = {node for node in ancestors if common_ancestor.holds(node)}
        ancestor_steps = {node.step for node in inner_ancestors}
        for node in self.parts:
            is_outside = (
                node.element.end <= title_index
                or node.element.first >= body.element.end
            )
            if node.step in ancestor_steps and (
                node in inner_ancestors or node.element.traits.is_named
            ):
                node.trust = TRUSTED
            elif (
                node.parent in inner_ancestors
                and is_outside
                and not self._has_prose(node.element)
            ):
                node.trust = min(node.trust, DOUBTFUL)
        return common_ancestor

    def trace_paths(self) -> None:
        unnamed_counts = Counter()
        for node in self.parts[1:]:
            if node.step in ("div", "td"):
                # Unnamed layout containers can only be distinguished by sibling order.
                unnamed_counts[node.parent] += 1
                node.step += f"[{unnamed_counts[node.parent]}]"
            node.path = _hash_text(f"{node.parent.path}/{node.step}")
            node.depth = node.parent.depth + 1

    def ballot(
        self, body: _ElementStats | None, best: _ElementStats | None
    ) -> dict[str, object]:
        nodes_by_path = defaultdict(list)
        for node in self.parts:
            if node.element.end > node.element.first:
                nodes_by_path[node.path].append(node)
        texts = [segment.text for segment in self.pieces]
        cumulative_hashes = list(accumulate(map(_hash_text, texts), initial=0))
        cumulative_subheadings = list(
            accumulate((segment.rank > 1 for segment in self.pieces), initial=0)
        )
        ancestor_paths = {node.path for node in _get_self_and_ancestors(best)}

        paths, parts = [], []
        for path_index, (path, nodes) in enumerate(nodes_by_path.items()):
            is_suspect = path not in ancestor_paths and all(
                node.trust < TRUSTED for node in nodes
            )
            paths.append((path, nodes[0].step, nodes[0].depth, is_suspect))
            for node in nodes:
                start, end = node.element.first, node.element.end
                is_minor = body and 2 * node.plain < body.plain
                is_removable = (
                    is_minor
                    and cumulative_subheadings[end] - cumulative_subheadings[start]
                    < end - start
                )
                digest = (
                    (cumulative_hashes[end] - cumulative_hashes[start]) % 2**63
                    if is_removable
                    else None
                )
                parts.append(
                    (
                        path_index,
                        start,
                        end,
                        digest,
                        node.plain + node.linked,
                        node.linked,
                    )
                )
        return {
            "pieces": texts,
            "blocks": [segment.block for segment in self.pieces],
            "paths": paths,
            "parts": parts,
            "best": best and list(nodes_by_path).index(best.path),
            "article": body and _hash_text(self._title_or_longest(body)),
        }

    def _score(self, node: _ElementStats) -> float:
        is_titled = self._opening_rank(node) > 0
        bonus = node.element.traits.bonus
        if node.least_trust < TRUSTED:
            has_enough_text = node.weight >= _ARTICLE_CHARS or node.holds(self.parts[0])
            is_doubtful = node.least_trust == DOUBTFUL
            is_candidate = (
                (is_titled or has_enough_text)
                if is_doubtful
                else (is_titled and bonus > 1)
            )
            if not (is_candidate and self._has_prose(node.element)):
                return 0.0
        return (
            node.weight * node.least_trust * bonus * (_TITLE_BONUS if is_titled else 1)
        )

    def _headline_before(
        self, body: _ElementStats, ancestors: set[_ElementStats]
    ) -> int | None:
        """Return the index of the closest preceding h1 or h2 that outranks the body's own, if nearby."""
        body_rank = self._opening_rank(body)
        body_start = body.element.first
        if body_rank == 1 or (body_rank and body.element.tag == "article"):
            return None
        boilerplate_nodes = set()
        for node in self.parts:
            if node.parent in boilerplate_nodes or (
                node.trust < TRUSTED and node not in ancestors
            ):
                boilerplate_nodes.add(node)
        scanned_chars, has_introduction = 0, False
        for index in reversed(range(body_start)):
            segment = self.pieces[index]
            if self.owners[index] in boilerplate_nodes:
                continue
            if 0 < segment.rank < min(body_rank or 3, 3):
                # If the body has its own title, a heading with no introduction is a site or section name.
                return index if has_introduction or not body_rank else None
            scanned_chars += len(segment.text)
            has_introduction |= self.is_prose[index]
            if scanned_chars > body.plain:
                break
        return None

    def _wraps_article(self, node: _ElementStats, article_count: int) -> bool:
        """Return whether an element with most of the page's text wraps the article, despite its name.

        It qualifies if it contains the title, is the page's only `<article>`, is a layout wrapper
        named after the sidebar it contains, or is a menu or header with a missing end tag.
        """
        element = node.element
        if node.has_title or element.traits.is_hidden or not self._has_prose(element):
            return node.has_title
        if element.tag in ("header", "menu", "nav"):
            return not element.has_end_tag
        if element.tag == "article":
            return article_count == 1 and not element.traits.is_comment
        is_layout = (
            element.tag != "aside" and element.traits.is_sidebar and node.has_sidebar
        )
        return is_layout and not self.prose_before[element.first]

    def _is_headed_as_comments(self, element: Element) -> bool:
        if element.first == element.end or not self.prose_before[element.first]:
            return False
        heading = self.pieces[element.first]
        return heading.rank > 1 and bool(
            _COMMENTS_HEADING_PATTERN.fullmatch(heading.text.strip())
        )

    def _is_titled_landmark(self, node: _ElementStats) -> bool:
        is_landmark = node.element.tag in LANDMARK_TAGS and node.least_trust == TRUSTED
        return is_landmark and node.has_title and self._has_prose(node.element)

    def _is_stretch(self, node: _ElementStats) -> bool:
        is_div_or_section = node.element.tag in ("div", "section")
        return (
            is_div_or_section and node.opening < maxsize and self.is_prose[node.opening]
        )

    def _is_anchor(self, element: Element) -> bool:
        """Return whether a section's or heading's boilerplate-like id is just a slug of the heading."""
        anchor = element.traits.anchor
        if (
            not anchor
            or element.first == element.end
            or not self.pieces[element.first].rank
        ):
            return False
        is_prose_section = element.tag == "section" and self._has_prose(element)
        matches_heading = anchor.issubset(words_of(self.pieces[element.first].text))
        return matches_heading and (
            is_prose_section or element.end == element.first + 1
        )

    def _is_menu(self, node: _ElementStats) -> bool:
        """Detect menus by link density, excluding links after an article's prose or in its table cells."""
        if node.element.tag == "td" and node.parent.text_starts < maxsize:
            return False
        is_link_dense = node.links > 1 and node.linked > MENU_LINK_DENSITY * (
            node.linked + node.plain
        )
        start = node.element.first
        preceding_prose_count = (
            self.prose_before[start]
            - self.prose_before[min(node.parent.text_starts, start)]
        )
        return is_link_dense and not preceding_prose_count

    def _has_prose(self, element: Element) -> bool:
        return self.prose_before[element.end] > self.prose_before[element.first]

    def _opening_rank(self, node: _ElementStats) -> int:
        return self.pieces[node.opening].rank if node.opening < maxsize else 0

    def _title_or_longest(self, body: _ElementStats) -> str:
        if self._opening_rank(body):
            return self.pieces[body.opening].text
        body_segments = self.pieces[body.element.first : body.element.end]
        return max((segment.text for segment in body_segments), key=len)


def _is_prose(segment: TextSegment) -> bool:
    non_link_chars = len(segment.text) - segment.linked
    if segment.rank or non_link_chars <= segment.linked:
        return False
    return non_link_chars >= _MIN_PROSE_CHARS or bool(
        _SENTENCE_END_PATTERN.search(segment.text)
    )


def _get_self_and_ancestors(node: _ElementStats | None) -> list[_ElementStats]:
    """Return the node and its ancestors, innermost first."""
    nodes = []
    while node:
        nodes.append(node)
        node = node.parent
    return nodes


def _hash_text(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little") >> 1
