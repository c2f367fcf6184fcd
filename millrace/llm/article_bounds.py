"""Locate the main article of an HTML page using semantic tags and layout heuristics."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise, takewhile

from millrace.llm.html_blocks import HEADINGS, Block, Element, Page

# A headline with at least this many link blocks between it and the next prose block is treated as the site name.
MENU_LINKS = 3

_PAGE_TAGS = ("", "html", "body")
_TEXT_CONTAINER_TAGS = ("div", "section", "td")
_MINOR_HEADINGS = HEADINGS - {"h1", "h2"}
# Comment section headings in English, German, French and Spanish.
_COMMENTS_TITLE = re.compile(
    r"(\d+ |reader )?(comments?|leave a (comment|reply)|kommentare?|commentaires?|comentarios?)[ :(\d)]*",
    re.IGNORECASE,
)


def extract_article_blocks(
    page: Page, min_prose_chars: int, is_content: Callable[[Block], bool]
) -> list[Block]:
    """Return the article's blocks, or an empty list if no article is found.

    A prose block has at least ``min_prose_chars`` characters outside links. ``is_content`` classifies a block as main
    content regardless of its position. If it accepts no prose block, all prose blocks count as content.
    """
    headlines = {idx for idx, block in enumerate(page.blocks) if block.box.tag == "h1"}
    sizes = [_prose_chars(block, min_prose_chars) for block in page.blocks]
    if not (selected := _select_by_semantic_tags(page, headlines, sizes)):
        prose_indices = {idx for idx, size in enumerate(sizes) if size}
        content = {
            idx for idx in prose_indices if is_content(page.blocks[idx])
        } or prose_indices
        selected = (
            _select_by_headlines(page, headlines, sizes, content)
            or _select_by_text_density(page, sizes, content)
            or _select_by_top_heading(page, sizes, content)
        )
    return [page.blocks[idx] for idx in sorted(selected)]


def drop_comment_section(blocks: list[Block], min_prose_chars: int) -> list[Block]:
    """Truncate ``blocks`` at the first comment heading, such as "3 comments", that follows a prose block."""
    seen_prose = False
    for idx, block in enumerate(blocks):
        if (
            seen_prose
            and block.box.tag in HEADINGS
            and _COMMENTS_TITLE.fullmatch(block.text)
        ):
            return blocks[:idx]
        seen_prose = seen_prose or _prose_chars(block, min_prose_chars) > 0
    return blocks


def _prose_chars(block: Block, min_prose_chars: int) -> int:
    non_link_chars = len(block.text) - block.link_chars
    return non_link_chars if non_link_chars >= min_prose_chars else 0


def _select_by_semantic_tags(
    page: Page, headlines: set[int], sizes: Sequence[int]
) -> set[int]:
    """Select articles with a headline, falling back to all articles or the main element if they have enough prose."""
    if titled := [
        article.blocks
        for article in page.articles
        if not headlines.isdisjoint(article.blocks)
    ]:
        return set().union(*titled)
    for elements in (page.articles, page.mains[:1]):
        indices = set().union(*(element.blocks for element in elements))
        if indices and 3 * sum(sizes[idx] for idx in indices) >= sum(sizes):
            headline = max(
                headlines.intersection(range(min(indices))), default=min(indices)
            )
            # If the preceding headline has its own body text, these elements are comments on that article.
            if sum(map(bool, sizes[headline + 1 : min(indices)])) < 2:
                return indices | {headline}
    return set()


def _select_by_headlines(
    page: Page, headlines: set[int], sizes: Sequence[int], content: set[int]
) -> set[int]:
    """Select the containers of all headlines that have their own body text.

    A body is two prose blocks, or one content block in a container that ends before the next headline. Other headlines
    are site names or sidebar titles. If no headline has a body, fall back to the one with the most prose.
    """
    ordered = sorted(headlines)
    containers = []
    fallbacks = []
    next_headline = dict(zip(ordered, [*ordered[1:], len(sizes)]))
    for headline, element in _headline_elements(page, ordered, sizes):
        body = [
            idx
            for idx in range(
                headline + 1, min(next_headline[headline], element.blocks.stop)
            )
            if sizes[idx]
        ]
        is_standalone = element.blocks.stop <= next_headline[headline]
        if len(body) >= 2 or is_standalone and not content.isdisjoint(body):
            containers.append(element)
        else:
            fallbacks.append(
                (
                    (
                        bool(body),
                        is_standalone,
                        sum(sizes[idx] for idx in body),
                        headline,
                    ),
                    element,
                )
            )
    if fallbacks and not containers:
        containers.append(max(fallbacks)[1])
    return (
        _with_continuations(page, containers, sizes, content) if containers else set()
    )


def _headline_elements(
    page: Page, headlines: Sequence[int], sizes: Sequence[int]
) -> Iterator[tuple[int, Element]]:
    """Yield each headline with its smallest container that has two prose blocks, or half of all prose, after it.

    One prose block is enough unless it is a lead paragraph whose body comes later.
    """
    counts = [0, *accumulate(map(bool, sizes))]
    chars = [0, *accumulate(sizes)]
    link_counts = [0, *accumulate(block.link_chars > 0 for block in page.blocks)]
    prose_indices = [idx for idx, size in enumerate(sizes) if size]
    leads = _find_lead_blocks(page, prose_indices)
    next_prose = [*prose_indices, len(sizes)]
    # Path compression: an element too small for one headline is too small for later ones, so it is traversed only once.
    ancestor_cache: dict[tuple[Element, int], Element] = {}
    for headline in headlines:
        start = headline + 1
        element = page.blocks[headline].box
        path = []
        if (
            link_counts[prose_idx := next_prose[counts[start]]] - link_counts[start]
            >= MENU_LINKS
        ):
            continue
        needed = 2 if prose_idx in leads else 1
        while element.tag not in _PAGE_TAGS:
            end = element.blocks.stop
            if end > start and (
                counts[end] - counts[start] >= needed
                or 2 * (chars[end] - chars[start]) >= chars[-1]
            ):
                yield headline, element
                break
            path.append((element, needed))
            element = ancestor_cache.get((element, needed), element.parent)
        ancestor_cache.update(dict.fromkeys(path, element))


def _find_lead_blocks(page: Page, prose_indices: Sequence[int]) -> set[int]:
    """Return the indices of prose blocks that are followed by more of the article.

    Comments and sidebars do not count: they start with a link or minor heading and have separate parent elements.
    """
    leads, parents = set(), set()
    for n_later, (idx, next_idx) in enumerate(
        reversed(list(pairwise(prose_indices))), 1
    ):
        parents.add(page.blocks[next_idx].box.parent)
        between = page.blocks[idx + 1 : next_idx]
        if len(parents) < n_later or not any(
            block.link_chars or block.box.tag in _MINOR_HEADINGS for block in between
        ):
            leads.add(idx)
    return leads


def _select_by_top_heading(
    page: Page, sizes: Sequence[int], content: set[int]
) -> set[int]:
    """Select the blocks under the only ``h2`` of a page without an ``h1``, unless an element has far more prose."""
    headings = [
        idx for idx, block in enumerate(page.blocks) if block.box.tag in ("h1", "h2")
    ]
    if [page.blocks[idx].box.tag for idx in headings] != ["h2"]:
        return set()
    selected = _select_by_headlines(page, set(headings), sizes, content)
    return (
        selected
        if 2 * sum(sizes[idx] for idx in selected) >= max(_held(page, sizes).values())
        else set()
    )


def _held(page: Page, sizes: Sequence[int]) -> Counter[Element | None]:
    """Count the prose characters directly contained in each element."""
    chars_by_element = Counter()
    for block, size in zip(page.blocks, sizes):
        is_container = (
            block.box.tag in _TEXT_CONTAINER_TAGS and len(block.box.blocks) > 1
        )
        chars_by_element[block.box if is_container else block.box.parent] += size
    return chars_by_element


def _select_by_text_density(
    page: Page, sizes: Sequence[int], content: set[int]
) -> set[int]:
    """Select the element that directly contains most of the prose, plus any heading immediately before it."""
    for element, size in _held(page, sizes).most_common(1):
        if element and element.tag not in _PAGE_TAGS and size > 0.6 * sum(sizes):
            prev_idx = max(element.blocks.start - 1, 0)
            selected = _with_continuations(page, [element], sizes, content)
            return selected.union(
                [prev_idx] * (page.blocks[prev_idx].box.tag in HEADINGS)
            )
    return set()


def _with_continuations(
    page: Page, parts: Sequence[Element], sizes: Sequence[int], content: set[int]
) -> set[int]:
    """Return the block indices of ``parts`` and of siblings with the same tag and classes that continue the article."""
    keys = {(part.parent, part.tag, part.classes) for part in parts}
    start = min(part.blocks.start for part in parts)
    selected, visited = set(parts), set()
    for block in (block for block, size in zip(page.blocks, sizes) if size):
        for node in takewhile(
            lambda ancestor: ancestor not in visited, _self_and_ancestors(block.box)
        ):
            visited.add(node)
            if node not in selected and (node.parent, node.tag, node.classes) in keys:
                if (
                    node.classes
                    or node.tag == "section"
                    or _is_continuation(page, node, start, sizes, content)
                ):
                    selected.add(node)
    indices, end = set(), 0
    for element in sorted(selected, key=lambda element: element.blocks.start):
        indices.update(range(max(element.blocks.start, end), element.blocks.stop))
        end = max(end, element.blocks.stop)
    return indices


def _is_continuation(
    page: Page, element: Element, start: int, sizes: Sequence[int], content: set[int]
) -> bool:
    """Return whether a classless sibling is part of the article at ``start``, not a column, comment or sidebar."""
    leading_blocks = [
        page.blocks[idx]
        for idx in takewhile(lambda idx: not sizes[idx], element.blocks)
    ]
    tags = {block.box.tag for block in leading_blocks}
    n_links = sum(block.link_chars > 0 for block in leading_blocks)
    is_after_start = element.blocks.start > start
    n_content = len(content.intersection(element.blocks))
    if "h1" in tags:
        return n_links < MENU_LINKS and (is_after_start or n_content > 0)
    return (
        is_after_start
        and element.tag != "td"
        and not n_links
        and n_content >= (2 if tags & _MINOR_HEADINGS else 1)
    )


def _self_and_ancestors(element: Element) -> Iterator[Element]:
    while element.tag not in _PAGE_TAGS:
        yield element
        element = element.parent
