"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass labels each block by its link density, length and stop-word density. The second resolves ambiguous
blocks from their nearest good or bad neighbours. If the page has an identifiable article element, only the blocks
inside it are classified, and its boundaries count as good neighbours.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

from pyspark.sql import DataFrame

from millrace.llm.article_bounds import extract_article_blocks, drop_comment_section
from millrace.llm.batches import map_texts
from millrace.llm.html_blocks import HEADINGS, Block, segment_html
from millrace.llm.word_lists import STOP_WORDS

# Common advertisement labels in English, German, French and Spanish.
AD_MARKERS = frozenset(
    "ad ads advert advertisement advertisements sponsored anzeige publicité publicidad".split()
)


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. The stop-word densities assume about fifty stop words per language."""

    short_chars: int = 70
    long_chars: int = 200
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.7
    low_stop_density: float = 0.10
    high_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block, in_article: bool) -> Label:
        """Classify a block in isolation. In an article, text without stop words is ambiguous rather than bad."""
        length = len(block.text)
        link_threshold = (
            self.max_link_density_in_article if in_article else self.max_link_density
        )
        if block.link_chars > link_threshold * length and not (
            in_article and block.box.tag == "h1"
        ):
            return Label.BAD
        if not in_article and "©" in block.text:
            return Label.BAD
        if length < self.short_chars:
            return Label.BAD if _is_ad_marker(block) else Label.SHORT
        words = block.text.lower().split()
        stop_density = sum(
            [word.strip(string.punctuation) in self.stop_words for word in words]
        ) / len(words)
        if stop_density >= self.high_stop_density and (
            in_article or length > self.long_chars
        ):
            return Label.GOOD
        return (
            Label.NEAR_GOOD
            if in_article or stop_density >= self.low_stop_density
            else Label.BAD
        )


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), *, html_column: str = "html"
) -> DataFrame:
    """Add ``text``: the article without menus, headers, footers, sidebars, notices, adverts, forms and comments.

    Blocks are separated by a blank line. Null, empty or boilerplate-only HTML yields an empty string, and malformed
    markup is parsed on a best-effort basis. No shuffle is required. An existing ``text`` column is overwritten.
    """

    def extract_batch(batch: list[bytes]) -> list[str]:
        return [main_text(html.decode(errors="replace"), rules) for html in batch]

    return pages.withColumn("text", map_texts(html_column, extract_batch, "string"))


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    page = segment_html(html)
    article = extract_article_blocks(
        page, rules.short_chars, lambda block: rules.label(block, False) is Label.GOOD
    )
    blocks = drop_comment_section(article or page.blocks, rules.short_chars)
    labels = [rules.label(block, bool(article)) for block in blocks]
    if Label.GOOD not in labels:
        labels = [Label.GOOD if label is Label.NEAR_GOOD else label for label in labels]
    good_boundaries = bool(article) or set(labels) == {Label.SHORT}
    return "\n\n".join(
        block.text
        for block, keep in zip(
            blocks, _resolve_ambiguous_blocks(blocks, labels, good_boundaries)
        )
        if keep
    )


def _is_ad_marker(block: Block) -> bool:
    """Return whether a ``div`` or ``p`` is just an ad label. In a heading, list or table it is more likely content."""
    return (
        block.box.tag in ("div", "p")
        and block.text.strip(" -–—:[]").lower() in AD_MARKERS
    )


def _resolve_ambiguous_blocks(
    blocks: Sequence[Block], labels: list[Label], good_boundaries: bool
) -> list[bool]:
    """Return a mask of the blocks to keep, resolving ambiguous ones from their nearest good or bad neighbours."""
    # One sentinel label covers both boundaries: index -1 and the index after the last block.
    labels = [*labels, Label.GOOD if good_boundaries else Label.BAD]
    nearest_resolved = _nearest_marked_indices(
        [label in (Label.GOOD, Label.BAD) for label in labels[:-1]]
    )
    nearest_non_short = _nearest_marked_indices(
        [label is not Label.SHORT for label in labels[:-1]]
    )

    def should_keep(index: int) -> bool:
        label, box, (before, after) = (
            labels[index],
            blocks[index].box,
            nearest_resolved[index],
        )
        good_indices = [
            neighbour
            for neighbour in (before, after)
            if labels[neighbour] is Label.GOOD
        ]
        if label is not Label.SHORT or len(good_indices) != 1:
            return bool(good_indices)
        # Short block between good and bad: headings inherit from the following content, other blocks from siblings.
        no_bad_neighbour = all(
            labels[neighbour] is not Label.BAD for neighbour in nearest_non_short[index]
        )
        if box.tag in HEADINGS:
            return (
                no_bad_neighbour
                or good_indices == [after]
                or good_boundaries
                and (box.tag == "h1" or after > index + 1)
            )
        return (
            no_bad_neighbour
            or good_boundaries
            or box.tag != "div"
            and box.parent is blocks[good_indices[0]].box.parent
        )

    return [should_keep(index) for index in range(len(blocks))]


def _nearest_marked_indices(marked: Sequence[bool]) -> list[tuple[int, int]]:
    """Return the nearest marked indices at or before and at or after each index, or -1 and ``len(marked)`` if none."""

    def forward_fill(indices: range, default: int) -> list[int]:
        return list(
            accumulate(
                indices,
                lambda last, index: index if marked[index] else last,
                initial=default,
            )
        )[1:]

    indices = range(len(marked))
    return list(
        zip(
            forward_fill(indices, -1),
            reversed(forward_fill(indices[::-1], len(marked))),
        )
    )
