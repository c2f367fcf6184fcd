"""Text metrics used by the quality rules, computed in one pass over each text.

Words are split on ASCII whitespace and lines on ``\\n``. Blank lines are ignored.
"""

from __future__ import annotations

import string
from collections import Counter
from operator import eq
from typing import NamedTuple

from pyspark.sql import Column

from millrace.llm.batches import map_texts, word_ngrams
from millrace.llm.word_lists import ABUSIVE_WORDS, STOP_WORDS

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
BULLETS = tuple(mark.encode() for mark in ("- ", "* ", "•", "‣", "◦"))
ELLIPSES = (b"...", "…".encode())

_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class TextMetrics(NamedTuple):
    n_words: int
    word_chars: int
    """Total number of code points in words."""
    n_symbols: int
    n_upper: int
    n_lower: int
    n_digits: int
    n_lines: int
    n_dup_lines: int
    """Number of lines that duplicate an earlier line."""
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_repeat_words: int
    """Number of words covered by repeated n-grams of length ``REPEAT_WINDOW``, including the first occurrence."""
    n_stutter_words: int
    """Number of words identical to the preceding word."""
    n_distinct_words: int
    top_word_count: int
    n_stop_words: int
    n_abusive_words: int
    n_broken_chars: int
    """Number of replacement characters (U+FFFD), which indicate decoding errors."""


class WordLists(NamedTuple):
    """Word lists to count matches against. ASCII letters must be lowercase."""

    stop_words: frozenset[str] = STOP_WORDS
    abusive_words: frozenset[str] = ABUSIVE_WORDS


def compute_text_metrics(
    text: Column | str, word_lists: WordLists = WordLists()
) -> Column:
    """Compute :class:`TextMetrics` as a struct of bigints. All fields are zero for null or empty text."""
    word_sets = [frozenset(map(str.encode, words)) for words in word_lists]
    fields = ", ".join(f"{name}: long" for name in TextMetrics._fields)
    return map_texts(
        text,
        lambda texts: [_measure_text(text, *word_sets) for text in texts],
        f"struct<{fields}>",
    )


def _measure_text(
    text: bytes, stop_words: frozenset[bytes], abusive_words: frozenset[bytes]
) -> TextMetrics:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    normalized_words = text.lower().translate(_PUNCTUATION_TO_SPACE).split()
    non_lowercase = text.translate(None, string.ascii_lowercase.encode())

    def count_bytes(byte_values: bytes) -> int:
        return len(non_lowercase) - len(non_lowercase.translate(None, byte_values))

    return TextMetrics(
        n_words=len(words),
        word_chars=len(text) - count_bytes(_WHITESPACE_AND_CONTINUATION_BYTES),
        n_symbols=count_bytes(SYMBOLS),
        n_upper=count_bytes(string.ascii_uppercase.encode()),
        n_lower=len(text) - len(non_lowercase),
        n_digits=count_bytes(string.digits.encode()),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_bullet_lines=sum(line.lstrip().startswith(BULLETS) for line in lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(ELLIPSES) for line in lines),
        n_repeat_words=_count_repeated_ngram_words(words),
        n_stutter_words=sum(map(eq, words, words[1:])),
        n_distinct_words=len(word_counts),
        top_word_count=max(word_counts.values(), default=0),
        n_stop_words=sum(map(stop_words.__contains__, normalized_words)),
        n_abusive_words=sum(
            map(normalized_words.count, abusive_words.intersection(normalized_words))
        ),
        n_broken_chars=non_lowercase.count("�".encode()),
    )


def _count_repeated_ngram_words(words: list[bytes]) -> int:
    ngrams = list(word_ngrams(words, REPEAT_WINDOW))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    n_covered = 0
    covered_end = 0
    for start, ngram in enumerate(ngrams):
        if ngram_counts[ngram] > 1:
            n_covered += start + REPEAT_WINDOW - max(start, covered_end)
            covered_end = start + REPEAT_WINDOW
    return n_covered
