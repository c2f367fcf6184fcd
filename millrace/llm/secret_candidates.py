"""Regex patterns for finding candidate secrets in text. Offsets are in code points, and ``stop`` is exclusive."""

from __future__ import annotations

import re
from typing import NamedTuple

CONTEXT_CHARS = 24


class Pattern(NamedTuple):
    """A regex whose last capture group is the candidate secret.

    Matches are leftmost and non-overlapping. Candidates shorter than ``shortest`` are dropped.
    """

    kind: str
    expression: re.Pattern
    shortest: int
    needs: str = ""
    """Prefilter characters. Every match contains at least one, so texts with none of them are skipped."""


def _pattern(
    kind: str, regex: str, min_length: int = 1, prefilter_chars: str = ""
) -> Pattern:
    return Pattern(kind, re.compile(regex, re.ASCII), min_length, prefilter_chars)


# Matches of these patterns are always reported.
HIGH_CONFIDENCE_PATTERNS = (
    _pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        ":=",
    ),
    _pattern("access", r"(AKIA[A-Z0-9]+)", 18),
    _pattern("hex", r"([0-9a-f][0-9a-f]{15,})"),
)
# Matches of these patterns are reported only if the model classifies them as secrets.
LOW_CONFIDENCE_PATTERNS = (
    _pattern("token", r"(?<![\w+/-])([\w+/-]{20,}+(?:\.[\w+/-]{6,}+)*+={0,2})"),
    _pattern(
        "credential",
        r"""(?i)(?:pass|pwd|secret|token|key|auth|credential)\w{0,12}["']? *+(?::=|=>|[:=]) *+["']?([^\s"',;]+)""",
        6,
        ":=",
    ),
    _pattern("url_password", r"://[^\s/:@]*+:([^\s/@]++)@", 4),
    _pattern(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([\w+/=]++(?:\s++[\w+/=]++)*+)\s*+-----END",
    ),
)
KINDS = tuple(
    pattern.kind for pattern in HIGH_CONFIDENCE_PATTERNS + LOW_CONFIDENCE_PATTERNS
)
HIGH_CONFIDENCE_KINDS = KINDS[: len(HIGH_CONFIDENCE_PATTERNS)]


class Candidate(NamedTuple):
    """The span of a candidate secret. The full match may start earlier, e.g. at the variable name in an assignment."""

    kind: str
    start: int
    stop: int
    match_start: int

    def in_context(self, text: str) -> tuple[str, str, str]:
        """Return the preceding context, the full candidate value and the following context."""
        before = text[max(0, self.start - CONTEXT_CHARS) : self.start]
        return (
            before,
            text[self.start : self.stop],
            text[self.stop : self.stop + CONTEXT_CHARS],
        )


def find_candidates(text: str) -> list[Candidate]:
    """Return all candidates, sorted by start offset and then by pattern order.

    A low-confidence candidate is skipped if an earlier pattern produced the same span.
    """
    candidates, seen_spans = [], set()
    for pattern in HIGH_CONFIDENCE_PATTERNS + LOW_CONFIDENCE_PATTERNS:
        if pattern.needs and not any(character in text for character in pattern.needs):
            continue
        for match in pattern.expression.finditer(text):
            start, stop = match.span(match.lastindex)
            if stop - start >= pattern.shortest and (
                pattern.kind in HIGH_CONFIDENCE_KINDS or (start, stop) not in seen_spans
            ):
                candidates.append(Candidate(pattern.kind, start, stop, match.start()))
                seen_spans.add((start, stop))
    return sorted(candidates, key=lambda candidate: candidate.start)
