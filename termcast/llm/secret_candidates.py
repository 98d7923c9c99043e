"""Find candidate credentials and extract the features a random forest uses to filter out false positives."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARACTERS = 60
SHORTEST_WORD, LONGEST_WORD = 3, 10

# Publicly documented access key prefixes, plus the JSON Web Token prefix.
KEY_PREFIXES = tuple(
    "AIza AKIA ASIA eyJ gho_ ghp_ ghs_ glpat- hf_ npm_ sk- sk_live_ xoxb-".split()
)

_SECRET_NAME_PATTERN = r"(?:secret|token|passw(?:or)?d|passphrase|pwd|credentials?|(?:api|access|private|secret)[_ -]?key)"
_ASSIGNMENT_PATTERN = rf"""(?i:{_SECRET_NAME_PATTERN})["']?[ \t]*[:=][ \t]*"""
_BASE64_PATTERN = "[A-Za-z0-9+/=]"
# The matching capture group is the candidate. Separators end a value unless it is quoted.
# These patterns must be valid in both RE2 and Python's `re`.
_SECRET_PATTERNS = (
    rf"PRIVATE KEY-----\s*({_BASE64_PATTERN}{{16,}}(?:\s+{_BASE64_PATTERN}{{16,}})*(?:(?:\s+{_BASE64_PATTERN}+)?\s*-----END[A-Z ]*-----)?)",
    rf"""{_ASSIGNMENT_PATTERN}(?:"([^\s"]{{6,}})"|'([^\s']{{6,}})'|["']?([^\s"',;&]{{6,}}))""",
    r"://[^\s:/@]*:([^\s/@]{4,})@",
    r"(eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+)",
    r"([A-Za-z0-9+/_-]{20,}={0,2})",
)
_CANDIDATE_PATTERN = "|".join(_SECRET_PATTERNS)

_BEFORE_PATTERNS = {
    "secret_word_before": rf"{_SECRET_NAME_PATTERN}|bearer|authorization",
    "secret_word_adjacent": rf"(?:{_SECRET_NAME_PATTERN}|bearer|basic)\W*(?:is )?$",
    "identifier_word_adjacent": r"(?:sha\d*|md5|hash|sum|digest|commit|revision|etag|id|integrity|public.key)\W*$",
    "assigned": r"""[:=]\s*["']?$""",
    "inside_url": r"://\S*$",
    "url_password": r"://[^\s:/@]*:$",
}
_AFTER_PATTERNS = {
    "example_word_after": r"^.{0,20}(?:example|placeholder|replace)",
    "called": r"^[(\[]",
}
_VALUE_PATTERNS = {
    "placeholder": r"example|your|change.?me|dummy|sample|redacted|x{4}|\*{3}|\.{3}",
    "reference": r"^(?:\$\{|\$[a-z_]+$|<|\{\{|%\(|\[)|environ|\.env\.|[(\[]$|\(\)$",
}
_PATH_PATTERNS = {
    "test_path": r"test|example|sample|mock|docs?/|readme",
    "settings_path": r"\.env|conf|settings|secret|credential|\.ya?ml$|\.pem$",
    "generated_path": r"lock|\.sum$|\.min\.|\.svg$",
}
FEATURES = (
    *("length", "entropy", "dictionary_coverage", "known_prefix", "hexadecimal"),
    *("lower_share", "upper_share", "digit_share", "symbol_share"),
    *("case_changes", "letter_digit_changes", "symbol_changes", "repeats_and_steps"),
    *_BEFORE_PATTERNS,
    *_AFTER_PATTERNS,
    *_VALUE_PATTERNS,
    *_PATH_PATTERNS,
)


class Candidate(NamedTuple):
    """A candidate secret in the text at index `row`. `start` and `end` (exclusive) are 0-based code point offsets."""

    row: int
    start: int
    end: int
    value: str
    before: str
    after: str


def find_candidates(texts: pa.Array) -> Iterator[Candidate]:
    """Yield non-overlapping candidates in order. Arrow's regex engine first filters out texts with no match."""
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, _CANDIDATE_PATTERN)
    ).tolist():
        text = texts[row].as_py()
        for match in re.finditer(_CANDIDATE_PATTERN, text, re.ASCII):
            start, end = match.span(match.lastindex)
            before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
            after = text[end : end + CONTEXT_CHARACTERS]
            yield Candidate(row, start, end, text[start:end], before, after)


def extract_features(
    value: str, before: str, after: str, path: str, dictionary: frozenset[str]
) -> list[float]:
    """Return the feature vector for one candidate, in FEATURES order."""
    n_chars = max(len(value), 1)
    n_bigrams = max(len(value) - 1, 1)
    char_classes = [
        "l" if c.islower() else "u" if c.isupper() else "d" if c.isdigit() else "s"
        for c in value
    ]
    transitions = Counter(zip(char_classes, char_classes[1:]))

    def transition_rate(classes_a: str, classes_b: str) -> float:
        return (
            sum(
                transitions[a, b] + transitions[b, a]
                for a in classes_a
                for b in classes_b
            )
            / n_bigrams
        )

    regex_checks = (
        (_BEFORE_PATTERNS, before),
        (_AFTER_PATTERNS, after),
        (_VALUE_PATTERNS, value),
        (_PATH_PATTERNS, path),
    )
    return [
        len(value),
        -sum(
            count / n_chars * math.log2(count / n_chars)
            for count in Counter(value).values()
        ),
        dictionary_coverage(value, dictionary),
        value.startswith(KEY_PREFIXES),
        re.fullmatch("[0-9a-fA-F-]+", value) is not None,
        *[char_classes.count(char_class) / n_chars for char_class in "luds"],
        transition_rate("l", "u"),
        transition_rate("lu", "d"),
        transition_rate("lud", "s"),
        sum(0 <= ord(b) - ord(a) <= 1 for a, b in zip(value, value[1:])) / n_bigrams,
        *[
            re.search(pattern, text.lower()) is not None
            for patterns, text in regex_checks
            for pattern in patterns.values()
        ],
    ]


def dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters covered by a dictionary word, ignoring case."""
    value, n_covered, covered_end = value.lower(), 0, 0
    for start in range(len(value)):
        ends = range(
            min(start + LONGEST_WORD, len(value)),
            max(start + SHORTEST_WORD - 1, covered_end),
            -1,
        )
        covered_end = next(
            (end for end in ends if value[start:end] in dictionary), covered_end
        )
        n_covered += start < covered_end
    return n_covered / max(len(value), 1)
