"""Keyword extraction and breaking-news detection."""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes that mark a headline as breaking news.
BREAKING_MARKERS = ("breaking", "urgent", "developing", "exclusive")

# The default stop list: English function words, newsroom filler and the breaking-news markers.
DEFAULT_STOP_WORDS = tuple("""
    a about after an and are as at be been being breaking but by developing down exclusive for from in into
    is it its new not of on or over says that the these this those to up urgent was were with
    """.split())

# Token patterns: runs of English letters, and runs of letters and combining marks of any script.
ASCII_WORD = "[a-z]+"
UNICODE_WORD = r"[\p{L}\p{M}]+"


@dataclass(frozen=True)
class KeywordRule:
    """Tokenizes lowercased text and filters out short tokens and stop words."""

    stop_words: tuple[str, ...] = DEFAULT_STOP_WORDS
    min_length: int = 3
    pattern: str = ASCII_WORD

    def tokens(self, text: Column | str) -> Column:
        """Return all pattern matches in the lowercased text, in order, or null for null text."""
        return F.regexp_extract_all(F.lower(text), F.lit(self.pattern), 0)

    def accepts(self, token: Column) -> Column:
        """Return whether a token meets the minimum length and is not a stop word."""
        stop_words = [word for word in self.stop_words if len(word) >= self.min_length]
        return (F.length(token) >= self.min_length) & ~token.isin(stop_words)

    def keywords(self, text: Column | str) -> Column:
        """Return the keywords in order, including duplicates."""
        return F.filter(self.tokens(text), self.accepts)

    def keyword_set(self, text: Column | str) -> Column:
        """Return the distinct keywords, sorted."""
        return F.sort_array(F.array_distinct(self.keywords(text)))


DEFAULT_RULE = KeywordRule()


def is_breaking(
    text: Column | str, markers: Sequence[str] = BREAKING_MARKERS
) -> Column:
    """Return whether the untrimmed text starts with a marker, ignoring ASCII case. Null text returns false.

    Markers are matched literally and need no trailing word boundary, so "Urgently" matches.
    """
    if not markers:
        return F.lit(False)
    pattern = r"(?i)\A(?:" + "|".join(map(re.escape, markers)) + ")"
    return F.isnotnull(text) & F.rlike(text, F.lit(pattern))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase only A-Z, preserving the length of the text."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_non_empty(text: Column | str) -> Column:
    """Return whether a field is neither null nor empty. Whitespace counts as non-empty."""
    return F.isnotnull(text) & (F.octet_length(text) > 0)


def sliding_ngrams(words: Column, n: int) -> Column:
    """Return the n-gram starting at each array element, as a struct with fields "0", "1" and so on.

    N-grams that extend past the end of the array are padded with nulls.
    """
    shifted = [
        F.slice(words, offset + 1, F.size(words)).alias(str(offset))
        for offset in range(n)
    ]
    return F.arrays_zip(*shifted)
