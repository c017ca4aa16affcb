"""Column expressions for measuring, tokenizing, parsing and hashing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of ASCII letters and digits; a word is a run of anything except ASCII whitespace.
TERM_PATTERN = r"\p{Alnum}+"
WORD_PATTERN = r"\S+"
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def review_length(text: Column | str = "review_text") -> Column:
    """Count space-delimited tokens, including empty ones. Equals the number of spaces plus one."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))) + 1


def null_safe_review_length(text: Column | str = "review_text") -> Column:
    """Return :func:`review_length`, treating null as an empty string, which has one token."""
    return F.coalesce(review_length(text), F.lit(1))


def word_count(text: Column | str = "review_text") -> Column:
    """Count the words in the text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN))


def term_count(text: Column | str = "review_text") -> Column:
    """Count the terms in the text."""
    return F.regexp_count(text, F.lit(TERM_PATTERN))


def has_terms(text: Column | str = "review_text") -> Column:
    """Check whether the text contains at least one term."""
    return F.regexp_like(text, F.lit(TERM_PATTERN))


def extract_case_sensitive_terms(text: Column | str = "review_text") -> Column:
    """Extract the terms in order, preserving case."""
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)


def terms(text: Column | str = "review_text") -> Column:
    """Extract the terms in order and lowercase them.

    Lowercasing runs after extraction because it maps some non-ASCII characters, such as the Kelvin sign, to ASCII.
    """
    return F.transform(extract_case_sensitive_terms(text), lambda term: F.lower(term))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional leading minus sign. Return null for any other input or on overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, used in place of the full text in shuffles and streaming state."""
    return F.unhex(F.sha2(text, 256))
