"""Helpers for user-supplied regular expressions, which are unanchored, Unicode-aware and case-insensitive."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    regexp_substr,
    try_reflect,
)

# i ignores case, U extends that and \s to all of Unicode, d makes \n the only line terminator for . and $.
REGEX_FLAGS = "(?idU)"


def matches(text: Column | str, pattern: Column | str) -> Column:
    """Check whether the pattern occurs anywhere in the text. Null text never matches."""
    return regexp_like(text, with_flags(pattern))


def with_flags(pattern: Column | str) -> Column:
    """Prefix the pattern with ``REGEX_FLAGS``. A string argument is the pattern itself, not a column name."""
    return (
        lit(REGEX_FLAGS + pattern)
        if isinstance(pattern, str)
        else concat(lit(REGEX_FLAGS), pattern)
    )


def is_valid_pattern(pattern: Column) -> Column:
    """Check whether the pattern compiles in Java's regex engine, which Spark uses. Null is invalid."""
    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), with_flags(pattern)
    ).isNotNull()


def require_valid_pattern(spark: SparkSession, pattern: str) -> None:
    """Raise ``ValueError`` for an invalid pattern, so the job fails before any table is read."""
    if (
        pattern
        and not spark.range(1, numPartitions=1)
        .select(is_valid_pattern(lit(pattern)))
        .first()[0]
    ):
        raise ValueError(f"{pattern!r} is not a valid regular expression")


def escape_regex(term: Column | str) -> Column:
    """Escape regex metacharacters so that the term matches literally."""
    return regexp_replace(term, r"[\\.\[\]{}()*+?^$|]", r"\\$0")


def extract_required_literal(pattern: Column | str) -> Column:
    """Extract a literal substring that every match must contain, or an empty string if none can be determined.

    This is the literal prefix of a pattern without alternation, excluding its last character if that is optional.
    """
    return regexp_extract(
        pattern, r"(?s)^(?!.*\|)\^?([^\\.\[\]{}()*+?^$]+)(?![*?{]|\\Q)", 1
    )


def build_alternation_pattern(terms: Sequence[str]) -> str:
    """Build a pattern matching any of the non-empty literal terms. Ties at a position go to the first term listed."""
    if not terms:
        return "(?!)"
    # The lookahead rejects most positions by their first character before the alternatives are tried.
    first_chars = "".join(sorted({re.escape(term[0]) for term in terms}))
    return f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, terms))})"


def extract_first_term(text: Column | str, terms: Sequence[str]) -> Column:
    """Extract the leftmost matching term, preserving its case in the text, or return null if none matches."""
    return regexp_substr(text, with_flags(build_alternation_pattern(terms)))
