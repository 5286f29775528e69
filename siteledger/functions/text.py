"""Normalization and tokenization of manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    trim,
    upper,
)

# Uppercase Cyrillic letters and their Latin homoglyphs, in matching order.
CYRILLIC_HOMOGLYPHS = "АВСЕНКМОРТХУ"
LATIN_HOMOGLYPHS = "ABCEHKMOPTXY"


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace, including non-breaking spaces, with a single space."""
    return regexp_replace(text, r"(?U)\s+", " ")


def normalize_name(name: Column | str) -> Column:
    """Lowercase a material name, collapse its whitespace and trim it."""
    return trim(collapse_whitespace(lower(name)))


def fold_case(text: Column | str) -> Column:
    """Case-fold the text so that strings a case-insensitive regex treats as equal share one canonical form."""
    # Symbols such as ohm and kelvin map to their letters only when lowercased. Lowercasing also turns a dotted
    # capital I into i plus a combining dot, which has to be stripped.
    return upper(replace(lower(text), lit("i\u0307"), lit("i")))


def fold_lookalikes(text: Column | str) -> Column:
    """Uppercase the text, map Cyrillic homoglyphs to Latin and collapse whitespace."""
    return collapse_whitespace(
        translate(upper(text), CYRILLIC_HOMOGLYPHS, LATIN_HOMOGLYPHS)
    )


def words(text: Column | str) -> Column:
    """Split the text into distinct lowercase alphanumeric tokens."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0))


def char_ngrams(text: Column | str, length: int) -> Column:
    """Return the distinct character n-grams of the entire text, with ``length`` measured in code points."""
    # The first lookahead prevents a match from starting in the middle of a surrogate pair.
    pattern = rf"(?s)(?![\uDC00-\uDFFF])(?=(.{{{length}}}))"
    return array_distinct(regexp_extract_all(text, lit(pattern), 1))
