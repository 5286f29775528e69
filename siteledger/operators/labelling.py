"""Label texts with the first catalog term they contain."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    min_by,
    regexp_instr,
    regexp_like,
    regexp_replace,
    regexp_substr,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from siteledger.functions.constants import nested_literal
from siteledger.functions.evaluation import evaluate_once
from siteledger.functions.patterns import (
    build_alternation_pattern,
    escape_regex,
    extract_first_term,
    with_flags,
)
from siteledger.functions.text import fold_case, char_ngrams
from siteledger.operators.joins import lookup_join
from siteledger.operators.lists import collect_if_small
from siteledger.session import materialize

# Maximum length of the term prefix used as the join key between terms and text n-grams.
_ANCHOR_LENGTH = 4


class Catalog:
    """An ordered list of model terms, matched literally and case-insensitively.

    A text's label is its leftmost matching term. Ties at the same position go to the term with the lowest
    ``term_ord``, even if it is shorter. A small catalog is compiled into a single regular expression that is
    applied during the scan. A large one is joined to the distinct texts.

    ``terms_df`` has ``term_ord`` and ``term`` columns; null and empty terms are ignored. ``normalize_term``
    converts a term to its search string, for matching texts that have been normalised in the same way.
    """

    def __init__(
        self, terms_df: DataFrame, normalize_term: Callable[[str], Column] = col
    ):
        self.terms = terms_df.filter(col("term") != "").select(
            "term_ord", "term", normalize_term("term").alias("sought")
        )

    @cached_property
    def _listed(self) -> list[Row] | None:
        rows = collect_if_small(self.terms.withColumn("folded", fold_case("sought")))
        return None if rows is None else sorted(rows, key=lambda row: row.term_ord)

    @cached_property
    def digest(self) -> str:
        """A short hash that changes whenever a term or its position in the order changes."""
        return self.terms.agg(
            F.hex(coalesce(bit_xor(xxhash64(*self.terms.columns)), lit(0)))
        ).first()[0]

    def label(
        self,
        df: DataFrame,
        text_col: str,
        *,
        canonical: bool = True,
        into: str = "equipment",
    ) -> DataFrame:
        """Add each row's label, or null, using the catalog's spelling if ``canonical`` and the text's otherwise."""
        if self._listed is None:
            label = (
                col("term")
                if canonical
                else regexp_substr(text_col, with_flags(escape_regex("sought")))
            )
            labels_df = (
                self._occurrences(df, text_col)
                .groupBy(text_col)
                .agg(min_by(label, struct("position", "term_ord")).alias(into))
            )
            return lookup_join(df, labels_df, [text_col])

        label = extract_first_term(text_col, [row.sought for row in self._listed])
        if canonical:
            canonical_terms = {row.folded: row.term for row in reversed(self._listed)}
            label = nested_literal(canonical_terms, "map<string,string>")[
                fold_case(label)
            ]
        return df.withColumn(into, evaluate_once(label))

    def labelled(
        self, df: DataFrame, text_col: str, *, canonical: bool = True
    ) -> DataFrame:
        """Add the label as ``equipment`` and drop the rows that have none."""
        return self.label(df, text_col, canonical=canonical).dropna(subset="equipment")

    def candidates(self, df: DataFrame, text_col: str) -> DataFrame:
        """Prefilter to the rows that may have a label, using a predicate that Spark can push below shuffles.

        A large catalog can only be matched with a join, so in that case every row is kept.
        """
        if self._listed is None:
            return df
        return df.filter(
            regexp_like(
                text_col,
                with_flags(
                    build_alternation_pattern([row.sought for row in self._listed])
                ),
            )
        )

    def cut_out(self, df: DataFrame, text_col: str, into: str) -> DataFrame:
        """Add a copy of the text with every term occurrence replaced by a space, matching longer terms first."""
        if self._listed is not None:
            terms = sorted((row.sought for row in self._listed), key=len, reverse=True)
            return df.withColumn(
                into,
                regexp_replace(
                    text_col, with_flags(build_alternation_pattern(terms)), " "
                ),
            )

        term_with_length = struct(
            F.length("sought"), escape_regex("sought").alias("term")
        )
        longest_first = sort_array(collect_set(term_with_length), asc=False)
        matched_terms_df = (
            self._occurrences(df, text_col)
            .groupBy(text_col)
            .agg(array_join(longest_first["term"], "|").alias("_terms"))
        )
        stripped_text = coalesce(
            regexp_replace(text_col, with_flags(col("_terms")), " "), text_col
        )
        return (
            lookup_join(df, matched_terms_df, [text_col])
            .withColumn(into, stripped_text)
            .drop("_terms")
        )

    def _occurrences(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return one row per distinct text and matching term, with the term's columns and its first ``position``."""
        # Each text explodes into several n-grams per character, so carry only its hash until candidates are found.
        texts_df = materialize(
            df.select(text_col).distinct().withColumn("_hash", xxhash64(text_col))
        )
        ngrams = concat(
            *[char_ngrams("_folded", length) for length in range(1, _ANCHOR_LENGTH + 1)]
        )
        text_ngrams_df = texts_df.withColumn("_folded", fold_case(text_col)).select(
            "_hash", explode(ngrams).alias("_anchor")
        )
        term_prefixes_df = self.terms.withColumn(
            "_anchor", substring(fold_case("sought"), 1, _ANCHOR_LENGTH)
        )
        return (
            text_ngrams_df.join(term_prefixes_df, "_anchor")
            .join(texts_df, "_hash")
            .withColumn(
                "position", regexp_instr(text_col, with_flags(escape_regex("sought")))
            )
            .filter(col("position") > 0)
        )
