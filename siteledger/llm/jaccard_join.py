"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Implements the grouped prefix join of Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012):

1. Each document's shingles are sorted by corpus frequency. Two similar documents must share one of their first
   few shingles, the *prefix*. Shingles unique to one document sort first and cannot match, so only their count
   is stored. Most documents are pruned at this step.
2. Documents with the same size and prefix form a *group*. Identical texts are deduplicated to one *member*.
3. Groups are joined on their prefix tokens, and candidate pairs are pruned by size and positional filters.
4. The remaining pairs are expanded to members and verified against their actual shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    posexplode,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from siteledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from siteledger.llm.blocks import DocumentBlocks, FingerprintSets
from siteledger.llm.columns import exclude_documents
from siteledger.llm.components import connected_components
from siteledger.llm.words import Words
from siteledger.operators.joins import fan_out_join, lookup_join
from siteledger.operators.rows import union_by_name
from siteledger.session import materialize_as_table

_PROFILE_SCHEMA = (
    "doc_id long, size long, private long, prefix array<long>, words string"
)


class JaccardJoin:
    """Match documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than ``width`` words is a
    single shingle. Null or empty text has no shingles and matches nothing. Texts are never truncated, and the
    threshold is inclusive. Rows with a null ``doc_id`` are dropped, and rows that share a ``doc_id`` are treated
    as one document with the lexicographically greatest text. Other columns are ignored, and empty input produces
    empty output.
    """

    def __init__(
        self, docs: DataFrame, *, width: int = 5, threshold: float = 0.8
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "The width must be at least 1, and the threshold above 0 and at most 1."
            )
        self._width = width
        self._threshold = exact_threshold = Fraction(threshold).limit_denominator(10**6)
        profiles = DocumentBlocks.of(docs).with_frequencies(
            lambda texts: _build_shingle_sets(texts, width)[1],
            lambda block, frequencies: _profiles(
                block, frequencies, width, exact_threshold
            ),
            _PROFILE_SCHEMA,
        )
        digest = when(F.size("prefix") > 0, unhex(sha2("words", 256)))
        self._profiles = materialize_as_table(profiles.withColumn("digest", digest))
        self._members = materialize_as_table(
            self._profiles.dropna(subset="digest")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                *[first(name).alias(name) for name in profiles.columns[1:]],
            )
            .withColumn("group", xxhash64("size", "private", "prefix"))
        )

    def membership(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``representative`` (smallest ID with the same words)."""
        representatives = self._members.select(
            "digest", col("doc_id").alias("representative")
        )
        documents = self._profiles.select(
            "doc_id", col("size").alias("n_shingles"), "digest"
        )
        singletons = documents.filter(col("digest").isNull()).withColumn(
            "representative", col("doc_id")
        )
        represented = lookup_join(
            documents.dropna(subset="digest"), representatives, ["digest"], "inner"
        )
        return union_by_name(singletons, represented).drop("digest")

    def pairs(self) -> DataFrame:
        """Return every matching pair of representatives ``a < b`` with its ``similarity``."""
        singleton_components = self._members.select(
            "doc_id", "group", col("doc_id").alias("component_id")
        )
        edges = self._verified(self._pairs_across(singleton_components))
        return edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b"), "similarity"
        )

    def classes(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest ID in its component).

        A large cluster of near-duplicates has quadratically many edges, most of them redundant for connectivity.
        Members are therefore compared with a few hubs first, and then only with candidates in other components.
        """
        edges = materialize_as_table(self._verified(self._pairs_with_hubs()))
        assignments = materialize_as_table(
            _with_component_id(self._members.select("doc_id", "group"), "doc_id", edges)
        )
        edges = union_by_name(
            edges, materialize_as_table(self._verified(self._pairs_across(assignments)))
        )
        return _with_component_id(self.membership(), "representative", edges).drop(
            "representative"
        )

    def _postings(self) -> DataFrame:
        """Return a row per group and prefix ``token``, with the set ``size`` and the shingles that ``remain`` from it on."""
        groups = self._members.groupBy("group", "size", "private", "prefix").agg(
            F.min("doc_id").alias("leader")
        )
        tokens = groups.select("*", posexplode("prefix").alias("position", "token"))
        n_remaining = col("size") - col("private") - col("position")
        return tokens.select(
            "token", "group", "leader", "size", n_remaining.alias("remain")
        )

    def _is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= numerator * (size + other_size)

    def _can_link(self) -> Column:
        """Build the size and positional filter: both groups need enough shingles left at their first common token."""
        return self._is_enough(
            least("remain", "other.remain"), col("size"), col("other.size")
        )

    def _pairs_with_hubs(self) -> DataFrame:
        """Pair each member with its group's leader and, per token, the leader whose prefix has that token earliest."""
        postings = self._postings()
        hub_sort_key = struct(-col("remain") / col("size"), "leader", "size", "remain")
        hubs = postings.groupBy("token").agg(F.min(hub_sort_key).alias("other"))
        candidate_ids = array("leader", when(self._can_link(), col("other.leader")))
        group_hubs = (
            lookup_join(postings, hubs, ["token"], "inner")
            .select("group", explode(candidate_ids).alias("b"))
            .distinct()
        )
        pairs = lookup_join(
            self._members.select("group", col("doc_id").alias("a")),
            group_hubs,
            ["group"],
            "inner",
        )
        return pairs.filter(col("a") != col("b")).select("a", "b")

    def _pairs_across(self, assignments: DataFrame) -> DataFrame:
        """Return all candidate member pairs from different components. A *cell* is a (component, group) combination."""
        cells = assignments.select(
            "group", struct("component_id", "group").alias("cell"), "doc_id"
        )
        postings = lookup_join(
            cells.drop("doc_id").distinct(), self._postings(), ["group"], "inner"
        )
        cell_pairs = materialize_as_table(
            self._cell_pairs(postings.select("token", "cell", "size", "remain"))
        )
        if cell_pairs.isEmpty():
            return assignments.select(
                col("doc_id").alias("a"), col("doc_id").alias("b")
            ).limit(0)
        left_members = fan_out_join(
            cell_pairs, cells.select("cell", col("doc_id").alias("a")), ["cell"]
        )
        right_members = cells.select(
            col("cell").alias("other_cell"), col("doc_id").alias("b")
        )
        return fan_out_join(left_members, right_members, ["other_cell"]).select(
            "a", "b"
        )

    def _cell_pairs(self, postings: DataFrame) -> DataFrame:
        component = col("cell.component_id")
        other_component = col("other.cell.component_id")
        cross_component_tokens = (
            postings.groupBy("token", component)
            .count()
            .groupBy("token")
            .agg(
                F.max(struct("count", "component_id"))["component_id"].alias("largest"),
                count("*").alias("n"),
            )
            .filter(col("n") > 1)
        )
        # In the smaller set of a pair, the common token must be early enough to match even a set of equal size.
        is_early = self._is_enough(col("remain"), col("size"), col("size"))
        postings = materialize_as_table(
            lookup_join(
                postings, cross_component_tokens, ["token"], "inner"
            ).withColumn("early", is_early)
        )

        # Exclude each token's largest component from the probe side, so its members are never joined to each other.
        probe_flags = when(col("early"), array(lit(True), lit(False))).otherwise(
            array(lit(True))
        )
        probe_side = postings.filter(component != col("largest")).withColumn(
            "early", explode(probe_flags)
        )
        index_side = postings.select(
            "token", "early", struct("cell", "size", "remain").alias("other")
        )
        is_canonical_order = (other_component == col("largest")) | (
            component < other_component
        )
        candidates = fan_out_join(probe_side, index_side, ["token", "early"]).filter(
            is_canonical_order & self._can_link()
        )
        pair_columns = least("cell", "other.cell").alias("cell"), greatest(
            "cell", "other.cell"
        ).alias("other_cell")
        return candidates.select(*pair_columns).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            texts = self._members.select(
                col("doc_id").alias(side), col("words").alias(f"words_{side}")
            )
            pairs = lookup_join(pairs, texts, [side], "inner")
        width, threshold = self._width, self._threshold
        return pairs.mapInArrow(
            lambda batches: _verify_candidate_pairs(batches, width, threshold),
            "a long, b long, similarity double",
        )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each ``JaccardJoin`` component, preserving its columns and duplicate rows.

    Rows with a null ID or no words match nothing and are kept.
    """
    components = JaccardJoin(docs, width=width, threshold=threshold).classes()
    return exclude_documents(
        docs, components.filter(col("doc_id") != col("component_id"))
    )


def _with_component_id(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    joined = lookup_join(
        df,
        connected_components(edges).withColumnRenamed("doc_id", id_column),
        [id_column],
    )
    return joined.withColumn("component_id", coalesce("component_id", id_column))


def _build_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[Words, FingerprintSets]:
    words = Words.of(pc.ascii_lower(texts))
    return words, FingerprintSets.of(*words.shingles(width))


def _profiles(
    block: pa.Table, frequencies: np.ndarray, width: int, threshold: Fraction
) -> pa.Table:
    """Return each document's set size, ``private`` shingle count and shared prefix, plus its words if it has a prefix."""
    words, shingle_sets = _build_shingle_sets(block["text"], width)
    sizes = np.diff(shingle_sets.offsets)
    private_counts = segment_sums(
        frequencies[shingle_sets.members] == 1, shingle_sets.offsets
    )
    max_mismatches = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_lengths = np.clip(max_mismatches + 1 - private_counts, 0, sizes)

    candidate_sizes = sizes * (prefix_lengths > 0)
    candidate_word_counts = words.counts * (prefix_lengths > 0)
    offsets = lengths_to_offsets(candidate_sizes)
    shingle_ids = shingle_sets.members[
        concat_ranges(shingle_sets.offsets[:-1], candidate_sizes)
    ]
    # Shingles are already in hash order, so a stable sort breaks frequency ties by hash.
    ids_by_frequency = shingle_ids[
        np.argsort(
            parent_indices(offsets) << 32 | frequencies[shingle_ids], kind="stable"
        )
    ]
    prefix_tokens = shingle_sets.distinct[
        ids_by_frequency[concat_ranges(offsets[:-1] + private_counts, prefix_lengths)]
    ]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "private": private_counts,
            "prefix": to_list_array(
                prefix_tokens.view(np.int64), lengths_to_offsets(prefix_lengths)
            ),
            "words": words.joined(
                concat_ranges(words.offsets[:-1], candidate_word_counts),
                candidate_word_counts,
            ),
        }
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=2)
    def get_shingles(text: str) -> set[tuple[str, ...]]:
        words = text.split(" ")
        return set(zip(*(words[start:] for start in range(min(width, len(words))))))

    def count_intersection_and_union(
        text_a: pa.Scalar, text_b: pa.Scalar
    ) -> tuple[int, int]:
        shingles_a = get_shingles(text_a.as_py())
        shingles_b = get_shingles(text_b.as_py())
        intersection_size = len(shingles_a & shingles_b)
        return intersection_size, len(shingles_a) + len(shingles_b) - intersection_size

    for batch in batches:
        intersection_sizes, union_sizes = (
            np.array(
                list(
                    map(
                        count_intersection_and_union, batch["words_a"], batch["words_b"]
                    )
                ),
                np.int64,
            )
            .reshape(-1, 2)
            .T
        )
        scored_pairs = pa.record_batch(
            {
                "a": batch["a"],
                "b": batch["b"],
                "similarity": intersection_sizes / union_sizes,
            }
        )
        yield scored_pairs.filter(
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
