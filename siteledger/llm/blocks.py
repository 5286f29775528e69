"""Partition a corpus into bounded-size blocks and compute corpus-wide frequencies for each block's fingerprints.

Texts are shuffled once, hash-partitioned by ID, so duplicate texts are distributed evenly. Every later stage
reuses that shuffle, and only numeric data is exchanged between blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from siteledger.llm.arrays import to_list_array, parent_indices, run_start_mask
from siteledger.session import get_task_count

BLOCK_BYTES_CONF = "spark.siteledger.llm.blockBytes"

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 32


def block_bytes(spark: SparkSession) -> int:
    """Return how many bytes of text a Python task holds at once. The task needs about 30 times as much memory."""
    return int(spark.conf.get(BLOCK_BYTES_CONF, str(4 * 2**20)))


def dealt_by(rows: DataFrame, number: str, *keys: str) -> GroupedData:
    """Group by an integer column, assigning its values to partitions round-robin for less skew than hashing."""
    return rows.repartitionById(get_task_count(rows.sparkSession), number).groupBy(
        number, *keys
    )


@dataclass(frozen=True)
class FingerprintSets:
    """A set of 64-bit fingerprints per text: text ``t`` has ``distinct[members[offsets[t]:offsets[t + 1]]]``."""

    distinct: np.ndarray
    members: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, offsets: np.ndarray) -> FingerprintSets:
        """Sort and deduplicate each text's fingerprints."""
        distinct, inverse = np.unique(fingerprints, return_inverse=True)
        entries = np.sort(parent_indices(offsets) << 32 | inverse)
        entries = entries[run_start_mask(entries)]
        return cls(
            distinct,
            entries & 0xFFFFFFFF,
            np.searchsorted(entries, np.arange(len(offsets)) << 32),
        )


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents (``block``, ``doc_id``, ``text``) partitioned into ``count`` blocks."""

    documents: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> DocumentBlocks:
        """Partition documents into blocks, dropping null IDs and deduplicating by ID (keeping the maximum text)."""
        spark = docs.sparkSession
        rows = docs.select(
            col("doc_id").cast("long"), col("text").cast("string")
        ).dropna(subset="doc_id")
        total_bytes = (
            rows.agg(
                F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)
            ).first()[0]
            or 0
        )
        num_tasks = get_task_count(spark)
        num_blocks = num_tasks * max(
            math.ceil(total_bytes / block_bytes(spark) / num_tasks), 1
        )
        partitioned = _with_block_id(rows, num_blocks).repartitionById(
            num_tasks, "block"
        )
        return cls(
            partitioned.groupBy("block", "doc_id").agg(F.max("text").alias("text")),
            num_blocks,
        )

    def with_rows(
        self,
        rows: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block, sorted by ID, and the ``rows`` whose ``doc_id`` maps to that block."""
        return self._beside(_with_block_id(rows, self.count), func, schema)

    def with_frequencies(
        self,
        fingerprint_func: Callable[[pa.ChunkedArray], FingerprintSets],
        func: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block, sorted by ID, and the document frequencies of its ``distinct`` fingerprints.

        Document frequency is the number of documents in the whole corpus that contain the fingerprint. Each
        block sends its partial counts to the owning buckets and receives the totals in the same order, so even
        a fingerprint found in every document costs only one entry per block. Keys within a bucket are 32 bits,
        so a rare hash collision can inflate a total, but totals are consistent across blocks.
        """
        num_buckets = self.count

        def build_requests(block: pa.Table) -> pa.Table:
            return _build_frequency_requests(
                block["block"][0], fingerprint_func(block["text"]), num_buckets
            )

        def apply_with_frequencies(block: pa.Table, responses: pa.Table) -> pa.Table:
            return func(
                block,
                responses.sort_by("bucket")["totals"]
                .combine_chunks()
                .flatten()
                .to_numpy(),
            )

        requests = self.documents.groupBy("block").applyInArrow(
            build_requests, "block int, bucket int, keys array<int>, counts array<int>"
        )
        responses = dealt_by(requests, "bucket").applyInArrow(
            _build_frequency_responses, "block int, bucket int, totals array<int>"
        )
        return self._beside(responses, apply_with_frequencies, schema)

    def _beside(
        self,
        rows: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        cogrouped = self.documents.groupBy("block").cogroup(dealt_by(rows, "block"))
        return cogrouped.applyInArrow(
            lambda block, block_rows: func(block.sort_by("doc_id"), block_rows), schema
        )


def _with_block_id(rows: DataFrame, num_blocks: int) -> DataFrame:
    return rows.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_blocks)).cast("int")
    )


def _build_frequency_requests(
    block_id: pa.Scalar, fingerprint_sets: FingerprintSets, num_buckets: int
) -> pa.Table:
    bucket_ids = (
        ((fingerprint_sets.distinct >> 32) * np.uint64(num_buckets)) >> 32
    ).astype(np.int32)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = np.append(bucket_starts, len(bucket_ids))
    return pa.table(
        {
            "block": pa.repeat(block_id, len(bucket_starts)),
            "bucket": bucket_ids[bucket_starts],
            "keys": to_list_array(fingerprint_sets.distinct.astype(np.int32), offsets),
            "counts": to_list_array(
                np.bincount(fingerprint_sets.members).astype(np.int32), offsets
            ),
        }
    )


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    keys = questions["keys"].combine_chunks()
    counts = questions["counts"].combine_chunks()
    _, inverse = np.unique(keys.flatten().to_numpy(), return_inverse=True)
    totals = np.minimum(
        np.bincount(inverse, counts.flatten().to_numpy()), 2**31 - 1
    ).astype(np.int32)
    offsets = keys.offsets.to_numpy()
    return questions.select(["block", "bucket"]).append_column(
        "totals", to_list_array(totals[inverse], offsets - offsets[0])
    )
