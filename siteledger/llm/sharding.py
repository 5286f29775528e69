"""Partition documents into shards of nearly equal byte size, using the leaves of a k-d tree over metadata columns.

All cells on a tree level are split together. One aggregation finds each cell's widest dimension, and iteratively
refined byte-size histograms locate its weighted median. Only these aggregates are collected to the driver.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from siteledger.functions.constants import nested_literal
from siteledger.functions.evaluation import evaluate_once
from siteledger.llm.columns import null_to_empty
from siteledger.operators.joins import lookup_join
from siteledger.session import materialize_as_table, get_task_count

# Per-document storage overhead in a shard, in addition to the text.
RECORD_BYTES = 8

# A sort key packs a coordinate, a text hash and an id hash, in that order. This lets a split divide a heavily
# skewed value, while separating identical texts only if they are too large to keep together.
_COORDINATE_BITS = 20
_TEXT_BITS = 22
_ID_BITS = 20
_TIEBREAK_BITS = _TEXT_BITS + _ID_BITS
_KEY_UPPER_BOUND = 2 ** (_COORDINATE_BITS + _TIEBREAK_BITS)
_BINS_PER_PASS, _FEWEST_BINS = 4096, 16


@dataclass(frozen=True)
class _Split:
    """A cell split. Rows whose sort key in ``dimension`` exceeds ``key`` go to the right child."""

    dimension: int = 0
    key: int = _KEY_UPPER_BOUND


class _HistogramBin(NamedTuple):
    low: int
    high: int
    size: int


@dataclass(frozen=True)
class _SplitSearch:
    """The search range for a split key, ``low`` to ``high``, of which ``wanted`` bytes belong in the left child."""

    dimension: int
    low: int
    high: int
    wanted: float

    def narrowed(self, bins: list[_HistogramBin]) -> tuple[_SplitSearch, int]:
        """Return the search narrowed to the bin containing the split point, and that bin's size in bytes."""
        bins = sorted(bins)
        cumulative_sizes = list(accumulate(hist_bin.size for hist_bin in bins))
        low, high, size = bins[bin_idx := bisect_left(cumulative_sizes, self.wanted)]
        return (
            _SplitSearch(
                self.dimension,
                low,
                high,
                self.wanted - cumulative_sizes[bin_idx] + size,
            ),
            size,
        )


class KdSharding:
    """Partitions documents by metadata columns into a fixed number of ``shards``, or shards of ``target_bytes``.

    Numeric columns are min-max scaled. Other columns are hashed, which co-locates equal values. A cell with an odd
    number of leaves is split at the corresponding quantile. Each split is accurate to within ``tolerance`` times
    the shard size, or half a document.

    A row's size is the UTF-8 length of its full text (0 for null) plus ``RECORD_BYTES``. Null and non-finite
    numbers sort first. Every row is assigned a shard, regardless of its id. Metadata ties are broken by text and id,
    and duplicate rows get adjacent slots. Other columns are ignored. With too few rows, some shards are empty.
    """

    def __init__(
        self,
        docs: DataFrame,
        dimensions: Sequence[str],
        *,
        shards: int | None = None,
        target_bytes: int = 2**30,
        tolerance: float = 0.01,
    ) -> None:
        if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
            raise ValueError(
                "Sharding needs a dimension, and a positive number of shards or bytes."
            )
        self._docs = docs
        self._features = _features(docs, dimensions)
        self._points = materialize_as_table(docs.select(self._features))
        values = [col("values")[dim] for dim in range(len(dimensions))]
        total_bytes, *self._ranges = self._points.agg(
            coalesce(F.sum("size"), lit(0)),
            *[struct(F.min(value), F.max(value)) for value in values],
        ).first()
        self.shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
        self._levels: list[list[_Split]] = []
        self._leaves = [self.shards]
        while max(self._leaves) > 1:
            self._levels.append(
                self._split_cells(tolerance * total_bytes / self.shards)
            )
            self._leaves = [
                child_leaves
                for num_leaves in self._leaves
                for child_leaves in _split_leaf_count(num_leaves)
            ]

    def assignment(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and zero-based ``slot`` in the shard.

        Slots are ordered by a hash of the id and text, giving each shard a deterministic pseudorandom order. Rows
        are numbered within buckets of that hash (``lane``), so no task has to hold an entire shard.
        """
        bucket_bits = (
            8 * get_task_count(self._docs.sparkSession) // self.shards
        ).bit_length() or 1
        sharded_df = self._in_shards(self._points).withColumn(
            "order", xxhash64("doc_id", "text_crc32")
        )
        sharded_df = sharded_df.withColumn(
            "lane", shiftright("order", 64 - bucket_bits)
        )
        shard_window = Window.partitionBy("shard").orderBy("lane")
        bucket_counts_df = sharded_df.groupBy("shard", "lane").count()
        offsets_df = bucket_counts_df.select(
            "shard",
            "lane",
            (F.sum("count").over(shard_window) - col("count")).alias("first"),
        )
        row_number = F.row_number().over(
            Window.partitionBy("shard", "lane").orderBy("order", "doc_id", "size")
        )
        slot = (col("first") + row_number - 1).alias("slot")
        return lookup_join(sharded_df, offsets_df, ["shard", "lane"]).select(
            "doc_id", "size", "text_crc32", "shard", slot
        )

    def write(self, path: str) -> None:
        """Write the rows to a new Parquet table partitioned by ``shard``, replacing any input column of that name."""
        # Alias the input columns by position to avoid name collisions with the internal columns.
        name_by_alias = {f"_{i}": name for i, name in enumerate(self._docs.columns)}
        aliased_df = self._docs.select("*", *self._features).toDF(
            *name_by_alias, *self._points.columns
        )
        sharded_df = self._in_shards(aliased_df).repartitionById(self.shards, "shard")
        sorted_df = sharded_df.sortWithinPartitions(
            "shard", xxhash64("doc_id", "text_crc32"), "doc_id", "size"
        )
        columns = [
            col(alias).alias(name)
            for alias, name in name_by_alias.items()
            if name.lower() != "shard"
        ]
        sorted_df.select(*columns, "shard").write.partitionBy("shard").parquet(path)

    def _in_cells(self, points_df: DataFrame) -> DataFrame:
        """Add each row's sort ``keys`` and its ``cell`` on the deepest level built so far."""
        cells_df = points_df.withColumns({"keys": _keys(self._ranges), "cell": lit(0)})
        for splits in self._levels:
            cell_split = _lookup_by_cell(
                [[split.dimension, split.key] for split in splits]
            )
            is_right_child = col("keys")[cell_split[0].cast("int")] > cell_split[1]
            cells_df = cells_df.withColumn(
                "cell", evaluate_once(2 * col("cell") + is_right_child.cast("int"))
            )
        return cells_df

    def _in_shards(self, points_df: DataFrame) -> DataFrame:
        shard_offsets = [[shard] for shard in accumulate(self._leaves, initial=0)]
        return self._in_cells(points_df).withColumn(
            "shard", _lookup_by_cell(shard_offsets)[0].cast("int")
        )

    def _split_cells(self, tolerance_bytes: float) -> list[_Split]:
        cells_df = self._in_cells(self._points)
        keys = [col("keys")[dim] for dim in range(len(self._ranges))]
        extents = array(*[array(F.min(key), F.max(key)) for key in keys])
        searches = {}
        for cell, size, bounds in (
            cells_df.groupBy("cell").agg(F.sum("size"), extents).collect()
        ):
            if (num_leaves := self._leaves[cell]) > 1:
                widths = [
                    (high >> _TIEBREAK_BITS) - (low >> _TIEBREAK_BITS)
                    for low, high in bounds
                ]
                widest_dim = widths.index(max(widths))
                searches[cell] = _SplitSearch(
                    widest_dim,
                    *bounds[widest_dim],
                    size * _split_leaf_count(num_leaves)[0] / num_leaves,
                )

        splits = [_Split()] * len(self._leaves)
        while searches:
            for cell, bins in _compute_histograms(
                cells_df, searches, len(splits)
            ).items():
                search, size = searches.pop(cell).narrowed(bins)
                if size > 2 * tolerance_bytes and search.low < search.high:
                    searches[cell] = search
                else:
                    splits[cell] = _Split(
                        search.dimension,
                        search.high if 2 * search.wanted >= size else search.low - 1,
                    )
        return splits


def _split_leaf_count(num_leaves: int) -> tuple[int, int]:
    return num_leaves - num_leaves // 2, num_leaves // 2


def _lookup_by_cell(values_by_cell: list[list[int] | None]) -> Column:
    return nested_literal(values_by_cell, "array<array<bigint>>")[col("cell")]


def _features(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    def encode_dimension(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return xxhash64(name).cast("double")
        value = col(name).cast("double")
        return when(F.abs(value) < math.inf, value)

    text_bytes = null_to_empty("text").cast("binary")
    return [
        col("doc_id"),
        (length(text_bytes).cast("long") + RECORD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        array(*map(encode_dimension, dimensions)).alias("values"),
    ]


def _keys(ranges: Sequence[tuple[float | None, float | None]]) -> Column:
    text_hash = col("text_crc32") % 2**_TEXT_BITS
    id_hash = pmod(xxhash64("doc_id"), lit(2**_ID_BITS))

    def build_sort_key(dim: int, low: float | None, high: float | None) -> Column:
        scaled = lit(0) if low == high else (col("values")[dim] - low) / (high - low)
        coordinate = coalesce(floor(scaled * (2**_COORDINATE_BITS - 2)) + 1, lit(0))
        return (
            shiftleft(coordinate, _TIEBREAK_BITS)
            + shiftleft(text_hash, _ID_BITS)
            + id_hash
        )

    return array(*[build_sort_key(dim, *bounds) for dim, bounds in enumerate(ranges)])


def _compute_histograms(
    cells_df: DataFrame, searches: dict[int, _SplitSearch], num_cells: int
) -> dict[int, list[_HistogramBin]]:
    """Return the non-empty bins in each cell's search range. Each cell gets fewer bins as more cells are searched."""
    bin_bits = max(_BINS_PER_PASS // len(searches), _FEWEST_BINS).bit_length() - 1
    bin_specs: list[list[int] | None] = [None] * num_cells
    for cell, search in searches.items():
        shift = max((search.high - search.low).bit_length() - bin_bits, 0)
        bin_specs[cell] = [search.dimension, search.low, search.high, shift]
    dimension, low, high, shift = (
        _lookup_by_cell(bin_specs)[field] for field in range(4)
    )
    key = col("keys")[dimension.cast("int")]
    grouped = cells_df.filter(key.between(low, high)).groupBy(
        "cell", call_function("shiftright", key, shift.cast("int"))
    )
    histograms = defaultdict(list)
    for cell, _, *bin_stats in grouped.agg(
        F.min(key), F.max(key), F.sum("size")
    ).collect():
        histograms[cell].append(_HistogramBin(*bin_stats))
    return histograms
