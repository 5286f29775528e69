"""Streaming tables whose update cost is proportional to the size of each micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from siteledger import filesystem
from siteledger.operators.joins import semi_join, lookup_join
from siteledger.operators.rows import empty_df, union_by_name
from siteledger.session import materialize

# Number of same-sized layers that are compacted into one layer of the next size.
_COMPACTION_FAN_IN = 4


@dataclass(frozen=True)
class LayeredLog:
    """An append-only log of micro-batches, stored in a few Parquet directories (layers) each sorted by ``key``.

    Each micro-batch writes only its own rows, as a new layer. With size-tiered compaction, both the number of
    layers and the number of times a row is rewritten grow logarithmically with the micro-batch count.
    That count alone determines the active layers, and a micro-batch never writes to a layer that it reads,
    so it can be retried safely after an interruption.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Every micro-batch must be added in order, even if it is empty."""
        df = df.withColumn("batch_id", lit(batch_id).cast("bigint")).select(
            self._columns.names
        )
        *retained_layers, target_layer = _get_layer_dirs(batch_id + 1)
        if layers_to_compact := _get_layer_dirs(batch_id)[len(retained_layers) :]:
            df = self._resolved(
                union_by_name(self._scan(layers_to_compact), materialize(df))
            ).repartitionByRange(*self.key)
        else:
            df = df.hint("rebalance")
        df.sortWithinPartitions(*self.key).write.mode("overwrite").parquet(
            f"{self.path}/{target_layer}"
        )
        filesystem.write_text(self.spark, f"{self.path}/batches", str(batch_id + 1))

    def read(
        self, num_batches: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state after ``num_batches`` micro-batches (at most one batch behind).

        ``among`` filters the first key column to the values in that DataFrame, which enables file skipping.
        """
        if num_batches is None:
            num_batches = int(
                filesystem.read_text(self.spark, f"{self.path}/batches") or 0
            )
        df = self._scan(layers := _get_layer_dirs(num_batches))
        if among is not None and layers:
            df = semi_join(df, among.select(self.key[0]).distinct(), self.key[0])
        return self._resolved(df) if len(layers) > 1 else df

    @property
    def _columns(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, batch_id bigint")

    def _scan(self, layers: list[str]) -> DataFrame:
        paths = [f"{self.path}/{layer}" for layer in layers]
        return (
            self.spark.read.schema(self._columns).parquet(*paths)
            if paths
            else empty_df(self.spark, self._columns)
        )

    def _resolved(self, df: DataFrame) -> DataFrame:
        return df


class LayeredTable(LayeredLog):
    """A ``LayeredLog`` with upsert semantics: a micro-batch replaces all earlier rows with the same keys."""

    def _resolved(self, df: DataFrame) -> DataFrame:
        latest_batch_df = df.groupBy(*self.key).agg(F.max("batch_id").alias("batch_id"))
        return lookup_join(df, latest_batch_df, [*self.key, "batch_id"], "semi")


def _get_layer_dirs(num_batches: int, layer_size: int = 1) -> list[str]:
    """Return the layer directories for ``num_batches`` micro-batches, oldest first, named by size and index."""
    carry, num_layers = divmod(num_batches, _COMPACTION_FAN_IN)
    return (
        _get_layer_dirs(carry, layer_size * _COMPACTION_FAN_IN) if carry else []
    ) + [f"layer_{layer_size}_{index}" for index in range(num_layers)]
