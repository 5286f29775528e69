"""Run streaming queries that write to output tables through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from siteledger.operators.rows import empty_df
from siteledger.session import get_task_count
from siteledger.sinks.tables import ParquetTable

# State grows unbounded without a watermark, so keep it on disk in RocksDB instead of on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to write each micro-batch and read the output.

    Spark replays an uncommitted micro-batch after a restart, so ``store_batch`` must be idempotent.
    The checkpoint is stored alongside the tables in ``output``; they must be retained or deleted together.
    """

    rows: DataFrame
    output: str
    store_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the job with any of Spark's triggers, such as ``processingTime="1 minute"``."""
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._store
        )
        writer = writer.option("checkpointLocation", f"{self.output}/checkpoint")
        with _use_state_store_defaults(self.rows.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the output."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in a stateful query's session. A union uses its left operand's session, here the caller's.
        self.store_batch(
            empty_df(self.rows.sparkSession, batch_df.schema).union(batch_df), batch_id
        )


class BatchLog:
    """An output table partitioned by ``batch_id``, so a replayed micro-batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._table = ParquetTable(
            spark, path, f"{schema}, batch_id bigint", partition_by=("batch_id",)
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        self._table.replace_partitions(
            df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch_id`` column."""
        return self._table.read()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. A query copies the session config at start, so it keeps them."""
    defaults = {
        **_STATE_STORE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_task_count(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
