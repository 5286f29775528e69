"""Parquet tables in a job's output directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, pmod
from pyspark.sql.types import StructType

from siteledger import filesystem
from siteledger.operators.joins import semi_join, lookup_join
from siteledger.operators.rows import empty_df, union_by_name
from siteledger.session import materialize, get_task_count


@dataclass(frozen=True)
class ParquetTable:
    """A single-writer Parquet table with an explicit schema.

    ``key`` lists the columns that ``upsert`` matches on; it does not have to be unique. Rows are sorted
    by key within each file, or globally if ``sorted_by`` is given. Set ``small_partitions`` when there
    are so many partitions that file creation overhead dominates the write time.

    Spark's dynamic overwrite only replaces partitions present in the new data. A write that empties a
    partition therefore leaves one placeholder row in it, which ``read`` filters out by checking the
    ``never_null`` column (by default the first key column).
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    small_partitions: bool = False
    never_null: str | None = None

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return filesystem.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table does not exist."""
        if not self.exists():
            return empty_df(self.spark, StructType.fromDDL(self.schema))
        rows = self._scan()
        return rows.filter(self._is_real()) if self.key or self.never_null else rows

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(rows, "overwrite", "static")

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._write(rows, "append", "static")

    def replace_partitions(
        self, rows: DataFrame, also: DataFrame | None = None
    ) -> None:
        """Overwrite only the partitions present in ``rows``, and clear any others listed in ``also``."""
        if also is not None and self.exists():
            rows = self._with_blanks(materialize(rows), also)
        self._write(rows, "overwrite", "dynamic")

    def upsert(
        self,
        rows: DataFrame,
        keys: DataFrame | None = None,
        *,
        keep: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same keys, and delete any other keys in ``keys``.

        If ``keep`` is given, existing rows whose key is not in it are also deleted.
        """
        self.recover()
        if not self.exists():
            self.replace_partitions(rows)
            return
        rows = materialize(self._conform(rows))
        key_cols = list(self.key)
        partition_cols = list(self.partition_by)
        keys = (
            rows.select(key_cols)
            if keys is None
            else rows.select(key_cols).union(keys.select(key_cols))
        ).distinct()
        existing_df = self._with_stays(keys, keep)
        affected_partitions = materialize(
            union_by_name(existing_df, rows.withColumn("_stays", lit(False)))
            .groupBy(partition_cols)
            .agg(
                bool_and("_stays").alias("_all_stay"),
                bool_or("_stays").alias("_some_stay"),
            )
            .filter(~col("_all_stay"))
        )
        partitions_to_merge = affected_partitions.filter("_some_stay")
        partitions_to_replace = affected_partitions.filter(~col("_some_stay"))
        retained_df = existing_df.filter("_stays")
        for column in partition_cols:
            retained_df = semi_join(retained_df, partitions_to_merge, column)
        if len(partition_cols) > 1:
            retained_df = lookup_join(
                retained_df, partitions_to_merge, partition_cols, "semi"
            )
        # Partition overwrites are not atomic, so write the complete new contents to a staging table first.
        self._staged().overwrite(
            union_by_name(
                retained_df,
                self._with_blanks(rows.filter(self._is_real()), partitions_to_replace),
            )
        )
        filesystem.write_text(self.spark, self._publishing_flag(), "1")
        self._publish_staged()

    def recover(self) -> None:
        """Complete an upsert that was interrupted while overwriting partitions."""
        if filesystem.read_text(self.spark, self._publishing_flag()):
            self._publish_staged()

    def _write(self, rows: DataFrame, mode: str, partition_overwrite_mode: str) -> None:
        rows = self._conform(rows)
        if self.sorted_by:
            rows = rows.orderBy(*self.partition_by, *self.sorted_by)
        elif self.small_partitions:
            rows = rows.repartition(get_task_count(self.spark), *self.partition_by)
        elif self.partition_by:
            # Unlike repartition, rebalance splits skewed partitions that are too large for one task.
            rows = rows.hint("rebalance", *self.partition_by).sortWithinPartitions(
                *self.partition_by, *self.key
            )
        writer = rows.write.mode(mode).option(
            "partitionOverwriteMode", partition_overwrite_mode
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)

    def _with_blanks(self, rows: DataFrame, partitions: DataFrame) -> DataFrame:
        """Add a placeholder row for each partition in ``partitions`` that has no data in ``rows``."""
        partition_cols = list(self.partition_by)
        return union_by_name(
            rows,
            partitions.select(partition_cols).join(
                rows.select(partition_cols).distinct(), partition_cols, "anti"
            ),
        )

    def _with_stays(
        self, replaced_keys: DataFrame, keep: DataFrame | None
    ) -> DataFrame:
        """Read the table with a ``_stays`` flag, true if a row's key is not replaced and is in ``keep`` (if given)."""
        key_cols = list(self.key)
        lookup_keys = (
            replaced_keys
            if keep is None
            else keep.select(key_cols).distinct().join(replaced_keys, key_cols, "anti")
        )
        flagged_df = lookup_join(
            self.read(),
            materialize(lookup_keys).withColumn("_listed", lit(True)),
            key_cols,
        )
        is_retained = (
            col("_listed").isNull() if keep is None else col("_listed").isNotNull()
        )
        return flagged_df.withColumn("_stays", is_retained).drop("_listed")

    def _publish_staged(self) -> None:
        self.replace_partitions(self._staged()._scan())
        filesystem.write_text(self.spark, self._publishing_flag(), "")

    def _staged(self) -> ParquetTable:
        return replace(self, path=f"{self.path}.staged", partition_by=(), sorted_by=())

    def _publishing_flag(self) -> str:
        return f"{self.path}.publishing"

    def _scan(self) -> DataFrame:
        return self._conform(self.spark.read.schema(self.schema).parquet(self.path))

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(StructType.fromDDL(self.schema).names)

    def _is_real(self) -> Column:
        return col(self.never_null or self.key[0]).isNotNull()


class BucketedTable:
    """A hash-bucketed table for upserting data that has no natural partition column.

    Rows are bucketed by a hash of their key, with one bucket per core. Upserts match existing rows in any bucket,
    so the bucket count may change between runs. Best suited to jobs that update a large fraction of keys at once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._table = ParquetTable(
            spark,
            path,
            f"{schema}, bucket int",
            partition_by=("bucket",),
            key=tuple(key),
        )
        self._bucket = pmod(F.hash(*key), lit(spark.sparkContext.defaultParallelism))

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._table.read().drop("bucket")

    def upsert(
        self,
        rows: DataFrame,
        keys: DataFrame | None = None,
        *,
        keep: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` by key. See ``ParquetTable.upsert`` for ``keys`` and ``keep``."""
        self._table.upsert(
            rows.withColumn("bucket", self._bucket.cast("int")), keys, keep=keep
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``merge_fn(existing_df, updates_df)``, where ``existing_df`` has the current rows of the updated keys."""
        self._table.recover()
        existing_df = self.read()
        key_cols = self._table.key
        if self._table.exists():
            updates_df = materialize(updates_df)
            existing_df = lookup_join(
                existing_df, updates_df.select(*key_cols).distinct(), key_cols, "semi"
            )
        self.upsert(merge_fn(existing_df, updates_df))


class CommitLog(ParquetTable):
    """A log of the work units, such as dates or files, whose output has been fully written."""

    def pending(self, work_units: DataFrame) -> DataFrame:
        """Return the uncommitted rows of ``work_units``, which must include the commit log's columns."""
        committed_df = self.read()
        return work_units.join(committed_df, committed_df.columns, "anti")

    def mark_done(self, work_units: DataFrame) -> None:
        """Mark work units as committed. Call this only after their output has been written."""
        self.append(self.pending(self._conform(work_units).distinct()))


def store(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in the output directory with ``rows``, and return the data read back from it."""
    table = ParquetTable(
        rows.sparkSession, f"{output}/{name}", rows.schema.toNullable().toDDL()
    )
    table.overwrite(rows)
    return table.read()
