"""Incrementally maintain the master table of asset records from full register snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siteledger.operators.snapshots import dates, latest_snapshot_date
from siteledger.plans.history import RECORD_KEY, build_master_records, merge_master_rows
from siteledger.sinks.tables import BucketedTable, CommitLog, ParquetTable
from siteledger.sources.tables import SCHEMAS

_RECORD_SCHEMA = "asset_id string, sub_no string, asset_name string, batch string, site string, first_seen date, last_seen date"


class MasterRegister:
    """Master table with one row per asset record seen in any snapshot, stored in an output directory."""

    def __init__(self, spark: SparkSession, output: str):
        self.records = BucketedTable(
            spark, f"{output}/master", _RECORD_SCHEMA, RECORD_KEY
        )
        self.keyless = ParquetTable(
            spark,
            f"{output}/keyless_lines",
            SCHEMAS["asset_register"],
            ("snapshot_date",),
        )
        self.merged = CommitLog(
            spark, f"{output}/merged_snapshots", "snapshot_date date"
        )

    def merge_new(
        self, registers: DataFrame, snapshots_per_step: int = 16
    ) -> list[date]:
        """Merge pending snapshots, oldest first, and return their dates.

        Each step rewrites the master table once, so larger steps are cheaper, while smaller steps lose less
        progress if the job is interrupted.
        """
        pending_dates = dates(
            self.merged.pending(registers.select("snapshot_date").distinct()),
            "snapshot_date",
        )
        for start in range(0, len(pending_dates), snapshots_per_step):
            snapshots = registers.filter(
                col("snapshot_date").isin(
                    pending_dates[start : start + snapshots_per_step]
                )
            )
            self.keyless.replace_partitions(
                snapshots.filter(col("asset_id").isNull() | col("sub_no").isNull())
            )
            self.records.merge(build_master_records(snapshots), merge_master_rows)
            self.merged.mark_done(snapshots)
        return pending_dates

    def read(self) -> DataFrame:
        """Read the master table. A record is ``active`` if it appears in the latest merged snapshot."""
        is_active = col("last_seen") == latest_snapshot_date(
            self.merged.read(), "snapshot_date"
        )
        return self.records.read().withColumn("active", is_active)
