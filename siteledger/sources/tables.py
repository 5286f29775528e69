"""Source tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from siteledger import filesystem
from siteledger.functions.times import iso_week_start
from siteledger.operators.joins import lookup_join
from siteledger.operators.labelling import Catalog
from siteledger.operators.snapshots import dates
from siteledger.session import get_micro_batch_bytes
from siteledger.sources.files import filter_by_folder
from siteledger.sources.folders import list_folder, watch_folder

SCHEMAS = {
    "asset_register": (
        "asset_id string, sub_no string, asset_name string, batch string, site string, snapshot_date date"
    ),
    "warehouse_stock": (
        "warehouse string, material_name string, batch string, qty string, wbs string, snapshot_date date"
    ),
    "radio_hw": "region_code string, site string, unit_type string, snapshot_week date",
    "transport_hw": "site string, chassis_type string, board_type string",
    "returns_log": (
        "asset_id string, asset_name string, site string, destination string, contractor_code string, "
        "qty bigint, remark string, request_no string"
    ),
    "install_rows": (
        "source_file string, row_no bigint, material_name string, work_type string, site string, qty string, "
        "material_state string"
    ),
    "removal_rows": (
        "source_file string, row_no bigint, asset_id string, asset_name string, origin string, destination string"
    ),
    "movement_requests": "request_id bigint, posted_at timestamp, base_file string, body string",
    "share_files": "file_path string, modified_at timestamp, content binary",
    "match_rules": "rule_ord bigint, rule_name string, field_pattern string, book_pattern string",
    "equipment_catalog": "term_ord bigint, term string",
}

SNAPSHOT_COLUMNS = {
    "asset_register": "snapshot_date",
    "warehouse_stock": "snapshot_date",
    "radio_hw": "snapshot_week",
}
# Snapshot tables ingested from the shared drive have a file manifest stored next to them as ``<name>_files``.
DATED_FILES_SCHEMA = "file_path string, branch string, taken_on date"


@dataclass(frozen=True)
class Tables:
    """Reader for a data directory that stores each table as the Parquet file or directory ``<name>.parquet``."""

    spark: SparkSession
    folder: str
    _calendars: dict[str, list[date]] = field(
        default_factory=dict, compare=False, repr=False
    )

    def read(self, name: str) -> DataFrame:
        """Read the full table with exactly the declared columns, regardless of how it is partitioned."""
        schema = StructType.fromDDL(SCHEMAS[name])
        return (
            self.spark.read.schema(schema)
            .parquet(self._path(name))
            .select(schema.names)
        )

    def newest(self, name: str) -> DataFrame:
        """Read the latest asset register, stock or radio hardware snapshot, pruning older ones from the scan.

        For a table ingested from the shared drive, read each branch's latest file and assign all rows the latest date.
        """
        date_column = SNAPSHOT_COLUMNS[name]
        latest_date = lit(max(self.dates(name), default=None)).cast("date")
        if (manifest_df := self._dated_files(name)) is None:
            return self.read(name).filter(col(date_column) == latest_date)
        return self._newest_of_branches(name, manifest_df).withColumn(
            date_column, latest_date
        )

    def dates(self, name: str) -> list[date]:
        """Return the snapshot dates, oldest first, from the manifest or partitions, falling back to a table scan."""
        if name not in self._calendars:
            self._calendars[name] = self._calendar(name)
        return self._calendars[name]

    def catalog(self) -> Catalog:
        """Load the equipment catalog used to label text columns."""
        return Catalog(self.read("equipment_catalog"))

    def files(self) -> DataFrame:
        """Return the shared drive's files from ``drive/`` if it exists, otherwise from the ``share_files`` table."""
        drive_path = self._raw_drive()
        return (
            list_folder(self.spark, drive_path)
            if drive_path
            else self.read("share_files")
        )

    def arriving_files(self, folder: str) -> DataFrame:
        """Stream the files in one top-level folder of the shared drive."""
        drive_path = self._raw_drive()
        return (
            watch_folder(self.spark, drive_path, folder)
            if drive_path
            else filter_by_folder(self.stream("share_files"), folder)
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a streaming file source."""
        path = self._path(name)
        if not filesystem.is_folder(self.spark, path):
            if not filesystem.exists(self.spark, path):
                raise FileNotFoundError(path)
            # The file source requires a directory or a glob, so express a single file as a glob.
            path = f"{self.folder}/{{{name}}}.parquet"
        # Copied files may keep their original modification time, and the default maxFileAge skips files over a week old.
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=get_micro_batch_bytes(self.spark), maxFileAge="36500d"
        )
        return reader.schema(SCHEMAS[name]).parquet(path)

    def _calendar(self, name: str) -> list[date]:
        if (manifest_df := self._dated_files(name)) is not None:
            return dates(manifest_df, "taken_on")
        partition_values = filesystem.list_partition_values(
            self.spark, self._path(name), SNAPSHOT_COLUMNS[name]
        )
        return sorted(map(date.fromisoformat, partition_values)) or dates(
            self.read(name), SNAPSHOT_COLUMNS[name]
        )

    def _dated_files(self, name: str) -> DataFrame | None:
        path = f"{self.folder}/{name}_files"
        return (
            self.spark.read.schema(DATED_FILES_SCHEMA).parquet(path)
            if filesystem.exists(self.spark, path)
            else None
        )

    def _newest_of_branches(self, name: str, manifest_df: DataFrame) -> DataFrame:
        latest_files_df = (
            manifest_df.groupBy("branch")
            .agg(F.max(struct("taken_on", "file_path")).alias("file"))
            .select("file.*")
        )
        schema = f"{SCHEMAS[name]}, file_path string"
        snapshot_date = col(SNAPSHOT_COLUMNS[name])
        if name == "radio_hw":
            # Ingested exports are partitioned by year and week, so filter on those to enable partition pruning.
            schema += ", export_year int, export_week int"
            snapshot_date = iso_week_start(col("export_year"), col("export_week"))
        df = (
            self.spark.read.schema(schema)
            .parquet(self._path(name))
            .filter(snapshot_date.isin(dates(latest_files_df, "taken_on")))
        )
        return lookup_join(df, latest_files_df, ["file_path"], "semi").select(
            StructType.fromDDL(SCHEMAS[name]).names
        )

    def _raw_drive(self) -> str | None:
        drive_path = f"{self.folder}/drive"
        return drive_path if filesystem.is_folder(self.spark, drive_path) else None

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
