"""Ingest raw files into Parquet tables, so the output directory can serve as the data directory for other queries.

Snapshot dates vary by branch. Each snapshot table therefore has a file manifest alongside it, which
``Tables.newest`` uses to select the latest snapshot per branch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, struct, when

from siteledger.functions.times import iso_week_start
from siteledger.operators.rows import union_by_name
from siteledger.session import materialize, run_concurrently
from siteledger.sinks.tables import BucketedTable, CommitLog, ParquetTable, store
from siteledger.sources import drive
from siteledger.sources.files import DecodeResult, filter_by_paths
from siteledger.sources.tables import DATED_FILES_SCHEMA
from siteledger.vocabulary import REGISTER_KIND, STOCK_KIND

_DRIVE_FILES_SCHEMA = "file_path string, modified_at timestamp, status string, error string, row_count bigint, kind string"
_SNAPSHOT_TABLES = {
    "register": "asset_register",
    "stock": "warehouse_stock",
    "weekly": "radio_hw",
}
_PARTITION_COLUMNS = {
    "asset_register": ("snapshot_date",),
    "warehouse_stock": ("snapshot_date",),
    "radio_hw": ("export_year", "export_week"),
}


def _read_radio_table(files: DataFrame) -> dict[str, DecodeResult]:
    decoded = drive.read_radio_exports(files)
    week_start = iso_week_start(col("export_year"), col("export_week"))
    return {
        "radio_hw": decoded.with_rows(
            decoded.rows.withColumn("snapshot_week", week_start)
        )
    }


def _read_report_tables(files: DataFrame) -> dict[str, DecodeResult]:
    decoded = drive.read_reports(files)
    return dict(
        zip(
            ["install_rows", "removal_rows"],
            map(decoded.with_rows, drive.split_report_sheets(decoded)),
        )
    )


# Maps each file kind to a reader that returns its decoded data, keyed by target table.
_READERS: dict[str, Callable[[DataFrame], dict[str, DecodeResult]]] = {
    "register": lambda files: {
        "asset_register": drive.read_snapshots(files, REGISTER_KIND)
    },
    "stock": lambda files: {"warehouse_stock": drive.read_snapshots(files, STOCK_KIND)},
    "weekly": _read_radio_table,
    "transport": lambda files: {"transport_hw": drive.read_transport(files)},
    "returns": lambda files: {"returns_log": drive.read_returns(files)},
    "reports": _read_report_tables,
}


def land(files: DataFrame, kind: str, output: str) -> list[DataFrame]:
    """Ingest files of one kind, replacing rows previously loaded from them, and return that kind's full tables.

    Failed files are recorded in ``<table>_failures``.
    """
    tables = []
    for table_name, decoded in _READERS[kind](files).items():
        table, file_column = _get_landing_table(decoded.rows, output, table_name)
        upsert = partial(
            table.upsert,
            decoded.rows,
            keys=decoded.files.withColumnRenamed("file_path", file_column),
        )
        run_concurrently(
            files.sparkSession,
            upsert,
            partial(store, decoded.failures, output, f"{table_name}_failures"),
        )
        if kind in _SNAPSHOT_TABLES:
            _dated_files(files.sparkSession, output, kind).mark_done(
                drive.add_file_metadata(decoded.files)
            )
        tables.append(table.read())
    return tables


def sync(files: DataFrame, output: str) -> DataFrame:
    """Sync the landing tables to mirror the drive's current files, and record every file's status in ``drive_files``.

    A file is ``ignored`` if its kind is unknown, ``superseded`` if its branch has a newer one, and otherwise
    ``failed`` or ``landed``. Only current files that are new or whose modification time has changed are read.
    """
    spark = files.sparkSession
    status_table = ParquetTable(
        spark,
        f"{output}/drive_files",
        _DRIVE_FILES_SCHEMA,
        partition_by=("kind",),
        key=("file_path",),
    )
    status_table.recover()
    previous_status = materialize(status_table.read())
    listed = materialize(_with_known_status(files, previous_status))
    pending = listed.filter(col("status").isNull()).select(
        "file_path", "modified_at", "kind"
    )
    to_open = filter_by_paths(files, pending)
    results = run_concurrently(
        spark,
        *[partial(_sync_kind, to_open, listed, kind, output) for kind in _READERS],
    )
    status_table.upsert(
        union_by_name(
            listed.dropna(subset="status"),
            pending.join(union_by_name(*results), "file_path"),
        ),
        keys=previous_status,
    )
    return status_table.read()


def _with_known_status(files: DataFrame, previous_status: DataFrame) -> DataFrame:
    """Return every file with its ``status``, which is null if the file must be read to determine it."""
    file_metadata = drive.add_file_metadata(files.select("file_path", "modified_at"))
    # Files without a branch each get their own partition, so no partition exceeds one branch's snapshots of a kind.
    branch_window = Window.partitionBy("kind", coalesce("branch", "file_path"))
    with_latest = file_metadata.withColumn(
        "newest", F.max(struct("taken_on", "file_path")).over(branch_window)
    )
    skip_status = when(col("kind") == "other", "ignored").when(
        col("file_path") != col("newest.file_path"), "superseded"
    )
    processed = previous_status.filter(col("status").isin("landed", "failed")).drop(
        "kind"
    )
    return with_latest.join(
        processed, ["file_path", "modified_at"], "left"
    ).withColumns(
        {
            "status": coalesce(skip_status, "status"),
            "error": when(skip_status.isNull(), col("error")),
            "row_count": when(skip_status.isNull(), col("row_count")).otherwise(0),
        }
    )


def _sync_kind(
    to_open: DataFrame, listed: DataFrame, kind: str, output: str
) -> DataFrame:
    """Ingest one kind's new files, delete rows of files no longer ``landed``, and return the new files' statuses."""
    kind_files = listed.filter(col("kind") == kind)
    ingested_paths = []
    for table_name, decoded in _READERS[kind](to_open).items():
        table, file_column = _get_landing_table(decoded.rows, output, table_name)
        retained_files = kind_files.filter(col("status") == "landed").select(
            col("file_path").alias(file_column)
        )
        table.upsert(decoded.rows, keep=retained_files)
        ingested_paths.append(decoded.rows.select(col(file_column).alias("file_path")))
    if kind in _SNAPSHOT_TABLES:
        _dated_files(listed.sparkSession, output, kind).overwrite(
            kind_files.filter(~col("status").eqNullSafe("superseded"))
        )
    status = when(F.max("status") == "ok", "landed").otherwise("failed").alias("status")
    row_count = count_if(col("status").isNull()).alias("row_count")
    return (
        union_by_name(decoded.files, *ingested_paths)
        .groupBy("file_path")
        .agg(status, F.max("error").alias("error"), row_count)
    )


def _get_landing_table(
    df: DataFrame, output: str, table_name: str
) -> tuple[ParquetTable | BucketedTable, str]:
    """Return the landing table for ``df`` and the name of its first column, which identifies each row's source file."""
    spark = df.sparkSession
    file_column = df.columns[0]
    path = f"{output}/{table_name}.parquet"
    schema = df.schema.toNullable().toDDL()
    if table_name in _PARTITION_COLUMNS:
        return (
            ParquetTable(
                spark, path, schema, _PARTITION_COLUMNS[table_name], key=(file_column,)
            ),
            file_column,
        )
    return BucketedTable(spark, path, schema, [file_column]), file_column


def _dated_files(spark: SparkSession, output: str, kind: str) -> CommitLog:
    return CommitLog(
        spark, f"{output}/{_SNAPSHOT_TABLES[kind]}_files", DATED_FILES_SCHEMA
    )
