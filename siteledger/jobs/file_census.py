"""Incrementally compute and persist censuses of raw files. Each file is processed once; failed files stay pending."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, md5, unix_micros

from siteledger import filesystem
from siteledger.functions.file_names import parse_archive_name
from siteledger.jobs.census import serialize_census_settings, require_same_settings
from siteledger.operators.joins import lookup_join
from siteledger.operators.labelling import Catalog
from siteledger.plans.census import book_census, compare_census, field_census
from siteledger.session import materialize, run_concurrently
from siteledger.sinks.tables import CommitLog, ParquetTable, store
from siteledger.sources import drive
from siteledger.sources.files import DecodeResult, filter_by_paths
from siteledger.vocabulary import DEFAULT_REGION, REGISTER_KIND

_REGISTER_CENSUS_SCHEMA = "file_path string, site string, equipment string, qty bigint, version string, snapshot_date date"
_FIELD_CENSUS_SCHEMA = (
    "file_path string, site string, unit_type string, qty bigint, equipment string"
)
_EXPORT_CENSUS_SCHEMA = (
    f"{_FIELD_CENSUS_SCHEMA}, version string, export_year int, export_week int"
)
_ARCHIVE_CENSUS_SCHEMA = f"{_FIELD_CENSUS_SCHEMA}, stem string"


def count_pending_archives(
    files_df: DataFrame, catalog: Catalog, output: str, region: str = DEFAULT_REGION
) -> None:
    """Write a census, partitioned by stem, for each weekly archive not yet processed in ``output`` or on the drive.

    Archives are never reprocessed, so a region or catalog that differs from earlier runs raises ``ValueError``.
    """
    spark = files_df.sparkSession
    settings = serialize_census_settings(catalog, region)
    settings_path = f"{output}/archive_census.settings"
    require_same_settings(output, filesystem.read_text(spark, settings_path), settings)
    filesystem.write_text(spark, settings_path, settings)

    def write_census(df: DataFrame) -> None:
        census_df = field_census(df, catalog, region, per=["file_path"])
        _archive_census_table(spark, output).replace_partitions(
            census_df.withColumn("stem", parse_archive_name()["stem"])
        )

    pending_df = (
        drive.find_weekly_archives(files_df)
        .join(drive.get_processed_stems(files_df), "stem", "anti")
        .select("file_path")
    )
    _process_pending_units(
        files_df, pending_df, drive.read_radio_exports, write_census, output, "archives"
    )


def read_archive_censuses(spark: SparkSession, output: str) -> DataFrame:
    """Read all censuses written by ``count_pending_archives``."""
    return _archive_census_table(spark, output).read().drop("stem")


def compare_latest_files(
    files_df: DataFrame, catalog: Catalog, output: str, region: str = DEFAULT_REGION
) -> DataFrame:
    """Compare the stored censuses of each branch's latest register and latest archive, computing any that are missing.

    Each census is keyed by a ``version`` hash of the file path, modification time, region and catalog, so stored
    results are reused only while all of these are unchanged.
    """
    spark = files_df.sparkSession
    version_key = concat_ws(
        "\n",
        "file_path",
        unix_micros("modified_at"),
        lit(serialize_census_settings(catalog, region)),
    )
    versions_df = files_df.select("file_path", md5(version_key).alias("version"))

    def get_or_compute_census(
        name: str,
        schema: str,
        partition_cols: list[str],
        latest_df: DataFrame,
        read_fn: Callable,
        census_fn: Callable,
    ):
        table = ParquetTable(
            spark,
            f"{output}/{name}_census",
            schema,
            tuple(partition_cols),
            key=("version",),
        )
        table.recover()
        latest_versions_df = materialize(versions_df.join(latest_df, "file_path"))
        work_units_df = latest_versions_df.select(versions_df.columns)

        def upsert_census(df: DataFrame) -> None:
            table.upsert(
                lookup_join(
                    census_fn(df, catalog, region, per=["file_path", *partition_cols]),
                    work_units_df,
                    ["file_path"],
                )
            )

        _process_pending_units(
            files_df, work_units_df, read_fn, upsert_census, output, f"{name}s"
        )
        return table.read().join(
            latest_versions_df, [*partition_cols, "version"], "semi"
        )

    export_args = (
        ["export_year", "export_week"],
        drive.get_latest_archives(files_df),
        drive.read_radio_exports,
    )
    latest_registers_df = drive.get_latest_snapshots(files_df, REGISTER_KIND)
    register_args = (
        ["snapshot_date"],
        latest_registers_df,
        partial(drive.read_snapshots, kind=REGISTER_KIND),
    )
    field_task = partial(
        get_or_compute_census,
        "export",
        _EXPORT_CENSUS_SCHEMA,
        *export_args,
        field_census,
    )
    book_task = partial(
        get_or_compute_census,
        "register",
        _REGISTER_CENSUS_SCHEMA,
        *register_args,
        book_census,
    )
    return compare_census(*run_concurrently(spark, field_task, book_task))


def _process_pending_units(
    files_df: DataFrame,
    work_units_df: DataFrame,
    read_fn: Callable[[DataFrame], DecodeResult],
    write_fn: Callable[[DataFrame], None],
    output: str,
    kind: str,
) -> None:
    """Process the work units not yet in the ``finished_<kind>`` commit log, recording failures in ``failed_<kind>``."""
    commit_log = CommitLog(
        files_df.sparkSession,
        f"{output}/finished_{kind}",
        work_units_df.schema.toNullable().toDDL(),
    )
    decoded = read_fn(filter_by_paths(files_df, commit_log.pending(work_units_df)))
    store(decoded.failures, output, f"failed_{kind}")
    if not decoded.sound_files.isEmpty():
        write_fn(decoded.rows)
        commit_log.mark_done(
            work_units_df.join(decoded.sound_files, "file_path", "semi")
        )


def _archive_census_table(spark: SparkSession, output: str) -> ParquetTable:
    return ParquetTable(
        spark,
        f"{output}/archive_census",
        _ARCHIVE_CENSUS_SCHEMA,
        ("stem",),
        small_partitions=True,
    )
