"""Folder listings as DataFrames of file paths, so that tasks open only the selected files.

Spark's built-in file source skips empty files and names that start with ``_`` or ``.``. Here an empty file is a
marker or an error to report, so folders are listed through Arrow filesystems: mounted, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from siteledger import filesystem
from siteledger.operators.lists import values_to_df
from siteledger.operators.rows import union_by_name
from siteledger.session import materialize, get_task_count

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively without opening them, returning ``file_path`` (relative to ``root``) and ``modified_at``.

    Folders at each level are listed in parallel. The listing is materialized, so all steps of a job see the same files.
    """
    root = _to_arrow_uri(spark, folder)
    return _files(union_by_name(*_levels(spark, root, "")), root)


def watch_folder(spark: SparkSession, folder: str, subfolder: str) -> DataFrame:
    """Stream the files of a subfolder. Each micro-batch lists it and emits the new or modified files.

    A streaming plan is fixed, so it has one listing pass per existing level and a final recursive pass for deeper ones.
    """
    root = _to_arrow_uri(spark, folder)
    trigger_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    entries_df = trigger_df.select(
        lit(subfolder).alias("file_path"),
        col("timestamp").alias("modified_at"),
        lit(True).alias("is_folder"),
    )
    for _ in _levels(spark, root, subfolder):
        entries_df = _expand_folders(entries_df, root).repartition(
            get_task_count(spark), "file_path"
        )
    entries_df = _expand_folders(entries_df, root, recursive=True)
    return _files(entries_df, root).dropDuplicates(["file_path", "modified_at"])


def read_file(root: str, file_path: str) -> bytes:
    """Read a file's content, or return empty bytes if it was removed after being listed."""
    fs, base_path = FileSystem.from_uri(root)
    try:
        with fs.open_input_file(posixpath.join(base_path, file_path)) as file:
            return file.read()
    except FileNotFoundError:
        return b""


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub("^s3[an]:", "s3:", filesystem.qualified_uri(spark, folder))


def _levels(spark: SparkSession, root: str, start_folder: str) -> Iterator[DataFrame]:
    """Yield the materialized entries of each level under ``start_folder``, repartitioning subfolders between passes."""
    folders_df = values_to_df(spark, "file_path", start_folder).withColumns(
        {"modified_at": lit(None).cast("timestamp"), "is_folder": lit(True)}
    )
    while True:
        level_df = materialize(_expand_folders(folders_df, root))
        yield level_df
        if level_df.filter("is_folder").isEmpty():
            return
        folders_df = level_df.filter("is_folder").repartition(
            get_task_count(spark), "file_path"
        )


def _expand_folders(
    entries_df: DataFrame, root: str, recursive: bool = False
) -> DataFrame:
    """Replace each folder entry with its children. Each task lists one folder at a time."""

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root)
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"])).cast(_ENTRY_SCHEMA)
            pending_folders = batch["file_path"].filter(batch["is_folder"]).to_pylist()
            while pending_folders:
                children = fs.get_file_info(
                    FileSelector(
                        posixpath.join(base_path, pending_folders.pop()),
                        allow_not_found=True,
                    )
                )
                paths = [posixpath.relpath(entry.path, base_path) for entry in children]
                is_folder = [entry.type == FileType.Directory for entry in children]
                yield pa.record_batch(
                    [paths, [entry.mtime for entry in children], is_folder],
                    _ENTRY_SCHEMA,
                )
                if recursive:
                    pending_folders += compress(paths, is_folder)

    return entries_df.mapInArrow(
        expand_partition, "file_path string, modified_at timestamp, is_folder boolean"
    )


def _files(entries_df: DataFrame, root: str) -> DataFrame:
    return entries_df.filter(~col("is_folder")).select(
        "file_path", "modified_at", lit(root).alias("root")
    )
