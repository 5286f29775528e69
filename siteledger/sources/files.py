"""Filtering of file DataFrames and distributed decoding of their contents.

A file DataFrame has ``file_path``, ``modified_at``, and either the file's ``content`` or the ``root`` folder that
contains it. Files are filtered by path and decoded in the task that reads them, so their content is not shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, inline, lit, pmod

from siteledger.operators.rows import union_by_name
from siteledger.session import materialize, get_task_count
from siteledger.sources.damage import InvalidFileError
from siteledger.sources.folders import read_file

# A decoded row: (sheet name, row number, selected cell values).
FileRow = tuple[str | None, int, list[str | None]]
Decoder = Callable[[str, bytes], Iterator[FileRow]]

_FILE = "file_path string, status string, error string"
_ROW = "sheet string, row_no bigint, cells array<string>"
_FILE_TYPES = {"file_path": pa.string(), "status": pa.string(), "error": pa.string()}
_ROW_TYPES = {
    "sheet": pa.string(),
    "row_no": pa.int64(),
    "cells": pa.list_(pa.string()),
}
_ROWS_PER_BATCH = 10_000
_FILES_PER_BATCH = 16
_ROWS_HELD = 200_000
_MOST_BROADCAST_PATHS = 2_000_000
_MOST_TASKS_PER_SPLIT = 8


class DecodeResult(NamedTuple):
    """The ``rows`` decoded from valid files, plus the ``status`` and any ``error`` for all ``files``."""

    rows: DataFrame
    files: DataFrame

    @classmethod
    def of_records(cls, records: DataFrame) -> DecodeResult:
        """Build a result from the per-file records returned by ``decode_file_stream``."""
        return cls(records.select("file_path", inline("rows")), records.drop("rows"))

    @property
    def sound_files(self) -> DataFrame:
        """The files that were decoded successfully."""
        return self.files.filter(col("status") == "ok")

    @property
    def failures(self) -> DataFrame:
        """The files that failed to decode, with their errors. Failures are rare, so rebalance into fewer partitions."""
        return self.files.filter(col("status") != "ok").hint("rebalance")

    def with_rows(self, rows: DataFrame) -> DecodeResult:
        """Return a copy with ``rows`` replaced and the same file statuses."""
        return DecodeResult(rows, self.files)

    def require_sound(self) -> None:
        """Raise ``InvalidFileError`` for the first invalid file, if there is one."""
        failure = self.failures.orderBy("file_path").first()
        if failure:
            raise InvalidFileError(
                failure.status,
                f"{failure.file_path} is not sound ({failure.status}): {failure.error}",
            )


def filter_by_folder(files: DataFrame, folder: str) -> DataFrame:
    """Return the files under a top-level folder of the drive."""
    return files.filter(col("file_path").startswith(f"{folder}/"))


def filter_by_paths(files: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the files whose ``file_path`` is in ``selected_df``. The paths are broadcast unless there are millions."""
    paths_df = materialize(selected_df.select("file_path"))
    return files.join(
        broadcast(paths_df) if paths_df.count() <= _MOST_BROADCAST_PATHS else paths_df,
        "file_path",
        "semi",
    )


def with_content(files: DataFrame) -> DataFrame:
    """Load each file's ``content`` if not already present, for formats that Spark parses natively."""
    if "content" in files.columns:
        return files

    def load_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                contents = pa.array(
                    [content for _, content in _iter_file_contents([chunk])],
                    pa.binary(),
                )
                yield chunk.select(["file_path", "modified_at"]).append_column(
                    "content", contents
                )

    return _repartition_for_decoding(files).mapInArrow(
        load_contents, "file_path string, modified_at timestamp, content binary"
    )


def decode_files(files: DataFrame, decoder: Decoder) -> DecodeResult:
    """Decode each file once, in parallel, into rows of ``file_path``, ``sheet``, ``row_no`` and ``cells``.

    Decoding is all-or-nothing per file: an invalid file produces no rows.
    """

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for path, status, error, rows in _decode_batches(batches, decoder):
            yield path, status, error, None, None, None
            yield from ((path, None, None, *row) for row in rows)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            iter_records(batches), _FILE_TYPES | _ROW_TYPES, _ROWS_PER_BATCH
        )

    decoded_df = materialize(
        _repartition_for_decoding(_select_source_columns(files)).mapInArrow(
            decode_partition, f"{_FILE}, {_ROW}"
        )
    )
    return DecodeResult(
        rows=decoded_df.filter(col("status").isNull()).drop("status", "error"),
        files=decoded_df.dropna(subset="status").select(*_FILE_TYPES),
    )


def decode_file_stream(files: DataFrame, decoder: Decoder) -> DataFrame:
    """Decode a stream of files into one record per file, so downstream steps can keep or drop whole files."""
    column_types = _FILE_TYPES | {"rows": pa.list_(pa.struct(_ROW_TYPES))}

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                (*file_fields, list(rows))
                for *file_fields, rows in _decode_batches(batches, decoder)
            ),
            column_types,
            _FILES_PER_BATCH,
        )

    return _select_source_columns(files).mapInArrow(
        decode_partition, f"{_FILE}, rows array<struct<{_ROW}>>"
    )


def cells_to_columns(names: Iterable[str]) -> list[Column]:
    """Expand the ``cells`` array into named columns. Out-of-range positions are null."""
    return [get("cells", position).alias(name) for position, name in enumerate(names)]


def _select_source_columns(files: DataFrame) -> DataFrame:
    return files.select(
        "file_path", "content" if "content" in files.columns else "root"
    )


def _repartition_for_decoding(files: DataFrame) -> DataFrame:
    """Distribute files across all cores, since decoding is far more expensive than reading.

    File listings are repartitioned by path. A DataFrame with content is not shuffled: if it has fewer input
    splits than there are cores, several tasks read each split and each keeps one hash shard of its files.
    """
    spark = files.sparkSession
    if "content" not in files.columns:
        return files.repartition(get_task_count(spark), "file_path")
    cores_per_split = spark.sparkContext.defaultParallelism // max(
        files.rdd.getNumPartitions(), 1
    )
    num_shards = min(max(cores_per_split, 1), _MOST_TASKS_PER_SPLIT)
    shard_col = pmod(F.hash("file_path"), lit(num_shards))
    return union_by_name(
        *[files.filter(shard_col == shard_id) for shard_id in range(num_shards)]
    )


def _iter_file_contents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        has_content = "content" in batch.column_names
        for path, source in zip(
            batch["file_path"].to_pylist(), batch["content" if has_content else "root"]
        ):
            if not source.is_valid:
                yield path, b""
            else:
                yield path, (
                    source.as_py() if has_content else read_file(source.as_py(), path)
                )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], decoder: Decoder
) -> Iterator[tuple]:
    for path, content in _iter_file_contents(batches):
        try:
            yield path, "ok", None, _read_validated_rows(lambda: decoder(path, content))
        except InvalidFileError as error:
            yield path, error.status, str(error), []


def _read_validated_rows(
    read_rows: Callable[[], Iterator[FileRow]],
) -> Iterable[FileRow]:
    """Validate a file by reading it fully, then return its rows. Files too large to buffer are re-read lazily."""
    rows = read_rows()
    buffered_rows = list(islice(rows, _ROWS_HELD))
    if len(buffered_rows) < _ROWS_HELD:
        return buffered_rows
    deque(rows, maxlen=0)
    return read_rows()


def _to_record_batches(
    records: Iterator[tuple], column_types: dict[str, pa.DataType], size: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(records, size)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), column_types.values())),
            names=list(column_types),
        )
