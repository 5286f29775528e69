"""Bulk reading of zipped CSV exports into a single DataFrame."""

from __future__ import annotations

import csv
import io
import posixpath
from collections.abc import Iterator, Mapping
from functools import partial
from zipfile import ZipFile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from siteledger.sources.damage import InvalidFileError, reading
from siteledger.sources.files import (
    DecodeResult,
    FileRow,
    decode_files,
    cells_to_columns,
)

_CSV_FIELD_SIZE_LIMIT = 2**31 - 1


def read_archives(files: DataFrame, headers: Mapping[str, str]) -> DecodeResult:
    """Read each archive's CSV member, whose name is the archive name without ``.zip``.

    ``headers`` maps output column names to CSV headers. Empty fields become null, and ``record_no`` is 1-based.
    """
    decoded = decode_files(
        files, partial(_decode_archive_rows, titles=list(headers.values()))
    )
    records_df = decoded.rows.select(
        "file_path", col("row_no").alias("record_no"), *cells_to_columns(headers)
    )
    return decoded.with_rows(records_df)


def _decode_archive_rows(
    path: str, content: bytes, titles: list[str]
) -> Iterator[FileRow]:
    records = _iter_csv_records(content, posixpath.basename(path).removesuffix(".zip"))
    header = next(records, [])
    if missing := [title for title in titles if title not in header]:
        raise InvalidFileError("bad_header", f"the header lacks {missing}")
    column_indices = [header.index(title) for title in titles]
    for record_no, fields in enumerate(records, start=1):
        fields += [""] * (len(header) - len(fields))
        yield None, record_no, [fields[index] or None for index in column_indices]


def _iter_csv_records(content: bytes, member: str) -> Iterator[list[str]]:
    with reading():
        archive = ZipFile(io.BytesIO(content))
    if member not in archive.namelist():
        raise InvalidFileError("missing_member", f"there is no member {member!r}")
    csv.field_size_limit(_CSV_FIELD_SIZE_LIMIT)
    with reading(), io.TextIOWrapper(
        archive.open(member), encoding="utf-8-sig", newline=""
    ) as csv_file:
        yield from filter(None, csv.reader(csv_file))
