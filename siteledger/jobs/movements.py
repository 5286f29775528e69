"""Validate movement requests and save a report for each.

All tables are partitioned by the request's posting date, so a run over recent requests rewrites only recent
partitions, regardless of request IDs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from siteledger.functions.times import utc_date
from siteledger.operators.rows import union_by_name
from siteledger.plans.movements import movement_reports, build_template_reports
from siteledger.plans.reports import CELL_COLUMNS
from siteledger.session import materialize, run_concurrently
from siteledger.sinks.tables import ParquetTable
from siteledger.sources.requests import (
    check_requests,
    read_posted_requests,
    rejected_requests,
)
from siteledger.sources.tables import SCHEMAS
from siteledger.vocabulary import INSTALL_SHEET, REMOVAL_SHEET

SHEET_TABLES = {INSTALL_SHEET: "install_lines", REMOVAL_SHEET: "removal_lines"}
CELL_SCHEMA = ", ".join(f"{cell} string" for cell in CELL_COLUMNS)
REJECTED_SCHEMA = f"{SCHEMAS['movement_requests']}, status string"


@dataclass(frozen=True)
class _ReportTables:
    """A quarantine table and one table per sheet. ``key`` names the column that identifies each row's request."""

    key: str
    quarantine: str
    rejected_schema: str
    line_schema: str

    def set_aside(self, validated: DataFrame, output: str) -> None:
        self._replace(
            f"{output}/{self.quarantine}",
            self.rejected_schema,
            rejected_requests(validated),
            validated,
        )

    def save(self, validated: DataFrame, lines: DataFrame, output: str) -> None:
        """Upsert each request's report lines or quarantine record, replacing all of its previous output."""
        lines = materialize(lines)
        sheet_writers = [
            partial(
                self._replace,
                f"{output}/{table_name}",
                self.line_schema,
                lines.filter(col("sheet") == sheet),
                validated,
            )
            for sheet, table_name in SHEET_TABLES.items()
        ]
        run_concurrently(
            lines.sparkSession,
            partial(self.set_aside, validated, output),
            *sheet_writers,
        )

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        sheets = [
            self._table(spark, f"{output}/{table_name}", self.line_schema).read()
            for table_name in SHEET_TABLES.values()
        ]
        return union_by_name(*sheets).drop("posted_on")

    def _table(self, spark: SparkSession, path: str, schema: str) -> ParquetTable:
        return ParquetTable(
            spark,
            path,
            f"{schema}, posted_on date",
            partition_by=("posted_on",),
            key=(self.key,),
        )

    def _replace(
        self, path: str, schema: str, updates: DataFrame, requests: DataFrame
    ) -> None:
        updates, requests = (
            df.withColumnRenamed("request_id", self.key) for df in (updates, requests)
        )
        with_posted_date = updates.withColumn("posted_on", utc_date("posted_at"))
        self._table(updates.sparkSession, path, schema).upsert(
            with_posted_date, keys=requests
        )


_REQUEST_REPORT_TABLES = _ReportTables(
    key="request_id",
    quarantine="rejected_requests",
    rejected_schema=REJECTED_SCHEMA,
    line_schema=f"request_id bigint, sheet string, line_no bigint, is_new boolean, {CELL_SCHEMA}",
)
_FILE_REPORT_TABLES = _ReportTables(
    key="file_name",
    quarantine="rejected_files",
    rejected_schema="file_name string, body string, status string",
    line_schema=f"file_name string, sheet string, row_no bigint, {CELL_SCHEMA}",
)


def accept_requests(requests: DataFrame, output: str) -> DataFrame:
    """Validate distinct requests, quarantine invalid ones in ``rejected_requests``, and return all with a status."""
    validated = _validate_requests(requests.distinct())
    _REQUEST_REPORT_TABLES.set_aside(validated, output)
    return validated


def save_reports(
    requests: DataFrame, install_rows: DataFrame, removal_rows: DataFrame, output: str
) -> DataFrame:
    """Upsert the report for each valid request and return the lines of all saved reports."""
    validated = _validate_requests(requests.distinct())
    _REQUEST_REPORT_TABLES.save(
        validated, movement_reports(validated, install_rows, removal_rows), output
    )
    return _REQUEST_REPORT_TABLES.read(requests.sparkSession, output)


def save_posted_reports(files: DataFrame, output: str) -> DataFrame:
    """Like ``save_reports``, but for files containing one JSON body each, using the empty report template.

    Invalid files are quarantined in ``rejected_files``.
    """
    validated = _validate_requests(read_posted_requests(files))
    _FILE_REPORT_TABLES.save(validated, build_template_reports(validated), output)
    return _FILE_REPORT_TABLES.read(files.sparkSession, output)


def _validate_requests(requests: DataFrame) -> DataFrame:
    return materialize(
        check_requests(requests).withColumn(
            "body", when(col("status") != "ok", col("body"))
        )
    )
