"""Persist censuses (equipment counts) of the ingested tables, partitioned by snapshot date or week."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siteledger import filesystem
from siteledger.operators.labelling import Catalog
from siteledger.operators.lists import values_to_df
from siteledger.operators.snapshots import dates
from siteledger.plans.census import book_census, compare_census, field_census
from siteledger.sinks.tables import ParquetTable
from siteledger.vocabulary import DEFAULT_REGION


def serialize_census_settings(catalog: Catalog, region: str) -> str:
    """Serialize the settings that, together with the input rows, determine a census."""
    return f"region {region!r} and catalog {catalog.digest}"


def require_same_settings(
    path: str, stored_settings: str, requested_settings: str
) -> None:
    """Raise ``ValueError`` if completed censuses used different settings, to avoid mixing them in one table."""
    if stored_settings and stored_settings != requested_settings:
        raise ValueError(
            f"{path} was counted with {stored_settings}, not with {requested_settings}; use a new output folder"
        )


class PartitionedCensusTable:
    """A census table partitioned by date, with a completion marker per date that records the settings used."""

    def __init__(self, spark: SparkSession, path: str, schema: str, date_column: str):
        self.spark, self.date_column = spark, date_column
        self.table = ParquetTable(
            spark,
            path,
            f"{schema}, {date_column} date",
            (date_column,),
            never_null="qty",
        )

    def replace(
        self, census_df: DataFrame, snapshot_dates: Sequence[date], settings: str
    ) -> None:
        """Overwrite the partitions for the given dates, clearing any for which ``census_df`` has no rows."""
        if not snapshot_dates:
            return
        self._record(snapshot_dates, "")
        partitions_df = values_to_df(
            self.spark, self.date_column, list(map(str, snapshot_dates)), "date"
        )
        self.table.replace_partitions(
            census_df.filter(col(self.date_column).isin(list(snapshot_dates))),
            also=partitions_df,
        )
        self._record(snapshot_dates, settings)

    def settings_of(self, day: date) -> str:
        """Return the settings used for the date's census, or an empty string if it is missing or incomplete."""
        return filesystem.read_text(self.spark, self._flag(day))

    def read(self, snapshot_dates: Sequence[date] | None = None) -> DataFrame:
        """Read the censuses for the given dates, which must all be complete, or the entire table by default."""
        if snapshot_dates is None:
            return self.table.read()
        if missing_dates := [
            str(day) for day in snapshot_dates if not self.settings_of(day)
        ]:
            raise LookupError(
                f"{self.table.path} has no complete census of {', '.join(missing_dates)}"
            )
        return self.table.read().filter(
            col(self.date_column).isin(list(snapshot_dates))
        )

    def _record(self, snapshot_dates: Sequence[date], settings: str) -> None:
        for day in snapshot_dates:
            filesystem.write_text(self.spark, self._flag(day), settings)

    def _flag(self, day: date) -> str:
        return f"{self.table.path}.complete/{day}"


class CensusStore:
    """Manage the book and field census tables for one region in an output directory."""

    def __init__(self, spark: SparkSession, output: str, region: str = DEFAULT_REGION):
        self.region = region
        self.book = PartitionedCensusTable(
            spark,
            f"{output}/book_census",
            "site string, equipment string, qty bigint",
            "snapshot_date",
        )
        self.field = PartitionedCensusTable(
            spark,
            f"{output}/field_census",
            "site string, unit_type string, qty bigint, equipment string",
            "snapshot_week",
        )

    def store_book(
        self, registers_df: DataFrame, catalog: Catalog, snapshot_dates: Sequence[date]
    ) -> None:
        """Overwrite the book census for the given snapshot dates, leaving other partitions unchanged."""
        self.book.replace(
            book_census(registers_df, catalog, self.region),
            snapshot_dates,
            serialize_census_settings(catalog, self.region),
        )

    def store_field(
        self, radio_hw_df: DataFrame, catalog: Catalog, weeks: Sequence[date]
    ) -> None:
        """Overwrite the field census for the given weeks, leaving other partitions unchanged."""
        self.field.replace(
            field_census(radio_hw_df, catalog, self.region),
            weeks,
            serialize_census_settings(catalog, self.region),
        )

    def backfill_book(
        self, registers_df: DataFrame, catalog: Catalog, before: date | None = None
    ) -> list[date]:
        """Backfill the book census for all missing or incomplete dates in one pass, and return those dates.

        Completed dates are never rewritten, so a region or catalog that differs from theirs raises ``ValueError``.
        """
        snapshot_dates = [
            day
            for day in dates(registers_df, "snapshot_date")
            if before is None or day < before
        ]
        settings_by_date = {day: self.book.settings_of(day) for day in snapshot_dates}
        for settings in set(settings_by_date.values()):
            require_same_settings(
                self.book.table.path,
                settings,
                serialize_census_settings(catalog, self.region),
            )
        missing_dates = [day for day in snapshot_dates if not settings_by_date[day]]
        self.store_book(registers_df, catalog, missing_dates)
        return missing_dates

    def compare(self, day: date, week: date) -> DataFrame:
        """Compare the stored book census for ``day`` with the stored field census for ``week``."""
        return compare_census(self.field.read([week]), self.book.read([day]))
