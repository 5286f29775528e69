"""Persisted equipment counts (censuses) from the asset register and field inventory, and their comparison."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from siteledger.jobs.census import CensusStore
from siteledger.plans import census
from siteledger.queries import sql_parts as sql
from siteledger.session import resolve_output_dir
from siteledger.sources.tables import Tables
from siteledger.vocabulary import DEFAULT_REGION


def _build_book_census_sql(register: str) -> str:
    return f"""
    SELECT site, equipment, count(*) AS qty, snapshot_date
    FROM (SELECT *, {sql.extract_raw_label("asset_name")} AS equipment FROM {register}
          WHERE sub_no = '0' AND site LIKE '%NS%')
    WHERE equipment IS NOT NULL GROUP BY ALL
    """


BOOK_CENSUS_SQL = _build_book_census_sql(sql.LATEST_REGISTER)


def book_census(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = DEFAULT_REGION,
    output: str | None = None,
) -> DataFrame:
    """Count equipment per site and label in the latest register snapshot, and persist the census by snapshot date."""
    tables = Tables(spark, data_dir)
    store = CensusStore(spark, resolve_output_dir(spark, output), region)
    latest_dates = tables.dates("asset_register")[-1:]
    store.store_book(tables.newest("asset_register"), tables.catalog(), latest_dates)
    return store.book.read(latest_dates)


FIELD_CENSUS_SQL = f"""
SELECT site, unit_type, qty, {sql.extract_raw_label("unit_type")} AS equipment, snapshot_week
FROM (SELECT site, unit_type, snapshot_week, count(*) AS qty FROM {sql.RADIO}
      WHERE region_code = 'NS' AND unit_type IS NOT NULL GROUP BY ALL)
"""


def field_census(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = DEFAULT_REGION,
    output: str | None = None,
) -> DataFrame:
    """Count and label units per site and raw type in the latest radio export, and persist the census by week."""
    tables = Tables(spark, data_dir)
    store = CensusStore(spark, resolve_output_dir(spark, output), region)
    latest_weeks = tables.dates("radio_hw")[-1:]
    store.store_field(tables.newest("radio_hw"), tables.catalog(), latest_weeks)
    return store.field.read(latest_weeks)


COMPARE_CENSUS_SQL = f"""
SELECT site, equipment, unit_type, field.qty AS field_qty, book.qty AS book_qty
FROM ({FIELD_CENSUS_SQL}) field FULL JOIN ({BOOK_CENSUS_SQL}) book USING (site, equipment)
"""


def compare_census(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_date: date | None = None,
    snapshot_week: date | None = None,
    region: str = DEFAULT_REGION,
    output: str | None = None,
) -> DataFrame:
    """Full outer join the persisted book and field censuses on site and equipment.

    If ``snapshot_date`` or ``snapshot_week`` is given, its census must already exist in ``output``. If either
    is omitted, that census is first computed from the latest snapshot and persisted.
    """
    tables = Tables(spark, data_dir)
    store = CensusStore(spark, resolve_output_dir(spark, output), region)
    catalog = tables.catalog()
    book_dates = [snapshot_date]
    field_weeks = [snapshot_week]
    if snapshot_date is None:
        book_dates = tables.dates("asset_register")[-1:]
        store.store_book(tables.newest("asset_register"), catalog, book_dates)
    if snapshot_week is None:
        field_weeks = tables.dates("radio_hw")[-1:]
        store.store_field(tables.newest("radio_hw"), catalog, field_weeks)
    return census.compare_census(
        store.field.read(field_weeks), store.book.read(book_dates)
    )


BOOK_CENSUS_BACKFILL_SQL = f"SELECT snapshot_date, site, equipment, qty FROM ({_build_book_census_sql('asset_register')})"


def book_census_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = DEFAULT_REGION,
    output: str | None = None,
) -> DataFrame:
    """Backfill missing book censuses, processing historical snapshots first and then the latest one."""
    tables = Tables(spark, data_dir)
    store = CensusStore(spark, resolve_output_dir(spark, output), region)
    register_snapshots = tables.read("asset_register")
    catalog = tables.catalog()
    store.backfill_book(
        register_snapshots,
        catalog,
        before=max(tables.dates("asset_register"), default=date.min),
    )
    store.backfill_book(register_snapshots, catalog)
    return store.book.read().select("snapshot_date", "site", "equipment", "qty")
