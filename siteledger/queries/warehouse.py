"""Unit-level warehouse stock queries and checks against the asset register and crew reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.plans import warehouse as plans
from siteledger.plans.reports import filter_site_bound_removals
from siteledger.queries import sql_parts as sql
from siteledger.session import resolve_output_dir
from siteledger.sinks.records import publish_json
from siteledger.sinks.tables import store
from siteledger.sources.tables import Tables
from siteledger.vocabulary import CENTRAL_WAREHOUSE, DEFAULT_REGION

_STOCK_AND_ASSETS_CTES = f"""
stock AS (
    FROM (SELECT warehouse, material_name, batch, wbs, {sql.UNITS_EXPR} AS units FROM {sql.LATEST_STOCK})
    WHERE warehouse IS NOT NULL AND material_name IS NOT NULL AND units > 0
),
assets AS (
    SELECT site AS warehouse, batch, asset_id, asset_name, site FROM {sql.LATEST_REGISTER}
    WHERE sub_no = '0' AND asset_name IS NOT NULL
),
units AS (SELECT *, unnest(range(units)) AS copy FROM stock)"""

WAREHOUSE_UNITS_SQL = f"""
WITH {_STOCK_AND_ASSETS_CTES}
SELECT warehouse, material_name, coalesce(batch, 'ТМЦ') AS batch, 1::BIGINT AS qty, coalesce(wbs, 'ТМЦ') AS wbs,
       coalesce(asset_id, 'ТМЦ') AS asset_id, coalesce(asset_name, 'ТМЦ') AS asset_name, coalesce(site, 'ТМЦ') AS site
FROM units LEFT JOIN assets USING (warehouse, batch)
"""


def warehouse_units(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Explode the stock of one or all warehouses into units, and join each to the assets booked on its batch.

    Rows whose quantity is not a positive integer are quarantined in ``rejected_stock``.
    """
    tables = Tables(spark, data_dir)
    stock = tables.newest("warehouse_stock")
    store(
        plans.find_quantity_rejects(stock, warehouse),
        resolve_output_dir(spark, output),
        "rejected_stock",
    )
    return plans.explode_warehouse_units(
        stock, tables.newest("asset_register"), warehouse
    )


WAREHOUSE_LOOKUP_JSON_SQL = f"""
{WAREHOUSE_UNITS_SQL} WHERE warehouse = 'KZ01' AND regexp_matches(material_name, 'батарея|модуль', 'i')
"""


def warehouse_lookup_json(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str = CENTRAL_WAREHOUSE,
    pattern: str = "батарея|модуль",
    output: str | None = None,
) -> DataFrame:
    """Search a warehouse for materials matching a regular expression and publish their units as JSON records."""
    tables = Tables(spark, data_dir)
    units = plans.explode_warehouse_units(
        tables.newest("warehouse_stock"),
        tables.newest("asset_register"),
        warehouse,
        pattern,
    )
    return publish_json(units, resolve_output_dir(spark, output), "warehouse_lookup")


STOCK_MOVEMENTS_SQL = f"""
SELECT unit.*, source_file, row_no, move.asset_name AS removal_name, origin, destination
FROM ({WAREHOUSE_UNITS_SQL}) unit
LEFT JOIN (FROM removal_rows WHERE origin <> 'null' AND destination ILIKE '%NS%' AND asset_id <> 'ТМЦ') move
    ON unit.asset_id = move.asset_id
"""


def stock_movements(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    region: str = DEFAULT_REGION,
    match_materials: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Left join warehouse units to reported moves to show which were already sent to a site, and write the result."""
    tables = Tables(spark, data_dir)
    removals = filter_site_bound_removals(tables.read("removal_rows"), region)
    stock = tables.newest("warehouse_stock")
    register = tables.newest("asset_register")
    movements = plans.stock_movements(
        stock, register, removals, warehouse, match_materials=match_materials
    )
    return store(movements, resolve_output_dir(spark, output), "stock_movements")


def warehouse_units_paired(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Pair each warehouse unit with at most one asset from its batch, so join fan-out cannot inflate unit counts."""
    tables = Tables(spark, data_dir)
    return plans.pair_units_with_assets(
        tables.newest("warehouse_stock"), tables.newest("asset_register"), warehouse
    )


STOCK_QUANTITY_REJECTS_SQL = r"""
FROM (
    SELECT snapshot_date, warehouse, material_name, batch, qty, wbs, CASE
        WHEN coalesce(qty, '') = '' THEN 'missing'
        WHEN NOT regexp_full_match(qty, '-?[0-9]+(\.[0-9]+)?') THEN 'not_a_number'
        WHEN regexp_full_match(qty, '-.*|[0.]+') THEN 'not_positive'
        WHEN regexp_matches(qty, '\..*[1-9]') THEN 'fractional' END AS reason
    FROM warehouse_stock
) WHERE reason IS NOT NULL
"""


def stock_quantity_rejects(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine stock rows from all snapshots whose quantity is not a positive integer, with a rejection reason."""
    rejects = plans.find_quantity_rejects(
        Tables(spark, data_dir).read("warehouse_stock")
    )
    rejects = rejects.select(
        "snapshot_date", "warehouse", "material_name", "batch", "qty", "wbs", "reason"
    )
    return store(rejects, resolve_output_dir(spark, output), "rejected_stock")


BATCH_BALANCE_SQL = f"""
WITH {_STOCK_AND_ASSETS_CTES}
SELECT warehouse, batch, coalesce(q, 0) AS stock_units, coalesce(m, 0) AS asset_rows,
       CASE WHEN m IS NULL THEN 'material' WHEN q IS NULL THEN 'not_in_stock' WHEN q = m THEN 'balanced'
            WHEN q > m THEN 'more_stock' ELSE 'more_assets' END AS status
FROM (SELECT warehouse, batch, sum(units)::BIGINT AS q FROM stock GROUP BY ALL)
FULL JOIN (SELECT warehouse, batch, count(*) AS m FROM assets GROUP BY ALL) USING (warehouse, batch)
WHERE batch IS NOT NULL AND warehouse IN (SELECT warehouse FROM stock)
"""


def batch_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stock units with booked assets for each warehouse and batch."""
    tables = Tables(spark, data_dir)
    return plans.batch_balance(
        tables.newest("warehouse_stock"), tables.newest("asset_register")
    )
