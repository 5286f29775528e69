"""Change tracking across snapshots of the asset register, field inventory and warehouse stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.jobs.master import MasterRegister
from siteledger.plans import history
from siteledger.queries import sql_parts as sql
from siteledger.session import resolve_output_dir
from siteledger.sources.tables import Tables

REGISTER_UPSERT_SQL = """
SELECT asset_id, sub_no, asset_name, batch, site, min(snapshot_date) OVER (PARTITION BY asset_id, sub_no) AS first_seen,
       snapshot_date AS last_seen, snapshot_date = (SELECT max(snapshot_date) FROM asset_register) AS active
FROM asset_register WHERE asset_id IS NOT NULL AND sub_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY asset_id, sub_no
    ORDER BY snapshot_date DESC, site DESC NULLS LAST, asset_name DESC NULLS LAST, batch DESC NULLS LAST
) = 1
"""


def register_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert unprocessed register snapshots into the master table, keeping one row per (asset_id, sub_no)."""
    master = MasterRegister(spark, resolve_output_dir(spark, output))
    master.merge_new(Tables(spark, data_dir).read("asset_register"))
    return master.read()


REGISTER_CHANGES_SQL = """
SELECT *, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'recounted' END AS change
FROM (
    SELECT asset_id, sub_no, asset_name, batch, site,
           count(*) FILTER (age = 2) AS old_rows, count(*) FILTER (age = 1) AS new_rows
    FROM (SELECT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS age FROM asset_register) GROUP BY ALL
) WHERE old_rows <> new_rows
"""


def register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diff between the two latest register snapshots."""
    return history.register_changes(Tables(spark, data_dir).read("asset_register"))


ASSET_LOCATION_HISTORY_SQL = """
WITH calendar AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous FROM asset_register GROUP BY 1
),
places AS (
    SELECT asset_id, snapshot_date, min(site) AS site FROM asset_register
    WHERE sub_no = '0' AND asset_id IS NOT NULL AND site IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT now.*, max(CASE WHEN before.site IS DISTINCT FROM now.site THEN now.snapshot_date END)
                  OVER (PARTITION BY now.asset_id ORDER BY now.snapshot_date) AS valid_from
    FROM places now JOIN calendar USING (snapshot_date)
    LEFT JOIN places before ON before.asset_id = now.asset_id AND before.snapshot_date = previous
)
SELECT asset_id, site, valid_from,
       (SELECT min(snapshot_date) FROM calendar WHERE snapshot_date > last_date) AS valid_to, snapshots
FROM (SELECT asset_id, site, valid_from, max(snapshot_date) AS last_date, count(*) AS snapshots
      FROM marked GROUP BY ALL)
"""


def asset_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each asset's location from the register snapshots."""
    return history.build_location_history(
        Tables(spark, data_dir).read("asset_register")
    )


RADIO_WEEKLY_CHANGES_SQL = f"""
WITH calendar AS (
    SELECT snapshot_week, lag(snapshot_week) OVER (ORDER BY snapshot_week) AS previous_week FROM radio_hw GROUP BY 1
),
units AS (SELECT snapshot_week AS week, site, {sql.label("unit_type")} AS equipment FROM radio_hw),
sides AS (FROM calendar JOIN units ON week IN (snapshot_week, previous_week))
SELECT snapshot_week, previous_week, site, equipment,
       count(*) FILTER (week = previous_week) AS old_qty, count(*) FILTER (week = snapshot_week) AS new_qty
FROM sides SEMI JOIN (SELECT snapshot_week, site FROM sides GROUP BY ALL HAVING count(DISTINCT week) = 2)
    USING (snapshot_week, site)
WHERE equipment IS NOT NULL GROUP BY ALL HAVING old_qty <> new_qty
"""


def radio_weekly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes in unit count per site and model between consecutive weekly exports."""
    tables = Tables(spark, data_dir)
    return history.compute_radio_weekly_changes(
        tables.read("radio_hw"), tables.catalog()
    )


IDLE_STOCK_SQL = f"""
WITH calendar AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date DESC) AS age FROM warehouse_stock GROUP BY 1
),
totals AS (
    SELECT warehouse, batch, snapshot_date, coalesce(sum({sql.AMOUNT_EXPR}), 0)::DECIMAL(28, 3) AS on_hand
    FROM warehouse_stock WHERE warehouse IS NOT NULL AND batch IS NOT NULL GROUP BY ALL
),
unbroken AS (
    FROM totals JOIN calendar USING (snapshot_date)
    QUALIFY age = row_number() OVER (PARTITION BY warehouse, batch, on_hand ORDER BY age)
)
SELECT warehouse, batch, on_hand, min(snapshot_date) AS unchanged_since,
       (max(snapshot_date) - min(snapshot_date))::INT AS idle_days
FROM unbroken WHERE on_hand > 0 GROUP BY ALL HAVING idle_days >= 30
"""


def idle_stock(spark: SparkSession, data_dir: str, *, min_days: int = 30) -> DataFrame:
    """Find warehouse batches whose quantity has not changed for at least ``min_days`` days."""
    return history.idle_stock(Tables(spark, data_dir).read("warehouse_stock"), min_days)
