"""Queries over loaded crew reports: installs, removals and cross-checks against other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.plans import reports
from siteledger.queries import sql_parts as sql
from siteledger.sources.tables import Tables
from siteledger.vocabulary import DEFAULT_REGION

NEW_INSTALLS_SQL = (
    "SELECT * FROM install_rows WHERE site <> 'null' AND material_state = 'новое'"
)


def new_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installs of new materials across all loaded reports."""
    return reports.new_installs(Tables(spark, data_dir).read("install_rows"))


SITE_BOUND_REMOVALS_SQL = (
    "SELECT * FROM removal_rows WHERE origin <> 'null' AND destination ILIKE '%NS%'"
)


def site_bound_removals(
    spark: SparkSession, data_dir: str, *, region: str = DEFAULT_REGION
) -> DataFrame:
    """Return removals whose destination is a site in the region, across all loaded reports."""
    return reports.filter_site_bound_removals(
        Tables(spark, data_dir).read("removal_rows"), region
    )


DUPLICATE_REPORTS_SQL = """
WITH lines AS (
    SELECT source_file, row_no, [material_name, work_type, site, qty, material_state] AS cells FROM install_rows
    UNION ALL SELECT source_file, row_no, [asset_id, asset_name, origin, destination] FROM removal_rows
),
contents AS (
    SELECT source_file, list(cells ORDER BY len(cells), row_no) AS content, count(*) AS line_count
    FROM lines WHERE list_count(cells) > 0 GROUP BY 1
)
SELECT source_file, min(source_file) OVER copies AS group_file, count(*) OVER copies AS group_size, line_count
FROM contents WINDOW copies AS (PARTITION BY content) QUALIFY group_size > 1
"""


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical reports saved under different file names, which combined results would double-count."""
    tables = Tables(spark, data_dir)
    return reports.find_duplicate_reports(
        tables.read("install_rows"), tables.read("removal_rows")
    )


_ASSET_MOVES_CTE = """
moves AS (
    SELECT source_file, row_no, asset_id, origin, destination FROM removal_rows
    WHERE asset_id <> 'ТМЦ' AND origin <> 'null'
)"""

REMOVAL_POSTING_STATUS_SQL = f"""
WITH {_ASSET_MOVES_CTE}
SELECT moves.*, CASE
    WHEN places IS NULL THEN 'not_booked'
    WHEN list_contains(places, {sql.place("destination")}) THEN 'posted'
    WHEN list_contains(places, {sql.place("origin")}) THEN 'unposted'
    ELSE 'elsewhere' END AS status
FROM moves LEFT JOIN (
    SELECT asset_id, list(DISTINCT {sql.place("site")}) AS places FROM {sql.LATEST_REGISTER} WHERE sub_no = '0' GROUP BY 1
) USING (asset_id)
"""


def removal_posting_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each reported asset move has been posted to the latest register snapshot."""
    tables = Tables(spark, data_dir)
    return reports.removal_posting_status(
        tables.read("removal_rows"), tables.newest("asset_register")
    )


REMOVALS_WITHOUT_RETURN_SQL = f"""
WITH {_ASSET_MOVES_CTE}
SELECT *, EXISTS (FROM returns_log r WHERE r.asset_id = moves.asset_id) AS logged_elsewhere FROM moves
WHERE {sql.place("destination")} IN ('KZ01', 'K026', 'KZ02', 'K046', 'KZ03', 'K018')
  AND NOT EXISTS (FROM returns_log r
                  WHERE r.asset_id = moves.asset_id AND {sql.place("r.site")} = {sql.place("origin")})
"""


def removals_without_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets sent to a contractor warehouse that have no returns log entry for their origin site."""
    tables = Tables(spark, data_dir)
    return reports.removals_without_return(
        tables.read("removal_rows"), tables.read("returns_log")
    )


MATERIAL_BALANCE_SQL = f"""
SELECT material, coalesce(sum(n) FILTER (in_stock), 0)::DECIMAL(28, 3) AS on_hand,
       coalesce(sum(n) FILTER (NOT in_stock), 0)::DECIMAL(28, 3) AS installed,
       (on_hand - installed)::DECIMAL(28, 3) AS difference, count(*) - count(n) AS unread_rows
FROM (
    SELECT {sql.normalize_name("material_name")} AS material, {sql.AMOUNT_EXPR} AS n, in_stock
    FROM (SELECT material_name, qty, true AS in_stock FROM {sql.LATEST_STOCK}
          UNION ALL SELECT material_name, qty, false FROM ({NEW_INSTALLS_SQL}))
) WHERE material <> '' GROUP BY 1
"""


def material_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each material's stock on hand with the quantity reported as newly installed."""
    tables = Tables(spark, data_dir)
    return reports.material_balance(
        tables.newest("warehouse_stock"), tables.read("install_rows")
    )


MATCH_MATERIAL_NAMES_SQL = f"""
WITH stocked AS (SELECT DISTINCT {sql.normalize_name("material_name")} AS name FROM warehouse_stock),
typed AS (
    SELECT {sql.normalize_name("material_name")} AS name FROM install_rows WHERE material_state = 'новое'
    EXCEPT FROM stocked
),
grams AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size FROM (
        SELECT DISTINCT name, in_stock, substr(name, start, 3) AS gram FROM (
            SELECT *, unnest(range(1, length(name) - 1)) AS start
            FROM (SELECT name, true AS in_stock FROM stocked UNION ALL SELECT name, false FROM typed)))
)
SELECT t.name AS typed_name, s.name AS stock_name, count(*) / (t.size + s.size - count(*)) AS similarity
FROM (FROM grams WHERE NOT in_stock) t JOIN (FROM grams WHERE in_stock) s USING (gram)
GROUP BY t.name, s.name, t.size, s.size HAVING similarity >= 0.75
"""


def match_material_names(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.75
) -> DataFrame:
    """Fuzzy-match manually entered material names to stock names by trigram Jaccard similarity."""
    tables = Tables(spark, data_dir)
    return reports.match_material_names(
        tables.read("install_rows"), tables.read("warehouse_stock"), threshold
    )
