"""Surplus and shortage per site and catalog model: current state, trends and proposed corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.plans import discrepancies
from siteledger.queries import sql_parts as sql
from siteledger.sources.tables import Tables
from siteledger.vocabulary import DEFAULT_REGION


def _build_labelled_ctes(register: str, radio: str) -> str:
    return f"""
    book AS (
        FROM (SELECT *, {sql.label("asset_name")} AS equipment FROM {register} WHERE sub_no = '0')
        WHERE equipment IS NOT NULL
    ),
    field AS (
        FROM (SELECT *, {sql.label("unit_type")} AS equipment FROM {radio} WHERE site IS NOT NULL)
        WHERE equipment IS NOT NULL
    )"""


_COUNT_AGGREGATES = "count(*) FILTER (n = 1) AS field_qty, count(*) FILTER (n = -1) AS book_qty, sum(n)::BIGINT AS discrepancy"
_TOTAL_AGGREGATES = """
    coalesce(sum(field_qty), 0)::BIGINT AS field_qty, coalesce(sum(book_qty), 0)::BIGINT AS book_qty,
    coalesce(sum(greatest(discrepancy, 0)), 0)::BIGINT AS surplus,
    coalesce(sum(greatest(-discrepancy, 0)), 0)::BIGINT AS shortage"""
_CURRENT_CTES = f"""
{_build_labelled_ctes(sql.LATEST_REGISTER, sql.RADIO)},
counted AS (
    SELECT site, equipment, {_COUNT_AGGREGATES}
    FROM (SELECT site, equipment, 1 AS n FROM field WHERE region_code = 'NS'
          UNION ALL SELECT site, equipment, -1 FROM book WHERE site LIKE '%NS%')
    GROUP BY ALL
)"""
_WEEKLY_CTES = f"""
{_build_labelled_ctes("asset_register", "radio_hw")},
pairs AS (
    SELECT snapshot_week, max(snapshot_date) AS snapshot_date
    FROM (SELECT DISTINCT snapshot_week FROM radio_hw)
    JOIN (SELECT DISTINCT snapshot_date FROM asset_register) ON snapshot_date <= snapshot_week GROUP BY 1
),
weekly AS (
    SELECT snapshot_week, snapshot_date, site, equipment, {_COUNT_AGGREGATES}
    FROM (SELECT pairs.*, site, equipment, 1 AS n FROM pairs JOIN field USING (snapshot_week) WHERE region_code = 'NS'
          UNION ALL SELECT pairs.*, site, equipment, -1 FROM pairs JOIN book USING (snapshot_date)
          WHERE site LIKE '%NS%')
    GROUP BY ALL
)"""

CENSUS_DISCREPANCY_SQL = f"""
WITH {_CURRENT_CTES}
SELECT *, CASE sign(discrepancy) WHEN 1 THEN 'surplus' WHEN -1 THEN 'shortage' ELSE 'match' END AS status FROM counted
"""


def census_discrepancy(
    spark: SparkSession, data_dir: str, *, region: str = DEFAULT_REGION
) -> DataFrame:
    """Compute the signed count difference per site and model between the latest radio export and register."""
    tables = Tables(spark, data_dir)
    return discrepancies.compute_census_discrepancies(
        *_read_latest_snapshots(tables), tables.catalog(), region
    )


DISCREPANCY_ROLLUP_SQL = f"""
WITH {_build_labelled_ctes(sql.LATEST_REGISTER, sql.RADIO)},
regions AS (SELECT site, min(upper(region_code)) AS region_code FROM {sql.RADIO} GROUP BY 1),
counted AS (
    SELECT region_code, site, equipment, {_COUNT_AGGREGATES}
    FROM (SELECT site, equipment, 1 AS n FROM field UNION ALL SELECT site, equipment, -1 FROM book)
    JOIN regions USING (site) GROUP BY ALL
)
SELECT ['region_equipment', 'region', 'equipment', 'total'][grouping(region_code, equipment) + 1] AS level,
       region_code, equipment, {_TOTAL_AGGREGATES}
FROM counted GROUP BY CUBE (region_code, equipment)
"""


def discrepancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network-wide surplus and shortage by region, by model, by both, and overall."""
    tables = Tables(spark, data_dir)
    return discrepancies.discrepancy_rollup(
        *_read_latest_snapshots(tables), tables.catalog()
    )


WORST_SITES_SQL = f"""
WITH {_CURRENT_CTES}
SELECT (row_number() OVER (ORDER BY mismatch DESC, site))::INT AS place, * FROM (
    SELECT site, sum(abs(discrepancy))::BIGINT AS mismatch,
           first(equipment ORDER BY abs(discrepancy) DESC, equipment) AS worst_equipment,
           first(discrepancy ORDER BY abs(discrepancy) DESC, equipment) AS worst_discrepancy
    FROM counted GROUP BY 1
) WHERE mismatch > 0 QUALIFY place <= 50
"""


def worst_sites(
    spark: SparkSession, data_dir: str, *, count: int = 50, region: str = DEFAULT_REGION
) -> DataFrame:
    """Return the top ``count`` sites by total absolute discrepancy, to prioritize inventory audits."""
    return discrepancies.worst_sites(
        census_discrepancy(spark, data_dir, region=region), count
    )


EXPLAINED_DISCREPANCY_SQL = f"""
WITH {_CURRENT_CTES},
last_moves AS (
    SELECT asset_id, origin, destination FROM removal_rows WHERE destination <> 'null'
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY source_file DESC, row_no DESC) = 1
),
rebooked AS (
    SELECT coalesce(destination, site) AS site, equipment
    FROM book LEFT JOIN last_moves ON book.asset_id = last_moves.asset_id AND site = origin
),
remaining AS (
    SELECT site, equipment, sum(n)::BIGINT AS residual
    FROM (SELECT site, equipment, 1 AS n FROM field WHERE region_code = 'NS'
          UNION ALL SELECT site, equipment, -1 FROM rebooked WHERE site LIKE '%NS%')
    GROUP BY ALL
)
SELECT site, equipment, coalesce(discrepancy, 0) AS discrepancy, coalesce(residual, 0) AS residual
FROM counted FULL JOIN remaining USING (site, equipment) WHERE discrepancy <> 0 OR residual <> 0
"""


def explained_discrepancy(
    spark: SparkSession, data_dir: str, *, region: str = DEFAULT_REGION
) -> DataFrame:
    """Compute residual discrepancies after applying reported movements not yet posted to the register."""
    tables = Tables(spark, data_dir)
    reported_moves = tables.read("removal_rows")
    return discrepancies.explained_discrepancy(
        *_read_latest_snapshots(tables), reported_moves, tables.catalog(), region
    )


TRANSFER_PROPOSALS_SQL = f"""
WITH {_CURRENT_CTES},
units AS (
    SELECT equipment, site, discrepancy > 0 AS spare,
           row_number() OVER (PARTITION BY equipment, discrepancy > 0 ORDER BY site) AS k
    FROM (SELECT *, unnest(range(abs(discrepancy))) FROM counted)
)
SELECT equipment, missing.site AS from_site, extra.site AS to_site, count(*) AS qty
FROM units missing JOIN units extra USING (equipment, k) WHERE extra.spare AND NOT missing.spare GROUP BY ALL
"""


def transfer_proposals(
    spark: SparkSession, data_dir: str, *, region: str = DEFAULT_REGION
) -> DataFrame:
    """Propose register transfers from sites with a shortage to sites with a surplus of the same model."""
    return discrepancies.propose_transfers(
        census_discrepancy(spark, data_dir, region=region)
    )


SHORTAGE_STOCK_COVER_SQL = f"""
WITH {_CURRENT_CTES},
stock AS (
    SELECT equipment, sum(units)::BIGINT AS units, count(DISTINCT warehouse) AS places
    FROM (SELECT warehouse, {sql.UNITS_EXPR} AS units, {sql.label("material_name")} AS equipment FROM {sql.LATEST_STOCK})
    WHERE warehouse IS NOT NULL AND units > 0 GROUP BY 1
),
short AS (
    SELECT equipment, -sum(discrepancy)::BIGINT AS shortage, count(*) AS short_sites
    FROM counted WHERE discrepancy < 0 GROUP BY 1
)
SELECT short.*, coalesce(units, 0) AS stock_units, coalesce(places, 0) AS warehouses,
       greatest(shortage - stock_units, 0) AS uncovered
FROM short LEFT JOIN stock USING (equipment)
"""


def shortage_stock_cover(
    spark: SparkSession, data_dir: str, *, region: str = DEFAULT_REGION
) -> DataFrame:
    """Check whether warehouse stock covers each model's total shortage across sites."""
    tables = Tables(spark, data_dir)
    site_discrepancies = census_discrepancy(spark, data_dir, region=region)
    return discrepancies.shortage_stock_cover(
        site_discrepancies, tables.newest("warehouse_stock"), tables.catalog()
    )


DISCREPANCY_TREND_SQL = f"""
WITH {_WEEKLY_CTES}
SELECT snapshot_week, snapshot_date, equipment, {_TOTAL_AGGREGATES}, count(*) FILTER (discrepancy <> 0) AS sites_off
FROM weekly GROUP BY ALL
"""


def discrepancy_trend(
    spark: SparkSession, data_dir: str, *, region: str = DEFAULT_REGION
) -> DataFrame:
    """Compute weekly surplus and shortage per model against the register snapshot as of each week."""
    return discrepancies.discrepancy_trend(
        _load_weekly_discrepancies(Tables(spark, data_dir), region)
    )


PERSISTENT_DISCREPANCIES_SQL = f"""
WITH {_WEEKLY_CTES},
ages AS (SELECT snapshot_week, row_number() OVER (ORDER BY snapshot_week DESC) AS age FROM pairs),
unbroken AS (
    FROM weekly JOIN ages USING (snapshot_week) WHERE discrepancy <> 0
    QUALIFY age = row_number() OVER (PARTITION BY site, equipment, sign(discrepancy) ORDER BY age)
)
SELECT site, equipment, arg_min(discrepancy, age) AS discrepancy, count(*) AS weeks_open,
       min(snapshot_week) AS open_since
FROM unbroken GROUP BY ALL HAVING count(*) >= 3
"""


def persistent_discrepancies(
    spark: SparkSession,
    data_dir: str,
    *,
    min_weeks: int = 3,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Find discrepancies open for at least ``min_weeks`` consecutive exports, to filter out posting delays."""
    tables = Tables(spark, data_dir)
    return discrepancies.find_persistent_discrepancies(
        _load_weekly_discrepancies(tables, region), tables.read("radio_hw"), min_weeks
    )


def _read_latest_snapshots(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return tables.newest("asset_register"), tables.newest("radio_hw")


def _load_weekly_discrepancies(tables: Tables, region: str) -> DataFrame:
    register_snapshots = tables.read("asset_register")
    radio_hw = tables.read("radio_hw")
    return discrepancies.compute_weekly_discrepancies(
        register_snapshots, radio_hw, tables.catalog(), region
    )
