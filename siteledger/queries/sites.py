"""Lookups of assets booked at sites and equipment returned from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from siteledger.operators.lists import values_to_df
from siteledger.plans import sites as plans
from siteledger.queries import sql_parts as sql
from siteledger.session import resolve_output_dir
from siteledger.sinks.records import publish_json
from siteledger.sources.tables import Tables
from siteledger.vocabulary import DEFAULT_CONTRACTOR, DEFAULT_REGION

REGIONAL_ASSETS_SQL = f"SELECT asset_id, sub_no, asset_name, site FROM {sql.LATEST_REGISTER} WHERE site ILIKE '%NS%'"


def regional_assets(
    spark: SparkSession, data_dir: str, *, region: str = DEFAULT_REGION
) -> DataFrame:
    """Return a region's rows from the latest register snapshot, including sub-assets."""
    return plans.filter_regional_assets(
        Tables(spark, data_dir).newest("asset_register"), region
    )


SITE_ASSETS_SQL = f"""
SELECT asset_id, asset_name, batch, site FROM {sql.LATEST_REGISTER}
WHERE sub_no = '0' AND site IS NOT NULL AND asset_name IS NOT NULL
"""


def site_assets(
    spark: SparkSession, data_dir: str, *, site: str | None = None
) -> DataFrame:
    """List the main assets booked at the given location, or at all sites and warehouses by default."""
    return plans.site_assets(Tables(spark, data_dir).newest("asset_register"), site)


_RADIO_AND_SYSTEM_MODULE_PATTERN = r"модуль\s+(vq|js)"

ASSET_NAME_SEARCH_SQL = f"""{SITE_ASSETS_SQL} AND {sql.regex_matches("asset_name", f"'{_RADIO_AND_SYSTEM_MODULE_PATTERN}'")}"""


def asset_name_search(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = _RADIO_AND_SYSTEM_MODULE_PATTERN,
    site: str | None = None,
) -> DataFrame:
    """Find main assets whose name matches a regular expression, optionally filtered to one location."""
    return plans.site_assets(
        Tables(spark, data_dir).newest("asset_register"), site, pattern
    )


SITE_RETURNS_SQL = """
SELECT asset_id, asset_name, site, destination, contractor_code, qty, remark, request_no FROM returns_log
WHERE site IS NOT NULL AND (contractor_code ILIKE '%KZ01%' OR contractor_code ILIKE '%K026%')
"""


def site_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    contractor: str = DEFAULT_CONTRACTOR,
    site: str | None = None,
) -> DataFrame:
    """List the returns handled by a contractor, optionally filtered to one site."""
    return plans.filter_site_returns(
        Tables(spark, data_dir).read("returns_log"), site, contractor
    )


_ASSET_ORDER_BY = "asset_id NULLS FIRST, asset_name, batch NULLS FIRST"
_RETURN_ORDER_BY = ", ".join(f"{column} NULLS FIRST" for column in plans.RETURN_COLUMNS)

SITE_BALANCE_SQL = f"""
SELECT site, coalesce(assets, []) AS balance_site, coalesce(handed_back, []) AS refund_logistic
FROM (SELECT DISTINCT site FROM radio_hw WHERE site IS NOT NULL)
LEFT JOIN (SELECT site, list(a ORDER BY {_ASSET_ORDER_BY}) AS assets FROM ({SITE_ASSETS_SQL}) a GROUP BY 1) USING (site)
LEFT JOIN (SELECT site, list(r ORDER BY {_RETURN_ORDER_BY}) AS handed_back FROM ({SITE_RETURNS_SQL}) r GROUP BY 1)
    USING (site)
"""


def site_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: str | Sequence[str] | None = None,
    contractor: str = DEFAULT_CONTRACTOR,
    output: str | None = None,
) -> DataFrame:
    """Publish one JSON record of booked assets and returns per site, defaulting to all base stations."""
    tables = Tables(spark, data_dir)
    sites_df = (
        tables.read("radio_hw").select("site").dropna()
        if sites is None
        else values_to_df(spark, "site", sites)
    )
    assets = plans.site_assets(tables.newest("asset_register"), sites)
    returns = plans.filter_site_returns(tables.read("returns_log"), sites, contractor)
    records = plans.site_balance(assets, returns, sites_df.distinct())
    return publish_json(records, resolve_output_dir(spark, output), "site_balance")


SITE_BALANCE_PAGES_SQL = f"""
WITH assets AS (
    SELECT site, a, row_number() OVER (PARTITION BY site ORDER BY {_ASSET_ORDER_BY}) - 1 AS k FROM ({SITE_ASSETS_SQL}) a
),
handed_back AS (
    SELECT site, r, row_number() OVER (PARTITION BY site ORDER BY {_RETURN_ORDER_BY}) - 1 AS k FROM ({SITE_RETURNS_SQL}) r
)
SELECT site, page, coalesce(a, []) AS balance_site, coalesce(r, []) AS refund_logistic
FROM (SELECT site, k // 500 + 1 AS page, list(a ORDER BY k) AS a FROM assets GROUP BY ALL)
FULL JOIN (SELECT site, k // 500 + 1 AS page, list(r ORDER BY k) AS r FROM handed_back GROUP BY ALL) USING (site, page)
"""


def site_balance_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    page_size: int = 500,
    contractor: str = DEFAULT_CONTRACTOR,
    output: str | None = None,
) -> DataFrame:
    """Publish the balance of every site and warehouse as paginated JSON."""
    assets = site_assets(spark, data_dir)
    returns = site_returns(spark, data_dir, contractor=contractor)
    pages = plans.site_balance_pages(assets, returns, page_size)
    return publish_json(pages, resolve_output_dir(spark, output), "site_balance_pages")


CONTRACTOR_RETURNS_STATUS_SQL = f"""
WITH contractors(name, codes) AS (VALUES ('c1', 'KZ01|K026'), ('c2', 'KZ02|K046'), ('c3', 'KZ03|K018')),
booked AS (SELECT DISTINCT asset_id, site, asset_id AS booked_id FROM {sql.LATEST_REGISTER} WHERE sub_no = '0')
SELECT coalesce(name, 'unassigned') AS contractor, site, count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS qty,
       count(DISTINCT request_no) AS requests, count(DISTINCT booked_id) AS still_booked
FROM returns_log LEFT JOIN contractors ON regexp_matches(contractor_code, codes, 'i')
LEFT JOIN booked USING (asset_id, site) GROUP BY ALL
"""


def contractor_returns_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns by contractor and site, and count the returned assets still booked at that site."""
    tables = Tables(spark, data_dir)
    return plans.contractor_returns_status(
        tables.read("returns_log"), tables.newest("asset_register")
    )
