"""Data quality checks on the ingested tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from siteledger.operators.rows import union_by_name
from siteledger.plans import quality
from siteledger.queries import sql_parts as sql
from siteledger.sources.tables import SNAPSHOT_COLUMNS, Tables

SNAPSHOT_QUALITY_SQL = " UNION ALL ".join(rf"""
    SELECT '{table}' AS source, {column} AS snapshot, column_name, count(*) AS row_count,
           count(*) - count(cell) AS null_rows, count(*) FILTER (cell = '') AS empty_rows,
           count(*) FILTER (regexp_matches(cell, '^[ \xA0]|[ \xA0]$')) AS padded_rows,
           count(DISTINCT cell) AS distinct_values, max(length(cell))::INT AS max_length
    FROM {table} UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE ({column})))) GROUP BY ALL
    """ for table, column in SNAPSHOT_COLUMNS.items())


def snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of every register, stock and radio snapshot."""
    tables = Tables(spark, data_dir)
    return union_by_name(
        *[
            quality.profile_columns(tables.read(table), column).select(
                lit(table).alias("source"), "*"
            )
            for table, column in SNAPSHOT_COLUMNS.items()
        ]
    )


REGISTER_KEY_FAULTS_SQL = f"""
FROM (
    SELECT asset_id, CASE WHEN main_rows = 0 THEN 'no_main' WHEN main_sites > 1 THEN 'several_sites'
                          WHEN main_rows > 1 THEN 'repeated_main' WHEN main_sites = 0 THEN 'no_site' END AS fault,
           main_rows, other_rows, main_sites
    FROM (
        SELECT asset_id, count(*) FILTER (sub_no = '0') AS main_rows, count(*) - main_rows AS other_rows,
               count(DISTINCT site) FILTER (sub_no = '0') AS main_sites
        FROM {sql.LATEST_REGISTER} WHERE asset_id IS NOT NULL GROUP BY 1)
) WHERE fault IS NOT NULL
"""


def register_key_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset IDs whose main record is missing, duplicated, assigned to multiple sites or has no site."""
    return quality.find_key_violations(Tables(spark, data_dir).newest("asset_register"))


SITE_COVERAGE_SQL = f"""
SELECT {sql.place("site")} AS place, count(*) FILTER (source = 1) AS book_rows,
       count(*) FILTER (source = 2) AS radio_rows, count(*) FILTER (source = 3) AS transport_rows,
       count(*) FILTER (source = 4) AS return_rows, count(*) FILTER (source = 5) AS install_lines,
       count(DISTINCT site) AS spellings
FROM (SELECT site, 1 AS source FROM {sql.LATEST_REGISTER} UNION ALL SELECT site, 2 FROM {sql.RADIO}
      UNION ALL SELECT site, 3 FROM transport_hw UNION ALL SELECT site, 4 FROM returns_log
      UNION ALL SELECT site, 5 FROM install_rows)
WHERE place NOT IN ('', 'NULL') GROUP BY 1
"""


def site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per normalized site in each source to detect missing sites and inconsistent spellings."""
    tables = Tables(spark, data_dir)
    return quality.site_coverage(
        {
            "book_rows": tables.newest("asset_register"),
            "radio_rows": tables.newest("radio_hw"),
            "transport_rows": tables.read("transport_hw"),
            "return_rows": tables.read("returns_log"),
            "install_lines": tables.read("install_rows"),
        }
    )


def approx_register_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of assets, batches and names per site across all snapshots."""
    return quality.approx_register_counts(
        Tables(spark, data_dir).read("asset_register")
    )


def approx_site_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of units per site by week and region, to detect truncated or duplicated exports."""
    return quality.approx_site_quantiles(Tables(spark, data_dir).read("radio_hw"))
