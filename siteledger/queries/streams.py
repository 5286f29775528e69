"""Streaming queries. Each processes all data received since its last run with the same output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.queries import sql_parts as sql
from siteledger.queries.movements import NEW_LINES_SQL
from siteledger.session import resolve_output_dir
from siteledger.sources.tables import Tables
from siteledger.streaming import movements, sequences, totals
from siteledger.vocabulary import DEFAULT_REGION

STREAM_MOVEMENT_REPORTS_SQL = f"""
WITH {sql.REQUEST_CTES}, {NEW_LINES_SQL}
SELECT request_id, sheet, item_no, cell_a, cell_b, cell_c, cell_d, cell_e FROM new_lines
"""


def stream_movement_reports(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Convert incoming requests to install and removal lines, and write each line exactly once."""
    return movements.build_report_lines_job(
        _read_request_stream(spark, data_dir), resolve_output_dir(spark, output)
    ).catch_up()


STREAM_ASSET_LOCATION_SQL = f"""
WITH {sql.REQUEST_CTES}
SELECT asset_id, destination AS location, posted_at AS moved_at, request_id,
       count(*) OVER (PARTITION BY asset_id) AS moves
FROM items WHERE asset_id <> 'ТМЦ' AND destination IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY posted_at DESC, request_id DESC, item_no DESC) = 1
"""


def stream_asset_location(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track the latest reported location of each asset as requests arrive."""
    return movements.build_asset_locations_job(
        _read_request_stream(spark, data_dir), resolve_output_dir(spark, output)
    ).catch_up()


STREAM_DAILY_ACTIVITY_SQL = f"""
WITH {sql.REQUEST_CTES}
SELECT make_timestamp(epoch_us(posted_at))::DATE AS work_day,
       CASE item_type WHEN 'montage' THEN destination WHEN 'demontage' THEN base_station END AS site,
       count(*) FILTER (item_type = 'montage') AS installs,
       count(*) FILTER (item_type = 'montage' AND asset_id = 'ТМЦ') AS new_installs,
       count(*) FILTER (item_type = 'demontage') AS removals
FROM items WHERE site IS NOT NULL GROUP BY ALL
"""


def stream_daily_activity(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count installs and removals per site and day as requests arrive."""
    return movements.daily_activity(
        _read_request_stream(spark, data_dir), resolve_output_dir(spark, output)
    ).catch_up()


STREAM_STOCK_DRAWDOWN_SQL = f"""
WITH {sql.REQUEST_CTES},
draws AS (
    SELECT warehouse, batch, sum({sql.AMOUNT_EXPR}) AS n FROM items
    WHERE item_type = 'montage' AND warehouse IS NOT NULL AND batch IS NOT NULL
      AND make_timestamp(epoch_us(posted_at)) >= (SELECT max(snapshot_date) FROM warehouse_stock)
    GROUP BY ALL
),
counted AS (SELECT warehouse, batch, sum({sql.AMOUNT_EXPR}) AS n FROM {sql.LATEST_STOCK} GROUP BY ALL)
SELECT warehouse, batch, coalesce(counted.n, 0)::DECIMAL(28, 3) AS opening,
       coalesce(draws.n, 0)::DECIMAL(28, 3) AS drawn, (opening - drawn)::DECIMAL(28, 3) AS remaining
FROM draws LEFT JOIN counted USING (warehouse, batch)
"""


def stream_stock_drawdown(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track remaining stock per batch by subtracting the installs reported since the latest stock snapshot."""
    stock = Tables(spark, data_dir).newest("warehouse_stock")
    return movements.stock_drawdown(
        _read_request_stream(spark, data_dir), stock, resolve_output_dir(spark, output)
    ).catch_up()


STREAM_REINSTALLED_ASSETS_SQL = f"""
WITH {sql.REQUEST_CTES}
SELECT asset_id, down.request_id AS removal_request, down.item_no AS removal_item, up.request_id AS install_request,
       up.item_no AS install_item, down.base_station AS from_site, up.destination AS to_site,
       down.posted_at AS removed_at, up.posted_at AS installed_at
FROM items down JOIN items up USING (asset_id)
WHERE asset_id <> 'ТМЦ' AND down.item_type = 'demontage' AND up.item_type = 'montage'
  AND epoch_us(up.posted_at) - epoch_us(down.posted_at) BETWEEN 1 AND 720 * 3600000000
"""


def stream_reinstalled_assets(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Join each removal to installs of the same asset within the following 30 days, as requests arrive."""
    return sequences.reinstalled_assets(
        _read_request_stream(spark, data_dir), resolve_output_dir(spark, output)
    ).catch_up()


STREAM_RESENT_REQUESTS_SQL = """
SELECT min(request_id) AS request_id, min(posted_at) AS first_at, max(posted_at) AS last_at, count(*) AS requests
FROM (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY body ORDER BY posted_at, request_id) AS burst
    FROM (
        SELECT *, epoch_us(posted_at)
                  - lag(epoch_us(posted_at)) OVER (PARTITION BY body ORDER BY posted_at, request_id) AS pause
        FROM (SELECT DISTINCT * FROM movement_requests WHERE body IS NOT NULL))
) GROUP BY body, burst HAVING count(*) > 1
"""


def stream_resent_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Detect identical requests resent within minutes of each other, which would duplicate a report."""
    return sequences.resent_requests(
        _read_request_stream(spark, data_dir), resolve_output_dir(spark, output)
    ).catch_up()


STREAM_CURRENT_CENSUS_SQL = f"""
SELECT *, {sql.extract_raw_label("unit_type")} AS equipment FROM (
    SELECT site, unit_type, snapshot_week, count(*) AS qty FROM radio_hw
    WHERE region_code = 'NS' AND site IS NOT NULL AND unit_type IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY snapshot_week = max(snapshot_week) OVER (PARTITION BY site)
)
"""


def stream_current_census(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = DEFAULT_REGION,
    output: str | None = None,
) -> DataFrame:
    """Maintain the latest hardware counts for each site as export rows arrive."""
    tables = Tables(spark, data_dir)
    output = resolve_output_dir(spark, output)
    return totals.current_census(
        tables.stream("radio_hw"), tables.catalog(), output, region
    ).catch_up()


def stream_report_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = DEFAULT_REGION,
    output: str | None = None,
) -> DataFrame:
    """Maintain running totals per site as workbooks arrive in the reports directory."""
    files = Tables(spark, data_dir).arriving_files("reports")
    return totals.build_report_totals_job(
        files, resolve_output_dir(spark, output), region
    ).catch_up()


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).stream("movement_requests")
