"""Validation, flattening and report generation for movement requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from siteledger.jobs.movements import accept_requests, save_posted_reports, save_reports
from siteledger.plans import custody, movements, work_checks
from siteledger.plans.forecast import days_of_cover, forecast_demand
from siteledger.queries import sql_parts as sql
from siteledger.session import resolve_output_dir
from siteledger.sources.folders import list_folder
from siteledger.sources.requests import explode_items, get_request_items
from siteledger.sources.tables import Tables

VALIDATE_REQUESTS_SQL = f"""
WITH {sql.REQUEST_CTES}
SELECT request_id, status, CASE WHEN status = 'ok' THEN json_array_length(doc, '$.items')::BIGINT END AS item_count
FROM checked
"""


def validate_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate each request as a whole, return its status or rejection reason, and quarantine invalid requests."""
    validated_requests = accept_requests(
        Tables(spark, data_dir).read("movement_requests"),
        resolve_output_dir(spark, output),
    )
    return validated_requests.select(
        "request_id", "status", array_size("items").cast("bigint").alias("item_count")
    )


FLATTEN_MOVEMENTS_SQL = (
    f"WITH {sql.REQUEST_CTES} SELECT * EXCLUDE (posted_at, origin) FROM items"
)


def flatten_movements(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Explode valid requests into one row per item, and quarantine invalid requests."""
    validated_requests = accept_requests(
        Tables(spark, data_dir).read("movement_requests"),
        resolve_output_dir(spark, output),
    )
    return explode_items(validated_requests).drop("posted_at", "origin")


_INSTALL_LINES_SQL = """
SELECT request_id, item_no, name AS material_name, 'монтаж' AS work_type, destination AS site, qty,
       CASE WHEN asset_id = 'ТМЦ' THEN 'новое' ELSE 'б/у' END AS material_state
FROM items WHERE item_type = 'montage'
"""
INSTALL_ENTRIES_SQL = f"WITH {sql.REQUEST_CTES} {_INSTALL_LINES_SQL}"


def install_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the installation sheet rows from movement requests."""
    requests = Tables(spark, data_dir).read("movement_requests")
    return movements.build_install_entries(
        get_request_items(
            requests, "item_type", "name", "destination", "qty", "asset_id"
        )
    )


_REMOVAL_LINES_SQL = "SELECT request_id, item_no, asset_id, name AS asset_name, origin, destination FROM items"
REMOVAL_ENTRIES_SQL = f"WITH {sql.REQUEST_CTES} {_REMOVAL_LINES_SQL}"


def removal_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the removal sheet rows from movement requests. This sheet logs every movement, not only removals."""
    requests = Tables(spark, data_dir).read("movement_requests")
    return movements.build_removal_entries(
        get_request_items(requests, "asset_id", "name", "origin", "destination")
    )


NEW_LINES_SQL = f"""
new_lines(sheet, request_id, item_no, cell_a, cell_b, cell_c, cell_d, cell_e) AS (
    SELECT 'монтаж', * FROM ({_INSTALL_LINES_SQL}) UNION ALL SELECT 'демонтаж', *, NULL FROM ({_REMOVAL_LINES_SQL})
)"""

MOVEMENT_REPORT_SQL = f"""
WITH {sql.REQUEST_CTES}, {NEW_LINES_SQL},
base_lines(sheet, base_file, item_no, cell_a, cell_b, cell_c, cell_d, cell_e) AS (
    SELECT 'монтаж', * FROM install_rows UNION ALL SELECT 'демонтаж', *, NULL FROM removal_rows
)
SELECT request_id, sheet, row_number() OVER (PARTITION BY request_id, sheet ORDER BY is_new, item_no) AS line_no,
       is_new, cell_a, cell_b, cell_c, cell_d, cell_e
FROM (
    SELECT *, true AS is_new FROM new_lines
    UNION ALL BY NAME
    SELECT request_id, base_lines.*, false AS is_new FROM base_lines JOIN checked USING (base_file)
    WHERE status = 'ok' AND coalesce(cell_a, cell_b, cell_c, cell_d, cell_e) IS NOT NULL
)
"""


def movement_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a report for each request by appending its rows to those of its base report."""
    tables = Tables(spark, data_dir)
    output = resolve_output_dir(spark, output)
    return save_reports(
        *map(tables.read, ["movement_requests", "install_rows", "removal_rows"]), output
    )


def movement_report_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a report from the empty template for each JSON payload in ``posted``, and quarantine other files."""
    return save_posted_reports(
        list_folder(spark, f"{data_dir}/posted"), resolve_output_dir(spark, output)
    )


MOVEMENT_ORIGIN_CHECK_SQL = f"""
WITH {sql.REQUEST_CTES},
dated AS (
    SELECT request_id, item_no, asset_id, origin,
           (SELECT max(snapshot_date) FROM (SELECT DISTINCT snapshot_date FROM asset_register)
            WHERE snapshot_date <= make_timestamp(epoch_us(posted_at))) AS snapshot_date
    FROM items WHERE asset_id <> 'ТМЦ'
)
SELECT dated.*, CASE
    WHEN dated.snapshot_date IS NULL THEN 'no_snapshot'
    WHEN places IS NULL THEN 'not_booked'
    WHEN origin IS NULL THEN 'no_origin'
    WHEN list_contains(places, origin) THEN 'ok'
    ELSE 'other_site' END AS status
FROM dated LEFT JOIN (
    SELECT asset_id, snapshot_date, list(DISTINCT site) AS places FROM asset_register WHERE sub_no = '0' GROUP BY ALL
) USING (asset_id, snapshot_date)
"""


def movement_origin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each asset's reported origin against the register snapshot as of the request time."""
    tables = Tables(spark, data_dir)
    return movements.check_origins(
        tables.read("movement_requests"), tables.read("asset_register")
    )


def _known_location_sql(column: str) -> str:
    return f"CASE WHEN {sql.place(column)} NOT IN ('', 'NULL', 'УТОЧНЯЕТСЯ') THEN {sql.place(column)} END"


_ASSET_MOVES_CTES = f"""
{sql.REQUEST_CTES},
moves AS (
    SELECT request_id, item_no, posted_at, make_timestamp(epoch_us(posted_at))::DATE AS moved_on, asset_id,
           {_known_location_sql("origin")} AS origin, {_known_location_sql("destination")} AS destination
    FROM items WHERE asset_id <> 'ТМЦ'
)"""

POSTING_DELAYS_SQL = f"""
WITH {_ASSET_MOVES_CTES}
SELECT request_id, item_no, asset_id, destination, moved_on, CASE
        WHEN moved_on < first_date THEN 'before_records'
        WHEN booked_on IS NOT NULL THEN 'posted'
        WHEN due_on IS NULL THEN 'too_recent'
        WHEN destination <> last_place THEN 'superseded'
        ELSE 'unposted' END AS status,
       if(status = 'posted', booked_on, NULL) AS posted_on, (posted_on - moved_on)::INT AS delay_days
FROM (
    SELECT *, arg_max(destination, (posted_at, request_id, item_no)) OVER (PARTITION BY asset_id, due_on) AS last_place,
           (SELECT min(snapshot_date) FROM asset_register) AS first_date
    FROM (
        SELECT *, (SELECT min(snapshot_date) FROM asset_register WHERE snapshot_date >= moved_on) AS due_on, (
            SELECT min(snapshot_date) FROM asset_register r
            WHERE r.asset_id = moves.asset_id AND sub_no = '0' AND {sql.place("site")} = destination
              AND snapshot_date >= moved_on
        ) AS booked_on
        FROM moves WHERE destination IS NOT NULL
    )
)
"""


def posting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register posting status and delay in days for each reported asset movement."""
    tables = Tables(spark, data_dir)
    return custody.posting_delays(
        custody.asset_moves(tables.read("movement_requests")),
        tables.read("asset_register"),
    )


CUSTODY_GAPS_SQL = f"""
WITH {_ASSET_MOVES_CTES}
SELECT request_id, item_no, asset_id, lag(request_id) OVER trail AS previous_request,
       lag(destination) OVER trail AS left_at, origin AS found_at
FROM moves WINDOW trail AS (PARTITION BY asset_id ORDER BY posted_at, request_id, item_no)
QUALIFY origin <> left_at
    AND (origin IS DISTINCT FROM lag(origin) OVER trail OR destination IS DISTINCT FROM left_at)
"""


def custody_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movements whose origin differs from the asset's previous destination, suggesting an unreported movement."""
    return custody.custody_gaps(
        custody.asset_moves(Tables(spark, data_dir).read("movement_requests"))
    )


STOCK_DAYS_OF_COVER_SQL = f"""
WITH {sql.REQUEST_CTES},
usage AS (
    SELECT {sql.normalize_name("name")} AS material, sum({sql.AMOUNT_EXPR})::DECIMAL(28, 3) AS used FROM items
    WHERE item_type = 'montage' AND asset_id = 'ТМЦ' AND name IS NOT NULL
      AND (SELECT max(snapshot_date) FROM warehouse_stock) - make_timestamp(epoch_us(posted_at))::DATE BETWEEN 1 AND 28
    GROUP BY 1
),
held AS (SELECT {sql.normalize_name("material_name")} AS material, sum({sql.AMOUNT_EXPR}) AS n FROM {sql.LATEST_STOCK} GROUP BY 1)
SELECT material, coalesce(n, 0)::DECIMAL(28, 3) AS on_hand, used,
       ((on_hand * 28000)::HUGEINT // (used * 1000)::HUGEINT)::BIGINT AS days_of_cover
FROM usage LEFT JOIN held USING (material) WHERE used > 0
"""


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, *, days: int = 28
) -> DataFrame:
    """Estimate days of stock cover per material from its consumption rate over a lookback window of ``days``."""
    tables = Tables(spark, data_dir)
    return days_of_cover(
        tables.newest("warehouse_stock"), tables.read("movement_requests"), days
    )


EQUIPMENT_SWAPS_SQL = f"""
WITH {sql.REQUEST_CTES},
labelled AS (FROM (SELECT *, {sql.label("name")} AS equipment FROM items) WHERE equipment IS NOT NULL)
SELECT down.equipment AS removed, up.equipment AS installed, count(DISTINCT down.request_id) AS requests,
       count(DISTINCT down.base_station) AS sites
FROM labelled down JOIN labelled up ON down.request_id = up.request_id AND down.base_station = up.destination
WHERE down.item_type = 'demontage' AND up.item_type = 'montage' GROUP BY ALL
"""


def equipment_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and sites for each pair of models removed and installed at the same site in one request."""
    tables = Tables(spark, data_dir)
    return movements.equipment_swaps(tables.read("movement_requests"), tables.catalog())


REPORTED_WORK_CHECK_SQL = f"""
WITH {sql.REQUEST_CTES},
work AS (
    SELECT item_type, {sql.label("name")} AS equipment, make_timestamp(epoch_us(posted_at))::DATE AS day,
           CASE item_type WHEN 'montage' THEN destination WHEN 'demontage' THEN base_station END AS site
    FROM items
),
units AS (SELECT site, snapshot_week AS week, {sql.label("unit_type")} AS equipment FROM radio_hw),
dated AS (
    SELECT *, (SELECT max(week) FROM units WHERE site = work.site AND week <= day) AS week_before,
           (SELECT min(week) FROM units WHERE site = work.site AND week > day) AS week_after
    FROM work WHERE equipment IS NOT NULL
),
counted AS (
    SELECT site, week_before, week_after, equipment, count(*) FILTER (item_type = 'montage') AS installs,
           count(*) FILTER (item_type = 'demontage') AS removals
    FROM dated WHERE week_before < week_after GROUP BY ALL
)
SELECT *, field_change = installs - removals AS confirmed FROM (
    SELECT counted.*, count(*) FILTER (week = week_after) - count(*) FILTER (week = week_before) AS field_change
    FROM counted LEFT JOIN units USING (site, equipment) GROUP BY ALL
)
"""


def reported_work_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported installs and removals against each site's next hardware export."""
    tables = Tables(spark, data_dir)
    return work_checks.check_reported_work(
        tables.read("movement_requests"), tables.read("radio_hw"), tables.catalog()
    )


STOCK_ROLL_FORWARD_SQL = f"""
WITH {sql.REQUEST_CTES},
periods AS (
    SELECT snapshot_date AS period_start, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS period_end
    FROM (SELECT DISTINCT snapshot_date FROM warehouse_stock)
),
entries AS (
    SELECT *, {sql.AMOUNT_EXPR} AS opened FROM periods JOIN warehouse_stock ON snapshot_date = period_start
    UNION ALL BY NAME SELECT *, {sql.AMOUNT_EXPR} AS closed FROM periods JOIN warehouse_stock ON snapshot_date = period_end
    UNION ALL BY NAME SELECT *, {sql.AMOUNT_EXPR} AS taken FROM periods JOIN items
        ON item_type = 'montage' AND make_timestamp(epoch_us(posted_at))::DATE BETWEEN period_start AND period_end - 1
)
SELECT period_start, period_end, warehouse, batch, coalesce(sum(opened), 0)::DECIMAL(28, 3) AS opening,
       coalesce(sum(taken), 0)::DECIMAL(28, 3) AS drawn, coalesce(sum(closed), 0)::DECIMAL(28, 3) AS closing,
       (closing - opening + drawn)::DECIMAL(28, 3) AS unexplained
FROM entries WHERE period_end IS NOT NULL AND warehouse IS NOT NULL AND batch IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def stock_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each warehouse batch forward between snapshots and compute the variance unexplained by reported installs."""
    tables = Tables(spark, data_dir)
    return work_checks.stock_roll_forward(
        tables.read("movement_requests"), tables.read("warehouse_stock")
    )


def material_demand_forecast(
    spark: SparkSession, data_dir: str, *, held_out: int = 2
) -> DataFrame:
    """Forecast weekly installs per material for the last ``held_out`` weeks of requests, alongside the actuals."""
    return forecast_demand(Tables(spark, data_dir).read("movement_requests"), held_out)
