"""Build report lines from movement request items, and validate the items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    row_number,
    when,
)

from siteledger.functions.constants import nested_literal
from siteledger.functions.payloads import filter_items_by_type
from siteledger.functions.records import (
    has_asset_number,
    is_main_record,
    material_state,
)
from siteledger.functions.times import utc_date
from siteledger.operators.joins import fan_out_join, lookup_join
from siteledger.operators.labelling import Catalog
from siteledger.operators.rows import union_by_name
from siteledger.operators.snapshots import resolve_as_of_dates
from siteledger.plans.reports import (
    CELL_COLUMNS,
    get_non_blank_lines,
    add_line_numbers,
    union_sheet_cells,
)
from siteledger.session import materialize
from siteledger.sources.requests import explode_items, get_request_items
from siteledger.vocabulary import (
    FIRST_TEMPLATE_ROWS,
    INSTALL_ITEM,
    INSTALL_SHEET,
    REMOVAL_ITEM,
)

ITEM_KEY = ["request_id", "item_no"]


def is_install() -> Column:
    """Return whether an item is an install."""
    return col("item_type") == INSTALL_ITEM


def is_removal() -> Column:
    """Return whether an item is a removal."""
    return col("item_type") == REMOVAL_ITEM


def work_site() -> Column:
    """Return the site where the work was done, or null if the item is neither an install nor a removal."""
    return when(is_install(), col("destination")).when(
        is_removal(), col("base_station")
    )


def build_install_entries(
    items: DataFrame, keys: Sequence[str] = ITEM_KEY
) -> DataFrame:
    """Build an installation sheet line for each install item."""
    return items.filter(is_install()).select(
        *keys,
        col("name").alias("material_name"),
        lit(INSTALL_SHEET).alias("work_type"),
        col("destination").alias("site"),
        "qty",
        material_state().alias("material_state"),
    )


def build_removal_entries(
    items: DataFrame, keys: Sequence[str] = ITEM_KEY
) -> DataFrame:
    """Build a removal sheet line for each item. That sheet logs every move, so it includes installs."""
    return items.select(
        *keys, "asset_id", col("name").alias("asset_name"), "origin", "destination"
    )


def movement_reports(
    checked_requests: DataFrame, install_rows: DataFrame, removal_rows: DataFrame
) -> DataFrame:
    """Build the numbered report lines for each valid request: its base report's lines followed by its own.

    ``checked_requests`` must have one row per request. Any number of requests may extend the same base report.
    """
    valid_requests = checked_requests.filter(col("status") == "ok")
    requests_with_base = valid_requests.dropna(subset="base_file")
    request_files = requests_with_base.select(
        "request_id", "posted_at", col("base_file").alias("source_file")
    )
    base_files = request_files.select("source_file").distinct()
    referenced_lines = lookup_join(
        get_non_blank_lines(install_rows, removal_rows),
        base_files,
        ["source_file"],
        "semi",
    )
    numbered_lines = add_line_numbers(materialize(referenced_lines))
    base_lines = fan_out_join(
        request_files, numbered_lines, ["source_file"]
    ).withColumn("is_new", lit(False))

    base_line_counts = numbered_lines.groupBy("source_file", "sheet").agg(
        count("*").alias("taken")
    )
    line_offsets = lookup_join(
        request_files, base_line_counts, ["source_file"], "inner"
    )
    # A request without a base report can be numbered without a shuffle, unless different requests share an ID.
    ids_are_unique = (
        valid_requests.groupBy("request_id").count().filter(col("count") > 1).isEmpty()
    )
    is_standalone = col("base_file").isNull() & lit(ids_are_unique)
    appended_lines = _build_new_lines(valid_requests.filter(~is_standalone)).join(
        line_offsets.drop("posted_at"), ["request_id", "sheet"], "left"
    )
    new_lines = union_by_name(
        appended_lines,
        _build_new_lines_without_shuffle(valid_requests.filter(is_standalone)),
    ).withColumns(
        {"line_no": coalesce("taken", lit(0)) + col("nth"), "is_new": lit(True)}
    )
    return union_by_name(base_lines, new_lines).select(
        "request_id", "posted_at", "sheet", "line_no", "is_new", *CELL_COLUMNS
    )


def build_template_reports(checked_requests: DataFrame) -> DataFrame:
    """Build the lines of each valid request, with their ``row_no`` in an empty report template."""
    first_row = nested_literal(FIRST_TEMPLATE_ROWS, "map<string,bigint>")[col("sheet")]
    row_no = (first_row + col("nth") - 1).alias("row_no")
    return _build_new_lines(checked_requests).select(
        "request_id", "posted_at", "sheet", row_no, *CELL_COLUMNS
    )


def _build_new_lines(checked_requests: DataFrame) -> DataFrame:
    items = explode_items(checked_requests)
    keys = [*ITEM_KEY, "posted_at"]
    # A request's lines all come from one request body, so a window partition is no larger than that input row.
    line_number = row_number().over(
        Window.partitionBy("request_id", "sheet").orderBy("item_no")
    )
    return union_sheet_cells(
        build_install_entries(items, keys), build_removal_entries(items, keys), keys
    ).withColumn("nth", line_number)


def _build_new_lines_without_shuffle(checked_requests: DataFrame) -> DataFrame:
    """Build each request's lines without a shuffle, using an item's position among its sheet's items as ``nth``."""
    installs = explode_items(
        checked_requests.withColumn(
            "items", filter_items_by_type("items", INSTALL_ITEM)
        )
    )
    keys = [*ITEM_KEY, "posted_at"]
    lines = union_sheet_cells(
        build_install_entries(installs, keys),
        build_removal_entries(explode_items(checked_requests), keys),
        keys,
    )
    return lines.withColumnRenamed("item_no", "nth")


def check_origins(requests: DataFrame, registers: DataFrame) -> DataFrame:
    """Check the origin of each item with an asset number against the register snapshot valid as of its posting date.

    Statuses in order of precedence: ``no_snapshot``, ``not_booked``, ``no_origin``, ``ok``, ``other_site``.
    """
    posted_date = utc_date("posted_at").alias("day")
    # One row per day, so this is small enough to broadcast.
    as_of_dates = broadcast(
        resolve_as_of_dates(requests.select(posted_date), registers, "snapshot_date")
    )
    items = get_request_items(requests, "posted_at", "asset_id", "origin").filter(
        has_asset_number()
    )
    items = materialize(
        items.select("*", posted_date).join(as_of_dates, "day").drop("day", "posted_at")
    )

    join_keys = ["asset_id", "snapshot_date"]
    bookings = registers.filter(is_main_record()).select(
        *join_keys, col("site").alias("origin")
    )
    bookings = materialize(
        lookup_join(
            bookings, items.select(join_keys).distinct(), join_keys, "semi"
        ).distinct()
    )
    flagged_items = lookup_join(
        items,
        bookings.select(join_keys).distinct().withColumn("booked", lit(True)),
        join_keys,
    )
    flagged_items = lookup_join(
        flagged_items,
        bookings.withColumn("at_origin", lit(True)),
        [*join_keys, "origin"],
    )
    status = (
        when(col("snapshot_date").isNull(), "no_snapshot")
        .when(col("booked").isNull(), "not_booked")
        .when(col("origin").isNull(), "no_origin")
        .when(col("at_origin"), "ok")
        .otherwise("other_site")
    )
    return flagged_items.select(*items.columns, status.alias("status"))


def equipment_swaps(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the distinct requests and sites for each pair of a removed model and the model that replaced it.

    Each site visit is aggregated to sets of removed and installed models first, so the catalog size bounds the fan-out.
    """
    items = get_request_items(
        requests, "item_type", "name", "base_station", "destination"
    )
    items = catalog.labelled(
        items.withColumn("site", work_site()).dropna(subset="site"), "name"
    )
    visits = items.groupBy("request_id", "site").agg(
        collect_set(when(is_removal(), col("equipment"))).alias("removed"),
        collect_set(when(is_install(), col("equipment"))).alias("installed"),
    )
    return (
        visits.withColumn("removed", explode("removed"))
        .withColumn("installed", explode("installed"))
        .groupBy("removed", "installed")
        .agg(
            count_distinct("request_id").alias("requests"),
            count_distinct("site").alias("sites"),
        )
    )
