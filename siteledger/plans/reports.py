"""Crew reports: installation and removal sheet lines, and their reconciliation with other records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    conv,
    count,
    count_distinct,
    count_if,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from siteledger.functions.aggregates import collect_in_order, total
from siteledger.functions.evaluation import evaluate_once
from siteledger.functions.quantities import AMOUNT_TYPE, parse_amount
from siteledger.functions.records import (
    any_not_null,
    has_asset_number,
    in_region,
    is_populated,
    is_main_record,
    normalize_place,
)
from siteledger.functions.text import normalize_name
from siteledger.operators.joins import lookup_join
from siteledger.operators.ordering import with_row_number
from siteledger.operators.rows import union_by_name
from siteledger.operators.similarity import find_similar_names
from siteledger.plans.sites import Contractors
from siteledger.session import materialize
from siteledger.vocabulary import (
    CONTRACTORS,
    DEFAULT_REGION,
    INSTALL_SHEET,
    NEW_MATERIAL,
    REMOVAL_SHEET,
)

INSTALL_COLUMNS = ["material_name", "work_type", "site", "qty", "material_state"]
REMOVAL_COLUMNS = ["asset_id", "asset_name", "origin", "destination"]
CELL_COLUMNS = ["cell_a", "cell_b", "cell_c", "cell_d", "cell_e"]


def new_installs(install_rows: DataFrame) -> DataFrame:
    """Return the lines that install new material at a site."""
    return install_rows.filter(
        is_populated("site") & (col("material_state") == NEW_MATERIAL)
    )


def filter_site_bound_removals(
    removal_rows: DataFrame, region: str = DEFAULT_REGION
) -> DataFrame:
    """Return the removals that have an origin and whose destination is in the region."""
    return removal_rows.filter(
        is_populated("origin") & in_region("destination", region)
    )


def union_sheet_cells(
    installs: DataFrame, removals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union both sheets into a common schema: the keys, ``sheet``, and ``cell_a`` to ``cell_e``."""

    def select_cells(lines: DataFrame, sheet: str, columns: list[str]) -> DataFrame:
        renamed = [col(name).alias(cell) for name, cell in zip(columns, CELL_COLUMNS)]
        return lines.select(*keys, lit(sheet).alias("sheet"), *renamed)

    return union_by_name(
        select_cells(installs, INSTALL_SHEET, INSTALL_COLUMNS),
        select_cells(removals, REMOVAL_SHEET, REMOVAL_COLUMNS),
    )


def get_non_blank_lines(install_rows: DataFrame, removal_rows: DataFrame) -> DataFrame:
    """Return the cells of all non-blank report lines, keyed by ``source_file``, ``sheet`` and ``row_no``."""
    return union_sheet_cells(
        install_rows, removal_rows, ["source_file", "row_no"]
    ).filter(any_not_null(CELL_COLUMNS))


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a consecutive, 1-based ``line_no`` within each report and sheet."""
    return with_row_number(lines, ["source_file", "sheet"], ["row_no"], "line_no")


def combine_reports(
    install_rows: DataFrame, removal_rows: DataFrame, region: str = DEFAULT_REGION
) -> DataFrame:
    """Union the new installs and site-bound removals of all reports into the common cell schema."""
    installs = new_installs(install_rows)
    removals = filter_site_bound_removals(removal_rows, region)
    lines = union_sheet_cells(installs, removals, ["source_file", "row_no"])
    return lines.select(
        col("source_file").alias("file_path"), "sheet", "row_no", *CELL_COLUMNS
    )


def report_contents(
    files: DataFrame, install_rows: DataFrame, removal_rows: DataFrame
) -> DataFrame:
    """Return one record per file, nesting lines with a location as ``installs`` and ``removals`` in sheet order.

    Collecting the lines is safe because a record is no larger than the workbook a single task has already read.
    """
    lines = _get_lines_with_location(
        files.select("file_path"), install_rows, removal_rows
    )
    return lines.groupBy("file_path").agg(
        *[collect_in_order(name, "row_no") for name in ("installs", "removals")]
    )


def report_status(
    files: DataFrame, install_rows: DataFrame, removal_rows: DataFrame
) -> DataFrame:
    """Return each file's ``status`` and ``error`` and, for ``ok`` files, per-sheet counts of lines with a location."""
    counts = (
        _get_lines_with_location(
            files.filter(col("status") == "ok").select("file_path"),
            install_rows,
            removal_rows,
        )
        .groupBy("file_path")
        .agg(
            count("installs").alias("install_lines"),
            count("removals").alias("removal_lines"),
        )
    )
    return files.join(counts, "file_path", "left")


def site_totals(
    install_rows: DataFrame, removal_rows: DataFrame, region: str = DEFAULT_REGION
) -> DataFrame:
    """Count each site's ``new_installs``, inbound moves (``arrivals``) and distinct ``reports`` containing either."""
    arrivals = filter_site_bound_removals(removal_rows, region).withColumnRenamed(
        "destination", "site"
    )
    lines = union_by_name(
        new_installs(install_rows).select(
            "source_file", "site", lit(1).alias("install")
        ),
        arrivals.select("source_file", "site", lit(1).alias("arrival")),
    )
    return lines.groupBy("site").agg(
        count("install").alias("new_installs"),
        count("arrival").alias("arrivals"),
        count_distinct("source_file").alias("reports"),
    )


def find_duplicate_reports(
    install_rows: DataFrame, removal_rows: DataFrame
) -> DataFrame:
    """Find reports that have the same lines in the same order, and return each with its duplicate group.

    Each line is hashed with its position, and the hashes are XORed into a 180-bit fingerprint of the
    report. This avoids collecting a report's lines or comparing reports pairwise.
    """
    lines = add_line_numbers(get_non_blank_lines(install_rows, removal_rows))
    hashed = lines.select(
        "source_file",
        sha2(to_json(struct("sheet", "line_no", *CELL_COLUMNS)), 256).alias("digest"),
    )
    xor_chunks = [
        bit_xor(conv(substring("digest", start, 15), 16, 10).cast("bigint"))
        for start in (1, 16, 31)
    ]
    fingerprint = array(*xor_chunks).alias("fingerprint")
    reports = materialize(
        hashed.groupBy("source_file").agg(fingerprint, count("*").alias("line_count"))
    )
    content_keys = ["fingerprint", "line_count"]
    groups = reports.groupBy(*content_keys).agg(
        F.min("source_file").alias("group_file"), count("*").alias("group_size")
    )
    duplicates = lookup_join(
        reports, groups.filter(col("group_size") > 1), content_keys, "inner"
    )
    return duplicates.select("source_file", "group_file", "group_size", "line_count")


def removal_posting_status(removal_rows: DataFrame, register: DataFrame) -> DataFrame:
    """Classify each reported asset move as ``not_booked``, ``posted``, ``unposted`` or booked ``elsewhere``."""
    moves = _get_asset_moves(removal_rows)
    bookings = (
        register.filter(is_main_record())
        .select("asset_id", normalize_place("site").alias("place"))
        .distinct()
    )
    bookings = materialize(
        lookup_join(bookings, moves.select("asset_id").distinct(), ["asset_id"], "semi")
    )
    flagged = flag_listed_assets(moves, bookings, "booked")
    flagged = flag_listed_assets(
        flagged, bookings, "at_destination", normalize_place("destination")
    )
    flagged = flag_listed_assets(
        flagged, bookings, "at_origin", normalize_place("origin")
    )
    status = (
        when(~col("booked"), "not_booked")
        .when(col("at_destination"), "posted")
        .when(col("at_origin"), "unposted")
        .otherwise("elsewhere")
    )
    return flagged.select(*moves.columns, status.alias("status"))


def removals_without_return(
    removal_rows: DataFrame, returns: DataFrame, contractors: Contractors = CONTRACTORS
) -> DataFrame:
    """Find assets sent to a contractor's warehouse that have no logistics return logged from the same origin."""
    warehouses = [code for codes in contractors.values() for code in codes]
    sent = _get_asset_moves(removal_rows).filter(
        normalize_place("destination").isin(warehouses)
    )
    logged = returns.select("asset_id", normalize_place("site").alias("place"))
    unlogged = (
        flag_listed_assets(sent, logged, "logged", normalize_place("origin"))
        .filter(~col("logged"))
        .drop("logged")
    )
    return flag_listed_assets(unlogged, logged, "logged_elsewhere")


def flag_listed_assets(
    df: DataFrame, lookup: DataFrame, flag_col: str, place: Column | None = None
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether the row's ``asset_id`` is in ``lookup``, at ``place`` if given.

    Each flag uses its own join on deduplicated keys, so an asset listed at several locations does not duplicate rows.
    """
    keys = ["asset_id"] if place is None else ["asset_id", "place"]
    keyed = df if place is None else df.withColumn("place", place)
    joined = lookup_join(
        keyed, lookup.select(keys).distinct().withColumn(flag_col, lit(True)), keys
    )
    return joined.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def material_balance(stock: DataFrame, install_rows: DataFrame) -> DataFrame:
    """Compare stock ``on_hand`` with new material ``installed`` per material, and count unparseable quantities."""
    in_stock = col("in_stock")
    qty = parse_amount("qty")
    lines = union_by_name(
        stock.select("material_name", "qty", lit(True).alias("in_stock")),
        new_installs(install_rows).select(
            "material_name", "qty", lit(False).alias("in_stock")
        ),
    )
    # Pre-aggregate by raw name so that each distinct spelling is normalized only once.
    totals_by_raw_name = lines.groupBy("material_name").agg(
        F.sum(when(in_stock, qty)).alias("on_hand"),
        F.sum(when(~in_stock, qty)).alias("installed"),
        count_if(qty.isNull()).alias("unread_rows"),
    )
    on_hand = total("on_hand", AMOUNT_TYPE)
    installed = total("installed", AMOUNT_TYPE)
    return (
        totals_by_raw_name.withColumn(
            "material", evaluate_once(normalize_name("material_name"))
        )
        .filter(col("material") != "")
        .groupBy("material")
        .agg(
            on_hand.alias("on_hand"),
            installed.alias("installed"),
            (on_hand - installed).cast(AMOUNT_TYPE).alias("difference"),
            F.sum("unread_rows").alias("unread_rows"),
        )
    )


def match_material_names(
    install_rows: DataFrame, stock: DataFrame, threshold: float = 0.75
) -> DataFrame:
    """Fuzzy-match crew-entered names of new materials to stock names, skipping names with an exact match."""

    def get_normalized_names(lines: DataFrame) -> DataFrame:
        raw_names = lines.select("material_name").dropna().distinct()
        return (
            raw_names.select(
                evaluate_once(normalize_name("material_name")).alias("name")
            )
            .dropna()
            .distinct()
        )

    stock_names = get_normalized_names(stock)
    unmatched_names = get_normalized_names(
        install_rows.filter(col("material_state") == NEW_MATERIAL)
    ).join(stock_names, "name", "anti")
    return find_similar_names(
        unmatched_names.toDF("typed_name"), stock_names.toDF("stock_name"), threshold
    )


def _get_asset_moves(removal_rows: DataFrame) -> DataFrame:
    moves = removal_rows.filter(has_asset_number() & is_populated("origin"))
    return moves.select("source_file", "row_no", "asset_id", "origin", "destination")


def _get_lines_with_location(
    files: DataFrame, install_rows: DataFrame, removal_rows: DataFrame
) -> DataFrame:
    """Return one row per file plus one per line with a location, filling null cells with empty strings."""

    def to_line_structs(
        df: DataFrame, location_col: str, columns: list[str], struct_col: str
    ) -> DataFrame:
        with_location = df.filter(is_populated(location_col)).fillna("", columns)
        return with_location.select(
            col("source_file").alias("file_path"),
            "row_no",
            struct(*columns).alias(struct_col),
        )

    return union_by_name(
        files,
        to_line_structs(install_rows, "site", INSTALL_COLUMNS, "installs"),
        to_line_structs(removal_rows, "origin", REMOVAL_COLUMNS, "removals"),
    )
