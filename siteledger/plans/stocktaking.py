"""Stocktake planning: group related sites, trace possible asset locations and sample assets to check."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, lit, xxhash64

from siteledger.functions.records import (
    has_asset_number,
    is_main_record,
    is_site,
    normalize_place_or_null,
    normalize_place,
)
from siteledger.operators.graphs import connected_groups, find_reachable_nodes
from siteledger.operators.joins import lookup_join
from siteledger.operators.ordering import with_row_number
from siteledger.session import materialize


def find_transfer_groups(removal_rows: DataFrame) -> DataFrame:
    """Assign each site that exchanged equipment with another to its connected component in the transfer graph."""
    moves = removal_rows.select(
        normalize_place("origin").alias("a"), normalize_place("destination").alias("b")
    )
    members = connected_groups(moves.filter(is_site("a") & is_site("b"))).toDF(
        "site", "group_site"
    )
    return lookup_join(
        members,
        members.groupBy("group_site").agg(count("*").alias("group_size")),
        ["group_site"],
        "inner",
    )


def trace_asset_routes(register: DataFrame, removal_rows: DataFrame) -> DataFrame:
    """For each asset that left its booked location, find every location reachable from there via its own moves.

    Reports are undated, so any of these locations may be the current one; ``is_end`` marks those with
    no outgoing move.
    """
    node_keys = ["asset_id", "node"]
    moves = removal_rows.filter(has_asset_number()).select(
        "asset_id",
        normalize_place_or_null("origin").alias("node"),
        normalize_place_or_null("destination").alias("peer"),
    )
    moves = materialize(moves.filter(col("node") != col("peer")).distinct())
    origins = moves.select(node_keys).distinct()
    main_records = register.filter(is_main_record())
    bookings = (
        main_records.select("asset_id", normalize_place_or_null("site").alias("node"))
        .dropna()
        .distinct()
    )
    moved_assets = (
        bookings.join(origins, node_keys, "semi").select("asset_id").distinct()
    )
    start_nodes = materialize(lookup_join(bookings, moved_assets, ["asset_id"], "semi"))
    edges = lookup_join(
        moves, start_nodes.select("asset_id").distinct(), ["asset_id"], "semi"
    )
    reachable = find_reachable_nodes(edges, start_nodes, "asset_id").join(
        origins.withColumn("left", lit(True)), node_keys, "left"
    )
    return reachable.select(
        "asset_id",
        col("node").alias("place"),
        "hops",
        col("left").isNull().alias("is_end"),
    )


def sample_stocktake_assets(
    register: DataFrame, share: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of ``share`` of each site's assets (at least one), numbered by ``draw_no``.

    Assets are ranked by a seeded hash, so the sample is deterministic for a given seed regardless of row order.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    assets = materialize(
        register.filter(is_main_record()).select("site", "asset_id").dropna().distinct()
    )
    site_counts = assets.groupBy("site").agg(count("*").alias("site_assets"))
    hashed = assets.withColumn(
        "ticket", xxhash64(lit(seed).cast("bigint"), "site", "asset_id")
    )
    ranked = lookup_join(
        with_row_number(hashed, ["site"], ["ticket", "asset_id"], "draw_no"),
        site_counts,
        ["site"],
        "inner",
    )
    sample_size = ceil(col("site_assets") * lit(Decimal(str(share))))
    return ranked.filter(col("draw_no") <= sample_size).select(
        "site", "draw_no", "site_assets", "asset_id"
    )
