"""Track asset moves over time to measure register posting delays and find gaps in the chain of custody."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    datediff,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from siteledger.functions.constants import nested_literal
from siteledger.functions.records import (
    has_asset_number,
    is_main_record,
    normalize_place_or_null,
)
from siteledger.functions.times import utc_date
from siteledger.operators.joins import lookup_join
from siteledger.operators.ordering import with_row_number
from siteledger.operators.snapshots import dates
from siteledger.plans.movements import ITEM_KEY
from siteledger.session import materialize
from siteledger.sources.requests import get_request_items
from siteledger.vocabulary import UNDECIDED_LOCATION


def asset_moves(requests_df: DataFrame) -> DataFrame:
    """Return the request items that have an asset number. Locations are normalised, and null if blank or undecided."""
    items_df = get_request_items(
        requests_df, "posted_at", "asset_id", "origin", "destination"
    ).filter(has_asset_number())
    undecided_location = lit(UNDECIDED_LOCATION.upper())
    return items_df.withColumns(
        {
            column: nullif(normalize_place_or_null(column), undecided_location)
            for column in ("origin", "destination")
        }
    )


def posting_delays(moves_df: DataFrame, registers_df: DataFrame) -> DataFrame:
    """For each move with a destination, determine whether and when the register first recorded the asset there.

    ``status`` is the first of the following that applies:

    - ``before_records``: the move predates the first snapshot, so its delay is unknown;
    - ``posted``: a snapshot on or after the move date shows the asset there, and ``posted_on`` is the earliest;
    - ``too_recent``: no snapshot has been taken since the move;
    - ``superseded``: the asset had moved to another location by the next snapshot;
    - ``unposted``: none of the above.

    ``delay_days`` is set only for posted moves. It is an upper bound, because snapshots are days apart.
    """
    arrival_keys = ["asset_id", "destination"]
    snapshot_dates = dates(registers_df, "snapshot_date")
    moves_df = moves_df.dropna(subset=arrival_keys).withColumn(
        "moved_on", utc_date("posted_at")
    )
    next_snapshot_date = _first_date_since_move(
        nested_literal(list(map(str, snapshot_dates)), "array<date>")
    )
    moves_df = materialize(moves_df.withColumn("due_on", next_snapshot_date))
    bookings_df = registers_df.filter(is_main_record()).withColumn(
        "destination", normalize_place_or_null("site")
    )
    bookings_df = lookup_join(
        bookings_df, moves_df.select("asset_id").distinct(), ["asset_id"], "semi"
    )
    booking_dates_df = bookings_df.groupBy(*arrival_keys).agg(
        collect_set("snapshot_date").alias("dates")
    )
    latest_destination = max_by("destination", struct("posted_at", *ITEM_KEY)).alias(
        "last_place"
    )
    moves_df = lookup_join(
        moves_df,
        moves_df.groupBy("asset_id", "due_on").agg(latest_destination),
        ["asset_id", "due_on"],
    )

    booked_on = _first_date_since_move(col("dates"))
    status = (
        when(col("moved_on") < lit(min(snapshot_dates, default=None)), "before_records")
        .when(booked_on.isNotNull(), "posted")
        .when(col("due_on").isNull(), "too_recent")
        .when(col("destination") != col("last_place"), "superseded")
        .otherwise("unposted")
    )
    classified_df = lookup_join(moves_df, booking_dates_df, arrival_keys).withColumn(
        "status", status
    )
    posted_on = when(col("status") == "posted", booked_on).alias("posted_on")
    postings_df = classified_df.select(
        *ITEM_KEY, *arrival_keys, "moved_on", "status", posted_on
    )
    return postings_df.withColumn("delay_days", datediff("posted_on", "moved_on"))


def _first_date_since_move(date_array: Column) -> Column:
    return array_min(F.filter(date_array, lambda day: day >= col("moved_on")))


def custody_gaps(moves_df: DataFrame) -> DataFrame:
    """Return the moves whose origin differs from the asset's previous destination, indicating an unreported move.

    A duplicate of the previous move, such as a resent request, does not count as a gap.
    """
    moves_df = materialize(
        with_row_number(
            materialize(moves_df), ["asset_id"], ["posted_at", *ITEM_KEY], "move_no"
        )
    )
    previous_moves_df = moves_df.select(
        "asset_id",
        (col("move_no") + 1).alias("move_no"),
        col("request_id").alias("previous_request"),
        col("origin").alias("previous_origin"),
        col("destination").alias("left_at"),
    )
    is_duplicate = struct("origin", "destination") == struct(
        "previous_origin", "left_at"
    )
    gaps_df = moves_df.join(previous_moves_df, ["asset_id", "move_no"]).filter(
        (col("origin") != col("left_at")) & ~is_duplicate
    )
    return gaps_df.select(
        *ITEM_KEY,
        "asset_id",
        "previous_request",
        "left_at",
        col("origin").alias("found_at"),
    )
