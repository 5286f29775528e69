"""Predicates and derived columns for register, hardware and report rows."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, trim, upper, when

from siteledger.functions.patterns import matches
from siteledger.vocabulary import (
    MAIN_RECORD_SUB_NO,
    NEW_MATERIAL,
    NO_ASSET_PLACEHOLDER,
    NULL_TEXT,
    USED_MATERIAL,
)


def is_main_record() -> Column:
    """Check whether a register row is an asset's main record rather than an add-on."""
    return col("sub_no") == MAIN_RECORD_SUB_NO


def has_asset_number() -> Column:
    """Check whether ``asset_id`` identifies an asset, i.e. is neither null nor the placeholder used for materials."""
    return col("asset_id") != NO_ASSET_PLACEHOLDER


def is_populated(column: str) -> Column:
    """Check whether a report cell has a value, i.e. is neither null nor the string ``null``."""
    return col(column) != NULL_TEXT


def any_not_null(columns: Sequence[str]) -> Column:
    """Check whether at least one of the string columns is not null."""
    return coalesce(*columns).isNotNull()


def in_region(place_col: str, region: str, *, ignore_case: bool = True) -> Column:
    """Check whether the place name contains the region code."""
    return (
        matches(place_col, re.escape(region))
        if ignore_case
        else col(place_col).contains(region)
    )


def matches_place_filter(place_col: str, places: str | Sequence[str] | None) -> Column:
    """Check whether the column matches the given place or places. ``None`` matches any non-null place."""
    if places is None:
        return col(place_col).isNotNull()
    return col(place_col).isin([places] if isinstance(places, str) else list(places))


def normalize_place(place_col: Column | str) -> Column:
    """Trim and uppercase a place name so that manually entered values can be compared."""
    return upper(trim(place_col))


def normalize_place_or_null(place_col: Column | str) -> Column:
    """Normalize a place name, returning null if it is blank or the string ``null``."""
    normalized = normalize_place(place_col)
    return when(~normalized.isin("", NULL_TEXT.upper()), normalized)


def is_site(place_col: str) -> Column:
    """Check whether a normalized place is a site rather than a warehouse or an account."""
    return col(place_col).rlike(r"^[A-Z]{2}[0-9]{7}\z")


def link_unit_type() -> Column:
    """Return a microwave-link unit's board type, falling back to the chassis type for chassis rows."""
    return coalesce("board_type", "chassis_type")


def material_state() -> Column:
    """Classify materials with the no-asset placeholder as new, and all others (including unknown items) as used."""
    return when(col("asset_id") == NO_ASSET_PLACEHOLDER, NEW_MATERIAL).otherwise(
        USED_MATERIAL
    )
