"""Assets booked at each site and contractor returns from it."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode_outer, when

from siteledger.functions.aggregates import total
from siteledger.functions.patterns import matches, require_valid_pattern
from siteledger.functions.records import in_region, is_main_record, matches_place_filter
from siteledger.operators.nesting import nest_by_key, nest_paginated
from siteledger.operators.rows import union_by_name
from siteledger.vocabulary import CONTRACTORS, DEFAULT_CONTRACTOR, DEFAULT_REGION

Contractors = Mapping[str, Sequence[str]]

RETURN_COLUMNS = [
    "asset_id",
    "asset_name",
    "site",
    "destination",
    "contractor_code",
    "qty",
    "remark",
    "request_no",
]


def filter_regional_assets(
    register: DataFrame, region: str = DEFAULT_REGION
) -> DataFrame:
    """Return all register lines, including add-ons, whose site name contains the region code (case-insensitive)."""
    return register.filter(in_region("site", region)).select(
        "asset_id", "sub_no", "asset_name", "site"
    )


def site_assets(
    register: DataFrame, sites: str | Sequence[str] | None = None, pattern: str = ""
) -> DataFrame:
    """Return main asset records with a non-null name, optionally filtered by ``sites`` and a name ``pattern``."""
    require_valid_pattern(register.sparkSession, pattern)
    name_filter = (
        matches("asset_name", pattern) if pattern else col("asset_name").isNotNull()
    )
    assets = register.filter(
        is_main_record() & matches_place_filter("site", sites) & name_filter
    )
    return assets.select("asset_id", "asset_name", "batch", "site")


def filter_site_returns(
    returns: DataFrame,
    sites: str | Sequence[str] | None = None,
    contractor: str = DEFAULT_CONTRACTOR,
    contractors: Contractors = CONTRACTORS,
) -> DataFrame:
    """Filter returns to those whose code matches one of the contractor's warehouses, and to ``sites`` if given."""
    if contractor not in contractors:
        raise ValueError(
            f"unknown contractor {contractor!r}; choose one of {', '.join(contractors)}"
        )
    return returns.filter(
        matches_place_filter("site", sites)
        & _matches_warehouse_code(contractors[contractor])
    ).select(RETURN_COLUMNS)


def site_balance(
    assets: DataFrame, returns: DataFrame, sites: DataFrame | None = None
) -> DataFrame:
    """Return one record per site, nesting its assets as ``balance_site`` and its returns as ``refund_logistic``.

    Given a table of distinct ``sites``, exactly those sites get a record, and other locations are filtered
    out before their lines are aggregated.
    """
    return nest_by_key(_get_balance_sections(assets, returns), "site", sites)


def site_balance_pages(
    assets: DataFrame, returns: DataFrame, page_size: int = 500
) -> DataFrame:
    """Paginate each location's balance so that record size stays bounded, even for the largest warehouses."""
    return nest_paginated(_get_balance_sections(assets, returns), "site", page_size)


def contractor_returns_status(
    returns: DataFrame, register: DataFrame, contractors: Contractors = CONTRACTORS
) -> DataFrame:
    """Aggregate returns by contractor and site, counting the returned assets that are ``still_booked`` there.

    A line is attributed to every contractor whose warehouse code it matches, or to ``unassigned`` if none match.
    """
    matched_contractors = array_compact(
        array(
            *[
                when(_matches_warehouse_code(codes), name)
                for name, codes in contractors.items()
            ]
        )
    )
    lines = returns.withColumn("contractor", explode_outer(matched_contractors)).fillna(
        "unassigned", "contractor"
    )
    booked = register.filter(is_main_record()).select("asset_id", "site").distinct()
    still_booked = (
        lines.select("contractor", "site", "asset_id")
        .distinct()
        .join(booked, ["asset_id", "site"], "semi")
    )
    requests = lines.groupBy("contractor", "site", "request_no").agg(
        count("*").alias("lines"), F.sum("qty").alias("qty")
    )
    return (
        union_by_name(requests, still_booked)
        .groupBy("contractor", "site")
        .agg(
            total("lines").alias("line_count"),
            total("qty").alias("qty"),
            count("request_no").alias("requests"),
            count("asset_id").alias("still_booked"),
        )
    )


def _get_balance_sections(
    assets: DataFrame, returns: DataFrame
) -> dict[str, DataFrame]:
    return {"balance_site": assets, "refund_logistic": returns}


def _matches_warehouse_code(codes: Sequence[str]) -> Column:
    return matches("contractor_code", "|".join(map(re.escape, codes)))
