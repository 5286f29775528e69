"""Stocktake planning queries that select the sites to visit and the assets to verify."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.plans import builds, stocktaking
from siteledger.plans.label_suggestions import compute_held_out_accuracy, suggest_labels
from siteledger.queries import sql_parts as sql
from siteledger.session import resolve_output_dir
from siteledger.sinks.tables import store
from siteledger.sources.tables import Tables

TRANSFER_GROUPS_SQL = f"""
WITH RECURSIVE moves AS (
    FROM (SELECT {sql.place("origin")} AS a, {sql.place("destination")} AS b FROM removal_rows)
    WHERE a <> b AND regexp_full_match(a, '[A-Z]{{2}}[0-9]{{7}}') AND regexp_full_match(b, '[A-Z]{{2}}[0-9]{{7}}')
),
links AS (SELECT a, b FROM moves UNION ALL SELECT b, a FROM moves),
reached(site, other) AS (SELECT a, a FROM links UNION SELECT site, b FROM reached JOIN links ON a = other)
SELECT site, min(other) AS group_site, count(*) AS group_size FROM reached GROUP BY 1
"""


def transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of sites linked by equipment transfers, so each group can be counted together."""
    return stocktaking.find_transfer_groups(
        Tables(spark, data_dir).read("removal_rows")
    )


ASSET_ROUTE_TRACE_SQL = f"""
WITH RECURSIVE moves AS (
    FROM (SELECT DISTINCT asset_id, {sql.place("origin")} AS place, {sql.place("destination")} AS target
          FROM removal_rows)
    WHERE asset_id <> 'ТМЦ' AND place <> target AND place NOT IN ('', 'NULL') AND target NOT IN ('', 'NULL')
),
starts AS (
    FROM (SELECT DISTINCT asset_id, {sql.place("site")} AS place FROM {sql.LATEST_REGISTER} WHERE sub_no = '0')
    WHERE place NOT IN ('', 'NULL')
),
reached(asset_id, place, hops) USING KEY (asset_id, place) AS (
    SELECT asset_id, place, 0 FROM starts
    WHERE asset_id IN (SELECT asset_id FROM starts JOIN moves USING (asset_id, place))
    UNION ALL
    SELECT DISTINCT asset_id, target, hops + 1 FROM reached JOIN moves USING (asset_id, place)
    WHERE NOT EXISTS (FROM recurring.reached seen WHERE seen.asset_id = moves.asset_id AND seen.place = target)
)
SELECT *, NOT EXISTS (FROM moves WHERE moves.asset_id = reached.asset_id AND moves.place = reached.place) AS is_end
FROM reached
"""


def asset_route_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse the undated reported moves from each asset's booked location to find all its possible locations."""
    tables = Tables(spark, data_dir)
    return stocktaking.trace_asset_routes(
        tables.newest("asset_register"), tables.read("removal_rows")
    )


def stocktake_sample(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of assets, stratified by location, for a physical count."""
    return stocktaking.sample_stocktake_assets(
        Tables(spark, data_dir).newest("asset_register"), fraction, seed
    )


MISSING_COMPANION_UNITS_SQL = f"""
WITH present AS (
    SELECT *, count(*) OVER (PARTITION BY equipment) AS sites
    FROM (SELECT DISTINCT site, {sql.label("unit_type")} AS equipment FROM {sql.RADIO})
    WHERE site IS NOT NULL AND equipment IS NOT NULL
),
implications AS (
    SELECT a.equipment AS implied_by, b.equipment AS missing, count(*) AS support, count(*) / a.sites AS confidence
    FROM present a JOIN present b ON a.site = b.site AND a.equipment <> b.equipment
    GROUP BY a.equipment, b.equipment, a.sites HAVING support >= 5 AND confidence >= 0.8
)
SELECT site, missing, implied_by, support, confidence FROM present JOIN implications ON equipment = implied_by
WHERE NOT EXISTS (FROM present other WHERE other.site = present.site AND other.equipment = missing)
QUALIFY row_number() OVER (PARTITION BY site, missing ORDER BY confidence DESC, implied_by) = 1
"""


def missing_companion_units(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: int = 5,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine association rules between equipment models and list the sites missing an expected companion model."""
    tables = Tables(spark, data_dir)
    return builds.find_missing_companions(
        tables.newest("radio_hw"), tables.catalog(), min_support, min_confidence
    )


def site_profiles(
    spark: SparkSession, data_dir: str, *, num_profiles: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster sites by hardware configuration and compute an outlier score for each site."""
    tables = Tables(spark, data_dir)
    return builds.cluster_site_profiles(
        tables.newest("radio_hw"), tables.catalog(), num_profiles, seed
    )


def suggest_equipment_labels(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Suggest equipment labels for asset names with a missing or mistyped code, and write the held-out accuracy."""
    tables = Tables(spark, data_dir)
    output = resolve_output_dir(spark, output)
    suggestions = store(
        suggest_labels(tables.newest("asset_register"), tables.catalog()),
        output,
        "label_suggestions",
    )
    store(compute_held_out_accuracy(suggestions), output, "label_accuracy")
    return suggestions
