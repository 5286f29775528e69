"""Find typical base station hardware builds and the sites that deviate from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    sort_array,
    struct,
    transform,
)

from siteledger.operators.clustering import Clusters
from siteledger.operators.joins import lookup_join
from siteledger.operators.labelling import Catalog
from siteledger.session import materialize


def find_missing_companions(
    radio_hw: DataFrame,
    catalog: Catalog,
    min_support: int = 5,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Use association rules to find models that a site lacks but that usually accompany a model it has.

    Model A implies model B if at least ``min_support`` sites have both, and those make up at least
    ``min_confidence`` of the sites that have A. Pairs are generated per distinct build (a set of catalog
    models) and weighted by its site count, rather than generated per site.
    """
    sites_df = (
        _label_units(radio_hw, catalog)
        .groupBy("site")
        .agg(sort_array(collect_set("equipment")).alias("build"))
    )
    sites_df = materialize(sites_df)
    build_models_df = (
        sites_df.groupBy("build").count().withColumn("implied_by", explode("build"))
    )
    model_support_df = build_models_df.groupBy("implied_by").agg(
        F.sum("count").alias("having")
    )
    pair_support_df = (
        build_models_df.withColumn(
            "missing", explode(array_remove("build", col("implied_by")))
        )
        .groupBy("implied_by", "missing")
        .agg(F.sum("count").alias("support"))
    )
    rules_df = (
        lookup_join(pair_support_df, model_support_df, ["implied_by"], "inner")
        .withColumn("confidence", col("support") / col("having"))
        .filter((col("support") >= min_support) & (col("confidence") >= min_confidence))
    )
    strongest_rule = F.min(
        struct(-col("confidence"), "implied_by", "support", "confidence")
    ).alias("strongest")
    missing_by_build_df = (
        lookup_join(build_models_df, rules_df, ["implied_by"], "inner")
        .filter(~array_contains("build", col("missing")))
        .groupBy("build", "missing")
        .agg(strongest_rule)
    )
    missing_by_site_df = lookup_join(sites_df, missing_by_build_df, ["build"], "inner")
    return missing_by_site_df.select(
        "site",
        "missing",
        "strongest.implied_by",
        "strongest.support",
        "strongest.confidence",
    )


def cluster_site_profiles(
    radio_hw: DataFrame, catalog: Catalog, num_profiles: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster sites by k-means on their model shares, returning each site's ``profile`` and centroid ``distance``.

    Feature vectors are sparse, and sites with identical shares are clustered as a single weighted build.
    """
    model_counts_df = (
        _label_units(radio_hw, catalog).groupBy("site", "equipment").count()
    )
    site_models = sort_array(collect_list(struct("equipment", "count")))
    model_shares = transform(
        "owned", lambda model: struct(model["equipment"], model["count"] / col("units"))
    )
    sites_df = materialize(
        model_counts_df.groupBy("site")
        .agg(F.sum("count").alias("units"), site_models.alias("owned"))
        .select(
            "site",
            "units",
            model_shares.cast("array<struct<part: string, share: double>>").alias(
                "mix"
            ),
        )
    )
    builds_df = materialize(sites_df.groupBy("mix").agg(count("*").alias("weight")))
    clustered_df = Clusters.fit(builds_df, num_profiles, seed).place(sites_df)
    return clustered_df.select(
        "site", "units", col("cluster").alias("profile"), "distance"
    )


def _label_units(radio_hw: DataFrame, catalog: Catalog) -> DataFrame:
    return catalog.labelled(radio_hw.dropna(subset="site"), "unit_type")
