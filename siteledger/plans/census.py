"""Count the units of each catalog model per site, in the asset register (book) and as installed (field).

In this module, labels keep the spelling of the source text unless ``canonical`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from siteledger.functions.records import in_region, is_main_record
from siteledger.operators.labelling import Catalog
from siteledger.vocabulary import DEFAULT_REGION


def filter_regional_register(
    register: DataFrame, region: str = DEFAULT_REGION
) -> DataFrame:
    """Keep the register rows that a census counts: main records whose site has the region code (case-sensitive)."""
    return register.filter(
        is_main_record() & in_region("site", region, ignore_case=False)
    )


def book_census(
    register: DataFrame,
    catalog: Catalog,
    region: str = DEFAULT_REGION,
    *,
    per: Sequence[str] = ("snapshot_date",),
    canonical: bool = False,
) -> DataFrame:
    """Count register rows as ``qty`` by site, label and the ``per`` columns. Unlabelled rows are dropped."""
    labelled_df = catalog.labelled(
        filter_regional_register(register, region), "asset_name", canonical=canonical
    )
    counts_df = labelled_df.groupBy("site", "equipment", *per).agg(
        count("*").alias("qty")
    )
    return counts_df.select("site", "equipment", "qty", *per)


def field_census(
    radio_hw: DataFrame,
    catalog: Catalog,
    region: str = DEFAULT_REGION,
    *,
    per: Sequence[str] = ("snapshot_week",),
    canonical: bool = False,
) -> DataFrame:
    """Count the region's installed units as ``qty`` by site, raw type and ``per``, adding the type's label or null."""
    units_df = radio_hw.filter(
        (col("region_code") == region) & col("unit_type").isNotNull()
    )
    counts_df = units_df.groupBy("site", "unit_type", *per).agg(count("*").alias("qty"))
    labelled_df = catalog.label(counts_df, "unit_type", canonical=canonical)
    return labelled_df.select("site", "unit_type", "qty", "equipment", *per)


def compare_census(field_df: DataFrame, book_df: DataFrame) -> DataFrame:
    """Full outer join a field census and a book census, after summing each across its source files.

    Missing counts are null. The field census has one row per raw type, so ``book_qty`` repeats and must not be summed.
    """
    join_keys = ["site", "equipment"]
    field_df = field_df.groupBy(*join_keys, "unit_type").agg(
        F.sum("qty").alias("field_qty")
    )
    book_df = book_df.groupBy(*join_keys).agg(F.sum("qty").alias("book_qty"))
    return field_df.join(book_df, join_keys, "full")
