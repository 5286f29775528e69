"""Persist reconciliation results, partitioned by rule and sorted by site.

A run overwrites the partition of each rule that produces rows and leaves the others unchanged. The
``rule_status`` table alongside the results records whether each rule in the last run was applied, and if not, why.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5

from siteledger.operators.rows import union_by_name
from siteledger.plans import reconcile
from siteledger.session import materialize
from siteledger.sinks.tables import ParquetTable, store
from siteledger.vocabulary import DEFAULT_REGION

_RESULTS_SCHEMA = (
    "rule_name string, site string, field_count bigint, book_count bigint, discrepancy bigint, "
    "snapshot_week date, rule_key string"
)


def reconcile_transport(
    register: DataFrame,
    transport_hw: DataFrame,
    match_rules: DataFrame,
    output: str,
    region: str = DEFAULT_REGION,
) -> None:
    """Reconcile transport hardware against one register snapshot using the given rules, and write the results."""
    lines = union_by_name(
        reconcile.get_book_lines(register, region),
        reconcile.get_transport_lines(transport_hw),
    )
    _store(lines, reconcile.build_transport_rules(match_rules), output, week=None)


def reconcile_radio(
    register: DataFrame,
    radio_hw: DataFrame,
    week: date | None,
    patterns: DataFrame | Sequence[str],
    output: str,
    region: str = DEFAULT_REGION,
) -> None:
    """Reconcile a radio export against the register and write the results with ``week`` as their snapshot week.

    ``patterns`` is either a catalog DataFrame or a list of patterns.
    """
    if isinstance(patterns, DataFrame):
        rules = reconcile.build_radio_rules(patterns)
    else:
        rules = reconcile.build_pattern_rules(register.sparkSession, patterns)
    _store(
        union_by_name(
            reconcile.get_book_lines(register, region),
            reconcile.get_radio_lines(radio_hw, region),
        ),
        rules,
        output,
        week,
    )


def read_results(
    spark: SparkSession, output: str, rule_name: str | None = None
) -> DataFrame:
    """Read the stored results for all rules, or for a single rule using partition pruning."""
    results = _results_table(spark, output).read()
    if rule_name is not None:
        results = results.filter(col("rule_key") == _rule_partition_key(lit(rule_name)))
    return results.drop("rule_key")


def _store(lines: DataFrame, rules: DataFrame, output: str, week: date | None) -> None:
    counts = materialize(reconcile.compute_rule_counts(lines, rules))
    status = store(reconcile.rule_status(counts, rules), output, "rule_status")
    metadata_columns = {
        "snapshot_week": lit(week).cast("date"),
        "rule_key": _rule_partition_key(col("rule_name")),
    }
    results = reconcile.compute_site_discrepancies(counts, status).withColumns(
        metadata_columns
    )
    _results_table(lines.sparkSession, output).replace_partitions(results)


def _results_table(spark: SparkSession, output: str) -> ParquetTable:
    return ParquetTable(
        spark,
        f"{output}/results",
        _RESULTS_SCHEMA,
        partition_by=("rule_key",),
        sorted_by=("site",),
    )


def _rule_partition_key(rule_name: Column) -> Column:
    """Hash the rule name into a partition key. Raw names may be too long for a directory or differ only in case."""
    return md5(rule_name)
