"""Tests for predicate pushdown, partition and column pruning, and shuffle counts in query plans."""

import pytest

from siteledger.operators.rows import union_by_name
from siteledger.plans import reconcile
from siteledger.queries import discrepancies, files, movements, sites
from siteledger.sources.tables import Tables
from tests.support.frames import assert_rows_equal, get_executed_plan, settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def count_hash_exchanges(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def test_site_lookup_pushes_down_filters(spark, data_dir):
    plan = get_executed_plan(sites.site_assets(spark, data_dir, site="KZ01"))
    assert all(
        predicate in plan
        for predicate in (
            "EqualTo(site,KZ01)",
            "EqualTo(sub_no,0)",
            "EqualTo(snapshot_date,",
        )
    )


def test_partitioned_register_is_pruned_to_latest_partition(spark, data_dir, tmp_path):
    register_df = Tables(spark, data_dir).read("asset_register").coalesce(1)
    register_df.write.partitionBy("snapshot_date").parquet(
        str(tmp_path / "asset_register.parquet")
    )
    # Corrupt the older snapshots so that any scan of them fails, even in a subquery.
    for older_file in sorted(tmp_path.glob("*/snapshot_date=*/*.parquet"))[:-1]:
        older_file.write_bytes(b"not Parquet")
    assert_rows_equal(
        sites.site_assets(spark, str(tmp_path)), sites.site_assets(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query", [files.latest_snapshot_files, files.latest_weekly_archives]
)
def test_file_selection_prunes_content_column(spark, data_dir, query):
    assert "content" not in get_executed_plan(query(spark, data_dir))


def test_counts_for_all_rules_and_both_sources_use_one_shuffle(spark, data_dir):
    tables = Tables(spark, data_dir)
    book_df = reconcile.get_book_lines(tables.newest("asset_register"))
    lines_df = union_by_name(
        book_df, reconcile.get_transport_lines(tables.read("transport_hw"))
    )
    assert (
        count_hash_exchanges(
            reconcile.compute_rule_counts(
                lines_df, reconcile.build_transport_rules(tables.read("match_rules"))
            )
        )
        == 1
    )


def test_discrepancies_use_one_shuffle(spark, data_dir):
    assert count_hash_exchanges(discrepancies.census_discrepancy(spark, data_dir)) == 1


def test_valid_body_is_parsed_once(spark, data_dir):
    assert (
        get_executed_plan(movements.install_entries(spark, data_dir)).count(
            "from_json(StructField(parts"
        )
        == 1
    )
