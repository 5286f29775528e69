"""Tests for approximations, sampling and model output, checked against exact counts and held-out data."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from siteledger.operators.labelling import Catalog
from siteledger.operators.rows import union_by_name
from siteledger.plans import builds, reconcile
from siteledger.plans.forecast import forecast_demand
from siteledger.plans.label_suggestions import suggest_labels
from siteledger.plans.quality import approx_register_counts
from siteledger.plans.rule_suggestions import suggest_rules
from siteledger.plans.stocktaking import sample_stocktake_assets
from siteledger.queries import movements, quality, stocktaking, warehouse
from siteledger.queries import sql_parts as sql
from siteledger.session import ROWS_PER_TASK_KEY
from siteledger.sources.tables import Tables
from tests.support import sample
from tests.support.frames import assert_rows_equal, to_multiset, run_sql, settings
from tests.support.requests import START_TIME, install, make_request_row
from tests.support.sample import SNAPSHOT_DATE


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sized_dir(request, data_root):
    return str(data_root / request.param)


@pytest.fixture
def catalog(table):
    return Catalog(table("equipment_catalog", sample.CATALOG))


def fetch_sql_rows(data_dir, query):
    return list(to_multiset(run_sql(data_dir, query)).elements())


def test_approx_distinct_counts_are_within_tolerance(spark, sized_dir):
    query = """
        SELECT site, count(*), count(DISTINCT asset_id), count(DISTINCT batch), count(DISTINCT asset_name)
        FROM asset_register WHERE site IS NOT NULL GROUP BY ROLLUP (site)"""
    exact = {site: counts for site, *counts in fetch_sql_rows(sized_dir, query)}
    estimates = {
        site: counts
        for site, *counts in quality.approx_register_counts(spark, sized_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for site, (row_count, *distinct_counts) in exact.items():
        assert estimates[site][0] == row_count
        assert estimates[site][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_distinct_counts_include_empty_strings_and_exclude_nulls(table):
    register_df = table(
        "asset_register",
        [("", "0", None, "b", site, SNAPSHOT_DATE) for site in ("a", "a", "b", None)],
    )
    assert_rows_equal(
        approx_register_counts(register_df),
        [("a", 2, 1, 1, 0), ("b", 1, 1, 1, 0), (None, 3, 1, 1, 0)],
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, sized_dir):
    query = """
        SELECT snapshot_week, region_code, list(n ORDER BY n)
        FROM (SELECT snapshot_week, region_code, site, count(*) AS n FROM radio_hw WHERE site IS NOT NULL GROUP BY ALL)
        GROUP BY ALL"""
    exact = {
        (week, region): sizes
        for week, region, sizes in fetch_sql_rows(sized_dir, query)
    }
    for week, region, site_count, max_size, *quantiles in quality.approx_site_quantiles(
        spark, sized_dir
    ).collect():
        sizes = exact.pop((week, region))
        assert (site_count, max_size) == (len(sizes), sizes[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in [
                size
                for rank, size in enumerate(sizes, 1)
                if abs(rank - probability * site_count) <= site_count / 100 + 1
            ]
    assert not exact


def test_sample_is_stratified_by_site_and_unbiased(spark, sized_dir):
    query = f"""
        SELECT site, list(DISTINCT asset_id ORDER BY asset_id) FROM {sql.LATEST_REGISTER}
        WHERE sub_no = '0' AND site IS NOT NULL AND asset_id IS NOT NULL GROUP BY 1"""
    assets_by_site = dict(fetch_sql_rows(sized_dir, query))
    sampled_rows = stocktaking.stocktake_sample(spark, sized_dir).collect()
    expected = [
        (site, n + 1, len(ids))
        for site, ids in assets_by_site.items()
        for n in range(math.ceil(len(ids) / 20))
    ]
    assert_rows_equal([row[:3] for row in sampled_rows], expected)
    assert len({(row.site, row.asset_id) for row in sampled_rows}) == len(sampled_rows)
    ranks = [
        (assets_by_site[row.site].index(row.asset_id) + 0.5) / row.site_assets
        for row in sampled_rows
    ]
    assert abs(np.mean(ranks) - 0.5) <= 1.5 / math.sqrt(len(sampled_rows))


def test_seeded_sample_is_independent_of_order_duplicates_and_partitioning(
    spark, table
):
    rows = [
        (f"A{i}", "0", "name", "b", "NS01", SNAPSHOT_DATE) for i in range(100)
    ] + sample.REGISTER[-1:]
    baseline = to_multiset(
        sample_stocktake_assets(table("asset_register", rows), 0.07, seed=1)
    )
    assert baseline.total() == 7
    assert baseline != to_multiset(
        sample_stocktake_assets(table("asset_register", rows), 0.07, seed=2)
    )
    with settings(spark, {ROWS_PER_TASK_KEY: "3"}):
        assert baseline == to_multiset(
            sample_stocktake_assets(
                table("asset_register", rows[::-1] + rows[:50]), 0.07, seed=1
            )
        )


def test_unit_pairing_preserves_totals_and_does_not_reuse_assets(spark, sized_dir):
    query = f"""
        SELECT warehouse, material_name, batch, wbs, unnest(range({sql.UNITS_EXPR})) FROM {sql.LATEST_STOCK}
        WHERE warehouse IS NOT NULL AND material_name IS NOT NULL"""
    units = [row[:4] for row in fetch_sql_rows(sized_dir, query)]
    query = f"""
        SELECT site, batch, asset_id, asset_name FROM {sql.LATEST_REGISTER}
        WHERE sub_no = '0' AND asset_name IS NOT NULL AND batch IS NOT NULL"""
    assets = fetch_sql_rows(sized_dir, query)
    rows = warehouse.warehouse_units_paired(spark, sized_dir).collect()
    paired_assets = [
        (row.warehouse, row.batch, row.asset_id, row.asset_name)
        for row in rows
        if row.paired
    ]
    assert_rows_equal([row[:4] for row in rows], units)
    assert Counter(paired_assets) <= Counter(assets)
    assert Counter(row[:2] for row in paired_assets) == Counter(
        row[:2] for row in assets
    ) & Counter((row[0], row[2]) for row in units)
    assert {(row.asset_id, row.asset_name) for row in rows if not row.paired} == {
        (None, None)
    }


def test_profile_clusters_are_compact_converged_and_deterministic(spark, sized_dir):
    counts = defaultdict(Counter)
    for site, model in fetch_sql_rows(
        sized_dir, f"SELECT site, {sql.label('unit_type')} FROM {sql.RADIO}"
    ):
        if site is not None and model is not None:
            counts[site][model] += 1
    rows = stocktaking.site_profiles(spark, sized_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(site, models.total()) for site, models in counts.items()],
    )

    models = sorted(set().union(*counts.values()))
    shares = np.array(
        [[counts[row.site][model] / row.units for model in models] for row in rows]
    )
    profiles = np.array([row.profile for row in rows])
    assert set(profiles) == set(range(6))
    distances = np.array(
        [
            np.linalg.norm(shares - shares[profiles == p].mean(axis=0), axis=1)
            for p in range(6)
        ]
    )
    assigned_distances = distances[profiles, range(len(rows))]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (assigned_distances**2).sum() <= (
        (shares - shares.mean(axis=0)) ** 2
    ).sum() / 2
    assert np.mean(assigned_distances <= distances.min(axis=0)) >= 0.95
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert sorted(stocktaking.site_profiles(spark, sized_dir).collect()) == sorted(
            rows
        )


def test_profiles_with_fewer_distinct_configurations_than_clusters(table, catalog):
    units = [
        ("a", "VQRA"),
        ("b", "vqra"),
        ("b", "VQRA"),
        ("c", "DVK2"),
        ("d", "FAN"),
        (None, "DVK2"),
    ]
    radio_hw_df = table("radio_hw", [("NS", *unit, SNAPSHOT_DATE) for unit in units])
    rows = builds.cluster_site_profiles(radio_hw_df, catalog).orderBy("site").collect()
    assert [(row.site, row.units, row.distance) for row in rows] == [
        ("a", 1, 0),
        ("b", 2, 0),
        ("c", 1, 0),
    ]
    assert rows[0].profile == rows[1].profile != rows[2].profile


def test_label_suggestions_are_correct_for_most_held_out_names(
    spark, sized_dir, output
):
    rows = stocktaking.suggest_equipment_labels(
        spark, sized_dir, output=output
    ).collect()
    query = f"""
        SELECT DISTINCT asset_name, {sql.label("asset_name")} FROM {sql.LATEST_REGISTER}
        WHERE sub_no = '0' AND asset_name IS NOT NULL"""
    assert_rows_equal([row[:2] for row in rows], run_sql(sized_dir, query))
    assert {row.suggested for row in rows} <= {row.equipment for row in rows} - {None}
    assert all(0 < row.confidence <= 1 for row in rows)
    is_correct = [
        row.suggested == row.equipment
        for row in sorted(rows, key=lambda row: row.confidence)
        if row.equipment
    ]
    assert spark.read.parquet(
        f"{output}/label_accuracy"
    ).first().accuracy == pytest.approx(np.mean(is_correct))
    assert np.mean(is_correct[len(is_correct) // 2 :]) > np.mean(is_correct) > 0.6
    assert set(stocktaking.suggest_equipment_labels(spark, sized_dir).collect()) == set(
        rows
    )


def test_name_is_excluded_from_its_own_training_data(table, catalog, either_list_size):
    def get_suggestions(*names):
        register_df = table(
            "asset_register",
            [("A", "0", name, "b", "NS01", SNAPSHOT_DATE) for name in names],
        )
        return {
            row.asset_name: row.suggested
            for row in suggest_labels(register_df, catalog).collect()
        }

    assert get_suggestions("модуль VQRA", "модем DVK2", "МОДЕМ", None) == {
        "модуль VQRA": "DVK2",
        "модем DVK2": "VQRA",
        "МОДЕМ": "DVK2",
    }
    assert get_suggestions("VQRA", "") == {"VQRA": None, "": "VQRA"}


def test_long_names_are_not_truncated(table, catalog, either_list_size):
    filler = " ".join(f"w{i}" for i in range(20_000))
    names = [f"{filler} модуль VQRA", f"{filler} модем DVK2", f"{filler} модем"]
    register_df = table(
        "asset_register",
        [("A", "0", name, "b", "NS01", SNAPSHOT_DATE) for name in names],
    )
    suggestions_df = suggest_labels(register_df, catalog).select(
        "equipment", "suggested"
    )
    assert_rows_equal(
        suggestions_df, [("VQRA", "DVK2"), ("DVK2", "VQRA"), (None, "DVK2")]
    )


def test_forecast_outperforms_naive_last_week_baseline(spark, sized_dir):
    query = f"""
        WITH {sql.REQUEST_CTES}
        SELECT name, date_trunc('week', posted_at)::DATE FROM items
        WHERE item_type = 'montage' AND asset_id = 'ТМЦ' AND name IS NOT NULL"""
    demand = to_multiset(run_sql(sized_dir, query))
    ((last_week,),) = fetch_sql_rows(
        sized_dir,
        "SELECT date_trunc('week', max(posted_at))::DATE FROM movement_requests",
    )
    holdout_weeks = [last_week - timedelta(weeks=1), last_week]
    last_training_week = last_week - timedelta(weeks=2)
    rows = movements.material_demand_forecast(spark, sized_dir).collect()
    training_names = {name for name, week in demand if week <= last_training_week}
    assert_rows_equal(
        [row[:3] for row in rows],
        [
            (name, week, demand[name, week])
            for name in training_names
            for week in holdout_weeks
        ],
    )
    assert all(0 <= row.forecast < math.inf for row in rows)
    assert sum((row.actual - row.forecast) ** 2 for row in rows) < sum(
        (row.actual - demand[row[0], last_training_week]) ** 2 for row in rows
    )


def test_forecast_excludes_holdout_weeks_from_training(table):
    def run_forecast(weekly_demand):
        request_rows = [
            make_request_row(
                week, *[install("ТМЦ", "NS01", name="cable")] * n, weeks=week
            )
            for week, n in enumerate(weekly_demand)
        ]
        last_rejected_request = (
            99,
            START_TIME + timedelta(weeks=len(weekly_demand)),
            None,
            None,
        )
        return forecast_demand(
            table(
                "movement_requests",
                [*request_rows, *request_rows, last_rejected_request],
            )
        ).select("actual", "forecast")

    assert_rows_equal(run_forecast([3, 3, 3, 3, 3, 50]), [(50, 3.0), (0, 3.0)])
    assert_rows_equal(run_forecast([4, 0]), [(0, 4.0), (0, 4.0)])


def test_rule_suggestions_recover_held_out_rules(spark, data_dir):
    tables = Tables(spark, data_dir)
    lines_df = union_by_name(
        reconcile.get_book_lines(tables.newest("asset_register")),
        reconcile.get_transport_lines(tables.read("transport_hw")),
    )
    rules = reconcile.build_transport_rules(
        tables.read("match_rules").filter(~col("field_pattern").rlike("(?i)NRB|LNK"))
    )
    suggestions = {
        row.rule_name: row for row in suggest_rules(lines_df, rules).collect()
    }
    codes = ["NRB-18", "NRB-23", "NRB-38", "NRB-80", "LNK16"]
    assert {name for name, row in suggestions.items() if row.gap == "no_rule"} == {
        code.replace("-", "") for code in codes
    }
    assert "OKR6" not in suggestions
    for code in codes:
        row = suggestions[code.replace("-", "")]
        assert row.agreement > 0.6
        for pattern in (row.field_pattern, row.book_pattern):
            assert [
                candidate
                for candidate in codes
                if re.search(pattern, f"блок {candidate} r2")
            ] == [code]


def test_suggested_rule_is_count_based_and_consistent_with_reconciliation(table):
    units = [
        ("NS01", "xkm4-e r2"),
        ("NS01", "XKM4_E"),
        ("NS02", "XKM4-E"),
        ("NS02", "Fan unit"),
        (None, None),
    ]
    names = [
        ("NS01", "Модем XКМ4 E"),
        ("NS01", "XKM-4 E 10G"),
        ("NS02", "модем xkm4 e"),
        ("NS03", "Модем XKM4"),
    ]
    lines_df = union_by_name(
        reconcile.get_book_lines(
            table(
                "asset_register",
                [("A", "0", name, "b", site, SNAPSHOT_DATE) for site, name in names],
            )
        ),
        reconcile.get_transport_lines(
            table(
                "transport_hw", [(site, None, unit_type) for site, unit_type in units]
            )
        ),
    )
    suggestions_df = suggest_rules(
        lines_df, reconcile.build_transport_rules(table("match_rules", []))
    )
    assert_rows_equal(
        suggestions_df.select(
            "rule_name", "gap", "agreement", "field_count", "book_count"
        ),
        [("XKM4 E", "no_rule", 1.0, 3, 3)],
    )
    accepted_rules = reconcile.build_transport_rules(
        suggestions_df.withColumn("rule_ord", lit(0))
    )
    assert_rows_equal(
        reconcile.reconcile(lines_df, accepted_rules),
        [("XKM4 E", "NS01", 2, 2, 0), ("XKM4 E", "NS02", 1, 1, 0)],
    )
