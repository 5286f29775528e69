"""Rule-based reconciliation queries and audits of the match rules and equipment catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from siteledger.jobs import reconcile as jobs
from siteledger.operators.rows import union_by_name
from siteledger.plans import reconcile, rule_audit
from siteledger.plans.rule_suggestions import suggest_rules
from siteledger.queries import sql_parts as sql
from siteledger.session import resolve_output_dir
from siteledger.sources import drive
from siteledger.sources.tables import Tables
from siteledger.vocabulary import DEFAULT_REGION

_RECONCILIATION_CTES = f"""
rules AS (
    SELECT *, rule_name IS NOT NULL AND (network = 'transport' OR rule_name <> '')
              AND {sql.regex_matches("''", "field_pattern")} IS NOT NULL
              AND {sql.regex_matches("''", "book_pattern")} IS NOT NULL AS usable
    FROM (SELECT 'transport' AS network, rule_ord, rule_name, field_pattern, book_pattern FROM match_rules
          UNION ALL SELECT 'radio', term_ord, term, term, term FROM equipment_catalog)
),
lines AS (
    SELECT row_number() OVER () AS line, * FROM (
        SELECT 'book' AS source, site, asset_name AS text, asset_id FROM {sql.LATEST_REGISTER}
        WHERE sub_no = '0' AND site ILIKE '%NS%'
        UNION ALL SELECT 'transport', site, coalesce(board_type, chassis_type), NULL FROM transport_hw
        UNION ALL SELECT 'radio', site, unit_type, NULL FROM {sql.RADIO} WHERE region_code = 'NS')
),
hits AS MATERIALIZED (
    SELECT * FROM lines JOIN rules ON usable AND (
        source = 'book' AND {sql.regex_matches("text", "book_pattern")}
        OR source = network AND {sql.regex_matches("text", "field_pattern")})
),
statuses AS (
    SELECT network, rule_ord, rule_name, field_pattern, CASE
        WHEN NOT usable THEN 'invalid'
        WHEN NOT EXISTS (FROM hits h WHERE h.network = r.network AND h.rule_ord = r.rule_ord AND source = 'book')
            THEN 'missing_book'
        WHEN NOT EXISTS (FROM hits h WHERE h.network = r.network AND h.rule_ord = r.rule_ord AND source <> 'book')
            THEN 'missing_field'
        ELSE 'ok' END AS status
    FROM rules r
),
results AS (
    SELECT network, rule_name, site, count(*) FILTER (source <> 'book') AS field_count,
           count(asset_id) AS book_count, field_count - book_count AS discrepancy
    FROM hits SEMI JOIN (
        SELECT network, max(rule_ord) AS rule_ord FROM statuses WHERE status = 'ok' GROUP BY network, rule_name
    ) USING (network, rule_ord)
    WHERE site IS NOT NULL GROUP BY network, rule_name, site
)"""

RECONCILE_TRANSPORT_SQL = f"WITH {_RECONCILIATION_CTES} SELECT * EXCLUDE (network) FROM results WHERE network = 'transport'"


def reconcile_transport(
    spark: SparkSession,
    data_dir: str,
    *,
    rule_list: str | None = None,
    region: str = DEFAULT_REGION,
    output: str | None = None,
) -> DataFrame:
    """Reconcile installed microwave-link hardware with the asset register per rule and site, and write the results.

    Rules are read from the workbook ``lists/<rule_list>`` if given, otherwise from the ``match_rules`` table.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_dir(spark, output)
    register = tables.newest("asset_register")
    transport_hw = tables.read("transport_hw")
    rules = (
        drive.read_rules(tables.files(), rule_list)
        if rule_list
        else tables.read("match_rules")
    )
    jobs.reconcile_transport(register, transport_hw, rules, output, region)
    return jobs.read_results(spark, output).drop("snapshot_week")


RECONCILE_RADIO_SQL = f"WITH {_RECONCILIATION_CTES} SELECT * EXCLUDE (network) FROM results WHERE network = 'radio'"


def reconcile_radio(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[str] | None = None,
    region: str = DEFAULT_REGION,
    output: str | None = None,
) -> DataFrame:
    """Reconcile installed base-station units with the asset register for each catalog term or given pattern."""
    tables = Tables(spark, data_dir)
    output = resolve_output_dir(spark, output)
    week = max(tables.dates("radio_hw"), default=None)
    rules = tables.read("equipment_catalog") if patterns is None else patterns
    jobs.reconcile_radio(
        tables.newest("asset_register"),
        tables.newest("radio_hw"),
        week,
        rules,
        output,
        region,
    )
    return jobs.read_results(spark, output).drop("snapshot_week")


REFRESH_PATTERN_RESULTS_SQL = f"""
WITH weeks AS (
    SELECT snapshot_week, row_number() OVER (ORDER BY snapshot_week DESC) AS age FROM radio_hw GROUP BY 1
),
runs AS (
    SELECT snapshot_week, unnest(['VQR[A-D]', 'JSM[AB]', 'VQLX']) AS rule_name FROM weeks WHERE age = 2
    UNION ALL SELECT snapshot_week, unnest(['JSM[AB]', 'VQLX', 'JBB[A-E]', 'VQZZ']) FROM weeks WHERE age = 1
),
hits AS (
    SELECT rule_name, snapshot_week, site, true AS in_field, NULL AS asset_id
    FROM runs JOIN radio_hw USING (snapshot_week) WHERE region_code = 'NS' AND {sql.regex_matches("unit_type", "rule_name")}
    UNION ALL SELECT rule_name, snapshot_week, site, false, asset_id
    FROM runs JOIN {sql.LATEST_REGISTER} ON {sql.regex_matches("asset_name", "rule_name")} WHERE sub_no = '0' AND site ILIKE '%NS%'
),
kept AS (
    SELECT rule_name, max(snapshot_week) AS snapshot_week
    FROM (SELECT rule_name, snapshot_week FROM hits GROUP BY ALL HAVING count(DISTINCT in_field) = 2) GROUP BY ALL
)
SELECT rule_name, site, count(*) FILTER (in_field) AS field_count, count(asset_id) AS book_count,
       field_count - book_count AS discrepancy, snapshot_week
FROM hits JOIN kept USING (rule_name, snapshot_week) WHERE site IS NOT NULL GROUP BY rule_name, site, snapshot_week
"""


def refresh_pattern_results(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier_patterns: Sequence[str] = ("VQR[A-D]", "JSM[AB]", "VQLX"),
    patterns: Sequence[str] = ("JSM[AB]", "VQLX", "JBB[A-E]", "VQZZ"),
    region: str = DEFAULT_REGION,
    output: str | None = None,
) -> DataFrame:
    """Reconcile ``earlier_patterns`` on the previous snapshot, then upsert results for ``patterns`` on the latest.

    Patterns omitted or skipped in the second run keep their earlier results; ``snapshot_week`` identifies the run.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_dir(spark, output)
    register = tables.newest("asset_register")
    radio_hw = tables.read("radio_hw")
    weeks = tables.dates("radio_hw")[-2:]
    for week in weeks:
        rules = patterns if week == weeks[-1] else earlier_patterns
        jobs.reconcile_radio(
            register,
            radio_hw.filter(radio_hw.snapshot_week == week),
            week,
            rules,
            output,
            region,
        )
    return jobs.read_results(spark, output)


RULE_STATUS_SQL = f"WITH {_RECONCILIATION_CTES} SELECT * FROM statuses"


def rule_status(
    spark: SparkSession, data_dir: str, *, region: str = DEFAULT_REGION
) -> DataFrame:
    """Report whether each transport rule and catalog term is valid and matches both book and field records."""
    lines, rules = _load_all_network_inputs(Tables(spark, data_dir), region)
    return reconcile.check_rules(lines, rules).drop("book_pattern", "in_effect")


RULE_OVERLAP_SQL = f"""
WITH {_RECONCILIATION_CTES},
sized AS (
    SELECT line, if(source = 'book', 'book', 'field') AS side, rule_ord,
           count(*) OVER (PARTITION BY source, rule_ord) AS n
    FROM hits WHERE network = 'transport'
)
SELECT a.side, a.rule_ord AS rule_a, b.rule_ord AS rule_b, count(*) AS shared_rows, a.n AS rows_a, b.n AS rows_b
FROM sized a JOIN sized b ON a.line = b.line AND a.rule_ord < b.rule_ord GROUP BY ALL
"""


def rule_overlap(
    spark: SparkSession, data_dir: str, *, region: str = DEFAULT_REGION
) -> DataFrame:
    """Find pairs of transport rules that match the same rows. Summing their results would double-count."""
    return rule_audit.rule_overlap(
        *_load_transport_inputs(Tables(spark, data_dir), region)
    )


UNMATCHED_EQUIPMENT_SQL = f"""
WITH {_RECONCILIATION_CTES}
SELECT source, text AS description, count(*) AS row_count, count(DISTINCT site) AS sites
FROM lines ANTI JOIN hits USING (source, text) WHERE text IS NOT NULL GROUP BY ALL
"""


def unmatched_equipment(
    spark: SparkSession, data_dir: str, *, region: str = DEFAULT_REGION
) -> DataFrame:
    """List asset names and unit types that match no rule or catalog term and so are never reconciled."""
    return rule_audit.find_unmatched_texts(
        *_load_all_network_inputs(Tables(spark, data_dir), region)
    )


CATALOG_TERM_USAGE_SQL = f"""
WITH types AS (
    SELECT *, {sql.label("unit_type", "term_ord")} AS winner
    FROM (SELECT unit_type, count(*) AS n FROM radio_hw GROUP BY 1)
)
SELECT term_ord, term,
       coalesce(sum(n) FILTER (contains(lower(unit_type), lower(term))), 0)::BIGINT AS literal_rows,
       coalesce(sum(n) FILTER (winner = term_ord), 0)::BIGINT AS won_rows,
       CASE WHEN {sql.regex_matches("''", "term")} IS NOT NULL
            THEN coalesce(sum(n) FILTER ({sql.regex_matches("unit_type", "term")}), 0)::BIGINT END AS pattern_rows
FROM equipment_catalog LEFT JOIN types ON true WHERE term <> '' GROUP BY term_ord, term
"""


def catalog_term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per catalog term to reveal terms that are unused, shadowed, or match differently as a regex."""
    tables = Tables(spark, data_dir)
    return rule_audit.compute_term_usage(
        tables.read("radio_hw"), tables.read("equipment_catalog")
    )


def _folded(text: str) -> str:
    return sql.collapse_whitespace(
        f"translate(upper({text}), 'АВСЕНКМОРТХУ', 'ABCEHKMOPTXY')"
    )


LOOKALIKE_LABELS_SQL = f"""
SELECT * FROM (
    SELECT asset_name, {sql.label("asset_name")} AS equipment,
           {sql.label("folded_name", sought=_folded("term"))} AS folded_equipment, row_count
    FROM (SELECT asset_name, {_folded("asset_name")} AS folded_name, count(*) AS row_count
          FROM {sql.LATEST_REGISTER} GROUP BY 1)
) WHERE equipment IS DISTINCT FROM folded_equipment
"""


def lookalike_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset names whose catalog label changes after normalizing Cyrillic homoglyphs and whitespace."""
    tables = Tables(spark, data_dir)
    return rule_audit.lookalike_labels(
        tables.newest("asset_register"), tables.read("equipment_catalog")
    )


def suggest_match_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = DEFAULT_REGION,
    min_agreement: float = 0.5,
) -> DataFrame:
    """Suggest pattern pairs for link hardware with no dedicated rule, using text similarity and count agreement."""
    return suggest_rules(
        *_load_transport_inputs(Tables(spark, data_dir), region),
        region,
        min_agreement=min_agreement,
    )


def _load_transport_inputs(tables: Tables, region: str) -> tuple[DataFrame, DataFrame]:
    book_lines = reconcile.get_book_lines(tables.newest("asset_register"), region)
    lines = union_by_name(
        book_lines, reconcile.get_transport_lines(tables.read("transport_hw"))
    )
    return lines, reconcile.build_transport_rules(tables.read("match_rules"))


def _load_all_network_inputs(
    tables: Tables, region: str
) -> tuple[DataFrame, DataFrame]:
    lines, rules = _load_transport_inputs(tables, region)
    return (
        union_by_name(
            lines, reconcile.get_radio_lines(tables.newest("radio_hw"), region)
        ),
        union_by_name(
            rules, reconcile.build_radio_rules(tables.read("equipment_catalog"))
        ),
    )
