"""DuckDB SQL fragments shared by the SQL equivalents of the queries."""

LATEST_REGISTER = "(SELECT * FROM asset_register WHERE snapshot_date = (SELECT max(snapshot_date) FROM asset_register))"
LATEST_STOCK = "(SELECT * FROM warehouse_stock WHERE snapshot_date = (SELECT max(snapshot_date) FROM warehouse_stock))"
RADIO = "(SELECT * FROM radio_hw WHERE snapshot_week = (SELECT max(snapshot_week) FROM radio_hw))"

UNITS_EXPR = r"CASE WHEN regexp_full_match(qty, '[0-9]+(\.0+)?') THEN split_part(qty, '.', 1)::BIGINT END"
AMOUNT_EXPR = r"CASE WHEN regexp_full_match(qty, '[0-9]{1,12}(\.[0-9]{1,3})?') THEN qty::DECIMAL(28, 3) END"

# Defines `checked` (one row per request) and `items` (one row per item of each valid request).
REQUEST_CTES = """
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN json(body) END AS doc FROM (SELECT DISTINCT * FROM movement_requests)
),
elements AS (
    SELECT request_id, unnest(list) AS item, generate_subscripts(list, 1)::INT AS item_no
    FROM (SELECT request_id, json_extract(doc, '$.items[*]') AS list FROM parsed)
),
checked AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN doc::VARCHAR IN ('null', 'false', '""', '[]', '{}') OR try_cast(doc::VARCHAR AS DOUBLE) = 0 THEN 'empty'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(doc, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items'
        WHEN request_id IN (
            SELECT request_id FROM elements
            WHERE (json_exists(item, '$.id') AND json_exists(item, '$.type')
                   AND json_type(item, '$.data') = 'OBJECT') IS NOT TRUE
        ) THEN 'bad_item'
        ELSE 'ok' END AS status
    FROM parsed
),
items AS (
    SELECT request_id, item_no, posted_at,
           if(json_exists(item, '$.data.id'), item ->> '$.data.id', item ->> '$.id') AS item_id,
           if(json_exists(item, '$.data.type'), item ->> '$.data.type', item ->> '$.type') AS item_type,
           if(json_exists(item, '$.data.destination'), item ->> '$.data.destination', item ->> '$.destination')
               AS destination,
           item ->> '$.data.name' AS name, item ->> '$.data.count' AS qty,
           item ->> '$.data.baseStation' AS base_station, item ->> '$.data.warehouse' AS warehouse,
           item ->> '$.data.sppElement' AS wbs, item ->> '$.data.party' AS batch, item ->> '$.data.sap' AS asset_id,
           if(json_exists(item, '$.data.baseStation'), base_station, warehouse) AS origin
    FROM elements JOIN checked USING (request_id) WHERE status = 'ok'
)"""


def regex_matches(text: str, pattern: str) -> str:
    """Return SQL for a case-insensitive regex match with Unicode whitespace support. Invalid patterns yield NULL."""
    return (
        rf"try(regexp_matches({text}, replace({pattern}, '\s', '[\s\v\x85\pZ]'), 'i'))"
    )


def label(text: str, select_expr: str = "term", sought: str = "term") -> str:
    """Return a subquery that selects ``select_expr`` for the leftmost catalog term found in ``text``."""
    return f"""(
        SELECT {select_expr} FROM equipment_catalog WHERE term <> '' AND contains(lower({text}), lower({sought}))
        ORDER BY instr(lower({text}), lower({sought})), term_ord LIMIT 1
    )"""


def extract_raw_label(text: str) -> str:
    """Return a subquery that extracts the leftmost catalog term from ``text``, preserving the case used in ``text``."""
    return label(
        text, f"substr({text}, instr(lower({text}), lower(term)), length(term))"
    )


def collapse_whitespace(text: str) -> str:
    """Return SQL that replaces each run of whitespace with a single space."""
    return rf"regexp_replace({text}, '[\s\v\x85\pZ]+', ' ', 'g')"


def normalize_name(text: str) -> str:
    """Return SQL that lowercases a material name, collapses its whitespace and trims it."""
    return f"trim({collapse_whitespace(f'lower({text})')}, ' ')"


def place(text: str) -> str:
    """Return SQL that trims and uppercases a location code."""
    return f"upper(trim({text}, ' '))"
