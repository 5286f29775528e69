"""Random tables sampled from small pools of edge-case values, so that join keys match and ties occur."""

import json
import random
from datetime import date, timedelta

import pyarrow.parquet as pq

from siteledger.sources.tables import SCHEMAS
from tests.support.files import MODIFIED_AT
from tests.support.frames import create_arrow_table
from tests.support.requests import timestamp_at

BLANKS = [None, "", " ", "null", "NULL"]
SITES = [f"NS000000{number}" for number in range(8)] + ["XV0000001"]
LOCATIONS = [
    *SITES * 3,
    *["KZ01"] * 6,
    "kz01 ",
    "K046",
    "ns0000001",
    " NS0000002",
    "TRANSIT",
    "NS😀",
    "NSＡ",
    *BLANKS,
]
ASSET_IDS = ["1", "2", "3", "4", "5", "6", "01", "ТМЦ", "ТМЦ", "", None]
BATCHES = ["B1", "B2", "b1", "ТМЦ", "", None]
QUANTITIES = [
    "1",
    "1",
    "2",
    "2.000",
    "03",
    "7.5",
    "0",
    "-0",
    "1,5",
    "2.",
    "1\n",
    "0.0001",
    "1e1",
    *BLANKS,
]
ASSET_NAMES = [
    *["Модуль VQRA", "JSMA"] * 4,
    "МОДУЛЬ vqra",
    "vqrb + VQRA",
    "JBBA X",
    "JBBA  X плата",
    "JВВA",
    "щрк-4\n",
    "YGN112",
    "YGN1.2 😀",
    "YAL+ a[",
    "Батарея литиевая 48V",
    " батарея  литиевая 48 ",
    "батарея литиевая 48v x",
    *BLANKS,
]
SEARCH_TERMS = [
    "VQRA",
    "vqra",
    "JSMA",
    "VQRB",
    "JBBA",
    "JBBA X",
    "ЩРК-4",
    "YGN1.2",
    "YAL+",
    "a[",
    "",
    None,
]
PATTERNS = ["VQR[AB]", r"модуль\s", "^j", "x$", "JSMA|щрк", "ZZZ", "(", "", None]
CODES = ["KZ01", "k026", "KZ01/KZ02", "ПО-K018", "КZ01", "", None]


def write_random_tables(output_dir, seed):
    rng = random.Random(seed)

    def random_rows(count, *value_pools):
        return [tuple(map(rng.choice, value_pools)) for _ in range(count)]

    def random_snapshots(count, *value_pools):
        """Generate rows for five dated snapshots, each retaining most rows of the previous one."""
        snapshot_dates = sorted(
            rng.sample(
                [date(2024, 12, 2) + timedelta(weeks=week) for week in range(10)], 5
            )
        )
        current_rows, snapshot_rows = random_rows(count, *value_pools), []
        for snapshot_date in snapshot_dates:
            current_rows = rng.sample(current_rows, count - count // 8) + random_rows(
                count // 8, *value_pools
            )
            snapshot_rows += [(*row, snapshot_date) for row in current_rows]
        return snapshot_rows

    def random_reports(*value_pools):
        contents = [
            random_rows(rng.randrange(12), *value_pools) + [(None,) * len(value_pools)]
            for _ in range(20)
        ]
        return [
            (f"r{file_index}", row_no * (file_index + 1), *row)
            for file_index in range(30)
            for row_no, row in enumerate(contents[file_index % 20], -2)
        ]

    def random_item():
        value_pools = {
            "name": ASSET_NAMES,
            "count": [1, 2.5, *QUANTITIES],
            "party": BATCHES,
            "sap": [*ASSET_IDS, 1],
        }
        value_pools.update(
            baseStation=LOCATIONS,
            warehouse=LOCATIONS,
            destination=LOCATIONS[:3] + [None],
        )
        data = {
            key: rng.choice(choices)
            for key, choices in value_pools.items()
            if rng.random() < 0.8
        }
        item_type = rng.choice(
            ["montage", "montage", "demontage", "demontage", "Montage", None]
        )
        return {
            "id": rng.choice([1, "x", None]),
            "type": item_type,
            "destination": rng.choice(LOCATIONS),
            "data": data,
        }

    def random_request(request_id):
        posted_at = timestamp_at(
            days=rng.choice([-50, -21, 0, 30, 31]), seconds=300 * rng.randrange(-3, 4)
        )
        return (
            request_id,
            posted_at,
            rng.choice(["r1", "r2", "unknown", None]),
            rng.choice(bodies),
        )

    bodies = [
        json.dumps({"items": [random_item() for _ in range(rng.randrange(8))]})
        for _ in range(40)
    ]
    bodies += [None, "{", "[]"]
    requests = [random_request(request_id) for request_id in range(-3, 100)]
    balance_path_parts = random_rows(
        30, ["1", "01"], ["ОС", "ТМЦ"], "aZ1", ["01.02", "02.01", "30.02"]
    )
    weekly_path_parts = random_rows(
        30,
        ["weekly/{}_hw_W{}.csv.zip", "done/{}_hw_W{}.xlsx"],
        "12",
        [2453, 2501, 2500, 2554],
    )
    paths = [f"balances/{'_'.join(parts)}.2025.xlsx" for parts in balance_path_parts]
    paths += [template.format(*parts) for template, *parts in weekly_path_parts]
    rules = random_rows(40, [*"abcdA", "", None], PATTERNS, PATTERNS)
    tables = {
        "asset_register": random_snapshots(
            250,
            ASSET_IDS,
            ["0"] * 6 + ["1", "0000", None],
            ASSET_NAMES,
            BATCHES,
            LOCATIONS,
        ),
        "warehouse_stock": random_snapshots(
            150,
            LOCATIONS + ["KZ01"] * 15,
            ASSET_NAMES[:-7] + BLANKS,
            BATCHES,
            QUANTITIES,
            ["P", None],
        ),
        "radio_hw": random_snapshots(
            300, ["NS"] * 6 + ["ns", "XV", "", None], LOCATIONS, ASSET_NAMES
        ),
        "transport_hw": random_rows(
            100, LOCATIONS, ASSET_NAMES, ASSET_NAMES + [None] * 9
        ),
        "returns_log": random_rows(
            80,
            ASSET_IDS,
            ASSET_NAMES,
            LOCATIONS,
            LOCATIONS,
            CODES,
            [1, 0, -2, None],
            BLANKS,
            ["R1", "R2", None],
        ),
        "install_rows": random_reports(
            ASSET_NAMES,
            ["монтаж", None],
            LOCATIONS,
            QUANTITIES,
            ["новое", "новое", "Новое", "б/у", None],
        ),
        "removal_rows": random_reports(ASSET_IDS, ASSET_NAMES, LOCATIONS, LOCATIONS),
        "movement_requests": requests + rng.sample(requests, 20),
        "share_files": [(path, MODIFIED_AT, None) for path in sorted(set(paths))],
        "match_rules": [(order, *rule) for order, rule in enumerate(rules, -3)],
        "equipment_catalog": list(
            enumerate(rng.sample(SEARCH_TERMS, len(SEARCH_TERMS)), -3)
        ),
    }
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rng.sample(rows, len(rows))),
            f"{output_dir}/{name}.parquet",
        )
