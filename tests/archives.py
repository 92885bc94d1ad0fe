"""Build small delivery archives for tests. All names, addresses, numbers and malformed text are synthetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tillworks.functions.dates import utc
from tillworks.sources.deliveries import FEEDS, Feed

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
NAN, INFINITY = float("nan"), float("inf")

LOAD_TIMES = [
    utc(2022, 1, 1),
    utc(2022, 8, 1, 5, 30),
    utc(2023, 6, 30),
    utc(2024, 5, 1, 0, 0, 0, 1),
]
ARRIVAL_TIMES = [
    utc(2022, 12, 31, 23, 59),
    utc(2023, 1, 1),
    utc(2024, 7, 1),
    utc(2024, 7, 22),
    utc(2025, 1, 1),
]
CUSTOMER_IDS = [
    *(f"C-{number}" for number in range(40)),
    "c-1",
    "C-2 ",
    "",
    "Ü-1",
    "\U0001f600",
    "～",
    None,
]
PRODUCT_IDS = [*(f"P-{number}" for number in range(15)), "p-1", " P-2", "", None]
DATES = [
    *(
        "1/1/2022",
        "01/08/2022",
        "2/8/2022",
        "31/12/2022",
        "5/1/2023",
        "30/6/2023",
        "29/2/2024",
        "1/7/2024",
    ),
    *(
        "7/07/2024",
        "31/12/2024",
        "1/1/2025",
        "1/1/0001",
        "10/10/1582",
        "31/12/9999",
        "1/1/2100",
    ),
    *(
        "1/1/0000",
        "29/2/2023",
        "31/4/2024",
        "1/13/2024",
        "1/1/24",
        "2024-01-01",
        "1/1/2024\n",
        " 1/1/2024",
    ),
    *("１/1/2024", "", None),
]

PRODUCT_VALUES = {
    "category": [
        "Garden",
        "GARDEN",
        "Garden ",
        "Audio/Video",
        "Café & Bar",
        "007",
        "a=b%20",
        "unknown",
        "",
        None,
    ],
    "sub_category": ["Tents", "Mounts", "Cables", "Éclairs", "", None],
    "product_name": ['Rake, 5" wide', "Hose\nReel", "back\\slash", "RAKE", "", None],
    "state": ["North", None],
    "price_per_product": [2.675, 0.125, 10.0, 10.004, -1.0, 0.0, 1e9, NAN, None],
}
CUSTOMER_VALUES = {
    "customer_name": [
        *(
            "Ann Lee",
            "An Lee",
            "ANN LEE",
            "Anne Leed",
            "A4nn  L$ee ",
            "Ann lee",
            "'O'Neil\t'Jr",
            "Jo\x0bHo",
        ),
        *(
            "A",
            "Bo",
            "José Ruiz",
            "123",
            "",
            "NaN",
            " Na1N",
            "Na N",
            "nan",
            "unknown",
            None,
        ),
    ],
    "email": [
        *(f"{number}@x.example" for number in range(120)),
        "1@X.EXAMPLE",
        "2@x\n.example",
        "NaN",
        "",
        None,
    ],
    "phone": [
        *(f"555010{number:04d}" for number in range(120)),
        *("(555) 010-0001", "5550100002x9", "1" * 40, "12", None),
    ],
    "address": ["1 Elm Row\n\nOakby", "1 Elm Row Oakby", "", None],
    "segment": ["Trade", "Household", None],
    "country": ["Ruritania", "Freedonia", None],
    "city": ["Oakby", None],
    "state": ["North", None],
    "postal_code": [1, -7, None],
    "region": ["Coast", "Lakes/Isles", "1.0", "", None],
}
ORDER_VALUES = {
    "customer_id": [*CUSTOMER_IDS, *["C-0"] * 20, "C-999", " c-3"],
    "discount": [0.0, -0.0, 0.1, 0.2, 0.4, 0.7, 1.0, 15.0, -0.1, NAN, None],
    "order_date": [*DATES, *DATES[:11] * 3],
    "order_id": [*(f"O-{number}" for number in range(60)), *["O-0"] * 30, "", None],
    "price": [10.0, 99.995, 250.5, 0.0, -20.0, 1e19, INFINITY, NAN, None],
    "product_id": [*PRODUCT_IDS, "P-999", "p-3 "],
    "profit": [
        1.005,
        -1.005,
        2.675,
        0.004,
        -0.0,
        12.5,
        -300.0,
        9e17,
        1e20,
        NAN,
        -INFINITY,
        None,
    ],
    "quantity": [1, 3, 0, -2, None],
    "row_id": [*range(150), 1 << 40, -1, None],
    "ship_date": DATES,
    "ship_mode": ["Express", "express ", None],
}


def write_archive(archive_dir: Path, tables: dict[str, list[dict]]) -> str:
    for feed in FEEDS:
        write_rows(
            archive_dir / f"{feed.name}.parquet", feed, tables.get(feed.name, [])
        )
    return str(archive_dir)


def write_rows(path: Path, feed: Feed, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in feed.fields.items()}
    )
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [{"landed_at": LOAD_TIMES[0], **row} for row in rows], schema
        ),
        path,
    )


def make_file_rows(*contents: str) -> list[dict]:
    """Build rows for a landing file table, one per content string."""
    first_arrival = utc(2025, 3, 1)
    return [
        {
            "file_id": file_id,
            "landed_at": first_arrival + timedelta(minutes=file_id),
            "content": content,
        }
        for file_id, content in enumerate(contents, start=1)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Sample rows from small pools of edge-case values to cover combinations of ties, nulls, duplicates and hot keys."""
    rng = Random(seed)

    def sample_row(value_pools: dict[str, list]) -> dict:
        return {name: rng.choice(choices) for name, choices in value_pools.items()}

    def generate_versions(
        key_col: str, ids: list, value_pools: dict[str, list]
    ) -> list[dict]:
        rows = []
        for identifier in ids:
            row = sample_row(value_pools)
            for landed_at in LOAD_TIMES:
                for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                    changed_cols = rng.sample(
                        list(value_pools), rng.choice([0, 1, 1, 2])
                    )
                    row = row | sample_row(
                        {name: value_pools[name] for name in changed_cols}
                    )
                    rows.append({key_col: identifier, **row, "landed_at": landed_at})
        return rng.sample(rows, len(rows))

    def to_csv(rows: list[dict], line_terminator: str) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator).writerows(
            [["header"], *(list(row.values())[:-1] for row in rows)]
        )
        return buffer.getvalue()

    def to_json(rows: list[dict]) -> str:
        def is_json_compliant(value: object) -> bool:
            return not isinstance(value, float) or abs(value) < INFINITY

        json_keys = {name: name.replace("_", " ").title() for name in ORDER_VALUES}
        return json.dumps(
            [
                {
                    json_keys[name]: value
                    for name, value in row.items()
                    if is_json_compliant(value)
                }
                for row in rows
            ]
        )

    products = generate_versions("product_id", PRODUCT_IDS, PRODUCT_VALUES)
    customers = generate_versions("customer_id", CUSTOMER_IDS, CUSTOMER_VALUES)
    order_lines = [sample_row(ORDER_VALUES) for _ in range(400)]
    order_lines += rng.choices(order_lines, k=60) + [order_lines[0]] * 60
    return {
        "raw_products": products,
        "raw_customers": customers,
        "raw_orders": [
            line | {"landed_at": rng.choice(ARRIVAL_TIMES)} for line in order_lines
        ],
        "product_files": make_file_rows(
            to_csv(products[:10], "\n"), to_csv(products[10:20], "\r\n"), ""
        ),
        "customer_files": make_file_rows(
            to_csv(customers[:20], "\n"), to_csv(customers[20:40], "\r\n"), "header\n"
        ),
        "order_files": make_file_rows(
            to_json(order_lines[:60]),
            *[to_json(order_lines[60:90])] * 2,
            "[]",
            "",
            '[{"Row ID": 1',
        ),
    }
