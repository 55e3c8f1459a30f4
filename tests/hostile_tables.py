"""Generate small synthetic versions of the migration tables, populated with edge-case values.

Values are sampled from small pools to produce key collisions, sort ties and edge cases for every rule.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXTS = [
    *[None, "", " ", "NULL", "null", "a", "A", " a", "a b", "A,B c", "b a c"],
    *["ß", "SS", "ΟΔΟΣ", "οδος", "İ", "ı", "é", "e\u0301", "😀", "\uffee", 'q"|~'],
]
DOUBLES = [
    None,
    0.0,
    -0.001,
    0.125,
    1.0,
    1.0149,
    1.0151,
    2.675,
    2.69,
    -2.675,
    1.25e7,
    1e12,
    nan,
    inf,
    -inf,
]
# Timestamps around midnight and within the DST gap and overlap of the test session's time zone.
TIMESTAMPS = [
    None,
    datetime(2024, 3, 9, 23, 59, 59, 999999),
    datetime(2024, 3, 10),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(1969, 12, 31, 23, 30),
]
DATES = [None, date(2024, 2, 29), date(2024, 3, 1)]
BOOLEANS = [None, True, False]
ACCOUNT_VALUES = [
    TEXTS,
    TEXTS,
    TEXTS,
    [None, 1, -1],
    [None, 2**53, 2**53 + 1],
    DOUBLES,
    DOUBLES,
    BOOLEANS,
    DATES,
    TIMESTAMPS,
    [None, Decimal("0.00"), Decimal("0.01")],
    TEXTS,
]
CURRENCIES = [None, "EUR", "eur", "USD"]
CHANNELS = [None, "NULL", "card"]
POSTING_VALUES = [
    TIMESTAMPS,
    DOUBLES,
    CURRENCIES,
    CHANNELS,
    [None, 0, 7],
    BOOLEANS,
    TEXTS,
    TIMESTAMPS,
]
SKUS = [
    None,
    "",
    "k",
    "K",
    " k",
    "K ",
    "İ",
    "i",
    *(f"s{number}" for number in range(40)),
]

NUMBER_FIELDS = ["", "1", "+1", "007", "-2147483648", "2147483647"]
DOUBLE_FIELDS = [
    "",
    "1.",
    ".5",
    "2.675",
    "2.69",
    "1e7",
    "-1.25E7",
    "NaN",
    "-Infinity",
    "3",
]
TIME_FIELDS = [
    "",
    "2024-02-29",
    "2024-03-10 02:30:00",
    "2024-03-10",
    "2024-03-09 23:59:59",
]
TEXT_FIELDS = [
    "",
    '""',
    "a",
    "A",
    " a ",
    "NULL",
    '"x,|;y"',
    r'"say \"hi\""',
    "back\\slash",
    "#",
    "Σ",
    "ς",
]
INVALID_FIELDS = [
    "n/a",
    " 1",
    "2147483648",
    "2023-02-30",
    "2024-03-10 24:00:00",
    "yes",
    "1f",
]
# Dataset name -> (manifest key, delimiter, header, value pool for each column).
DATASETS = {
    "invoices": (
        "ID",
        ",",
        "id,who,issued,paid,,total,total,bank,remark",
        [
            *[
                NUMBER_FIELDS,
                TEXT_FIELDS,
                TIME_FIELDS,
                TIME_FIELDS,
                NUMBER_FIELDS,
                DOUBLE_FIELDS,
            ],
            *[["", "TRUE", "false"], ["", "9" * 22, "5"], TEXT_FIELDS],
        ],
    ),
    "same keys [1]": (
        "_c1, _c0",
        "\t",
        None,
        [DOUBLE_FIELDS, TIME_FIELDS, TEXT_FIELDS, ["4294967296", "1"]],
    ),
    "uneven": (
        "name",
        "|",
        "size|name",
        [NUMBER_FIELDS, [*TEXT_FIELDS, " ", *map(str, range(60))]],
    ),
    "triple": ("c,a,b,a", ";", "a;b;c", [TIME_FIELDS, DOUBLE_FIELDS, TEXT_FIELDS]),
    "products": (
        "sku",
        ",",
        "sku,title,category,price",
        [[sku or "" for sku in SKUS], TEXT_FIELDS, TEXT_FIELDS, DOUBLE_FIELDS],
    ),
}


def write_edge_case_tables(output_dir: Path, reference_dir: Path, seed: int) -> None:
    """Write the edge-case tables to ``output_dir``, using the schemas of the tables in ``reference_dir``."""
    for name, rows in _generate_tables(random.Random(seed)).items():
        schema = pq.read_schema(reference_dir / f"{name}.parquet")
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def write_empty_tables(output_dir: Path, reference_dir: Path) -> None:
    for name in _generate_tables(random.Random(0)):
        pq.write_table(
            pq.read_schema(reference_dir / f"{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )


def _random_row(rng: random.Random, value_pools: list[list]) -> list:
    return [rng.choice(values) for values in value_pools]


def _mutate_row(rng: random.Random, row: list, value_pools: list[list]) -> list:
    """Return a copy of the row with a random subset of its trailing columns resampled."""
    prefix_len = len(row) - len(value_pools)
    suffix = [
        rng.choice(values) if rng.random() < 0.15 else old
        for old, values in zip(row[prefix_len:], value_pools)
    ]
    return row[:prefix_len] + suffix


def _generate_tables(rng: random.Random) -> dict[str, list[list]]:
    ids = [*range(-20, 60), -(2**40), 2**40, *range(250, 5000, 250)]
    accounts = [[key, *_random_row(rng, ACCOUNT_VALUES)] for key in ids]
    posting_keys = [[None, 1, 1, 1, *range(2, 9), 99], [None, 0, 0, 0, *range(-3, 25)]]
    postings = [_random_row(rng, posting_keys + POSTING_VALUES) for _ in range(400)]
    postings += [[1, 0, *postings[0][2:]]] * 40
    products = [
        _random_row(
            rng,
            [
                SKUS,
                TEXTS,
                TEXTS,
                DOUBLES,
                [None, 1, 7],
                BOOLEANS,
                DATES,
                [None, 1, 7],
                [None, 7],
                [None],
            ],
        )
        for _ in range(60)
    ]
    prices = DOUBLE_FIELDS + INVALID_FIELDS
    launch_dates = TIME_FIELDS + INVALID_FIELDS
    schema_drift_pools = [
        ["", "7"],
        prices,
        ["TRUE", "false", "1"],
        [None, 7, 2**32],
        [1, 7],
        launch_dates,
        TEXTS,
    ]
    ops = ["upsert", "upsert", "delete", "UPSERT", "noop"]
    timestamps = [datetime(2024, 7, 1) + timedelta(hours=hour) for hour in range(3)]
    fixes = [
        [
            fix_id,
            rng.choice(ops),
            rng.choice(timestamps),
            *_mutate_row(rng, rng.choice(accounts), ACCOUNT_VALUES),
        ]
        for fix_id in range(150)
    ]
    moves = [
        [move_id, *_random_row(rng, [range(40), [None, *range(50)], timestamps])]
        for move_id in range(70)
    ]
    verdicts = ["defect", "harmless", "unsure", None]
    return {
        "accounts_left": rng.sample(accounts, 80),
        "accounts_right": [
            _mutate_row(rng, row, ACCOUNT_VALUES) for row in rng.sample(accounts, 80)
        ],
        "postings_left": rng.sample(postings, 370),
        "postings_right": [
            _mutate_row(rng, row, POSTING_VALUES) for row in rng.sample(postings, 370)
        ],
        "products_left": products,
        "products_right": [
            [sku, category, title, *_random_row(rng, schema_drift_pools)]
            for sku, title, category, *_ in rng.sample(products, 45)
        ],
        "account_fixes": fixes + fixes[:20],
        "account_moves": moves + moves[:5],
        "account_reviews": [
            [review_id, *_random_row(rng, [ids, timestamps, verdicts])]
            for review_id in range(120)
        ],
        "manifest_lines": _generate_manifest_lines(),
        "export_lines": _generate_export_lines(rng),
        "accounts_base": [
            _mutate_row(rng, row, ACCOUNT_VALUES) for row in rng.sample(accounts, 80)
        ],
        "manual_postings_left": [[rng.choice(ids), *row[1:]] for row in postings[:90]],
        "manual_postings_right": [[rng.choice(ids), *row[1:]] for row in postings[:90]],
    }


def _generate_manifest_lines() -> list[list]:
    lines = [
        " \t",
        "id~looks like an entry~,~true",
        "a~b~,",
        "a~absent~,~False",
        'a~"quoted~name"~"~"~TRUE',
        "a~headers~,~true",
        "a,~blank~,~true",
    ]
    for name, (key, delimiter, header, _) in DATASETS.items():
        lines.append(
            "~".join(
                [key, name, delimiter.replace("\t", r"\t"), str(header is not None)]
            )
        )
    return [
        [line_no, line]
        for line_no, line in enumerate([*lines, "who~invoices~;~false"], start=1)
    ][::-1]


def _generate_export_lines(rng: random.Random) -> list[list]:
    files = {
        ("headers", 1, "part-0"): ["a,b"],
        ("headers", 2, "part-0"): ["", "A,c,d"],
        ("blank", 1, "part-0"): ["a,", "1,2"],
        ("blank", 2, "part-0"): ["", " "],
        ("unlisted", 1, "part-0"): ["one"],
    }
    for name, (_, delimiter, header, value_pools) in DATASETS.items():
        left = [_random_row(rng, value_pools) for _ in range(50)]
        if name == "same keys [1]":
            right = [_mutate_row(rng, row, value_pools[2:]) for row in left]
        else:
            right = [
                _mutate_row(
                    rng, row, [values + INVALID_FIELDS for values in value_pools]
                )
                for row in left
            ]
            right = right if name == "invoices" else right[:25]
        for side, rows in ((1, left), (2, rng.sample(right, len(right)))):
            lines, header_lines = [delimiter.join(row) for row in rows], (
                [header] if header else []
            )
            files[name, side, "part-0"] = ["", " "]
            files[name, side, "part-1"] = [
                "",
                *header_lines,
                *lines[:10],
                "cut off",
                lines[0] + delimiter + "x",
                "\t",
            ]
            files[name, side, "part-2 (copy).csv"] = [*header_lines, *lines[10:]]
            files[name, side, "old-part-1"] = [*header_lines, *lines[:3]]
            files[name, side, "_SUCCESS"] = [""]
    rows = [
        [*file, line_no, line]
        for file, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return rng.sample(rows, len(rows))
