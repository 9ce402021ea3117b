"""Small edge-case feeds with nulls, duplicates, ties, a skewed key and boundary values.

All names and malformed lines are synthetic test data.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    FEEDS,
    LOCATIONS,
    PERSONS,
    PRODUCTS,
    SALES,
)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

LOAD_TIMES = [
    datetime(2022, 1, 1),
    datetime(2023, 1, 1),
    datetime(2023, 1, 8),
    datetime(2023, 1, 8, 0, 0, 0, 1),
    datetime(2023, 9, 24, 2, 30),
    datetime(2024, 7, 1),
    *(datetime(2022, 2, 3, 23) + timedelta(days=97 * step) for step in range(11)),
]
DAYS = [
    None,
    date(1, 1, 2),
    date(2022, 5, 1),
    date(2023, 1, 1),
    date(2023, 1, 2),
    date(2024, 2, 29),
    date(2024, 8, 1),
]
IDS = [None, -1, 0, 2**63 - 1, *range(1, 30), *[7] * 15]
CUSTOMER_NUMBERS = [
    None,
    "",
    "ku1",
    " KU1",
    *(f"KU{number}" for number in range(25)),
    *["KU1"] * 4,
]
NAMES = [
    None,
    "",
    " ",
    "Ann",
    " Ann ",
    "ANN",
    "\tAnn",
    "Anne",
    "Zoë",
    "Zoe\u0308",
    "\uff5e",
    "\U0001d49c",
    'Lee, "Jo"',
]
CODES = [None, "", "S", "M", " m ", "F", "f", "\tF", "Female", "MALE", "R", "T", "x"]
PRODUCT_NUMBERS = ["", "p-1", *(f"P-{number}" for number in range(8)), *["P-1"] * 4]
CATEGORY_IDS = ["AA_BB", "AA_CC", "DD_EE", "aa_bb"]
INTEGER_DATES = [
    None,
    0,
    -2023010,
    2023011,
    20230229,
    20231301,
    19000101,
    99991231,
    INT_MIN,
    INT_MAX,
]
INTEGER_DATES += [
    20220501,
    20221231,
    20230101,
    20230102,
    20230201,
    20240101,
    20240229,
    20240701,
    20240903,
] * 3
LABELS = [None, "", " ", "Bikes", " Bikes ", "bikes", "n/a"]

CHOICES = {
    CUSTOMERS: [
        IDS,
        [*CUSTOMER_NUMBERS, "KU-1", "K-U-2", "-"],
        NAMES,
        NAMES,
        CODES,
        CODES,
        DAYS,
    ],
    PRODUCTS: [
        IDS,
        [
            None,
            "AA",
            *(
                f"{name.replace('_', '-')}-{number}"
                for name in CATEGORY_IDS
                for number in PRODUCT_NUMBERS
            ),
        ],
        NAMES,
        [None, -3, 0, 5, 5, 80],
        CODES,
        DAYS,
    ],
    SALES: [
        [None, "", "so1", *(f"SO{number}" for number in range(35)), *["SO1"] * 18],
        [None, " P-1", "P-unknown", *PRODUCT_NUMBERS],
        [*IDS, 404],
        INTEGER_DATES,
        INTEGER_DATES,
        INTEGER_DATES,
        [None, INT_MIN, -5, 0, 20, 30, INT_MAX],
        [None, -1, 0, 1, 2, 3, INT_MAX],
        [None, INT_MIN, -10, 0, 1, 10, 10, 10, 50, 51, INT_MAX],
    ],
    LOCATIONS: [
        [*CUSTOMER_NUMBERS, "KU-1", "K-U-2"],
        [None, "", " ", "DE", " US ", "USA", "de", "\tDE", "France", "n/a"],
    ],
    PERSONS: [
        [*CUSTOMER_NUMBERS, "NASKU1", "NASNASKU2", "nasKU3", "NAS"],
        [*DAYS, date(1960, 2, 29), date(1993, 1, 2)],
        CODES,
    ],
    CATEGORIES: [
        [None, *CATEGORY_IDS[:2], " AA_BB", "ZZ_ZZ"],
        LABELS,
        LABELS,
        [None, "Yes", " No"],
    ],
}
ROW_COUNTS = {
    CUSTOMERS: 250,
    PRODUCTS: 90,
    SALES: 1000,
    LOCATIONS: 70,
    PERSONS: 70,
    CATEGORIES: 20,
}
BAD_CELLS = [
    "x",
    "1.5",
    " 1",
    "+7",
    "007",
    "\u0661",
    str(INT_MAX + 1),
    str(2**63),
    "2023-02-30",
    "2023-1-5",
    "",
]


def make_edge_case_tables(seed=0):
    """Return the six raw feeds, a user event change feed and archived landing files as Arrow tables keyed by name."""
    rng = random.Random(seed)
    tables = {}
    for feed in FEEDS:
        rows = _rows(rng, [*CHOICES[feed], LOAD_TIMES], ROW_COUNTS[feed])
        tables[feed.name] = pa.table(list(zip(*rows)), to_arrow_schema(feed.raw_schema))
    timestamps = [
        None,
        *(LOAD_TIMES[0] + timedelta(microseconds=step) for step in range(40)),
        *LOAD_TIMES,
    ]
    events = _rows(
        rng,
        [
            [None, 1, 1, 1, 2, 3],
            timestamps,
            [None, "a", "a", "a", "b"],
            [None, 1.5, float("nan")],
        ],
        300,
    )
    tables["events"] = pa.table(
        list(zip(*events)), ["user_id", "ts", "event_type", "value"]
    )
    lines = [
        (path, 3 * i - 4, line)
        for path, file_lines in _make_landing_files(rng).items()
        for i, line in enumerate(file_lines)
    ]
    rng.shuffle(lines)
    tables["landing_lines"] = pa.table(
        list(zip(*lines)), ["file_path", "line_no", "line_text"]
    )
    return tables


def _rows(rng, choices, count):
    rows = [tuple(map(rng.choice, choices)) for _ in range(count)]
    return rows + rng.sample(rows, count // 10)


def _make_landing_files(rng):
    files = {}
    for feed in FEEDS:
        columns, folder, suffix = feed.schema.names, feed.folder, feed.suffix
        headers = {
            f"{folder}/a_{suffix}": columns,
            f"{folder}/2024/day=1/b +%20é_{suffix}": [
                f'"{name.upper()}"' for name in columns
            ],
            f"{folder}/swapped_{suffix}": columns[::-1],
            f"{folder}/wider_{suffix}": [*columns[1:], "Channel", "", columns[1]],
            f"{folder}/_checkpoints/{suffix}": columns,
            f"{folder}/_day=1/{suffix}": columns,
            f"{folder}/.hidden_{suffix}": columns,
            f"{folder}/{suffix}.tmp": columns,
            f"{folder}/{suffix.swapcase()}": columns,
            f"elsewhere/{folder}/{suffix}": columns,
        }
        for path, header in headers.items():
            records = [_record(rng, row) for row in _rows(rng, CHOICES[feed], 30)]
            files[path] = [",".join(header), *records, "", " \t", "\u00a0", ","]
        files[f"{folder}/header_only_{suffix}"] = [",".join(columns)]
        files[f"{folder}/late_header_{suffix}"] = ["", ",".join(columns)]
    return files


def _record(rng, row):
    cells = [rng.choice(BAD_CELLS) if rng.random() < 0.05 else value for value in row]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        rng.choice([cells] * 6 + [cells[:-1], [*cells, "web", "x", "y"]])
    )
    return buffer.getvalue()
