"""Edge-case rows for every table. All data, including the malformed CSV lines, is synthetic."""

from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricewalk.plans.defaults import RUN_DATE
from pricewalk.sources import schemas
from tests.building import (
    EIGHT_DAY_SERIES,
    make_arrow_table,
    day,
    make_file_lines,
    make_feed_message,
    node,
    make_prediction,
    product,
    make_sale,
    make_sales_from_series,
)

EDGE_CASE_NAMES = [
    " ",
    " padded ",
    'q"uo,te',
    "back\\slash\\",
    "a|b",
    "o'mel; --",
    "${spark.app.name}",
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "caf\u00e9",
    "cafe\u0301",
    "\uffee",
    "\U0001f34b",
    "NULL",
    "twenty-one characters",
]

EDGE_CASE_SERIES = {
    "two days": [(10, 5), (12, 3)],
    "one price": [(10, 5), (10, 3), (10, 9), (10, 4)],
    "one demand": [(10, 5), (11, 5), (12, 5), (14, 5)],
    "exact line": [(10, 40), (12, 36), (14, 32), (16, 28), (18, 24), (20, 20)],
    "flat line": [(10, 5), (11, 9), (12, 5)],
    "through zero": [(10, 10), (20, 20), (30, 30), (40, 40)],
    "rising": [(10, 5), (11, 9), (12, 10), (13, 16), (14, 15), (15, 22)],
    "returns": [
        (10, 9),
        (11, -2),
        (12, 4),
        (13, 0),
        (9, 12),
        (8, -1),
        (14, 2),
        (7, 15),
    ],
    "steep": [
        (1, 900),
        (2, 500),
        (3, 90),
        (9, 1),
        (10, 1),
        (20, 1),
        (4, 20),
        (2, 450),
        (1, 800),
    ],
    "free": [(0, 9), (0, 7), (5, 3), (6, 1)],
    "no price": [(None, 1), (nan, 2), (inf, 3)],
    **dict.fromkeys(EDGE_CASE_NAMES, EIGHT_DAY_SERIES),
}

_FIRST_ID = 900_000
_NAMELESS = 910_000
_LONER = 910_001
_NEWCOMER = 910_002
_UNKNOWN = 910_003
_CHAIN_DEPTH = 11

CATEGORIES = [
    node(9000, "d0", None),
    *(node(9000 + n, f"d{n}", f"d{n - 1}") for n in range(1, _CHAIN_DEPTH + 1)),
    node(9012, "self", "self"),
    node(9013, "into loop", "self"),
    node(9014, "lost", "nowhere"),
    node(9015, "under lost", "lost"),
    node(9016, "d1", "d5"),
    node(9017, None, "d2"),
    node(9018, "NULL", "d0"),
    node(9019, "far too long a code", "d0"),
    node(9020, "", ""),
]

PRODUCTS = [
    *(
        product(_FIRST_ID + n, name, 9000 + n)
        for n, name in enumerate(EDGE_CASE_SERIES)
    ),
    product(_NAMELESS, None),
    product(_LONER, "loner"),
    product(-5, "rising", 9003),
]

SALES = [
    *(
        row
        for n, series in enumerate(EDGE_CASE_SERIES.values())
        for row in make_sales_from_series(
            _FIRST_ID + n,
            series,
            _FIRST_ID + 100 * n,
            store_location_id=1,
            store_location_geo_clust=n % 2 or None,
            product_cluster_id=n // 2,
        )
    ),
    *(
        make_sale(-10 - n, -5, offset, 9.0 + n)
        for n, offset in enumerate([-1, 0, 34, 35, 36, 40, 41, 42])
    ),
    make_sale(0, _FIRST_ID, None),
    make_sale(950_001, _NAMELESS),
    make_sale(950_002, None),
    make_sale(950_003, _UNKNOWN),
    make_sale(950_004, _FIRST_ID, date(1969, 12, 31)),
    make_sale(950_005, _FIRST_ID, 3, base=inf),
    make_sale(950_006, _FIRST_ID, 4, base=nan, price=-inf),
    make_sale(950_007, _FIRST_ID, 5, qty=None),
    make_sale(950_008, _LONER, date(2023, 3, 1), price=3e38, qty=2**31 - 1),
    make_sale(950_009, _LONER, 6, price=nan),
    make_sale(950_010, _LONER, 7),
    {"ph_id": 2**53 + 1},
]

SALES_FEED = [
    make_feed_message(_FIRST_ID + n, row, second)
    for n, second, row in [
        (1, 5, make_sale(960_001, _LONER, 1)),
        (1, 5, make_sale(960_001, _LONER, 1)),
        (2, 5, make_sale(960_001, _LONER, 2)),
        (3, 1, make_sale(960_002, _UNKNOWN)),
        (4, 2, make_sale(960_002, _FIRST_ID, 9, 15.0, 1)),
        (5, 9, make_sale(960_003, _NEWCOMER)),
        (6, 8, make_sale(960_003, _NEWCOMER, 2)),
        (7, 1, make_sale(960_001, _NEWCOMER)),
        (8, 1, make_sale(None, _UNKNOWN)),
        (9, 1, make_sale(None, _UNKNOWN)),
        (10, 1, make_sale(950_008, _LONER, 8)),
        (11, 1, make_sale(950_009, _LONER, 6, price=nan)),
        (12, 1, make_sale(950_010, _LONER, None)),
        (13, 2, make_sale(950_010, _UNKNOWN)),
        (14, 1, make_sale(0, _LONER, 20)),
        (15, 1, {"ph_id": -99}),
    ]
]

PRODUCT_FEED = [
    make_feed_message(_FIRST_ID + n, row, second)
    for n, second, row in [
        (1, 1, product(_NEWCOMER, "first")),
        (2, 1, product(_NEWCOMER, "\U0001f34b" * 20)),
        (3, 2, product(_NEWCOMER, "x" * 20 + " ")),
        (4, 3, product(_NEWCOMER, "lost", -1)),
        (5, 1, product(_LONER, "loner")),
        (6, 1, product(_FIRST_ID, None)),
        (7, 1, product(None, "keyless")),
    ]
]

PREDICTIONS = [
    *(
        make_prediction(_FIRST_ID + n, name, day(n % 4), 10.5)
        for n, name in enumerate(EDGE_CASE_NAMES)
    ),
    make_prediction(910_001, "rising", day(1), 12.0),
    make_prediction(910_002, "rising", day(1), None),
    make_prediction(910_003, "rising", day(3), 0.0),
    make_prediction(910_004, "rising", day(0), -4.0),
    make_prediction(910_005, "rising", day(4), inf),
    make_prediction(910_006, "rising", RUN_DATE, 1e-40),
    make_prediction(910_007, "unheard of", RUN_DATE, nan),
    make_prediction(910_008, None, RUN_DATE),
    make_prediction(910_009, None, RUN_DATE),
    make_prediction(-1, "rising", None),
]

HEADER = ",".join(schemas.NAMED_SALE_TYPES).replace("sale_date", "date")

VALID_LINES = [
    '"1","2024-05-01","+1.5e1","0.5","-2",,,,,""',
    "+007,2024-02-29,1E-60,3,2147483647,9223372036854775807,1,1,1, spaced ",
    ",,,,,,,,,",
    '1,2024-05-01,1,1,1,1,1,1,1,"""a"",""b"""',
    "1,2024-05-01,1,1,1,1,1,1,1,back\\",
    '1,2024-05-01,1,1,1,1,1,1,1,"' + 'long "" name, ' * 5000 + '"',
]

INVALID_LINES = {
    '1,2024-05-01,1,1,1,1,1,1,1,"open': "broken_quoting",
    '1,2024-05-01,1,1,1,1,1,1,1,in"side': "broken_quoting",
    '1,2024-05-01,1,1,1,1,1,1,1,"a"b': "broken_quoting",
    " ": "wrong_field_count",
    "1,2024-05-01,1,1,1,1,1,1,1,a,": "wrong_field_count",
    HEADER: "bad_ph_id",
    "9223372036854775808,2024-05-01,1,1,1,1,1,1,1,a": "bad_ph_id",
    " 1,2024-05-01,1,1,1,1,1,1,1,a": "bad_ph_id",
    "\u0661,2024-05-01,1,1,1,1,1,1,1,a": "bad_ph_id",
    "1,2023-02-29,1,1,1,1,1,1,1,a": "bad_sale_date",
    "1,2024-5-1,1,1,1,1,1,1,1,a": "bad_sale_date",
    "1,0000-01-01,1,1,1,1,1,1,1,a": "bad_sale_date",
    "1,2024-05-01,NaN,1,1,1,1,1,1,a": "bad_price",
    "1,2024-05-01,1.5f,1,1,1,1,1,1,a": "bad_price",
    "1,2024-05-01,1e39,1,1,1,1,1,1,a": "bad_price",
    '1,2024-05-01,"1,5",1,1,1,1,1,1,a': "bad_price",
    "1,2024-05-01,1,1,1.0,1,1,1,1,a": "bad_sales_qty",
    "1,2024-05-01,1,1,2147483648,1,1,1,1,a": "bad_sales_qty",
}

SALES_LINES = [
    *make_file_lines(
        "odd lines + 100%.csv",
        [HEADER, *VALID_LINES, "", *INVALID_LINES, VALID_LINES[0]],
    ),
    *make_file_lines("header_only.csv", [HEADER]),
    *make_file_lines("no_header.csv", VALID_LINES[:2]),
    *make_file_lines(
        "other_shape.csv", ['"a,b",,c', "1,,1e400", "3000000000,,2", "1,2"]
    ),
]

CATEGORY_LINES = make_file_lines(
    "a_first.csv",
    [
        "category_id,parent,child",
        "1002,much too long,d0",
        "1003,taken,d0",
        "9001,d1,d0",
        "9002,d2,NULL",
        '9003,"d3","d1"',
        "9004,NULL,d0",
        "9005,d3,d2",
        'NULL,"x",d0',
        '9006,"open,d0',
    ],
)

LEDGER = [
    {"dt": RUN_DATE, "dag_id": "weekly_pricing "},
    {"dt": day(1), "dag_id": "weekly_pricing"},
    {"dt": day(1), "dag_id": "weekly_pricing"},
]

SALE_LOADS = [
    {"ph_id": SALES[0]["ph_id"], "loaded_at": datetime(1999, 12, 31, 23, 59, 59)},
    {"ph_id": -12345, "loaded_at": datetime(2024, 5, 1)},
]

EDGE_CASE_ROWS = [
    (schemas.CATEGORIES, CATEGORIES),
    (schemas.PRODUCTS, PRODUCTS),
    (schemas.SALES, SALES),
    (schemas.SALES_FEED, SALES_FEED),
    (schemas.PRODUCT_FEED, PRODUCT_FEED),
    (schemas.PREDICTIONS, PREDICTIONS),
    (schemas.SALES_LINES, SALES_LINES),
    (schemas.CATEGORY_LINES, CATEGORY_LINES),
    (schemas.LEDGER, LEDGER),
    (schemas.SALE_LOADS, SALE_LOADS),
]


def write_snapshot_with_edge_cases(source_dir: Path, folder: Path) -> str:
    """Copy a snapshot to ``folder``, append the edge-case rows, and return the output path."""
    for spec, rows in EDGE_CASE_ROWS:
        edge_case_table = make_arrow_table(spec, rows)
        file_name = f"{spec.name}.parquet"
        source_table = pq.read_table(source_dir / file_name).cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]), folder / file_name
        )
    return str(folder)


def write_empty_snapshot(folder: Path) -> str:
    """Write an empty Parquet file for each table and return the output path."""
    for spec, _ in EDGE_CASE_ROWS:
        pq.write_table(make_arrow_table(spec, []), folder / f"{spec.name}.parquet")
    return str(folder)
