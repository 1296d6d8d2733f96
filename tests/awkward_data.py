"""Small input tables of edge-case rows. All values are synthetic, and the corrupt ones are intentional.

The data satisfies only the constraints that jobs may rely on: non-nullable columns, unique keys in the
stored tables, and that rows sharing a ``feed_seq`` are exact duplicates. Sequence numbers are not in date
order, and keys are skewed: one customer, one product and one order each account for about a third of the rows.
"""

import random
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.inputs import INPUT_SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

# The last two values sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\t",
    " ",
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\rlf\r\n",
    "\\N",
    "～",
    "\U0001f600",
]
CUSTOMERS = [
    *["C1"] * 20,
    *(f"C{n}" for n in range(2, 30)),
    "c1",
    " C1",
    *EDGE_CASE_STRINGS,
]
PRODUCTS = [
    *["P1"] * 12,
    *(f"P{n}" for n in range(2, 20)),
    "p1",
    " P2 ",
    "pß",
    "",
    None,
]
CITIES = [
    *["Austin", "Denver", "Zürich"] * 6,
    "Zürich",
    "austin",
    "x" * 3000,
    *EDGE_CASE_STRINGS,
]
CATEGORIES = ["Garden", "Garden", "Tools", "tools", "Toys, Games", "", None]
NAMES = ["green hose", "steel saw", "toy saw", "123", *EDGE_CASE_STRINGS]
PRICES = [*[1.25, 19.5, 300.0, 0.125] * 8, 0.0, -0.0, -2.5, None, None]
NON_FINITE_VALUES = [NAN, INFINITY, -INFINITY]

CSV_IDS = [
    "007",
    "+8",
    "-3",
    "0",
    "",
    " 5",
    "5.0",
    "1e3",
    "٣",
    "9223372036854775807",
    "9223372036854775808",
    "5 ",
]
CSV_QUANTITIES = [
    *"12345" * 4,
    "0",
    "-1",
    "",
    '""',
    '"2"',
    "2.5",
    "two",
    "2147483647",
    "2147483648",
    "0" * 30 + "4",
]
CSV_DATES = [
    *["2026-01-05", "2026-01-31", '"2026-02-01"'] * 5,
    "2024-02-29",
    "2026-02-29",
    "2026-1-5",
    "",
]
CSV_DATES += ["0000-01-01"]
CSV_TEXT = [
    "Austin",
    '"a,b"',
    '"say ""hi"""',
    '""""',
    '""',
    "",
    " ",
    '" "',
    "back\\slash",
    '"back\\"',
    "#x",
    "a\x1fb",
]
CSV_PRICES = [
    "1.25",
    "19.5",
    "+3",
    "-2.50",
    "0",
    "",
    "1.",
    ".5",
    "1e3",
    "NaN",
    "$4",
    '"7.5"',
    "1.5d",
]
MALFORMED_LINES = [
    "",
    " ",
    "\t",
    '1,"cut off',
    "1;C1;x;P1;1;2026-01-05",
    ",,,,,",
    ",,,",
    ",,,,,,",
]
MALFORMED_LINES += [
    '1,C1,a"b,P1,1,2026-01-05',
    '1,C1,"a"b,P1,1,2026-01-05',
    '1,C1,a,P1,1,"2026-01-05',
    'P1, "a",b,1',
]
MALFORMED_LINES += ["# note", '"' + 'a""' * 5000]
FILE_NAMES = [
    "plain.csv",
    "with space.csv",
    "a+b%20c.csv",
    "_hidden[1]{x}*.csv",
    "sub/dir=1.csv",
    "007",
]
FILE_NAMES += ["заказы_" * 28 + ".csv"]


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
        pyarrow.parquet.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, deterministically for a given seed."""
    rng = random.Random(seed)
    choice, randint = rng.choice, rng.randint

    def make_feed(size: int, make_row: Callable[[], tuple]) -> list[tuple]:
        rows = [
            (*make_row(), feed_seq)
            for feed_seq in rng.sample(range(-50, 100 * size), size)
        ]
        rows += rng.choices(rows, k=size // 10) + [rows[0]] * (size // 5)
        return rng.sample(rows, len(rows))

    def random_date(year: int, month: int, span_days: int) -> date:
        return date(year, month, 1) + timedelta(rng.randrange(span_days))

    def maybe_edge_case(edge_cases: Sequence, default: object) -> object:
        return choice(edge_cases) if rng.random() < 0.04 else default

    def make_order() -> tuple:
        day_offset = choice([0, 1, 2, 9, 15, 16, 58, 59, 89, 90, 119, 120, 150, 180])
        received_at = datetime(2026, 1, 1) + timedelta(
            day_offset, choice([0, 3600, 86399.999, randint(0, 86399)])
        )
        order_id = maybe_edge_case(
            [None, 0, -7],
            choice(
                [
                    905,
                    day_offset * 10 + randint(1, 40),
                    day_offset * 10 + randint(1, 40),
                ]
            ),
        )
        order_date = maybe_edge_case(
            [None, date(2027, 3, 1), date(1500, 1, 1)],
            received_at.date() - timedelta(choice([0, 0, 1, 7, 8])),
        )
        quantity = maybe_edge_case([None, 0, -1, 12, 900, 2**31 - 1], randint(1, 3))
        if day_offset % 2:
            return (
                order_id,
                choice(CUSTOMERS[:48]),
                choice(CITIES),
                "P1",
                quantity,
                order_date,
                received_at,
            )
        return (
            order_id,
            choice(CUSTOMERS),
            choice(CITIES),
            choice(PRODUCTS),
            quantity,
            order_date,
            received_at,
        )

    def make_fact(order_id: int) -> tuple:
        product_key = choice([1, randint(1, 5), randint(-2, 33)])
        revenue = (
            maybe_edge_case(NON_FINITE_VALUES, choice(PRICES))
            if product_key == 5
            else choice(PRICES)
        )
        return (
            order_id,
            product_key,
            choice([1, randint(-2, 165)]),
            choice([1, randint(1, 63)]),
            randint(-1, 9),
            revenue,
        )

    def make_customer_version(key: int) -> tuple:
        start = choice(
            [date(2024, 1, 31), date(2024, 2, 1), random_date(2023, 10, 1100)]
        )
        end = choice(
            [
                None,
                None,
                start,
                start - timedelta(3),
                date(2025, 5, 31),
                start + timedelta(randint(1, 500)),
            ]
        )
        return (
            key,
            choice(CUSTOMERS),
            choice(CITIES),
            choice(["trade", "member", None]),
            start,
            end,
            rng.random() < 0.5,
        )

    def make_csv_lines(
        header: str, make_fields: Callable[[], list[str]]
    ) -> list[tuple]:
        lines = [("header only.csv", 1, header)]
        for file_name in FILE_NAMES:
            body = [
                (
                    choice([*MALFORMED_LINES, header])
                    if rng.random() < 0.2
                    else ",".join(make_fields())
                )
                for _ in range(60)
            ]
            body = body[: choice([1, 2, 60, 60])]
            lines += [
                (file_name, line_number, text)
                for line_number, text in enumerate(
                    [choice([header, "", "1,2"]), *body], 1
                )
            ]
        return lines

    def make_order_fields() -> list[str]:
        order_id = choice([choice(CSV_IDS), str(randint(1, 40)), str(randint(1, 40))])
        customer_id = choice(["C1", "C2", "C3", choice(CSV_TEXT)])
        product_id = choice(["P1", "P2", '"P3"', "P4", "P99", ""])
        return [
            order_id,
            customer_id,
            choice(CSV_TEXT),
            product_id,
            choice(CSV_QUANTITIES),
            choice(CSV_DATES),
        ]

    def make_product_fields() -> list[str]:
        return [
            choice(["", *(f"P{n}" for n in range(1, 12))]),
            choice(CSV_TEXT),
            choice(CSV_TEXT),
            choice(CSV_PRICES),
        ]

    def make_product() -> tuple:
        return (
            choice(PRODUCTS),
            choice(NAMES),
            choice(CATEGORIES),
            maybe_edge_case(NON_FINITE_VALUES, choice(PRICES)),
        )

    def make_customer() -> tuple:
        change_date = choice([None, date(2024, 2, 1), random_date(2024, 1, 900)])
        return (
            choice(CUSTOMERS),
            choice(CITIES),
            choice(["trade", None]),
            change_date,
            date(2026, randint(1, 4), 1),
        )

    def make_id_change() -> tuple:
        node = randint(1, 40)
        return choice(
            [
                (f"L{node}", f"L{node + 1}"),
                (f"L{node}", f"L{node + 1}"),
                (choice(CUSTOMERS), choice(CUSTOMERS)),
            ]
        )

    fixed_dates = [
        date(2025, 10, 15),
        date(2025, 12, 24),
        date(2025, 12, 25),
        date(2025, 10, 1),
        date(2026, 1, 1),
        None,
    ]
    return {
        "raw_orders": make_feed(700, make_order),
        "raw_products": make_feed(40, make_product),
        "order_csv_lines": make_csv_lines(
            "order_id,customer_id,customer_city,product_id,quantity,order_date",
            make_order_fields,
        ),
        "product_csv_lines": make_csv_lines(
            "product_id,product_name,category,unit_price", make_product_fields
        ),
        "customer_feed": make_feed(200, make_customer),
        "customer_id_changes": make_feed(90, make_id_change),
        "fact_batches": make_feed(
            200,
            lambda: (
                *make_fact(choice([7, randint(380, 440)])),
                date(2026, 1, choice([1, 3, 4])),
            ),
        ),
        "stored_facts": [
            make_fact(order_id)
            for order_id in range(-3, 410)
            if order_id not in range(200, 220)
        ],
        "stored_products": [(key, *make_product()) for key in range(-1, 30)],
        "stored_customers": [make_customer_version(key) for key in range(-1, 160)],
        "stored_dates": [
            (key, choice([choice(fixed_dates), random_date(2024, 10, 457)]))
            for key in range(1, 61)
        ],
    }
