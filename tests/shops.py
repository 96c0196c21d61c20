"""Small shop datasets for tests. All rows are synthetic, and any corruption is intentional."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comptoir.sources.schemas import SCHEMAS

Tables = Mapping[str, Sequence[tuple]]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def ts(text: str) -> datetime:
    """Parse an ISO string into a timezone-naive timestamp."""
    return datetime.fromisoformat(text)


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(StructType.fromDDL(schema))), schema
    )


def write_shop(data_dir: Path, tables: Tables, part: int = 0) -> str:
    """Write one Parquet part file for each given raw table and return the dataset directory."""
    for table, rows in tables.items():
        schema = pa.schema(
            (name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].items()
        )
        (data_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(rows, schema),
            data_dir / f"{table}.parquet" / f"part-{part:03d}.parquet",
        )
    return str(data_dir)


def write_in_parts(data_dir: Path, tables: Tables, parts: int) -> str:
    """Distribute each table's rows round-robin across part files and return the dataset directory."""
    for part in range(parts):
        write_shop(
            data_dir, {table: rows[part::parts] for table, rows in tables.items()}, part
        )
    return str(data_dir)


def _to_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


EMPTY_SHOP: Tables = dict.fromkeys(SCHEMAS, ())

# Eight orders with hand-calculated expected results. Omitted trailing fields are null.
WORKED_EXAMPLE: Tables = {
    "raw_customers": [
        ("c1", None, "sao paulo", "SP"),
        ("c2", None, "niteroi", "RJ"),
        ("c3", None, "campo grande", "MS"),
        ("c4", None, None, "MG"),
        ("c5", None, "sao paulo", "SP"),
        ("c6", None, "curitiba", "PR"),
        ("c7", None, "salvador", "BA"),
    ],
    "raw_orders": [
        ("o1", "c1", "delivered", ts("2018-01-01 23:50"), None, ts("2018-01-02 00:10")),
        ("o2", "c1", "delivered", ts("2018-04-20 10:00"), None, ts("2018-04-25 09:00")),
        ("o3", "c2", None, ts("2018-01-15 12:00")),
        ("o4", "c3", "canceled", ts("2018-02-01 08:00")),
        ("o5", "c4", "created", ts("2018-02-10 09:00")),
        ("o6", "c9", "delivered", ts("2018-01-05 18:00"), None, ts("2018-01-03 18:00")),
        ("o7", "c5", "shipped", ts("2018-04-05 07:00")),
        ("o8", "c6", "delivered", ts("2018-04-10 11:00"), None, ts("2018-04-20 11:00")),
    ],
    "raw_order_items": [
        ("o1", "p1", None, 100.0, 10.0),
        ("o1", "p2", None, 50.0, None),
        ("o2", "p1", None, 20.0, 5.0),
        ("o3", "p2", None, None, 5.0),
        ("o4", "p3", None, 30.0, 0.0),
        ("o6", "p9", None, -5.0, 1.0),
        ("o7", "p1", None, 20.0, 5.0),
        ("o8", "p1", None, 10.004, 0.004),
    ],
    "raw_payments": [
        ("o1", 1, "credit_card", 3, 120.0),
        ("o1", 2, "voucher", 1, 40.0),
        ("o2", 1, "credit_card", 1, 25.0),
        ("o3", 1, "wallet", 1, None),
        ("o4", 1, "debit_card", 1, 30.0),
        ("o5", 1, "wallet", 1, 70.0),
        ("o6", 1, "voucher", 1, -4.0),
        ("o7", 1, "credit_card", 2, 25.0),
    ],
    "raw_products": [("p1", "toys"), ("p2", None), ("p3", "garden"), ("p3", "garden")],
}

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
_EDGE_CASE_IDS = ["", " ", "it's", "a\\b", "～", "\U0001f600"]
_STATUSES = ["delivered"] * 8 + [
    "shipped",
    "canceled",
    "unavailable",
    "Delivered",
    "shipped ",
    "",
    "deleted",
]
# Synthetic timestamps for the order files: the first line is valid, and most of the rest are intentionally malformed.
_TIMESTAMP_STRINGS = [
    *(
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-31 23:59:59",
        "2024-02-29 00:00:00",
        "",
    ),
    *(
        "2025-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:60",
        "n/a",
    ),
    *(
        "2025-1-01 00:00:00",
        " 2025-01-01 00:00:00",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00\n",
        "2025-01-01",
    ),
    *("01/02/2025 10:00:00", "２０２５-01-01 00:00:00", "2025-03-09 02:30:00"),
]


def generate_dirty_shop(seed: int = 0, num_orders: int = 400) -> Tables:
    """Generate a shop dataset with nulls, duplicate rows and keys, edge-case text and amounts, and hot keys."""
    rng = random.Random(seed)

    def make_ids(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{i}" for i in range(count)] + _EDGE_CASE_IDS

    def sample_skewed(values: Sequence[str], hot_index: int = 0) -> str:
        return values[hot_index] if rng.random() < 1 / 3 else rng.choice(values)

    def sample_amount() -> float:
        edge_cases = [
            0.0,
            -0.004,
            1.005,
            -2.675,
            10.004,
            -30.0,
            math.nan,
            math.inf,
            -math.inf,
        ]
        return (
            rng.choice(edge_cases) if rng.random() < 0.1 else rng.randrange(1, 60) * 2.5
        )

    def make_order(order_id: str) -> tuple:
        # No order falls in February 2023, and 02:30 on 10 March 2024 does not exist in New York (DST gap).
        purchased_at = ts("2023-03-01") + timedelta(
            minutes=rng.randrange(670 * 24 * 60)
        )
        purchased_at = rng.choice(
            [purchased_at] * 30
            + [ts("2023-01-31 23:59"), ts("2024-03-10 02:30"), ts("2024-07-01")]
        )
        approved_at = purchased_at + timedelta(minutes=rng.randrange(3000))
        delivered_at = (
            purchased_at + timedelta(hours=rng.randrange(-30, 600))
            if rng.random() < 0.8
            else None
        )
        promised_date = purchased_at.date() + timedelta(rng.randrange(5, 20))
        return (
            order_id,
            sample_skewed(customer_ids),
            rng.choice(_STATUSES),
            purchased_at,
            approved_at,
            delivered_at,
            promised_date,
        )

    def inject_nulls_and_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = [
            tuple(None if rng.random() < 0.04 else value for value in row)
            for row in rows
        ]
        rows += rng.sample(rows, len(rows) // 15)
        return rng.sample(rows, len(rows))

    def make_customer(customer_id: str) -> tuple:
        city = rng.choice(
            ["são paulo", "são paulo", "Niterói", " niterói", "", "x" * 300]
        )
        return (
            customer_id,
            1000,
            city,
            rng.choice(["SP", "SP", "RJ", "MS", "AP", "sp", ""]),
        )

    def make_update(update_id: int) -> tuple:
        order_id = sample_skewed(order_ids[::4], 3)
        is_deleted = rng.random() < 0.2
        fields = (
            (order_id,)
            if is_deleted
            else (order_id, *inject_nulls_and_duplicates([make_order(order_id)[1:]])[0])
        )
        return (
            update_id,
            ts("2025-01-01") + timedelta(rng.randrange(9)),
            is_deleted,
            *fields,
        )

    def make_file_line(line_id: int) -> tuple:
        timestamps = [
            (
                rng.choice(_TIMESTAMP_STRINGS)
                if rng.random() < 0.25
                else "2025-01-02 03:04:05"
            )
            for _ in range(3)
        ]
        promised_date = rng.choice(
            ["2025-01-20"] * 6 + ["", "2025-02-30", "2025-01-20 00:00:00", "0001-01-01"]
        )
        text = ",".join(
            [
                rng.choice(order_ids),
                '"c1"',
                rng.choice(_STATUSES),
                *timestamps,
                promised_date,
            ]
        )
        text = rng.choice([text] * 12 + ["", text + ",", text[:20], ",,,,,,"])
        return line_id, f"orders_{line_id // 60}.csv", line_id % 60 + 1, text

    order_ids = make_ids("o", num_orders)
    customer_ids = make_ids("c", num_orders // 3)
    product_ids = make_ids("p", 40)
    categories = [
        "toys",
        "toys",
        "Toys",
        "garden",
        "books",
        "tools",
        "unknown",
        "",
        "～",
        "\U0001f600",
    ]
    payment_methods = ["credit_card", "credit_card", "voucher", "voucher ", "cartão"]
    updates = [make_update(update_id) for update_id in range(num_orders // 2)]
    return {
        "raw_orders": inject_nulls_and_duplicates(
            [
                make_order(order_id)
                for order_id in order_ids[:-20] + order_ids[-10:] + order_ids[5:40]
            ]
        ),
        "raw_customers": inject_nulls_and_duplicates(
            list(
                map(
                    make_customer,
                    customer_ids[:-15] + customer_ids[-6:] + customer_ids[:9],
                )
            )
        ),
        "raw_products": inject_nulls_and_duplicates(
            [
                (
                    product_id,
                    rng.choice(categories),
                    rng.randrange(9000),
                    10.0,
                    20.0,
                    30.0,
                )
                for product_id in product_ids[:35] + product_ids[-6:] + product_ids[:8]
            ]
        ),
        "raw_order_items": inject_nulls_and_duplicates(
            [
                (
                    sample_skewed(order_ids),
                    sample_skewed(product_ids),
                    sample_skewed(make_ids("s", 9)),
                    sample_amount(),
                    sample_amount(),
                )
                for _ in range(4 * num_orders)
            ]
        ),
        "raw_payments": inject_nulls_and_duplicates(
            [
                (
                    sample_skewed(order_ids, 1),
                    1,
                    rng.choice(payment_methods),
                    rng.randrange(4),
                    sample_amount(),
                )
                for _ in range(2 * num_orders)
            ]
        ),
        "raw_order_updates": rng.sample(updates + updates[:20], len(updates) + 20),
        "raw_order_file_lines": [make_file_line(line_id) for line_id in range(300)],
    }
