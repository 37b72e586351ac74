"""Small input tables. All names, addresses and malformed values are synthetic test data."""

import os
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import SCHEMAS
from tillhouse.entities import SALES, Entity, Schema
from tillhouse.sources.frames import from_records

SALES_HEADER = ",".join(field.name for field in SALES.fields)
ONE_MICROSECOND = timedelta(microseconds=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Schemas of tables that are declared only in the example config.
_DECLARED_SCHEMAS = {
    "lineitem": dict.fromkeys(
        ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"], "bigint"
    )
    | dict.fromkeys(["l_quantity", "l_extendedprice", "l_discount", "l_tax"], "double")
    | {
        "l_returnflag": "string",
        "l_linestatus": "string",
        "l_shipdate": "timestamp_ntz",
    },
    "events": {"event_id": "bigint", "ts": "timestamp_ntz", "user_id": "bigint"}
    | {"event_type": "string", "value": "double", "props": "string"},
}


def day(number: float) -> datetime:
    """Return the timestamp for a day number, where ``day(1)`` is midnight on 2025-01-01."""
    return datetime(2024, 12, 31) + timedelta(days=number)


def make_order(
    order_id,
    ingestion_time,
    amount="10",
    placed="2025-01-01",
    store="1",
    channel="store",
) -> tuple:
    return order_id, "1", "1", store, amount, channel, placed, ingestion_time


def customer(
    customer_id, ingestion_time, name="Ann Lee", email="ann@example.com", city="Ottawa"
) -> tuple:
    return customer_id, name, email, city, "ON", "2024-03-01", "Y", ingestion_time


def product(product_id, ingestion_time, name="Kettle", price="20", flag="1") -> tuple:
    return product_id, name, "Kitchen", "Acme", price, flag, ingestion_time


def store(store_id, ingestion_time, name="High Street") -> tuple:
    return store_id, name, "street", "Ottawa", "ON", "Sam Roy", ingestion_time


def make_inventory_row(product_id, ingestion_time, quantity="5", store_id="1") -> tuple:
    return "1", product_id, store_id, quantity, "in_stock", "2025-01-01", ingestion_time


def make_df(spark: SparkSession, schema: Schema, rows: Iterable[Sequence]) -> DataFrame:
    return from_records(
        spark, schema, *[dict(zip(schema, row, strict=True)) for row in rows]
    )


def bronze(spark: SparkSession, entity: Entity, *rows: Sequence) -> DataFrame:
    return make_df(spark, entity.raw_schema, rows)


def write_file(
    path: Path,
    schema: Schema,
    rows: Iterable[Sequence],
    written: datetime | None = None,
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
    )
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)
    if written:
        os.utime(path, (written.timestamp(), written.timestamp()))


def write_data_dir(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write one Parquet file per table and return the directory. Omitted tables are empty."""
    for name, schema in (SCHEMAS | _DECLARED_SCHEMAS).items():
        write_file(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def awkward(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all tables with nulls, malformed values, ties, duplicates and skewed keys."""
    rng = random.Random(seed)
    watermark = datetime(2025, 3, 9, 2, 30)
    timestamps = [
        datetime(2021, 12, 20) + timedelta(days=37 * n, hours=5 * n) for n in range(41)
    ]
    ingestion_time_pool = timestamps, [
        watermark,
        watermark + ONE_MICROSECOND,
        watermark - timedelta(days=2),
        datetime(1900, 1, 1),
        None,
    ]

    def make_id_pool(count: int) -> tuple[list, list]:
        typical = ["1"] * (count // 2) + [str(number) for number in range(count)]
        return typical, [" 1", "2  ", "02", "3\t", "C4", "", "  ", "99999999999", None]

    def make_text_pool(*typical: str) -> tuple[list, list]:
        return list(typical), [
            f" {typical[0]} ",
            typical[0].upper(),
            f"{typical[0]}\u00a0",
            "",
            " ",
            None,
        ]

    def generate_rows(size: int, *column_pools: tuple[list, list]) -> list[tuple]:
        rows = [
            tuple(
                rng.choice(edge_cases if rng.random() < 0.12 else typical)
                for typical, edge_cases in column_pools
            )
            for _ in range(size)
        ]
        return rows + rng.choices(rows, k=size // 10)

    order_times = [
        str(timestamp - timedelta(hours=30)) for timestamp in timestamps[::4]
    ]
    edge_case_times = [
        "1714608000000",
        " 20240105",
        "-1",
        "9" * 19,
        "2024-02-30",
        "05/01/2024",
        None,
    ]
    edge_case_times += ["2025-11-2T1:30", "2025-12-31T23:30:00.5-01:00", "2025-10-03"]
    edge_case_times += [
        "2031-01-01T00:00Z",
        "2025-06-30T23:59:59.999Z",
        "0001-01-01",
        "9999-12-31",
    ]
    edge_case_amounts = ["0", "-3", "$5", "2.5e2", "64,90", "12d", " 7\t", None]
    edge_case_amounts += ["NaN", "Infinity", "-inf", "1e-300", "1e15"]
    lines = ["1,2,3,4,5.5,store,2025-01-01", '7,,"",4,"1,200.50","say ""hi""", x '] * 3
    lines += [
        "",
        " ",
        "1,2,3",
        "1,2,3,4,5,6,7,8",
        '1,2,3,4,5",6,7',
        '1,2,3,4,"5"x,6,7',
        ",,,,,,",
    ]
    files = [f"2025/sales {number}.csv" for number in range(30)]
    log_times = [watermark + timedelta(hours=3 * number) for number in range(12)]

    int_pool = ([1, 2, 3], [None])
    fraction_pool = ([0.02, 0.08, 0.09], [float("nan"), None])
    event_time_pool = [datetime(2000, 1, 1), datetime(2024, 1, 21), watermark], [
        datetime(1900, 1, 1),
        None,
    ]

    def generate_csv() -> str:
        file_lines = [SALES_HEADER, *rng.choices(lines, k=rng.randrange(8))]
        return rng.choice(["\n", "\r\n"]).join(file_lines) + rng.choice(["", "\n"])

    return {
        "bronze_sales": generate_rows(
            1500,
            make_id_pool(900),
            make_id_pool(14),
            make_id_pool(12),
            make_id_pool(3),
            (["10.25", "1,234.50", "99", ".5", "41.75"], edge_case_amounts),
            make_text_pool("store", "online"),
            (order_times, edge_case_times),
            ingestion_time_pool,
        ),
        "bronze_inventory": generate_rows(
            400,
            make_id_pool(50),
            make_id_pool(12),
            make_id_pool(3),
            (
                ["0", "0", "4", "17", "2147483647"],
                ["-1", "+5", " 8 ", "8.5", "2147483648", None],
            ),
            make_text_pool("in_stock", "low_stock"),
            (
                ["2024-03-09", "1714608000000"],
                [" 1500-03-09 ", "2024-3-9", "9" * 15, "soon", None],
            ),
            ingestion_time_pool,
        ),
        "bronze_customers": generate_rows(
            120,
            ([1] * 10 + list(range(20)), [99999999999, -4, None]),
            make_text_pool(
                "ann lee", "o'BRIEN  mary-ann", "élise van dyke", "Иван петров"
            ),
            (
                [f"user{n}@example.com" for n in range(200)],
                [" USER1@Example.com", "a b@c", None],
            ),
            make_text_pool("toronto 12", "qu3ébec"),
            (["ON", "qc", " ontario "], ["??", "", "Québec", None]),
            (
                ["2021-11-30", " 2023/06/01 "],
                ["2024-02-30", "0001-01-01", "9999/12/31", None],
            ),
            (["1", "true", "y", "0", "N"], ["TRUE", "1.0", " Y", None]),
            ingestion_time_pool,
        ),
        "bronze_products": generate_rows(
            80,
            make_id_pool(11),
            make_text_pool("Kettle", "Lamp"),
            make_text_pool("Kitchen", "Garden"),
            make_text_pool("Acme"),
            (
                ["12.50", "CAD 3", "0", "7."],
                ["CAD12", "1.2.3", ".", "-4", "12.5 ", None],
            ),
            (["1", "0", "1.0", "0.0"], [" 1 ", "true", "2", "1e0", None]),
            ingestion_time_pool,
        ),
        "bronze_stores": generate_rows(
            30,
            make_id_pool(4),
            make_text_pool("High Street", "Harbour"),
            make_text_pool("Mall", "kiosk"),
            make_text_pool("Ottawa"),
            make_text_pool("Ontario", "??"),
            make_text_pool("Sam Roy"),
            ingestion_time_pool,
        )
        + [
            store("2", timestamps[-1] + ONE_MICROSECOND, name=None),
            store(None, watermark),
        ],
        "control_table": [
            ("sales", "load_sales", watermark),
            ("sales", "load_sales", watermark),
            ("sales", None, timestamps[3]),
            ("Sales", "trial", timestamps[-1]),
            ("customers", "load_customers", watermark),
            ("inventory", "load_inventory", None),
            ("inventory", "load_sales", watermark),
            ("stores", "load_stores", datetime(2031, 1, 1)),
            ("returns", None, None),
        ],
        "audit_log": generate_rows(
            200,
            (
                ["stuck"] * 20 + [f"run-{number}" for number in range(40)],
                ["", " ", None],
            ),
            make_text_pool("load", "export"),
            make_text_pool("sales", "sales", "stores"),
            make_text_pool("begin", "finish"),
            (["Started", "Success", "Failed"], ["failed", "Waiting", ""]),
            make_text_pool("disk full", "two\nlines"),
            (log_times, [log_times[4] + ONE_MICROSECOND]),
        ),
        "landing_files": [("empty.csv", watermark, "")]
        + [(f, watermark, generate_csv()) for f in files[5:]],
        "file_tracking": generate_rows(
            25,
            (files, ["gone.csv"]),
            make_text_pool("sales"),
            make_text_pool("Loaded", "Failed"),
            (log_times, [None]),
        ),
        "lineitem": generate_rows(
            90,
            *[int_pool] * 4,
            *[fraction_pool] * 4,
            make_text_pool("R", "N"),
            make_text_pool("F"),
            event_time_pool,
        ),
        "events": generate_rows(
            40,
            int_pool,
            event_time_pool,
            int_pool,
            make_text_pool("error", "view"),
            fraction_pool,
            make_text_pool("{}"),
        ),
    }
