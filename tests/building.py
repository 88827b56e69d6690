"""Test data builders and helpers."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pricewalk.plans.defaults import WINDOW
from pricewalk.sources.schemas import DAILY_DEMAND, TableSpec
from pricewalk.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_FILE_COUNTER = count()

# Price and demand on eight days, with known fits and a known price path.
EIGHT_DAY_SERIES = [
    (10, 100),
    (11, 97),
    (12, 80),
    (9, 118),
    (13, 70),
    (10.5, 72),
    (8, 130),
    (12.5, 85),
]


def day(offset: int) -> date:
    """Return the date ``offset`` days after the start of the default sales window."""
    return WINDOW.first + timedelta(offset)


def make_sale(
    ph_id, product_id=1, on=0, price=10.0, qty=1, base=1.0, **overrides
) -> dict:
    """Build a sale record; ``on`` is a date, a day offset into the window or ``None``."""
    return {
        "ph_id": ph_id,
        "product_id": product_id,
        "sale_date": day(on) if isinstance(on, int) else on,
        "price": price,
        "sales_qty": qty,
        "sales_qty_base": base,
        **overrides,
    }


def make_sales_from_series(
    product_id: int, series: Iterable[tuple], first_id: int, **overrides
) -> list[dict]:
    """Build one sale per (price, demand) pair, on consecutive days of the window."""
    return [
        make_sale(first_id + offset, product_id, offset, price, qty, **overrides)
        for offset, (price, qty) in enumerate(series)
    ]


def product(product_id, name, category_id=None) -> dict:
    """Build a product record."""
    return {"product_id": product_id, "product_name": name, "category_id": category_id}


def node(category_id, code, parent_code) -> dict:
    """Build a category record; ``parent`` holds its own code and ``child`` its parent's code."""
    return {"category_id": category_id, "parent": code, "child": parent_code}


def make_prediction(pph_id, name, run_date, price=1.0) -> dict:
    """Build a prediction record."""
    return {
        "pph_id": pph_id,
        "run_date": run_date,
        "price": price,
        "product_name": name,
    }


def make_feed_message(
    feed_id: int, row: dict, offset_seconds: int | None = None
) -> dict:
    """Build a feed message; by default, arrival order follows ``feed_id``."""
    received_at = datetime(2024, 8, 1) + timedelta(
        seconds=feed_id if offset_seconds is None else offset_seconds
    )
    return {"feed_id": feed_id, "received_at": received_at, **row}


def make_file_lines(name: str, lines: Iterable[str]) -> list[dict]:
    """Build one record per line of a file, numbered from 1."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


def make_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the spec's schema; omitted columns are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in spec.types.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the spec's schema."""
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def make_daily_demand_df(
    spark: SparkSession, series_by_name: Mapping[str, Iterable[tuple]]
) -> DataFrame:
    """Build daily demand from each product's (price, demand) pairs, latest day first."""
    rows = [
        {
            "product_name": name,
            "sale_date": day(offset),
            "n_sales": 1,
            "price": price,
            "sales_amount": demand,
        }
        for name, series in series_by_name.items()
        for offset, (price, demand) in enumerate(series)
    ]
    return make_df(spark, DAILY_DEMAND, reversed(rows))


def fill(warehouse: Warehouse, spec: TableSpec, rows: Iterable[dict]) -> None:
    """Append rows to a warehouse table."""
    warehouse.table(spec).append(make_df(warehouse.spark, spec, rows))


def write_parquet_file(folder: Path, spec: TableSpec, rows: Iterable[dict]) -> str:
    """Atomically add a Parquet file to a directory, and return the directory path."""
    folder.mkdir(exist_ok=True)
    temp_path = folder / ".arriving"
    pq.write_table(make_arrow_table(spec, rows), temp_path)
    temp_path.rename(folder / f"delivery-{next(_FILE_COUNTER)}.parquet")
    return str(folder)


def collect_by_name(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by product name."""
    return {row.product_name: row for row in df.collect()}


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order: scalars for one column, tuples for several."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def list_data_files(warehouse: Warehouse, spec: TableSpec) -> set[str]:
    """Return the data file paths of a warehouse table."""
    return set(warehouse.read(spec).inputFiles())


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
