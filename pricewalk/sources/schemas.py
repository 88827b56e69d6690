"""Schemas, keys, constraints and partitioning for all tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from pricewalk.functions.weeks import week_start

# Id ranges wrap modulo this value, which caps the partition count regardless of the ids.
_MAX_ID_RANGES = 4096


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme on the ``source`` column: by value, week or fixed-size id range."""

    source: str
    weekly: bool = False
    ids_per_range: int | None = None

    @property
    def column(self) -> str:
        """Name of the stored partition column."""
        if self.ids_per_range:
            return f"{self.source}_range"
        return f"{self.source}_week" if self.weekly else self.source

    def of(self, source_expr: str) -> str:
        """Return the SQL expression that maps a ``source`` value to its partition value."""
        if self.ids_per_range:
            return f"pmod({source_expr} div {self.ids_per_range}, {_MAX_ID_RANGES})"
        return week_start(source_expr) if self.weekly else source_expr


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and partitioning.

    Parquet does not enforce constraints, so jobs validate them before writing.

    Attributes:
        name: Name of the table and its directory.
        types: SQL type of each column, in column order.
        key: Primary key columns.
        max_lengths: Maximum length of string columns, in characters.
        links: Referenced table for each foreign key. The referenced column has the same name.
        partitioning: Partitioning scheme, or ``None`` for an unpartitioned table.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    links: Mapping[str, TableSpec] = field(default_factory=dict)
    partitioning: Partitioning | None = None

    @property
    def columns(self) -> list[str]:
        """Column names in order."""
        return list(self.types)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        casts = (
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in self.types.items()
        )
        return df.selectExpr(*casts)

    def laid_out(self, partitioning: Partitioning | None) -> TableSpec:
        """Return a copy of this spec with the given partitioning."""
        return replace(self, partitioning=partitioning)

    @property
    def feed(self) -> TableSpec:
        """Spec for this table's change feed, in which replayed messages are exact duplicates."""
        return TableSpec(
            f"{self.name}_feed",
            {"feed_id": "bigint", "received_at": "timestamp_ntz", **self.types},
            key=("feed_id",),
            max_lengths=self.max_lengths,
            links=self.links,
        )

    @property
    def quarantine(self) -> TableSpec:
        """Spec for the quarantine table: full rejected rows with a reason, partitioned by run."""
        return TableSpec(
            f"{self.name}_quarantine",
            {**self.types, "reason": "string", "run_id": "string"},
            key=("run_id", *self.key),
            partitioning=Partitioning("run_id"),
        )


# Despite the column names, `parent` is the node's own code and `child` is its parent's code.
CATEGORIES = TableSpec(
    "category",
    {"category_id": "bigint", "parent": "string", "child": "string"},
    key=("category_id",),
    max_lengths={"parent": 10, "child": 10},
)

# Sentinel for a missing parent reference in category files and legacy category rows.
NULL_LINK_SENTINEL = "NULL"

# Many product ids share a name, and prices are computed per name. Grows with sales volume.
PRODUCTS = TableSpec(
    "product",
    {"product_id": "bigint", "product_name": "string", "category_id": "bigint"},
    key=("product_id",),
    max_lengths={"product_name": 20},
    links={"category_id": CATEGORIES},
    partitioning=Partitioning("product_id", ids_per_range=50_000),
)

SALES = TableSpec(
    "price_history",
    {
        "ph_id": "bigint",
        "sale_date": "date",
        "price": "float",
        "sales_qty_base": "float",
        "sales_qty": "int",
        "store_location_id": "bigint",
        "product_id": "bigint",
        "store_location_geo_clust": "bigint",
        "product_cluster_id": "bigint",
    },
    key=("ph_id",),
    links={"product_id": PRODUCTS},
    partitioning=Partitioning("sale_date", weekly=True),
)

PREDICTIONS = TableSpec(
    "price_prediction_history",
    {
        "pph_id": "bigint",
        "run_date": "date",
        "price": "float",
        "product_name": "string",
    },
    key=("pph_id",),
    links={"product_name": PRODUCTS},
    partitioning=Partitioning("run_date"),
)

LEDGER = TableSpec("dag_runs", {"dt": "date", "dag_id": "string"}, key=("dt", "dag_id"))

SALE_LOADS = TableSpec(
    "price_history_loads",
    {"ph_id": "bigint", "loaded_at": "timestamp_ntz"},
    key=("ph_id",),
)

SALES_FEED = SALES.feed
PRODUCT_FEED = PRODUCTS.feed

_LINE_KEY = {"file_name": "string", "line_no": "bigint"}
SALES_LINES = TableSpec(
    "merge_csv_lines", {**_LINE_KEY, "line_text": "string"}, tuple(_LINE_KEY)
)
CATEGORY_LINES = replace(SALES_LINES, name="category_csv_lines")

# Column types of a sales CSV file, and of a sale enriched with its product name.
NAMED_SALE_TYPES = {**SALES.types, "product_name": "string"}

CSV_SALES = TableSpec(
    "csv_sales",
    {**_LINE_KEY, **NAMED_SALE_TYPES, "run_id": "string"},
    key=("run_id", *_LINE_KEY),
    partitioning=Partitioning("run_id"),
)

# Per-file results of each CSV ingestion run.
CSV_FILES = TableSpec(
    "csv_files",
    {
        "file_name": "string",
        "status": "string",
        "inferred_types": "string",
        "n_loaded": "bigint",
        "run_id": "string",
    },
    key=("run_id", "file_name"),
    partitioning=Partitioning("run_id"),
)

DAILY_DEMAND = TableSpec(
    "daily_demand",
    {
        "product_name": "string",
        "sale_date": "date",
        "n_sales": "bigint",
        "revenue": "double",
        "sales_amount": "double",
        "price": "double",
    },
    key=("product_name", "sale_date"),
    partitioning=Partitioning("sale_date"),
)

WINDOW_PRICES = TableSpec(
    "window_prices",
    {
        "window_start": "date",
        "product_name": "string",
        "run_date": "date",
        "n_sales": "bigint",
        "n_days": "int",
        "price": "double",
        "next_price": "double",
        "is_valid": "boolean",
    },
    key=("window_start", "product_name"),
    partitioning=Partitioning("window_start"),
)

POISSON_WINDOW_PRICES = replace(
    WINDOW_PRICES,
    name="poisson_window_prices",
    types={**WINDOW_PRICES.types, "n_train": "int", "converged": "boolean"},
)

DEMAND_LINES = TableSpec(
    "demand_lines",
    {
        "product_name": "string",
        "n_days": "int",
        "status": "string",
        "slope": "double",
        "intercept": "double",
        "slope_se": "double",
        "intercept_se": "double",
        "r2": "double",
        "run_date": "date",
    },
    key=("run_date", "product_name"),
    partitioning=Partitioning("run_date"),
)

# The latest feed message applied to each sale, used to reject out-of-order updates.
SALE_VERSIONS = TableSpec(
    "sale_versions",
    {"ph_id": "bigint", "received_at": "timestamp_ntz", "feed_id": "bigint"},
    key=("ph_id",),
    partitioning=Partitioning("ph_id", ids_per_range=1_000_000),
)

# Finalised daily aggregates. The table is append-only, so it can be used as a streaming source.
CLOSED_DAYS = replace(DAILY_DEMAND, name="closed_days", partitioning=None)
OPEN_DAYS = replace(CLOSED_DAYS, name="open_days")

# Sales excluded from both closed and open days are written to this spec's quarantine table.
UNCOUNTED_SALES = TableSpec("closing", NAMED_SALE_TYPES, key=("ph_id",))

WEEKLY_SALES = TableSpec(
    "weekly_sales",
    {"week_start": "date", "product_name": "string", "n_sales": "bigint"},
    key=("week_start", "product_name"),
    partitioning=Partitioning("week_start"),
)

# Unpartitioned because it has only a few rows per week, regardless of sales volume.
WINDOW_RANKING = TableSpec(
    "window_ranking",
    {
        "window_start": "date",
        "sales_rank": "bigint",
        "product_name": "string",
        "n_sales": "bigint",
    },
    key=("window_start", "sales_rank"),
)

# A weekly run reprices most product names, so partitioning would not avoid a full rewrite.
PRICE_LIST = TableSpec("price_list", PREDICTIONS.types, key=("product_name",))

_CURVE = "struct<h int, slope double, intercept double, p_opt double>"
_WALK_STATE = (
    f"struct<t int, held {_CURVE}, next {_CURVE}, anchor double, total double, n int>"
)
_RUN_KEY = {"run_date": "date", "product_name": "string"}

FROZEN_CURVES = TableSpec(
    "frozen_curves",
    {**_RUN_KEY, "curves": f"array<{_CURVE}>"},
    key=tuple(_RUN_KEY),
    partitioning=Partitioning("run_date"),
)

# Live price walk state for each product name, as of its last processed date.
LIVE_WALKS = TableSpec(
    "live_walks",
    {**_RUN_KEY, "last_date": "date", "reached": _WALK_STATE},
    key=tuple(_RUN_KEY),
    partitioning=Partitioning("run_date"),
)

LIVE_PATH = TableSpec(
    "live_price_path",
    {
        **_RUN_KEY,
        "sale_date": "date",
        "t": "int",
        "demand": "double",
        "h": "int",
        "price": "double",
        "triggered": "boolean",
        "next_price": "double",
    },
    key=(*_RUN_KEY, "sale_date"),
    partitioning=Partitioning("run_date"),
)

# In foreign key dependency order: each table follows the tables it references.
CORE_TABLES = (CATEGORIES, PRODUCTS, SALES, PREDICTIONS)

_VALIDATED_TABLES = (
    *CORE_TABLES,
    LEDGER,
    SALES_FEED,
    PRODUCT_FEED,
    SALES_LINES,
    CATEGORY_LINES,
)

STORED_TABLES = (
    *CORE_TABLES,
    LEDGER,
    CSV_SALES,
    CSV_FILES,
    SALE_VERSIONS,
    DAILY_DEMAND,
    CLOSED_DAYS,
    OPEN_DAYS,
    UNCOUNTED_SALES.quarantine,
    WEEKLY_SALES,
    WINDOW_RANKING,
    WINDOW_PRICES,
    POISSON_WINDOW_PRICES,
    DEMAND_LINES,
    FROZEN_CURVES,
    LIVE_WALKS,
    LIVE_PATH,
    PRICE_LIST,
    *(spec.quarantine for spec in _VALIDATED_TABLES),
)
