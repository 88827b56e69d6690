"""Read-only snapshots with one Parquet file or directory per table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from pricewalk.config import DateRange
from pricewalk.functions.weeks import in_date_ranges
from pricewalk.sources.schemas import SALES, TableSpec


class TableSource(Protocol):
    """Interface for reading tables from a snapshot or a warehouse."""

    def read(self, spec: TableSpec) -> DataFrame:
        """Return all rows of a table."""

    def read_sales(self, *date_ranges: DateRange) -> DataFrame:
        """Return sales in the given date ranges, pruning partitions where possible."""


@dataclass(frozen=True)
class Snapshot:
    """Tables stored as ``<folder>/<table name>.parquet`` and read with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, spec: TableSpec) -> str:
        """Return the path to a table's Parquet data."""
        return f"{self.folder}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        """Return all rows of a table."""
        return read_parquet(self.spark, self.path(spec), spec)

    def read_sales(self, *date_ranges: DateRange) -> DataFrame:
        """Return sales in the given date ranges."""
        return self.read(SALES).filter(in_date_ranges("sale_date", *date_ranges))


def read_parquet(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(spec.schema).parquet(path)
