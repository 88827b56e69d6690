"""Parquet tables registered in the session catalog."""

from __future__ import annotations

import random
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pricewalk.config import DateRange
from pricewalk.functions.sql import Scalar, literal, is_in
from pricewalk.functions.weeks import in_date_ranges
from pricewalk.sources.folders import Location
from pricewalk.sources.schemas import Partitioning, TableSpec
from pricewalk.sources.scratch import (
    COMPRESSION,
    MAX_OPEN_FILES,
    concurrent_partition_writers,
    materialise_to_parquet,
)
from pricewalk.sources.sizes import is_broadcastable

# Rows read from files are written without a shuffle unless that would create too many small files.
_FEW_FILES_PER_PARTITION = 4
_MIN_ROWS_PER_FILE = 10_000


class PartitionRewrite(NamedTuple):
    """Replacement data for a set of partitions, split by whether it needs a shuffle.

    ``kept`` holds rows retained from those partitions and ``copied`` holds rows read directly from
    other files. Both skip the shuffle where possible, while ``others`` is always shuffled.
    """

    kept: DataFrame
    others: DataFrame
    copied: DataFrame | None = None


@dataclass(frozen=True)
class Table:
    """A table that supports appends and partition-level overwrites.

    An unpartitioned table is treated as a single partition with the value ``None``.
    """

    spec: TableSpec
    name: str
    location: Location

    @property
    def spark(self) -> SparkSession:
        """The SparkSession in which the table is registered."""
        return self.location.spark

    def create_if_absent(self) -> None:
        """Register the table with its declared schema, keeping any existing data queryable."""
        partitioning = self.spec.partitioning
        schema_ddl = ", ".join(
            f"{name} {sql_type}" for name, sql_type in self._stored_types.items()
        )
        is_new = not self.location.exists()
        if is_new:
            self.location.make_folder()
        elif partitioning and self.location.holds("*.parquet"):
            raise ValueError(
                f"{self.spec.name} was stored unpartitioned; open it in that layout"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl}) USING parquet"
            f" OPTIONS (partitionOverwriteMode 'dynamic', compression '{COMPRESSION}')"
            + (f" PARTITIONED BY ({partitioning.column})" if partitioning else "")
            + f" LOCATION {literal(self.location.path)}"
        )
        if not is_new:
            self._rediscover()

    def read(self, partitions: Collection[Scalar] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self.spark.table(self.name)
        if partitioning := self.spec.partitioning:
            # Spark only computes a partitioned table's size when there is a partition filter.
            always_true = f"{partitioning.column} IS NULL OR {partitioning.column} = {partitioning.column}"
            df = df.filter(
                always_true
                if partitions is None
                else is_in(partitioning.column, partitions)
            )
        return df.selectExpr(*self.spec.columns)

    def read_dates(self, column: str, *date_ranges: DateRange) -> DataFrame:
        """Read rows in the given date ranges, pruning partitions where possible."""
        df = self.spark.table(self.name).filter(in_date_ranges(column, *date_ranges))
        if self.spec.partitioning == Partitioning(column, weekly=True):
            week_start_ranges = (
                date_range.widened(before=6) for date_range in date_ranges
            )
            df = df.filter(
                in_date_ranges(self.spec.partitioning.column, *week_start_ranges)
            )
        return df.selectExpr(*self.spec.columns)

    def highest_id(self) -> int:
        """Return the maximum value of the table's serial key, or 0 if the table is empty."""
        (key_column,) = self.spec.key
        return self.read().selectExpr(f"coalesce(max({key_column}), 0)").first()[0]

    def partitions_of(self, df: DataFrame) -> list[Scalar]:
        """Collect the distinct partition values for ``df``, at most one per date or id range."""
        if self.spec.partitioning is None:
            return [] if df.isEmpty() else [None]
        return [
            row[0] for row in df.selectExpr(self._partition_value).distinct().collect()
        ]

    def inside(self, df: DataFrame, partitions: Collection[Scalar]) -> DataFrame:
        """Filter ``df``, which may come from another table, to the given partitions of this one."""
        return df.filter(is_in(self._partition_value, partitions))

    def dates_in(self, partitions: Collection[date]) -> list[DateRange]:
        """Return the date ranges covered by the given date partitions."""
        if self.spec.partitioning is None:
            return [DateRange()]
        extra_days = 6 if self.spec.partitioning.weekly else 0
        return [DateRange(day, day).widened(after=extra_days) for day in partitions]

    def require_partition_per(self, column: str) -> None:
        """Raise ``ValueError`` unless the table is partitioned directly by ``column``."""
        if self.spec.partitioning != Partitioning(column):
            raise ValueError(
                f"{self.spec.name} has no partition of its own for each {column}"
            )

    def insert_row(self, values: Mapping[str, Scalar]) -> None:
        """Insert one row by column name. Values are bound as SQL parameters, never interpolated."""
        unknown_columns = values.keys() - self.spec.types.keys()
        if unknown_columns:
            raise ValueError(
                f"{self.spec.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        value_exprs = {
            name: f"CAST(:{name} AS {sql_type})"
            for name, sql_type in self.spec.types.items()
        }
        if partitioning := self.spec.partitioning:
            value_exprs[partitioning.column] = partitioning.of(
                value_exprs[partitioning.source]
            )
        self.spark.sql(
            f"INSERT INTO {self._target()} ({', '.join(value_exprs)})"
            f" VALUES ({', '.join(value_exprs.values())})",
            args=dict.fromkeys(self.spec.types) | dict(values),
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without modifying existing files."""
        self._insert("INTO", self._arranged(df))

    def append_stored(self, df: DataFrame) -> None:
        """Append rows read directly from files, skipping the shuffle if their layout allows it."""
        if (unshuffled_df := self._unshuffled(df, df)) is None:
            self.append(df)
        else:
            with concurrent_partition_writers(df.sparkSession):
                self._insert("INTO", unshuffled_df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._insert("OVERWRITE", self._arranged(df))

    def rebuild(self, df: DataFrame, origin: DataFrame | None = None) -> None:
        """Overwrite the entire table with ``df``, which must not be derived from this table.

        ``origin`` is a file-backed DataFrame covering the same partitions. If there are few, the
        initial load skips the write shuffle because every task has enough rows per partition.
        """
        existing_partitions = (
            self.partitions_of(self.read()) if self.spec.partitioning else []
        )
        if existing_partitions:
            self.replace(materialise_to_parquet(df), existing_partitions)
        elif (
            origin is None
            or is_broadcastable(origin)
            or len(self.partitions_of(origin)) > MAX_OPEN_FILES
        ):
            self.overwrite(df)
        else:
            with concurrent_partition_writers(df.sparkSession):
                self._insert("OVERWRITE", self._as_stored(df))

    def replace(self, df: DataFrame, partitions: Collection[Scalar]) -> None:
        """Overwrite the given partitions with ``df``, truncating any that receive no rows.

        Materialise ``df`` first: it is evaluated twice and must not lazily read from this table.
        """
        self.overwrite(df)
        if self.spec.partitioning:
            for stale_partition in set(partitions).difference(self.partitions_of(df)):
                self._overwrite_partition(stale_partition, df.limit(0))

    def stage(
        self,
        replacement: DataFrame | PartitionRewrite,
        partitions: Collection[Scalar],
        folder: Location,
    ) -> None:
        """Write replacement partitions to a new staging directory, ready for :meth:`publish`."""
        output_df = self._content(replacement, partitions)
        writer = output_df.write.option("compression", COMPRESSION)
        if partitioning := self.spec.partitioning:
            with concurrent_partition_writers(output_df.sparkSession):
                writer.partitionBy(partitioning.column).parquet(folder.path)
            catalog_utils = (
                self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
            )
            for value in partitions:
                value_str = None if value is None else str(value)
                (
                    folder
                    / catalog_utils.getPartitionPathString(
                        partitioning.column, value_str
                    )
                ).make_folder()
        else:
            writer.parquet((folder / self.spec.name).path)

    def publish(self, staging_dir: Location, archive_dir: Location) -> None:
        """Rename staged partitions into place, moving the replaced ones to ``archive_dir``."""
        parent_dir = Location(self.spark, self.location.path.rpartition("/")[0])
        staging_dir.swap_into(
            self.location if self.spec.partitioning else parent_dir, archive_dir
        )
        self._rediscover()

    def replace_partition(self, column: str, value: Scalar, df: DataFrame) -> None:
        """Overwrite the partition ``column = value`` with ``df``, which may omit that column."""
        self.require_partition_per(column)
        self._overwrite_partition(value, df)

    def _rediscover(self) -> None:
        """Recover partitions and refresh catalog metadata from the table directory."""
        if self.spec.partitioning:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def _overwrite_partition(self, value: Scalar, df: DataFrame) -> None:
        *data_columns, partition_column = self._stored_types
        partition_clause = f"PARTITION ({partition_column} = {literal(value)})"
        self._insert("OVERWRITE", df.selectExpr(*data_columns), partition_clause)

    @property
    def _partition_value(self) -> str:
        partitioning = self.spec.partitioning
        return partitioning.of(partitioning.source) if partitioning else "date(NULL)"

    @property
    def _stored_types(self) -> dict[str, str]:
        """Column types in catalog order, with the partition column last."""
        types = dict(self.spec.types)
        if partitioning := self.spec.partitioning:
            types[partitioning.column] = types.pop(
                partitioning.column, types[partitioning.source]
            )
        return types

    def _target(self) -> str:
        """Return the INSERT target with a random application attempt id for this write.

        Hadoop stages committed task output in a directory per attempt id, which defaults to 0.
        Reusing an id would also commit any files left there by a killed write.
        """
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        return f"{self.name} WITH ('mapreduce.job.application.attempt.id' = '{attempt_id}')"

    def _insert(self, mode: str, df: DataFrame, partition_clause: str = "") -> None:
        statement = (
            f"INSERT {mode} {self._target()} {partition_clause} SELECT * FROM {{rows}}"
        )
        df.sparkSession.sql(statement, rows=df)
        # Micro-batches write through their own session, leaving this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)

    def _content(
        self, replacement: DataFrame | PartitionRewrite, partitions: Collection[Scalar]
    ) -> DataFrame:
        """Prepare the output of a rewrite, shuffling retained rows only to avoid small files."""
        if not isinstance(replacement, PartitionRewrite):
            return self._arranged(self.spec.conform(replacement))
        inputs = [(replacement.kept, self.read(partitions))]
        if replacement.copied is not None:
            inputs.append((replacement.copied, replacement.copied))
        unshuffled_dfs = []
        to_shuffle_df = self.spec.conform(replacement.others)
        for input_df, origin in inputs:
            conformed_df = self.spec.conform(input_df)
            if (unshuffled_df := self._unshuffled(conformed_df, origin)) is None:
                to_shuffle_df = conformed_df.union(to_shuffle_df)
            else:
                unshuffled_dfs.append(unshuffled_df)
        return reduce(DataFrame.union, [*unshuffled_dfs, self._arranged(to_shuffle_df)])

    def _unshuffled(self, df: DataFrame, origin: DataFrame) -> DataFrame | None:
        """Prepare ``df``, a subset of ``origin``, to be written without a shuffle.

        If the scan tasks would write too many small files, coalesce to fewer tasks, provided each
        can keep a file open for every partition. Return ``None`` if the data should be shuffled.
        """
        if is_broadcastable(origin):
            return None
        partition_expr = f"{self._partition_value} AS place"
        task_expr = "spark_partition_id() AS task"
        rows_per_file_df = (
            origin.selectExpr(partition_expr, task_expr)
            .groupBy("place", "task")
            .count()
        )
        partition_stats = (
            rows_per_file_df.groupBy("place").agg(count("*"), F.sum("count")).collect()
        )
        n_files, n_rows = (
            sum(row[index] for row in partition_stats) for index in (1, 2)
        )
        max_files = max(
            _FEW_FILES_PER_PARTITION * len(partition_stats),
            n_rows // _MIN_ROWS_PER_FILE,
        )
        if n_files <= max_files:
            return self._as_stored(df)
        if len(partition_stats) <= MAX_OPEN_FILES:
            return self._as_stored(df).coalesce(max_files // len(partition_stats))
        return None

    def _as_stored(self, df: DataFrame) -> DataFrame:
        if self.spec.partitioning is None:
            return df.selectExpr(*self.spec.columns)
        *data_columns, partition_column = self._stored_types
        return df.selectExpr(
            *data_columns, f"{self._partition_value} AS {partition_column}"
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Shuffle by the partition column so that tasks do not each write to every partition."""
        df = self._as_stored(df)
        if self.spec.partitioning is None:
            return df
        partition_column = self.spec.partitioning.column
        if is_broadcastable(df):
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, partition_column
            )
        # Unlike repartition, the rebalance hint splits skewed partitions across multiple tasks.
        return df.hint("rebalance", partition_column)
