"""File-based warehouse for the tables that the jobs maintain."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricewalk.config import DateRange
from pricewalk.functions.sql import literal
from pricewalk.sources.folders import Location
from pricewalk.sources.runs import Run
from pricewalk.sources.schemas import SALES, TableSpec
from pricewalk.sources.scratch import new_scratch_path
from pricewalk.sources.snapshot import Snapshot
from pricewalk.sources.tables import Table

_RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_CLOSED = "closed"


class WarehouseError(RuntimeError):
    """Raised when the state of the warehouse prevents a job from running."""


class UnfinishedRunError(WarehouseError):
    """Raised when an unfinished run may have left a table partially written."""


class Warehouse:
    """Parquet tables under one directory, exposed to ``spark.sql`` as the schema :attr:`database`.

    Args:
        spark: The Spark session.
        folder: Root directory of the tables, on a file system shared by all executors.
        layouts: Table specs that override the default specs of the same name, to partition a
            table differently. A table must always be opened with the same layout.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layouts: Iterable[TableSpec] = ()
    ):
        self.spark = spark
        self.root = Location(spark, folder).absolute()
        self.database = (
            f"pricewalk_{hashlib.sha256(self.root.path.encode()).hexdigest()[:16]}"
        )
        self._layouts = {spec.name: spec for spec in layouts}
        self._tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.database} LOCATION {literal(self.root.path)}"
        )

    def has(self, spec: TableSpec) -> bool:
        """Return whether a table exists."""
        return (self.root / spec.name).exists()

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating an empty one if it does not exist."""
        if spec.name not in self._tables:
            layout = self._layouts.get(spec.name, spec)
            table = Table(layout, f"{self.database}.{spec.name}", self.root / spec.name)
            table.create_if_absent()
            self._tables[spec.name] = table
        return self._tables[spec.name]

    def refresh(self) -> None:
        """Clear the cached table handles so that writes by other processes become visible."""
        self._tables.clear()

    def read(self, spec: TableSpec) -> DataFrame:
        """Return all rows of a table that must exist."""
        return self._existing(spec).read()

    def read_sales(self, *date_ranges: DateRange) -> DataFrame:
        """Return the sales in the given date ranges."""
        return self._existing(SALES).read_dates("sale_date", *date_ranges)

    def quarantine(
        self, run: Run, spec: TableSpec, rejected_df: DataFrame
    ) -> DataFrame:
        """Quarantine the table or feed rows that a run rejected, and return the stored rows."""
        table = self.table(spec.quarantine)
        run.once(
            table.spec.name,
            lambda: table.replace_partition("run_id", run.id, rejected_df),
        )
        return table.read([run.id])

    @contextmanager
    def run(
        self, run_id: str, job_name: str, *output_specs: TableSpec
    ) -> Iterator[Run]:
        """Start or resume a job that writes to the given tables; several jobs may share a run id.

        A table has one writer at a time. An interrupted job keeps its tables locked until it is
        restarted and completes, or until its run is abandoned with :meth:`abandon`.
        """
        if self._abandonment(run_id).exists():
            raise WarehouseError(f"run {run_id} was abandoned; use a new id")
        run = self._run(run_id, job_name)
        for spec in output_specs:
            self.require_settled(spec, run)
        for spec in output_specs:
            if self._last_writer(spec) == run.id:
                # Reopen the table to pick up any files left by an interrupted write.
                self._tables.pop(spec.name, None)
            self._claim(spec).write_text(run.id)
        yield run
        run.mark_done(_CLOSED)

    def require_settled(self, spec: TableSpec, current_run: Run | None = None) -> None:
        """Raise :class:`UnfinishedRunError` if another job may have partially written a table."""
        writer_id = self._last_writer(spec)
        if not writer_id or (current_run and current_run.id == writer_id):
            return
        run_id, _, job_name = writer_id.rpartition(".")
        if not (
            self._run(run_id, job_name).is_done(_CLOSED)
            or self._abandonment(run_id).exists()
        ):
            raise UnfinishedRunError(
                f"{job_name} of run {run_id} has not finished its changes to {spec.name};"
                " start it again or abandon the run"
            )

    def abandon(self, run_id: str) -> None:
        """Permanently abandon an interrupted run, releasing its tables without a rollback."""
        self._abandonment(run_id).write_text()

    def _existing(self, spec: TableSpec) -> Table:
        if not self.has(spec):
            raise WarehouseError(f"there is no table {spec.name} in {self.root.path}")
        return self.table(spec)

    def _claim(self, spec: TableSpec) -> Location:
        return self.root / "_writers" / spec.name

    def _last_writer(self, spec: TableSpec) -> str:
        lock_file = self._claim(spec)
        return lock_file.read_text() if lock_file.exists() else ""

    def _run_folder(self, run_id: str) -> Location:
        if not _RUN_ID_PATTERN.fullmatch(run_id):
            raise ValueError(
                f"a run id holds only letters, digits, '_', '.' and '-': {run_id!r}"
            )
        return self.root / "_runs" / run_id

    def _run(self, run_id: str, job_name: str) -> Run:
        return Run(f"{run_id}.{job_name}", self._run_folder(run_id) / job_name)

    def _abandonment(self, run_id: str) -> Location:
        return self._run_folder(run_id) / "abandoned"


class Sandbox(Warehouse):
    """A temporary warehouse for running a job against a read-only snapshot.

    The tables in ``specs_to_copy`` are copied with the given layouts so the job can modify them.
    Tables that are not in the sandbox are read directly from the snapshot.
    """

    def __init__(
        self,
        snapshot: Snapshot,
        *specs_to_copy: TableSpec,
        layouts: Iterable[TableSpec] = (),
    ) -> None:
        folder = new_scratch_path(snapshot.spark, "sandbox")
        super().__init__(snapshot.spark, folder, [*specs_to_copy, *layouts])
        self.snapshot = snapshot
        for spec in specs_to_copy:
            self.table(spec).append_stored(snapshot.read(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """Return all rows of a sandbox table, falling back to the snapshot."""
        return super().read(spec) if self.has(spec) else self.snapshot.read(spec)

    def read_sales(self, *date_ranges: DateRange) -> DataFrame:
        """Return the sandbox's sales in the given date ranges, falling back to the snapshot."""
        return (
            super().read_sales(*date_ranges)
            if self.has(SALES)
            else self.snapshot.read_sales(*date_ranges)
        )
