"""Restartable steps for jobs that write to Parquet, which has no transactions.

A run checkpoints its intermediate results before modifying a table. When restarted with the same
id, it skips completed steps and resumes the interrupted step from those checkpoints, producing the
same result as an uninterrupted run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricewalk.functions.sql import Scalar
from pricewalk.sources.folders import Location
from pricewalk.sources.scratch import COMPRESSION
from pricewalk.sources.tables import PartitionRewrite, Table


@dataclass(frozen=True)
class Run:
    """A job run, with a directory for its checkpoints and step completion markers."""

    id: str
    folder: Location

    def is_done(self, step: str) -> bool:
        """Return whether a step has completed in this attempt or an earlier one."""
        return (self.folder / f"{step}.done").exists()

    def mark_done(self, step: str) -> None:
        """Write the completion marker for a step."""
        (self.folder / f"{step}.done").write_text()

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run an idempotent action unless the step has already completed."""
        if not self.is_done(step):
            action()
            self.mark_done(step)

    def note(self, step: str, compute: Callable[[], str]) -> str:
        """Checkpoint the short string returned by ``compute``; retries reuse the saved value."""
        checkpoint_file = self.folder / f"{step}.txt"
        self.once(step, lambda: checkpoint_file.write_text(compute()))
        return checkpoint_file.read_text()

    def decide(self, step: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Checkpoint the DataFrame returned by ``compute``; retries reuse the saved result."""
        path = (self.folder / step).path
        reader = self.folder.spark.read
        if self.is_done(step):
            return reader.parquet(path)
        df = compute()
        df.write.parquet(path, mode="overwrite", compression=COMPRESSION)
        self.mark_done(step)
        return reader.schema(df.schema).parquet(path)

    def append(self, step: str, table: Table, df: DataFrame) -> None:
        """Append new rows to the table exactly once.

        Only a retry after an interrupted attempt scans the table to exclude rows already written.
        """
        if self.is_done(step):
            return
        start_marker = f"{step}.begun"
        if self.is_done(start_marker):
            spec = table.spec
            existing_df = table.read().join(df, list(spec.key), "left_semi")
            df = spec.conform(df).exceptAll(spec.conform(existing_df))
        self.mark_done(start_marker)
        table.append(df)
        self.mark_done(step)

    def rewrite(
        self,
        step: str,
        table: Table,
        partitions: Collection[Scalar],
        compute: Callable[[], DataFrame | PartitionRewrite],
    ) -> None:
        """Overwrite the given partitions exactly once; ``compute`` may read from those partitions.

        The new data is written once to a staging directory under the run directory. Only when that
        write completes is it renamed into place, with the old data archived in the run directory.
        """
        if not partitions or self.is_done(step):
            return

        def stage_partitions() -> str:
            dir_name = f"{step}-staged-{uuid.uuid4().hex}"
            table.stage(compute(), partitions, self.folder / dir_name)
            return dir_name

        staging_dir = self.folder / self.note(f"{step}.staged", stage_partitions)
        table.publish(staging_dir, self.folder / f"{step}-replaced-{uuid.uuid4().hex}")
        self.mark_done(step)
