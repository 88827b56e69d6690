"""File stream sources and ``foreachBatch`` helpers for restartable jobs."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from pricewalk.sources.folders import Location
from pricewalk.sources.schemas import TableSpec
from pricewalk.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Inbox:
    """An input directory where files arrive atomically, with its rate limit and trigger settings.

    Attributes:
        folder: The directory to monitor.
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        interval: Trigger interval, such as ``"5 minutes"``. If unset, the query stops after
            processing the files that were available when it started.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader with the configured limit on files per trigger."""
        if self.files_per_batch is None:
            return spark.readStream
        return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)

    def rows(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read incoming Parquet files as a stream, using the table's declared schema."""
        return self.reader(spark).schema(spec.schema).parquet(self.folder)

    def writer(
        self, stream_df: DataFrame, warehouse: Warehouse, stream_name: str
    ) -> DataStreamWriter:
        """Return a stream writer with the configured trigger and a checkpoint in the warehouse."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = _get_checkpoint_location(warehouse, stream_name).path
        return stream_df.writeStream.trigger(**trigger_options).option(
            "checkpointLocation", checkpoint_path
        )


def _get_checkpoint_location(warehouse: Warehouse, stream_name: str) -> Location:
    return warehouse.root / "_streams" / stream_name


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    source: Inbox,
    stream_name: str,
    job: Callable[[Warehouse, DataFrame, str], object],
) -> StreamingQuery:
    """Start a query that calls ``job(warehouse, batch_df, run_id)`` for every micro-batch.

    On restart, Spark replays the unfinished batch with the same batch id. The run id is derived
    from the batch id, so the job resumes instead of repeating work. It also includes the query id
    from the checkpoint, because batch ids restart at zero with a new checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if source.interval:
            warehouse.refresh()
        query_id = json.loads(
            (_get_checkpoint_location(warehouse, stream_name) / "metadata").read_text()
        )["id"]
        job(warehouse, batch_df, f"{stream_name}-{query_id}-{batch_id}")

    return (
        source.writer(stream_df, warehouse, stream_name)
        .foreachBatch(process_batch)
        .start()
    )
