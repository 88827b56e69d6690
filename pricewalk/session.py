"""SparkSession factory for the CLI, tests and notebooks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library works with any session and needs no special config.

    If ``local_cores`` is set, the session runs in local mode and is tuned for a single machine.
    Otherwise, the master and resource settings come from ``spark-submit``.
    """
    options = {
        "spark.app.name": "pricewalk",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Jobs and micro-batches repeat many small plans; these two settings enable codegen reuse.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Use a shuffled hash join to avoid sorting sales when all product partitions fit the limit.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    }
    if local_cores is not None:
        options |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            "spark.ui.showConsoleProgress": "false",
        }
    return SparkSession.builder.config(map=options | dict(settings or {})).getOrCreate()
