"""Test helpers for collecting shuffle write metrics from Spark jobs."""

from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    """Total shuffle records and bytes written."""

    n_rows: int
    n_bytes: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run an action and sum shuffle writes across its stages, including streaming stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    stages = []
    for stage_id in stage_ids:
        try:
            stages.append(jvm_context.statusStore().lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            # In long sessions, Spark evicts skipped stages first; they write no shuffle data.
            if "No stage with id" not in str(error):
                raise
    return ShuffleMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )
