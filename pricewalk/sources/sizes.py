"""DataFrame size estimates and shuffle settings, available without running a job."""

from pyspark.sql import DataFrame


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
