"""Limit the memory used to transfer full document texts to Python workers."""

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "2m"


def use_small_batches(spark: SparkSession) -> None:
    """Reduce the session's Arrow batch size, unless it is already set explicitly.

    Each batch is copied several times off-heap, so the 64 MB default costs hundreds of MB per task.
    The setting is not restored afterwards, because a plan only reads it at execution time.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
