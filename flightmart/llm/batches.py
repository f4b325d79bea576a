"""Size configuration for the Arrow batches that Spark sends to Python workers."""

from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch limit from Spark's default 64 MiB to 8 MiB, unless already configured.

    Several copies of each batch and its result are held outside the executor heap, and tasks
    process smaller blocks anyway. The setting is not restored because evaluation is lazy.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")
