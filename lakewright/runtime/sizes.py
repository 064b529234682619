"""DataFrame size estimation and partition sizing. These helpers never trigger a Spark job or affect results."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.lakewright.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

_BYTES_PER_TASK = 32 << 20
# Below this amount of text, task startup overhead exceeds processing time.
_MIN_BYTES_PER_TASK = 512 << 10
# Spark's minimum split size is 4 MB, so a scan with less than this per core leaves three quarters of the cores idle.
_REPARTITION_BELOW_BYTES_PER_CORE = 1 << 20


def rows_per_task(spark: SparkSession) -> int:
    """Return the target maximum number of rows per task. Operators split inputs known to exceed it."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a plain scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold and can be joined without a shuffle."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def repartition_small_scan(
    df: DataFrame, below_bytes_per_core: int = _REPARTITION_BELOW_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a scan too small to split so expensive per-row work uses all cores. Larger scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * below_bytes_per_core
        else df
    )


def num_tasks_for_rows(spark: SparkSession, num_rows: int) -> int:
    """Return a task count that keeps each task within :func:`rows_per_task` and is a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(ceil(num_rows / (num_cores * rows_per_task(spark))), 1)


def num_tasks_for_text(spark: SparkSession, total_bytes: int) -> int:
    """Return a task count for text files, based on ``total_bytes`` and the cluster's core count.

    Spark starts a task for every few dozen files regardless of how small they are, and each would write a tiny file.
    """
    cores_to_use = min(
        spark.sparkContext.defaultParallelism, ceil(total_bytes / _MIN_BYTES_PER_TASK)
    )
    return max(cores_to_use, total_bytes // _BYTES_PER_TASK, 1)
