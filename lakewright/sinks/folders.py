"""Writers for plain Parquet folders."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from lakewright.runtime import filesystem
from lakewright.session import get_shuffle_partitions
from lakewright.sources.tables import read_parquet


class WriteMode(StrEnum):
    """How a write handles existing data."""

    APPEND = "append"
    OVERWRITE = "overwrite"
    OVERWRITE_PARTITIONS = "overwrite_partitions"


def validate_write_mode(mode: str, partition_by: Sequence[str]) -> WriteMode:
    """Parse a write mode, rejecting unknown modes and partition overwrites on unpartitioned tables."""
    if mode not in list(WriteMode):
        raise ValueError(
            f"unknown write mode {mode!r}; use one of: {', '.join(WriteMode)}"
        )
    if mode == WriteMode.OVERWRITE_PARTITIONS and not partition_by:
        raise ValueError("overwrite_partitions needs a partitioned table")
    return WriteMode(mode)


def write_folder(
    rows: DataFrame,
    path: str,
    mode: str,
    *,
    partition_by: Sequence[str] = (),
    files: int | None = None,
) -> None:
    """Write Snappy-compressed Parquet, with a ``column=value`` subfolder for each partition.

    By default every task writes its own files. Set ``files`` to repartition to that many write tasks,
    for example when consumers of a small result expect a single file.
    """
    mode = validate_write_mode(mode, partition_by)
    if files is not None:
        rows = rows.repartition(files)
    (
        rows.write.mode("append" if mode == WriteMode.APPEND else "overwrite")
        .option(
            "partitionOverwriteMode",
            "dynamic" if mode == WriteMode.OVERWRITE_PARTITIONS else "static",
        )
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(path, partitionBy=list(partition_by) or None, compression="snappy")
    )


def is_written(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed :func:`write_folder` call."""
    return filesystem.exists(spark, f"{path}/_SUCCESS")


def replace_folder(
    rows: DataFrame, path: str, *, files: int | None = None
) -> DataFrame:
    """Overwrite an unpartitioned folder and read it back from storage."""
    write_folder(rows, path, WriteMode.OVERWRITE, files=files)
    return read_parquet(rows.sparkSession, path, rows.schema)


def cluster_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Range-partition rows for a write to many partitions: small ones get one file, large ones span several tasks."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    return rows.repartitionByRange(
        num_partitions, *partition_by, xxhash64(*rows.columns)
    )
