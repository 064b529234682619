"""Compaction of the small files produced by appends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor
from pyspark.sql.types import StructType

from lakewright.runtime.workspace import materialize
from lakewright.session import get_shuffle_partitions
from lakewright.sources.tables import read_parquet


def compact_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    max_rows_per_file: int,
) -> None:
    """Rewrite each partition of a Parquet folder into the fewest files of at most ``max_rows_per_file`` rows.

    A row's position in its partition is its file's offset plus its index in that file, so no single task
    has to number a whole partition. Partitions that are already compact are skipped. Spark stages
    the new files and commits them only when all are complete. Concurrent writes are not safe.
    """
    if max_rows_per_file < 1 or not partition_by:
        raise ValueError(
            "compaction needs partition columns and room for at least one row per file"
        )
    df = read_parquet(spark, path, schema).select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_index"),
    )
    # Materialize the offsets so Spark knows their actual size and can broadcast them instead of shuffling the data.
    joined_df = df.join(
        materialize(
            _compute_file_offsets(df, partition_by, max_rows_per_file), "offsets"
        ),
        "_file",
    )
    output_file_index = floor((col("_offset") + col("_index")) / max_rows_per_file)
    (
        joined_df.repartition(
            get_shuffle_partitions(spark), *partition_by, output_file_index
        )
        .select(*schema.names)
        .write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=max_rows_per_file
        )
        .parquet(
            path, mode="overwrite", partitionBy=list(partition_by), compression="snappy"
        )
    )


def _compute_file_offsets(
    df: DataFrame, partition_by: Sequence[str], max_rows_per_file: int
) -> DataFrame:
    """Return each file's starting row offset within its partition, for partitions that need compaction."""
    window = Window.partitionBy(*partition_by)
    has_too_many_files = count("*").over(window) > ceil(
        F.sum("count").over(window) / max_rows_per_file
    )
    has_large_file = F.max("count").over(window) > max_rows_per_file
    offset = F.sum("count").over(window.orderBy("_file")) - col("count")
    files_df = df.groupBy(*partition_by, "_file").count()
    files_df = files_df.select(
        "_file",
        offset.alias("_offset"),
        (has_too_many_files | has_large_file).alias("_rewrite"),
    )
    return files_df.where("_rewrite").drop("_rewrite")
