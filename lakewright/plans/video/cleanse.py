"""Raw statistics to typed Parquet, partitioned by region."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.types import StructType

from lakewright.operators.columns import apply_mapping, mapping_from_schema
from lakewright.plans.video.statistics import REGIONS
from lakewright.schemas import BIGINT, VIDEO_STATISTICS, with_columns
from lakewright.sinks.catalog import describe_table
from lakewright.sinks.compaction import compact_partitions
from lakewright.sinks.folders import WriteMode, write_folder
from lakewright.sources.tables import read_parquet, read_partitions

CLEANSED_SCHEMA = with_columns(
    StructType([field for field in VIDEO_STATISTICS if field.name != "ingested_at"]),
    comment_count=BIGINT,
)
CLEANSING_MAPPING = mapping_from_schema(CLEANSED_SCHEMA)


def cleanse_statistics(
    spark: SparkSession,
    source_table: str,
    target_path: str,
    regions: Sequence[str] = REGIONS,
    *,
    files: int | None = None,
) -> DataFrame:
    """Apply the column mapping to a catalog table's ``regions``, append to ``target_path`` and return the full target.

    There is no shuffle: each task writes its own rows, so a large region is written by many tasks.
    """
    if describe_table(spark, source_table).get("provider") == "csv":
        raise ValueError(
            f"{source_table} holds raw CSV files; cleanse them with RawFileCleansing"
        )
    cleansed = apply_mapping(
        read_partitions(spark, source_table, "region", regions), CLEANSING_MAPPING
    )
    write_folder(
        cleansed, target_path, WriteMode.APPEND, partition_by=["region"], files=files
    )
    return read_parquet(spark, target_path, CLEANSED_SCHEMA)


def compact_statistics(
    spark: SparkSession,
    path: str,
    schema: StructType = CLEANSED_SCHEMA,
    max_rows_per_file: int = 100_000,
) -> DataFrame:
    """Compact each region partition under ``path`` and return its resulting row and file metrics."""
    compact_partitions(spark, path, schema, ["region"], max_rows_per_file)
    compacted = read_parquet(spark, path, schema)
    files_by_region = (
        compacted.groupBy("region", "_metadata.file_path").count().groupBy("region")
    )
    file_metrics = files_by_region.agg(
        F.sum("count").alias("row_count"),
        count("*").alias("files"),
        F.max("count").alias("largest_file_rows"),
    )
    video_metrics = compacted.groupBy("region").agg(
        count_distinct("video_id").alias("videos"), F.sum("views").alias("views")
    )
    return file_metrics.join(video_metrics, "region")
