"""Readers for Parquet directories and catalog tables."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lakewright import schemas
from lakewright.sources.files import batch_limit_options


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory with an explicit schema, reading each file once, oldest first."""
    return spark.readStream.load(
        path, "parquet", schema, **batch_limit_options(files_per_batch)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", schemas.TABLES[name])


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins and unions with it are optimized away."""
    return spark.range(0).drop("id").to(schema).limit(0)


def find_parquet(
    spark: SparkSession, directory: str, *, merge_schemas: bool = False
) -> DataFrame | None:
    """Recursively read all ``.parquet`` files under ``directory``, or return None if there are none."""
    try:
        reader = spark.read.options(
            pathGlobFilter="*.parquet", recursiveFileLookup=True
        )
        return reader.parquet(directory, mergeSchema=merge_schemas)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_partitions(
    spark: SparkSession, table: str, partition_column: str, values: Sequence[str]
) -> DataFrame:
    """Read the given partitions of a catalog table. Other partitions are pruned without listing or opening files."""
    return spark.table(table).where(col(partition_column).isin(*values))
