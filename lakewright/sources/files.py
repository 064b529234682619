"""List and read UTF-8 text files from landing folders into DataFrames, on the executors.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, fail on names with a colon, and
cannot take their file list from a table. Here the listing is a DataFrame, and tasks open only the selected files.

A file's arrival time is its modification time, unless overridden by its folder's manifest: Parquet files with
``MANIFEST_SCHEMA`` in the ``_manifest`` subfolder, with at most one row per file. The manifest can also give a file
a logical name that the storage system would not allow.
"""

from collections.abc import Iterator, Sequence
from copy import copy

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from lakewright.functions.names import base_name
from lakewright.functions.numbers import zero_if_null
from lakewright.functions.times import to_utc_ntz
from lakewright.operators.columns import union_all
from lakewright.runtime import filesystem, tasks
from lakewright.runtime.sizes import rows_per_task, num_tasks_for_text
from lakewright.runtime.workspace import materialize, materialize_and_measure
from lakewright.schemas import STRING, TIMESTAMP, schema_of
from lakewright.sources import byte_ranges

MANIFEST = "_manifest"
MANIFEST_SCHEMA = schema_of(stored_name=STRING, file_name=STRING, arrived_at=TIMESTAMP)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Multiplied by the target rows per task to get the split size in bytes.
_SPLIT_BYTES_PER_ROW = 16
# Estimated cost of opening a file, so that large numbers of tiny files are also spread across tasks.
_FILE_OPEN_COST_BYTES = 1024


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return ``file_name``, ``arrived_at``, ``path`` and ``size`` in bytes for the given files and for all files
    directly in the given folders. The listed files are not opened. Hadoop checksum files are excluded.
    """
    tasks.ship_library(spark)
    paths = [filesystem.qualify_path(spark, path) for path in paths]
    path_ids_df = spark.range(len(paths), numPartitions=max(len(paths), 1))
    uris_df = path_ids_df.select(
        lit(paths).cast("array<string>")[col("id")].alias("uri")
    )
    files_df = uris_df.mapInArrow(
        _list_folders, "path string, modified timestamp_ntz, size bigint"
    )
    name = base_name(col("path"))
    arrived_at = col("modified")
    if with_manifest := [
        path for path in paths if filesystem.exists(spark, f"{path}/{MANIFEST}")
    ]:
        files_df = files_df.join(
            union_all(_read_manifest(spark, folder) for folder in with_manifest),
            "path",
            "left",
        )
        name = coalesce("file_name", name)
        arrived_at = coalesce("arrived_at", arrived_at)
    return files_df.select(
        name.alias("file_name"), arrived_at.alias("arrived_at"), "path", "size"
    )


class ChosenFiles:
    """Reads the files in a :func:`list_files` listing, optionally filtered by the ``to_read`` predicate.

    Reads return one row per file split, with the listing's metadata and the split's ``content``. Splits are aligned
    to line boundaries, and ``piece_start`` is their byte offset. Only offsets and counts are shuffled, never content.
    An unreadable file raises an error unless ``tolerated`` is set, in which case its content is null.
    """

    def __init__(
        self,
        listing: DataFrame,
        to_read: Column | None = None,
        *,
        tolerated: bool = False,
    ) -> None:
        tasks.ship_library(listing.sparkSession)
        self.to_read = lit(True) if to_read is None else to_read
        self._tolerated = tolerated
        self._piece_bytes = rows_per_task(listing.sparkSession) * _SPLIT_BYTES_PER_ROW
        size = when(self.to_read, col("size"))
        aggregations = {
            "total": F.sum(size + _FILE_OPEN_COST_BYTES),
            "largest": F.max(size),
        }
        self.listing, metrics = materialize_and_measure(
            listing, "files", **aggregations
        )
        self._tasks = num_tasks_for_text(listing.sparkSession, metrics["total"] or 0)
        self._all_in_one_piece = (metrics["largest"] or 0) <= self._piece_bytes

    def narrowed(self, listing: DataFrame) -> "ChosenFiles":
        """Return a copy that reads every file in ``listing``, a subset of the original that may have extra columns."""
        subset = copy(self)
        subset.listing, subset.to_read, subset._all_in_one_piece = (
            listing,
            lit(True),
            False,
        )
        return subset

    def whole(self) -> DataFrame:
        """Read each file as a single split, for non-splittable formats."""
        return self._read(self._whole_ranges(self.to_read))

    def lines(self, *, skip_header: bool = False) -> DataFrame:
        """Read line-aligned splits that cover each file exactly.

        With ``skip_header``, the splits start after the file's first non-empty line.
        """
        return self._read(self._even_ranges(self.to_read), skip_header)

    def records(self, quoted: Column) -> DataFrame:
        """Read record-aligned splits, with ``records_before`` counting the preceding records, including the header.

        In a ``quoted`` file a record may span lines, and a task that starts mid-file cannot tell whether it is inside
        quotes. That is the case exactly when an odd number of quotes precede it. Each range of a large file is
        therefore first scanned for both quote states, and running totals of those stats determine the split boundaries.
        """
        is_small = col("size") <= self._piece_bytes
        ranges = self._whole_ranges(self.to_read & is_small).withColumn(
            "records_before", lit(0).cast("bigint")
        )
        if not self._all_in_one_piece:
            large_df = self._even_ranges(self.to_read & ~is_small).withColumn(
                "quoted", quoted
            )
            stats_df = self._spread(large_df).mapInArrow(
                byte_ranges.tally,
                _extend_schema(large_df, byte_ranges.RANGE_STATS_COLUMNS),
            )
            ranges = ranges.unionByName(
                materialize(
                    _align_to_record_boundaries(stats_df).select(ranges.columns),
                    "pieces",
                )
            )
        return self._read(ranges)

    def _whole_ranges(self, predicate: Column) -> DataFrame:
        return self.listing.where(predicate).withColumns(
            {"start": lit(0).cast("bigint"), "stop": col("size")}
        )

    def _even_ranges(self, predicate: Column) -> DataFrame:
        starts = sequence(
            lit(0), greatest(col("size") - 1, lit(0)), lit(self._piece_bytes)
        )
        ranges = self.listing.where(predicate).withColumn("start", explode(starts))
        return ranges.withColumn(
            "stop", least(col("start") + self._piece_bytes, "size")
        )

    def _spread(self, ranges: DataFrame) -> DataFrame:
        return (
            ranges.repartition(self._tasks) if self._tasks > 1 else ranges.coalesce(1)
        )

    def _read(self, ranges: DataFrame, skip_header: bool = False) -> DataFrame:
        tolerated = self._tolerated
        splits_df = self._spread(ranges).mapInArrow(
            lambda batches: byte_ranges.read(batches, skip_header, tolerated),
            _extend_schema(ranges, byte_ranges.SPLIT_COLUMNS),
        )
        return splits_df.drop("path", "size", "start", "stop").withColumn(
            "content", col("content").cast("string")
        )


def stream_files(
    spark: SparkSession,
    folder: str,
    *,
    with_content: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like :func:`list_files`, but stream the files visible to Spark's built-in source, once each and oldest first.

    ``with_content`` returns each file's full ``content`` instead of its path and size.
    """
    df = spark.readStream.load(
        folder,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        **batch_limit_options(files_per_batch),
    )
    extra_columns = (
        [col("content").cast("string")]
        if with_content
        else ["path", col("length").alias("size")]
    )
    arrived_at = to_utc_ntz(col("modificationTime")).alias("arrived_at")
    return df.select(
        base_name(col("path")).alias("file_name"), arrived_at, *extra_columns
    )


def batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    """Return the reader options that limit the number of files per micro-batch."""
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
        arrow_fs, path = tasks.resolve_arrow_path(uri)
        info = arrow_fs.get_file_info(path)
        files = _exclude_checksum_files(
            [info] if info.is_file else arrow_fs.get_file_info(fs.FileSelector(path))
        )
        yield pa.record_batch(
            {
                "path": pa.array(
                    [uri + file.path.removeprefix(path) for file in files], pa.string()
                ),
                "modified": pa.array(
                    [file.mtime_ns // 1000 for file in files], pa.timestamp("us")
                ),
                "size": pa.array([file.size for file in files], pa.int64()),
            }
        )


def _exclude_checksum_files(entries: Sequence[fs.FileInfo]) -> list[fs.FileInfo]:
    checksum_names = {f".{entry.base_name}.crc" for entry in entries}
    return [
        entry
        for entry in entries
        if entry.is_file and entry.base_name not in checksum_names
    ]


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")
    return manifest_df.select(
        concat(lit(f"{folder}/"), "stored_name").alias("path"),
        "file_name",
        "arrived_at",
    )


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def _align_to_record_boundaries(stats_df: DataFrame) -> DataFrame:
    """End each range at its last record boundary. A range with no boundary is merged into the next split."""
    preceding = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quote_parity = zero_if_null(F.sum("quotes").over(preceding)) % 2
    stop = when(col("stop") == col("size"), col("size")).otherwise(
        col("last_record_end")[quote_parity]
    )
    aligned_df = stats_df.withColumns(
        {"stop": stop, "records": col("records_ended")[quote_parity]}
    )
    running_aggs = {
        "start": F.max("stop").over(preceding),
        "records_before": F.sum("records").over(preceding),
    }
    return aligned_df.withColumns(
        {name: zero_if_null(agg) for name, agg in running_aggs.items()}
    ).dropna(subset="stop")
