"""The raw CSV files of the trending lists, cleansed once each into Parquet partitioned by region.

Files lie in ``<folder>/region=<code>``. After its header, each record has the sixteen columns from ``video_id`` to
``description``. Commas and line ends between double quotes are data, and ``""`` there is one quote.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, lit, regexp_extract, size, when

from lakewright.functions import delimited
from lakewright.operators.columns import apply_mapping, with_column_once
from lakewright.operators.records import explode_split_records
from lakewright.plans.video.cleanse import CLEANSED_SCHEMA, CLEANSING_MAPPING
from lakewright.plans.video.statistics import REGIONS
from lakewright.runtime import filesystem
from lakewright.runtime.workspace import materialize, scratch_scope
from lakewright.schemas import BIGINT, STRING, TIMESTAMP, schema_of, with_columns
from lakewright.sinks.batches import BATCH_COLUMN, BatchFolder, write_batches
from lakewright.sinks.catalog import register_table, sync_partitions
from lakewright.sinks.history import SortedBatchStore
from lakewright.sources.files import ChosenFiles, list_files

FIELDS = [name for name in CLEANSED_SCHEMA.names if name != "region"]
LINEAGE_SCHEMA = with_columns(CLEANSED_SCHEMA, file_name=STRING, record_no=BIGINT)
QUARANTINE_SCHEMA = schema_of(
    file_name=STRING, record_no=BIGINT, region=STRING, reason=STRING, record=STRING
)
PROCESSED_SCHEMA = schema_of(
    file_name=STRING, region=STRING, arrived_at=TIMESTAMP, size=BIGINT
)

# The Spark CSV options that best match the format. nullValue is an unused sentinel, so "" stays an empty string.
_RAW_TABLE_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": "\uffff",
}

log = logging.getLogger(__name__)


def register_raw_statistics(spark: SparkSession, path: str, table: str) -> None:
    """Register the raw files as a catalog table of string columns. Call again to pick up new region partitions.

    The table is for discovery and ad hoc queries. Spark's CSV reader alters CRLF inside values and hides malformed
    records, so the cleansing job reads the underlying files directly.
    """
    schema = schema_of(**dict.fromkeys(CLEANSED_SCHEMA.names, STRING))
    register_table(
        spark,
        table,
        path,
        schema,
        ["region"],
        file_format="csv",
        options=_RAW_TABLE_CSV_OPTIONS,
    )
    sync_partitions(spark, table)


@dataclass
class RawFileCleanser:
    """Incrementally loads unprocessed files for ``regions`` into ``<target>/cleansed``, regardless of name or size.

    Malformed records go to ``<target>/quarantine`` with their full raw text. Unparseable numbers and booleans become
    null; with ``trim``, whitespace around those values is ignored. A run commits by recording its files in
    ``<target>/processed``. If it fails before committing, the next run reuses its number and overwrites its output.
    """

    spark: SparkSession
    raw_folder: str
    target: str
    regions: Sequence[str] = REGIONS
    trim: bool = False

    def __post_init__(self) -> None:
        self._cleansed = BatchFolder(
            self.spark, f"{self.target}/cleansed", LINEAGE_SCHEMA, ["region"]
        )
        self._quarantine = BatchFolder(
            self.spark, f"{self.target}/quarantine", QUARANTINE_SCHEMA
        )
        self._processed = SortedBatchStore(
            self.spark, f"{self.target}/processed", PROCESSED_SCHEMA, key="file_name"
        )

    def run(self) -> int:
        """Cleanse the files that arrived since the last run and return the 1-based run number."""
        run_number = self._next_run()
        self._processed.compact(run_number)
        with scratch_scope(self.spark):
            self._processed.write(run_number, self.write_records())
        log.info("finished run %d into %s", run_number, self.target)
        return run_number

    def write_records(self) -> DataFrame:
        """Write the records from unprocessed files and return the file listing, without committing the run."""
        files = ChosenFiles(self._unprocessed_files())
        records = explode_split_records(
            files.records(quoted=lit(True)),
            delimited.split_quoted_records(col("content")),
        )
        parsed = materialize(self._parse(records), "records")
        is_malformed = isnotnull("reason")
        outputs = (self._cleansed, parsed.where(~is_malformed)), (
            self._quarantine,
            parsed.where(is_malformed),
        )
        write_batches(self._next_run(), *outputs)
        return files.listing

    def cleansed(self) -> DataFrame:
        """Return the valid records from all committed runs, with ``file_name``, ``record_no`` and ``run_number``."""
        return self._of_finished_runs(self._cleansed)

    def quarantine(self) -> DataFrame:
        """Return the malformed records from all committed runs, with their ``reason``, raw text and ``run_number``."""
        return self._of_finished_runs(self._quarantine)

    def _next_run(self) -> int:
        return (self._processed.latest() or 0) + 1

    def _of_finished_runs(self, folder: BatchFolder) -> DataFrame:
        return folder.read_numbered(
            folder.numbers(before=self._next_run())
        ).withColumnRenamed(BATCH_COLUMN, "run_number")

    def _unprocessed_files(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.raw_folder):
            raise FileNotFoundError(self.raw_folder)
        requested_partitions = {f"region={region}" for region in self.regions}
        partitions = requested_partitions.intersection(
            filesystem.list_child_names(self.spark, self.raw_folder)
        )
        files = list_files(
            self.spark, *[f"{self.raw_folder}/{partition}" for partition in partitions]
        )
        files = files.withColumn(
            "region", regexp_extract("path", "/region=([^/]*)/[^/]*$", 1)
        )
        return files.join(
            self._processed.earlier(), ["file_name", "region"], "left_anti"
        )

    def _parse(self, records: DataFrame) -> DataFrame:
        record = col("record")
        tokenized = with_column_once(
            records, "fields", delimited.split_quoted_fields(record)
        )
        validated = with_column_once(
            tokenized,
            "reason",
            delimited.get_malformed_reason(record, size("fields"), lit(len(FIELDS))),
        )
        field_columns = {
            name: get("fields", index) for index, name in enumerate(FIELDS)
        }
        extracted = validated.withColumns(
            {**field_columns, "record": when(isnotnull("reason"), record)}
        )
        return apply_mapping(
            extracted,
            CLEANSING_MAPPING,
            keep=["file_name", "record_no", "reason", "record"],
            trim=self.trim,
        )
