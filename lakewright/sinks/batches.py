"""A Parquet folder that is appended to in numbered batches, with idempotent writes."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewright.operators.columns import conform_to_schema
from lakewright.runtime import filesystem
from lakewright.runtime.steps import run_concurrently
from lakewright.schemas import INT, with_columns
from lakewright.sinks.catalog import register_table
from lakewright.sinks.folders import WriteMode, is_written, write_folder
from lakewright.sources.tables import create_empty_dataframe

BATCH_COLUMN = "batch_no"
# Marker file indicating that a batch and all earlier batches are complete.
_NO_GAPS_MARKER = "_NO_GAPS"


@dataclass(frozen=True)
class BatchFolder:
    """Stores batch ``n`` in ``<path>/batch_no=n``. A batch is complete once Spark writes its success marker.

    A job that fails midway retries its batch under the same number, overwriting any partial
    output. This turns at-least-once processing into exactly-once appends.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def write(self, batch_no: int, df: DataFrame) -> None:
        """Write a batch, overwriting any previous attempt."""
        if not self.was_started(batch_no):
            filesystem.create_folder(self.spark, self.folder(batch_no))
        df = conform_to_schema(df, self.schema)
        write_folder(
            df,
            self.folder(batch_no),
            WriteMode.OVERWRITE,
            partition_by=self.partition_by,
        )
        earlier_batches = [n for n in self._started() if n < batch_no]
        if earlier_batches and self._complete(earlier_batches) == earlier_batches:
            filesystem.write_bytes(
                self.spark, f"{self.folder(batch_no)}/{_NO_GAPS_MARKER}", b""
            )

    def discard(self, batch_nos: Sequence[int]) -> list[str]:
        """Delete the given superseded batches if this run wrote them, and return the folders that were not deleted."""
        return [
            folder
            for folder in map(self.folder, batch_nos)
            if not filesystem.remove_owned_folder(self.spark, folder)
        ]

    def folder(self, batch_no: int) -> str:
        """Return the path of a batch's folder."""
        return f"{self.path}/{BATCH_COLUMN}={batch_no}"

    def was_started(self, batch_no: int) -> bool:
        """Return whether the batch's folder exists, even if the write is incomplete."""
        return filesystem.exists(self.spark, self.folder(batch_no))

    def is_complete(self, batch_no: int) -> bool:
        """Return whether the batch was written successfully."""
        return is_written(self.spark, self.folder(batch_no))

    def numbers(
        self, *, after: float = -math.inf, before: float = math.inf
    ) -> list[int]:
        """Return the numbers of the complete batches strictly between ``after`` and ``before``, in ascending order."""
        return self._complete(
            [batch_no for batch_no in self._started() if after < batch_no < before]
        )

    def latest(self) -> int | None:
        """Return the number of the latest complete batch, or None if there is none."""
        return next(filter(self.is_complete, reversed(self._started())), None)

    def read(self, batch_nos: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, defaulting to all complete batches."""
        return self.read_numbered(batch_nos).to(self.schema)

    def read_numbered(self, batch_nos: Sequence[int] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the ``batch_no`` column."""
        folders = [
            self.folder(batch_no)
            for batch_no in (self.numbers() if batch_nos is None else batch_nos)
        ]
        if not folders:
            return create_empty_dataframe(self.spark, self._numbered_schema)
        return (
            self.spark.read.schema(self._numbered_schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def register(self, table: str, batch_nos: Sequence[int]) -> None:
        """Show batches in a catalog table partitioned by ``batch_no``, which is created if absent."""
        if self.partition_by:
            raise ValueError(
                "only batches without partitions of their own can be registered"
            )
        filesystem.ensure_folder(self.spark, self.path)
        register_table(
            self.spark, table, self.path, self._numbered_schema, [BATCH_COLUMN]
        )
        self.add_to_table(table, batch_nos)

    def is_shown(self, table: str, batch_no: int) -> bool:
        """Return whether the batch is registered as a partition of the table."""
        return bool(
            self.spark.sql(
                f"SHOW PARTITIONS {table} PARTITION ({BATCH_COLUMN} = {batch_no})"
            ).collect()
        )

    def add_to_table(self, table: str, batch_nos: Sequence[int]) -> None:
        """Add batches as partitions of the registered table."""
        if batch_nos:
            partitions = " ".join(
                f"PARTITION ({BATCH_COLUMN} = {batch_no})" for batch_no in batch_nos
            )
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")

    @property
    def _numbered_schema(self) -> StructType:
        return with_columns(self.schema, **{BATCH_COLUMN: INT})

    def _started(self) -> list[int]:
        name_parts = [
            name.partition("=")
            for name in filesystem.list_child_names(self.spark, self.path)
        ]
        return sorted(
            int(batch_no)
            for column, _, batch_no in name_parts
            if column == BATCH_COLUMN
        )

    def _complete(self, started_batches: list[int]) -> list[int]:
        """Return the complete batches, checking from newest to oldest and stopping at the first no-gaps marker."""
        unchecked, complete = list(started_batches), []
        while unchecked:
            batch_no = unchecked.pop()
            if self.is_complete(batch_no):
                complete.insert(0, batch_no)
                if filesystem.exists(
                    self.spark, f"{self.folder(batch_no)}/{_NO_GAPS_MARKER}"
                ):
                    break
        return unchecked + complete


def write_batches(batch_no: int, *writes: tuple[BatchFolder, DataFrame]) -> None:
    """Write to several batch folders concurrently under the same batch number."""
    if writes:
        run_concurrently(
            writes[0][0].spark,
            [partial(folder.write, batch_no, df) for folder, df in writes],
        )
