"""Upserts on plain Parquet."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit
from pyspark.sql.types import StructType

from lakewright.operators.joins import null_safe_semi_join, null_safe_anti_join
from lakewright.runtime.sizes import estimate_size_bytes, fits_broadcast
from lakewright.schemas import BIGINT, with_columns
from lakewright.sinks.batches import BatchFolder
from lakewright.sinks.history import SortedBatchStore, build_key_pruning_filter

_CHANGE_NO_COLUMN = "_change_no"

log = logging.getLogger(__name__)


class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    An upsert writes only the incoming rows, sorted by the first key column, and a merge reads little more than the
    stored rows for the incoming keys. A new snapshot is written once there are at least ``snapshot_every`` change
    batches totaling at least half the current snapshot's size, so the amortized cost scales with the changes
    rather than the table. Stored files are immutable: a failed upsert leaves the previous table intact.

    The latest ``keep_snapshots`` snapshots are retained for running queries. Older snapshots and their changes are
    deleted if this run wrote them, and logged otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 16,
        keep_snapshots: int = 2,
    ) -> None:
        if keep_snapshots < 1:
            raise ValueError("at least the current snapshot must be kept")
        self.keys = list(keys)
        self._snapshot_every = snapshot_every
        self._keep_snapshots = keep_snapshots
        self._snapshots = BatchFolder(spark, f"{path}/snapshots", schema)

    def read(self) -> DataFrame:
        """Return the current rows: the latest snapshot with each key's latest change applied."""
        snapshot_nos, change_nos = self._current_batches()
        snapshot_df = self._snapshots.read(snapshot_nos)
        if not change_nos:
            return snapshot_df
        changes_df = self._changes_to(*snapshot_nos).earlier()
        latest_df = (
            self._latest(changes_df)
            if len(change_nos) > 1
            else changes_df.drop(_CHANGE_NO_COLUMN)
        )
        return null_safe_anti_join(snapshot_df, changes_df, self.keys).unionByName(
            latest_df
        )

    def has_applied(self, number: int) -> bool:
        """Return whether this batch or a later one has been applied."""
        snapshot_nos, change_nos = self._current_batches()
        return number <= max(snapshot_nos + change_nos, default=-1)

    def upsert(self, df: DataFrame, number: int | None = None) -> None:
        """Insert rows for new keys and replace the rows for existing keys.

        Streaming jobs pass their batch ``number`` for idempotency: a batch that was already applied is skipped.
        """
        snapshot_nos, change_nos = self._current_batches()
        next_number = max(snapshot_nos + change_nos, default=-1) + 1
        number = next_number if number is None else number
        if number < next_number:
            return
        if not snapshot_nos:
            self._snapshots.write(number, df.sortWithinPartitions(self.keys[0]))
            return
        changelog = self._changes_to(*snapshot_nos)
        changelog.write(number, df.withColumn(_CHANGE_NO_COLUMN, lit(number)))
        changelog.compact(number + 1)
        is_due = len(change_nos) + 1 >= self._snapshot_every
        if is_due and 2 * estimate_size_bytes(
            changelog.earlier()
        ) >= estimate_size_bytes(self._snapshots.read(snapshot_nos)):
            self._snapshots.write(
                number,
                self.read()
                .repartitionByRange(*self.keys)
                .sortWithinPartitions(*self.keys),
            )
            if expired := self._snapshots.discard(
                self._snapshots.numbers()[: -self._keep_snapshots]
            ):
                log.warning(
                    "earlier runs left %d folders that can be deleted: %s",
                    len(expired),
                    ", ".join(expired),
                )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        number: int | None = None,
    ) -> None:
        """Union ``df`` with the stored rows for the same keys, apply ``combine`` and upsert the result."""
        snapshot_nos, change_nos = self._current_batches()
        stored_df = self._snapshots.read(snapshot_nos)
        if change_nos:
            stored_df = stored_df.unionByName(
                self._changes_to(*snapshot_nos).earlier(), allowMissingColumns=True
            )
        if not fits_broadcast(stored_df):
            stored_df = stored_df.where(build_key_pruning_filter(df, self.keys[0]))
        stored_df = null_safe_semi_join(
            stored_df, df.select(*self.keys).distinct(), self.keys
        )
        self.upsert(
            combine(
                (self._latest(stored_df) if change_nos else stored_df).unionByName(df)
            ),
            number,
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(desc_nulls_last(_CHANGE_NO_COLUMN))
        )
        return (
            df.withColumn(_CHANGE_NO_COLUMN, rank)
            .where(col(_CHANGE_NO_COLUMN) == 1)
            .drop(_CHANGE_NO_COLUMN)
        )

    def _changes_to(self, snapshot_no: int) -> SortedBatchStore:
        """Return a snapshot's changelog, which is stored in a hidden subfolder and deleted with the snapshot."""
        folder = self._snapshots.folder(snapshot_no)
        schema = with_columns(self._snapshots.schema, **{_CHANGE_NO_COLUMN: BIGINT})
        return SortedBatchStore(
            self._snapshots.spark, f"{folder}/_changes", schema, key=self.keys[0]
        )

    def _current_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch numbers of the latest snapshot, if any, and of the changes since."""
        snapshot_no = self._snapshots.latest()
        return (
            ([], [])
            if snapshot_no is None
            else ([snapshot_no], self._changes_to(snapshot_no).numbers())
        )
