"""Sorted storage for a job's earlier batches, so a small batch can look up its keys without a full scan."""

import math
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from lakewright.runtime import filesystem
from lakewright.runtime.sizes import fits_broadcast
from lakewright.sinks.batches import BatchFolder
from lakewright.sinks.folders import WriteMode, is_written, write_folder
from lakewright.sources.tables import create_empty_dataframe

_MAX_IN_LIST_KEYS = 64


def build_key_pruning_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate that matches every ``key`` value in ``df`` and lets Parquet skip most of a sorted file.

    Keys mostly increase over time, so a batch has a range of recent keys and a few older outliers. The lowest
    keys are therefore matched individually, and the rest are covered by a range predicate.
    Spark does not push down ``timestamp_ntz`` predicates to Parquet, so such keys are better stored as numbers.
    """
    key_type = df.schema[key].dataType.simpleString()
    lowest_keys_df = df.select(key).distinct().orderBy(key).limit(_MAX_IN_LIST_KEYS)
    hex_keys = [
        value
        for (value,) in lowest_keys_df.select(F.hex(col(key).cast("string"))).collect()
    ]
    predicates = [
        "IS NULL" if value is None else f"= CAST(string(X'{value}') AS {key_type})"
        for value in hex_keys
    ]
    if len(predicates) == _MAX_IN_LIST_KEYS:
        predicates[-1] = f">{predicates[-1]}"
    return expr(
        " OR ".join(f"`{key}` {predicate}" for predicate in predicates) or "false"
    )


class _SortedRun(NamedTuple):
    """A sorted folder holding batches ``first`` through ``last``, produced by ``level`` rounds of merging."""

    level: int
    first: int
    last: int


@dataclass(frozen=True)
class SortedBatchStore(BatchFolder):
    """A batch store sorted by ``key`` for efficient lookups.

    Compaction is tiered: every ``fan_in`` finalized batches are merged into one sorted run, every ``fan_in`` runs
    into a larger one, and so on. The number of folders a lookup opens thus grows logarithmically with the batch count.
    Merged runs are stored in the hidden ``_merged`` folder; the original batches are left unchanged.
    """

    key: str = field(kw_only=True)
    fan_in: int = field(default=8, kw_only=True)

    def write(self, batch_no: int, df: DataFrame) -> None:
        """Write a batch sorted by key within each partition, overwriting any previous attempt."""
        super().write(batch_no, df.sortWithinPartitions(self.key))

    def earlier(self, before: float = math.inf) -> DataFrame:
        """Read all complete batches numbered below ``before``."""
        return self._read_runs(self._runs(before))

    def lookup(self, df: DataFrame, before: float = math.inf) -> DataFrame:
        """Return a superset of the stored rows matching the keys in ``df``. A broadcastable history is not pruned."""
        stored_df = self.earlier(before)
        return (
            stored_df
            if fits_broadcast(stored_df)
            else stored_df.where(build_key_pruning_filter(df, self.key))
        )

    def compact(self, before: int) -> None:
        """Compact eligible batches numbered below ``before``, which must be final. Invalidates earlier lookups."""
        while runs := self._due(self._runs(before)):
            folder = self._run_folder(
                _SortedRun(runs[0].level + 1, runs[0].first, runs[-1].last)
            )
            if not filesystem.exists(self.spark, folder):
                filesystem.create_folder(self.spark, folder)
            merged_df = self._read_runs(runs).repartitionByRange(
                self.key, xxhash64(*self.schema.names)
            )
            write_folder(
                merged_df.sortWithinPartitions(self.key), folder, WriteMode.OVERWRITE
            )
            for run in runs:
                if run.level:
                    filesystem.remove_owned_folder(self.spark, self._run_folder(run))

    def _due(self, runs: list[_SortedRun]) -> list[_SortedRun]:
        """Return the oldest ``fan_in`` consecutive runs at the same level, or an empty list if there are too few."""
        level_groups = [list(group) for _, group in groupby(runs, attrgetter("level"))]
        return next(
            (
                group[: self.fan_in]
                for group in level_groups
                if len(group) >= self.fan_in
            ),
            [],
        )

    def _runs(self, before: float) -> list[_SortedRun]:
        """Return the fewest runs that cover each complete batch below ``before`` exactly once, oldest first."""
        merged = [
            _SortedRun(*map(int, name.split("-")))
            for name in filesystem.list_child_names(self.spark, self._merged_folder)
        ]
        runs, last_covered = [], -math.inf
        for run in sorted(merged, key=lambda run: (run.first, -run.last)):
            if (
                last_covered < run.first
                and run.last < before
                and is_written(self.spark, self._run_folder(run))
            ):
                runs.append(run)
                last_covered = run.last
        return runs + [
            _SortedRun(0, n, n) for n in self.numbers(after=last_covered, before=before)
        ]

    def _read_runs(self, runs: list[_SortedRun]) -> DataFrame:
        if not runs:
            return create_empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._run_folder, runs), recursiveFileLookup=True
        )

    @property
    def _merged_folder(self) -> str:
        return f"{self.path}/_merged"

    def _run_folder(self, run: _SortedRun) -> str:
        return (
            f"{self._merged_folder}/{run.level}-{run.first}-{run.last}"
            if run.level
            else self.folder(run.first)
        )
