"""Atomic table replacement: readers see either the old version or the new one, and never a missing table."""

import logging
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewright.operators.columns import conform_to_schema
from lakewright.runtime import filesystem
from lakewright.sinks.catalog import (
    get_default_location,
    describe_table,
    register_table,
)
from lakewright.sinks.folders import WriteMode, write_folder
from lakewright.sources.tables import find_parquet

RETAINED_PUBLICATIONS = 2

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishedTable:
    """A table published as numbered versions, of which the latest ``keep`` are retained.

    Version n is the table ``<name>_v<n>`` in its own folder, and ``name`` is a view of the current version.
    Redefining a view is the only operation that swaps both data and schema atomically in every catalog.

    Older versions and failed attempts are deleted if this run wrote them. Those from earlier runs are dropped
    from the catalog, and their folders are reported by :meth:`expired_folders`.
    """

    spark: SparkSession
    name: str
    keep: int = RETAINED_PUBLICATIONS

    def __post_init__(self) -> None:
        if self.keep < 1:
            raise ValueError("at least the current publication must be kept")

    def publish(self, df: DataFrame) -> None:
        """Replace the table's data and schema. A failure leaves the table unchanged."""
        self.activate(self.stage(df))

    def stage(self, df: DataFrame) -> int:
        """Write the next version without activating it, and return its version number."""
        version = self.current() + 1
        folder = f"{self._root}/{version}-{uuid.uuid4().hex}"
        filesystem.create_folder(self.spark, folder)
        try:
            write_folder(df, folder, WriteMode.APPEND)
        except Exception:
            filesystem.remove_owned_folder(self.spark, folder)
            raise
        self._unregister(version)
        register_table(self.spark, self._version(version), folder, df.schema)
        return version

    def activate(self, version: int) -> None:
        """Point the view at a staged version, then clean up expired versions.

        A regular table with the same name is first renamed to ``<name>_v0``. This is the only case in which
        the name briefly fails to resolve.
        """
        query = f"SELECT * FROM {self._version(version)}"
        if (
            self.spark.catalog.tableExists(self.name)
            and describe_table(self.spark, self.name)["type"] != "VIEW"
        ):
            self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {self._version(0)}")
        command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.name} AS {query}")

        for old_version in {v for v, _ in self._folders() if v <= version - self.keep}:
            self._unregister(old_version)
        if expired := [
            path
            for path in self.expired_folders()
            if not filesystem.remove_owned_folder(self.spark, path)
        ]:
            log.warning(
                "earlier runs left %d folders that can be deleted: %s",
                len(expired),
                ", ".join(expired),
            )

    def current(self) -> int:
        """Return the active version number, or 0 if nothing has been published."""
        metadata = (
            describe_table(self.spark, self.name)
            if self.spark.catalog.tableExists(self.name)
            else {}
        )
        match = re.search(r"_v([0-9]+)$", metadata.get("view_text", ""))
        return int(match[1]) if match else 0

    def stored(self) -> list[tuple[int, DataFrame]]:
        """Return the version number and DataFrame of every version in storage."""
        candidates = [
            (version, find_parquet(self.spark, folder))
            for version, folder in self._folders()
        ]
        return [(version, df) for version, df in candidates if df is not None]

    def expired_folders(self) -> list[str]:
        """Return the folders that no registered version references."""
        return [
            folder
            for version, folder in self._folders()
            if not self._is_registered(version, folder)
        ]

    @property
    def _root(self) -> str:
        return f"{get_default_location(self.spark, self.name)}.versions"

    def _version(self, version: int) -> str:
        return f"{self.name}_v{version}"

    def _folders(self) -> list[tuple[int, str]]:
        root = self._root
        matches = [
            re.fullmatch("([0-9]+)-[0-9a-f]{32}", name)
            for name in filesystem.list_child_names(self.spark, root)
        ]
        return sorted(
            (int(match[1]), f"{root}/{match[0]}") for match in matches if match
        )

    def _is_registered(self, version: int, folder: str) -> bool:
        table = self._version(version)
        name = folder.rpartition("/")[2]
        return self.spark.catalog.tableExists(table) and describe_table(
            self.spark, table
        ).get("location", "").endswith(name)

    def _unregister(self, version: int) -> None:
        """Drop a version from the catalog. Its table is external, so the files are not deleted."""
        if not self.spark.catalog.tableExists(self._version(version)):
            return
        if not any(
            self._is_registered(*entry)
            for entry in self._folders()
            if entry[0] == version
        ):
            raise ValueError(
                f"{self._version(version)} exists and is no publication of {self.name}"
            )
        self.spark.sql(f"DROP TABLE {self._version(version)}")


def publish_folder(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: StructType,
    keep: int = RETAINED_PUBLICATIONS,
) -> bool:
    """Replace ``table`` with the folder's ``.parquet`` files, matching their columns to ``schema`` by name.

    Returns False and leaves the table unchanged if there are no such files. Raises if the files don't fit the schema.
    """
    df = find_parquet(spark, folder)
    if df is not None:
        PublishedTable(spark, table, keep).publish(conform_to_schema(df, schema))
    return df is not None
