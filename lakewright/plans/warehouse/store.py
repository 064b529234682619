"""Storage layer for the warehouse tables, the ledger of loaded files and the quarantine.

Each load writes to every table under one batch number. The ledger batch is written last and commits
the load: batches without a ledger batch are invisible to readers. A load that fails before committing
has no effect, and the next load reuses its batch number and overwrites its partial output.
Only one load may run at a time.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.warehouse.config import WarehouseConfig
from lakewright.schemas import BIGINT, LOAD_LEDGER, STRING, TIMESTAMP, schema_of
from lakewright.sinks.batches import BatchFolder, write_batches
from lakewright.sources.tables import create_empty_dataframe

LEDGER = "load_ledger"
QUARANTINE = "load_quarantine"
# File content is stored in chunks ordered by byte offset. Only large files have more than one chunk.
QUARANTINE_SCHEMA = schema_of(
    file_name=STRING,
    arrived_at=TIMESTAMP,
    table_name=STRING,
    status=STRING,
    content=STRING,
    piece_start=BIGINT,
)


class Warehouse:
    """Read and write access to a configured warehouse. Missing catalog tables are created on initialization."""

    def __init__(self, spark: SparkSession, config: WarehouseConfig) -> None:
        self.spark = spark
        self.config = config
        schemas = {table.name: table.stored_schema for table in config.tables} | {
            QUARANTINE: QUARANTINE_SCHEMA
        }
        self._data = {
            name: BatchFolder(spark, f"{config.root}/{name}", schema)
            for name, schema in schemas.items()
        }
        self._ledger = BatchFolder(spark, f"{config.root}/{LEDGER}", LOAD_LEDGER)
        self._committed = self._ledger.numbers()
        self._update_catalog()

    def table(self, name: str) -> DataFrame:
        """Read the committed rows of a configured table, ``LEDGER`` or ``QUARANTINE``."""
        folder = self._folders()[name]
        return folder.read(self._visible(folder))

    def write_rows(self, table_dfs: Mapping[str, DataFrame]) -> None:
        """Write the next load's DataFrames, keyed by table name, concurrently. :meth:`commit` makes them visible."""
        batches = [
            (
                folder,
                (
                    table_dfs[name]
                    if name in table_dfs
                    else create_empty_dataframe(self.spark, folder.schema)
                ),
            )
            for name, folder in self._data.items()
            if name in table_dfs or folder.was_started(self._next_load)
        ]
        write_batches(self._next_load, *batches)

    def commit(self, ledger_df: DataFrame) -> None:
        """Append to the ledger, committing the rows staged by :meth:`write_rows`.

        Catalog tables are updated in load order, so readers never see a row before the parent rows it references.
        """
        batch_number = self._next_load
        self._ledger.write(batch_number, ledger_df)
        self._committed.append(batch_number)
        for name, folder in self._folders().items():
            if folder.is_complete(batch_number):
                folder.add_to_table(f"{self.config.database}.{name}", [batch_number])

    def adopt(self, table_dfs: Mapping[str, DataFrame], ledger_df: DataFrame) -> None:
        """Import the tables and ledger of an existing warehouse, without validation or source files."""
        self.write_rows(
            {name: df.to(self._data[name].schema) for name, df in table_dfs.items()}
        )
        self.commit(ledger_df)

    def _update_catalog(self) -> None:
        """Register missing tables and batches. The ledger is updated last, so if it is current, all tables are."""
        table_folders = {
            f"{self.config.database}.{name}": folder
            for name, folder in self._folders().items()
        }
        ledger = f"{self.config.database}.{LEDGER}"
        tables_to_register = [
            table
            for table in table_folders
            if not self.spark.catalog.tableExists(table)
        ]
        if self._committed and (
            ledger in tables_to_register
            or not self._ledger.is_shown(ledger, self._committed[-1])
        ):
            tables_to_register = list(table_folders)
        if tables_to_register:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.config.database}")
        for table in tables_to_register:
            table_folders[table].register(table, self._visible(table_folders[table]))

    @property
    def _next_load(self) -> int:
        return max(self._committed, default=0) + 1

    def _folders(self) -> dict[str, BatchFolder]:
        return self._data | {LEDGER: self._ledger}

    def _visible(self, folder: BatchFolder) -> list[int]:
        return folder.numbers(before=self._next_load)
