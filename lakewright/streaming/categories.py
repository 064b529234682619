"""Streaming job that flattens category documents in response to arrival notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lakewright.functions.times import period_index
from lakewright.operators.flatten import MAX_COLUMNS
from lakewright.plans.categories.documents import (
    DOCUMENT_VERSION_KEY,
    get_failed_documents,
    explode_items,
    parse_categories,
    materialize_categories,
)
from lakewright.plans.categories.flatten import (
    flatten_items_for_table,
    get_latest_documents,
    get_partition_columns,
)
from lakewright.runtime.workspace import materialize_and_measure, scratch_scope
from lakewright.schemas import (
    BIGINT,
    CATEGORY_DOCUMENTS,
    STRING,
    TIMESTAMP,
    schema_of,
    with_columns,
)
from lakewright.sinks.batches import BATCH_COLUMN, BatchFolder
from lakewright.sinks.catalog import add_new_columns, with_stored_columns, write_table
from lakewright.sinks.folders import WriteMode
from lakewright.sinks.history import SortedBatchStore
from lakewright.sources.tables import create_empty_dataframe
from lakewright.streaming.job import StreamJob

VERSIONS_SCHEMA = schema_of(
    object_key=STRING,
    arrived_at=TIMESTAMP,
    decoded_key=STRING,
    region=STRING,
    status=STRING,
)
_LEADING_COLUMNS = (*DOCUMENT_VERSION_KEY, "decoded_key", "region")


class CategoryArrivals(StreamJob):
    """Writes each document's items to a catalog ``table`` once per version, ignoring duplicate notifications.

    ``mode`` controls which documents are kept: all for append, the latest for overwrite, and the latest per region
    for overwrite_partitions. A late notification never replaces a newer document. The table is stored at ``path``,
    which defaults to a directory under ``root``.

    ``evolving`` enables schema evolution: no schema is declared and each new field adds a column. These columns
    are strings, since a field may have any type in a later document.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: str,
        mode: str = WriteMode.APPEND,
        *,
        path: str | None = None,
        evolving: bool = False,
        max_columns: int = MAX_COLUMNS,
    ) -> None:
        super().__init__(spark, root)
        self._table = table
        self._mode = WriteMode(mode)
        self._path = path or f"{root}/items"
        self._evolving = evolving
        self._max_columns = max_columns
        self._versions = SortedBatchStore(
            spark,
            f"{root}/versions",
            with_columns(VERSIONS_SCHEMA, second=BIGINT),
            key="second",
        )
        self._shown = BatchFolder(spark, f"{root}/shown", VERSIONS_SCHEMA)
        if not spark.catalog.tableExists(table):
            self._register()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._versions.compact(batch_id)
        version_key = list(DOCUMENT_VERSION_KEY)
        batch_df = batch_df.withColumn("second", period_index(col("arrived_at"), 1))
        new_versions_df = batch_df.dropDuplicates(version_key).join(
            self._versions.lookup(batch_df, batch_id), version_key, "left_anti"
        )
        with scratch_scope(self.spark):
            parsed_df, _ = materialize_categories(
                new_versions_df, evolving=self._evolving
            )
            if self._mode == WriteMode.APPEND:
                self._append(parsed_df, batch_id)
            else:
                self._replace(parsed_df, batch_id)
            self._versions.write(batch_id, parsed_df)

    def result(self) -> DataFrame:
        self.spark.catalog.refreshTable(self._table)
        return self.spark.table(self._table).drop(BATCH_COLUMN)

    def failures(self) -> DataFrame:
        """Return the document versions that could not be read, with their key and error."""
        return get_failed_documents(self._versions.earlier())

    def _register(self) -> None:
        """Create the table, recovering any columns and rows left at its path if a previous catalog was lost."""
        empty_df = parse_categories(
            create_empty_dataframe(self.spark, CATEGORY_DOCUMENTS)
        )
        items_df = (
            explode_items(empty_df, *_LEADING_COLUMNS).drop("item")
            if self._evolving
            else self._items(empty_df)
        )
        template_df = with_stored_columns(items_df, self._path)
        if self._mode == WriteMode.APPEND:
            batch_folder = BatchFolder(self.spark, self._path, template_df.schema)
            batch_folder.register(self._table, batch_folder.numbers())
        else:
            partition_by = get_partition_columns(self._mode)
            write_table(
                template_df,
                self._table,
                WriteMode.APPEND,
                path=self._path,
                partition_by=partition_by,
            )

    def _items(self, parsed_df: DataFrame) -> DataFrame:
        return flatten_items_for_table(
            parsed_df,
            _LEADING_COLUMNS,
            self._table,
            max_columns=self._max_columns,
            as_text=True,
        )

    def _append(self, parsed_df: DataFrame, batch_id: int) -> None:
        items_df = self._items(parsed_df)
        add_new_columns(items_df.sparkSession, self._table, items_df.schema)
        batch_folder = BatchFolder(self.spark, self._path, items_df.schema)
        batch_folder.write(batch_id, items_df)
        batch_folder.add_to_table(self._table, [batch_id])

    def _replace(self, parsed_df: DataFrame, batch_id: int) -> None:
        """Keep the latest of the table's current versions and the new ones, so replaying a batch is idempotent."""
        partition_by = get_partition_columns(self._mode)
        previous_batch_ids = self._shown.numbers(before=batch_id)
        candidates_df = parsed_df.unionByName(
            self._shown.read(previous_batch_ids[-1:]), allowMissingColumns=True
        )
        latest_df, metrics = materialize_and_measure(
            get_latest_documents(candidates_df, partition_by),
            "last",
            new=count("items"),
        )
        if metrics["new"]:
            write_table(
                self._items(latest_df),
                self._table,
                self._mode,
                partition_by=partition_by,
                add_columns=True,
            )
        self._shown.write(batch_id, latest_df)
        self._shown.discard(previous_batch_ids[:-1])
