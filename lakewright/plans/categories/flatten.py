"""Job that flattens category documents into a catalog table with one row per item."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import MapType

from lakewright.operators.flatten import MAX_COLUMNS, flatten_objects
from lakewright.operators.ranking import top_n_per_key
from lakewright.plans.categories.documents import (
    DOCUMENT_VERSION_KEY,
    flatten_category_items,
    read_document_files,
    get_failed_documents,
    explode_items,
    materialize_categories,
)
from lakewright.runtime.workspace import materialize, scratch_scope
from lakewright.sinks.catalog import write_table
from lakewright.sinks.folders import WriteMode, validate_write_mode
from lakewright.sources.json_documents import OK

log = logging.getLogger(__name__)


class UnreadableDocumentError(ValueError):
    """Raised when a document is not a JSON object with a list of items."""


def get_failures_table_name(table: str) -> str:
    """Return the name of the table that records documents that could not be loaded into ``table``."""
    return f"{table}_failures"


def get_partition_columns(mode: str) -> tuple[str, ...]:
    """Return the partition columns required by a write mode."""
    return ("region",) if mode == WriteMode.OVERWRITE_PARTITIONS else ()


def flatten_folder(
    spark: SparkSession,
    folder: str,
    table: str,
    mode: str = WriteMode.APPEND,
    **options,
) -> DataFrame:
    """Run :func:`flatten_documents` on the JSON files in ``folder``."""
    with scratch_scope(spark):
        return flatten_documents(
            read_document_files(spark, folder), table, mode, **options
        )


def flatten_documents(
    documents: DataFrame,
    table: str,
    mode: str = WriteMode.APPEND,
    *,
    path: str | None = None,
    partition_by: Sequence[str] | None = None,
    evolving: bool = False,
    max_columns: int = MAX_COLUMNS,
    fail_on_unreadable: bool = False,
) -> DataFrame:
    """Flatten documents into ``table``, creating it at ``path`` if it doesn't exist, and return the table.

    ``evolving`` enables schema evolution: the table gains a column for each new field, up to ``max_columns``.
    Unreadable documents are recorded in the failures table (see :func:`get_failures_table_name`) and skipped.
    If ``fail_on_unreadable`` is set, they raise :class:`UnreadableDocumentError` and ``table`` is left unchanged.
    """
    spark = documents.sparkSession
    partition_by = get_partition_columns(mode) if partition_by is None else partition_by
    validate_write_mode(mode, partition_by)
    with scratch_scope(spark):
        parsed, unreadable_count = materialize_categories(documents, evolving=evolving)
        failures_path = path and f"{path.rstrip('/')}_failures"
        write_table(
            get_failed_documents(parsed),
            get_failures_table_name(table),
            WriteMode.APPEND,
            path=failures_path,
        )
        if unreadable_count:
            log.warning(
                "%d documents are unreadable; see %s",
                unreadable_count,
                get_failures_table_name(table),
            )
        if unreadable_count and fail_on_unreadable:
            failure = get_failed_documents(parsed).first()
            raise UnreadableDocumentError(
                f"{failure.decoded_key}: {failure.error}; see {get_failures_table_name(table)} for all"
            )
        write_categories(
            parsed, table, mode, partition_by, path=path, max_columns=max_columns
        )
    return spark.table(table)


def write_categories(
    parsed: DataFrame,
    table: str,
    mode: str,
    partition_by: Sequence[str] = (),
    *,
    path: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> None:
    """Write parsed documents with the same result as writing them one at a time in arrival order.

    The overwrite modes would retain only the latest document, overall or per partition, so
    only that one is written. Documents without items never overwrite existing data.
    """
    mode = validate_write_mode(mode, partition_by)
    evolving = _has_no_schema(parsed)
    if mode != WriteMode.APPEND:
        parsed = materialize(
            get_latest_documents(
                parsed, () if mode == WriteMode.OVERWRITE else partition_by
            ),
            "documents",
        )
        if parsed.isEmpty():
            mode = WriteMode.APPEND
    document_cols = (
        [*DOCUMENT_VERSION_KEY, "region"] if evolving else ["region", "object_key"]
    )
    items = flatten_items_for_table(
        parsed, document_cols, table, max_columns=max_columns
    )
    write_table(
        items, table, mode, path=path, partition_by=partition_by, add_columns=evolving
    )


def get_latest_documents(parsed: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return the latest document with items in each partition, or overall if ``partition_by`` is empty.

    Ties on arrival time go to the largest object key.
    """
    valid_documents = parsed.where(col("status") == OK)
    newest_first = [desc("arrived_at"), desc("object_key")]
    if partition_by:
        return top_n_per_key(valid_documents, partition_by, newest_first, 1, "recency")
    return valid_documents.orderBy(*newest_first).limit(1)


def flatten_items_for_table(
    parsed: DataFrame,
    document_cols: Sequence[str],
    table: str,
    *,
    max_columns: int = MAX_COLUMNS,
    as_text: bool = False,
) -> DataFrame:
    """Return one flat row per item. Documents parsed without a schema reuse the existing columns of ``table``."""
    if not _has_no_schema(parsed):
        return flatten_category_items(parsed, *document_cols)
    spark = parsed.sparkSession
    existing_fields = (
        spark.table(table).schema.fields if spark.catalog.tableExists(table) else []
    )
    return flatten_objects(
        explode_items(parsed, *document_cols),
        "item",
        existing_fields,
        max_columns,
        as_text=as_text,
    )


def _has_no_schema(parsed: DataFrame) -> bool:
    return isinstance(parsed.schema["items"].dataType.elementType, MapType)
