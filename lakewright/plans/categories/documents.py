"""Read and parse category documents.

Each row has ``object_key``, ``arrived_at`` and ``body``. The first two columns identify a document version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, posexplode, substring_index

from lakewright.functions.names import base_name, decode_object_key
from lakewright.operators.flatten import flatten_struct
from lakewright.runtime.sizes import repartition_small_scan
from lakewright.schemas import BOOLEAN, STRING, schema_of
from lakewright.sources.files import ChosenFiles, list_files
from lakewright.sources.json_documents import (
    UNREADABLE_STATUSES,
    parse_and_store,
    parse_documents,
)
from lakewright.sources.tables import read_table

DOCUMENT_VERSION_KEY = ("object_key", "arrived_at")

ITEM_SCHEMA = schema_of(
    kind=STRING,
    etag=STRING,
    id=STRING,
    snippet=schema_of(channelId=STRING, title=STRING, assignable=BOOLEAN),
)


def read_notified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of document notifications from ``data_dir``."""
    return repartition_small_scan(read_table(spark, data_dir, "category_documents"))


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one document per file, taking its URL-encoded object key from the file name or the manifest."""
    files = ChosenFiles(list_files(spark, folder)).whole()
    return files.select("file_name", "arrived_at", "content").toDF(
        *DOCUMENT_VERSION_KEY, "body"
    )


def with_region(documents: DataFrame) -> DataFrame:
    """Add ``decoded_key`` and ``region``. The region appears only in the key: ``lists/GB_ids.json`` gives ``gb``."""
    key = decode_object_key(col("object_key"))
    return documents.withColumns(
        {"decoded_key": key, "region": lower(substring_index(base_name(key), "_", 1))}
    )


def parse_categories(documents: DataFrame) -> DataFrame:
    """Parse each document, replacing its body with ``decoded_key``, ``region``, ``status`` and ``items``."""
    return parse_documents(with_region(documents), ITEM_SCHEMA)


def materialize_categories(
    documents: DataFrame, *, evolving: bool = False
) -> tuple[DataFrame, int]:
    """Parse documents as in :func:`parse_categories` and materialize them in scratch space.

    Return the parsed documents and the number that are unreadable. With ``evolving``, parse without a fixed schema.
    """
    return parse_and_store(with_region(documents), None if evolving else ITEM_SCHEMA)


def flatten_category_items(parsed: DataFrame, *document_cols: str) -> DataFrame:
    """Return one flat row per item with ``document_cols``, a 1-based ``item_no`` and the item's fields."""
    return flatten_struct(explode_items(parsed, *document_cols), "item")


def explode_items(parsed: DataFrame, *document_cols: str) -> DataFrame:
    """Return one row per item like :func:`flatten_category_items`, but leave ``item`` nested."""
    items = parsed.select(*document_cols, posexplode("items").alias("item_no", "item"))
    return items.withColumn("item_no", col("item_no") + 1)


def get_failed_documents(parsed: DataFrame) -> DataFrame:
    """Return the key columns and ``error`` of each unreadable document."""
    failed = parsed.where(col("status").isin(*UNREADABLE_STATUSES))
    return failed.select(
        *DOCUMENT_VERSION_KEY, "decoded_key", col("status").alias("error")
    )
