"""Parsers for JSON documents that wrap an array of objects in an ``items`` field, as in web API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    exists,
    from_json,
    size,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from lakewright.functions.json_text import STRICT_JSON, is_valid_json
from lakewright.operators.columns import with_column_once
from lakewright.runtime.workspace import materialize_and_measure
from lakewright.schemas import schema_of
from lakewright.session import setting

OK = "ok"
EMPTY = "empty"
INVALID_JSON = "invalid_json"
NO_ITEMS = "no_items"
UNREADABLE_STATUSES = (INVALID_JSON, NO_ITEMS)


def parse_documents(documents: DataFrame, item_schema: StructType) -> DataFrame:
    """Replace each document's ``body`` with a parse ``status`` and its ``items``, which are null if it is unreadable.

    Fields not in the schema are ignored, and missing fields are null. On a type mismatch, a field declared as a
    string gets the value's JSON text, and any other field is null. Spark normalizes decimals and exponents in
    that text, so ``1.50`` becomes ``1.5``. A malformed body never fails the job.
    """
    items = from_json("body", schema_of(items=ArrayType(item_schema)), STRICT_JSON)[
        "items"
    ]
    return _with_status(documents, items)


def parse_and_store(
    documents: DataFrame, item_schema: StructType | None
) -> tuple[DataFrame, int]:
    """Materialize the result of :func:`parse_documents` in scratch space and count the unreadable documents.

    Without a schema, each item is a map from field names to variants. The same documents are readable either way,
    and duplicate keys resolve to the last value.
    """
    variants = try_variant_get(
        try_parse_json("body"), "$.items", "array<map<string, variant>>"
    )
    with setting(
        documents.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        df = (
            _with_status(documents, variants)
            if item_schema is None
            else parse_documents(documents, item_schema)
        )
        unreadable_count = count_if(col("status").isin(*UNREADABLE_STATUSES))
        materialized_df, metrics = materialize_and_measure(
            df, "documents", unreadable=unreadable_count
        )
    return materialized_df, metrics["unreadable"]


def _with_status(documents: DataFrame, items: Column) -> DataFrame:
    status = (
        when(~is_valid_json(col("body")), INVALID_JSON)
        .when(
            col("items").isNull() | exists("items", lambda item: item.isNull()),
            NO_ITEMS,
        )
        .when(size("items") == 0, EMPTY)
        .otherwise(OK)
    )
    df = with_column_once(with_column_once(documents, "items", items), "status", status)
    return df.drop("body").withColumn(
        "items", when(~col("status").isin(*UNREADABLE_STATUSES), col("items"))
    )
