"""Merge dimension files as upserts, where the strict load would reject them for duplicate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from lakewright import schemas
from lakewright.functions.numbers import zero_if_null
from lakewright.operators.ranking import greatest_rows
from lakewright.operators.sequences import SUM, Sequences
from lakewright.plans.warehouse.config import CUSTOMERS, PRODUCTS, TableSpec
from lakewright.runtime.workspace import materialize
from lakewright.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    PRICE,
    STRING,
    TIMESTAMP,
    schema_of,
    with_columns,
)
from lakewright.sinks.folders import WriteMode, write_folder
from lakewright.sinks.keyed import KeyedTable
from lakewright.sources.strict_csv import (
    get_malformed_records,
    parse_files,
    get_well_formed_records,
)

DELIVERY_ORDER = ("arrived_at", "file_name", "record_no")

MERGED_CUSTOMERS_SCHEMA = with_columns(schemas.SHOP_CUSTOMERS, merge_action=STRING)
PRICE_HISTORY_SCHEMA = schema_of(
    productkey=BIGINT,
    version_no=INT,
    productcost=PRICE,
    productprice=PRICE,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BOOLEAN,
)


def read_records(
    files: DataFrame, table: TableSpec, quarantine_path: str, *, need_key: bool = False
) -> DataFrame:
    """Parse a table's files and return the well-formed records: ``DELIVERY_ORDER`` columns, then typed data columns.

    Malformed records are appended to ``quarantine_path``, as are records with a null key if ``need_key`` is set.
    """
    parsed = materialize(parse_files(files, [table]), "records")
    if need_key:
        has_null_key = array_contains(
            array(*[col(table.values)[name].isNull() for name in table.key]), True
        )
        parsed = parsed.withColumn(
            "reason", coalesce("reason", when(has_null_key, "null_key"))
        )
    write_folder(get_malformed_records(parsed), quarantine_path, WriteMode.APPEND)
    return get_well_formed_records(parsed, table, *DELIVERY_ORDER)


class CustomerDimension:
    """SCD Type 1 customer dimension. ``merge_action`` records each row's last change: inserted, updated or unchanged."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = KeyedTable(
            spark, f"{root}/customers", MERGED_CUSTOMERS_SCHEMA, CUSTOMERS.key
        )
        self.quarantine = f"{root}/quarantine"

    def start_from(self, customers: DataFrame) -> None:
        """Seed a new dimension with the existing customers."""
        self.table.upsert(
            customers.withColumn("merge_action", lit("unchanged")), number=0
        )

    def merge_files(self, files: DataFrame) -> None:
        """Upsert each customer's latest record in ``files``, replacing all columns. Unchanged rows are not written."""
        records = read_records(files, CUSTOMERS, self.quarantine, need_key=True)
        latest = greatest_rows(records, CUSTOMERS.key, DELIVERY_ORDER)
        row_struct = struct(*schemas.SHOP_CUSTOMERS.names)
        stored = self.table.read().select(*CUSTOMERS.key, row_struct.alias("stored"))
        changed = latest.join(stored, list(CUSTOMERS.key), "left").where(
            ~row_struct.eqNullSafe(col("stored"))
        )
        action = when(col("stored").isNull(), "inserted").otherwise("updated")
        self.table.upsert(changed.withColumn("merge_action", action))


class PriceHistory:
    """SCD Type 2 dimension that stores every version of each product's cost and price with its validity period."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = KeyedTable(
            spark, f"{root}/prices", PRICE_HISTORY_SCHEMA, ["productkey", "version_no"]
        )
        self.quarantine = f"{root}/quarantine"

    def start_from(self, products: DataFrame) -> None:
        """Seed a new history with the existing products as version 1, with a null (unbounded) ``valid_from``."""
        initial_versions = products.withColumns(
            {"version_no": lit(1), "is_current": lit(True)}
        )
        self.table.upsert(initial_versions.to(PRICE_HISTORY_SCHEMA), number=0)

    def merge_files(self, files: DataFrame) -> None:
        """Close the versions that ``files`` supersede and insert the new ones.

        A change is effective from its file's arrival time. Changes at or before the current version's ``valid_from``
        are ignored, so files must be merged in arrival order, and the merge is idempotent.
        """
        tracked_columns = ["productcost", "productprice"]
        records = read_records(files, PRODUCTS, self.quarantine, need_key=True)
        records = records.select(
            "productkey", *DELIVERY_ORDER, *tracked_columns
        ).withColumnRenamed("arrived_at", "valid_from")
        changes = greatest_rows(
            records, ["productkey", "valid_from"], ["file_name", "record_no"]
        )

        incoming_keys = records.select("productkey").distinct()
        current = (
            self.table.read()
            .where("is_current")
            .join(incoming_keys, "productkey", "left_semi")
        )
        current_valid_from = current.select(
            "productkey", col("valid_from").alias("since")
        )
        newer_changes = changes.join(current_valid_from, "productkey", "left").where(
            "since IS NULL OR valid_from > since"
        )
        # Version numbers are a running sum of step: a stored version adds its version_no and each new version adds 1.
        timeline = current.select(
            "productkey",
            "valid_from",
            *tracked_columns,
            col("version_no").alias("step"),
        ).union(
            newer_changes.select("productkey", "valid_from", *tracked_columns, lit(1))
        )
        is_unchanged = struct(*tracked_columns) == struct(
            *[col("earlier")[name].alias(name) for name in tracked_columns]
        )
        versions = (
            Sequences.of(timeline, ["productkey"], ["valid_from"], sized_by=records)
            .previous("earlier", *tracked_columns)
            .where(col("earlier").isNull() | ~is_unchanged)
            .before("steps_before", SUM, col("step"))
            .following("later")
            .rows
        )
        self.table.upsert(
            versions.withColumns(
                {
                    "version_no": (zero_if_null("steps_before") + col("step")).cast(
                        "int"
                    ),
                    "valid_to": col("later.valid_from"),
                    "is_current": col("later").isNull(),
                }
            )
        )
