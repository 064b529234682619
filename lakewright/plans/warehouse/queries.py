"""Warehouse validation and merge queries over a directory of input tables, one of which holds the incoming files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from lakewright.functions.names import CSV_EXTENSION, derive_table_name
from lakewright.plans.booking.datasets import DATASETS
from lakewright.plans.warehouse import audits
from lakewright.plans.warehouse.checks import (
    ConstraintValidator,
    select_constraint_columns,
)
from lakewright.plans.warehouse.config import (
    CUSTOMERS,
    PRODUCTS,
    SHOP_TABLES,
    TERRITORIES,
    TableSpec,
)
from lakewright.plans.warehouse.inputs import (
    SHOP_FEED,
    read_shop_files,
    read_stored_tables,
)
from lakewright.plans.warehouse.merges import (
    CustomerDimension,
    PriceHistory,
    read_records,
)
from lakewright.plans.warehouse.routing import (
    filter_files_for_tables,
    new_files,
    route_files,
)
from lakewright.runtime.workspace import create_scratch_folder
from lakewright.sources.strict_csv import get_malformed_records, parse_files
from lakewright.sources.tables import read_table


def inbox_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a load: report whether each incoming shop file is new, and which table and reader it is routed to."""
    ledger = read_table(spark, data_dir, "load_ledger")
    return route_files(read_shop_files(spark, data_dir), ledger, SHOP_TABLES)


def inbox_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header fields of booking and shop files that differ from the expected columns."""
    expected_columns = {
        f"feed {dataset.feed}": dataset.schema.names for dataset in DATASETS
    }
    expected_columns |= {
        f"table {table.name}": table.columns.names for table in SHOP_TABLES
    }
    file_name = col("file_name")
    feed = col("feed")
    file_type = when(feed != SHOP_FEED, concat(lit("feed "), feed))
    file_type = file_type.when(
        file_name.endswith(CSV_EXTENSION),
        concat(lit("table "), derive_table_name(file_name)),
    )
    drift = audits.detect_header_drift(
        read_table(spark, data_dir, "inbox_files"), file_type, expected_columns
    )
    return drift.select("file_name", "field_no", "feed", "expected_name", "found_name")


def inbox_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming files whose content duplicates an earlier file, regardless of file name."""
    return audits.find_resent_files(read_table(spark, data_dir, "inbox_files"))


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files whose ledger entries are duplicated, name the wrong table or lack a load timestamp."""
    return audits.audit_ledger(read_table(spark, data_dir, "load_ledger"))


def ledger_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse table's load frequency and how far it lags behind the most recently loaded table."""
    return audits.compute_load_freshness(
        read_table(spark, data_dir, "load_ledger"), SHOP_TABLES
    )


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each primary and foreign key constraint."""
    return audits.audit_integrity(read_stored_tables(spark, data_dir), SHOP_TABLES)


def strict_csv_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all quoted customer files into typed records, quarantining malformed records."""
    return _read_all_records(spark, data_dir, CUSTOMERS)


def strict_csv_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all quoted product files into typed records, quarantining malformed records."""
    return _read_all_records(spark, data_dir, PRODUCTS)


def plain_text_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all plain-text territory files into typed records, quarantining malformed records."""
    return _read_all_records(spark, data_dir, TERRITORIES)


def star_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in new files that would fail the load's structure or type checks, with the reason."""
    return get_malformed_records(
        parse_files(_read_new_files(spark, data_dir, *SHOP_TABLES), SHOP_TABLES)
    ).drop("record")


def star_primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before loading, find primary keys that are null, duplicated within or across new files, or already stored."""
    return _checks(spark, data_dir).primary_key_violations()


def star_foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before loading, find foreign keys in new files with no parent in the stored rows or other new files."""
    violations = _checks(spark, data_dir).foreign_key_violations()
    return violations.withColumn("missing_key", col("missing_key").cast("bigint"))


def shop_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after upserting the new customer files."""
    dimension = CustomerDimension(spark, create_scratch_folder(spark, "customers"))
    dimension.start_from(read_table(spark, data_dir, "shop_customers"))
    dimension.merge_files(_read_new_files(spark, data_dir, CUSTOMERS))
    return dimension.table.read()


def shop_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's cost and price from the stored products and new product files."""
    history = PriceHistory(spark, create_scratch_folder(spark, "prices"))
    history.start_from(read_table(spark, data_dir, "shop_products"))
    history.merge_files(_read_new_files(spark, data_dir, PRODUCTS))
    return history.table.read()


def _read_new_files(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> DataFrame:
    return new_files(
        read_shop_files(spark, data_dir),
        read_table(spark, data_dir, "load_ledger"),
        tables,
    )


def _checks(spark: SparkSession, data_dir: str) -> ConstraintValidator:
    parsed = parse_files(_read_new_files(spark, data_dir, *SHOP_TABLES), SHOP_TABLES)
    return ConstraintValidator(
        select_constraint_columns(parsed, SHOP_TABLES),
        SHOP_TABLES,
        read_stored_tables(spark, data_dir),
    )


def _read_all_records(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> DataFrame:
    files = filter_files_for_tables(read_shop_files(spark, data_dir), [table])
    return read_records(files, table, create_scratch_folder(spark, "quarantine")).drop(
        "arrived_at"
    )
