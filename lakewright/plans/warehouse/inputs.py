"""Read the shop's incoming files and existing warehouse rows from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakewright.plans.warehouse.config import (
    CUSTOMERS,
    PRODUCTS,
    SALES,
    SUBCATEGORIES,
    TERRITORIES,
)
from lakewright.sources.tables import read_table

SHOP_FEED = "shop"

# Maps each warehouse table to the input table that holds its rows.
STORED_TABLE_NAMES = {
    TERRITORIES.name: "shop_territories",
    SUBCATEGORIES.name: "shop_subcategories",
    CUSTOMERS.name: "shop_customers",
    PRODUCTS.name: "shop_products",
    SALES.name: "shop_sales",
}


def read_shop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inbox files of the shop feed."""
    return (
        read_table(spark, data_dir, "inbox_files")
        .where(col("feed") == SHOP_FEED)
        .drop("feed")
    )


def read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read each warehouse table's existing rows, before any incoming files are loaded."""
    return {
        name: read_table(spark, data_dir, input_table)
        for name, input_table in STORED_TABLE_NAMES.items()
    }
