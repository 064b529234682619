"""Category jobs and reports that run on a directory of tables. All writes go to scratch space."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakewright.operators.columns import union_all
from lakewright.operators.periods import split_by_time
from lakewright.plans.categories.documents import (
    read_notified_documents,
    parse_categories,
)
from lakewright.plans.categories.flatten import (
    flatten_documents,
    get_partition_columns,
    write_categories,
)
from lakewright.plans.categories.reports import audit_documents, build_title_history
from lakewright.runtime.steps import run_concurrently
from lakewright.runtime.workspace import materialize, create_scratch_database
from lakewright.sinks.folders import WriteMode

REPLACING_MODES = (WriteMode.OVERWRITE, WriteMode.OVERWRITE_PARTITIONS)


def category_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse status and item-level data quality counts of each category document."""
    return audit_documents(parse_categories(read_notified_documents(spark, data_dir)))


def category_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's title history across successive documents of a region."""
    return build_title_history(
        parse_categories(read_notified_documents(spark, data_dir))
    )


def category_flatten_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all items with schema evolution, adding a column for every field found in any item."""
    table = f"{create_scratch_database(spark, 'categories')}.items"
    return flatten_documents(
        read_notified_documents(spark, data_dir), table, evolving=True
    )


def category_overwrite_modes(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-04-01"
) -> DataFrame:
    """Return the rows each overwrite mode retains after writing two batches: before ``cutoff``, then the rest."""
    database = create_scratch_database(spark, "categories")
    parsed = materialize(
        parse_categories(read_notified_documents(spark, data_dir)), "documents"
    )

    def write_and_read_back(mode: WriteMode) -> DataFrame:
        table = f"{database}.items_{mode}"
        for batch in split_by_time(parsed, "arrived_at", [cutoff]):
            write_categories(batch, table, mode, get_partition_columns(mode))
        # An empty partition value reads back as null.
        items = spark.table(table).fillna("", ["region"])
        other_cols = [
            name for name in items.columns if name not in ("region", "item_no")
        ]
        return items.select(
            lit(mode.value).alias("write_mode"), "region", "item_no", *other_cols
        )

    return union_all(
        run_concurrently(
            spark, [partial(write_and_read_back, mode) for mode in REPLACING_MODES]
        )
    )
