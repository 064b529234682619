"""Streaming jobs that maintain shop tables from incoming files and sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower
from pyspark.sql.types import StructType

from lakewright.functions.numbers import zero_if_null
from lakewright.plans.shop.revenue import (
    rename_territory_key,
    with_revenue,
    total_revenue,
)
from lakewright.plans.warehouse.checks import MALFORMED
from lakewright.plans.warehouse.config import SALES
from lakewright.plans.warehouse.load import build_ledger_entries
from lakewright.plans.warehouse.routing import is_routed_to, find_unloaded_files
from lakewright.plans.warehouse.store import QUARANTINE_SCHEMA
from lakewright.runtime.workspace import materialize, scratch_scope
from lakewright.schemas import (
    AMOUNT,
    BIGINT,
    DATE,
    LOAD_LEDGER,
    SHOP_SALES,
    STRING,
    schema_of,
)
from lakewright.sinks.batches import BatchFolder, write_batches
from lakewright.sinks.history import SortedBatchStore
from lakewright.sources.files import ChosenFiles
from lakewright.sources.strict_csv import (
    get_malformed_records,
    parse_selected_files,
    parse_files,
    get_well_formed_records,
)
from lakewright.streaming.job import StreamJob, UpsertJob

STAGED_SALES_SCHEMA = StructType(
    [*schema_of(file_name=STRING, record_no=BIGINT), *SHOP_SALES]
)


class SalesFileStaging(StreamJob):
    """Stages records from sales files, deduplicating files by case-insensitive name.

    Input rows have ``file_name`` and ``arrived_at``, plus either ``content`` or, for parallel reads, ``path`` and
    ``size``. The checkpoint treats ``Sales_1.csv`` and ``sales_1.csv`` as different files, so names are also checked
    against a store of processed names, seeded from ``earlier_ledger`` as of the first batch.
    If any record is malformed, the entire file is quarantined and its name still counts as processed.
    """

    def __init__(
        self, spark: SparkSession, root: str, earlier_ledger: DataFrame
    ) -> None:
        super().__init__(spark, root)
        self._earlier_names = earlier_ledger.select(lower("filename").alias("filename"))
        self._used_names = SortedBatchStore(
            spark, f"{root}/names", schema_of(filename=STRING), key="filename"
        )
        self._staged = BatchFolder(spark, f"{root}/staged", STAGED_SALES_SCHEMA)
        self.ledger = BatchFolder(spark, f"{root}/ledger", LOAD_LEDGER)
        self.quarantine = BatchFolder(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._used_names.compact(batch_id)
        lowercase_name = lower("file_name").alias("filename")
        seed_names_df = (
            self._earlier_names.limit(0) if batch_id else self._earlier_names
        )
        processed_names_df = self._used_names.lookup(
            batch_df.select(lowercase_name), batch_id
        ).union(seed_names_df)
        new_files_df = find_unloaded_files(batch_df, processed_names_df).where(
            is_routed_to([SALES])
        )
        with scratch_scope(self.spark):
            if "content" in batch_df.columns:
                files_df = materialize(
                    batch_df.join(
                        new_files_df.select("file_name", "table_name"), "file_name"
                    ),
                    "files",
                )
                parsed_df = parse_files(files_df, [SALES])
            else:
                source = ChosenFiles(new_files_df)
                files_df, parsed_df = source.listing, parse_selected_files(
                    source, [SALES]
                )
            parsed_df = materialize(parsed_df, "records")
            malformed_names_df = (
                get_malformed_records(parsed_df).select("file_name").distinct()
            )
            staged_df = get_well_formed_records(
                parsed_df, SALES, "file_name", "record_no"
            ).join(malformed_names_df, "file_name", "left_anti")
            write_batches(
                batch_id,
                (self._staged, staged_df),
                (
                    self.quarantine,
                    _to_quarantine_rows(
                        files_df.join(malformed_names_df, "file_name", "left_semi")
                    ),
                ),
                (
                    self._used_names,
                    files_df.select(lowercase_name).union(seed_names_df),
                ),
            )
            self.ledger.write(
                batch_id,
                build_ledger_entries(
                    files_df.join(malformed_names_df, "file_name", "left_anti")
                ),
            )

    def result(self) -> DataFrame:
        return self._staged.read(self.ledger.numbers())


def _to_quarantine_rows(malformed_files_df: DataFrame) -> DataFrame:
    """Convert malformed files to rows for the quarantine table."""
    files_df = malformed_files_df.withColumn("status", lit(MALFORMED))
    return (
        files_df.withColumn("piece_start", lit(0))
        if "content" in files_df.columns
        else ChosenFiles(files_df).lines()
    )


class DailyRevenue(UpsertJob):
    """Aggregates orders, units and revenue per day and territory. Late sales always update their order date's row."""

    keys = ("orderdate", "territorykey")
    schema = schema_of(
        orderdate=DATE,
        territorykey=BIGINT,
        country=STRING,
        orders=BIGINT,
        units=BIGINT,
        revenue=AMOUNT,
        unpriced_orders=BIGINT,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        products: DataFrame,
        territories: DataFrame,
    ) -> None:
        super().__init__(spark, root)
        self._products = products
        self._countries = rename_territory_key(territories).select(
            "territorykey", "country"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        by_day_and_territory = with_revenue(
            stream_df.dropna(subset="orderdate"), self._products
        ).groupBy(*self.keys)
        totals_df = by_day_and_territory.agg(
            count("*").alias("orders"),
            F.sum(zero_if_null("orderquantity")).alias("units"),
            total_revenue(),
            count_if(col("productprice").isNull()).alias("unpriced_orders"),
        )
        return totals_df.join(self._countries, "territorykey", "left")
