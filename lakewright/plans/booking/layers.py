"""The group booking job.

CSV exports are *landed* as typed Parquet, validated into the *curated* layer, joined into the
*functional* layer and then *published* as a catalog table. Each layer reads the previous one
from storage and overwrites its own folders, so every step is idempotent.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lakewright.operators.columns import union_all
from lakewright.operators.joins import join_role_playing_dimension
from lakewright.operators.rules import get_valid_rows, get_rejected_rows
from lakewright.operators.skew import salted_join
from lakewright.plans.booking.datasets import DATASETS, BookingData, Dataset
from lakewright.runtime.sizes import repartition_small_scan
from lakewright.runtime.steps import run_concurrently, run_with_retries
from lakewright.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    STRING,
    TIMESTAMP,
    schema_of,
    with_columns,
)
from lakewright.sinks.folders import replace_folder
from lakewright.sinks.publication import publish_folder
from lakewright.sources.lenient_csv import read_lenient_csv
from lakewright.sources.tables import read_parquet

log = logging.getLogger(__name__)

GROUP_BOOKING = "group_booking"

FUNCTIONAL_SCHEMA = schema_of(
    id_request=BIGINT,
    office_type=STRING,
    iata_code_origin=STRING,
    iata_code_destination=STRING,
    airport_name_origin=STRING,
    airport_name_destination=STRING,
    seats=INT,
    booking=STRING,
    request_status=STRING,
    request_date=TIMESTAMP,
    id_request_movement=BIGINT,
    movement_date=TIMESTAMP,
    movement=STRING,
    comments=STRING,
    movement_error_flag=BOOLEAN,
)
PUBLISHED_SCHEMA = with_columns(FUNCTIONAL_SCHEMA, seats=BIGINT)


def build_group_bookings(
    requests: DataFrame, movements: DataFrame, airports: DataFrame
) -> DataFrame:
    """Join each movement to its request and to the request's origin and destination airports.

    All joins are inner and nothing is deduplicated: unmatched rows are dropped and duplicate keys fan out.
    A request stuck in a retry loop can heavily skew the movement table, so the request join is salted.
    """
    joined = salted_join(repartition_small_scan(movements), requests, ["id_request"])
    for role in ("origin", "destination"):
        column_aliases = {"iata": f"iata_code_{role}", "name": f"airport_name_{role}"}
        joined = join_role_playing_dimension(
            joined, f"airport_{role}", airports, "iata", column_aliases
        )
    return joined.select(*FUNCTIONAL_SCHEMA.names)


@dataclass(frozen=True)
class Lake:
    """A data lake laid out as ``<root>/<layer>/<dataset>``. ``files`` sets the curated and functional file count."""

    spark: SparkSession
    root: str
    files: int | None = None

    def folder(self, layer: str, name: str) -> str:
        """Return the path of a dataset within a layer."""
        return f"{self.root}/{layer}/{name}"

    def land(self, raw: BookingData) -> BookingData:
        """Overwrite the landing folders with all rows."""
        return self._replace_layer("landing", raw, files=None)

    def curate(self, landed: BookingData) -> BookingData:
        """Overwrite the curated folders with the rows that pass validation."""
        return self._replace_layer("curated", landed.validated(), self.files)

    def curate_dataset(self, dataset: Dataset, landed: DataFrame) -> DataFrame:
        """Overwrite one dataset's curated folder and return the written rows."""
        return replace_folder(
            get_valid_rows(landed, dataset.rules),
            self.folder("curated", dataset.name),
            files=self.files,
        )

    def curate_with_quarantine(
        self, dataset: Dataset, landed: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Write a dataset's valid rows to its curated folder and its rejected rows to quarantine, and return both."""
        outputs = {
            "curated": get_valid_rows(landed, dataset.rules),
            "quarantine": get_rejected_rows(landed, dataset.rules),
        }
        writes = [
            partial(replace_folder, df, self.folder(layer, dataset.name))
            for layer, df in outputs.items()
        ]
        return tuple(run_concurrently(self.spark, writes))

    def build_functional(self, curated: BookingData) -> DataFrame:
        """Overwrite the functional folder with the joined rows."""
        return replace_folder(
            build_group_bookings(*curated),
            self.folder("functional", GROUP_BOOKING),
            files=self.files,
        )

    def row_counts(self, table: str) -> DataFrame:
        """Return the stored ``row_count`` per ``layer`` and ``dataset``, including the published ``table``."""
        folders = [
            (layer, dataset.name, dataset.schema)
            for layer in ("landing", "curated")
            for dataset in DATASETS
        ]
        folders.append(("functional", GROUP_BOOKING, FUNCTIONAL_SCHEMA))
        stored_dfs = {
            (layer, name): read_parquet(self.spark, self.folder(layer, name), schema)
            for layer, name, schema in folders
        }
        stored_dfs["published", GROUP_BOOKING] = self.spark.table(table)
        return union_all(
            df.select(
                lit(layer).alias("layer"),
                lit(name).alias("dataset"),
                count("*").alias("row_count"),
            )
            for (layer, name), df in stored_dfs.items()
        )

    def _replace_layer(
        self, layer: str, data: BookingData, files: int | None
    ) -> BookingData:
        writes = [
            partial(replace_folder, df, self.folder(layer, dataset.name), files=files)
            for dataset, df in data.by_dataset()
        ]
        return BookingData(*run_concurrently(self.spark, writes))


def land_export(lake: Lake, dataset: Dataset, folder: str) -> DataFrame:
    """Ingest one dataset's CSV files into the landing layer and return the rows, each with its ``file_name``."""
    records = read_lenient_csv(lake.spark, folder, dataset.schema, with_file_name=True)
    return replace_folder(records, lake.folder("landing", dataset.name))


def publish_group_booking(spark: SparkSession, folder: str, table: str) -> bool:
    """Replace ``table`` with the functional files in ``folder``. If there are none, do nothing and return False."""
    return publish_folder(spark, folder, table, PUBLISHED_SCHEMA)


def refresh_group_booking(
    raw: BookingData,
    lake: Lake,
    table: str,
    *,
    retries: int = 1,
    retry_delay_seconds: float = 30,
    on_layer_written: Callable[[str], None] = lambda layer: None,
) -> DataFrame:
    """Rebuild all layers from ``raw``, then publish and return the table.

    The build and publish steps are each retried on failure. The table is only replaced once the
    functional layer is complete, so readers see the previous version until then.
    """

    def build_layers() -> None:
        data = raw
        for layer, write in (
            ("landing", lake.land),
            ("curated", lake.curate),
            ("functional", lake.build_functional),
        ):
            data = write(data)
            log.info("wrote the %s layer under %s", layer, lake.root)
            on_layer_written(layer)

    publish = partial(
        publish_group_booking,
        lake.spark,
        lake.folder("functional", GROUP_BOOKING),
        table,
    )
    run_with_retries("layers", build_layers, retries, retry_delay_seconds)
    run_with_retries("publication", publish, retries, retry_delay_seconds)
    return lake.spark.table(table)


def run_group_booking(
    spark: SparkSession,
    request_folder: str,
    movement_folder: str,
    airport_folder: str,
    lake_root: str,
    table: str,
    *,
    files: int | None = None,
) -> DataFrame:
    """Run the job end to end from three folders of CSV exports and return the published table."""
    sources = zip(
        (request_folder, movement_folder, airport_folder), DATASETS, strict=True
    )
    readers = [
        partial(read_lenient_csv, spark, folder, dataset.schema)
        for folder, dataset in sources
    ]
    return refresh_group_booking(
        BookingData(*run_concurrently(spark, readers)),
        Lake(spark, lake_root, files),
        table,
    )
