"""The three booking datasets and the validation rules their rows must pass to reach the curated layer."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewright import schemas
from lakewright.operators.rules import (
    Rule,
    max_length,
    not_negative,
    get_valid_rows,
    required,
)
from lakewright.sources.tables import read_table

# These values are used both as request statuses and as workflow steps.
CONFIRMED = "CONFIRMED"
QUOTED = "QUOTED"
LOST_STATUSES = ("REJECTED", "CANCELLED", "EXPIRED")
TERMINAL_STATUSES = (CONFIRMED, *LOST_STATUSES)


@dataclass(frozen=True)
class Dataset:
    """A dataset definition: its ``name`` in the data lake, its source ``feed`` and its landing ``table``."""

    name: str
    feed: str
    table: str
    key: str
    rules: tuple[Rule, ...]

    @property
    def schema(self) -> StructType:
        """The declared schema, with columns in the same order as in the feed's files."""
        return schemas.TABLES[self.table]

    def landed(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all rows of the landing table from ``data_dir``."""
        return read_table(spark, data_dir, self.table)

    def curated(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the landing table and return the rows that pass validation."""
        return get_valid_rows(self.landed(spark, data_dir), self.rules)


REQUEST = Dataset(
    name="request",
    feed="booking_request",
    table="booking_requests",
    key="id_request",
    rules=(
        required("id_request"),
        required("request_date"),
        max_length("pos", 6),
        not_negative("seats"),
    ),
)
MOVEMENT = Dataset(
    name="movement",
    feed="booking_movement",
    table="booking_movements",
    key="id_request_movement",
    rules=(
        required("id_request"),
        required("id_request_movement"),
        required("movement_date"),
    ),
)
AIRPORT = Dataset(
    name="airport",
    feed="airport",
    table="airports",
    key="iata",
    rules=(required("iata"), required("icao"), required("name"), required("country")),
)
DATASETS = (REQUEST, MOVEMENT, AIRPORT)


class BookingData(NamedTuple):
    """The three datasets at one layer of the data lake, in the order of ``DATASETS``."""

    requests: DataFrame
    movements: DataFrame
    airports: DataFrame

    @classmethod
    def landed(cls, spark: SparkSession, data_dir: str) -> "BookingData":
        """Read the landing tables from ``data_dir``."""
        return cls(*[dataset.landed(spark, data_dir) for dataset in DATASETS])

    def validated(self) -> "BookingData":
        """Filter each dataset to the rows that pass its validation rules."""
        return BookingData(
            *[get_valid_rows(df, dataset.rules) for dataset, df in self.by_dataset()]
        )

    def by_dataset(self) -> list[tuple[Dataset, DataFrame]]:
        """Pair each dataset definition with its DataFrame."""
        return list(zip(DATASETS, self, strict=True))
