"""Incremental loads and upserts for the booking tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakewright.operators.joins import prefilter_by_join_key
from lakewright.operators.ranking import greatest_rows
from lakewright.operators.rules import get_valid_rows
from lakewright.plans.booking.datasets import MOVEMENT, REQUEST, BookingData
from lakewright.plans.booking.layers import (
    FUNCTIONAL_SCHEMA,
    GROUP_BOOKING,
    build_group_bookings,
)
from lakewright.sinks.batches import BatchFolder, write_batches
from lakewright.sinks.history import SortedBatchStore
from lakewright.sinks.keyed import KeyedTable


class IncrementalGroupBooking:
    """A functional layer loaded incrementally in numbered batches, always equivalent to a full rebuild.

    Curated requests and movements are retained to handle late-arriving data on either side of the join.
    They are sorted by request id, so a load can skip most data for unrelated requests.
    Each row keeps the airport names from the load that produced it.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._requests = SortedBatchStore(
            spark, f"{root}/curated/{REQUEST.name}", REQUEST.schema, key=REQUEST.key
        )
        self._movements = SortedBatchStore(
            spark, f"{root}/curated/{MOVEMENT.name}", MOVEMENT.schema, key=REQUEST.key
        )
        self.functional = BatchFolder(
            spark, f"{root}/functional/{GROUP_BOOKING}", FUNCTIONAL_SCHEMA
        )

    def load(self, number: int, landed: BookingData) -> None:
        """Append the joined rows produced by the newly landed data. Rerunning a completed load is a no-op."""
        if self.functional.is_complete(number):
            return
        for store in (self._requests, self._movements):
            if (last_batch := store.latest()) not in (
                None,
                number,
            ) and not self.functional.is_complete(last_batch):
                raise ValueError(
                    f"load {last_batch} stopped halfway and must be repeated first"
                )
            store.compact(number)
        requests, movements, airports = landed.validated()
        write_batches(number, (self._requests, requests), (self._movements, movements))

        new_requests = self._requests.read([number])
        new_movements = self._movements.read([number])
        prior_requests = prefilter_by_join_key(
            self._requests.lookup(new_movements, number), new_movements, REQUEST.key
        )
        bookings = build_group_bookings(
            new_requests.unionByName(prior_requests), new_movements, airports
        )
        if self._movements.numbers(before=number):
            prior_movements = prefilter_by_join_key(
                self._movements.lookup(new_requests, number), new_requests, REQUEST.key
            )
            bookings = bookings.unionByName(
                build_group_bookings(new_requests, prior_movements, airports)
            )
        self.functional.write(number, bookings)


def merge_requests(spark: SparkSession, path: str, landed: DataFrame) -> DataFrame:
    """Upsert valid requests into the table at ``path`` and return the table.

    The table keeps one complete row per request: the latest version by ``sent_date``. The remaining
    columns break ties, so the merge is idempotent and independent of batch order.
    """
    table = KeyedTable(spark, path, REQUEST.schema, [REQUEST.key])
    table.merge(
        get_valid_rows(landed, REQUEST.rules),
        partial(greatest_rows, keys=table.keys, order=["sent_date"]),
    )
    return table.read()
