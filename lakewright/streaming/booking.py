"""Streaming jobs that maintain the booking tables from landed requests and movements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, window

from lakewright.functions.numbers import safe_ratio
from lakewright.functions.times import period_index, seconds_between
from lakewright.operators.joins import distinct_new_rows
from lakewright.operators.rules import get_valid_rows, get_rejected_rows
from lakewright.plans.booking.datasets import (
    TERMINAL_STATUSES,
    MOVEMENT,
    REQUEST,
    BookingData,
)
from lakewright.plans.booking.incremental import IncrementalGroupBooking
from lakewright.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    schema_of,
    with_columns,
)
from lakewright.sinks.batches import BatchFolder, write_batches
from lakewright.sinks.history import SortedBatchStore
from lakewright.streaming.job import StreamJob, UpsertJob

SESSION_GAP_SECONDS = 30 * 60
# Alert when an hourly window has at least ALERT_MIN_ERRORS errors and an error rate of at least 1 / ALERT_ONE_IN.
ALERT_MIN_ERRORS = 3
ALERT_ONE_IN = 5


def booking_events(requests: DataFrame, movements: DataFrame) -> DataFrame:
    """Union the request and movement streams so that a single checkpoint tracks the offsets of both."""
    row = struct("*")
    requests = requests.select(row.alias(REQUEST.name))
    movements = movements.select(row.alias(MOVEMENT.name))
    return requests.unionByName(movements, allowMissingColumns=True)


class GroupBookingStream(StreamJob):
    """Appends to the functional layer from :func:`booking_events`; either side of the join may arrive first.

    Each micro-batch runs as an incremental load, because a stream-stream join would keep both inputs
    in the state store indefinitely, with all movements for a hot request key in one partition.
    """

    def __init__(self, spark: SparkSession, root: str, airports: DataFrame) -> None:
        super().__init__(spark, root)
        self._airports = airports
        self._table = IncrementalGroupBooking(spark, root)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        requests, movements = (
            batch_df.select(f"{dataset.name}.*") for dataset in (REQUEST, MOVEMENT)
        )
        self._table.load(batch_id, BookingData(requests, movements, self._airports))

    def result(self) -> DataFrame:
        return self._table.functional.read()


class MovementDedup(StreamJob):
    """Validates and deduplicates movements, regardless of how late a duplicate arrives.

    Duplicates share an id, so each batch is compared only with stored rows that have matching ids.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._curated = SortedBatchStore(
            spark, f"{root}/curated", MOVEMENT.schema, key=MOVEMENT.key
        )
        rejected_schema = with_columns(
            MOVEMENT.schema, failed_rule=STRING, rules_failed=INT
        )
        self.quarantine = BatchFolder(spark, f"{root}/quarantine", rejected_schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._curated.compact(batch_id)
        valid_rows = get_valid_rows(batch_df, MOVEMENT.rules)
        new_rows = distinct_new_rows(
            valid_rows, self._curated.lookup(valid_rows, batch_id), MOVEMENT.key
        )
        write_batches(
            batch_id,
            (self._curated, new_rows),
            (self.quarantine, get_rejected_rows(batch_df, MOVEMENT.rules)),
        )

    def result(self) -> DataFrame:
        return self._curated.earlier()


class HourlyErrorRate(UpsertJob):
    """Tracks movement error rates and alerts in one-hour windows sliding every 15 minutes; late rows update their windows."""

    keys = ("window_start",)
    schema = schema_of(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        movements=BIGINT,
        errors=BIGINT,
        error_rate=DOUBLE,
        alert=BOOLEAN,
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        movement_count = count("*")
        error_count = count_if("movement_error_flag")
        windows = get_valid_rows(stream, MOVEMENT.rules).groupBy(
            window("movement_date", "1 hour", "15 minutes")
        )
        return windows.agg(
            movement_count.alias("movements"),
            error_count.alias("errors"),
            safe_ratio(error_count, movement_count).alias("error_rate"),
            (
                (error_count >= ALERT_MIN_ERRORS)
                & (error_count * ALERT_ONE_IN >= movement_count)
            ).alias("alert"),
        ).withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )


class RequestState(UpsertJob):
    """Tracks counts and the latest movement per request; late rows are counted but never overwrite a newer movement."""

    keys = ("id_request",)
    schema = schema_of(
        id_request=BIGINT,
        movements=BIGINT,
        errors=BIGINT,
        first_movement_date=TIMESTAMP,
        last_movement_date=TIMESTAMP,
        last_movement_id=BIGINT,
        last_movement=STRING,
        is_closed=BOOLEAN,
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        movement_struct = struct(
            col("movement_date").alias("last_movement_date"),
            col("id_request_movement").alias("last_movement_id"),
            col("movement").alias("last_movement"),
        )
        requests = get_valid_rows(stream, MOVEMENT.rules).groupBy("id_request")
        states = requests.agg(
            count("*").alias("movements"),
            count_if("movement_error_flag").alias("errors"),
            F.min("movement_date").alias("first_movement_date"),
            F.max(movement_struct).alias("last"),
        )
        is_closed = col("last.last_movement").isin(*TERMINAL_STATUSES).eqNullSafe(True)
        return states.select("*", "last.*", is_closed.alias("is_closed"))


class RequestSessions(UpsertJob):
    """Sessionizes each request's movements, ending a session after a gap of more than 30 minutes.

    A late row may extend a session or merge two, so all sessions of an affected request are replaced.
    """

    output_mode = "append"
    keys = ("id_request",)
    schema = schema_of(
        id_request=BIGINT,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        movements=BIGINT,
        errors=BIGINT,
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_valid_rows(stream, MOVEMENT.rules).select(
            "id_request",
            col("movement_date").alias("session_start"),
            col("movement_date").alias("session_end"),
            lit(1).alias("movements"),
            when(col("movement_error_flag"), 1).otherwise(0).alias("errors"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Movements in the same 30-minute tumbling window always share a session. Pre-aggregating
        # them caps each request at 48 partial sessions per day, regardless of its movement count.
        partial_sessions = _aggregate_session_groups(
            batch_df.withColumn(
                "piece", period_index(col("session_start"), SESSION_GAP_SECONDS)
            )
        )
        self.table.merge(partial_sessions, _merge_adjacent_sessions, batch_id)


def _merge_adjacent_sessions(sessions: DataFrame) -> DataFrame:
    request_window = Window.partitionBy("id_request").orderBy("session_start")
    previous_end = F.max("session_end").over(
        request_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "opens",
        seconds_between(previous_end, col("session_start")) > SESSION_GAP_SECONDS,
    )
    return _aggregate_session_groups(
        flagged.withColumn("piece", count_if("opens").over(request_window))
    )


def _aggregate_session_groups(sessions: DataFrame) -> DataFrame:
    aggregated = sessions.groupBy("id_request", "piece").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("movements").alias("movements"),
        F.sum("errors").alias("errors"),
    )
    return aggregated.drop("piece")
